"""Connected components: a distributed algorithm for edge tables, and in-memory union-find for use within a task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from castline.llm import tasks
from castline.llm.frames import Materializer


def connected_components(
    edges: DataFrame, materialize: Materializer, task_edges: int = 500_000
) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with its `component`, the id of a representative node.

    Each iteration contracts the graph by relabelling every node with a connected node's id and dropping self-loops
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The first uses the minimum neighbour,
    which collapses stars of any size. Later ones use the first node, in a new random order, reachable within a task's
    `task_edges` edges, which shortens any chain by a constant fraction. High-degree nodes are handled by partial
    aggregation, and adaptive query execution splits their skewed joins.
    """
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least("a", "b").alias("name")
    )
    mappings = [
        materialize(candidates.groupBy("node").agg(F.min("name").alias("component")))
    ]
    while True:
        mapped = (
            edges.join(mappings[-1].toDF("a", "x"), "a")
            .join(mappings[-1].toDF("b", "y"), "b")
            .filter("x != y")
        )
        edges = materialize(
            mapped.select(
                greatest("x", "y").alias("a"), least("x", "y").alias("b")
            ).distinct()
        )
        if not (n_edges := edges.count()):
            break
        candidates = _find_partition_representatives(
            edges.repartition(math.ceil(n_edges / task_edges)), seed=len(mappings)
        )
        mappings.append(
            materialize(
                candidates.groupBy("node").agg(
                    min_by("name", "draw").alias("component")
                )
            )
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _find_partition_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return, per partition and `node`, the id (`name`) and hash (`draw`) of the lowest-hash reachable node."""

    def find_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            a, b, hashes_a, hashes_b = (
                column.to_numpy()
                for column in pa.concat_batches(partition_batches).columns
            )
            nodes, first_indices, endpoints = np.unique(
                np.append(a, b), return_index=True, return_inverse=True
            )
            hashes = np.append(hashes_a, hashes_b)[first_indices]
            order = np.argsort(hashes)
            roots = np.arange(len(nodes))
            union_edges(roots, *np.argsort(order)[endpoints].reshape(2, -1))
            yield pa.record_batch(
                {
                    "node": nodes[order],
                    "name": nodes[order[roots]],
                    "draw": hashes[order[roots]],
                }
            )

    tasks.prepare_executors(edges.sparkSession)
    hashed_edges = edges.select(
        "a", "b", *(xxhash64(col, lit(seed)).alias(f"draw_{col}") for col in "ab")
    )
    return hashed_edges.mapInArrow(
        find_representatives, "node long, name long, draw long"
    )


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge edges into a union-find forest in place, keeping `roots[i]` as the smallest node connected to i."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
