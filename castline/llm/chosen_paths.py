"""Candidate search of the chosen-path join (Christiani, Pagh and Sivertsen, 2018).

A bucket is a path of sampled tokens. Its hash chooses the next place in the signature, and its sets are split by the
token they have there, so two sets stay together with a chance of their similarity. Small buckets are compared in full;
crowded ones are split again. Candidates leave as edges that span them, never as all their pairs.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from castline.llm import frames, ragged, tasks
from castline.llm.components import union_edges
from castline.llm.shingles import SIGNATURE_LENGTH

# Sets that are still crowded after sharing this many tokens all become candidates of each other.
_MAX_DEPTH = 16


def find_candidate_edges(
    sets: DataFrame,
    threshold: float,
    recall: float,
    bucket_limit: int,
    keep: frames.Materializer,
) -> DataFrame:
    """Edges `a`, `b` between sets (`set_id`, `signature`), whose components hold the similar pairs.

    Runs are repeated until a pair just at `threshold` has had a chance of `recall` to reach a bucket together, as
    estimated from the depths to which buckets were really split. The runs that are sure to be needed share their jobs.
    """
    min_agreement = _min_matching_tokens(threshold, recall)
    n_sets = max(sets.count(), 1)
    leaves, edges = [], []
    missed = 1.0
    survival = threshold**1.25
    runs = range(0)
    while missed > 1 - recall:
        n_runs = (
            math.ceil(math.log((1 - recall) / missed, 1 - survival))
            if survival < 1
            else 1
        )
        runs = range(runs.stop, runs.stop + max(n_runs, 1))
        survival = threshold
        level = keep(_assign_initial_buckets(sets, runs))
        for depth in range(1, _MAX_DEPTH + 1):
            leaves.append(
                level.filter(col("size") <= bucket_limit).select("path", "set_id")
            )
            crowded = level.filter(col("size") > bucket_limit)
            if not (n_crowded := crowded.count()):
                break
            if depth == _MAX_DEPTH:
                edges.append(
                    crowded.select(col("set_id").alias("a"), col("pivot").alias("b"))
                )
                break
            survival -= (
                n_crowded / (n_sets * len(runs)) * threshold**depth * (1 - threshold)
            )
            if depth == 1:
                crowded = crowded.join(sets, "set_id").withColumn(
                    "anchor", col("set_id")
                )
            level = keep(_split_oversized_buckets(crowded, min_agreement))
            edges.append(
                level.select(col("set_id").alias("a"), col("anchor").alias("b"))
            )
        missed *= (1 - survival) ** len(runs)

    edges.append(_compare_within_buckets(frames.union(leaves), sets, min_agreement))
    return frames.union(edges).filter("a != b").distinct()


def _min_matching_tokens(threshold: float, recall: float) -> int:
    """The number of equal tokens that two sets just at the threshold reach with a chance of `recall`."""
    n = SIGNATURE_LENGTH
    at_most = accumulate(
        math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(n)
    )
    return sum(chance <= 1 - recall for chance in at_most)


def _signature_token(signature: str, place: Column) -> Column:
    return substring(signature, (place * 4 + 1).cast("int"), lit(4))


def _extend_path(path: Column) -> Column:
    return xxhash64(
        path, _signature_token("signature", pmod(path, lit(SIGNATURE_LENGTH)))
    )


def _assign_initial_buckets(sets: DataFrame, runs: range) -> DataFrame:
    """Each set's first bucket in each run, unless it is alone there, as most are. Only ids and paths are shuffled."""
    members = sets.select(
        "set_id",
        explode(array(*(_extend_path(lit(run)) for run in runs))).alias("path"),
    )
    buckets = members.groupBy("path").agg(count("*").alias("size")).filter("size > 1")
    return frames.join_aggregates(members, buckets, "path")


def _split_oversized_buckets(crowded: DataFrame, min_agreement: int) -> DataFrame:
    """Split crowded buckets on one more token.

    No splitting would thin out a mass of near copies. So the sets that resemble a bucket's pivot take on its `anchor`,
    which makes them candidates of each other, and a bucket whose sets all have one anchor has nothing left to find.
    """
    members = crowded.select(
        "set_id", "anchor", "signature", _extend_path(col("path")).alias("path")
    )
    buckets = members.groupBy("path").agg(
        count("*").alias("size"),
        F.min("anchor").alias("pivot"),
        F.max("anchor").alias("last_anchor"),
        min_by("signature", struct("anchor", "set_id")).alias("pivot_signature"),
    )
    places = sequence(lit(0), lit(SIGNATURE_LENGTH - 1))
    agreement = size(
        F.filter(
            places,
            lambda place: _signature_token("signature", place)
            == _signature_token("pivot_signature", place),
        )
    )
    is_tied = (col("anchor") == col("pivot")) | (agreement >= min_agreement)
    anchor = when(is_tied, col("pivot")).otherwise(col("anchor")).alias("anchor")
    unsettled = frames.join_aggregates(
        members, buckets.filter("pivot != last_anchor"), "path"
    )
    return unsettled.select("path", "set_id", "size", "pivot", "signature", anchor)


def _compare_within_buckets(
    leaves: DataFrame, sets: DataFrame, min_agreement: int
) -> DataFrame:
    """Compare the signatures in each small bucket. A bucket that several runs found is compared once."""
    buckets = leaves.groupBy("path").agg(
        sort_array(collect_list("set_id")).alias("members")
    )
    distinct = buckets.groupBy("members").agg(F.min("path").alias("path"))
    members = distinct.select("path", explode("members").alias("set_id")).join(
        sets, "set_id"
    )

    def spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in tasks.rebatch_by_group(batches, "path"):
            # A byte of each token is enough here: a chance agreement can only add a candidate.
            sketches = (
                ragged.from_strings(rows["signature"])[0][::4]
                .reshape(-1, SIGNATURE_LENGTH)
                .copy()
            )
            ids = rows["set_id"].to_numpy()
            yield pa.record_batch(
                {
                    "a": ids,
                    "b": ids[_cluster_sketches(sketches, offsets, min_agreement)],
                }
            )

    return (
        members.repartition("path")
        .sortWithinPartitions("path")
        .mapInArrow(spanning_edges, "a long, b long")
    )


def _cluster_sketches(
    sketches: np.ndarray, offsets: np.ndarray, min_agreement: int
) -> np.ndarray:
    """The first row of its bucket that each row is connected to. All buckets compare rows one apart, then two, ..."""
    roots = np.arange(len(sketches))
    rows = np.arange(len(sketches))
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    for distance in range(1, np.diff(offsets).max()):
        rows = rows[rows + distance < bucket_ends[rows]]
        apart = rows[roots[rows] != roots[rows + distance]]
        equal = sketches.take(apart, axis=0) == sketches.take(apart + distance, axis=0)
        alike = apart[
            np.bitwise_count(equal.view(np.uint64)).sum(axis=1) >= min_agreement
        ]
        union_edges(roots, alike, alike + distance)
    return roots
