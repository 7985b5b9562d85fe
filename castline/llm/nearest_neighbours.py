"""Approximate nearest neighbour search by cosine similarity over balanced posting lists (Chen et al., "SPANN", 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are replicated to several
lists. A query finds candidate centroids in an in-memory graph and probes the lists within a distance ratio of the
nearest one. The ratio is tuned at build time to the smallest value that meets the target recall against brute force.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_distinct,
    exists,
    explode,
    isnotnull,
    monotonically_increasing_id,
    xxhash64,
)

from castline.llm import blocks, ragged, tasks
from castline.llm.centroids import CentroidGraph, fit_balanced_centroids, normalize_rows
from castline.sources import storage

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_MAX_CHUNK_SCORES = 2**20
_SAMPLE_ROWS_PER_LIST = 16
# Well above the rounding error of a matrix product of unit vectors.
_ROUNDING_MARGIN = 1e-10

# Maps the centroid graph and a batch of unit vectors to each vector's posting list ids, as (values, offsets).
_ListSelector = Callable[[CentroidGraph, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for building a vector index.

    Centroids are fitted on at most `sample_rows` vectors, one per `list_size` rows if the sample is large enough.
    A vector is replicated to up to `replicas` lists within `replica_ratio` times the nearest centroid's distance.
    Pruning is tuned on `tuning_queries` sampled vectors so that their recall@`k` reaches `recall`.
    """

    k: int = 10
    recall: float = 0.97
    list_size: int = 256
    replicas: int = 4
    replica_ratio: float = 1.5
    sample_rows: int = 100_000
    tuning_queries: int = 400
    seed: int = 0


@dataclass(frozen=True)
class PruningSettings:
    """Limits a query to those of its `beam` nearest lists that are within `ratio` times the nearest list's distance."""

    beam: int
    ratio: float
    measured_recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A built index. `entries` is a materialized table with one row per vector: `id`, `vector`, `draw` and `lists`."""

    entries: DataFrame
    graph: CentroidGraph
    list_sizes: np.ndarray
    pruning: PruningSettings


def build_index(
    rows: DataFrame,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Build an index over all valid rows.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite element.
    Shorter vectors are zero-padded and extra columns are ignored. Empty input gives an index that returns no results.
    """
    valid_df = _filter_valid_vectors(rows, id_col, vector_col)
    n_rows, dim = valid_df.agg(count("*"), F.max(F.size("vector"))).first()
    fraction = min(1.1 * settings.sample_rows / max(n_rows, 1), 1.0)
    sample = (
        valid_df.sample(fraction, settings.seed)
        .limit(settings.sample_rows)
        .toArrow()
        .sort_by("id")
    )
    rng = np.random.default_rng(settings.seed)

    points = (
        normalize_rows(_to_scaled_matrix(sample["vector"], dim)).astype(np.float32)
        if len(sample)
        else np.ones((1, 1), "f4")
    )
    # Centroids cannot separate identical vectors, so deduplicate to give them at most one centroid.
    points = np.unique(points, axis=0)
    n_lists = max(
        min(
            math.ceil(n_rows / settings.list_size), len(points) // _SAMPLE_ROWS_PER_LIST
        ),
        1,
    )
    graph = CentroidGraph(fit_balanced_centroids(points, n_lists, rng), rng)

    assign_lists = partial(
        CentroidGraph.home_lists,
        replicas=settings.replicas,
        max_ratio=settings.replica_ratio,
    )
    entries = storage.materialize(_lists(valid_df, graph, assign_lists), "vector-index")
    list_sizes = np.zeros(n_lists, np.int64)
    for list_id, size in (
        _explode_postings(entries).groupBy("cell").agg(count_distinct("id")).collect()
    ):
        list_sizes[list_id] = size
    tuning_queries = sample.take(
        rng.permutation(len(sample))[: settings.tuning_queries]
    )
    return VectorIndex(
        entries,
        graph,
        list_sizes,
        _tune_pruning(entries, graph, tuning_queries, settings),
    )


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    queries_per_block: int = 4096,
    rows_per_block: int = 4096,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    A query never matches its own id. The score is the double-precision cosine similarity of the original vectors, and
    ties go to the smaller id. Queries are validated like indexed rows. Duplicate ids on either side count once, with
    their best score. A skewed list with more than `rows_per_block` rows or `queries_per_block` queries, which
    duplicate vectors can cause, is split across tasks.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sizes, pruning = index.list_sizes, index.pruning

    def select_probe_lists(
        graph: CentroidGraph, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        list_ids, distances = graph.search(unit_vectors, pruning.beam)
        probe_mask = distances <= pruning.ratio * distances[:, :1]
        # If the selected lists might hold fewer than k other vectors, probe the whole beam and the largest list.
        needs_fallback = (sizes[list_ids] * probe_mask).max(axis=1) <= k
        list_ids = np.column_stack([list_ids, np.full(len(list_ids), sizes.argmax())])
        probe_mask = np.column_stack(
            [probe_mask | needs_fallback[:, None], needs_fallback]
        )
        return list_ids[probe_mask], ragged.lengths_to_offsets(probe_mask.sum(axis=1))

    probes = storage.materialize(
        _lists(
            _filter_valid_vectors(queries, id_col, vector_col),
            index.graph,
            select_probe_lists,
        ),
        "vector-queries",
    )
    postings = _explode_postings(probes), _explode_postings(index.entries)
    hits = blocks.score_in_blocks(
        *postings, partial(_exact_knn, k=k), "double", queries_per_block, rows_per_block
    )
    return blocks.merge_top_k(hits, k)


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    return vectors.filter(
        isnotnull("id")
        & blocks.is_finite_vector("vector")
        & exists("vector", lambda x: x != 0)
    )


def _lists(
    vectors: DataFrame, graph: CentroidGraph, selector: _ListSelector
) -> DataFrame:
    """Add `lists`, the list ids chosen by `selector`, and `draw`, a salt that spreads even duplicates across blocks."""
    broadcast_graph = tasks.broadcast_model(vectors.sparkSession, graph)
    dim = graph.centroids.shape[1]

    @arrow_udf("array<int>")
    def choose_lists(batch: pa.Array) -> pa.Array:
        list_ids, offsets = selector(
            broadcast_graph.value,
            normalize_rows(_to_scaled_matrix(batch, dim))[:, :dim],
        )
        return ragged.to_lists(list_ids.astype(np.int32), offsets)

    return vectors.withColumns(
        {
            "lists": choose_lists("vector"),
            "draw": xxhash64(monotonically_increasing_id()),
        }
    )


def _explode_postings(vectors: DataFrame) -> DataFrame:
    return vectors.select("id", "vector", "draw", explode("lists").alias("cell"))


def _tune_pruning(
    entries: DataFrame, graph: CentroidGraph, queries: pa.Table, settings: IndexSettings
) -> PruningSettings:
    """Find the tightest pruning at which the tuning queries meet the target recall against a full brute-force scan."""
    n_lists, dim = graph.centroids.shape
    broadcast_queries = tasks.broadcast_model(entries.sparkSession, queries)
    k = settings.k

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_knn(
                broadcast_queries.value, pa.table(batch), k
            ).to_batches()

    ground_truth = blocks.merge_top_k(
        entries.select("id", "vector").mapInArrow(search_brute_force, _HITS_SCHEMA), k
    )
    neighbour_entries = entries.join(
        broadcast(ground_truth), entries["id"] == ground_truth["vec_id"]
    )
    neighbours = (
        neighbour_entries.groupBy("query_id", "vec_id").agg(F.min("lists")).collect()
        if len(queries)
        else []
    )
    if not neighbours:
        return PruningSettings(n_lists, math.inf, 1.0)

    query_positions = {
        query_id: i for i, query_id in enumerate(queries["id"].to_pylist())
    }
    unit_vectors = normalize_rows(_to_scaled_matrix(queries["vector"], dim))
    beam = 8
    while True:
        beam = min(2 * beam, n_lists)
        list_ids, distances = graph.search(unit_vectors, beam)
        ratios = distances / distances[:, :1]
        targets = (
            (query_positions[query_id], target_lists)
            for query_id, _, target_lists in neighbours
        )
        min_ratios = np.array(
            [
                ratios[i, np.isin(list_ids[i], target_lists)].min(initial=np.inf)
                for i, target_lists in targets
            ]
        )
        # Allow the beam up to a third of the recall loss budget and leave the rest to the ratio cutoff.
        if beam == n_lists or np.isinf(min_ratios).mean() <= (1 - settings.recall) / 3:
            ratio = (
                float(
                    np.sort(min_ratios)[
                        math.ceil(settings.recall * len(min_ratios)) - 1
                    ]
                )
                * 1.00001
            )
            return PruningSettings(beam, ratio, float((min_ratios <= ratio).mean()))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, min_dim: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix.

    Each row is scaled by a power of two, which is exact and keeps its squares from overflowing or underflowing.
    """
    values, offsets = ragged.from_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _exact_knn(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the exact `k` nearest neighbours of each query."""
    rows = rows.sort_by("id")
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    dim = max(
        table["vector"].combine_chunks().value_lengths().to_numpy().max()
        for table in (queries, rows)
    )
    query_vectors = _to_scaled_matrix(queries["vector"], dim)
    row_vectors = _to_scaled_matrix(rows["vector"], dim)
    query_norms = np.linalg.norm(query_vectors, axis=1)
    row_norms = np.linalg.norm(row_vectors, axis=1)
    n_candidates = min(k + 1 + len(row_ids) - len(set(row_ids)), len(row_ids))

    results = []
    chunk_size = max(_MAX_CHUNK_SCORES // len(row_ids), 1)
    for start in range(0, len(query_ids), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores = (
            query_vectors[chunk]
            @ row_vectors.T
            / np.outer(query_norms[chunk], row_norms)
        )
        # Matrix product rounding depends on position. Rescore candidates individually so that duplicates tie exactly.
        threshold = np.partition(scores, -n_candidates, axis=1)[:, -n_candidates, None]
        candidates = np.flatnonzero(scores >= threshold - _ROUNDING_MARGIN)
        for flat_indices in np.array_split(
            candidates, math.ceil(len(candidates) * dim / _MAX_CHUNK_SCORES)
        ):
            query_idx, row_idx = np.divmod(flat_indices, len(row_ids))
            dot_products = (query_vectors[chunk][query_idx] * row_vectors[row_idx]).sum(
                axis=1
            )
            scores[query_idx, row_idx] = dot_products / (
                query_norms[chunk][query_idx] * row_norms[row_idx]
            )
        results.append(blocks.top_k_in_block(scores, query_ids[chunk], row_ids, k))
    return pa.concat_tables(results)
