"""Helpers shared by both vector searches: scoring queries against rows in bounded blocks, and top-k selection."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
)

from castline.llm import ragged, tasks


def is_finite_vector(vector: Column | str) -> Column:
    """Return false if the vector is null or has a null, NaN or infinite component, and true otherwise."""
    finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return coalesce(finite, lit(False))


def score_in_blocks(
    queries_df: DataFrame,
    rows_df: DataFrame,
    score_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    queries_per_block: int,
    rows_per_block: int,
) -> DataFrame:
    """Apply `score_fn` to every pair of a query block and a row block within the same `cell`.

    Both inputs must be materialized tables with a `cell` column and a `draw` hash that distributes their records evenly
    across blocks, so either side may be arbitrarily skewed by cell. Per-cell block counts are broadcast, so the caller
    must bound the number of cells.
    """
    tasks.prepare_executors(rows_df.sparkSession)
    query_block_counts_df = queries_df.groupBy("cell").agg(
        ceil(count("*") / queries_per_block).alias("n_query_blocks")
    )
    row_block_counts_df = rows_df.groupBy("cell").agg(
        ceil(count("*") / rows_per_block).alias("n_row_blocks")
    )
    block_counts_df = broadcast(query_block_counts_df.join(row_block_counts_df, "cell"))

    def salt_and_replicate(
        df: DataFrame, block_column: str, other_block_column: str
    ) -> DataFrame:
        return df.join(block_counts_df, "cell").select(
            *(col(name).alias(name) for name in df.columns if name != "draw"),
            pmod("draw", f"n_{block_column}s").alias(block_column),
            explode(sequence(lit(0), col(f"n_{other_block_column}s") - 1)).alias(
                other_block_column
            ),
        )

    def score_block(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        if query_block.num_rows and row_block.num_rows:
            return score_fn(query_block, row_block)
        return pa.table({})

    group_keys = "cell", "query_block", "row_block"
    salted_dfs = salt_and_replicate(
        queries_df, "query_block", "row_block"
    ), salt_and_replicate(rows_df, "row_block", "query_block")
    cogrouped = (
        salted_dfs[0].groupBy(*group_keys).cogroup(salted_dfs[1].groupBy(*group_keys))
    )
    return cogrouped.applyInArrow(
        score_block, f"query_id long, vec_id long, score {score_type}"
    )


def top_k_in_block(
    scores: np.ndarray, query_ids: np.ndarray, row_ids: np.ndarray, k: int
) -> pa.Table:
    """Select the top k ids for each query using `np.partition`, excluding self-matches.

    Ties go to the smaller id. `row_ids` must be sorted in ascending order.
    """
    run_starts = ragged.find_run_offsets(row_ids)[:-1]
    if len(run_starts) < len(row_ids):
        scores = np.maximum.reduceat(scores, run_starts, axis=1)
        row_ids = row_ids[run_starts]
    # Take k + 1 candidates, since one may be the query itself.
    n_candidates = min(k + 1, len(row_ids))
    threshold = np.partition(scores, -n_candidates, axis=1)[:, -n_candidates, None]
    is_candidate = scores >= threshold
    if np.count_nonzero(is_candidate) > 4 * n_candidates * len(scores):
        is_tied = scores == threshold
        is_candidate &= ~is_tied | (is_tied.cumsum(axis=1) <= n_candidates)

    query_indices, row_indices = np.divmod(np.flatnonzero(is_candidate), len(row_ids))
    is_not_self = query_ids[query_indices] != row_ids[row_indices]
    query_indices = query_indices[is_not_self]
    row_indices = row_indices[is_not_self]
    order = np.lexsort(
        (-row_indices, scores[query_indices, row_indices], query_indices)
    )[::-1]
    order = order[
        ragged.concat_ranges(0, np.diff(ragged.find_run_offsets(query_indices[order])))
        < k
    ]
    query_indices = query_indices[order]
    row_indices = row_indices[order]
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "vec_id": row_ids[row_indices],
            "score": scores[query_indices, row_indices],
        }
    )


def merge_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top k distinct ids; the smaller id wins ties."""
    deduplicated_df = hits_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
