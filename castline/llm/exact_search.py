"""Exact top-k search by integer inner product, using exhaustive term-at-a-time accumulation.

An inverted index is built for each block of rows. For each term, its postings are multiplied by the query weights and
scatter-added into dense per-query score arrays. The top k results of each block are selected and then merged.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    map_from_entries,
    map_values,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from castline.llm import blocks, ragged
from castline.sources import storage

# Maximum number of scores accumulated at once, sized to fit in the CPU cache.
_MAX_CHUNK_SCORES = 2**18
# Posting lists covering at least this fraction of a block are converted to dense arrays to avoid fancy indexing.
_DENSITY_THRESHOLD = 0.25
_LONG = np.iinfo(np.int64)


def quantised_terms(vector: Column | str, scale: float) -> Column:
    """Quantise a dense vector to a map from index to floor(`scale` * x), omitting zeros. Null if it is not finite."""
    entries = transform(
        vector, lambda x, i: struct(i, floor(x.cast("double") * scale).alias("weight"))
    )
    terms = map_from_entries(F.filter(entries, lambda entry: entry["weight"] != 0))
    return when(blocks.is_finite_vector(vector), terms)


def top_k_by_inner_product(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    terms: str = "terms",
    *,
    block_queries: int = 4096,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top `k` corpus rows, excluding its own id: `query_id`, `rank`, `vec_id` and `score`.

    `terms` maps integer terms to integer weights in both inputs. Rows sharing no term with a query score 0 and are
    still ranked; ties go to the smaller id. Rows with a null id or map are dropped, and null weights count as 0.
    Duplicate ids in either input keep their best score. Sums are exact, and scores are clamped to the int64 range.
    Extra columns are ignored. Each task holds about `block_queries` queries and `block_rows` rows at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def prepare(df: DataFrame) -> DataFrame:
        if not isinstance(
            df.select(map_values(terms)[0]).schema[0].dataType, IntegralType
        ):
            raise ValueError("weights must be integers; see quantised_terms")
        sparse = df.select(
            col(vec_id).cast("long").alias("id"),
            col(terms).cast("map<long,long>").alias("terms"),
        )
        salt = xxhash64(monotonically_increasing_id())
        return storage.materialize(
            sparse.withColumns({"cell": lit(0), "draw": salt}).dropna(), "terms"
        )

    def score_block(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        postings = _Postings(corpus_block.sort_by("id"))
        chunk_size = max(_MAX_CHUNK_SCORES // corpus_block.num_rows, 1)
        results = []
        for start in range(0, query_block.num_rows, chunk_size):
            chunk = query_block.slice(start, chunk_size)
            hits = blocks.top_k_in_block(
                postings.accumulate(chunk), chunk["id"].to_numpy(), postings.ids, k
            )
            results.append(hits.set_column(2, "score", hits["score"].cast(pa.int64())))
        return pa.concat_tables(results).combine_chunks()

    hits = blocks.score_in_blocks(
        prepare(queries),
        prepare(corpus),
        score_block,
        "long",
        block_queries,
        block_rows,
    )
    return blocks.merge_top_k(hits, k)


def _build_inverted_index(
    table: pa.Table,
) -> tuple[dict[int, tuple[np.ndarray, np.ndarray]], float]:
    """Return a map from each term to its row indices and weights, and the maximum L2 norm of any row."""
    entry_type = pa.struct({"key": pa.int64(), "value": pa.int64()})
    entries = table["terms"].combine_chunks().cast(pa.list_(entry_type))
    terms, weights = (
        column.fill_null(0).to_numpy() for column in entries.flatten().flatten()
    )
    rows = ragged.offsets_to_row_indices(ragged.list_offsets(entries))
    max_norm = float(
        np.sqrt(np.bincount(rows, weights.astype(float) ** 2).max(initial=0))
    )
    order = np.argsort(terms, kind="stable")
    terms, rows, weights = terms[order], rows[order], weights[order]
    return {
        int(terms[a]): (rows[a:b], weights[a:b])
        for a, b in pairwise(ragged.find_run_offsets(terms))
    }, max_norm


def _to_dense(
    indices: np.ndarray, weights: np.ndarray, size: int, dtype: type
) -> np.ndarray:
    dense = np.zeros(size, dtype)
    dense[indices] = weights
    return dense


class _Postings:
    """Inverted index over a block of rows."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows["id"].to_numpy()
        self._lists, self._longest = _build_inverted_index(rows)
        self._laid_out: dict[tuple[int, type], np.ndarray] = {}

    def accumulate(self, queries: pa.Table) -> np.ndarray:
        """Return the matrix of inner products between each query and each indexed row."""
        query_postings, max_query_norm = _build_inverted_index(queries)
        # By Cauchy-Schwarz, no partial sum exceeds this bound, so the narrowest dtype that holds it cannot overflow.
        bound = max(max_query_norm, 1) * max(self._longest, 1) * 1.0001
        dtype = next(
            (
                dtype
                for dtype in (np.int16, np.int32, np.int64)
                if bound < np.iinfo(dtype).max
            ),
            object,
        )
        scores = np.zeros((queries.num_rows, len(self.ids)), dtype)
        for term in query_postings.keys() & self._lists.keys():
            (query_rows, query_weights), (rows, weights) = (
                query_postings[term],
                self._lists[term],
            )
            if len(query_rows) * len(rows) < _DENSITY_THRESHOLD * scores.size:
                scores[query_rows[:, None], rows] += query_weights.astype(dtype)[
                    :, None
                ] * weights.astype(dtype)
            else:
                if (term, dtype) not in self._laid_out:
                    self._laid_out[term, dtype] = _to_dense(
                        rows, weights, len(self.ids), dtype
                    )
                scores += (
                    _to_dense(query_rows, query_weights, len(scores), dtype)[:, None]
                    * self._laid_out[term, dtype]
                )
        return (
            scores.clip(_LONG.min, _LONG.max).astype(np.int64)
            if dtype is object
            else scores
        )
