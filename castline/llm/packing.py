"""Pack documents into training sequences using best-fit vector bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language modeling", 2024).
Each chunk consumes three resources of its sequence: tokens, one document slot, and an attention cost equal to its
length squared. Chunks are assigned, longest first, to the sequence whose remaining capacity fits best across all three
dimensions (Panigrahy et al., "Heuristics for vector bin packing", 2011).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from castline.llm import ragged, tasks
from castline.llm.word_encoding import WordwiseEncoder
from castline.sources import storage


@dataclass(frozen=True)
class SequenceCapacity:
    """Resource limits for one sequence. By default only the token limit is binding."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def __post_init__(self) -> None:
        if any(
            limit is not None and limit < 1
            for limit in (self.tokens, self.documents, self.attention)
        ):
            raise ValueError("every capacity must be at least 1")

    @property
    def limits(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents or self.tokens,
            self.attention or self.tokens**2,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: SequenceCapacity,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text with a `tokenizers` file, append `eos_id`, and split it into chunks that fit a sequence.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`, and `ids` as
    little-endian 32-bit integers. Does not shuffle. A null or empty text yields only `eos_id`. Duplicate rows and rows
    with a null id are processed like any other; extra columns are ignored.
    """
    encoder = tasks.broadcast_model(docs.sparkSession, WordwiseEncoder(tokenizer_path))

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in tasks.iter_chunk_slices(batch["text"]):
                rows = batch[row_slice]
                yield _pieces(
                    rows["doc_id"],
                    encoder.value(rows["text"]),
                    eos_id,
                    capacity.longest_piece,
                )

    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        tasks.sanitize_text(text_col).alias("text"),
    )
    return texts.mapInArrow(
        chunk_documents, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: SequenceCapacity,
    rule: Literal["norm", "dot"] = "norm",
    weights: tuple[float, float, float] | None = None,
    chunks_per_shard: int = 16_384,
) -> DataFrame:
    """Assign each chunk from `tokenize_and_chunk` a `sequence_id` and a token `offset`, contiguous from 0.

    Among sequences with capacity in every dimension, `norm` picks the one left with the smallest weighted squared
    residual, and `dot` the one whose load has the largest weighted dot product with the chunk. `weights` apply to
    tokens, documents and attention, each normalized by its capacity; by default an unset capacity has negligible weight.

    Chunks are distributed evenly into shards of about `chunks_per_shard`, regardless of key skew. Shards are packed
    independently, which wastes less than one sequence in thousands. Chunks of equal length are ordered by `doc_id` and
    `piece`, and ties go to the earlier sequence. All rows and columns are preserved, except that existing `sequence_id`
    and `offset` columns are replaced.
    """
    if rule not in ("norm", "dot"):
        raise ValueError(f"unknown rule {rule!r}: choose norm or dot")
    weights = weights or (
        1.0,
        1.0 if capacity.documents else 1e-9,
        1.0 if capacity.attention else 1e-9,
    )
    tasks.prepare_executors(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    numbered_df = chunks.select(
        struct("*").alias("piece"), monotonically_increasing_id().alias("number")
    )
    numbered_df = storage.materialize(numbered_df, "pieces")
    n_shards = max(math.ceil(numbered_df.count() / chunks_per_shard), 1)

    def pack_shard(rows: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        sorted_chunks = pa.Table.from_struct_array(rows["piece"]).sort_by(sort_keys)
        local_ids, offsets = pack_best_fit(
            sorted_chunks["length"].to_numpy(), capacity, rule, weights
        )
        global_ids = local_ids * n_shards + rows["shard"][0].as_py()
        return sorted_chunks.append_column(
            "sequence_id", pa.array(global_ids)
        ).append_column("offset", pa.array(offsets))

    sharded_df = numbered_df.select(
        "piece", pmod(xxhash64("number"), lit(n_shards)).alias("shard")
    )
    schema = (
        StructType(list(chunks.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
        .toNullable()
    )
    return (
        sharded_df.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and its chunks' `doc_ids` and `lengths`, in order."""
    chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    columns = (
        ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
    return packed_df.groupBy("sequence_id").agg(chunks).select("sequence_id", *columns)


def pack_best_fit(
    lengths: np.ndarray,
    capacity: SequenceCapacity,
    rule: str,
    weights: tuple[float, float, float],
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order and return the sequence id and token offset of each."""
    if (
        len(lengths)
        and not 0 < lengths.min() <= lengths.max() <= capacity.longest_piece
    ):
        raise ValueError(f"pieces must be 1 to {capacity.longest_piece} tokens long")
    limits = np.array(capacity.limits)
    scale = np.array(weights) / limits / limits
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    n_sequences = 0
    for chunk_idx, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length * length])
        candidates = np.flatnonzero(remaining[0, :n_sequences] >= length)
        residual = remaining.take(candidates, axis=1) - demand[:, None]
        costs = (
            scale @ (residual * residual)
            if rule == "norm"
            else (scale * demand) @ residual
        )
        costs[residual.min(axis=0) < 0] = np.inf
        if costs.min(initial=np.inf) < np.inf:
            sequence_id = candidates[costs.argmin()]
        else:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            sequence_id,
            capacity.tokens - remaining[0, sequence_id],
        )
        remaining[:, sequence_id] -= demand
    return sequence_ids, offsets


def _pieces(
    doc_ids: pa.Array, token_id_lists: pa.Array, eos_id: int, max_length: int
) -> pa.RecordBatch:
    token_ids, offsets = ragged.from_lists(token_id_lists)
    token_ids = np.insert(token_ids.astype("<u4"), offsets[1:], eos_id)
    doc_lengths = np.diff(offsets) + 1
    n_chunks = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_idx = ragged.concat_ranges(0, n_chunks)
    lengths = np.minimum(doc_lengths[doc_idx] - chunk_idx * max_length, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * max_length,
            "length": lengths,
            "ids": ragged.to_binary(
                token_ids.view(np.uint8), 4 * ragged.lengths_to_offsets(lengths)
            ).cast(pa.binary()),
        }
    )
