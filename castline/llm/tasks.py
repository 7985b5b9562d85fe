"""Helpers for shipping code and models to executors and processing data in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from castline.llm import ragged
from castline.sources.shipping import ship_package

# Bytes of text that a task processes at once. Its temporary arrays are about twenty times as large.
MAX_CHUNK_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and cap Arrow batches at about one chunk, unless the session sets a limit.

    Several copies of each batch are held off-heap, and the default limit allows batches twenty times as large.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, MAX_CHUNK_BYTES * 3 // 4)
    ship_package(spark)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model whose size is bounded by its parameters. Workers reuse it, and its caches, across tasks."""
    prepare_executors(spark)
    return spark.sparkContext.broadcast(model)


def sanitize_text(text_col: Column | str) -> Column:
    """Sanitize input text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text_col), lit(""))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of at most `MAX_CHUNK_BYTES` of text, releasing unused Arrow memory after each.

    Texts are never split, so an oversized text gets its own slice.
    """
    for start, stop in ragged.iter_row_ranges(
        ragged.from_strings(texts)[1], MAX_CHUNK_BYTES
    ):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()


def apply_to_text(
    spark: SparkSession,
    model: Callable[[pa.Array], pa.Array],
    text_col: str,
    result_type: str,
) -> Column:
    """Return a column that applies `model` to `text_col`, one chunk of whole texts at a time."""
    broadcast = broadcast_model(spark, model)

    @arrow_udf(result_type)
    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_chunk_slices(texts):
                yield broadcast.value(texts[row_slice])

    return apply_model(sanitize_text(text_col))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group spans batches. Yields each batch with its group offsets."""
    carryover = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_batches([*carryover, batch])
            offsets = ragged.find_run_offsets(*(rows[key].to_numpy() for key in keys))
            if len(offsets) > 2:
                yield rows[: offsets[-2]], offsets[:-1]
            carryover = [rows[offsets[-2] :]]
    for rows in carryover:
        yield rows, np.array([0, rows.num_rows])
