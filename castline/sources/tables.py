"""Batch and streaming readers for the Parquet tables in a data directory, and writers for result tables."""

import posixpath
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from castline.sources import storage

# Caps the input size of a micro-batch, so that a backlog is processed and committed incrementally.
MAX_BATCH_BYTES = 512 * 2**30

_RESULT_MARKER = "_RESULT"
_TEMPORARY_FOLDER = "_temporary"

MESSAGE_SCHEMA = "msg_key binary, msg_value binary, msg_partition int, msg_offset bigint, msg_ts timestamp"
LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"

# The news_articles schema is inferred, because its feature columns depend on the data.
SCHEMAS = {
    "concrete_tests": (
        "test_id bigint, cement double, blast_furnace_slag double, fly_ash double, water double, "
        "superplasticizer double, coarse_aggregate double, fine_aggregate double, age int, strength double"
    ),
    "concrete_csv": LINE_SCHEMA,
    "news_csv": LINE_SCHEMA,
    "model_requests": MESSAGE_SCHEMA,
    "reply_archive": MESSAGE_SCHEMA,
    "lab_results": "result_id bigint, request_id string, strength double, reported_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, name), SCHEMAS.get(name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name])


def read_files(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a single Parquet file, or all files under a directory recursively."""
    return spark.read.load(
        path,
        "parquet",
        schema,
        recursiveFileLookup=not storage.is_partitioned(spark, path),
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
    max_file_age: str | None = None,
) -> DataFrame:
    """Stream existing and newly arriving files under `path`, which may also be a single file.

    Files more than `max_file_age` (e.g. `7d`) older than the newest are no longer tracked, and are skipped on arrival.
    """
    reader = spark.readStream.option(
        "recursiveFileLookup", not storage.is_partitioned(spark, path)
    )
    # By default, Spark ignores new files whose modification time is over a week older than the newest file's.
    reader = reader.option("maxFileAge", max_file_age or "36500d")
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, "{" + file_name + "}")
    return reader.load(path, file_format, schema)


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few dicts. Keys outside the schema are ignored, and missing keys become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )


def require_replaceable_table(rows: DataFrame, path: str) -> None:
    """Raise unless `path` is unused or contains earlier `replace_table` output that is not an input of `rows`.

    Any other content usually means the path is wrong, and overwriting it would lose data.
    """
    spark = rows.sparkSession
    entries = [
        name for name in storage.entries(spark, path) if name != _TEMPORARY_FOLDER
    ]
    if entries and _RESULT_MARKER not in entries:
        raise FileExistsError(
            f"{path} is not an earlier result and will not be replaced: it holds {entries[0]}"
        )
    if entries and not set(
        spark.read.format("binaryFile").load(path).inputFiles()
    ).isdisjoint(rows.inputFiles()):
        raise FileExistsError(f"{path} is this job's input and will not be replaced")


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to `path`, overwriting any earlier run's output, and read the table back."""
    spark = rows.sparkSession
    require_replaceable_table(rows, path)
    rows.write.mode("overwrite").parquet(path)
    storage.write_text(spark, f"{path}/{_RESULT_MARKER}", "")
    return spark.read.schema(rows.schema).parquet(path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker of a committed write."""
    return storage.exists(spark, f"{path}/_SUCCESS")


def write_batch_once(rows: DataFrame, path: str) -> None:
    """Write a micro-batch idempotently to its own directory. A replay leaves committed output unchanged."""
    if is_write_complete(rows.sparkSession, path):
        _consume(rows)
    else:
        rows.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)


def publish_batch_once(rows: DataFrame, path: str) -> None:
    """Like `write_batch_once`, but safe for readers that do not check the `_SUCCESS` marker.

    The batch is written to a staging directory that Spark's readers ignore, then renamed once complete.
    """
    spark = rows.sparkSession
    if storage.exists(spark, path):
        _consume(rows)
        return
    temp_dirs = storage.TempFolderRegistry(spark)
    staging_dir = temp_dirs.create(
        f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    )
    try:
        rows.write.mode("append").parquet(staging_dir)
        temp_dirs.publish(staging_dir, path)
    finally:
        temp_dirs.keep_only(set())


def _consume(batch: DataFrame) -> None:
    """Write to the no-op sink, since upstream stateful operators commit state only when the batch is consumed."""
    batch.write.format("noop").mode("append").save()
