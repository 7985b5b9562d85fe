"""Read sets of CSV files in which each file has its own header.

Spark's CSV reader applies one header to all files, which silently swaps the values of a file whose
columns are in a different order. This module reads files as lines so each can be parsed with its own file's header.

A path points either to CSV files or, if it ends in `.parquet`, to an archive of them with one row per
line: `file_id`, `line_no` and `line_text`.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from castline.functions.cells import has_content
from castline.sources.tables import LINE_SCHEMA, read_files, stream_files


@dataclass(frozen=True)
class CsvFiles:
    """CSV files as two DataFrames. A file's first non-blank line is its header; the rest are data lines.

    `headers` has one row per file: `file_id`, `header_no` and `header_text` (null if the file is
    blank), and `n_rows`, its data line count. `lines` has `file_id`, `line_no` and `line_text`;
    lines after their file's `header_no` are data lines. Line numbers are actual file positions only
    if `has_positions` is set, as it is for archives. Otherwise they are only a sort key, because a
    task reading a split in the middle of a file cannot know its absolute line numbers.
    """

    headers: DataFrame
    lines: DataFrame
    has_positions: bool = False

    @classmethod
    def from_lines(cls, lines_df: DataFrame, has_positions: bool = False) -> "CsvFiles":
        is_non_blank = has_content(col("line_text"))
        # Aggregating strings forces a sort-based aggregate; adding `collect_set` makes Spark use a hash-based one.
        n_headers = size(collect_set(when(col("line_no").isNotNull(), True)))
        headers_df = (
            lines_df.withColumn("line_no", when(is_non_blank, col("line_no")))
            .groupBy("file_id")
            .agg(
                F.min("line_no").alias("header_no"),
                min_by("line_text", "line_no").alias("header_text"),
                (count("line_no") - n_headers).alias("n_rows"),
            )
        )
        return cls(headers_df, lines_df.filter(is_non_blank), has_positions)


def read_csv_files(spark: SparkSession, path: str) -> CsvFiles:
    """Read the CSV files at `path`. Large files are split across tasks."""
    if _is_archive(path):
        return CsvFiles.from_lines(
            read_files(spark, path, LINE_SCHEMA), has_positions=True
        )
    header_scan = CsvFiles.from_lines(
        _with_line_numbers(
            _with_file_metadata(spark.read.text(path, recursiveFileLookup=True))
        )
    )
    # Line numbers can differ between two scans of plain files, so this scan lets the CSV reader drop
    # each file's header. Using a newline as the separator keeps each line intact in a single column.
    data_lines_df = spark.read.csv(
        path, "value string", sep="\n", quote="", header=True, recursiveFileLookup=True
    )
    return CsvFiles(
        header_scan.headers.withColumn("header_no", lit(-1)),
        _with_line_numbers(_with_file_metadata(data_lines_df)),
    )


def read_csv_table(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read well-formed CSV files as one DataFrame, trimming column names and values. Mismatched headers are an error.

    Pass `schema` to avoid the extra scan needed for schema inference.
    """
    trim_options = {"ignoreLeadingWhiteSpace": True, "ignoreTrailingWhiteSpace": True}
    df = spark.read.csv(
        path,
        schema,
        header=True,
        inferSchema=True,
        enforceSchema=False,
        escape='"',
        **trim_options
    )
    return df.toDF(*(name.strip() for name in df.columns))


def read_rows(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read `path` with `read_csv_table` if it ends in `.csv` or `.csv.gz`, and as Parquet otherwise."""
    reader = (
        read_csv_table if path.rstrip("/").endswith((".csv", ".csv.gz")) else read_files
    )
    return reader(spark, path, schema)


def watch_csv_files(
    spark: SparkSession, path: str, process_batch: Callable[[CsvFiles, int], None]
) -> DataStreamWriter:
    """Return a stream writer that calls `process_batch` with each micro-batch of new files and its batch ID.

    Files must arrive atomically: move them into place, and add to an archive one complete directory at a time.
    """
    if _is_archive(path):
        # A batch size limit could separate a file's lines from its header.
        lines_df = stream_files(spark, path, LINE_SCHEMA, max_batch_bytes=None)
        return lines_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(
                CsvFiles.from_lines(batch_df, True), batch_id
            )
        )
    text_df = _with_file_metadata(stream_files(spark, path, "value string", "text"))
    return text_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(
            CsvFiles.from_lines(_with_line_numbers(batch_df)), batch_id
        )
    )


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_id"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        col("value").alias("line_text"),
    )


def _with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Assign unique line numbers that follow read order within a split and are lowest in a file's first split."""
    line_no = monotonically_increasing_id() + when(col("in_first_split"), 0).otherwise(
        2**62
    )
    return text_df.select("file_id", line_no.alias("line_no"), "line_text")
