"""Streaming jobs that incrementally update summaries of the compressive strength tests.

Each job writes its table and checkpoint under `output` and returns the table. A rerun with the
same `output` processes only new data. With `follow`, the job polls every `interval` seconds
until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from castline.domain import concrete
from castline.operators.moments import (
    FIT_SCHEMA,
    compute_grouped_moments,
    with_linear_fit,
)
from castline.plans.ingest import ingest_concrete_batch
from castline.sources.csv_files import CsvFiles, watch_csv_files
from castline.sources.storage import create_scratch_folder
from castline.sources.stream_tables import SnapshotTable
from castline.sources.tables import stream_table, table_path
from castline.streaming.running import MONITOR_INTERVAL, StreamJob

# Minimum sample size for an age's eight coefficients to be worth reporting.
MIN_TESTS_PER_AGE = 30

_CLASSES_SCHEMA = (
    "concrete_class string, n_rows bigint, n_files bigint, total_strength double"
)


def watch_class_distribution(
    spark: SparkSession,
    source: str,
    output: str,
    follow: bool = False,
    interval: float = MONITOR_INTERVAL,
) -> DataFrame:
    """Count strength classes in the concrete CSV files arriving in `source`, and record rejected files.

    See `get_rejected_files`. Each file belongs to one batch, so distinct file counts are additive across batches.
    """
    table = SnapshotTable(spark, f"{output}/table", _CLASSES_SCHEMA)

    def update_class_counts(files: CsvFiles, batch_id: int) -> None:
        tests = concrete.with_strength_class(
            ingest_concrete_batch(files, output, batch_id)
        )
        batch_counts = tests.groupBy("concrete_class").agg(
            count("*").alias("n_rows"),
            count_distinct("file_id").alias("n_files"),
            F.sum("strength").alias("total_strength"),
        )
        sum_exprs = [F.sum(name).alias(name) for name in batch_counts.columns[1:]]
        table.update(
            batch_id,
            lambda snapshot: batch_counts.union(snapshot)
            .groupBy("concrete_class")
            .agg(*sum_exprs),
        )

    StreamJob(
        spark,
        watch_csv_files(spark, source, update_class_counts),
        f"{output}/progress",
        interval=interval,
    ).run(follow)
    return (
        table.read()
        .withColumn("mean_strength", col("total_strength") / col("n_rows"))
        .drop("total_strength")
    )


def stream_class_distribution(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    follow: bool = False,
    interval: float = MONITOR_INTERVAL,
) -> DataFrame:
    """Update the strength class distribution as concrete CSV files arrive."""
    output = output or create_scratch_folder(spark, "class-distribution")
    return watch_class_distribution(
        spark, table_path(data_dir, "concrete_csv"), output, follow, interval
    )


def stream_linear_refit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    follow: bool = False,
    interval: float = MONITOR_INTERVAL,
) -> DataFrame:
    """Incrementally refit a least-squares regression of strength on the ingredients for each test age.

    Each age's moments are stored with its model, so a refit is exact and reads only the new tests.
    """
    output = output or create_scratch_folder(spark, "linear-refit")
    table = SnapshotTable(spark, f"{output}/table", FIT_SCHEMA)
    columns = [*concrete.INGREDIENTS, "strength"]

    def refit(tests: DataFrame, batch_id: int) -> None:
        table.update(
            batch_id,
            lambda snapshot: with_linear_fit(
                compute_grouped_moments(tests, columns, col("age"), snapshot)
            ),
        )

    tests = concrete.drop_invalid_tests(
        stream_table(spark, data_dir, "concrete_tests")
    ).select(*concrete.VALUES)
    StreamJob(
        spark,
        tests.writeStream.foreachBatch(refit),
        f"{output}/progress",
        interval=interval,
    ).run(follow)
    models = table.read().filter(col("n") >= MIN_TESTS_PER_AGE)
    return models.select(
        col("group").cast("int").alias("age"),
        col("n").alias("n_rows"),
        "coefficients",
        "rmse",
    )
