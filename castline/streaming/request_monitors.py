"""Streaming jobs that monitor the request topic alongside the workers.

Each job writes its table and checkpoint under `output` and returns the table. Rerunning with the
same `output` processes only new messages; with `follow`, the job triggers every `interval` seconds
until it is stopped. Messages are read from the data directory, or from `topic` if given, such as
the live topic on the broker.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnan, size

from castline.domain import concrete
from castline.functions.numeric import all_finite, to_double_array
from castline.functions.utc import utc_date, truncate_to_utc_hour
from castline.operators.columns import with_column_once
from castline.operators.drift import outside_training_range
from castline.operators.messages import get_complete_requests, decode_requests
from castline.operators.routing import (
    get_valid_requests,
    is_valid_request,
    get_rejected_requests,
    get_request_route,
)
from castline.plans.quick_models import fit_strength_linear_model
from castline.plans.specimens import load_clean_tests
from castline.sources.models import Releases
from castline.sources.storage import create_scratch_folder
from castline.sources.stream_tables import SnapshotTable
from castline.sources.topics import Topic, stream_messages
from castline.streaming.running import MONITOR_INTERVAL, StreamJob


def stream_request_gate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    follow: bool = False,
    topic: Topic | None = None,
    interval: float = MONITOR_INTERVAL,
) -> DataFrame:
    """Write valid requests for the two concrete models, partitioned by model and ready for scoring."""
    valid_df = get_valid_requests(
        stream_messages(spark, data_dir, "model_requests", topic)
    ).select(
        "msg_partition",
        "msg_offset",
        "model",
        "request_id",
        to_double_array(concrete.FEATURES).alias("features"),
        isnan(greatest(*concrete.FEATURES)).alias("has_nan"),
    )
    return _append_stream(
        valid_df,
        output or create_scratch_folder(spark, "gate"),
        follow,
        interval,
        "model",
    )


def stream_request_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    follow: bool = False,
    topic: Topic | None = None,
    interval: float = MONITOR_INTERVAL,
) -> DataFrame:
    """Quarantine messages that both concrete workers silently drop, with the raw payload and rejection reason."""
    rejected_df = get_rejected_requests(
        stream_messages(spark, data_dir, "model_requests", topic)
    )
    return _append_stream(
        rejected_df,
        output or create_scratch_folder(spark, "quarantine"),
        follow,
        interval,
    )


def stream_out_of_range_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    follow: bool = False,
    topic: Topic | None = None,
    interval: float = MONITOR_INTERVAL,
) -> DataFrame:
    """Flag requests that are scored even though a feature is outside the range of the training data."""
    out_of_range = outside_training_range(
        load_clean_tests(spark, data_dir), concrete.PAYLOAD_NAMES
    )
    requests_df = get_valid_requests(
        stream_messages(spark, data_dir, "model_requests", topic)
    )
    flagged_df = with_column_once(requests_df, "outside_features", out_of_range).filter(
        size("outside_features") > 0
    )
    flagged_df = flagged_df.select(
        "msg_partition", "msg_offset", "request_id", "model", "outside_features"
    )
    return _append_stream(
        flagged_df,
        output or create_scratch_folder(spark, "out-of-range"),
        follow,
        interval,
    )


def stream_request_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    follow: bool = False,
    topic: Topic | None = None,
    interval: float = MONITOR_INTERVAL,
) -> DataFrame:
    """Count total and answered messages per worker route and event-time hour."""
    requests_df = decode_requests(
        stream_messages(spark, data_dir, "model_requests", topic),
        concrete.PAYLOAD_NAMES,
    )
    hourly_df = requests_df.groupBy(
        truncate_to_utc_hour("msg_ts").alias("hour_start"),
        get_request_route().alias("route"),
    ).agg(
        count("*").alias("n_messages"), count_if(is_valid_request()).alias("n_answered")
    )
    return _write_streaming_counts(
        hourly_df, output or create_scratch_folder(spark, "rates"), follow, interval
    )


def stream_predicted_class_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    follow: bool = False,
    topic: Topic | None = None,
    interval: float = MONITOR_INTERVAL,
) -> DataFrame:
    """Track the daily distribution of strength classes that the linear model predicts for regression requests.

    The model is fitted on the first run and saved under `output`, so all counts there come from the same model.
    """
    output = output or create_scratch_folder(spark, "predicted-classes")
    releases = Releases(spark, f"{output}/model")
    if releases.newest() is None:
        releases.publish(fit_strength_linear_model(load_clean_tests(spark, data_dir)))
    messages_df = stream_messages(spark, data_dir, "model_requests", topic)
    requests_df = get_complete_requests(
        messages_df, [concrete.REGRESSOR_NAME], concrete.PAYLOAD_NAMES
    )
    scored_df = releases.newest().pipeline.transform(
        requests_df.filter(all_finite(concrete.FEATURES))
    )
    predicted_class = concrete.STRENGTH_CLASSES.name(col("prediction")).alias(
        "predicted_class"
    )
    daily_df = scored_df.groupBy(
        utc_date("msg_ts").alias("request_day"), predicted_class
    ).agg(count("*").alias("n_requests"))
    counts_df = _write_streaming_counts(daily_df, output, follow, interval)
    return counts_df.withColumn(
        "share",
        col("n_requests") / F.sum("n_requests").over(Window.partitionBy("request_day")),
    )


def _append_stream(
    df: DataFrame, output: str, follow: bool, interval: float, *partition_cols: str
) -> DataFrame:
    """Append a stream to a Parquet table. The file sink's commit log provides exactly-once semantics."""
    spark = df.sparkSession
    table_path = f"{output}/table"
    writer = (
        df.writeStream.format("parquet")
        .option("path", table_path)
        .partitionBy(*partition_cols)
    )
    StreamJob(spark, writer, f"{output}/progress", interval=interval).run(follow)
    return spark.read.schema(df.schema).parquet(table_path).select(df.columns)


def _write_streaming_counts(
    counts_df: DataFrame, output: str, follow: bool, interval: float
) -> DataFrame:
    """Write a snapshot of a streaming aggregate after each micro-batch.

    There is no watermark because messages must be counted however late they arrive. The state is a few
    counters per hour or day, so it grows with the time range covered rather than with message volume.
    """
    table = SnapshotTable(
        counts_df.sparkSession, f"{output}/table", counts_df.schema.toNullable().toDDL()
    )
    writer = counts_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, batch_id: table.update(batch_id, lambda _: batch_df)
    )
    StreamJob(
        counts_df.sparkSession, writer, f"{output}/progress", interval=interval
    ).run(follow)
    return table.read()
