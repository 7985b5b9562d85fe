"""Streaming jobs that monitor model replies and evaluate them against late-arriving lab results.

Each job writes its table and checkpoint under `output` and returns the table. A rerun with the
same `output` processes only new data. With `follow`, the job polls every `interval` seconds
until it is stopped. Messages are read from the data directory, or from `topic` if given,
e.g. the live Kafka topic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sqrt,
    unix_date,
    when,
    xxhash64,
)

from castline.domain import concrete
from castline.functions.numeric import all_finite
from castline.functions.utc import utc_date
from castline.operators.messages import (
    parse_json_fields,
    decode_model_replies,
    decode_utf8,
)
from castline.operators.metrics import squared_error
from castline.operators.outcomes import (
    REPLY_ORDER,
    build_sortable_reply,
    build_sortable_result,
)
from castline.sources.storage import create_scratch_folder
from castline.sources.stream_tables import SnapshotTable, UpsertTable
from castline.sources.tables import stream_table
from castline.sources.topics import Topic, stream_messages
from castline.streaming.running import MONITOR_INTERVAL, StreamJob

_LATEST_SCHEMA = (
    "model string, request_id string, msg_ts timestamp, msg_partition int, msg_offset bigint, "
    "reply_value string, n_replies bigint"
)
_PAIRS_SCHEMA = "reply_day date, bucket bigint, request_id string, batch_id bigint, prediction double, strength double"
_SUMS_SCHEMA = "reply_day date, bucket bigint, n_pairs bigint, prediction double, strength double, error double"
_DAILY_SCHEMA = "reply_day date, n_pairs bigint, mean_prediction double, mean_strength double, rmse double"

_BUCKETS_PER_DAY = 256


def stream_latest_reply_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    follow: bool = False,
    topic: Topic | None = None,
    interval: float = MONITOR_INTERVAL,
) -> DataFrame:
    """Upsert the at-least-once reply stream into a table with the latest reply for each model and request."""
    output = output or create_scratch_folder(spark, "latest-replies")
    table = UpsertTable(spark, f"{output}/table", _LATEST_SCHEMA, _get_latest_replies)
    messages = stream_messages(spark, data_dir, "reply_archive", topic)
    replies = parse_json_fields(messages, {"model": "string", "request_id": "string"})
    rows = replies.dropna(subset=["model", "request_id"]).select(
        "model",
        "request_id",
        *REPLY_ORDER,
        decode_utf8("msg_value").alias("reply_value"),
        lit(1).alias("n_replies"),
    )
    StreamJob(
        spark,
        rows.writeStream.foreachBatch(table.upsert),
        f"{output}/progress",
        interval=interval,
    ).run(follow)
    return table.read()


def stream_daily_error(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    follow: bool = False,
    topic: Topic | None = None,
    interval: float = MONITOR_INTERVAL,
) -> DataFrame:
    """Track the regressor's error by reply date, allowing for results and corrections that arrive weeks later.

    A correction can arrive at any time, so the latest reply and result of every request stay in the
    state store. Partial sums are stored per day and request hash bucket. Each batch upserts its changed
    prediction/result pairs and recomputes only the affected buckets, so nothing is ever subtracted.
    """
    output = output or create_scratch_folder(spark, "daily-error")
    pairs = UpsertTable(spark, f"{output}/pairs", _PAIRS_SCHEMA, _get_latest_pairs)
    partial_sums = SnapshotTable(spark, f"{output}/sums", _SUMS_SCHEMA)
    daily_metrics = SnapshotTable(spark, f"{output}/table", _DAILY_SCHEMA)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        changes.persist()
        try:
            pairs.upsert(changes.withColumn("batch_id", lit(batch_id)), batch_id)
            changed_buckets = changes.agg(
                concat_ws(",", collect_set(col("bucket").cast("string")))
            ).first()[0]
        finally:
            changes.unpersist()
        # A literal IN list is pushed down to the Parquet reader, which skips the pages of other buckets.
        in_changed_bucket = expr(
            f"bucket IN ({changed_buckets})" if changed_buckets else "false"
        )
        updated_sums = _bucket_sums(pairs.read().filter(in_changed_bucket))
        partial_sums.update(
            batch_id,
            lambda snapshot: snapshot.filter(~in_changed_bucket).union(updated_sums),
        )
        daily_metrics.update(
            batch_id, lambda _: _compute_daily_metrics(partial_sums.read())
        )

    streams = stream_messages(spark, data_dir, "reply_archive", topic), stream_table(
        spark, data_dir, "lab_results"
    )
    writer = (
        _get_changed_pairs(*streams)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    StreamJob(
        spark, writer, f"{output}/progress", large_state=True, interval=interval
    ).run(follow)
    return daily_metrics.read()


def _get_latest_replies(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("model", "request_id")
        .agg(
            F.max(build_sortable_reply("reply_value")).alias("last"),
            F.sum("n_replies").alias("n_replies"),
        )
        .select("model", "request_id", "last.*", "n_replies")
    )


def _get_changed_pairs(messages: DataFrame, results: DataFrame) -> DataFrame:
    """For each updated request that has a lab result, emit one row per distinct reply date.

    The prediction is null except on the latest reply's date, which retracts the pair from earlier dates.
    """
    replies = decode_model_replies(
        messages, concrete.REGRESSOR_NAME, {"prediction": "double"}
    )
    events = replies.select(
        "request_id", build_sortable_reply("prediction").alias("reply")
    ).unionByName(
        results.filter(col("request_id").isNotNull()).select(
            "request_id", build_sortable_result().alias("result")
        ),
        allowMissingColumns=True,
    )
    requests = events.groupBy("request_id").agg(
        F.max("reply").alias("reply"),
        F.max("result").alias("result"),
        collect_set(utc_date("reply.msg_ts")).alias("days"),
    )
    request_days = requests.filter(col("result").isNotNull()).withColumn(
        "reply_day", explode("days")
    )
    prediction = when(
        col("reply_day") == utc_date("reply.msg_ts"), col("reply.prediction")
    )
    hash_bucket = pmod(xxhash64("request_id"), lit(_BUCKETS_PER_DAY))
    bucket = (
        unix_date("reply_day").cast("long") * _BUCKETS_PER_DAY + hash_bucket
    ).alias("bucket")
    return request_days.select(
        "reply_day",
        bucket,
        "request_id",
        prediction.alias("prediction"),
        "result.strength",
    )


def _get_latest_pairs(rows: DataFrame) -> DataFrame:
    """Return the latest version of each pair, sorted by bucket within partitions to enable data skipping."""
    latest_exprs = [
        max_by(name, "batch_id").alias(name)
        for name in ("batch_id", "prediction", "strength")
    ]
    return (
        rows.groupBy("reply_day", "bucket", "request_id")
        .agg(*latest_exprs)
        .sortWithinPartitions("bucket")
    )


def _bucket_sums(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter(all_finite(["prediction", "strength"]))
        .groupBy("reply_day", "bucket")
        .agg(
            count("*").alias("n_pairs"),
            F.sum("prediction").alias("prediction"),
            F.sum("strength").alias("strength"),
            F.sum(squared_error("strength", "prediction")).alias("error"),
        )
    )


def _compute_daily_metrics(partial_sums: DataFrame) -> DataFrame:
    n_pairs = F.sum("n_pairs")
    return partial_sums.groupBy("reply_day").agg(
        n_pairs.alias("n_pairs"),
        (F.sum("prediction") / n_pairs).alias("mean_prediction"),
        (F.sum("strength") / n_pairs).alias("mean_strength"),
        sqrt(F.sum("error") / n_pairs).alias("rmse"),
    )
