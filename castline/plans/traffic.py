"""Traffic reports on the stored request topic: routing, request volume, hot keys and feature drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from castline.domain import concrete
from castline.functions.numeric import all_finite
from castline.functions.utc import utc_date, utc_week
from castline.operators.drift import population_stability_index
from castline.operators.messages import (
    decode_requests,
    is_complete,
    parse_json_fields,
    decode_utf8,
)
from castline.operators.profiling import find_frequent_values
from castline.operators.routing import (
    get_valid_requests,
    is_valid_request,
    get_request_route,
)
from castline.plans.specimens import load_clean_tests
from castline.sources.tables import read_table

# A key that exceeds this share of the messages is a hot key and overloads its partition.
HEAVY_KEY_SHARE = 0.002
# Theta sketches retain 2 ** 14 hashes: exact up to that many IDs, with a 0.8% standard error above it.
_SKETCH_BITS = 14


def request_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each request message into flat, typed columns, with null for fields that cannot be parsed."""
    requests_df = decode_requests(
        read_table(spark, data_dir, "model_requests"), concrete.PAYLOAD_NAMES
    )
    key_text = decode_utf8("msg_key").alias("key_text")
    return requests_df.select(
        "msg_partition",
        "msg_offset",
        "msg_ts",
        key_text,
        "request_id",
        "model",
        *concrete.FEATURES
    )


def request_routing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, distinct request IDs, complete requests and valid requests per requested model name."""
    requests_df = decode_requests(
        read_table(spark, data_dir, "model_requests"), concrete.PAYLOAD_NAMES
    )
    return requests_df.groupBy("model").agg(
        count("*").alias("n_messages"),
        count_distinct("request_id").alias("n_request_ids"),
        count_if(is_complete(concrete.FEATURES)).alias("n_complete"),
        count_if(is_valid_request()).alias("n_answered"),
    )


def request_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and approximate distinct request IDs per route and day. Rows with a null day are route totals."""
    requests_df = parse_json_fields(
        read_table(spark, data_dir, "model_requests"),
        {"request_id": "string", "model": "string"},
    )
    # Sketches ignore empty strings, which are valid IDs, so hash the IDs first.
    id_hash = when(col("request_id").isNotNull(), xxhash64("request_id"))
    daily_df = requests_df.groupBy(
        get_request_route().alias("route"), utc_date("msg_ts").alias("request_day")
    ).agg(count("*").alias("n"), theta_sketch_agg(id_hash, _SKETCH_BITS).alias("ids"))
    return daily_df.groupingSets(
        [["route", "request_day"], ["route"]], "route", "request_day"
    ).agg(
        F.sum("n").alias("n_messages"),
        theta_sketch_estimate(theta_union_agg("ids", _SKETCH_BITS)).alias(
            "n_request_ids"
        ),
    )


def request_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot message keys that can overload a topic partition, with exact counts."""
    hot_keys_df = find_frequent_values(
        read_table(spark, data_dir, "model_requests"), "msg_key", HEAVY_KEY_SHARE
    )
    return hot_keys_df.select(
        decode_utf8("msg_key").alias("key_text"),
        col("n").alias("n_messages"),
        "n_total",
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly population stability index of each request feature against the training data."""
    requests_df = get_valid_requests(
        read_table(spark, data_dir, "model_requests")
    ).filter(all_finite(concrete.FEATURES))
    weekly_df = requests_df.withColumn("week_start", utc_week("msg_ts"))
    drift_df = population_stability_index(
        load_clean_tests(spark, data_dir), weekly_df, concrete.FEATURES, "week_start"
    )
    return drift_df.withColumnRenamed("n", "n_requests")
