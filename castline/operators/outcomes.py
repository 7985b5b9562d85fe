"""Join served predictions with the strengths later measured by a laboratory.

Replies and results are deduplicated to the latest record per request id. This uses aggregation,
so each task shuffles only one row per id, even for an id with millions of replies.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from castline.domain import concrete
from castline.functions.numeric import all_finite, is_finite
from castline.operators.messages import decode_model_replies

REPLY_ORDER = ("msg_ts", "msg_partition", "msg_offset")


def build_sortable_reply(*fields: str) -> Column:
    """Build a struct of reply fields whose maximum is the latest reply."""
    return struct(*REPLY_ORDER, *fields)


def build_sortable_result() -> Column:
    """Build a struct containing `strength` whose maximum is the latest reported result."""
    return struct("reported_at", "result_id", "strength")


def join_regression_outcomes(replies: DataFrame, results: DataFrame) -> DataFrame:
    """Return `request_id`, `prediction` and `strength` for the regressor, where both values are finite."""
    pairs = _pairs(replies, results, concrete.REGRESSOR_NAME, {"prediction": "double"})
    return pairs.filter(all_finite(["prediction", "strength"]))


def join_classification_outcomes(
    replies: DataFrame, results: DataFrame, with_probability: bool = False
) -> DataFrame:
    """Return `request_id`, `predicted_class` and `actual_class` for the classifier, where both classes are available."""
    fields = {
        "prediction": "string",
        **({"probability": "string"} if with_probability else {}),
    }
    return (
        _pairs(replies, results, concrete.CLASSIFIER_NAME, fields)
        .filter(col("prediction").isNotNull() & is_finite("strength"))
        .withColumnRenamed("prediction", "predicted_class")
        .withColumn("actual_class", concrete.STRENGTH_CLASSES.name(col("strength")))
    )


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the latest reported result for each `request_id`, as the struct column `result`."""
    return results.groupBy("request_id").agg(
        F.max(build_sortable_result()).alias("result")
    )


def _pairs(
    replies: DataFrame, results: DataFrame, model: str, fields: Mapping[str, str]
) -> DataFrame:
    latest_replies = (
        decode_model_replies(replies, model, fields)
        .groupBy("request_id")
        .agg(F.max(build_sortable_reply(*fields)).alias("reply"))
    )
    # Aggregation leaves both sides partitioned and sorted by the join key, so a sort-merge join needs no extra shuffle.
    return latest_replies.join(
        get_latest_results(results).hint("merge"), "request_id"
    ).select("request_id", *(f"reply.{name}" for name in fields), "result.strength")
