"""Routing and validation of messages on the request topic shared by the two concrete workers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, when

from castline.domain import concrete
from castline.functions.numeric import to_double_array, filter_names_by_value
from castline.operators.messages import (
    get_complete_requests,
    decode_requests,
    is_complete,
)


def get_request_route() -> Column:
    """Return the route for a request's `model`: classification, regression or other."""
    model = col("model")
    return (
        when(model == concrete.CLASSIFIER_NAME, "classification")
        .when(model == concrete.REGRESSOR_NAME, "regression")
        .otherwise("other")
    )


def is_valid_request() -> Column:
    """Return whether either worker can serve a decoded request; never null."""
    return (get_request_route() != "other") & is_complete(concrete.FEATURES)


def get_valid_requests(messages_df: DataFrame) -> DataFrame:
    return get_complete_requests(
        messages_df, concrete.MODEL_NAMES, concrete.PAYLOAD_NAMES
    )


def get_rejected_requests(messages_df: DataFrame) -> DataFrame:
    """Return the messages that neither worker can serve, each with the first matching rejection `reason`."""
    reason = (
        when(col("msg_value").isNull() | (octet_length("msg_value") == 0), "empty")
        .when(col("model").isNull(), "no_model")
        .when(get_request_route() == "other", "other_model")
        .when(col("request_id").isNull(), "no_request_id")
        .otherwise("missing_features")
    )
    missing = filter_names_by_value(
        to_double_array(concrete.FEATURES),
        list(concrete.PAYLOAD_NAMES.values()),
        lambda value: value.isNull() & (col("reason") == "missing_features"),
    )
    rejected_df = (
        decode_requests(messages_df, concrete.PAYLOAD_NAMES)
        .filter(~is_valid_request())
        .withColumn("reason", reason)
    )
    return rejected_df.select(
        "msg_partition",
        "msg_offset",
        "reason",
        "request_id",
        "model",
        missing.alias("missing_features"),
        "msg_value",
    )
