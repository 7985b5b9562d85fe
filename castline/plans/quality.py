"""Evaluation of served predictions against the lab results reported later."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    row_number,
    unix_micros,
    when,
)

from castline.domain import concrete
from castline.domain.concrete import STRENGTH_CLASSES
from castline.functions.numeric import is_finite
from castline.functions.utc import utc_week
from castline.operators import metrics
from castline.operators.columns import with_column_once
from castline.operators.messages import (
    parse_numeric_prediction,
    parse_json_fields,
    parse_probabilities,
    decode_utf8,
)
from castline.operators.outcomes import (
    join_classification_outcomes,
    get_latest_results,
    join_regression_outcomes,
)
from castline.operators.profiling import select_values_at_positions
from castline.sources.tables import read_table

TOP_ERRORS_PER_CLASS = 10
SAFE_PERCENT = 95
_CONFIDENCE_BINS = 10
_MICROSECONDS_PER_DAY = 86_400_000_000


def reply_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every archived reply into typed columns, including its nested, string-encoded probabilities."""
    fields = dict.fromkeys(
        ["request_id", "model", "status", "prediction", "probability"], "string"
    )
    is_classifier = col("model") == concrete.CLASSIFIER_NAME
    return parse_json_fields(
        read_table(spark, data_dir, "reply_archive"), fields
    ).select(
        "msg_partition",
        "msg_offset",
        "msg_ts",
        decode_utf8("msg_key").alias("key_text"),
        "request_id",
        "model",
        "status",
        when(is_classifier, col("prediction")).alias("predicted_class"),
        when(is_classifier, parse_probabilities(col("probability"))).alias(
            "probability"
        ),
        when(col("model") == concrete.REGRESSOR_NAME, parse_numeric_prediction()).alias(
            "predicted_strength"
        ),
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R squared for the served strength predictions."""
    return metrics.compute_regression_metrics(
        join_regression_outcomes(*_read_replies_and_results(spark, data_dir)),
        "strength",
    )


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the regressor's RMSE, to distinguish real quality changes from noise."""
    return metrics.bootstrap_rmse_interval(
        join_regression_outcomes(*_read_replies_and_results(spark, data_dir)),
        "request_id",
        "strength",
    )


def largest_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regressor's ten largest errors per actual class. Each task shuffles only its top ten per class."""
    errors_df = join_regression_outcomes(
        *_read_replies_and_results(spark, data_dir)
    ).withColumns(
        {
            "actual_class": STRENGTH_CLASSES.name(col("strength")),
            "abs_error": F.abs(col("prediction") - col("strength")),
        }
    )
    rank_window = Window.partitionBy("actual_class").orderBy(
        desc("abs_error"), "request_id"
    )
    return (
        errors_df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= TOP_ERRORS_PER_CLASS)
        .select(
            "actual_class", "place", "request_id", "strength", "prediction", "abs_error"
        )
    )


def strength_safety_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a margin in MPa per predicted class such that 95% of specimens reach the prediction minus the margin.

    Strength classes are defined by the value that 95% of specimens exceed, whereas the regressor
    predicts a mean. The margin is the exact 95th percentile of prediction minus measured strength.
    """
    errors_df = join_regression_outcomes(
        *_read_replies_and_results(spark, data_dir)
    ).select(
        STRENGTH_CLASSES.rank(col("prediction")).alias("place"),
        (col("prediction") - col("strength")).alias("value"),
    )
    return select_values_at_positions(
        errors_df, lambda n: [ceil(n * SAFE_PERCENT / 100)]
    ).select(
        STRENGTH_CLASSES.name_of_rank(col("place")).alias("predicted_class"),
        col("total").alias("n_pairs"),
        col("value").alias("margin"),
    )


def lab_result_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lab result coverage and mean delay for answered requests, by model and week of latest reply.

    Quality metrics use only the `n_measured` requests, so they are unreliable for weeks where that count is low.
    """
    messages_df, results_df = _read_replies_and_results(spark, data_dir)
    replies_df = parse_json_fields(
        messages_df, {"model": "string", "request_id": "string"}
    ).dropna(subset=["model", "request_id"])
    latest_replies_df = replies_df.groupBy("model", "request_id").agg(
        F.max("msg_ts").alias("answered_at")
    )
    is_measured = is_finite("result.strength")
    wait_days = (
        unix_micros("result.reported_at") - unix_micros("answered_at")
    ) / _MICROSECONDS_PER_DAY
    return (
        latest_replies_df.join(
            get_latest_results(results_df).hint("merge"), "request_id", "left"
        )
        .groupBy("model", utc_week("answered_at").alias("week_start"))
        .agg(
            count("*").alias("n_requests"),
            count("result").alias("n_reported"),
            count_if(is_measured).alias("n_measured"),
            avg(when(is_measured, wait_days)).alias("mean_wait_days"),
        )
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 for the served class predictions."""
    return metrics.compute_classification_metrics(
        join_classification_outcomes(*_read_replies_and_results(spark, data_dir)),
        "actual_class",
    )


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, since weighted averages hide performance on rare classes."""
    metrics_df = metrics.compute_per_class_metrics(
        join_classification_outcomes(*_read_replies_and_results(spark, data_dir)),
        "actual_class",
    )
    return metrics_df.withColumnRenamed("class_name", "concrete_class")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix, with `class_gap` as the predicted class rank minus the actual class rank."""
    outcomes_df = join_classification_outcomes(
        *_read_replies_and_results(spark, data_dir)
    )
    counts_df = outcomes_df.groupBy("actual_class", "predicted_class").agg(
        count("*").alias("n_pairs")
    )
    get_rank = STRENGTH_CLASSES.rank_of_name
    return counts_df.withColumns(
        {
            "share": col("n_pairs")
            / F.sum("n_pairs").over(Window.partitionBy("actual_class")),
            "class_gap": get_rank(col("predicted_class"))
            - get_rank(col("actual_class")),
        }
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification accuracy in each of ten equal-width confidence bins."""
    outcomes_df = join_classification_outcomes(
        *_read_replies_and_results(spark, data_dir), with_probability=True
    )
    confidence = col("confidence")
    bin_no = least(
        floor(confidence * _CONFIDENCE_BINS), lit(_CONFIDENCE_BINS - 1)
    ).cast("int")
    return (
        with_column_once(
            outcomes_df,
            "confidence",
            array_max(parse_probabilities(col("probability"))),
        )
        .filter(confidence.between(0, 1))
        .groupBy(bin_no.alias("bin_no"))
        .agg(
            count("*").alias("n_pairs"),
            avg(confidence).alias("mean_confidence"),
            avg((col("predicted_class") == col("actual_class")).cast("double")).alias(
                "accuracy"
            ),
        )
    )


def _read_replies_and_results(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "reply_archive"), read_table(
        spark, data_dir, "lab_results"
    )
