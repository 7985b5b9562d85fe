"""Model evaluation metrics. Each set of metrics is computed in a single pass over the predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from castline.functions.draws import uniform_to_poisson, uniform
from castline.functions.numeric import ratio_or_zero, is_non_constant


def squared_error(actual: str, predicted: str) -> Column:
    error = col(predicted) - col(actual)
    return error * error


def rmse(actual: str, predicted: str) -> Column:
    return sqrt(avg(squared_error(actual, predicted)))


def compute_regression_metrics(
    df: DataFrame, actual: str, predicted: str = "prediction"
) -> DataFrame:
    """Return one row with `n_pairs`, `rmse` and `r2`. R squared is null if the actual values are constant."""
    unexplained_fraction = try_divide(
        avg(squared_error(actual, predicted)),
        when(is_non_constant(actual), var_pop(actual)),
    )
    return df.agg(
        count("*").alias("n_pairs"),
        rmse(actual, predicted).alias("rmse"),
        (1 - unexplained_fraction).alias("r2"),
    )


def compute_per_class_metrics(
    df: DataFrame, actual: str, predicted: str = "predicted_class"
) -> DataFrame:
    """Return counts, precision, recall and F1 for each actual or predicted `class_name`. Undefined metrics are 0."""
    is_correct = col(actual) == col(predicted)
    labels = df.select(
        is_correct.alias("hit"),
        posexplode(array(actual, predicted)).alias("side", "class_name"),
    )
    is_actual = col("side") == 0
    counts = labels.groupBy("class_name").agg(
        count_if(is_actual).alias("n_actual"),
        count_if(~is_actual).alias("n_predicted"),
        count_if(is_actual & col("hit")).alias("n_hits"),
    )
    return counts.withColumns(
        {
            "class_precision": ratio_or_zero("n_hits", "n_predicted"),
            "class_recall": ratio_or_zero("n_hits", "n_actual"),
            "f1": ratio_or_zero(
                2 * col("n_hits"), col("n_actual") + col("n_predicted")
            ),
        }
    )


def compute_classification_metrics(
    df: DataFrame, actual: str, predicted: str = "predicted_class"
) -> DataFrame:
    """Return one row with `n_pairs`, accuracy, and support-weighted precision, recall and F1."""
    n_pairs = F.sum("n_actual")

    def weighted_average(metric: str) -> Column:
        return try_divide(F.sum(col(metric) * col("n_actual")), n_pairs)

    return compute_per_class_metrics(df, actual, predicted).agg(
        coalesce(n_pairs, lit(0)).alias("n_pairs"),
        try_divide(F.sum("n_hits"), n_pairs).alias("accuracy"),
        weighted_average("class_precision").alias("weighted_precision"),
        weighted_average("class_recall").alias("weighted_recall"),
        weighted_average("f1").alias("weighted_f1"),
    )


def bootstrap_rmse_interval(
    df: DataFrame,
    key: str,
    actual: str,
    predicted: str = "prediction",
    n_resamples: int = 200,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Return one row with `n_pairs`, `rmse` and its bootstrap percentile interval (`rmse_low`, `rmse_high`).

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight per resample, derived from its unique
    `key`. Rows are weighted independently, so each task shuffles only two partial sums per resample.
    Resample 0 gives every row a weight of 1 and yields the point estimate in the same pass.
    """
    is_original = col("resample") == 0
    replicated = df.select(
        xxhash64(key).alias("row_hash"), squared_error(actual, predicted).alias("error")
    ).withColumn("resample", explode(sequence(lit(0), lit(n_resamples))))
    weighted = replicated.withColumn(
        "draw", uniform("row_hash", "resample")
    ).withColumn(
        "weight", when(is_original, 1).otherwise(uniform_to_poisson(col("draw")))
    )
    per_resample = weighted.groupBy("resample").agg(
        F.sum("weight").alias("n"),
        sqrt(try_divide(F.sum(col("weight") * col("error")), F.sum("weight"))).alias(
            "rmse"
        ),
    )
    resampled_rmse = when(~is_original, col("rmse"))
    return per_resample.agg(
        coalesce(F.max(when(is_original, col("n"))), lit(0)).alias("n_pairs"),
        F.max(when(is_original, col("rmse"))).alias("rmse"),
        percentile(resampled_rmse, (1 - confidence_level) / 2).alias("rmse_low"),
        percentile(resampled_rmse, (1 + confidence_level) / 2).alias("rmse_high"),
    )
