"""Feature importance and model coefficient reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    row_number,
    when,
)

from castline.domain import concrete
from castline.operators.estimators import compact_regressor, popularity_forest
from castline.operators.fitting import fit_regressor, repartition_for_training
from castline.operators.holdout import scrambled_errors
from castline.operators.moments import compute_grouped_moments, with_linear_fit
from castline.plans.articles import load_training_articles
from castline.plans.selection import fifth_held_out
from castline.plans.specimens import load_clean_tests
from castline.sources.tables import create_small_dataframe


def linear_strength_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute least-squares coefficients: the change in strength per kilogram of each ingredient and per day of age."""
    fit_df = with_linear_fit(
        compute_grouped_moments(
            load_clean_tests(spark, data_dir), concrete.VALUES, lit(0)
        )
    )
    terms = map_from_arrays(lit(["intercept", *concrete.FEATURES]), "coefficients")
    return fit_df.select(explode(terms).alias("term", "coefficient"))


def strength_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the concrete features by permutation importance, using the random forest's holdout RMSE."""
    split = fifth_held_out(load_clean_tests(spark, data_dir))
    n_test = split.sizes["n_test"]
    model = fit_regressor(
        split.train, concrete.FEATURES, "strength", compact_regressor()
    )
    errors_df = scrambled_errors(
        model, split.test, "test_id", concrete.FEATURES, "strength", n_test
    )
    is_baseline = col("feature").isNull()
    return (
        errors_df.withColumn(
            "base_rmse",
            F.max(when(is_baseline, col("rmse"))).over(Window.partitionBy()),
        )
        .filter(~is_baseline)
        .select(
            "feature",
            lit(n_test).cast("long").alias("n_test"),
            "base_rmse",
            col("rmse").alias("shuffled_rmse"),
            row_number().over(Window.orderBy(desc("rmse"), "feature")).alias("place"),
        )
    )


def news_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the news features by their impurity-based importance in the popularity random forest."""
    examples_df, features = load_training_articles(spark, data_dir)
    n_rows = examples_df.count()
    training_df = repartition_for_training(
        examples_df.select(*features, "log_shares"), n_rows
    )
    forest = fit_regressor(
        training_df, features, "log_shares", popularity_forest()
    ).stages[-1]
    importances = dict(zip(features, forest.featureImportances.toArray().tolist()))
    ranked_features = sorted(features, key=lambda name: (-importances[name], name))
    rows = [
        {
            "feature": name,
            "n_rows": n_rows,
            "importance": importances[name],
            "place": rank,
        }
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, n_rows bigint, importance double, place int"
    )
