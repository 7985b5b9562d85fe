"""Preprocessing and profiling of the news articles table for training the popularity model."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    get,
    inline,
    lit,
    log1p,
    sequence,
    signum,
    size,
    skewness,
    sqrt,
    struct,
    try_divide,
    when,
)

from castline.domain import news
from castline.functions.draws import HOLDOUT_PERCENT, md5_slot
from castline.functions.numeric import (
    all_finite,
    to_double_array,
    finite_or_null,
    filter_names_by_value,
    quoted,
    ratio_or_zero,
    std_dev,
    is_non_constant,
)
from castline.operators.columns import DataError
from castline.operators.moments import compute_grouped_moments
from castline.operators.profiling import (
    compute_approx_quantiles,
    profile_columns,
    compute_order_statistics,
)
from castline.sources.tables import read_table

# The number of bins the random forests use to discretize a feature.
_FOREST_BINS = 32


def load_training_articles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the valid training articles, with `log_shares`, and their feature names."""
    articles_df = read_table(spark, data_dir, "news_articles")
    return news.prepare_training_data(articles_df), news.feature_names(
        articles_df.columns
    )


def keyed_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 80/20 by URL hash, so duplicates share a split and assignments stay stable as the table grows."""
    buckets_df = read_table(spark, data_dir, "news_articles").select(
        "article_id", md5_slot(col("url")).alias("slot")
    )
    return buckets_df.withColumn("held_out", col("slot") >= 100 - HOLDOUT_PERCENT)


def news_training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector and log-transformed share count of each valid article."""
    examples_df, features = load_training_articles(spark, data_dir)
    return examples_df.select(
        "article_id", to_double_array(features).alias("features"), "log_shares"
    )


def news_invalid_rows(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the articles that are invalid for training and their failing columns. If `strict`, raise on any."""
    articles_df = read_table(spark, data_dir, "news_articles")
    features = news.feature_names(articles_df.columns)
    is_valid = (all_finite(features) & news.has_valid_target()).eqNullSafe(True)
    values = array_append(to_double_array(features), news.log_shares())
    bad_columns = filter_names_by_value(
        values, [*features, "shares"], lambda value: finite_or_null(value).isNull()
    )
    invalid_df = articles_df.filter(~is_valid).select(
        "article_id", "url", bad_columns.alias("bad_columns")
    )
    if strict and (row := invalid_df.first()):
        raise DataError(
            f"article {row.article_id} has unusable values in {', '.join(row.bad_columns)}"
        )
    return invalid_df.withColumn("n_bad", size("bad_columns"))


def news_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the factor that scales each feature to unit standard deviation; 0 for a constant feature."""
    return _compute_scale_factors(*load_training_articles(spark, data_dir))


def news_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features of valid articles to unit standard deviation, without centering."""
    examples_df, features = load_training_articles(spark, data_dir)
    factors = dict(
        _compute_scale_factors(examples_df, features)
        .select("feature", "factor")
        .collect()
    )
    scaled_exprs = (
        f"{quoted(name)} * {factors[name]!r}D" if factors[name] > 0 else "0D"
        for name in features
    )
    return examples_df.selectExpr(
        "article_id", f"array({', '.join(scaled_exprs)}) AS scaled"
    )


def news_target_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median, standard deviation and skewness of raw and log-transformed shares."""
    shares_df = (
        read_table(spark, data_dir, "news_articles")
        .filter(news.has_valid_target())
        .select("shares")
    )
    median_rows = compute_order_statistics(
        shares_df, ["shares"], lambda n: [ceil(n / 2), floor(n / 2) + 1]
    ).collect()
    middle_a, middle_b = [lit(row.value) for row in median_rows] or [
        lit(None).cast("double")
    ] * 2

    def summarize_target(target: str, transform: Callable[[Column], Column]) -> Column:
        value = transform(col("shares").cast("double"))
        return struct(
            lit(target).alias("target"),
            count("*").alias("n_rows"),
            avg(value).alias("mean_value"),
            ((transform(middle_a) + transform(middle_b)) / 2).alias("median_value"),
            std_dev(value).alias("std_dev"),
            when(is_non_constant(value), skewness(value)).alias("skew"),
        )

    summaries = array(
        summarize_target("raw", lambda value: value), summarize_target("log", log1p)
    )
    return shares_df.agg(summaries.alias("targets")).select(inline("targets"))


def news_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and log target; null if either column is constant."""
    examples_df, features = load_training_articles(spark, data_dir)
    variables = [*features, "log_shares"]
    n_variables = len(variables)
    names = lit(variables)
    matrix_df = compute_grouped_moments(examples_df, variables, lit(0)).agg(
        first("scatter").alias("scatter")
    )
    pairs_df = matrix_df.withColumn(
        "a", explode(sequence(lit(0), lit(n_variables - 2)))
    ).withColumn("b", explode(sequence(col("a") + 1, lit(n_variables - 1))))

    def get_scatter(row: str, column: str) -> Column:
        return get("scatter", col(row) * n_variables + col(column))

    corr = try_divide(
        get_scatter("a", "b"), sqrt(get_scatter("a", "a")) * sqrt(get_scatter("b", "b"))
    )
    return pairs_df.select(
        get(names, "a").alias("column_a"),
        get(names, "b").alias("column_b"),
        when(F.abs(corr) > 1, signum(corr)).otherwise(corr).alias("correlation"),
    )


def news_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles that split each feature into 32 equal-count bins."""
    articles_df = read_table(spark, data_dir, "news_articles")
    quantiles_df = compute_approx_quantiles(
        articles_df, news.feature_names(articles_df.columns), _FOREST_BINS
    )
    return quantiles_df.withColumnRenamed("column_name", "feature")


def _compute_scale_factors(examples_df: DataFrame, features: list[str]) -> DataFrame:
    return profile_columns(examples_df, features).select(
        col("column_name").alias("feature"),
        (col("place") + 1).alias("feature_no"),
        "n_rows",
        coalesce("std_dev", lit(0.0)).alias("std_dev"),
        ratio_or_zero(lit(1.0), "std_dev").alias("factor"),
    )
