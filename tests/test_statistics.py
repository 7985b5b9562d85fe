import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql.functions import ceil, col, lit, when

from castline.functions.draws import uniform
from castline.operators import metrics
from castline.operators.columns import DataError
from castline.operators.moments import Moments, compute_grouped_moments, with_linear_fit
from castline.operators.profiling import (
    compute_approx_quantiles,
    find_frequent_values,
    compute_order_statistics,
)
from castline.plans import articles, quality, specimens, traffic, traffic_sql
from castline.sources.tables_sql import OUTCOMES_CTE
from tests.support import (
    at,
    class_of,
    load_clean_arrays,
    append_rows,
    least_squares,
    predict_linear,
    make_message,
    make_request,
    run_sql,
    read_stored_rows,
)


def test_metrics_match_mllib_evaluators(spark):
    columns = (
        "double(id % 5) AS label",
        "double(pmod(hash(id), 3) + id % 2 * 4) AS prediction",
    )
    df = spark.range(500).selectExpr(*columns)
    classification_metrics = metrics.compute_classification_metrics(
        df, "label", "prediction"
    ).first()
    metric_names = ["accuracy", "weightedPrecision", "weightedRecall", "f1"]
    assert classification_metrics[1:] == pytest.approx(
        [
            MulticlassClassificationEvaluator(metricName=n).evaluate(df)
            for n in metric_names
        ]
    )
    regression_metrics = metrics.compute_regression_metrics(df, "label").first()
    assert regression_metrics[1:] == pytest.approx(
        [RegressionEvaluator(metricName=n).evaluate(df) for n in ("rmse", "r2")]
    )


def test_scaled_features_match_mllib_standard_scaler(spark, odd_data):
    train_df, features = articles.load_training_articles(spark, odd_data)
    vectors_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        train_df
    )
    scaled_df = (
        StandardScaler(inputCol="features", outputCol="scaled")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    expected = {
        row.article_id: pytest.approx(list(row.scaled.toArray()))
        for row in scaled_df.collect()
    }
    assert dict(articles.news_scaled_features(spark, odd_data).collect()) == expected


def test_constant_columns_keep_zero_variance_when_merging_rounded_partial_means(
    spark, tmp_path
):
    ids = itertools.count()
    for n_rows in (49, 47, 41, 37, 11, 3):
        append_rows(
            tmp_path,
            "news_articles",
            [(next(ids), "url", 1, 0.1, 0.7, 1e9 / 3, 6) for _ in range(n_rows)],
        )
    data_dir = str(tmp_path)
    assert {row[3:] for row in articles.news_scaler_fit(spark, data_dir).collect()} == {
        (0, 0)
    }
    assert {
        tuple(row.scaled)
        for row in articles.news_scaled_features(spark, data_dir).collect()
    } == {(0, 0, 0, 0)}
    assert {
        (row.std_dev, row.skew)
        for row in articles.news_target_skew(spark, data_dir).collect()
    } == {(0, None)}
    train_df, features = articles.load_training_articles(spark, data_dir)
    assert {
        metrics.compute_regression_metrics(train_df, name, "shares").first().r2
        for name in features
    } == {None}


def test_strict_validation_raises_on_invalid_article(spark, odd_data, empty_data):
    with pytest.raises(DataError, match="article [678] has unusable values"):
        articles.news_invalid_rows(spark, odd_data, strict=True)
    assert articles.news_invalid_rows(spark, empty_data, strict=True).isEmpty()


def test_holdout_contains_about_20_percent_of_each_age_and_class(spark, data):
    ids, features, strengths = load_clean_arrays(data)
    split = specimens.holdout_split(spark, data).collect()
    assert sorted(row.test_id for row in split) == sorted(ids)
    holdout_mask = np.array([*map(dict(split).get, ids)])
    for groups in (
        np.zeros(len(ids)),
        features[:, -1],
        np.array([class_of(x) for x in strengths]),
    ):
        for holdout_flags in (holdout_mask[groups == group] for group in set(groups)):
            assert abs(holdout_flags.sum() - 0.2 * len(holdout_flags)) <= 2 * math.sqrt(
                len(holdout_flags)
            )


def test_order_statistics_are_exact_across_range_buckets(spark):
    rng = np.random.default_rng(0)
    values = np.concatenate([rng.normal(size=2000), np.zeros(1500), [np.nan, np.inf]])
    df = spark.createDataFrame(
        [(x, None) for x in rng.permutation(values).tolist()],
        "x double, nothing double",
    )
    actual = compute_order_statistics(
        df, ["x", "nothing"], lambda n: [lit(1), ceil(n / 4), ceil(n / 2), n]
    ).collect()
    sorted_values = np.sort(values[np.isfinite(values)])
    assert sorted(actual) == [
        ("x", rank_index, sorted_values[rank - 1])
        for rank_index, rank in enumerate([1, 875, 1750, 3500])
    ]


def assert_near_quantiles(cut_points, values):
    sorted_values, n = np.sort(values), len(values)
    assert [cut.cut_no for cut in cut_points] == list(range(1, 32))
    assert [cut.cut_value for cut in cut_points] == sorted(
        cut.cut_value for cut in cut_points
    )
    for cut in cut_points:
        n_below, n_at_or_below = (
            np.searchsorted(sorted_values, cut.cut_value, side)
            for side in ("left", "right")
        )
        assert cut.n_values == n and n_at_or_below > n_below
        assert (
            n_below <= (cut.cut_no / 32 + 0.001) * n + 1
            and n_at_or_below >= (cut.cut_no / 32 - 0.001) * n - 1
        )


def test_approx_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    df = spark.range(0, 600_000, 1, 6).select(
        when(col("id") % 3 == 0, 0.5).otherwise(uniform("id")).alias("x")
    )
    assert_near_quantiles(
        sorted(compute_approx_quantiles(df, ["x"], 32).collect()),
        df.toArrow()["x"].to_numpy(),
    )


@pytest.mark.parametrize("tables", ["data", "odd_data"])
def test_feature_quantiles_use_finite_values_of_each_feature(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cut_points = sorted(articles.news_feature_quantiles(spark, data_dir).collect())
    rows = read_stored_rows(data_dir, "news_articles")
    for feature in set(rows[0]) - {"article_id", "url", "shares"}:
        values = np.array([row[feature] for row in rows], dtype=float)
        assert_near_quantiles(
            [cut for cut in cut_points if cut.feature == feature],
            values[np.isfinite(values)],
        )


def test_frequent_values_are_exact_when_cardinality_exceeds_bucket_count(spark):
    df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS x"
    )
    counts = Counter(df.toArrow()["x"].to_pylist())
    assert sorted(find_frequent_values(df, "x", 0.002).collect()) == [
        (x, counts[x], 300_000) for x in (-2, -1)
    ]


def test_distinct_counts_stay_accurate_and_ignore_duplicates_beyond_sketch_capacity(
    spark, tmp_path
):
    messages = [
        make_message(k, make_request(f"id-{k}"), at(3 + k % 2)) for k in range(90_000)
    ]
    append_rows(tmp_path, "model_requests", messages)

    def estimate_distinct_counts():
        counts_df = traffic.request_distinct_counts(spark, str(tmp_path))
        return {row.request_day: row.n_request_ids for row in counts_df.collect()}

    initial_estimates = estimate_distinct_counts()
    exact_counts = run_sql(tmp_path, traffic_sql.REQUEST_DISTINCT_COUNTS).to_pylist()
    assert initial_estimates == {
        row["request_day"]: pytest.approx(row["n_request_ids"], rel=0.03)
        for row in exact_counts
    }
    append_rows(
        tmp_path,
        "model_requests",
        [(key, value, 1, k, ts) for key, value, _, k, ts in messages[::-3]],
    )
    assert estimate_distinct_counts() == initial_estimates


def test_moments_are_numerically_stable_with_large_mean_and_many_partitions(spark):
    matrix = np.random.default_rng(0).normal(size=(3000, 3)) * [1, 1, 0] + [1e9, 0, 0.1]
    df = spark.createDataFrame(
        matrix.tolist(), "a double, b double, constant double"
    ).repartition(11)
    moments = Moments.from_row(compute_grouped_moments(df, df.columns, lit(0)).first())
    assert moments.n == 3000 and moments.scatter[2, 2] == 0
    np.testing.assert_allclose(moments.scatter / 2999, np.cov(matrix.T), atol=1e-6)


def test_linear_fit_handles_collinear_and_constant_features(spark):
    x, noise = np.random.default_rng(0).normal(size=(2, 200))
    features = np.column_stack([x, 2 * x + 1, np.full(200, 5.0)])
    target = 3 * x + noise
    df = spark.createDataFrame(
        np.column_stack([features, target]).tolist(), ["a", "b", "c", "y"]
    )
    fit = with_linear_fit(compute_grouped_moments(df, df.columns, lit(0))).first()
    expected = predict_linear(least_squares(features, target), features)
    np.testing.assert_allclose(
        predict_linear(fit.coefficients, features), expected, atol=1e-9
    )
    assert fit.rmse == pytest.approx(np.sqrt(np.mean((expected - target) ** 2)))


def test_bootstrap_interval_is_close_to_normal_approximation(spark, data):
    squared_errors = run_sql(
        data,
        f"WITH {OUTCOMES_CTE} SELECT (prediction - strength) ** 2 FROM strength_pairs",
    )[0].to_numpy()
    rmse = math.sqrt(squared_errors.mean())
    std_error = squared_errors.std(ddof=1) / (2 * rmse * math.sqrt(len(squared_errors)))
    actual = quality.rmse_bootstrap_interval(spark, data).first()
    assert actual[:2] == (len(squared_errors), pytest.approx(rmse))
    assert actual[2:] == pytest.approx(
        (rmse - 1.96 * std_error, rmse + 1.96 * std_error), abs=0.75 * std_error
    )


def test_bootstrap_interval_handles_empty_input_and_constant_errors(spark, empty_data):
    assert quality.rmse_bootstrap_interval(spark, empty_data).collect() == [
        (0, None, None, None)
    ]
    df = spark.createDataFrame(
        [("a", 1.0, 3.0)], "id string, strength double, prediction double"
    )
    assert metrics.bootstrap_rmse_interval(df, "id", "strength").collect() == [
        (1, 2, 2, 2)
    ]
