import math

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from castline.operators.metrics import compute_regression_metrics
from castline.plans import articles, importance
from tests.support import load_clean_arrays, least_squares, predict_linear, r_squared


def compute_expected_holdout_metrics(data_dir, fold):
    ids, features, strengths = load_clean_arrays(data_dir)
    test_mask = ids % 5 == fold
    predicted = predict_linear(
        least_squares(features[~test_mask], strengths[~test_mask]), features[test_mask]
    )
    rmse = math.sqrt(np.mean((predicted - strengths[test_mask]) ** 2))
    return pytest.approx(
        (
            (~test_mask).sum(),
            test_mask.sum(),
            rmse,
            r_squared(strengths[test_mask], predicted),
        )
    )


def test_permutation_importance_ranks_age_and_cement_highest(spark, data):
    ids, _, strengths = load_clean_arrays(data)
    rows = sorted(
        importance.strength_feature_importance(spark, data).collect(),
        key=lambda row: -row.shuffled_rmse,
    )
    assert [row.place for row in rows] == list(range(1, 9))
    assert {row.feature for row in rows[:2]} == {"age", "cement"}
    ((n_test, base_rmse),) = {(row.n_test, row.base_rmse) for row in rows}
    assert (
        n_test == (ids % 5 == 0).sum()
        and base_rmse < 0.55 * strengths[ids % 5 == 0].std()
    )


@pytest.mark.slow
def test_most_correlated_news_feature_ranks_in_top_three(spark, data):
    rows = importance.news_feature_importance(spark, data).orderBy("place").collect()
    assert len(rows) == 59 and sum(row.importance for row in rows) == pytest.approx(1)
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.feature))
    target_correlations = (
        articles.news_feature_correlation(spark, data)
        .filter("column_b = 'log_shares'")
        .dropna()
        .collect()
    )
    assert max(target_correlations, key=lambda row: abs(row.correlation)).column_a in [
        row.feature for row in rows[:3]
    ]
