"""Test the ML jobs on small tables with a known ground-truth function plus all edge-case rows.

Strength is cement / 5 + age / 6 - 45, and ln(1 + shares) is 5 + 3 kw_avg_avg, each with a little
noise. All rows are synthetic.
"""

import json
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from castline.domain import concrete, news
from castline.operators import estimators
from castline.plans import importance, scoring, specimens
from castline.streaming import request_monitors
from tests import odd_tables
from tests.support import (
    HEADER,
    read_complete_requests,
    index_by_partition_offset,
    class_of,
    load_clean_arrays,
    make_csv_lines,
    append_rows,
    least_squares,
    predict_linear,
    make_message,
    r_squared,
    generate_concrete_tests,
    make_request,
)

N_TESTS, N_ARTICLES = 500, 300
NEWS_NAMES = news.CSV_COLUMNS[1:-1]
SIGNAL_FEATURE_INDEX = NEWS_NAMES.index("kw_avg_avg")
N_VALID_EDGE_CASE_LINES = 9
# Topic partition holding the regular (non-edge-case) requests.
BY_THE_RULE = 9


def true_strength(features) -> float:
    return features[0] / 5 + features[7] / 6 - 45


def true_log_shares(features) -> float:
    return 5 + 3 * features[SIGNAL_FEATURE_INDEX]


def write_concrete(data_dir) -> list[str]:
    """Write the concrete test and CSV tables, and return requests for mixes that appear in neither."""
    invalid_tests = [
        (test_id + N_TESTS, *values)
        for test_id, *values in odd_tables.CONCRETE_TESTS
        if test_id >= 200
    ]
    tests = generate_concrete_tests(N_TESTS, seed=1, first_id=-50)
    append_rows(
        data_dir, "concrete_tests", [*tests, (1000, *tests[0][1:]), *invalid_tests]
    )
    lines = (
        ",".join(map(str, test[1:]))
        for test in generate_concrete_tests(N_TESTS, seed=2)
    )
    append_rows(
        data_dir,
        "concrete_csv",
        [*odd_tables.CONCRETE_CSV, *make_csv_lines(9, HEADER, *lines)],
    )
    return [
        make_request(f"id-{test[0]}", model, test[1:9])
        for test in generate_concrete_tests(60)
        for model in concrete.MODEL_NAMES
    ]


def write_news(data_dir) -> list[str]:
    """Write the news article and CSV tables, and return requests for articles that appear in neither."""
    rng = np.random.default_rng(0)

    def generate_articles(n: int) -> list[list]:
        rows = np.round(rng.uniform(size=(n, len(NEWS_NAMES))), 3)
        rows[:, 0] = 7
        return [
            ["url", *row, round(math.expm1(true_log_shares(row) + rng.normal(0, 0.1)))]
            for row in rows.tolist()
        ]

    stored = generate_articles(N_ARTICLES + 4)
    stored[0][2], stored[1][2], stored[2][-1], stored[3][-1], stored[4][0] = (
        None,
        math.nan,
        -1,
        None,
        None,
    )
    columns = {
        name.lower(): list(values)
        for name, values in zip(news.CSV_COLUMNS, zip(*stored))
    }
    pq.write_table(
        pa.table({"article_id": range(len(stored)), **columns}),
        data_dir / "news_articles.parquet",
    )
    lines = (
        " ,\t".join(map(str, row))
        for row in [news.CSV_COLUMNS, *stored[:4], *generate_articles(N_ARTICLES)]
    )
    append_rows(
        data_dir, "news_csv", [*odd_tables.NEWS_CSV, *make_csv_lines(9, *lines)]
    )
    payloads = [
        dict(zip(NEWS_NAMES, row[1:-1]))
        for row in [*stored[:2], *generate_articles(60)]
    ]
    return [
        json.dumps({"request_id": "news", "model": news.MODEL_NAME, "payload": payload})
        for payload in payloads
    ]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("rules")
    requests = enumerate([*write_concrete(data_dir), *write_news(data_dir)])
    append_rows(
        data_dir,
        "model_requests",
        [
            make_message(offset, value, partition=BY_THE_RULE)
            for offset, value in requests
        ],
    )
    append_rows(data_dir, "model_requests", odd_tables.MODEL_REQUESTS)
    return str(data_dir)


@pytest.fixture
def short_boosting(monkeypatch):
    """Use six boosting iterations with a high learning rate instead of the hundreds that tests marked slow run."""
    for name, preset in estimators.BOOSTING_PRESETS.items():
        monkeypatch.setitem(
            estimators.BOOSTING_PRESETS, name, partial(preset, maxIter=6, stepSize=0.4)
        )
    monkeypatch.setitem(
        estimators.REGRESSORS, "gbt", estimators.BOOSTING_PRESETS["shallow"]
    )


def assert_predictions_match_rule(ground_truth_fn, predictions) -> None:
    """Assert that (features, prediction) pairs for unseen rows are close to the ground truth."""
    expected, actual = zip(
        *(
            (ground_truth_fn(features), prediction)
            for features, prediction in predictions
        )
    )
    if isinstance(actual[0], str):
        assert (
            np.mean(
                [class_of(strength) == name for strength, name in zip(expected, actual)]
            )
            > 0.5
        )
    else:
        assert r_squared(expected, actual) > 0.75


def test_backfill_predictions_match_ground_truth(spark, tables):
    requests = read_complete_requests(tables, concrete.MODEL_NAMES)
    scores = index_by_partition_offset(scoring.batch_score_requests(spark, tables))
    assert scores.keys() == requests.keys()
    regular_keys = [key for key in requests if key[0] == BY_THE_RULE]
    for prediction_col in ("predicted_class", "predicted_strength"):
        assert_predictions_match_rule(
            true_strength,
            [
                (requests[key]["features"], scores[key][prediction_col])
                for key in regular_keys
            ],
        )


def test_news_scoring_is_accurate_and_includes_unlabeled_articles(spark, tables):
    rows = sorted(scoring.batch_score_news(spark, tables).collect())
    assert [row.article_id for row in rows] == list(range(2, N_ARTICLES + 4))
    assert [row.log_shares for row in rows[:2]] == [None, None]
    assert (
        r_squared(
            [row.log_shares for row in rows[2:]], [row.prediction for row in rows[2:]]
        )
        > 0.75
    )


def test_predicted_class_counts_exclude_non_finite_features(spark, tables):
    coefficients = least_squares(*load_clean_arrays(tables)[1:])
    requests = read_complete_requests(tables, [concrete.REGRESSOR_NAME]).values()
    finite_requests = [
        request for request in requests if np.isfinite(request["features"]).all()
    ]
    expected = sorted(
        (
            request["msg_ts"].date(),
            class_of(predict_linear(coefficients, request["features"])),
        )
        for request in finite_requests
    )
    rows = request_monitors.stream_predicted_class_counts(spark, tables).collect()
    assert (
        len(finite_requests) < len(requests)
        and sorted(row[:2] for row in rows for _ in range(row.n_requests)) == expected
    )


def test_age_curves_predict_untested_ages(spark, tables):
    ids, features, _ = load_clean_arrays(tables)
    mixes = dict(zip(ids, features[:, :7]))
    rows = scoring.strength_age_curve(spark, tables).collect()
    assert len(rows) == 5 * N_TESTS and sum(row.n_tests for row in rows) == N_TESTS + 1
    untested = [row for row in rows if row.measured_strength is None and row.age != 56]
    assert_predictions_match_rule(
        true_strength,
        [((*mixes[row.mix_id], row.age), row.prediction) for row in untested],
    )


def test_each_clean_test_is_split_and_rescored_once(spark, tables):
    ids = sorted(load_clean_arrays(tables)[0])
    assert (
        sorted(row.test_id for row in specimens.holdout_split(spark, tables).collect())
        == ids
    )
    rows = sorted(scoring.model_save_reload(spark, tables).collect())
    assert [row.test_id for row in rows] == ids
    assert all(
        (row.class_before, row.strength_before) == (row.class_after, row.strength_after)
        for row in rows
    )


def test_signal_features_rank_highest_in_importance(spark, tables):
    ranked = (
        importance.strength_feature_importance(spark, tables).orderBy("place").collect()
    )
    assert [row.feature for row in ranked[:2]] == ["cement", "age"]
    ranked = (
        importance.news_feature_importance(spark, tables).orderBy("place").collect()
    )
    assert ranked[0][:2] == ("kw_avg_avg", N_ARTICLES) and ranked[0].importance > 0.5
    assert (ranked[-1].feature, ranked[-1].importance) == ("timedelta", 0)
