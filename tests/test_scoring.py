import math
import shutil
from collections import defaultdict

import numpy as np
import pytest

from castline.domain import concrete
from castline.operators.columns import DataError
from castline.plans import scoring
from castline.plans.quick_models import fit_strength_linear_model
from castline.plans.specimens import load_clean_tests
from castline.sources.tables import table_path
from tests.support import (
    read_complete_requests,
    assert_accurate_predictions,
    index_by_partition_offset,
    class_of,
    load_clean_arrays,
    append_rows,
    r_squared,
    read_stored_rows,
)


def test_backfill_scores_every_complete_request_with_both_models(spark, data):
    requests = read_complete_requests(data, concrete.MODEL_NAMES)
    rows = index_by_partition_offset(scoring.batch_score_requests(spark, data))
    assert {key: row.request_id for key, row in rows.items()} == {
        k: r["request_id"] for k, r in requests.items()
    }
    assert all(
        row.agrees == (class_of(row.predicted_strength) == row.predicted_class)
        for row in rows.values()
    )
    assert_accurate_predictions(
        data,
        [(requests[key]["features"], row.predicted_class) for key, row in rows.items()],
    )
    assert_accurate_predictions(
        data,
        [
            (requests[key]["features"], row.predicted_strength)
            for key, row in rows.items()
        ],
    )


def test_backfill_rerun_overwrites_previous_output(spark, odd_data, tmp_path):
    scoring.batch_score_requests(spark, odd_data, str(tmp_path))
    rows = index_by_partition_offset(
        scoring.batch_score_requests(spark, odd_data, str(tmp_path))
    )
    assert rows.keys() == read_complete_requests(odd_data, concrete.MODEL_NAMES).keys()


def test_scores_labeled_and_unlabeled_articles(spark, data):
    rows = scoring.batch_score_news(spark, data).collect()
    valid_articles = [
        a
        for a in read_stored_rows(data, "news_articles")
        if np.isfinite(np.array([*a.values()][2:-1], dtype=float)).all()
    ]
    assert sorted(row.article_id for row in rows) == sorted(
        article["article_id"] for article in valid_articles
    )
    assert all(
        row.predicted_shares == pytest.approx(math.expm1(row.prediction))
        for row in rows
    )
    labeled_rows = [row for row in rows if row.log_shares is not None]
    assert len(labeled_rows) < len(rows)
    assert (
        r_squared(
            [row.log_shares for row in labeled_rows],
            [row.prediction for row in labeled_rows],
        )
        > 0.25
    )


def test_news_csv_columns_are_read_by_position_regardless_of_header(
    spark, tiny_data, tmp_path
):
    lines = [tuple(line.values()) for line in read_stored_rows(tiny_data, "news_csv")]
    append_rows(
        tmp_path,
        "news_csv",
        [
            (*line_key, "a, a" if "timedelta" in text else text)
            for *line_key, text in lines
        ],
    )
    shutil.copy(table_path(tiny_data, "news_articles"), tmp_path)
    scores = scoring.batch_score_news(spark, str(tmp_path)).collect()
    assert sorted(scores) == sorted(
        scoring.batch_score_news(spark, tiny_data).collect()
    )


def test_save_and_reload_preserves_predictions(spark, data, caplog):
    caplog.set_level("INFO", "castline")
    rows = scoring.model_save_reload(spark, data).collect()
    assert sorted(row.test_id for row in rows) == sorted(load_clean_arrays(data)[0])
    assert all(
        (row.class_before, row.strength_before) == (row.class_after, row.strength_after)
        for row in rows
    )
    assert np.mean([row.class_after == row.concrete_class for row in rows]) > 0.25
    assert (
        r_squared([row.strength for row in rows], [row.strength_after for row in rows])
        > 0.7
    )
    assert (
        "StringIndexerModel -> VectorAssembler -> RandomForestClassificationModel -> IndexToString"
        in caplog.text
    )


def test_age_curves_cover_every_mix(spark, data):
    tests_by_mix = defaultdict(list)
    for test_id, features, strength in zip(*load_clean_arrays(data)):
        tests_by_mix[tuple(features[:7])].append((test_id, features[7], strength))
    expected = {}
    for tests in tests_by_mix.values():
        for age in scoring.STANDARD_AGES:
            measured = [strength for _, test_age, strength in tests if test_age == age]
            expected[min(tests)[0], age] = (
                len(measured),
                pytest.approx(np.mean(measured)) if measured else None,
            )
    rows = scoring.strength_age_curve(spark, data).collect()
    assert (
        len(rows) == len(expected) and {row[:2]: row[2:4] for row in rows} == expected
    )
    labeled_rows = [row for row in rows if row.n_tests]
    assert (
        r_squared(
            [row.measured_strength for row in labeled_rows],
            [row.prediction for row in labeled_rows],
        )
        > 0.7
    )
    assert sum(row.prediction for row in rows if row.age == 28) > sum(
        row.prediction for row in rows if row.age == 3
    )


def test_scoring_error_lists_missing_columns(spark, tiny_data):
    tests_df = load_clean_tests(spark, tiny_data)
    with pytest.raises(DataError, match="missing: water, age"):
        scoring.with_prediction(
            tests_df.drop("age", "water"), fit_strength_linear_model(tests_df)
        )
