"""Test that jobs return the same rows when executor data is lost mid-run."""

import time

import pytest

from castline.plans import importance, quality, scoring
from castline.streaming import reply_monitors
from tests.support import assert_same_rows, losing_the_executor


@pytest.mark.parametrize(
    "job",
    [
        importance.strength_feature_importance,
        scoring.strength_age_curve,
        quality.strength_safety_margins,
        reply_monitors.stream_daily_error,
    ],
)
def test_results_are_unchanged_after_partition_loss(spark, tiny_data, job):
    start_time = time.monotonic()
    expected = job(spark, tiny_data).toArrow()
    with losing_the_executor(spark, min((time.monotonic() - start_time) / 6, 0.6)):
        actual = job(spark, tiny_data).toArrow()
    assert_same_rows(actual, expected)
