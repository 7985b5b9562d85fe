import json
import math
import os
import threading
import time
from dataclasses import dataclass, field, replace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from castline.domain.concrete import REGRESSOR_NAME
from castline.plans.quick_models import fit_strength_linear_model
from castline.plans.specimens import load_clean_tests
from castline.sources.storage import TempFolderRegistry
from castline.sources.topics import FolderTopic
from castline.streaming.running import run_with_restarts
from tests.support import append_rows, make_message


@dataclass(frozen=True)
class FailingTopic(FolderTopic):
    """Topic that writes each batch, then raises the next error in `faults`, if any, to simulate a crash before commit."""

    faults: list = field(default_factory=list)

    def append(self, messages, batch_name):
        super().append(messages, batch_name)
        if self.faults:
            raise self.faults.pop()


@pytest.fixture(scope="module")
def models(spark, tiny_data):
    """Return a baseline model and a model whose predictions are 1000 MPa higher."""
    tests_df = load_clean_tests(spark, tiny_data)
    return fit_strength_linear_model(tests_df), fit_strength_linear_model(
        tests_df.withColumn("strength", col("strength") + 1000)
    )


@pytest.fixture
def send(tmp_path):
    offsets = iter(range(10_000))
    return lambda *values: append_rows(
        tmp_path,
        "model_requests",
        [make_message(next(offsets), value) for value in values],
    )


def wait_until(condition, timeout_seconds=90):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.1)


def test_retries_failed_restarts_but_not_initial_start():
    failing_query = Mock(
        lastProgress=None,
        **{"awaitTermination.side_effect": OSError("storage is down")},
    )
    start_query = Mock(
        side_effect=[
            failing_query,
            OSError("still down"),
            OSError("still down"),
            Mock(),
        ]
    )
    assert run_with_restarts(start_query, first_pause=0) == 3
    with pytest.raises(OSError, match="for good"):
        run_with_restarts(
            Mock(side_effect=[failing_query, *[OSError("down for good")] * 2]),
            max_failures=3,
            first_pause=0,
        )
    with pytest.raises(FileNotFoundError):
        run_with_restarts(
            Mock(side_effect=[FileNotFoundError("no such model"), Mock()]),
            first_pause=0,
        )
