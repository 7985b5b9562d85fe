from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from castline.domain.concrete import MODEL_NAMES, REGRESSOR_NAME
from castline.plans.quick_models import fit_strength_linear_model
from castline.sources.models import Releases
from castline.sources.stream_tables import SnapshotTable
from castline.streaming.retraining import Retrainer, RetrainingSchedule
from tests.support import (
    make_csv_text,
    generate_concrete_tests,
    read_rejected_files,
    write_rejected_files,
)


def test_releases_challenger_only_if_it_outperforms_serving_model(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def retrain(file_name, tests):
        (input_dir / file_name).write_text(make_csv_text(tests))
        retrainer = Retrainer(
            spark,
            str(input_dir),
            f"{tmp_path}/output",
            RetrainingSchedule(min_growth=0),
        )
        retrainer.job().run()
        return retrainer

    assert retrain("empty.csv", []).decisions().isEmpty()
    retrain("few.csv", generate_concrete_tests(25))
    retrainer = retrain("many.csv", generate_concrete_tests(900, seed=1))
    decisions = {
        (row.batch_id, row.model): row for row in retrainer.decisions().collect()
    }
    for name in MODEL_NAMES:
        first = decisions[1, name]
        second = decisions[2, name]
        assert (
            first.serving_loss,
            first.released_version,
            first.n_train + first.n_test,
        ) == (None, 1, 25)
        assert (
            second.challenger_loss < second.serving_loss
            and second.released_version == 2
        )
        assert second.n_train + second.n_test == 925

    # Strength is linear in this dataset, so no random forest will outperform the linear model.
    releases = Releases(spark, retrainer.releases_path(REGRESSOR_NAME))
    releases.publish(
        fit_strength_linear_model(spark.read.parquet(f"{tmp_path}/output/tests"))
    )
    retrain("more.csv", generate_concrete_tests(25, seed=2))
    last_decision = (
        retrainer.decisions()
        .filter(f"batch_id = 3 AND model = '{REGRESSOR_NAME}'")
        .first()
    )
    assert last_decision.released_version is None and releases.newest().version == 3


def test_ingests_every_batch_but_retrains_only_on_schedule(spark, tmp_path):
    rejected_files = write_rejected_files(tmp_path / "inbox")
    batches = [
        (100, RetrainingSchedule()),
        (6, RetrainingSchedule()),
        (6, RetrainingSchedule()),
        (1, RetrainingSchedule(max_wait=0)),
    ]
    for batch_index, (n_tests, schedule) in enumerate(batches):
        (tmp_path / "inbox" / f"{batch_index}.csv").write_text(
            make_csv_text(generate_concrete_tests(n_tests, seed=batch_index))
        )
        retrainer = Retrainer(
            spark,
            f"{tmp_path}/inbox",
            f"{tmp_path}/output",
            schedule,
            numTrees=1,
            maxDepth=1,
        )
        retrainer.job().run()
    training_runs = {
        (row.batch_id, row.n_train + row.n_test)
        for row in retrainer.decisions().collect()
    }
    assert training_runs == {(0, 100), (2, 112), (3, 113)}
    assert read_rejected_files(spark, tmp_path / "output") == rejected_files


def test_release_is_recorded_when_retrainer_crashes_after_publishing(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "tests.csv").write_text(
        make_csv_text(generate_concrete_tests(50))
    )

    def make_retrainer() -> Retrainer:
        return Retrainer(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/output", numTrees=1, maxDepth=1
        )

    with patch.object(
        SnapshotTable, "update", side_effect=OSError("lost")
    ), pytest.raises(StreamingQueryException):
        make_retrainer().job().run()
    make_retrainer().job().run()
    decisions = (
        make_retrainer()
        .decisions()
        .select("model", "serving_loss", "released_version")
        .collect()
    )
    assert sorted(decisions) == [(name, None, 1) for name in MODEL_NAMES]
