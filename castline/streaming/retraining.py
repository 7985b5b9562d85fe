"""Retrain the random forests as concrete test files arrive, and release those that outperform the serving models."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if

from castline.domain import concrete
from castline.functions.draws import is_holdout
from castline.operators.fitting import repartition_for_training
from castline.operators.metrics import (
    compute_classification_metrics,
    compute_regression_metrics,
)
from castline.plans.ingest import ingest_concrete_batch
from castline.plans.quick_models import fit_class_forest, fit_strength_forest
from castline.session import run_concurrently
from castline.sources.csv_files import CsvFiles, watch_csv_files
from castline.sources.models import Releases
from castline.sources.stream_tables import SnapshotTable
from castline.sources.tables import (
    is_write_complete,
    create_small_dataframe,
    write_batch_once,
)
from castline.streaming.running import MONITOR_INTERVAL, StreamJob

log = logging.getLogger(__name__)

_DECISIONS_SCHEMA = (
    "batch_id bigint, model string, n_train bigint, n_test bigint, "
    "challenger_loss double, serving_loss double, released_version int"
)
_TRAINING_STATE_SCHEMA = (
    "n_train bigint, n_test bigint, n_trained bigint, trained_at double"
)


@dataclass(frozen=True)
class RetrainingSchedule:
    """Controls when to ingest files (every `interval` seconds) and when to retrain.

    Training reads the full history, so new records trigger it only once the dataset has grown by the fraction
    `min_growth` (keeping total work linear in the data) or `max_wait` seconds have passed since the last training.
    """

    interval: float = MONITOR_INTERVAL
    min_growth: float = 0.1
    max_wait: float = 86_400.0

    def is_due(self, n_tests: int, n_trained: int, trained_at: float) -> bool:
        has_grown = n_tests >= (1 + self.min_growth) * n_trained
        return n_tests > n_trained and (
            has_grown or time.time() >= trained_at + self.max_wait
        )


@dataclass(frozen=True)
class _ChallengerSpec:
    """The training function and holdout loss function for a challenger model."""

    train: Callable[..., PipelineModel]
    loss: Callable[[DataFrame], float]


_CHALLENGER_SPECS = {
    concrete.CLASSIFIER_NAME: _ChallengerSpec(
        fit_class_forest,
        lambda scored_df: 1
        - compute_classification_metrics(scored_df, "concrete_class")
        .first()
        .weighted_f1,
    ),
    concrete.REGRESSOR_NAME: _ChallengerSpec(
        fit_strength_forest,
        lambda scored_df: compute_regression_metrics(scored_df, "strength")
        .first()
        .rmse,
    ),
}


class Retrainer:
    """Watches `source` for concrete CSV files and writes test records, rejects, releases and decisions under `output`.

    The holdout split hashes each record's values, so it is stable and keeps duplicates together. Neither the
    serving model nor the challenger is therefore trained on the rows used to compare them. Workers started with
    `follow_releases` on `releases_path` load a new release on their next batch. The forests are
    small unless overridden by `model_params` such as `numTrees`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        schedule: RetrainingSchedule = RetrainingSchedule(),
        **model_params,
    ) -> None:
        self._spark = spark
        self._source = source
        self._output = output
        self._schedule = schedule
        self._settings = model_params
        self._tally = SnapshotTable(spark, f"{output}/tally", _TRAINING_STATE_SCHEMA)
        self._releases = {
            name: Releases(spark, self.releases_path(name))
            for name in _CHALLENGER_SPECS
        }

    def releases_path(self, model_name: str) -> str:
        return f"{self._output}/releases/{model_name}"

    def job(self) -> StreamJob:
        writer = watch_csv_files(self._spark, self._source, self._take_in)
        return StreamJob(
            self._spark,
            writer,
            f"{self._output}/progress",
            interval=self._schedule.interval,
        )

    def decisions(self) -> DataFrame:
        """Return one row per challenger with both losses and its release version (null if not released)."""
        return self._spark.read.schema(_DECISIONS_SCHEMA).parquet(
            f"{self._output}/decisions", recursiveFileLookup=True
        )

    def _take_in(self, files: CsvFiles, batch_id: int) -> None:
        spark = self._spark
        decisions_path = f"{self._output}/decisions/{batch_id}"
        if is_write_complete(spark, decisions_path):
            return
        batch_path = f"{self._output}/tests/batch={batch_id}"
        write_batch_once(
            ingest_concrete_batch(files, self._output, batch_id).select(
                *concrete.VALUES
            ),
            batch_path,
        )
        n_new_train, n_new_test = (
            spark.read.parquet(batch_path)
            .agg(count_if(~_is_holdout()), count_if(_is_holdout()))
            .first()
        )
        n_train, n_test, n_trained, trained_at = self._tally.read(
            before=batch_id
        ).first() or (0, 0, 0, 0.0)
        split_sizes = {"n_train": n_train + n_new_train, "n_test": n_test + n_new_test}

        decisions = []
        if all(split_sizes.values()) and self._schedule.is_due(
            sum(split_sizes.values()), n_trained, trained_at
        ):
            decisions = self._retrain({"batch_id": batch_id, **split_sizes})
            n_trained = sum(split_sizes.values())
            trained_at = time.time()
        state_df = create_small_dataframe(
            spark,
            [{**split_sizes, "n_trained": n_trained, "trained_at": trained_at}],
            _TRAINING_STATE_SCHEMA,
        )
        self._tally.update(batch_id, lambda _: state_df)
        write_batch_once(
            create_small_dataframe(spark, decisions, _DECISIONS_SCHEMA), decisions_path
        )

    def _retrain(self, batch_info: dict) -> list[dict]:
        history_df = self._spark.read.parquet(f"{self._output}/tests").select(
            *concrete.VALUES
        )
        train_df = repartition_for_training(
            history_df.filter(~_is_holdout()), batch_info["n_train"]
        )
        test_df = concrete.with_strength_class(history_df.filter(_is_holdout()))
        return run_concurrently(
            self._spark,
            [
                partial(self._challenge, name, train_df, test_df, batch_info)
                for name in _CHALLENGER_SPECS
            ],
        )

    def _challenge(
        self, model_name: str, train_df: DataFrame, test_df: DataFrame, batch_info: dict
    ) -> dict:
        spec = _CHALLENGER_SPECS[model_name]
        releases = self._releases[model_name]
        serving = releases.newest()
        # Each release stores its decision, so a replayed batch reuses it instead of challenging its own model.
        if (
            serving
            and (decision := releases.note(serving.version)).items()
            >= batch_info.items()
        ):
            return {**decision, "released_version": serving.version}
        challenger = spec.train(train_df, **self._settings)
        loss = spec.loss(challenger.transform(test_df))
        serving_loss = (
            spec.loss(serving.pipeline.transform(test_df)) if serving else None
        )
        decision = {
            **batch_info,
            "model": model_name,
            "challenger_loss": loss,
            "serving_loss": serving_loss,
        }
        version = (
            releases.publish(challenger, decision)
            if serving is None or loss < serving_loss
            else None
        )
        log.info(
            "%s: challenger's loss %s, serving loss %s, released as %s",
            model_name,
            loss,
            serving_loss,
            version,
        )
        return {**decision, "released_version": version}


def _is_holdout() -> Column:
    return is_holdout(*concrete.VALUES)
