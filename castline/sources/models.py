"""Model persistence. A model directory is a standard MLlib pipeline directory plus a version file."""

import json
import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLWriter
from pyspark.sql import SparkSession

from castline.sources import storage
from castline.sources.ensembles import is_large_forest, read_large_forest, write_forest

log = logging.getLogger(__name__)

# Written last, so it also marks a save as complete.
_VERSION_FILE = "_VERSION"
_NOTE_FILE = "_NOTE"
_PIPELINE_CLASS = "org.apache.spark.ml.PipelineModel"


@dataclass(frozen=True)
class SavedModel:
    pipeline: PipelineModel
    version: int


class _LargeModelWriter(MLWriter):
    """Writes a standard pipeline directory, serializing large forests one tree at a time."""

    def __init__(self, spark: SparkSession, pipeline: PipelineModel) -> None:
        super().__init__()
        self.session(spark)
        self._pipeline = pipeline

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        stages = self._pipeline.stages
        param_map = {"stageUids": [stage.uid for stage in stages]}
        DefaultParamsWriter.saveMetadata(
            self._pipeline, path, spark, {"class": _PIPELINE_CLASS}, param_map
        )
        for index, stage in enumerate(stages):
            stage_path = PipelineSharedReadWrite.getStagePath(
                stage.uid, index, len(stages), f"{path}/stages"
            )
            if is_large_forest(stage):
                write_forest(spark, stage, stage_path)
            else:
                stage.save(stage_path)


def has_large_forest(pipeline: PipelineModel) -> bool:
    return any(map(is_large_forest, pipeline.stages))


def stage_names(pipeline: PipelineModel) -> list[str]:
    return [type(stage).__name__ for stage in pipeline.stages]


def require_replaceable_model(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything other than a saved model, which usually means the path is wrong."""
    if unexpected := set(storage.entries(spark, path)) - {
        "metadata",
        "stages",
        _VERSION_FILE,
        _NOTE_FILE,
    }:
        raise FileExistsError(
            f"{path} is not a saved model and will not be replaced: it holds {min(unexpected)}"
        )


def save_model(
    spark: SparkSession,
    pipeline: PipelineModel,
    path: str,
    version: int | None = None,
    note: dict | None = None,
) -> str:
    """Save the pipeline and optional `note` metadata to `path`. `version` defaults to the stored version plus one."""
    require_replaceable_model(spark, path)
    version = version or _stored_version(spark, path) + 1
    writer = (
        _LargeModelWriter(spark, pipeline)
        if has_large_forest(pipeline)
        else pipeline.write()
    )
    writer.overwrite().save(path)
    if note:
        storage.write_text(spark, f"{path}/{_NOTE_FILE}", json.dumps(note))
    storage.write_text(spark, f"{path}/{_VERSION_FILE}", str(version))
    log.info("Saved model version %d to %s", version, path)
    return path


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load a model and log its stages. A pipeline saved without a version file is treated as version 1."""
    return _loaded(spark, PipelineModel.load(path), path)


def load_scorer(spark: SparkSession, path: str, many_rows: bool = False) -> SavedModel:
    """Load a model for scoring only. Large forests give the same predictions as with `load_model` in far less memory.

    With `many_rows`, every regression forest is loaded this way, as arrays are much faster to traverse than objects.
    """
    stage_paths = [
        f"{path}/stages/{name}"
        for name in storage.entries(spark, f"{path}/stages")
        if name[0].isdigit()
    ]
    forest = (
        read_large_forest(spark, stage_paths[-1], many_rows) if stage_paths else None
    )
    if forest is None:
        return load_model(spark, path)
    preceding_stages = [
        DefaultParamsReader.loadParamsInstance(stage_path, spark)
        for stage_path in stage_paths[:-1]
    ]
    return _loaded(spark, PipelineModel([*preceding_stages, forest]), path)


def _loaded(spark: SparkSession, pipeline: PipelineModel, path: str) -> SavedModel:
    model = SavedModel(pipeline, _stored_version(spark, path) or 1)
    log.info(
        "Loaded model version %d from %s: %s",
        model.version,
        path,
        " -> ".join(stage_names(model.pipeline)),
    )
    return model


def read_note(spark: SparkSession, path: str) -> dict:
    """Return the `note` metadata saved with a model, or an empty dict if there is none."""
    return json.loads(storage.read_text(spark, f"{path}/{_NOTE_FILE}") or "{}")


def _stored_version(spark: SparkSession, path: str) -> int:
    return int(storage.read_text(spark, f"{path}/{_VERSION_FILE}") or 0)


class Releases:
    """A versioned model registry for a single publisher and any number of running workers.

    Releases are immutable, so a worker never loads a partially overwritten model.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._loaded: SavedModel | None = None

    def publish(self, pipeline: PipelineModel, note: dict | None = None) -> int:
        """Publish the model and its `note` atomically, and return the new version."""
        version = self._newest_version() + 1
        save_model(self._spark, pipeline, f"{self._path}/{version}", version, note)
        self._loaded = SavedModel(pipeline, version)
        return version

    def newest(self) -> SavedModel | None:
        """Return the latest complete release, reloading from storage only when the version changes."""
        version = self._newest_version()
        if version and (self._loaded is None or self._loaded.version != version):
            self._loaded = load_model(self._spark, f"{self._path}/{version}")
        return self._loaded

    def note(self, version: int) -> dict:
        return read_note(self._spark, f"{self._path}/{version}")

    def _newest_version(self) -> int:
        versions = sorted(
            (
                int(name)
                for name in storage.entries(self._spark, self._path)
                if name.isdigit()
            ),
            reverse=True,
        )
        return next(
            (
                version
                for version in versions
                if _stored_version(self._spark, f"{self._path}/{version}")
            ),
            0,
        )
