"""Fit MLlib pipelines on raw columns, so that a saved model includes all the preprocessing a worker needs."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, struct

from castline.functions.numeric import quoted
from castline.operators.columns import DataError
from castline.operators.labels import label_decoder, label_encoder
from castline.sources.storage import checkpoint_rows

# Tree training uses a few bytes of memory per row and tree, which limits the number of rows per task.
MAX_TASK_ROWS = 1_000_000
_ROWS_PER_CUBED_PARTITION = 200

_NO_ROWS_MESSAGE = "there are no usable rows to train on"


class NoRowsError(DataError):
    """Raised when there are no usable training rows."""


def default_partition_count(n_rows: int) -> int:
    """Return the default number of training partitions, based only on row count for reproducibility across clusters.

    Each tree training task shuffles statistics for every active node, regardless of its row count.
    Partition size therefore grows much faster than partition count, up to `MAX_TASK_ROWS`.
    """
    return math.ceil(
        max(n_rows / MAX_TASK_ROWS, math.cbrt(n_rows / _ROWS_PER_CUBED_PARTITION))
    )


def repartition_for_training(
    df: DataFrame, n_rows: int | None = None, partitions: int | None = None
) -> DataFrame:
    """Repartition `df` evenly and deterministically for iterative training.

    MLlib samples by partition and row position, so both are derived from row values rather than from
    the storage layout. Duplicate rows are counted first and then salted to spread them across partitions.
    Checkpointing allows a lost partition to be recovered without recomputing its lineage.
    """
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows == 0:
        raise NoRowsError(_NO_ROWS_MESSAGE)
    n_partitions = partitions or default_partition_count(n_rows)
    row_counts = (
        df.select(struct("*").alias("row"))
        .groupBy("row")
        .agg(count("*").alias("copies"))
    )
    salted = row_counts.withColumn(
        "share", expr(f"explode(sequence(0, least(copies, {n_partitions}) - 1))")
    )
    repartitioned = salted.repartition(
        n_partitions, "row", "share"
    ).sortWithinPartitions("row", "share")
    return checkpoint_rows(
        repartitioned.withColumn(
            "copy", expr(f"explode(sequence(share, copies - 1, {n_partitions}))")
        ).select("row.*")
    )


def require_non_empty(df: DataFrame) -> DataFrame:
    """Return `df` unchanged, or raise `NoRowsError` if it is empty. Intended for single-pass estimators."""
    if df.isEmpty():
        raise NoRowsError(_NO_ROWS_MESSAGE)
    return df


def fit_regressor(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    estimator: Estimator,
    scaled: bool = False,
) -> PipelineModel:
    """Fit a regression pipeline that adds `prediction` and treats missing feature values as NaN.

    If `scaled` is true, each feature is first divided by its standard deviation in `df`.
    """
    stages = [_build_assembler(features)]
    if scaled:
        stages.append(
            StandardScaler(
                inputCol="features", outputCol="scaled", withMean=False, withStd=True
            )
        )
    regressor = estimator.setLabelCol(target).setFeaturesCol(stages[-1].getOutputCol())
    return Pipeline(stages=[*stages, regressor]).fit(df)


def fit_classifier(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    classes: Sequence[str],
    estimator: Estimator,
) -> PipelineModel:
    """Fit a pipeline that adds `predicted_class` and a `probability` vector over `classes`, followed by the unknown class."""
    stages = [
        label_encoder(classes, target),
        _build_assembler(features),
        estimator,
        label_decoder(classes),
    ]
    return Pipeline(stages=stages).fit(df)


def input_columns(model: PipelineModel) -> list[str]:
    """Return the model's input feature columns, in order."""
    assembler = next(
        (stage for stage in model.stages if isinstance(stage, VectorAssembler)), None
    )
    if assembler is None:
        raise ValueError(
            "the model does not say which columns it reads: it has no VectorAssembler"
        )
    return [
        name[1:-1].replace("``", "`") if name.startswith("`") else name
        for name in assembler.getInputCols()
    ]


def count_trees(model: PipelineModel) -> int:
    """Return the number of trees in the model's forest or boosted ensemble, or 0 if it has neither."""
    return sum(getattr(stage, "getNumTrees", 0) for stage in model.stages)


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    if reserved_names := [
        name for name in features if name.lower() in ("features", "prediction")
    ]:
        raise DataError(
            f"a model adds a column named {reserved_names[0]} itself; rename that feature or leave it out"
        )
    # Quote names containing a dot, which MLlib would otherwise resolve as struct fields.
    input_cols = [
        quoted(name) if "." in name or "`" in name else name for name in features
    ]
    return VectorAssembler(
        inputCols=input_cols, outputCol="features", handleInvalid="keep"
    )
