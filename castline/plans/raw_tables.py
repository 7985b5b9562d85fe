"""Regression on a raw table: fit on every complete row, then score all rows and list their invalid columns.

Unlike `castline.plans.learning`, there is no holdout set and nothing is inferred from the data. The caller specifies
which columns to exclude, so invalid values can never remove a feature or change the model type.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from castline.domain import concrete
from castline.functions.numeric import all_not_null, quoted
from castline.operators.columns import (
    DataError,
    to_finite_double,
    bad_columns,
    require_columns,
)
from castline.operators.estimators import REGRESSORS, create_estimator
from castline.operators.fitting import (
    NoRowsError,
    fit_regressor,
    require_non_empty,
    repartition_for_training,
)
from castline.plans.ingest import (
    parse_concrete_cells,
    validate_concrete_headers,
    get_rejected_files,
)
from castline.plans.scoring import score_table
from castline.sources.csv_files import read_csv_files
from castline.sources.models import require_replaceable_model, save_model
from castline.sources.storage import create_scratch_folder, staged
from castline.sources.tables import replace_table, table_path

log = logging.getLogger(__name__)

# Alias the target to a fixed name so it cannot collide with a pipeline column such as `prediction`.
_LABEL_COLUMN = "_actual"


def fit_table(
    df: DataFrame,
    target: str,
    ignored_columns: Sequence[str],
    kind: str,
    model_path: str,
    partitions: int | None = None,
    **estimator_params,
) -> dict:
    """Fit a regressor for `target` on all other columns except `ignored_columns`, overwriting any saved model.

    Columns may be typed or strings. Rows with a value that is not a finite number are dropped; raises `NoRowsError`
    if none remain. Returns a report of the features and dropped rows, which is also saved as the model's note.
    """
    require_columns(df.columns, [target, *ignored_columns])
    features = [name for name in df.columns if name not in (target, *ignored_columns)]
    if not features:
        raise DataError("no column is left to learn from")
    estimator = create_estimator(kind, REGRESSORS, **estimator_params)
    require_replaceable_model(df.sparkSession, model_path)

    numeric_columns = [
        *(to_finite_double(df, name).alias(name) for name in features),
        to_finite_double(df, target).alias(_LABEL_COLUMN),
    ]
    with staged(df.select(numeric_columns), "numbers") as numeric_df:
        is_complete = all_not_null(numeric_df.columns)
        null_counts = (count_if(isnull(quoted(name))) for name in numeric_df.columns)
        n_rows, n_complete, *n_invalid = numeric_df.agg(
            count("*"), count_if(is_complete), *null_counts
        ).first()
        report = {
            "kind": kind,
            "target": target,
            "features": features,
            "n_rows": n_rows,
            "n_dropped": n_rows - n_complete,
            "bad_cells": {
                name: n for name, n in zip([*features, target], n_invalid) if n
            },
        }
        log.info("Fitting a table: %s", report)
        complete_df = numeric_df.filter(is_complete)
        is_linear = isinstance(estimator, LinearRegression)
        train_df = (
            require_non_empty(complete_df)
            if is_linear
            else repartition_for_training(complete_df, n_complete, partitions)
        )
        model = fit_regressor(train_df, features, _LABEL_COLUMN, estimator)
    save_model(df.sparkSession, model, model_path, note=report)
    return report


def train_and_score_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a least-squares model of strength on the raw concrete CSV data and score every row.

    Writes `model`, `scores` and `refused_files` under `output_dir`. Files without strength values are still scored.
    If no row is complete, all predictions are null and any existing model is left unchanged.
    """
    output_dir = output_dir or create_scratch_folder(spark, "table")
    target = concrete.HEADER_NAMES["strength"]
    files = read_csv_files(spark, table_path(data_dir, "concrete_csv"))
    layouts = validate_concrete_headers(
        files, require_any=False, require_strength=False
    )
    replace_table(get_rejected_files(layouts), f"{output_dir}/refused_files")
    raw_df = parse_concrete_cells(files, layouts)
    try:
        fit_table(raw_df, target, ["file_id", "line_no"], "lr", f"{output_dir}/model")
    except NoRowsError as error:
        log.warning("Nothing is predicted: %s", error)
        validated_df = raw_df.withColumn(
            "bad_columns", bad_columns(raw_df, list(concrete.HEADER_NAMES.values()))
        )
        scores_df = replace_table(
            validated_df.withColumn("prediction", lit(None).cast("double")),
            f"{output_dir}/scores",
        )
    else:
        scores_df = score_table(
            raw_df, f"{output_dir}/model", f"{output_dir}/scores", list_bad_cells=True
        )
    return scores_df.select(
        "file_id",
        "line_no",
        "bad_columns",
        to_finite_double(scores_df, target).alias("strength"),
        "prediction",
    )
