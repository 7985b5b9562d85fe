"""Fast-training models for the serving and scoring jobs that read from tables."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from castline.domain import concrete
from castline.operators.estimators import (
    REGRESSORS,
    compact_classifier,
    compact_regressor,
)
from castline.operators.fitting import (
    fit_classifier,
    fit_regressor,
    require_non_empty,
    repartition_for_training,
)
from castline.operators.labels import class_counts


def class_forest(tests: DataFrame, **settings) -> PipelineModel:
    """Fit a random forest on cleaned concrete tests to predict the strength class."""
    return fit_class_forest(
        repartition_for_training(tests.select(*concrete.VALUES)), **settings
    )


def strength_forest(tests: DataFrame, **settings) -> PipelineModel:
    """Fit a random forest on cleaned concrete tests to predict strength."""
    return fit_strength_forest(
        repartition_for_training(tests.select(*concrete.VALUES)), **settings
    )


def fit_class_forest(training: DataFrame, **settings) -> PipelineModel:
    """Fit the `class_forest` model on `repartition_for_training` output, which other estimators can reuse."""
    training = concrete.with_strength_class(training)
    classes = list(class_counts(training, "concrete_class"))
    return fit_classifier(
        training,
        concrete.FEATURES,
        "concrete_class",
        classes,
        compact_classifier(**settings),
    )


def fit_strength_forest(training: DataFrame, **settings) -> PipelineModel:
    """Fit the `strength_forest` model on `repartition_for_training` output, which other estimators can reuse."""
    return fit_regressor(
        training, concrete.FEATURES, "strength", compact_regressor(**settings)
    )


def fit_strength_linear_model(tests: DataFrame) -> PipelineModel:
    """Fit a least-squares linear regression on cleaned concrete tests to predict strength."""
    return fit_regressor(
        require_non_empty(tests), concrete.FEATURES, "strength", REGRESSORS["lr"]()
    )


def fit_log_shares_forest(examples_df: DataFrame, features: list[str]) -> PipelineModel:
    """Fit a feature scaler and a random forest to predict `log_shares`."""
    training_df = repartition_for_training(examples_df.select(*features, "log_shares"))
    return fit_regressor(
        training_df, features, "log_shares", compact_regressor(), scaled=True
    )
