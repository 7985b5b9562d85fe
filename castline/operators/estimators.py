"""Estimator factories with default hyperparameters. Each call returns a new estimator with any overrides applied."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.regression import LinearRegression

from castline.functions.draws import SEED
from castline.operators.bagging import RandomForestRegressor
from castline.operators.boosting import GBTRegressor

# Caching node ids avoids traversing every tree from the root at each level, and does not affect the fitted trees.
_FOREST_DEFAULTS = {"seed": SEED, "maxBins": 32, "cacheNodeIds": True}

classification_forest = partial(RandomForestClassifier, **_FOREST_DEFAULTS)
regression_forest = partial(RandomForestRegressor, **_FOREST_DEFAULTS)
_gbt_regressor = partial(
    GBTRegressor, lossType="squared", subsamplingRate=0.8, seed=SEED
)

BOOSTING_PRESETS = {
    "deep": partial(_gbt_regressor, maxIter=200, maxDepth=6, stepSize=0.05, maxBins=32),
    "shallow": partial(
        _gbt_regressor, maxIter=400, maxDepth=4, stepSize=0.03, maxBins=64
    ),
}

CLASSIFIERS = {
    "rf": partial(classification_forest, numTrees=100, maxDepth=10),
    "lr": partial(LogisticRegression, family="multinomial", maxIter=200, regParam=0.0),
}

REGRESSORS = {
    "rf": partial(regression_forest, numTrees=300, maxDepth=12, subsamplingRate=0.8),
    # The tolerance applies only when collinear features rule out the closed-form solution.
    "lr": partial(LinearRegression, maxIter=200, regParam=0.0, tol=1e-14),
    "gbt": BOOSTING_PRESETS["shallow"],
}

popularity_forest = partial(regression_forest, numTrees=100, maxDepth=10)

# Smaller models for jobs that retrain while running or send a model with every micro-batch.
compact_classifier = partial(classification_forest, numTrees=24, maxDepth=8)
compact_regressor = partial(regression_forest, numTrees=24, maxDepth=8)


class SettingError(ValueError):
    """Raised for an unknown model kind or parameter."""


def create_estimator(
    kind: str, factories: Mapping[str, Callable[..., Estimator]], **params
) -> Estimator:
    if kind not in factories:
        raise SettingError(
            f"unknown model kind {kind!r}; choose from {', '.join(factories)}"
        )
    if unknown_params := [
        name for name in params if not factories[kind]().hasParam(name)
    ]:
        raise SettingError(
            f"model kind {kind!r} has no parameter {', '.join(unknown_params)}"
        )
    return factories[kind](**params)
