import gc

import numpy as np
import pytest
from pyspark.ml import regression
from pyspark.ml.feature import VectorAssembler
from castline.operators.estimators import BOOSTING_PRESETS
from castline.operators.fitting import repartition_for_training
from tests.support import losing_the_executor


@pytest.fixture(scope="module")
def examples(spark):
    def make_training_data(n_rows: int):
        """Generate continuous, sparse, low-cardinality, constant and large-offset features, the last with an extreme outlier."""
        rng = np.random.default_rng(0)
        continuous, sparse, noise = rng.normal(size=(3, n_rows))
        low_cardinality = rng.choice(
            [-3.0, 7, 28, 365], n_rows, p=[0.3, 0.3, 0.39, 0.01]
        )
        label = (
            10 * np.sin(continuous)
            + low_cardinality / 9
            + 3 * np.maximum(sparse, 0)
            + noise
        )
        large_offset = np.append(1e9 + noise[:-1].round(2), 1e300)
        values = np.column_stack(
            [
                continuous,
                np.maximum(sparse, 0),
                low_cardinality,
                np.ones(n_rows),
                large_offset,
                label,
            ]
        )
        df = repartition_for_training(
            spark.createDataFrame(values.tolist(), [*"abcde", "label"]), partitions=3
        )
        return VectorAssembler(inputCols=[*"abcde"], outputCol="features").transform(df)

    return make_training_data


def fit_reference_model(estimator, df):
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    return regression.GBTRegressor(**params).fit(df)


def describe_trees(model) -> list[str]:
    return model.toDebugString.splitlines()[1:]


@pytest.mark.parametrize(
    "settings",
    [
        {
            "minInstancesPerNode": 20,
            "minInfoGain": 0.5,
            "subsamplingRate": 1.0,
            "seed": -7,
        },
        {"lossType": "absolute"},
        {"featureSubsetStrategy": "sqrt"},
        {"weightCol": "b"},
    ],
)
def test_non_default_params_match_mllib(examples, settings):
    df = examples(300)
    estimator = BOOSTING_PRESETS["shallow"](maxIter=2, **settings)
    assert describe_trees(estimator.fit(df)) == describe_trees(
        fit_reference_model(estimator, df)
    )


def test_executor_loss_does_not_change_trees(spark, examples):
    df = examples(300)
    estimator = BOOSTING_PRESETS["shallow"](maxIter=8)
    with losing_the_executor(spark, 2):
        model = estimator.fit(df)
    assert describe_trees(model) == describe_trees(fit_reference_model(estimator, df))


def test_split_thresholds_match_mllib_without_per_feature_fits(examples, monkeypatch):
    df = examples(30_000)
    estimator = BOOSTING_PRESETS["deep"](maxIter=2)
    monkeypatch.setattr(
        regression.DecisionTreeRegressor,
        "_fit",
        lambda *_: pytest.fail("grew a tree to find cuts"),
    )
    assert describe_trees(estimator.fit(df)) == describe_trees(
        fit_reference_model(estimator, df)
    )
