import numpy as np
import pytest
from pyspark.ml import PipelineModel, regression
from pyspark.ml.feature import VectorAssembler

from castline.operators import bagging
from castline.operators.estimators import REGRESSORS, regression_forest
from castline.operators.fitting import (
    count_trees,
    fit_regressor,
    repartition_for_training,
)
from castline.operators.forest_draws import get_tree_iteration_order
from castline.sources import ensembles
from castline.sources.models import load_scorer, save_model
from castline.sources.shipping import ship_package
from tests.support import losing_the_executor

FEATURES = [*"abcde"]


@pytest.fixture
def every_fit_is_large(monkeypatch):
    monkeypatch.setattr(bagging, "MIN_DRAWS_FOR_BLOCKS", 1)


def make_training_data(spark, n_rows: int):
    """Generate continuous, sparse, low-cardinality, constant and large-offset features, the last with an extreme outlier."""
    rng = np.random.default_rng(0)
    continuous, sparse, noise = rng.normal(size=(3, n_rows))
    low_cardinality = rng.choice([-3.0, 7, 28, 365], n_rows, p=[0.3, 0.3, 0.39, 0.01])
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
            label.round(1),
        ]
    )
    return repartition_for_training(
        spark.createDataFrame(values.tolist(), [*FEATURES, "label"]), partitions=3
    )


def assemble_features(df, features=FEATURES):
    return VectorAssembler(
        inputCols=features, outputCol="features", handleInvalid="keep"
    ).transform(df)


def make_reference_estimator(estimator):
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    return regression.RandomForestRegressor(**params)


def describe_trees(model) -> tuple:
    return model.toDebugString.splitlines()[1:], model.featureImportances


def forbid_mllib_fallback(monkeypatch):
    monkeypatch.setattr(
        regression.RandomForestRegressor,
        "_fit",
        lambda *_: pytest.fail("shuffled every histogram"),
    )


def test_forest_on_large_table_matches_mllib_without_fallback(spark, monkeypatch):
    df = assemble_features(make_training_data(spark, 35_000))
    estimator = REGRESSORS["rf"](maxDepth=3)
    expected = describe_trees(make_reference_estimator(estimator).fit(df))
    forbid_mllib_fallback(monkeypatch)
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    assert describe_trees(estimator.fit(df)) == expected
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize(("n_rows", "stripe_rows"), [(2000, 2000), (2000, 1), (2, 2)])
def test_deep_trees_with_multiple_passes_per_level_match_mllib(
    spark, every_fit_is_large, monkeypatch, n_rows, stripe_rows
):
    df = assemble_features(make_training_data(spark, n_rows))
    estimator = REGRESSORS["rf"](numTrees=7, maxMemoryInMB=1)
    expected = describe_trees(make_reference_estimator(estimator).fit(df))
    forbid_mllib_fallback(monkeypatch)
    monkeypatch.setattr(bagging, "STRIPE_ROWS", stripe_rows)
    assert describe_trees(estimator.fit(df)) == expected


@pytest.mark.parametrize(
    ("features", "settings"),
    [
        (
            FEATURES,
            {"minInstancesPerNode": 20, "minInfoGain": 0.5, "maxBins": 256, "seed": -7},
        ),
        (FEATURES, {"featureSubsetStrategy": "all"}),
        (FEATURES, {"weightCol": "b"}),
        (["a"], {}),
        (["d"], {}),
    ],
)
def test_non_default_params_and_features_match_mllib(
    spark, every_fit_is_large, features, settings
):
    df = assemble_features(make_training_data(spark, 300), features)
    estimator = regression_forest(numTrees=3, maxDepth=3, **settings)
    assert describe_trees(estimator.fit(df)) == describe_trees(
        make_reference_estimator(estimator).fit(df)
    )


def test_pass_over_half_the_trees_is_balanced_across_tiles(spark):
    df = spark.createDataFrame([([1.0, 2.0],)], "cells array<double>").coalesce(1)
    ship_package(spark)
    tiles = regression_forest(numTrees=100)._tiles(df, [[0.5]], 1)
    active_tree_ids = set(get_tree_iteration_order(spark, range(100))[50:])
    trees_per_tile = tiles.map(
        lambda block: len(active_tree_ids & block.counts.keys())
    ).collect()
    assert sum(trees_per_tile) == 50 and max(trees_per_tile) - min(trees_per_tile) <= 1


def test_executor_loss_does_not_change_trees(spark, every_fit_is_large):
    df = assemble_features(make_training_data(spark, 300))
    estimator = regression_forest(numTrees=4, maxDepth=8)
    with losing_the_executor(spark, 2):
        model = estimator.fit(df)
    assert describe_trees(model) == describe_trees(
        make_reference_estimator(estimator).fit(df)
    )


@pytest.mark.parametrize(
    ("row", "refused"), [((None, 2.0), "features"), ((2.0, None), "labels")]
)
def test_rejects_null_features_and_labels(spark, every_fit_is_large, row, refused):
    df = spark.createDataFrame([(1.0, 1.0), row, (3.0, 3.0)], "a double, label double")
    with pytest.raises(Exception, match=f"{refused} must not be null"):
        regression_forest(numTrees=2).fit(assemble_features(df, ["a"]))


def test_large_forest_is_stored_as_arrays_and_saved_in_mllib_format(
    spark, every_fit_is_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(ensembles, "LARGE_FOREST_NODES", 0)
    df = make_training_data(spark, 300)
    estimator = regression_forest(numTrees=5)
    # Exclude the large-offset feature: its variance is not finite, so it cannot be scaled.
    scalable_features = FEATURES[:-1]
    model, expected = (
        fit_regressor(df, scalable_features, "label", regressor, True)
        for regressor in (estimator, make_reference_estimator(estimator))
    )
    assert (
        isinstance(model.stages[-1], ensembles.StoredForest) and count_trees(model) == 5
    )
    path = save_model(spark, model, f"{tmp_path}/model")
    assert describe_trees(PipelineModel.load(path).stages[-1]) == describe_trees(
        expected.stages[-1]
    )
    for pipeline in (model, load_scorer(spark, path).pipeline):
        assert pipeline.transform(df).collect() == expected.transform(df).collect()
