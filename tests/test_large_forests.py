import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel

from castline.domain import concrete
from castline.operators.estimators import regression_forest
from castline.operators.fitting import count_trees, fit_regressor
from castline.sources import ensembles
from castline.sources.models import load_scorer, save_model
from tests.support import generate_concrete_tests


@pytest.fixture(autouse=True)
def every_forest_is_large(monkeypatch):
    monkeypatch.setattr(ensembles, "LARGE_FOREST_NODES", 0)


def fail_on_full_serialization(*_):
    raise AssertionError("the whole forest was serialised at once")


def test_per_tree_serialization_preserves_forest_and_predictions(spark, tmp_path):
    schema = ", ".join(f"{name} double" for name in concrete.VALUES)
    values = [tuple(map(float, test[1:])) for test in generate_concrete_tests(200)]
    train_df = spark.createDataFrame(values, schema)
    model = fit_regressor(
        train_df,
        concrete.FEATURES,
        "strength",
        regression_forest(numTrees=12, maxDepth=9),
        scaled=True,
    )
    path = save_model(
        spark,
        model,
        save_model(spark, PipelineModel(model.stages[:1]), f"{tmp_path}/model"),
    )

    fitted = model.stages[-1]
    loaded = PipelineModel.load(path).stages[-1]
    assert (
        loaded.toDebugString == fitted.toDebugString
        and loaded.featureImportances == fitted.featureImportances
    )
    assert loaded.extractParamMap() == fitted.extractParamMap()

    edge_cases = [(value,) * 9 for value in (None, math.nan, math.inf, -math.inf, 0.0)]
    input_df = spark.createDataFrame(values + edge_cases, schema)
    scorer = load_scorer(spark, path)
    assert isinstance(scorer.pipeline.stages[-1], ensembles.FlatForest)
    assert (scorer.version, count_trees(scorer.pipeline)) == (2, 12)
    actual, expected = (
        pipeline.transform(input_df).select("prediction").collect()
        for pipeline in (scorer.pipeline, model)
    )
    assert actual == expected
