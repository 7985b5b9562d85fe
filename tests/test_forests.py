from collections import Counter

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, spark_partition_id, when

from castline.domain import concrete
from castline.operators.estimators import regression_forest
from castline.operators.fitting import (
    fit_regressor,
    default_partition_count,
    repartition_for_training,
)
from castline.plans.specimens import load_clean_tests

SETTINGS = {"numTrees": 45, "maxDepth": 4, "subsamplingRate": 0.8}


@pytest.fixture(scope="module")
def training(spark, tiny_data):
    return repartition_for_training(
        concrete.with_strength_class(load_clean_tests(spark, tiny_data))
    )


@pytest.mark.parametrize(
    ("n_rows", "partitions"), [(1, 1), (20_000, 5), (7_000_000, 33), (10**10, 10_000)]
)
def test_default_partition_count_scales_with_row_count(n_rows, partitions):
    assert default_partition_count(n_rows) == partitions


def test_repartitioning_is_deterministic_and_balanced_despite_duplicates(spark):
    def collect_partition_assignments(df):
        skewed_df = df.select(when(col("id") < 2000, col("id")).alias("x"))
        return (
            repartition_for_training(skewed_df, partitions=12)
            .select("x", spark_partition_id())
            .collect()
        )

    rows = collect_partition_assignments(spark.range(0, 3000, 1, 2))
    assert rows == collect_partition_assignments(spark.range(2999, -1, -1, 7))
    assert Counter(x for x, _ in rows) == {None: 1000, **dict.fromkeys(range(2000), 1)}
    assert max(Counter(partition for _, partition in rows).values()) < 2 * 3000 / 12


def test_large_forest_matches_mllib_with_seed_42(training):
    features_df = VectorAssembler(
        inputCols=list(concrete.FEATURES), outputCol="features"
    ).transform(training)
    expected_df = (
        RandomForestRegressor(labelCol="strength", seed=42, **SETTINGS)
        .fit(features_df)
        .transform(features_df)
    )
    actual_df = fit_regressor(
        training, concrete.FEATURES, "strength", regression_forest(**SETTINGS)
    ).transform(training)
    assert [row.prediction for row in actual_df.collect()] == pytest.approx(
        [row.prediction for row in expected_df.collect()]
    )
