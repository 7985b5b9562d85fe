"""Read and write tree ensembles as node tables in MLlib's directory layout.

MLlib serialises all of a forest's nodes at once to save, load or broadcast it, which takes several times the
forest's memory in a single process. This module saves large forests a few trees at a time and scores them from arrays.
"""

import json
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Params
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
)
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from castline.session import run_concurrently, trim_native_memory
from castline.sources import storage

# Forests up to this size serialise to a few tens of megabytes.
LARGE_FOREST_NODES = 250_000
_TREES_PER_BATCH = 4
_TREES_PER_TRIM = 10

_REGRESSION_PACKAGE = "org.apache.spark.ml.regression"
_FOREST_CLASS_NAME = RandomForestRegressionModel.__name__

NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def is_large_forest(stage: Transformer) -> bool:
    if isinstance(stage, StoredForest):
        return True
    return (
        isinstance(stage, RandomForestRegressionModel)
        and stage.totalNumNodes > LARGE_FOREST_NODES
    )


def write_ensemble(
    nodes_df: DataFrame,
    weights: Sequence[float],
    kind: str,
    settings: Params,
    n_features: int,
    path: str,
) -> None:
    """Write regression trees, given as `treeID` and `nodeData` rows, in the format of the MLlib model class `kind`."""
    spark = nodes_df.sparkSession
    metadata = {
        "class": f"{_REGRESSION_PACKAGE}.{kind}",
        "numFeatures": n_features,
        "numTrees": len(weights),
    }
    DefaultParamsWriter.saveMetadata(settings, path, spark, metadata)
    param_values = {
        param.name: value for param, value in settings.extractParamMap().items()
    }
    tree_metadata = {
        "class": f"{_REGRESSION_PACKAGE}.DecisionTreeRegressionModel",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "paramMap": {
            name: value
            for name, value in param_values.items()
            if hasattr(DecisionTreeRegressor, name)
        },
        "defaultParamMap": {},
    }
    tree_metadata_json = [
        json.dumps({**tree_metadata, "uid": f"{settings.uid}_{tree_id}"})
        for tree_id in range(len(weights))
    ]
    trees_table = pa.table(
        {
            "_1": pa.array(range(len(weights)), pa.int32()),
            "_2": tree_metadata_json,
            "_3": weights,
        }
    )
    spark.createDataFrame(trees_table).coalesce(1).write.parquet(
        f"{path}/treesMetadata"
    )
    nodes_df.write.parquet(f"{path}/data")


def write_forest(
    spark: SparkSession, forest: "RandomForestRegressionModel | StoredForest", path: str
) -> None:
    """Save a forest in the same format as MLlib's `save`, serialising only a few trees at a time."""
    if isinstance(forest, StoredForest):
        for subdir, file_format in (
            ("metadata", "text"),
            ("treesMetadata", "parquet"),
            ("data", "parquet"),
        ):
            spark.read.load(f"{forest.path}/{subdir}", file_format).write.save(
                f"{path}/{subdir}", file_format
            )
        return
    temp_registry = storage.TempFolderRegistry(spark)
    temp_dir = temp_registry.create(
        f"{storage.create_scratch_folder(spark, 'forest')}/trees"
    )

    def save_tree(index: int, tree: DecisionTreeRegressionModel) -> None:
        if index % _TREES_PER_TRIM == 0:
            trim_native_memory(spark)
        tree.save(f"{temp_dir}/{index}")

    try:
        run_concurrently(
            spark,
            [
                partial(save_tree, *indexed_tree)
                for indexed_tree in enumerate(forest.trees)
            ],
            _TREES_PER_BATCH,
        )
        nodes_df = spark.read.parquet(f"{temp_dir}/*/data")
        tree_id = regexp_extract("_metadata.file_path", r"/(\d+)/data/[^/]+$", 1).cast(
            "int"
        )
        nodes_df = nodes_df.select(
            tree_id.alias("treeID"), struct(*nodes_df.columns).alias("nodeData")
        )
        write_ensemble(
            nodes_df,
            forest.treeWeights,
            _FOREST_CLASS_NAME,
            forest,
            forest.numFeatures,
            path,
        )
    finally:
        temp_registry.keep_only(set())


class FlatForest(Transformer):
    """An array-backed regression forest using 20 bytes per node. Its predictions match the MLlib model's exactly."""

    def __init__(
        self, spark: SparkSession, arrays: list[list[np.ndarray]], settings: dict
    ) -> None:
        super().__init__()
        self._trees = spark.sparkContext.broadcast(arrays)
        self._settings = settings
        self.getNumTrees = len(arrays)

    def _transform(self, df: DataFrame) -> DataFrame:
        broadcast_trees = self._trees
        max_depth = self._settings["maxDepth"]

        @arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            feature_values = vectors.values.to_numpy()
            row_offsets = vectors.offsets.to_numpy()[:-1].astype(np.intp)
            prediction_sum = np.zeros(len(vectors))
            for features, values, children in broadcast_trees.value:
                node_ids = np.zeros(len(vectors), np.intp)
                for _ in range(max_depth):
                    goes_left = feature_values.take(
                        row_offsets + features.take(node_ids)
                    ) <= values.take(node_ids)
                    node_ids = children.take(2 * node_ids + goes_left).astype(np.intp)
                prediction_sum += values.take(node_ids)
            return pa.array(prediction_sum / len(broadcast_trees.value))

        vectors = vector_to_array(col(self._settings["featuresCol"]))
        return df.withColumn(self._settings["predictionCol"], predict(vectors))


class StoredForest(FlatForest):
    """A `FlatForest` that keeps the path to its full node data so it can be saved to another location."""

    def __init__(self, nodes_df: DataFrame, settings: dict, path: str) -> None:
        super().__init__(
            nodes_df.sparkSession, _collect_tree_arrays(nodes_df), settings
        )
        self.path = path


def read_large_forest(
    spark: SparkSession, path: str, any_size: bool = False
) -> StoredForest | None:
    """Load the stage at `path` if it is a large regression forest, else return None. `any_size` skips the size check."""
    metadata = DefaultParamsReader.loadMetadata(path, spark)
    if metadata["class"] != f"{_REGRESSION_PACKAGE}.{_FOREST_CLASS_NAME}":
        return None
    nodes_df = spark.read.parquet(f"{path}/data")
    if not any_size and nodes_df.count() <= LARGE_FOREST_NODES:
        return None
    return StoredForest(
        nodes_df, metadata.get("defaultParamMap", {}) | metadata["paramMap"], path
    )


def truncate_forest(
    spark: SparkSession, forest: RandomForestRegressionModel, depths: Sequence[int]
) -> list[FlatForest]:
    """Return the forest truncated to each of the given `depths`.

    Each result matches a forest trained on the same rows and seed with that `maxDepth`, provided MLlib splits every
    shallower level in a single pass. It does so as long as the level's histograms fit in `maxMemoryInMB`.
    """
    temp_registry = storage.TempFolderRegistry(spark)
    temp_dir = temp_registry.create(
        f"{storage.create_scratch_folder(spark, 'forest')}/whole"
    )
    try:
        forest.save(f"{temp_dir}/model")
        trees = _collect_tree_arrays(
            spark.read.parquet(f"{temp_dir}/model/data"), "prediction"
        )
    finally:
        temp_registry.keep_only(set())
    settings = {param.name: value for param, value in forest.extractParamMap().items()}
    return [
        FlatForest(
            spark,
            [_truncate_tree(depth, *tree) for tree in trees],
            settings | {"maxDepth": depth},
        )
        for depth in depths
    ]


def _collect_tree_arrays(
    nodes_df: DataFrame, *extra_fields: str
) -> list[list[np.ndarray]]:
    """Collect each tree's nodes as arrays of feature indices, values, children and any `extra_fields`."""
    is_leaf = col("leftChild") < 0
    # Leaves point to themselves, so every row takes the same number of traversal steps.
    node = struct(
        "id",
        greatest("split.featureIndex", lit(0)).alias("feature"),
        when(is_leaf, col("prediction"))
        .otherwise(get("split.leftCategoriesOrThreshold", 0))
        .alias("value"),
        when(is_leaf, array("id", "id"))
        .otherwise(array("rightChild", "leftChild"))
        .alias("children"),
        *extra_fields,
    )
    trees_df = (
        nodes_df.select("treeID", "nodeData.*")
        .groupBy("treeID")
        .agg(sort_array(collect_list(node)).alias("nodes"))
        .orderBy("treeID")
        .select(
            "nodes.feature",
            "nodes.value",
            flatten("nodes.children"),
            *(f"nodes.{name}" for name in extra_fields),
        )
    )
    return [
        [field.values.to_numpy() for field in tree]
        for tree in zip(*trees_df.toArrow().columns)
    ]


def _truncate_tree(
    depth: int,
    features: np.ndarray,
    values: np.ndarray,
    children: np.ndarray,
    means: np.ndarray,
) -> list:
    """Return a tree's arrays with the nodes reached after `depth` steps set to predict their mean, like leaves."""
    node_ids, values = [0], values.copy()
    for _ in range(depth):
        node_ids = np.unique(children.reshape(-1, 2)[node_ids])
    values[node_ids] = means[node_ids]
    return [features, values, children]
