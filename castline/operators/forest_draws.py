"""Reproduce MLlib's row and feature sampling, so that a seed yields the same random forest across implementations.

MLlib has no public API for this sampling. The tests compare entire forests to detect changes between releases.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring


def bagged_row_dtype(n_values: int, n_trees: int) -> np.dtype:
    """Return the dtype of a row's values and per-tree sample counts. Java prefixes each serialised array with a header and length."""
    value_fields = [
        ("values_header", "V156"),
        ("n_values", ">i4"),
        ("values", ">f8", (n_values,)),
    ]
    return np.dtype(
        [
            *value_fields,
            ("counts_header", "V19"),
            ("n_counts", ">i4"),
            ("counts", ">i4", (n_trees,)),
        ]
    )


def build_bagged_rows(
    df: DataFrame, row_dtype: np.dtype, subsampling_rate: float, seed: int
) -> DataFrame:
    """Bootstrap-sample a single `array<double>` column into one binary `bag` per row, preserving partitioning and order."""
    spark, (n_trees,) = df.sparkSession, row_dtype["counts"].shape
    sampler = spark._jvm.org.apache.spark.ml.tree.impl.BaggedPoint
    input_rdd = getattr(df._jdf, "as")(
        spark._jsparkSession.implicits().newDoubleArrayEncoder()
    ).rdd()
    default_weight_fn = getattr(sampler, "convertToBaggedRDD$default$5")()
    bagged_rdd = sampler.convertToBaggedRDD(
        input_rdd, float(subsampling_rate), n_trees, True, default_weight_fn, seed
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.javaSerialization(
        bagged_rdd.elementClassTag()
    )
    bagged_df = DataFrame(
        spark._jsparkSession.createDataset(bagged_rdd, encoder).toDF(), spark
    )
    return bagged_df.select(substring("value", 1, row_dtype.itemsize).alias("bag"))


def decode_bagged_rows(
    bagged_rows: pa.Array, row_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode `build_bagged_rows` output into values of shape (n_values, n_rows) and counts of shape (n_trees, n_rows)."""
    rows = np.frombuffer(b"".join(bagged_rows.to_pylist()), row_dtype)
    if any(
        (rows[f"n_{name}"] != row_dtype[name].shape).any()
        for name in ("values", "counts")
    ):
        raise RuntimeError(
            "this release of MLlib lays out its sampled rows in an unknown way"
        )
    return rows["values"].T.astype(float), np.ascontiguousarray(
        rows["counts"].astype(np.uint8).T
    )


def get_tree_iteration_order(
    spark: SparkSession, tree_indices: Iterable[int]
) -> list[int]:
    """Return the tree indices in Scala map iteration order, the order in which MLlib adds new nodes in a pass."""
    tree_map = spark._jvm.scala.collection.mutable.HashMap()
    for index in tree_indices:
        tree_map.update(index, index)
    ordered_keys = getattr(spark._jvm.scala.collection.immutable.Map, "from")(
        tree_map
    ).keys()
    return [int(index) for index in ordered_keys.mkString(",").split(",")]


class FeatureSubsetSampler:
    """Sample the candidate split features for successive nodes using reservoir sampling."""

    def __init__(self, n_features: int, subset_size: int, seed: int) -> None:
        self._n_features = n_features
        self._seeds = _generate_java_random_longs(seed)
        self._ahead = np.zeros((0, subset_size), np.int32)

    def peek(self, n_nodes: int) -> np.ndarray:
        """Return one row of feature indices for each of the next `n_nodes` nodes, without consuming them."""
        seeds = np.fromiter(
            islice(self._seeds, max(n_nodes - len(self._ahead), 0)), np.uint64
        )
        subset_size = self._ahead.shape[1]
        reservoirs = np.tile(np.arange(subset_size, dtype=np.int32), (len(seeds), 1))
        for feature, samples in zip(
            range(subset_size, self._n_features), _generate_uniform_samples(seeds)
        ):
            slots = (samples * (feature + 1)).astype(np.intp)
            reservoirs[slots < subset_size, slots[slots < subset_size]] = feature
        self._ahead = np.concatenate([self._ahead, reservoirs])
        return self._ahead[:n_nodes]

    def skip(self, n_nodes: int) -> None:
        self._ahead = self._ahead[n_nodes:]


def _generate_java_random_longs(seed: int) -> Iterator[int]:
    """Yield the sequence specified by `java.util.Random.nextLong`, as unsigned integers."""
    state = seed ^ 0x5DEECE66D
    while True:
        value = 0
        for _ in range(2):
            state = (state * 0x5DEECE66D + 11) % 2**48
            value = (value << 32) + (state >> 16) - (state >> 47 << 32)
        yield value % 2**64


def _generate_uniform_samples(seeds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield successive values of Spark's `rand(seed)`, vectorised over `seeds`."""
    words = seeds.astype(">u8").view("<u4").reshape(-1, 2).T
    low_bits = _murmur3(words, np.uint32(0x3C074A61))
    state = _murmur3(words, low_bits).astype(np.uint64) << 32 | low_bits
    while True:
        value = np.zeros_like(state)
        for n_bits in (26, 27):
            state ^= state << 21
            state ^= state >> 35
            state ^= state << 4
            value = value << n_bits | state & (2**n_bits - 1)
        yield value * 2.0**-53


def _murmur3(words: np.ndarray, state: np.ndarray) -> np.ndarray:
    for word in words * np.uint32(0xCC9E2D51):
        state = state ^ (word << 15 | word >> 17) * np.uint32(0x1B873593)
        state = (state << 13 | state >> 19) * 5 + np.uint32(0xE6546B64)
    state ^= 4 * len(words)
    state = (state ^ state >> 16) * np.uint32(0x85EBCA6B)
    state = (state ^ state >> 13) * np.uint32(0xC2B2AE35)
    return state ^ state >> 16
