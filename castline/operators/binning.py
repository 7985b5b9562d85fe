"""Shared utilities for tree learners that train on cached blocks of binned rows."""

import gc
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import pairwise

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

_MIN_SPLIT_SAMPLE_ROWS = 10_000


def is_continuous(rows: DataFrame, features_col: str) -> bool:
    """Return True if no feature in `features_col` is marked as categorical."""
    return set(
        rows.select(features_col).schema[0].metadata.get("ml_attr", {}).get("attrs", {})
    ) <= {"numeric"}


def bin_features(
    features: Sequence[np.ndarray], labels: np.ndarray, thresholds: list[list[float]]
) -> np.ndarray:
    """Return bin indices with shape (features, rows). Raise ValueError if any feature or label is not finite."""
    if not np.isfinite(labels).all():
        raise ValueError("labels must not be null, NaN or infinite")
    if not np.isfinite(features).all():
        raise ValueError("features must not be null, NaN or infinite")
    return np.array(
        [np.searchsorted(edges, values) for edges, values in zip(thresholds, features)],
        np.uint8,
    )


@contextmanager
def cached(rows: RDD) -> Iterator[RDD]:
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        if rows.is_cached:
            rows.unpersist()


def find_split_thresholds(
    features_df: DataFrame, n_rows: int, max_bins: int, seed: int
) -> list[list[float]]:
    """Compute MLlib's split thresholds for each column in one pass, using the same bounded row sample as MLlib."""
    n_bins = min(max_bins, n_rows)
    fraction = min(1.0, max(n_bins**2, _MIN_SPLIT_SAMPLE_ROWS) / n_rows)
    spark = features_df.sparkSession
    # Only JVM RDD sampling selects the same rows as MLlib. DataFrame and Python RDD sampling select different ones.
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = features_df._jdf.javaRDD().sample(False, fraction, sample_seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, features_df._jdf.schema()),
        spark,
    )
    return [
        _equal_frequency_thresholds(column.to_pylist(), fraction * n_rows, n_bins)
        for column in sample_df.toArrow().columns
    ]


def _equal_frequency_thresholds(
    sample: list[float], expected_size: float, n_bins: int
) -> list[float]:
    """Return midpoint thresholds for equal-frequency bins. Any shortfall from `expected_size` is counted as zeros."""
    counts = Counter(value for value in sample if value != 0)
    if (n_zeros := expected_size - counts.total()) > 100 * math.ulp(
        1.0
    ) * counts.total():
        counts[0.0] = n_zeros
    thresholds, cumulative_count = [], 0
    target = stride = expected_size / n_bins
    for low, high in pairwise(sorted(counts)):
        cumulative_count += counts[low]
        if len(counts) <= n_bins or abs(cumulative_count - target) < abs(
            cumulative_count + counts[high] - target
        ):
            thresholds.append((low + high) / 2)
            target += stride
    return thresholds


@cache
def settle_worker() -> None:
    """Exclude the objects this process has loaded so far from garbage collection.

    Python workers run GC after every task, and scanning the loaded libraries takes longer than a training pass.
    """
    gc.collect()
    gc.freeze()


def variance(moments: Sequence) -> np.ndarray:
    count, total, sum_squares = moments
    count = np.maximum(count, 1)
    return (sum_squares - total * total / count) / count
