"""Column means and co-moments: the sufficient statistics for least squares and correlation.

Each task aggregates its rows into one small matrix per group, and the matrices are merged pairwise
(Chan, Golub and LeVeque, 1979). Input rows are never shuffled, and stored moments can be updated incrementally.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row

from castline.functions.numeric import quoted

# This is the only Python code that runs on executors. Pickle it by value so they do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = "group bigint, n bigint, mean array<double>, scatter array<double>"
FIT_SCHEMA = f"{_SCHEMA}, coefficients array<double>, rmse double"
_MERGE_FAN_IN = 1024


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of products of deviations from the means).

    For regression, the last column is the target and the others are the features.
    """

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray) -> "Moments":
        # Shift by the first observation so that a constant column has a scatter of exactly zero.
        deviations = columns - columns[:, :1]
        offset = deviations.mean(axis=1)
        deviations -= offset[:, None]
        return cls(columns.shape[1], columns[:, 0] + offset, deviations @ deviations.T)

    @classmethod
    def from_row(cls, row: Row | dict) -> "Moments":
        mean = np.array(row["mean"])
        return cls(row["n"], mean, np.reshape(row["scatter"], (mean.size, mean.size)))

    def to_row(self, group: int) -> dict:
        return {
            "group": group,
            "n": self.n,
            "mean": self.mean,
            "scatter": self.scatter.ravel(),
        }

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )

    def least_squares(self) -> np.ndarray:
        """Return the intercept, then one slope per feature. If the fit is not unique, minimise the norm of the standardised slopes."""
        scale = np.sqrt(np.diag(self.scatter)[:-1])
        scale[scale == 0] = 1
        correlations = self.scatter[:-1, :-1] / np.outer(scale, scale)
        slopes = (
            np.linalg.lstsq(correlations, self.scatter[:-1, -1] / scale, rcond=1e-12)[0]
            / scale
        )
        return np.concatenate([[self.mean[-1] - slopes @ self.mean[:-1]], slopes])

    def mean_squared_error(self, coefficients: np.ndarray) -> float:
        """Return a linear model's MSE on the summarised rows. The model may have been fitted on other data."""
        weights = np.append(coefficients[1:], -1)
        bias = coefficients[0] + weights @ self.mean
        return float(max(weights @ self.scatter @ weights, 0) / self.n + bias**2)

    def target_variance(self) -> float:
        return float(self.scatter[-1, -1] / self.n)


def compute_grouped_moments(
    df: DataFrame,
    columns: Sequence[str],
    group: Column,
    previous_moments: DataFrame | None = None,
) -> DataFrame:
    """Compute the moments of finite `columns` per integer `group`, returning `group`, `n`, `mean` and `scatter`.

    `previous_moments` is a stored result for other rows to merge in. Merging runs in two stages to avoid
    skew when a group appears in every partition of a very large table.
    """
    values = df.withColumn("_group", group.cast("long")).selectExpr(
        "_group", *(f"double({quoted(name)})" for name in columns)
    )
    partial_moments = values.mapInArrow(_aggregate_moments, _SCHEMA)
    if previous_moments is not None:
        partial_moments = partial_moments.union(
            previous_moments.select(partial_moments.columns)
        )
    bucketed = partial_moments.selectExpr(
        "*", f"spark_partition_id() DIV {_MERGE_FAN_IN} AS branch"
    )
    merged = bucketed.groupBy("group", "branch").applyInArrow(_merge, _SCHEMA)
    return merged.groupBy("group").applyInArrow(_merge, _SCHEMA)


def with_linear_fit(moments: DataFrame) -> DataFrame:
    """Add each group's least-squares `coefficients` (intercept first) and training `rmse`."""
    return moments.mapInArrow(_fit, FIT_SCHEMA)


def _aggregate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, Moments] = {}
    for batch in batches:
        groups, *columns = (column.to_numpy() for column in batch.columns)
        order = np.argsort(groups, kind="stable")
        unique_groups, start_indices = np.unique(groups[order], return_index=True)
        for group, block in zip(
            unique_groups.tolist(),
            np.split(np.stack(columns)[:, order], start_indices[1:], axis=1),
        ):
            block_moments = Moments.of(block)
            totals[group] = (
                totals[group] + block_moments if group in totals else block_moments
            )
    if totals:
        yield pa.RecordBatch.from_pylist(
            [total.to_row(group) for group, total in totals.items()]
        )


def _merge(parts: pa.Table) -> pa.Table:
    rows = parts.to_pylist()
    return pa.Table.from_pylist(
        [reduce(add, map(Moments.from_row, rows)).to_row(rows[0]["group"])]
    )


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_moments = [Moments.from_row(row) for row in batch.to_pylist()]
        coefficients = [moments.least_squares() for moments in group_moments]
        rmse_values = np.sqrt(
            [
                moments.mean_squared_error(coefs)
                for moments, coefs in zip(group_moments, coefficients)
            ]
        )
        yield batch.append_column("coefficients", pa.array(coefficients)).append_column(
            "rmse", pa.array(rmse_values)
        )
