"""Measure feature drift between scoring data and training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    get,
    lit,
    log,
    posexplode,
    transform,
    when,
    zip_with,
)

from castline.functions.numeric import to_double_array, filter_names_by_value
from castline.operators.profiling import compute_order_statistics

_N_BINS = 10


def outside_training_range(
    training: DataFrame, display_names: Mapping[str, str]
) -> Column:
    """Return an array column naming the features that are NaN or outside their range in `training`.

    `display_names` maps feature columns to the names to report. If `training` is empty, all features are reported.
    """
    ranges = training.agg(
        *(array(F.min(column), F.max(column)) for column in display_names)
    ).first()
    range_checks = [
        col(column).between(low, high).eqNullSafe(True)
        for column, (low, high) in zip(display_names, ranges)
    ]
    return filter_names_by_value(
        array(*range_checks), list(display_names.values()), lambda in_range: ~in_range
    )


def population_stability_index(
    training: DataFrame, observed: DataFrame, features: Sequence[str], period_col: str
) -> DataFrame:
    """Compute the population stability index `psi` per `feature` and period of `observed`. Features must be finite.

    Bin edges are the exact deciles of `training`. A pseudocount of 0.5 is added to each bin to avoid empty bins.
    """
    deciles = compute_order_statistics(
        training, features, lambda n: [ceil(k * n / _N_BINS) for k in range(1, _N_BINS)]
    )
    decile_rows = deciles.collect()
    edges = [
        sorted(edge.value for edge in decile_rows if edge.column_name == name)
        for name in features
    ]
    expected = _bin_counts(training, features, edges).select(
        "place", col("counts").alias("expected")
    )
    # `expected` has only one row per feature, so it is safe to broadcast.
    joined = _bin_counts(observed, features, edges, period_col).join(
        broadcast(expected), "place", "left"
    )

    zero_counts = array_repeat(lit(0).cast("long"), _N_BINS)
    psi_terms = zip_with(
        _smoothed_proportions(coalesce("expected", zero_counts)),
        _smoothed_proportions(col("counts")),
        lambda p, q: (q - p) * log(q / p),
    )
    return joined.select(
        period_col,
        get(lit(list(features)), "place").alias("feature"),
        "n",
        _array_sum(psi_terms).alias("psi"),
    )


def _bin_counts(
    df: DataFrame, features: Sequence[str], edges: list[list[float]], *group_keys: str
) -> DataFrame:
    """Return the histogram `counts` and total `n` per feature index `place`. A value's bin is the number of edges below it."""
    feature_edges = get(lit(edges).cast("array<array<double>>"), "place")
    values = df.select(
        *group_keys, posexplode(to_double_array(features)).alias("place", "value")
    )
    bin_index = sum(
        when(get("limits", k) < col("value"), 1).otherwise(0)
        for k in range(_N_BINS - 1)
    )
    counts = array(*(count_if(col("bin") == k) for k in range(_N_BINS)))
    binned = values.withColumn("limits", feature_edges).withColumn("bin", bin_index)
    return binned.groupBy(*group_keys, "place").agg(
        F.count("*").alias("n"), counts.alias("counts")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _smoothed_proportions(counts: Column) -> Column:
    return transform(
        counts, lambda count: (count + 0.5) / (_array_sum(counts) + _N_BINS / 2)
    )
