"""Distributed column and key statistics that never collect a column's values on a single node."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    floor,
    get,
    isnan,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from castline.functions.numeric import (
    to_double_array,
    finite_or_null,
    is_finite,
    std_dev,
)
from castline.sources.storage import checkpoint_rows

# A KLL sketch of this size has a normalized rank error below 0.0004 with 99% confidence.
_SKETCH_SIZE = 8192
_SKETCHES_PER_MERGE = 512
_KEY_BUCKETS = 2**15

# Maps a value count to the 1-based positions to select.
Positions = Callable[[Column], Sequence[Column]]


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per cell. Aggregating this compiles to a short loop and is faster than a wide aggregate."""
    return df.select(posexplode(to_double_array(columns)).alias("place", "value"))


def _get_column_name_by_index(columns: Sequence[str]) -> Column:
    return get(lit(list(columns)), "place").alias("column_name")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, NaN and infinite counts and finite-value statistics for each column, even if `df` is empty."""
    n_nan = count_if(isnan("value"))
    counts = {
        "n_rows": F.count("*"),
        "n_null": F.count("*") - F.count("value"),
        "n_nan": n_nan,
        "n_infinite": F.count("value") - F.count("finite") - n_nan,
    }
    profile_df = (
        _unpivot(df, columns)
        .withColumn("finite", finite_or_null(col("value")))
        .groupBy("place")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min("finite").alias("min_value"),
            F.max("finite").alias("max_value"),
            avg("finite").alias("mean_value"),
            std_dev("finite").alias("std_dev"),
        )
    )
    indices_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS place"
    )
    # Safe to broadcast: `profile_df` has at most one row per column.
    all_columns_df = indices_df.join(broadcast(profile_df), "place", "left").fillna(
        0, list(counts)
    )
    return all_columns_df.select(_get_column_name_by_index(columns), "*")


def compute_approx_quantiles(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Return approximate quantiles that split each column's `n_values` finite values into `n_bins` equal-count bins."""
    sketches_df = (
        _unpivot(df, columns)
        .filter(is_finite("value"))
        .withColumn("branch", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("place", "branch")
        .agg(kll_sketch_agg_double("value", _SKETCH_SIZE).alias("sketch"))
        .groupBy("place")
        .agg(kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
        .withColumn("n_values", kll_sketch_get_n_double("sketch"))
        .filter(col("n_values") > 0)
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([i / n_bins for i in range(1, n_bins)])
    )
    return sketches_df.select(
        "place", "n_values", posexplode(quantiles).alias("cut", "cut_value")
    ).select(
        _get_column_name_by_index(columns),
        (col("cut") + 1).alias("cut_no"),
        "n_values",
        "cut_value",
    )


def compute_order_statistics(
    df: DataFrame, columns: Sequence[str], positions: Positions
) -> DataFrame:
    """Apply `select_values_at_positions` to each column's finite values; return `column_name`, `pick` and `value`."""
    selected_df = select_values_at_positions(
        _unpivot(df, columns).filter(is_finite("value")), positions
    )
    return selected_df.select(_get_column_name_by_index(columns), "pick", "value")


def select_values_at_positions(values_df: DataFrame, positions: Positions) -> DataFrame:
    """Return the exact `value` at the given ascending sort positions for a few groups of any size, keyed by `place`.

    The result has `place`, the group's `total`, `pick` (the index of the position) and `value`.
    Distinct values are counted and range-partitioned; a value's position is the total size of all
    preceding partitions plus its position within its own partition.
    """
    counts_df = values_df.groupBy("place", "value").agg(F.count("*").alias("n"))
    # Range boundaries are sampled, so checkpoint to keep the partitions identical across both uses.
    partitioned_df = checkpoint_rows(
        counts_df.repartitionByRange("place", "value").withColumn(
            "slice", spark_partition_id()
        )
    )

    window = Window.partitionBy("place")
    sizes_df = partitioned_df.groupBy("place", "slice").agg(F.sum("n").alias("size"))
    offsets_df = sizes_df.withColumns(
        {
            "before": F.sum("size").over(window.orderBy("slice")) - col("size"),
            "total": F.sum("size").over(window),
        }
    )
    targets_df = (
        offsets_df.select(
            "*", posexplode(array(*positions(col("total")))).alias("pick", "position")
        )
        .withColumn("within", col("position") - col("before"))
        .filter(col("within").between(1, col("size")))
        .select("place", "slice", "total", "pick", "within")
    )
    # `targets_df` has one row per group and position, so each window below covers a single range partition.
    cumulative_count = F.sum("n").over(
        Window.partitionBy("place", "pick").orderBy("value")
    )
    return (
        partitioned_df.join(broadcast(targets_df), ["place", "slice"])
        .withColumn("reached", cumulative_count)
        .filter(
            (col("reached") - col("n") < col("within"))
            & (col("within") <= col("reached"))
        )
        .select("place", "total", "pick", "value")
    )


def find_frequent_values(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return values making up more than `min_fraction` of a column's `n_total` non-null rows, with exact counts `n`.

    Counting every value would shuffle them all. A first pass counts a fixed number of hash buckets
    instead: fewer than 1 / `min_fraction` can exceed the threshold, and only their values need counting.
    """
    values_df = df.select(column).filter(col(column).isNotNull())
    bucket = pmod(xxhash64(column), lit(_KEY_BUCKETS))
    bucket_counts_df = values_df.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("n")
    )
    with_total_df = bucket_counts_df.withColumn(
        "n_total", F.sum("n").over(Window.partitionBy())
    )
    frequent_buckets = with_total_df.filter(
        col("n") > min_fraction * col("n_total")
    ).collect()
    n_total = frequent_buckets[0].n_total if frequent_buckets else 0
    return (
        values_df.filter(bucket.isin([row.bucket for row in frequent_buckets]))
        .groupBy(column)
        .agg(F.count("*").alias("n"))
        .filter(col("n") > min_fraction * n_total)
        .withColumn("n_total", lit(n_total).cast("long"))
    )
