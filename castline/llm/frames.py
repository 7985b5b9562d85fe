"""Scratch tables and size-aware joins for multi-pass operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from castline.sources import storage

# About 60 MB as a hash table, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 500_000

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage and reads it back. The tables are deleted on exit.

    Materializing truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(storage.staged(df, purpose))


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str, max_broadcast_rows: int
) -> DataFrame:
    """Join wide rows to a narrow, fixed-width materialized lookup table, broadcasting it if small to avoid a shuffle.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    should_broadcast = lookup.count() <= max_broadcast_rows
    return df.join(broadcast(lookup) if should_broadcast else lookup, key, how)


def join_aggregates(df: DataFrame, aggregates: DataFrame, key: str) -> DataFrame:
    """Join a DataFrame to its own aggregates on `key`.

    Adaptive query execution can split a skewed partition only if neither side comes directly from an aggregation.
    """
    return df.join(aggregates.hint("rebalance"), key)


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)
