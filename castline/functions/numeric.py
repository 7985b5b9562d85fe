"""Numeric column checks and helpers. *Finite* means not null, NaN or infinite."""

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    expr,
    lit,
    stddev_samp,
    try_divide,
    when,
    zip_with,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def all_finite(columns: Iterable[str]) -> Column:
    """Return a filter predicate that keeps rows in which all the given columns are finite.

    Multiplying by zero yields zero only for finite values. Checking each column separately is
    equivalent, but on a wide table it generates a method too large for the JVM to compile.
    """
    return expr(" * ".join(["0D", *map(quoted, columns)]) + " = 0")


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that none of the given columns is null. NaN counts as non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine the columns into an array of doubles, in the order given."""
    return expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"
    )


def filter_names_by_value(
    values: Column, names: Sequence[str], predicate: Callable[[Column], Column]
) -> Column:
    """Return the `names` whose corresponding element in the `values` array satisfies `predicate`, in order."""
    return array_compact(
        zip_with(
            values, lit(list(names)), lambda value, name: when(predicate(value), name)
        )
    )


def is_non_constant(value: Column | str) -> Column:
    """Return an aggregate that checks whether the column has more than one distinct value.

    Variance is unreliable here: rounding error from merging per-task means can make it nonzero for a constant column.
    """
    return F.min(value) < F.max(value)


def std_dev(value: Column | str) -> Column:
    """Return the sample standard deviation: exactly 0 for a constant column, and null for fewer than two values."""
    return stddev_samp(value) * is_non_constant(value).cast("int")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
