"""Validation and helper functions for DataFrame columns."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    trim,
)
from pyspark.sql.types import BooleanType, NumericType, StringType

from castline.functions.cells import parse_number
from castline.functions.numeric import finite_or_null, filter_names_by_value, quoted


class DataError(ValueError):
    """Raised when the input data is invalid."""


def require_columns(columns: Iterable[str], required: Iterable[str]) -> None:
    """Raise a DataError listing any required columns that are missing."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise DataError(f"required columns are missing: {', '.join(missing)}")


def to_finite_double(df: DataFrame, name: str) -> Column:
    """Convert a typed or string column to double, returning null for any value that is not a finite number."""
    column = col(quoted(name))
    if isinstance(df.schema[name].dataType, NumericType | BooleanType):
        return finite_or_null(column.cast("double"))
    return parse_number(column.cast("string"))


def bad_columns(df: DataFrame, names: Sequence[str]) -> Column:
    """For each row, list the columns in `names` whose value is not a finite number, preserving their order."""
    return filter_names_by_value(
        array(*(to_finite_double(df, name) for name in names)), names, isnull
    )


class ColumnProfile(NamedTuple):
    """Whether a column is numeric, and how many of its values are non-numeric text."""

    is_numeric: bool
    n_texts: int


def profile_columns(df: DataFrame) -> tuple[int, dict[str, ColumnProfile]]:
    """Return the row count and column profiles. A string column is numeric if most non-blank values are numbers."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    aggs = (
        F.struct(count_if(trim(quoted(name)) != ""), count(to_finite_double(df, name)))
        for name in string_cols
    )
    n_rows, *counts = df.agg(count("*"), *aggs).first()
    profiles = {
        field.name: ColumnProfile(isinstance(field.dataType, NumericType), 0)
        for field in df.schema
    }
    for name, (n_non_blank, n_numeric) in zip(string_cols, counts):
        profiles[name] = ColumnProfile(
            2 * n_numeric > n_non_blank, n_non_blank - n_numeric
        )
    return n_rows, profiles


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines an ordinary column's expression into every filter that uses it, which can
    parse the same message ten times. It never inlines the output of a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def with_struct_fields_once(
    df: DataFrame, names: Iterable[str], struct: Column
) -> DataFrame:
    """Add a struct's fields as the columns `names`, evaluating it once per row like `with_column_once`."""
    return df.select("*", inline(array(struct)).alias(*names))
