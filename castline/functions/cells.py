"""Split CSV lines into cells, parse their values and infer their types."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    arrow_udf,
    btrim,
    concat,
    from_csv,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from castline.functions.numeric import finite_or_null

# Column types from narrowest to widest; a column has the widest type among its cells.
CELL_TYPES = ("integer", "double", "string")

_PADDING = " \t"
# Use possessive quantifiers to avoid backtracking and recursion on long lines.
_CELL_PATTERN = r'((?:[^,"]++|"[^"]*+"|")*+)'
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = rf"\A[{_PADDING}]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[{_PADDING}]*+\z"
_NON_FINITE_LITERALS = ("NaN", "Inf", "-Inf")
# Fast-path patterns that match nearly all cells: a number too short to overflow, or a label such as a URL.
_PLAIN_NUMBER_PATTERN = (
    rf"[{_PADDING}]*+-?+[0-9]{{1,300}}+(?:\.[0-9]*+)?+[{_PADDING}]*+"
)
_PLAIN_LABEL_PATTERN = r'[a-z][^,"]*+'
# A label followed by plain numbers, for Arrow's regex engine, which never backtracks and has no possessive quantifiers.
_LABELLED_LINE_PATTERN = rf'\A[a-z][^,"]*(?:,[{_PADDING}]*-?[0-9]{{1,300}}(?:\.[0-9]{{0,300}})?[{_PADDING}]*)*\z'

# Placeholders used in normalized lines for cells that have a type but no finite value.
_TEXT_PLACEHOLDER = "?"
_NON_FINITE_PLACEHOLDER = "NaN"
_INTEGER_OVERFLOW_PLACEHOLDER = "+"


def has_content(line: Column) -> Column:
    """Check that the line is not empty or only spaces and tabs. Usually short-circuits on the first character."""
    return (line >= "!") | line.rlike(f"[^{_PADDING}]")


def split_cells(line: Column) -> Column:
    """Split the line on commas outside double quotes, preserving each cell's padding and quotes."""
    quote_aware_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"{_CELL_PATTERN},"), 1
    )
    return when(line.contains('"'), quote_aware_cells).otherwise(split(line, ","))


def first_cell(line: Column) -> Column:
    """Return the first element of `split_cells` without splitting the rest of the line."""
    return regexp_extract(line, _CELL_PATTERN, 1)


def unquoted(cell: Column) -> Column:
    """Strip the cell's enclosing quotes and unescape doubled quotes inside them."""
    is_quoted = cell.startswith('"') & cell.endswith('"') & (length(cell) > 1)
    inner_text = substring(cell, 2, length(cell) - 2)
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(cell)


def cell_text(cell: Column) -> Column:
    """Unquote the cell and trim padding both outside and inside the quotes."""
    padding = lit(_PADDING)
    trimmed = btrim(cell, padding)
    return when(cell.contains('"'), btrim(unquoted(trimmed), padding)).otherwise(
        trimmed
    )


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, ignoring padding; return null for any other text."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def infer_raw_cell_type(cell: Column) -> Column:
    """Return the `CELL_TYPES` index of an untrimmed cell from `split_cells`, or null if it is empty.

    Padding is significant: a padded integer is a double, and a padded NaN or a padding-only cell is a string.
    """
    text = unquoted(cell)
    is_double = parse_number(cell_text(cell)).isNotNull() | text.isin(
        *_NON_FINITE_LITERALS
    )
    return when(text.rlike(_INTEGER_PATTERN), 0).when(is_double, 1).when(text != "", 2)


def normalize_line(line: Column, n_columns: int) -> Column:
    """Normalize the line to exactly `n_columns` cells: finite numbers, empty, or placeholders such as `?` for text.

    Numbers must be in decimal or scientific notation; Spark's CSV parser alone would also accept `28d` and
    `0x1p3`. A single regex match handles nearly every line. The rest fall back to cell-by-cell
    normalization, which is ten times as expensive.
    """
    is_plain = line.rlike(
        rf"\A(?:{_PLAIN_LABEL_PATTERN}|{_PLAIN_NUMBER_PATTERN})(?:,{_PLAIN_NUMBER_PATTERN}){{{max(n_columns - 1, 0)}}}+\z"
    )
    masked_line = when(
        line >= "a",
        regexp_replace(line, rf"\A{_PLAIN_LABEL_PATTERN}", _TEXT_PLACEHOLDER),
    ).otherwise(line)
    cells = F.slice(
        concat(split_cells(line), array_repeat(lit(""), n_columns)), 1, n_columns
    )
    rewritten_line = array_join(
        transform(transform(cells, cell_text), _normalize_cell), ","
    )
    return when(is_plain, masked_line).otherwise(rewritten_line)


def parse_normalized_line(line: Column, n_columns: int) -> Column:
    """Parse a normalized line into a struct of doubles, with null for any cell that is not a finite number."""
    schema = ", ".join(f"_{index} double" for index in range(n_columns))
    return from_csv(
        replace(line, lit(_NON_FINITE_PLACEHOLDER), lit(_TEXT_PLACEHOLDER)),
        schema,
        {"nullValue": _TEXT_PLACEHOLDER},
    )


def mask_digits(line: Column) -> Column:
    """Replace each run of digits in a normalized line with one zero, reducing cardinality but preserving cell types."""
    return regexp_replace(line, f"[-+0123456789{_PADDING}]+", "0")


def parse_labelled_line(line: Column, n_columns: int) -> Column:
    """Parse a line consisting of a label followed by plain numbers into a struct of `numbers` and `shape`.

    Returns null unless the line has that format and exactly `n_columns` cells. This is a vectorized fast path:
    `numbers` matches `parse_normalized_line`, and `shape` encodes the same cell types as `mask_digits`.
    """
    field_names = [f"_{index}" for index in range(n_columns)]

    @arrow_udf(
        f"numbers struct<{', '.join(f'{name}: double' for name in field_names)}>, shape string"
    )
    def parse_batch(lines: pa.Array) -> pa.Array:
        cells = pc.split_pattern(lines, ",", max_splits=n_columns)
        has_expected_length = pc.equal(pc.list_value_length(cells), n_columns)
        is_match = pc.and_(
            has_expected_length, pc.match_substring_regex(lines, _LABELLED_LINE_PATTERN)
        ).fill_null(False)
        row_indices = np.flatnonzero(is_match.to_numpy(zero_copy_only=False))
        cell_indices = cells.offsets.to_numpy()[row_indices, None] + np.arange(
            1, n_columns
        )
        texts = pc.ascii_trim(cells.values.take(cell_indices.ravel()), _PADDING)

        values = np.zeros((len(lines), n_columns - 1))
        values[row_indices] = (
            texts.cast(pa.float64()).to_numpy().reshape(cell_indices.shape)
        )
        numbers = pa.StructArray.from_arrays(
            [pa.nulls(len(lines), pa.float64()), *values.T.copy()], field_names
        )

        has_decimal_point = (
            pc.match_substring(texts, ".")
            .to_numpy(zero_copy_only=False)
            .reshape(cell_indices.shape)
        )
        shape_chars = np.full((len(lines), 2 * n_columns - 1), b",")
        shape_chars[:, 0], shape_chars[row_indices, 2::2] = _TEXT_PLACEHOLDER, np.where(
            has_decimal_point, b".", b"0"
        )
        shapes = pa.array(shape_chars.view(f"S{shape_chars.shape[1]}").ravel()).cast(
            pa.string()
        )
        return pa.StructArray.from_arrays(
            [numbers, shapes], ["numbers", "shape"], mask=pc.invert(is_match)
        )

    return parse_batch(line)


def shape_type(cell: Column) -> Column:
    """Return the `CELL_TYPES` index of a cell masked by `mask_digits`, or null if it is empty."""
    return when(cell == "0", 0).when(cell == _TEXT_PLACEHOLDER, 2).when(cell != "", 1)


def infer_cell_types(cells: Column) -> Column:
    """Return the `shape_type` of each cell from `split_cells`."""
    shapes = transform(
        transform(cells, cell_text), lambda text: mask_digits(_normalize_cell(text))
    )
    return transform(shapes, shape_type)


def _normalize_cell(text: Column) -> Column:
    return (
        when((text == "") | parse_number(text).isNotNull(), text)
        .when(text.rlike(_INTEGER_PATTERN), _INTEGER_OVERFLOW_PLACEHOLDER)
        .when(text.isin(*_NON_FINITE_LITERALS), _NON_FINITE_PLACEHOLDER)
        .otherwise(_TEXT_PLACEHOLDER)
    )
