"""Parse CSV lines into cells and numeric values, and infer column types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    max_by,
    min_by,
    parse_json,
    posexplode,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from castline.functions.cells import (
    CELL_TYPES,
    cell_text,
    infer_cell_types,
    parse_labelled_line,
    shape_type,
    split_cells,
    normalize_line,
    parse_normalized_line,
    mask_digits,
    unquoted,
    infer_raw_cell_type,
)
from castline.functions.numeric import filter_names_by_value
from castline.operators.columns import with_column_once, with_struct_fields_once

# Maximum number of file layouts to broadcast. Each layout is just an id and a few numbers.
MAX_BROADCAST_FILES = 500_000


def check_headers(
    headers: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Validate each file's header against the required column names, using exact matching.

    Adds `n_columns`, `other_columns`, `missing_columns`, `accepted`, and the 1-based `positions` of the required
    and then the optional columns (0 if missing). Duplicate names resolve to their first occurrence.
    """
    positions = transform(
        lit([*required, *optional]),
        lambda name: array_position("names", name).cast("int"),
    )
    return (
        headers.withColumn("names", _parse_header_names())
        .withColumns({"n_columns": size("names"), "positions": positions})
        .withColumn("other_columns", _extra_cells("names"))
        .withColumn(
            "missing_columns",
            filter_names_by_value(
                col("positions"), required, lambda position: position == 0
            ),
        )
        .withColumn("accepted", size("missing_columns") == 0)
        .drop("names", "header_text")
    )


def _parse_header_names() -> Column:
    return coalesce(transform(split_cells(col("header_text")), unquoted), array())


def _extra_cells(cells_col: str) -> Column:
    return F.filter(cells_col, lambda _, index: ~array_contains("positions", index + 1))


def get_first_header(headers: DataFrame) -> list[str]:
    """Return the trimmed column names of the first file with a header, or an empty list if there is none."""
    first_header = headers.filter(col("header_text").isNotNull()).agg(
        min_by("header_text", "file_id").alias("text")
    )
    return (
        first_header.select(transform(split_cells(col("text")), cell_text)).first()[0]
        or []
    )


def select_data_lines(
    lines: DataFrame, headers: DataFrame, max_broadcast_files: int = MAX_BROADCAST_FILES
) -> DataFrame:
    """Return the lines after each file's `header_no`, joined with any additional columns in `headers`.

    `headers` must list every file and is read twice, so it should be materialised. The most common layout is
    inlined as a literal, so normally only a few layouts are broadcast and no lines are shuffled.
    """
    layout_columns = headers.drop("file_id", "header_text", "n_rows").columns
    layouts = headers.select(
        "file_id", "n_rows", struct(*layout_columns).alias("layout")
    )
    common_layout_json, n_other_files, n_rows = (
        layouts.groupBy("layout")
        .agg(count("*").alias("n_files"), F.sum("n_rows").alias("n_rows"))
        .agg(
            to_json(max_by("layout", "n_files")),
            F.sum("n_files") - F.max("n_files"),
            F.sum("n_rows"),
        )
        .first()
    )
    common_layout = parse_json(lit(common_layout_json)).cast(
        layouts.schema.toNullable()["layout"].dataType
    )
    if (n_other_files or 0) <= max_broadcast_files:
        joined = lines.join(
            broadcast(layouts.filter(col("layout") != common_layout)), "file_id", "left"
        )
    else:
        joined = _join_files_skew_aware(lines, layouts, n_rows // max_broadcast_files)
    lines_with_layout = joined.withColumn(
        "layout", coalesce("layout", common_layout)
    ).select(*lines.columns, "layout.*")
    return lines_with_layout.filter(col("line_no") > col("header_no")).drop("header_no")


def _join_files_skew_aware(
    lines: DataFrame, files: DataFrame, row_threshold: int
) -> DataFrame:
    """Join lines to file metadata, using a broadcast join for large files to avoid skew and a shuffle join for the rest.

    The caller sets `row_threshold` to a fraction of the total row count, which bounds the number of large files.
    """
    is_large = col("n_rows") > row_threshold
    large_files = broadcast(files.filter(is_large))
    small_files = files.filter(~is_large).hint("shuffle_hash")
    return lines.join(large_files, "file_id").union(
        lines.join(large_files, "file_id", "anti").join(small_files, "file_id")
    )


def with_text_columns(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the string columns `names` from the cells at the `positions` found by `check_headers` (null if missing).

    Only cells containing quotes go through `cell_text`. The others keep their padding, which `parse_number` accepts.
    """
    line = col("line_text")
    cells = split_cells(col("line_text"))
    unquoted_cells = transform(
        cells, lambda cell: when(cell.contains('"'), cell_text(cell)).otherwise(cell)
    )
    split_lines = with_column_once(
        lines, "cells", when(line.contains('"'), unquoted_cells).otherwise(cells)
    )
    text_columns = {
        name: get("cells", col("positions")[index] - 1)
        for index, name in enumerate(names)
    }
    return split_lines.withColumns(text_columns).drop("cells")


def normalize_by_name(lines: DataFrame, n_columns: int) -> DataFrame:
    """Add `tidy`, the normalized line of the `n_columns` cells located by `check_headers`, and `other_types` for the rest."""
    selected_cells_sql = ", ".join(
        f"try_element_at(cells, positions[{index}])" for index in range(n_columns)
    )
    return (
        lines.withColumn("cells", split_cells(col("line_text")))
        .withColumn(
            "other_types",
            when(size("cells") > n_columns, infer_cell_types(_extra_cells("cells"))),
        )
        .selectExpr(
            "* EXCEPT (cells)",
            f"array_join(array({selected_cells_sql}), ',', '') AS tidy",
        )
        .withColumn("tidy", normalize_line(col("tidy"), n_columns))
    )


def normalize_by_position(lines: DataFrame, n_columns: int) -> DataFrame:
    """Add `tidy`, the normalized line of the first `n_columns` cells. Short lines are padded with empty cells."""
    return lines.withColumn("tidy", normalize_line(col("line_text"), n_columns))


def with_numeric_columns(
    normalized_lines: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Parse the cells of `tidy` into the columns `names`. Anything other than a finite number becomes null."""
    return with_struct_fields_once(
        normalized_lines, names, parse_normalized_line(col("tidy"), len(names))
    )


def parse_by_position(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add each line's `shape` and parse its leading cells into the columns `names`, as finite numbers or null.

    Normalizing, masking and parsing a wide line is expensive, so it is only the fallback when `parse_labelled_line` fails.
    """
    line = col("line_text")
    normalized_line = col("tidy")
    needs_fallback = col("labelled").isNull()
    parsed = lines.withColumn("labelled", parse_labelled_line(line, len(names)))
    normalized = parsed.withColumn(
        "tidy", when(needs_fallback, normalize_line(line, len(names)))
    )
    shape = when(needs_fallback, mask_digits(normalized_line)).otherwise(
        col("labelled.shape")
    )
    numbers = when(
        needs_fallback, parse_normalized_line(normalized_line, len(names))
    ).otherwise(col("labelled.numbers"))
    return normalized.select(
        *lines.columns, shape.alias("shape"), inline(array(numbers)).alias(*names)
    )


def infer_types(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per column with the narrowest type that fits its non-empty cells, and its empty cell count.

    Lines are grouped by `shape` first, so only the few distinct shapes are split. A placeholder shape
    with a count of zero ensures that every column gets a row even if the input is empty.
    """
    placeholder = lines.sparkSession.range(1, numPartitions=1).select(
        lit("," * len(names)), lit(0)
    )
    shape_counts = (
        lines.select("shape", lit(1).alias("n"))
        .union(placeholder)
        .groupBy("shape")
        .agg(F.sum("n").alias("n"))
    )
    cells = shape_counts.select(
        "n",
        posexplode(F.slice(split("shape", ","), 1, len(names))).alias("place", "cell"),
    )
    column_stats = cells.groupBy("place").agg(
        F.max(shape_type(col("cell"))).alias("type"),
        F.sum("n").alias("n_rows"),
        F.sum(when(col("cell") == "", col("n"))).alias("n_empty"),
    )
    return column_stats.select(
        (col("place") + 1).alias("column_no"),
        get(lit(list(names)).cast("array<string>"), "place").alias("column_name"),
        _type_name(col("type")),
        "n_rows",
        "n_empty",
    )


def infer_extra_column_types(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the `inferred_type` of each extra (non-required) `column_name` across the files in `layouts`."""
    cells = lines.select("file_id", posexplode("other_types").alias("place", "type"))
    types_per_file = cells.groupBy("file_id", "place").agg(F.max("type").alias("type"))
    names = layouts.select(
        "file_id", posexplode("other_columns").alias("place", "column_name")
    )
    return (
        names.join(types_per_file, ["file_id", "place"], "left")
        .groupBy("column_name")
        .agg(_type_name(F.max("type")))
    )


def infer_file_types(
    lines: DataFrame, headers: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Return one row per file and header column with the narrowest `infer_raw_cell_type` that fits its non-empty cells.

    Each task pre-aggregates by file and column, so only partial aggregates are shuffled, regardless of file size.
    """
    cells = select_data_lines(lines, headers).select(
        "file_id", posexplode(split_cells(col("line_text")))
    )
    cell_types = cells.select(
        "file_id",
        (col("pos") + 1).alias("column_no"),
        infer_raw_cell_type(col("col")).alias("type"),
    )
    column_stats = cell_types.groupBy("file_id", "column_no").agg(
        F.max("type").alias("type"), count("type").alias("n_values")
    )
    names = headers.withColumn("names", _parse_header_names()).select(
        "file_id", "names", posexplode("names")
    )
    is_first_occurrence = array_position("names", col("col")) == col("pos") + 1
    header_columns = names.select(
        "file_id",
        (col("pos") + 1).alias("column_no"),
        col("col").alias("column_name"),
        (col("col").isin(*required) & is_first_occurrence).alias("is_required"),
    )
    joined = header_columns.join(column_stats, ["file_id", "column_no"], "left")
    return joined.select(
        *header_columns.columns,
        _type_name(col("type")),
        zeroifnull("n_values").alias("n_values"),
    )


def _type_name(type_index: Column) -> Column:
    return coalesce(get(lit(list(CELL_TYPES)), type_index), lit("string")).alias(
        "inferred_type"
    )
