"""CSV ingestion into typed tables, and file validation to run before training."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, when

from castline.domain import concrete, news
from castline.functions.cells import cell_text, first_cell, mask_digits
from castline.functions.numeric import all_not_null, quoted
from castline.operators.columns import DataError, require_columns
from castline.operators.csv_parsing import (
    check_headers,
    select_data_lines,
    get_first_header,
    infer_file_types,
    infer_extra_column_types,
    infer_types,
    parse_by_position,
    normalize_by_name,
    normalize_by_position,
    with_numeric_columns,
    with_text_columns,
)
from castline.session import run_concurrently
from castline.sources.csv_files import CsvFiles, read_csv_files
from castline.sources.storage import checkpoint_rows, create_scratch_folder, staged
from castline.sources.tables import replace_table, table_path, write_batch_once

log = logging.getLogger(__name__)

_REQUIRED_HEADERS = list(concrete.HEADER_NAMES.values())
_MAX_LOGGED_REJECTIONS = 20


@dataclass(frozen=True)
class LoadedLines:
    """All data lines from a set of CSV files, with typed values and a `usable` validity flag.

    Files parsed using their own headers also have `layouts`, as returned by `validate_concrete_headers`.
    """

    lines: DataFrame
    header_names: list[str]
    layouts: DataFrame | None = None

    def usable(self) -> DataFrame:
        return self.lines.filter("usable").drop(
            "usable", "shape", "other_types", "line_text"
        )

    def rejected(self) -> DataFrame:
        return self.lines.filter(~col("usable")).select(
            "file_id", "line_no", "line_text"
        )

    @contextmanager
    def staged(
        self, strict: bool = False, plain: bool = False
    ) -> Iterator["LoadedLines"]:
        """Parse once and stage the lines for the block, forwarding `plain`. If `strict`, raise on an invalid line."""
        with staged(self.lines, "csv-lines", plain) as lines_df:
            staged_lines = replace(self, lines=lines_df)
            if strict and (line := staged_lines.rejected().first()):
                raise DataError(
                    f"file {line.file_id} has an unusable line: {line.line_text}"
                )
            yield staged_lines

    def summary(self) -> dict:
        """Return the inferred schema, total, valid and invalid line counts, and any file rejection counts."""
        jobs = [infer_types(self.lines, self.header_names).collect, self.usable().count]
        if self.layouts is not None:
            extra_types_df = infer_extra_column_types(
                self.lines, self.layouts.filter("accepted")
            )
            jobs += [
                extra_types_df.collect,
                get_rejected_files(self.layouts).agg(count("*"), F.sum("n_rows")).first,
            ]
        columns, n_valid, *file_results = run_concurrently(
            self.lines.sparkSession, jobs
        )
        summary = {
            "schema": {
                column.column_name: column.inferred_type for column in sorted(columns)
            },
            "n_lines": columns[0].n_rows,
            "n_usable": n_valid,
            "n_unusable": columns[0].n_rows - n_valid,
        }
        if file_results:
            extra_types, (n_rejected_files, n_rejected_lines) = file_results
            summary |= {
                "other_columns": dict(sorted(extra_types)),
                "n_refused_files": n_rejected_files,
            }
            summary |= {"n_refused_lines": n_rejected_lines or 0}
        return summary


def validate_concrete_headers(
    files: CsvFiles, require_any: bool = True, require_strength: bool = True
) -> DataFrame:
    """Validate concrete file headers. Only the first rejections are logged; every job writes all to `refused_files`."""
    n_required = len(concrete.VALUES if require_strength else concrete.FEATURES)
    layouts_df = checkpoint_rows(
        check_headers(
            files.headers,
            _REQUIRED_HEADERS[:n_required],
            _REQUIRED_HEADERS[n_required:],
        )
    )
    rejected_preview = (
        get_rejected_files(layouts_df)
        .orderBy("file_id")
        .head(_MAX_LOGGED_REJECTIONS + 1)
    )
    rejection_messages = [
        f"file {file.file_id} lacks {', '.join(file.missing_columns)}"
        for file in rejected_preview
    ]
    if len(rejection_messages) > _MAX_LOGGED_REJECTIONS:
        rejection_messages[-1] = (
            f"{get_rejected_files(layouts_df).count() - _MAX_LOGGED_REJECTIONS} more files"
        )
    for message in rejection_messages:
        log.warning("Refused: %s", message)
    if require_any and layouts_df.filter("accepted").isEmpty():
        raise DataError(
            "; ".join(["no file has all required columns", *rejection_messages])
        )
    return layouts_df


def get_rejected_files(layouts_df: DataFrame) -> DataFrame:
    """Return each file that lacks required columns, with the missing column names and its data line count."""
    return layouts_df.filter(~col("accepted")).select(
        "file_id", "missing_columns", "n_rows"
    )


def ingest_concrete_batch(files: CsvFiles, output: str, batch_id: int) -> DataFrame:
    """Return the valid lines of a micro-batch of concrete files. Add rejected files to `refused_files` in `output`."""
    layouts_df = validate_concrete_headers(files, require_any=False)
    write_batch_once(
        get_rejected_files(layouts_df), f"{output}/refused_files/batch={batch_id}"
    )
    return load_concrete(files, layouts_df).usable()


def load_concrete(files: CsvFiles, layouts_df: DataFrame | None = None) -> LoadedLines:
    """Parse the accepted concrete files. A line is valid if its nine required fields are numeric."""
    layouts_df = validate_concrete_headers(files) if layouts_df is None else layouts_df
    normalized_df = normalize_by_name(
        _get_accepted_lines(files, layouts_df), len(_REQUIRED_HEADERS)
    )
    parsed_df = with_numeric_columns(normalized_df, concrete.VALUES).withColumn(
        "shape", mask_digits(col("tidy"))
    )
    lines_df = _validate_lines(
        files,
        parsed_df,
        [*concrete.VALUES, "other_types"],
        all_not_null(concrete.VALUES),
    )
    return LoadedLines(lines_df, _REQUIRED_HEADERS, layouts_df)


def parse_concrete_cells(files: CsvFiles, layouts_df: DataFrame) -> DataFrame:
    """Parse the accepted files' data lines into `file_id`, `line_no` and nine string columns named by header."""
    lines_df = with_text_columns(
        _get_accepted_lines(files, layouts_df), _REQUIRED_HEADERS
    )
    return lines_df.selectExpr("file_id", _get_line_no_expr(files), *_REQUIRED_HEADERS)


def load_news(files: CsvFiles, columns: Sequence[str] | None = None) -> LoadedLines:
    """Parse news files by field position: the URL first, then numeric fields.

    Column names come from `columns` or else the first file's header, and are lowercased. A line is
    valid if every field except the URL is numeric and its share count can be log-transformed.
    """
    lines_df, header = _get_news_lines(files, columns)
    names = [name.lower() for name in header]
    require_columns(names, ["url", "shares"])
    if names[0] != "url" or len(set(names)) < len(names):
        raise DataError(
            f"the columns must start with url and have distinct names: {', '.join(header)}"
        )
    url = nullif(cell_text(first_cell(col("line_text"))), lit(""))
    parsed_df = parse_by_position(lines_df, names).withColumn("url", url)
    return LoadedLines(
        _validate_lines(
            files, parsed_df, names, all_not_null(names[1:]) & news.has_valid_target()
        ),
        header,
    )


def ingest_concrete(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    require_any: bool = True,
) -> DataFrame:
    """Load concrete CSV files into the `tests` table under `output`, overwriting any previous load.

    Invalid lines are written to `quarantine`, with a `line_no` if they come from an archive, or
    raise an error if `strict` is set. Files missing a required column are listed in `refused_files`;
    if `require_any` is set, an error is raised when no file is accepted.
    """
    files = read_csv_files(spark, source)
    layouts_df = validate_concrete_headers(files, require_any)
    with load_concrete(files, layouts_df).staged(strict) as loaded:
        tables = {
            "tests": loaded.usable().select("file_id", *concrete.VALUES),
            "quarantine": loaded.rejected(),
            "refused_files": get_rejected_files(layouts_df),
        }
        writes = [
            partial(replace_table, df, f"{output}/{name}")
            for name, df in tables.items()
        ]
        return run_concurrently(spark, writes)[0]


def concrete_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the valid lines of the concrete CSV files into a typed table and quarantine invalid lines."""
    output = output or create_scratch_folder(spark, "ingest")
    return ingest_concrete(
        spark, table_path(data_dir, "concrete_csv"), output, require_any=False
    )


def concrete_csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing required columns and data line count of each concrete CSV file."""
    headers_df = read_csv_files(spark, table_path(data_dir, "concrete_csv")).headers
    layouts_df = check_headers(headers_df, _REQUIRED_HEADERS)
    return layouts_df.select(
        "file_id", "n_columns", "missing_columns", "accepted", "n_rows"
    )


def concrete_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each concrete CSV file, including extra columns, before any casting or rejection."""
    files = read_csv_files(spark, table_path(data_dir, "concrete_csv"))
    return infer_file_types(
        files.lines, checkpoint_rows(files.headers), _REQUIRED_HEADERS
    )


def news_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the news CSV files from all lines, to reveal numeric columns that contain text."""
    lines_df, header = _get_news_lines(
        read_csv_files(spark, table_path(data_dir, "news_csv"))
    )
    return infer_types(
        normalize_by_position(lines_df, len(header)).withColumn(
            "shape", mask_digits(col("tidy"))
        ),
        header,
    )


def _get_accepted_lines(files: CsvFiles, layouts_df: DataFrame) -> DataFrame:
    # A null `header_no` matches no data lines, which filters out rejected files.
    accepted_df = layouts_df.selectExpr(
        "file_id", "n_rows", "IF(accepted, header_no, NULL) AS header_no", "positions"
    )
    return select_data_lines(files.lines, accepted_df)


def _get_line_no_expr(files: CsvFiles) -> str:
    return "line_no" if files.has_positions else "bigint(NULL) AS line_no"


def _get_news_lines(
    files: CsvFiles, columns: Sequence[str] | None = None
) -> tuple[DataFrame, list[str]]:
    headers_df = checkpoint_rows(files.headers)
    return select_data_lines(files.lines, headers_df), list(
        columns or get_first_header(headers_df)
    )


def _validate_lines(
    files: CsvFiles, parsed_df: DataFrame, columns: Sequence[str], is_valid: Column
) -> DataFrame:
    """Return the lines with `columns`, `shape` and the `usable` flag. Only invalid lines keep their raw text."""
    flagged_df = parsed_df.withColumn("usable", is_valid).withColumn(
        "line_text", when(~col("usable"), col("line_text"))
    )
    return flagged_df.selectExpr(
        "file_id",
        _get_line_no_expr(files),
        "line_text",
        "shape",
        *map(quoted, columns),
        "usable",
    )
