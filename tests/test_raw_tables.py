"""Test training and scoring on raw tables. The malformed cells and files here are synthetic."""

import math
import re
from itertools import groupby

import numpy as np
import pytest

from castline.operators.columns import DataError
from castline.operators.estimators import SettingError
from castline.plans.raw_tables import fit_table, train_and_score_table
from castline.plans.scoring import score_table
from castline.sources.models import load_model, read_note
from tests.support import (
    HEADER,
    make_csv_lines,
    make_csv_text,
    append_rows,
    least_squares,
    predict_linear,
    generate_concrete_tests,
    read_stored_rows,
)

NAMES = HEADER.split(",")
LINE = "310,20,0,180,4.5,990,760,28"


def parse_number(cell: str) -> float | None:
    text = cell.strip(' \t"')
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text
    ) and math.isfinite(float(text))
    return float(text) if is_number else None


def parse_expected_rows(data_dir) -> dict[tuple[int, int], list]:
    """Parse each data line into nine numbers (None if invalid), skipping files with missing feature columns."""
    lines = sorted(
        tuple(row.values())
        for row in read_stored_rows(data_dir, "concrete_csv")
        if row["line_text"].strip(" \t")
    )
    parsed_rows = {}
    for file_id, file_lines in groupby(lines, lambda line: line[0]):
        (_, header), *data_lines = (
            (line_number, re.findall(r'((?:[^,"]|"[^"]*")*),', text + ","))
            for _, line_number, text in file_lines
        )
        header = [name.strip('"') for name in header]
        if set(NAMES[:-1]) <= set(header):
            for line_no, cells in data_lines:
                first_cell_by_column = dict(reversed(list(zip(header, cells))))
                parsed_rows[file_id, line_no] = [
                    parse_number(first_cell_by_column.get(name, "")) for name in NAMES
                ]
    return parsed_rows


@pytest.mark.parametrize("tables", ["data", "odd_data"])
def test_scores_match_least_squares_fit_on_complete_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines = parse_expected_rows(data_dir)
    complete_rows = np.array(
        [values for values in lines.values() if None not in values]
    )
    coefficients = least_squares(complete_rows[:, :-1], complete_rows[:, -1])
    rows = train_and_score_table(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(lines)
    for row in rows:
        *features, strength = values = lines[row[:2]]
        assert row.bad_columns == [
            name for name, value in zip(NAMES, values) if value is None
        ]
        assert row.strength == strength
        assert row.prediction == (
            None
            if None in features
            else pytest.approx(predict_linear(coefficients, features), abs=1e-6)
        )


def test_scores_unlabeled_files_and_overwrites_output_on_rerun(spark, tmp_path):
    unlabeled_lines = make_csv_lines(
        1, ",".join(NAMES[:-1]), LINE, LINE.replace("28", "28d")
    )
    append_rows(
        tmp_path,
        "concrete_csv",
        [
            *unlabeled_lines,
            *make_csv_lines(2, HEADER.replace("Water", "water"), f"{LINE},30"),
        ],
    )

    def run() -> list:
        return sorted(
            train_and_score_table(spark, str(tmp_path), f"{tmp_path}/out").collect()
        )

    assert run() == [
        (1, 2, ["Strength"], None, None),
        (1, 3, ["Age", "Strength"], None, None),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/refused_files").collect() == [
        (2, ["Water"], 1)
    ]

    # With fewer rows than coefficients, any least-squares solution fits every row exactly.
    append_rows(
        tmp_path,
        "concrete_csv",
        make_csv_lines(3, *make_csv_text(generate_concrete_tests(4)).splitlines()),
    )
    valid_row, malformed_row, *labeled_rows = run()
    assert math.isfinite(valid_row.prediction) and malformed_row.prediction is None
    assert [row.prediction for row in labeled_rows] == pytest.approx(
        [row.strength for row in labeled_rows], abs=1e-5
    )
    assert spark.read.parquet(f"{tmp_path}/out/scores").count() == 6


def test_empty_input_returns_no_scores(spark, empty_data):
    assert train_and_score_table(spark, empty_data).collect() == []


def test_keeps_mostly_invalid_feature_column_and_scores_typed_rows(spark, tmp_path):
    cells = [
        (k, f" {k} " if k < 8 else "n/a", k * k % 7, str(1 + 2 * k - k * k % 7))
        for k in range(20)
    ]
    raw_df = spark.createDataFrame(cells, "id int, a string, b int, y string")
    model_path = f"{tmp_path}/model"
    fit_table(raw_df, "y", ["id"], "rf", model_path, numTrees=1)
    report = fit_table(raw_df, "y", ["id"], "lr", model_path)
    assert [report[name] for name in ("features", "n_dropped", "bad_cells")] == [
        ["a", "b"],
        12,
        {"a": 12},
    ]
    assert (
        read_note(spark, model_path) == report
        and load_model(spark, model_path).version == 2
    )

    typed_df = spark.createDataFrame(
        [(1, 1.0, 3.0), (2, None, math.nan), (3, 1.0, math.inf)],
        "n int, b float, a double",
    )
    scores = sorted(
        score_table(
            typed_df, model_path, f"{tmp_path}/scores", list_bad_cells=True
        ).collect()
    )
    assert [row[3:] for row in scores] == [
        ([], pytest.approx(6)),
        (["a", "b"], None),
        (["a"], None),
    ]


def test_supports_column_names_with_dots_and_spaces(spark, tmp_path):
    df = spark.range(20).selectExpr(
        "nullif(string(id), '0')", "id * id % 7", "1 + 2 * id"
    )
    df = df.toDF("a.b", "c (kg)", "y.z")
    fit_table(df, "y.z", [], "lr", f"{tmp_path}/model")
    scores = score_table(
        df, f"{tmp_path}/model", f"{tmp_path}/scores", list_bad_cells=True
    ).collect()
    assert sorted(row[2:] for row in scores)[:2] == [
        (1, ["a.b"], None),
        (3, [], pytest.approx(3)),
    ]


def test_fit_table_rejects_invalid_arguments(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "id AS y")
    with pytest.raises(DataError, match="missing: note"):
        fit_table(df, "y", ["note"], "lr", str(tmp_path))
    with pytest.raises(DataError, match="no column is left"):
        fit_table(df, "y", ["id"], "lr", str(tmp_path))
    with pytest.raises(SettingError, match="unknown model kind"):
        fit_table(df, "y", [], "svm", str(tmp_path))
    with pytest.raises(DataError, match="named prediction"):
        fit_table(df.toDF("prediction", "y"), "y", [], "lr", str(tmp_path))
