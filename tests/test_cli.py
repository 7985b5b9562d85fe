import json
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

from castline import cli
from castline.catalog import MONITORS
from castline.domain.concrete import MODEL_NAMES
from castline.sources.topics import FolderTopic
from castline.streaming.running import StreamJob
from tests.support import (
    HEADER,
    assert_same_rows,
    append_rows,
    make_message,
    generate_concrete_tests,
    make_request,
)


@pytest.fixture
def run(spark):
    def run_command(command_line: str) -> None:
        args = cli.build_parser().parse_args(shlex.split(command_line))
        args.run(spark, args)

    return run_command


@pytest.fixture
def csv_folder(tmp_path):
    (tmp_path / "csv").mkdir()
    lines = [
        HEADER,
        *(",".join(map(str, row[1:])) for row in generate_concrete_tests(200)),
    ]
    (tmp_path / "csv" / "tests.csv").write_text("\n".join(lines))
    return tmp_path / "csv"


def test_train_serve_and_score_from_csv_end_to_end(spark, run, csv_folder, tmp_path):
    run(
        f"train-classifier --input {csv_folder} --output {tmp_path}/out --set numTrees=3 --set impurity=entropy"
    )
    assert json.loads((tmp_path / "out" / "report.json").read_text())["n_usable"] == 200

    requests_path = append_rows(
        tmp_path,
        "model_requests",
        [make_message(0, make_request("backlog", "classes"))],
    )
    serve_command = (
        f"serve --model {tmp_path}/out/model --model-name classes --source {requests_path} "
        f"--destination {tmp_path}/reply_archive.parquet --progress {tmp_path}/progress --until-caught-up"
    )
    run(serve_command)
    append_rows(
        tmp_path, "model_requests", [make_message(1, make_request("new", "classes"))]
    )
    run(serve_command)
    run(f"report reply_decode --data {tmp_path} --output {tmp_path}/decoded")
    assert [
        row.request_id for row in spark.read.parquet(f"{tmp_path}/decoded").collect()
    ] == ["new"]

    run(f"ingest --input {csv_folder} --output {tmp_path}/loaded")
    run(
        f"score --model {tmp_path}/out/model --input {tmp_path}/loaded/tests --output {tmp_path}/scores"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/scores").filter("prediction LIKE 'C%'").count()
        == 200
    )

    options = "--key water --target strength --features cement age --kind lr"
    run(
        f"train-table --input {tmp_path}/loaded/tests --output {tmp_path}/line {options}"
    )
    assert (
        json.loads((tmp_path / "line" / "report.json").read_text())["holdout"]["r2"]
        > 0.95
    )


def test_served_predictions_match_batch_scoring(
    spark, run, csv_folder, tmp_path, capsys
):
    model_path = f"{tmp_path}/out/model"
    mixes_path = tmp_path / "mixes.csv"
    run(
        f"train-classifier --input {csv_folder} --output {tmp_path}/out --set numTrees=3 --strict --sampled-split"
    )
    lines = [
        f"mix,{HEADER}",
        *(",".join(map(str, row)) for row in generate_concrete_tests(30, seed=1)),
    ]
    mixes_path.write_text("\n".join(lines).replace(",", " , "))
    run(f"score --model {model_path} --input {mixes_path} --output {tmp_path}/scores")
    run(
        f"send --input {mixes_path} --id-column mix --model-name classes --destination {tmp_path}/requests"
    )
    run(
        f"serve --model {model_path} --model-name classes --source {tmp_path}/requests --destination {tmp_path}/replies "
        f"--progress {tmp_path}/progress --start earliest --probability-as-array --until-caught-up"
    )
    replies = [
        json.loads(row.msg_value)
        for row in FolderTopic(f"{tmp_path}/replies").read(spark).collect()
    ]
    scores = {
        str(row.mix): row.prediction
        for row in spark.read.parquet(f"{tmp_path}/scores").collect()
    }
    assert (
        len(replies) == 30
        and {reply["request_id"]: reply["prediction"] for reply in replies} == scores
    )

    run(f"describe --model {model_path}")
    metadata = json.loads(capsys.readouterr().out)
    assert (metadata["version"], metadata["payload"]) == (1, HEADER.split(",")[:-1])
    for reply in replies:
        probabilities = dict(
            zip(metadata["classes"], reply["probability"], strict=True)
        )
        assert probabilities[reply["prediction"]] == max(probabilities.values())

    monitor_options = f"--data {tmp_path} --output {tmp_path}/watched --topic {tmp_path}/requests --until-caught-up"
    run(f"monitor stream_request_quarantine {monitor_options}")
    assert capsys.readouterr().out.count("other_model") == 30
    with pytest.raises(SystemExit, match="reads no topic"):
        run(f"monitor stream_linear_refit {monitor_options}")


def test_reports_and_monitors_print_result_tables(run, odd_data, tmp_path, capsys):
    run(f"report strength_class_distribution --data {odd_data}")
    stdout = capsys.readouterr().out
    assert (
        stdout.index("C100/115_plus")
        < stdout.index("|C12/15")
        < stdout.index("below_C12/15")
    )
    run(
        f"monitor stream_request_quarantine --data {odd_data} --output {tmp_path} --until-caught-up"
    )
    assert "other_model" in capsys.readouterr().out


def test_fits_full_table_and_lists_invalid_cells_when_scoring(spark, run, tmp_path):
    (tmp_path / "in.csv").write_text("id,x,y\n1,1,3\n2,2,5\n3,4,9\n4,n/a,1\n5,3,")
    run(
        f"fit-table --input {tmp_path}/in.csv --target y --ignore id --model {tmp_path}/model"
    )
    run(
        f"score --model {tmp_path}/model --input {tmp_path}/in.csv --output {tmp_path}/scores --list-bad-cells"
    )
    scores = sorted(spark.read.parquet(f"{tmp_path}/scores").collect())
    assert [row[3:] for row in scores[2:]] == [
        ([], pytest.approx(9)),
        (["x"], None),
        (["y"], pytest.approx(7)),
    ]


def test_jointly_trained_forests_match_separately_trained_forests(
    spark, run, csv_folder, tmp_path
):
    options = f"--input {csv_folder} --set numTrees=3 --set maxDepth=3"
    run(f"train-forests --output {tmp_path}/both {options}")
    for name, command in zip(MODEL_NAMES, ["train-classifier", "train-regressor"]):
        run(f"{command} --output {tmp_path}/apart/{name} {options}")
        joint_df, separate_df = (
            spark.read.parquet(f"{tmp_path}/{mode}/{name}/predictions")
            for mode in ("both", "apart")
        )
        assert_same_rows(joint_df.toArrow(), separate_df.toArrow())


@pytest.fixture
def halted_streams(monkeypatch):
    """Patch StreamJob.start to raise an error reporting the trigger interval instead of starting the stream."""

    def fake_start(job: StreamJob, until_caught_up: bool = False) -> None:
        raise InterruptedError(f"every {job.interval} seconds")

    monkeypatch.setattr(StreamJob, "start", fake_start)


@pytest.mark.parametrize("name", MONITORS)
def test_monitor_uses_trigger_interval(run, halted_streams, odd_data, tmp_path, name):
    with pytest.raises(InterruptedError, match="every 7.5 seconds"):
        run(f"monitor {name} --data {odd_data} --output {tmp_path} --interval 7.5")


def test_serve_uses_trigger_interval(
    run, halted_streams, csv_folder, odd_data, tmp_path
):
    run(f"train-regressor --input {csv_folder} --output {tmp_path}/out --kind lr")
    topic_options = f"--source {odd_data}/model_requests.parquet --destination {tmp_path}/replies --start earliest"
    with pytest.raises(InterruptedError, match="every 7.5 seconds"):
        run(
            f"serve --model {tmp_path}/out/model --model-name line {topic_options} --progress {tmp_path}/at --interval 7.5"
        )


def test_rejects_unknown_model_kind(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["train-classifier", "--input", "in", "--output", "out", "--kind", "gbt"]
        )
    assert "invalid choice: 'gbt'" in capsys.readouterr().err


def test_invalid_input_exits_with_error_message(tmp_path):
    (tmp_path / "tests.csv").write_text(HEADER.replace(",Strength", ""))
    command = [
        sys.executable,
        "-m",
        "castline",
        "ingest",
        "--input",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
    ]
    result = subprocess.run(
        command,
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert (
        "castline: no file has all required columns" in result.stderr
        and "tests.csv lacks Strength" in result.stderr
    )
