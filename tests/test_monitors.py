"""Test that streaming jobs produce the same final table regardless of batch boundaries or crashes."""

import random
from collections import Counter
from datetime import date
from unittest.mock import patch

import numpy as np
import pytest

from castline.domain import concrete
from castline.streaming import (
    lab_monitors,
    lab_monitors_sql,
    reply_monitors,
    reply_monitors_sql,
    request_monitors,
    request_monitors_sql,
)
from tests.support import (
    HEADER,
    read_complete_requests,
    assert_matches_sql,
    at,
    class_of,
    load_clean_arrays,
    delete_last_commit,
    append_rows,
    least_squares,
    predict_linear,
    make_message,
    generate_concrete_tests,
    make_reply,
    make_request,
    read_stored_rows,
    read_rejected_files,
    write_rejected_files,
)


def run_incrementally_with_crash(
    spark, job, source_dir, work_dir, streaming_tables, static_tables=()
):
    """Run the job on `streaming_tables` split randomly into three batches, simulating a crash after the second."""
    data_dir = str(work_dir / "data")
    output_dir = str(work_dir / "output")
    for table in static_tables:
        append_rows(data_dir, table, read_stored_rows(source_dir, table))
    rng = random.Random(0)
    batch_assignments = {
        table: [
            (row["file_id"] % 3 if "file_id" in row else rng.randrange(3), row)
            for row in read_stored_rows(source_dir, table)
        ]
        for table in streaming_tables
    }
    for batch_index in range(3):
        for table, rows in batch_assignments.items():
            append_rows(
                data_dir,
                table,
                [row for assigned_batch, row in rows if assigned_batch == batch_index],
            )
        result = job(spark, data_dir, output_dir)
        if batch_index == 1:
            delete_last_commit(output_dir)
    return result


CASES = {
    request_monitors.stream_request_gate: (
        request_monitors_sql.STREAM_REQUEST_GATE,
        ["model_requests"],
    ),
    request_monitors.stream_request_quarantine: (
        request_monitors_sql.STREAM_REQUEST_QUARANTINE,
        ["model_requests"],
    ),
    request_monitors.stream_request_rates: (
        request_monitors_sql.STREAM_REQUEST_RATES,
        ["model_requests"],
    ),
    request_monitors.stream_out_of_range_requests: (
        request_monitors_sql.STREAM_OUT_OF_RANGE_REQUESTS,
        ["model_requests"],
    ),
    reply_monitors.stream_latest_reply_upsert: (
        reply_monitors_sql.STREAM_LATEST_REPLY_UPSERT,
        ["reply_archive"],
    ),
    reply_monitors.stream_daily_error: (
        reply_monitors_sql.STREAM_DAILY_ERROR,
        ["reply_archive", "lab_results"],
    ),
    lab_monitors.stream_class_distribution: (
        lab_monitors_sql.STREAM_CLASS_DISTRIBUTION,
        ["concrete_csv"],
    ),
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_incremental_run_with_crash_matches_reference_sql(spark, data, tmp_path, job):
    sql, streaming_tables = CASES[job]
    assert_matches_sql(
        run_incrementally_with_crash(
            spark, job, data, tmp_path, streaming_tables, ["concrete_tests"]
        ),
        data,
        sql,
    )


def test_predicted_classes_are_counted_by_event_date(spark, data, tmp_path):
    coefficients = least_squares(*load_clean_arrays(data)[1:])
    requests = [
        r
        for r in read_complete_requests(data, [concrete.REGRESSOR_NAME]).values()
        if np.isfinite(r["features"]).all()
    ]
    counts = Counter(
        (r["msg_ts"].date(), class_of(predict_linear(coefficients, r["features"])))
        for r in requests
    )
    daily_totals = Counter(r["msg_ts"].date() for r in requests)
    job = request_monitors.stream_predicted_class_counts
    rows = run_incrementally_with_crash(
        spark, job, data, tmp_path, ["model_requests"], ["concrete_tests"]
    ).collect()
    assert sorted(rows) == sorted(
        (day, name, n, n / daily_totals[day]) for (day, name), n in counts.items()
    )


def test_incremental_refit_matches_batch_fit(spark, data, tmp_path):
    _, features, strengths = load_clean_arrays(data)
    rows = run_incrementally_with_crash(
        spark, lab_monitors.stream_linear_refit, data, tmp_path, ["concrete_tests"]
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        item for item in Counter(features[:, 7]).items() if item[1] >= 30
    )
    for row in rows:
        mixes = features[features[:, 7] == row.age, :7]
        target = strengths[features[:, 7] == row.age]
        assert row.coefficients == pytest.approx(least_squares(mixes, target))
        assert row.rmse == pytest.approx(
            np.sqrt(np.mean((predict_linear(row.coefficients, mixes) - target) ** 2))
        )


def test_daily_error_handles_late_replies_and_retracted_results(spark, tmp_path):
    def append_and_run(replies, lab_results):
        append_rows(tmp_path, "reply_archive", replies)
        append_rows(tmp_path, "lab_results", lab_results)
        return reply_monitors.stream_daily_error(
            spark, str(tmp_path), f"{tmp_path}/output"
        ).collect()

    assert append_and_run([], [(1, "a", 30.0, at(20))]) == []
    assert append_and_run([make_message(0, make_reply("a", 33.0), at(3))], []) == [
        (date(2025, 3, 3), 1, 33, 30, 3)
    ]
    out_of_order_replies = [
        make_message(1, make_reply("a", 31.0), at(5)),
        make_message(2, make_reply("a", 99.0), at(4)),
    ]
    assert append_and_run(out_of_order_replies, [(0, "a", 1.0, at(19))]) == [
        (date(2025, 3, 5), 1, 31, 30, 1)
    ]
    assert append_and_run([], [(2, "a", None, at(21))]) == []


def test_late_result_does_not_reaggregate_entire_day(spark, tmp_path):
    append_rows(
        tmp_path,
        "reply_archive",
        [make_message(k, make_reply(f"r{k}", 30.0), at(3)) for k in range(2500)],
    )
    append_rows(
        tmp_path, "lab_results", [(k, f"r{k}", 30.0, at(20)) for k in range(2500)]
    )
    reply_monitors.stream_daily_error(spark, str(tmp_path), f"{tmp_path}/output")
    append_rows(tmp_path, "lab_results", [(2500, "r7", 80.0, at(25))])
    with patch.object(
        reply_monitors, "_bucket_sums", side_effect=reply_monitors._bucket_sums
    ) as bucket_sums_spy:
        daily_metrics = reply_monitors.stream_daily_error(
            spark, str(tmp_path), f"{tmp_path}/output"
        ).collect()
    assert daily_metrics == [(date(2025, 3, 3), 2500, 30, 30.02, 1)]
    assert 0 < sum(call.args[0].count() for call in bucket_sums_spy.call_args_list) < 25


def test_resumed_monitor_reuses_model_after_training_data_changes(spark, tmp_path):
    for offset, extra_strength in enumerate([0, 1000]):
        append_rows(
            tmp_path,
            "concrete_tests",
            [
                (*test[:-1], test[-1] + extra_strength)
                for test in generate_concrete_tests(60)
            ],
        )
        append_rows(
            tmp_path, "model_requests", [make_message(offset, make_request("a"))]
        )
        counts = request_monitors.stream_predicted_class_counts(
            spark, str(tmp_path), f"{tmp_path}/output"
        ).collect()
        assert [(row.predicted_class, row.n_requests) for row in counts] == [
            ("C20/25", offset + 1)
        ]


def test_class_monitor_records_all_rejected_files(spark, tmp_path):
    rejected_files = write_rejected_files(tmp_path / "inbox")
    lab_monitors.watch_class_distribution(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/output"
    )
    assert read_rejected_files(spark, tmp_path / "output") == rejected_files


def test_class_distribution_updates_as_csv_files_arrive(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    line = "310,20,0,180,4.5,990,760,28"
    input_dir.mkdir()

    def write_and_run(file_name, text):
        (input_dir / file_name).write_text(text)
        return sorted(
            lab_monitors.watch_class_distribution(
                spark, str(input_dir), f"{tmp_path}/output"
            ).collect()
        )

    assert write_and_run("refused.csv", f"Cement\n{line},31") == []
    assert write_and_run("a.csv", f"\n{HEADER}\n{line},31\n{line},31\n{line},?") == [
        ("C30/37", 2, 1, 31)
    ]
    reordered = f"Strength,{HEADER}\n34,{line}\n12,{line}"
    assert write_and_run("b.csv", reordered) == [
        ("C12/15", 1, 1, 12),
        ("C30/37", 3, 2, 32),
    ]
