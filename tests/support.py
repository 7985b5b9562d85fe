"""Helpers for building small tables without Spark, and Python reference implementations for verifying jobs."""

import json
import math
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from castline.domain import concrete

PAYLOAD_NAMES = list(concrete.PAYLOAD_NAMES.values())
HEADER = ",".join(concrete.HEADER_NAMES.values())
MIX = (310.0, 20.0, 0.0, 180.0, 4.5, 990.0, 760.0, 28.0)
NEWS_FEATURES = ("timedelta", "kw_avg_avg", "is_weekend", "lda_00")

# Spark aborts a stage after four consecutive failed attempts.
N_LOSSES = 3

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LINE_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "line_no": pa.int64(), "line_text": pa.string()}
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "msg_partition": pa.int32(),
        "msg_offset": pa.int64(),
        "msg_ts": _TIMESTAMP_TYPE,
    }
)
SCHEMAS = {
    "concrete_tests": pa.schema(
        {
            "test_id": pa.int64(),
            **dict.fromkeys(concrete.VALUES, pa.float64()),
            "age": pa.int32(),
        }
    ),
    "concrete_csv": _LINE_SCHEMA,
    "news_articles": pa.schema(
        {
            "article_id": pa.int64(),
            "url": pa.string(),
            **dict.fromkeys(NEWS_FEATURES, pa.float64()),
            "shares": "int64",
        }
    ),
    "news_csv": _LINE_SCHEMA,
    "model_requests": _MESSAGE_SCHEMA,
    "reply_archive": _MESSAGE_SCHEMA,
    "lab_results": pa.schema(
        {
            "result_id": pa.int64(),
            "request_id": pa.string(),
            "strength": pa.float64(),
            "reported_at": _TIMESTAMP_TYPE,
        }
    ),
}


def append_rows(data_dir, table: str, rows) -> str:
    """Append rows (tuples or dicts) to a table as a new Parquet file and return the table path."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    schema = SCHEMAS[table]
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)
    return str(table_dir)


def read_stored_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def make_message(
    offset: int,
    value,
    ts: datetime = at(3),
    partition: int = 0,
    key: bytes | None = b"key",
) -> tuple:
    return (
        key,
        value.encode() if isinstance(value, str) else value,
        partition,
        offset,
        ts,
    )


def make_request(
    request_id, model=concrete.REGRESSOR_NAME, features=MIX, **overrides
) -> str:
    payload = dict(zip(PAYLOAD_NAMES, features)) | overrides
    return json.dumps({"request_id": request_id, "model": model, "payload": payload})


def make_reply(request_id, prediction, model=concrete.REGRESSOR_NAME, **fields) -> str:
    return json.dumps(
        {
            "request_id": request_id,
            "model": model,
            "prediction": prediction,
            **fields,
            "status": "OK",
        }
    )


def make_csv_lines(file_id: int, *lines: str) -> list[tuple]:
    return [(file_id, line_no, line) for line_no, line in enumerate(lines, start=1)]


def generate_concrete_tests(
    n_rows: int, seed: int = 0, first_id: int = 0
) -> list[tuple]:
    """Generate concrete tests whose strength is linear in cement and age, plus Gaussian noise."""
    rng = np.random.default_rng(seed)
    mixes = np.round(np.array(MIX[:7]) + rng.uniform(0, 150, (n_rows, 7)), 1).tolist()
    ages = rng.choice([7, 28, 90], n_rows).tolist()
    noise = rng.normal(0, 1, n_rows).tolist()
    return [
        (
            first_id + k,
            *mixes[k],
            ages[k],
            mixes[k][0] / 5 + ages[k] / 6 - 45 + noise[k],
        )
        for k in range(n_rows)
    ]


def make_csv_text(rows: list[tuple], header: str = HEADER) -> str:
    return "\n".join([header, *(",".join(map(str, row[1:])) for row in rows)])


def write_rejected_files(input_dir: Path) -> dict[str, tuple]:
    """Write 25 CSV files that lack a required column and return each file's missing columns and row count."""
    input_dir.mkdir(exist_ok=True)
    filenames = [f"refused-{k}.csv" for k in range(25)]
    for filename in filenames:
        (input_dir / filename).write_text(
            make_csv_text(generate_concrete_tests(10), HEADER.replace("Water", "water"))
        )
    return dict.fromkeys(filenames, (["Water"], 10))


def read_rejected_files(spark, output_dir) -> dict[str, tuple]:
    rows = spark.read.parquet(f"{output_dir}/refused_files").collect()
    return {Path(row.file_id).name: (row.missing_columns, row.n_rows) for row in rows}


def delete_last_commit(output_dir) -> None:
    """Simulate a stream crashing after writing its last batch but before committing it to the checkpoint."""
    commits_dir = Path(output_dir) / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def losing_the_executor(spark, every_seconds: float):
    """Simulate executor loss within the block by periodically dropping all cached partitions and shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def inject_failures() -> int:
        for n_failures in range(N_LOSSES):
            if stop_event.wait(every_seconds):
                return n_failures
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return N_LOSSES

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value) -> str:
    if isinstance(value, tuple):
        return "|".join(map(_sort_key, value))
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_matches_sql(df, data_dir, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result, ignoring row order."""
    assert_same_rows(df.toArrow(), run_sql(data_dir, sql))


def assert_same_rows(*tables: pa.Table) -> None:
    assert tables[0].column_names == tables[1].column_names
    actual, expected = (
        sorted(
            (_normalize_value([*row.values()]) for row in t.to_pylist()), key=_sort_key
        )
        for t in tables
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert _close(row, expected_row), f"{row} differs from {expected_row}"


def load_clean_arrays(data_dir) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the IDs, features and strengths of the concrete tests whose nine values are all finite."""
    rows = read_stored_rows(data_dir, "concrete_tests")
    values = np.array(
        [[row[name] for name in ("test_id", *concrete.VALUES)] for row in rows],
        dtype=float,
    )
    values = values[np.isfinite(values).all(axis=1)]
    return values[:, 0].astype(int), values[:, 1:-1], values[:, -1]


def least_squares(features, target) -> np.ndarray:
    return np.linalg.lstsq(
        np.column_stack([np.ones(len(target)), features]), target, rcond=None
    )[0]


def predict_linear(coefficients, features) -> np.ndarray:
    return coefficients[0] + np.asarray(features) @ np.asarray(coefficients[1:])


def r_squared(actual, predicted) -> float:
    return 1 - np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2) / np.var(
        actual
    )


def class_of(strength: float) -> str:
    return [
        name
        for lower_bound, name in concrete.STRENGTH_CLASSES.steps
        if lower_bound <= strength
    ][-1]


def read_complete_requests(
    data_dir, models, field_names=PAYLOAD_NAMES
) -> dict[tuple[int, int], dict]:
    """Return complete requests for the given models, keyed by (partition, offset), using Python's JSON parser."""
    requests = {}
    for row in read_stored_rows(data_dir, "model_requests"):
        try:
            body, _ = json.JSONDecoder().raw_decode(row["msg_value"].decode().lstrip())
            request_id, model, values = (
                body["request_id"],
                body["model"],
                [body["payload"][name] for name in field_names],
            )
        except (AttributeError, KeyError, TypeError, ValueError):
            continue
        all_numeric = all(
            type(x) in (int, float) or x in ("NaN", "Infinity", "-Infinity")
            for x in values
        )
        if all_numeric and request_id is not None and model in models:
            requests[row["msg_partition"], row["msg_offset"]] = {
                "request_id": (
                    request_id
                    if isinstance(request_id, str)
                    else json.dumps(request_id)
                ),
                "model": model,
                "features": tuple(map(float, values)),
                "msg_ts": row["msg_ts"],
            }
    return requests


def index_by_partition_offset(df) -> dict:
    """Collect a DataFrame's rows into a dict keyed by (partition, offset), asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {(row.msg_partition, row.msg_offset): row for row in rows}
    assert len(rows_by_key) == len(rows), "a message occurs more than once"
    return rows_by_key


def assert_accurate_predictions(data_dir, predictions: list[tuple]) -> None:
    """Assert that class or strength predictions agree for identical features and are accurate on labeled mixes."""
    assert len(
        {(repr(features), prediction) for features, prediction in predictions}
    ) == len({repr(f) for f, _ in predictions})
    _, features, strengths = load_clean_arrays(data_dir)
    by_features = dict(predictions)
    actual, predicted = zip(
        *(
            (y, by_features[x])
            for x, y in zip(map(tuple, features), strengths)
            if x in by_features
        )
    )
    if isinstance(predicted[0], str):
        assert set(by_features.values()) <= set(map(class_of, strengths))
        assert (
            np.mean(
                [
                    class_of(strength) == name
                    for strength, name in zip(actual, predicted)
                ]
            )
            > 0.25
        )
    else:
        assert (
            strengths.min() <= min(by_features.values())
            and max(by_features.values()) <= strengths.max()
        )
        assert r_squared(actual, predicted) > 0.7
