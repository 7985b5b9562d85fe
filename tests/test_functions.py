import csv
import hashlib
import io
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import avg, col, transform, unix_seconds, var_pop

from castline.domain.concrete import STRENGTH_CLASSES
from castline.functions import cells, draws, utc
from castline.functions.bands import Bands
from castline.functions.numeric import all_finite, all_not_null


def evaluate(spark, data_type, values, column_fn):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_class_lower_bound_matches_first_number_in_name(spark):
    names = STRENGTH_CLASSES.names
    lower_bounds = [float(name[1:].split("/")[0]) for name in names[1:]]
    assert evaluate(spark, "double", lower_bounds, STRENGTH_CLASSES.name) == names[1:]
    assert (
        evaluate(
            spark,
            "double",
            [math.nextafter(x, 0) for x in lower_bounds],
            STRENGTH_CLASSES.name,
        )
        == names[:-1]
    )


def test_only_finite_values_have_a_band(spark):
    assert (
        evaluate(
            spark,
            "double",
            [None, math.nan, math.inf, -math.inf],
            STRENGTH_CLASSES.name,
        )
        == [None] * 4
    )
    assert evaluate(
        spark, "double", [-1.0, 0.0, 9.0], Bands(((0, "low"), (5, "high"))).rank
    ) == [None, 0, 1]


def test_band_names_are_matched_exactly(spark):
    ranks = evaluate(
        spark,
        "string",
        ["below_C12/15", "C100/115_plus", "c12/15", None],
        STRENGTH_CLASSES.rank_of_name,
    )
    assert ranks == [0, 15, None, None]


def test_band_bounds_must_be_strictly_increasing():
    with pytest.raises(ValueError, match="ascend"):
        Bands(((1, "a"), (1, "b")))


def test_nan_is_neither_null_nor_finite(spark):
    df = spark.createDataFrame(
        [(1.0, 1), (math.nan, 1), (-math.inf, 1), (1.0, None)], ["a.b", "odd `name"]
    )
    assert df.filter(all_finite(df.columns)).count() == 1
    assert df.filter(all_not_null(df.columns)).count() == 3


def test_cells_round_trip_through_a_csv_writer(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('ab,"\\ é', k=rng.randrange(6))) for _ in range(4)]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate(
            spark,
            "string",
            lines,
            lambda x: transform(cells.split_cells(x), cells.unquoted),
        )
        == records
    )


def test_timestamp_truncation_uses_utc(spark):
    timestamps = [
        datetime(2025, 3, 9, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert evaluate(spark, "timestamp", timestamps, utc.utc_date) == [
        date(2025, 3, 9),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, "timestamp", timestamps, utc.utc_week) == [
        date(2025, 3, 3),
        date(1969, 12, 29),
    ]
    hours = evaluate(
        spark,
        "timestamp",
        timestamps,
        lambda x: unix_seconds(utc.truncate_to_utc_hour(x)),
    )
    assert hours == [datetime(2025, 3, 9, 23, tzinfo=UTC).timestamp(), -3600]


def test_md5_buckets_match_hashlib(spark):
    urls = ["a", "A", "a ", "żółć", "", None]
    expected = [
        int(hashlib.md5((url or "").encode()).hexdigest()[:8], 16) % 100 for url in urls
    ]
    assert evaluate(spark, "string", urls, draws.md5_slot) == expected


def test_random_holdout_does_not_depend_on_partitioning(spark):
    def get_holdout_ids(n_partitions, seed=draws.SEED):
        holdout_df = spark.range(0, 20_000, 1, n_partitions).filter(
            draws.is_holdout("id", seed=seed)
        )
        return {row.id for row in holdout_df.collect()}

    assert get_holdout_ids(1) == get_holdout_ids(7) != get_holdout_ids(1, seed=1)
    assert len(get_holdout_ids(1)) == pytest.approx(4000, abs=200)


def test_poisson_samples_have_unit_mean_and_variance(spark):
    samples_df = spark.range(200_000).select(
        draws.uniform_to_poisson(draws.uniform("id")).alias("k")
    )
    assert samples_df.agg(avg("k"), var_pop("k")).first() == pytest.approx(
        (1, 1), abs=0.02
    )
