"""UTC timestamp truncation, computed from epoch seconds to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def _floor_epoch_seconds(timestamp: Column | str, unit_seconds: int) -> Column:
    seconds = unix_seconds(timestamp)
    return seconds - pmod(seconds, lit(unit_seconds))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(_floor_epoch_seconds(timestamp, _SECONDS_PER_HOUR))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        (_floor_epoch_seconds(timestamp, _SECONDS_PER_DAY) / _SECONDS_PER_DAY).cast(
            "int"
        )
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    day = utc_date(timestamp)
    return date_sub(day, weekday(day))
