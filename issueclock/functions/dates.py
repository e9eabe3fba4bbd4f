"""Date and hour expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    timestamp_seconds,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def parse_calendar_date(timestamp_str: Column | str) -> Column:
    """Parse the leading ``yyyy-MM-dd`` of a timestamp string, returning null if it is invalid.

    The time and UTC offset are ignored, so the date matches the one the issue tracker recorded.
    """
    return regexp_extract(timestamp_str, r"^(?!0000)\d{4}-\d\d-\d\d", 0).try_cast(
        "date"
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return pmod(_hours_since_epoch(timestamp), lit(24)).cast("int")


def utc_hour_start(timestamp: Column | str) -> Column:
    return timestamp_seconds(_hours_since_epoch(timestamp) * SECONDS_PER_HOUR)


def _hours_since_epoch(timestamp: Column | str) -> Column:
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)
