"""Landing zone partition layout: ``topics/TOPIC/year=YYYY/month=MM/day=DD/hour=HH/*.json``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, format_string, month, regexp_extract

from issueclock.functions.dates import utc_date, utc_hour

DEFAULT_TOPIC = "git_data"
FILE_EXTENSION = ".json"
HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")


def landing_prefix(topic: str, year: int | None = None) -> str:
    """Return the path prefix of a topic, optionally limited to one year partition."""
    return f"topics/{topic}/" if year is None else f"topics/{topic}/year={year}/"


def is_landed_json(prefix: str) -> Column:
    """Check whether ``path`` is a JSON file under the prefix. The match is case-sensitive."""
    path = col("path")
    return path.startswith(prefix) & path.endswith(FILE_EXTENSION)


def extract_partition_value(partition_col: str) -> Column:
    """Extract the integer value of the first matching partition in ``path``, or null if absent."""
    num_digits = 4 if partition_col == "year" else 2
    return regexp_extract(
        "path", rf"(?:^|/){partition_col}=(\d{{{num_digits}}})/", 1
    ).try_cast("int")


def hour_partition_values(timestamp: Column | str) -> dict[str, Column]:
    """Return the zero-padded partition values for a timestamp's UTC hour."""
    partition_date = utc_date(timestamp)
    return {
        "year": format_string("%04d", F.year(partition_date)),
        "month": format_string("%02d", month(partition_date)),
        "day": format_string("%02d", dayofmonth(partition_date)),
        "hour": format_string("%02d", utc_hour(timestamp)),
    }
