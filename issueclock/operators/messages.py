"""Convert repository messages to and from JSON and into issues table rows, without shuffling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    left,
    length,
    lit,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from issueclock import schemas
from issueclock.functions.dates import parse_calendar_date
from issueclock.functions.durations import duration_class, resolution_days
from issueclock.functions.strict_json import parse_strict, to_json_with_nulls
from issueclock.operators.costly import with_column_once

MESSAGE_TYPE = f"struct<{schemas.MESSAGE}>"
# Header fields that precede the message in a payload so consumers can reassemble its parts.
PART_HEADER = ("message_id", "part")

# Defaults for missing values in the issues table. IDs and dates stay null.
DEFAULTS = {"title": "", "body": "", "state": "", "language": "", "stars": 0}


def encode_messages(messages: DataFrame, *header_cols: str) -> DataFrame:
    """Replace the seven message columns with a JSON ``payload``, with any ``header_cols`` first."""
    payload = to_json_with_nulls(*header_cols, *schemas.MESSAGE_FIELDS)
    return messages.withColumn("payload", payload).drop(*schemas.MESSAGE_FIELDS)


def encode_issue(issue: Column) -> Column:
    return to_json_with_nulls(
        *[issue[name].alias(name) for name in schemas.ISSUE_FIELDS]
    )


def concat_in_order(
    order: Column | str, encoded: Column | str, ascending: bool = True
) -> Column:
    """Aggregate encoded issues or issue batches into a comma-separated string, skipping nulls."""
    entries = collect_list(struct(order, coalesce(encoded).alias("encoded")))
    return array_join(sort_array(entries, ascending)["encoded"], ",")


def wrap_encoded_issues(messages: DataFrame, *header_cols: str) -> DataFrame:
    """Build the same payload as ``encode_messages`` from already encoded ``closed_issues``."""
    repo_json = to_json_with_nulls(*header_cols, *schemas.MESSAGE_FIELDS[:-1])
    payload = concat(
        left(repo_json, length(repo_json) - 1),
        lit(',"closed_issues":['),
        coalesce("closed_issues", lit("")),
        lit("]}"),
    )
    return messages.withColumn("payload", payload).drop(*schemas.MESSAGE_FIELDS)


def split_messages(messages: DataFrame, max_bytes: int) -> DataFrame:
    """Split each message's issues into numbered parts that fit in ``max_bytes`` where possible.

    Each ``part`` is filled greedily, allowing for ``PART_HEADER``. It takes at least one issue,
    even an oversized one, so text is never truncated. A null or empty issue list yields one part.
    Adds each message's ``part_count``.
    """
    empty_issues = array().alias("closed_issues")
    repo_fields = schemas.MESSAGE_FIELDS[:-1]
    empty_payload = to_json_with_nulls(
        "message_id", lit(0).alias("part"), *repo_fields, empty_issues
    )
    # Add back two overcounted bytes: the last issue's comma and the placeholder part number 0.
    available_bytes = max_bytes - octet_length(empty_payload) + 2

    def get_encoded_size(issue: Column) -> Column:
        return (
            octet_length(when(issue.isNull(), "null").otherwise(encode_issue(issue)))
            + 1
        )

    starts_sql = """aggregate(
        sizes,
        named_struct('starts', array(1), 'used', 0, 'at', 1),
        (last, size) -> IF(
            last.at > 1 AND last.used + size + length(size(last.starts)) > room,
            named_struct('starts', last.starts || array(last.at), 'used', size, 'at', last.at + 1),
            named_struct('starts', last.starts, 'used', last.used + size, 'at', last.at + 1))
    ).starts"""
    end_sql = "coalesce(get(starts, index + 1), array_size(closed_issues) + 1)"
    slices_sql = f"transform(starts, (start, index) -> slice(closed_issues, start, {end_sql} - start))"
    return (
        with_column_once(messages, "room", available_bytes)
        .withColumn("sizes", transform("closed_issues", get_encoded_size))
        .withColumn("starts", expr(f"coalesce({starts_sql}, array(1))"))
        .withColumn("lists", expr(slices_sql))
        .select(
            *messages.drop("closed_issues").columns,
            size("starts").alias("part_count"),
            posexplode_outer("lists").alias("part", "closed_issues"),
        )
        .withColumn("part", col("part") + 1)
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Parse ``payload`` into ``message``, or null if it is not a single strict JSON object."""
    return with_column_once(records, "message", parse_strict("payload", MESSAGE_TYPE))


def flatten_issues(messages: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per issue, with its ``issue_no`` and its message's language and stars."""
    return (
        messages.selectExpr(
            *keep_cols,
            "language",
            "stars",
            "posexplode(closed_issues) AS (index, issue)",
        )
        .filter("issue IS NOT NULL")
        .selectExpr(*keep_cols, "index + 1 AS issue_no", "issue.*", "language", "stars")
        .withColumnRenamed("id", "issue_id")
    )


def with_dates(issues: DataFrame) -> DataFrame:
    """Parse the ``created_at`` and ``closed_at`` strings as dates."""
    return issues.withColumns(
        {name: parse_calendar_date(name) for name in ("created_at", "closed_at")}
    )


def with_duration(issues: DataFrame) -> DataFrame:
    return issues.withColumn("duration", resolution_days())


def with_timing(issues: DataFrame) -> DataFrame:
    """Parse the timestamp strings as dates, and add ``duration`` and ``duration_class``."""
    return with_duration(with_dates(issues)).withColumn(
        "duration_class", duration_class()
    )


def with_defaults(issues: DataFrame) -> DataFrame:
    return issues.fillna(
        {name: DEFAULTS[name] for name in issues.columns if name in DEFAULTS}
    )


def normalize_issues(issues: DataFrame, *keep_cols: str) -> DataFrame:
    """Normalize flattened raw issues to ``keep_cols`` followed by the ten issues table columns."""
    return with_timing(with_defaults(issues)).select(*keep_cols, *schemas.ISSUE_COLUMNS)


def to_issue_rows(messages: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert messages to issues table rows, prefixed with ``keep_cols`` and ``issue_no``."""
    return normalize_issues(
        flatten_issues(messages, *keep_cols), *keep_cols, "issue_no"
    )
