"""Issues table maintenance: deduplication, upserts and backfilling of missing classes.

The latest record is always selected with an aggregate rather than a window. Duplicates are then
partially aggregated before the shuffle, so heavily duplicated issues do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    expr,
    lit,
    max_by,
    md5,
    struct,
    to_json,
)

from issueclock import schemas
from issueclock.functions.durations import duration_class
from issueclock.operators.messages import to_issue_rows, with_duration

# Ordering columns that determine the latest collected record of an issue.
RECENCY = ("collected_at", "message_id", "issue_no")

COPIES_PER_BLOCK = 4096

_VALUES = tuple(name for name in schemas.ISSUE_COLUMNS if name != "issue_id")


def collected_issues(messages: DataFrame) -> DataFrame:
    """Convert messages to issue rows, keeping ``repo_id`` and the ``RECENCY`` ordering columns."""
    with_repo_id = messages.withColumnRenamed("id", "repo_id")
    return to_issue_rows(with_repo_id, "collected_at", "message_id", "repo_id")


def with_content_ids(df: DataFrame) -> DataFrame:
    """Add a unique string ``row_id`` as a surrogate key that is independent of row order.

    The key combines a hash of the row's values with its sequence number among identical rows.
    """
    values_df = df.drop("row_id")
    block_end_sql = f"least(_first + {COPIES_PER_BLOCK - 1}, _copies)"
    content_hash = md5(to_json(struct(*values_df.columns)))
    return (
        values_df.groupBy(*values_df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_first", expr(f"explode(sequence(1, _copies, {COPIES_PER_BLOCK}))")
        )
        .withColumn("_copy", expr(f"explode(sequence(_first, {block_end_sql}))"))
        .select(
            concat_ws("-", content_hash, "_copy").alias("row_id"), *values_df.columns
        )
    )


def deduplicate(stored: DataFrame) -> DataFrame:
    """Return the latest row per issue, with its number of ``copies`` and a label conflict flag.

    Each row with a null issue ID is treated as a distinct issue.
    """
    value_cols = [name for name in stored.columns if name != "issue_id"]
    return (
        stored.groupBy("issue_id", expr("IF(issue_id IS NULL, row_id, NULL) AS loner"))
        .agg(
            max_by(struct(*value_cols), "row_id").alias("latest"),
            expr("count(*) AS copies"),
            expr("NOT min(duration_class) <=> max(duration_class) AS label_conflict"),
        )
        .select("issue_id", "latest.*", "copies", "label_conflict")
        .select(*stored.columns, "copies", "label_conflict")
    )


def upsert_issues(stored: DataFrame, collected: DataFrame) -> DataFrame:
    """Upsert by issue ID, keeping the latest collected record, or else the latest stored row.

    ``origin`` is 'kept', 'inserted' or 'updated'. Kept rows retain all their stored columns.
    Inserted and updated rows have no ``row_id`` yet, and their extra columns are populated only if
    ``collected`` supplies them, as it does ``repo_id``.
    """
    extra_cols = [
        name
        for name in stored.columns
        if name not in (*schemas.ISSUE_COLUMNS, "origin")
    ]
    combined = (
        with_duration(stored)
        .withColumn("is_collected", lit(False))
        .unionByName(
            collected.withColumn("is_collected", lit(True)), allowMissingColumns=True
        )
    )
    origin_sql = """CASE WHEN every(is_collected) THEN 'inserted'
                     WHEN any(is_collected) THEN 'updated'
                     ELSE 'kept' END AS origin"""
    return (
        combined.filter("issue_id IS NOT NULL")
        .groupBy("issue_id")
        .agg(
            _latest([*_VALUES, *extra_cols], ["is_collected", *RECENCY, "row_id"]),
            expr(origin_sql),
        )
        .select("issue_id", "latest.*", "origin")
    )


def deduplicate_collected_issues(collected: DataFrame) -> DataFrame:
    """Return the latest collected record for each issue, with ``times_seen`` summed.

    The output has the same columns as the input, and merging partial results is equivalent to
    deduplicating all rows at once.
    """
    return (
        collected.groupBy("issue_id")
        .agg(
            _latest([*_VALUES, *RECENCY], list(RECENCY)),
            expr("sum(times_seen) AS times_seen"),
        )
        .select("issue_id", "latest.*", "times_seen")
    )


def backfill_classes(stored: DataFrame) -> DataFrame:
    """Backfill missing duration classes. ``action`` is 'kept', 'filled' or 'unfillable'."""
    action_sql = """CASE WHEN duration_class IS NOT NULL THEN 'kept'
                     WHEN duration IS NOT NULL THEN 'filled'
                     ELSE 'unfillable' END"""
    return (
        with_duration(stored)
        .withColumn("action", expr(action_sql))
        .withColumn("duration_class", coalesce("duration_class", duration_class()))
    )


def _latest(values: list[str], order: list[str]) -> Column:
    return max_by(struct(*values), struct(*order)).alias("latest")
