"""Queries that transform, load and maintain the issues table."""

from pyspark.sql import DataFrame, SparkSession

from issueclock import schemas
from issueclock.jobs import maintenance
from issueclock.jobs.ingest import PREVIEW_ROWS
from issueclock.operators import messages
from issueclock.plans.inputs import load_issues_with_timing
from issueclock.sources.dataset import Workspace, load

_PLACE = ("message_id", "issue_no")


def flatten_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per nested issue, with its repository's language and stars."""
    return messages.flatten_issues(load(spark, data_dir, "repo_messages"), "message_id")


def fill_null_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nested issue's text columns with nulls replaced by empty strings."""
    filled_df = messages.with_defaults(flatten_issues(spark, data_dir))
    return filled_df.select(*_PLACE, "issue_id", "title", "body", "state", "language")


def parse_issue_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each nested issue's created and closed dates. Invalid dates become null."""
    return load_issues_with_timing(spark, data_dir).select(
        *_PLACE, "created_at", "closed_at"
    )


def resolution_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of calendar days each nested issue was open."""
    return load_issues_with_timing(spark, data_dir).select(
        *_PLACE, "created_at", "closed_at", "duration"
    )


def duration_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nested issue's duration and duration class."""
    return load_issues_with_timing(spark, data_dir).select(
        *_PLACE, "duration", "duration_class"
    )


def shape_issue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert nested issues to the issues table schema, preceded by message ID and position."""
    return messages.to_issue_rows(load(spark, data_dir, "repo_messages"), "message_id")


def preview_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows that would be appended from the pending messages."""
    return shape_issue_rows(spark, data_dir).orderBy(*_PLACE).limit(PREVIEW_ROWS)


def scan_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full issues table and add the duration column."""
    issues_df = messages.with_duration(load(spark, data_dir, "stored_issues"))
    return issues_df.select("row_id", *schemas.ISSUE_COLUMNS)


def append_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append issues from pending messages to a copy of the issues table and return all rows."""
    issues_table = Workspace(spark, "append").table("issues", schemas.ISSUE_ROW)
    issues_table.append(scan_issues(spark, data_dir).drop("row_id"))
    maintenance.append_messages(load(spark, data_dir, "repo_messages"), issues_table)
    return issues_table.read()


def upsert_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert issues from pending messages by ID into a copy of the issues table and return it."""
    workspace = Workspace(spark, "upsert")
    merged_df = maintenance.upsert_messages(
        load(spark, data_dir, "repo_messages"),
        workspace.copy(data_dir, "stored_issues", serial="row_id"),
        workspace.table("quarantine"),
    )
    return merged_df.select(*schemas.ISSUE_COLUMNS, "origin")


def deduplicate_issue_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the issues table deduplicated by issue ID, flagging label conflicts."""
    target_table = Workspace(spark, "deduplicate").table("issues")
    return maintenance.deduplicate_issues(
        load(spark, data_dir, "stored_issues"), target_table
    )


def backfill_duration_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing classes in a copy of the issues table and return the action taken per row."""
    issues_table = Workspace(spark, "backfill").copy(data_dir, "stored_issues")
    backfilled_df = maintenance.backfill_classes(issues_table)
    return backfilled_df.select(
        "row_id", "issue_id", "duration", "duration_class", "action"
    )


def load_issues_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the issues table for all repositories directly from the bulk export."""
    workspace = Workspace(spark, "load-catalog")
    loaded_df = maintenance.load_from_catalog(
        load(spark, data_dir, "repositories"),
        load(spark, data_dir, "api_issues"),
        workspace.issues(),
        workspace.table("quarantine"),
    )
    return loaded_df.select(*schemas.ISSUE_COLUMNS, "repo_id")
