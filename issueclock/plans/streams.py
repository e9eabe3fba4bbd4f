"""Streaming queries that process all available data in a source table and return the sink table."""

from pyspark.sql import DataFrame, SparkSession

from issueclock import schemas
from issueclock.jobs.ingest import FileLoader
from issueclock.plans.inputs import PREFIX, landing_table, saved_models
from issueclock.sources.dataset import Workspace, input_table
from issueclock.sources.landing import LandingFolder
from issueclock.streaming import intake, issues, serving
from issueclock.streaming.runner import StreamRunner


def land_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic to JSON files partitioned by hour and read the lines back."""
    workspace = Workspace(spark, "land")
    landing = LandingFolder(spark, workspace.path("landing"))
    intake.land_records(
        _read_stream(spark, data_dir, "topic_records"),
        landing,
        _create_runner(workspace),
    )
    return landing.lines()


def ingest_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each 2025 landing file once, as it arrives, and return the issues table."""
    workspace = Workspace(spark, "stream-files")
    loader = FileLoader(workspace.issues(), workspace.table("quarantine"))
    intake.ingest_files(
        landing_table(spark, data_dir), PREFIX, loader, _create_runner(workspace)
    )
    return loader.issues.read(missing_ok=True).select("path", *schemas.ISSUE_COLUMNS)


def stream_topic_to_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return issues directly from the topic, quarantining malformed records."""
    workspace = Workspace(spark, "stream-topic")
    position_schema = "partition_no int, record_offset bigint, issue_no int"
    target_table = workspace.table("issues", f"{position_schema}, {schemas.ISSUE_ROW}")
    records_df = _read_stream(spark, data_dir, "topic_records")
    intake.load_records(
        records_df,
        target_table,
        workspace.table("quarantine"),
        _create_runner(workspace),
    )
    return target_table.read(missing_ok=True)


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return hourly counts of the topic's records, repositories and issues."""
    workspace = Workspace(spark, "stream-intake")
    hourly_table = workspace.table("hours", intake.HOURLY_INTAKE_SCHEMA)
    intake.monitor_intake(
        _read_stream(spark, data_dir, "topic_records"),
        hourly_table,
        _create_runner(workspace),
    )
    return hourly_table.read(missing_ok=True)


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return issue counts and duration statistics per language and class."""
    workspace = Workspace(spark, "stream-counts")
    summary_table = workspace.table("summary", issues.CLASS_COUNTS_SCHEMA)
    issues.monitor_classes(
        _read_stream(spark, data_dir, "stored_issues"),
        summary_table,
        _create_runner(workspace),
    )
    return summary_table.read(missing_ok=True)


def stream_upsert_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert from duplicate and out-of-order messages and return the latest record per issue."""
    workspace = Workspace(spark, "stream-upsert")
    current_issues = issues.CurrentIssues(spark, workspace.path("issues"))
    messages_df = _read_stream(spark, data_dir, "repo_messages")
    issues.upsert_issues(
        messages_df,
        current_issues,
        workspace.table("quarantine"),
        _create_runner(workspace),
    )
    return current_issues.read().select(*schemas.ISSUE_COLUMNS, "times_seen")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request once with the Production model and return the predictions."""
    workspace = Workspace(spark, "stream-score")
    predictions_table = workspace.table("predictions", serving.PREDICTIONS_SCHEMA)
    serving.serve_predictions(
        _read_stream(spark, data_dir, "scoring_requests"),
        saved_models(spark, data_dir),
        predictions_table,
        workspace.table("rejects"),
        _create_runner(workspace),
    )
    return predictions_table.read(missing_ok=True)


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return input_table(spark, data_dir, name).read_stream()


def _create_runner(workspace: Workspace) -> StreamRunner:
    return StreamRunner(workspace.path("checkpoint"))
