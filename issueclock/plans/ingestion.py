"""Ingestion queries: the landing zone, the processed-file ledger, and issue body summarization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from issueclock import schemas
from issueclock.functions.paths import DEFAULT_TOPIC, landing_prefix
from issueclock.jobs import ingest, workflows
from issueclock.ml.summarizers import LeadingWords, Summarizer, require_t5
from issueclock.operators import files
from issueclock.operators.summaries import with_summaries
from issueclock.plans.inputs import PREFIX, copy_ledger, landing_table
from issueclock.session import get_shuffle_partitions
from issueclock.sources.dataset import Workspace, load
from issueclock.sources.landing import LandingFolder
from issueclock.sources.ledger import Ledger, parse_ledger_paths


def land_partitioned_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a topic export to hourly partitions as one batch and read the lines back."""
    landing = LandingFolder(spark, Workspace(spark, "land-export").root)
    landing.land(load(spark, data_dir, "topic_records"), batch="export")
    return landing.lines()


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 2025 JSON landing files with their hourly partitions and sizes."""
    return files.describe_files(landing_table(spark, data_dir).json_files(PREFIX))


def read_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages from all well-formed 2025 files, in JSON Lines or JSON array format."""
    return files.extract_messages(
        files.parse_files(landing_table(spark, data_dir).json_files(PREFIX))
    )


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine 2025 files that contain a malformed record and return their error details."""
    quarantine = Workspace(spark, "validate").table("quarantine")
    rejected_df = ingest.quarantine_bad_files(
        landing_table(spark, data_dir), PREFIX, quarantine
    )
    return rejected_df.drop("content")


def file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger as text and read back one path per non-blank line."""
    return copy_ledger(Workspace(spark, "ledger"), data_dir, "text").paths()


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2025 files that the next ingestion run would load."""
    files_df = (
        landing_table(spark, data_dir).json_files(PREFIX).select("path", "modified_at")
    )
    return files.unprocessed_files(files_df, _load_ledger_paths(spark, data_dir))


def update_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record new 2025 files in a copy of the ledger twice and return the line count per path."""
    ledger = copy_ledger(Workspace(spark, "update-ledger"), data_dir, "text")
    landing = landing_table(spark, data_dir)
    ingest.record_new_files(landing, PREFIX, ledger)
    ingest.record_new_files(landing, PREFIX, ledger)
    existing_df = (
        _load_ledger_paths(spark, data_dir).distinct().withColumn("is_old", lit(True))
    )
    line_counts_df = (
        ledger.paths().groupBy("path").count().join(existing_df, "path", "left")
    )
    return line_counts_df.selectExpr(
        "path", "is_old IS NULL AS is_new", "count AS line_count"
    )


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every path in the ledger or landing zone to identify lost files."""
    ledger_paths_df = _load_ledger_paths(spark, data_dir)
    return ingest.reconcile_ledger(
        landing_table(spark, data_dir), PREFIX, ledger_paths_df
    )


def salvage_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines from malformed 2025 files and return the recovered rows."""
    workspace = Workspace(spark, "salvage")
    quarantine = workspace.table("quarantine")
    ingest.quarantine_bad_files(landing_table(spark, data_dir), PREFIX, quarantine)
    return ingest.recover_valid_lines(quarantine, workspace.issues()).drop("row_id")


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the 2025 files that are not in the ledger and return the appended rows."""
    return _ingest(spark, data_dir, summarizer=None)


def ingest_with_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new 2025 files, replacing issue bodies with summaries. Requires the t5-small model."""
    return _ingest(spark, data_dir, require_t5())


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest 2025, then all years, into an empty table and return it. Each file is loaded once."""
    workspace = Workspace(spark, "ingest-years")
    ledger = Ledger(spark, workspace.path("ledger"), "parquet")
    loader = ingest.FileLoader(workspace.issues(), workspace.table("quarantine"))
    for prefix in (PREFIX, landing_prefix(DEFAULT_TOPIC)):
        ingest.ingest_new_files(landing_table(spark, data_dir), prefix, ledger, loader)
    return loader.issues.read(missing_ok=True).select("path", *schemas.ISSUE_COLUMNS)


def crawl_to_issue_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stored API responses through the topic, landing and ingestion stages; return the issues."""
    workspace = Workspace(spark, "crawl")
    loader = ingest.FileLoader(workspace.issues(), workspace.table("quarantine"))
    workflows.crawl_to_issues(
        load(spark, data_dir, "search_pages"),
        load(spark, data_dir, "issue_pages"),
        workspace.path("state"),
        loader,
    )
    return loader.issues.read(missing_ok=True).select(*schemas.ISSUE_COLUMNS)


def summarize_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the body of each exported item. Requires the t5-small model."""
    return _summarize(spark, data_dir, require_t5())


def summarize_with_supplied_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each exported item with a custom summarizer, here ``LeadingWords``."""
    return _summarize(spark, data_dir, LeadingWords())


def _load_ledger_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ledger_paths(load(spark, data_dir, "file_ledger"))


def _ingest(
    spark: SparkSession, data_dir: str, summarizer: Summarizer | None
) -> DataFrame:
    workspace = Workspace(spark, "ingest")
    loader = ingest.FileLoader(
        workspace.issues(), workspace.table("quarantine"), summarizer
    )
    landing = landing_table(spark, data_dir)
    appended_df = ingest.ingest_new_files(
        landing, PREFIX, copy_ledger(workspace, data_dir), loader
    )
    return appended_df.select("path", *schemas.ISSUE_COLUMNS)


def _summarize(spark: SparkSession, data_dir: str, summarizer: Summarizer) -> DataFrame:
    items_df = load(spark, data_dir, "api_issues").select("id", "body")
    # Inference dominates the cost, so set the partition count to stop AQE coalescing by data size.
    deduplicated_df = items_df.repartition(
        get_shuffle_partitions(spark), "id"
    ).dropDuplicates(["id"])
    return with_summaries(deduplicated_df, summarizer).drop("body")
