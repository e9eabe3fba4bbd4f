"""Helpers shared by the query modules for loading inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from issueclock import schemas
from issueclock.functions.paths import DEFAULT_TOPIC, landing_prefix
from issueclock.operators import messages
from issueclock.sources.dataset import Workspace, input_table, load
from issueclock.sources.landing import LandingTable
from issueclock.sources.ledger import Ledger
from issueclock.sources.registry import ModelRegistry

# The named queries ingest the topic's 2025 partition. The underlying jobs accept any year.
PREFIX = landing_prefix(DEFAULT_TOPIC, 2025)


def landing_table(spark: SparkSession, data_dir: str) -> LandingTable:
    return LandingTable(input_table(spark, data_dir, "landing_files"))


def saved_models(spark: SparkSession, data_dir: str) -> ModelRegistry:
    return ModelRegistry(input_table(spark, data_dir, "saved_models"))


def load_issues_with_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages' nested issues with dates, duration and class, skipping the text columns."""
    messages_df = input_table(
        spark, data_dir, "repo_messages", schemas.REPO_MESSAGE_TIMES
    ).read()
    flattened_df = messages.flatten_issues(messages_df, "message_id")
    return messages.with_timing(messages.with_defaults(flattened_df))


def copy_ledger(
    workspace: Workspace, data_dir: str, file_format: str = "parquet"
) -> Ledger:
    ledger = Ledger(workspace.spark, workspace.path("ledger"), file_format)
    ledger.append(load(workspace.spark, data_dir, "file_ledger"))
    return ledger
