"""End-to-end pipelines. Each stage checkpoints its progress, so interrupted runs can be resumed."""

from pyspark.sql import DataFrame

from issueclock.functions.paths import DEFAULT_TOPIC, landing_prefix
from issueclock.jobs.collect import collect_from_pages
from issueclock.jobs.ingest import FileLoader, ingest_new_files
from issueclock.jobs.training import retrain_on_all
from issueclock.ml.features import to_documents
from issueclock.operators.crawl import PROGRESS_SCHEMA
from issueclock.operators.scoring import filter_valid_requests
from issueclock.sources.landing import LandingFolder, LandingZone
from issueclock.sources.ledger import Ledger
from issueclock.sources.registry import ModelRegistry
from issueclock.sources.topics import FolderTopic
from issueclock.streaming.intake import land_records
from issueclock.streaming.runner import StreamRunner


def crawl_to_issues(
    search_pages_df: DataFrame,
    issue_pages_df: DataFrame,
    state_dir: str,
    loader: FileLoader,
    pages_per_message: int | None = None,
) -> None:
    """Collect, publish, land and ingest data that previous runs have not published.

    ``state_dir`` contains the topic, landing zone, ledger and report. Each repository is published
    as one message, unless ``pages_per_message`` is set to split it. Late-arriving issue pages are
    published exactly once, in a later run.
    """
    spark = search_pages_df.sparkSession
    topic = FolderTopic(spark, f"{state_dir}/topic")
    landing = LandingFolder(spark, f"{state_dir}/landing")
    collect_from_pages(
        search_pages_df,
        issue_pages_df,
        topic,
        f"{state_dir}/report",
        pages_per_message=pages_per_message,
        published=topic.sent(PROGRESS_SCHEMA),
    )
    land_records(topic.read_stream(), landing, StreamRunner(f"{state_dir}/checkpoint"))
    ledger = Ledger(spark, f"{state_dir}/ledger")
    ingest_new_files(landing, landing_prefix(DEFAULT_TOPIC), ledger, loader)


def refresh_and_score(
    landing: LandingZone,
    prefix: str,
    ledger: Ledger,
    loader: FileLoader,
    registry: ModelRegistry,
    requests_df: DataFrame,
) -> DataFrame:
    """Ingest new files, retrain on the whole table, and score valid requests with the new model."""
    ingest_new_files(landing, prefix, ledger, loader)
    version = retrain_on_all(loader.issues.read(), registry)
    return version.model.predict(to_documents(filter_valid_requests(requests_df)))
