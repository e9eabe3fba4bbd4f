"""Data collection queries: API responses, the bulk export, and message publishing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length

from issueclock import schemas
from issueclock.jobs import collect
from issueclock.operators import catalog, crawl, messages
from issueclock.sources.dataset import Workspace, load
from issueclock.sources.topics import FolderTopic

MIN_DATE = date(2020, 1, 1)
MAX_DATE = date(2022, 12, 31)
SMALL_TOPIC_BYTES = 8192


def collect_repo_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per crawled repository and return the published messages."""
    workspace = Workspace(spark, "collect")
    published = collect.collect_from_pages(
        load(spark, data_dir, "search_pages"),
        load(spark, data_dir, "issue_pages"),
        FolderTopic(spark, workspace.path("topic")),
        workspace.path("report"),
    )
    return messages.decode_records(published).select(
        "crawl_id", "page", "item_no", "message.*"
    )


def collect_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return messages for the 1,000 most-starred Angular repositories of 2020-2022."""
    workspace = Workspace(spark, "collect-catalog")
    published = collect.collect_from_catalog(
        load(spark, data_dir, "repositories"),
        load(spark, data_dir, "api_issues"),
        FolderTopic(spark, workspace.path("topic")),
        workspace.path("report"),
        min_date=MIN_DATE,
        max_date=MAX_DATE,
    )
    return messages.decode_records(published).select("star_rank", "page", "message.*")


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each collected record as a JSON message and return the topic contents."""
    workspace = Workspace(spark, "publish")
    records = load(spark, data_dir, "repo_messages").selectExpr(
        "message_id",
        "collected_at AS produced_at",
        "id AS repo_id",
        "array_size(closed_issues) AS issue_count",
        *schemas.MESSAGE_FIELDS,
    )
    published = collect.publish(
        records, FolderTopic(spark, workspace.path("topic")), workspace.path("report")
    )
    return published.selectExpr("message_id", "repo_id AS id", "issue_count", "payload")


def deliver_oversized_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish messages, splitting those over 8 KiB, and return all parts with delivery status."""
    workspace = Workspace(spark, "deliver")
    topic = FolderTopic(spark, workspace.path("topic"), SMALL_TOPIC_BYTES)
    records = load(spark, data_dir, "repo_messages").withColumnRenamed(
        "collected_at", "produced_at"
    )
    collect.publish_numbered(records, topic, workspace.path("report"))
    oversized_parts = collect.resend_in_parts(spark, topic, workspace.path("report"))
    published = topic.sent(
        "message_id bigint, part int, part_count int, issue_count int, payload string"
    )
    parts = published.withColumn("delivered", lit(True)).union(
        oversized_parts.select(*published.columns, "delivered")
    )
    size_bytes = octet_length("payload").cast("bigint").alias("size_bytes")
    return parts.select(
        *published.drop("payload").columns, size_bytes, "delivered", "payload"
    )


def plan_collection_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan date ranges per language sized to the search result limit, with API request counts."""
    export_tables = load(spark, data_dir, "repositories"), load(
        spark, data_dir, "api_issues"
    )
    return collect.plan_collection(
        *export_tables, Workspace(spark, "plan-collection").root
    )


def encode_repo_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's JSON payload and byte size, for checking against a broker's limit."""
    encoded = messages.encode_messages(load(spark, data_dir, "repo_messages"))
    return encoded.select(
        "message_id", "payload", octet_length("payload").alias("size_bytes")
    )


def scan_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract search results and positions before each crawl's first missing or failed page."""
    return crawl.extract_repositories(load(spark, data_dir, "search_pages"))


def project_repo_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six repository fields of the message schema from each search result."""
    return scan_search_pages(spark, data_dir).select(*schemas.MESSAGE_FIELDS[:-1])


def search_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop page and completion status of each crawl's repository search."""
    return crawl.search_status(load(spark, data_dir, "search_pages"))


def discovered_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate crawled repositories, keeping the latest record and an occurrence count."""
    return crawl.deduplicate_repositories(scan_search_pages(spark, data_dir))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue listing's stop page and status, to identify repositories to recrawl."""
    return crawl.listing_status(_load_parsed_pages(spark, data_dir))


def project_issue_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six issue fields and a pull request flag for each item on valid pages."""
    pages = (
        Workspace(spark, "issue-pages")
        .table("parsed")
        .append(_load_parsed_pages(spark, data_dir))
    )
    return crawl.flatten_page_items(
        crawl.filter_valid_pages(pages, crawl.listing_status(pages))
    )


def scan_issue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid pages into issue records, excluding pull requests."""
    return crawl.without_pull_requests(project_issue_fields(spark, data_dir))


def filter_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Angular repositories created in 2020-2022."""
    repositories = load(spark, data_dir, "repositories")
    return catalog.filter_repositories(
        repositories, MIN_DATE, MAX_DATE, collect.DEFAULT_LANGUAGE
    ).drop("search_language")


def top_repos_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most-starred Angular repositories of 2020-2022, in pages of 100."""
    top_repos = catalog.most_starred(filter_repos(spark, data_dir))
    return top_repos.select("id", "full_name", "stars", "star_rank", "page")


def top_repos_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most-starred repositories of 2020-2022 per language, in pages of 100."""
    repositories = load(spark, data_dir, "repositories")
    filtered_repos = catalog.filter_repositories(repositories, MIN_DATE, MAX_DATE)
    return catalog.most_starred_per_language(
        filtered_repos.select("id", "full_name", "search_language", "stars")
    )


def filter_closed_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed items from the bulk export, including pull requests."""
    return catalog.filter_by_state(load(spark, data_dir, "api_issues"), "closed")


def exclude_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed issues from the bulk export, excluding pull requests."""
    return catalog.true_issues(load(spark, data_dir, "api_issues"))


def nest_repo_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each repository's closed issues in pages of 100 so that each page fits in a message."""
    repositories = catalog.to_message_fields(load(spark, data_dir, "repositories"))
    return catalog.nest_in_pages(
        repositories, _load_closed_issues(spark, data_dir)
    ).select(
        "id", "page", "full_name", "language", "stars", "total_issues", "closed_issues"
    )


def repo_resolution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise stars and resolution time per repository, so high-volume ones do not dominate."""
    repositories = load(spark, data_dir, "repositories")
    return catalog.resolution_by_repository(
        repositories, _load_closed_issues(spark, data_dir)
    )


def _load_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.parse_issue_pages(load(spark, data_dir, "issue_pages"))


def _load_closed_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.issues_in_state(load(spark, data_dir, "api_issues"), "closed")
