"""Collection jobs that publish one message per repository, with its closed issues nested inside."""

import logging
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, octet_length

from issueclock.operators import catalog, crawl
from issueclock.operators.messages import (
    PART_HEADER,
    decode_records,
    encode_messages,
    split_messages,
    wrap_encoded_issues,
)
from issueclock.session import cached
from issueclock.sources.reports import write_report
from issueclock.sources.tables import Table, create_empty_df
from issueclock.sources.topics import Topic

log = logging.getLogger(__name__)

DEFAULT_LANGUAGE = "angular"


def publish(messages: DataFrame, topic: Topic, report_dir: str) -> DataFrame:
    """Publish one unkeyed JSON message per row, timestamped with ``produced_at``.

    A message over the topic's size limit would fail the whole write, so it is routed to the
    report's ``undelivered`` table for ``resend_in_parts`` to retry. The remaining records are sent
    and returned.
    """
    return _publish_records(encode_messages(messages), topic, report_dir)


def publish_numbered(messages: DataFrame, topic: Topic, report_dir: str) -> DataFrame:
    """Send messages as ``publish`` does, marking each as part 1 of 1 for its ``message_id``."""
    single_part_messages = messages.selectExpr(
        "*", "1 AS part", "1 AS part_count", "array_size(closed_issues) AS issue_count"
    )
    return _publish_records(
        encode_messages(single_part_messages, *PART_HEADER), topic, report_dir
    )


def resend_in_parts(spark: SparkSession, topic: Topic, report_dir: str) -> DataFrame:
    """Resend each undelivered message once, in numbered parts, and return any oversized parts.

    All parts are stored in the report's ``parts`` table, with a ``delivered`` flag for those within
    the size limit. A missing ``message_id`` defaults to the message's ``undelivered_no``.
    """
    undelivered = _get_undelivered_table(spark, report_dir).columns(
        "undelivered_no bigint, message_id bigint, produced_at timestamp, payload string"
    )
    parts_table, resent_table = (
        Table(spark, f"{report_dir}/{name}") for name in ("parts", "resent")
    )

    def get_high_watermark(table: Table) -> int:
        sequence_numbers = table.columns("undelivered_no bigint")
        return sequence_numbers.selectExpr("coalesce(max(undelivered_no), -1)").first()[
            0
        ]

    def send_staged_parts() -> None:
        if (sent_watermark := get_high_watermark(resent_table)) < (
            staged_watermark := get_high_watermark(parts_table)
        ):
            unsent_parts = parts_table.read().filter(
                f"undelivered_no > {sent_watermark}"
            )
            batch_id = f"parts-{sha256(report_dir.encode()).hexdigest()[:16]}-{staged_watermark}"
            topic.send(unsent_parts.filter("delivered"), batch_id)
            resent_table.append(
                unsent_parts.selectExpr("max(undelivered_no) AS undelivered_no")
            )

    # Send parts staged by an interrupted run first, so that they keep their original batch id.
    send_staged_parts()
    new_parts = _split_into_parts(
        undelivered.filter(f"undelivered_no > {get_high_watermark(parts_table)}"),
        topic.max_bytes,
    )
    if not new_parts.isEmpty():
        parts_table.append(new_parts)
        send_staged_parts()
    return parts_table.columns(new_parts.schema.toDDL()).filter("NOT delivered")


def plan_collection(
    repositories: DataFrame, items: DataFrame, report_dir: str
) -> DataFrame:
    """Write and return the search ``windows``; write unsearchable repositories to ``unreached``."""
    plan = {
        "windows": catalog.plan_search_windows(repositories, items),
        "unreached": catalog.find_unsearchable(repositories),
    }
    return write_report(repositories.sparkSession, report_dir, plan)["windows"]


def collect_from_pages(
    search_pages: DataFrame,
    issue_pages: DataFrame,
    topic: Topic,
    report_dir: str,
    *,
    pages_per_message: int | None = None,
    published: DataFrame | None = None,
) -> DataFrame:
    """Publish repositories from landed API responses and return the sent records.

    A failed page ends pagination for its listing without failing the job; the ``search_status``
    and ``listing_status`` report tables record where each listing stopped. Data sent by earlier
    runs is skipped if their records are passed as ``published``, using ``crawl.PROGRESS_SCHEMA``.
    Each issue page is parsed once.
    """
    spark = search_pages.sparkSession
    with cached(
        crawl.encode_pages(crawl.parse_issue_pages(issue_pages))
    ) as encoded_pages:
        status_tables = {
            "search_status": crawl.search_status(search_pages),
            "listing_status": crawl.listing_status(encoded_pages),
        }
        messages = crawl.build_crawl_messages(
            crawl.extract_repositories(search_pages),
            encoded_pages,
            write_report(spark, report_dir, status_tables)["listing_status"],
            (
                create_empty_df(spark, crawl.PROGRESS_SCHEMA)
                if published is None
                else published
            ),
            pages_per_message,
        ).withColumnRenamed("fetched_at", "produced_at")
        header_cols = ["part"] if pages_per_message else []
        return _publish_records(
            wrap_encoded_issues(messages, *header_cols), topic, report_dir
        )


def collect_from_catalog(
    repositories: DataFrame,
    items: DataFrame,
    topic: Topic,
    report_dir: str,
    *,
    min_date: date,
    max_date: date,
    language: str = DEFAULT_LANGUAGE,
    issues_per_message: int | None = None,
) -> DataFrame:
    """Publish the most-starred repositories for a language and date range; return the sent records.

    If ``issues_per_message`` is set, repositories with more issues are split into numbered parts.
    """
    matching_repos = catalog.filter_repositories(
        repositories, min_date, max_date, language
    )
    top_repos = catalog.most_starred(matching_repos).withColumnRenamed(
        "page", "result_page"
    )
    closed_issues = catalog.issues_in_state(items, "closed")
    if issues_per_message:
        pages = catalog.nest_in_pages(
            top_repos,
            catalog.filter_top_repo_issues(top_repos, closed_issues),
            issues_per_message,
        )
        records = encode_messages(pages.withColumnRenamed("page", "part"), "part")
    else:
        records = wrap_encoded_issues(catalog.nest_top_issues(top_repos, closed_issues))
    timestamped_records = records.selectExpr(
        "star_rank", "result_page AS page", "now() AS produced_at", "payload"
    )
    return _publish_records(timestamped_records, topic, report_dir)


def _publish_records(records: DataFrame, topic: Topic, report_dir: str) -> DataFrame:
    if topic.max_bytes is None:
        return topic.send(records)
    within_size_limit = octet_length("payload") <= topic.max_bytes
    with cached(records):
        undelivered_table = _get_undelivered_table(records.sparkSession, report_dir)
        if undelivered_count := undelivered_table.append(
            records.filter(~within_size_limit)
        ).count():
            log.warning(
                "%d messages are too large to send; see %s",
                undelivered_count,
                undelivered_table.location,
            )
        return topic.send(records.filter(within_size_limit))


def _get_undelivered_table(spark: SparkSession, report_dir: str) -> Table:
    return Table(spark, f"{report_dir}/undelivered", serial="undelivered_no")


def _split_into_parts(undelivered: DataFrame, max_bytes: int) -> DataFrame:
    messages = decode_records(undelivered).selectExpr(
        "undelivered_no",
        "coalesce(message_id, undelivered_no) AS message_id",
        "produced_at",
        "message.*",
    )
    parts = split_messages(messages, max_bytes).withColumn(
        "issue_count", array_size("closed_issues")
    )
    records = encode_messages(parts, *PART_HEADER)
    return records.withColumn("delivered", octet_length("payload") <= max_bytes)
