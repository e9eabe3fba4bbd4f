"""Streaming ingestion from the topic and the landing zone."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from issueclock.functions.dates import utc_hour_start
from issueclock.functions.paths import DEFAULT_TOPIC
from issueclock.jobs.ingest import FileLoader
from issueclock.operators.messages import decode_records, to_issue_rows
from issueclock.sources.landing import LandingFolder, LandingZone
from issueclock.sources.tables import Table
from issueclock.streaming.runner import StreamRunner

RECORD_KEY = ("partition_no", "record_offset")
HOURLY_INTAKE_SCHEMA = (
    "hour_start timestamp, records bigint, bad_records bigint, distinct_repos bigint, "
    "issues bigint, empty_messages bigint"
)
_INTAKE_AGGREGATIONS = {
    "records": "count(*)",
    "bad_records": "count_if(message IS NULL)",
    "issues": "sum(issue_count)",
    "empty_messages": "count_if(message IS NOT NULL AND issue_count = 0)",
}


def land_records(
    records: DataFrame,
    landing: LandingFolder,
    runner: StreamRunner,
    topic: str = DEFAULT_TOPIC,
) -> None:
    """Write each non-blank record once to its hourly landing partition, even if it arrives late."""
    runner.run(records, partial(landing.land, topic=topic))


def ingest_files(
    landing: LandingZone,
    prefix: str,
    loader: FileLoader,
    runner: StreamRunner,
    max_files_per_batch: int | None = None,
) -> None:
    """Load each new file once, tracking progress in the checkpoint instead of the ledger."""
    file_stream = landing.stream_json_files(prefix, max_files_per_batch)
    runner.run(
        file_stream,
        lambda files, batch_id: loader.load(landing.opened(files), batch_id),
    )


def load_records(
    records: DataFrame, issues: Table, quarantine: Table, runner: StreamRunner
) -> None:
    """Append the issues from well-formed records and quarantine malformed records."""

    def extract_issues(decoded_df: DataFrame) -> DataFrame:
        return to_issue_rows(decoded_df.select(*RECORD_KEY, "message.*"), *RECORD_KEY)

    def select_malformed_records(decoded_df: DataFrame) -> DataFrame:
        malformed_df = decoded_df.filter("message IS NULL").drop("message")
        return malformed_df.withColumn("reason", lit("not one JSON message"))

    # Only malformed payloads are needed downstream, so null out the rest to avoid caching them.
    malformed_payload = expr("IF(message IS NULL, payload, NULL)")
    decoded_df = decode_records(records).withColumn("payload", malformed_payload)
    runner.fan_out(
        decoded_df, {issues: extract_issues, quarantine: select_malformed_records}
    )


def monitor_intake(
    records: DataFrame, hourly_stats: Table, runner: StreamRunner
) -> None:
    """Count records, malformed records, repositories, issues and empty messages per UTC hour.

    Arbitrarily late records count toward their event hour without any streaming state. Each
    micro-batch appends partial counts per hour and repository to a table in the checkpoint
    directory, then recomputes the affected hours from that table.
    """
    schema = ", ".join(
        [
            "hour_start timestamp",
            *[f"{n} bigint" for n in ("repo_id", *_INTAKE_AGGREGATIONS)],
        ]
    )
    partial_counts = Table(records.sparkSession, f"{runner.checkpoint}/tallies", schema)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        appended_df = partial_counts.append(_aggregate_intake(batch_df), batch_id)
        hour_micros = unix_micros("hour_start")
        hour_bounds = [
            timestamp_micros(lit(bound))
            for bound in appended_df.agg(F.min(hour_micros), F.max(hour_micros)).first()
        ]
        updates_df = (
            partial_counts.read()
            .filter(col("hour_start").between(*hour_bounds))
            .join(
                appended_df.select("hour_start").distinct(), "hour_start", "left_semi"
            )
            .groupBy("hour_start")
            .agg(
                count_distinct("repo_id").alias("distinct_repos"),
                *[F.sum(name).alias(name) for name in _INTAKE_AGGREGATIONS],
            )
        )
        hourly_stats.upsert(
            updates_df.to(StructType.fromDDL(HOURLY_INTAKE_SCHEMA)),
            "hour_start",
            batch_id,
        )

    runner.run(records, write_batch)


def _aggregate_intake(records: DataFrame) -> DataFrame:
    return (
        decode_records(records)
        .withColumn(
            "issue_count", expr("coalesce(array_size(message.closed_issues), 0)")
        )
        .groupBy(
            utc_hour_start("produced_at").alias("hour_start"),
            expr("message.id AS repo_id"),
        )
        .agg(
            *[
                expr(agg_expr).alias(name)
                for name, agg_expr in _INTAKE_AGGREGATIONS.items()
            ]
        )
    )
