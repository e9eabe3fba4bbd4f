"""Streaming jobs that maintain materialized views of the issues."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from issueclock import schemas
from issueclock.operators import store
from issueclock.operators.messages import with_duration
from issueclock.session import cached
from issueclock.sources.tables import Table
from issueclock.streaming.runner import StreamRunner

CLASS_COUNTS_SCHEMA = (
    "language string, duration_class int, issue_count bigint, timed_count bigint, "
    "min_duration int, max_duration int, mean_duration double"
)
_CURRENT_ISSUES_SCHEMA = (
    f"{schemas.ISSUE_ROW}, collected_at timestamp, message_id bigint, issue_no int, "
    "times_seen bigint"
)


class CurrentIssues:
    """A table with the latest collected version of each issue and its occurrence count.

    Each batch writes only the affected issues.
    """

    def __init__(self, spark: SparkSession, location: str | PathLike):
        self.table = Table(spark, location, _CURRENT_ISSUES_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read(missing_ok=True)

    def upsert(self, collected_df: DataFrame, batch_id: str) -> None:
        """Upsert collected issues, which must have an id. Idempotent per ``batch_id``."""
        existing_df = self.read().join(collected_df, "issue_id", "left_semi")
        updates_df = collected_df.withColumn("times_seen", lit(1)).select(
            *existing_df.columns
        )
        self.table.upsert(
            store.deduplicate_collected_issues(updates_df.union(existing_df)),
            "issue_id",
            batch_id,
        )


def upsert_issues(
    messages: DataFrame,
    current_issues: CurrentIssues,
    quarantine: Table,
    runner: StreamRunner,
) -> None:
    """Maintain one row per issue. Late-arriving older versions only increment ``times_seen``."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            missing_id_df = batch_df.filter("issue_id IS NULL")
            quarantine.append(
                missing_id_df.withColumn("reason", lit("no issue id")), batch_id
            )
            current_issues.upsert(batch_df.filter("issue_id IS NOT NULL"), batch_id)

    runner.run(store.collected_issues(messages), write_batch)


def aggregate_class_counts(issues: DataFrame) -> DataFrame:
    """Compute counts and duration stats by language and class. State is one small row per group."""
    return (
        with_duration(issues)
        .groupBy("language", "duration_class")
        .agg(
            expr("count(*) AS issue_count"),
            expr("count(duration) AS timed_count"),
            expr("min(duration) AS min_duration"),
            expr("max(duration) AS max_duration"),
            expr("try_divide(sum(duration), count(duration)) AS mean_duration"),
        )
    )


def monitor_classes(issues: DataFrame, summary: Table, runner: StreamRunner) -> None:
    """Refresh the dashboard summary table as issues are appended."""
    runner.keep_current(aggregate_class_counts(issues), summary)
