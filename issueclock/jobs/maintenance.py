"""Jobs that load and repair the issues table. Table overwrites are atomic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from issueclock import schemas
from issueclock.operators import catalog, store
from issueclock.operators.messages import to_issue_rows, normalize_issues
from issueclock.session import cached
from issueclock.sources.tables import ConnectorTable, Table


def append_messages(
    messages_df: DataFrame,
    issues_table: Table | ConnectorTable,
    batch: str | None = None,
) -> DataFrame:
    """Append issues from messages without deduplicating, and return the appended rows."""
    return issues_table.append(
        to_issue_rows(messages_df).select(*schemas.ISSUE_COLUMNS), batch
    )


def upsert_messages(
    messages_df: DataFrame, issues_table: Table, quarantine: Table
) -> DataFrame:
    """Upsert issues from messages by ID, and return the table with each row's ``origin``.

    Existing and incoming rows with a null ID cannot be merged, so they are quarantined first,
    unless already in quarantine.
    """
    existing_df = issues_table.read(missing_ok=True)
    incoming_df = store.collected_issues(messages_df)
    missing_id_df = (
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
        .filter("issue_id IS NULL")
        .selectExpr(
            "*", "md5(to_json(struct(*))) AS fingerprint", "'no issue id' AS reason"
        )
    )
    quarantined_df = quarantine.columns("fingerprint string")
    quarantine.append(missing_id_df.join(quarantined_df, "fingerprint", "left_anti"))
    return issues_table.replace(store.upsert_issues(existing_df, incoming_df))


def deduplicate_issues(issues_df: DataFrame, target_table: Table) -> DataFrame:
    """Overwrite the target table with one row per issue. The target may also be the source."""
    return target_table.replace(store.deduplicate(issues_df))


def backfill_classes(issues_table: Table) -> DataFrame:
    """Backfill classes for rows with both dates, and return the table with each row's ``action``."""

    def validate_classes(backfilled_df: DataFrame) -> None:
        missing_class_expr = "duration_class IS NULL AND created_at IS NOT NULL AND closed_at IS NOT NULL"
        if not backfilled_df.filter(missing_class_expr).isEmpty():
            raise ValueError(
                "Rows with both dates still lack a class; the table is unchanged"
            )

    return issues_table.replace(
        store.backfill_classes(issues_table.read()), check=validate_classes
    )


def load_from_catalog(
    repositories_df: DataFrame,
    items_df: DataFrame,
    issues_table: Table,
    quarantine: Table,
) -> DataFrame:
    """Overwrite the table with the closed issues from a bulk export, and return it.

    The quarantine is overwritten with the issues whose repository is not in the catalog.
    """
    closed_df = catalog.with_repository(
        catalog.issues_in_state(items_df, "closed"), repositories_df
    )
    with cached(closed_df.withColumnRenamed("id", "issue_id")) as joined_df:
        unmatched_df = joined_df.filter("NOT is_known_repo").drop(
            "language", "stars", "is_known_repo"
        )
        quarantine.replace(unmatched_df.withColumn("reason", lit("unknown repository")))
        return issues_table.replace(
            normalize_issues(joined_df.filter("is_known_repo"), "repo_id")
        )
