"""Incremental ingestion: load landed files that are not yet in the ledger into the issues table."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from issueclock import schemas
from issueclock.ml.summarizers import Summarizer
from issueclock.operators.files import (
    INVALID_UTF8_REASON,
    extract_issues,
    numbered_lines,
    parse_files,
    reconcile,
    rejected_files,
    unprocessed_files,
)
from issueclock.operators.messages import to_issue_rows
from issueclock.operators.summaries import replace_bodies
from issueclock.session import cached, get_shuffle_partitions
from issueclock.sources.landing import LandingZone
from issueclock.sources.ledger import Ledger
from issueclock.sources.tables import ConnectorTable, Table, create_empty_df

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20
FILES_PER_BATCH = 100_000

# Each row is a rejected file or, if ``line_no`` is set, a malformed line from a recovered file.
QUARANTINE_SCHEMA = (
    "path string, line_no int, framing string, bad_lines int, first_bad_line int, reason string, "
    "content string"
)


@dataclass(frozen=True)
class FileLoader:
    """Load issues from landed files, quarantine rejected files and optionally summarize bodies."""

    issues: Table | ConnectorTable
    quarantine: Table
    summarizer: Summarizer | None = None

    def load(self, files_df: DataFrame, batch: str) -> DataFrame:
        """Load files as a named batch and return the appended rows. Idempotent per batch."""
        with cached(parse_files(files_df)) as parsed_df:
            issues_df = extract_issues(parsed_df)
            _log_preview(issues_df)
            if self.summarizer:
                # Inference costs far more than a shuffle, so repartition to remove file size skew.
                repartitioned_df = issues_df.repartition(
                    get_shuffle_partitions(issues_df.sparkSession)
                )
                issues_df = replace_bodies(repartitioned_df, self.summarizer)
            self.quarantine.append(rejected_files(parsed_df), batch)
            return self.issues.append(issues_df, batch)


def ingest_new_files(
    landing: LandingZone,
    prefix: str,
    ledger: Ledger,
    loader: FileLoader,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load each JSON file under the prefix exactly once, and return the appended rows.

    New files are claimed in the ledger, loaded under the claim's batch name and only then marked as
    processed. Each run first resumes any claims left by an interrupted run, without repeating
    completed writes. Rejected files are also marked as processed. Nothing is written if there are
    no new files.

    Only claimed files are read. The whole backlog is processed oldest first, in batches of up to
    ``max_files_per_batch``, so an interruption loses at most one batch of progress.
    """

    def process_batch(batch: str) -> DataFrame:
        appended_df = loader.load(landing.fetched(ledger.claimed(batch)), batch)
        ledger.settle(batch)
        return appended_df

    batch_dfs = [process_batch(batch) for batch in ledger.open_claims()]
    with cached(landing.json_files(prefix).select("path", "modified_at")) as files_df:
        for _ in range(
            0, unprocessed_files(files_df, ledger.paths()).count(), max_files_per_batch
        ):
            new_files_df = unprocessed_files(files_df, ledger.paths()).orderBy(
                "modified_at", "path"
            )
            batch_dfs.append(
                process_batch(ledger.claim(new_files_df.limit(max_files_per_batch)))
            )

    if not batch_dfs:
        log.info("No new files under %s", prefix)
        return create_empty_df(ledger.spark, f"path string, {schemas.ISSUE_ROW}")
    return reduce(DataFrame.unionByName, batch_dfs)


def record_new_files(landing: LandingZone, prefix: str, ledger: Ledger) -> None:
    """Mark new files as processed in the ledger without loading them, to skip a backlog."""
    new_files_df = unprocessed_files(
        landing.json_files(prefix).select("path"), ledger.paths()
    )
    if not new_files_df.isEmpty():
        ledger.append(new_files_df)


def quarantine_bad_files(
    landing: LandingZone, prefix: str, quarantine: Table
) -> DataFrame:
    """Validate all files under the prefix and overwrite the quarantine with the malformed ones."""
    return quarantine.replace(rejected_files(_parse_landed_files(landing, prefix)))


def reconcile_ledger(
    landing: LandingZone, prefix: str, processed_df: DataFrame
) -> DataFrame:
    """Return the status of every path in the landing zone or in ``processed_df``."""
    return reconcile(
        landing.all_files(), _parse_landed_files(landing, prefix), processed_df, prefix
    )


def get_file_statuses(
    landed_df: DataFrame, skipped_df: DataFrame, ledger: Ledger, loader: FileLoader
) -> DataFrame:
    """Return each landed file's ``status``, ``issue_count`` and ``ledger_lines`` after ingestion.

    ``skipped_df`` contains the paths that were in the ledger before ingestion. All other files are
    'rejected' or 'loaded'.
    """
    count_sources = {
        "times_skipped": skipped_df,
        "times_rejected": loader.quarantine.columns("path string"),
        "issue_count": loader.issues.columns("path string"),
        "ledger_lines": ledger.paths(),
    }
    counts_df = landed_df.select("path")
    for col_name, df in count_sources.items():
        counts_df = counts_df.join(
            df.groupBy("path").agg(count("*").alias(col_name)), "path", "left"
        )
    status_expr = """CASE WHEN times_skipped > 0 THEN 'skipped'
                     WHEN times_rejected > 0 THEN 'rejected' ELSE 'loaded' END AS status"""
    return counts_df.fillna(0).selectExpr(
        "path", status_expr, "issue_count", "ledger_lines"
    )


def recover_valid_lines(quarantine: Table, issues_table: Table) -> DataFrame:
    """Load the valid lines of quarantined files, and return the appended rows.

    Only their malformed lines remain in quarantine. JSON array files, non-text files and unreadable
    files remain quarantined in full. No rows are appended for files already present in the table.
    """
    quarantined_df = quarantine.columns(QUARANTINE_SCHEMA)
    is_jsonl_file = expr(
        "framing = 'lines' AND line_no IS NULL AND content IS NOT NULL"
    )
    is_recoverable = coalesce(
        is_jsonl_file & (col("reason") != INVALID_UTF8_REASON), lit(False)
    )
    with cached(numbered_lines(quarantined_df.where(is_recoverable))) as lines_df:
        issues_df = to_issue_rows(
            lines_df.select("path", "line_no", "message.*"), "path", "line_no"
        )
        if lines_df.isEmpty():
            return create_empty_df(issues_table.spark, issues_df.schema)
        appended_df = issues_table.append(
            issues_df.join(
                issues_table.columns("path string").distinct(), "path", "left_anti"
            )
        )
        malformed_df = lines_df.where("message IS NULL").selectExpr(
            "path",
            "line_no",
            "'lines' AS framing",
            "'not one JSON message' AS reason",
            "content",
        )
        existing_df = quarantine.read_all_columns().unionByName(
            quarantined_df.limit(0), allowMissingColumns=True
        )
        quarantine.replace(
            existing_df.where(~is_recoverable).unionByName(
                malformed_df, allowMissingColumns=True
            )
        )
    return appended_df


def _parse_landed_files(landing: LandingZone, prefix: str) -> DataFrame:
    return parse_files(landing.opened(landing.json_files(prefix)))


def _log_preview(df: DataFrame) -> None:
    preview_pdf = df.limit(PREVIEW_ROWS).toArrow().to_pandas()
    log.info(
        "About to append rows such as:\n%s",
        preview_pdf.to_string(index=False, max_colwidth=24),
    )
