"""Reports on the issues table: a data quality audit and the source tables for the six charts."""

import logging
from functools import reduce

from pyspark.sql import DataFrame

from issueclock.operators import quantiles, statistics
from issueclock.operators.messages import with_duration
from issueclock.sources.reports import write_report

log = logging.getLogger(__name__)


def audit_issues(issues_df: DataFrame, report_dir: str) -> DataFrame:
    """Write issue counts by language, duration and class, and return a one-row summary.

    Unlabelled rows log a warning but do not fail the run.
    """
    durations_df = with_duration(issues_df)
    breakdowns = {
        "issues_by_language": statistics.issues_by_language(durations_df),
        "duration_frequencies": statistics.duration_frequencies(durations_df),
        "class_percentages": statistics.class_percentages(durations_df),
    }
    report = write_report(issues_df.sparkSession, report_dir, breakdowns)
    if (
        unlabelled := report["class_percentages"]
        .filter("duration_class IS NULL")
        .first()
    ):
        log.warning("%d issues have no duration class", unlabelled.issue_count)
    return statistics.audit_summary(*report.values())


def export_charts(issues_df: DataFrame, report_dir: str) -> DataFrame:
    """Write one table per chart and return each chart's ``table_rows`` and ``issue_count``."""
    durations_df = with_duration(issues_df)
    charts = {
        "issues_by_language": statistics.issues_by_language(durations_df),
        "issues_by_class": statistics.issues_by_class(durations_df),
        "duration_histogram": statistics.duration_histogram(durations_df),
        "stars_vs_duration": statistics.scatter_points(durations_df),
        "stars_box_by_language": quantiles.box_statistics(
            durations_df, quantiles.STARS_BY_LANGUAGE
        ),
        "duration_box_by_class": quantiles.box_statistics(
            durations_df, quantiles.DURATION_BY_CLASS
        ),
    }
    manifest_dfs = [
        chart_df.selectExpr(
            f"'{chart}' AS chart",
            "count(*) AS table_rows",
            "coalesce(sum(issue_count), 0) AS issue_count",
        )
        for chart, chart_df in write_report(
            issues_df.sparkSession, report_dir, charts
        ).items()
    ]
    return reduce(DataFrame.unionByName, manifest_dfs)
