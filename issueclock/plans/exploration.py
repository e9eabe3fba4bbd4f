"""Exploratory queries on the issues table. All stored rows are counted, including duplicates."""

from pyspark.sql import DataFrame, SparkSession

from issueclock.functions import durations
from issueclock.jobs import exploration
from issueclock.operators import (
    backlog,
    correlation,
    messages,
    quantiles,
    sketches,
    statistics,
)
from issueclock.plans.inputs import load_issues_with_timing
from issueclock.sources.dataset import Workspace, load


def audit_issue_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table's breakdowns and return row count, duration range and label completeness."""
    stored_issues = load(spark, data_dir, "stored_issues")
    return exploration.audit_issues(stored_issues, Workspace(spark, "audit").root)


def export_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source tables for the six charts and return a manifest."""
    stored_issues = load(spark, data_dir, "stored_issues")
    return exploration.export_charts(stored_issues, Workspace(spark, "charts").root)


def issue_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of stored rows."""
    return statistics.count_by(_load_issues(spark, data_dir))


def duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum duration."""
    return statistics.duration_range(_load_issues(spark, data_dir))


def missing_class_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a null duration class and report whether all rows are classified."""
    return statistics.count_missing_classes(_load_issues(spark, data_dir))


def class_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's duration class and display label."""
    label = durations.class_label("duration_class").alias("duration_label")
    return _load_issues(spark, data_dir).select("row_id", "duration_class", label)


def issues_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues per programming language, most frequent first."""
    return statistics.issues_by_language(_load_issues(spark, data_dir))


def issues_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled issues per duration class, most frequent first."""
    return statistics.issues_by_class(_load_issues(spark, data_dir))


def class_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's percentage of all stored issues, including unlabelled issues."""
    return statistics.class_percentages(_load_issues(spark, data_dir))


def duration_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues by resolution time in days."""
    return statistics.duration_frequencies(_load_issues(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of resolution times with 20 equal-width bins."""
    return statistics.duration_histogram(_load_issues(spark, data_dir))


def stars_vs_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points for stars against duration, weighted by issue count."""
    return statistics.scatter_points(_load_issues(spark, data_dir))


def sample_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of 200 scatter points per language for plotting."""
    return statistics.sample_scatter_points(_load_issues(spark, data_dir))


def stars_duration_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations of stars and duration, overall and per language."""
    return correlation.stars_duration_correlation(_load_issues(spark, data_dir))


def stars_box_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of stars per language, weighted by issue count."""
    return quantiles.box_statistics(
        _load_issues(spark, data_dir), quantiles.STARS_BY_LANGUAGE
    )


def duration_box_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of resolution time per class."""
    return quantiles.box_statistics(
        _load_issues(spark, data_dir), quantiles.DURATION_BY_CLASS
    )


def box_plot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier rows for both box plots."""
    return quantiles.find_outliers(_load_issues(spark, data_dir))


def approx_box_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles for both box plots using sketches, with at most 0.025% rank error."""
    return quantiles.approximate_quartiles(_load_issues(spark, data_dir))


def approx_distinct_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct issue count and the row count, to measure duplication."""
    return sketches.distinct_issues(_load_issues(spark, data_dir))


def class_shares_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration class distribution per language from nested messages."""
    return statistics.class_shares(load_issues_with_timing(spark, data_dir), "language")


def resolution_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier curves of days to resolution per language, censoring open issues."""
    issues = backlog.issue_lifetimes(load(spark, data_dir, "api_issues"))
    return backlog.survival_by_language(issues, load(spark, data_dir, "repositories"))


def monthly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues opened, closed and still open at month end, per language and month."""
    issues = backlog.issue_lifetimes(load(spark, data_dir, "api_issues"))
    return backlog.monthly_backlog(issues, load(spark, data_dir, "repositories"))


def _load_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.with_duration(load(spark, data_dir, "stored_issues"))
