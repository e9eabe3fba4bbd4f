"""Counts, proportions and distributions of issue rows that have a ``duration`` column.

Each starts with value counts, partially aggregated before the shuffle. Windows run only over those
counts: one row per language, class or calendar day, regardless of the number of issues.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, desc, expr, lit, row_number, xxhash64

from issueclock.functions.durations import CLASSES, class_label
from issueclock.operators import skew

HISTOGRAM_BINS = 20
POINTS_PER_LANGUAGE = 200
SAMPLE_SEED = 42


def count_by(issues: DataFrame, *keys: str) -> DataFrame:
    return issues.groupBy(*keys).agg(expr("count(*) AS issue_count"))


def issues_by_language(issues: DataFrame) -> DataFrame:
    """Count issues per language, ranked by frequency. Excludes nulls but keeps empty strings."""
    counts = count_by(issues.filter("language IS NOT NULL"), "language")
    return _with_rank(counts, desc("issue_count"), "language")


def issues_by_class(issues: DataFrame) -> DataFrame:
    """Count labelled issues per class, with its display label, ranked by frequency."""
    counts = count_by(
        issues.filter("duration_class IS NOT NULL"), "duration_class"
    ).select(
        "duration_class",
        class_label("duration_class").alias("duration_label"),
        "issue_count",
    )
    return _with_rank(counts, desc("issue_count"), "duration_class")


def duration_frequencies(issues: DataFrame) -> DataFrame:
    """Count issues per duration, ranked by ascending duration with nulls first."""
    return _with_rank(count_by(issues, "duration"), asc_nulls_first("duration"))


def class_percentages(issues: DataFrame) -> DataFrame:
    """Compute each class's percentage of all issues to two decimals, treating null as a class."""
    # Use integer arithmetic so that exact halves always round up.
    basis_points_sql = "(20000 * issue_count + total) DIV (2 * total)"
    return (
        count_by(issues, "duration_class")
        .selectExpr("*", "sum(issue_count) OVER () AS total")
        .selectExpr(
            "duration_class", "issue_count", f"{basis_points_sql} / 100 AS percentage"
        )
    )


def duration_range(issues: DataFrame) -> DataFrame:
    return issues.selectExpr(
        "min(duration) AS min_duration", "max(duration) AS max_duration"
    )


def count_missing_classes(issues: DataFrame) -> DataFrame:
    missing = issues.selectExpr(
        "count_if(duration_class IS NULL) AS missing_class_count"
    )
    return missing.selectExpr("*", "missing_class_count = 0 AS all_classified")


def audit_summary(
    language_counts: DataFrame, duration_counts: DataFrame, class_counts: DataFrame
) -> DataFrame:
    """Summarise a table's size, duration range and label completeness from precomputed counts."""
    unlabelled = class_counts.filter("duration_class IS NULL").selectExpr(
        "issue_count AS unlabelled"
    )
    return (
        duration_counts.unionByName(
            language_counts.select("language"), allowMissingColumns=True
        )
        .unionByName(unlabelled, allowMissingColumns=True)
        .selectExpr(
            "coalesce(sum(issue_count), 0) AS issue_count",
            "count(language) AS language_count",
            "min(duration) AS min_duration",
            "max(duration) AS max_duration",
            "count(duration) AS distinct_durations",
            "coalesce(sum(unlabelled), 0) AS missing_class_count",
            "count(unlabelled) = 0 AS all_classified",
        )
    )


def duration_histogram(issues: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count issues in equal-width bins spanning the duration range, including empty bins.

    The last bin includes its upper edge. If all durations are equal, the range is one day wide and
    centred on that value.
    """
    binned = (
        count_by(issues.filter("duration IS NOT NULL"), "duration")
        .selectExpr("BIGINT(duration) AS days", "issue_count")
        .selectExpr("*", "min(days) OVER () AS lo", "max(days) OVER () AS hi")
        .selectExpr(
            "IF(lo = hi, lo - 0.5D, lo) AS start",
            "greatest(hi - lo, 1) AS span",
            f"""IF(lo = hi, {bins // 2}, least({bins} * (days - lo) DIV (hi - lo), {bins - 1}))
                AS bin""",
            "issue_count",
        )
    )
    bin_counts_sql = ", ".join(
        f"sum(IF(bin = {i}, issue_count, 0))" for i in range(bins)
    )
    return (
        binned.groupBy("start", "span")
        .agg(expr(f"array({bin_counts_sql}) AS counts"))
        .selectExpr("start", "span", "posexplode(counts) AS (bin, issue_count)")
        .selectExpr(
            "bin",
            f"start + bin * span / {bins} AS lower_edge",
            f"start + (bin + 1) * span / {bins} AS upper_edge",
            "issue_count",
        )
    )


def scatter_points(issues: DataFrame) -> DataFrame:
    """Count issues for each distinct pair of stars and duration."""
    return count_by(
        issues.filter("stars IS NOT NULL AND duration IS NOT NULL"), "stars", "duration"
    )


def sample_scatter_points(
    issues: DataFrame, size: int = POINTS_PER_LANGUAGE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Uniformly sample up to ``size`` points per language, weighted by the inverse sampling rate.

    Rows with the lowest ``row_id`` hashes are chosen, so the sample is independent of partitioning.
    """
    eligible = issues.filter("stars IS NOT NULL AND duration IS NOT NULL").select(
        "row_id",
        "language",
        "stars",
        "duration",
        xxhash64(lit(seed), "row_id").alias("draw"),
    )
    sampled = skew.top_k_per_group(eligible, ["language"], ["draw"], size, "place")
    stratum_sizes = count_by(eligible, "language").withColumnRenamed(
        "language", "stratum"
    )
    return sampled.join(stratum_sizes, expr("language <=> stratum")).selectExpr(
        "row_id",
        "language",
        "stars",
        "duration",
        f"issue_count / least(issue_count, {size}) AS weight",
    )


def class_shares(issues: DataFrame, group_col: str) -> DataFrame:
    """Compute the fraction of each group's issues in each class, and the unclassified fraction."""
    share_exprs = [
        f"count_if(duration_class = {k}) / count(*) AS share_{k}" for k in CLASSES
    ]
    return issues.groupBy(group_col).agg(
        expr("count(*) AS issue_count"),
        *map(expr, share_exprs),
        expr("count_if(duration_class IS NULL) / count(*) AS share_none"),
    )


def _with_rank(counts: DataFrame, *order_by: Column | str) -> DataFrame:
    return counts.withColumn("place", row_number().over(Window.orderBy(*order_by)))
