"""Backlog and survival analysis over open and closed issues.

Using only closed issues underestimates resolution time, because the slowest are still open.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    datediff,
    desc_nulls_first,
    expr,
    product,
    try_divide,
)

from issueclock.operators.catalog import true_issues
from issueclock.operators.messages import with_dates


def issue_lifetimes(items: DataFrame) -> DataFrame:
    """Return deduplicated issues with their dates, excluding pull requests.

    ``closed_at`` is null for open issues. Both dates are null if a required date is missing, the
    issue was closed before it was opened, or its state is neither open nor closed.
    """
    has_valid_dates = "state = 'open' OR state = 'closed' AND closed_at >= created_at"
    return (
        with_dates(true_issues(items))
        .selectExpr(
            "id",
            "repo_id",
            f"IF({has_valid_dates}, created_at, NULL) AS created_at",
            f"IF(({has_valid_dates}) AND state = 'closed', closed_at, NULL) AS closed_at",
        )
        .distinct()
    )


def survival_by_language(issues: DataFrame, repositories: DataFrame) -> DataFrame:
    """Estimate the fraction of ``issue_lifetimes`` rows still open after ``days``, per language.

    Uses the Kaplan-Meier (1958) estimator. Open issues are right-censored at the latest date in
    the export. Each language's ``undated`` issues are counted in a row with null ``days``.
    """
    censor_date = issues.select(F.max(coalesce("closed_at", "created_at"))).scalar()
    observations = issues.select(
        "repo_id",
        datediff(coalesce("closed_at", censor_date), "created_at").alias("days"),
        expr("INT(closed_at IS NOT NULL) AS closed"),
        expr("INT(created_at IS NOT NULL) AS ended"),
        expr("INT(created_at IS NULL) AS undated"),
    )
    days_asc = Window.partitionBy("language").orderBy("days")
    days_desc = Window.partitionBy("language").orderBy(desc_nulls_first("days"))
    return (
        _sum_by_language(observations, repositories, "days")
        .withColumn("at_risk", F.sum("ended").over(days_desc))
        .filter("closed > 0 OR undated > 0")
        .withColumn(
            "share_open", product(1 - try_divide("closed", "at_risk")).over(days_asc)
        )
        .select("language", "days", "at_risk", "closed", "share_open", "undated")
    )


def monthly_backlog(issues: DataFrame, repositories: DataFrame) -> DataFrame:
    """Count the ``issue_lifetimes`` rows opened, closed and still open per language and month.

    Months without activity are filled in, from each language's first month to the export's last.
    Each language's ``undated`` issues are counted in a row with a null month.
    """
    events = issues.selectExpr(
        "repo_id",
        """stack(2, created_at, INT(created_at IS NOT NULL), 0, INT(created_at IS NULL),
                    closed_at, 0, 1, 0) AS (day, opened, closed, undated)""",
    )
    monthly_events = events.filter("day IS NOT NULL OR undated = 1").selectExpr(
        "repo_id", "trunc(day, 'month') AS month", "opened", "closed", "undated"
    )
    monthly_counts = _sum_by_language(monthly_events, repositories, "month")
    over_clause = "OVER (PARTITION BY language ORDER BY month)"
    gap_end = f"coalesce(add_months(lead(month) {over_clause}, -1), last_month)"
    return (
        monthly_counts.withColumn(
            "last_month", monthly_counts.select(F.max("month")).scalar()
        )
        .selectExpr(
            "*",
            f"sum(opened - closed) {over_clause} AS open_at_end",
            f"coalesce(INT(months_between({gap_end}, month)), 0) AS quiet_months",
        )
        .withColumn("later", expr("explode(sequence(0, quiet_months))"))
        .selectExpr(
            "language",
            "add_months(month, later) AS month",
            "IF(later = 0, opened, 0) AS opened",
            "IF(later = 0, closed, 0) AS closed",
            "open_at_end",
            "undated",
        )
    )


def _sum_by_language(df: DataFrame, repositories: DataFrame, period: str) -> DataFrame:
    """Sum the metric columns by language and period. Unmatched repositories get a null language.

    Pre-aggregating to one row per repository and period limits skew in the join.
    """
    sums = [
        F.sum(name).alias(name)
        for name in df.columns
        if name not in ("repo_id", period)
    ]
    languages = repositories.selectExpr("id AS repo_id", "language")
    repo_totals = df.groupBy("repo_id", period).agg(*sums)
    return (
        repo_totals.join(languages, "repo_id", "left")
        .groupBy("language", period)
        .agg(*sums)
    )
