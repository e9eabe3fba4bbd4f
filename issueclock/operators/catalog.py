"""Transformations for the tracker's bulk export: the repository catalogue and all its items."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    lower,
    row_number,
    sort_array,
    struct,
    when,
)

from issueclock import schemas
from issueclock.functions.dates import parse_calendar_date
from issueclock.functions.durations import resolution_days
from issueclock.operators import skew
from issueclock.operators.messages import encode_issue, concat_in_order
from issueclock.operators.quantiles import quantile

PAGE_SIZE = 100
MAX_SEARCH_RESULTS = 1000


def to_message_fields(repositories: DataFrame) -> DataFrame:
    """Rename catalogue columns to match the message schema."""
    return repositories.withColumnRenamed("stargazers_count", "stars")


def filter_repositories(
    repositories: DataFrame, min_date: date, max_date: date, language: str | None = None
) -> DataFrame:
    """Filter repositories by an inclusive creation date range and, optionally, by language.

    Adds ``search_language``. Matching is case-insensitive but does not trim whitespace.
    """
    matches = _filter_searchable(repositories).filter(
        parse_calendar_date("created_at").between(min_date, max_date)
    )
    if language is None:
        return matches
    return matches.filter(col("search_language") == language.lower())


def most_starred(repositories: DataFrame, limit: int = MAX_SEARCH_RESULTS) -> DataFrame:
    """Return the top repositories by stars, with their ``star_rank`` and result ``page``."""
    top_repos = repositories.orderBy(*_by_stars()).limit(limit)
    ranked = top_repos.withColumn(
        "star_rank", row_number().over(Window.orderBy(*_by_stars()))
    )
    return _with_result_page(ranked)


def most_starred_per_language(
    repositories: DataFrame, limit: int = MAX_SEARCH_RESULTS
) -> DataFrame:
    ranked = skew.top_k_per_group(
        repositories, ["search_language"], _by_stars(), limit, "star_rank"
    )
    return _with_result_page(ranked)


def find_unsearchable(repositories: DataFrame) -> DataFrame:
    """Return repositories that a search by language and date cannot find, with the ``reason``."""
    reason = when(isnull("language"), "no language").when(
        isnull(parse_calendar_date("created_at")), "no creation date"
    )
    return repositories.select("id", "full_name", reason.alias("reason")).dropna(
        subset="reason"
    )


def plan_search_windows(
    repositories: DataFrame, items: DataFrame, limit: int = MAX_SEARCH_RESULTS
) -> DataFrame:
    """Split each language's creation dates into windows that fit within the search result limit.

    Windows are filled greedily up to ``limit`` repositories and contain at least one date;
    ``over_limit`` is the overflow when a single date exceeds the limit. ``issue_requests`` counts
    the pages of closed items to fetch, including the empty page that ends each list. The array
    collected per language is bounded by the number of distinct dates.
    """
    closed_counts = (
        filter_by_state(items, "closed")
        .groupBy("repo_id")
        .agg(expr("count(DISTINCT id) AS closed"))
    )
    daily_counts = (
        _filter_searchable(repositories)
        .filter(parse_calendar_date("created_at").isNotNull())
        .join(closed_counts.withColumnRenamed("repo_id", "id"), "id", "left")
        .groupBy("search_language", parse_calendar_date("created_at").alias("day"))
        .agg(
            expr("count(*) AS repos"),
            expr(f"sum(ceil(coalesce(closed, 0) / {PAGE_SIZE}) + 1) AS requests"),
        )
    )
    window_starts_sql = f"""aggregate(
        days,
        named_struct('firsts', CAST(array() AS ARRAY<DATE>), 'held', {limit}L),
        (so_far, next) -> IF(
            so_far.held + next.repos > {limit},
            named_struct('firsts', array_append(so_far.firsts, next.day), 'held', next.repos),
            named_struct('firsts', so_far.firsts, 'held', so_far.held + next.repos))
    ).firsts"""
    days_by_language = daily_counts.groupBy("search_language").agg(
        expr("sort_array(collect_list(struct(day, repos))) AS days")
    )
    window_starts = days_by_language.selectExpr(
        "search_language", f"explode({window_starts_sql}) AS day", "1 AS opens"
    )
    return (
        daily_counts.join(window_starts, ["search_language", "day"], "left")
        .selectExpr(
            "*",
            "count(opens) OVER (PARTITION BY search_language ORDER BY day) AS opened",
        )
        .groupBy("search_language", expr("INT(opened) AS window_no"))
        .agg(
            expr("min(day) AS min_date"),
            expr("max(day) AS max_date"),
            expr("sum(repos) AS repo_count"),
            expr(f"greatest(sum(repos) - {limit}, 0) AS over_limit"),
            expr("sum(requests) AS issue_requests"),
        )
    )


def filter_by_state(items: DataFrame, state: str) -> DataFrame:
    return items.filter(col("state") == state)


def true_issues(items: DataFrame) -> DataFrame:
    """Exclude pull requests: items with any non-null ``pull_request``, even the string 'null'."""
    return items.filter("pull_request IS NULL").drop("pull_request")


def issues_in_state(items: DataFrame, state: str) -> DataFrame:
    """Return issues in the given state, excluding pull requests. Does not deduplicate."""
    return true_issues(filter_by_state(items, state))


def with_repository(issues: DataFrame, repositories: DataFrame) -> DataFrame:
    """Deduplicate issues and add the repository's ``language``, ``stars`` and ``is_known_repo``."""
    repo_details = to_message_fields(repositories).selectExpr(
        "id AS repo_id", "language", "stars", "true AS is_known_repo"
    )
    is_hot = col("repo_id").isin(skew.find_hot_keys(issues, "repo_id"))
    joined = skew.salted_join(
        issues.dropDuplicates(["id"]),
        repo_details,
        ["repo_id"],
        spread_by="id",
        how="left",
        hot=is_hot,
    )
    return joined.fillna({"is_known_repo": False})


def nest_top_issues(top_repos: DataFrame, issues: DataFrame) -> DataFrame:
    """Add each search result's encoded issues as ``closed_issues``, in descending id order.

    ``top_repos`` must come from ``most_starred``, whose limit makes it safe to broadcast. Issues
    are encoded and sorted within id range buckets, so a repository's final task only concatenates
    the buckets. The full list must still fit in that task; ``nest_in_pages`` has no such limit.
    """
    top_issues = filter_top_repo_issues(top_repos, issues)
    encoded = top_issues.select(
        "repo_id", "id", encode_issue(struct("*")).alias("issue")
    ).distinct()
    nested = (
        skew.with_quantile_buckets(encoded, "id", like=issues.select("id"))
        .groupBy("repo_id", skew.BUCKET_COLUMN)
        .agg(concat_in_order("id", "issue", ascending=False).alias("run"))
        .groupBy(col("repo_id").alias("id"))
        .agg(
            concat_in_order(skew.BUCKET_COLUMN, "run", ascending=False).alias(
                "closed_issues"
            )
        )
    )
    return top_repos.join(nested, "id", "left")


def filter_top_repo_issues(top_repos: DataFrame, issues: DataFrame) -> DataFrame:
    """Filter issues to a ``most_starred`` result during the scan, using a broadcast semi join."""
    return issues.join(
        broadcast(top_repos.selectExpr("id AS repo_id")), "repo_id", "left_semi"
    )


def nest_in_pages(
    repositories: DataFrame, issues: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate issues by descending id: one row per repository and ``page``, with ``total_issues``.

    A repository without issues gets one empty page. Pages are assigned using only ids, within range
    buckets, so no task sorts a whole repository and no array exceeds ``page_size``. The join key
    includes the page, which distributes large repositories across tasks.
    """
    ids = issues.select("repo_id", "id").dropna(subset="repo_id")
    bucketed = skew.with_quantile_buckets(
        ids.distinct().withColumn("n", lit(1)), "id", like=ids
    )
    page_assignments = skew.running_totals(
        bucketed, ["repo_id"], "id", ["n"]
    ).selectExpr(
        "id", f"CAST((n_total - n_before - 1) DIV {page_size} + 1 AS INT) AS page"
    )
    issue_pages = (
        issues.dropDuplicates(["id"])
        .join(page_assignments, "id")
        .groupBy(col("repo_id").alias("id"), "page")
        .agg(_issue_list().alias("closed_issues"))
    )
    totals = ids.distinct().groupBy(col("repo_id").alias("id")).count()
    last_page = f"INT(greatest(ceil(total_issues / {page_size}), 1))"
    return (
        repositories.join(totals.toDF("id", "total_issues"), "id", "left")
        .fillna(0, "total_issues")
        .selectExpr("*", f"explode(sequence(1, {last_page})) AS page")
        .join(issue_pages, ["id", "page"], "left")
        .withColumn("closed_issues", coalesce("closed_issues", array()))
    )


def resolution_by_repository(repositories: DataFrame, issues: DataFrame) -> DataFrame:
    """Compute issue counts and resolution time statistics per repository, including empty ones.

    Issues are pre-aggregated by duration, leaving one row per repository and number of days.
    """
    days = resolution_days(
        parse_calendar_date("created_at"), parse_calendar_date("closed_at")
    )
    counts = (
        issues.select("id", "repo_id", days.alias("value"))
        .distinct()
        .groupBy(col("repo_id").alias("id"), "value")
        .agg(expr("count(*) AS issues"), expr("count(value) AS n"))
    )
    stats = (
        skew.running_totals(counts, ["id"], "value", ["n"])
        .groupBy("id")
        .agg(
            expr("sum(issues) AS issue_count"),
            expr("sum(n) AS timed_count"),
            expr("try_divide(sum(value * n), sum(n)) AS mean_days"),
            quantile(0.5).alias("median_days"),
            expr("max(value) AS max_days"),
            expr("try_divide(sum(IF(value = 0, n, 0)), sum(n)) AS same_day_share"),
        )
    )
    return (
        to_message_fields(repositories)
        .select("id", "language", "stars")
        .join(stats, "id", "left")
        .fillna(0, ["issue_count", "timed_count"])
    )


def _filter_searchable(repositories: DataFrame) -> DataFrame:
    searchable = to_message_fields(repositories).filter("language IS NOT NULL")
    return searchable.withColumn("search_language", lower("language"))


def _by_stars() -> list[Column]:
    return [desc_nulls_last("stars"), asc("id")]


def _with_result_page(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn(
        "page", expr(f"CAST((star_rank - 1) DIV {PAGE_SIZE} + 1 AS INT)")
    )


def _issue_list() -> Column:
    return sort_array(collect_list(struct(*schemas.ISSUE_FIELDS)), asc=False)
