"""DuckDB reference SQL for the exploration queries."""

from issueclock.plans.issue_store_sql import SHAPE_ISSUE_ROWS
from issueclock.plans.shared_sql import (
    STORED_WITH_DURATION,
    parse_date_sql,
    duration_label_sql,
)

_ISSUES = f"({STORED_WITH_DURATION})"
_POINTS = f"(FROM {_ISSUES} WHERE stars IS NOT NULL AND duration IS NOT NULL)"

AUDIT_ISSUE_STORE = f"""
SELECT count(*) AS issue_count, count(DISTINCT language) AS language_count,
       min(duration) AS min_duration, max(duration) AS max_duration,
       count(DISTINCT duration) AS distinct_durations,
       count(*) - count(duration_class) AS missing_class_count,
       count(*) = count(duration_class) AS all_classified
FROM {_ISSUES}"""

ISSUE_COUNT = "SELECT count(*) AS issue_count FROM stored_issues"

DURATION_RANGE = f"SELECT min_duration, max_duration FROM ({AUDIT_ISSUE_STORE})"

MISSING_CLASS_COUNT = (
    f"SELECT missing_class_count, all_classified FROM ({AUDIT_ISSUE_STORE})"
)

CLASS_LABEL = f"""
SELECT row_id, duration_class, {duration_label_sql("duration_class")} AS duration_label FROM stored_issues"""

ISSUES_BY_LANGUAGE = """
SELECT language, count(*) AS issue_count,
       row_number() OVER (ORDER BY count(*) DESC, language)::INT AS place
FROM stored_issues WHERE language IS NOT NULL GROUP BY language"""

ISSUES_BY_CLASS = f"""
SELECT duration_class, duration_label, count(*) AS issue_count,
       row_number() OVER (ORDER BY count(*) DESC, duration_class)::INT AS place
FROM ({CLASS_LABEL}) WHERE duration_class IS NOT NULL GROUP BY duration_class, duration_label"""

CLASS_PERCENTAGES = """
SELECT duration_class, count(*) AS issue_count,
       floor(10000 * count(*) / (SELECT count(*) FROM stored_issues) + 0.5) / 100 AS percentage
FROM stored_issues GROUP BY duration_class"""

DURATION_FREQUENCIES = f"""
SELECT duration, count(*) AS issue_count,
       row_number() OVER (ORDER BY duration NULLS FIRST)::INT AS place
FROM {_ISSUES} GROUP BY duration"""

DURATION_HISTOGRAM = f"""
WITH edges AS (
    SELECT unnest(range(20))::INT AS bin, min(duration) - IF(range = 0, 0.5, 0)::DOUBLE AS lo,
           IF(range = 0, 1, range)::DOUBLE AS span
    FROM (SELECT duration, max(duration) OVER () - min(duration) OVER () AS range FROM {_ISSUES})
    WHERE duration IS NOT NULL GROUP BY range)
SELECT bin, lo + bin * span / 20 AS lower_edge, lo + (bin + 1) * span / 20 AS upper_edge,
       (SELECT count(*) FROM {_ISSUES}
        WHERE 20 * (duration - lo) >= bin * span
          AND (bin = 19 OR 20 * (duration - lo) < (bin + 1) * span)) AS issue_count
FROM edges"""

STARS_VS_DURATION = (
    f"SELECT stars, duration, count(*) AS issue_count FROM {_POINTS} GROUP BY ALL"
)


def _correlations(partition_expr: str) -> str:
    def mean_rank_sql(value_col: str) -> str:
        return f"""rank() OVER (PARTITION BY {partition_expr} ORDER BY {value_col})
            + (count(*) OVER (PARTITION BY {partition_expr}, {value_col}) - 1) / 2"""

    has_variance = "min(stars) < max(stars) AND min(duration) < max(duration)"
    return f"""count(*) AS issue_count,
        CASE WHEN {has_variance} THEN corr(stars, duration) END AS pearson,
        CASE WHEN {has_variance} THEN corr(x, y) END AS spearman
    FROM (SELECT *, {mean_rank_sql("stars")} AS x, {mean_rank_sql("duration")} AS y FROM {_POINTS})"""


STARS_DURATION_CORRELATION = f"""
SELECT 'all' AS scope, NULL::VARCHAR AS language, {_correlations("true")}
UNION ALL
SELECT 'language', language, {_correlations("language")}
WHERE language IS NOT NULL GROUP BY language"""


def _with_fences(group_col: str, value_col: str) -> str:
    return f"""
    SELECT *, observed < q1 - 1.5 * (q3 - q1) AS is_low, observed > q3 + 1.5 * (q3 - q1) AS is_high
    FROM (SELECT row_id, {group_col}, {value_col}::BIGINT AS observed,
                 quantile_cont({value_col}::DOUBLE, 0.25) OVER box AS q1,
                 quantile_cont({value_col}::DOUBLE, 0.5) OVER box AS median,
                 quantile_cont({value_col}::DOUBLE, 0.75) OVER box AS q3
          FROM {_ISSUES} WHERE {group_col} IS NOT NULL AND {value_col} IS NOT NULL
          WINDOW box AS (PARTITION BY {group_col}))"""


def _box_statistics(group_col: str, value_col: str) -> str:
    return f"""
    SELECT {group_col}, count(*) AS issue_count, q1, median, q3,
           least(min(observed) FILTER (NOT is_low), q1) AS whisker_low,
           greatest(max(observed) FILTER (NOT is_high), q3) AS whisker_high,
           count(*) FILTER (is_low OR is_high) AS outlier_count
    FROM ({_with_fences(group_col, value_col)}) GROUP BY {group_col}, q1, median, q3"""


def _outliers(plot_name: str, group_col: str, value_col: str) -> str:
    return f"""
    SELECT '{plot_name}' AS plot, row_id, {group_col}::VARCHAR AS group_name, observed,
           IF(is_low, 'low', 'high') AS side
    FROM ({_with_fences(group_col, value_col)}) WHERE is_low OR is_high"""


STARS_BOX_BY_LANGUAGE = _box_statistics("language", "stars")

DURATION_BOX_BY_CLASS = _box_statistics("duration_class", "duration")

BOX_PLOT_OUTLIERS = f"""
{_outliers("stars_by_language", "language", "stars")}
UNION ALL
{_outliers("duration_by_class", "duration_class", "duration")}"""

_SHARES = ", ".join(
    f"count(*) FILTER (duration_class = {k}) / count(*) AS share_{k}"
    for k in range(1, 6)
)

CLASS_SHARES_BY_LANGUAGE = f"""
SELECT language, count(*) AS issue_count, {_SHARES},
       count(*) FILTER (duration_class IS NULL) / count(*) AS share_none
FROM ({SHAPE_ISSUE_ROWS}) GROUP BY language"""

_CHARTS = {
    "issues_by_language": ISSUES_BY_LANGUAGE,
    "issues_by_class": ISSUES_BY_CLASS,
    "duration_histogram": DURATION_HISTOGRAM,
    "stars_vs_duration": STARS_VS_DURATION,
    "stars_box_by_language": STARS_BOX_BY_LANGUAGE,
    "duration_box_by_class": DURATION_BOX_BY_CLASS,
}

EXPORT_CHART_TABLES = "\nUNION ALL".join(f"""
    SELECT '{chart}' AS chart, count(*) AS table_rows,
           coalesce(sum(issue_count), 0)::BIGINT AS issue_count
    FROM ({query})""" for chart, query in _CHARTS.items())

_LIFETIMES = f"""
SELECT DISTINCT item.id, language, {parse_date_sql("item.created_at")} AS opened_on,
       CASE WHEN state = 'closed' THEN {parse_date_sql("closed_at")} END AS closed_on
FROM api_issues AS item LEFT JOIN repositories ON repositories.id = repo_id
WHERE pull_request IS NULL AND opened_on IS NOT NULL
  AND (state = 'open' OR closed_on >= opened_on)"""

_UNDATED = f"""
SELECT language, count(DISTINCT item.id) AS undated
FROM api_issues AS item LEFT JOIN repositories ON repositories.id = repo_id
WHERE pull_request IS NULL AND item.id NOT IN (SELECT id FROM ({_LIFETIMES}))
GROUP BY language"""

RESOLUTION_SURVIVAL = f"""
WITH watched AS (
    SELECT language, closed_on,
           (coalesce(closed_on, last_day) - opened_on)::INT AS days
    FROM (SELECT *, max(greatest(opened_on, closed_on)) OVER () AS last_day FROM ({_LIFETIMES}))),
steps AS (
    SELECT language, days, at_risk, count(closed_on) AS closed
    FROM (SELECT *, count(*) OVER (PARTITION BY language ORDER BY days DESC) AS at_risk
          FROM watched)
    GROUP BY language, days, at_risk HAVING closed > 0)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY language ORDER BY days) AS share_open,
       0::BIGINT AS undated
FROM steps
UNION ALL SELECT language, NULL, 0, 0, NULL, undated FROM ({_UNDATED})"""

MONTHLY_BACKLOG = f"""
WITH issues AS (
    SELECT language, date_trunc('month', opened_on)::DATE AS opened_in,
           date_trunc('month', closed_on)::DATE AS closed_in
    FROM ({_LIFETIMES})),
months AS (
    SELECT language,
           unnest(generate_series(min(opened_in), last_month, INTERVAL 1 MONTH))::DATE AS month
    FROM issues, (SELECT max(greatest(opened_in, closed_in)) AS last_month FROM issues)
    GROUP BY language, last_month)
SELECT months.language, month, count(*) FILTER (opened_in = month) AS opened,
       count(*) FILTER (closed_in = month) AS closed,
       count(*) FILTER (closed_in IS NULL OR closed_in > month) AS open_at_end,
       0::BIGINT AS undated
FROM months
JOIN issues ON issues.language IS NOT DISTINCT FROM months.language AND opened_in <= month
GROUP BY months.language, month
UNION ALL SELECT language, NULL, 0, 0, 0, undated FROM ({_UNDATED})"""
