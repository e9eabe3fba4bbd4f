"""DuckDB SQL equivalents of the issues table queries."""

from issueclock.plans import shared_sql
from issueclock.plans.shared_sql import (
    CLOSED_ISSUES,
    ISSUE_COLUMNS,
    STORED_WITH_DURATION,
    flatten_messages_sql,
    normalize_issues_sql,
)

FLATTEN_ISSUES = flatten_messages_sql("FROM repo_messages", "message_id")

SHAPE_ISSUE_ROWS = normalize_issues_sql(FLATTEN_ISSUES)

FILL_NULL_STRINGS = f"""
SELECT message_id, issue_no, issue_id, title, body, state, language FROM ({SHAPE_ISSUE_ROWS})"""

PARSE_ISSUE_DATES = (
    f"SELECT message_id, issue_no, created_at, closed_at FROM ({SHAPE_ISSUE_ROWS})"
)

RESOLUTION_DAYS = f"""
SELECT message_id, issue_no, created_at, closed_at, duration FROM ({SHAPE_ISSUE_ROWS})"""

DURATION_CLASS = (
    f"SELECT message_id, issue_no, duration, duration_class FROM ({SHAPE_ISSUE_ROWS})"
)

PREVIEW_ISSUES = f"FROM ({SHAPE_ISSUE_ROWS}) ORDER BY message_id, issue_no LIMIT 20"

SCAN_ISSUES = f"SELECT row_id, {ISSUE_COLUMNS} FROM ({STORED_WITH_DURATION})"

APPEND_ISSUES = f"""
SELECT {ISSUE_COLUMNS} FROM ({STORED_WITH_DURATION})
UNION ALL
SELECT {ISSUE_COLUMNS} FROM ({SHAPE_ISSUE_ROWS})"""

LATEST_COLLECTED_ISSUES = f"""
SELECT {ISSUE_COLUMNS}, count(*) OVER (PARTITION BY issue_id) AS times_seen
FROM ({normalize_issues_sql(flatten_messages_sql("FROM repo_messages", "message_id, collected_at"))})
WHERE issue_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY issue_id ORDER BY collected_at DESC, message_id DESC, issue_no DESC) = 1"""

UPSERT_ISSUES = f"""
WITH sent AS ({LATEST_COLLECTED_ISSUES})
SELECT {ISSUE_COLUMNS},
       CASE WHEN issue_id IN (SELECT issue_id FROM stored_issues) THEN 'updated'
            ELSE 'inserted' END AS origin
FROM sent
UNION ALL
SELECT {ISSUE_COLUMNS}, 'kept' FROM ({STORED_WITH_DURATION})
WHERE issue_id IS NOT NULL AND issue_id NOT IN (SELECT issue_id FROM sent)
QUALIFY row_id = max(row_id) OVER (PARTITION BY issue_id)"""

DEDUPLICATE_ISSUE_STORE = """
SELECT *, count(*) OVER issue AS copies,
       count(DISTINCT duration_class) OVER issue > 1 AS label_conflict
FROM stored_issues WHERE issue_id IS NOT NULL
WINDOW issue AS (PARTITION BY issue_id)
QUALIFY row_id = max(row_id) OVER issue
UNION ALL
SELECT *, 1, false FROM stored_issues WHERE issue_id IS NULL"""

BACKFILL_DURATION_CLASS = f"""
SELECT row_id, issue_id, duration,
       coalesce(stored.duration_class, {shared_sql.DURATION_CLASS}) AS duration_class,
       CASE WHEN stored.duration_class IS NOT NULL THEN 'kept'
            WHEN duration IS NULL THEN 'unfillable' ELSE 'filled' END AS action
FROM ({STORED_WITH_DURATION}) AS stored"""

_CATALOG_ISSUES = f"""
SELECT item.id AS issue_id, title, body, state, item.created_at, closed_at, language,
       stargazers_count AS stars, repo_id
FROM ({CLOSED_ISSUES}) AS item JOIN repositories ON repositories.id = repo_id"""

LOAD_ISSUES_FROM_CATALOG = (
    f"SELECT {ISSUE_COLUMNS}, repo_id FROM ({normalize_issues_sql(_CATALOG_ISSUES)})"
)
