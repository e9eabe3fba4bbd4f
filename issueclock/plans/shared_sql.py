"""DuckDB SQL fragments and builders shared across queries."""

from issueclock import schemas

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(13)"

ISSUE_FIELDS = ", ".join(schemas.ISSUE_FIELDS)
ISSUE_COLUMNS = ", ".join(schemas.ISSUE_COLUMNS)

MESSAGE_JSON_SCHEMA = """'{"id": "BIGINT", "name": "VARCHAR", "full_name": "VARCHAR",
    "language": "VARCHAR", "stars": "BIGINT", "created_at": "VARCHAR",
    "closed_issues": [{"id": "BIGINT", "title": "VARCHAR", "body": "VARCHAR", "state": "VARCHAR",
                       "created_at": "VARCHAR", "closed_at": "VARCHAR"}]}'"""

DURATION_CLASS = """CASE WHEN duration = 0 THEN 1 WHEN duration IN (1, 2) THEN 2
    WHEN duration IN (3, 4, 5) THEN 3 WHEN duration IN (6, 7, 8) THEN 4
    WHEN duration IS NOT NULL THEN 5 END"""

TEXT = "coalesce(title, '') || ' ' || coalesce(body, '')"
TOKENS = rf"regexp_extract_all(lower({TEXT}), '[\pL\pN_]{{2,}}')"

STORED_WITH_DURATION = (
    "SELECT *, (closed_at - created_at)::INT AS duration FROM stored_issues"
)
LABELLED_ISSUES = "SELECT * FROM stored_issues WHERE duration_class BETWEEN 1 AND 5"
CLOSED_ISSUES = (
    "SELECT DISTINCT * FROM api_issues WHERE state = 'closed' AND pull_request IS NULL"
)


def parse_date_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_matches({column}, '^\d{{4}}-\d\d-\d\d') AND {column} NOT LIKE '0000%'
        THEN TRY_CAST(left({column}, 10) AS DATE) END"""


def duration_label_sql(class_col: str) -> str:
    return f"""CASE WHEN {class_col} = 1 THEN '0 jour (Très rapide)'
        WHEN {class_col} = 2 THEN '1-2 jours (Rapide)' WHEN {class_col} = 3 THEN '3-5 jours (Moyenne)'
        WHEN {class_col} = 4 THEN '6-8 jours (Lente)' WHEN {class_col} = 5 THEN '9+ jours (Très lente)'
        ELSE 'Inconnu' END"""


def parse_strict_json_sql(column: str) -> str:
    """Build SQL to parse strict JSON or return null. DuckDB allows trailing commas, NaN and Infinity."""
    without_strings = rf"""regexp_replace({column}, '"(\\.|[^"\\])*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"(CASE WHEN json_valid({column}) AND NOT {is_nonstandard} THEN {column} END)::JSON"


def flatten_messages_sql(messages_sql: str, passthrough_cols: str) -> str:
    """Build SQL that flattens the messages from ``messages_sql`` to one raw row per nested issue."""
    return f"""
    SELECT {passthrough_cols}, issue_no, issue.id AS issue_id, issue.title, issue.body, issue.state,
           issue.created_at, issue.closed_at, language, stars
    FROM (SELECT {passthrough_cols}, language, stars, unnest(closed_issues) AS issue,
                 generate_subscripts(closed_issues, 1)::INT AS issue_no
          FROM ({messages_sql}))
    WHERE issue IS NOT NULL"""


def normalize_issues_sql(raw_issues_sql: str) -> str:
    """Build SQL that fills defaults, parses dates, and adds duration and class to raw issues."""
    return f"""
    SELECT *, {DURATION_CLASS} AS duration_class
    FROM (SELECT *, (closed_at - created_at)::INT AS duration
          FROM (SELECT * REPLACE (
                    coalesce(title, '') AS title, coalesce(body, '') AS body,
                    coalesce(state, '') AS state, coalesce(language, '') AS language,
                    coalesce(stars, 0) AS stars,
                    {parse_date_sql("created_at")} AS created_at, {parse_date_sql("closed_at")} AS closed_at)
                FROM ({raw_issues_sql})))"""
