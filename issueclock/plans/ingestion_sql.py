"""DuckDB SQL equivalents of the ingestion queries."""

from issueclock.plans.collection_sql import COLLECT_REPO_MESSAGES
from issueclock.plans.shared_sql import (
    ISSUE_COLUMNS,
    MESSAGE_JSON_SCHEMA,
    WHITE_SPACE,
    flatten_messages_sql,
    normalize_issues_sql,
    parse_strict_json_sql,
)

_IN_ANY_YEAR = "starts_with(path, 'topics/git_data/') AND ends_with(path, '.json')"
_IN_2025 = (
    "starts_with(path, 'topics/git_data/year=2025/') AND ends_with(path, '.json')"
)

LAND_PARTITIONED_JSON = f"""
SELECT year(utc)::INT AS year, month(utc)::INT AS month, day(utc)::INT AS day,
       hour(utc)::INT AS hour, replace(replace(payload, chr(13), ' '), chr(10), ' ') AS payload
FROM (SELECT make_timestamp(epoch_us(produced_at)) AS utc, payload FROM topic_records)
WHERE trim(payload, {WHITE_SPACE}) != ''"""

LIST_LANDING_FILES = rf"""
SELECT path, TRY_CAST(regexp_extract(path, '/month=(\d\d)/', 1) AS INT) AS month,
       TRY_CAST(regexp_extract(path, '/day=(\d\d)/', 1) AS INT) AS day,
       TRY_CAST(regexp_extract(path, '/hour=(\d\d)/', 1) AS INT) AS hour,
       strlen(content) AS size_bytes, modified_at
FROM landing_files WHERE {_IN_2025}"""

_RECORDS = f"""
WITH framed AS (
    SELECT *, trim(content, {WHITE_SPACE}) LIKE '[%]' AS is_array FROM landing_files),
arrays AS (
    SELECT path, coalesce(json_extract({parse_strict_json_sql("content")}, '$[*]'), [NULL]) AS elements
    FROM framed WHERE is_array),
lines AS (
    SELECT path, unnest(string_split(content, chr(10))) AS line,
           generate_subscripts(string_split(content, chr(10)), 1) AS place
    FROM framed WHERE NOT is_array)
SELECT *, json_type(record) IS DISTINCT FROM 'OBJECT' AS is_bad
FROM (SELECT path, 'array' AS framing, generate_subscripts(elements, 1) AS place,
             unnest(elements) AS record
      FROM arrays
      UNION ALL
      SELECT path, 'lines', place, {parse_strict_json_sql("line")}
      FROM lines WHERE trim(line, {WHITE_SPACE}) != '')"""

_MESSAGES = f"""
SELECT path, message_no, framing, unnest(from_json(record, {MESSAGE_JSON_SCHEMA}))
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY place)::INT AS message_no
      FROM ({_RECORDS}) QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY path))"""

READ_JSON_FILES = f"FROM ({_MESSAGES}) WHERE {_IN_2025}"

QUARANTINE_BAD_FILES = f"""
SELECT path, framing, CASE WHEN framing = 'lines' THEN count(*)::INT END AS bad_lines,
       CASE WHEN framing = 'lines' THEN min(place)::INT END AS first_bad_line,
       CASE WHEN framing = 'lines' THEN 'line ' || min(place) || ' is not one JSON message'
            ELSE 'not one JSON array of messages' END AS reason
FROM ({_RECORDS}) WHERE is_bad AND {_IN_2025} GROUP BY path, framing"""

_VALID_LINES = f"""
SELECT path, place::INT AS line_no, unnest(from_json(record, {MESSAGE_JSON_SCHEMA}))
FROM (FROM ({_RECORDS}) WHERE framing = 'lines' AND {_IN_2025}
      QUALIFY bool_or(is_bad) OVER (PARTITION BY path))
WHERE NOT is_bad"""

SALVAGE_REJECTED_FILES = f"""
SELECT path, line_no, issue_no, {ISSUE_COLUMNS}
FROM ({normalize_issues_sql(flatten_messages_sql(_VALID_LINES, "path, line_no"))})"""

FILE_LEDGER = f"""
SELECT path FROM (SELECT trim(path, {WHITE_SPACE}) AS path FROM file_ledger) WHERE path != ''"""

UNPROCESSED_FILES = f"""
SELECT path, modified_at FROM landing_files WHERE {_IN_2025} AND path NOT IN ({FILE_LEDGER})"""

UPDATE_FILE_LEDGER = f"""
SELECT path, false AS is_new, count(*) AS line_count FROM ({FILE_LEDGER}) GROUP BY path
UNION ALL
SELECT path, true, 1 FROM ({UNPROCESSED_FILES})"""

RECONCILE_LEDGER = f"""
WITH recorded AS ({FILE_LEDGER}),
bad AS (SELECT path FROM ({QUARANTINE_BAD_FILES})),
counts AS (SELECT path, sum(len(closed_issues))::BIGINT AS issues FROM ({_MESSAGES}) GROUP BY path),
judged AS (
    SELECT path,
           CASE WHEN path NOT IN (SELECT path FROM landing_files) THEN 'file_missing'
                WHEN NOT ({_IN_2025}) THEN 'out_of_scope'
                WHEN path IN (FROM recorded) AND path NOT IN (FROM bad) THEN 'loaded'
                WHEN path IN (FROM recorded) THEN 'lost'
                WHEN path NOT IN (FROM bad) THEN 'pending'
                ELSE 'pending_bad' END AS status
    FROM (SELECT path FROM landing_files UNION FROM recorded))
SELECT path, status,
       CASE WHEN status IN ('loaded', 'pending') THEN coalesce(issues, 0) END AS issue_count
FROM judged LEFT JOIN counts USING (path)"""

INCREMENTAL_INGEST = f"""
SELECT path, {ISSUE_COLUMNS} FROM ({normalize_issues_sql(flatten_messages_sql(_MESSAGES, "path"))}) WHERE {_IN_ANY_YEAR}"""

ISSUES_LANDED_IN_2025 = f"FROM ({INCREMENTAL_INGEST}) WHERE {_IN_2025}"

INGEST_NEW_FILES = f"FROM ({ISSUES_LANDED_IN_2025}) WHERE path NOT IN ({FILE_LEDGER})"

CRAWL_TO_ISSUE_STORE = f"""
SELECT {ISSUE_COLUMNS} FROM ({normalize_issues_sql(flatten_messages_sql(COLLECT_REPO_MESSAGES, "crawl_id"))})"""

_WORDS = r"regexp_extract_all(coalesce(body, ''), '[^ \t\r\n]+')"
_LEADING_WORDS = f"coalesce(array_to_string({_WORDS}[:150], ' '), '')"

SUMMARIZE_WITH_SUPPLIED_MODEL = f"""
SELECT DISTINCT id, {_LEADING_WORDS} AS summary, coalesce(body, '') != '' AS model_called,
       len({_WORDS}) + 1 > 512 AS truncated
FROM api_issues"""

NEW_ISSUES_WITH_LEADING_WORDS = f"""
SELECT * REPLACE ({_LEADING_WORDS} AS body) FROM ({INGEST_NEW_FILES})"""
