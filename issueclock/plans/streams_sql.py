"""DuckDB SQL equivalents of the streaming queries' final results."""

from issueclock.plans.ingestion_sql import ISSUES_LANDED_IN_2025, LAND_PARTITIONED_JSON
from issueclock.plans.issue_store_sql import LATEST_COLLECTED_ISSUES
from issueclock.plans.prediction_sql import PRODUCTION_VERSION, REQUEST_PREDICTIONS
from issueclock.plans.shared_sql import (
    MESSAGE_JSON_SCHEMA,
    STORED_WITH_DURATION,
    flatten_messages_sql,
    normalize_issues_sql,
    parse_strict_json_sql,
)

_DECODED_RECORDS = f"""
SELECT partition_no, record_offset, produced_at,
       json_type(record) IS DISTINCT FROM 'OBJECT' AS is_bad,
       unnest(from_json(IF(json_type(record) = 'OBJECT', record, NULL), {MESSAGE_JSON_SCHEMA}))
FROM (SELECT *, {parse_strict_json_sql("payload")} AS record FROM topic_records)"""

LAND_TOPIC_MESSAGES = LAND_PARTITIONED_JSON

INGEST_FILES_STREAM = ISSUES_LANDED_IN_2025

STREAM_TOPIC_TO_ISSUES = normalize_issues_sql(
    flatten_messages_sql(_DECODED_RECORDS, "partition_no, record_offset")
)

STREAM_HOURLY_INTAKE = f"""
SELECT to_timestamp(floor(epoch(produced_at) / 3600) * 3600) AS hour_start, count(*) AS records,
       count(*) FILTER (is_bad) AS bad_records, count(DISTINCT id) AS distinct_repos,
       coalesce(sum(len(closed_issues)), 0)::BIGINT AS issues,
       count(*) FILTER (NOT is_bad AND coalesce(len(closed_issues), 0) = 0) AS empty_messages
FROM ({_DECODED_RECORDS}) GROUP BY hour_start"""

STREAM_CLASS_COUNTS = f"""
SELECT language, duration_class, count(*) AS issue_count, count(duration) AS timed_count,
       min(duration) AS min_duration, max(duration) AS max_duration, avg(duration) AS mean_duration
FROM ({STORED_WITH_DURATION}) GROUP BY ALL"""

STREAM_UPSERT_ISSUES = LATEST_COLLECTED_ISSUES

STREAM_SCORE_REQUESTS = f"""
SELECT request_id, requested_at, {PRODUCTION_VERSION} AS model_version, predicted_class, probability
FROM scoring_requests JOIN ({REQUEST_PREDICTIONS}) USING (request_id)"""
