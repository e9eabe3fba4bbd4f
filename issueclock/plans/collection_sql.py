"""DuckDB reference SQL for the collection queries."""

from issueclock.plans.shared_sql import (
    CLOSED_ISSUES,
    ISSUE_FIELDS,
    parse_date_sql,
    parse_strict_json_sql,
)

_SEARCH_PAGES = f"""
SELECT crawl_id, page, fetched_at,
       CASE WHEN json_type(response, '$.items') = 'ARRAY'
            THEN json_extract(response, '$.items[*]') END AS items
FROM (SELECT DISTINCT crawl_id, page, fetched_at, {parse_strict_json_sql("payload")} AS response
      FROM search_pages WHERE page BETWEEN 1 AND 10)"""

SEARCH_COMPLETENESS = f"""
WITH landed AS ({_SEARCH_PAGES}),
expected AS (SELECT crawl_id, unnest(range(1, 12))::INT AS page FROM landed GROUP BY crawl_id)
SELECT crawl_id, min(page) AS stop_page,
       arg_min(CASE WHEN page = 11 THEN 'complete' WHEN fetched_at IS NULL THEN 'missing'
                    ELSE 'failed' END, page) AS status
FROM expected LEFT JOIN landed USING (crawl_id, page)
WHERE items IS NULL GROUP BY crawl_id"""

SCAN_SEARCH_PAGES = f"""
SELECT crawl_id, page, item_no, fetched_at, (item ->> 'id')::BIGINT AS id, item ->> 'name' AS name,
       item ->> 'full_name' AS full_name,
       CASE WHEN json_exists(item, '$.language') THEN item ->> 'language'
            ELSE 'Unknown' END AS language,
       (item ->> 'stargazers_count')::BIGINT AS stars, item ->> 'created_at' AS created_at
FROM (SELECT crawl_id, page, fetched_at, unnest(items) AS item,
             generate_subscripts(items, 1)::INT AS item_no
      FROM ({_SEARCH_PAGES}) JOIN ({SEARCH_COMPLETENESS}) USING (crawl_id)
      WHERE page < stop_page)"""

PROJECT_REPO_FIELDS = f"""
SELECT id, name, full_name, language, stars, created_at FROM ({SCAN_SEARCH_PAGES})"""

DISCOVERED_REPOSITORIES = f"""
SELECT id, full_name, language, stars, count(*) OVER repo AS sightings,
       count(DISTINCT crawl_id) OVER repo AS crawls,
       min(fetched_at) OVER repo AS first_seen, max(fetched_at) OVER repo AS last_seen
FROM ({SCAN_SEARCH_PAGES}) WHERE id IS NOT NULL
WINDOW repo AS (PARTITION BY id)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY fetched_at DESC, crawl_id DESC, page DESC, item_no DESC) = 1"""

_ISSUE_PAGES = f"""
WITH landed AS (
    SELECT crawl_id, repo_full_name, page,
           CASE WHEN json_type(response) = 'ARRAY' THEN json_extract(response, '$[*]') END AS items
    FROM (SELECT DISTINCT crawl_id, repo_full_name, page, {parse_strict_json_sql("payload")} AS response
          FROM issue_pages)),
expected AS (
    SELECT crawl_id, repo_full_name, unnest(range(1, count(*) + 2))::INT AS page
    FROM landed GROUP BY crawl_id, repo_full_name),
stops AS (
    SELECT crawl_id, repo_full_name, min(page) AS stop_page
    FROM expected LEFT JOIN landed USING (crawl_id, repo_full_name, page)
    WHERE coalesce(len(items), 0) = 0 GROUP BY ALL)
SELECT * FROM landed JOIN stops USING (crawl_id, repo_full_name)"""

CRAWL_COMPLETENESS = f"""
SELECT crawl_id, repo_full_name, stop_page,
       coalesce(max(CASE WHEN items IS NULL THEN 'failed' ELSE 'complete' END)
                FILTER (page = stop_page), 'missing') AS status,
       coalesce(sum(len(items)) FILTER (page BETWEEN 1 AND stop_page - 1), 0)::BIGINT AS items_read,
       coalesce(sum(len([item FOR item IN items IF json_exists(item, '$.pull_request')]))
                FILTER (page BETWEEN 1 AND stop_page - 1), 0)::BIGINT AS pull_requests,
       count(*) FILTER (page > stop_page) AS pages_ignored
FROM ({_ISSUE_PAGES}) GROUP BY crawl_id, repo_full_name, stop_page"""

PROJECT_ISSUE_FIELDS = f"""
SELECT crawl_id, repo_full_name, page, item_no, (item ->> 'id')::BIGINT AS id,
       item ->> 'title' AS title,
       CASE WHEN json_exists(item, '$.body') THEN item ->> 'body' ELSE '' END AS body,
       item ->> 'state' AS state, item ->> 'created_at' AS created_at,
       item ->> 'closed_at' AS closed_at, json_exists(item, '$.pull_request') AS is_pull_request
FROM (SELECT crawl_id, repo_full_name, page, unnest(items) AS item,
             generate_subscripts(items, 1)::INT AS item_no
      FROM ({_ISSUE_PAGES}) WHERE page BETWEEN 1 AND stop_page - 1)"""

SCAN_ISSUE_PAGES = f"""
SELECT * EXCLUDE (is_pull_request) FROM ({PROJECT_ISSUE_FIELDS}) WHERE NOT is_pull_request"""

COLLECT_REPO_MESSAGES = f"""
SELECT crawl_id, page, item_no, id, name, full_name, language, stars, created_at,
       coalesce(issues, []) AS closed_issues
FROM ({SCAN_SEARCH_PAGES})
LEFT JOIN (SELECT crawl_id, repo_full_name AS full_name,
                  list(struct_pack({ISSUE_FIELDS}) ORDER BY page, item_no) AS issues
           FROM ({SCAN_ISSUE_PAGES}) GROUP BY ALL) USING (crawl_id, full_name)"""

_RANKED = f"""
SELECT *, ceil(star_rank / 100)::INT AS page
FROM (SELECT *, stargazers_count AS stars, lower(language) AS search_language,
             row_number() OVER (PARTITION BY lower(language)
                                ORDER BY stargazers_count DESC NULLS LAST, id)::INT AS star_rank
      FROM repositories
      WHERE language IS NOT NULL
        AND {parse_date_sql("created_at")} BETWEEN DATE '2020-01-01' AND DATE '2022-12-31')"""

_TOP_ANGULAR = (
    f"FROM ({_RANKED}) WHERE search_language = 'angular' AND star_rank <= 1000"
)

FILTER_REPOS = f"""
SELECT id, name, full_name, language, stars, created_at
FROM ({_RANKED}) WHERE search_language = 'angular'"""

TOP_REPOS_BY_STARS = (
    f"SELECT id, full_name, stars, star_rank, page FROM ({_TOP_ANGULAR})"
)

TOP_REPOS_PER_LANGUAGE = f"""
SELECT id, full_name, search_language, stars, star_rank, page
FROM ({_RANKED}) WHERE star_rank <= 1000"""

FILTER_CLOSED_ISSUES = f"""
SELECT repo_id, {ISSUE_FIELDS}, pull_request FROM api_issues WHERE state = 'closed'"""

EXCLUDE_PULL_REQUESTS = (
    f"SELECT repo_id, {ISSUE_FIELDS} FROM api_issues WHERE pull_request IS NULL"
)

COLLECT_FROM_CATALOG = f"""
SELECT star_rank, page, id, name, full_name, language, stars, created_at,
       coalesce(issues, []) AS closed_issues
FROM ({_TOP_ANGULAR})
LEFT JOIN (SELECT repo_id, list(struct_pack({ISSUE_FIELDS}) ORDER BY id DESC) AS issues
           FROM ({CLOSED_ISSUES}) GROUP BY repo_id) ON repo_id = id"""

NEST_REPO_ISSUES = f"""
WITH numbered AS (
    SELECT *, ceil(row_number() OVER (PARTITION BY repo_id ORDER BY id DESC) / 100)::INT AS page,
           count(*) OVER (PARTITION BY repo_id) AS total
    FROM ({CLOSED_ISSUES})),
nested AS (
    SELECT repo_id, page, total, list(struct_pack({ISSUE_FIELDS}) ORDER BY id DESC) AS issues
    FROM numbered GROUP BY ALL)
SELECT id, coalesce(page, 1) AS page, full_name, language, stargazers_count AS stars,
       coalesce(total, 0) AS total_issues, coalesce(issues, []) AS closed_issues
FROM repositories LEFT JOIN nested ON repo_id = id"""

REPO_RESOLUTION_SUMMARY = f"""
SELECT id, language, stargazers_count AS stars, count(repo_id) AS issue_count,
       count(duration) AS timed_count, avg(duration) AS mean_days,
       median(duration::DOUBLE) AS median_days, max(duration) AS max_days,
       avg((duration = 0)::INT) AS same_day_share
FROM repositories
LEFT JOIN (SELECT repo_id, ({parse_date_sql("closed_at")} - {parse_date_sql("created_at")})::INT AS duration
           FROM ({CLOSED_ISSUES})) ON repo_id = id
GROUP BY ALL"""

PLAN_COLLECTION_WINDOWS = f"""
WITH RECURSIVE
costs AS (
    SELECT lower(language) AS search_language, {parse_date_sql("created_at")} AS day,
           (SELECT ceil(count(DISTINCT item.id) / 100) + 1 FROM api_issues AS item
            WHERE repo_id = repositories.id AND state = 'closed') AS requests
    FROM repositories WHERE language IS NOT NULL AND day IS NOT NULL),
days AS MATERIALIZED (
    SELECT search_language, day, count(*) AS repos, sum(requests) AS requests,
           row_number() OVER (PARTITION BY search_language ORDER BY day) AS place
    FROM costs GROUP BY search_language, day),
walk AS (
    SELECT *, 1 AS window_no, repos AS held FROM days WHERE place = 1
    UNION ALL
    SELECT days.*, window_no + (held + days.repos > 1000)::INT,
           IF(held + days.repos > 1000, 0, held) + days.repos
    FROM walk JOIN days
      ON days.search_language = walk.search_language AND days.place = walk.place + 1)
SELECT search_language, window_no, min(day) AS min_date, max(day) AS max_date,
       sum(repos)::BIGINT AS repo_count, greatest(repo_count - 1000, 0) AS over_limit,
       sum(requests)::BIGINT AS issue_requests
FROM walk GROUP BY search_language, window_no"""
