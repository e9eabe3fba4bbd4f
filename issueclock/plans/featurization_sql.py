"""DuckDB reference SQL for the feature engineering queries."""

from issueclock.plans.shared_sql import LABELLED_ISSUES, TEXT, TOKENS

_LANGUAGES = "['Python', 'Java', 'JavaScript', 'C++', 'Ruby', 'Go', 'PHP', 'Other']"
_ROWS = f"(SELECT count(*) FROM ({LABELLED_ISSUES}))"

ISSUE_TEXT = f"SELECT row_id, {TEXT} AS text FROM stored_issues"

TRAINING_ROWS = f"""
SELECT row_id, issue_id, {TEXT} AS text, coalesce(language, 'unknown') AS language, duration_class
FROM ({LABELLED_ISSUES})"""

TOKENIZE_TEXT = f"""
SELECT row_id, {TOKENS} AS tokens, len({TOKENS})::INT AS token_count FROM ({LABELLED_ISSUES})"""

_OCCURRENCES = f"SELECT row_id, unnest({TOKENS}) AS term FROM ({LABELLED_ISSUES})"

TOP_VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total_count, doc_count,
       ln((1 + {_ROWS}) / (1 + doc_count)) + 1 AS idf
FROM (SELECT term, count(*) AS total_count, count(DISTINCT row_id) AS doc_count
      FROM ({_OCCURRENCES}) GROUP BY term ORDER BY total_count DESC, term LIMIT 5000)"""

TFIDF_WEIGHTS = f"""
SELECT row_id, term, term_count, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_id)) AS weight
FROM (SELECT row_id, term, count(*)::INT AS term_count, count(*) * idf AS raw
      FROM ({_OCCURRENCES}) JOIN ({TOP_VOCABULARY}) USING (term) GROUP BY row_id, term, idf)"""

LANGUAGE_ONE_HOT = f"""
SELECT row_id, language,
       [(known IS NOT DISTINCT FROM language)::INT FOR known IN {_LANGUAGES}] AS indicators
FROM ({LABELLED_ISSUES})"""

ASSEMBLE_FEATURES = f"""
WITH vocabulary AS ({TOP_VOCABULARY}),
slots AS (
    SELECT row_id, (list_position({_LANGUAGES}, language) - 1)::INT AS language_slot,
           (SELECT count(*)::INT FROM vocabulary) AS terms
    FROM ({LABELLED_ISSUES})),
cells AS (
    SELECT row_id, term_index AS place, weight FROM ({TFIDF_WEIGHTS}) JOIN vocabulary USING (term)
    UNION ALL
    SELECT row_id, terms + language_slot, 1 FROM slots WHERE language_slot IS NOT NULL)
SELECT row_id, terms + 8 AS width, language_slot,
       coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS indices,
       coalesce(sum(weight), 0) AS value_sum
FROM slots LEFT JOIN cells USING (row_id) GROUP BY row_id, terms, language_slot"""

FEATURE_PROFILE = f"""
WITH terms AS (SELECT count(DISTINCT term) AS width, count(*) AS filled FROM ({TFIDF_WEIGHTS})),
slots AS (SELECT 8, count(*) FROM ({LABELLED_ISSUES}) WHERE list_contains({_LANGUAGES}, language)),
combined AS (SELECT sum(width) AS width, sum(filled) FROM (FROM terms UNION ALL FROM slots)),
blocks(block, row_count, width, filled) AS (
    SELECT 'terms', {_ROWS}, * FROM terms
    UNION ALL SELECT 'language', {_ROWS}, * FROM slots
    UNION ALL SELECT 'combined', {_ROWS}, * FROM combined
    UNION ALL SELECT 'test', ceil({_ROWS} / 5)::BIGINT, width, NULL FROM combined)
SELECT block, row_count, width::INT AS column_count, (row_count * width)::BIGINT AS cells,
       (8 * row_count * width)::BIGINT AS dense_bytes, filled::BIGINT AS non_zeros
FROM blocks"""

TOP_TERMS_BY_CLASS = f"""
WITH sized AS (
    SELECT row_id, duration_class, count(*) OVER (PARTITION BY duration_class) AS class_size
    FROM ({LABELLED_ISSUES})),
means AS (
    SELECT duration_class, term, sum(weight) / class_size AS class_mean,
           sum(sum(weight)) OVER (PARTITION BY term) / {_ROWS} AS overall_mean
    FROM ({TFIDF_WEIGHTS}) JOIN sized USING (row_id) GROUP BY duration_class, term, class_size)
SELECT duration_class, term,
       row_number() OVER (PARTITION BY duration_class
                          ORDER BY round(class_mean - overall_mean, 13) DESC, term)::INT AS place,
       class_mean, overall_mean
FROM means QUALIFY place <= 20"""

CLASS_BALANCE_BY_SPLIT = f"""
WITH sizes AS (
    SELECT duration_class, count(*) AS m, {_ROWS} AS n, {_ROWS} - ceil({_ROWS} / 5)::BIGINT AS t
    FROM ({LABELLED_ISSUES}) GROUP BY duration_class),
quotas AS (
    SELECT duration_class, m,
           t * m // n + (row_number() OVER (ORDER BY t * m % n DESC, duration_class)
                         <= t - sum(t * m // n) OVER ())::INT AS quota
    FROM sizes)
SELECT *, 100 * issue_count / sum(issue_count) OVER (PARTITION BY split) AS percentage
FROM (SELECT unnest(['full', 'train', 'test']) AS split, duration_class,
             unnest([m, quota, m - quota]) AS issue_count
      FROM quotas)
WHERE issue_count > 0"""
