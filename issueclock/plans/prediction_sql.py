"""DuckDB SQL equivalents of the prediction queries."""

from issueclock.plans.shared_sql import LABELLED_ISSUES, TOKENS, duration_label_sql

PRODUCTION_VERSION = (
    "(SELECT max(model_version) FROM saved_models WHERE stage = 'Production')"
)

_PRODUCTION_MODEL = f"FROM saved_models WHERE model_version = {PRODUCTION_VERSION}"
_IS_VALID = "coalesce(title != '' AND body != '', false)"
_VALID_REQUESTS = f"FROM scoring_requests WHERE {_IS_VALID}"


def _build_features_sql(issues_sql: str, key_col: str, models_sql: str) -> str:
    """Build SQL that returns each issue's model rows with a non-zero ``feature_value``."""
    return f"""
    WITH issues AS ({issues_sql}),
    held AS (
        SELECT {key_col}, 'term' AS kind, unnest({TOKENS}) AS feature FROM issues
        UNION ALL SELECT {key_col}, 'language', language FROM issues
        UNION ALL SELECT {key_col}, 'intercept', '' FROM issues)
    SELECT *, IF(kind = 'term', n * idf / sqrt(sum(pow(n * idf, 2)) OVER block), 1) AS feature_value
    FROM (SELECT *, count(*) AS n FROM held GROUP BY ALL) JOIN ({models_sql}) USING (kind, feature)
    WINDOW block AS (PARTITION BY {key_col}, model_version, kind)"""


def _build_predictions_sql(
    issues_sql: str, key_col: str, models_sql: str = _PRODUCTION_MODEL
) -> str:
    score_exprs = ", ".join(f"sum(feature_value * w{label})" for label in range(1, 6))
    return f"""
    SELECT {key_col}, model_version, list_position(scores, list_max(scores))::INT AS predicted_class,
           [share / list_sum(odds) FOR share IN odds] AS p, 1 / list_sum(odds) AS probability
    FROM (SELECT *, [exp(score - list_max(scores)) FOR score IN scores] AS odds
          FROM (SELECT {key_col}, model_version, [{score_exprs}] AS scores
                FROM ({_build_features_sql(issues_sql, key_col, models_sql)}) GROUP BY {key_col}, model_version))"""


VALID_SCORING_REQUESTS = (
    f"SELECT request_id, {_IS_VALID} AS is_valid FROM scoring_requests"
)

REQUEST_PREDICTIONS = f"""
SELECT request_id, predicted_class, probability
FROM ({_build_predictions_sql(_VALID_REQUESTS, "request_id")})"""

MODEL_ROUND_TRIP = REQUEST_PREDICTIONS

SCORE_REQUESTS = f"""
SELECT request_id, is_valid, predicted_class,
       CASE WHEN is_valid THEN {duration_label_sql("predicted_class")} END AS duration_label
FROM ({VALID_SCORING_REQUESTS}) LEFT JOIN ({REQUEST_PREDICTIONS}) USING (request_id)"""

_LANGUAGE_CHOICES = f"""
SELECT request_id || ' ' || offered AS choice, request_id, title, body, offered AS language,
       offered = coalesce(requests.language, 'Python') AS is_chosen
FROM ({_VALID_REQUESTS}) AS requests,
     unnest(['Python', 'Java', 'JavaScript', 'C++', 'Ruby', 'Go', 'PHP', 'Other'])
         AS each(offered)"""

SCORE_LANGUAGE_CHOICES = f"""
SELECT request_id, language, is_chosen, predicted_class, probability
FROM ({_LANGUAGE_CHOICES}) JOIN ({_build_predictions_sql(_LANGUAGE_CHOICES, "choice")}) USING (choice)"""

_VALID_STORED = f"FROM stored_issues WHERE {_IS_VALID}"

SCORE_ISSUES = f"""
SELECT row_id, duration_class, predicted_class, {duration_label_sql("predicted_class")} AS duration_label,
       probability
FROM stored_issues JOIN ({_build_predictions_sql(_VALID_STORED, "row_id")}) USING (row_id)"""

_BACKLOG = f"""
SELECT DISTINCT api_issues.id, repo_id, title, body, language
FROM api_issues LEFT JOIN repositories ON repositories.id = repo_id
WHERE state = 'open' AND pull_request IS NULL AND {_IS_VALID}"""

SCORE_OPEN_ISSUES = f"""
SELECT id, repo_id, language, predicted_class, probability
FROM ({_BACKLOG}) JOIN ({_build_predictions_sql(_BACKLOG, "id")}) USING (id)"""

FEATURIZE_REQUESTS = f"""
SELECT request_id, kind, feature, feature_value
FROM ({_build_features_sql(_VALID_REQUESTS, "request_id", _PRODUCTION_MODEL)}) WHERE kind != 'intercept'"""

VOCABULARY_COVERAGE = f"""
WITH dated AS (
    SELECT request_id, make_timestamp(epoch_us(requested_at))::DATE AS request_date, title, body
    FROM ({_VALID_REQUESTS})),
occurrences AS (
    SELECT *, token IN (SELECT feature FROM ({_PRODUCTION_MODEL}) WHERE kind = 'term') AS is_known
    FROM (SELECT request_id, unnest({TOKENS}) AS token FROM dated))
SELECT request_date, count(DISTINCT request_id) AS requests, count(token) AS tokens,
       count(token) FILTER (NOT is_known) AS unknown_tokens,
       count(DISTINCT token) FILTER (NOT is_known) AS distinct_unknown,
       count(DISTINCT request_id) - count(DISTINCT request_id) FILTER (is_known) AS blind_requests,
       avg(is_known::INT) AS coverage
FROM dated LEFT JOIN occurrences USING (request_id) GROUP BY request_date"""

COMPARE_MODEL_VERSIONS = f"""
WITH outcomes AS (
    SELECT model_version, (predicted_class = duration_class)::INT AS hit,
           -ln(greatest(p[duration_class], pow(2, -52))) AS loss
    FROM ({_build_predictions_sql(LABELLED_ISSUES, "row_id", "FROM saved_models")})
    JOIN stored_issues USING (row_id))
SELECT model_version, count(hit) AS row_count, avg(hit) AS accuracy, avg(loss) AS log_loss
FROM (SELECT DISTINCT model_version FROM saved_models) LEFT JOIN outcomes USING (model_version)
GROUP BY model_version"""

PROMOTION_IMPACT = f"""
SELECT model_version, production.predicted_class AS current_class,
       candidate.predicted_class AS new_class, count(*) AS requests
FROM ({_build_predictions_sql(_VALID_REQUESTS, "request_id", "FROM saved_models")}) AS candidate
JOIN ({REQUEST_PREDICTIONS}) AS production USING (request_id)
GROUP BY ALL"""

EXPLAIN_PREDICTIONS = f"""
WITH contributions AS (
    SELECT request_id, predicted_class, kind, feature,
           feature_value * ([w1, w2, w3, w4, w5][predicted_class] - (w1 + w2 + w3 + w4 + w5) / 5)
               AS contribution
    FROM ({_build_features_sql(_VALID_REQUESTS, "request_id", _PRODUCTION_MODEL)})
    JOIN ({REQUEST_PREDICTIONS}) USING (request_id) WHERE kind != 'intercept')
SELECT request_id, predicted_class,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY contribution DESC, kind, feature)::INT AS place,
       kind, feature, contribution
FROM contributions WHERE contribution > 0 QUALIFY place <= 3"""
