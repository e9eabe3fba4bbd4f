"""Explicit schemas as DDL strings. Schemas are never inferred from the data."""

ISSUE = "id bigint, title string, body string, state string, created_at string, closed_at string"
ISSUE_FIELDS = ("id", "title", "body", "state", "created_at", "closed_at")

# A single collected snapshot of one repository.
MESSAGE = (
    "id bigint, name string, full_name string, language string, stars bigint, created_at string, "
    f"closed_issues array<struct<{ISSUE}>>"
)
MESSAGE_FIELDS = (
    "id",
    "name",
    "full_name",
    "language",
    "stars",
    "created_at",
    "closed_issues",
)

# One row of the issues table.
ISSUE_ROW = (
    "issue_id bigint, title string, body string, state string, created_at date, closed_at date, "
    "language string, stars bigint, duration int, duration_class int"
)
ISSUE_COLUMNS = tuple(field.split()[0] for field in ISSUE_ROW.split(","))

# The issues table as stored by the jobs. Adds a surrogate key, the row's source (if known), and
# the model that summarised its body (if any).
ISSUES_TABLE = (
    f"row_id bigint, {ISSUE_ROW}, path string, repo_id bigint, summarizer string"
)

REPOSITORIES = (
    "id bigint, name string, full_name string, language string, stargazers_count bigint, "
    "created_at string"
)
API_ISSUES = f"repo_id bigint, {ISSUE}, pull_request string"
SEARCH_PAGES = "crawl_id bigint, page int, fetched_at timestamp, payload string"
ISSUE_PAGES = f"repo_full_name string, {SEARCH_PAGES}"
REPO_MESSAGES = f"message_id bigint, collected_at timestamp, {MESSAGE}"
# Spark does not prune nested fields of an exploded array, so timestamp-only queries use this subset.
REPO_MESSAGE_TIMES = (
    "message_id bigint, language string, stars bigint, "
    "closed_issues array<struct<created_at string, closed_at string>>"
)
TOPIC_RECORDS = (
    "partition_no int, record_offset bigint, produced_at timestamp, payload string"
)
LANDING_FILES = "path string, modified_at timestamp, content string"
FILE_LEDGER = "path string"
STORED_ISSUES = (
    "row_id bigint, issue_id bigint, title string, body string, state string, created_at date, "
    "closed_at date, language string, stars bigint, duration_class int"
)
SCORING_REQUESTS = "request_id bigint, requested_at timestamp, title string, body string, language string"
RUN_SCORES = (
    "score_id bigint, run_name string, true_class int, "
    "p1 double, p2 double, p3 double, p4 double, p5 double"
)
SAVED_MODELS = (
    "model_version bigint, stage string, kind string, feature string, idf double, "
    "w1 double, w2 double, w3 double, w4 double, w5 double"
)

# Schemas of the tables in a data directory, keyed by table name.
TABLES = {
    "repositories": REPOSITORIES,
    "api_issues": API_ISSUES,
    "search_pages": SEARCH_PAGES,
    "issue_pages": ISSUE_PAGES,
    "repo_messages": REPO_MESSAGES,
    "topic_records": TOPIC_RECORDS,
    "landing_files": LANDING_FILES,
    "file_ledger": FILE_LEDGER,
    "stored_issues": STORED_ISSUES,
    "scoring_requests": SCORING_REQUESTS,
    "run_scores": RUN_SCORES,
    "saved_models": SAVED_MODELS,
}
