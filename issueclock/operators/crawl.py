"""Transformations for landed API responses: paginated repository searches and issue lists.

Pages are valid only up to the first gap, because the contents of a missing page are unknown.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from issueclock import schemas
from issueclock.functions.strict_json import parse_strict, string_or_default
from issueclock.operators.costly import with_column_once
from issueclock.operators.messages import encode_issue, concat_in_order
from issueclock.session import get_shuffle_partitions

MAX_SEARCH_PAGES = 10
MISSING_LANGUAGE = "Unknown"

# Identifies a repository's issue list within a crawl. Long lists are processed in blocks of pages.
ISSUE_LIST_KEY = ("crawl_id", "repo_full_name")
PAGES_PER_BLOCK = 1024

# Each published message tracks progress with its search result key and last issue page.
SEARCH_RESULT_KEY = ("crawl_id", "page", "item_no")
PROGRESS_SCHEMA = "crawl_id bigint, page int, item_no int, last_issue_page int"

# Fields use the variant type where a missing key must be distinguished from an explicit null.
_SEARCH_RESPONSE_SCHEMA = (
    "struct<items array<struct<id bigint, name string, full_name string, language variant, "
    "stargazers_count bigint, created_at string>>>"
)
_ISSUE_RESPONSE_SCHEMA = (
    "array<struct<id bigint, title string, body variant, state string, created_at string, "
    "closed_at string, pull_request variant>>"
)


def extract_repositories(
    search_pages: DataFrame, max_pages: int = MAX_SEARCH_PAGES
) -> DataFrame:
    """Return one row per repository listed before each crawl's first missing or failed page.

    An empty list of items does not end the search.
    """
    parsed_pages = _parse_search_pages(search_pages, max_pages).filter(
        "items IS NOT NULL"
    )
    position = row_number().over(Window.partitionBy("crawl_id").orderBy("page"))
    contiguous_pages = (
        parsed_pages.dropDuplicates(["crawl_id", "page"])
        .withColumn("position", position)
        .filter("position = page")
    )
    return _explode_items(contiguous_pages, "crawl_id", "page", "fetched_at").select(
        "crawl_id",
        "page",
        "item_no",
        "fetched_at",
        "item.id",
        "item.name",
        "item.full_name",
        string_or_default(col("item.language"), MISSING_LANGUAGE).alias("language"),
        col("item.stargazers_count").alias("stars"),
        "item.created_at",
    )


def search_status(
    search_pages: DataFrame, max_pages: int = MAX_SEARCH_PAGES
) -> DataFrame:
    """Return each crawl's search ``stop_page`` and status: 'complete', 'failed' or 'missing'."""
    return (
        _parse_search_pages(search_pages, max_pages)
        .groupBy("crawl_id")
        .agg(
            expr("collect_set(page) AS landed"),
            expr("collect_set(IF(items IS NULL, NULL, page)) AS readable"),
        )
        .selectExpr(
            "*",
            f"array_min(array_except(sequence(1, {max_pages + 1}), readable)) AS stop_page",
        )
        .selectExpr(
            "crawl_id",
            "stop_page",
            f"""CASE WHEN stop_page > {max_pages} THEN 'complete'
                     WHEN array_contains(landed, stop_page) THEN 'failed'
                     ELSE 'missing' END AS status""",
        )
    )


def deduplicate_repositories(repositories: DataFrame) -> DataFrame:
    """Return the latest record for each repository, with its occurrence counts."""
    latest = max_by(
        struct("full_name", "language", "stars"),
        struct("fetched_at", "crawl_id", "page", "item_no"),
    )
    return (
        repositories.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            latest.alias("latest"),
            expr("count(*) AS sightings"),
            expr("count(DISTINCT crawl_id) AS crawls"),
            expr("min(fetched_at) AS first_seen"),
            expr("max(fetched_at) AS last_seen"),
        )
        .select("id", "latest.*", "sightings", "crawls", "first_seen", "last_seen")
    )


def parse_issue_pages(issue_pages: DataFrame) -> DataFrame:
    """Parse each page into ``items`` (null on failure), with ``item_count`` and ``pulls``."""
    parsed = with_column_once(
        issue_pages, "items", parse_strict("payload", _ISSUE_RESPONSE_SCHEMA)
    )
    return parsed.select(
        *ISSUE_LIST_KEY,
        "page",
        "items",
        array_size("items").alias("item_count"),
        array_size(F.filter("items", _is_pull_request)).alias("pulls"),
    )


def encode_pages(parsed_pages: DataFrame) -> DataFrame:
    """Replace each page's items with JSON-encoded ``issues``, or null if it has no issues."""
    issues = transform(
        F.filter("items", lambda item: ~_is_pull_request(item)),
        lambda item: encode_issue(struct(*_issue_fields(item))),
    )
    encoded = when(col("pulls") < col("item_count"), array_join(issues, ","))
    return parsed_pages.withColumn("issues", encoded).drop("items")


def listing_status(
    parsed_pages: DataFrame, block_size: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Return each issue list's ``stop_page``, status, and counts of items read and pages ignored.

    ``stop_page`` is the first page without items. ``status`` is 'complete' if that page is an empty
    array, 'missing' if it never landed and 'failed' otherwise. Pages are pre-aggregated per block,
    so a list's final task processes about a thousandth as many rows and no payload text.
    """
    block_window = Window.partitionBy(*ISSUE_LIST_KEY).orderBy("first_page")
    pages_before = F.sum("pages_read").over(block_window) - col("pages_read")
    return (
        _block_status(parsed_pages, block_size)
        .withColumn("reached", pages_before == col("first_page") - 1)
        .groupBy(*ISSUE_LIST_KEY)
        .agg(
            expr("sum(IF(reached, pages_read, 0)) AS pages_read"),
            expr("sum(IF(reached, items_read, 0)) AS items_read"),
            expr("sum(IF(reached, pull_requests, 0)) AS pull_requests"),
            expr("sum(pages_landed) AS pages_landed"),
            expr(
                "coalesce(max_by(status, IF(reached, first_page, NULL)), 'missing') AS status"
            ),
        )
        .selectExpr(
            *ISSUE_LIST_KEY,
            "CAST(pages_read + 1 AS INT) AS stop_page",
            "status",
            "items_read",
            "pull_requests",
            "pages_landed - pages_read - IF(status = 'missing', 0, 1) AS pages_ignored",
        )
    )


def _block_status(parsed_pages: DataFrame, block_size: int) -> DataFrame:
    """Compute counts and status for the contiguous non-empty pages at the start of each block."""
    page = struct("page", col("item_count").alias("items"), "pulls")
    first_page = expr(f"(greatest(page, 1) - 1) DIV {block_size} * {block_size} + 1")
    return (
        parsed_pages.groupBy(*ISSUE_LIST_KEY, first_page.alias("first_page"))
        .agg(sort_array(collect_set(when(col("page") >= 1, page))).alias("pages"))
        .selectExpr(
            "*",
            "filter(filter(pages, p -> p.items > 0), (p, i) -> p.page = first_page + i) AS run",
        )
        .selectExpr("*", "get(pages, size(run)) AS next_landed")
        .selectExpr(
            *ISSUE_LIST_KEY,
            "first_page",
            "size(pages) AS pages_landed",
            "size(run) AS pages_read",
            "aggregate(run, 0L, (total, p) -> total + p.items) AS items_read",
            "aggregate(run, 0L, (total, p) -> total + p.pulls) AS pull_requests",
            """CASE WHEN next_landed.page IS DISTINCT FROM first_page + size(run) THEN 'missing'
                    WHEN next_landed.items = 0 THEN 'complete'
                    ELSE 'failed' END AS status""",
        )
    )


def filter_valid_pages(
    pages: DataFrame, status: DataFrame, block_size: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Return the deduplicated pages before each issue list's ``stop_page``."""
    page_ranges = status.select(*ISSUE_LIST_KEY, "stop_page", lit(0).alias("sent"))
    return _unpublished_pages(pages, page_ranges, block_size).drop("sent")


def _unpublished_pages(
    pages: DataFrame, page_ranges: DataFrame, block_size: int
) -> DataFrame:
    """Return each issue list's pages strictly between ``sent`` and ``stop_page``.

    Ranges are exploded into page numbers so that the join key includes the page. The join then
    reuses the deduplication shuffle, and large repositories are distributed across tasks.
    """
    join_keys = [*ISSUE_LIST_KEY, "page"]
    last_page = f"least(first_page + {block_size}, stop_page) - 1"
    pending_pages = (
        page_ranges.filter("stop_page > sent + 1")
        .selectExpr(
            "*",
            f"explode(sequence(sent + 1, stop_page - 1, {block_size})) AS first_page",
        )
        .repartition(
            get_shuffle_partitions(page_ranges.sparkSession),
            *ISSUE_LIST_KEY,
            "first_page",
        )
        .selectExpr(
            *ISSUE_LIST_KEY,
            "sent",
            f"explode(sequence(first_page, {last_page})) AS page",
        )
    )
    return pages.dropDuplicates(join_keys).join(pending_pages, join_keys)


def flatten_page_items(pages: DataFrame) -> DataFrame:
    """Explode valid pages into items with their position, issue fields and ``is_pull_request``."""
    item = col("item")
    return _explode_items(pages, *ISSUE_LIST_KEY, "page").select(
        *ISSUE_LIST_KEY,
        "page",
        "item_no",
        *_issue_fields(item),
        _is_pull_request(item).alias("is_pull_request"),
    )


def without_pull_requests(items: DataFrame) -> DataFrame:
    return items.filter("NOT is_pull_request").drop("is_pull_request")


def build_crawl_messages(
    repositories: DataFrame,
    encoded_pages: DataFrame,
    status: DataFrame,
    published: DataFrame,
    pages_per_message: int | None = None,
) -> DataFrame:
    """Build messages with each repository's encoded ``closed_issues`` from valid pages, in order.

    ``published`` holds the progress of earlier messages (``PROGRESS_SCHEMA``). Repositories already
    in it get another message only for newly landed pages, and only pending pages are aggregated.

    Each message is one row and must fit in one task. Set ``pages_per_message`` to split longer
    lists across multiple messages, each with a ``part`` number.
    """
    progress = published.groupBy(*SEARCH_RESULT_KEY).agg(
        expr("max(last_issue_page) AS sent")
    )
    results = repositories.join(progress, list(SEARCH_RESULT_KEY), "left").withColumns(
        {"is_new": isnull("sent"), "sent": coalesce("sent", lit(0))}
    )
    offsets = results.selectExpr(
        "crawl_id", "full_name AS repo_full_name", "sent"
    ).distinct()
    part = expr(
        f"INT((page - 1) DIV {pages_per_message} + 1)" if pages_per_message else "1"
    )
    nested = (
        _unpublished_pages(
            encoded_pages, offsets.join(status, list(ISSUE_LIST_KEY)), PAGES_PER_BLOCK
        )
        .groupBy(
            "crawl_id",
            col("repo_full_name").alias("full_name"),
            "sent",
            part.alias("part"),
        )
        .agg(
            concat_in_order("page", "issues").alias("closed_issues"),
            expr("max(page) AS last_issue_page"),
        )
    )
    return (
        results.join(nested, ["crawl_id", "full_name", "sent"], "left")
        .filter("is_new OR part IS NOT NULL")
        .fillna({"part": 1, "last_issue_page": 0})
        .select(
            *SEARCH_RESULT_KEY,
            "last_issue_page",
            "part",
            "fetched_at",
            *schemas.MESSAGE_FIELDS,
        )
    )


def _parse_search_pages(search_pages: DataFrame, max_pages: int) -> DataFrame:
    pages_in_range = search_pages.filter(f"page BETWEEN 1 AND {max_pages}")
    items = parse_strict("payload", _SEARCH_RESPONSE_SCHEMA)["items"]
    return with_column_once(pages_in_range, "items", items).drop("payload")


def _explode_items(pages: DataFrame, *keep_cols: str) -> DataFrame:
    exploded = pages.select(*keep_cols, posexplode("items").alias("index", "item"))
    return exploded.withColumn("item_no", expr("index + 1"))


def _issue_fields(item: Column) -> list[Column]:
    return [
        (string_or_default(item[name], "") if name == "body" else item[name]).alias(
            name
        )
        for name in schemas.ISSUE_FIELDS
    ]


def _is_pull_request(item: Column) -> Column:
    """Check whether the ``pull_request`` key is present, even if its value is JSON null."""
    return item["pull_request"].isNotNull()
