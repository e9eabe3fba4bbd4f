import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from issueclock import schemas
from issueclock.jobs import collect
from issueclock.operators import catalog, crawl
from issueclock.plans import collection
from issueclock.sources.tables import Table
from issueclock.sources.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    NOON,
    collect_dicts,
    create_df,
    issue,
    message,
    read_rows,
    values,
    write_tables,
)


def search_pages(spark, *payloads):
    rows = [(1, page, NOON, payload) for page, payload in enumerate(payloads, 1)]
    return create_df(spark, schemas.SEARCH_PAGES, rows)


def issue_pages(spark, listings):
    rows = [
        (name, 1, page, NOON, payload)
        for name, pages in listings.items()
        for page, payload in pages.items()
    ]
    return create_df(spark, schemas.ISSUE_PAGES, rows)


def make_search_payload(*repo_names):
    return json.dumps(
        {"items": [{"id": len(name), "full_name": name} for name in repo_names]}
    )


def make_issues_payload(*issue_ids):
    return json.dumps([issue(issue_id) for issue_id in issue_ids])


def parse_sent_messages(records):
    return [json.loads(payload) for payload in values(records, "payload")]


def get_issue_ids(records):
    return sorted(
        [item["id"] for item in msg["closed_issues"]]
        for msg in parse_sent_messages(records)
    )


def test_search_continues_past_empty_page_and_stops_at_failed_page(spark):
    pages = search_pages(
        spark,
        make_search_payload("a"),
        make_search_payload(),
        make_search_payload("b"),
        None,
        make_search_payload("c"),
    )
    assert values(crawl.extract_repositories(pages), "full_name", "language") == [
        ("a", "Unknown"),
        ("b", "Unknown"),
    ]


PAGE_KINDS = st.sampled_from(["items"] * 9 + ["complete", "failed", "missing"])


@settings(max_examples=6, deadline=None, database=None)
@given(
    listings=st.lists(st.lists(PAGE_KINDS, max_size=12), min_size=30, max_size=30),
    block_size=st.integers(1, 4),
)
def test_listings_stop_at_first_gap_for_any_block_size(spark, listings, block_size):
    payloads = {"items": make_issues_payload(1, 2), "complete": "[]", "failed": None}
    pages_by_repo, expected_status = {}, []
    for repo_index, kinds in enumerate(listings):
        pages = {
            page: payloads[kind]
            for page, kind in enumerate(kinds, 1)
            if kind != "missing"
        }
        stop_page, status = next(
            entry for entry in enumerate([*kinds, "missing"], 1) if entry[1] != "items"
        )
        if pages:
            pages_by_repo[f"{repo_index:02}"] = pages
            pages_ignored = sum(page > stop_page for page in pages)
            expected_status.append(
                (
                    f"{repo_index:02}",
                    stop_page,
                    status,
                    2 * (stop_page - 1),
                    pages_ignored,
                )
            )

    pages_df = crawl.parse_issue_pages(issue_pages(spark, pages_by_repo))
    status = crawl.listing_status(pages_df.union(pages_df), block_size)
    columns = ("repo_full_name", "stop_page", "status", "items_read", "pages_ignored")
    assert values(status, *columns) == expected_status
    valid_df = crawl.filter_valid_pages(pages_df.union(pages_df), status, block_size)
    expected_pages = [
        (name, page)
        for name, stop_page, *_ in expected_status
        for page in range(1, stop_page)
    ]
    assert values(valid_df, "repo_full_name", "page") == expected_pages


def test_reports_failed_pages_and_publishes_valid_pages(spark, tmp_path):
    listings = {
        "a": {1: make_issues_payload(1), 2: None, 3: make_issues_payload(2)},
        "b": {1: make_issues_payload(3), 2: "[]"},
    }
    sent_df = collect.collect_from_pages(
        search_pages(
            spark, make_search_payload("a", "b", "c"), '{"message": "rate limit"}'
        ),
        issue_pages(spark, listings),
        FolderTopic(spark, tmp_path / "topic"),
        str(tmp_path),
    )
    assert get_issue_ids(sent_df) == [[], [1], [3]]
    search_status_df = Table(spark, tmp_path / "search_status").read()
    assert values(search_status_df, "stop_page", "status") == [(2, "failed")]
    listing_status_df = Table(spark, tmp_path / "listing_status").read()
    assert values(listing_status_df, "repo_full_name", "status") == [
        ("a", "failed"),
        ("b", "complete"),
    ]


def test_pages_per_message_splits_long_listing_into_parts(spark, tmp_path):
    sent_df = collect.collect_from_pages(
        search_pages(spark, make_search_payload("a")),
        issue_pages(
            spark, {"a": {page: make_issues_payload(page) for page in range(1, 6)}}
        ),
        FolderTopic(spark, tmp_path / "topic"),
        str(tmp_path),
        pages_per_message=2,
    )
    assert get_issue_ids(sent_df) == [[1, 2], [3, 4], [5]]
    assert [msg["part"] for msg in parse_sent_messages(sent_df)] == [1, 2, 3]


def test_issues_per_message_splits_large_catalog_repository_into_parts(spark, tmp_path):
    languages = ["Go", "GO", "C"]
    repositories = [
        (n, "r", "o/r", name, 1, "2021-01-01") for n, name in enumerate(languages)
    ]
    items = [{**issue(n), "repo_id": 0 if n < 5 else 2} for n in range(7)]
    sent_df = collect.collect_from_catalog(
        create_df(spark, schemas.REPOSITORIES, repositories),
        create_df(spark, schemas.API_ISSUES, items * 2),
        FolderTopic(spark, tmp_path / "topic"),
        str(tmp_path),
        min_date=date(2021, 1, 1),
        max_date=date(2021, 1, 1),
        language="Go",
        issues_per_message=2,
    )
    assert get_issue_ids(sent_df) == [[], [0], [2, 1], [4, 3]]


@pytest.mark.parametrize(
    "query", [collection.publish_messages, collection.encode_repo_message]
)
def test_payloads_round_trip_to_source_rows(spark, data_root, tmp_path, query):
    for data_dir in (
        f"{data_root}/sf0.01",
        write_tables(tmp_path, **make_edge_case_tables()),
    ):
        payloads = dict(values(query(spark, data_dir), "message_id", "payload"))
        rows = read_rows(data_dir, "repo_messages")
        assert len(payloads) == len(rows)
        for row in rows:
            payload = payloads[row["message_id"]]
            assert "\n" not in payload and "\r" not in payload
            assert json.loads(payload) == {
                name: row[name] for name in schemas.MESSAGE_FIELDS
            }


def test_publish_reports_oversized_message_and_sends_the_rest(spark, tmp_path):
    rows = [message(issue(1)), message(issue(2, body="long " * 500))]
    messages = create_df(spark, f"{schemas.MESSAGE}, produced_at timestamp", rows)
    sent_df = collect.publish(
        messages, FolderTopic(spark, tmp_path / "topic", 1000), str(tmp_path)
    )
    assert get_issue_ids(sent_df) == [[1]]
    assert get_issue_ids(Table(spark, tmp_path / "undelivered").read()) == [[2]]


def split_message_greedily(row, max_bytes):
    def encode_part(part, issues):
        fields = {name: row[name] for name in schemas.MESSAGE_FIELDS} | {
            "closed_issues": issues
        }
        record = {"message_id": row["message_id"], "part": part, **fields}
        return json.dumps(record, separators=(",", ":"), ensure_ascii=False).encode()

    parts = [row["closed_issues"] and row["closed_issues"][:1]]
    for item in (row["closed_issues"] or [])[1:]:
        if len(encode_part(len(parts), [*parts[-1], item])) <= max_bytes:
            parts[-1].append(item)
        else:
            parts.append([item])
    for part, issues in enumerate(parts, 1):
        payload = encode_part(part, issues)
        issue_count = None if issues is None else len(issues)
        yield row["message_id"], part, len(parts), issue_count, len(payload), len(
            payload
        ) <= max_bytes, json.loads(payload)


def test_oversized_messages_are_split_into_fewest_parts(spark, data_root, tmp_path):
    small_issues = [
        issue(n, body="é\n\0🐛" * (n % 90)) if n % 50 else None for n in range(1500)
    ]
    rows = [
        message(*small_issues, message_id=-1),
        message(issue(1, body="x" * 9000), None, message_id=-2),
    ]
    rows += make_edge_case_tables()["repo_messages"]
    for data_dir in (f"{data_root}/sf0.01", write_tables(tmp_path, repo_messages=rows)):
        result = collection.deliver_oversized_messages(spark, data_dir)
        parts = [
            (*row[:-1], json.loads(row[-1])) for row in values(result, *result.columns)
        ]
        input_rows = sorted(
            read_rows(data_dir, "repo_messages"), key=lambda row: row["message_id"]
        )
        assert parts == [
            part for row in input_rows for part in split_message_greedily(row, 8192)
        ]


@pytest.mark.parametrize("step", [1, 2])
def test_resend_delivers_each_part_exactly_once_after_crash(
    spark, tmp_path, stop_at_rename, step
):
    topic = FolderTopic(spark, tmp_path / "topic", 480)

    def publish(*issue_ids):
        messages = create_df(
            spark,
            f"{schemas.MESSAGE}, produced_at timestamp",
            [message(*map(issue, issue_ids))],
        )
        collect.publish(messages, topic, str(tmp_path))

    publish(1, 2, 3)
    with stop_at_rename(step):
        collect.resend_in_parts(spark, topic, str(tmp_path))
    publish(4, 5, 6)
    for _ in range(2):
        assert collect.resend_in_parts(spark, topic, str(tmp_path)).isEmpty()
    assert get_issue_ids(topic.sent("payload string")) == [[1, 2], [3], [4, 5], [6]]


def test_search_windows_pack_whole_days_up_to_limit(spark):
    days = [1, 1, 2, 3, 3, 3, 3, 4, 5, 5, 6]
    rows = [(n, "r", "o/r", "Go", 1, f"2021-01-0{day}") for n, day in enumerate(days)]
    rows += [(20, "r", "o/r", None, 1, "2021-01-01"), (21, "r", "o/r", "Go", 1, "junk")]
    repositories = create_df(spark, schemas.REPOSITORIES, rows)
    items = create_df(
        spark, schemas.API_ISSUES, [{**issue(n), "repo_id": 0} for n in range(101)] * 2
    )
    windows = catalog.plan_search_windows(repositories, items, limit=3)
    assert values(
        windows, "window_no", "repo_count", "over_limit", "issue_requests"
    ) == [
        (1, 3, 0, 5),
        (2, 4, 1, 4),
        (3, 3, 0, 3),
        (4, 1, 0, 1),
    ]
    assert values(catalog.find_unsearchable(repositories), "id") == [20, 21]


def test_to_kafka_omits_key_and_from_kafka_restores_records(spark):
    records = create_df(spark, schemas.TOPIC_RECORDS, [(3, 17, NOON, '{"name": "é"}')])
    assert to_kafka(records).columns == ["value"]
    kafka_df = create_df(
        spark,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
        [(None, '{"name": "é"}'.encode(), 3, 17, NOON)],
    )
    assert collect_dicts(from_kafka(kafka_df)) == collect_dicts(records)


def test_max_bytes_respects_kafka_max_request_size(spark):
    assert KafkaTopic(spark, "t", {}).max_bytes < 2**20
    assert (
        KafkaTopic(spark, "t", {"kafka.max.request.size": "9000000"}).max_bytes
        > 8_000_000
    )
