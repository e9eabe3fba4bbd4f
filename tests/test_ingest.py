import json
import logging
import os

import pytest

from issueclock import schemas
from issueclock.jobs import workflows
from issueclock.jobs.ingest import FileLoader, ingest_new_files, recover_valid_lines
from issueclock.operators import files
from issueclock.plans.inputs import PREFIX, landing_table
from issueclock.sources.dataset import issues_table
from issueclock.sources.landing import LandingFolder
from issueclock.sources.ledger import open_ledger
from issueclock.sources.tables import Table
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    HOUR_FOLDER,
    NOON,
    collect_dicts,
    get_file_mtimes,
    create_df,
    issue,
    message_json,
    get_executed_plan,
    values,
    write_file,
    write_tables,
)


class IngestHarness:
    """Test harness bundling a landing folder with its ingestion ledger and output tables."""

    def __init__(self, spark, root, ledger="ledger", **limits):
        self.root = root
        self.landing = LandingFolder(spark, root / "landing zone", **limits)
        self.ledger = open_ledger(spark, root / ledger)
        self.loader = FileLoader(
            issues_table(spark, root / "issues"), Table(spark, root / "bad")
        )

    def land(self, name, content):
        return write_file(self.root / "landing zone", f"{HOUR_FOLDER}/{name}", content)

    def ingest(self, prefix=PREFIX):
        return values(
            ingest_new_files(self.landing, prefix, self.ledger, self.loader), "issue_id"
        )

    def stored(self):
        return values(self.loader.issues.read(), "issue_id")


@pytest.fixture
def site(spark, tmp_path):
    return IngestHarness(spark, tmp_path)


def test_landing_folder_and_landing_table_return_same_rows(spark, tmp_path):
    hidden_names = ["_b.json", ".c.json", "_retry/d.json"]
    rows = make_edge_case_tables()["landing_files"] + [
        (f"{HOUR_FOLDER}/nothing.json", NOON, "")
    ]
    rows += [(f"{HOUR_FOLDER}/{name}", NOON, message_json(7)) for name in hidden_names]
    for path, modified_at, content in rows:
        file = write_file(tmp_path / "zoné 1", path, content)
        os.utime(file, (modified_at.timestamp(),) * 2)
    landing = LandingFolder(spark, tmp_path / "zoné 1")
    folder_df = landing.json_files(PREFIX)
    table_df = landing_table(
        spark, write_tables(tmp_path, landing_files=rows)
    ).json_files(PREFIX)
    for transform, input_df in (
        (files.describe_files, folder_df),
        (files.parse_files, landing.opened(folder_df)),
    ):
        assert collect_dicts(transform(input_df).orderBy("path")) == collect_dicts(
            transform(table_df).orderBy("path")
        )


def test_listing_does_not_read_file_content(site):
    site.land("a.json", message_json(1))
    assert "content" not in get_executed_plan(
        files.describe_files(site.landing.json_files(PREFIX))
    )


def test_files_are_parsed_once_without_shuffle(spark, data_root):
    files_df = landing_table(spark, f"{data_root}/sf0.1").json_files(PREFIX)
    plan = get_executed_plan(files.extract_issues(files.parse_files(files_df)))
    assert "Exchange" not in plan
    assert plan.count("from_json") == len(["array", "lines"])


def test_quarantines_entire_invalid_files_and_loads_valid_files(site, caplog):
    # Both invalid files are synthetic: one has a malformed line, the other is not UTF-8.
    malformed_content = f"{message_json(3)}\n{{oops\n{message_json(4)}"
    site.land("a+0.json", f"{message_json(1)}\n\n{message_json(1, 2)}\n")
    site.land("b.json", malformed_content)
    site.land("c.json", b'{"name": "caf\xe9"}')
    site.land("d.tmp", message_json(5))
    with caplog.at_level(logging.INFO, "issueclock"):
        assert site.ingest() == [1, 1, 2]
    assert "title 2" in caplog.text
    assert values(site.loader.quarantine.read(), "reason", "content") == [
        ("line 2 is not one JSON message", malformed_content),
        ("not UTF-8 text", '{"name": "caf\N{REPLACEMENT CHARACTER}"}'),
    ]
    assert site.ledger.paths().count() == 3


def test_large_file_loads_in_chunks_and_unreadable_files_do_not_block_ingest(
    spark, tmp_path
):
    site = IngestHarness(spark, tmp_path, whole_file_bytes=1000)
    lines = [message_json(issue_id) for issue_id in range(40)]
    site.land("lines.json", "\n\n".join(lines))
    # The next three are synthetic failure cases: too large to parse, or with a malformed line.
    site.land("array.json", "[" + ",\n".join(lines) + "]")
    site.land("line.json", message_json(*range(40)))
    site.land("stray.json", "\n".join([*lines[:30], "{oops", *lines[30:]]))
    assert site.ingest() == list(range(40))
    assert values(site.loader.quarantine.read(), "reason") == [
        "cannot be read: it holds a line of over 1000 bytes",
        "cannot be read: it is an array of over 1000 bytes",
        "line 31 is not one JSON message",
    ]
    assert site.ledger.open_claims() == []
    parsed_df = files.parse_files(site.landing.opened(site.landing.json_files(PREFIX)))
    assert values(files.extract_messages(parsed_df), "message_no") == list(range(1, 41))


def test_valid_json_exceeding_parser_limits_has_distinct_quarantine_reason(site):
    site.land("deep.json", '{"x": ' + "[" * 1200 + "]" * 1200 + "}")
    site.land("long.json", '{"x": ' + "7" * 1200 + "}")
    site.ingest()
    reasons = values(site.loader.quarantine.read(), "reason")
    assert reasons == ["too deeply nested or too long a number to parse"] * 2


def test_ingested_files_are_not_reread_when_resuming_claim(site, stop_at_rename):
    ingested_file = site.land("b.json", message_json(1))
    site.ingest()
    late_file, _, deleted_file = (
        site.land(f"{name}.json", message_json(n)) for n, name in enumerate("acd", 2)
    )
    # Set atime earlier than mtime so the filesystem updates atime on the next read.
    os.utime(ingested_file, (0, 1.5e9))
    os.utime(late_file, (0, 1e9))
    with stop_at_rename(1):
        site.ingest()
    deleted_file.unlink()
    assert site.ingest() == [2, 3]
    assert ingested_file.stat().st_atime == 0
    assert site.loader.quarantine.read().first().reason.startswith("cannot be read")


def test_claimed_path_filter_is_pushed_down_to_landing_table_scan(spark, data_root):
    landing = landing_table(spark, f"{data_root}/sf0.01")
    paths = values(landing.json_files(PREFIX), "path")
    fetched_df = landing.fetched(
        create_df(spark, "path string", [(paths[0],), (paths[-1],)])
    )
    assert values(fetched_df, "path") == [paths[0], paths[-1]]
    assert "PushedFilters: [Or(StringStartsWith(path" in get_executed_plan(fetched_df)


def test_recovery_loads_valid_lines_once_and_keeps_the_rest_quarantined(
    site, stop_at_rename
):
    site.land("a.json", f"{message_json(1)}\n\n{{oops\n{message_json(2, 2)}")
    site.land("b.json", f"[{message_json(3)},]")
    site.ingest()
    tables = site.loader.quarantine, site.loader.issues
    with stop_at_rename(1):
        recover_valid_lines(*tables)
    for _ in range(2):
        assert recover_valid_lines(*tables).count() == 0
    assert site.stored() == [1, 2, 2]
    quarantined_rows = values(site.loader.quarantine.read(), "line_no", "content")
    assert quarantined_rows == [(None, f"[{message_json(3)},]"), (3, "{oops")]


def test_ingest_without_new_files_writes_nothing(site):
    site.land("a.json", message_json(1))
    site.ingest()
    mtimes_before = get_file_mtimes(site.root)
    assert site.ingest() == []
    assert site.ingest("topics/git_data/year=1999/") == []
    assert get_file_mtimes(site.root) == mtimes_before


def test_late_arriving_file_in_old_partition_is_loaded_on_next_run(site):
    site.land("b.json", message_json(1))
    site.ingest()
    os.utime(site.land("a.json", message_json(2)), (1e9, 1e9))
    assert site.ingest() == [2]
    assert site.stored() == [1, 2]


def test_backlog_is_ingested_in_batches_oldest_first(site):
    for issue_id in range(5):
        os.utime(
            site.land(f"{9 - issue_id}.json", message_json(issue_id)),
            (issue_id // 3,) * 2,
        )
    ingest_new_files(
        site.landing, PREFIX, site.ledger, site.loader, max_files_per_batch=2
    )
    spark = site.ledger.spark
    batches = site.loader.issues.live_batches()
    ids_per_batch = [
        values(spark.read.parquet(str(batch)), "issue_id") for batch in batches
    ]
    assert ids_per_batch == [[1, 2], [0, 4], [3]]


@pytest.mark.parametrize(
    ("ledger", "step"),
    [*(("ledger", step) for step in range(4)), ("old.txt", 3), ("old.txt", 4)],
)
def test_ingest_resumes_after_crash_at_any_step(
    spark, tmp_path, stop_at_rename, ledger, step
):
    site = IngestHarness(spark, tmp_path, ledger)
    site.land("a.json", message_json(1, 2))
    site.land("b.json", "{")
    with stop_at_rename(step):
        site.ingest()
    site.land("c.json", message_json(3))
    site.ingest()
    assert site.stored() == [1, 2, 3]
    assert site.loader.quarantine.read().count() == 1
    assert site.ledger.paths().count() == 3


def test_crashed_run_is_completed_by_run_for_different_year(site, stop_at_rename):
    site.land("a.json", message_json(1))
    with stop_at_rename(1):
        site.ingest()
    site.ingest("topics/git_data/year=2026/")
    assert site.stored() == [1]


def crawl(spark, site, *crawl_ids, pages=(1,)):
    search_payload = json.dumps({"items": [{"id": 1, "full_name": "a"}]})
    search_rows = [
        (n, 1, NOON.replace(year=2023 + n), search_payload) for n in crawl_ids
    ]
    listing_rows = [
        ("a", n, p, NOON, json.dumps([issue(n * p)])) for n in crawl_ids for p in pages
    ]
    workflows.crawl_to_issues(
        create_df(spark, schemas.SEARCH_PAGES, search_rows),
        create_df(spark, schemas.ISSUE_PAGES, listing_rows),
        str(site.root / "state"),
        site.loader,
    )


def test_pipeline_ingests_only_new_crawls(spark, site):
    crawl(spark, site, 1)
    crawl(spark, site, 1)
    assert site.stored() == [1]
    crawl(spark, site, 1, 2)
    assert site.stored() == [1, 2]
    assert (
        len(list(site.root.glob(f"state/landing/{HOUR_FOLDER}/git_data+*.json"))) == 1
    )


def test_long_listing_produces_one_message_and_late_pages_load_once(spark, site):
    crawl(spark, site, 1, pages=[*range(1, 151), 152])
    assert Table(spark, site.root / "state/topic").read().count() == 1
    for _ in range(2):
        crawl(spark, site, 1, pages=range(1, 153))
        assert site.stored() == list(range(1, 153))


@pytest.mark.parametrize("step", [2, 3, 5, 7])
def test_pipeline_resumes_after_crash_in_any_stage(spark, site, stop_at_rename, step):
    with stop_at_rename(step):
        crawl(spark, site, 1, 2)
    crawl(spark, site, 1, 2)
    assert site.stored() == [1, 2]
