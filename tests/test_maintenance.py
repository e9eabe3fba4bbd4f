from datetime import timedelta

import pytest

from issueclock import schemas
from issueclock.jobs import exploration, maintenance
from issueclock.operators import store
from issueclock.sources.dataset import issues_table
from issueclock.sources.tables import Table
from tests.support import NOON, create_df, issue, message, make_stored_row, values


@pytest.fixture
def issues(spark, tmp_path):
    rows = [
        make_stored_row(1, issue_id=1, title="old copy"),
        make_stored_row(2, issue_id=1, title="kept", duration_class=None, days=7),
        make_stored_row(3, issue_id=2, title="stored"),
        make_stored_row(4, issue_id=None, duration_class=None, days=None),
    ]
    table = issues_table(spark, tmp_path / "issues")
    table.append(create_df(spark, schemas.STORED_ISSUES, rows))
    return table


@pytest.fixture
def quarantine(spark, tmp_path):
    return Table(spark, tmp_path / "quarantine")


@pytest.fixture
def messages(spark):
    previous_day = NOON - timedelta(1)
    rows = [
        message(
            issue(2, title="latest"),
            issue(3),
            issue(None),
            message_id=1,
            collected_at=NOON,
        ),
        message(issue(2, title="earlier"), message_id=2, collected_at=previous_day),
    ]
    return create_df(spark, schemas.REPO_MESSAGES, rows)


def test_upsert_keeps_latest_record_and_quarantines_null_ids(
    issues, quarantine, messages
):
    merged_df = maintenance.upsert_messages(messages, issues, quarantine)
    assert values(merged_df, "issue_id", "title", "origin") == [
        (1, "kept", "kept"),
        (2, "latest", "updated"),
        (3, "title 3", "inserted"),
    ]
    assert values(quarantine.read(), "row_id", "message_id") == [(None, 1), (4, None)]
    unchanged_row_id, *new_row_ids = values(issues.read(), "row_id")
    assert unchanged_row_id == 2 and len(set(new_row_ids)) == 2 and min(new_row_ids) > 4


def test_upsert_preserves_lineage_columns(spark, issues, quarantine, messages):
    row_with_lineage = make_stored_row(9, issue_id=9, path="a.json", repo_id=77)
    issues.append(create_df(spark, schemas.ISSUES_TABLE, [row_with_lineage]))
    maintenance.upsert_messages(messages, issues, quarantine)
    rows = values(issues.read().filter("issue_id > 2"), "issue_id", "path", "repo_id")
    assert rows == [(3, None, 1), (9, "a.json", 77)]


def test_upsert_is_idempotent(issues, quarantine, messages):
    results = [
        values(
            maintenance.upsert_messages(messages, issues, quarantine),
            *schemas.ISSUE_COLUMNS
        )
        for _ in range(2)
    ]
    assert results[0] == results[1]
    assert quarantine.read().count() == 2


def test_crashed_upsert_leaves_table_unchanged(
    issues, quarantine, messages, stop_at_rename
):
    with stop_at_rename(1):
        maintenance.upsert_messages(messages, issues, quarantine)
    assert values(issues.read(), "row_id") == [1, 2, 3, 4]


def test_deduplication_is_idempotent(issues):
    for expected_copies in ([2, 1, 1], [1, 1, 1]):
        deduplicated_df = maintenance.deduplicate_issues(issues.read(), issues)
        assert values(deduplicated_df, "row_id", "copies") == list(
            zip([2, 3, 4], expected_copies, strict=True)
        )


def test_backfill_fills_only_missing_classes_and_is_idempotent(issues):
    unchanged_columns = (
        "row_id",
        "issue_id",
        "title",
        "created_at",
        "closed_at",
        "language",
        "stars",
    )
    rows_before = values(issues.read(), *unchanged_columns)
    assert values(maintenance.backfill_classes(issues), "action").count("filled") == 1
    assert "filled" not in values(maintenance.backfill_classes(issues), "action")
    assert values(issues.read(), "row_id", "duration_class") == [
        (1, 1),
        (2, 4),
        (3, 1),
        (4, None),
    ]
    assert values(issues.read(), *unchanged_columns) == rows_before


def test_incomplete_backfill_is_not_committed(issues, monkeypatch):
    monkeypatch.setattr(store, "backfill_classes", lambda df: df.filter("row_id = 2"))
    with pytest.raises(ValueError, match="still lack a class"):
        maintenance.backfill_classes(issues)
    assert issues.read().count() == 4


def test_catalog_load_overwrites_table_and_quarantines_orphans(
    spark, issues, quarantine
):
    repositories = create_df(
        spark, schemas.REPOSITORIES, [(1, "r", "o/r", None, None, None)]
    )
    items = create_df(
        spark,
        schemas.API_ISSUES,
        [{**issue(n), "repo_id": n - 6} for n in (7, 7, 8, 8)],
    )
    for _ in range(2):
        maintenance.load_from_catalog(repositories, items, issues, quarantine)
        assert values(issues.read(), "issue_id", "language", "stars") == [(7, "", 0)]
        assert values(quarantine.read(), "issue_id", "reason") == [
            (8, "unknown repository")
        ]


def test_audit_reports_missing_classes_without_failing(spark, issues, tmp_path, caplog):
    summary = exploration.audit_issues(issues.read(), str(tmp_path)).first()
    assert summary.issue_count == 4
    assert (summary.missing_class_count, summary.all_classified) == (2, False)
    assert "2 issues have no duration class" in caplog.text
    percentages = Table(spark, tmp_path / "class_percentages").read()
    assert values(percentages, "duration_class", "percentage") == [(None, 50), (1, 50)]


def test_chart_export_rerun_overwrites_previous_tables(spark, issues, tmp_path):
    exploration.export_charts(issues.read(), str(tmp_path))
    exploration.export_charts(issues.read().filter("row_id = 1"), str(tmp_path))
    assert values(
        Table(spark, tmp_path / "issues_by_language").read(), "issue_count"
    ) == [1]
