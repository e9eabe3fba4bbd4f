import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from issueclock import schemas
from issueclock.jobs import maintenance
from issueclock.session import SHARED_FOLDER_SETTING, get_shared_folder
from issueclock.sources.dataset import Workspace, issues_table
from issueclock.sources.ledger import Ledger, open_ledger
from issueclock.sources.tables import ConnectorTable, Table
from issueclock.streaming.runner import StreamRunner
from tests.support import (
    NOON,
    collect_dicts,
    get_file_mtimes,
    create_df,
    issue,
    message,
    values,
    write_file,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "a table", "id bigint")


@pytest.fixture
def messages(spark):
    repo_message = message(
        issue(1, body='é "x"\n'), issue(2, days=4), message_id=1, collected_at=NOON
    )
    return create_df(spark, schemas.REPO_MESSAGES, [repo_message])


def test_reading_missing_table_raises_unless_missing_ok(table):
    assert table.read(missing_ok=True).count() == 0
    with pytest.raises(AnalysisException):
        table.read()


def test_append_leaves_existing_files_untouched(spark, table, tmp_path):
    table.append(spark.range(2))
    mtimes_before = get_file_mtimes(tmp_path)
    assert values(table.append(spark.range(1, 3)), "id") == [1, 2]
    assert values(table.read(), "id") == [0, 1, 1, 2]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_named_batch_append_is_idempotent_even_after_replace(spark, table):
    table.append(spark.range(2), "first")
    table.append(spark.range(2), "first")
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(2), "first")
    table.append(spark.range(1), "second")
    assert values(table.read(), "id") == [0, 10, 11]


def test_append_rejects_path_traversal_in_batch_name(spark, table):
    with pytest.raises(ValueError, match="batch name"):
        table.append(spark.range(1), "../elsewhere")


def test_failed_or_rejected_write_leaves_table_unchanged(spark, table, stop_at_rename):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} rows")

    table.append(spark.range(2))
    with stop_at_rename(0):
        table.replace(spark.range(5))
    with pytest.raises(ValueError, match="7 rows"):
        table.append(spark.range(7), check=fail_validation)
    assert values(table.read(), "id") == [0, 1]


def test_append_continues_row_ids_of_externally_written_table(spark, tmp_path):
    spark.range(100, 103).toDF("row_id").write.parquet(str(tmp_path / "plain"))
    table = Table(
        spark, tmp_path / "plain", "row_id bigint, id bigint", serial="row_id"
    )
    table.append(spark.range(1, numPartitions=1))
    assert values(table.read(), "row_id") == [100, 101, 102, 103]


def test_partitioned_table_preserves_partition_columns_and_rejects_append(
    spark, tmp_path
):
    spark.range(2).selectExpr("id", "'Go' AS language").write.parquet(
        str(tmp_path / "plain"), partitionBy="language"
    )
    table = Table(spark, tmp_path / "plain", "id bigint, language string")
    sink_table = Table(spark, tmp_path / "streamed")
    StreamRunner(str(tmp_path / "checkpoint")).run(
        table.read_stream(), sink_table.append
    )
    assert (
        values(table.read(), "language")
        == values(sink_table.read(), "language")
        == ["Go", "Go"]
    )
    with pytest.raises(ValueError, match="partition columns"):
        table.append(table.read())


def test_row_ids_are_consecutive_across_batches(spark, tmp_path):
    table = Table(spark, tmp_path / "t", "id bigint, row_id bigint", serial="row_id")
    first_ids, _, last_ids = (
        values(table.append(spark.range(n)), "row_id") for n in (50, 0, 50)
    )
    assert (first_ids, last_ids) == (list(range(50)), list(range(50, 100)))


def test_compaction_preserves_rows_and_batch_idempotency(spark, table, tmp_path):
    table.append(spark.range(4), "first")
    table.replace(table.read().filter("id > 1"))
    table.append(spark.range(7, 9).selectExpr("id", "'new' AS note"), "second")
    table.append(spark.range(0), "empty")
    for _ in range(2):
        assert table.compact() == []
        for batch_name in ("first", "second", "empty"):
            assert table.append(spark.range(9), batch_name).count() == 0
        rows = values(table.read_all_columns(), "id", "note")
        assert rows == [(2, None), (3, None), (7, "new"), (8, "new")]
        assert len(list(tmp_path.glob("a table/[0-9]*/*.parquet"))) == 1


@pytest.mark.parametrize("step", [0, 1])
def test_compaction_reports_but_does_not_delete_folders_from_other_runs(
    spark, table, stop_at_rename, step
):
    table.append(spark.range(3), "first")
    reopened_table = Table(spark, str(table.location), table.schema)
    with stop_at_rename(step):
        reopened_table.compact()
    assert values(reopened_table.read(), "id") == [0, 1, 2]
    obsolete_folders = reopened_table.compact()
    assert obsolete_folders[0].name.endswith(".first")
    with pytest.raises(PermissionError):
        obsolete_folders[0].discard()
    for folder in obsolete_folders:
        shutil.rmtree(str(folder).removeprefix("file:"))
    reopened_table.append(spark.range(3), "first")
    assert values(reopened_table.read(), "id") == [0, 1, 2]


def test_read_stream_rejects_rewritten_table(spark, table):
    table.replace(spark.range(1))
    assert table.read_stream().isStreaming
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="rewritten"):
        table.read_stream()


@pytest.mark.parametrize("format", ["parquet", "orc", "json"])
def test_issues_round_trip_in_each_file_format(spark, tmp_path, messages, format):
    table = issues_table(spark, tmp_path / "issues", format)
    maintenance.append_messages(messages, table)
    stored_rows = values(table.read(), "issue_id", "body", "duration")
    assert stored_rows == [(1, 'é "x"\n', 0), (2, "body 2", 4)]


def test_connector_table_uses_given_format_and_options(spark, tmp_path, messages):
    options = {"path": str(tmp_path / "issues"), "compression": "zlib"}
    table = ConnectorTable(spark, "orc", options, schemas.ISSUE_ROW)
    maintenance.append_messages(messages, table)
    expected_df = maintenance.append_messages(
        messages, Table(spark, tmp_path / "files")
    )
    assert collect_dicts(table.read().orderBy("issue_id")) == collect_dicts(
        expected_df.orderBy("issue_id")
    )
    assert list(tmp_path.glob("issues/*.zlib.orc"))


def test_ledger_append_handles_missing_trailing_newline(spark, tmp_path):
    ledger = Ledger(spark, tmp_path / "ledger")
    assert ledger.paths().count() == 0
    existing_file = write_file(tmp_path, "ledger/old.txt", " a.json\r\n\nb.json")
    ledger.append(create_df(spark, "path string", [("c.json",)]))
    assert values(ledger.paths(), "path") == ["a.json", "b.json", "c.json"]
    assert existing_file.read_bytes() == b" a.json\r\n\nb.json"
    open_ledger(spark, existing_file).append(
        create_df(spark, "path string", [("a.json",), ("d.json",)])
    )
    assert existing_file.read_bytes() == b" a.json\r\n\nb.json\nd.json\n"


def test_ledger_lists_claimed_paths_only_after_commit(spark, tmp_path):
    ledger = Ledger(spark, tmp_path / "ledger")
    batch = ledger.claim(create_df(spark, "path string", [("a.json",)]))
    assert (ledger.open_claims(), values(ledger.paths(), "path")) == ([batch], [])
    ledger.settle(batch)
    assert (ledger.open_claims(), values(ledger.paths(), "path")) == ([], ["a.json"])


def test_workspaces_have_unique_roots_under_shared_folder(spark):
    first = Workspace(spark, "job")
    second = Workspace(spark, "job")
    assert first.root != second.root
    assert first.root.startswith(spark.conf.get(SHARED_FOLDER_SETTING))


def test_shared_folder_setting_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
