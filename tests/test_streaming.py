"""Check that streams match batch results regardless of batching, order, restarts and replays."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from issueclock import schemas
from issueclock.jobs.ingest import FileLoader
from issueclock.plans import streams_sql
from issueclock.plans.inputs import PREFIX, saved_models
from issueclock.sources.dataset import Workspace, issues_table
from issueclock.sources.landing import LandingFolder, LandingTable
from issueclock.sources.registry import ModelRegistry
from issueclock.sources.tables import Table
from issueclock.streaming import intake, issues, serving
from issueclock.streaming.runner import StreamRunner
from tests.odd_tables import (
    MALFORMED_PAYLOADS,
    NON_OBJECT_PAYLOADS,
    make_edge_case_tables,
)
from tests.support import (
    HOUR_FOLDER,
    NOON,
    assert_matches_sql,
    get_file_mtimes,
    create_df,
    message_json,
    get_executed_plan,
    to_arrow,
    values,
    write_file,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def runner(tmp_path):
    return StreamRunner(str(tmp_path / "checkpoint"), state_partitions=3)


@pytest.fixture
def feed(spark, tmp_path, runner, stop_at_rename):
    """Feed a table to a job in randomly ordered batches, simulating a crash and a batch replay."""

    def run_in_batches(table_name, job):
        rows = make_edge_case_tables()[table_name]
        random.Random(1).shuffle(rows)
        source = Table(spark, tmp_path / "source", schemas.TABLES[table_name])
        (tmp_path / "source").mkdir()

        def write_batch(index):
            pq.write_table(
                to_arrow(source.schema, rows[index::4]), tmp_path / f"source/{index}"
            )

        write_batch(0)
        job(source)
        write_batch(1)
        with stop_at_rename(0):
            job(source)
        write_batch(2)
        job(source)
        # Simulate a crash after the last batch is written but before its checkpoint commit.
        for commit_file in Path(runner.checkpoint, "commits").glob("*2*"):
            commit_file.unlink()
        write_batch(3)
        job(source)
        return source

    return run_in_batches


def test_landing_matches_batch_result_and_is_idempotent(
    spark, tmp_path, data_dir, runner, feed
):
    landing = LandingFolder(spark, tmp_path / "landing")
    source = feed(
        "topic_records", lambda t: intake.land_records(t.read_stream(), landing, runner)
    )
    assert_matches_sql(landing.lines(), streams_sql.LAND_TOPIC_MESSAGES, data_dir)
    assert list(tmp_path.glob(f"landing/{HOUR_FOLDER}/git_data+*.json"))
    assert "PartitionFilters: [isnotnull(year" in get_executed_plan(
        landing.lines().filter("year = 2025")
    )

    original_mtimes = get_file_mtimes(tmp_path / "landing")
    intake.land_records(source.read_stream(), landing, runner)
    assert get_file_mtimes(tmp_path / "landing") == original_mtimes


def test_landing_preserves_leading_byte_order_mark(spark, tmp_path):
    payload = "\N{BYTE ORDER MARK} {}"
    landing = LandingFolder(spark, tmp_path)
    landing.land(
        create_df(spark, schemas.TOPIC_RECORDS, [(0, 0, NOON, payload)]), "only"
    )
    assert values(landing.lines(), "payload") == [payload]


def test_landing_limits_file_size_and_recovers_partially_committed_batch(
    spark, tmp_path
):
    payloads = [f"{number:099}" for number in range(20)] + ["x" * 900]
    records_df = create_df(
        spark, "produced_at timestamp, payload string", [(NOON, p) for p in payloads]
    )
    landing = LandingFolder(spark, tmp_path)
    landing.land(records_df, "only", file_bytes=500)
    staged_path, target_path = spark.read.parquet(
        str(tmp_path / "_incoming/only")
    ).first()
    (tmp_path / target_path).rename(tmp_path / staged_path)
    landing.land(records_df, "only", file_bytes=500)
    assert values(landing.lines(), "payload") == payloads
    *other_sizes, largest_size = sorted(
        file.stat().st_size for file in (tmp_path / HOUR_FOLDER).iterdir()
    )
    assert max(other_sizes) == 500 and largest_size == 901


def test_file_ingestion_matches_batch_result(spark, tmp_path, data_dir, runner, feed):
    loader = FileLoader(
        issues_table(spark, tmp_path / "issues"), Table(spark, tmp_path / "bad")
    )

    def run_job(table):
        intake.ingest_files(LandingTable(table), PREFIX, loader, runner)

    feed("landing_files", run_job)
    issues_df = loader.issues.read().select("path", *schemas.ISSUE_COLUMNS)
    assert_matches_sql(issues_df, streams_sql.INGEST_FILES_STREAM, data_dir)
    quarantined_paths = values(loader.quarantine.read(), "path")
    assert len(quarantined_paths) == len(set(quarantined_paths)) > 10


def test_ingests_late_arriving_file(spark, tmp_path, runner):
    landing = LandingFolder(spark, tmp_path / "landing")
    loader = FileLoader(
        issues_table(spark, tmp_path / "issues"), Table(spark, tmp_path / "bad")
    )
    write_file(tmp_path / "landing", f"{HOUR_FOLDER}/b.json", message_json(1))
    intake.ingest_files(landing, PREFIX, loader, runner)
    late_file = write_file(
        tmp_path / "landing", f"{HOUR_FOLDER}/é a+0.json", message_json(2)
    )
    os.utime(late_file, (1e9, 1e9))
    intake.ingest_files(landing, PREFIX, loader, runner)
    assert values(loader.issues.read(), "issue_id", "path") == [
        (1, f"{HOUR_FOLDER}/b.json"),
        (2, f"{HOUR_FOLDER}/é a+0.json"),
    ]


def test_topic_ingestion_loads_issues_and_quarantines_invalid_records(
    spark, tmp_path, data_dir, runner, feed
):
    target = Table(spark, tmp_path / "issues")
    quarantine = Table(spark, tmp_path / "bad")
    feed(
        "topic_records",
        lambda t: intake.load_records(t.read_stream(), target, quarantine, runner),
    )
    assert_matches_sql(target.read(), streams_sql.STREAM_TOPIC_TO_ISSUES, data_dir)
    assert values(quarantine.read(), *intake.RECORD_KEY, "payload") == sorted(
        (partition, offset, payload)
        for partition, offset, _, payload in make_edge_case_tables()["topic_records"]
        if payload in MALFORMED_PAYLOADS + NON_OBJECT_PAYLOADS
        or not (payload or "").strip()
    )


def test_hourly_intake_matches_batch_result(spark, tmp_path, data_dir, runner, feed):
    summary = Table(spark, tmp_path / "hours")
    feed(
        "topic_records",
        lambda table: intake.monitor_intake(table.read_stream(), summary, runner),
    )
    assert_matches_sql(summary.read(), streams_sql.STREAM_HOURLY_INTAKE, data_dir)
    assert not list(tmp_path.glob("checkpoint/state/*"))


def test_class_counts_match_batch_result(spark, tmp_path, data_dir, runner, feed):
    summary = Table(spark, tmp_path / "summary")
    feed(
        "stored_issues",
        lambda t: issues.monitor_classes(t.read_stream(), summary, runner),
    )
    assert_matches_sql(summary.read(), streams_sql.STREAM_CLASS_COUNTS, data_dir)
    assert (
        len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == runner.state_partitions
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_upserts_match_batch_result(spark, tmp_path, data_dir, runner, feed):
    target = issues.CurrentIssues(spark, tmp_path / "issues")
    quarantine = Table(spark, tmp_path / "bad")

    def run_job(table):
        issues.upsert_issues(table.read_stream(), target, quarantine, runner)
        issue_ids = values(Table(spark, tmp_path / "issues").read(), "issue_id")
        assert len(issue_ids) == len(set(issue_ids))

    feed("repo_messages", run_job)
    target.table.compact()
    result_df = target.read().select(*schemas.ISSUE_COLUMNS, "times_seen")
    assert_matches_sql(result_df, streams_sql.STREAM_UPSERT_ISSUES, data_dir)
    assert quarantine.read().count() == 1


def test_serving_scores_or_rejects_each_request_exactly_once(
    spark, tmp_path, data_dir, runner, feed
):
    predictions = Table(spark, tmp_path / "scored")
    rejects = Table(spark, tmp_path / "rejects")
    registry = saved_models(spark, data_dir)

    def run_job(table):
        serving.serve_predictions(
            table.read_stream(), registry, predictions, rejects, runner
        )

    source = feed("scoring_requests", run_job)
    assert_matches_sql(predictions.read(), streams_sql.STREAM_SCORE_REQUESTS, data_dir)
    processed_ids = values(predictions.read(), "request_id") + values(
        rejects.read(), "request_id"
    )
    assert sorted(processed_ids) == values(source.read(), "request_id")


def test_serving_uses_newly_promoted_model(spark, data_dir, runner):
    workspace = Workspace(spark, "serving")
    registry = ModelRegistry(workspace.copy(data_dir, "saved_models"))
    requests = workspace.table("requests", schemas.SCORING_REQUESTS)
    predictions = workspace.table("scored")
    rejects = workspace.table("rejects")
    for request_id in (1, 2):
        requests.append(
            create_df(spark, requests.schema, [(request_id, NOON, "bug", "fix", "Go")])
        )
        serving.serve_predictions(
            requests.read_stream(), registry, predictions, rejects, runner
        )
        registry.set_stage(3, "Production")
    assert values(predictions.read(), "request_id", "model_version") == [(1, 2), (2, 3)]
