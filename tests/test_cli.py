"""End-to-end tests that chain CLI commands into typical workflows."""

import shlex

import pytest

from issueclock import cli, schemas
from issueclock.plans import ingestion_sql
from issueclock.sources.tables import Table
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_matches_sql, values, write_tables

PAGES_ARGS = "--search-pages @search_pages.parquet --issue-pages @issue_pages.parquet"
EXPORT_ARGS = "--repositories @repositories.parquet --items @api_issues.parquet"
STORE_ARGS = "--issues @issues --quarantine @quarantine"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command and return its stdout. `@` expands to the edge-case data directory."""
    write_tables(tmp_path, **make_edge_case_tables())

    def run_command(line):
        cli.main(shlex.split(line.replace("@", f"{tmp_path}/")), spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: Table(spark, tmp_path / name).read()


def test_pipeline_from_api_responses_to_prediction(run, read, tmp_path):
    run(f"collect-pages {PAGES_ARGS} --topic @topic --report @report")
    run("land --topic @topic --landing @landing --checkpoint @landed")
    run(f"ingest-files --landing @landing --ledger @ledger {STORE_ARGS}")
    issues_df = read("issues").select(*schemas.ISSUE_COLUMNS)
    assert_matches_sql(issues_df, ingestion_sql.CRAWL_TO_ISSUE_STORE, tmp_path)

    run("append --messages @repo_messages.parquet --issues @issues")
    assert "missing_class_count" in run("audit --issues @issues --report @report")
    assert "duration_histogram" in run("charts --issues @issues --report @report")
    run("train --issues @issues --models @models --report @report --max-terms 50")
    assert "jour" in run(
        "predict --title Crash --body 'a bug' --language Go --models @models"
    )


def test_file_maintenance_commands(run, read):
    run("publish --messages @repo_messages.parquet --topic @topic --report @report")
    run("land --topic @topic --landing @landing --checkpoint @landed")
    run("land --topic @topic_records.parquet --landing @landing --checkpoint @exported")
    run("list-files --landing @landing --output @files")
    assert "is not one JSON message" in run(
        "validate-files --landing @landing --quarantine @bad"
    )
    run("skip-files --landing @landing --ledger @ledger")
    run("reconcile-ledger --landing @landing --ledger @ledger --output @status")
    assert values(read("status"), "path") == values(read("files"), "path")
    assert values(read("status").filter("status != 'loaded'"), "path") == values(
        read("bad"), "path"
    )
    run("salvage --issues @issues --quarantine @bad")
    assert read("issues").count() > 0 and None not in values(read("bad"), "line_no")


def test_plan_collection_and_resend_commands(run, read):
    assert "issue_requests" in run(f"plan-collection {EXPORT_ARGS} --report @report")
    topic_args = "--topic @topic --max-bytes 900 --report @report"
    run(f"publish --messages @repo_messages.parquet {topic_args}")
    count_before_resend = read("topic").count()
    run(f"resend {topic_args}")
    assert read("topic").count() > count_before_resend


def test_training_from_connector_records_run_history(spark, run, read, tmp_path):
    read("stored_issues.parquet").drop("row_id").write.orc(str(tmp_path / "database"))
    # A format's class name is not one of the known file formats, so it is treated as a connector.
    store_args = (
        "--issues @database --format org.apache.spark.sql.execution.datasources.orc"
    )
    run(f"train {store_args} --models @models --report @report --max-terms 20")
    assert "finished" in run(
        f"retrain {store_args} --models @models --report @report --max-terms 20"
    )
    assert values(read("report/runs"), "run_no", "model_version") == [(1, 1), (2, 2)]


def test_predict_defaults_to_python_and_rejects_unsupported_language(capsys):
    argv = "predict --title a --body b --models m".split()
    assert cli.build_parser().parse_args(argv).language == "Python"
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([*argv, "--language", "angular"])
    assert "invalid choice" in capsys.readouterr().err


def test_store_maintenance_commands(run, read):
    run(f"load-catalog {EXPORT_ARGS} {STORE_ARGS}")
    run(
        f"crawl-to-issues {PAGES_ARGS} --state @state --issues @issues --quarantine @files"
    )
    run("deduplicate --issues @issues")
    run(
        "upsert --messages @repo_messages.parquet --issues @issues --quarantine @nameless"
    )
    assert "kept" in run("backfill --issues @issues")
    assert "00000001.replace" in run("compact --table @issues")
    for key in ("issue_id", "row_id"):
        ids = values(read("issues"), key)
        assert None not in ids and len(set(ids)) == len(ids)


def test_model_lifecycle_commands(run, read):
    landing_args = "--landing @landing_files.parquet --landing-is-table --year 2025 --ledger @ledger"
    request_args = "--requests @scoring_requests.parquet"
    run(
        f"refresh {landing_args} {STORE_ARGS} --summarizer leading-words --models @models {request_args}"
    )
    run("refit --issues @stored_issues.parquet --models @models")
    run("set-stage --models @models --version 2 --stage Archived")
    run("compare-versions --issues @issues --models @models --output @versions")
    assert values(read("versions"), "model_version") == [1, 2]
    run(f"score {request_args} --models @models --output @answers")
    assert read("answers").count() == len(make_edge_case_tables()["scoring_requests"])
    run(f"score-backlog {EXPORT_ARGS} --models @models --target @backlog")
    assert read("backlog").count() > 0


def test_experiment_commands(run, read):
    issues_args = "--issues @stored_issues.parquet"
    run(f"cross-validate {issues_args} --report @report")
    run(f"backtest {issues_args} --cutoff 2023-01-01 --report @report")
    assert read("report/folds").count() == 5 and read("report/accuracy").count() == 1
    assert "is_best" in run(f"tune {issues_args} --cutoff 2023-01-01 --models @models")
    assert "terms" in run(f"compare-features {issues_args} --cutoff 2023-01-01")
    assert "Ruby" in run(
        f"train-per-language {issues_args} --cutoff 2023-01-01 --target @languages"
    )
    run(f"regress {issues_args} --cutoff 2023-01-01 --report @report")
    assert read("report/error").first().rmse > 0


@pytest.mark.parametrize(
    "line",
    [
        "stream-files --landing @landing_files.parquet --landing-is-table"
        " --issues @out --quarantine @no",
        "stream-topic --topic @topic_records.parquet --issues @out --quarantine @no",
        "stream-intake --topic @topic_records.parquet --target @out",
        "stream-counts --issues @stored_issues.parquet --target @out",
        "stream-upsert --messages @repo_messages.parquet --target @out --quarantine @no",
        "stream-scores --requests @scoring_requests.parquet --models @saved_models.parquet"
        " --target @out --quarantine @no",
    ],
    ids=lambda line: line.split()[0],
)
def test_streaming_commands_write_output(run, read, line):
    run(f"{line} --checkpoint @checkpoint --max-per-batch 1")
    assert read("out").count() > 0


def test_collect_catalog_requires_min_and_max_date(run, read, capsys):
    line = f"collect-catalog {EXPORT_ARGS} --topic @topic --report @report"
    with pytest.raises(SystemExit, match="2"):
        run(line)
    stderr = capsys.readouterr().err
    assert "usage:" in stderr and "required: --min-date, --max-date" in stderr
    run(f"{line} --min-date 2020-01-01 --max-date 2022-12-31")
    assert read("topic").count() > 0


def test_predict_exits_with_error_without_production_model(run):
    with pytest.raises(SystemExit, match="No model is in Production"):
        run("predict --title a --body b --models @nowhere")


def test_named_query_can_be_listed_run_and_saved(run, read):
    assert "The number of stored rows." in run("queries")
    assert "issue_count" in run("query --name issue_count --data @ --output @count")
    assert values(read("count"), "issue_count") == [
        len(make_edge_case_tables()["stored_issues"])
    ]
    assert "issue_count" in run("show --table @count")
