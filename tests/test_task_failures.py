"""Verify that jobs produce the same results when Spark tasks fail mid-execution and are retried."""

import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext

from issueclock.functions.paths import DEFAULT_TOPIC, landing_prefix
from issueclock.jobs import maintenance
from issueclock.jobs.ingest import FileLoader
from issueclock.ml.split import stratified_split
from issueclock.operators.statistics import sample_scatter_points
from issueclock.session import build_session
from issueclock.sources.dataset import issues_table
from issueclock.sources.landing import LandingFolder
from issueclock.sources.tables import Table
from tests.support import NOON, create_df, message_json, values

ISSUE_COUNT = 600


def inject_task_failure(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def run_with_task_failures(base_dir):
    spark = build_session("local[4, 2]", {"spark.sql.shuffle.partitions": "4"})
    spark.sparkContext.setLogLevel("OFF")
    payloads = [(NOON, message_json(issue_id)) for issue_id in range(ISSUE_COUNT)] * 2
    landing = LandingFolder(spark, f"{base_dir}/landing")
    landing.land(
        inject_task_failure(
            create_df(spark, "produced_at timestamp, payload string", payloads)
        ),
        "all",
    )

    issues = issues_table(spark, f"{base_dir}/issues")
    files_df = landing.opened(landing.json_files(landing_prefix(DEFAULT_TOPIC)))
    FileLoader(issues, Table(spark, f"{base_dir}/bad")).load(
        inject_task_failure(files_df), "all"
    )
    assert len(set(values(issues.read(), "row_id"))) == 2 * ISSUE_COUNT

    deduped_df = maintenance.deduplicate_issues(
        inject_task_failure(issues.read()), issues
    )
    assert values(deduped_df, "issue_id", "copies") == [
        (issue_id, 2) for issue_id in range(ISSUE_COUNT)
    ]
    for sampler in (stratified_split, sample_scatter_points):
        assert sorted(sampler(inject_task_failure(deduped_df)).collect()) == sorted(
            sampler(deduped_df).collect()
        )


def test_task_retries_do_not_drop_or_duplicate_rows(tmp_path):
    # Run in a subprocess because the shared SparkSession does not retry tasks.
    command = [sys.executable, "-m", __name__, str(tmp_path)]
    repo_root = Path(__file__).parents[1]
    result = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-3000:]


if __name__ == "__main__":
    run_with_task_failures(sys.argv[1])
