"""Test that results are correct after task retries, on workers without the package installed."""

import os
import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext

from issueclock.llm import collection_bwt, repeats
from issueclock.llm.decontamination import drop_contaminated
from issueclock.llm.near_duplicates import drop_near_duplicates
from issueclock.llm.neighbours import find_nearest_neighbours
from issueclock.llm.tokenization import decode, encode
from issueclock.session import SHARED_FOLDER_SETTING, build_session
from tests.llm.support import documents, edited, generate_text
from tests.support import create_df, values


def fail_first_attempt():
    if TaskContext.get().attemptNumber() == 0:
        raise OSError("task lost")


def inject_task_failure(df):
    def fail_once(batches):
        yield from batches
        fail_first_attempt()

    return df.coalesce(1).mapInArrow(fail_once, df.schema)


class FlakyGenerations(collection_bwt.Generations):
    def read(self):
        if self.current == 20:
            fail_first_attempt()
        return super().read()


def run_with_task_failures(work_dir):
    os.chdir(work_dir)
    repeats.Generations = FlakyGenerations
    settings = {
        "spark.sql.shuffle.partitions": "2",
        SHARED_FOLDER_SETTING: f"{work_dir}/shared",
    }
    spark = build_session("local[2, 2]", settings)
    spark.sparkContext.setLogLevel("OFF")

    base = generate_text("base", 200)
    passage = generate_text("passage", 30)
    item = generate_text("item", 20)
    rows = [
        (1, base),
        (2, edited(base, 1, 2)),
        (3, f"({passage})"),
        (4, f"<{passage}>"),
        (5, item),
    ]
    docs_df = inject_task_failure(documents(spark, rows))
    assert values(drop_near_duplicates(docs_df), "doc_id") == [1, 3, 5]
    assert (4, "<>") in values(repeats.remove_repeats(docs_df), "doc_id", "text")
    clean_df = drop_contaminated(
        docs_df, create_df(spark, "item_id long, text string", [(1, item)])
    )
    assert values(decode(encode(clean_df)), "doc_id", "text") == rows[:4]
    vectors_df = inject_task_failure(
        create_df(
            spark, "vec_id long, embedding array<float>", [(1, [1.0]), (2, [3.0])]
        )
    )
    assert values(
        find_nearest_neighbours(vectors_df, vectors_df), "vec_id", "score"
    ) == [(1, 3.0), (2, 3.0)]
    assert not list(Path(work_dir).rglob("transform-*"))


def test_task_retries_do_not_change_results(tmp_path):
    # The shared session does not retry tasks, so run this in a subprocess.
    command = [sys.executable, "-m", __name__, str(tmp_path)]
    repo_root = Path(__file__).parents[2]
    result = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-3000:]


if __name__ == "__main__":
    run_with_task_failures(sys.argv[1])
