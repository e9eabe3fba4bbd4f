import math
import random
from itertools import combinations
from statistics import fmean

import pytest

from issueclock import schemas
from issueclock.operators import metrics
from issueclock.plans import evaluation, evaluation_sql
from tests.odd_tables import make_edge_case_tables
from tests.support import collect_dicts, create_df, run_sql, write_tables


def scores(spark, rows):
    return create_df(
        spark, schemas.RUN_SCORES, [(n, "run", *row) for n, row in enumerate(rows)]
    )


def test_classification_report_matches_expected_values(spark):
    label_pairs = zip([1, 1, 2, 2, 3], [1, 2, 2, 2, 1], strict=True)
    rows = [
        (label, *[float(k == predicted) for k in range(1, 6)])
        for label, predicted in label_pairs
    ]
    report_df = metrics.classification_report(scores(spark, rows))
    assert {row.entry: row[2:] for row in report_df.collect()} == {
        "1": (0.5, 0.5, 0.5, 2),
        "2": pytest.approx((2 / 3, 1, 0.8, 2)),
        "3": (0, 0, 0, 1),
        "accuracy": (None, None, 0.6, 5),
        "macro avg": pytest.approx((7 / 18, 0.5, 13 / 30, 5)),
        "weighted avg": pytest.approx((7 / 15, 0.6, 0.52, 5)),
    }


def test_uniform_probabilities_give_chance_level_metrics(spark):
    uniform_df = scores(spark, [(label, *[0.2] * 5) for label in (1, 2, 2, 5)])
    assert metrics.run_metrics(uniform_df).first().log_loss == pytest.approx(
        math.log(5)
    )
    assert metrics.roc_auc(uniform_df).first().roc_auc == 0.5


def test_auc_matches_brute_force_pairwise_comparison(spark):
    rng = random.Random(2)
    rows = [
        (label, *[rng.randint(0, 30 + 10 * (k == label)) / 40 for k in range(1, 6)])
        for label in rng.choices([1, 2, 4, 5], [8, 3, 2, 1], k=300)
    ]
    by_class = {
        label: [row for row in rows if row[0] == label] for label in (1, 2, 4, 5)
    }

    def pairwise_auc(a, b):
        return fmean(
            (x[a] > y[a]) + (x[a] == y[a]) / 2 for x in by_class[a] for y in by_class[b]
        )

    class_pairs = list(combinations(by_class, 2))
    expected = fmean(
        [(pairwise_auc(a, b) + pairwise_auc(b, a)) / 2 for a, b in class_pairs],
        [len(by_class[a]) + len(by_class[b]) for a, b in class_pairs],
    )
    assert metrics.roc_auc(scores(spark, rows)).first()[1:] == (
        300,
        6,
        pytest.approx(expected),
    )


def make_narrow_range_scores():
    """Return a run with all scores within 1e-6 of each other, too close for fixed-width bins."""
    rng = random.Random(4)
    labels = rng.choices([1, 2, 3], k=30_000)

    def sample_scores(label):
        return [0.2 + (rng.random() + (k == label) / 3) / 1e6 for k in range(1, 6)]

    return [
        (n, "crowded", label, *sample_scores(label))
        for n, label in enumerate(labels, 1000)
    ]


@pytest.mark.parametrize("kind", ["generated", "odd", "empty"])
def test_approximate_auc_is_within_error_bound(spark, data_root, tmp_path, kind):
    rows = (
        make_edge_case_tables()["run_scores"] + make_narrow_range_scores()
        if kind == "odd"
        else []
    )
    data_dir = write_tables(tmp_path, run_scores=rows)
    if kind == "generated":
        data_dir = f"{data_root}/sf0.1"
    auc_table = run_sql(evaluation_sql.MULTICLASS_ROC_AUC, data_dir)
    expected = auc_table.drop_columns("class_pairs").sort_by("run_name").to_pylist()
    estimates = collect_dicts(
        evaluation.approx_roc_auc(spark, data_dir).orderBy("run_name")
    )
    assert estimates == [pytest.approx(row, abs=0.0035) for row in expected]
