"""Classifier metrics for any number of runs at once.

Every function takes *scores*: rows of ``run_name``, ``true_class`` and the probabilities ``p1`` to
``p5``. Rows whose ``true_class`` is not one of the five classes are ignored.
"""

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr

from issueclock.functions.durations import CLASSES, is_valid_class
from issueclock.functions.scores import (
    cross_entropy,
    most_probable_class,
    top_probability,
)
from issueclock.operators import skew

# Each class's scores are summarised by this many quantiles, each with a rank error of at most
# 1 / accuracy. The AUC error is therefore at most 1/400 + 2/2000 = 0.0035.
AUC_QUANTILES = 400
AUC_SKETCH_ACCURACY = 2000

CALIBRATION_BINS = 10

_METRIC_NAMES = ("precision", "recall", "f1")
_COUNT_COLUMNS = tuple(f"n{label}" for label in CLASSES)


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Return all 25 confusion matrix cells per run, with each cell's share of its true class."""
    cells_sql = ", ".join(
        f"named_struct('true_class', {actual}, 'predicted_class', {predicted}, 'row_count', "
        f"count_if(true_class = {actual} AND predicted_class = {predicted}), "
        f"'support', count_if(true_class = {actual}))"
        for actual in CLASSES
        for predicted in CLASSES
    )
    return (
        _predictions(scores)
        .groupBy("run_name")
        .agg(expr(f"array({cells_sql}) AS cells"))
        .selectExpr("run_name", "inline(cells)")
        .selectExpr("*", f"{_safe_divide('row_count', 'support')} AS share_of_true")
        .drop("support")
    )


def classification_report(scores: DataFrame) -> DataFrame:
    """Return per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""

    def build_row_sql(
        entry: str, precision: str, recall: str, f1: str, support: str = "row_count"
    ) -> str:
        return (
            f"named_struct('entry', {entry}, 'precision', {precision}, 'recall', {recall}, "
            f"'f1', {f1}, 'support', {support})"
        )

    class_rows = expr(
        f"collect_list({build_row_sql('STRING(label)', *_METRIC_NAMES, 'support')}) AS lines"
    )
    summary_rows = [
        build_row_sql("'accuracy'", "NULL", "NULL", "accuracy"),
        build_row_sql("'macro avg'", *[f"macro_{metric}" for metric in _METRIC_NAMES]),
        build_row_sql(
            "'weighted avg'", *[f"weighted_{metric}" for metric in _METRIC_NAMES]
        ),
    ]
    return _per_run_metrics(scores, class_rows).selectExpr(
        "run_name", f"inline(concat(lines, array({', '.join(summary_rows)})))"
    )


def run_metrics(scores: DataFrame) -> DataFrame:
    """Compute each run's accuracy, support-weighted precision, recall and F1, and log loss."""
    weighted_cols = [f"weighted_{metric}" for metric in _METRIC_NAMES]
    return _per_run_metrics(scores).select(
        "run_name", "row_count", "accuracy", *weighted_cols, "log_loss"
    )


def calibration(scores: DataFrame, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Bin each run's predictions by confidence and compute the accuracy of each bin."""
    return (
        _predictions(scores)
        .withColumn("confidence", top_probability())
        .groupBy(
            "run_name", expr(f"least(INT(confidence * {bins}), {bins - 1}) AS bin")
        )
        .agg(
            expr("count(*) AS row_count"),
            expr("avg(confidence) AS mean_confidence"),
            expr("avg(DOUBLE(predicted_class = true_class)) AS accuracy"),
        )
    )


def roc_auc(scores: DataFrame) -> DataFrame:
    """Compute exact one-vs-one AUC per run (Hand and Till, 2001), weighting class pairs by size.

    To avoid a pairwise join, rows are counted per distinct score. Running totals over score buckets
    then give the number of rows of each class below every score.
    """
    stack_args = ", ".join(f"{label}, p{label}" for label in CLASSES)
    unpivoted = scores.filter(is_valid_class("true_class")).selectExpr(
        "run_name",
        "true_class",
        "1 AS n",
        f"stack({len(CLASSES)}, {stack_args}) AS (scored, score)",
    )
    return _weighted_auc(
        skew.with_quantile_buckets(_score_counts(unpivoted), "score", like=unpivoted)
    )


def approximate_roc_auc(scores: DataFrame) -> DataFrame:
    """Approximate ``roc_auc`` in a single pass, to within 0.0035 for any score distribution.

    The scores of each true class are replaced by evenly spaced, equally weighted quantiles.
    """
    probabilities = ", ".join(
        f"{(i + 0.5) / AUC_QUANTILES}D" for i in range(AUC_QUANTILES)
    )
    sketches = [
        expr(
            f"percentile_approx(p{label}, array({probabilities}), {AUC_SKETCH_ACCURACY}) AS p{label}"
        )
        for label in CLASSES
    ]
    stack_args = ", ".join(f"{label}, p{label}" for label in CLASSES)
    score_quantiles = (
        scores.filter(is_valid_class("true_class"))
        .groupBy("run_name", "true_class")
        .agg(expr("count(*) AS n"), *sketches)
        .selectExpr(
            "run_name",
            "true_class",
            "n",
            f"stack({len(CLASSES)}, {stack_args}) AS (scored, scores)",
        )
        .selectExpr("run_name", "true_class", "n", "scored", "explode(scores) AS score")
    )
    # Each quantile is weighted by its class's full count, so all counts scale by the same factor.
    return _weighted_auc(_score_counts(score_quantiles)).selectExpr(
        "run_name", f"row_count DIV {AUC_QUANTILES} AS row_count", "roc_auc"
    )


def _predictions(scores: DataFrame) -> DataFrame:
    return scores.filter(is_valid_class("true_class")).withColumn(
        "predicted_class", most_probable_class()
    )


def _per_class_metrics(scores: DataFrame) -> DataFrame:
    """Compute metrics for each true or predicted class in a run, with one shuffle of counts."""
    class_counts_sql = ", ".join(
        f"named_struct('label', {label}, 'support', count_if(true_class = {label}), "
        f"'predicted', count_if(predicted_class = {label}), "
        f"'correct', count_if(true_class = {label} AND predicted_class = {label}))"
        for label in CLASSES
    )
    return (
        _predictions(scores)
        .groupBy("run_name")
        .agg(
            expr(f"array({class_counts_sql}) AS classes"),
            avg(cross_entropy()).alias("log_loss"),
        )
        .selectExpr("run_name", "log_loss", "inline(classes)")
        .filter("support + predicted > 0")
        .selectExpr(
            "*",
            f"{_safe_divide('correct', 'predicted')} AS precision",
            f"{_safe_divide('correct', 'support')} AS recall",
            "2 * correct / (support + predicted) AS f1",
        )
    )


def _per_run_metrics(scores: DataFrame, *extra_aggs: Column) -> DataFrame:
    return (
        _per_class_metrics(scores)
        .groupBy("run_name")
        .agg(
            expr("sum(support) AS row_count"),
            expr("sum(correct) / sum(support) AS accuracy"),
            expr("max(log_loss) AS log_loss"),
            *[expr(f"avg({m}) AS macro_{m}") for m in _METRIC_NAMES],
            *[
                expr(f"sum({m} * support) / sum(support) AS weighted_{m}")
                for m in _METRIC_NAMES
            ],
            *extra_aggs,
        )
    )


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"IF({denominator} = 0, 0, {numerator} / {denominator})"


def _score_counts(unpivoted: DataFrame) -> DataFrame:
    """Count the rows of each true class per run, ``scored`` class and distinct ``score``."""
    counts = [
        expr(f"sum(IF(true_class = {label}, n, 0)) AS n{label}") for label in CLASSES
    ]
    return unpivoted.groupBy("run_name", "scored", "score").agg(*counts)


def _weighted_auc(score_counts: DataFrame) -> DataFrame:
    """Compute each run's AUC as a size-weighted mean over class pairs.

    The AUC of a class pair is the fraction of its row pairs that are ranked correctly.
    """
    class_size_exprs = [f"sum(IF(scored = {a}, n{a}, 0)) AS n{a}" for a in CLASSES]
    u_statistic_exprs = [
        f"sum(IF(scored = {a}, n{a} * (n{b}_before + n{b} / 2), 0)) AS wins_{a}_{b}"
        for a, b in permutations(CLASSES, 2)
    ]
    class_pairs_sql = ", ".join(
        f"named_struct('size', n{a} + n{b}, "
        f"'area', try_divide(wins_{a}_{b} + wins_{b}_{a}, 2D * n{a} * n{b}))"
        for a, b in combinations(CLASSES, 2)
    )
    return (
        skew.running_totals(
            score_counts, ["run_name", "scored"], "score", _COUNT_COLUMNS
        )
        .groupBy("run_name")
        .agg(*map(expr, class_size_exprs + u_statistic_exprs))
        .selectExpr(
            "run_name",
            f"{' + '.join(_COUNT_COLUMNS)} AS row_count",
            f"inline(array({class_pairs_sql}))",
        )
        .groupBy("run_name", "row_count")
        .agg(
            expr("INT(count(area)) AS class_pairs"),
            expr("sum(area * size) / sum(IF(area IS NULL, NULL, size)) AS roc_auc"),
        )
    )
