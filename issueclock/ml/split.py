"""Split issues into training and evaluation sets.

Assignments are deterministic functions of row values, so they are stable across repartitioning and
recomputation of lost partitions.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, shiftright, when, xxhash64

SEED = 42
TEST_SHARE = Fraction(1, 5)
FOLDS = 5

_HASH_BITS = 64
_BITS_PER_PASS = 12


def train_quotas(
    class_sizes: Mapping[int, int], test_share: Fraction = TEST_SHARE
) -> dict:
    """Allocate training rows per class by largest remainder, breaking ties by lowest label."""
    total = sum(class_sizes.values())
    train_size = total - math.ceil(total * test_share)
    quotas = {label: train_size * size // total for label, size in class_sizes.items()}
    ranked = sorted(
        quotas, key=lambda label: (-(train_size * class_sizes[label] % total), label)
    )
    for label in ranked[: train_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    labelled: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') with exact sizes, stratified by duration class.

    Each row's unique ``row_id`` is hashed, and the lowest hashes in each class go to training.
    Per-class thresholds are computed first, so assigning rows needs no sort or shuffle.
    """
    row_hash = xxhash64(lit(seed), "row_id")
    thresholds = _find_test_thresholds(
        labelled.select("duration_class", row_hash.alias("draw")), test_share
    )
    is_test = row_hash >= _lookup_by_class(thresholds)
    return labelled.withColumn("split", when(is_test, "test").otherwise("train"))


def _find_test_thresholds(hashes: DataFrame, test_share: Fraction) -> dict[int, int]:
    """Find each class's hash threshold by iteratively refining the histogram bucket containing it.

    Each pass reads two columns and returns at most 4,096 counts per class. Four passes are usually
    enough for a trillion rows.
    """
    shift = _HASH_BITS - _BITS_PER_PASS
    histograms = _histograms(hashes, shift)
    class_sizes = {label: sum(counts.values()) for label, counts in histograms.items()}
    remaining_quotas = train_quotas(class_sizes, test_share)
    thresholds = {}
    while True:
        boundary_buckets = {}
        for label, counts in histograms.items():
            for bucket, count in sorted(counts.items()):
                if count > remaining_quotas[label]:
                    thresholds[label] = bucket << shift
                    if remaining_quotas[label]:
                        boundary_buckets[label] = bucket
                    break
                remaining_quotas[label] -= count
        if not boundary_buckets:
            return thresholds
        if shift == 0:
            raise ValueError("An exact split needs a unique row_id on every row")
        candidates = hashes.filter(
            shiftright("draw", shift) == _lookup_by_class(boundary_buckets)
        )
        shift = max(shift - _BITS_PER_PASS, 0)
        histograms = _histograms(candidates, shift)


def _histograms(hashes: DataFrame, shift: int) -> dict[int, dict[int, int]]:
    counts = (
        hashes.groupBy("duration_class", shiftright("draw", shift)).count().toArrow()
    )
    histograms = defaultdict(dict)
    for label, bucket, count in zip(*counts.to_pydict().values(), strict=True):
        histograms[label][bucket] = count
    return histograms


def _lookup_by_class(values: Mapping[int, int]) -> Column:
    """Map each row's class to its entry in ``values``, or null if there is none."""
    cases = " ".join(f"WHEN {label} THEN {value}L" for label, value in values.items())
    return expr(f"CASE duration_class {cases} END" if cases else "BIGINT(NULL)")


def class_balance(split_df: DataFrame) -> DataFrame:
    """Return each class's row count and percentage in the 'train', 'test' and 'full' sets."""
    return (
        split_df.groupBy("split", "duration_class")
        .count()
        .selectExpr("explode(array('full', split)) AS split", "duration_class", "count")
        .groupBy("split", "duration_class")
        .agg(expr("sum(count) AS issue_count"))
        .selectExpr(
            "*",
            "100 * issue_count / sum(issue_count) OVER (PARTITION BY split) AS percentage",
        )
    )


def fold_number(num_folds: int = FOLDS, seed: int = SEED) -> Column:
    """Return each row's 1-based fold. Duplicates of an issue share a fold to prevent leakage."""
    fallback_key = expr("IF(issue_id IS NULL, concat('row ', row_id), NULL)")
    return (
        pmod(xxhash64(lit(seed), "issue_id", fallback_key), lit(num_folds)) + 1
    ).cast("int")


def split_by_date(issues: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into issues opened and closed before ``cutoff`` and issues opened on or after it.

    Issues still open at the cutoff are excluded because their outcome was not yet known.
    """
    created = col("created_at")
    closed = col("closed_at")
    return issues.filter((created < cutoff) & (closed < cutoff)), issues.filter(
        created >= cutoff
    )
