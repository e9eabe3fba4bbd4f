"""Training examples preconditioned so that Spark ML's solvers converge quickly."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from issueclock.ml.features import FeatureSpace
from issueclock.ml.sparse import SparseBatch
from issueclock.session import cached

# A column is low-norm if its centered L2 norm is below both this value and half the median norm.
LOW_NORM_THRESHOLD = 0.3

# With fewer rows, the overhead of launching a task per solver iteration outweighs the computation.
MIN_ROWS_PER_TASK = 7000

# Partition summaries are merged across this many salt buckets rather than in a single task.
SUMMARY_SALT_BUCKETS = 64


class FeatureRotation:
    """A change of basis that rotates each low-norm feature 45 degrees towards a typical one.

    Spark's solvers scale all columns to unit variance. For a term that occurs only in one very long
    text, this inflates the penalty by a factor of thousands, and fitting takes hundreds of
    iterations instead of dozens. The rotation preserves both the scores and the penalty, so the
    optimum is unchanged. Large tables have no low-norm columns and are not rotated.
    """

    def __init__(self, norms: np.ndarray):
        nonzero = np.flatnonzero(norms)
        lower, upper = np.split(
            nonzero[np.argsort(norms[nonzero], kind="stable")], [len(nonzero) // 2]
        )
        low_norm = lower[
            norms[lower] < np.min(norms[upper] / 2, initial=LOW_NORM_THRESHOLD)
        ]
        typical_norm = upper[: len(low_norm)][::-1]

        self.is_needed = len(low_norm) > 0
        self._partner = np.arange(len(norms))
        self._partner[low_norm], self._partner[typical_norm] = typical_norm, low_norm
        self._kept = np.ones(len(norms))
        self._kept[low_norm], self._kept[typical_norm] = -np.sqrt(0.5), np.sqrt(0.5)
        self._given = np.sqrt(1 - self._kept**2)

    def vector(self, space: FeatureSpace) -> Column:
        """Return each document's feature vector in the rotated basis."""
        paired_index = self._partner
        diagonal = self._kept
        off_diagonal = self._given

        def rotate_batch(batch: SparseBatch) -> pa.Array:
            rows = batch.rows
            columns = batch.columns
            values = batch.values
            is_rotated = off_diagonal[columns] > 0
            return SparseBatch(
                batch.height,
                batch.width,
                np.concatenate([rows, rows[is_rotated]]),
                np.concatenate([columns, paired_index[columns][is_rotated]]),
                np.concatenate(
                    [
                        values * diagonal[columns],
                        (values * off_diagonal[columns])[is_rotated],
                    ]
                ),
            ).vectors()

        return space.column(rotate_batch, VectorUDT())

    def undo(self, weights: np.ndarray) -> np.ndarray:
        """Map weights fitted in the rotated basis back to the original features."""
        return (
            self._kept[:, None] * weights
            + self._given[:, None] * weights[self._partner]
        )


@dataclass(frozen=True)
class Examples:
    """Cached ``rows`` of ``target``, ``weight`` and ``features``; ``count`` is the total weight."""

    rows: DataFrame
    count: int
    space: FeatureSpace
    rotation: FeatureRotation


@contextmanager
def prepared_examples(
    documents: DataFrame, space: FeatureSpace, target: str, weight: str = "1"
) -> Iterator[Examples]:
    """Vectorize and cache documents for one or more fits.

    ``target`` and ``weight`` are SQL expressions.
    """

    def with_features(vector: Column) -> DataFrame:
        return documents.withColumn("features", vector).selectExpr(
            f"{target} AS target", f"DOUBLE({weight}) AS weight", "features"
        )

    with ExitStack() as cache_stack:
        examples_df = cache_stack.enter_context(cached(with_features(space.vector())))
        total_weight, norms = _compute_feature_stats(examples_df, space.width)
        rotation = FeatureRotation(norms)
        if rotation.is_needed:
            cache_stack.close()
            examples_df = cache_stack.enter_context(
                cached(with_features(rotation.vector(space)))
            )
        yield Examples(
            examples_df.coalesce(total_weight // MIN_ROWS_PER_TASK + 1),
            total_weight,
            space,
            rotation,
        )


def _compute_feature_stats(
    examples_df: DataFrame, num_features: int
) -> tuple[int, np.ndarray]:
    """Return the total weight and the L2 norm of each mean-centered feature column."""
    if not num_features:
        return int(examples_df.agg(F.sum("weight")).first()[0] or 0), np.zeros(0)
    summary = Summarizer.metrics("sum", "normL2").summary(
        col("features"), col("weight")
    )
    buckets = examples_df.withColumn(
        "lane", spark_partition_id() % SUMMARY_SALT_BUCKETS
    ).groupBy("lane")
    total_weight = 0
    sums = np.zeros(num_features)
    sum_squares = np.zeros(num_features)
    for _, bucket_weight, stats in buckets.agg(F.sum("weight"), summary).collect():
        total_weight += int(bucket_weight)
        sums += stats["sum"].toArray()
        sum_squares += stats["normL2"].toArray() ** 2
    return total_weight, np.sqrt(
        np.maximum(sum_squares - sums**2 / max(total_weight, 1), 0)
    )
