"""Model inspection: evaluation, comparison, feature importance and vocabulary coverage."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    when,
)

from issueclock.functions.durations import CLASSES
from issueclock.functions.scores import cross_entropy
from issueclock.ml.features import FeatureSpace
from issueclock.ml.models import DurationClassifier
from issueclock.ml.sparse import SparseBatch, to_struct_array

TERMS_PER_CLASS = 20
REASONS_PER_PREDICTION = 3


def evaluate(
    documents: DataFrame, models: Mapping[int | str, DurationClassifier]
) -> DataFrame:
    """Compute ``row_count``, ``accuracy`` and ``log_loss`` per ``model`` on labelled documents.

    All models are scored in a single pass over the text. The metrics are null if there are no
    documents or if the model had no training data.
    """
    model_names = lit(list(models))
    predictions = array(*[model.prediction() for model in models.values()])
    model_predictions = explode(map_from_arrays(model_names, predictions)).alias(
        "model", "prediction"
    )
    # A placeholder row per model keeps it in the result when there are no documents.
    placeholders_df = documents.sparkSession.tvf.explode(model_names).toDF("model")
    is_trained = col("model").isin(
        [name for name, model in models.items() if model.trained_classes]
    )
    is_correct = expr("DOUBLE(predicted_class = duration_class)")
    return (
        documents.select("duration_class", model_predictions)
        .select("model", "duration_class", "prediction.*")
        .select(
            "model",
            is_correct.alias("hit"),
            cross_entropy("duration_class").alias("loss"),
        )
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("model")
        .agg(
            count("hit").alias("row_count"),
            when(is_trained, avg("hit")).alias("accuracy"),
            when(is_trained, avg("loss")).alias("log_loss"),
        )
    )


def compare_predictions(
    documents: DataFrame,
    current_model: DurationClassifier,
    candidates: Mapping[int, DurationClassifier],
) -> DataFrame:
    """Count documents by current and new predicted class for each candidate model version."""
    current_class, *new_classes = [
        model.prediction()["predicted_class"]
        for model in (current_model, *candidates.values())
    ]
    versions = lit(list(candidates)).cast("array<bigint>")
    predictions = explode(map_from_arrays(versions, array(*new_classes)))
    return (
        documents.select(
            current_class.alias("current_class"),
            predictions.alias("model_version", "new_class"),
        )
        .groupBy("model_version", "current_class", "new_class")
        .agg(expr("count(*) AS requests"))
    )


def reasons(
    documents: DataFrame,
    model: DurationClassifier,
    key_col: str,
    limit: int = REASONS_PER_PREDICTION,
) -> DataFrame:
    """Return the top contributing features for each document's prediction, ranked by ``place``.

    A feature's ``contribution`` is what it adds to the predicted class's score relative to the mean
    over all classes. Features with a zero or negative contribution are omitted.
    """
    kinds = model.space.kinds
    names = model.space.names
    weights = model.weights
    intercepts = model.intercepts

    def compute_contributions(batch: SparseBatch) -> pa.Array:
        class_index = (batch.dot(weights) + intercepts).argmax(axis=1)[batch.rows]
        centered_weights = (
            weights[batch.columns, class_index] - weights.mean(axis=1)[batch.columns]
        )
        entries = to_struct_array(
            against=-batch.values * centered_weights,
            kind=pa.array(kinds, pa.string()).take(batch.columns),
            feature=pa.array(names, pa.string()).take(batch.columns),
            predicted_class=np.array(CLASSES, np.int32)[class_index],
        )
        return batch.per_row(entries)

    entry_schema = "against double, kind string, feature string, predicted_class int"
    contributions = model.space.column(
        compute_contributions, f"array<struct<{entry_schema}>>"
    )
    top_contributions = F.slice(sort_array(contributions), 1, limit)
    return (
        documents.select(
            key_col, posexplode(top_contributions).alias("index", "reason")
        )
        .filter("reason.against < 0")
        .selectExpr(
            key_col,
            "reason.predicted_class",
            "index + 1 AS place",
            "reason.kind",
            "reason.feature",
            "-reason.against AS contribution",
        )
    )


def coefficients(spark: SparkSession, model: DurationClassifier) -> DataFrame:
    """Return one row per trained class and feature, including the intercept."""
    weight_cols = ", ".join(model.WEIGHT_COLUMNS)
    return (
        model.to_frame(spark)
        .selectExpr(
            "kind",
            "feature",
            f"posexplode(array({weight_cols})) AS (index, coefficient)",
        )
        .selectExpr("index + 1 AS duration_class", "kind", "feature", "coefficient")
        .filter(col("duration_class").isin(model.trained_classes))
    )


def marking_terms(
    documents: DataFrame, space: FeatureSpace, limit: int = TERMS_PER_CLASS
) -> DataFrame:
    """Return each class's top terms, ranked by mean weight in the class minus the overall mean.

    The windows run over sums per class and term, so their size is bounded by the vocabulary.
    """
    class_counts_df = documents.groupBy("duration_class").count()
    # Round so that floating-point error, which depends on summation order, does not break ties.
    window_spec = "PARTITION BY duration_class ORDER BY round(class_mean - overall_mean, 13) DESC, term"
    return (
        documents.select("duration_class", inline(space.terms_only().entries()))
        .groupBy("duration_class", col("feature").alias("term"))
        .agg(expr("sum(value) AS weight"))
        .join(
            class_counts_df.selectExpr("*", "sum(count) OVER () AS total"),
            "duration_class",
        )
        .selectExpr(
            "duration_class",
            "term",
            "weight / count AS class_mean",
            "sum(weight) OVER (PARTITION BY term) / total AS overall_mean",
        )
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
        .filter(f"place <= {limit}")
        .select("duration_class", "term", "place", "class_mean", "overall_mean")
    )


def vocabulary_coverage(
    documents: DataFrame, space: FeatureSpace, by: str
) -> DataFrame:
    """Count each group's out-of-vocabulary tokens and its documents with no known tokens."""
    known_term_remover = StopWordsRemover(
        inputCol="tokens",
        outputCol="unknown",
        stopWords=list(space.terms),
        caseSensitive=True,
    )
    # Document-level counts use only each document's first exploded row, so they can be computed in
    # the same scan as the distinct unknown tokens.
    explode_unknown = "posexplode_outer(array_distinct(unknown)) AS (at, token)"
    return (
        known_term_remover.transform(documents)
        .selectExpr(by, "unknown", "size(tokens) AS length", "size(unknown) AS misses")
        .selectExpr(by, "length", "misses", explode_unknown)
        .withColumn("leads", expr("at IS NULL OR at = 0"))
        .groupBy(by)
        .agg(
            expr("count_if(leads) AS requests"),
            expr("sum(IF(leads, length, 0)) AS tokens"),
            expr("sum(IF(leads, misses, 0)) AS unknown_tokens"),
            expr("count(DISTINCT token) AS distinct_unknown"),
            expr("count_if(leads AND misses = length) AS blind_requests"),
        )
        .selectExpr("*", "try_divide(tokens - unknown_tokens, tokens) AS coverage")
    )
