"""Fitted linear models. Each stores its vocabulary and scores batch or streaming data directly."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from issueclock.functions.durations import CLASSES
from issueclock.functions.scores import PROBABILITY_COLUMNS
from issueclock.ml.features import FeatureSpace
from issueclock.ml.sparse import SparseBatch, to_struct_array
from issueclock.operators.costly import with_column_once

# Intercept for a class absent from the training data: finite, but gives a probability of exactly 0.
UNSEEN_CLASS_INTERCEPT = -1e9


@dataclass(frozen=True, eq=False)
class LinearModel:
    """``weights`` has one row per feature and, like ``intercepts``, one column per output."""

    WEIGHT_COLUMNS: ClassVar[tuple[str, ...]]

    space: FeatureSpace
    weights: np.ndarray
    intercepts: np.ndarray

    def to_rows(self) -> pa.Table:
        """Return one row of ``kind, feature, idf`` and weights per feature, plus an intercept row."""
        matrix = np.vstack([self.weights, self.intercepts])
        columns = {
            "kind": [*self.space.kinds, "intercept"],
            "feature": [*self.space.names, ""],
            "idf": [*self.space.idf, *[1.0] * (len(self.space.languages) + 1)],
            **dict(zip(self.WEIGHT_COLUMNS, matrix.T, strict=True)),
        }
        return pa.table(columns).sort_by(
            [("kind", "ascending"), ("feature", "ascending")]
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return ``to_rows()`` as a single-partition DataFrame; the vocabulary bounds its size."""
        return spark.createDataFrame(self.to_rows()).coalesce(1)

    @classmethod
    def from_rows(cls, table: pa.Table) -> Self:
        pdf = table.sort_by("feature").to_pandas()
        terms, languages, intercepts = (
            pdf[pdf["kind"] == kind] for kind in ("term", "language", "intercept")
        )
        weight_cols = list(cls.WEIGHT_COLUMNS)
        return cls(
            FeatureSpace(
                tuple(terms["feature"]),
                tuple(terms["idf"]),
                tuple(languages["feature"]),
            ),
            np.vstack([terms[weight_cols], languages[weight_cols]]),
            intercepts[weight_cols].to_numpy().sum(axis=0),
        )


class DurationClassifier(LinearModel):
    """Multinomial logistic regression over the five duration classes."""

    WEIGHT_COLUMNS = tuple(f"w{label}" for label in CLASSES)

    @property
    def trained_classes(self) -> list[int]:
        return np.array(CLASSES)[self.intercepts > UNSEEN_CLASS_INTERCEPT].tolist()

    def prediction(self) -> Column:
        """Return a struct of ``predicted_class`` and ``p1`` to ``p5``. Ties go to the lowest class."""
        weights = self.weights
        intercepts = self.intercepts

        def predict_batch(batch: SparseBatch) -> pa.Array:
            logits = batch.dot(weights) + intercepts
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            probs = (
                exp_logits
                / exp_logits.sum(axis=1, keepdims=True)
                * (intercepts > UNSEEN_CLASS_INTERCEPT)
            )
            return to_struct_array(
                predicted_class=np.array(CLASSES, np.int32)[probs.argmax(axis=1)],
                **dict(zip(PROBABILITY_COLUMNS, probs.T, strict=True)),
            )

        fields = ", ".join(f"{name} double" for name in PROBABILITY_COLUMNS)
        return self.space.column(predict_batch, f"predicted_class int, {fields}")

    def answers_under(self, languages: Sequence[str]) -> Column:
        """Return a document's what-if ``predicted_class`` and ``probability`` per ``language``.

        A language only adds its weights to the logits, so the text is scored once and reused.
        """
        num_terms = len(self.space.terms)
        one_hot = np.array(
            [
                [name == model_language for model_language in self.space.languages]
                for name in languages
            ]
        )
        weights = self.weights[:num_terms]
        offsets = one_hot @ self.weights[num_terms:] + self.intercepts

        def predict_batch(batch: SparseBatch) -> pa.Array:
            logits = (batch.dot(weights)[:, None] + offsets).reshape(-1, len(CLASSES))
            predictions = to_struct_array(
                language=pa.array(list(languages) * batch.height, pa.string()),
                predicted_class=np.array(CLASSES, np.int32)[logits.argmax(axis=1)],
                probability=1
                / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1),
            )
            return pa.ListArray.from_arrays(
                range(0, len(predictions) + 1, len(languages)), predictions
            )

        prediction_schema = "language string, predicted_class int, probability double"
        return self.space.terms_only().column(
            predict_batch, f"array<struct<{prediction_schema}>>"
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Replace each document's tokens with its prediction columns."""
        scored_df = with_column_once(documents, "prediction", self.prediction())
        return scored_df.select("*", "prediction.*").drop("tokens", "prediction")


class DurationRegressor(LinearModel):
    """Ridge regression on ``log1p`` of the duration in days."""

    WEIGHT_COLUMNS = ("weight",)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Replace each document's tokens with its ``predicted_log_days``."""
        weights = self.weights
        intercepts = self.intercepts

        def predict_batch(batch: SparseBatch) -> pa.Array:
            return pa.array((batch.dot(weights) + intercepts)[:, 0])

        prediction = self.space.column(predict_batch, "double")
        return documents.withColumn("predicted_log_days", prediction).drop("tokens")
