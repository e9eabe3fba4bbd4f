"""Model training with Spark ML. Each solver step is one distributed pass over the training data."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, lit, std

from issueclock.functions.durations import CLASSES
from issueclock.ml.examples import Examples, prepared_examples
from issueclock.ml.features import FeatureSpace, fit_feature_space
from issueclock.ml.models import (
    UNSEEN_CLASS_INTERCEPT,
    DurationClassifier,
    DurationRegressor,
)

log = logging.getLogger(__name__)

DEFAULT_C = 1.0
MAX_ITERATIONS = 1000
TOLERANCE = 1e-5


@dataclass(frozen=True)
class Fit:
    """A classifier and its training metrics. ``objective`` is the final loss divided by ``c``."""

    model: DurationClassifier
    row_count: int
    objective: float
    iterations: int = 0
    converged: bool = True


def train_classifier(
    documents: DataFrame, space: FeatureSpace | None = None, c: float = DEFAULT_C
) -> Fit:
    """Fit the classifier to labelled documents. Also fit the vocabulary if ``space`` is omitted."""
    space = space or fit_feature_space(documents)
    weight = "1"
    if not space.terms:
        # An empty vocabulary leaves few distinct rows, so aggregate them and weight by count.
        counts = documents.groupBy("duration_class", "language").count()
        documents = counts.withColumn("tokens", array().cast("array<string>"))
        weight = "count"
    with prepared_examples(documents, space, "duration_class", weight) as examples:
        return fit_classifier(examples, c)


def fit_classifier(
    examples: Examples, c: float = DEFAULT_C, max_iterations: int = MAX_ITERATIONS
) -> Fit:
    """Fit a multinomial logistic regression with L2 regularisation.

    Minimises ``c`` times the summed cross-entropy plus half the summed squared weights. Intercepts
    are not penalised and features are not standardised. Classes without examples get probability 0.
    """
    space, total = examples.space, examples.count
    class_sizes = dict(sorted(examples.rows.groupBy("target").sum("weight").collect()))
    class_indices = [CLASSES.index(label) for label in class_sizes]
    counts = np.array(list(class_sizes.values()))
    weights = np.zeros((space.width, len(CLASSES)))
    intercepts = np.full(len(CLASSES), UNSEEN_CLASS_INTERCEPT)

    if len(class_sizes) < 2 or space.width == 0:
        # With a single class or no features, predicting the class priors is optimal.
        log_priors = np.log(counts / total)
        intercepts[class_indices] = log_priors - log_priors.sum() / max(
            len(class_sizes), 1
        )
        objective = abs(float(counts @ log_priors))
        return Fit(DurationClassifier(space, weights, intercepts), total, objective)

    # Spark minimises the mean loss and expects consecutive zero-based labels.
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1 / (c * total),
        standardization=False,
        weightCol="weight",
        maxIter=max_iterations,
        tol=TOLERANCE,
    )
    label = array_position(lit(list(class_sizes)), col("target")) - 1
    spark_model = estimator.fit(examples.rows.withColumn("label", label))
    weights[:, class_indices] = examples.rotation.undo(
        spark_model.coefficientMatrix.toArray().T
    )
    intercepts[class_indices] = spark_model.interceptVector.toArray()

    history = spark_model.summary.objectiveHistory
    iterations = len(history) - 1
    converged = iterations < max_iterations
    level = logging.INFO if converged else logging.WARNING
    log.log(
        level,
        "Fit on %d rows took %d iterations; converged: %s",
        total,
        iterations,
        converged,
    )
    model = DurationClassifier(space, weights, intercepts)
    return Fit(model, total, history[-1] * total, iterations, converged)


def train_regressor(documents: DataFrame, target: str) -> DurationRegressor:
    """Fit a ridge regression (summed squared error plus squared weights, intercept unpenalised)."""
    space = fit_feature_space(documents)
    count, mean, stddev = documents.agg(
        F.count(target), avg(target), std(target)
    ).first()
    if not stddev:
        return DurationRegressor(
            space, np.zeros((space.width, 1)), np.array([mean or 0.0])
        )

    # Spark averages the loss and divides the penalty by the target's standard deviation.
    estimator = LinearRegression(
        labelCol="target",
        solver="l-bfgs",
        regParam=stddev / count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    with prepared_examples(documents, space, target) as examples:
        spark_model = estimator.fit(examples.rows)
    weights = examples.rotation.undo(spark_model.coefficients.toArray().reshape(-1, 1))
    return DurationRegressor(space, weights, np.array([spark_model.intercept]))
