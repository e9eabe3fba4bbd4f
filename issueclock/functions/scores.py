"""Expressions over the class probabilities ``p1`` to ``p5``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    element_at,
    greatest,
    lit,
    log,
)

from issueclock.functions.durations import CLASSES

PROBABILITY_COLUMNS = tuple(f"p{label}" for label in CLASSES)

# Probabilities are clipped to this minimum to avoid log(0).
MIN_PROBABILITY = 2.0**-52


def top_probability() -> Column:
    return greatest(*PROBABILITY_COLUMNS)


def most_probable_class() -> Column:
    """Return the class with the highest probability, breaking ties by lowest class."""
    return array_position(array(*PROBABILITY_COLUMNS), top_probability()).cast("int")


def cross_entropy(true_class_col: str = "true_class") -> Column:
    """Return the negative log of the predicted probability of the true class."""
    true_class_prob = element_at(array(*PROBABILITY_COLUMNS), col(true_class_col))
    return -log(greatest(true_class_prob, lit(MIN_PROBABILITY)))
