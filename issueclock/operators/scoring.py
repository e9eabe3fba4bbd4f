"""Predictions for issues that have just been submitted or are still open."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, inline_outer, lit, when

from issueclock.functions.durations import class_label
from issueclock.functions.scores import PROBABILITY_COLUMNS, top_probability
from issueclock.functions.text import has_title_and_body
from issueclock.ml.features import LANGUAGES, PRESELECTED_LANGUAGE, to_documents
from issueclock.ml.models import DurationClassifier


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(has_title_and_body())


def unscorable(requests: DataFrame) -> DataFrame:
    return requests.filter(~has_title_and_body())


def score(requests: DataFrame, model: DurationClassifier) -> DataFrame:
    """Replace title and body with ``predicted_class`` and that class's ``probability``."""
    predictions = model.predict(to_documents(requests))
    return predictions.withColumn("probability", top_probability()).drop(
        *PROBABILITY_COLUMNS
    )


def score_each_language(requests: DataFrame, model: DurationClassifier) -> DataFrame:
    """Score each request for every supported ``language``; ``is_chosen`` flags the selected one."""
    selected_language = coalesce("language", lit(PRESELECTED_LANGUAGE))
    documents = to_documents(requests).withColumn("chosen", selected_language)
    keep_cols = documents.drop("tokens", "language").columns
    predictions = documents.select(
        *keep_cols, inline_outer(model.answers_under(LANGUAGES))
    )
    return predictions.withColumn("is_chosen", col("language") == col("chosen")).drop(
        "chosen"
    )


def score_requests(requests: DataFrame, model: DurationClassifier) -> DataFrame:
    """Add ``is_valid`` and, for valid requests, the class, probability and ``duration_label``."""
    scored = score(requests.withColumn("is_valid", has_title_and_body()), model)
    masked_predictions = {
        name: expr(f"IF(is_valid, {name}, NULL)")
        for name in ("predicted_class", "probability")
    }
    label = when(col("is_valid"), class_label("predicted_class"))
    return scored.withColumns(masked_predictions).withColumn("duration_label", label)
