"""Queries that run inference with the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from issueclock import schemas
from issueclock.functions.dates import utc_date
from issueclock.functions.durations import class_label
from issueclock.functions.text import has_title_and_body
from issueclock.jobs import prediction
from issueclock.ml import inspection
from issueclock.ml.features import to_documents
from issueclock.operators import scoring
from issueclock.plans.inputs import saved_models
from issueclock.sources.dataset import Workspace, load
from issueclock.sources.registry import ModelRegistry


def valid_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each request has the title and body required for scoring."""
    return _load_requests(spark, data_dir).select(
        "request_id", has_title_and_body().alias("is_valid")
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests, with the Production model's class and display label for valid ones."""
    predictions_df = prediction.answer_requests(
        _load_requests(spark, data_dir), saved_models(spark, data_dir)
    )
    return predictions_df.select(
        "request_id", "is_valid", "predicted_class", "duration_label"
    )


def score_language_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request for all eight language options and flag the selected one."""
    predictions_df = prediction.compare_languages(
        _load_requests(spark, data_dir), saved_models(spark, data_dir)
    )
    return predictions_df.select(
        "request_id", "language", "is_chosen", "predicted_class", "probability"
    )


def score_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid stored issues with the Production model; return predicted and actual classes."""
    model = saved_models(spark, data_dir).production().model
    predictions_df = scoring.score(
        scoring.filter_valid_requests(load(spark, data_dir, "stored_issues")), model
    )
    label = class_label("predicted_class").alias("duration_label")
    return predictions_df.select(
        "row_id", "duration_class", "predicted_class", label, "probability"
    )


def score_open_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the Production model's predictions for the open issue backlog."""
    return prediction.score_backlog(
        load(spark, data_dir, "repositories"),
        load(spark, data_dir, "api_issues"),
        saved_models(spark, data_dir),
        Workspace(spark, "backlog").table("predictions"),
    )


def featurize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's non-zero features, using the Production vocabulary and IDF."""
    feature_entries = saved_models(spark, data_dir).production().model.space.entries()
    features_df = _load_request_documents(spark, data_dir).select(
        "request_id", inline(feature_entries)
    )
    return features_df.selectExpr(
        "request_id", "kind", "feature", "value AS feature_value"
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Production vocabulary's coverage of request tokens per UTC day."""
    feature_space = saved_models(spark, data_dir).production().model.space
    documents_df = _load_request_documents(spark, data_dir).withColumn(
        "request_date", utc_date("requested_at")
    )
    return inspection.vocabulary_coverage(
        documents_df, feature_space, by="request_date"
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and log loss on the labelled issues for every saved model version."""
    issues_df = load(spark, data_dir, "stored_issues")
    return prediction.compare_versions(issues_df, saved_models(spark, data_dir))


def promotion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how predictions for valid requests would change if each saved version were promoted."""
    return prediction.evaluate_promotion_impact(
        _load_requests(spark, data_dir), saved_models(spark, data_dir)
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features contributing to each valid request's predicted class."""
    model = saved_models(spark, data_dir).production().model
    return inspection.reasons(
        _load_request_documents(spark, data_dir), model, "request_id"
    )


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the Production model in a new registry; score valid requests with the reloaded copy."""
    target_registry = ModelRegistry(
        Workspace(spark, "export-model").table("models", schemas.SAVED_MODELS)
    )
    version = target_registry.register(saved_models(spark, data_dir).production().model)
    predictions_df = scoring.score(
        scoring.filter_valid_requests(_load_requests(spark, data_dir)), version.model
    )
    return predictions_df.select("request_id", "predicted_class", "probability")


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "scoring_requests")


def _load_request_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_documents(scoring.filter_valid_requests(_load_requests(spark, data_dir)))
