"""Batch inference and evaluation with registered models."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from issueclock.ml import features, inspection
from issueclock.operators import catalog, scoring
from issueclock.sources.dataset import Workspace
from issueclock.sources.registry import ModelRegistry
from issueclock.sources.tables import Table


def answer_requests(requests_df: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Score requests with the Production model, flagging those missing a title or body."""
    return scoring.score_requests(requests_df, registry.production().model)


def compare_languages(requests_df: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Score each valid request with the Production model, once per available language."""
    return scoring.score_each_language(
        scoring.filter_valid_requests(requests_df), registry.production().model
    )


def score_backlog(
    repositories_df: DataFrame,
    items_df: DataFrame,
    registry: ModelRegistry,
    predictions_table: Table,
) -> DataFrame:
    """Score every open issue that has a title and a body, and overwrite the predictions table."""
    model = registry.production().model
    backlog_df = scoring.filter_valid_requests(
        catalog.issues_in_state(items_df, "open")
    )
    scored_df = scoring.score(
        catalog.with_repository(backlog_df, repositories_df), model
    )
    return predictions_table.replace(
        scored_df.select("id", "repo_id", "language", "predicted_class", "probability")
    )


def compare_versions(issues_df: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Return the accuracy and log loss of every registered model version on the labelled issues.

    Versions that can be loaded together (about 200) are evaluated in one pass over the issues.
    """
    documents_df = features.labelled_documents(issues_df)
    metrics_df = _materialize_sequentially(
        issues_df.sparkSession,
        "model bigint, row_count bigint, accuracy double, log_loss double",
        (
            inspection.evaluate(documents_df, models)
            for models in registry.load_in_groups()
        ),
    )
    return metrics_df.withColumnRenamed("model", "model_version")


def evaluate_promotion_impact(
    requests_df: DataFrame, registry: ModelRegistry
) -> DataFrame:
    """For each model version, count valid requests by Production and candidate predicted class."""
    production_model = registry.production().model
    documents_df = features.to_documents(scoring.filter_valid_requests(requests_df))
    return _materialize_sequentially(
        requests_df.sparkSession,
        "model_version bigint, current_class int, new_class int, requests bigint",
        (
            inspection.compare_predictions(documents_df, production_model, models)
            for models in registry.load_in_groups()
        ),
    )


def _materialize_sequentially(
    spark: SparkSession, schema: str, dfs: Iterable[DataFrame]
) -> DataFrame:
    """Write each DataFrame before requesting the next, so model groups are loaded one at a time."""
    table = Workspace(spark, "versions").table("results", schema)
    for df in dfs:
        table.append(df.to(StructType.fromDDL(schema)))
    return table.read(missing_ok=True)
