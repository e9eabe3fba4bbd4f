"""Serve predictions for a stream of requests."""

from pyspark.sql import DataFrame

from issueclock.operators import scoring
from issueclock.sources.registry import ModelRegistry
from issueclock.sources.tables import Table
from issueclock.streaming.runner import StreamRunner

PREDICTIONS_SCHEMA = (
    "request_id bigint, requested_at timestamp, model_version bigint, predicted_class int, "
    "probability double"
)


def serve_predictions(
    requests: DataFrame,
    registry: ModelRegistry,
    predictions: Table,
    rejects: Table,
    runner: StreamRunner,
) -> None:
    """Score each valid request once and write invalid requests to ``rejects``.

    Each micro-batch uses the current Production model version, so a promotion needs no restart.
    """

    def predict(batch_df: DataFrame) -> DataFrame:
        version = registry.production()
        return scoring.score(
            scoring.filter_valid_requests(batch_df), version.model
        ).selectExpr(
            "request_id",
            "requested_at",
            f"{version.number}L AS model_version",
            "predicted_class",
            "probability",
        )

    runner.fan_out(requests, {predictions: predict, rejects: scoring.unscorable})
