"""Jobs that train the duration classifier and promote it to Production."""

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from issueclock.functions.scores import PROBABILITY_COLUMNS
from issueclock.ml import features, split, training
from issueclock.ml.inspection import coefficients
from issueclock.ml.models import DurationClassifier
from issueclock.operators import metrics, store
from issueclock.session import cached
from issueclock.sources.dataset import Workspace
from issueclock.sources.filesystem import generate_unique_name
from issueclock.sources.registry import (
    PRODUCTION,
    UNSTAGED,
    ModelRegistry,
    ModelVersion,
)
from issueclock.sources.reports import write_report
from issueclock.sources.tables import ConnectorTable, Table

log = logging.getLogger(__name__)

# One row per training run. Metrics are computed on the training set.
RUNS_SCHEMA = (
    "run_no int, run_id string, status string, started_at timestamp, ended_at timestamp, "
    "model_version bigint, c double, max_terms int, max_iterations int, feature_count int, "
    "iterations int, converged boolean, objective double, row_count bigint, accuracy double, "
    "weighted_precision double, weighted_recall double, weighted_f1 double, log_loss double, "
    "roc_auc double"
)


class NothingToLearn(ValueError):
    """Raised when there are no labelled issues to train on."""


def train_and_promote(
    issues_df: DataFrame,
    registry: ModelRegistry,
    report_dir: str,
    *,
    c: float = training.DEFAULT_C,
    max_terms: int = features.MAX_TERMS,
    seed: int = split.SEED,
) -> DataFrame:
    """Train on 80% of the labelled issues, write the evaluation report, then promote the model.

    The vocabulary is fitted on all labelled issues. Returns each labelled row's ``split`` and its
    prediction from the reloaded model. The report is written to ``report_dir/version-N``, and the
    run is appended to the ``report_dir/runs`` table.
    """
    spark = issues_df.sparkSession
    with _track_run(get_runs_table(spark, report_dir), c, max_terms) as run:
        split_df = split.stratified_split(
            features.filter_labelled(issues_df), seed=seed
        )
        inputs_df = split_df.select("row_id", "split", *features.INPUTS)
        with features.cached_documents(inputs_df) as documents_df:
            feature_space = features.fit_feature_space(documents_df, max_terms)
            fit = training.train_classifier(
                documents_df.filter("split = 'train'"), feature_space, c
            )
            version = registry.register(fit.model, UNSTAGED)

            run_dir = f"{report_dir}/version-{version.number}"
            scored_df = version.model.predict(documents_df).select(
                "row_id",
                "duration_class",
                "split",
                "predicted_class",
                *PROBABILITY_COLUMNS,
            )
            predictions_df = Table(spark, f"{run_dir}/predictions").replace(scored_df)
        run |= {
            "model_version": version.number,
            "feature_count": feature_space.width,
            **_summarize_fit(fit),
        }
        parameters = {
            **run,
            "seed": seed,
            "test_share": float(split.TEST_SHARE),
            "tolerance": training.TOLERANCE,
        }
        report = write_report(
            spark, run_dir, _build_run_report(predictions_df, feature_space, parameters)
        )
        run |= _collect_metrics(report["metrics"], report["roc_auc"])
        registry.set_stage(version.number, _select_model_stage(version.model))
    return predictions_df


def train_on_all(
    issues_df: DataFrame,
    registry: ModelRegistry,
    runs: Table,
    *,
    c: float = training.DEFAULT_C,
    max_terms: int = features.MAX_TERMS,
) -> ModelVersion:
    """Train on all labelled issues, promote the model and record the run in ``runs``.

    If there are no labelled issues, the run is recorded as failed and no model is registered.
    """
    with _track_run(runs, c, max_terms) as run, _cache_labelled_documents(
        issues_df
    ) as documents_df:
        fit = training.train_classifier(
            documents_df, features.fit_feature_space(documents_df, max_terms), c
        )
        if not fit.row_count:
            raise NothingToLearn("There are no labelled issues to train on")
        scores_df = fit.model.predict(documents_df).selectExpr(
            "'train' AS run_name", "duration_class AS true_class", *PROBABILITY_COLUMNS
        )
        with cached(scores_df):
            run |= _collect_metrics(
                metrics.run_metrics(scores_df), metrics.roc_auc(scores_df)
            )
        version = registry.register(fit.model)
        feature_count = fit.model.space.width
        run |= {
            "model_version": version.number,
            "feature_count": feature_count,
            **_summarize_fit(fit),
        }
    return version


def retrain_on_all(issues_df: DataFrame, registry: ModelRegistry) -> ModelVersion:
    """Fit a new vocabulary and classifier on all labelled issues, and promote the model."""
    with _cache_labelled_documents(issues_df) as documents_df:
        model = training.train_classifier(documents_df).model
    return registry.register(model, _select_model_stage(model))


def refit_production(
    issues_df: DataFrame, registry: ModelRegistry, *, only_if_trained: bool = False
) -> ModelVersion:
    """Fit new weights using the Production model's vocabulary and IDF, and promote the result.

    With ``only_if_trained``, the new version is not promoted if there were no labelled issues.
    """
    with _cache_labelled_documents(issues_df) as documents_df:
        model = training.train_classifier(
            documents_df, registry.production().model.space
        ).model
    return registry.register(
        model, _select_model_stage(model) if only_if_trained else PRODUCTION
    )


def publish_coefficients(issues_df: DataFrame, report_dir: str) -> DataFrame:
    """Train on all labelled issues, then write and return the ``coefficients`` for inspection.

    The ``fit`` report table records the iteration count and whether training converged.
    """
    spark = issues_df.sparkSession
    with _cache_labelled_documents(issues_df) as documents_df:
        fit = training.train_classifier(documents_df)
    coefficients_df = coefficients(spark, fit.model).withColumn(
        "objective", lit(fit.objective)
    )
    report = {
        "coefficients": coefficients_df,
        "fit": _create_single_row_df(spark, _summarize_fit(fit)),
    }
    return write_report(spark, report_dir, report)["coefficients"]


def create_keyed_snapshot(source: ConnectorTable) -> DataFrame:
    """Snapshot a source that has no primary key, and return its rows with content-based IDs.

    The source is read once and is not modified. Subsequent actions read from the snapshot.
    """
    snapshot = Workspace(source.spark, "snapshot").table("issues")
    return snapshot.append(store.with_content_ids(source.read()))


def get_runs_table(spark: SparkSession, report_dir: str) -> Table:
    return Table(spark, f"{report_dir}/runs", RUNS_SCHEMA)


@contextmanager
def _track_run(runs: Table, c: float, max_terms: int) -> Iterator[dict]:
    """Yield a mutable run record and append it to ``runs`` on exit, even if the run fails."""
    run = {
        "run_id": generate_unique_name(),
        "started_at": datetime.now(UTC),
        "c": float(c),
        "max_terms": max_terms,
        "max_iterations": training.MAX_ITERATIONS,
    }
    status = "failed"
    try:
        yield run
        status = "finished"
    finally:
        run_no = runs.read(missing_ok=True).count() + 1
        run |= {"run_no": run_no, "status": status, "ended_at": datetime.now(UTC)}
        runs.append(runs.spark.createDataFrame([run], RUNS_SCHEMA).coalesce(1))


def _collect_metrics(*metric_dfs: DataFrame) -> dict:
    rows = (
        row for df in metric_dfs for row in df.filter("run_name = 'train'").collect()
    )
    return {name: value for row in rows for name, value in row.asDict().items()}


def _cache_labelled_documents(
    issues_df: DataFrame,
) -> AbstractContextManager[DataFrame]:
    return features.cached_documents(
        features.filter_labelled(issues_df).select(*features.INPUTS)
    )


def _summarize_fit(fit: training.Fit) -> dict:
    return {
        "iterations": fit.iterations,
        "converged": fit.converged,
        "objective": fit.objective,
    }


def _create_single_row_df(spark: SparkSession, fields: dict) -> DataFrame:
    literals = [lit(value).alias(name) for name, value in fields.items()]
    return spark.range(1, numPartitions=1).select(*literals)


def _select_model_stage(model: DurationClassifier) -> str:
    """Return the registry stage. An untrained model must not replace the Production model."""
    if model.trained_classes:
        return PRODUCTION
    log.warning(
        "There were no labelled issues to learn from; the new version is not promoted"
    )
    return UNSTAGED


def _build_run_report(
    predictions_df: DataFrame, feature_space: features.FeatureSpace, parameters: dict
) -> dict[str, DataFrame]:
    scores_df = predictions_df.withColumnsRenamed(
        {"split": "run_name", "duration_class": "true_class"}
    )
    class_balance_df = split.class_balance(predictions_df)
    return {
        "parameters": _create_single_row_df(predictions_df.sparkSession, parameters),
        "class_balance": class_balance_df,
        "feature_shapes": class_balance_df.groupBy("split").agg(
            expr("sum(issue_count) AS row_count"),
            lit(len(feature_space.terms)).alias("term_columns"),
            lit(len(feature_space.languages)).alias("language_columns"),
            lit(feature_space.width).alias("column_count"),
        ),
        "classification_report": metrics.classification_report(
            scores_df.filter("run_name = 'test'")
        ),
        "metrics": metrics.run_metrics(scores_df),
        "roc_auc": metrics.roc_auc(scores_df),
    }
