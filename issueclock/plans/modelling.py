"""Queries that run model training jobs and experiments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from issueclock import schemas
from issueclock.functions.scores import PROBABILITY_COLUMNS
from issueclock.jobs import experiments, maintenance, workflows
from issueclock.jobs.ingest import FileLoader
from issueclock.jobs.training import (
    publish_coefficients,
    refit_production,
    get_runs_table,
    train_and_promote,
    train_on_all,
)
from issueclock.ml import features, inspection, split, training
from issueclock.ml.models import DurationClassifier
from issueclock.plans.inputs import PREFIX, copy_ledger, landing_table
from issueclock.sources.dataset import Workspace, load
from issueclock.sources.registry import ModelRegistry

# Experiments train on data before this date and are evaluated on issues opened on or after it.
CUTOFF = date(2024, 1, 1)


def train_duration_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the split, train, promote and report steps; return predictions for all labelled rows."""
    workspace = Workspace(spark, "train")
    return train_and_promote(
        _load_stored_issues(spark, data_dir),
        _create_registry(workspace),
        workspace.path("report"),
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the vocabulary and classifier on the train split only and return the coefficients."""
    model, _ = _fit_on_train_split(spark, data_dir)
    return inspection.coefficients(spark, model)


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with a vocabulary and classifier fitted on the train split only."""
    model, test_df = _fit_on_train_split(spark, data_dir)
    predictions_df = model.predict(features.to_documents(test_df))
    return predictions_df.select(
        "row_id", "duration_class", "predicted_class", *PROBABILITY_COLUMNS
    )


def fit_classifier_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on all labelled issues and return its coefficients and objective value."""
    return publish_coefficients(
        _load_stored_issues(spark, data_dir), Workspace(spark, "coefficients").root
    )


def refit_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the Production model in a copy of the registry and return the new version's rows."""
    registry = ModelRegistry(Workspace(spark, "refit").copy(data_dir, "saved_models"))
    version = refit_production(_load_stored_issues(spark, data_dir), registry)
    return registry.rows([version.number])


def training_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train before and after appending the pending messages and return one row per run."""
    workspace = Workspace(spark, "history")
    registry = ModelRegistry(workspace.copy(data_dir, "saved_models"))
    issues_table = workspace.copy(data_dir, "stored_issues")
    runs_table = get_runs_table(spark, workspace.root)
    train_on_all(issues_table.read(), registry, runs_table)
    maintenance.append_messages(load(spark, data_dir, "repo_messages"), issues_table)
    train_on_all(issues_table.read(), registry, runs_table)
    return runs_table.read().select(
        *(
            "run_no",
            "run_id",
            "started_at",
            "ended_at",
            "model_version",
            "c",
            "max_iterations",
        ),
        *(
            "row_count",
            "feature_count",
            "accuracy",
            "weighted_f1",
            "log_loss",
            "roc_auc",
        ),
    )


def ingest_retrain_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new files into a copy of the issues table, retrain, and score the pending requests."""
    workspace = Workspace(spark, "refresh")
    predictions_df = workflows.refresh_and_score(
        landing_table(spark, data_dir),
        PREFIX,
        copy_ledger(workspace, data_dir),
        FileLoader(
            workspace.copy(data_dir, "stored_issues", serial="row_id"),
            workspace.table("quarantine"),
        ),
        _create_registry(workspace),
        load(spark, data_dir, "scoring_requests"),
    )
    return predictions_df.select("request_id", "predicted_class", *PROBABILITY_COLUMNS)


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for labelled issues (five folds; duplicates share a fold)."""
    return experiments.cross_validate(
        _load_stored_issues(spark, data_dir), Workspace(spark, "folds").root
    )


def backtest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on issues closed before 2024 and score issues opened from 2024 onward."""
    return experiments.backtest(
        _load_stored_issues(spark, data_dir), CUTOFF, Workspace(spark, "backtest").root
    )


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four regularization strengths by log loss from 2024 onward and flag the best."""
    registry = _create_registry(Workspace(spark, "tune"))
    return experiments.tune_regularization(
        _load_stored_issues(spark, data_dir), CUTOFF, registry
    )


def compare_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ablation of the text and language features, evaluated by log loss from 2024 onward."""
    return experiments.compare_feature_blocks(
        _load_stored_issues(spark, data_dir), CUTOFF
    )


def train_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one text classifier per supported language and return its log loss from 2024 onward."""
    models_table = Workspace(spark, "per-language").table("models")
    return experiments.train_per_language(
        _load_stored_issues(spark, data_dir), CUTOFF, models_table
    )


def regress_resolution_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the resolution time of issues opened from 2024 onward with a regression model."""
    report_dir = Workspace(spark, "regress").root
    return experiments.fit_duration_regression(
        _load_stored_issues(spark, data_dir), CUTOFF, report_dir
    )


def _load_stored_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_issues")


def _fit_on_train_split(
    spark: SparkSession, data_dir: str
) -> tuple[DurationClassifier, DataFrame]:
    split_df = split.stratified_split(
        features.filter_labelled(_load_stored_issues(spark, data_dir))
    )
    with features.cached_documents(
        split_df.filter("split = 'train'").select(*features.INPUTS)
    ) as train_df:
        return training.train_classifier(train_df).model, split_df.filter(
            "split = 'test'"
        )


def _create_registry(workspace: Workspace) -> ModelRegistry:
    return ModelRegistry(workspace.table("models", schemas.SAVED_MODELS))
