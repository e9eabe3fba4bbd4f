"""Queries that evaluate training runs from their logged class probabilities."""

from pyspark.sql import DataFrame, SparkSession

from issueclock.operators import metrics
from issueclock.sources.dataset import Workspace, load


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's precision, recall, F1 and support per class, with accuracy and averages."""
    return metrics.classification_report(load(spark, data_dir, "run_scores"))


def training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's accuracy, log loss, and weighted precision, recall and F1."""
    metrics_table = Workspace(spark, "metrics").table("run_metrics")
    return metrics_table.replace(
        metrics.run_metrics(load(spark, data_dir, "run_scores"))
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's log loss (mean negative log probability of the true class)."""
    run_metrics = metrics.run_metrics(load(spark, data_dir, "run_scores"))
    return run_metrics.select("run_name", "row_count", "log_loss")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run."""
    return metrics.confusion_matrix(load(spark, data_dir, "run_scores"))


def calibration_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's accuracy with its mean confidence across ten confidence bins."""
    return metrics.calibration(load(spark, data_dir, "run_scores"))


def multiclass_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact one-vs-one ROC AUC, weighted by class prevalence."""
    return metrics.roc_auc(load(spark, data_dir, "run_scores"))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's one-vs-one ROC AUC to within 0.0035, in one pass without ranking rows."""
    return metrics.approximate_roc_auc(load(spark, data_dir, "run_scores"))
