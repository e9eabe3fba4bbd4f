"""Experiments that evaluate model performance on held-out issues.

Independent fits run concurrently. Each fit is itself distributed, so data skew across languages or
folds is not a problem.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, log1p

from issueclock.functions.scores import PROBABILITY_COLUMNS, cross_entropy
from issueclock.ml import features, split, training
from issueclock.ml.examples import prepared_examples
from issueclock.ml.inspection import evaluate
from issueclock.operators.messages import with_duration
from issueclock.session import run_concurrently
from issueclock.sources.dataset import Workspace
from issueclock.sources.registry import UNSTAGED, ModelRegistry
from issueclock.sources.reports import write_report
from issueclock.sources.tables import Table

C_VALUES = (Decimal("0.01"), Decimal("0.1"), Decimal(1), Decimal(10))

# Limit concurrency because each running fit caches its own training set.
CONCURRENT_FOLDS = 2

_DATE_COLUMNS = ("created_at", "closed_at")
_PREDICTION_COLUMNS = ("predicted_class", *PROBABILITY_COLUMNS)
_ACCURACY_EXPR = "avg(DOUBLE(predicted_class = duration_class)) AS accuracy"


def cross_validate(
    issues_df: DataFrame, report_dir: str, folds: int = split.FOLDS
) -> DataFrame:
    """Run k-fold cross-validation on labelled rows, refitting vocabulary and classifier per fold.

    Returns out-of-fold predictions. The ``folds`` report table has per-fold accuracy and log loss.
    """
    spark = issues_df.sparkSession
    fold_ids = range(1, folds + 1)
    folds_df = features.filter_labelled(issues_df).select(
        "row_id", *features.INPUTS, split.fold_number(folds).alias("fold")
    )
    with features.cached_documents(folds_df) as documents_df:
        train_folds = {fold: set(fold_ids) - {fold} for fold in fold_ids}
        feature_spaces = features.fit_feature_spaces(documents_df, "fold", train_folds)

        def predict_fold(fold: int) -> DataFrame:
            fit = training.train_classifier(
                documents_df.filter(f"fold != {fold}"), feature_spaces[fold]
            )
            return fit.model.predict(documents_df.filter(f"fold = {fold}"))

        tasks = [partial(predict_fold, fold) for fold in fold_ids]
        fold_dfs = run_concurrently(spark, tasks, CONCURRENT_FOLDS)
        scored_df = _union_by_name(fold_dfs).select(
            "row_id", "duration_class", "fold", *_PREDICTION_COLUMNS
        )
        predictions_df = Table(spark, f"{report_dir}/predictions").replace(scored_df)

    fold_metrics_df = predictions_df.groupBy("fold").agg(
        expr("count(*) AS row_count"),
        expr(_ACCURACY_EXPR),
        avg(cross_entropy("duration_class")).alias("log_loss"),
    )
    write_report(spark, report_dir, {"folds": fold_metrics_df})
    return predictions_df


def backtest(issues_df: DataFrame, cutoff: date, report_dir: str) -> DataFrame:
    """Train on data available at the cutoff and return predictions for issues opened since then.

    The ``accuracy`` report table compares the model with a baseline that always predicts the
    majority class of the training set.
    """
    spark = issues_df.sparkSession
    train_df, test_df = _train_test_split(issues_df, cutoff)
    with features.cached_documents(train_df) as documents_df:
        scored_df = training.train_classifier(documents_df).model.predict(test_df)
    predictions_df = Table(spark, f"{report_dir}/predictions").replace(
        scored_df.select("row_id", "duration_class", *_PREDICTION_COLUMNS)
    )
    class_counts_df = train_df.groupBy("duration_class").count()
    majority_class_df = class_counts_df.selectExpr(
        "max_by(duration_class, struct(count, -duration_class))"
    )
    accuracy_df = predictions_df.withColumn(
        "guess", majority_class_df.scalar()
    ).selectExpr(
        "count(*) AS row_count",
        _ACCURACY_EXPR,
        "avg(DOUBLE(guess = duration_class)) AS majority_accuracy",
    )
    write_report(spark, report_dir, {"accuracy": accuracy_df})
    return predictions_df


def tune_regularization(
    issues_df: DataFrame,
    cutoff: date,
    registry: ModelRegistry,
    c_values: Sequence[Decimal] = C_VALUES,
) -> DataFrame:
    """Return the post-cutoff log loss for each ``c`` and register the best model as unstaged."""
    spark = issues_df.sparkSession
    train_df, test_df = _train_test_split(issues_df, cutoff)
    with (
        features.cached_documents(train_df) as documents_df,
        prepared_examples(
            documents_df, features.fit_feature_space(documents_df), "duration_class"
        ) as examples,
    ):
        fits = run_concurrently(
            spark,
            [partial(training.fit_classifier, examples, float(c)) for c in c_values],
        )
    models = [fit.model for fit in fits]

    results = sorted(evaluate(test_df, dict(enumerate(models))).collect())
    valid_results = [row for row in results if row.log_loss is not None]
    best = min(
        valid_results, key=lambda row: (row.log_loss, c_values[row.model]), default=None
    )
    if best:
        registry.register(models[best.model], UNSTAGED)
    train_rows = fits[0].row_count
    return spark.createDataFrame(
        [
            (c_values[r.model], train_rows, r.row_count, r.log_loss, r is best)
            for r in results
        ],
        "c decimal(4,2), train_rows bigint, held_out_rows bigint, log_loss double, is_best boolean",
    )


def compare_feature_blocks(issues_df: DataFrame, cutoff: date) -> DataFrame:
    """Return the post-cutoff log loss with no features, language only, terms only, and both."""
    train_df, test_df = _train_test_split(issues_df, cutoff)
    with features.cached_documents(train_df) as documents_df:
        full_space = features.fit_feature_space(documents_df)
        feature_spaces = {
            "none": features.FeatureSpace(languages=()),
            "language": features.FeatureSpace(),
            "terms": full_space.terms_only(),
            "both": full_space,
        }
        tasks = [
            partial(training.train_classifier, documents_df, space)
            for space in feature_spaces.values()
        ]
        models = [fit.model for fit in run_concurrently(issues_df.sparkSession, tasks)]
    feature_counts_sql = ", ".join(
        f"'{block}', {space.width}" for block, space in feature_spaces.items()
    )
    return evaluate(test_df, dict(zip(feature_spaces, models, strict=True))).selectExpr(
        "model AS block",
        f"map({feature_counts_sql})[model] AS feature_count",
        "log_loss",
    )


def train_per_language(
    issues_df: DataFrame, cutoff: date, models_table: Table
) -> DataFrame:
    """Fit and save one text classifier per supported language; return post-cutoff log losses.

    The text is read once. Tokens are partitioned by language, so each fit scans only its partition.
    """
    spark = issues_df.sparkSession
    language_col = col("language")
    supported_df = features.labelled_documents(issues_df).filter(
        language_col.isin(*features.LANGUAGES)
    )
    tokens_df = supported_df.select(
        "tokens", "duration_class", *_DATE_COLUMNS, "language"
    )
    tokens_dir = Workspace(spark, "tokens").root
    tokens_df.write.parquet(tokens_dir, partitionBy="language")
    train_df, test_df = split.split_by_date(
        spark.read.schema(tokens_df.schema).parquet(tokens_dir), cutoff
    )
    feature_spaces = features.fit_feature_spaces(
        train_df, "language", {lang: [lang] for lang in features.LANGUAGES}
    )

    def train_and_evaluate(lang: str) -> tuple[DataFrame, DataFrame]:
        fit = training.train_classifier(
            train_df.filter(language_col == lang), feature_spaces[lang].terms_only()
        )
        model_df = fit.model.to_frame(spark).withColumn("language", lit(lang))
        metrics_df = evaluate(
            test_df.filter(language_col == lang), {lang: fit.model}
        ).selectExpr(
            "model AS language",
            f"{fit.row_count}L AS train_rows",
            "row_count AS held_out_rows",
            "log_loss",
        )
        return model_df, metrics_df

    results = run_concurrently(
        spark, [partial(train_and_evaluate, lang) for lang in feature_spaces]
    )
    models_table.replace(_union_by_name([model_df for model_df, _ in results]))
    return _union_by_name([metrics_df for _, metrics_df in results])


def fit_duration_regression(
    issues_df: DataFrame, cutoff: date, report_dir: str
) -> DataFrame:
    """Train on issues closed before the cutoff and predict ``log_days`` for those opened since.

    Returns the predictions. The report contains the ``model`` and its held-out ``error``.
    """
    spark = issues_df.sparkSession
    durations_df = (
        with_duration(issues_df)
        .filter("duration >= 0")
        .withColumn("log_days", log1p("duration"))
    )
    train_df, test_df = split.split_by_date(durations_df, cutoff)
    with features.cached_documents(
        train_df.select(*features.INPUTS, "log_days")
    ) as documents_df:
        model = training.train_regressor(documents_df, "log_days")
    scored_df = model.predict(features.to_documents(test_df))
    predictions_df = Table(spark, f"{report_dir}/predictions").replace(
        scored_df.select("row_id", "duration", "log_days", "predicted_log_days")
    )
    error_df = predictions_df.selectExpr(
        "count(*) AS row_count",
        "sqrt(avg(power(predicted_log_days - log_days, 2))) AS rmse",
    )
    write_report(spark, report_dir, {"model": model.to_frame(spark), "error": error_df})
    return predictions_df


def _train_test_split(
    issues_df: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split labelled issues at the cutoff into training inputs and test documents."""
    train_df, test_df = split.split_by_date(features.filter_labelled(issues_df), cutoff)
    return train_df.select(*features.INPUTS), features.to_documents(test_df)


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
