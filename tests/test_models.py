"""Compare each fitted model with the exact optimum of its objective, found by Newton's method."""

import math
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import numpy as np
import pytest

from issueclock import schemas
from issueclock.jobs import experiments
from issueclock.jobs.training import (
    NothingToLearn,
    refit_production,
    get_runs_table,
    train_and_promote,
    train_on_all,
)
from issueclock.ml import features, training
from issueclock.ml.examples import prepared_examples
from issueclock.plans import featurization, ingestion_sql, issue_store_sql, modelling
from issueclock.plans.index import named_queries
from issueclock.plans.modelling import CUTOFF
from issueclock.sources.dataset import Workspace, load
from issueclock.sources.registry import ModelRegistry, NoProductionModel
from issueclock.sources.tables import Table
from tests.brute_force import (
    LANGUAGES,
    ReferenceLogisticRegression,
    fit_idf,
    predict_ridge,
)
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    CONCURRENT_QUERIES,
    collect_dicts,
    create_df,
    read_rows,
    run_sql,
    make_stored_row,
    values,
    write_tables,
)


def make_edge_case_issues():
    """Return edge-case rows spanning the cutoff, with class 3 only after it and no class 4."""
    rng = random.Random(6)
    rows = [
        row
        for row in make_edge_case_tables()["stored_issues"]
        if row["duration_class"] != 4
    ]
    for row in rows:
        if row["duration_class"] == 3 or rng.random() < 0.25:
            date_offset = date(2024, 1, 1) - row["created_at"]
            row["created_at"] += date_offset
            row["closed_at"] = row["closed_at"] and row["closed_at"] + date_offset
    single_class_rows = [
        make_stored_row(400, language="PHP", title="only one"),
        make_stored_row(401, language="PHP", created_at=CUTOFF, duration_class=2),
        make_stored_row(402, language="Ruby", created_at=CUTOFF),
    ]
    return rows + single_class_rows


@pytest.fixture(scope="module", params=["generated", "odd"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "generated":
        return f"{data_root}/sf0.001"
    tables = {**make_edge_case_tables(), "stored_issues": make_edge_case_issues()}
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="module")
def labelled(data_dir):
    rows = read_rows(data_dir, "stored_issues")
    return [row for row in rows if row["duration_class"] in range(1, 6)]


@pytest.fixture(scope="module")
def run(spark, data_dir):
    """Yield a result getter for the modelling queries, run concurrently as each uses few cores."""
    queries = [
        query
        for query in named_queries().values()
        if query.__module__ == modelling.__name__
    ]
    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        futures = {query: pool.submit(query, spark, data_dir) for query in queries}
        yield lambda query: futures[query].result()


def split_at_cutoff(rows):
    dated = [row for row in rows if row["created_at"]]
    train = [
        r
        for r in dated
        if r["closed_at"] and max(r["created_at"], r["closed_at"]) < CUTOFF
    ]
    return train, [row for row in dated if row["created_at"] >= CUTOFF]


def index_by_key(df, key="row_id"):
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_predictions_match(reference, rows, predictions, key="row_id"):
    probs = np.array(
        [[predictions[row[key]][f"p{k}"] for k in range(1, 6)] for row in rows]
    )
    assert np.allclose(probs, reference.probabilities(rows), rtol=0.02, atol=0)
    assert [predictions[row[key]]["predicted_class"] for row in rows] == [
        *probs.argmax(1) + 1
    ]


def build_weight_matrix(reference, rows):
    weights = {
        (r["kind"], r["feature"], r["duration_class"]): r["coefficient"] for r in rows
    }
    assert len(rows) == reference.weights.size
    feature_keys = reference.design.features
    return np.array(
        [
            [weights[kind, name, k] for k in reference.classes]
            for kind, name in feature_keys
        ]
    )


def assert_minimises_objective(reference, weights):
    assert reference.objective(weights) == pytest.approx(
        reference.objective(reference.weights), rel=1e-5
    )


def test_training_job_matches_reference(run, labelled):
    predictions = index_by_key(run(modelling.train_duration_classifier))
    train = [row for row in labelled if predictions[row["row_id"]]["split"] == "train"]
    assert (
        len(predictions) == len(labelled) == len(train) + math.ceil(len(labelled) / 5)
    )
    assert_predictions_match(
        ReferenceLogisticRegression(train, fit_idf(labelled)), labelled, predictions
    )


def test_vocabulary_is_fitted_on_train_split_only(spark, run, data_dir, labelled):
    splits = dict(
        values(featurization.stratified_split(spark, data_dir), "row_id", "split")
    )
    train, test = (
        [r for r in labelled if splits[r["row_id"]] == s] for s in ("train", "test")
    )
    reference = ReferenceLogisticRegression(train, fit_idf(train))
    coefficients = collect_dicts(run(modelling.train_classifier))
    assert_minimises_objective(reference, build_weight_matrix(reference, coefficients))
    predictions = index_by_key(run(modelling.predict_holdout))
    assert len(predictions) == len(test)
    assert_predictions_match(reference, test, predictions)


def test_published_coefficients_minimise_objective(run, labelled):
    reference = ReferenceLogisticRegression(labelled, fit_idf(labelled))
    coefficients = collect_dicts(run(modelling.fit_classifier_coefficients))
    weights = build_weight_matrix(reference, coefficients)
    assert_minimises_objective(reference, weights)
    assert weights[-1].sum() == pytest.approx(0, abs=1e-9)
    assert coefficients[0]["objective"] == pytest.approx(
        reference.objective(weights), rel=1e-9
    )


def test_refit_preserves_production_vocabulary(run, data_dir, labelled):
    model_rows = read_rows(data_dir, "saved_models")
    prod_version = max(
        row["model_version"] for row in model_rows if row["stage"] == "Production"
    )
    idf = {
        (r["kind"], r["feature"]): r["idf"]
        for r in model_rows
        if r["model_version"] == prod_version
    }
    refitted = collect_dicts(run(modelling.refit_and_promote_model))
    by_feature = {(row["kind"], row["feature"]): row for row in refitted}
    assert {key: row["idf"] for key, row in by_feature.items()} == idf
    latest_version = max(row["model_version"] for row in model_rows)
    assert {(r["model_version"], r["stage"]) for r in refitted} == {
        (latest_version + 1, "Production")
    }

    term_idf = {name: value for (kind, name), value in idf.items() if kind == "term"}
    reference = ReferenceLogisticRegression(
        labelled, term_idf, [name for kind, name in idf if kind == "language"]
    )
    weights = [
        [by_feature[key][f"w{k}"] for k in reference.classes]
        for key in reference.design.features
    ]
    assert_minimises_objective(reference, np.array(weights))


def test_full_refresh_trains_on_newly_ingested_issues(run, data_dir, labelled):
    ingested = run_sql(ingestion_sql.INGEST_NEW_FILES, data_dir).to_pylist()
    train = labelled + [row for row in ingested if row["duration_class"]]
    assert len(train) > len(labelled)
    valid_requests = [
        row
        for row in read_rows(data_dir, "scoring_requests")
        if row["title"] and row["body"]
    ]
    predictions = index_by_key(run(modelling.ingest_retrain_and_score), "request_id")
    assert len(predictions) == len(valid_requests)
    assert_predictions_match(
        ReferenceLogisticRegression(train, fit_idf(train)),
        valid_requests,
        predictions,
        "request_id",
    )


def test_run_history_records_metrics_before_and_after_append(run, data_dir, labelled):
    rows_after_append = run_sql(issue_store_sql.APPEND_ISSUES, data_dir).to_pylist()
    snapshots = labelled, [
        row for row in rows_after_append if row["duration_class"] in range(1, 6)
    ]
    latest_version = max(
        row["model_version"] for row in read_rows(data_dir, "saved_models")
    )
    history = index_by_key(run(modelling.training_run_history), "run_no")
    assert len({row["run_id"] for row in history.values()}) == len(history) == 2
    for run_no, rows in enumerate(snapshots, 1):
        row, idf = history[run_no], fit_idf(rows)
        assert (row["model_version"], row["row_count"]) == (
            latest_version + run_no,
            len(rows),
        )
        assert (
            row["feature_count"] == len(idf) + 8 and row["started_at"] < row["ended_at"]
        )
        assert row["log_loss"] == pytest.approx(
            ReferenceLogisticRegression(rows, idf).log_loss(rows), rel=1e-3
        )
        assert min(row["accuracy"], row["weighted_f1"]) > 0 and row["roc_auc"] > 0.5


def test_cross_validation_returns_out_of_fold_predictions(run, labelled):
    predictions = index_by_key(run(modelling.cross_validate_classifier))
    assert len(predictions) == len(labelled)
    for fold in range(1, 6):
        holdout = [
            row for row in labelled if predictions[row["row_id"]]["fold"] == fold
        ]
        train = [row for row in labelled if predictions[row["row_id"]]["fold"] != fold]
        assert_predictions_match(
            ReferenceLogisticRegression(train, fit_idf(train)), holdout, predictions
        )


def test_backtest_matches_reference(run, labelled):
    train, holdout = split_at_cutoff(labelled)
    predictions = index_by_key(run(modelling.backtest_classifier))
    assert len(predictions) == len(holdout)
    assert_predictions_match(
        ReferenceLogisticRegression(train, fit_idf(train)), holdout, predictions
    )


def test_regularization_tuning_selects_lowest_log_loss(run, labelled):
    train, holdout = split_at_cutoff(labelled)
    results = collect_dicts(run(modelling.tune_regularization).orderBy("log_loss", "c"))
    assert [row["is_best"] for row in results] == [True, False, False, False]
    for row in results:
        expected_loss = ReferenceLogisticRegression(
            train, fit_idf(train), c=float(row["c"])
        ).log_loss(holdout)
        assert (row["train_rows"], row["held_out_rows"]) == (len(train), len(holdout))
        assert row["log_loss"] == pytest.approx(expected_loss, rel=1e-3)


def test_feature_block_ablation_matches_reference(run, labelled):
    train, holdout = split_at_cutoff(labelled)
    idf = fit_idf(train)
    blocks = {
        "none": ({}, []),
        "language": ({}, LANGUAGES),
        "terms": (idf, []),
        "both": (idf, LANGUAGES),
    }
    results = index_by_key(run(modelling.compare_feature_blocks), "block")
    assert results.keys() == blocks.keys()
    for block, (term_idf, languages) in blocks.items():
        expected_loss = ReferenceLogisticRegression(
            train, term_idf, languages
        ).log_loss(holdout)
        assert results[block]["feature_count"] == len(term_idf) + len(languages)
        assert results[block]["log_loss"] == pytest.approx(expected_loss, rel=1e-3)


def test_per_language_models_match_reference(run, labelled):
    results = index_by_key(run(modelling.train_per_language), "language")
    assert sorted(results) == sorted(LANGUAGES)
    for language, row in results.items():
        train, holdout = split_at_cutoff(
            [r for r in labelled if r["language"] == language]
        )
        assert (row["train_rows"], row["held_out_rows"]) == (len(train), len(holdout))
        if train and holdout:
            expected_loss = ReferenceLogisticRegression(
                train, fit_idf(train), []
            ).log_loss(holdout)
            assert row["log_loss"] == pytest.approx(expected_loss, rel=1e-3)
        else:
            assert row["log_loss"] is None


def test_duration_regression_matches_ridge_reference(run, data_dir):
    resolved_issues = [
        {**row, "log_days": math.log1p((row["closed_at"] - row["created_at"]).days)}
        for row in read_rows(data_dir, "stored_issues")
        if row["created_at"]
        and row["closed_at"]
        and row["closed_at"] >= row["created_at"]
    ]
    train, holdout = split_at_cutoff(resolved_issues)
    results = index_by_key(run(modelling.regress_resolution_days))
    assert len(results) == len(holdout)
    expected = predict_ridge(train, [row["log_days"] for row in train], holdout)
    for row, estimate in zip(holdout, expected, strict=True):
        assert results[row["row_id"]]["log_days"] == pytest.approx(row["log_days"])
        assert results[row["row_id"]]["predicted_log_days"] == pytest.approx(
            estimate, abs=0.01
        )


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (modelling.train_duration_classifier, 0),
        (modelling.fit_classifier_coefficients, 0),
        (modelling.cross_validate_classifier, 0),
        (modelling.backtest_classifier, 0),
        (modelling.regress_resolution_days, 0),
        (modelling.ingest_retrain_and_score, 0),
        (modelling.tune_regularization, 4),
        (modelling.compare_feature_blocks, 4),
        (modelling.train_per_language, 8),
    ],
)
def test_empty_input_returns_no_predictions_or_losses(
    spark, tmp_path, query, row_count
):
    rows = collect_dicts(query(spark, write_tables(tmp_path)))
    assert [row["log_loss"] for row in rows] == [None] * row_count


def test_predicts_class_priors_when_documents_have_no_features(spark):
    rows = [
        make_stored_row(n, language="Zig", duration_class=k)
        for n, k in enumerate([2, 5, 5, 5])
    ]
    documents_df = features.to_documents(create_df(spark, schemas.STORED_ISSUES, rows))
    prediction = (
        training.train_classifier(documents_df).model.predict(documents_df).first()
    )
    probs = [prediction[f"p{k}"] for k in range(1, 6)]
    assert probs == pytest.approx([0, 0.25, 0, 0, 0.75], abs=1e-4)


def test_feature_rotation_preserves_optimum_and_speeds_up_convergence(spark, data_root):
    rows = [
        r
        for r in read_rows(f"{data_root}/sf0.01", "stored_issues")
        if r["duration_class"]
    ]
    documents_df = features.to_documents(
        create_df(spark, schemas.STORED_ISSUES, rows).coalesce(1)
    )
    with prepared_examples(
        documents_df, features.fit_feature_space(documents_df), "duration_class"
    ) as examples:
        assert examples.rotation.is_needed
        fit = training.fit_classifier(examples, max_iterations=120)
        assert (
            fit.converged
            and not training.fit_classifier(examples, max_iterations=2).converged
        )
    assert_predictions_match(
        ReferenceLogisticRegression(rows, fit_idf(rows)),
        rows,
        index_by_key(fit.model.predict(documents_df)),
    )


def test_fit_skips_unneeded_rotation_and_reaches_optimum(spark, data_root):
    rows = [
        r
        for r in read_rows(f"{data_root}/sf0.01", "stored_issues")
        if r["duration_class"]
    ]
    documents_df = features.to_documents(
        create_df(spark, schemas.STORED_ISSUES, rows).coalesce(1)
    )
    feature_space = features.fit_feature_space(documents_df, max_terms=300)
    with prepared_examples(documents_df, feature_space, "duration_class") as examples:
        assert not examples.rotation.is_needed
        model = training.fit_classifier(examples).model
    reference = ReferenceLogisticRegression(
        rows, dict(zip(feature_space.terms, feature_space.idf, strict=True))
    )
    assert_predictions_match(reference, rows, index_by_key(model.predict(documents_df)))


def test_per_language_training_scans_input_once(spark, tmp_path):
    rows = make_edge_case_issues()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    issues_df = create_df(spark, schemas.STORED_ISSUES, rows).mapInArrow(
        count_rows, schemas.STORED_ISSUES
    )
    experiments.train_per_language(
        issues_df, CUTOFF, Table(spark, tmp_path / "models")
    ).collect()
    assert rows_read.value == len(rows)


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(Table(spark, tmp_path / "models", schemas.SAVED_MODELS))


def test_training_run_writes_reports_and_beats_majority_baseline(
    spark, data_root, tmp_path, registry
):
    issues_df = load(spark, f"{data_root}/sf0.01", "stored_issues")
    predictions_df = train_and_promote(issues_df, registry, str(tmp_path))

    def read_report(name):
        return Table(spark, tmp_path / "version-1" / name).read()

    accuracy = (
        read_report("classification_report").filter("entry = 'accuracy'").first().f1
    )
    baseline_accuracy = (
        max(values(read_report("class_balance").filter("split = 'test'"), "percentage"))
        / 100
    )
    assert accuracy > baseline_accuracy + 0.05
    assert (
        dict(values(read_report("metrics"), "run_name", "accuracy"))["test"] == accuracy
    )
    assert all(auc > 0.6 for auc in values(read_report("roc_auc"), "roc_auc"))
    assert values(read_report("feature_shapes"), "column_count") == [5008] * 3
    assert read_report("parameters").first().converged

    rescored_df = registry.production().model.predict(
        features.to_documents(features.filter_labelled(issues_df))
    )
    assert values(rescored_df, "row_id", "p1", "p5") == values(
        predictions_df, "row_id", "p1", "p5"
    )


def test_untrained_model_is_not_promoted(spark, tmp_path, registry):
    train_and_promote(
        create_df(spark, schemas.STORED_ISSUES, [make_stored_row(1)]),
        registry,
        str(tmp_path),
    )
    with pytest.raises(NoProductionModel):
        registry.production()


def test_refit_on_empty_input_is_promoted_unless_only_if_trained_is_set(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, saved_models=make_edge_case_tables()["saved_models"]
    )
    assert set(values(modelling.refit_and_promote_model(spark, data_dir), "stage")) == {
        "Production"
    }
    registry = ModelRegistry(Workspace(spark, "refit").copy(data_dir, "saved_models"))
    unpromoted_version = refit_production(
        load(spark, data_dir, "stored_issues"), registry, only_if_trained=True
    )
    assert registry.production().number < unpromoted_version.number


def test_run_on_empty_input_is_recorded_as_failed(spark, tmp_path, registry):
    runs_table = get_runs_table(spark, str(tmp_path))
    with pytest.raises(NothingToLearn):
        train_on_all(create_df(spark, schemas.STORED_ISSUES, []), registry, runs_table)
    assert values(runs_table.read(), "status", "model_version") == [("failed", None)]
    assert registry.rows().isEmpty()


def test_run_interrupted_before_report_is_not_promoted(
    spark, tmp_path, registry, stop_at_rename
):
    issues_df = create_df(
        spark, schemas.STORED_ISSUES, [make_stored_row(row_id) for row_id in range(5)]
    )
    with stop_at_rename(2):
        train_and_promote(issues_df, registry, str(tmp_path))
    assert set(values(registry.rows(), "stage")) == {"None"}


def test_experiments_save_reports_and_models(spark, tmp_path, registry):
    issues_df = create_df(
        spark, schemas.STORED_ISSUES, make_edge_case_issues()
    ).coalesce(1)

    def read_report(name):
        return Table(spark, tmp_path / name).read()

    experiments.cross_validate(issues_df, str(tmp_path), folds=2)
    assert values(read_report("folds"), "fold") == [1, 2]

    labels = values(
        experiments.backtest(issues_df, CUTOFF, str(tmp_path)), "duration_class"
    )
    baseline_accuracy = read_report("accuracy").first().majority_accuracy
    assert baseline_accuracy == pytest.approx(labels.count(1) / len(labels))

    predictions_df = experiments.fit_duration_regression(
        issues_df, CUTOFF, str(tmp_path)
    )
    errors = np.diff(values(predictions_df, "log_days", "predicted_log_days"))
    assert read_report("error").first().rmse == pytest.approx(
        math.sqrt((errors**2).mean())
    )
    assert "bug" in values(read_report("model"), "feature")

    experiments.tune_regularization(issues_df, CUTOFF, registry)
    assert set(values(registry.rows(), "model_version", "stage")) == {(1, "None")}

    experiments.train_per_language(
        issues_df, CUTOFF, Table(spark, tmp_path / "languages")
    )
    assert set(values(read_report("languages"), "language")) == set(LANGUAGES)
