import pytest

from issueclock import schemas
from issueclock.jobs.prediction import answer_requests, compare_versions
from issueclock.operators import scoring
from issueclock.sources.registry import ModelRegistry, NoProductionModel
from issueclock.sources.tables import Table
from tests.odd_tables import make_edge_case_tables
from tests.support import NOON, create_df, get_executed_plan, values


@pytest.fixture
def registry(spark, tmp_path):
    table = Table(spark, tmp_path / "models", schemas.SAVED_MODELS)
    table.append(
        create_df(spark, schemas.SAVED_MODELS, make_edge_case_tables()["saved_models"])
    )
    return ModelRegistry(table)


@pytest.fixture
def requests(spark):
    return create_df(
        spark, schemas.SCORING_REQUESTS, make_edge_case_tables()["scoring_requests"]
    )


def test_production_returns_latest_version_in_production_stage(registry):
    assert registry.production().number == 2
    registry.set_stage(2, "Archived")
    assert registry.production().model.space.terms == ("fix",)
    registry.set_stage(1, "Archived")
    with pytest.raises(NoProductionModel, match="No model is in Production"):
        registry.production()


def test_set_stage_rejects_unknown_versions_and_stages(registry):
    with pytest.raises(LookupError, match="no version 9"):
        registry.set_stage(9, "Archived")
    with pytest.raises(ValueError, match="stage"):
        registry.set_stage(1, "production")


def test_save_and_reload_preserves_predictions(registry, requests):
    original_rows = sorted(registry.rows().collect())
    model = registry.production().model
    assert registry.register(model).number == 4
    scored_dfs = [
        scoring.score(requests, m) for m in (model, registry.production().model)
    ]
    assert sorted(scored_dfs[0].collect()) == sorted(scored_dfs[1].collect())
    assert sorted(registry.rows([1, 2, 3]).collect()) == original_rows


def test_partially_written_version_is_not_promoted(registry, stop_at_rename):
    model = registry.load([1])[1]
    with stop_at_rename(0):
        registry.register(model)
    assert registry.production().number == 2


def test_rejects_model_exceeding_max_loaded_rows(registry):
    with pytest.raises(ValueError, match="More than 5 model rows"):
        ModelRegistry(registry.table, max_loaded_rows=5).production()


def test_versions_are_compared_in_batches_within_row_limit(spark, registry):
    issues_df = create_df(
        spark, schemas.STORED_ISSUES, make_edge_case_tables()["stored_issues"]
    )
    limited_registry = ModelRegistry(registry.table, max_loaded_rows=14)
    assert [list(group) for group in limited_registry.load_in_groups()] == [[1], [2, 3]]
    batched_metrics, unbatched_metrics = (
        values(
            compare_versions(issues_df, model_registry),
            "model_version",
            "accuracy",
            "log_loss",
        )
        for model_registry in (limited_registry, registry)
    )
    assert batched_metrics == unbatched_metrics


def test_flags_invalid_requests_and_scores_whitespace_only_text(spark, registry):
    texts = [(None, "b"), ("t", ""), (" ", " ")]
    rows = [(n, NOON, title, body, "Zig") for n, (title, body) in enumerate(texts)]
    responses_df = answer_requests(
        create_df(spark, schemas.SCORING_REQUESTS, rows), registry
    )
    # With no active features, classes 2 and 3 tie because their intercepts are equal.
    assert values(
        responses_df, "request_id", "is_valid", "predicted_class", "duration_label"
    ) == [
        (0, False, None, None),
        (1, False, None, None),
        (2, True, 2, "1-2 jours (Rapide)"),
    ]


def test_scoring_evaluates_model_once_without_shuffle(registry, requests):
    plan = get_executed_plan(answer_requests(requests, registry))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
