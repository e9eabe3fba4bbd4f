"""Check the scans and shuffles in the queries' physical plans."""

import re

import pytest

from issueclock.plans.index import named_queries
from tests.support import get_executed_plan


@pytest.fixture
def final_plan(spark, data_root):
    def get_final_plan(name):
        result_df = named_queries()[name](spark, f"{data_root}/sf0.01")
        result_df.collect()
        return get_executed_plan(result_df).partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "name",
    [
        "list_landing_files",
        "read_json_files",
        "shape_issue_rows",
        "tokenize_text",
        "score_issues",
    ],
)
def test_row_wise_queries_do_not_shuffle(final_plan, name):
    assert "Exchange" not in final_plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_issues",
        "class_shares_by_language",
        "classification_report",
        "duration_histogram",
        "stars_box_by_language",
        "stars_duration_correlation",
    ],
)
def test_aggregations_scan_once_and_prune_text_columns(final_plan, name):
    [schema] = re.findall(r"ReadSchema: (.*)", final_plan(name))
    assert "title" not in schema and "body" not in schema and not schema.endswith("...")


def test_nest_repo_issues_scans_catalogue_and_issue_text_once(final_plan):
    read_schemas = re.findall(r"ReadSchema: (.*)", final_plan("nest_repo_issues"))
    assert sum("stargazers_count" in schema for schema in read_schemas) == 1
    assert sum("title" in schema for schema in read_schemas) == 1


def test_filters_are_pushed_down(final_plan):
    assert "StringStartsWith(path,topics/git_data/year=2025/)" in final_plan(
        "read_json_files"
    )
    assert "EqualTo(state,closed)" in final_plan("repo_resolution_summary")
