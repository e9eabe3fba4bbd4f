import sys
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest

from issueclock import schemas
from issueclock.jobs.ingest import FileLoader, ingest_new_files
from issueclock.ml.summarizers import (
    GenerationSettings,
    LeadingWords,
    ModelUnavailable,
    T5Summarizer,
)
from issueclock.operators.summaries import with_summaries
from issueclock.plans import ingestion, ingestion_sql
from issueclock.plans.inputs import PREFIX, copy_ledger, landing_table
from issueclock.session import get_shared_folder
from issueclock.sources.dataset import Workspace
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    create_df,
    values,
    write_tables,
)


def test_model_receives_full_prompts_and_settings_for_non_empty_bodies_only(spark):
    class EchoSummarizer:
        def load(self, settings):
            def generate(prompts):
                assert len(set(prompts)) == len(prompts) <= 2
                assert settings.prefix not in prompts
                return [(f"{settings.beams}|{prompt}", False) for prompt in prompts]

            return generate

    long_body = "word " * 5000
    bodies_df = create_df(
        spark, "id int, body string", enumerate([None, "", " ", "a", "a", long_body])
    )
    summarized_df = with_summaries(
        bodies_df.coalesce(1), EchoSummarizer(), prompts_per_call=2
    )
    assert [
        row[1:] for row in values(summarized_df, "id", "summary", "model_called")
    ] == [
        ("", False),
        ("", False),
        *[(f"4|summarize: {body}", True) for body in (" ", "a", "a", long_body)],
    ]


@pytest.mark.parametrize(
    ("words", "truncated"), [(3, False), (511, False), (512, True)]
)
def test_leading_words_caps_summary_length_and_flags_truncated_input(words, truncated):
    [summary] = LeadingWords().load(GenerationSettings())(
        ["summarize: " + "w\t\n" * words]
    )
    assert summary == (" ".join(["w"] * min(words, 150)), truncated)


def test_t5_receives_all_generation_settings(monkeypatch):
    # Mock the transformers package to record calls without loading a real model.
    mock_transformers = MagicMock()
    tokenizer = mock_transformers.AutoTokenizer.from_pretrained.return_value
    tokenizer.return_value.to.return_value = {"input_ids": "ids"}
    tokenizer.return_value.encodings = [SimpleNamespace(overflowing=["rest"])]
    tokenizer.batch_decode.return_value = ["short"]
    model = (
        mock_transformers.AutoModelForSeq2SeqLM.from_pretrained.return_value.to.return_value
    )
    monkeypatch.setitem(sys.modules, "transformers", mock_transformers)

    assert T5Summarizer().load(GenerationSettings())(["summarize: long"]) == [
        ("short", True)
    ]
    mock_transformers.AutoModelForSeq2SeqLM.from_pretrained.assert_called_once_with(
        "t5-small"
    )
    assert (
        tokenizer.call_args.kwargs.items()
        >= {"max_length": 512, "truncation": True}.items()
    )
    model.generate.assert_called_once_with(
        input_ids="ids",
        min_length=30,
        max_length=150,
        num_beams=4,
        length_penalty=2.0,
        early_stopping=True,
    )


@pytest.mark.parametrize(
    "query", [ingestion.summarize_bodies, ingestion.ingest_with_summaries]
)
def test_queries_fail_before_writing_when_t5_is_unavailable(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setitem(sys.modules, "transformers", None)
    mtimes_before = get_file_mtimes(get_shared_folder(spark))
    with pytest.raises(ModelUnavailable, match="t5-small needs"):
        query(spark, write_tables(tmp_path, **make_edge_case_tables()))
    assert get_file_mtimes(get_shared_folder(spark)) == mtimes_before


def test_ingest_with_summarizer_changes_only_bodies_and_stores_model_name(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, **make_edge_case_tables())
    workspace = Workspace(spark, "summaries")
    loader = FileLoader(
        workspace.issues(), workspace.table("quarantine"), LeadingWords()
    )
    ingest_new_files(
        landing_table(spark, data_dir), PREFIX, copy_ledger(workspace, data_dir), loader
    )
    stored_df = loader.issues.read()
    assert set(values(stored_df, "summarizer")) == {"leading-words"}
    sql = ingestion_sql.NEW_ISSUES_WITH_LEADING_WORDS
    assert_matches_sql(stored_df.select("path", *schemas.ISSUE_COLUMNS), sql, data_dir)
