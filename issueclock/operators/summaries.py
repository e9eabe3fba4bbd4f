"""Batch inference of a summariser over issue bodies."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pandas_udf

from issueclock.functions.text import null_to_empty
from issueclock.ml.summarizers import GenerationSettings, Summarizer

PROMPTS_PER_CALL = 32


def with_summaries(
    issues: DataFrame,
    summarizer: Summarizer,
    settings: GenerationSettings | None = None,
    prompts_per_call: int = PROMPTS_PER_CALL,
) -> DataFrame:
    """Summarise ``body``, adding ``summary``, ``model_called`` and ``truncated`` columns.

    ``truncated`` indicates whether the model input was truncated. Null and empty bodies skip
    inference and get an empty summary. Within an Arrow batch, bodies are deduplicated and grouped
    by length to reduce padding.
    """
    settings = settings or GenerationSettings()

    @pandas_udf("summary string, model_called boolean, truncated boolean")
    def summarize(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        generate = summarizer.load(settings)
        for bodies in batches:
            results = {"": ("", False, False)}
            pending_bodies = sorted(set(bodies) - results.keys(), key=len)
            for start in range(0, len(pending_bodies), prompts_per_call):
                chunk = pending_bodies[start : start + prompts_per_call]
                summaries = generate([settings.prefix + body for body in chunk])
                for body, (text, truncated) in zip(chunk, summaries, strict=True):
                    results[body] = (text, True, truncated)
            rows = [results[body] for body in bodies]
            yield pd.DataFrame(rows, columns=["summary", "model_called", "truncated"])

    summarized = issues.withColumn("result", summarize(null_to_empty("body")))
    return summarized.select("*", "result.*").drop("result")


def replace_bodies(issues: DataFrame, summarizer: Summarizer) -> DataFrame:
    """Replace each body with its summary and add a ``summarizer`` name column."""
    summarized = with_summaries(issues, summarizer).withColumn("body", col("summary"))
    return summarized.select(*issues.columns).withColumn(
        "summarizer", lit(summarizer.name)
    )
