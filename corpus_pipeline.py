"""Clean and tokenise raw documents for training.

The pipeline filters toxic documents, removes near-duplicates, removes passages that appear in an
earlier document, drops documents that contain a benchmark item, and tokenises the rest. Each
stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All
stages except the last preserve the input columns.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from issueclock.llm.decontamination import drop_contaminated
from issueclock.llm.near_duplicates import drop_near_duplicates
from issueclock.llm.queries import read_table
from issueclock.llm.repeats import remove_repeats
from issueclock.llm.scratch import ScratchDir
from issueclock.llm.tokenization import encode
from issueclock.llm.toxicity import drop_toxic, fit_from_binary_labels
from issueclock.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on the labels. Null texts are kept."""
    training_tables = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return drop_toxic(docs, fit_from_binary_labels(*training_tables))


def merge_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates, keeping the smallest id in each group.

    Texts with no words are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50 bytes or more. Drop a document only if this empties it."""
    return remove_repeats(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its verified token ids, which are null for a null text."""
    return encode(docs).drop("text")


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", merge_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents table, materialising each intermediate result."""
    scratch = ScratchDir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
