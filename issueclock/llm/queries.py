"""Named queries that run each corpus operator on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, sha2, size

from issueclock.llm.decontamination import find_contamination
from issueclock.llm.licences import fit_licence_model, scan_licences
from issueclock.llm.main_text import extract_main_text
from issueclock.llm.near_duplicates import link_documents
from issueclock.llm.neighbours import find_nearest_neighbours
from issueclock.llm.repeats import find_repeats
from issueclock.llm.sharding import ShardTable, assign_shards
from issueclock.llm.tokenization import encode
from issueclock.llm.toxicity import fit_from_binary_labels, score_toxicity

QUERY_ID_MODULUS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing menus, adverts and other boilerplate."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication statistics and a hash of the remaining text per document.

    A passage is a duplicate if it repeats at least 50 bytes of an earlier document.
    """
    return find_repeats(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier chain fitted on the labelled documents."""
    docs = _read_document_texts(spark, data_dir)
    chain = fit_from_binary_labels(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, chain).select(
        "doc_id", "toxic", "toxicity", "category_scores"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate documents (Jaccard threshold 0.75 on five-word shingles)."""
    return link_documents(_read_document_texts(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    return find_contamination(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode documents as token ids, validated against SentencePiece and by round-trip decoding."""
    return encode(_read_document_texts(spark, data_dir)).drop("text")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a lookup table slot and one of 256 shards."""
    return assign_shards(read_table(spark, data_dir, "documents"), ShardTable.fill())


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence family and the paragraphs that declare it."""
    return scan_licences(
        _read_document_texts(spark, data_dir), fit_licence_model(spark)
    ).drop("text")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
