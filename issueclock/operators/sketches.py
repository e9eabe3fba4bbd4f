"""Approximate counts from fixed-size sketches, for when exact counts would shuffle too much."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_agg, lit

# 2^15 registers give a standard error of 0.6%.
HLL_PRECISION = 15

# Tracking this many terms keeps each count's error below 1/100,000 of the total token count.
TRACKED_TERMS = 380_000
MERGE_SALT_BUCKETS = 256
MERGE_BUCKET_GROUPS = 16


def distinct_issues(issues: DataFrame) -> DataFrame:
    """Count rows and estimate distinct issue IDs, for ``scope`` 'all' and for each 'language'.

    One scan builds a HyperLogLog sketch per language; their union gives the overall estimate.
    """
    by_language = (
        issues.filter("issue_id IS NOT NULL")
        .groupBy("language")
        .agg(
            expr("count(*) AS row_count"),
            hll_sketch_agg("issue_id", HLL_PRECISION).alias("sketch"),
        )
    )
    overall = by_language.selectExpr(
        "'all' AS scope",
        "STRING(NULL) AS language",
        "coalesce(sum(row_count), 0) AS row_count",
        "hll_union_agg(sketch, true) AS sketch",
    )
    # A filter would be pushed down to the scan, preventing the two branches from sharing it.
    non_null_languages = by_language.selectExpr(
        "explode(IF(language IS NULL, array(), array('language'))) AS scope", "*"
    )
    return overall.unionByName(non_null_languages).selectExpr(
        "scope",
        "language",
        "row_count",
        "least(hll_sketch_estimate(sketch), row_count) AS distinct_issues",
    )


def frequent_terms(
    documents: DataFrame, limit: int, tracked: int = TRACKED_TERMS
) -> DataFrame:
    """Return the most frequent ``tokens`` with estimated counts and the exact total token count.

    Each task builds a Misra-Gries sketch, which evicts rare tokens instead of shuffling them.
    Sketches are merged by salt bucket, then by bucket group, so no single task merges them all.
    """
    merged_sketch = expr(f"approx_top_k_combine(sketch, {tracked}) AS sketch")
    return (
        documents.selectExpr(
            f"spark_partition_id() % {MERGE_SALT_BUCKETS} AS lane", "tokens"
        )
        .selectExpr("lane", "explode(tokens) AS term")
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(term, {tracked}) AS sketch"),
            expr("count(*) AS tokens"),
        )
        .groupBy(col("lane") % MERGE_BUCKET_GROUPS)
        .agg(merged_sketch, expr("sum(tokens) AS tokens"))
        # Group by a constant so empty input yields no rows; a global aggregate would fail.
        .groupBy(lit(True))
        .agg(merged_sketch, expr("sum(tokens) AS total_tokens"))
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {limit}))", "total_tokens")
        .selectExpr("item AS term", "count AS estimated_count", "total_tokens")
    )
