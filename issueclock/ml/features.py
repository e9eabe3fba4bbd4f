"""Feature extraction for issues: TF-IDF weights of frequent terms, then a one-hot language.

Features are computed from *documents*: rows with a ``tokens`` and a ``language`` column. Fitting a
vocabulary shuffles term counts once; applying it requires no shuffle.
"""

from collections.abc import Callable, Collection, Hashable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrow_udf,
    asc,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    nullifzero,
    when,
)
from pyspark.sql.types import DataType

from issueclock.functions.durations import is_valid_class
from issueclock.functions.text import issue_text, tokenize
from issueclock.ml.sparse import SparseBatch, featurize, to_struct_array
from issueclock.ml.split import TEST_SHARE
from issueclock.operators import skew
from issueclock.session import cached, get_shuffle_partitions

MAX_TERMS = 5000
# Issue columns required by the classifier.
INPUTS = ("title", "body", "language", "duration_class")

# One-hot encoded languages, in feature order. Any other language is encoded as all zeros.
LANGUAGES = ("Python", "Java", "JavaScript", "C++", "Ruby", "Go", "PHP", "Other")
MISSING_LANGUAGE = "unknown"
PRESELECTED_LANGUAGE = "Python"

BYTES_PER_CELL = 8


@dataclass(frozen=True)
class FeatureSpace:
    """A fitted vocabulary. Its size is set by a parameter and does not grow with the data."""

    terms: tuple[str, ...] = ()
    idf: tuple[float, ...] = ()
    languages: tuple[str, ...] = LANGUAGES

    @property
    def width(self) -> int:
        return len(self.terms) + len(self.languages)

    @property
    def kinds(self) -> tuple[str, ...]:
        return ("term",) * len(self.terms) + ("language",) * len(self.languages)

    @property
    def names(self) -> tuple[str, ...]:
        return self.terms + self.languages

    def column(
        self, transform: Callable[[SparseBatch], pa.Array], data_type: DataType | str
    ) -> Column:
        """Return a column computed by applying ``transform`` to each featurized batch."""
        vocabulary = (self.terms, self.idf, self.languages)

        @arrow_udf(data_type)
        def transform_batch(tokens: pa.Array, language: pa.Array) -> pa.Array:
            return transform(featurize(tokens, language, *vocabulary))

        return transform_batch("tokens", "language")

    def vector(self) -> Column:
        """Return each document's features as a sparse Spark ML vector."""
        return self.column(SparseBatch.vectors, VectorUDT())

    def entries(self) -> Column:
        """List each document's non-zero features as ``kind, feature, occurrences, value``."""
        kinds, names = self.kinds, self.names

        def build_entries(batch: SparseBatch) -> pa.Array:
            entries = to_struct_array(
                kind=pa.array(kinds, pa.string()).take(batch.columns),
                feature=pa.array(names, pa.string()).take(batch.columns),
                occurrences=batch.counts.astype(np.int32),
                value=batch.values,
            )
            return batch.per_row(entries)

        entry_schema = "kind string, feature string, occurrences int, value double"
        return self.column(build_entries, f"array<struct<{entry_schema}>>")

    def terms_only(self) -> "FeatureSpace":
        return FeatureSpace(self.terms, self.idf, languages=())


def filter_labelled(issues: DataFrame) -> DataFrame:
    return issues.filter(is_valid_class("duration_class"))


def training_rows(issues: DataFrame) -> DataFrame:
    """Return the IDs, text, language and label of every labelled issue."""
    return (
        filter_labelled(issues)
        .select(
            "row_id",
            "issue_id",
            issue_text().alias("text"),
            "language",
            "duration_class",
        )
        .fillna({"language": MISSING_LANGUAGE})
    )


def to_documents(issues: DataFrame) -> DataFrame:
    """Replace ``title`` and ``body`` with their ``tokens``."""
    return issues.withColumn("tokens", tokenize(issue_text())).drop("title", "body")


def labelled_documents(issues: DataFrame) -> DataFrame:
    return to_documents(filter_labelled(issues))


def cached_documents(issues: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache documents so that a job that both fits and scores reads and tokenizes the text once.

    Rows are repartitioned evenly because every solver iteration waits for the largest partition.
    """
    return cached(
        to_documents(issues.repartition(get_shuffle_partitions(issues.sparkSession)))
    )


def language_slot(languages: tuple[str, ...] = LANGUAGES) -> Column:
    """Return the zero-based index of a row's language in ``languages``, or null if absent."""
    position = array_position(lit(list(languages)), col("language"))
    return (nullifzero(position) - 1).cast("int")


def build_vocabulary(documents: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Return the most frequent terms with counts and smoothed IDF, indexed in code point order."""
    return (
        _count_terms(documents)
        .orderBy(*_by_frequency())
        .limit(max_terms)
        .withColumn("documents", documents.select(count("*")).scalar())
        .select(
            "term",
            expr("row_number() OVER (ORDER BY term) - 1 AS term_index"),
            "total_count",
            "doc_count",
            _idf(),
        )
    )


def fit_feature_space(documents: DataFrame, max_terms: int = MAX_TERMS) -> FeatureSpace:
    return _to_feature_space(
        build_vocabulary(documents, max_terms).select("term", "idf").toArrow()
    )


def fit_feature_spaces(
    documents: DataFrame,
    split_col: str,
    splits_by_name: Mapping[Hashable, Collection],
    max_terms: int = MAX_TERMS,
) -> dict[Hashable, FeatureSpace]:
    """Fit one feature space per name, on the documents whose ``split_col`` is among its splits.

    The text is read once and terms are counted per split, even if several spaces share a document.
    """
    space_ids = [
        when(col(split_col).isin(list(splits)), space_id)
        for space_id, splits in enumerate(splits_by_name.values())
    ]

    def sum_by_space(counts_df: DataFrame, *keys: str) -> DataFrame:
        totals = [
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name not in (split_col, *keys)
        ]
        exploded_df = counts_df.withColumn(
            "space", explode(array_compact(array(*space_ids)))
        )
        return exploded_df.groupBy("space", *keys).agg(*totals)

    doc_counts_df = sum_by_space(
        documents.groupBy(split_col).agg(expr("count(*) AS documents"))
    )
    term_counts_df = sum_by_space(_count_terms(documents, split_col), "term")
    top_terms_df = skew.top_k_per_group(
        term_counts_df, ["space"], _by_frequency(), max_terms, "place"
    )
    idf_table = (
        top_terms_df.join(doc_counts_df, "space")
        .select("space", "term", _idf())
        .toArrow()
    )
    return {
        name: _to_feature_space(
            idf_table.filter(pc.equal(idf_table["space"], space_id))
        )
        for space_id, name in enumerate(splits_by_name)
    }


def feature_profile(
    documents: DataFrame,
    max_terms: int = MAX_TERMS,
    test_fraction: Fraction = TEST_SHARE,
) -> DataFrame:
    """Compute each feature block's shape, dense size and non-zero count without building it."""
    term_stats_df = build_vocabulary(documents, max_terms).selectExpr(
        "count(*) AS terms", "sum(doc_count) AS term_cells"
    )
    row_stats_df = documents.select(
        count("*").alias("n"), count(language_slot()).alias("slot_cells")
    )
    totals_df = term_stats_df.unionByName(row_stats_df, allowMissingColumns=True)
    num_languages = len(LANGUAGES)
    numerator, denominator = test_fraction.as_integer_ratio()
    return (
        totals_df.selectExpr(
            *[f"coalesce(sum({name}), 0) AS {name}" for name in totals_df.columns]
        )
        .selectExpr(f"""stack(4,
                'terms', n, terms, term_cells,
                'language', n, {num_languages}L, slot_cells,
                'combined', n, terms + {num_languages}, term_cells + slot_cells,
                'test', (n * {numerator} + {denominator - 1}) DIV {denominator}, terms + {num_languages}, NULL
            ) AS (block, row_count, width, non_zeros)""")
        .selectExpr(
            "block",
            "row_count",
            "INT(width) AS column_count",
            "row_count * width AS cells",
            f"{BYTES_PER_CELL} * row_count * width AS dense_bytes",
            "non_zeros",
        )
    )


def _count_terms(documents: DataFrame, *group_cols: str) -> DataFrame:
    """Occurrences of each term and the documents holding it, combined before the shuffle.

    A document's tokens are followed by its distinct tokens, so one aggregate gives both counts
    without a shuffle of document ids.
    """
    combined_tokens = "concat(tokens, array_distinct(tokens))"
    return (
        documents.selectExpr(*group_cols, "tokens", "size(tokens) AS length")
        .selectExpr(
            *group_cols, "length", f"posexplode({combined_tokens}) AS (at, term)"
        )
        .groupBy(*group_cols, "term")
        .agg(
            expr("count_if(at < length) AS total_count"),
            expr("count_if(at >= length) AS doc_count"),
        )
    )


def _by_frequency() -> list[Column]:
    return [desc("total_count"), asc("term")]


def _idf() -> Column:
    """Return the smoothed IDF. Unlike in Spark ML, a term found in every document has weight 1."""
    return expr("ln((1 + documents) / (1 + doc_count)) + 1 AS idf")


def _to_feature_space(idf_table: pa.Table) -> FeatureSpace:
    sorted_table = idf_table.sort_by("term")
    return FeatureSpace(
        tuple(sorted_table["term"].to_pylist()), tuple(sorted_table["idf"].to_pylist())
    )
