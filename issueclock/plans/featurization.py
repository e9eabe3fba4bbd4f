"""Feature engineering queries: text, tokens, vocabulary, feature vectors and train/test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, unwrap_udt

from issueclock.functions import text
from issueclock.ml import features, inspection, split
from issueclock.operators import catalog, sketches
from issueclock.sources.dataset import Workspace, load


def issue_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each stored row's title and body into a ``text`` column."""
    return load(spark, data_dir, "stored_issues").select(
        "row_id", text.issue_text().alias("text")
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text, language and label of each labelled issue."""
    return features.training_rows(load(spark, data_dir, "stored_issues"))


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens and token count of each labelled issue."""
    return _load_documents(spark, data_dir).selectExpr(
        "row_id", "tokens", "size(tokens) AS token_count"
    )


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent terms in labelled issues, with feature index and IDF."""
    return features.build_vocabulary(_load_documents(spark, data_dir))


def approx_top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 5,000 terms in raw closed issues, without counting rare tokens exactly."""
    closed_issues = catalog.issues_in_state(
        load(spark, data_dir, "api_issues"), "closed"
    )
    return sketches.frequent_terms(
        features.to_documents(closed_issues), features.MAX_TERMS
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for vocabulary terms in labelled issues, L2-normalised per issue."""
    documents = _load_documents(spark, data_dir)
    entries = features.fit_feature_space(documents).terms_only().entries()
    return documents.select("row_id", inline(entries)).selectExpr(
        "row_id", "feature AS term", "occurrences AS term_count", "value AS weight"
    )


def language_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each labelled issue's language as eight indicators, all 0 if unrecognised."""
    indicators = ", ".join(
        f"INT(slot <=> {index})" for index in range(len(features.LANGUAGES))
    )
    indexed_issues = _load_labelled_issues(spark, data_dir).withColumn(
        "slot", features.language_slot()
    )
    return indexed_issues.selectExpr(
        "row_id", "language", f"array({indicators}) AS indicators"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each labelled issue's sparse vector and label, and return a summary of each vector."""
    documents = _load_documents(spark, data_dir)
    feature_space = features.fit_feature_space(documents)
    vectors = documents.select(
        "row_id", "duration_class", feature_space.vector().alias("features")
    )
    stored_vectors = Workspace(spark, "features").table("features").replace(vectors)
    language_index = f"array_max(vector.indices) - {len(feature_space.terms)}"
    return stored_vectors.withColumn("vector", unwrap_udt("features")).selectExpr(
        "row_id",
        "vector.size AS width",
        f"IF({language_index} >= 0, {language_index}, NULL) AS language_slot",
        "vector.indices",
        "aggregate(vector.values, 0D, (total, value) -> total + value) AS value_sum",
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, dense size in bytes and non-zero count of each feature block."""
    return features.feature_profile(_load_documents(spark, data_dir))


def top_terms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive terms for each duration class."""
    documents = _load_documents(spark, data_dir)
    return inspection.marking_terms(documents, features.fit_feature_space(documents))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of labelled issues with exact class sizes."""
    return split.stratified_split(
        _load_labelled_issues(spark, data_dir).select("row_id", "duration_class")
    )


def class_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class distributions for the full, train and test sets of the stratified split."""
    return split.class_balance(stratified_split(spark, data_dir))


def _load_labelled_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.filter_labelled(load(spark, data_dir, "stored_issues"))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.to_documents(_load_labelled_issues(spark, data_dir))
