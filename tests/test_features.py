from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from issueclock import schemas
from issueclock.ml import features, split
from issueclock.plans import featurization
from tests import brute_force
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    create_df,
    get_executed_plan,
    read_rows,
    make_stored_row,
    values,
)


def documents(spark, rows):
    return features.to_documents(create_df(spark, schemas.STORED_ISSUES, rows))


def make_corpus(spark, *titles):
    return documents(
        spark, [make_stored_row(n, title=title) for n, title in enumerate(titles)]
    )


def test_term_in_every_document_has_idf_of_one(spark):
    space = features.fit_feature_space(
        make_corpus(spark, "bug bug fix", "bug ui", "bug")
    )
    assert space.terms == ("bug", "fix", "ui")
    assert space.idf == pytest.approx((1, 1.6931, 1.6931), abs=1e-4)


def test_vocabulary_cutoff_breaks_ties_by_code_point(spark):
    space = features.fit_feature_space(
        make_corpus(spark, "ui ui 𠮷𠮷 ｆｕｌｌ été"), max_terms=3
    )
    assert space.terms == ("ui", "été", "ｆｕｌｌ")


def test_feature_vectors_match_brute_force_reference(spark):
    rows = make_edge_case_tables()["stored_issues"]
    space = features.fit_feature_space(documents(spark, rows), max_terms=9)
    vectors = (
        documents(spark, rows)
        .select("row_id", space.vector())
        .orderBy("row_id")
        .collect()
    )
    design_matrix = brute_force.DesignMatrix(
        rows, brute_force.fit_idf(rows, max_terms=9)
    )
    expected = design_matrix.times(np.eye(space.width + 1))[:, :-1]
    assert np.allclose(
        [vector.toArray() for _, vector in vectors], expected, rtol=1e-12, atol=0
    )


def test_jointly_fitted_feature_spaces_match_individual_fits(spark):
    df = documents(spark, make_edge_case_tables()["stored_issues"])
    subsets = {"fast": [1, 2], "slow": [2, 3, 5], "absent": [77]}
    assert features.fit_feature_spaces(df, "duration_class", subsets, max_terms=6) == {
        name: features.fit_feature_space(
            df.filter(col("duration_class").isin(labels)), max_terms=6
        )
        for name, labels in subsets.items()
    }


def test_tfidf_weights_are_computed_without_shuffle(spark, data_root):
    assert "Exchange" not in get_executed_plan(
        featurization.tfidf_weights(spark, f"{data_root}/sf0.001")
    )


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [([11, 7, 5], [9, 5, 4]), ([1, 1, 1, 1, 1], [1, 1, 1, 1, 0]), ([1], [0]), ([], [])],
)
def test_train_quotas_use_largest_remainder_method(sizes, quotas):
    assert split.train_quotas(dict(enumerate(sizes))) == dict(enumerate(quotas))


@settings(max_examples=10, deadline=None, database=None)
@given(
    sizes=st.dictionaries(st.integers(1, 5), st.integers(1, 30_000), min_size=1),
    test_share=st.sampled_from(
        [Fraction(0), Fraction(1, 5), Fraction(1, 2), Fraction(1)]
    ),
)
def test_stratified_split_matches_train_quotas_exactly(spark, sizes, test_share):
    labels = np.repeat(list(sizes), list(sizes.values())).tolist()
    df = create_df(spark, "row_id bigint, duration_class int", enumerate(labels))
    train_df = split.stratified_split(df, test_share).filter("split = 'train'")
    quotas = split.train_quotas(sizes, test_share)
    assert Counter(values(train_df, "duration_class")) == Counter(quotas)


def test_stratified_split_is_deterministic_order_independent_and_shuffle_free(spark):
    df = spark.range(4000).selectExpr(
        "id AS row_id", "INT(id % 3 + 1) AS duration_class"
    )

    def get_test_ids(labelled_df, **options):
        return values(
            split.stratified_split(labelled_df, **options).filter("split = 'test'"),
            "row_id",
        )

    test_ids = get_test_ids(df)
    assert test_ids == get_test_ids(df.orderBy(desc("row_id")).repartition(3))
    assert test_ids != get_test_ids(df, seed=7)
    assert all(150 < count < 250 for count in np.bincount(np.array(test_ids) // 1000))
    assert "Exchange" not in get_executed_plan(split.stratified_split(df))


def test_stratified_split_rejects_duplicate_row_ids(spark):
    with pytest.raises(ValueError, match="unique row_id"):
        split.stratified_split(
            spark.range(10).selectExpr("1L AS row_id", "1 AS duration_class")
        )


def test_stratified_split_covers_exactly_the_labelled_rows(spark, data_root):
    rows = read_rows(f"{data_root}/sf0.01", "stored_issues")
    result = featurization.stratified_split(spark, f"{data_root}/sf0.01")
    expected = [
        (row["row_id"], row["duration_class"]) for row in rows if row["duration_class"]
    ]
    assert values(result, "row_id", "duration_class") == sorted(expected)


def test_duplicates_share_a_fold_and_null_ids_are_evenly_distributed(spark):
    issue_id_expr = "IF(id < 3000, id % 1000, NULL) AS issue_id"
    df = spark.range(6000).selectExpr("id AS row_id", issue_id_expr)
    folds_df = df.withColumn("fold", split.fold_number())
    assert (
        len(set(values(folds_df.filter("issue_id IS NOT NULL"), "issue_id", "fold")))
        == 1000
    )
    fold_sizes = Counter(values(folds_df.filter("issue_id IS NULL"), "fold"))
    assert sorted(fold_sizes) == [1, 2, 3, 4, 5] and all(
        520 < size < 680 for size in fold_sizes.values()
    )
