import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from issueclock.llm import queries
from issueclock.llm.logistic import Examples, fit_logistic, sigmoid
from issueclock.llm.toxicity import (
    drop_toxic,
    fit_chain,
    fit_from_binary_labels,
    score_toxicity,
)
from tests.llm.support import documents, edited, generate_text
from tests.support import collect_dicts, create_df, values

# Synthetic toxic terms: "grr" is labelled rude, "bam" violent, and either implies toxic.
EXAMPLES_SCHEMA = "text string, rude int, violent boolean, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    rows = [(None, 0, False, 0), ("", None, None, None)]
    for seed in range(400):
        rude, violent = seed % 7 == 0, seed % 11 == 0
        text = generate_text(seed, 40) + " Grr! grr" * rude + " “BAM”, bam" * violent
        rows.append(
            (text, int(rude), violent if seed % 5 else None, int(rude or violent))
        )
    return fit_chain(
        create_df(spark, EXAMPLES_SCHEMA, rows), ["rude", "violent", "toxic"]
    )


def test_logistic_regression_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 6))
    sample_weights = rng.random(200)
    prior = rng.normal(size=6)
    labels = (features[:, 0] + rng.normal(size=200) > 0).astype(float)
    weights = fit_logistic(
        Examples.from_dense(features), labels, sample_weights, prior, 0.5
    )
    gradient = features.T @ (
        sample_weights * (sigmoid(features @ weights) - labels)
    ) + 0.5 * (weights - prior)
    assert np.abs(gradient).max() < 1e-2


def test_chain_distinguishes_categories_and_uses_them_in_final_classifier(spark, chain):
    rows = [
        (1, f"{generate_text('a', 30)} grr grr"),
        (2, f"bam {generate_text('b', 30)} bam"),
        (3, generate_text("c", 30)),
    ]
    scored = collect_dicts(
        score_toxicity(documents(spark, rows), chain).orderBy("doc_id")
    )
    assert [
        {category for category, score in row["category_scores"] if score > 0.5}
        for row in scored
    ] == [
        {"rude", "toxic"},
        {"violent", "toxic"},
        set(),
    ]
    assert min(chain.accuracy) > 0.98 and all(chain.links[-1][-2:] > 1)


def test_near_duplicate_toxic_examples_do_not_inflate_vocabulary(spark):
    spam = " ".join(f"word{idx}" for idx in range(700))
    rows = [(f"{edited(spam, seed, 5)} grr", 1, False, 1) for seed in range(40)]
    rows += [(f"{generate_text(seed, 40)} grr", 1, False, 1) for seed in range(15)]
    rows += [(generate_text(seed, 40), 0, False, 0) for seed in range(100, 400)]
    assert (
        len(fit_chain(create_df(spark, EXAMPLES_SCHEMA, rows), ["rude", "toxic"]).terms)
        < 20
    )


def test_unseen_word_forms_are_matched_by_stem(spark):
    rows = [
        (f"{generate_text(seed, 40)} snarg{seed}a snarg{seed}b", 1, False, 1)
        for seed in range(20)
    ]
    rows += [
        (f"{generate_text(seed, 40)} snarl", 0, False, 0) for seed in range(100, 300)
    ]
    model = fit_chain(create_df(spark, EXAMPLES_SCHEMA, rows), ["toxic"])
    texts = [
        f"{generate_text('new', 40)} {words}"
        for words in ("snargish snargs", "snarls snarled")
    ]
    assert (model.probabilities(pa.array(texts))[:, -1] > 0.5).tolist() == [True, False]


def test_seed_terms_are_learnt_from_few_examples_and_ignored_if_unseen(spark):
    rows = [(f"{generate_text(seed, 40)} grr grr", 1, False, 1) for seed in range(2)]
    rows += [
        (f"{generate_text(seed, 40)} bam bam", 1, True, 1) for seed in range(10, 20)
    ]
    rows += [(generate_text(seed, 40), 0, False, 0) for seed in range(100, 160)]
    model = fit_chain(
        create_df(spark, EXAMPLES_SCHEMA, rows), ["toxic"], suspects=["GRR", "unseen"]
    )
    texts = [
        f"{generate_text('new', 40)} {words}" for words in ("grr grr", "unseen unseen")
    ]
    assert (model.probabilities(pa.array(texts))[:, -1] > 0.5).tolist() == [True, False]


def test_meets_recall_and_false_positive_targets_on_holdout_set(spark, data_root):
    docs, labels = (
        queries.read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    model = fit_from_binary_labels(docs, labels.filter("doc_id % 5 != 0"))
    holdout_labels = labels.filter("doc_id % 5 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    outcomes = values(
        score_toxicity(docs.join(holdout_labels, "doc_id"), model), "truth", "toxic"
    )
    true_positives = outcomes.count((True, True))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((True, False))) > 0
    assert outcomes.count((False, True)) <= 0.005 * len(outcomes)


def test_handles_edge_case_documents(spark, chain):
    long_text = generate_text("long", 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " grr" * 1200),
        (None, "grr"),
        (5, "ok"),
        (5, "ok"),
    ]
    docs = documents(spark, rows).withColumns({"toxic": lit("mine"), "row": lit(1)})
    filtered = drop_toxic(docs, chain)
    assert filtered.dtypes == docs.dtypes
    assert values(filtered, "doc_id", "toxic") == [
        (doc_id, "mine") for doc_id in (1, 2, 3, 5, 5)
    ]
    assert values(score_toxicity(docs, chain).filter("toxic"), "doc_id") == [None, 4]


def test_keeps_all_documents_without_usable_labels(spark, chain):
    docs = documents(spark, [(1, "grr idiot")])
    untrained = fit_from_binary_labels(
        docs, create_df(spark, "doc_id long, toxic int", [(1, None), (None, 1)])
    )
    assert values(drop_toxic(docs, untrained), "doc_id") == [1]
    assert score_toxicity(documents(spark, []), chain).collect() == []
