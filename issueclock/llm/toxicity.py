"""Toxicity scoring with a chain of linear classifiers (Read et al., 2011).

Each classifier predicts one category from a text's terms and the probabilities of the preceding
classifiers. Training uses out-of-fold probabilities, so later classifiers weight them according to
how reliable they are on unseen text.

A text's terms are all its words and their stems. Inflections and compounds share a stem, so rare
forms are learned together and forms absent from the training data still contribute to the score.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    explode,
    log,
    lower,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from issueclock.llm.arrays import release_memory, run_start_mask, iter_slices, to_lists
from issueclock.llm.columns import bounded_sample, named, sanitize_utf8, with_fields
from issueclock.llm.logistic import Examples, fit_logistic, sigmoid
from issueclock.llm.scratch import ScratchDir
from issueclock.llm.shingles import (
    WordHashes,
    hash_alphanumeric_words,
    build_shingle_sets,
    hash_words_and_stems,
)
from issueclock.session import cached

MAX_EXAMPLES = 20_000
TERMS_PER_CATEGORY = 500
NUM_FOLDS = 4
L2_PENALTY = 0.01
PRIOR_LOG_ODDS = -3.0
PRIOR_SCALES = 0.5, 1.0, 2.0, 4.0
# Chi-squared critical value for p = 0.0001 with one degree of freedom.
SIGNIFICANCE_THRESHOLD = 15.14
MIN_ODDS_RATIO = 4
REJECTION_THRESHOLD = 0.5
PREFILTER_HASH_BITS = 16
SHINGLE_SIZES = 3, 4, 5
PREFIX_BYTE_LENGTHS = 4, 5, 6

# English keywords used to categorize texts already labelled toxic. A keyword must not be a common
# word in another language.
CATEGORY_KEYWORDS = {
    "insult": ["idiot", "moron", "stupid", "fool", "dumb", "loser", "imbecile"],
    "contempt": [
        "scum",
        "trash",
        "filth",
        "vermin",
        "worthless",
        "disgusting",
        "subhuman",
    ],
    "threat": ["kill", "murder", "shoot", "strangle", "lynch"],
}


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain with one classifier per category.

    ``terms`` holds term hashes in ascending order. ``links[i]`` holds the weights of classifier
    ``i``: one per term, an intercept, and one per preceding classifier. ``accuracy`` holds each
    classifier's out-of-fold accuracy.
    """

    categories: tuple[str, ...]
    terms: np.ndarray
    links: tuple[np.ndarray, ...]
    accuracy: tuple[float, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        prefilter = np.zeros(1 << PREFILTER_HASH_BITS, bool)
        prefilter[self.terms.astype(np.uint16)] = True
        hash_groups = hash_words_and_stems(texts, PREFIX_BYTE_LENGTHS)
        coords = []
        for hashes, offsets in hash_groups:
            positions = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
            positions = positions[np.isin(hashes[positions].view(np.int64), self.terms)]
            columns = self.terms.searchsorted(hashes[positions].view(np.int64))
            coords.append((offsets.searchsorted(positions, "right") - 1, columns))
        rows, columns = map(np.concatenate, zip(*coords, strict=True))
        word_weights = _word_weights(hash_groups[0].offsets)
        term_features = Examples(
            (len(texts), len(self.terms)), rows, columns, word_weights[rows]
        )

        chain_features = np.ones((len(texts), 1))
        for weights in self.links:
            chain_features = np.column_stack(
                [
                    chain_features,
                    sigmoid(term_features.extended(chain_features).dot(weights)),
                ]
            )
        return chain_features[:, 1:]


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = REJECTION_THRESHOLD
) -> DataFrame:
    """Add a ``category_scores`` map, the last classifier's ``toxicity`` score and a ``toxic`` flag.

    Existing columns with these names are overwritten. Each row is scored independently on its full
    text. Null or empty text gets the same scores as text with no vocabulary terms.
    """

    @arrow_udf(
        "struct<category_scores map<string, double>, toxicity double, toxic boolean>"
    )
    def score(texts: pa.Array) -> pa.Array:
        probs = np.concatenate(
            [chain.probabilities(chunk) for chunk in iter_slices(texts)]
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(chain.categories)
        category_scores = pa.MapArray.from_arrays(
            offsets, chain.categories * len(texts), probs.ravel()
        )
        return pa.StructArray.from_arrays(
            [category_scores, probs[:, -1], probs[:, -1] >= threshold],
            ["category_scores", "toxicity", "toxic"],
        )

    return with_fields(docs, score(sanitize_utf8("text")))


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = REJECTION_THRESHOLD
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` flags as toxic, leaving all columns unchanged."""
    packed_df = docs.select("text", struct("*").alias("row"))
    return (
        score_toxicity(packed_df, chain, threshold).filter("NOT toxic").select("row.*")
    )


def fit_from_binary_labels(
    docs: DataFrame,
    labels: DataFrame,
    category_keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    max_examples: int = MAX_EXAMPLES,
) -> ClassifierChain:
    """Fit a chain from ``labels`` that contain only a binary ``toxic`` flag per ``doc_id``.

    A toxic document is assigned to every category for which it contains a keyword. The last
    classifier predicts the flag itself, so toxicity in other words or languages is also learned.
    At most ``max_examples`` documents are used. Null labels are ignored, and conflicting labels
    resolve to toxic.
    """
    flags_df = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    flags_df = flags_df.filter("toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample_df = broadcast(bounded_sample(flags_df, max_examples, "doc_id"))
    category_cols = [
        (col("toxic") & lower("text").rlike(rf"\b(?:{'|'.join(words)})s?\b")).alias(
            name
        )
        for name, words in category_keywords.items()
    ]
    examples = (
        docs.select("doc_id", "text")
        .join(sample_df, "doc_id")
        .select("text", *category_cols, "toxic")
    )
    seed_words = [word for words in category_keywords.values() for word in words]
    return fit_chain(examples, [*category_keywords, "toxic"], max_examples, seed_words)


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    suspects: Iterable[str] = (),
) -> ClassifierChain:
    """Fit one classifier per category, in order, on at most ``max_examples`` rows.

    ``examples`` has a ``text`` column and a 0/1 or boolean column per category; a null label
    excludes the row from that classifier. Exact and near duplicates are approximately deduplicated
    so that they do not inflate the significance of their words. The vocabulary consists of terms
    significantly associated with a category plus the seed words in ``suspects``; weights for both
    are learned from the examples. With no examples, the chain rejects nothing.
    """
    labelled_df = examples.select(
        sanitize_utf8("text").alias("text"),
        array(*[named(name).cast("double") for name in categories]).alias("labels"),
    )
    features_df = bounded_sample(labelled_df, max_examples, "text", "labels").select(
        xxhash64("text").alias("key"),
        "labels",
        _extract_text_features("text").alias("words"),
    )
    with ScratchDir(examples.sparkSession, "toxicity") as scratch:
        row_id = monotonically_increasing_id().alias("number")
        sample_df = scratch.save(features_df.select("key", row_id, "labels", "words.*"))
        sample_df = sample_df.join(
            broadcast(scratch.save(_deduplicate_examples(sample_df))), "number"
        )
        seed_hashes = hash_alphanumeric_words(
            pa.array([" ".join(suspects)])
        ).hashes.view(np.int64)
        terms = np.union1d(_select_terms(sample_df, len(categories)), seed_hashes)
        filtered_bag = F.filter("bag", lambda entry: entry["term"].isin(terms.tolist()))
        table = sample_df.select("key", "labels", filtered_bag.alias("bag")).toArrow()
    table = table.sort_by("key").combine_chunks()

    entries = pc.list_flatten(table["bag"])
    term_features = Examples(
        (len(table), len(terms)),
        np.asarray(pc.list_parent_indices(table["bag"])),
        terms.searchsorted(pc.struct_field(entries, "term")),
        np.asarray(pc.struct_field(entries, "weight")),
    )
    labels = np.asarray(pc.list_flatten(table["labels"])).reshape(-1, len(categories))
    folds = np.asarray(table["key"]) % NUM_FOLDS
    return ClassifierChain(
        tuple(categories), terms, *_fit_classifiers(term_features, labels, folds)
    )


def _fit_classifiers(
    term_features: Examples, labels: np.ndarray, folds: np.ndarray
) -> tuple[tuple, tuple]:
    """Return each classifier's weights and accuracy, tuning its prior scale by cross-validation."""
    num_rows, num_terms = term_features.shape
    chain_features = np.ones((num_rows, 1))
    chain_weights = []
    accuracy = []
    for label in labels.T:
        features, has_label = term_features.extended(chain_features), ~np.isnan(label)
        oof_probs = {
            scale: _predict_out_of_fold(features, num_terms, label, folds, scale)
            for scale in PRIOR_SCALES
        }
        num_correct = {
            scale: np.sum((oof_probs[scale] >= REJECTION_THRESHOLD) == label)
            for scale in oof_probs
        }
        best_scale = max(num_correct, key=num_correct.get)
        chain_weights.append(
            _fit_classifier(features, num_terms, label, has_label, best_scale)
        )
        accuracy.append(float(num_correct[best_scale] / max(has_label.sum(), 1)))
        chain_features = np.column_stack([chain_features, oof_probs[best_scale]])
    return tuple(chain_weights), tuple(accuracy)


def _predict_out_of_fold(
    features: Examples,
    num_terms: int,
    label: np.ndarray,
    folds: np.ndarray,
    prior_scale: float,
) -> np.ndarray:
    """Predict each row's probability with a classifier fitted on the other folds."""
    oof_probs = np.zeros(len(label))
    for fold in range(NUM_FOLDS):
        weights = _fit_classifier(
            features, num_terms, label, ~np.isnan(label) & (folds != fold), prior_scale
        )
        oof_probs[folds == fold] = sigmoid(features.dot(weights))[folds == fold]
    return oof_probs


def _fit_classifier(
    features: Examples,
    num_terms: int,
    label: np.ndarray,
    train_mask: np.ndarray,
    prior_scale: float,
) -> np.ndarray:
    """Fit one classifier on the rows selected by ``train_mask``.

    Each term's weight is regularized towards ``prior_scale`` times its naive Bayes log odds ratio
    rather than zero, so a word seen only alongside other predictive words still contributes when
    it appears alone.
    """
    is_positive = train_mask & (label == 1)
    positive_rate = (is_positive.sum() + 1) / (train_mask.sum() + 2)
    positive_counts, negative_counts = (
        np.bincount(features.columns, mask[features.rows], features.shape[1])
        for mask in (is_positive, train_mask & ~is_positive)
    )
    prior = prior_scale * (
        np.log1p(positive_counts / positive_rate)
        - np.log1p(negative_counts / (1 - positive_rate))
    )
    prior[num_terms], prior[num_terms + 1 :] = PRIOR_LOG_ODDS, 0
    return fit_logistic(
        features, is_positive.astype(float), train_mask.astype(float), prior, L2_PENALTY
    )


def _word_weights(offsets: np.ndarray) -> np.ndarray:
    """Return the length-normalized weight of one word occurrence in each text.

    Dividing by the square root of the length keeps sustained abuse detectable at any length while
    down-weighting isolated words in long texts. Lengths are floored at 16 words to cap the weight.
    """
    return 4 / np.sqrt(np.maximum(np.diff(offsets), 16))


def _extract_text_features(text_col: str) -> Column:
    """Return a struct of each text's MinHash signature (``sketch``) and weighted terms (``bag``)."""

    @arrow_udf("sketch array<long>, bag array<struct<term long, weight double>>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (chunk for texts in batches for chunk in iter_slices(texts)):
            hash_groups = hash_words_and_stems(chunk, PREFIX_BYTE_LENGTHS)
            yield pa.StructArray.from_arrays(
                [_minhash_signatures(hash_groups[0]), _build_term_vectors(hash_groups)],
                ["sketch", "bag"],
            )
        release_memory()

    return extract_features(text_col)


def _minhash_signatures(words: WordHashes) -> pa.Array:
    min_hashes = [
        [shingles[:1].sum() for shingles in build_shingle_sets(words, size)]
        for size in SHINGLE_SIZES
    ]
    return pa.array(
        np.array(min_hashes, np.uint64).view(np.int64).T.tolist(), pa.list_(pa.int64())
    )


def _build_term_vectors(hash_groups: list[WordHashes]) -> pa.Array:
    """Return each text's distinct terms and weights. ``hash_groups[0]`` must hold the whole words."""
    split_groups = (np.split(hashes, offsets[1:-1]) for hashes, offsets in hash_groups)
    hashes_by_text = [
        np.sort(np.concatenate(text_hashes))
        for text_hashes in zip(*split_groups, strict=True)
    ]
    rows = np.repeat(
        np.arange(len(hashes_by_text)),
        [len(text_hashes) for text_hashes in hashes_by_text],
    )
    hashes = np.concatenate(hashes_by_text)
    run_starts = np.flatnonzero(run_start_mask(hashes) | run_start_mask(rows))
    weights = (
        np.diff(run_starts, append=len(rows))
        * _word_weights(hash_groups[0].offsets)[rows[run_starts]]
    )
    entries = pa.StructArray.from_arrays(
        [hashes[run_starts].view(np.int64), weights], ["term", "weight"]
    )
    return to_lists(
        entries, np.bincount(rows[run_starts], minlength=len(hashes_by_text))
    )


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Deduplicate on labels and each MinHash value in turn; return the remaining ``number`` IDs."""
    deduped_df = sample_df.select(
        "labels", struct("key", "number", "sketch").alias("row")
    )
    for i in range(len(SHINGLE_SIZES)):
        deduped_df = deduped_df.groupBy("labels", col("row.sketch")[i]).agg(
            F.min("row").alias("row")
        )
    return deduped_df.select("row.number")


def _select_terms(sample_df: DataFrame, num_categories: int) -> np.ndarray:
    """Select the terms most strongly associated with each category by a likelihood-ratio test."""
    label_cols = [col("labels")[i] for i in range(num_categories)]
    positive_rates = sample_df.agg(*map(avg, label_cols)).first()
    counts_df = (
        sample_df.select("labels", explode("bag.term").alias("term"))
        .groupBy("term")
        .agg(
            array(*map(F.sum, label_cols)).alias("hits"),
            array(*map(count, label_cols)).alias("texts"),
        )
    )

    def select_top_terms(category: int, rate: float) -> DataFrame:
        positives = col("hits")[category]
        total = col("texts")[category]
        g_statistic = 2 * sum(
            when(
                observed > 0, observed * log(observed / (total * expected_rate))
            ).otherwise(0)
            for observed, expected_rate in (
                (positives, rate),
                (total - positives, 1 - rate),
            )
        )
        meets_odds_ratio = positives * (1 - rate) >= MIN_ODDS_RATIO * rate * (
            total - positives
        )
        significant_df = counts_df.filter(
            meets_odds_ratio
            & (positives >= 2)
            & (g_statistic >= SIGNIFICANCE_THRESHOLD)
        )
        return (
            significant_df.orderBy(g_statistic.desc(), "term")
            .limit(TERMS_PER_CATEGORY)
            .select("term")
        )

    term_dfs = [
        select_top_terms(category, rate)
        for category, rate in enumerate(positive_rates)
        if rate and rate < 1
    ]
    with cached(counts_df):
        rows = reduce(DataFrame.union, term_dfs).collect() if term_dfs else []
    return np.array(sorted({term for (term,) in rows}), np.int64)
