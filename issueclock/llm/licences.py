"""Detect licence notices with a trained paragraph classifier, in Spark SQL.

A multinomial logistic regression over word unigrams and bigrams assigns each paragraph to a licence
family or to the unknown class. The softmax temperature and confidence threshold are calibrated on
held-out paragraphs. A prediction is confirmed if the paragraph also contains most of the bigrams
from one of that family's templates.

The model is embedded in the scan expression as a literal hash table, so scanning needs no shuffle.
"""

import json
import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    crc32,
    desc,
    exists,
    exp,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    log,
    lower,
    percentile,
    pmod,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from issueclock.llm.columns import bind, bounded_sample, literal_table, with_fields
from issueclock.llm.licence_notices import (
    TEMPLATES,
    UNKNOWN,
    generate_example_paragraphs,
)
from issueclock.session import cached

MAX_EXAMPLES = 50_000
MAX_NGRAMS = 5_000
HOLDOUT_MODULUS = 5
REG_PARAM = 0.0003
MAX_ITERATIONS = 40
TEMPERATURES = [0.5, 0.7, 1.0, 1.4, 2.0, 2.8]
FALSE_POSITIVE_RATE = 0.01
MIN_TEMPLATE_OVERLAP = 0.6

# Words too common to be informative as unigrams. They can still appear in bigrams.
STOP_WORDS = (
    "a after all an and any are as at be before for in into is it may me no of on or she that the"
    " then there this to v was with you".split()
)


@dataclass(frozen=True)
class LicenceModel:
    """A fitted licence classifier. ``families[0]`` is the unknown class. Each n-gram has one weight
    per family, and ``templates`` holds each template's family index and bigrams."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    temperature: float
    min_confidence: float
    templates: list[tuple[int, list[str]]]


def scan_licences(
    docs: DataFrame, model: LicenceModel, separator: str = "\n"
) -> DataFrame:
    """Add the ``notices``, confirmed ``licences`` and most likely ``licence`` for each ``text``.

    The text is split on the ``separator`` regex and every paragraph is scanned. A notice is a
    paragraph assigned to a licence family. It has a zero-based ``paragraph`` index, the ``family``,
    its ``confidence``, the ``template_share`` and a ``confirmed`` flag based on that share.
    Confidence ties go to the first notice. Text with no confirmed notice, including null or empty
    text, gets the licence ``unknown``. Existing columns with these three names are overwritten.
    """
    unigrams = sorted(ngram for ngram in model.weights if " " not in ngram)
    paragraphs = transform(
        split(coalesce("text", lit("")), separator),
        lambda text, i: struct(i.alias("number"), _tokenize(text).alias("words")),
    )
    # Every model n-gram contains one of these unigrams, so paragraphs without any have no features.
    candidates = F.filter(
        paragraphs, lambda p: exists(p["words"], lambda word: word.isin(unigrams))
    )
    predictions = transform(
        candidates, lambda p: _classify_paragraph(p["number"], p["words"], model)
    )

    def summarize_notices(notices: Column) -> Column:
        confirmed = F.filter(notices, lambda notice: notice["confirmed"])
        top_family = get(confirmed["family"], _argmax(confirmed["confidence"]))
        return struct(
            coalesce(top_family, lit(UNKNOWN)).alias("licence"),
            sort_array(array_distinct(confirmed["family"])).alias("licences"),
            notices.alias("notices"),
        )

    detected = F.filter(predictions, lambda notice: notice["family"] != UNKNOWN)
    confident = F.filter(
        detected, lambda notice: notice["confidence"] > model.min_confidence
    )
    return with_fields(docs, bind(confident, summarize_notices))


def fit_licence_model(
    spark: SparkSession,
    labelled: DataFrame | None = None,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_examples: int = MAX_EXAMPLES,
) -> LicenceModel:
    """Fit on examples generated from the templates, plus at most ``max_examples`` labelled rows.

    ``labelled`` has ``paragraph`` and ``family`` columns. A family without templates is treated as
    unknown, and rows with a null in either column are dropped.
    """
    families = [UNKNOWN, *templates]
    label = greatest(array_position(lit(families), col("family")) - 1, lit(0))
    example_cols = label.alias("label"), _extract_ngrams(
        _tokenize(col("paragraph"))
    ).alias("ngrams")
    schema = "family string, paragraph string"
    examples = literal_table(spark, schema, generate_example_paragraphs(templates))
    if labelled is not None:
        valid_rows = labelled.select("family", "paragraph").dropna()
        examples = examples.union(
            bounded_sample(valid_rows, max_examples, "paragraph", "family")
        )
    is_held_out = pmod(xxhash64("paragraph"), lit(HOLDOUT_MODULUS)) == 0

    with cached(
        examples.select(*example_cols, is_held_out.alias("held_out"))
    ) as examples:
        vocabulary = _build_vocabulary(examples.filter("NOT held_out"))
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "ngrams", "features"
        )
        vectors = vectorizer.transform(examples)
        classifier = LogisticRegression(
            family="multinomial",
            regParam=REG_PARAM,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        ).fit(vectors.filter("NOT held_out"))
        holdout = classifier.transform(vectors.filter("held_out"))
        calibration = _calibrate(
            holdout.select("label", vector_to_array("rawPrediction").alias("scores"))
        )

    notices = [
        {"family": name, "paragraph": text}
        for name in templates
        for text in templates[name]
    ]
    return LicenceModel(
        families,
        classifier.interceptVector.toArray().tolist(),
        dict(
            zip(
                vocabulary,
                classifier.coefficientMatrix.toArray().T.round(3).tolist(),
                strict=True,
            )
        ),
        *calibration,
        templates=[
            (family_index, [ngram for ngram in ngrams if " " in ngram])
            for family_index, ngrams in literal_table(spark, schema, notices)
            .select(*example_cols)
            .collect()
        ],
    )


def _tokenize(text: Column) -> Column:
    return split(replace(lower(text), lit("licenc"), lit("licens")), r"[^\p{L}\p{N}]+")


def _is_cue(word: Column) -> Column:
    return ~word.isin(STOP_WORDS) & word.rlike(r"\D")


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams containing a cue (not a stop word or number)."""

    def build_ngrams(tokens: Column) -> Column:
        bigrams = zip_with(
            tokens,
            F.slice(tokens, 2, size(tokens)),
            lambda a, b: when(_is_cue(a) | _is_cue(b), concat(a, lit(" "), b)),
        )
        return array_union(F.filter(tokens, _is_cue), array_compact(bigrams))

    return bind(array_remove(words, ""), build_ngrams)


def _build_vocabulary(examples: DataFrame) -> list[str]:
    """Return the most frequent n-grams. Unigrams win ties, so every bigram's cue is included."""
    counts = examples.select(explode("ngrams").alias("ngram")).groupBy("ngram").count()
    order = desc("count"), col("ngram").contains(" "), "ngram"
    return [row["ngram"] for row in counts.orderBy(*order).limit(MAX_NGRAMS).collect()]


def _calibrate(holdout: DataFrame) -> tuple[float, float]:
    """Return the temperature with the lowest log loss and a threshold limiting false positives."""
    scores = col("scores")
    losses = [
        avg(-log(get(_softmax(scores, candidate), col("label").cast("int"))))
        for candidate in TEMPERATURES
    ]
    _, temperature = min(zip(holdout.agg(*losses).first(), TEMPERATURES, strict=True))
    confidence = array_max(F.slice(_softmax(scores, temperature), 2, size(scores)))
    threshold = (
        holdout.filter("label = 0")
        .agg(percentile(confidence, 1 - FALSE_POSITIVE_RATE))
        .first()[0]
    )
    return temperature, max(threshold, 0.5)


def _classify_paragraph(
    paragraph_index: Column, words: Column, model: LicenceModel
) -> Column:
    def build_prediction(matched_entries: Column, probs: Column) -> Column:
        family = _argmax(probs)
        overlap = _template_overlap(
            flatten(matched_entries["templates"]), family, model
        )
        return bind(
            overlap,
            lambda template_share: struct(
                paragraph_index.alias("paragraph"),
                get(lit(model.families), family).alias("family"),
                array_max(probs).alias("confidence"),
                template_share.alias("template_share"),
                (template_share >= MIN_TEMPLATE_OVERLAP).alias("confirmed"),
            ),
        )

    def classify(matched_entries: Column) -> Column:
        scores = aggregate(
            matched_entries["weights"],
            _typed_literal(model.intercepts, "array<double>"),
            lambda acc, weights: zip_with(acc, weights, lambda a, b: a + b),
        )
        return bind(
            _softmax(scores, model.temperature),
            lambda probs: build_prediction(matched_entries, probs),
        )

    entries = transform(
        _extract_ngrams(words), lambda ngram: _lookup_ngram(ngram, model)
    )
    return bind(F.filter(entries, lambda entry: entry.isNotNull()), classify)


def _lookup_ngram(ngram: Column, model: LicenceModel) -> Column:
    """Return an n-gram's ``weights`` and the ``templates`` containing it, or null if not found.

    Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps.
    """
    buckets = [{} for _ in range(math.ceil(len(model.weights) / 4))]
    for term, weights in model.weights.items():
        template_ids = [
            i for i, (_, bigrams) in enumerate(model.templates) if term in bigrams
        ]
        bucket = buckets[zlib.crc32(term.encode()) % len(buckets)]
        bucket[term] = {"weights": weights, "templates": template_ids}
    table = _typed_literal(
        buckets,
        "array<map<string, struct<weights array<double>, templates array<int>>>>",
    )
    return try_element_at(get(table, (crc32(ngram) % len(buckets)).cast("int")), ngram)


def _template_overlap(hits: Column, family: Column, model: LicenceModel) -> Column:
    """Return the highest fraction of bigrams matched for any of the family's templates."""
    by_family = [[] for _ in model.families]
    for i, (family_index, bigrams) in enumerate(model.templates):
        by_family[family_index].append({"number": i, "pairs": max(len(bigrams), 1)})
    family_templates = get(
        _typed_literal(by_family, "array<array<struct<number int, pairs int>>>"), family
    )

    def compute_overlap(template: Column) -> Column:
        return (
            size(F.filter(hits, lambda hit: hit == template["number"]))
            / template["pairs"]
        )

    return coalesce(array_max(transform(family_templates, compute_overlap)), lit(0.0))


def _softmax(scores: Column, temperature: float) -> Column:
    def exponentiate(logits: Column) -> Column:
        return transform(
            logits, lambda score: exp((score - array_max(logits)) / temperature)
        )

    def normalize(exp_scores: Column) -> Column:
        total = aggregate(exp_scores, lit(0.0), lambda acc, x: acc + x)
        return bind(
            total, lambda denominator: transform(exp_scores, lambda x: x / denominator)
        )

    return bind(bind(scores, exponentiate), normalize)


def _argmax(values: Column) -> Column:
    return (array_position(values, array_max(values)) - 1).cast("int")


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)
