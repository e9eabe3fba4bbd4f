"""Helpers for building small synthetic test corpora."""

import random
import re

from tests.support import create_df, get_executed_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ka", "lo", "mi", "né", "ru", "sa", "ti", "vo", "ñu", "ze", "pa", "do"]


def words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    return " ".join(words(seed, num_words))


def edited(text, seed, num_edits):
    """Return the text after ``num_edits`` random word substitutions."""
    rng, tokens = random.Random(seed), text.split(" ")
    for word in words(f"edits {seed}", num_edits):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in rows],
    )


def shingle_set(tokens, width=5):
    if len(tokens) < width:
        return {tuple(tokens)} if tokens else set()
    return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}


def split_on_whitespace(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def assert_no_python_udfs(df):
    """Assert that the physical plan contains no Python operators."""
    assert not re.search(r"EvalPython|InPandas|InArrow", get_executed_plan(df))
