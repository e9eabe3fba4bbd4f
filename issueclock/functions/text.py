"""Column expressions for cleaning and tokenising issue text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    rlike,
)

WHITESPACE = " \t\r\n"

# A token is a run of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def strip(text: Column | str) -> Column:
    """Trim spaces, tabs and line breaks from both ends.

    Right-trimming makes Spark index every character, so use this only on short strings.
    """
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    return ltrim(text, lit(WHITESPACE)) == ""


def is_in_brackets(text: Column | str) -> Column:
    """Check whether text starts with ``[`` and ends with ``]``, ignoring surrounding whitespace."""
    starts_with_bracket = ltrim(text, lit(WHITESPACE)).startswith("[")
    return starts_with_bracket & rlike(text, lit(rf"\][{WHITESPACE}]*\z"))


def issue_text(title: Column | str = "title", body: Column | str = "body") -> Column:
    """Concatenate title and body with a space, which is kept even if either is null or empty."""
    return concat(null_to_empty(title), lit(" "), null_to_empty(body))


def tokenize(text: Column | str) -> Column:
    """Split the full text into lowercase tokens, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def has_title_and_body() -> Column:
    """Check for the non-empty title and body required for scoring. Whitespace counts as content."""
    return expr("title IS NOT NULL AND title != '' AND body IS NOT NULL AND body != ''")
