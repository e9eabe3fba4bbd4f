"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A logistic classifier scores each block's log odds of being content, which become its terminal
capacity. Adjacent and sibling blocks are connected by edges whose capacity decreases with their
distance in the DOM tree. The cut therefore keeps a short line inside an article and drops a long
one inside a menu.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from issueclock.llm.columns import bounded_sample, sanitize_utf8
from issueclock.llm.logistic import Examples, fit_logistic
from issueclock.llm.min_cut import find_source_side
from issueclock.llm.page_blocks import Block, Element, Page
from issueclock.llm.page_regions import find_regions

# The classifier's features and their weights before training.
PRIOR_WEIGHTS = {
    "constant": -3.0,
    "in_main_container": 5.0,
    "share_in_links": -6.0,
    "length": 1.5,
    "ends_a_sentence": 0.5,
    "is_title": 3.0,
    "reads_like_a_notice": -2.5,
}
# Log-odds offsets for blocks that the markup identifies as boilerplate or article content.
MARKED_BOILERPLATE, MARKED_ARTICLE = -12.0, 1.5
PRIOR_STRENGTH = 0.1
MAX_TRAINING_PAGES = 1000

NEIGHBOUR_TIE, SIBLING_TIE = 1.0, 0.4
MAX_TREE_DISTANCE = 8
CAPACITY_PER_LOG_ODDS = 1000
LONG_BLOCK_CHARS = 240
NOTICE_PATTERN = re.compile(
    r"©|\b(?:all rights reserved|cookies|privacy policy|terms of (?:use|service)|advertisement"
    r"|sponsored|subscribe|sign (?:in|up)|log in|share this|read more)\b",
    re.IGNORECASE,
)


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Add the main ``text`` of each page's ``html``, replacing any column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. One ``<br>`` becomes a space and two end a block. Null HTML, or a page with no
    content, yields ''. Each page is parsed in full and independently; duplicate rows are preserved.

    ``weights`` come from ``fit_block_classifier`` and are fitted on ``pages`` if omitted.
    """
    weights = np.array(fit_block_classifier(pages) if weights is None else weights)

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py(), weights) for page in html], pa.string()
        )

    return pages.withColumn("text", extract(sanitize_utf8("html")))


def fit_block_classifier(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> list[float]:
    """Fit the classifier weights on a sample of at most ``max_pages`` unlabelled pages.

    Markup that identifies a block as article content or boilerplate serves as a weak label.
    Returns the prior weights if the sample has no such blocks.
    """

    def extract_labelled_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for html in (page for batch in batches for page in batch["html"]):
            features, markup_bias = _extract_block_features(Page(html.as_py()))
            rounded = pa.array(
                features[markup_bias != 0].round(1).tolist(), pa.list_(pa.float64())
            )
            yield pa.record_batch(
                {"features": rounded, "label": markup_bias[markup_bias != 0] > 0}
            )

    sample = bounded_sample(
        pages.select(sanitize_utf8("html").alias("html")), max_pages, "html"
    )
    blocks = sample.mapInArrow(
        extract_labelled_blocks, "features array<double>, label boolean"
    )
    # Features are rounded to one decimal place, so this collects at most a few thousand rows.
    grouped_rows = sorted(blocks.groupBy("features", "label").count().collect())
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    if not grouped_rows:
        return prior.tolist()
    features, labels, counts = (
        np.array(column, float) for column in zip(*grouped_rows, strict=True)
    )
    examples = Examples.from_dense(features)
    return fit_logistic(
        examples, labels, counts / counts.sum(), prior, PRIOR_STRENGTH
    ).tolist()


def extract_page_text(html: str, weights: np.ndarray) -> str:
    page = Page(html)
    features, markup_bias = _extract_block_features(page)
    terminals = np.rint(
        (features @ weights + markup_bias) * CAPACITY_PER_LOG_ODDS
    ).astype(int)
    is_content = find_source_side(
        terminals.tolist(), _build_pairwise_edges(page.blocks)
    )
    return "\n".join(
        block.text for block, keep in zip(page.blocks, is_content, strict=True) if keep
    )


def _extract_block_features(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's features and the log-odds offset derived from its markup."""
    main, main_ancestors, boilerplate = find_regions(page)
    features, markup_bias = [], []
    for block in page.blocks:
        size = sum(count for _, count in block.parts)
        boilerplate_size = sum(
            count for element, count in block.parts if element in boilerplate
        )
        features.append(
            [
                1,
                block.box in main,
                sum(count for element, count in block.parts if element.linked) / size,
                min(size / LONG_BLOCK_CHARS, 1),
                block.text[-1] in '.!?。…"”',
                block.box.tag == "h1",
                size < LONG_BLOCK_CHARS and bool(NOTICE_PATTERN.search(block.text)),
            ]
        )
        in_article = block.box.article in main or block.box.article in main_ancestors
        markup_bias.append(
            MARKED_BOILERPLATE
            if 2 * boilerplate_size > size
            else MARKED_ARTICLE * in_article
        )
    return np.array(features, float).reshape(-1, len(PRIOR_WEIGHTS)), np.array(
        markup_bias, float
    )


def _build_pairwise_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    for i, (block, next_block) in enumerate(pairwise(blocks)):
        proximity = 2 / max(_tree_distance(block.box, next_block.box), 2)
        yield i, i + 1, round(NEIGHBOUR_TIE * proximity**2 * CAPACITY_PER_LOG_ODDS)
    last_index = {}
    for i, block in enumerate(blocks):
        sibling_key = block.box.parent, block.box.tag
        if sibling_key in last_index:
            yield last_index[sibling_key], i, round(SIBLING_TIE * CAPACITY_PER_LOG_ODDS)
        last_index[sibling_key] = i


def _tree_distance(left: Element, right: Element) -> int:
    steps = 0
    while left is not right and steps < MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        steps += 1
    return steps
