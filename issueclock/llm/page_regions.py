"""Detect a page's main content and boilerplate regions from its DOM structure."""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import dropwhile, islice, takewhile
from typing import NamedTuple

from issueclock.llm.page_blocks import Block, Element, Page

SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")
HEADINGS = ("h1", *SUBHEADINGS)
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|responses|replies)\W*\d*\W*|leave a (?:comment|reply)"
    r"|related \w+|most (?:read|popular)|you may also like|advertisements?",
    re.IGNORECASE,
)
# Minimum non-link characters for a block to count as prose, and for a container as an article.
PROSE, SHORT_ARTICLE = 80, 240
MAX_SECTION_WRAPPERS = 3
MAX_BYLINES = 2


class Regions(NamedTuple):
    """Page elements by region: the contents of the most likely article container, that container
    and its ancestors, and boilerplate."""

    main: set[Element]
    around_main: set[Element]
    boilerplate: set[Element]


def find_regions(page: Page) -> Regions:
    boilerplate = _find_marked_boilerplate(page)
    container = _find_main_container(page, boilerplate)
    if container is None:
        return Regions(set(), set(), boilerplate)
    sections = _find_similar_sections(page, container)
    main = _collect_subtrees(page, sections)
    headline = _collect_subtrees(
        page, {_find_preceding_headline(page, sections, main, boilerplate)}
    )
    return Regions(main | headline, set(_ancestors(container)), boilerplate - headline)


def _find_marked_boilerplate(page: Page) -> set[Element]:
    """Return subtrees marked as boilerplate or starting with a heading such as "Comments".

    Markers are ignored on wrappers that contain an ``h1`` or ``main`` and most of the page's text.
    """
    marked = {element for element in page.elements if element.marked or element.header}
    text_lengths, seen_sections = Counter(), set()
    for block in page.blocks:
        text_lengths[block.box] += len(block.text)
        section = block.box.parent
        opens_section = (
            block.box.tag in SUBHEADINGS
            and section.depth
            and section not in seen_sections
        )
        if opens_section and BOILERPLATE_HEADING_PATTERN.fullmatch(block.text):
            marked.add(section)
        seen_sections.add(section)
    candidates = {element for element in page.elements if element.tag in ("h1", "main")}
    for element in reversed(page.elements[1:]):
        text_lengths[element.parent] += text_lengths[element]
        if element in candidates:
            candidates.add(element.parent)
    wrappers = {
        element
        for element in candidates
        if 2 * text_lengths[element] > text_lengths[page.elements[0]]
    }
    return _collect_subtrees(page, marked - wrappers)


def _find_main_container(page: Page, boilerplate: set[Element]) -> Element | None:
    """Return the article with the most plain text, falling back to the top-scoring parent element.

    Comments and teasers can be longer than the article, so ancestors of the lead paragraph take
    priority.
    """
    article_scores = Counter()
    parent_scores = Counter()
    for block in page.blocks:
        text_length = _plain_text_length(block, boilerplate)
        if text_length and block.box.article:
            article_scores[block.box.article] += text_length
        elif text_length:
            parent = block.box.parent or block.box
            parent_scores[parent] += text_length
            parent_scores[parent.parent or parent] += 0.6 * text_length
    # Some pages use article markup only for a few teasers.
    scores = (
        article_scores
        if 4 * article_scores.total() >= max(parent_scores.values(), default=0)
        else parent_scores
    )
    lead_ancestors = _ancestors(_find_lead_paragraph(page, boilerplate))
    candidates = [
        element for element in lead_ancestors if scores[element] >= SHORT_ARTICLE
    ]
    return max(candidates or scores, key=scores.get, default=None)


def _find_lead_paragraph(page: Page, boilerplate: set[Element]) -> Element | None:
    """Return the first prose element shortly after the heading matching most of the page title."""

    def is_headline(block: Block) -> bool:
        matches_title = (
            2 * len(block.text) > len(page.title) and block.text in page.title
        )
        return block.box.tag in HEADINGS and matches_title

    # Limit the lookahead: the title may be just the site name, which a menu follows before prose.
    from_headline = dropwhile(lambda block: not is_headline(block), page.blocks)
    lookahead = islice(from_headline, 1, MAX_BYLINES + 2)
    return next(
        (
            block.box
            for block in lookahead
            if _plain_text_length(block, boilerplate) >= PROSE
        ),
        None,
    )


def _find_similar_sections(page: Page, container: Element) -> set[Element]:
    """Return the container or a close ancestor, plus its siblings with the same tag and classes.

    Fall back to the container alone if no siblings qualify.
    """
    for section in islice(
        _ancestors(container), 0 if container.article else MAX_SECTION_WRAPPERS
    ):
        signature = section.parent, section.tag, section.classes
        similar = {
            element
            for element in page.elements
            if (element.parent, element.tag, element.classes) == signature
        }
        # A section containing the headline is the whole article, so its siblings are unrelated.
        if any(element.tag == "h1" for element in _collect_subtrees(page, {section})):
            break
        if len(similar) > 1 and (section.classes or section.tag == "section"):
            return similar
    return {container}


def _find_preceding_headline(
    page: Page, sections: set[Element], main: set[Element], boilerplate: set[Element]
) -> Element | None:
    """Return the ``h1`` just before a body with no leading heading, if they share a wrapper."""
    body = main - boilerplate
    preceding = list(takewhile(lambda block: block.box not in body, page.blocks))
    if (
        len(preceding) == len(page.blocks)
        or page.blocks[len(preceding)].box.tag in HEADINGS
    ):
        return None
    wrappers = sections | {section.parent for section in sections}
    for block in reversed(preceding[-MAX_BYLINES - 1 :]):
        ancestors = [element for element in _ancestors(block.box) if element.depth]
        in_boilerplate = any(
            element.marked and element in boilerplate for element in ancestors
        )
        if (
            block.box.tag == "h1"
            and not in_boilerplate
            and not wrappers.isdisjoint(ancestors)
        ):
            return block.box
    return None


def _plain_text_length(block: Block, boilerplate: set[Element]) -> int:
    return sum(
        n
        for element, n in block.parts
        if not (element.linked or element in boilerplate)
    )


def _ancestors(element: Element | None) -> Iterator[Element]:
    """Yield the element itself, then its ancestors up to the root."""
    while element is not None:
        yield element
        element = element.parent


def _collect_subtrees(page: Page, roots: set[Element | None]) -> set[Element]:
    collected = roots - {None}
    for element in page.elements:
        if element.parent in collected:
            collected.add(element)
    return collected
