import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from issueclock.llm import queries
from issueclock.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from issueclock.llm.min_cut import find_source_side
from tests.llm.support import generate_text
from tests.support import create_df, read_rows, values

PRIOR = np.array(list(PRIOR_WEIGHTS.values()))

# Synthetic pages that wrap the same article in different layouts.
FIRST, LAST, ASIDE = (
    f"{generate_text(seed, 45)}." for seed in ("first", "last", "aside")
)
ARTICLE_HTML = f"""<h1>Fish &amp; chips</h1><p>{FIRST}<h2>Part  two</h2>
    <p>See <a href="/x">the <b>re</b>port</a> for&#32;more.<ul><li>One<li>Two</ul><p>{LAST}</p>"""
EXPECTED_TEXT = (
    f"Fish & chips\n{FIRST}\nPart two\nSee the report for more.\nOne\nTwo\n{LAST}"
)
LINKS_HTML = "<ul>" + "<li><a href='/a'>Another page</a>" * 5 + "</ul>"
HEADLINE = ARTICLE_HTML.split("<p>", 1)[0]
BODY = ARTICLE_HTML.split("</h1>")[1]
OPENING, REST = BODY.split("<ul>")
TITLE_HTML = "<title>Fish &amp; chips | Site</title>"
COMMENTS_HTML = f"<div class='c7'><div>A reader</div><p>{ASIDE}</p></div>" * 12
LAYOUTS = {
    "semantic": f"""<head><title>Site</title><script>a="</p><p>x"</script></head>
        <header><h1>Site name</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}
        <div class="share-bar"><a href="/s">Share</a></div><footer>Filed under food</footer>
        </article><section id="comments"><article><p>{ASIDE * 9}</article></section></main>
        <aside><p>{ASIDE}</aside><footer>&copy; Site</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookieBanner">{ASIDE}</div>
        <div class="page with-ads"><div class="post">{ARTICLE_HTML}<div class="ad">{ASIDE}</div>
        <form><label>Mail</label><button>Go</button></form><p style="display: none">Unseen</p>
        </div><div id="sidebar"><p>{ASIDE}</p></div></div>""",
    "unmarked": f"""<div><div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div>
        <div><div><h3>More</h3>{LINKS_HTML}<p>A line about us.</div></div>
        <div>© 2020 Site</div></div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
    "one form": f"<form><nav>{LINKS_HTML}</nav><div title='a > b'>{ARTICLE_HTML}</div><!-- <p>no --></form>",
    "headed": f"<main><div>{ARTICLE_HTML}</div><div><h2>3 Comments</h2><p>{ASIDE * 9}</div></main>",
    "bare": ARTICLE_HTML,
    "own header": f"""<div><header><h1>Site name</h1></header>{LINKS_HTML}<div class="post">
        <header>{HEADLINE}</header><div>{BODY}</div></div></div>""",
    "sections": f"""<div>{LINKS_HTML}</div><div>{HEADLINE}<div class="b1"><div>{OPENING}</div></div>
        <div class="ad">{ASIDE}</div><div class="b1"><div><ul>{REST}</div></div></div>""",
    "unmarked comments": f"""{TITLE_HTML}<div><h1>Site</h1>{LINKS_HTML}</div>
        <div class="c1">{ARTICLE_HTML}</div><div class="c2">{COMMENTS_HTML}</div>""",
    "nested comments": f"<article>{ARTICLE_HTML}<div><article><p>{ASIDE * 9}</article></div></article>",
    "long teaser": f"{TITLE_HTML}<article>{ARTICLE_HTML}</article><article><p>{ASIDE * 9}</article>",
}


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    return np.array(
        fit_block_classifier(queries.read_table(spark, f"{data_root}/sf0.01", "pages"))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(fitted, layout):
    assert not np.allclose(fitted, PRIOR)
    assert (
        extract_page_text(LAYOUTS[layout], fitted)
        == extract_page_text(LAYOUTS[layout], PRIOR)
        == EXPECTED_TEXT
    )


def test_excludes_site_header_when_headline_is_missing():
    header = "<header><h1>Site name</h1></header>"
    body = f"<p>{FIRST}<p>{LAST}"
    assert extract_page_text(f"{header}<div>{body}</div>", PRIOR) == f"{FIRST}\n{LAST}"
    assert (
        extract_page_text(f"<div>{header}{LINKS_HTML}<div>{body}</div></div>", PRIOR)
        == f"{FIRST}\n{LAST}"
    )
    page_with_heading = f"<div>{header}<div><h2>News</h2>{body}</div></div>"
    assert extract_page_text(page_with_heading, PRIOR) == f"News\n{FIRST}\n{LAST}"


def test_keeps_low_scoring_block_between_content_blocks():
    link = "<p><a href='/x'>Source</a></p>"
    assert (
        extract_page_text(f"<article><p>{FIRST}</p>{link}<p>{LAST}</p>", PRIOR).count(
            "Source"
        )
        == 1
    )
    assert (
        extract_page_text(f"<article><p>{FIRST}</p><div><div>{link}</div></div>", PRIOR)
        == FIRST
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 7)), max_size=12
    ),
)
def test_min_cut_finds_minimum_cost_labelling(terminals, edges):
    def cost(labels):
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(terminals, labels)
            if (weight > 0) != label
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )

    assert cost(find_source_side(terminals, edges)) == min(
        map(cost, product([False, True], repeat=6))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <b> </b> <li> <td> <tr> <svg> </svg> <nav> </div> <div> <script <!-- "
            "--> <![ <br> =\" ' & &#0; &#xD800; word <a/> <h1> <article> </article>".split()
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = extract_page_text("".join(fragments), PRIOR)
    assert all(line == " ".join(line.split()) for line in text.split("\n"))


def test_main_text_query_extracts_article_from_each_page(spark, data_root):
    def build_expected_row(page):
        article_html = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split(r"<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    data_dir = f"{data_root}/sf0.01"
    result = queries.page_main_text(spark, data_dir)
    assert values(result, *result.columns) == sorted(
        map(build_expected_row, read_rows(data_dir, "pages"))
    )


def test_handles_edge_case_pages(spark):
    long_html = "<article>" + "<p>Line.</p>" * 20_000
    nested_html = "<div>" * 5000 + f"Deep &#{'9' * 5000};"
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, long_html, "old"),
        (3, nested_html, ""),
        (3, nested_html, ""),
    ]
    schema = "page_id long, html string, text string"
    assert values(
        extract_main_text(create_df(spark, schema, rows)), "page_id", "text"
    ) == [
        (None, "\n".join(["Line."] * 20_000)),
        (1, ""),
        (2, ""),
        (3, "Deep �"),
        (3, "Deep �"),
    ]
    assert extract_main_text(create_df(spark, schema, [])).collect() == []
