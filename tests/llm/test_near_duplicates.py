import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from issueclock.llm import queries
from issueclock.llm.components import connected_components
from issueclock.llm.metric_join import RegionLimits
from issueclock.llm.near_duplicates import drop_near_duplicates, link_documents
from issueclock.llm.scratch import ScratchDir
from tests.llm.support import (
    documents,
    edited,
    generate_text,
    shingle_set,
    split_on_whitespace,
    words,
)
from tests.support import create_df, read_rows, values


def brute_force_near_duplicates(rows, threshold_percent=75, shingle_size=5):
    """Yield each row's ID, shingle count, component and degree using all-pairs Jaccard similarity."""
    shingle_sets = [
        shingle_set(split_on_whitespace(text), shingle_size) for _, text in rows
    ]
    components = [{idx} for idx in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a] += 1
            degrees[b] += 1
            for idx in (merged := components[a] | components[b]):
                components[idx] = merged
    for idx, (doc_id, _) in enumerate(rows):
        member_ids = {rows[member][0] for member in components[idx]} - {None}
        yield doc_id, len(shingle_sets[idx]), min(member_ids, default=None), degrees[
            idx
        ]


def make_edge_case_rows():
    base = generate_text("base", 150)
    chain_words = words("chain", 400)
    boundary_words = words("edge", 8)
    texts = [
        None,
        "",
        " \t\n",
        " ",
        "One two",
        "one\x0btwo",
        "ONE TWO three",
        "É",
        "é",
        "a\0",
        "a",
    ]
    texts += [base, base.upper(), base.replace(" ", "\r\n"), "no " * 9, "no " * 500]
    texts += [edited(base, seed, 1 + seed % 5) for seed in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:7]),
        " ".join(boundary_words[:6]),
    ]
    texts += [
        generate_text("long", 30_000),
        edited(generate_text("long", 30_000), 1, 700),
    ]
    texts += [
        f"{generate_text('footer', 60)} {generate_text(seed, 3 + seed)}"
        for seed in range(25)
    ]
    random.Random(1).shuffle(texts)
    duplicate_text = generate_text("twice", 40)
    return [
        *enumerate(texts, -3),
        (None, base),
        (None, "alone"),
        (700, duplicate_text),
        (700, duplicate_text),
    ] + [
        (701, duplicate_text),
        (701, generate_text("other", 40)),
    ]


def assert_rows_equal(result, expected):
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    "limits", [RegionLimits(), RegionLimits(sets=14)], ids=["whole", "split"]
)
def test_edge_case_documents_match_brute_force(spark, limits):
    rows = make_edge_case_rows()
    assert_rows_equal(
        link_documents(documents(spark, rows), limits=limits),
        brute_force_near_duplicates(rows),
    )


def test_dense_sets_across_region_boundaries_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmn", 3 + doc_id % 6)))
        for doc_id in range(400)
    ]
    result = link_documents(documents(spark, rows), 80, 1, RegionLimits(sets=25))
    assert_rows_equal(result, brute_force_near_duplicates(rows, 80, 1))


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    assert_rows_equal(
        queries.near_duplicate_groups(spark, data_dir),
        brute_force_near_duplicates(rows),
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows).withColumns(
        {name: lit(1) for name in ("rank", "row", "a.b")}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = {
        row
        for row, (doc_id, _, root_id, _) in zip(rows, brute_force_near_duplicates(rows))
        if doc_id == root_id
    }
    assert sorted(values(deduplicated, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert link_documents(documents(spark, [])).collect() == []


@pytest.mark.parametrize("edges_per_task", [4, 1000])
def test_connected_components_handles_path_and_star_graphs(spark, edges_per_task):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 130)),
        (500, 500),
    ]
    roots = connected_components(
        create_df(spark, "node long, other long", edges),
        ScratchDir(spark, "components"),
        edges_per_task,
    )
    assert values(roots, "node", "root") == [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 130), 999]),
    ]
