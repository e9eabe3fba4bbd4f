import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from issueclock.llm import queries
from issueclock.llm.decontamination import (
    ContainmentIndex,
    drop_contaminated,
    find_contamination,
    signature_bits,
)
from tests.llm.support import documents, edited, generate_text, shingle_set, words
from tests.support import create_df, read_rows, values

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (1, generate_text(1, 14)),
    (2, generate_text(2, 60)),
    (2, generate_text(2, 60)),
    (3, generate_text(3, 900)),
    (4, "Yes!"),
]
BENCHMARK_ITEMS += [
    (5, None),
    (6, " ?"),
    (None, generate_text(7, 20)),
    (8, generate_text(8, 12)),
]


def brute_force_contamination(rows, items):
    def get_shingles(text):
        return shingle_set(re.findall(r"[^\W_]+", (text or "").lower()))

    item_shingles = [
        (item_id, get_shingles(text))
        for item_id, text in set(items)
        if get_shingles(text)
    ]
    for doc_id, text in rows:
        doc_shingles = get_shingles(text)
        containment = {
            item_id: len(shingles & doc_shingles) / len(shingles)
            for item_id, shingles in item_shingles
        }
        matched_ids = sorted(
            (item_id for item_id in containment if containment[item_id] >= 0.75),
            key=lambda n: n or 0,
        )
        yield doc_id, bool(matched_ids), matched_ids, max(
            (containment[item_id] for item_id in matched_ids), default=0.0
        )


def make_edge_case_rows():
    filler = generate_text("filler", 40_000)
    item_words = words(2, 60)
    texts = [
        None,
        "",
        "yes",
        "yes, and more words than that",
        filler,
        f"{filler} {generate_text(1, 14)}",
    ]
    texts += [
        f"«{generate_text(1, 14).upper().replace(' ', '… ')}»",
        f"{generate_text(7, 20)} {generate_text(2, 60)}",
    ]
    texts += [
        " ".join([*item_words[:30], filler, *item_words[30:]]),
        generate_text(8, 10),
        generate_text(8, 9),
    ]
    texts += [
        f"{edited(generate_text(3, 900), num_edits, num_edits)} {generate_text(num_edits, 2000)}"
        for num_edits in (5, 45, 70)
    ]
    return [
        *enumerate(texts),
        (None, generate_text(1, 14)),
        (50, generate_text(1, 14)),
        (50, "clean"),
        (50, "clean"),
    ]


@pytest.mark.parametrize("options", [{}, {"block_bytes": 3000}], ids=str)
def test_edge_case_documents_match_brute_force(spark, options):
    rows = make_edge_case_rows()
    result = find_contamination(
        documents(spark, rows),
        create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        **options,
    )
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(
        brute_force_contamination(rows, BENCHMARK_ITEMS), key=repr
    )


def test_contamination_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    items = [(row["item_id"], row["text"]) for row in read_rows(data_dir, "benchmark")]
    expected = sorted(brute_force_contamination(rows, items))
    assert (
        sorted(map(tuple, queries.benchmark_contamination(spark, data_dir).collect()))
        == expected
    )
    assert any(row[1] for row in expected)


def test_short_signatures_find_all_long_items():
    items = [generate_text(seed, 600) for seed in range(150)]
    index = ContainmentIndex(pa.array(items), 75, 5)
    texts = [
        f"{generate_text(1000 + seed, 3000)} {edited(item, seed, 25)}"
        for seed, item in enumerate(items, 1)
    ]
    row_indices, item_indices, _ = index.search(pa.array(texts))
    assert np.array_equal(row_indices, np.arange(150)) and np.array_equal(
        item_indices, row_indices
    )
    assert 2 ** signature_bits(450, 4700) <= 256 < 2 ** signature_bits(8, 4700)


def test_drops_only_contaminated_rows(spark):
    rows = make_edge_case_rows()
    docs_df = documents(spark, rows).withColumns(
        {name: lit(1) for name in ("key", "row", "item_id")}
    )
    clean_df = drop_contaminated(
        docs_df, create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    expected = [
        row
        for row, reference in zip(
            rows, brute_force_contamination(rows, BENCHMARK_ITEMS)
        )
        if not reference[1]
    ]
    assert (
        clean_df.dtypes == docs_df.dtypes
        and values(clean_df, "doc_id", "text") == expected
    )


def test_handles_empty_inputs(spark):
    assert values(
        drop_contaminated(
            documents(spark, [(1, "a")]), create_df(spark, BENCHMARK_SCHEMA, [])
        ),
        "doc_id",
    ) == [1]
    assert (
        find_contamination(
            documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
