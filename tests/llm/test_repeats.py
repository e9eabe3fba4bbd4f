import hashlib
import os
from itertools import groupby
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from issueclock.llm import queries, repeats
from issueclock.llm.anchors import ShardText
from issueclock.llm.arrays import concat_ranges
from issueclock.llm.collection_bwt import Generations, sort_suffixes
from issueclock.llm.repeats import find_repeats, remove_repeats
from tests.llm.support import documents, edited, generate_text
from tests.support import collect_dicts, get_executed_plan, read_rows, values


def brute_force_repeats(rows, window=50):
    """Yield each row's ID, byte length, removed spans and remaining bytes by indexing every window."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, body in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(body) - window + 1):
            min_id_by_window.setdefault(body[start : start + window], doc_id)
    for doc_id, body in encoded_rows:
        repeat_mask = [False] * len(body)
        for start in range(len(body) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[body[start : start + window]] < doc_id
            ):
                repeat_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(body)), repeat_mask.__getitem__)
            if is_repeat
        ]
        remaining = bytes(
            byte
            for byte, is_repeat in zip(body, repeat_mask, strict=True)
            if not is_repeat
        )
        yield doc_id, len(body), [(run[0], run[-1] + 1) for run in runs], remaining


def make_edge_case_rows():
    base = generate_text("base", 120)
    line = generate_text("line", 12)
    texts = [
        base,
        base,
        None,
        "",
        "short",
        "short",
        "a" * 49,
        "a" * 50,
        "a" * 3000,
        "ab" * 900,
    ]
    texts += [edited(base, seed, 4) for seed in range(12)]
    texts += [
        f"{generate_text(seed, 9)} {line} {generate_text(100 + seed, 9)}"
        for seed in range(1, 30)
    ]
    texts += ["x" * 30, "x" * 30, "x" * 60, "\0" * 70, "\0" * 55 + "z", "ba" * 40]
    texts += [
        f"é{line}é",
        f"ũ{line}è",
        generate_text("long", 30_000),
        generate_text("long", 20_000) + base,
    ]
    return [*enumerate(texts, -5), (None, base), (None, "b" * 80), (900, "b" * 80)] + [
        (901, generate_text("twice", 30)),
        (901, generate_text("twice", 30)),
        (901, line + generate_text("twice", 20)),
    ]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 97, 255]), max_size=14).map(bytes), max_size=12
    ),
    st.integers(1, 40),
)
def test_bwt_sorts_suffixes_and_computes_lcp_array(
    tmp_path_factory, strings, chunk_size
):
    strings.sort(key=len, reverse=True)
    matrix = np.array(
        [list(string.ljust(14, b"\7")) for string in strings], np.uint8
    ).reshape(-1, 14)
    scratch_dir = tmp_path_factory.mktemp("transform")
    with Generations(f"file://{scratch_dir}", chunk_size) as files:
        ranks, lcp = sort_suffixes(
            matrix, np.array([len(string) for string in strings]), files
        )

    suffixes = sorted(
        (string[offset:], row, offset)
        for row, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    assert [ranks[offset, row] for _, row, offset in suffixes] == list(
        range(len(suffixes))
    )
    texts = [text for text, _, _ in suffixes]
    prefixes = [
        os.path.commonprefix(pair) for pair in zip([b"", *texts], texts, strict=False)
    ]
    assert lcp.tolist() == [len(prefix) for prefix in prefixes]
    assert not list(scratch_dir.iterdir())


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_bytes": 20_000, "frequent_anchor": 3}, {"window": 9}],
    ids=str,
)
def test_edge_case_documents_match_brute_force(spark, options):
    rows = make_edge_case_rows()
    actual = [
        (
            row["doc_id"],
            row["n_bytes"],
            [tuple(span.values()) for span in row["spans"]],
            row["kept"],
        )
        for row in collect_dicts(find_repeats(documents(spark, rows), **options))
    ]
    expected = brute_force_repeats(rows, options.get("window", 50))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("edits", [0, 20])
def test_block_skips_suffix_sorting_for_exact_duplicate_segments(
    tmp_path, monkeypatch, edits
):
    base = generate_text("base", 3000)
    bodies = [text.encode() for text in (edited(base, 1, edits), base, base)]
    shard_text = ShardText(pa.table({"doc_id": [1, 2, 3], "body": bodies}), 50)
    segments = shard_text.pieces()
    offsets = np.array([0, len(segments.start)])
    requests = {
        "block": [0],
        "shard": [0],
        "records": repeats._compress_blobs(shard_text.records(segments), offsets),
        "doc_ids": repeats._compress_blobs(segments.doc_id, offsets),
    }
    monkeypatch.setattr(repeats, "sort_suffixes", sort_spy := Mock(wraps=sort_suffixes))
    config = repeats._SearchConfig(50, repeats.FREQUENT_ANCHOR, None, 1, str(tmp_path))
    responses = repeats._find_min_doc_ids(config, pa.table(requests))

    windows = [
        shard_text.data[start : start + 50].tobytes()
        for start in concat_ranges(segments.start, segments.windows)
    ]
    expected = list(
        map({}.setdefault, windows, np.repeat(segments.doc_id, segments.windows))
    )
    assert (
        repeats._decompress_blobs(responses["answer"], np.int64)[0].tolist() == expected
    )
    assert edits <= len(sort_spy.call_args.args[0]) < len(segments.start) / 20


def test_query_matches_brute_force_and_scans_input_once(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    result = queries.repeated_passages(spark, data_dir)
    assert sorted(map(tuple, result.collect())) == sorted(
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in brute_force_repeats(rows)
    )
    assert get_executed_plan(result).split("Initial Plan")[0].count("FileScan") == 1


def test_removal_respects_utf8_boundaries_and_preserves_schema(spark):
    line = "0123456789" * 6
    rows = [
        (1, f"é{line}é"),
        (2, f"<ũ{line}è>"),
        (3, line),
        (4, None),
        (5, ""),
        (None, line),
    ]
    conflicting_columns = {
        name: lit(name) for name in ("spans", "kept", "row", "shard", "a.b")
    }
    docs = documents(spark, rows).withColumns(conflicting_columns)
    cleaned = remove_repeats(docs)
    assert cleaned.dtypes == docs.dtypes
    assert values(cleaned, "doc_id", "text", "n_chars", "spans") == [
        (None, line, 60, "spans"),
        (1, f"é{line}é", 62, "spans"),
        (2, "<>", 2, "spans"),
        (4, None, 0, "spans"),
        (5, "", 0, "spans"),
    ]
    assert find_repeats(docs).columns.count("spans") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
