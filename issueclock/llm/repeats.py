"""Exact substring deduplication across documents, using suffix sorting.

A single suffix array over the corpus would take one pass per byte of its longest document. Instead,
documents are split into short pieces, which are partitioned into blocks by anchor so that all
occurrences of a window land in the same block. Each block sorts its suffixes column by column; each
run of suffixes that share a full window then gives the smallest document id containing that window.

The text is shuffled once and read three times: to count anchors, to emit the pieces whose anchor
occurs more than once, and to apply the blocks' responses. Hashes are only used for partitioning.
Matches always compare the actual bytes.

Each shard deduplicates its pieces first, so a large group of duplicates adds one piece per shard to
a block. An anchor that is frequent in different contexts would still cause skew, so its windows are
partitioned individually, by a hash of all their bytes.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, length, lit, size, struct, when
from pyspark.sql.types import StructType

from issueclock.llm.anchors import (
    Pieces,
    ShardText,
    deduplicate_records,
    min_by_group,
    extract_record_anchors,
    record_size_bytes,
)
from issueclock.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    to_blobs,
    to_lists,
)
from issueclock.llm.census import (
    SHARD_BYTES,
    Census,
    shard_documents,
    cogroup_with_responses,
)
from issueclock.llm.collection_bwt import MAX_PREFIX, Generations, sort_suffixes
from issueclock.llm.columns import named, columns_except
from issueclock.llm.scratch import ScratchDir

WINDOW_BYTES = 50
FREQUENT_ANCHOR = 10_000
BLOCKS_PER_SHARD = 2
FINDINGS = "n_bytes long, spans array<struct<start long, end long>>, kept binary, kept_text string"


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    frequent_anchor: int = FREQUENT_ANCHOR,
) -> DataFrame:
    """Find the bytes covered by a ``window`` that also occurs under a smaller ``doc_id``.

    Drops ``text`` and adds ``n_bytes`` (its UTF-8 size), ``spans`` (the maximal removed spans, as
    half-open byte ranges), ``kept`` (the remaining bytes) and ``kept_text`` (the remaining text,
    without any partially removed characters). These replace input columns of the same names.

    Windows are matched against the original input and never cross documents. Null text is treated
    as empty, and text shorter than the window is unchanged. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    ``shard_bytes`` and ``frequent_anchor`` only affect partitioning.
    """
    if not 8 <= window <= MAX_PREFIX:
        raise ValueError(
            f"The window must be 8 to {MAX_PREFIX} bytes long, not {window}."
        )
    result_schema = StructType.fromDDL(FINDINGS)
    passthrough = struct(
        *map(named, columns_except(docs, "text", *result_schema.names))
    ).alias("others")
    sharded_df, num_shards = shard_documents(docs, shard_bytes, passthrough)
    config = _SearchConfig(
        window,
        frequent_anchor,
        census=Census.sized_for(4 * num_shards * shard_bytes / window),
        blocks=BLOCKS_PER_SHARD * num_shards,
        folder=ScratchDir(docs.sparkSession, "repeats").root,
    )

    totals_df = config.census.count(
        sharded_df, lambda shard: ShardText(shard, window).pieces().anchor
    )
    requests_df = cogroup_with_responses(
        sharded_df,
        totals_df,
        lambda shard, responses: _ShardLookup(config, shard, responses).questions(),
        "block long, shard long, records binary, doc_ids binary",
    )
    min_doc_ids_df = requests_df.groupBy("block").applyInArrow(
        lambda block: _find_min_doc_ids(config, block), totals_df.schema
    )

    def deduplicate_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        lookup = _ShardLookup(config, shard, responses.filter(pc.field("is_total")))
        return _remove_repeated_spans(
            lookup.text,
            lookup.repeated_windows(responses.filter(~pc.field("is_total"))),
        )

    responses_df = totals_df.withColumn("is_total", lit(True)).unionByName(
        min_doc_ids_df.withColumn("is_total", lit(False))
    )
    schema = StructType([sharded_df.schema["others"], *result_schema])
    return cogroup_with_responses(
        sharded_df, responses_df, deduplicate_shard, schema
    ).select("others.*", *result_schema.names)


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each document's text.

    Documents whose text is removed entirely are dropped. Null and empty texts are unchanged, as are
    the other columns, except that ``n_chars``, if present, is recomputed for shortened texts.
    """
    packed_df = docs.select(
        "doc_id",
        "text",
        struct(*map(named, columns_except(docs, "text"))).alias("row"),
        isnull("text").alias("was_null"),
    )
    has_repeats = size("spans") > 0
    overrides = {
        "text": when(~col("was_null"), col("kept_text")),
        "n_chars": when(has_repeats, length("kept_text")).otherwise(col("row.n_chars")),
    }
    columns = [
        overrides.get(name.lower(), col("row")[name]).alias(name)
        for name in docs.columns
    ]
    repeats_df = find_repeats(packed_df, window)
    return repeats_df.filter(~has_repeats | (col("kept_text") != "")).select(*columns)


@dataclass(frozen=True)
class _SearchConfig:
    window: int
    frequent_anchor: int
    census: Census
    blocks: int
    folder: str


class _ShardLookup:
    """Builds one shard's requests to the blocks and maps the responses back to its windows."""

    def __init__(self, config: _SearchConfig, shard: pa.Table, totals: pa.Table):
        self.text = ShardText(shard, config.window)
        pieces = self.text.pieces()
        counts = config.census.totals(pieces.anchor, totals)
        self.shared = pieces.take(counts > 1)
        counts = counts[counts > 1]

        self.whole, unique_idx, self.whole_of_shared = self._distinct(self.shared)
        is_frequent = counts[unique_idx] > config.frequent_anchor
        parts, source_idx = self.whole.chopped(
            np.where(is_frequent, 1, self.whole.windows)
        )
        needs_rehash = is_frequent[source_idx]
        parts.anchor[needs_rehash] = self.text.window_hashes(parts.start[needs_rehash])

        unique_parts, _, inverse_idx = self._distinct(parts)
        blocks = (unique_parts.anchor % np.uint64(config.blocks)).astype(np.int64)
        order = np.argsort(blocks, kind="stable")
        self.asked = unique_parts.take(order)
        self.blocks = blocks[order]
        self.asked_of_part = np.argsort(order)[inverse_idx]

    def questions(self) -> pa.Table:
        block_starts = np.flatnonzero(run_start_mask(self.blocks))
        offsets = np.append(block_starts, len(self.blocks))
        return pa.table(
            {
                "block": self.blocks[block_starts],
                "shard": pa.repeat(self.text.rows["shard"][0], len(block_starts)),
                "records": _compress_blobs(self.text.records(self.asked), offsets),
                "doc_ids": _compress_blobs(self.asked.doc_id, offsets),
            }
        )

    def repeated_windows(self, responses: pa.Table) -> np.ndarray:
        """Return the sorted start offsets of windows that also occur under a smaller ``doc_id``."""
        min_doc_ids, _ = _decompress_blobs(
            responses.sort_by("sender")["answer"], np.int64
        )
        for unique, inverse_idx in (self.asked, self.asked_of_part), (
            self.whole,
            self.whole_of_shared,
        ):
            min_doc_ids = min_doc_ids[
                concat_ranges(
                    counts_to_offsets(unique.windows)[inverse_idx],
                    unique.windows[inverse_idx],
                )
            ]
        is_repeated = min_doc_ids < np.repeat(self.shared.doc_id, self.shared.windows)
        return concat_ranges(self.shared.start, self.shared.windows)[is_repeated]

    def _distinct(self, pieces: Pieces) -> tuple[Pieces, np.ndarray, np.ndarray]:
        unique_idx, doc_ids, inverse_idx = deduplicate_records(
            self.text.records(pieces), pieces.doc_id
        )
        return pieces.take(unique_idx)._replace(doc_id=doc_ids), unique_idx, inverse_idx


def _find_min_doc_ids(config: _SearchConfig, requests: pa.Table) -> pa.Table:
    """Return, for each shard, the smallest document id containing each requested window."""
    record_bytes, _ = _decompress_blobs(requests["records"], np.uint8)
    doc_ids, request_offsets = _decompress_blobs(requests["doc_ids"], np.int64)
    records = record_bytes.reshape(-1, record_size_bytes(config.window))
    unique_idx, doc_ids, inverse_idx = deduplicate_records(records, doc_ids)
    records = records[unique_idx]
    windows = records[:, -1].astype(np.int64) - config.window + 1
    min_doc_ids = np.repeat(doc_ids, windows)
    offsets = counts_to_offsets(windows)

    # After deduplication, a piece with a unique anchor cannot share a window with another piece.
    anchors = extract_record_anchors(records, config.window)
    _, anchor_idx, anchor_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(anchor_counts[anchor_idx] > 1)
    candidates = candidates[np.argsort(-windows[candidates], kind="stable")]
    min_doc_ids[concat_ranges(offsets[candidates], windows[candidates])] = (
        _find_min_doc_ids_by_suffix(
            config, records[candidates], windows[candidates], doc_ids[candidates]
        )
    )
    response_doc_ids = min_doc_ids[
        concat_ranges(offsets[inverse_idx], windows[inverse_idx])
    ]
    return pa.table(
        {
            "shard": requests["shard"],
            "sender": requests["block"],
            "answer": _compress_blobs(
                response_doc_ids,
                counts_to_offsets(windows[inverse_idx])[request_offsets],
            ),
        }
    )


def _find_min_doc_ids_by_suffix(
    config: _SearchConfig, records: np.ndarray, windows: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return the smallest document id for each window. ``records`` must be sorted longest first."""
    with Generations(config.folder) as files:
        ranks, lcp = sort_suffixes(records, records[:, -1], files)
    record_idx = np.repeat(np.arange(len(records)), windows)
    run_ids = np.cumsum(lcp < config.window, dtype=np.int32)[
        ranks[concat_ranges(0, windows), record_idx]
    ]
    return min_by_group(doc_ids[record_idx], run_ids)[run_ids]


def _remove_repeated_spans(text: ShardText, window_starts: np.ndarray) -> pa.Table:
    """Remove the windows at the sorted ``window_starts`` and return one result row per document."""
    num_rows = len(text.rows)
    row_idx = np.repeat(
        np.arange(num_rows), np.diff(window_starts.searchsorted(text.bounds))
    )
    is_span_start = run_start_mask(row_idx)
    is_span_start[1:] |= np.diff(window_starts) > text.window
    starts = window_starts[is_span_start]
    ends = window_starts[np.roll(is_span_start, -1)] + text.window
    row_idx = row_idx[is_span_start]
    spans = pa.StructArray.from_arrays(
        [starts - text.bounds[row_idx], ends - text.bounds[row_idx]], ["start", "end"]
    )

    data = text.data[: text.bounds[-1]]
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    n_bytes = np.diff(text.bounds)
    n_kept = n_bytes - np.bincount(row_idx, ends - starts, num_rows).astype(np.int64)
    # 0xFF is never valid UTF-8, so decoding drops it along with any partially removed characters.
    masked_bytes = np.where(keep_mask, data, np.uint8(0xFF)).tobytes()
    texts = [
        masked_bytes[start:end].decode(errors="ignore")
        for start, end in pairwise(text.bounds)
    ]
    return pa.table(
        {
            "others": text.rows["others"],
            "n_bytes": n_bytes,
            "spans": to_lists(spans, np.bincount(row_idx, minlength=num_rows)),
            "kept": to_blobs(data[keep_mask], counts_to_offsets(n_kept)),
            "kept_text": pa.array(texts, pa.string()),
        }
    )


def _compress_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(values[start:end]) for start, end in pairwise(offsets)], pa.binary()
    )


def _decompress_blobs(
    blobs: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    parts = list(map(zstandard.ZstdDecompressor().decompress, blobs.to_pylist()))
    values = np.frombuffer(b"".join(parts), dtype)
    return values, counts_to_offsets([len(part) for part in parts]) // values.itemsize
