"""Benchmark contamination detection using size-partitioned MinHash and exact verification.

The Jaccard similarity of a short item and a long document is tiny even if the document contains all
of it, so no single signature length suits all documents. As in LSH Ensemble (Zhu et al., 2016),
documents and items are partitioned by size, in powers of two, and each pair of partitions gets the
shortest signature that still detects matches at the containment threshold.

Signatures use one permutation hashing (Li et al., 2012): the hash range is split into equal bins,
and a set keeps its minimum hash in each. A document and an item that match in a bin form a
candidate pair, whose containment is then computed exactly over all shingles.

The search shuffles no text. The benchmark is sent to all tasks in bounded blocks, one pass each.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from issueclock.llm.arrays import counts_to_offsets, concat_ranges, iter_slices
from issueclock.llm.columns import sanitize_utf8
from issueclock.llm.scratch import ScratchDir
from issueclock.llm.shingles import hash_alphanumeric_words, build_shingle_sets

SHINGLE_WORDS = 5
CONTAINMENT_PERCENT = 75
MISS_PROBABILITY = 1e-6
BLOCK_BYTES = 8 << 20
SIZE_CLASSES = 33
PREFILTER_SHIFT = np.uint64(64 - 22)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    percent: int = CONTAINMENT_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, the matching ``item_ids``, and their
    maximum ``containment`` (0 if there are none).

    A document matches an item if it contains at least ``percent`` of the item's distinct shingles,
    anywhere in its text. Case and punctuation are ignored. There are no false positives, and the
    false negative probability for a pair is below one in a million.

    An item of fewer than ``shingle_words`` words only matches a document of exactly those words.
    Null texts and texts without words never match. Duplicate documents get a row each, duplicate
    items count once, null ids are reported as null, and other columns are ignored.
    """
    matches = _find_verified_matches(
        docs, benchmark, percent, shingle_words, block_bytes
    )
    matches_by_doc = matches.groupBy("key").agg(
        sort_array(collect_set(struct("item_id")))["item_id"].alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return (
        docs.select(_row_key())
        .join(matches_by_doc, "key", "left")
        .select(
            "key.doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("containment", lit(0.0)).alias("containment"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    percent: int = CONTAINMENT_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving all columns unchanged."""
    matches = _find_verified_matches(
        docs, benchmark, percent, shingle_words, BLOCK_BYTES
    )
    keyed = docs.select(_row_key(), struct("*").alias("row"))
    return keyed.join(matches.select("key"), "key", "left_anti").select("row.*")


class Signatures:
    """Shingle sets from which a MinHash signature can be derived for any bin width.

    A hash is its set's minimum in a bin if the previous hash falls in a different bin. For a
    power-of-two width, this means that their XOR, stored in ``gaps``, is at least that width.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(members) for members in sets], np.int64)
        self.offsets = counts_to_offsets(self.sizes)
        self.classes = np.ceil(np.log2(np.maximum(self.sizes, 1))).astype(np.int64)
        self.hashes = np.concatenate([np.empty(0, np.uint64), *sets])
        self.gaps = self.hashes ^ np.roll(self.hashes, 1)
        self.gaps[self.offsets[:-1][self.sizes > 0]] = np.iinfo(np.uint64).max

    def members(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(positions, "right") - 1


class ContainmentIndex:
    """MinHash index for containment search over one block of benchmark items."""

    def __init__(self, texts: pa.Array, percent: int, shingle_words: int):
        self.percent = percent
        self.shingle_words = shingle_words
        self.items = Signatures(
            [s for chunk in iter_slices(texts) for s in self._sets(chunk)]
        )
        self.order = np.argsort(self.items.hashes)
        self.screen = np.zeros(1 << 64 - int(PREFILTER_SHIFT), bool)
        self.screen[self.items.hashes >> PREFILTER_SHIFT] = True

        self.widths = np.full((SIZE_CLASSES, SIZE_CLASSES), 1 << 63, np.uint64)
        for item_class in np.unique(self.items.classes[self.items.sizes > 0]):
            sizes = self.items.sizes[
                (self.items.classes == item_class) & (self.items.sizes > 0)
            ]
            min_overlap = math.ceil(sizes.min() * percent / 100)
            for doc_class in range(SIZE_CLASSES):
                union = (1 << doc_class) + int(sizes.max())
                self.widths[doc_class, item_class] = 1 << 64 - signature_bits(
                    min_overlap, union
                )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, item index and containment of every verified pair."""
        docs = Signatures(self._sets(texts))
        rows, items = self._candidates(docs)
        overlap = np.zeros(len(rows), np.int64)
        for i, (row, item) in enumerate(zip(rows, items, strict=True)):
            doc_set = docs.members(row)
            item_set = self.items.members(item)
            overlap[i] = np.sum(
                doc_set.take(doc_set.searchsorted(item_set), mode="clip") == item_set
            )
        sizes = self.items.sizes[items]
        verified = 100 * overlap >= self.percent * sizes
        return rows[verified], items[verified], (overlap / sizes)[verified]

    def _candidates(self, docs: Signatures) -> tuple[np.ndarray, np.ndarray]:
        min_width = np.repeat(self.widths.min(axis=1)[docs.classes], docs.sizes)
        doc_pos = np.flatnonzero(
            (docs.gaps >= min_width) & self.screen[docs.hashes >> PREFILTER_SHIFT]
        )
        lo, hi = (
            self.items.hashes.searchsorted(docs.hashes[doc_pos], side, self.order)
            for side in ("left", "right")
        )
        doc_pos, item_pos = (
            np.repeat(doc_pos, hi - lo),
            self.order[concat_ranges(lo, hi - lo)],
        )
        rows = docs.owners(doc_pos)
        items = self.items.owners(item_pos)
        width = self.widths[docs.classes[rows], self.items.classes[items]]
        is_match = np.minimum(docs.gaps[doc_pos], self.items.gaps[item_pos]) >= width
        n_items = len(self.items.sizes)
        return np.divmod(
            np.unique(rows[is_match] * n_items + items[is_match]), max(n_items, 1)
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        return build_shingle_sets(hash_alphanumeric_words(texts), self.shingle_words)


def signature_bits(intersection_size: int, union_size: int) -> int:
    """Return log2 of the fewest bins that keep the miss rate within ``MISS_PROBABILITY``."""
    for bits in range(1, 64):
        load_factor = union_size / 2**bits
        bin_min_probability = -math.expm1(-load_factor) / load_factor
        if (1 - bin_min_probability) ** intersection_size <= MISS_PROBABILITY:
            return bits
    return 64


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def _find_verified_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    percent: int,
    shingle_words: int,
    block_bytes: int,
) -> DataFrame:
    """Return the verified pairs of document ``key`` and ``item_id``, with their ``containment``."""
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "The percentage must be 1 to 100, and a shingle at least one word long."
        )
    scratch = ScratchDir(docs.sparkSession, "decontamination")
    texts = docs.select(_row_key(), sanitize_utf8("text").alias("text"))
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    items = items.distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    schema = (
        texts.select("key").schema.add("item_id", "long").add("containment", "double")
    )

    def match_block(block: int) -> DataFrame:
        table = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).toArrow()
        item_ids = table["item_id"].combine_chunks()
        index = ContainmentIndex(table["text"], percent, shingle_words)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                offset = 0
                for chunk in iter_slices(batch["text"]):
                    rows, matches, containment = index.search(chunk)
                    keys = batch["key"].take(rows + offset)
                    offset = offset + len(chunk)
                    yield pa.record_batch(
                        [keys, item_ids.take(matches), containment], schema.names
                    )

        return scratch.save(texts.mapInArrow(search, schema))

    return reduce(DataFrame.union, map(match_block, range(n_blocks)))
