"""64-bit hashing of the words and word shingles in a batch of texts.

Two different words or shingles collide with a probability of 1 in 2**64.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from issueclock.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sliding_uint64_view,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)

SPACE = ord(" ")
LOWERCASE_TABLE = bytes(range(256)).lower()
# Translation tables that lowercase A-Z and map every delimiter byte to a space.
WHITESPACE_SPLIT_TABLE = bytes(
    SPACE if 9 <= byte <= 13 else byte for byte in LOWERCASE_TABLE
)
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in LOWERCASE_TABLE
)
NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordHashes(NamedTuple):
    """Word hashes for a batch. Those of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


class _WordSpans(NamedTuple):
    """The byte span of each word in a batch, with offsets that group the words by text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def hash_whitespace_words(texts: pa.Array) -> WordHashes:
    """Split on ASCII whitespace, lowercase A-Z and hash each word."""
    return _hash_words(_split(texts, WHITESPACE_SPLIT_TABLE))


def hash_alphanumeric_words(texts: pa.Array) -> WordHashes:
    """Lowercase and hash each run of Unicode letters and digits."""
    return _hash_words(_split_alphanumeric(texts))


def hash_words_and_stems(
    texts: pa.Array, stem_bytes: Sequence[int]
) -> list[WordHashes]:
    """Hash the alphanumeric words, then their prefixes for each size in ``stem_bytes``.

    Sizes can be at most 8 bytes. Words shorter than a given size are skipped for that size.
    """
    spans = _split_alphanumeric(texts)
    return [_hash_words(spans), *(_hash_stems(spans, size) for size in stem_bytes)]


def hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash for each run of ``width`` consecutive words."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)


def build_shingle_sets(words: WordHashes, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order.

    A text with fewer than ``width`` words has a single shingle, and a text without words has none.
    """
    all_shingles = hash_shingles(words.hashes, width)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < width:
            shingle_sets.append(
                hash_shingles(words.hashes[start:end], max(end - start, 1))
            )
        else:
            text_shingles = np.sort(all_shingles[start : end - width + 1])
            shingle_sets.append(text_shingles[run_start_mask(text_shingles)])
    return shingle_sets


def _split_alphanumeric(texts: pa.Array) -> _WordSpans:
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), NON_ASCII_PUNCTUATION, " "
    )
    return _split(cleaned, PUNCTUATION_SPLIT_TABLE)


def _split(texts: pa.Array, table: bytes) -> _WordSpans:
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(
        b" ".join([b"", *encoded_texts, b" " * 8]).translate(table), np.uint8
    )
    in_word = data != SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    offsets = starts.searchsorted(
        counts_to_offsets([len(text) + 1 for text in encoded_texts])
    )
    return _WordSpans(data, starts, lengths, offsets)


def _hash_stems(spans: _WordSpans, size: int) -> WordHashes:
    long_enough = spans.lengths >= size
    stems = (
        sliding_uint64_view(spans.data)[spans.starts[long_enough]]
        & LEADING_BYTE_MASKS[size]
    )
    return WordHashes(mix64(stems), counts_to_offsets(long_enough)[spans.offsets])


def _hash_words(spans: _WordSpans) -> WordHashes:
    data, starts, lengths, offsets = spans

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = (
            sliding_uint64_view(data)[positions]
            & LEADING_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return mix64(mix64(chunks) + remaining.view(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return WordHashes(hashes, offsets)
