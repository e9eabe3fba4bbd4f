"""Column-by-column suffix sorting for a large collection of short strings.

This is the construction of Bauer, Cox and Rosone (2013) with the longest common prefix (LCP)
extension of Cox, Garofalo, Rosone and Sciortino (2016). Every pass extends each string's current
suffix by one symbol. Its rank among the suffixes so far, and its LCP with both neighbours, are
computed in one scan of the partial Burrows-Wheeler transform (BWT); suffixes are never compared.
The BWT is stored in files that are only read and written sequentially.

A file holds one 16-bit cell per suffix: the preceding symbol, and the LCP length with the previous
suffix in sorted order. Byte ``b`` is symbol ``b + 1``; 0 is the sentinel before a whole string.
"""

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from issueclock.sources.task_files import open_filesystem

ALPHABET_SIZE = 257
PREFIX_BITS = 7
MAX_PREFIX = (1 << PREFIX_BITS) - 1
CELLS_PER_READ = 1 << 16


class SuffixOrder(NamedTuple):
    """``places[column, string]`` is that suffix's rank in sorted order; ``shared[rank]`` is its
    LCP length with the previous suffix, capped at ``MAX_PREFIX``."""

    places: np.ndarray
    shared: np.ndarray


class Generations:
    """Double-buffered file storage for the BWT, in a temporary directory deleted on exit."""

    def __init__(self, parent_dir: str, cells_per_read: int = CELLS_PER_READ):
        self.store, root = open_filesystem(parent_dir)
        self.folder = f"{root}/transform-{uuid.uuid4().hex}"
        self.cells_per_read = cells_per_read
        self.current = 0

    def __enter__(self) -> "Generations":
        self.store.create_dir(self.folder)
        self.replace([])
        return self

    def __exit__(self, *_) -> None:
        self.store.delete_dir(self.folder)

    def read(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the current generation in chunks, each with the offset of its first cell."""
        start = 0
        with self.store.open_input_stream(f"{self.folder}/{self.current}") as stream:
            while content := stream.read(2 * self.cells_per_read):
                yield start, np.frombuffer(content, np.uint16)
                start += len(content) // 2

    def replace(self, chunks: Iterable[np.ndarray]) -> None:
        with self.store.open_output_stream(
            f"{self.folder}/{self.current + 1}"
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        if self.current:
            self.store.delete_file(f"{self.folder}/{self.current}")
        self.current += 1


def sort_suffixes(
    strings: np.ndarray, lengths: np.ndarray, files: Generations
) -> SuffixOrder:
    """Sort all suffixes of the rows of a byte matrix. Rows must be ordered by descending length.

    Row ``i`` ends after ``lengths[i]`` bytes. Ties between equal suffixes are broken by row order,
    and no common prefix extends past the end of a row.
    """
    width = int(lengths.max(initial=0))
    # Row c of this matrix holds the symbols before the suffixes that start in column c.
    preceding = np.zeros((width + 2, len(strings)), np.uint16)
    preceding[1:-1] = strings[:, :width].T + np.uint16(1)
    active_counts = [
        int(np.count_nonzero(lengths >= column)) for column in range(width + 2)
    ]

    bucket_sizes = np.zeros(ALPHABET_SIZE, np.int64)
    positions = rows = np.empty(0, np.int64)
    for column in range(width, -1, -1):
        rank, lcp_prev, lcp_next = _compute_ranks_and_lcp(files.read(), positions)
        symbol = preceding[column + 1][rows]
        new_rows = np.arange(active_counts[column + 1], active_counts[column])
        bucket_sizes += np.bincount(symbol, minlength=ALPHABET_SIZE)
        bucket_sizes[0] += len(new_rows)
        bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes

        order = np.argsort(symbol, kind="stable")
        zeros = np.zeros(len(new_rows), np.uint16)
        positions = np.concatenate([new_rows, (bucket_starts[symbol] + rank)[order]])
        rows = np.concatenate([new_rows, rows[order]])
        cells = preceding[column][rows] << PREFIX_BITS | np.concatenate(
            [zeros, lcp_prev[order]]
        )
        files.replace(
            _insert_cells(
                files.read(), positions, cells, np.concatenate([zeros, lcp_next[order]])
            )
        )

    cells = np.concatenate(
        [np.empty(0, np.uint16), *(chunk for _, chunk in files.read())]
    )
    return SuffixOrder(
        _recover_suffix_ranks(cells >> PREFIX_BITS, active_counts), cells & MAX_PREFIX
    )


def _compute_ranks_and_lcp(
    chunks: Iterable[tuple[int, np.ndarray]], positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the cells at ascending ``positions``, return the number of earlier cells with the same
    symbol, and each suffix's LCP with its previous and next neighbour after prepending that symbol.

    Those neighbours come from the nearest cells with the same symbol. To find them across chunks,
    the last cell of every symbol is carried into the next chunk.
    """
    rank = np.zeros(len(positions), np.int64)
    lcp_prev, lcp_next = np.zeros((2, len(positions)), np.uint16)
    rank_offsets = np.zeros(ALPHABET_SIZE, np.int64)
    carry = np.empty(0, np.uint16)
    carry_queries = np.empty(0, np.int64)
    for start, chunk in chunks:
        cells = np.concatenate([carry, chunk])
        symbols = cells >> PREFIX_BITS
        lcp = np.append(cells.astype(np.uint8) & MAX_PREFIX, np.uint8(0))
        order = np.argsort(symbols, kind="stable")
        bounds = symbols.searchsorted(
            np.arange(ALPHABET_SIZE + 1, dtype=np.uint16), sorter=order
        )

        first, last = positions.searchsorted([start, start + len(chunk)])
        pending = np.flatnonzero(carry_queries >= 0)
        queries = np.concatenate([carry_queries[pending], np.arange(first, last)])
        idx = np.concatenate([pending, positions[first:last] + (len(carry) - start)])
        slot = _find_positions(order, idx)
        symbol = symbols[idx].astype(np.int64)

        new = slice(len(pending), None)
        local_rank = slot[new] - bounds[symbol[new]]
        rank[first:last] = local_rank + rank_offsets[symbol[new]]
        with_prev = np.flatnonzero(local_rank) + len(pending)
        lcp_prev[queries[with_prev]] = (
            _range_min(lcp, order[slot[with_prev] - 1], idx[with_prev]) + 1
        )
        with_next = np.flatnonzero(slot + 1 < bounds[symbol + 1])
        lcp_next[queries[with_next]] = (
            _range_min(lcp, idx[with_next], order[slot[with_next] + 1]) + 1
        )

        counts = np.diff(bounds)
        carry_idx = np.sort(order[bounds[1:][counts > 0] - 1])
        carry = symbols[carry_idx] << PREFIX_BITS | _range_min(
            lcp, np.append(-1, carry_idx[:-1]), carry_idx
        )
        found = idx.searchsorted(carry_idx)
        carry_queries = np.where(
            np.append(idx, -1)[found] == carry_idx, np.append(queries, -1)[found], -1
        )
        rank_offsets += np.maximum(counts - 1, 0)
    return rank, np.minimum(lcp_prev, MAX_PREFIX), np.minimum(lcp_next, MAX_PREFIX)


def _find_positions(permutation: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each of ``values`` in ``permutation``."""
    mask = np.zeros(len(permutation), bool)
    mask[values] = True
    positions = np.flatnonzero(mask.take(permutation))
    inverse = np.empty(len(permutation), np.int64)
    inverse[permutation[positions]] = positions
    return inverse[values]


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum over each range ``(start, end]``, for ranges in ascending order."""
    # Reverse the ranges, or reduceat would also reduce any gap between one range and the next.
    edges = np.empty(2 * len(starts), np.int64)
    edges[::2], edges[1::2] = starts[::-1] + 1, ends[::-1] + 1
    return np.minimum.reduceat(values, edges)[::2][::-1]


def _insert_cells(
    chunks: Iterable[tuple[int, np.ndarray]],
    positions: np.ndarray,
    cells: np.ndarray,
    lcp_next: np.ndarray,
) -> Iterator[np.ndarray]:
    """Merge in new cells at the output ``positions`` and update the LCP of each following cell."""
    insertion_points = positions - np.arange(len(positions))
    last = 0
    for start, chunk in chunks:
        first, last = insertion_points.searchsorted([start, start + len(chunk)])
        idx = positions[first:last] - (start + first)
        is_existing = np.ones(len(chunk) + len(idx), bool)
        is_existing[idx] = False
        merged = np.empty(len(is_existing), np.uint16)
        merged[is_existing] = chunk
        merged[idx] = cells[first:last]
        merged[idx + 1] = (
            merged[idx + 1] >> PREFIX_BITS << PREFIX_BITS | lcp_next[first:last]
        )
        yield merged
    yield cells[last:]


def _recover_suffix_ranks(bwt: np.ndarray, active_counts: list[int]) -> np.ndarray:
    """Return every suffix's rank by walking all strings backwards with the BWT's LF mapping."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    ranks = np.tile(
        np.arange(active_counts[0], dtype=np.int32), (len(active_counts) - 1, 1)
    )
    for column in range(len(ranks) - 2, -1, -1):
        count = active_counts[column + 1]
        ranks[column, :count] = lf_mapping[ranks[column + 1, :count]]
    return ranks
