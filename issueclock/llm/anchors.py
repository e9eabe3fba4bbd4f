"""Split documents into short overlapping pieces such that identical windows get the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash over its substrings of
about half the window length. Adjacent windows usually share an anchor; each such run forms a piece.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from issueclock.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sliding_uint64_view,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)

WINDOWS_PER_STEP = 1 << 15


class Pieces(NamedTuple):
    """Piece ``i`` spans ``windows[i]`` consecutive windows from shard byte offset ``start[i]``."""

    start: np.ndarray
    windows: np.ndarray
    doc_id: np.ndarray
    anchor: np.ndarray

    def take(self, indices: np.ndarray) -> "Pieces":
        return Pieces(*(field[indices] for field in self))

    def chopped(self, max_windows: np.ndarray) -> tuple["Pieces", np.ndarray]:
        """Split into pieces of at most ``max_windows`` windows; also return their parent indices."""
        split_counts = -(-self.windows // max_windows)
        parent_indices = np.repeat(np.arange(len(split_counts)), split_counts)
        parents = self.take(parent_indices)
        offsets = concat_ranges(0, split_counts) * max_windows[parent_indices]
        window_counts = np.minimum(
            parents.windows - offsets, max_windows[parent_indices]
        )
        return (
            parents._replace(start=parents.start + offsets, windows=window_counts),
            parent_indices,
        )


class ShardText:
    """A shard's concatenated documents, sorted so the result is independent of shuffle order."""

    def __init__(self, shard: pa.Table, window: int):
        self.rows = shard.sort_by([("doc_id", "ascending"), ("body", "ascending")])
        self.window = window
        bodies = self.rows["body"].to_pylist()
        self.bounds = counts_to_offsets([len(body) for body in bodies])
        self.data = np.frombuffer(
            b"".join([*bodies, bytes(record_size_bytes(window))]), np.uint8
        )

    def pieces(self) -> Pieces:
        """Return pieces covering each window exactly once, excluding documents with a null ID."""
        run_starts, anchors = self._anchor_runs()
        start_limits = np.maximum(self.bounds[1:] - self.window + 1, self.bounds[:-1])
        split_points = np.sort(np.concatenate([run_starts, self.bounds, start_limits]))
        split_points = split_points[run_start_mask(split_points)]
        row_indices = np.repeat(
            np.arange(len(start_limits)),
            np.diff(split_points.searchsorted(self.bounds)),
        )
        doc_ids = self.rows["doc_id"]
        valid_mask = (split_points[:-1] < start_limits[row_indices]) & np.asarray(
            doc_ids.is_valid()
        )[row_indices]
        piece_starts = split_points[:-1][valid_mask]
        runs = Pieces(
            piece_starts,
            np.diff(split_points)[valid_mask],
            np.asarray(doc_ids.fill_null(0))[row_indices[valid_mask]],
            mix64(anchors)[run_starts.searchsorted(piece_starts, "right") - 1],
        )
        # Cap the piece length, since periodic text can keep the same anchor indefinitely.
        return runs.chopped(
            np.full(len(piece_starts), _windows_per_anchor(self.window))
        )[0]

    def records(self, pieces: Pieces) -> np.ndarray:
        """Encode each piece as a fixed-width row: its bytes, zero padding, then a length byte."""
        width = record_size_bytes(self.window)
        lengths = (pieces.windows + self.window - 1).astype(np.uint8)
        records = sliding_window_view(self.data, width)[pieces.start]
        records *= np.arange(width, dtype=np.uint8) < lengths[:, None]
        records[:, -1] = lengths
        return records

    def window_hashes(self, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in [*range(0, self.window - 8, 8), self.window - 8]:
            hashes = mix64(hashes + sliding_uint64_view(self.data)[starts + offset])
        return hashes

    def _anchor_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and anchor of each run, ignoring document boundaries."""
        num_windows = self.bounds[-1] - self.window + 1
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for batch_start in range(0, num_windows, WINDOWS_PER_STEP):
            batch_end = min(batch_start + WINDOWS_PER_STEP, num_windows)
            min_hashes = _sliding_min_hashes(
                self.data[batch_start : batch_end + self.window - 1], self.window
            )
            run_starts = np.flatnonzero(run_start_mask(min_hashes))
            starts.append(run_starts + batch_start)
            anchors.append(min_hashes[run_starts])
        run_starts = run_start_mask(np.concatenate(anchors))
        return np.concatenate(starts)[run_starts], np.concatenate(anchors)[run_starts]


def record_size_bytes(window: int) -> int:
    return window + _windows_per_anchor(window)


def extract_record_anchors(records: np.ndarray, window: int) -> np.ndarray:
    """Return each record's anchor, which is shared by all of its windows."""
    anchors = np.empty(len(records), np.uint64)
    batch_size = WINDOWS_PER_STEP // window
    for start in range(0, len(records), batch_size):
        first_windows = records[start : start + batch_size, :window].ravel()
        anchors[start : start + batch_size] = _sliding_min_hashes(
            first_windows, window
        )[::window]
    return mix64(anchors)


def deduplicate_records(
    records: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate records by content.

    Returns a representative row index per distinct record, the minimum document ID per distinct
    record, and the inverse indices mapping each input row to its distinct record.
    """
    record_type = pa.binary(records.shape[1])
    buffer = pa.py_buffer(records.ravel())
    encoded = pa.Array.from_buffers(
        record_type, len(records), [None, buffer]
    ).dictionary_encode()
    inverse_indices = np.asarray(encoded.indices).astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[inverse_indices] = np.arange(len(inverse_indices))
    return unique_indices, min_by_group(doc_ids, inverse_indices), inverse_indices


def min_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    min_values = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _anchor_size_bytes(window: int) -> int:
    return 8 * max(window // 16, 1)


def _windows_per_anchor(window: int) -> int:
    return window - _anchor_size_bytes(window) + 1


def _sliding_min_hashes(data: np.ndarray, window: int) -> np.ndarray:
    words = sliding_uint64_view(data) * GOLDEN_GAMMA
    words ^= words >> np.uint64(32)
    num_substrings = len(data) - _anchor_size_bytes(window) + 1
    hashes = np.zeros(num_substrings, np.uint64)
    for offset in range(0, _anchor_size_bytes(window), 8):
        hashes += words[offset : offset + num_substrings]
        hashes *= GOLDEN_GAMMA
    span = 1
    while step := min(span, _windows_per_anchor(window) - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes
