"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SLICE_BYTES = 256 << 10


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of a contiguous byte array where item ``i`` is the uint64 at offset ``i``."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    values = np.repeat(starts - offsets[:-1], counts)
    values += np.arange(offsets[-1])
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a binary array holding the raw bytes of the values between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def from_blobs(blobs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def to_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def iter_slices(
    values: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``size`` bytes or list items to limit task memory usage.

    Individual strings and lists are never split.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = counts_to_offsets(np.asarray(length_fn(values).fill_null(0)))[:-1]
    slice_starts = np.flatnonzero(run_start_mask(offsets // size))
    for start, count in zip(
        slice_starts, np.diff(slice_starts, append=len(values)), strict=True
    ):
        yield values.slice(start, count)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses Python workers, and the Arrow and C allocators each retain memory freed by earlier
    tasks, which the other allocator cannot reuse.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
