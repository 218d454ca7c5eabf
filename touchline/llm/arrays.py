"""NumPy and Arrow helpers for kernels that run on executors.

Ragged arrays are stored as flat values and *offsets*: list ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# The odd increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def interval_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of size ``length`` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's group minimum. Group IDs must be small non-negative integers."""
    group_mins = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find on ``(left, right)`` pairs, labelling components by their smallest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating nulls as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the output of :func:`to_bytes` without copying ``data``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def add_affixes(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Add a prefix and a suffix to each text, treating nulls as empty."""
    return pc.binary_join_element_wise(
        before, texts.cast(pa.string()).fill_null(""), after, ""
    )


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of about ``size`` bytes to bound a kernel's memory usage."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def map_slices(
    kernel: Callable[..., pa.Array],
    texts: pa.Array,
    *extra_columns: pa.Array,
    size: int = SLICE_BYTES,
) -> pa.Array:
    """Apply a kernel to each :func:`slice_by_bytes` slice of the columns and concatenate."""
    results = [
        kernel(texts[rows], *(column[rows] for column in extra_columns))
        for rows in slice_by_bytes(texts, size)
    ]
    release_unused_memory()
    return pa.concat_arrays(results)


def release_unused_memory() -> None:
    """Release unused Arrow memory to the OS, since an idle Python worker would retain it."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans batches. Input must be sorted by the numeric ``key``."""
    pending = []
    for batch in batches:
        chunk_size = max(1, len(batch) * 2 * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            keys = chunk[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield pa.concat_batches([*pending, chunk[:last_group_start]])
                pending = []
            elif pending and pending[-1][key][0].as_py() != keys[0]:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(chunk[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
    release_unused_memory()
