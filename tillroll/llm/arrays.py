"""Numpy helpers for tasks that work on many texts at once.

A *ragged* array is a flat array of values with ``bounds``: row i is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on this many bytes at a time, which keeps the temporary arrays in the processor's cache.
CHUNK_BYTES = 1 << 19


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, row_bytes: int = 64
) -> Iterator[slice]:
    """Cut a column into runs of whole texts of about ``chunk_bytes``, counting ``row_bytes`` extra for each text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    )
    for start, stop in pairwise(run_offsets(ends // chunk_bytes).tolist()):
        yield slice(start, stop)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller batches, sized by the bytes in ``column``."""
    for batch in batches:
        for rows in iter_chunk_slices(batch[column]):
            yield batch[rows]


def to_ragged_bytes(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """A text or binary column as ragged bytes. Null is empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A ragged array as a binary column of its rows' bytes."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """The row of each value, for rows with the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges with the given starts and lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def is_in(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of ``values`` are among ``wanted``; unlike ``numpy.isin``, this sorts nothing."""
    return pc.is_in(pa.array(values), pa.array(wanted)).to_numpy(zero_copy_only=False)


def distinct_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each row. ``values`` is sorted in place."""
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[bounds] = True
    kept = np.flatnonzero(is_new)
    return values[kept[:-1]], np.searchsorted(kept, bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one. The constants are those of SplitMix64."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(factor)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes, which are read eight at a time."""
    eight_bytes = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    counts = (lengths + 7) // 8
    span = lengths_to_row_indices(counts)
    offset = 8 * ranges(0, counts)
    remaining = lengths[span] - offset
    blocks = eight_bytes[starts[span] + offset] << (
        8 * np.maximum(8 - remaining, 0)
    ).view(np.uint64)
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining.view(np.uint64)),
        lengths_to_offsets(counts)[:-1],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_ascii_upper(data: np.ndarray) -> np.ndarray:
    """Which bytes are A to Z."""
    return (data >= ord("A")) & (data <= ord("Z"))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return data + is_ascii_upper(data) * np.uint8(0x20)


def token_hashes(
    data: np.ndarray, bounds: np.ndarray, in_token: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For ragged bytes, the ragged hashes of each row's tokens: its longest runs of bytes marked ``in_token``."""
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = in_token[1:] & in_token[:-1]
    joined[bounds] = False
    starts = np.flatnonzero(in_token & ~joined[:-1])
    lasts = np.flatnonzero(in_token & ~joined[1:])
    return span_hashes(data, starts, lasts - starts + 1), np.searchsorted(
        starts, bounds
    )
