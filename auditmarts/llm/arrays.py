"""Moving between Arrow columns and flat NumPy arrays inside tasks.

A column of ``n`` texts or lists is held as its values back to back, with ``n + 1`` *bounds* between the rows.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def rows_of(bounds: np.ndarray) -> np.ndarray:
    """The row that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start up to start plus length, back to back."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_bounds(values)[:-1]]


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a text or binary column; null counts as empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_values(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The values and bounds of a list column; null counts as empty."""
    return column.flatten(), lengths_to_bounds(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )


def binary_column(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(content)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut batches that are sorted by the integer column ``key`` into slices with one key each."""
    for batch in batches:
        keys = batch[key].to_numpy()
        for first, end in pairwise(run_bounds(keys).tolist()):
            yield keys[first], batch.slice(first, end - first)


def sliding_view(content: np.ndarray, dtype: str) -> np.ndarray:
    """A view whose element ``i`` is the value of ``dtype`` that starts at byte ``i``."""
    return np.ndarray(
        max(len(content) - np.dtype(dtype).itemsize + 1, 0),
        dtype,
        content,
        strides=(1,),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values = values ^ (values >> np.uint64(shift))
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """A 64-bit hash of all bytes of each span, which are read eight at a time."""
    octets = sliding_view(np.pad(content, (0, 8)), "<u8")
    salt = mix64(np.array([seed + 1], np.uint64) * GOLDEN_RATIO_64)
    hashes = (
        mix64(octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)] ^ salt)
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    longer = np.flatnonzero(lengths > 8)
    if len(longer):
        counts = (lengths[longer] - 1) // 8
        span = np.repeat(longer, counts)
        offset = 8 * ranges(1, counts)
        rest = (
            octets[starts[span] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
        )
        hashes[longer] += np.add.reduceat(
            mix64(rest ^ mix64(offset.view(np.uint64) + salt)),
            lengths_to_bounds(counts)[:-1],
        )
    return mix64(hashes)
