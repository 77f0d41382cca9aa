"""NumPy and Arrow helpers for the work inside tasks.

Rows of different lengths lie back to back in one array; row ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Tasks work through this much text at a time, so their temporary arrays fit the processor's cache.
SLICE_BYTES = 2**18

Batches = Iterable[pa.RecordBatch]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one, with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """For each element, the number of its row."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each start and length, back to back."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row of whole numbers or flags; 0 for an empty row."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=np.int64)
    return sums


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the maximal runs of true flags."""
    flips = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return flips[::2], flips[1::2]


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` positions, whether it lies in one of the half-open intervals."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive portions that exceed ``limit`` by at most their last row."""
    portion = lengths_to_offsets(sizes)[:-1] // limit
    cuts = [*np.flatnonzero(np.diff(portion, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(cuts))


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """The length of each list; 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary array that holds the memory of each row."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A list array that holds each row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """A struct array with these fields."""
    return pa.record_batch(fields).to_struct_array()


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points and bounds of a string array without nulls."""
    wide = to_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(wide, "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def slice_text_batches(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut into slices with about ``limit`` bytes of ``text``.

    A worker outlives its task, so at the end it gives back the memory that it has freed.
    """
    for batch in batches:
        for part in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[part]
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def make_text_udf(
    compute: Callable[..., pa.Array], returns: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function that calls ``compute(texts, *others)`` on slices of ``limit`` bytes."""

    def apply(*columns: pa.Array) -> pa.Array:
        parts = slice_by_size(pc.binary_length(columns[0]).to_numpy(), limit)
        return pa.concat_arrays(
            [compute(*[column[part] for column in columns]) for part in parts]
        )

    # The mark keeps Catalyst from running the function twice for a filter on its result.
    return arrow_udf(apply, returns).asNondeterministic()
