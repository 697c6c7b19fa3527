"""Helpers for processing Arrow batches in size-bounded slices within a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def iter_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``target_size``."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def byte_sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()


def iter_sliced_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices that each hold about ``slice_bytes`` of ``column``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_slices(byte_sizes(batch[column]), slice_bytes)
        )
        pa.default_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def unpack_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = as_bytes(values)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. Inverse of ``unpack_buffers``, for any element width."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliced_udf(
    func: Callable[..., pa.Array],
    result_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of about ``slice_bytes``, measured on its first argument.

    Values are never split, so working memory scales with the slice size or the longest value.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        slices = iter_slices(byte_sizes(columns[0]), slice_bytes)
        results = [
            func(*[column[row_slice] for column in columns]).cast(result_type)
            for row_slice in slices
        ]
        # Workers are reused across tasks, and Arrow would otherwise retain its peak memory indefinitely.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, result_type).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(result_type))
