"""Helpers for running kernels on slices of Arrow text batches to bound memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MEGABYTE = 1 << 20

Kernel = Callable[[pa.Array], pa.Array]


def iter_slices(values: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_size` bytes or list elements. Oversized values are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // slice_size)) + 1
    )
    for start, end in pairwise([0, *boundaries.tolist(), len(values)]):
        yield values[start:end]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_size: int
) -> Iterator[pa.Array]:
    """Yield slices of the first column of each record batch."""
    for batch in batches:
        yield from iter_slices(batch.column(0), slice_size)


def summary_udf(
    kernel: Kernel, return_type: str, slice_size: int = MEGABYTE
) -> Callable[[Column], Column]:
    """Wrap a kernel with small output in an Arrow UDF. Such UDFs in the same projection share a Python worker."""

    def summarize(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(batch_slice) for batch_slice in iter_slices(values, slice_size)]
        )

    return F.arrow_udf(summarize, return_type)


def streaming_udf(
    kernel: Kernel, return_type: str, slice_size: int = MEGABYTE
) -> Callable[[Column], Column]:
    """Wrap a kernel in an iterator Arrow UDF that yields per slice. Use when the output is as large as the input."""

    def stream(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from map(kernel, iter_slices(values, slice_size))

    return F.arrow_udf(stream, return_type)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
