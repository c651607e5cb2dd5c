"""Conversions between Arrow batches and flat numpy arrays within a task, in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from lakewright.llm.shipping import ship_package

CHUNK_BYTES = 1024**2
CACHE_BLOCK_SIZE = 16_384

Kernel = Callable[[pa.Array], pa.Array]
Batches = Iterator[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def cache_sized_slices(count: int) -> Iterator[slice]:
    """Split `count` elements into slices small enough for intermediate results to fit in the CPU cache."""
    return (
        slice(start, start + CACHE_BLOCK_SIZE)
        for start in range(0, count, CACHE_BLOCK_SIZE)
    )


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, along with its offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets. Inverse of `flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def decoded(texts: pa.Array) -> list[str]:
    """Decode binary values as UTF-8, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a binary or list array into row slices. Only a slice's last row can exceed the size in bytes or items."""
    offsets = (
        np.asarray(values.offsets)
        if pa.types.is_list(values.type)
        else flat_bytes(values)[1]
    )
    starts = np.flatnonzero(run_start_mask(offsets[:-1] // chunk_size)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def chunked_udf(
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Build a single-column Arrow UDF that creates one kernel per task and applies it in chunks."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for row_slice in chunk_slices(batch, chunk_size):
                yield kernel(batch[row_slice])

    ship_package(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply `func` to the Arrow batches of each partition."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply `func` to each group. The caller must keep group sizes bounded."""
    ship_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)
