"""Apply vectorized functions to a column in small slices to bound task memory usage."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 1024

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 * _SLICE_BYTES // 2


def limit_arrow_batch_size() -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a batch size.

    By default a batch of documents can reach 64 MB, and both the JVM and the Python worker hold several
    off-heap copies. This is the only Spark setting the package modifies, and it does not affect results.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of up to about 1 MB, in order. An oversized value is yielded whole in its own slice."""
    if len(values) > _SLICE_ROWS or (len(values) > 1 and values.nbytes > _SLICE_BYTES):
        yield from iter_slices(values[: len(values) // 2])
        yield from iter_slices(values[len(values) // 2 :])
    elif len(values):
        yield values


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Apply ``func`` to slices of a column using an Arrow UDF. It must return one result per input value."""

    @F.arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))
        # Python workers are reused across tasks and would otherwise retain Arrow's freed memory.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size()
    return map_slices(values)


def flatten_to_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, with each start offset and the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given offsets into a binary array, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 mixing function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
