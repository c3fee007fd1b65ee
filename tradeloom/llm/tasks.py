"""Helpers for running vectorised Python in Spark tasks on size-bounded blocks."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.corpus import text_or_empty

BLOCK_BYTES = 1 << 20


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-bounded model along with its class. Each worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def map_texts(
    func: Callable[[pa.LargeStringArray], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of complete ``text`` values, returning one result per row. Nulls are treated as empty."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                func, iter_blocks(batch.cast(pa.large_string()), block_bytes)
            )
        # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    # Nondeterministic so that the optimizer does not duplicate the UDF in every filter and projection that uses it.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        text_or_empty()
    )


def iter_blocks(
    texts: pa.LargeStringArray, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.LargeStringArray]:
    """Yield consecutive slices of at most ``block_bytes`` bytes. A text over the limit gets its own slice."""
    _, offsets = to_byte_buffer(texts)
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1,
            start + 1,
        )
        yield texts[start:end]
        start = end


def to_byte_buffer(
    values: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' contiguous bytes, and their start offsets plus the final end offset."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so that no key spans two batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        keys = rows[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start]
    yield from pending
