"""Spark interface to the service: maps request DataFrames to response DataFrames."""

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeloom.session import limit_arrow_batch_bytes

# Flush buffered replies to Spark once they reach this many rows or characters.
_BATCH_ROWS = 2_000
_BATCH_CHARACTERS = 2_000_000

# Rows take several times their Arrow size as Python objects, so convert only this many at a time.
_UNPACKED_ROWS = 256


class Service(Protocol):
    """Service client interface. Evaluating a result sends its requests, so write it once and read it back."""

    def pages(self, polls_df: DataFrame) -> DataFrame:
        """Fetch both paginated feeds for each ``cycle``, ``account_ord`` and ``character_id``.

        Return the columns of both page tables, plus ``feed``, ``character_id``, ``attempt`` and
        ``wait_seconds``.
        """

    def items(self, requests_df: DataFrame) -> DataFrame:
        """Fetch item responses for each poll, ``character_id``, ``contract_page`` and ``contract_id``."""

    def names(self, requests_df: DataFrame) -> DataFrame:
        """Fetch names, replacing each request's ``ids`` array with the columns of its single response."""


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition's rows through ``partition_fn``, keeping only the output fields in ``schema``."""
    # Pickle the few executor-side functions by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    arrow_schema = to_arrow_schema(schema)
    limit_arrow_batch_bytes(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, char_count = [], 0
        chunks = (
            batch.slice(offset, _UNPACKED_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _UNPACKED_ROWS)
        )
        for row in partition_fn(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(row)
            char_count += len(row.get("body") or "")
            if len(buffer) >= _BATCH_ROWS or char_count >= _BATCH_CHARACTERS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, char_count = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)
