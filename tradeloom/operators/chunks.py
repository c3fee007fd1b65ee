"""Skew-resistant window computations over ordered groups of any size.

A window processes each group in one task, which fails when one group holds a third of a table. This
module first splits large groups into consecutive chunks of roughly equal size. Windows then run per
chunk, and cross-chunk state (a running total, the last value) is computed from one summary row per
chunk and joined back.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.session import get_shuffle_partitions
from tradeloom.workspace import checkpoint

CHUNKS_PER_PARTITION = 4
SAMPLES_PER_CHUNK = 8
MAX_CHUNKS = 2**15


class Chunks:
    """Rows labelled with a ``chunk`` index within their group, and the corresponding window specs.

    ``order_cols`` should be unique within a group, because tied rows always share a chunk. The input
    is read more than once, so checkpoint it first if it is expensive to compute. If ``group_cols`` is
    empty, all rows form one group.
    """

    def __init__(
        self, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ):
        self.group = list(group_cols)
        self.rows = _assign_chunks(df, self.group, list(order_cols))

        # Windows over the rows of one chunk.
        self.inside = Window.partitionBy(*group_cols, "chunk").orderBy(*order_cols)
        self.earlier_rows = self.inside.rowsBetween(Window.unboundedPreceding, -1)
        self.so_far = self.inside.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self.whole = self.inside.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        # Windows over the chunk summaries of one group.
        self.all_chunks = Window.partitionBy(*group_cols)
        self.earlier_chunks = self.all_chunks.orderBy("chunk").rowsBetween(
            Window.unboundedPreceding, -1
        )
        self.later_chunks = self.all_chunks.orderBy(F.desc("chunk")).rowsBetween(
            Window.unboundedPreceding, -1
        )

    def carry(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Column],
        *steps: Mapping[str, Column],
    ) -> DataFrame:
        """Add per-chunk ``aggregates`` and the columns that ``steps`` derive from them.

        The added columns are null for unsplit groups. Only split groups are summarised, so the
        broadcast has at most two rows per chunk boundary, regardless of input size.
        """
        chunk_key = [*self.group, "chunk"]
        summaries = (
            df.where("is_cut")
            .groupBy(*chunk_key)
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        )
        for step in steps:
            summaries = summaries.withColumns(dict(step))
        return df.join(F.broadcast(summaries), chunk_key, "left")


def _assign_chunks(
    df: DataFrame, group_cols: list[str], order_cols: list[str]
) -> DataFrame:
    num_chunks = min(
        CHUNKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_CHUNKS
    )
    max_boundaries = 2 * num_chunks - 1
    # The labelled rows are read several times, so checkpoint the boundaries to avoid resampling.
    boundaries = checkpoint(
        _cuts(df, group_cols, order_cols, num_chunks, max_boundaries)
    )
    labelled = (
        df.join(F.broadcast(boundaries), group_cols, "left")
        if group_cols
        else df.withColumn("_cuts", boundaries.scalar())
    )

    # Binary search for the number of boundaries at or before the row, unrolled to stay in generated code.
    labelled = labelled.withColumns(
        {"_place": F.struct(*order_cols), "chunk": F.lit(0)}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        increment = F.expr(f"if(get(_cuts, chunk + {step - 1}) <= _place, {step}, 0)")
        labelled = labelled.withColumn("chunk", F.col("chunk") + increment)
    return labelled.withColumn("is_cut", F.col("_cuts").isNotNull()).drop(
        "_cuts", "_place"
    )


def _cuts(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    num_chunks: int,
    max_boundaries: int,
) -> DataFrame:
    """Compute chunk boundaries for large groups: about ``num_chunks`` in total, at most ``max_boundaries``.

    Sampling is hash-based, so the boundaries are deterministic across task retries. They only affect
    load balancing, never the result.
    """
    sample_interval = df.agg(
        F.floor(F.count("*") / (num_chunks * SAMPLES_PER_CHUNK)) + 1
    ).scalar()
    sample = (
        df.select(
            *group_cols,
            F.struct(*order_cols).alias("place"),
            F.xxhash64(*group_cols, *order_cols).alias("lot"),
        )
        .where(F.col("lot") % sample_interval == 0)
        .orderBy("lot", *group_cols, "place")
        .limit(max_boundaries * SAMPLES_PER_CHUNK)
    )
    sort_keys = F.sort_array(F.collect_list("place"))
    boundaries = F.filter(
        sort_keys, lambda _, index: (index + 1) % SAMPLES_PER_CHUNK == 0
    )
    return (
        sample.groupBy(*group_cols)
        .agg(boundaries.alias("_cuts"))
        .where(F.array_size("_cuts") > 0)
    )
