"""Running stock per position, where a sale can never take the stock below zero.

The zero floor appears to require sequential processing, but has a closed form: the stock is the
running net quantity minus the lesser of its running minimum and zero. Both are prefix aggregates, so
a position of any size can be processed in parallel chunks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.aggregates import coalesce_zero
from tradeloom.operators.chunks import Chunks


def with_stock_levels(chunks: Chunks) -> DataFrame:
    """Compute stock levels for chunked rows that have a signed quantity column, ``change``.

    Adds ``stock_before`` and ``stock_after``, the position's ``final_stock``, and ``added_later``,
    the sum of the position's positive changes after the row.
    """
    change = F.col("change")
    added_quantity = F.greatest("change", F.lit(0))
    with_chunk_totals = chunks.rows.withColumns(
        {
            "net": F.sum(change).over(chunks.so_far),
            "whole_net": F.sum(change).over(chunks.whole),
            "added_later": F.sum(added_quantity).over(chunks.whole)
            - F.sum(added_quantity).over(chunks.so_far),
        }
    )
    earlier_chunks = chunks.earlier_chunks
    all_chunks = chunks.all_chunks
    with_summaries = chunks.carry(
        with_chunk_totals,
        {
            "chunk_net": F.sum(change),
            "chunk_low": F.min("net"),
            "chunk_added": F.sum(added_quantity),
        },
        {"net_before": coalesce_zero(F.sum("chunk_net").over(earlier_chunks))},
        {"chunk_low": F.col("net_before") + F.col("chunk_low")},
        {
            "opening": _compute_stock_level(
                F.col("net_before"), F.min("chunk_low").over(earlier_chunks)
            ),
            "final_stock": _compute_stock_level(
                F.sum("chunk_net").over(all_chunks), F.min("chunk_low").over(all_chunks)
            ),
            "added_in_later_chunks": F.sum("chunk_added").over(chunks.later_chunks),
        },
    )
    unclamped_before = coalesce_zero("opening") + F.col("net") - change
    unsplit_final_stock = _compute_stock_level(
        F.col("whole_net"), F.min("net").over(chunks.whole)
    )
    return with_summaries.select(
        *chunks.rows.columns,
        _compute_stock_level(
            unclamped_before, F.min(unclamped_before).over(chunks.so_far)
        ).alias("stock_before"),
        F.coalesce("final_stock", unsplit_final_stock).alias("final_stock"),
        (F.col("added_later") + coalesce_zero("added_in_later_chunks")).alias(
            "added_later"
        ),
    ).withColumn("stock_after", F.greatest(F.col("stock_before") + change, F.lit(0)))


def _compute_stock_level(net: Column, min_net: Column) -> Column:
    return net - F.least(min_net, F.lit(0))
