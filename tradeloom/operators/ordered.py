"""Row numbers, running totals, previous values, exact medians and as-of joins that split large groups over tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.aggregates import coalesce_zero
from tradeloom.functions.nulls import all_not_null
from tradeloom.operators.chunks import Chunks
from tradeloom.operators.joins import union_by_name


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    chunks = Chunks(df, group_cols, order_cols)
    with_offsets = chunks.carry(
        chunks.rows,
        {"_size": F.count("*")},
        {"_before": F.sum("_size").over(chunks.earlier_chunks)},
    )
    return with_offsets.select(
        *df.columns,
        (coalesce_zero("_before") + F.row_number().over(chunks.inside)).alias(
            output_col
        )
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value_col`` within each group, including the current row."""
    chunks = Chunks(df, group_cols, order_cols)
    with_offsets = chunks.carry(
        chunks.rows,
        {"_sum": F.sum(value_col)},
        {"_before": F.sum("_sum").over(chunks.earlier_chunks)},
    )
    return with_offsets.select(
        *df.columns,
        (coalesce_zero("_before") + F.sum(value_col).over(chunks.so_far)).alias(
            output_col
        )
    )


def with_previous_non_null(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value_col`` from the preceding rows of the group."""
    chunks = Chunks(df, group_cols, order_cols)
    last_in_chunk = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.struct(*order_cols))
    )
    last_before_chunk = F.last("_closing", ignorenulls=True).over(chunks.earlier_chunks)
    with_summaries = chunks.carry(
        chunks.rows, {"_closing": last_in_chunk}, {"_opening": last_before_chunk}
    )
    previous_in_chunk = F.last(value_col, ignorenulls=True).over(chunks.earlier_rows)
    return with_summaries.select(
        *df.columns, F.coalesce(previous_in_chunk, "_opening").alias(output_col)
    )


def lower_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Return each group's non-null ``count`` and exact lower ``median``, the value at rank ceil(count / 2).

    For a large group, only the chunk containing the median is shuffled and sorted. ``id_col`` breaks
    ties so that long runs of equal values can also be split.
    """
    chunks = Chunks(
        df.select(*group_cols, value_col, id_col).where(all_not_null(value_col)),
        group_cols,
        [value_col, id_col],
    )
    median_rank_in_chunk = F.ceil(F.col("count") / 2) - coalesce_zero(
        F.sum("size").over(chunks.earlier_chunks)
    )
    candidates = chunks.carry(
        chunks.rows,
        {"size": F.count("*")},
        {"count": F.sum("size").over(chunks.all_chunks)},
        {"middle": median_rank_in_chunk},
    ).where(F.col("middle").isNull() | F.col("middle").between(1, F.col("size")))
    return (
        candidates.withColumns(
            {
                "place": F.row_number().over(chunks.inside),
                "count": F.coalesce("count", F.count("*").over(chunks.whole)),
            }
        )
        .where(F.col("place") == F.coalesce("middle", F.ceil(F.col("count") / 2)))
        .select(*group_cols, "count", F.col(value_col).alias("median"))
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    id_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each left row the ``value_col`` of the latest matching right row at or before its time, if any.

    Both sides must have ``key_cols``, ``time_col`` and ``id_col``; ties on time are broken by the highest
    ID. The sides are unioned and processed in time order, so each left row matches at most one right row.
    """
    can_match = all_not_null(*key_cols, time_col)
    events = [
        right.select(
            *key_cols,
            time_col,
            id_col,
            F.col(value_col).alias("_quoted"),
            F.lit(False).alias("_is_probe")
        ),
        left.withColumn("_is_probe", F.lit(True)),
    ]
    filled = with_previous_non_null(
        union_by_name(events).where(can_match),
        key_cols,
        [time_col, "_is_probe", id_col],
        "_quoted",
        value_col,
    )
    return union_by_name(
        [
            filled.where("_is_probe").select(*left.columns, value_col),
            left.where(~can_match),
        ]
    )
