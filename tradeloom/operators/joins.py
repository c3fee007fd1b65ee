"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with unique join keys.

    No broadcast is forced. Adaptive query execution (AQE) broadcasts the lookup if its runtime size
    is small, and otherwise splits skewed partitions across tasks. However, AQE only splits a join that
    has its own shuffle on both sides, not one that shares its partitioning with an upstream or
    downstream aggregation. Adding a derived join key prevents both cases.
    """
    # Equal numbers of different widths hash differently, so cast both sides' keys to their types in ``rows``.
    key_hash = F.hash(
        *(F.col(key).try_cast(rows.schema[key].dataType.simpleString()) for key in keys)
    )
    return (
        rows.withColumn("_spread", key_hash)
        .join(lookup.withColumn("_spread", key_hash), ["_spread", *keys], how)
        .drop("_spread")
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup is small. Expects a materialised lookup with a few fixed-width columns.

    AQE only learns an aggregate's size after it has started shuffling the other side of the join. When
    that side is a full table, counting the lookup up front is worth the cost. The count is skipped if the
    lookup's files are already within the session's broadcast threshold.
    """
    estimated_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        F.broadcast(lookup)
        if estimated_bytes <= threshold or lookup.count() <= MAX_BROADCAST_ROWS
        else lookup
    )


def semi_join_keys(tables: Sequence[DataFrame], keys: DataFrame) -> list[DataFrame]:
    """Semi-join each table to the materialised ``keys``. Most non-matching rows are never shuffled."""
    if (broadcast_keys := broadcast_if_small(keys)) is not keys:
        return [rows.join(broadcast_keys, keys.columns, "left_semi") for rows in tables]
    # Avoid semi and anti joins here: the optimizer would push them below the Bloom filter.
    candidates = (
        _with_bloom_filter_match(rows, keys).where("_may_match").drop("_may_match")
        for rows in tables
    )
    return [rows.join(keys.distinct(), keys.columns) for rows in candidates]


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` to the materialised ``keys``. Most non-matching rows are never shuffled."""
    if (broadcast_keys := broadcast_if_small(keys)) is not keys:
        return rows.join(broadcast_keys, keys.columns, "left_anti")
    flagged = _with_bloom_filter_match(rows, keys)
    candidates = flagged.where("_may_match").join(
        keys.withColumn("_matches", F.lit(True)), keys.columns, "left"
    )
    return union_by_name(
        [
            flagged.where(~F.col("_may_match")),
            candidates.where(F.col("_matches").isNull()),
        ]
    ).select(*rows.columns)


def _with_bloom_filter_match(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``_may_match``, a Bloom filter test against ``keys`` with false positives but no false negatives.

    Each key's hash sets three bits in one of ``MAX_BROADCAST_ROWS`` 64-bit words, so the broadcast size is
    bounded regardless of the key count. More keys only send more false positives to the exact join.
    """
    key_hash = F.xxhash64(
        *(
            F.col(key).try_cast(rows.schema[key].dataType.simpleString())
            for key in keys.columns
        )
    )
    slot = F.shiftrightunsigned(key_hash, 18) % MAX_BROADCAST_ROWS
    bit_positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (0, 6, 12)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys.groupBy(slot.alias("_slot")).agg(
        F.bit_or(bitmask).alias("_marks")
    )
    joined = rows.withColumn("_slot", slot).join(
        F.broadcast(bloom_filter), "_slot", "left"
    )
    return joined.select(
        *rows.columns,
        F.col("_marks").bitwiseAND(bitmask).eqNullSafe(bitmask).alias("_may_match"),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
