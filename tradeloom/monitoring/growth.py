"""Report per-cycle growth and current control totals for the synced tables."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.operators.joins import lookup_join, union_by_name
from tradeloom.operators.merge import INSERT, UPDATE
from tradeloom.schemas import CONTRACTS, ITEMS, SYNCED_TABLES, TRANSACTIONS, Table
from tradeloom.sinks.warehouse import Commit, Warehouse


def compute_table_growth(warehouse: Warehouse, cycles: Sequence[int]) -> DataFrame:
    """Compute inserted, updated and total row counts per cycle and table from the written files.

    Cycles merged in a single commit are attributed to the last of them, and a cycle that was never
    merged shows no change.
    """
    history = warehouse.history()
    cumulative_window = Window.partitionBy("table_name").orderBy(
        F.asc_nulls_first("cycle")
    )
    return (
        union_by_name(
            _read_change_events(warehouse, history, table, cycles)
            for table in SYNCED_TABLES
        )
        .groupBy("cycle", "table_name")
        .agg(
            F.count_if(F.col("change_type") == INSERT).alias("inserted"),
            F.count_if(F.col("change_type") == UPDATE).alias("updated"),
        )
        .withColumn("total_rows", F.sum("inserted").over(cumulative_window))
        .where(F.col("cycle").isin(list(cycles)))
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals of the synced tables for reconciling two warehouses.

    Returns one row per table, character and ``state`` (a transaction's side, a contract's status, or whether an
    item is included), with the ``row_count``, an XOR checksum of the keys, the ``units`` and the ``latest`` date.
    """
    contracts = warehouse.read(CONTRACTS)
    items = lookup_join(
        warehouse.read(ITEMS),
        contracts.select("contract_id", "character_id"),
        ["contract_id"],
        "left",
    )
    dfs_by_table = {
        TRANSACTIONS: warehouse.read(TRANSACTIONS).withColumn(
            "state", F.col("is_buy_order").cast("string")
        ),
        CONTRACTS: contracts.withColumnsRenamed(
            {"status": "state", "date_completed": "date"}
        ),
        ITEMS: items.withColumn("state", F.col("is_included").cast("string")),
    }
    tagged_dfs = (
        df.withColumns({"table_name": F.lit(table.name), "key": F.col(*table.key)})
        for table, df in dfs_by_table.items()
    )
    return (
        union_by_name(tagged_dfs)
        .groupBy("table_name", "character_id", "state")
        .agg(
            F.count("*").alias("row_count"),
            F.bit_xor("key").alias("key_checksum"),
            F.sum("quantity").alias("units"),
            F.max("date").alias("latest"),
        )
    )


def _read_change_events(
    warehouse: Warehouse, history: Sequence[Commit], table: Table, cycles: Sequence[int]
) -> DataFrame:
    """Return one row per change since the earliest of ``cycles``. Pre-existing rows count as inserts with a null cycle."""
    base_commit, cycle_by_update = history[-1], {}
    for previous_commit, commit in reversed(list(pairwise(history))):
        finished_cycles = commit.finished_for([table])
        if finished_cycles != previous_commit.finished_for([table]) and finished_cycles[
            -1
        ] >= min(cycles, default=0):
            base_commit = previous_commit
            if commit.number in commit.updates_of(table):
                cycle_by_update[commit.number] = finished_cycles[-1]

    cycle = F.map_from_arrays(
        _int_array_literal(cycle_by_update),
        _int_array_literal(cycle_by_update.values()),
    )[F.col("update_no")]
    events = [
        warehouse.spark.range(1, numPartitions=1).select(
            F.explode(_int_array_literal(cycles)).alias("cycle")
        ),
        warehouse.read(table, base_commit).select(F.lit(INSERT).alias("change_type")),
        warehouse.read_updates(table, cycle_by_update).select(
            cycle.alias("cycle"), "change_type"
        ),
    ]
    return union_by_name(events).withColumn("table_name", F.lit(table.name))


def _int_array_literal(values: Iterable[int]) -> Column:
    return F.lit(list(values)).cast("array<int>")
