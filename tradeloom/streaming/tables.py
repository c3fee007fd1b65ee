"""Streaming upserts into the keyed tables as cycles arrive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.feeds.delivery import FeedBatch, build_transaction_rows
from tradeloom.feeds.responses import Responses
from tradeloom.operators.merge import stored_keys
from tradeloom.plans.batch import Batch
from tradeloom.plans.sync import seeded_warehouse, write_batch
from tradeloom.schemas import (
    CONTRACTS,
    ITEMS,
    NAME_RESPONSES,
    RESPONSE_TABLES,
    SYNCED_TABLES,
    TRANSACTION_PAGES,
    TRANSACTIONS,
    Table,
)
from tradeloom.sinks.warehouse import Update
from tradeloom.streaming.cycles import CycleStream, replay_cycles
from tradeloom.workspace import Scratch

# Version each row by its source cycle so that a late-arriving cycle cannot overwrite newer data.
VERSIONED_TRANSACTIONS = Table(
    TRANSACTIONS.name,
    f"{TRANSACTIONS.schema}, last_cycle int",
    TRANSACTIONS.key,
    version_by="last_cycle",
).updating_all()


def sync_step(responses: Responses, update: Update) -> None:
    """Merge a batch into the synced tables and write quarantined records, errors and load counts, as in batch sync."""
    with Scratch(responses.spark) as scratch:
        write_batch(
            update,
            Batch(
                responses,
                SYNCED_TABLES,
                partial(stored_keys, update.layers(CONTRACTS)),
                scratch,
            ),
        )


SYNC_STREAM = CycleStream(
    sync_step, reads=tuple(RESPONSE_TABLES.values()), writes=SYNCED_TABLES
)


def stream_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream a dataset's cycles into the synced tables across a query restart and return contracts with item counts."""
    warehouse = seeded_warehouse(spark, data_dir, out_dir, SYNCED_TABLES)
    replay_cycles(spark, data_dir, SYNC_STREAM, warehouse)
    item_counts = (
        warehouse.read(ITEMS)
        .groupBy("contract_id")
        .agg(F.count("*").alias("item_rows"))
    )
    return (
        warehouse.read(CONTRACTS)
        .join(item_counts, "contract_id", "left")
        .fillna({"item_rows": 0})
    )


def any_order_step(responses: Responses, update: Update) -> None:
    """Upsert a batch's transactions, keeping the highest cycle's version regardless of arrival order or duplicates."""
    transactions = build_transaction_rows(
        FeedBatch(responses).transactions, responses.name_responses
    )
    update.merge(
        VERSIONED_TRANSACTIONS, transactions.withColumnRenamed("cycle", "last_cycle")
    )


OUT_OF_ORDER_SYNC_STREAM = CycleStream(
    any_order_step,
    reads=(TRANSACTION_PAGES, NAME_RESPONSES),
    writes=(VERSIONED_TRANSACTIONS,),
    any_order=True,
)


def stream_replay_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream a dataset's cycles newest first, replay the oldest, and return the transaction table."""

    def reverse_and_repeat_oldest(cycles: Sequence[int]) -> list[Sequence[int]]:
        return [cycles[-1:], cycles[-2::-1], cycles[:1]]

    warehouse = seeded_warehouse(spark, data_dir, out_dir, [TRANSACTIONS])
    replay_cycles(
        spark, data_dir, OUT_OF_ORDER_SYNC_STREAM, warehouse, reverse_and_repeat_oldest
    )
    return warehouse.read(VERSIONED_TRANSACTIONS)
