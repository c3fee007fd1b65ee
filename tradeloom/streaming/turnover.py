"""Hourly totals of deduplicated trades, updated when transactions are corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.feeds.delivery import FeedBatch
from tradeloom.feeds.records import filter_valid_records
from tradeloom.feeds.responses import Responses
from tradeloom.functions.aggregates import total
from tradeloom.functions.clock import day_of, hour_of
from tradeloom.functions.nulls import all_not_null
from tradeloom.functions.trades import has_value, trade_value
from tradeloom.operators.joins import broadcast_if_small, lookup_join, union_by_name
from tradeloom.operators.merge import compute_changes, keep_last, prune_to_batch_keys
from tradeloom.schemas import ARRIVAL_ORDER, TRANSACTION_PAGES, Table
from tradeloom.sinks.warehouse import Update, Warehouse
from tradeloom.streaming.cycles import CycleStream, replay_cycles
from tradeloom.workspace import Scratch, generate_temp_path

LATEST_TRADES = Table(
    "latest_trades",
    "transaction_id bigint, trade_day date, trade_hour timestamp_ntz, location_id bigint, unit_price double, "
    "quantity int, is_buy_order boolean",
    key=("transaction_id",),
).updating_all()

HOURLY_TOTALS = Table(
    "hourly_totals",
    "trade_hour timestamp_ntz, location_id bigint, trades bigint, units bigint, bought double, sold double",
    key=("trade_hour", "location_id"),
).updating_all()


def turnover_step(responses: Responses, update: Update) -> None:
    """Upsert the batch's new and corrected trades and recompute the affected hourly totals.

    Recomputing avoids the floating-point error that subtracting the old contribution would leave
    when a mistyped price is corrected. Only the affected days are rescanned: IDs increase over
    time, so each file sorted by key covers only a few days.
    """
    group_keys = HOURLY_TOTALS.key
    time_columns = {"trade_day": day_of("date"), "trade_hour": hour_of("date")}
    records = filter_valid_records(FeedBatch(responses).transactions).withColumns(
        time_columns
    )
    with Scratch(records.sparkSession) as scratch:
        latest_trades = scratch.keep(
            keep_last(
                records.select(*ARRIVAL_ORDER, *LATEST_TRADES.columns),
                LATEST_TRADES.key,
                ARRIVAL_ORDER,
            )
        )
        stored_trades = prune_to_batch_keys(
            update.layers(LATEST_TRADES), latest_trades, LATEST_TRADES
        )
        changes = scratch.keep(
            compute_changes(stored_trades, latest_trades, LATEST_TRADES)
        )
        update.write_changes(LATEST_TRADES, changes)

        old_and_new_groups = union_by_name(
            [changes, changes.select("before.*")]
        ).select(*group_keys)
        affected_groups = scratch.keep(
            old_and_new_groups.where(all_not_null(*group_keys)).distinct()
        )
        day_rows = (
            affected_groups.select(day_of("trade_hour").cast("string"))
            .distinct()
            .collect()
        )
        affected_days = [F.lit(day).cast("date") for (day,) in day_rows]
        candidate_trades = update.read_own(LATEST_TRADES).where(
            F.col("trade_day").isin(affected_days)
        )
        valid_trades = candidate_trades.where(
            has_value() & all_not_null("is_buy_order")
        )
        trades = lookup_join(
            valid_trades, broadcast_if_small(affected_groups), group_keys
        )
        totals = (
            union_by_name([trades, affected_groups])
            .groupBy(*group_keys)
            .agg(
                F.count("transaction_id").alias("trades"),
                total("quantity").alias("units"),
                total(trade_value(), where=F.col("is_buy_order")).alias("bought"),
                total(trade_value(), where=~F.col("is_buy_order")).alias("sold"),
            )
        )
        update.merge(HOURLY_TOTALS, totals)


TURNOVER_STREAM = CycleStream(
    turnover_step, reads=(TRANSACTION_PAGES,), writes=(LATEST_TRADES, HOURLY_TOTALS)
)


def hourly_turnover(warehouse: Warehouse) -> DataFrame:
    """Return the current hourly totals, excluding groups left with no trades after corrections."""
    return warehouse.read(HOURLY_TOTALS).where(F.col("trades") > 0)


def stream_hourly_turnover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream a dataset's cycles across a query restart and return the totals per hour and location."""
    warehouse = Warehouse(
        spark, out_dir or generate_temp_path(spark, "hourly-turnover")
    )
    replay_cycles(spark, data_dir, TURNOVER_STREAM, warehouse)
    return hourly_turnover(warehouse)
