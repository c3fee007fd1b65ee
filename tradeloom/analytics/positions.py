"""Realized profit and current holdings per character and item type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.functions.aggregates import coalesce_zero, total
from tradeloom.functions.nulls import all_not_null
from tradeloom.functions.trades import has_value
from tradeloom.operators.chunks import Chunks
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.stock import with_stock_levels
from tradeloom.schemas import TRANSACTIONS
from tradeloom.sources.dataset import read_table

POSITION_KEY = ("character_id", "type_id")
TRADE_ORDER = ("date", "transaction_id")


def compute_realized_profit(transactions: DataFrame) -> DataFrame:
    """Compute realized profit per position using first-in, first-out (FIFO) costing.

    Units sold in excess of the available stock are reported as unmatched. Sales are not joined to buys:
    under FIFO, the final stock is exactly the most recently bought units, so all earlier units were sold.
    """
    change = F.col("change")
    price = F.col("unit_price")
    matched_units = F.greatest(F.col("stock_before") - F.col("stock_after"), F.lit(0))
    remaining_units = F.least(
        F.greatest(F.col("final_stock") - F.col("added_later"), F.lit(0)), change
    )
    return (
        with_stock_levels(
            Chunks(_get_stock_changes(transactions), POSITION_KEY, TRADE_ORDER)
        )
        .groupBy(*POSITION_KEY)
        .agg(
            total(matched_units).alias("matched_units"),
            total(-change - matched_units, where=change < 0).alias("unmatched_units"),
            F.max("final_stock").alias("left_units"),
            total(matched_units * price).alias("proceeds"),
            total((change - remaining_units) * price, where=change > 0).alias("cost"),
        )
        .withColumn("profit", F.col("proceeds") - F.col("cost"))
    )


def fifo_realized_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute FIFO realized profit per character and item type in a dataset."""
    return compute_realized_profit(read_table(spark, data_dir, TRANSACTIONS))


def compute_holdings(transactions: DataFrame) -> DataFrame:
    """Value each open position at its moving average cost and at the latest market price.

    Each buy scales the previous average by ``stock_before / stock_after`` and adds its own weighted
    price. The final average is therefore the sum of these weighted prices, each multiplied by all
    later scale factors, so it can be aggregated first within chunks and then across them.
    """
    trades = _get_stock_changes(transactions)
    is_buy = F.col("change") > 0
    scale_factor = F.when(
        is_buy, F.col("stock_before") / F.col("stock_after")
    ).otherwise(1.0)
    updates = with_stock_levels(Chunks(trades, POSITION_KEY, TRADE_ORDER)).withColumns(
        {
            "log_scale": F.coalesce(F.log(scale_factor), F.lit(float("-inf"))),
            "avg_cost": F.when(
                is_buy, F.col("change") / F.col("stock_after") * F.col("unit_price")
            ),
        }
    )
    avg_costs = _compose_average_updates(
        _compose_average_updates(updates, [*POSITION_KEY, "chunk"], TRADE_ORDER),
        POSITION_KEY,
        ["chunk"],
    )
    latest_prices = trades.groupBy("type_id").agg(
        F.max_by("unit_price", F.struct(*TRADE_ORDER)).alias("market_price")
    )
    units = F.col("final_stock")
    return lookup_join(avg_costs.where(units > 0), latest_prices, ["type_id"]).select(
        *POSITION_KEY,
        units.alias("units"),
        "avg_cost",
        (units * F.col("avg_cost")).alias("book_value"),
        "market_price",
        (units * F.col("market_price")).alias("market_value"),
    )


def average_cost_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the current holdings of each character in a dataset."""
    return compute_holdings(read_table(spark, data_dir, TRANSACTIONS))


def _get_stock_changes(transactions: DataFrame) -> DataFrame:
    quantity = F.col("quantity").cast("bigint")
    change = (
        F.when(F.col("is_buy_order"), quantity).otherwise(-quantity).alias("change")
    )
    valid_trades = transactions.where(
        has_value() & all_not_null(*POSITION_KEY, "date", "is_buy_order")
    )
    return valid_trades.select(*POSITION_KEY, *TRADE_ORDER, "unit_price", change)


def _compose_average_updates(
    updates: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Compose each group's affine updates ``average -> average * exp(log_scale) + avg_cost`` into one."""
    later_rows_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*map(F.desc, order_cols))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        updates.withColumn(
            "avg_cost",
            F.col("avg_cost")
            * F.exp(coalesce_zero(F.sum("log_scale").over(later_rows_window))),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("avg_cost").alias("avg_cost"),
            F.sum("log_scale").alias("log_scale"),
            F.max("final_stock").alias("final_stock"),
        )
    )
