"""Market price history, spreads between locations and outlier detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.functions.clock import day_of, month_of
from tradeloom.functions.nulls import all_not_null
from tradeloom.functions.trades import has_price, has_value, trade_value
from tradeloom.operators.joins import broadcast_if_small, lookup_join
from tradeloom.operators.ordered import lower_median
from tradeloom.schemas import TRANSACTIONS
from tradeloom.sources.dataset import read_table
from tradeloom.workspace import checkpoint

MOVING_AVERAGE_DAYS = 30


def compute_daily_prices(transactions: DataFrame) -> DataFrame:
    """Compute OHLC prices, volume and volume-weighted average prices per item type and trading day."""
    sort_key = F.struct("date", "transaction_id")
    # The window runs after aggregation, so each partition has one row per day regardless of trade count.
    rolling_window = (
        Window.partitionBy("type_id")
        .orderBy(F.unix_date("trade_day"))
        .rangeBetween(1 - MOVING_AVERAGE_DAYS, 0)
    )
    return (
        transactions.where(has_value() & all_not_null("date", "type_id"))
        .groupBy("type_id", day_of("date").alias("trade_day"))
        .agg(
            F.min_by("unit_price", sort_key).alias("open_price"),
            F.max("unit_price").alias("high_price"),
            F.min("unit_price").alias("low_price"),
            F.max_by("unit_price", sort_key).alias("close_price"),
            F.count("*").alias("trades"),
            F.sum("quantity").alias("units"),
            F.sum(trade_value()).alias("turnover"),
        )
        .withColumn("avg_price", F.col("turnover") / F.col("units"))
        .withColumn(
            f"avg_price_{MOVING_AVERAGE_DAYS}d",
            F.sum("turnover").over(rolling_window)
            / F.sum("units").over(rolling_window),
        )
    )


def daily_type_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily price history of each item type in a dataset."""
    return compute_daily_prices(read_table(spark, data_dir, TRANSACTIONS))


def compute_price_spreads(transactions: DataFrame) -> DataFrame:
    """Find the locations with the lowest median buy and highest median sell price per item type and month."""
    trades = transactions.where(
        has_price() & all_not_null("date", "type_id", "location_id", "is_buy_order")
    )
    group_cols = ["type_id", "trade_month"]
    medians = lower_median(
        trades.withColumn("trade_month", month_of("date")),
        [*group_cols, "location_id", "is_buy_order"],
        "unit_price",
        "transaction_id",
    )
    is_buy = F.col("is_buy_order")
    sort_key = F.struct(
        F.when(is_buy, F.col("median")).otherwise(-F.col("median")),
        "location_id",
        "median",
    )
    return (
        medians.groupBy(*group_cols)
        .agg(
            F.min(F.when(is_buy, sort_key)).alias("buy"),
            F.min(F.when(~is_buy, sort_key)).alias("sell"),
        )
        .where(all_not_null("buy", "sell"))
        .select(
            *group_cols,
            F.col("buy.location_id").alias("buy_location_id"),
            F.col("buy.median").alias("buy_price"),
            F.col("sell.location_id").alias("sell_location_id"),
            F.col("sell.median").alias("sell_price"),
            (F.col("sell.median") / F.col("buy.median")).alias("price_ratio"),
        )
    )


def location_price_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price spreads between a dataset's locations to identify past arbitrage opportunities."""
    return compute_price_spreads(read_table(spark, data_dir, TRANSACTIONS))


def find_outlier_trades(
    transactions: DataFrame, factor: float = 10, min_trades: int = 5
) -> DataFrame:
    """Return trades priced more than ``factor`` times above or below their item type's monthly median."""
    group_cols = ["type_id", "trade_month"]
    trades = transactions.where(
        has_price() & all_not_null("date", "type_id")
    ).withColumn("trade_month", month_of("date"))
    medians = lower_median(trades, group_cols, "unit_price", "transaction_id").where(
        F.col("count") >= min_trades
    )
    price_ratio = F.col("unit_price") / F.col("median")
    return (
        lookup_join(trades, broadcast_if_small(checkpoint(medians)), group_cols)
        .where((price_ratio > factor) | (price_ratio < 1 / factor))
        .select(
            "transaction_id",
            "character_id",
            "type_id",
            "unit_price",
            F.col("median").alias("median_price"),
            price_ratio.alias("price_ratio"),
            F.when(price_ratio > factor, "high").otherwise("low").alias("direction"),
        )
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a dataset's trades priced over 10x above or below the monthly median, which would distort averages."""
    return find_outlier_trades(read_table(spark, data_dir, TRANSACTIONS))
