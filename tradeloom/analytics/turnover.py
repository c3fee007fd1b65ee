"""Cash flow and turnover aggregations by character, location and item type."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.feeds.names import with_directory_names
from tradeloom.functions.aggregates import total
from tradeloom.functions.clock import day_of, month_of
from tradeloom.functions.nulls import all_not_null
from tradeloom.functions.trades import has_value, trade_value
from tradeloom.schemas import ACCOUNTS, CONTRACTS, NAME_DIRECTORY, TRANSACTIONS
from tradeloom.sources.dataset import read_table


def compute_cash_flow(
    accounts: DataFrame, transactions: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Compute daily inflows, outflows and running totals for each polled character.

    A finished contract produces two payments: the acceptor pays the price and the issuer pays the reward.
    """

    def build_payment(character_col: str, amount: Column, is_outflow: Column) -> Column:
        return F.struct(
            F.col(character_col).alias("character_id"),
            amount.alias("amount"),
            is_outflow.alias("pays"),
        )

    price = F.col("price")
    reward = F.col("reward")
    outflow = F.lit(True)
    inflow = F.lit(False)
    payment_legs = F.array(
        build_payment("acceptor_id", price, outflow),
        build_payment("issuer_id", price, inflow),
        build_payment("issuer_id", reward, outflow),
        build_payment("acceptor_id", reward, inflow),
    )
    contract_flows = (
        contracts.where(
            (F.col("status") == "finished") & all_not_null("date_completed")
        )
        .select(day_of("date_completed").alias("flow_day"), F.inline(payment_legs))
        .where(F.col("amount") > 0)
    )
    trade_flows = transactions.where(
        has_value() & all_not_null("date", "is_buy_order")
    ).select(
        day_of("date").alias("flow_day"),
        "character_id",
        trade_value().alias("amount"),
        F.col("is_buy_order").alias("pays"),
    )
    # Each window partition has one row per day, regardless of the character's trade volume.
    cumulative_window = Window.partitionBy("character_id").orderBy("flow_day")
    return (
        trade_flows.unionByName(contract_flows)
        .groupBy("character_id", "flow_day")
        .agg(
            total("amount", ~F.col("pays")).alias("received"),
            total("amount", F.col("pays")).alias("paid"),
        )
        .join(accounts.select("character_id").distinct(), "character_id")
        .withColumns(
            {
                f"{name}_to_date": F.sum(name).over(cumulative_window)
                for name in ("received", "paid")
            }
        )
        .withColumn("net_to_date", F.col("received_to_date") - F.col("paid_to_date"))
    )


def character_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cash flow for a dataset's polled characters from trades and finished contracts."""
    return compute_cash_flow(
        *(
            read_table(spark, data_dir, table)
            for table in (ACCOUNTS, TRANSACTIONS, CONTRACTS)
        )
    )


def compute_turnover_totals(transactions: DataFrame) -> DataFrame:
    """Roll up buys and sells by month, location and type. ``level`` distinguishes subtotals from null groups."""
    level = (
        F.when(F.grouping("trade_month") == 1, "total")
        .when(F.grouping("location_id") == 1, "month")
        .when(F.grouping("type_id") == 1, "location")
        .otherwise("type")
    )
    dimensions = ["trade_month", "location_id", "type_id"]
    return (
        transactions.where(has_value() & all_not_null("is_buy_order"))
        .withColumn("trade_month", month_of("date"))
        .rollup(*dimensions)
        .agg(
            level.alias("level"),
            F.count("*").alias("trades"),
            total(trade_value(), where=F.col("is_buy_order")).alias("bought"),
            total(trade_value(), where=~F.col("is_buy_order")).alias("sold"),
            F.count_distinct("character_id").alias("characters"),
        )
        .select("level", *dimensions, "trades", "bought", "sold", "characters")
    )


def trade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up a dataset's trades by month, location and item type."""
    return compute_turnover_totals(read_table(spark, data_dir, TRANSACTIONS))


def get_top_types(
    transactions: DataFrame, directory: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each character's top item types by turnover, with their share of the character's total.

    Trade values are rounded to whole currency units, so the sums are exact and the ranking is deterministic.
    Each task shuffles only its local top N, so a character with many types does not cause skew.
    """
    rounded_half_even = F.rint(trade_value())
    rounded_half_up = rounded_half_even + (
        trade_value() - rounded_half_even == 0.5
    ).cast("int")
    type_totals = (
        transactions.where(has_value() & all_not_null("character_id", "type_id"))
        .groupBy("character_id", "type_id")
        .agg(F.count("*").alias("trades"), F.sum(rounded_half_up).alias("turnover"))
    )
    rank_window = Window.partitionBy("character_id").orderBy(
        F.desc("turnover"), "type_id"
    )
    top_types = type_totals.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= top_n
    )
    character_totals = type_totals.groupBy("character_id").agg(
        F.sum("turnover").alias("total")
    )
    share = F.try_divide("turnover", "total").alias("share")
    return with_directory_names(
        top_types.join(character_totals, "character_id"), directory
    ).select(
        "character_id", "place", "type_id", "type_name", "trades", "turnover", share
    )


def top_types_per_character(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five item types by turnover for each character in a dataset, with their current names."""
    return get_top_types(
        read_table(spark, data_dir, TRANSACTIONS),
        read_table(spark, data_dir, NAME_DIRECTORY),
    )
