"""Inventory movements and implied opening stock per character, from market trades and contracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.aggregates import total
from tradeloom.functions.nulls import all_not_null
from tradeloom.operators.joins import lookup_join, union_by_name
from tradeloom.operators.ordered import with_running_total
from tradeloom.schemas import ACCOUNTS, CONTRACTS, ITEMS, TRANSACTIONS
from tradeloom.sources.dataset import read_table
from tradeloom.workspace import checkpoint

_POSITION_KEY = ["character_id", "type_id"]
_MOVEMENT_TYPES = ("bought", "sold", "received", "given")


def build_goods_movements(
    transactions: DataFrame, contracts: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one movement per trade, and one per party for each item in a finished contract.

    The ``way`` column holds the movement type: bought, sold, received or given.
    """
    is_valid_item = all_not_null("type_id") & (F.col("quantity") > 0)
    trade_movements = transactions.where(
        is_valid_item & all_not_null("date", "is_buy_order")
    ).select(
        *_POSITION_KEY,
        "date",
        "quantity",
        F.when(F.col("is_buy_order"), "bought").otherwise("sold").alias("way")
    )

    def build_side(party_col: str, is_sender: Column) -> Column:
        return F.struct(
            F.col(party_col).alias("character_id"),
            F.when(is_sender, "given").otherwise("received").alias("way"),
        )

    sides = F.array(
        build_side("issuer_id", F.col("is_included")),
        build_side("acceptor_id", ~F.col("is_included")),
    )
    finished_contracts = contracts.where(
        (F.col("status") == "finished") & all_not_null("date_completed")
    )
    contract_movements = lookup_join(
        items.where(is_valid_item & all_not_null("is_included")),
        finished_contracts,
        ["contract_id"],
    ).select(
        F.inline(sides), "type_id", F.col("date_completed").alias("date"), "quantity"
    )
    return union_by_name([trade_movements, contract_movements])


def compute_balances(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute units by movement type, net units and implied opening stock per polled character and item type.

    ``unexplained_units`` is the minimum opening stock that keeps the running balance non-negative.
    Movements with the same timestamp are netted together.
    """
    account_movements = lookup_join(
        movements, accounts.select("character_id"), ["character_id"], "left_semi"
    )
    totals_by_timestamp = checkpoint(
        account_movements.groupBy(*_POSITION_KEY, "date")
        .agg(
            *(
                total("quantity", where=F.col("way") == movement_type).alias(
                    movement_type
                )
                for movement_type in _MOVEMENT_TYPES
            )
        )
        .withColumn(
            "net_units",
            F.col("bought") + F.col("received") - F.col("sold") - F.col("given"),
        )
    )
    sum_exprs = (F.sum(name).alias(name) for name in (*_MOVEMENT_TYPES, "net_units"))
    return (
        with_running_total(
            totals_by_timestamp, _POSITION_KEY, ["date"], "net_units", "balance"
        )
        .groupBy(*_POSITION_KEY)
        .agg(
            *sum_exprs,
            F.greatest(-F.min("balance"), F.lit(0)).alias("unexplained_units")
        )
    )


def goods_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each character's inventory in a dataset and report stock with no recorded source."""
    movements = build_goods_movements(
        *(
            read_table(spark, data_dir, table)
            for table in (TRANSACTIONS, CONTRACTS, ITEMS)
        )
    )
    return compute_balances(movements, read_table(spark, data_dir, ACCOUNTS))
