"""Contract valuation, outcome and wait time metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.aggregates import total
from tradeloom.functions.clock import day_of, ceil_to_day, month_of, seconds_between
from tradeloom.functions.nulls import all_not_null
from tradeloom.functions.trades import is_item_contract, has_price
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.ordered import as_of_join, lower_median
from tradeloom.schemas import CONTRACTS, ITEMS, TRANSACTIONS
from tradeloom.sources.dataset import read_table
from tradeloom.workspace import checkpoint

# Statuses of withdrawn contracts. The service does not report a withdrawal timestamp.
WITHDRAWN_STATUSES = ("deleted", "rejected", "cancelled")

_BLOCK_DAYS = 32


def appraise_contracts(
    contracts: DataFrame, items: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Value each item contract at the latest market prices as of its issue time.

    ``price_ratio`` is the acceptor's cost (the price plus the value of the requested items) divided
    by the value of the offered items. It is null unless every item has a price.
    """
    item_contracts = contracts.where(
        is_item_contract() & all_not_null("date_issued")
    ).select("contract_id", F.col("date_issued").alias("date"), "price")
    line_items = items.select(
        F.col("record_id").alias("row_id"),
        "contract_id",
        "type_id",
        "quantity",
        "is_included",
    )
    quotes = transactions.where(has_price()).withColumnRenamed(
        "transaction_id", "row_id"
    )
    priced_items = as_of_join(
        checkpoint(lookup_join(line_items, item_contracts, ["contract_id"])),
        quotes,
        ["type_id"],
        "date",
        "row_id",
        "unit_price",
    )

    line_value = F.when(
        (F.col("quantity") > 0) & all_not_null("is_included"),
        F.col("quantity") * F.col("unit_price"),
    )
    price_ratio = F.try_divide(F.col("price") + F.col("asked_value"), "offered_value")
    return (
        priced_items.groupBy("contract_id")
        .agg(
            F.count("*").alias("item_rows"),
            F.count_if(line_value.isNull()).alias("unpriced_rows"),
            total(line_value, where=F.col("is_included")).alias("offered_value"),
            total(line_value, where=~F.col("is_included")).alias("asked_value"),
            F.max("price").alias("price"),
        )
        .withColumn("price_ratio", F.when(F.col("unpriced_rows") == 0, price_ratio))
    )


def contract_appraisal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price of each item contract in a dataset with the market value of its items."""
    return appraise_contracts(
        *(
            read_table(spark, data_dir, table)
            for table in (CONTRACTS, ITEMS, TRANSACTIONS)
        )
    )


def compute_route_stats(contracts: DataFrame) -> DataFrame:
    """Compute reward per volume, median delivery time, overdue count and losses per directed courier route."""
    route_cols = ["start_location_id", "end_location_id"]
    is_finished = F.col("status") == "finished"
    is_failed = F.col("status") == "failed"
    is_valid_delivery = is_finished & (
        F.col("date_completed") >= F.col("date_accepted")
    )
    courier_contracts = contracts.where(
        (F.col("type") == "courier") & all_not_null(*route_cols)
    ).withColumn(
        "haul_seconds",
        F.when(is_valid_delivery, seconds_between("date_accepted", "date_completed")),
    )
    has_rate = (F.col("reward") > 0) & (F.col("volume") > 0)
    allowed_seconds = F.col("days_to_complete").cast("bigint") * 86_400
    stats = courier_contracts.groupBy(*route_cols).agg(
        F.count("*").alias("contracts"),
        F.count_if(is_finished).alias("finished"),
        F.count_if(is_failed).alias("failed"),
        F.try_divide(
            total("reward", where=has_rate), total("volume", where=has_rate)
        ).alias("reward_per_volume"),
        F.count_if(
            (allowed_seconds > 0) & (F.col("haul_seconds") > allowed_seconds)
        ).alias("overdue"),
        total("collateral", where=is_failed).alias("lost_collateral"),
    )
    metric_cols = (
        "contracts",
        "finished",
        "failed",
        "reward_per_volume",
        "median_haul_seconds",
        "overdue",
    )
    return _with_median(stats, courier_contracts, route_cols, "haul_seconds").select(
        *route_cols, *metric_cols, "lost_collateral"
    )


def courier_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rates, delivery times and failures for each courier route in a dataset."""
    return compute_route_stats(read_table(spark, data_dir, CONTRACTS))


def compute_funnel(contracts: DataFrame) -> DataFrame:
    """Compute issued, accepted and finished counts and median time to acceptance per issue month and type."""
    cohort_cols = ["issue_month", "type"]
    wait_seconds = F.when(
        F.col("date_accepted") >= F.col("date_issued"),
        seconds_between("date_issued", "date_accepted"),
    )
    issued_contracts = contracts.where(all_not_null("date_issued")).withColumns(
        {
            "issue_month": month_of("date_issued"),
            "type": F.coalesce("type", F.lit("unknown")),
            "wait_seconds": wait_seconds,
        }
    )
    is_finished = F.col("status") == "finished"
    stats = issued_contracts.groupBy(*cohort_cols).agg(
        F.count("*").alias("issued"),
        F.count("date_accepted").alias("accepted"),
        F.count_if(is_finished).alias("finished"),
        (F.count("date_accepted") / F.count("*")).alias("acceptance_rate"),
        total("price", where=is_finished).alias("finished_price"),
    )
    return _with_median(stats, issued_contracts, cohort_cols, "wait_seconds")


def contract_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contract funnel for a dataset."""
    return compute_funnel(read_table(spark, data_dir, CONTRACTS))


def count_open_contracts(contracts: DataFrame) -> DataFrame:
    """Compute the count and value of contracts open at midnight, per character and day.

    Each contract's date range is split at 32-day block boundaries, and identical segments are
    pre-aggregated before being exploded into days, so a long-lived contract produces one row per block.
    Amounts are only added: subtracting a very large contract from a running sum would lose
    floating-point precision for the smaller ones that follow.
    """
    last_reported_day = contracts.agg(
        F.unix_date(F.max(day_of("date_issued")))
    ).scalar()
    date_ranges = (
        contracts.where(
            all_not_null("character_id", "date_issued")
            & ~F.col("status").isin(*WITHDRAWN_STATUSES).eqNullSafe(True)
        )
        .withColumn("end", F.least("date_accepted", "date_expired"))
        .withColumn("first_day", F.unix_date(ceil_to_day("date_issued")))
        .withColumn(
            "last_day", F.least(F.unix_date(ceil_to_day("end")) - 1, last_reported_day)
        )
        .where(F.col("first_day") <= F.col("last_day"))
    )
    block_size = F.lit(_BLOCK_DAYS)
    block_starts = F.sequence(
        F.col("first_day") - F.pmod("first_day", block_size), "last_day", block_size
    )
    segments = (
        date_ranges.withColumn("block_start", F.explode(block_starts))
        .groupBy(
            "character_id",
            F.greatest("first_day", "block_start").alias("first_day"),
            F.least("last_day", F.col("block_start") + _BLOCK_DAYS - 1).alias(
                "last_day"
            ),
        )
        .agg(
            F.count("*").alias("contracts"),
            F.sum("price").alias("price"),
            F.sum("reward").alias("reward"),
        )
    )
    return (
        segments.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        .groupBy("character_id", F.date_from_unix_date("day").alias("open_day"))
        .agg(
            *(
                total(name).alias(f"open_{name}")
                for name in ("contracts", "price", "reward")
            )
        )
    )


def open_contracts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open contracts per character and day in a dataset."""
    return count_open_contracts(read_table(spark, data_dir, CONTRACTS))


def _with_median(
    stats: DataFrame, contracts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    medians = lower_median(
        contracts, group_cols, value_col, "contract_id"
    ).withColumnRenamed("median", f"median_{value_col}")
    return stats.join(medians.drop("count"), list(group_cols), "left")
