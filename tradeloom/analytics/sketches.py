"""Approximate aggregations using mergeable sketches that each task builds independently."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.clock import month_label
from tradeloom.functions.nulls import all_not_null
from tradeloom.functions.trades import has_price
from tradeloom.schemas import TRANSACTIONS, Table
from tradeloom.sinks.warehouse import Warehouse
from tradeloom.sources.dataset import read_table
from tradeloom.workspace import generate_temp_path

CLIENT_SKETCHES = Table(
    "client_sketches", "location_id bigint, period string, trades bigint, sketch binary"
)

# 2^14 HyperLogLog registers: at most 16 kB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000

# With _TRACKED_CLIENTS counters, the error in a client's count is below _COUNT_ERROR * total trades.
_TRACKED_CLIENTS = 10_000
_COUNT_ERROR = 0.0005
_MERGING_TASKS = 512


def client_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of client IDs for each location and month."""
    return (
        transactions.where(all_not_null("date", "location_id", "client_id"))
        .groupBy("location_id", month_label("date").alias("period"))
        .agg(
            F.count("*").alias("trades"),
            F.hll_sketch_agg("client_id", _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and all-time (period 'all') distinct clients per location from the monthly sketches."""
    all_time_sketches = sketches.groupBy("location_id").agg(
        F.lit("all").alias("period"),
        F.sum("trades").alias("trades"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    client_count = F.least(F.hll_sketch_estimate("sketch"), "trades").alias("clients")
    return sketches.unionByName(all_time_sketches).select(
        "location_id", "period", "trades", client_count
    )


def approx_distinct_clients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a dataset's monthly client sketches, then estimate distinct clients per location from the output."""
    warehouse = Warehouse(spark, out_dir or generate_temp_path(spark, "sketches"))
    sketches = client_sketches(read_table(spark, data_dir, TRANSACTIONS))
    return estimate_distinct_clients(warehouse.publish(CLIENT_SKETCHES, sketches))


def estimate_price_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute each item type's exact price range and approximate 5th, 50th and 95th percentiles."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return (
        transactions.where(has_price() & all_not_null("type_id"))
        .groupBy("type_id")
        .agg(
            F.count("*").alias("trades"),
            F.min("unit_price").alias("min_price"),
            F.percentile_approx(
                "unit_price", list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("band"),
            F.max("unit_price").alias("max_price"),
        )
        .withColumns({name: F.col("band")[i] for i, name in enumerate(quantiles)})
        .select("type_id", "trades", "min_price", *quantiles, "max_price")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price range covering the middle 90% of trades for each item type in a dataset."""
    return estimate_price_quantiles(read_table(spark, data_dir, TRANSACTIONS))


def find_frequent_clients(
    transactions: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find all clients that account for at least ``min_share`` of trades, using a fixed-size top-k sketch.

    The threshold is lowered by 0.05 percentage points to allow for sketch error, so clients just
    below ``min_share`` may also be returned.
    """
    threshold = min_share - _COUNT_ERROR
    if threshold <= _COUNT_ERROR:
        raise ValueError(
            f"a share of {min_share} is too small to tell from the sketch's error"
        )
    max_tracked = F.lit(_TRACKED_CLIENTS)
    top_k = F.lit(math.ceil(1 / (threshold - _COUNT_ERROR)))

    # Merge the partial sketches in two stages so that no single task has to read them all.
    partial_sketches = (
        transactions.where(all_not_null("client_id"))
        .groupBy(F.spark_partition_id() % _MERGING_TASKS)
        .agg(
            F.call_function("approx_top_k_accumulate", "client_id", max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
    )
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("n").alias("total_trades"),
    )
    top_clients = F.inline(
        F.call_function("approx_top_k_estimate", "sketch", top_k)
    ).alias("client_id", "trades")
    return merged_sketch.select(top_clients, "total_trades").where(
        F.col("trades") >= threshold * F.col("total_trades")
    )


def approx_frequent_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients that account for at least 0.5% of a dataset's trades."""
    return find_frequent_clients(read_table(spark, data_dir, TRANSACTIONS))
