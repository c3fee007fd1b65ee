"""Forecast next week's price for each regularly traded item type."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.functions.clock import day_of
from tradeloom.functions.nulls import all_not_null
from tradeloom.functions.trades import has_price
from tradeloom.operators.joins import broadcast_if_small, lookup_join
from tradeloom.operators.ordered import lower_median
from tradeloom.schemas import TRANSACTIONS
from tradeloom.sources.dataset import read_table
from tradeloom.workspace import checkpoint

START_DAY = "2024-03-13"
HORIZON_DAYS = 7
MIN_HISTORY = 30

# Half-life of the exponential decay applied to daily weights.
_HALF_LIFE_DAYS = 7
# Prices that differ from the type's median by at least this factor are dropped as likely typos.
_OUTLIER_FACTOR = 10
# Ridge penalty, in weighted squared days. Shrinks the slope towards zero when there are few days of data.
_TREND_PENALTY = 150
# Maximum number of days to extrapolate beyond the weighted mean of the fitted days.
_TREND_WINDOW_DAYS = 28


def compute_price_forecasts(
    transactions: DataFrame, start_day: str = START_DAY
) -> DataFrame:
    """Forecast each type's median price for the week starting on ``start_day``, using only earlier trades.

    The result includes the historical median as a baseline and the week's actual median where available.
    """
    trades = (
        transactions.where(has_price() & all_not_null("date", "type_id"))
        .withColumn("day", F.datediff(day_of("date"), F.lit(start_day).cast("date")))
        .where(F.col("day") < HORIZON_DAYS)
        .withColumn("is_history", F.col("day") < 0)
    )
    is_history = F.col("is_history")
    medians = checkpoint(
        lower_median(trades, ["type_id", "is_history"], "unit_price", "transaction_id")
        .groupBy("type_id")
        .agg(
            F.max(F.when(is_history, F.col("count"))).alias("history_trades"),
            F.max(F.when(is_history, F.col("median"))).alias("baseline_price"),
            F.max(F.when(~is_history, F.col("median"))).alias("actual_price"),
        )
        .where(F.col("history_trades") >= MIN_HISTORY)
    )
    deviation = F.log("unit_price") - F.log("baseline_price")
    daily_deviations = (
        lookup_join(trades.where(is_history), broadcast_if_small(medians), ["type_id"])
        .where(F.abs(deviation) < math.log(_OUTLIER_FACTOR))
        .groupBy("type_id", "day")
        .agg(F.avg(deviation).alias("deviation"), F.count("*").alias("trades"))
    )
    forecast = F.col("baseline_price") * F.exp("deviation")
    return medians.join(_extrapolate(daily_deviations), "type_id").select(
        *medians.columns, forecast.alias("forecast_price")
    )


def forecast_type_prices(
    spark: SparkSession, data_dir: str, start_day: str = START_DAY
) -> DataFrame:
    """Forecast one week of a dataset's prices from the preceding weeks."""
    return compute_price_forecasts(read_table(spark, data_dir, TRANSACTIONS), start_day)


def _extrapolate(daily_deviations: DataFrame) -> DataFrame:
    """Extrapolate each type's log ``deviation`` to mid-week using a recency-weighted linear regression."""
    day = F.col("day").cast("double")
    deviation = F.col("deviation")
    age_days = F.max(day).over(Window.partitionBy("type_id")) - day

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("weight") * value) / F.sum("weight")

    penalised_variance = (
        weighted_mean(day * day)
        - weighted_mean(day) ** 2
        + _TREND_PENALTY / F.sum("weight")
    )
    slope = (
        weighted_mean(day * deviation) - weighted_mean(day) * weighted_mean(deviation)
    ) / penalised_variance
    days_ahead = F.least(
        (HORIZON_DAYS - 1) / 2 - weighted_mean(day), F.lit(_TREND_WINDOW_DAYS)
    )
    return (
        daily_deviations.withColumn(
            "weight", F.sqrt("trades") * 0.5 ** (age_days / _HALF_LIFE_DAYS)
        )
        .groupBy("type_id")
        .agg((weighted_mean(deviation) + slope * days_ahead).alias("deviation"))
    )
