"""Predict a fair reward for courier contracts."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.aggregates import coalesce_zero
from tradeloom.functions.clock import start_of_day
from tradeloom.functions.nulls import all_not_null
from tradeloom.models.training import (
    SPLIT_DAY,
    fit_and_save,
    build_log_features,
    is_training_set_empty,
    report_metrics,
    with_features,
)
from tradeloom.operators.joins import lookup_join
from tradeloom.schemas import CONTRACTS
from tradeloom.sources.dataset import read_table
from tradeloom.workspace import checkpoint, generate_temp_path

# Smoothing pseudo-count: each location's premium is shrunk as if it had this many extra zero-premium contracts.
_PRIOR_CONTRACTS = 10


def suggested_rewards(
    contracts: DataFrame, model_dir: str, split_day: str = SPLIT_DAY
) -> DataFrame:
    """Train on courier contracts issued before ``split_day`` and predict a reward for each later one.

    Rewards scale multiplicatively, so the model is a log-log ridge regression with an additive
    premium for each start and end location. Predictions are clipped to the range of rewards in the
    training set.
    """
    courier_contracts = contracts.where(
        (F.col("type") == "courier")
        & all_not_null("date_issued")
        & (F.col("reward") > 0)
    )
    is_train = F.col("date_issued") < start_of_day(split_day)
    if is_training_set_empty(courier_contracts.where(is_train)):
        return courier_contracts.select(
            "contract_id", "reward", F.lit(1.0).alias("predicted_reward")
        )
    features = build_log_features("volume", "collateral", "days_to_complete")
    examples = with_features(courier_contracts, features).withColumn(
        "label", F.log("reward")
    )

    model = fit_and_save(
        examples.where(is_train),
        LinearRegression(solver="normal", regParam=0.001),
        512,
        model_dir,
    )
    min_label, mean_label, max_label = (
        examples.where(is_train)
        .agg(F.min("label"), F.avg("label"), F.max("label"))
        .first()
    )
    predictions = model.transform(examples)
    for location_col in ("start_location_id", "end_location_id"):
        premiums = _save_location_premiums(
            predictions.where(is_train), location_col, model_dir
        )
        with_premiums = lookup_join(predictions, premiums, [location_col], "left")
        predictions = with_premiums.withColumn(
            "prediction", F.col("prediction") + coalesce_zero("premium")
        ).drop("premium")
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(min_label)), F.lit(max_label)
    ).alias("prediction")
    test_predictions = checkpoint(
        predictions.where(~is_train).select(
            "contract_id", "reward", "label", clipped_prediction
        )
    )
    metrics = test_predictions.agg(
        F.count("*").alias("contracts"),
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mean_log_error"),
        F.avg(F.abs(F.col("label") - mean_label)).alias("baseline_mean_log_error"),
    )
    report_metrics(metrics, model_dir)
    return test_predictions.select(
        "contract_id", "reward", F.exp("prediction").alias("predicted_reward")
    )


def predict_courier_reward(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_day: str = SPLIT_DAY,
) -> DataFrame:
    """Train, save and evaluate the reward model on a dataset's stored contracts."""
    model_dir = out_dir or generate_temp_path(spark, "reward-model")
    return suggested_rewards(
        read_table(spark, data_dir, CONTRACTS), model_dir, split_day
    )


def _save_location_premiums(
    predictions: DataFrame, location_col: str, model_dir: str
) -> DataFrame:
    """Write each location's smoothed mean residual to the model directory and return the saved copy."""
    premium = F.sum(F.col("label") - F.col("prediction")) / (
        F.count("*") + _PRIOR_CONTRACTS
    )
    premiums = (
        predictions.where(all_not_null(location_col))
        .groupBy(location_col)
        .agg(premium.alias("premium"))
    )
    premiums.write.mode("overwrite").parquet(f"{model_dir}/premiums/{location_col}")
    return predictions.sparkSession.read.schema(premiums.schema).parquet(
        f"{model_dir}/premiums/{location_col}"
    )
