"""Segment traders by trade count, turnover, distinct item types and share of buys."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.nulls import all_not_null
from tradeloom.functions.trades import has_value, trade_value
from tradeloom.schemas import TRANSACTIONS, Table
from tradeloom.session import run_concurrently
from tradeloom.sinks.warehouse import Warehouse
from tradeloom.sources.dataset import read_table
from tradeloom.workspace import checkpoint, generate_temp_path

# Feature columns hold each segment's mean z-score, standardised across all characters.
SEGMENT_PROFILES = Table(
    "segment_profiles",
    "segment int, characters bigint, trades double, turnover double, types double, buy_share double",
)

_FEATURE_COLUMNS = ("trades", "turnover", "types", "buy_share")


def cluster_traders(
    transactions: DataFrame, num_segments: int = 5, restarts: int = 4
) -> DataFrame:
    """Return each character's trading metrics, standardised ``profile`` and k-means ``segment``.

    K-means can converge to a poor local optimum, so it is run with several seeds and the lowest-cost model is used.
    """
    traders = checkpoint(
        transactions.where(has_value() & all_not_null("character_id"))
        .groupBy("character_id")
        .agg(
            F.count("*").alias("trades"),
            F.sum(trade_value()).alias("turnover"),
            F.count_distinct("type_id").alias("types"),
            (F.count_if("is_buy_order") / F.count("*")).alias("buy_share"),
        )
    )
    features = [
        F.log1p("trades"),
        F.log1p("turnover"),
        F.log1p("types"),
        F.col("buy_share"),
    ]
    profiles = traders.withColumn("profile", _standardise_features(traders, features))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))

    features_df = profiles.withColumn("features", array_to_vector("profile"))
    estimators = (
        KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment")
        for seed in range(restarts)
    )
    models = run_concurrently(
        traders.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def segment_traders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster a dataset's characters into five segments and write each segment's size and mean profile."""
    traders = cluster_traders(read_table(spark, data_dir, TRANSACTIONS))
    means = (
        F.avg(F.col("profile")[index]).alias(name)
        for index, name in enumerate(_FEATURE_COLUMNS)
    )
    profiles = traders.groupBy("segment").agg(F.count("*").alias("characters"), *means)
    Warehouse(spark, out_dir or generate_temp_path(spark, "segments")).publish(
        SEGMENT_PROFILES, profiles
    )
    return traders.drop("profile")


def _standardise_features(df: DataFrame, features: list[Column]) -> Column:
    """Return an array of the features scaled to mean 0 and variance 1 over ``df``. Constant features become 0."""
    stats = df.agg(
        *(
            F.struct(
                F.avg(feature),
                F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)),
            )
            for feature in features
        )
    ).first()
    scaled = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    )
    return F.array(*scaled)
