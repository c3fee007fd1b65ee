"""Market basket analysis of item types that are frequently offered together."""

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.nulls import all_not_null
from tradeloom.operators.joins import lookup_join
from tradeloom.schemas import ITEMS
from tradeloom.sinks.folders import create_empty_df
from tradeloom.sources.dataset import read_table
from tradeloom.workspace import checkpoint

# PrefixSpan projected databases with more items than this are mined across the cluster, not in a single task.
_ITEMS_PER_TASK = 1_000_000


def find_frequent_bundles(
    items: DataFrame,
    max_types: int = 4,
    min_baskets: int = 5,
    support_divisor: int = 500,
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_types`` item types, treating each contract as a basket.

    An itemset must appear in at least ``min_baskets`` baskets and have a support of at least
    ``1 / support_divisor``. ``lift`` is its support divided by the support expected under independence.
    """
    is_offered = F.col("is_included") & all_not_null("contract_id", "type_id")
    offered_items = checkpoint(
        items.where(is_offered).select("contract_id", "type_id").distinct()
    )
    basket_count = offered_items.select("contract_id").distinct().count()
    min_count = max(min_baskets, math.ceil(basket_count / support_divisor))
    frequent_types = (
        offered_items.groupBy("type_id").count().where(F.col("count") >= min_count)
    )

    # Keeping only frequent types bounds each array at ``support_divisor`` times the mean basket size.
    baskets = (
        lookup_join(offered_items, frequent_types, ["type_id"])
        .groupBy("contract_id")
        .agg(F.collect_list("type_id").alias("types"))
        .where(F.array_size("types") > 1)
    )
    bundle_items = _mine_frequent_itemsets(
        checkpoint(baskets), min_count, max_types
    ).withColumn("type_id", F.explode("types"))
    support = F.col("contracts") / basket_count
    return (
        lookup_join(bundle_items, frequent_types, ["type_id"])
        .groupBy("types", "contracts")
        .agg(F.product(F.col("count") / basket_count).alias("by_chance"))
        .select(
            F.array_join(F.col("types").cast("array<string>"), ",").alias("bundle"),
            F.array_size("types").alias("types"),
            "contracts",
            support.alias("support"),
            (support / F.col("by_chance")).alias("lift"),
        )
    )


def frequent_item_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent bundles of up to four item types in a dataset's contracts."""
    return find_frequent_bundles(read_table(spark, data_dir, ITEMS))


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_types: int
) -> DataFrame:
    """Return the itemsets of 2 to ``max_types`` types that appear in at least ``min_count`` baskets.

    PrefixSpan over single-element sequences finds the same itemsets as FP-growth, but supports a
    maximum pattern length. FP-growth would enumerate every subset of a large, frequent basket.
    """
    basket_count = baskets.count()
    if basket_count < min_count:
        return create_empty_df(
            baskets.sparkSession, "types array<bigint>, contracts bigint"
        )
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / basket_count,
        maxPatternLength=max_types,
        maxLocalProjDBSize=_ITEMS_PER_TASK,
    )
    patterns = prefix_span.findFrequentSequentialPatterns(
        baskets.select(F.array("types").alias("sequence"))
    )
    itemsets = patterns.select(
        F.sort_array(F.flatten("sequence")).alias("types"),
        F.col("freq").alias("contracts"),
    )
    return itemsets.where(F.array_size("types") > 1)
