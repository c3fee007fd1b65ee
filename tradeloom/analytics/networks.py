"""Graph analytics on contracts: trading partner networks and courier routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.trades import has_two_parties
from tradeloom.operators.graphs import connected_components, page_rank, shortest_paths
from tradeloom.operators.joins import lookup_join
from tradeloom.schemas import CONTRACTS
from tradeloom.sources.dataset import read_table


def find_partner_groups(contracts: DataFrame) -> DataFrame:
    """Return the connected component, its size and the direct partner count for each character with a partner."""
    edges = (
        contracts.where(has_two_parties())
        .select("issuer_id", "acceptor_id")
        .toDF("src", "dst")
    )
    degrees = (
        edges.select(F.sort_array(F.array("src", "dst")).alias("pair"))
        .distinct()
        .select(F.explode("pair").alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("partners"))
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("group_size")
    )
    return lookup_join(
        components.join(degrees, "node"), component_sizes, ["component"]
    ).select(
        F.col("node").alias("character_id"),
        F.col("component").alias("group_id"),
        "group_size",
        "partners",
    )


def trading_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a dataset's connected trading groups. A small, isolated group may be one player's characters."""
    return find_partner_groups(read_table(spark, data_dir, CONTRACTS))


def compute_influence(
    contracts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on acceptor-to-issuer edges, weighted by the number of finished contracts."""
    edges = (
        contracts.where((F.col("status") == "finished") & has_two_parties())
        .groupBy(F.col("acceptor_id").alias("src"), F.col("issuer_id").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations, damping).toDF(
        "character_id", "score", "votes_received", "votes_given"
    )


def issuer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a dataset's characters by seller centrality, giving more weight to well-connected customers."""
    return compute_influence(read_table(spark, data_dir, CONTRACTS))


def find_routes_from_hub(contracts: DataFrame) -> DataFrame:
    """Find the cheapest path over completed courier legs from the busiest origin to each reachable location."""
    is_delivered = (F.col("type") == "courier") & (F.col("status") == "finished")
    is_valid_leg = (
        is_delivered
        & (F.col("reward") > 0)
        & (F.col("start_location_id") != F.col("end_location_id"))
    )
    edges = (
        contracts.where(is_valid_leg)
        .select("start_location_id", "end_location_id", "reward")
        .toDF("src", "dst", "cost")
    )
    hub = (
        edges.groupBy(F.col("src").alias("node"))
        .count()
        .orderBy(F.desc("count"), "node")
        .limit(1)
    )
    return shortest_paths(edges, hub).toDF(
        "location_id", "total_reward", "fewest_legs", "previous_location_id"
    )


def cheapest_courier_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minimum shipping costs from a dataset's busiest origin, using finished contracts' rewards."""
    return find_routes_from_hub(read_table(spark, data_dir, CONTRACTS))
