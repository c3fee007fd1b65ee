"""Iterative graph algorithms on edge tables with ``src`` and ``dst`` columns.

All algorithms run to completion, and none collects a node's neighbours: high-degree nodes are reduced
by partial aggregation and spread across tasks in joins. Lineage is truncated between iterations by
writing Parquet to the shared directory. This gives the optimizer accurate size statistics, whereas a
checkpoint inherits an estimate that every self-join squares.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tradeloom.functions.aggregates import coalesce_zero, total
from tradeloom.operators.joins import MAX_BROADCAST_ROWS, lookup_join, union_by_name
from tradeloom.workspace import Scratch, checkpoint

_EDGES_PER_SLICE = 50_000
_EDGES_PER_PARTITION = 2_000_000


def traverse_chains(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes`` by following ``links`` from ``node`` to ``next``.

    Each node has at most one outgoing link, and the chains must be acyclic. Uses pointer jumping, so
    the number of iterations is logarithmic in the length of the longest chain.
    """
    with Scratch(links.sparkSession) as scratch:
        visited, links = start_nodes, scratch.keep(links)
        while not links.isEmpty():
            next_nodes = links.join(visited, "node", "left_semi").select(
                F.col("next").alias("node")
            )
            visited = visited.union(scratch.keep(next_nodes))
            second_hops = links.select(
                F.col("node").alias("next"), F.col("next").alias("after_next")
            )
            two_hop_links = lookup_join(links, second_hops, ["next"]).select(
                "node", F.col("after_next").alias("next")
            )
            links = scratch.keep(two_hop_links)
        return checkpoint(visited.distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its ``component``, treating edges as undirected.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never increases, and the number of iterations grows
    with the logarithm of a component's size, not with its diameter.
    """
    with Scratch(edges.sparkSession) as scratch:
        stars = scratch.keep(
            edges.where(F.col("src") != F.col("dst"))
            .select(
                F.greatest("src", "dst").alias("high"),
                F.least("src", "dst").alias("low"),
            )
            .distinct()
        )
        while not _is_star_forest(stars):
            stars = scratch.keep(_small_star(_large_star(stars)))
        members = stars.select(
            F.explode(F.array("high", "low")).alias("node"),
            F.col("low").alias("component"),
        )
        return checkpoint(members.distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _find_min_neighbours(edges), ["high"])
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    slice_size: int = _EDGES_PER_SLICE,
) -> DataFrame:
    """Compute the PageRank ``score``, ``weight_in`` and ``weight_out`` per ``node`` from edges with a ``weight``.

    Edges are partitioned once, by source and, for high-degree nodes, by slice. After that only scores
    are shuffled. Dangling nodes distribute their score uniformly across all nodes. The dangling and
    teleport mass together equal the mass not propagated along edges, so one sum per iteration covers both.
    """
    with Scratch(edges.sparkSession) as scratch:
        nodes = scratch.keep(_compute_degrees(edges, slice_size))
        node_count, edge_count = nodes.agg(
            F.greatest(F.count("*"), F.lit(1)), total("edges")
        ).first()
        num_partitions = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            edge_count // _EDGES_PER_PARTITION,
        )
        transitions = scratch.cache(
            lookup_join(edges.withColumnRenamed("src", "node"), nodes, ["node"])
            .withColumn("slice", F.pmod(F.hash("dst"), F.col("slices")))
            .select(
                "node",
                "slice",
                "dst",
                (damping * F.col("weight") / F.col("weight_out")).alias("share"),
            )
            .repartition(num_partitions, "node", "slice")
            .sortWithinPartitions("node", "slice")
        )

        def propagate_scores(state: DataFrame, base_score: float) -> DataFrame:
            source_nodes = state.where(F.col("slices") > 0).select(
                "node",
                "received",
                F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
            )
            contrib = (base_score + F.col("received")) * F.col("share")
            contribs = transitions.join(source_nodes, ["node", "slice"]).select(
                F.col("dst").alias("node"), contrib.alias("flow")
            )
            aggregates = [
                total("flow").alias("received"),
                F.max("slices").alias("slices"),
            ]
            return union_by_name([contribs, nodes]).groupBy("node").agg(*aggregates)

        state, base_score = nodes.withColumn("received", F.lit(0.0)), 1 / node_count
        for _ in range(iterations):
            observation = Observation()
            state = scratch.keep(
                propagate_scores(state, base_score).observe(
                    observation, total("received").alias("sum")
                )
            )
            base_score = (1 - observation.get["sum"]) / node_count
        scores = state.select("node", (base_score + F.col("received")).alias("score"))
        return checkpoint(scores.join(nodes.drop("edges", "slices"), "node"))


def _compute_degrees(edges: DataFrame, slice_size: int) -> DataFrame:
    endpoints = [
        edges.select(F.col("dst").alias("node"), F.col("weight").alias("weight_in")),
        edges.select(F.col("src").alias("node"), F.col("weight").alias("weight_out")),
    ]
    return (
        union_by_name(endpoints)
        .groupBy("node")
        .agg(
            *(total(name).alias(name) for name in ("weight_in", "weight_out")),
            F.count("weight_out").alias("edges"),
        )
        .withColumn("slices", F.ceil(F.col("edges") / slice_size).cast("int"))
    )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute shortest paths from ``sources`` to each reachable ``node`` over edges with a positive ``cost``.

    Returns the minimum total ``cost``, the fewest ``hops`` of any path, and the ``previous`` node on a
    minimum-cost path. Only nodes whose cost improved in the last iteration are expanded again.
    """
    initial_state = {
        "cost": F.lit(0.0),
        "hops": F.lit(0),
        "previous": F.lit(None).cast("bigint"),
        "improved": F.lit(True),
    }
    with Scratch(edges.sparkSession) as scratch:
        min_cost_edges = scratch.keep(
            edges.groupBy(F.col("src").alias("node"), "dst").agg(
                F.min("cost").alias("leg_cost")
            )
        )
        best_paths = scratch.keep(sources.select("node").withColumns(initial_state))
        frontier_size = best_paths.count()
        while frontier_size:
            frontier = best_paths.where("improved")
            candidates = _expand_frontier(
                (
                    F.broadcast(frontier)
                    if frontier_size <= MAX_BROADCAST_ROWS
                    else frontier
                ),
                min_cost_edges,
            )
            observation = Observation()
            best_paths = scratch.keep(
                _merge_best_paths(best_paths, candidates).observe(
                    observation, F.count_if("improved").alias("improved")
                )
            )
            frontier_size = observation.get["improved"]
        return checkpoint(best_paths.select("node", "cost", "hops", "previous"))


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    path_exprs = (
        "dst AS node",
        "cost + leg_cost AS cost",
        "hops + 1 AS hops",
        "node AS previous",
        "true AS improved",
    )
    return lookup_join(edges, frontier, ["node"]).selectExpr(*path_exprs)


def _merge_best_paths(best_paths: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the minimum-cost path to each node, preferring the existing path on ties."""
    return (
        union_by_name([best_paths.withColumn("improved", F.lit(False)), candidates])
        .groupBy("node")
        .agg(
            F.min(F.struct("cost", "improved", "previous")).alias("path"),
            F.min("hops").alias("hops"),
        )
        .select("node", "path.*", "hops")
    )
