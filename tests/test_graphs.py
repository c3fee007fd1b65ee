import heapq
import random
from collections import Counter

import pytest

from tests.builders import make_df
from tests.compare import to_sorted_rows
from tradeloom.analytics.networks import find_routes_from_hub
from tradeloom.operators.graphs import connected_components, page_rank
from tradeloom.schemas import CONTRACTS


def test_connected_components_on_long_chain_and_hub(spark):
    chain = random.Random(4).sample(range(-200, 200), 400)
    hub_edges = [(2000, leaf) for leaf in range(1000, 1300)]
    edges = [
        *zip(chain, chain[1:]),
        *hub_edges,
        (3001, 3000),
        (3000, 3001),
        (9999, 9999),
    ]
    expected = {
        **dict.fromkeys(chain, -200),
        **dict.fromkeys([2000, *range(1000, 1300)], 1000),
        3000: 3000,
        3001: 3000,
    }
    assert to_sorted_rows(
        connected_components(make_df(spark, "src bigint, dst bigint", edges))
    ) == sorted(expected.items())


def test_page_rank_with_sliced_hub_and_dangling_nodes(spark):
    rng = random.Random(5)
    weights = Counter(
        (rng.choice([0, rng.randrange(15)]), rng.randrange(5, 30)) for _ in range(120)
    )
    nodes = {node for edge in weights for node in edge}
    out_degree = Counter(src for src, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(4):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for src, dst in weights.elements():
            next_scores[dst] += 0.85 * scores[src] / out_degree[src]
        scores = next_scores

    edges_df = make_df(
        spark,
        "src bigint, dst bigint, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    ranks_df = page_rank(edges_df, iterations=4, damping=0.85, slice_size=4)
    assert dict(to_sorted_rows(ranks_df.select("node", "score"))) == pytest.approx(
        scores, rel=1e-12
    )


def test_routes_match_dijkstra(spark):
    rng = random.Random(6)
    edges = [
        (rng.randrange(25), rng.randrange(25), float(rng.randint(1, 9)))
        for _ in range(60)
    ]
    edges += [(0, dst, 30.0) for dst in range(1, 12)] + [(90, 0, 1.0)]
    edges += [(node, node + 1, 1.0) for node in range(24, 30)]
    delivered = {"type": "courier", "status": "finished"}
    rows = [
        dict(zip(("start_location_id", "end_location_id", "reward"), edge), **delivered)
        for edge in edges
    ]
    from_hub = {
        **delivered,
        "start_location_id": 0,
        "end_location_id": 91,
        "reward": 1.0,
    }
    rows += [
        {**from_hub, **invalid}
        for invalid in (
            {"status": "Finished"},
            {"reward": 0.0},
            {"end_location_id": None},
        )
    ]

    routes = {
        row[0]: row[1:]
        for row in to_sorted_rows(
            find_routes_from_hub(make_df(spark, CONTRACTS.schema, rows))
        )
    }
    costs = dijkstra(edges)
    hops = dijkstra([(src, dst, 1) for src, dst, _ in edges])
    assert {node: route[:2] for node, route in routes.items()} == {
        node: (costs[node], hops[node]) for node in costs
    }
    assert routes.pop(0)[2] is None
    assert all(
        (previous, node, cost - costs[previous]) in edges
        for node, (cost, _, previous) in routes.items()
    )


def dijkstra(edges):
    distances, queue = {}, [(0, 0)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost
            for src, dst, weight in edges:
                if src == node:
                    heapq.heappush(queue, (cost + weight, dst))
    return distances
