"""Compare sketch estimates with exact results on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_rows, run_sql
from tradeloom.analytics.sketches import (
    approx_distinct_clients,
    client_sketches,
    estimate_distinct_clients,
    find_frequent_clients,
    estimate_price_quantiles,
)
from tradeloom.operators.joins import union_by_name


def test_approx_distinct_clients_per_location(spark, data_dir):
    exact = run_sql(
        """
        SELECT location_id, coalesce(month, 'all'), count(*), count(DISTINCT client_id)
        FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM stored_transactions)
        WHERE date IS NOT NULL AND location_id IS NOT NULL AND client_id IS NOT NULL
        GROUP BY location_id, ROLLUP (month)
        """,
        data_dir,
    )
    for approx_row, exact_row in zip(
        to_sorted_rows(approx_distinct_clients(spark, data_dir)),
        to_sorted_rows(exact),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] == pytest.approx(exact_row[3], rel=0.05, abs=1)


def test_sketches_deduplicate_clients_across_months_and_have_bounded_size(spark):
    trades = spark.range(400_000).selectExpr(
        "1L AS location_id",
        "if(id < 200000, id, id - 100000) AS client_id",
        "if(id < 200000, timestamp_ntz'2024-01-31 23:59:59', timestamp_ntz'2024-02-01 00:00:00') AS date",
    )
    dfs_with_nulls = (
        trades.withColumn(column, F.lit(None)) for column in trades.columns
    )
    sketches = client_sketches(union_by_name([trades, *dfs_with_nulls]))
    client_counts = dict(
        to_sorted_rows(estimate_distinct_clients(sketches).select("period", "clients"))
    )
    assert client_counts == pytest.approx(
        {"2024-01": 200_000, "2024-02": 200_000, "all": 300_000}, rel=0.03
    )
    register_bytes, header_bytes = 2**14, 40
    assert (
        sketches.agg(F.max(F.length("sketch"))).first()[0]
        <= register_bytes + header_bytes
    )


def test_quantiles_are_observed_prices_within_rank_tolerance(spark):
    trades = spark.range(60_000).selectExpr(
        "CASE WHEN id < 3 THEN 1 WHEN id = 3 THEN 2 WHEN id > 9 THEN 3 END AS type_id",
        "CASE WHEN id = 10 THEN 0 WHEN id <> 11 THEN exp(pmod(hash(id), 5000) / 300) END AS unit_price",
    )
    prices_by_type = {}
    for type_id, price in to_sorted_rows(
        trades.where("type_id IS NOT NULL AND unit_price > 0")
    ):
        prices_by_type.setdefault(type_id, []).append(price)

    quantile_rows = to_sorted_rows(estimate_price_quantiles(trades))
    assert [row[0] for row in quantile_rows] == [1, 2, 3]
    for type_id, count, min_price, *estimates, max_price in quantile_rows:
        sorted_prices = prices_by_type[type_id]
        assert (count, min_price, max_price) == (
            len(sorted_prices),
            sorted_prices[0],
            sorted_prices[-1],
        )
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = bisect_left(sorted_prices, estimate) + 1
            max_rank = bisect_right(sorted_prices, estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@pytest.mark.parametrize("place", ["id", "399999 - id"], ids=["first", "last"])
def test_finds_frequent_clients_regardless_of_row_order(spark, place):
    trades = spark.range(400_000, numPartitions=3).selectExpr(
        f"CASE WHEN {place} < 2000 THEN -1 WHEN {place} < 3590 THEN -2 WHEN {place} < 130000 THEN -3 "
        "ELSE id END AS client_id"
    )
    frequent_clients = to_sorted_rows(
        find_frequent_clients(trades.union(spark.range(9000).select(F.lit(None))))
    )
    assert {client: count for client, count, _ in frequent_clients} == pytest.approx(
        {-1: 2000, -3: 126_410}, abs=200
    )
    assert {total for *_, total in frequent_clients} == {400_000}
