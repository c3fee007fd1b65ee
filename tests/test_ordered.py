"""Compare the chunked operators with pure Python reference implementations on skewed data."""

import random
import statistics
from collections import deque
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import to_sorted_rows
from tradeloom.analytics.positions import compute_holdings, compute_realized_profit
from tradeloom.operators.chunks import Chunks
from tradeloom.operators.ordered import (
    as_of_join,
    lower_median,
    with_previous_non_null,
    with_row_number,
)
from tradeloom.schemas import TRANSACTIONS

SCHEMA = "key int, time int, id int, value double"


@pytest.fixture
def events():
    rng = random.Random(2)
    keys = [0] * 1500 + [1] * 400 + [rng.randrange(2, 60) for _ in range(200)]
    values = [None, 1.0, 1.0, 1.0, *(rng.random() * 2 for _ in range(9))]
    return sorted(
        (key, rng.randrange(50), row_id, rng.choice(values))
        for row_id, key in enumerate(keys)
    )


def group_by_key(events):
    return {key: list(rows) for key, rows in groupby(events, lambda row: row[0])}


def test_hot_key_is_split_evenly_despite_tied_timestamps(spark):
    df = spark.range(90_000).select(
        F.when(F.col("id") < 30_000, -1).otherwise(F.col("id")).alias("key"), "id"
    )
    chunks = Chunks(df.withColumn("time", F.lit(0)), ["key"], ["time", "id"]).rows
    spans = to_sorted_rows(
        chunks.where("is_cut")
        .groupBy("key", "chunk")
        .agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert {span[0] for span in spans} == {-1}
    assert all(
        max_id - min_id + 1 == size < 90_000 / 12
        for _, _, min_id, max_id, size in spans
    )


def test_row_numbers_and_previous_values(spark, events):
    expected = []
    for rows in group_by_key(events).values():
        previous = None
        for row_number, row in enumerate(rows, 1):
            expected.append((row[2], row_number, previous))
            previous = previous if row[3] is None else row[3]
    rows = make_df(spark, SCHEMA, events[::-1])
    numbered = with_row_number(rows, ["key"], ["time", "id"], "place").select(
        "id", "place"
    )
    lagged = with_previous_non_null(
        rows, ["key"], ["time", "id"], "value", "previous"
    ).select("id", "previous")
    assert to_sorted_rows(numbered.join(lagged, "id")) == sorted(expected)


@pytest.mark.parametrize("partitions", ["1", "8", "4000"])
def test_lower_median(spark, configure, events, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    values_by_key = {
        key: [row[3] for row in rows if row[3] is not None]
        for key, rows in group_by_key(events).items()
    }
    expected = [
        (key, len(group), statistics.median_low(group))
        for key, group in values_by_key.items()
        if group
    ]
    assert (
        to_sorted_rows(
            lower_median(make_df(spark, SCHEMA, events), ["key"], "value", "id")
        )
        == expected
    )


def test_as_of_join(spark, events):
    key_time_pairs = [
        (key, time) for key in (0, 1, 5, 99, None) for time in (None, *range(-1, 52))
    ]
    probes = [(key, time, row_id) for row_id, (key, time) in enumerate(key_time_pairs)]

    def get_value_as_of(key, time):
        history = [
            row[3]
            for row in events
            if row[0] == key and time is not None and row[1] <= time
        ]
        return next((value for value in reversed(history) if value is not None), None)

    probe_df = make_df(spark, "key int, time int, id int", probes)
    joined = as_of_join(
        probe_df, make_df(spark, SCHEMA, events), ["key"], "time", "id", "value"
    )
    assert to_sorted_rows(joined.select("id", "value")) == [
        (row_id, get_value_as_of(key, time)) for key, time, row_id in probes
    ]


@pytest.mark.parametrize("buy_share", [0.45, 0.6])
def test_positions_match_reference_ledger(spark, buy_share):
    rng = random.Random(3)
    trades = [
        {
            "transaction_id": i,
            "character_id": rng.choice([1, 1, 1, rng.randrange(2, 30)]),
            "type_id": 7,
            "date": datetime(2024, 3, 10) + timedelta(minutes=i // 300),
            "unit_price": rng.uniform(1, 100),
            "quantity": 2_000_000_000 if i in (1990, 1991) else rng.randint(1, 9),
            "is_buy_order": rng.random() < buy_share,
        }
        for i in range(2000)
    ]
    invalid_trades = [
        {**trades[0], "transaction_id": -1, "is_buy_order": None},
        {**trades[0], "transaction_id": -2, "quantity": 0},
    ]
    transactions = make_df(spark, TRANSACTIONS.schema, trades + invalid_trades)
    profits = {
        row[0]: row[2:7]
        for row in to_sorted_rows(compute_realized_profit(transactions))
    }
    avg_costs = dict(
        to_sorted_rows(
            compute_holdings(transactions).select("character_id", "avg_cost")
        )
    )

    for character_id in {trade["character_id"] for trade in trades}:
        profit, avg_cost = reference_ledger(
            [trade for trade in trades if trade["character_id"] == character_id]
        )
        assert profits[character_id] == pytest.approx(profit, rel=1e-12)
        assert avg_costs.get(character_id) == (
            avg_cost and pytest.approx(avg_cost, rel=1e-12)
        )


def reference_ledger(trades):
    lots = deque()
    matched = 0
    unmatched = 0
    position = 0
    proceeds = 0.0
    cost = 0.0
    avg_cost = 0.0
    for trade in trades:
        units = trade["quantity"]
        price = trade["unit_price"]
        if trade["is_buy_order"]:
            lots.append([units, price])
            avg_cost = (position * avg_cost + units * price) / (position + units)
            position += units
            continue
        while units and lots:
            units_sold = min(units, lots[0][0])
            matched = matched + units_sold
            position = position - units_sold
            units = units - units_sold
            proceeds = proceeds + units_sold * price
            cost = cost + units_sold * lots[0][1]
            lots[0][0] -= units_sold
            if not lots[0][0]:
                lots.popleft()
        unmatched += units
    return (matched, unmatched, position, proceeds, cost), (
        avg_cost if position else None
    )
