"""Test joins and merges on batches with too many keys to broadcast."""

import pytest

from tests.builders import make_df
from tests.compare import to_sorted_rows, count_shuffled_rows
from tradeloom.operators.joins import semi_join_keys, anti_join_keys
from tradeloom.operators.merge import prune_to_batch_keys, stored_keys
from tradeloom.schemas import Table

STATES = Table("states", "id bigint, state string", ("id",)).updating_all()


@pytest.fixture
def broadcast_limit(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return lambda max_rows: monkeypatch.setattr(
        "tradeloom.operators.joins.MAX_BROADCAST_ROWS", max_rows
    )


def test_merge_and_read_avoid_full_table_shuffle(spark, warehouse, broadcast_limit):
    broadcast_limit(500)
    warehouse.seed({STATES: spark.range(100_000).selectExpr("id", "'old' AS state")})
    incoming_df = spark.range(0, 110_000, 100).selectExpr("id", "'new' AS state")
    layers = warehouse.layers(STATES)
    for matched_df in (
        *prune_to_batch_keys(layers, incoming_df, STATES),
        stored_keys(layers, incoming_df.select("id")),
    ):
        assert count_shuffled_rows(matched_df) < 10_000
        assert to_sorted_rows(matched_df.select("id")) == [
            (key,) for key in range(0, 100_000, 100)
        ]

    transaction = warehouse.begin()
    transaction.merge(STATES, incoming_df)
    merged_df = warehouse.read(STATES, transaction.commit())
    assert count_shuffled_rows(merged_df) < 10_000
    assert to_sorted_rows(merged_df.groupBy("state").count()) == [
        ("new", 1_100),
        ("old", 99_000),
    ]


def test_prefiltered_joins_are_exact_with_nulls_duplicates_and_narrower_key_types(
    spark, broadcast_limit
):
    broadcast_limit(2)
    df = make_df(
        spark,
        "id bigint, tag string",
        [(key, tag) for key in (*range(-50, 50), None) for tag in "aab"],
    )
    keys_df = make_df(
        spark,
        "id int, tag string",
        [(key, "a") for key in (*range(-60, 60, 3), None)] * 2,
    )
    (matched_df,) = semi_join_keys([df], keys_df)
    assert to_sorted_rows(matched_df) == to_sorted_rows(
        df.join(keys_df, keys_df.columns, "left_semi")
    )
    assert to_sorted_rows(anti_join_keys(df, keys_df)) == to_sorted_rows(
        df.join(keys_df, keys_df.columns, "left_anti")
    )
