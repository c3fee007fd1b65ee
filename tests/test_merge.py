"""Test merge operators against a dict-based reference implementation that upserts one row at a time."""

import random

import pytest

from tests.builders import make_df
from tests.compare import to_sorted_rows
from tradeloom.operators.merge import compute_changes, merge, reduce_per_key
from tradeloom.schemas import Table

SCHEMA = "id bigint, terms string, state string"
parametrize_updates = pytest.mark.parametrize(
    "updates", [("terms", "state"), ("state",), ()], ids=["all", "some", "none"]
)


def make_random_case(spark):
    rng = random.Random(1)

    def make_row(key):
        return {
            "id": key,
            "terms": rng.choice([None, "", "a"]),
            "state": rng.choice([None, "x", "X"]),
        }

    target_rows = [make_row(key) for key in range(20)]
    keys = [rng.choice([15, rng.randrange(10, 40)]) for _ in range(160)]
    source_rows = [
        {**make_row(key), "cycle": index // 40, "turn": index}
        for index, key in enumerate(keys)
    ]
    source_df = make_df(spark, f"{SCHEMA}, cycle int, turn int", source_rows[::-1])
    return target_rows, source_rows, make_df(spark, SCHEMA, target_rows), source_df


def apply(rows_by_id, rows, update_columns):
    rows_by_id = dict(rows_by_id)
    for row in rows:
        current_row = rows_by_id.get(row["id"], (row["id"], row["terms"], row["state"]))
        columns = zip(("id", "terms", "state"), current_row)
        rows_by_id[row["id"]] = tuple(
            row[name] if name in update_columns else old_value
            for name, old_value in columns
        )
    return rows_by_id


@parametrize_updates
def test_merge_updates_only_configured_columns(spark, updates):
    table = Table("t", SCHEMA, ("id",), updates)
    target_rows, source_rows, target_df, source_df = make_random_case(spark)
    incoming_df = reduce_per_key(
        source_df, ["id"], ["turn"], first=table.frozen, last=updates
    )
    assert to_sorted_rows(merge(target_df, incoming_df, table)) == sorted(
        apply({}, target_rows + source_rows, updates).values()
    )


@parametrize_updates
def test_computes_changes_for_all_cycles_in_one_pass(spark, updates):
    table = Table("t", SCHEMA, ("id",), updates)
    target_rows, source_rows, target_df, source_df = make_random_case(spark)
    expected, before = [], apply({}, target_rows, updates)
    for cycle in range(4):
        after = apply(
            before, [row for row in source_rows if row["cycle"] == cycle], updates
        )
        changed_rows = [
            row for key, row in sorted(after.items()) if before.get(key) != row
        ]
        expected += [
            (cycle, *row, "update" if row[0] in before else "insert")
            for row in changed_rows
        ]
        before = after
    incoming_df = reduce_per_key(
        source_df, ["id", "cycle"], ["turn"], first=table.frozen, last=updates
    )
    assert (
        to_sorted_rows(
            compute_changes([target_df], incoming_df, table, per=["cycle"]).drop(
                "before"
            )
        )
        == expected
    )


def test_older_version_does_not_overwrite_newer_version(spark):
    table = Table(
        "t", "id bigint, state string, seen int", ("id",), version_by="seen"
    ).updating_all()
    target_df = make_df(
        spark, table.schema, [(1, "old", 5), (2, "old", 5), (3, "old", None)]
    )
    incoming_df = make_df(
        spark, table.schema, [(1, "new", 4), (2, "new", 6), (3, "new", 1)]
    )
    assert to_sorted_rows(merge(target_df, incoming_df, table)) == [
        (1, "old", 5),
        (2, "new", 6),
        (3, "new", 1),
    ]
