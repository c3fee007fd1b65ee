import re

import pytest

from tests.builders import make_df
from tests.compare import get_executed_plan, to_sorted_rows, count_shuffles_after
from tradeloom.operators.merge import compute_changes, prune_to_batch_keys, stored_keys
from tradeloom.schemas import Table
from tradeloom.sinks.warehouse import Warehouse

STATES = Table("states", "id bigint, state string", ("id",)).updating_all()
WIDENED_STATES = Table(
    "states", "id bigint, owner bigint, state string", ("id",)
).updating_all()
NOTES = Table("notes", "note string")


def merge_rows(warehouse, rows, table=STATES):
    update = warehouse.begin()
    update.merge(table, make_df(warehouse.spark, table.schema, rows))
    return update.commit()


def test_uncommitted_update_is_invisible_and_can_be_retried(spark, warehouse):
    warehouse.seed({STATES: make_df(spark, STATES.schema, [(1, "a")])})
    for state in ("abandoned", "b"):
        update = warehouse.begin()
        update.merge(STATES, make_df(spark, STATES.schema, [(1, state)]))
        update.append(NOTES, make_df(spark, NOTES.schema, [(state,)]))
        assert to_sorted_rows(warehouse.read(STATES)) == [(1, "a")]
        assert to_sorted_rows(warehouse.read(NOTES)) == []
    update.commit([7], [STATES])
    assert to_sorted_rows(warehouse.read(STATES)) == [(1, "b")]
    assert to_sorted_rows(warehouse.read(NOTES)) == [("b",)]
    assert warehouse.latest().finished_for([STATES]) == [7]


def test_merge_writes_only_changed_rows_and_old_commits_stay_readable(warehouse):
    first_commit = merge_rows(warehouse, [(1, "a"), (2, None), (3, "c")])
    second_commit = merge_rows(warehouse, [(1, "a"), (2, None), (3, None), (4, "d")])
    changes = warehouse.read_updates(STATES, [second_commit.number]).drop("update_no")
    assert to_sorted_rows(changes) == [(3, None, "update"), (4, "d", "insert")]
    assert to_sorted_rows(warehouse.read(STATES, first_commit)) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]


def test_seed_does_not_overwrite_existing_table(spark, warehouse):
    warehouse.seed({STATES: make_df(spark, STATES.schema, [(1, "a")])}).seed(
        {STATES: make_df(spark, STATES.schema, [])}
    )
    assert to_sorted_rows(warehouse.read(STATES)) == [(1, "a")]


def test_stale_writer_cannot_write_or_commit(spark, warehouse):
    stale_update = warehouse.begin()
    merge_rows(Warehouse(spark, warehouse.root), [(1, "first")])
    with pytest.raises(FileExistsError):
        stale_update.merge(STATES, make_df(spark, STATES.schema, [(1, "second")]))
    with pytest.raises(FileExistsError):
        stale_update.commit()
    assert to_sorted_rows(warehouse.read(STATES)) == [(1, "first")]


def test_abandoned_update_retains_files_and_cannot_commit(spark, warehouse):
    abandoned_update = warehouse.begin()
    abandoned_update.append(NOTES, make_df(spark, NOTES.schema, [("abandoned",)]))
    retried_update = warehouse.begin()
    with pytest.raises(FileExistsError):
        abandoned_update.commit()
    retried_update.append(NOTES, make_df(spark, NOTES.schema, [("redone",)]))
    retried_update.commit()
    assert to_sorted_rows(warehouse.read(NOTES)) == [("redone",)]
    assert to_sorted_rows(spark.read.parquet(*warehouse.superseded_folders(NOTES))) == [
        ("abandoned",)
    ]


def test_compacts_updates_without_rewriting_base_snapshot(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), fold_at=3)
    for i in range(4):
        update = warehouse.begin()
        update.merge(
            STATES, make_df(spark, STATES.schema, [(i, f"turn {i}"), (i + 1, "new")])
        )
        update.append(NOTES, make_df(spark, NOTES.schema, [("same",)]))
        update.commit()
    for table in (STATES, NOTES):
        base_update_no, _ = warehouse.latest().updates_of(table)
        assert base_update_no == 1
    assert to_sorted_rows(warehouse.read(STATES)) == [
        *((i, f"turn {i}") for i in range(4)),
        (4, "new"),
    ]
    assert to_sorted_rows(warehouse.read(NOTES)) == [("same",)] * 4
    assert warehouse.superseded_folders(STATES) == [
        warehouse.folder(STATES, update_no) for update_no in (2, 3, 4, 6)
    ]
    assert spark.catalog.listTables() == []


def test_schema_evolution_is_idempotent_and_rejects_dropped_columns(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"))
    warehouse.seed({STATES: make_df(spark, STATES.schema, [(1, "a"), (2, "b")])})
    assert [warehouse.add_missing_columns(WIDENED_STATES) for _ in range(2)] == [
        ["owner"],
        [],
    ]
    merge_rows(warehouse, [(2, 9, "b")], WIDENED_STATES)
    assert to_sorted_rows(warehouse.read(WIDENED_STATES)) == [
        (1, None, "a"),
        (2, 9, "b"),
    ]
    with pytest.raises(ValueError, match="owner"):
        merge_rows(warehouse, [(2, "c")])


def test_merge_scans_keys_then_reads_full_rows_only_in_matched_range(
    spark, configure, warehouse
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    warehouse.seed(
        {
            STATES: make_df(
                spark, STATES.schema, [(key, "old") for key in range(0, 100, 2)]
            )
        }
    )
    incoming = make_df(
        spark, STATES.schema, [(1, "late"), (90, "old"), (94, "changed"), (200, "new")]
    )

    keys = stored_keys(warehouse.layers(STATES), incoming.select("id"))
    assert to_sorted_rows(keys) == [(90,), (94,)] and not re.search(
        "ReadSchema.*state:", get_executed_plan(keys)
    )
    (pruned_layer,) = prune_to_batch_keys(warehouse.layers(STATES), incoming, STATES)
    assert "GreaterThanOrEqual(id,90), LessThanOrEqual(id,94)" in get_executed_plan(
        pruned_layer
    )
    assert count_shuffles_after(pruned_layer, "FileScan") == 0
    assert to_sorted_rows(
        compute_changes([pruned_layer], incoming, STATES).select("id")
    ) == [(1,), (94,), (200,)]

    merge_rows(warehouse, [(0, "the oldest row")])
    assert to_sorted_rows(warehouse.read(STATES).where("id < 3")) == [
        (0, "the oldest row"),
        (2, "old"),
    ]
    assert count_shuffles_after(warehouse.read(STATES), "FileScan") == 0
