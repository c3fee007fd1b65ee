"""Test monthly and cycle partition writes, response archiving and repair jobs."""

import gzip
import json
import shutil
from datetime import datetime

import pytest

from tests.builders import make_df, make_item, make_transaction
from tests.compare import assert_same_rows, to_sorted_rows
from tradeloom.plans.archive import restore_responses, write_archive
from tradeloom.plans.monthly import (
    read_monthly_partitions,
    upsert_monthly_partitions,
    write_monthly_partitions,
)
from tradeloom.plans.repairs import (
    CONTRACTS_WITHOUT_ITEMS,
    backfill_missing_items,
    repair_unknown_names,
)
from tradeloom.schemas import (
    CONTRACTS,
    ITEMS,
    NAME_DIRECTORY,
    RESPONSE_TABLES,
    TRANSACTION_PAGES,
    TRANSACTIONS,
)
from tradeloom.sinks.folders import write_and_reload_cycles


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_upsert_rewrites_only_changed_partitions_and_clears_emptied_ones(
    spark, tmp_path
):
    def make_transactions_df(*rows):
        records = [
            {
                "transaction_id": key,
                "date": month and datetime(2024, month, 1),
                "quantity": quantity,
            }
            for key, month, quantity in rows
        ]
        return make_df(spark, TRANSACTIONS.schema, records)

    write_monthly_partitions(
        make_transactions_df((1, 1, 1), (2, 2, 1), (3, 3, 1)), str(tmp_path)
    )
    january_mtimes = get_file_mtimes(tmp_path / "trade_month=2024-01")
    incoming_df = make_transactions_df((1, 1, 1), (2, None, 1), (3, 3, 2), (4, 3, 1))
    assert to_sorted_rows(upsert_monthly_partitions(incoming_df, str(tmp_path))) == [
        ("2024-01", 1, 1, 0, 0, 0, False),
        ("2024-02", 1, 0, 0, 1, 0, True),
        ("2024-03", 1, 2, 1, 0, 1, True),
        ("unknown", 0, 1, 1, 0, 0, True),
    ]
    assert get_file_mtimes(tmp_path / "trade_month=2024-01") == january_mtimes
    assert_same_rows(
        read_monthly_partitions(spark, str(tmp_path)).drop("trade_month"), incoming_df
    )

    all_mtimes = get_file_mtimes(tmp_path)
    assert (
        upsert_monthly_partitions(incoming_df, str(tmp_path))
        .where("rewritten")
        .isEmpty()
    )
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_next_upsert_recovers_partition_after_interrupted_overwrite(
    spark, tmp_path, monkeypatch
):
    def make_transactions_df(*keys):
        rows = [{"transaction_id": key, "date": datetime(2024, 1, 1)} for key in keys]
        return make_df(spark, TRANSACTIONS.schema, rows)

    def delete_partition_and_fail(*args):
        shutil.rmtree(tmp_path / "trade_month=2024-01")
        raise OSError("lost power")

    write_monthly_partitions(make_transactions_df(1, 2), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost power"):
        patch.setattr("tradeloom.plans.monthly._apply", delete_partition_and_fail)
        upsert_monthly_partitions(make_transactions_df(3), str(tmp_path))
    upsert_monthly_partitions(make_transactions_df(4), str(tmp_path))
    assert_same_rows(
        read_monthly_partitions(spark, str(tmp_path)).drop("trade_month"),
        make_transactions_df(1, 2, 3, 4),
    )


def test_rewriting_cycle_overwrites_partition_even_with_no_rows(spark, tmp_path):
    schema = "cycle int, text string"
    write_and_reload_cycles(
        make_df(spark, schema, [(1, "old"), (2, "old"), (3, "old")]),
        str(tmp_path),
        lambda: [1, 2, 3],
    )
    rewritten_df = write_and_reload_cycles(
        make_df(spark, schema, [(2, "new")]), str(tmp_path), lambda: [2, 3]
    )
    assert to_sorted_rows(rewritten_df) == [(1, "old"), (2, "new")]


def test_archive_round_trip_preserves_all_values(dataset, tmp_path):
    # The malformed response bodies are synthetic test data.
    for feed in RESPONSE_TABLES:
        for body in (None, "", "null", ' [{"cut', "two\nlines\r \x00", "🚀 é\\"):
            timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
            dataset.respond(
                feed,
                body,
                status=None,
                received_at=timestamp,
                contract_id=5,
                from_id=2**63 - 1,
                asked_for="",
            )
    dataset.rows[TRANSACTION_PAGES].append(
        dataset.respond("transactions", [make_transaction(1)], cycle=2)
    )
    responses = dataset.responses()
    archive_dir = tmp_path / "archive"

    write_archive(responses, str(archive_dir))
    first_cycle_mtimes = get_file_mtimes(archive_dir / "feed=transactions" / "cycle=1")
    write_archive(responses.of_cycles([2]), str(archive_dir))
    assert (
        get_file_mtimes(archive_dir / "feed=transactions" / "cycle=1")
        == first_cycle_mtimes
    )

    restored = restore_responses(responses.accounts, str(archive_dir))
    for feed in RESPONSE_TABLES:
        assert_same_rows(restored.of_feed(feed), responses.of_feed(feed).distinct())


def test_archive_is_compressed_json_lines(dataset, tmp_path):
    body = dataset.respond(
        "transactions", [make_transaction(key) for key in range(1000)]
    )["body"]
    write_archive(dataset.responses(), str(tmp_path / "archive"))
    (part_file,) = (tmp_path / "archive").rglob("part-*")
    assert part_file.stat().st_size < len(body) / 5
    assert [
        json.loads(line)["body"]
        for line in gzip.decompress(part_file.read_bytes()).splitlines()
    ] == [body]


def test_repairs_only_exact_placeholder_names(spark, dataset, warehouse):
    names = [(7, "Unknown (7)"), (7, "Unknown (8)"), (7, None)]
    names += [(8, "Unknown (8)"), (9, "Unknown (9)"), (None, "Unknown (None)")]
    dataset.rows[ITEMS] = [
        {"record_id": key, "type_id": row[0], "type_name": row[1]}
        for key, row in enumerate(names)
    ]
    dataset.rows[NAME_DIRECTORY] = [
        (7, "Ore", "inventory_type"),
        (8, None, "inventory_type"),
        (9, "Depot", "station"),
    ]
    data_dir = dataset.write()

    for expected in ([(0, True), (3, False), (4, False)], [(3, False), (4, False)]):
        assert (
            to_sorted_rows(
                repair_unknown_names(spark, data_dir, warehouse.root).select(
                    "row_id", "repaired"
                )
            )
            == expected
        )
        written_rows = to_sorted_rows(
            warehouse.read(ITEMS).select("record_id", "type_id", "type_name")
        )
        assert [row[1:] for row in written_rows] == [(7, "Ore"), *names[1:]]


def test_backfill_uses_earliest_response_with_items_and_is_idempotent(
    spark, dataset, warehouse
):
    dataset.rows[CONTRACTS] = [
        {"contract_id": key, "type": "auction"} for key in (1, 2, 3)
    ]
    dataset.rows[ITEMS] = [{"record_id": 30, "contract_id": 3}]
    dataset.respond("items", [], contract_id=1)
    dataset.respond("items", [make_item(9)], contract_id=1, status=500)
    dataset.respond(
        "items",
        [make_item(10), make_item(10, quantity=2), make_item(30)],
        cycle=2,
        account=99,
        contract_id=1,
    )
    dataset.respond("items", [make_item(11)], contract_id=1)
    dataset.respond("items", [make_item(31)], contract_id=3)
    data_dir = dataset.write()

    inserted_df = backfill_missing_items(spark, data_dir, warehouse.root)
    assert to_sorted_rows(inserted_df) == [
        (10, 1, 7, "Unknown (7)", 1, None, True, False)
    ]
    assert backfill_missing_items(spark, data_dir, warehouse.root).isEmpty()
    assert to_sorted_rows(warehouse.read(ITEMS).select("record_id", "contract_id")) == [
        (10, 1),
        (30, 3),
    ]
    assert to_sorted_rows(warehouse.read(CONTRACTS_WITHOUT_ITEMS)) == [
        (2, None, "auction")
    ]
