import json
import threading
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import make_contract, make_df, make_item, name, make_transaction
from tests.compare import to_sorted_rows, count_shuffles_after
from tradeloom.feeds.records import decode
from tradeloom.plans.polling import (
    look_up_names,
    plan_next_polls,
    poll_and_sync,
    poll_live_service,
    schedule_job,
)
from tradeloom.schemas import (
    ACCOUNTS,
    CONTRACTS,
    ITEMS,
    SIGN_IN_RESPONSES,
    SYNCED_TABLES,
    TRANSACTION_PAGES,
)
from tradeloom.sources.dataset import table_path
from tradeloom.sources.landing import LandingZone
from tradeloom.sources.live import LiveService
from tradeloom.sources.paging import Reply
from tradeloom.sources.replay import ReplayedService


def make_fake_service(refused_id=None, item_limits=1):
    """Build a LiveService backed by a stub connection. Authentication fails for character 102."""
    feeds = {
        "transactions": [make_transaction(1)],
        "contracts": [make_contract(10)],
        "items": [make_item(100, type_id=8)],
    }

    class Connection:
        def __init__(self, pause):
            assert pause == 0.5

        def send(self, request, attempt):
            now = datetime(2024, 3, 10, 2, 30)
            if request.character_id == 102 or refused_id in request.ids:
                return Reply(401, received_at=now)
            if request.feed == "items" and attempt <= item_limits:
                return Reply(420, received_at=now) if attempt <= 10 else None
            names = [
                {"id": key, "name": f"Type {key}", "category": "inventory_type"}
                for key in request.ids
            ]
            records = feeds.get(request.feed, names)
            return Reply(
                200, records=len(records), body=json.dumps(records), received_at=now
            )

        def wait(self, seconds):
            assert seconds == 60

    return LiveService(Connection, workers=2, requests_per_second=4)


def test_items_load_in_next_cycle_after_retries_are_exhausted(
    spark, dataset, warehouse
):
    dataset.rows[ACCOUNTS] = [(1, 101)]
    data_dir = dataset.write()
    poll_and_sync(spark, data_dir, warehouse.root, make_fake_service(item_limits=11))
    assert (warehouse.read(CONTRACTS).count(), warehouse.read(ITEMS).count()) == (1, 0)
    poll_and_sync(spark, data_dir, warehouse.root, make_fake_service())
    assert to_sorted_rows(warehouse.read(ITEMS).select("contract_id", "type_name")) == [
        (10, "Type 8")
    ]


def test_live_poll_requires_only_accounts_and_stored_contracts(spark, tmp_path):
    for table, rows in {ACCOUNTS: [(1, 101)], CONTRACTS: [{"contract_id": 10}]}.items():
        make_df(spark, table.schema, rows).write.parquet(
            table_path(str(tmp_path), table)
        )
    summary = poll_live_service(spark, str(tmp_path), service=make_fake_service())
    assert to_sorted_rows(summary.select("feed")) == [
        ("contracts",),
        ("names",),
        ("transactions",),
    ]


def test_live_poll_defaults_to_recorded_responses(spark, dataset):
    dataset.rows[SIGN_IN_RESPONSES] = [
        {"response_id": 1, "cycle": 1, "account_ord": 2, "status": 400}
    ]
    dataset.poll(account=2, transactions=[make_transaction(3)])
    dataset.respond("transactions", None, status=420)
    dataset.poll(
        transactions=[make_transaction(1), make_transaction(2, type_id=8)],
        contracts=[make_contract(10), make_contract(11, type="courier")],
        items={10: [make_item(100, type_id=9)], 11: [make_item(110)]},
        names=[name(7, "Ore")],
    )
    assert to_sorted_rows(
        poll_live_service(spark, dataset.write()).drop("cycle", "account_ord")
    ) == [
        ("contracts", 1, 1, 0, 2),
        ("items", 1, 1, 0, 1),
        ("names", 2, 2, 0, 2),
        ("transactions", 1, 0, 0, 0),
        ("transactions", 2, 1, 1, 2),
    ]


def test_failed_name_request_affects_only_its_own_ids(spark):
    type_ids = make_df(
        spark, "type_id bigint", [(key,) for key in [*range(2001), *range(50), None]]
    )
    names = look_up_names(make_fake_service(refused_id=1500), type_ids)
    first_name = F.min_by("type_name", "type_id")
    per_request = names.groupBy("request_no").agg(
        F.count("*"), F.count_if("resolved"), first_name
    )
    assert to_sorted_rows(per_request) == [
        (1, 1000, 1000, "Type 0"),
        (2, 1000, 0, "Unknown (1000)"),
        (3, 1, 1, "Type 2000"),
    ]


def test_new_landing_zone_resumes_after_last_synced_cycle(
    spark, dataset, warehouse, tmp_path
):
    warehouse.begin().commit([5], SYNCED_TABLES)
    polls = plan_next_polls(
        dataset.responses().accounts,
        LandingZone(spark, str(tmp_path / "landing")),
        warehouse,
    )
    assert to_sorted_rows(polls.select("cycle").distinct()) == [(6,)]


def test_scheduled_job_runs_again_after_failure(spark):
    runs = threading.Semaphore(0)

    def failing_job():
        runs.release()
        raise ConnectionError

    query = schedule_job(spark, failing_job, "100 milliseconds")
    try:
        assert runs.acquire(timeout=60) and runs.acquire(timeout=60)
    finally:
        query.stop()


def test_daily_job_decodes_each_paginated_feed_once(spark, dataset, monkeypatch):
    decoded_feeds = []

    def decode_spy(pages, schema):
        decoded_feeds.append(schema.feed)
        return decode(pages, schema)

    monkeypatch.setattr("tradeloom.feeds.delivery.decode", decode_spy)
    dataset.poll(transactions=[make_transaction(1)], contracts=[make_contract(10)])
    totals = poll_and_sync(spark, dataset.write())
    assert to_sorted_rows(totals.select("table_name", "key_checksum")) == [
        ("contracts", 10),
        ("market_transactions", 1),
    ]
    assert sorted(decoded_feeds) == ["contracts", "transactions"]


@pytest.mark.parametrize("broadcast_threshold", ["-1", "10m"])
def test_replay_shuffles_pages_once_and_deduplicates_responses(
    dataset, configure, broadcast_threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    dataset.respond("transactions", None, status=420)
    dataset.poll(transactions=[make_transaction(1)])
    dataset.rows[TRANSACTION_PAGES] *= 3
    responses = dataset.responses()
    pages = (
        ReplayedService(responses)
        .pages(responses.polls())
        .select("feed", "attempt", "status")
    )
    assert to_sorted_rows(pages) == [
        ("contracts", 1, 200),
        ("transactions", 1, 420),
        ("transactions", 2, 200),
    ]
    assert count_shuffles_after(pages, "FileScan") == 1
