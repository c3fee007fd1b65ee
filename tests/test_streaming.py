from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.builders import MISSING, make_arrow_table, make_contract, make_transaction
from tests.compare import to_sorted_rows
from tradeloom.schemas import CONTRACT_PAGES, TRANSACTION_PAGES, TRANSACTIONS, Table
from tradeloom.session import get_shuffle_partitions, build_stateful_session
from tradeloom.sinks.warehouse import Update
from tradeloom.sources.landing import LandingZone
from tradeloom.streaming.contracts import (
    STATUS_ALERT_STREAM,
    FIRST_SEEN_STREAM,
    FIRST_SEEN_CONTRACTS,
    STATUS_ALERTS,
)
from tradeloom.streaming.cycles import CycleStream, start_cycle_stream, replay_cycles
from tradeloom.streaming.health import RESPONSE_HEALTH, start_health_stream
from tradeloom.streaming.sessions import (
    read_current_sessions,
    start_session_stream,
    stream_trading_sessions,
)
from tradeloom.streaming.tables import OUT_OF_ORDER_SYNC_STREAM, VERSIONED_TRANSACTIONS
from tradeloom.streaming.turnover import TURNOVER_STREAM, hourly_turnover

PAGES = (TRANSACTION_PAGES, CONTRACT_PAGES)
SEEN = Table("seen", "cycle int")


def note_cycles(responses, update):
    update.append(SEEN, responses.transaction_pages)


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a runner that crashes a stream after its tables are committed but before it checkpoints."""
    original_commit = Update.commit

    def commit_and_crash(update, *args):
        original_commit(update, *args)
        raise OSError("lost power")

    def run(start_stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost power"
        ):
            patch.setattr(Update, "commit", commit_and_crash)
            start_stream().awaitTermination()

    return run


def test_cycle_is_processed_exactly_once_and_only_when_marked_ready(
    spark, dataset, warehouse, tmp_path, crash_after_commit
):
    for cycle in (1, 2, 3):
        dataset.poll(cycle)
    responses = dataset.responses()
    landing = LandingZone(spark, str(tmp_path / "landing"))
    landing.land_tables(responses, PAGES)

    def start_stream():
        return start_cycle_stream(
            CycleStream(note_cycles, PAGES, [SEEN]),
            landing,
            responses.accounts,
            warehouse,
        )

    landing.announce([1])
    crash_after_commit(start_stream)
    landing.announce([2])
    landing.announce([1])
    start_stream().awaitTermination()
    assert to_sorted_rows(warehouse.read(SEEN)) == [(1,), (2,)]


def test_upsert_keeps_latest_cycle_regardless_of_arrival_order(
    spark, dataset, warehouse
):
    dataset.poll(
        1,
        transactions=[make_transaction(1, quantity=1), make_transaction(2, quantity=1)],
    )
    dataset.poll(2, transactions=[make_transaction(1, quantity=2)])
    dataset.poll(3, transactions=[make_transaction(1, quantity=1)])
    replay_cycles(
        spark,
        dataset.write(),
        OUT_OF_ORDER_SYNC_STREAM,
        warehouse,
        lambda _: [[1], [3], [2, 1]],
    )
    transactions = warehouse.read(VERSIONED_TRANSACTIONS).select(
        "transaction_id", "quantity", "last_cycle"
    )
    assert to_sorted_rows(transactions) == [(1, 1, 3), (2, 1, 1)]


@pytest.mark.parametrize("batches", [[[1], [2]], [[1, 2]]], ids=["apart", "together"])
def test_contract_events_are_independent_of_batch_boundaries(
    spark, dataset, warehouse, batches
):
    invalid_contract = make_contract(2, issuer_id=MISSING)
    dataset.poll(
        1,
        contracts=[
            make_contract(1),
            make_contract(1, status="in_progress"),
            invalid_contract,
            make_contract(3, type="loan"),
        ],
    )
    dataset.poll(
        2,
        contracts=[
            make_contract(1, status=None),
            make_contract(1, status="Finished"),
            invalid_contract,
            make_contract(3),
        ],
    )
    dataset.poll(2, account=2, contracts=[make_contract(1)])

    def run_both_steps(responses, update):
        FIRST_SEEN_STREAM.step(responses, update)
        STATUS_ALERT_STREAM.step(responses, update)

    replay_cycles(
        spark,
        dataset.write(),
        CycleStream(run_both_steps, PAGES, STATUS_ALERT_STREAM.writes),
        warehouse,
        lambda _: batches,
    )
    first_seen = warehouse.read(FIRST_SEEN_CONTRACTS).select(
        "cycle", "contract_id", "is_valid"
    )
    assert to_sorted_rows(first_seen) == [(1, 1, True), (1, 2, False), (2, 2, False)]
    assert to_sorted_rows(warehouse.read(STATUS_ALERTS)) == [
        (1, 1, 1, 1, "outstanding", "in_progress"),
        (1, 2, 2, 1, "in_progress", "Finished"),
        (1, 3, 2, 2, "Finished", "outstanding"),
    ]


def test_correction_fully_retracts_trade_from_original_hour(spark, dataset, warehouse):
    early = "2024-03-10T02:30:00Z"
    late = "2024-03-10T05:59:59Z"
    mispriced_trade = make_transaction(2, date=early, unit_price=1e20)
    dataset.poll(
        1,
        transactions=[
            make_transaction(1, date=early),
            mispriced_trade,
            make_transaction(3),
        ],
    )
    dataset.poll(
        2,
        transactions=[
            make_transaction(2, date=late, is_buy=False),
            make_transaction(3, location_id=None),
        ],
    )
    replay_cycles(spark, dataset.write(), TURNOVER_STREAM, warehouse)
    assert to_sorted_rows(hourly_turnover(warehouse)) == [
        (datetime(2024, 3, 10, 2), 60, 1, 4, 10.0, 0.0),
        (datetime(2024, 3, 10, 5), 60, 1, 4, 0.0, 10.0),
    ]


def test_health_stream_deduplicates_responses_across_restarts(
    spark, dataset, warehouse, tmp_path
):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    timestamp = datetime(2024, 3, 10, 2, 5)
    for status in (420, None):
        dataset.respond("transactions", None, status=status, received_at=timestamp)
        landing.land_tables(dataset.responses(), [TRANSACTION_PAGES])
        start_health_stream(landing, warehouse).awaitTermination()
    assert to_sorted_rows(warehouse.read(RESPONSE_HEALTH)) == [
        ("transactions", window_start, 2, 0, 1, 1, 0, 60)
        for window_start in (timestamp - timedelta(minutes=5), timestamp)
    ]


def test_stateful_session_inherits_parent_config_without_mutating_it(spark, configure):
    configure(
        {
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.shuffle.partitions": "999",
        }
    )
    session = build_stateful_session(spark)
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert (get_shuffle_partitions(session), get_shuffle_partitions(spark)) == (
        spark.sparkContext.defaultParallelism,
        999,
    )


def test_late_trades_extend_and_merge_sessions(
    spark, warehouse, tmp_path, crash_after_commit
):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def at_minute(minute):
        return datetime(2024, 3, 10, 1) + timedelta(minutes=minute)

    def ingest_trades(*minutes):
        trade = {
            "character_id": 1,
            "unit_price": 1.0,
            "quantity": 1,
            "is_buy_order": True,
        }
        trades = make_arrow_table(
            TRANSACTIONS.schema,
            [{**trade, "date": at_minute(minute)} for minute in minutes],
        )
        pq.write_table(trades, input_dir / f"{minutes[0]}.parquet")
        return start_session_stream(
            spark.readStream.schema(TRANSACTIONS.schema).parquet(str(input_dir)),
            warehouse,
        )

    crash_after_commit(lambda: ingest_trades(20, 70, 200, 300, 900))
    ingest_trades(45, 45, 100, 190, 300).awaitTermination()
    expected = [(20, 70, 4), (100, 100, 1), (190, 200, 2), (300, 300, 2), (900, 900, 1)]
    assert to_sorted_rows(read_current_sessions(warehouse)) == [
        (1, at_minute(start), at_minute(end), n, n, 0) for start, end, n in expected
    ]


@pytest.mark.parametrize("part", ["buys", "others"])
def test_session_stream_recovers_from_partial_landing_write(
    spark, dataset, warehouse, monkeypatch, part
):
    timestamp = datetime(2024, 3, 1)
    trade = {"character_id": 1, "date": timestamp, "unit_price": 1.0, "quantity": 1}
    dataset.rows[TRANSACTIONS] = [
        {**trade, "transaction_id": key, "is_buy_order": key < 3} for key in range(5)
    ]
    data_dir = dataset.write()
    original_write = DataFrameWriter.parquet

    def crash_mid_write(writer, path):
        if not path.endswith(f"landing/{part}"):
            return original_write(writer, path)
        output_dir = Path(path.removeprefix("file:"))
        (output_dir / "_temporary").mkdir(parents=True)
        pq.write_table(
            make_arrow_table(
                TRANSACTIONS.schema, [{**trade, "is_buy_order": part == "buys"}]
            ),
            output_dir / "part-0",
        )
        raise OSError("lost power")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost power"):
        patch.setattr(DataFrameWriter, "parquet", crash_mid_write)
        stream_trading_sessions(spark, data_dir, warehouse.root)
    assert to_sorted_rows(stream_trading_sessions(spark, data_dir, warehouse.root)) == [
        (1, timestamp, timestamp, 5, 3, 2)
    ]
