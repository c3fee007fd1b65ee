import pytest

from tests.builders import make_contract, make_full_page, make_transaction
from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tradeloom.feeds.delivery import FeedBatch
from tradeloom.monitoring.cursors import validate_cursor_chains
from tradeloom.monitoring.polls import find_failure_streaks, compute_poll_outcomes
from tradeloom.plain_sql import load_sql
from tradeloom.plans.polling import poll_recorded_service
from tradeloom.schemas import TRANSACTION_PAGES


@pytest.fixture
def troubled(dataset):
    """Build one polling cycle with a different failure mode or edge case for each account."""
    respond = dataset.respond
    # A rate limit, a duplicate, a second response and a page past the end are all tolerated.
    respond("transactions", None, status=420)
    dataset.rows[TRANSACTION_PAGES].append(respond("transactions", make_full_page(50)))
    respond("transactions", None, status=500)
    respond("transactions", [make_transaction(49)], page_no=2)
    respond("transactions", [make_transaction(48)], page_no=3)
    respond("transactions", make_full_page(1), page_no=0)
    respond("contracts", [make_contract(1)], total_pages=5)
    respond("contracts", [make_contract(2)], page_no=2, total_pages=2)
    respond("contracts", [make_contract(3)], page_no=3, total_pages=3)
    # The cursor does not advance.
    respond("transactions", make_full_page(50), account=2)
    respond("transactions", make_full_page(50), account=2, page_no=2)
    # A full page has no ID to use as the next cursor.
    respond("transactions", [{}] * 2500, account=3)
    # A transaction page is missing, so the valid contracts are discarded too.
    respond("transactions", make_full_page(50), account=4)
    respond("transactions", [], account=4, page_no=3)
    respond("contracts", [make_contract(4)], account=4)
    # The rate limit never resets.
    respond("transactions", None, account=5, status=420, reset_seconds=0)
    # No contract pages were received.
    respond("transactions", [make_transaction(6)], account=6)
    # An empty page ends contract pagination early.
    respond("transactions", [], account=7)
    respond("contracts", [make_contract(7)], account=7, total_pages=3)
    respond("contracts", [], account=7, page_no=2, total_pages=3)
    # A network error counts as the final response, so later responses are ignored.
    respond("transactions", None, account=8, status=None)
    respond("transactions", [make_transaction(8)], account=8)
    # Account 9 has no responses, and account 99 is no longer in the accounts table.
    dataset.poll(account=99, transactions=[make_transaction(99)])
    return dataset


def test_poll_outcomes(troubled):
    assert to_sorted_rows(
        compute_poll_outcomes(troubled.responses()).drop("cycle", "character_id")
    ) == [
        (1, "ok", None, 2, 2501, 2, 2),
        (2, "transactions_stalled", 2, 0, 0, 0, 0),
        (3, "transactions_stalled", 1, 0, 0, 0, 0),
        (4, "transactions_failed", 2, 0, 0, 0, 0),
        (5, "transactions_failed", 1, 0, 0, 0, 0),
        (6, "contracts_failed", 1, 1, 1, 0, 0),
        (7, "ok", None, 1, 0, 2, 1),
        (8, "transactions_failed", 1, 0, 0, 0, 0),
        (9, "not_polled", None, 0, 0, 0, 0),
    ]


def test_feed_batch_includes_only_complete_scans(troubled):
    batch = FeedBatch(troubled.responses())
    assert to_sorted_rows(batch.transactions.select("transaction_id").dropna()) == [
        (6,),
        (49,),
        (50,),
    ]
    assert to_sorted_rows(batch.contracts.select("contract_id")) == [(1,), (2,), (7,)]


def test_poller_requests_exactly_the_reachable_pages(spark, troubled):
    data_dir = troubled.write()
    assert_same_rows(
        poll_recorded_service(spark, data_dir),
        run_sql(load_sql("poll_recorded_service"), data_dir),
    )


def test_failure_streaks_span_gaps_in_cycle_numbers(dataset):
    for cycle in (1, 4, 5, 9):
        dataset.poll(cycle, account=1)
    dataset.poll(5, account=2)
    streaks = find_failure_streaks(dataset.responses()).where("account_ord <= 2")
    assert to_sorted_rows(streaks) == [
        (2, 102, 1, 4, 2, False),
        (2, 102, 9, 9, 1, True),
    ]


def test_validates_cursor_chains_of_any_length(dataset):
    cursors = [None, *range(1000, 980, -1)]
    for cursor, min_id in zip(cursors, cursors[1:]):
        dataset.respond("transactions", make_full_page(min_id), from_id=cursor)
    dataset.respond(
        "transactions", [make_transaction(981), make_transaction(3)], from_id=981
    )
    dataset.respond("transactions", make_full_page(990), from_id=5000)
    dataset.respond("transactions", make_full_page(70), account=2)
    dataset.respond("transactions", make_full_page(70), account=3)
    dataset.respond("transactions", make_full_page(70), account=3, from_id=70)
    dataset.respond("transactions", [], account=4, from_id=70)
    assert to_sorted_rows(
        validate_cursor_chains(dataset.responses().transaction_pages).drop("cycle")
    ) == [
        (1, "complete", 21, 981, 50_002, 21),
        (2, "failed", 2, 70, 0, 0),
        (3, "stalled", 2, 70, 0, 0),
        (4, "failed", 1, None, 0, 0),
    ]
