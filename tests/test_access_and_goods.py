"""Test sign-in outcomes, rate limit pauses and goods balances against hand-computed results."""

from datetime import datetime, timedelta

from tests.compare import to_sorted_rows
from tradeloom.analytics.goods import goods_balance
from tradeloom.monitoring.access import rate_limit_pauses, sign_in_outcomes
from tradeloom.schemas import (
    ACCOUNTS,
    CONTRACTS,
    ITEMS,
    SIGN_IN_RESPONSES,
    TRANSACTIONS,
)


def at(offset_seconds: int) -> datetime:
    return datetime(2024, 3, 10, 1, 59) + timedelta(
        seconds=offset_seconds, microseconds=5
    )


def test_adjacent_waits_merge_into_one_pause_with_exclusive_bounds(spark, dataset):
    dataset.respond("transactions", None, status=420, received_at=at(0))
    dataset.respond(
        "items", None, account=2, status=420, reset_seconds=10, received_at=at(60)
    )
    dataset.respond("names", None, status=420, received_at=at(70))
    dataset.respond("contracts", None, status=420, reset_seconds=0, received_at=at(80))
    dataset.respond("contracts", None, status=420, reset_seconds=1, received_at=at(90))
    assert to_sorted_rows(rate_limit_pauses(spark, dataset.write())) == [
        (at(0), at(70), 2, 2, 1),
        (at(90), at(91), 1, 1, 0),
    ]


def test_sign_in_uses_first_response_and_token_is_invalid_at_expiry(spark, dataset):
    granted = (1, 1, 1, at(0), 200, True, 90, None)
    rate_limited = [
        (2, 1, 2, at(0), 420, True, 90, "slow down"),
        (3, 1, 2, at(1), 200, True, 90, None),
    ]
    dataset.rows.update(
        {
            ACCOUNTS: [(1, 101), (2, 102), (3, 103)],
            SIGN_IN_RESPONSES: [granted, granted, *rate_limited],
        }
    )
    for feed, offset_seconds in [
        ("transactions", 89),
        ("contracts", 90),
        ("names", 91),
    ]:
        dataset.respond(feed, [], received_at=at(offset_seconds))
    assert to_sorted_rows(sign_in_outcomes(spark, dataset.write())) == [
        (1, 1, 101, "granted", 200, None, 0, at(90), 1),
        (1, 2, 102, "rate_limited", 420, "slow down", 1, None, 0),
        (1, 3, 103, "no_response", None, None, 0, None, 0),
    ]


def test_simultaneous_inflow_and_outflow_require_no_opening_stock(spark, dataset):
    sale = {"character_id": 101, "type_id": 7, "is_buy_order": False}
    dataset.rows[TRANSACTIONS] = [
        {**sale, "transaction_id": 1, "date": at(0), "quantity": 2},
        {**sale, "transaction_id": 2, "date": at(5), "quantity": 10},
    ]
    dataset.rows[CONTRACTS] = [
        {
            "contract_id": 1,
            "issuer_id": 101,
            "status": "finished",
            "date_completed": at(5),
        }
    ]
    dataset.rows[ITEMS] = [
        {
            "record_id": 1,
            "contract_id": 1,
            "type_id": 7,
            "quantity": 11,
            "is_included": False,
        }
    ]
    assert to_sorted_rows(goods_balance(spark, dataset.write())) == [
        (101, 7, 0, 12, 11, 0, -1, 2)
    ]
