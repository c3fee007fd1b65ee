"""Edge cases with hand-computed expected results, for jobs otherwise tested against their reference SQL."""

from datetime import date, datetime

from tests.builders import (
    MISSING,
    make_contract,
    make_full_page,
    make_item,
    name,
    make_transaction,
)
from tests.compare import to_sorted_rows
from tradeloom.analytics.bundles import frequent_item_bundles
from tradeloom.analytics.contracts import open_contracts_daily
from tradeloom.analytics.turnover import character_cash_flow, trade_rollup
from tradeloom.monitoring.conflicts import cross_account_conflicts
from tradeloom.monitoring.contracts import (
    ignored_contract_changes,
    vanished_open_contracts,
)
from tradeloom.monitoring.cursors import page_cursors
from tradeloom.monitoring.names import lookup_coverage
from tradeloom.monitoring.records import late_transactions, unparsed_dates
from tradeloom.monitoring.responses import feed_field_profile
from tradeloom.plans.history import contract_lifecycle_history
from tradeloom.schemas import ACCOUNTS, CONTRACTS, ITEMS, TRANSACTIONS


def test_transaction_is_late_only_if_missed_by_strictly_later_complete_poll(
    spark, dataset
):
    dataset.respond("transactions", [], cycle=1, received_at=datetime(2024, 3, 1, 12))
    dataset.respond("transactions", None, cycle=2, status=500)
    page = [
        make_transaction(1, date="2024-03-01T11:59:59Z"),
        make_transaction(2, date="2024-03-01T12:00:00Z"),
    ]
    dataset.respond(
        "transactions",
        page,
        cycle=3,
        received_at=datetime(2024, 3, 1, 13, 0, 0, 900_000),
    )
    assert to_sorted_rows(late_transactions(spark, dataset.write())) == [
        (1, 3, 1, datetime(2024, 3, 1, 11, 59, 59), 1, 3601)
    ]


def test_contract_with_invalid_record_is_not_reported_as_vanished(spark, dataset):
    dataset.poll(
        1,
        contracts=[
            make_contract(1),
            make_contract(2),
            make_contract(3, status="Outstanding"),
        ],
    )
    dataset.poll(2, contracts=[make_contract(1, issuer_id=MISSING)])
    dataset.respond("transactions", None, cycle=3, status=500)
    assert to_sorted_rows(vanished_open_contracts(spark, dataset.write())) == [
        (2, 101, "outstanding", None, 2, 1)
    ]


def test_null_field_differs_from_default_but_missing_field_does_not(spark, dataset):
    dataset.poll(1, contracts=[make_contract(1, price=0, title="a")])
    dataset.poll(
        2,
        contracts=[
            make_contract(1, price=None, title="a"),
            make_contract(1, title="a ", status="finished"),
        ],
    )
    expected = [(1, "price", 1, 2, False), (1, "title", 1, 2, True)]
    assert to_sorted_rows(ignored_contract_changes(spark, dataset.write())) == expected


def test_accounts_of_same_character_do_not_conflict(spark, dataset):
    dataset.rows.update(
        {ACCOUNTS: [(1, 101), (2, 101), (3, 103)], CONTRACTS: [{"contract_id": 5}]}
    )
    dataset.poll(
        account=1,
        transactions=[make_transaction(1), make_transaction(2)],
        contracts=[make_contract(5)],
    )
    dataset.poll(account=2, transactions=[make_transaction(1), make_transaction(2)])
    dataset.poll(
        account=3,
        transactions=[make_transaction(2, is_buy=False)],
        contracts=[make_contract(5)],
    )
    expected = [
        ("contracts", 5, 2, 2, None, None),
        ("transactions", 2, 2, 3, 103, True),
    ]
    assert to_sorted_rows(cross_account_conflicts(spark, dataset.write())) == expected


def test_reverting_to_previous_state_creates_new_version(spark, dataset):
    dataset.rows[CONTRACTS] = [{"contract_id": 1, "status": "outstanding"}]
    for cycle, acceptor in enumerate([None, 0, None], 1):
        dataset.poll(
            cycle,
            contracts=[
                make_contract(1, status="passing"),
                make_contract(1, acceptor_id=acceptor),
            ],
        )
    assert to_sorted_rows(contract_lifecycle_history(spark, dataset.write())) == [
        (1, 1, "outstanding", None, None, None, None, 2, False),
        (1, 2, "outstanding", 0, None, None, 2, 3, False),
        (1, 3, "outstanding", None, None, None, 3, None, True),
    ]


def test_field_profile_is_case_sensitive_and_covers_every_cycle(spark, dataset):
    dataset.respond("items", [{"size": None}, {"size": "null"}], cycle=1)
    dataset.respond("items", [{"Size": ""}], cycle=2)
    dataset.respond("items", [make_item(1)], cycle=3, status=500)
    assert to_sorted_rows(feed_field_profile(spark, dataset.write())) == [
        ("items", 1, "Size", 2, 2, 0, 0),
        ("items", 1, "size", 2, 0, 1, 1),
        ("items", 2, "Size", 1, 0, 0, 1),
        ("items", 2, "size", 1, 1, 0, 0),
    ]


def test_lookup_coverage_counts_null_names_and_ignores_item_lookups(spark, dataset):
    records = [
        make_transaction(1),
        make_transaction(2, type_id=8),
        make_transaction(None, type_id=9),
        make_transaction(3, type_id=None),
    ]
    dataset.poll(transactions=records, names=[name(7, None), name(99, "Not asked for")])
    dataset.respond("names", [name(8, "Ore")], asked_for="items")
    assert to_sorted_rows(lookup_coverage(spark, dataset.write())) == [
        (1, 1, 3, 1, 1 / 3, 2)
    ]


def test_empty_date_is_reported_only_for_required_fields(spark, dataset):
    dataset.poll(
        transactions=[
            make_transaction(1, date="2024-3-1t1:2:3z"),
            make_transaction(2, date="2023-02-29T00:00:00Z"),
        ],
        contracts=[make_contract(5, date_issued="", date_expired="", date_accepted=17)],
    )
    assert to_sorted_rows(unparsed_dates(spark, dataset.write())) == [
        ("contracts", 2, 0, "date_accepted", 5, "17"),
        ("contracts", 2, 0, "date_issued", 5, ""),
        ("transactions", 1, 1, "date", 2, "2023-02-29T00:00:00Z"),
    ]


def test_page_ids_compare_numerically_and_cursor_id_counts_as_overlap(spark, dataset):
    dataset.respond("transactions", make_full_page(10))
    dataset.respond(
        "transactions",
        [make_transaction("10"), make_transaction("9"), make_transaction(2.5)],
        page_no=2,
        from_id=10,
    )
    expected = [(1, 1, 1, None, 2500, 10, 10, 10, 0), (1, 1, 2, 10, 3, 9, 10, None, 1)]
    assert to_sorted_rows(page_cursors(spark, dataset.write())) == expected


def test_self_accepted_contract_counts_as_inflow_and_outflow(spark, dataset):
    trade = {
        "character_id": 101,
        "date": datetime(2024, 3, 1, 23, 59),
        "unit_price": 2.0,
        "quantity": 3,
    }
    contract = {
        "issuer_id": 101,
        "acceptor_id": 101,
        "date_completed": datetime(2024, 3, 2),
        "price": 10.0,
        "reward": -1.0,
    }
    dataset.rows[TRANSACTIONS] = [
        {**trade, "transaction_id": 1, "is_buy_order": True},
        {**trade, "transaction_id": 2},
    ]
    dataset.rows[CONTRACTS] = [
        {**contract, "contract_id": 1, "status": "finished"},
        {**contract, "contract_id": 2},
    ]
    expected = [
        (101, date(2024, 3, 1), 0, 6, 0, 6, -6),
        (101, date(2024, 3, 2), 10, 10, 10, 16, -6),
    ]
    assert to_sorted_rows(character_cash_flow(spark, dataset.write())) == expected


def test_open_contracts_at_midnight_include_start_and_exclude_end(spark, dataset):
    contract = {"character_id": 1, "date_issued": datetime(2024, 3, 1)}
    dataset.rows[CONTRACTS] = [
        {
            **contract,
            "contract_id": 1,
            "date_expired": datetime(2024, 3, 3),
            "price": 5.0,
        },
        {
            **contract,
            "contract_id": 2,
            "date_issued": datetime(2024, 3, 1, 0, 0, 1),
            "reward": 2.0,
        },
        {
            **contract,
            "contract_id": 3,
            "date_issued": datetime(2024, 3, 3),
            "status": "deleted",
        },
    ]
    expected = [
        (1, date(2024, 3, 1), 1, 5, 0),
        (1, date(2024, 3, 2), 2, 5, 2),
        (1, date(2024, 3, 3), 1, 0, 2),
    ]
    assert to_sorted_rows(open_contracts_daily(spark, dataset.write())) == expected


def test_rollup_level_distinguishes_null_group_from_subtotal(spark, dataset):
    sale = {"unit_price": 2.0, "quantity": 1, "is_buy_order": False}
    dataset.rows[TRANSACTIONS] = [
        {**sale, "transaction_id": 1},
        {**sale, "transaction_id": 2, "type_id": 7, "character_id": 1},
        {**sale, "transaction_id": 3, "unit_price": 0.0},
    ]
    assert to_sorted_rows(trade_rollup(spark, dataset.write())) == [
        *(
            (level, None, None, None, 2, 0, 4, 1)
            for level in ("location", "month", "total")
        ),
        ("type", None, None, 7, 1, 0, 2, 1),
        ("type", None, None, None, 1, 0, 2, 0),
    ]


def test_bundle_requires_five_baskets_regardless_of_duplicate_items(spark, dataset):
    baskets = [[10, 9, 9]] * 5 + [[3, 3, 4, 4]] * 4 + [[9]]
    basket_items = [
        (contract_id, type_id)
        for contract_id, type_ids in enumerate(baskets)
        for type_id in type_ids
    ]
    dataset.rows[ITEMS] = [
        {
            "record_id": record_id,
            "contract_id": contract_id,
            "type_id": type_id,
            "is_included": True,
        }
        for record_id, (contract_id, type_id) in enumerate(basket_items)
    ]
    ((*bundle, lift),) = to_sorted_rows(frequent_item_bundles(spark, dataset.write()))
    assert (*bundle, round(lift, 6)) == ("9,10", 2, 5, 0.5, 1.666667)
