"""Test analytics jobs against reference SQL on random tables with nulls, ties, skewed keys and extreme values."""

import random
from datetime import datetime, timedelta

import pytest

from tests.builders import DatasetBuilder
from tests.compare import assert_same_rows, run_sql
from tradeloom.jobs import get_all_jobs
from tradeloom.plain_sql import load_sql
from tradeloom.schemas import CONTRACTS, ITEMS, NAME_DIRECTORY, TRANSACTIONS

JOBS = (
    "character_cash_flow",
    "contract_appraisal",
    "contract_item_integrity",
    "contract_outcomes",
    "courier_route_stats",
    "daily_type_prices",
    "frequent_item_bundles",
    "location_price_spreads",
    "open_contracts_daily",
    "price_outliers",
    "top_types_per_character",
    "trade_rollup",
)


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    rng = random.Random(7)
    days = [
        datetime(2024, 3, 10) + timedelta(offset) for offset in (-70, -30, -10, 0, 1)
    ]
    # Cover midnight, the last microsecond of the day, and a time in the 10 March DST gap.
    clock_times = [
        timedelta(0),
        timedelta(hours=2.5),
        timedelta(hours=3.25),
        timedelta(days=1, microseconds=-1),
    ]
    choices = {
        "bigint": [0, 101, 101, 101, 102, 103],
        "int": [-1, 0, 1, 1, 3, 2**31 - 1],
        "double": [-1.0, 0.0, 0.25, 0.5, 2.5, 2.5, 25.0, 4096.0],
        "boolean": [True, True, False],
        "string": ["x"],
        "timestamp_ntz": [day + time for day in days for time in clock_times],
        "type": [
            "courier",
            "courier",
            "auction",
            "item_exchange",
            "Auction",
            "unknown",
        ],
        "status": [
            "finished",
            "finished",
            "failed",
            "deleted",
            "outstanding",
            "Finished",
        ],
        "contract_id": range(-3, 90),
        "type_id": [7, 7, 7, *range(8, 15)],
    }
    dataset = DatasetBuilder(spark, tmp_path_factory.mktemp("odd"))
    for table in (TRANSACTIONS, CONTRACTS, ITEMS):
        for key in range(900):
            row = {
                name: rng.choice(choices.get(name, choices[dtype]))
                for name, dtype in table.types.items()
            }
            dataset.rows[table].append(
                {
                    **{name: row[name] for name in row if rng.random() > 0.08},
                    table.key[0]: key,
                }
            )
    dataset.rows[NAME_DIRECTORY] = [
        (7, "Ore", "inventory_type"),
        (8, None, "inventory_type"),
        (9, "Depot", "station"),
    ]
    return dataset.write()


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql_on_edge_cases(spark, odd_tables, job):
    expected = run_sql(load_sql(job), odd_tables)
    assert expected.num_rows > 0
    assert_same_rows(get_all_jobs()[job](spark, odd_tables), expected)
