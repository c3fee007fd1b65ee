"""Builders for small test tables and recorded API responses. All values are synthetic."""

import json
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tradeloom.feeds.responses import Responses
from tradeloom.schemas import (
    ACCOUNTS,
    CONTRACT_REVIEWS,
    LEGACY_TRANSACTIONS,
    NAME_DIRECTORY,
    RESPONSE_TABLES,
    SIGN_IN_RESPONSES,
    SYNCED_TABLES,
    Table,
)
from tradeloom.sources.dataset import read_responses, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

MISSING = object()


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dicts where missing keys become null."""
    types = Table("", schema).types
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()})
    )


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_transaction(transaction_id, **overrides) -> dict:
    record = {
        "transaction_id": transaction_id,
        "date": "2024-03-01T12:00:00Z",
        "type_id": 7,
        "unit_price": 2.5,
        "quantity": 4,
        "client_id": 900,
        "location_id": 60,
        "is_buy": True,
    }
    return _apply_overrides(record, overrides)


def make_contract(contract_id, **overrides) -> dict:
    record = {
        "contract_id": contract_id,
        "issuer_id": 900,
        "issuer_corporation_id": 80,
        "date_issued": "2024-03-01T12:00:00Z",
        "type": "item_exchange",
        "status": "outstanding",
    }
    return _apply_overrides(record, overrides)


def make_item(record_id, **overrides) -> dict:
    return _apply_overrides({"record_id": record_id, "type_id": 7}, overrides)


def name(type_id, text, **overrides) -> dict:
    return _apply_overrides(
        {"id": type_id, "name": text, "category": "inventory_type"}, overrides
    )


def make_full_page(min_id: int) -> list[dict]:
    """Build a page of 2,500 records in which only the last has an id."""
    return [{}] * 2499 + [make_transaction(min_id)]


def _apply_overrides(record: dict, overrides: dict) -> dict:
    return {
        key: value
        for key, value in {**record, **overrides}.items()
        if value is not MISSING
    }


class DatasetBuilder:
    """Collects rows and writes them as a dataset. Account n polls character 100 + n."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self._spark = spark
        self._folder = base_dir
        self._response_ids = count(1)
        self.rows = defaultdict(
            list, {ACCOUNTS: [(account, 100 + account) for account in range(1, 10)]}
        )

    def respond(
        self,
        feed: str,
        body,
        cycle: int = 1,
        account: int = 1,
        status: int | None = 200,
        **columns
    ) -> dict:
        response_id = next(self._response_ids)
        response = {
            "response_id": response_id,
            "cycle": cycle,
            "account_ord": account,
            "page_no": 1,
            "received_at": datetime(2024, 3, 20)
            + timedelta(days=cycle, seconds=response_id),
            "status": status,
            "body": json.dumps(body) if isinstance(body, list) else body,
            "feed": columns.pop("asked_for", "transactions"),
            **columns,
        }
        self.rows[RESPONSE_TABLES[feed]].append(response)
        return response

    def poll(
        self,
        cycle: int = 1,
        account: int = 1,
        transactions=(),
        contracts=(),
        items=None,
        names=None,
    ) -> None:
        """Record a successful poll with one page per feed. ``items`` maps contract ids to their records."""
        self.respond("transactions", list(transactions), cycle, account)
        self.respond("contracts", list(contracts), cycle, account)
        for contract_id, records in (items or {}).items():
            self.respond("items", records, cycle, account, contract_id=contract_id)
        for feed in ("transactions", "items") if names else ():
            self.respond("names", names, cycle, account, asked_for=feed)

    def write(self) -> str:
        data_dir = tempfile.mkdtemp(dir=self._folder)
        responses = (SIGN_IN_RESPONSES, *RESPONSE_TABLES.values())
        for table in (
            ACCOUNTS,
            NAME_DIRECTORY,
            CONTRACT_REVIEWS,
            LEGACY_TRANSACTIONS,
            *SYNCED_TABLES,
            *responses,
        ):
            pq.write_table(
                make_arrow_table(table.schema, self.rows[table]),
                table_path(data_dir, table),
            )
        return data_dir

    def responses(self) -> Responses:
        return read_responses(self._spark, self.write())
