"""Extract records from polled responses and deduplicate them into table rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tradeloom.feeds import scans
from tradeloom.feeds.names import with_poll_names
from tradeloom.feeds.records import decode, filter_valid_records
from tradeloom.feeds.responses import Responses
from tradeloom.operators.merge import keep_first, keep_last, reduce_per_key
from tradeloom.schemas import (
    ARRIVAL_ORDER,
    CONTRACT_RECORD,
    CONTRACTS,
    ITEM_RECORD,
    ITEMS,
    POLL_KEY,
    TRANSACTION_RECORD,
    TRANSACTIONS,
)
from tradeloom.session import computed_once

Materializer = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class FeedBatch:
    """The scans in a batch of responses, and the valid and invalid records of the complete scans.

    Everything is lazy by default. A job that reuses the scans or the records should pass a
    function that materialises them, to avoid parsing the response bodies again.
    """

    def __init__(
        self,
        responses: Responses,
        keep_scans: Materializer = _identity,
        keep_records: Materializer = _identity,
    ):
        self.responses = responses
        self._keep_scans = keep_scans
        self._keep_records = keep_records

    @computed_once
    def transaction_scans(self) -> DataFrame:
        classified_pages = scans.classify_transaction_pages(
            self.responses.transaction_pages
        )
        return self._keep_scans(
            scans.transaction_scans(classified_pages, self.responses.accounts)
        )

    @computed_once
    def contract_scans(self) -> DataFrame:
        classified_pages = scans.classify_contract_pages(self.responses.contract_pages)
        return self._keep_scans(
            scans.contract_scans(classified_pages, self.transaction_scans)
        )

    @computed_once
    def transaction_pages(self) -> DataFrame:
        return scans.get_complete_scan_pages(
            self.responses.transaction_pages, self.transaction_scans
        )

    @computed_once
    def contract_pages(self) -> DataFrame:
        return scans.get_complete_scan_pages(
            self.responses.contract_pages, self.contract_scans
        )

    @computed_once
    def transactions(self) -> DataFrame:
        records = decode(self.transaction_pages, TRANSACTION_RECORD)
        return self._keep_records(records.withColumnRenamed("is_buy", "is_buy_order"))

    @computed_once
    def contracts(self) -> DataFrame:
        return self._keep_records(decode(self.contract_pages, CONTRACT_RECORD))


def build_transaction_rows(
    records: DataFrame, name_responses: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid record of each transaction as a table row, with its type name and ``cycle``.

    With ``per=["cycle"]``, return one row for every cycle in which the transaction appears.
    """
    latest = keep_last(
        filter_valid_records(records).drop("response_id"),
        [*TRANSACTIONS.key, *per],
        ARRIVAL_ORDER,
    )
    return with_poll_names(latest, name_responses, TRANSACTION_RECORD.feed).select(
        *TRANSACTIONS.columns, "cycle"
    )


def build_contract_rows(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Merge each contract's valid records into a row: immutable columns from the first, mutable from the last."""
    key_cols = [*CONTRACTS.key, *per]
    return reduce_per_key(
        filter_valid_records(records),
        key_cols,
        ARRIVAL_ORDER,
        first=CONTRACTS.frozen,
        last=CONTRACTS.updates,
    )


def item_rows(records: DataFrame, name_responses: DataFrame) -> DataFrame:
    """Return each item's first valid record in contract listing order, with its type name and ``cycle``."""
    earliest = keep_first(
        filter_valid_records(records),
        ITEMS.key,
        [*POLL_KEY, "contract_page", "contract_pos", "pos"],
    )
    return with_poll_names(earliest, name_responses, ITEM_RECORD.feed).select(
        *ITEMS.columns, "cycle"
    )
