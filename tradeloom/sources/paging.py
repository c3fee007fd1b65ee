"""Pagination and retry logic for a single account.

Each request depends on the previous reply, so pagination is sequential. Spark runs it for many
accounts in parallel. This module only decides which request to send next; table changes are
derived later from the landed rows.
"""

from collections.abc import Generator, Iterator
from datetime import datetime
from itertools import count
from typing import NamedTuple, Protocol

from tradeloom.schemas import DEFAULT_WAIT_SECONDS, FULL_PAGE_RECORDS, RATE_LIMITED


class Request(NamedTuple):
    feed: str
    character_id: int | None = None
    page_no: int | None = None
    from_id: int | None = None
    contract_id: int | None = None
    ids: tuple[int, ...] = ()


class Reply(NamedTuple):
    """A service response. ``status`` is None on a network error; ``records`` is None unless the response is valid."""

    status: int | None
    reset_seconds: int | None = None
    total_pages: int | None = None
    records: int | None = None
    min_id: int | None = None
    body: str | None = None
    received_at: datetime | None = None
    response_id: int | None = None


class Exchange(NamedTuple):
    request: Request
    reply: Reply
    attempt: int
    wait_seconds: int

    def columns(self) -> dict:
        retry_fields = {"attempt": self.attempt, "wait_seconds": self.wait_seconds}
        return {**self.request._asdict(), **self.reply._asdict(), **retry_fields}


class Connection(Protocol):
    """Transport interface for the service. Implementations never expose credentials."""

    def send(self, request: Request, attempt: int) -> Reply | None:
        """Send a request and return its reply, or None if attempts are exhausted."""

    def wait(self, seconds: int) -> None:
        """Back off after a rate limit."""


def send_with_retry(
    connection: Connection, request: Request
) -> Generator[Exchange, None, Reply | None]:
    """Send a request, retrying on rate limits. Yield each exchange and return the final reply if it is valid."""
    for attempt in count(1):
        reply = connection.send(request, attempt)
        if reply is None:
            return None
        if reply.status != RATE_LIMITED:
            yield Exchange(request, reply, attempt, 0)
            return None if reply.records is None else reply
        yield Exchange(request, reply, attempt, _wait_for_rate_limit(connection, reply))


def send_once(connection: Connection, request: Request) -> Iterator[Exchange]:
    """Send a request without retrying. A rate limit still delays subsequent requests."""
    if reply := connection.send(request, 1):
        yield Exchange(
            request,
            reply,
            1,
            (
                _wait_for_rate_limit(connection, reply)
                if reply.status == RATE_LIMITED
                else 0
            ),
        )


def _wait_for_rate_limit(connection: Connection, reply: Reply) -> int:
    seconds = (
        DEFAULT_WAIT_SECONDS if reply.reset_seconds is None else reply.reset_seconds
    )
    connection.wait(seconds)
    return seconds


def read_pages(connection: Connection, character_id: int) -> Iterator[Exchange]:
    """Read an account's transactions and, on success, its contracts. Only one page is held in memory at a time."""
    if (yield from _read_transactions(connection, character_id)):
        yield from _read_contracts(connection, character_id)


def _read_transactions(
    connection: Connection, character_id: int
) -> Generator[Exchange, None, bool]:
    cursor = None
    for page_no in count(1):
        page = yield from send_with_retry(
            connection, Request("transactions", character_id, page_no, cursor)
        )
        if page is None:
            return False
        if page.records < FULL_PAGE_RECORDS:
            return True
        if page.min_id is None or (cursor is not None and page.min_id >= cursor):
            return False
        cursor = page.min_id


def _read_contracts(connection: Connection, character_id: int) -> Iterator[Exchange]:
    for page_no in count(1):
        page = yield from send_with_retry(
            connection, Request("contracts", character_id, page_no)
        )
        if page is None or page.records == 0 or page_no >= (page.total_pages or 1):
            return
