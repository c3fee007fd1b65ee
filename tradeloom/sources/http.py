"""HTTPS client for the service, with OAuth authentication and request throttling."""

import json
import math
import os
import re
import time
import urllib.request
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode

from pyarrow import fs

from tradeloom.schemas import (
    BAD_REQUEST,
    OK,
    RATE_LIMITED,
    SERVER_ERROR,
    TOO_MANY_REQUESTS,
    UNAUTHORIZED,
)
from tradeloom.sources.paging import Reply, Request

TIMEOUT_SECONDS = 30
MAX_ATTEMPTS = 10

# Default access token TTL if the token response omits it, and how long before expiry to refresh.
_TOKEN_TTL_SECONDS = 600
_TOKEN_REFRESH_MARGIN_SECONDS = 60

_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,100}")

# URL path template for each feed.
_PATHS = {
    "transactions": "characters/{character_id}/wallet/transactions/",
    "contracts": "characters/{character_id}/contracts/?page={page_no}",
    "items": "characters/{character_id}/contracts/{contract_id}/items/",
    "names": "universe/names/",
}


class Endpoints(NamedTuple):
    """Service URLs and the response headers that carry the page count and the backoff in seconds."""

    service_url: str
    token_url: str
    pages_header: str = "X-Pages"
    wait_header: str = "X-ESI-Error-Limit-Reset"


class SharedBackoff:
    """Rate-limit backoff deadline for all tasks, stored as the names of empty marker files in a shared directory."""

    def __init__(self, marker_dir: str):
        self._system, self._folder = fs.FileSystem.from_uri(
            re.sub("^s3a:", "s3:", marker_dir)
        )

    def extend(self, deadline: float) -> None:
        self._system.create_dir(self._folder)
        self._system.open_output_stream(f"{self._folder}/{math.ceil(deadline)}").close()

    def until(self) -> int:
        markers = self._system.get_file_info(
            fs.FileSelector(self._folder, allow_not_found=True)
        )
        return max((int(marker.base_name) for marker in markers), default=0)


def environment_credentials(character_id: int) -> Mapping[str, str]:
    """Read a character's credentials from the executor's environment so that they never pass through Spark."""
    if not {"TRADELOOM_CLIENT_ID", "TRADELOOM_CLIENT_SECRET"} <= os.environ.keys():
        raise RuntimeError(
            "set TRADELOOM_CLIENT_ID and TRADELOOM_CLIENT_SECRET in the executors' environment"
        )
    return {
        "client_id": os.environ["TRADELOOM_CLIENT_ID"],
        "client_secret": os.environ["TRADELOOM_CLIENT_SECRET"],
        "refresh_token": os.environ.get(f"TRADELOOM_REFRESH_TOKEN_{character_id}", ""),
    }


class HttpConnection:
    """HTTP connection that returns failures as replies, so an error for one account never fails the task.

    Requests, including token requests, are sent at least ``pause`` seconds apart. A rate-limited request
    is tried up to ``max_attempts`` times; after that, its data is requested again in the next cycle.
    """

    def __init__(
        self,
        endpoints: Endpoints,
        pause: float,
        credentials_provider: Callable[
            [int], Mapping[str, str]
        ] = environment_credentials,
        urlopen: Callable = urllib.request.urlopen,
        clock=time,
        shared_wait: SharedBackoff | None = None,
        max_attempts: int = MAX_ATTEMPTS,
    ):
        self._endpoints = endpoints
        self._pause = pause
        self._credentials = credentials_provider
        self._urlopen = urlopen
        self._clock = clock
        self._shared_wait = shared_wait
        self._max_attempts = max_attempts
        self._not_before = clock.time()
        self._signed_in = None
        self._token = None
        self._renew_at = 0.0

    def send(self, request: Request, attempt: int) -> Reply | None:
        if attempt > self._max_attempts:
            return None
        self._await_turn()
        try:
            reply = self._exchange(request)
        except (OSError, HTTPException):
            reply = Reply(status=None)
        return reply._replace(received_at=datetime.now(UTC).replace(tzinfo=None))

    def wait(self, seconds: int) -> None:
        self._not_before = max(self._not_before, self._clock.time() + seconds)
        if self._shared_wait:
            self._shared_wait.extend(self._not_before)

    def _exchange(self, request: Request) -> Reply:
        cursor_query = "" if request.from_id is None else f"?from_id={request.from_id}"
        url = f"{self._endpoints.service_url.rstrip('/')}/{_PATHS[request.feed].format(**request._asdict())}{cursor_query}"
        http_request = urllib.request.Request(
            url, headers={"Accept": "application/json"}
        )
        if request.feed == "names":
            http_request.data = json.dumps(request.ids).encode()
            http_request.add_header("Content-Type", "application/json")
        elif auth_error := self._sign_in(request.character_id):
            return auth_error
        else:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {self._token}"
            )

        reply = self._send_in_turn(http_request)
        record_count, min_id = (
            _summarise_page(reply.body) if reply.status == OK else (None, None)
        )
        return reply._replace(records=record_count, min_id=min_id)

    def _sign_in(self, character_id: int) -> Reply | None:
        """Ensure a valid access token, or return an error reply that omits the token response body.

        Server errors and rate limits keep their status and are not cached. Rejections become 401 and are cached.
        """
        if character_id != self._signed_in or self._clock.time() >= self._renew_at:
            form = urlencode(
                {"grant_type": "refresh_token", **self._credentials(character_id)}
            ).encode()
            reply = self._send_in_turn(
                urllib.request.Request(self._endpoints.token_url, form)
            )
            if (
                reply.status in (RATE_LIMITED, TOO_MANY_REQUESTS)
                or reply.status >= SERVER_ERROR
            ):
                return Reply(reply.status, reply.reset_seconds)
            token_data = _parse_json(reply.body) if reply.status < BAD_REQUEST else None
            token_data = token_data if isinstance(token_data, dict) else {}
            ttl_seconds = (
                _parse_int(token_data.get("expires_in"), bits=32) or _TOKEN_TTL_SECONDS
            )
            self._signed_in, self._token = character_id, token_data.get("access_token")
            self._renew_at = (
                self._clock.time() + ttl_seconds - _TOKEN_REFRESH_MARGIN_SECONDS
            )
        return None if self._token else Reply(UNAUTHORIZED)

    def _await_turn(self) -> None:
        """Sleep until throttling and all rate limits allow a request. Other tasks may extend the backoff meanwhile."""
        self._clock.sleep(max(self._not_before - self._clock.time(), 0))
        while (
            self._shared_wait
            and (seconds := self._shared_wait.until() - self._clock.time()) > 0
        ):
            self._clock.sleep(seconds)

    def _send_in_turn(self, http_request: urllib.request.Request) -> Reply:
        self._await_turn()
        self._not_before = self._clock.time() + self._pause
        status, headers, body = self._fetch(http_request)
        header_values = (
            _get_int_header(headers, name)
            for name in (self._endpoints.wait_header, self._endpoints.pages_header)
        )
        return Reply(status, *header_values, body=body)

    def _fetch(
        self, http_request: urllib.request.Request
    ) -> tuple[int, Mapping[str, str], str]:
        try:
            response = self._urlopen(http_request, timeout=TIMEOUT_SECONDS)
        except HTTPError as error:
            response = error
        with response:
            return (
                response.status,
                response.headers,
                response.read().decode(errors="replace"),
            )


def _parse_json(body: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None


def _summarise_page(body: str) -> tuple[int | None, int | None]:
    """Return the record count and minimum transaction id of a response body, for pagination."""
    records = _parse_json(body)
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return None, None
    ids = (_parse_int(record.get("transaction_id"), bits=64) for record in records)
    return len(records), min(
        (value for value in ids if value is not None), default=None
    )


def _get_int_header(headers: Mapping[str, str], header_name: str) -> int | None:
    return _parse_int(
        next(
            (
                value
                for name, value in headers.items()
                if name.lower() == header_name.lower()
            ),
            None,
        ),
        bits=32,
    )


def _parse_int(value: object, bits: int) -> int | None:
    if isinstance(value, str) and _INTEGER_PATTERN.fullmatch(value):
        value = int(value)
    return (
        value
        if type(value) is int and -(1 << bits - 1) <= value < 1 << bits - 1
        else None
    )
