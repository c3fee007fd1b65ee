"""Test the HTTP connection and pagination against a fake service, without network access."""

import io
import json
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs
from urllib.response import addinfourl

import pytest

from tests.builders import make_contract, make_full_page, make_transaction
from tradeloom.sources.http import (
    MAX_ATTEMPTS,
    Endpoints,
    HttpConnection,
    SharedBackoff,
)
from tradeloom.sources.paging import Request, send_with_retry, send_once, read_pages

# All URLs and credentials are fake test data.
ENDPOINTS = Endpoints("https://service.example/v1/", "https://sign-in.example/token")
CREDENTIALS = {
    "client_id": "made-up-id",
    "client_secret": "made-up-secret",
    "refresh_token": "made-up-refresh",
}
TOKEN_RESPONSE = {"access_token": "made-up-access", "expires_in": 1200}


class ScriptedService:
    """Fake HTTP transport and clock. Each reply is an exception or a (status, body[, headers]) tuple."""

    def __init__(self, *replies, sign_in=(200, TOKEN_RESPONSE)):
        self.replies = list(replies)
        self.sign_in = sign_in
        self.calls = []
        self.sign_ins = []
        self.times = []
        self.now = 0.0

    def connect(self, pause=0.0, **options):
        return HttpConnection(
            ENDPOINTS,
            pause,
            lambda character_id: CREDENTIALS,
            self.urlopen,
            clock=self,
            **options,
        )

    def time(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds

    def urlopen(self, request, timeout):
        if request.full_url == ENDPOINTS.token_url:
            self.sign_ins.append(parse_qs(request.data.decode()))
            return self._respond(request, *self.sign_in)
        self.calls.append(request)
        self.times.append(self.now)
        reply = self.replies.pop(0)
        if isinstance(reply, Exception):
            raise reply
        return self._respond(request, *reply)

    def paths(self):
        return [
            request.full_url.removeprefix(ENDPOINTS.service_url)
            for request in self.calls
        ]

    @staticmethod
    def _respond(request, status, body, headers=None):
        stream = io.BytesIO(
            (body if isinstance(body, str) else json.dumps(body)).encode()
        )
        if status >= 400:
            raise HTTPError(request.full_url, status, "refused", headers or {}, stream)
        return addinfourl(stream, headers or {}, request.full_url, status)


def test_paginates_by_cursor_then_page_number_with_throttling():
    service = ScriptedService(
        (200, make_full_page(500)),
        (200, [make_transaction(500)]),
        (200, [make_contract(1)], {"X-Max-Pages": "1", "X-Pages": "3"}),
        (200, [make_contract(2)], {"X-Pages": "2"}),
    )
    exchanges = list(read_pages(service.connect(pause=0.5), 101))
    assert service.paths() == [
        "characters/101/wallet/transactions/",
        "characters/101/wallet/transactions/?from_id=500",
        "characters/101/contracts/?page=1",
        "characters/101/contracts/?page=2",
    ]
    # The sign-in request uses the first throttle slot, at time 0.
    assert service.times == [0.5, 1, 1.5, 2]
    assert [form["refresh_token"] for form in service.sign_ins] == [["made-up-refresh"]]
    assert {request.get_header("Authorization") for request in service.calls} == {
        "Bearer made-up-access"
    }
    assert "made-up" not in repr(exchanges)


def test_backs_off_on_rate_limit_and_refreshes_expired_token():
    service = ScriptedService(
        (420, ""), (420, "", {ENDPOINTS.wait_header.lower(): "1500"}), (200, [])
    )
    exchanges = list(
        send_with_retry(service.connect(), Request("items", 101, contract_id=5))
    )
    assert [(exchange.attempt, exchange.wait_seconds) for exchange in exchanges] == [
        (1, 60),
        (2, 1500),
        (3, 0),
    ]
    assert service.times == [0, 60, 1560]
    assert set(service.paths()) == {"characters/101/contracts/5/items/"}
    assert len(service.sign_ins) == 2


@pytest.mark.parametrize(
    "replies",
    [
        [(500, "")],
        [URLError("no route")],
        [TimeoutError()],
        [(200, '[{"cut off')],
        [(200, "[NaN]")],
        [(200, {"error": "not a list"})],
        [(200, make_full_page(5)), (200, make_full_page(5))],
        [(200, [make_transaction(True)] * 2500)],
        [(420, "")] * MAX_ATTEMPTS,
    ],
    ids=[
        "status",
        "network",
        "timeout",
        "cut off",
        "not json",
        "no array",
        "stalled",
        "no id",
        "endless limit",
    ],
)
def test_failed_transaction_scan_is_recorded_and_stops_poll(replies):
    exchanges = list(read_pages(ScriptedService(*replies).connect(), 101))
    assert [exchange.request.feed for exchange in exchanges] == ["transactions"] * len(
        replies
    )


@pytest.mark.parametrize(
    "sign_in",
    [(400, {"error": "made-up-refresh is revoked"}), (200, {}), (200, "<html>")],
)
def test_rejected_sign_in_fails_poll_without_leaking_response(sign_in):
    service = ScriptedService(sign_in=sign_in)
    (exchange,) = read_pages(service.connect(), 101)
    assert (exchange.reply.status, exchange.reply.body, service.calls) == (
        401,
        None,
        [],
    )


def test_name_lookup_uses_unauthenticated_post():
    service = ScriptedService((200, []))
    service.connect().send(Request("names", ids=(7, 8)), attempt=1)
    (request,) = service.calls
    assert (request.get_method(), json.loads(request.data), service.sign_ins) == (
        "POST",
        [7, 8],
        [],
    )


@pytest.mark.parametrize(
    "sign_in_status, statuses",
    [(503, [503, 200]), (400, [401, 401])],
    ids=["outage", "refusal"],
)
def test_caches_sign_in_rejection_but_not_transient_failure(sign_in_status, statuses):
    service = ScriptedService((200, []), sign_in=(sign_in_status, ""))
    connection = service.connect()
    request = Request("items", 101, contract_id=5)
    first_reply = connection.send(request, 1)
    service.sign_in = (200, TOKEN_RESPONSE)
    assert [first_reply.status, connection.send(request, 1).status] == statuses


def test_name_lookup_rate_limit_pauses_all_connections(tmp_path):
    service = ScriptedService((420, "", {ENDPOINTS.wait_header: "50"}), (200, []))
    limited_conn, other_conn = (
        service.connect(shared_wait=SharedBackoff(f"file:{tmp_path}/waits"))
        for _ in range(2)
    )
    (exchange,) = send_once(limited_conn, Request("names", ids=(7,)))
    other_conn.send(Request("items", 101, contract_id=5), 1)
    assert (exchange.wait_seconds, service.times) == (50, [0, 50])


def test_max_attempts_is_configurable():
    service = ScriptedService(*[(420, "")] * 11, (200, []))
    *_, last_exchange = send_with_retry(
        service.connect(max_attempts=12), Request("items", 101, contract_id=5)
    )
    assert (last_exchange.attempt, last_exchange.reply.status) == (12, 200)
