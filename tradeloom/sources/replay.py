"""Run the live poller against recorded responses instead of the network.

Authentication, throttling, pagination and retries run as they do against the live service. Only the
transport is replaced: each request receives its recorded responses in order, and waits are simulated.
"""

import json
import sys
import urllib.request
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.feeds.responses import Responses
from tradeloom.feeds.sign_ins import sign_ins
from tradeloom.operators.joins import lookup_join, union_by_name
from tradeloom.schemas import OK, POLL_KEY, SIGN_IN_RESPONSES
from tradeloom.sources.http import Endpoints, HttpConnection
from tradeloom.sources.live import MAX_WORKERS, Connector, LiveService
from tradeloom.sources.paging import Connection, Reply, Request
from tradeloom.sources.recorded import PAGED_FEEDS, RecordedConnection

_ENDPOINTS = Endpoints("recording:service", "recording:sign-in")
_SUCCESSFUL_SIGN_IN = {"status": OK, "has_token": True, "expires_in": None}
_SORT_COLUMNS = ("feed_no", "page_no", "response_id")
_REPLY_COLUMNS = (
    *_SORT_COLUMNS,
    "status",
    "reset_seconds",
    "total_pages",
    "received_at",
    "body",
)


class _SimulatedClock:
    now = 0.0

    def time(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds


class ReplayedConnection(HttpConnection):
    """Connection that replays a poll's recording. If no sign-in was recorded, it is assumed to have succeeded."""

    def __init__(self, pause: float, recording: Iterator[dict], sign_in: dict | None):
        super().__init__(
            _ENDPOINTS,
            pause,
            lambda character_id: {},
            clock=_SimulatedClock(),
            max_attempts=sys.maxsize,
        )
        self._recording = RecordedConnection(recording)
        self._grant = sign_in or _SUCCESSFUL_SIGN_IN
        self._recorded = None

    def send(self, request: Request, attempt: int) -> Reply | None:
        self._recorded = self._recording.send(request, attempt)
        return self._recorded and super().send(request, attempt)._replace(
            received_at=self._recorded.received_at
        )

    def _fetch(
        self, http_request: urllib.request.Request
    ) -> tuple[int, Mapping[str, str], str]:
        reply = self._recorded
        if http_request.full_url == _ENDPOINTS.token_url:
            token_data = {
                "access_token": self._grant["has_token"] and "recorded",
                "expires_in": self._grant["expires_in"],
            }
            reply = Reply(self._grant["status"], body=json.dumps(token_data))
        if reply.status is None:
            raise ConnectionError
        headers = {
            _ENDPOINTS.wait_header: str(reply.reset_seconds),
            _ENDPOINTS.pages_header: str(reply.total_pages),
        }
        return reply.status, headers, reply.body or ""


class ReplayedService(LiveService):
    def __init__(self, dataset: Responses):
        super().__init__(
            ReplayedConnection,
            min(dataset.spark.sparkContext.defaultParallelism, MAX_WORKERS),
        )
        self._dataset = dataset

    def _deal(
        self, stage: str, requests_df: DataFrame, partition_cols: Sequence[str]
    ) -> tuple[DataFrame, Connector]:
        """Join each request to its poll's sign-in and its recorded responses, with one row per response.

        The join, deduplication and replay all partition by request key, so the bodies are shuffled once.
        Replays are not rate-limited, so the size of that shuffle determines the number of tasks.
        """
        recorded_df, request_keys = self._recorded(stage)
        # Flat columns are transferred to Python much faster than structs.
        sign_in_cols = (
            F.col(name).alias(f"grant_{name}") for name in _SUCCESSFUL_SIGN_IN
        )
        sign_ins_df = sign_ins(self._dataset.table(SIGN_IN_RESPONSES)).select(
            *POLL_KEY, F.lit(True).alias("signed_in"), *sign_in_cols
        )
        enriched_requests_df = lookup_join(requests_df, sign_ins_df, POLL_KEY, "left")
        is_duplicate = F.lag("response_id").over(
            Window.partitionBy(*request_keys).orderBy(*_SORT_COLUMNS)
        ) == F.col("response_id")
        replies_df = recorded_df.select(
            *request_keys,
            *_REPLY_COLUMNS,
            is_duplicate.eqNullSafe(True).alias("is_copy"),
        )
        joined_df = (
            replies_df.where(~F.col("is_copy"))
            .drop("is_copy")
            .join(enriched_requests_df.hint("merge"), request_keys)
        )
        connection_factory = self._connect
        pause = self._pause
        request_cols = enriched_requests_df.columns

        def attach_connections(
            rows: Iterator[dict],
        ) -> Iterator[tuple[dict, Connection]]:
            for values, recording in groupby(rows, itemgetter(*request_cols)):
                row = dict(zip(request_cols, values))
                sign_in = row["signed_in"] and {
                    name: row[f"grant_{name}"] for name in _SUCCESSFUL_SIGN_IN
                }
                yield row, connection_factory(pause, recording, sign_in)

        return (
            joined_df.coalesce(MAX_WORKERS).sortWithinPartitions(
                *request_keys, *_SORT_COLUMNS
            ),
            attach_connections,
        )

    def _recorded(self, stage: str) -> tuple[DataFrame, list[str]]:
        """Return a stage's responses, including duplicates, and the keys that join them to their requests."""
        if stage == "pages":
            feed_dfs = (self._dataset.of_feed(feed) for feed in PAGED_FEEDS)
            return union_by_name(
                df.withColumn("feed_no", F.lit(feed_no))
                for feed_no, df in enumerate(feed_dfs)
            ), list(POLL_KEY)
        paging_defaults = {
            "feed_no": F.lit(0),
            "page_no": F.lit(0),
            "total_pages": F.lit(None).cast("int"),
        }
        recorded_df = self._dataset.of_feed(stage).withColumns(paging_defaults)
        if stage == "items":
            return recorded_df, [*POLL_KEY, "contract_id"]
        request_no = F.dense_rank().over(
            Window.partitionBy(*POLL_KEY, "feed").orderBy("response_id")
        )
        return recorded_df.withColumn("request_no", request_no), [
            *POLL_KEY,
            "feed",
            "request_no",
        ]
