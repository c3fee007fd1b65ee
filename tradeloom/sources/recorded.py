"""Service stub backed by recorded responses, for simulating polls offline."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.feeds.responses import Responses, without_copies
from tradeloom.feeds.scans import summarise_transaction_pages
from tradeloom.operators.joins import lookup_join, union_by_name
from tradeloom.schemas import NAME_DIRECTORY, OK, POLL_KEY
from tradeloom.sources.paging import Reply, Request, read_pages
from tradeloom.sources.service import map_partitions

PAGED_FEEDS = ("transactions", "contracts")
_REQUEST_SCHEMA = "feed string, response_id bigint, character_id bigint, from_id bigint, attempt int, wait_seconds int"


class RecordedConnection:
    """Connection that serves one poll's recorded responses, which must be sorted by feed, page and response id."""

    def __init__(self, recording: Iterator[dict]):
        self._recording = recording
        self._next = next(recording, None)

    def send(self, request: Request, attempt: int) -> Reply | None:
        request_key = (
            (PAGED_FEEDS.index(request.feed), request.page_no)
            if request.feed in PAGED_FEEDS
            else (0, 0)
        )
        while (
            self._next is not None
            and (row_key := (self._next["feed_no"], self._next["page_no"]))
            <= request_key
        ):
            row, self._next = self._next, next(self._recording, None)
            if row_key == request_key:
                return Reply(
                    **{name: row[name] for name in Reply._fields if name in row}
                )
        return None

    def wait(self, seconds: int) -> None:
        """Do nothing, since recorded responses need no backoff."""


class RecordedService:
    """Serves pages and names directly from a dataset. Use ``replay.ReplayedService`` to replay a full poll."""

    def __init__(self, responses: Responses):
        """``responses`` must come from a dataset, which also provides the name directory."""
        self._responses = responses

    def pages(self, polls_df: DataFrame) -> DataFrame:
        """Replay the polls. Tasks paginate over response metadata only; bodies are joined back by id."""
        recorded_df = union_by_name(
            self._responses.of_feed(feed).withColumns(
                {"feed": F.lit(feed), "feed_no": F.lit(feed_no)}
            )
            for feed_no, feed in enumerate(PAGED_FEEDS)
        )
        sort_cols = [*POLL_KEY, "feed_no", "page_no", "response_id"]
        page_metadata_df = (
            summarise_transaction_pages(recorded_df)
            .select(
                *sort_cols,
                "status",
                "reset_seconds",
                "total_pages",
                "records",
                F.col("next_from_id").alias("min_id"),
            )
            .distinct()
            .transform(lookup_join, polls_df, POLL_KEY)
            .repartition(*POLL_KEY)
            .sortWithinPartitions(*sort_cols)
        )
        requests_df = map_partitions(
            page_metadata_df, _replay_polls, StructType.fromDDL(_REQUEST_SCHEMA)
        )
        join_keys = ["response_id", "feed"]
        return without_copies(recorded_df.drop("from_id", "feed_no"), join_keys).join(
            requests_df, join_keys
        )

    def names(self, requests_df: DataFrame) -> DataFrame:
        """Build responses from the name directory, omitting unknown ids."""
        request_keys = [name for name in requests_df.columns if name != "ids"]
        entry = F.struct(F.col("entry_id").alias("id"), "name", "category").alias(
            "entry"
        )
        requested_ids_df = requests_df.select(
            *request_keys, F.explode("ids").alias("entry_id")
        )
        return (
            lookup_join(
                requested_ids_df,
                self._responses.table(NAME_DIRECTORY).select("entry_id", entry),
                ["entry_id"],
                "left",
            )
            .groupBy(*request_keys)
            .agg(
                F.to_json(
                    F.sort_array(F.collect_list("entry")), {"ignoreNullFields": "false"}
                ).alias("body")
            )
            .withColumns(
                {
                    "response_id": F.xxhash64(*request_keys),
                    "received_at": F.convert_timezone(
                        None, F.lit("UTC"), F.localtimestamp()
                    ),
                    "status": F.lit(OK),
                    "reset_seconds": F.lit(None).cast("int"),
                }
            )
        )


def _replay_polls(recordings: Iterator[dict]) -> Iterator[dict]:
    for (*_, character_id), recording in groupby(
        recordings, itemgetter(*POLL_KEY, "character_id")
    ):
        for exchange in read_pages(RecordedConnection(recording), character_id):
            yield exchange.columns()
