"""Client that calls the live service from a fixed number of Spark tasks sharing its rate limit."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom import files
from tradeloom.schemas import POLL_KEY
from tradeloom.sources.http import (
    MAX_ATTEMPTS,
    Endpoints,
    HttpConnection,
    SharedBackoff,
)
from tradeloom.sources.paging import (
    Connection,
    Exchange,
    Request,
    send_with_retry,
    send_once,
    read_pages,
)
from tradeloom.sources.service import map_partitions
from tradeloom.workspace import generate_temp_path

_REPLY_SCHEMA = "received_at timestamp_ntz, status int, reset_seconds int, body string"
_PAGE_SCHEMA = "feed string, page_no int, from_id bigint, total_pages int, attempt int, wait_seconds int"

# A response id stores the cycle in its high bits. The low 44 hold the partition id (11) and row number (33).
_BITS_PER_CYCLE = 44
MAX_WORKERS = 2**11

# Maps a partition's rows to (request row, connection) pairs.
Connector = Callable[[Iterator[dict]], Iterable[tuple[dict, Connection]]]


class LiveService:
    def __init__(
        self,
        connection_factory: Callable[[float], Connection],
        workers: int = 8,
        requests_per_second: float = 10,
    ):
        """``connection_factory`` opens a task's connection, given the minimum request interval in seconds."""
        if not 1 <= workers <= MAX_WORKERS:
            raise ValueError(f"workers must be between 1 and {MAX_WORKERS}")
        self._connect = connection_factory
        self._workers = workers
        self._pause = workers / requests_per_second

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        endpoints: Endpoints,
        workers: int = 8,
        requests_per_second: float = 10,
        max_attempts: int = MAX_ATTEMPTS,
    ) -> "LiveService":
        """Create an HTTPS client. When one task is rate-limited, all tasks back off via a shared directory."""
        shared_backoff = SharedBackoff(
            files.qualify_path(spark, generate_temp_path(spark, "rate-limit"))
        )
        connection_factory = partial(
            HttpConnection,
            endpoints,
            shared_wait=shared_backoff,
            max_attempts=max_attempts,
        )
        return cls(connection_factory, workers, requests_per_second)

    def pages(self, polls_df: DataFrame) -> DataFrame:
        def fetch_pages(connection: Connection, poll: dict) -> Iterable[Exchange]:
            return read_pages(connection, poll["character_id"])

        return self._send(
            "pages", polls_df, POLL_KEY, fetch_pages, f"{_REPLY_SCHEMA}, {_PAGE_SCHEMA}"
        )

    def items(self, requests_df: DataFrame) -> DataFrame:
        def fetch_items(connection: Connection, row: dict) -> Iterable[Exchange]:
            return send_with_retry(
                connection,
                Request("items", row["character_id"], contract_id=row["contract_id"]),
            )

        # Partition by character and contract page so that one task handles the page and authenticates once.
        item_requests_df = requests_df.select(
            *POLL_KEY, "character_id", "contract_page", "contract_id"
        )
        return self._send(
            "items",
            item_requests_df,
            ["character_id", "contract_page"],
            fetch_items,
            _REPLY_SCHEMA,
        )

    def names(self, requests_df: DataFrame) -> DataFrame:
        """Fetch names without retrying, since the next cycle resolves placeholders at no extra cost."""

        def fetch_names(connection: Connection, row: dict) -> Iterable[Exchange]:
            return send_once(connection, Request("names", ids=tuple(row["ids"])))

        return self._send(
            "names",
            requests_df,
            requests_df.drop("ids").columns,
            fetch_names,
            _REPLY_SCHEMA,
        )

    def _deal(
        self, stage: str, requests_df: DataFrame, partition_cols: Sequence[str]
    ) -> tuple[DataFrame, Connector]:
        """Repartition a stage's requests across the workers, with one connection per partition."""
        connection_factory = partial(self._connect, self._pause)
        partitioned_df = requests_df.repartition(
            self._workers, *partition_cols
        ).sortWithinPartitions(*partition_cols)
        return partitioned_df, lambda rows: zip(rows, repeat(connection_factory()))

    def _send(
        self,
        stage: str,
        requests_df: DataFrame,
        partition_cols: Sequence[str],
        fetch_fn: Callable[[Connection, dict], Iterable[Exchange]],
        response_ddl: str,
    ) -> DataFrame:
        partitioned_df, attach_connections = self._deal(
            stage, requests_df, partition_cols
        )

        def fetch_partition(rows: Iterator[dict]) -> Iterator[dict]:
            for row, connection in attach_connections(rows):
                for exchange in fetch_fn(connection, row):
                    yield {**exchange.columns(), **row}

        schema = StructType(
            [*requests_df.drop("ids").schema, *StructType.fromDDL(response_ddl)]
        )
        cycle = F.col("cycle") if "cycle" in requests_df.columns else F.lit(0)
        response_id = (
            F.shiftleft(cycle.cast("bigint"), _BITS_PER_CYCLE)
            + F.monotonically_increasing_id()
        )
        return map_partitions(partitioned_df, fetch_partition, schema).withColumn(
            "response_id", response_id
        )
