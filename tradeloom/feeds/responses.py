"""Access the four response tables and select the final response to each request."""

from collections.abc import Callable, Collection, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.bodies import is_final_response
from tradeloom.operators.joins import union_by_name
from tradeloom.operators.merge import keep_first
from tradeloom.schemas import ACCOUNTS, POLL_KEY, RESPONSE_TABLES, Table
from tradeloom.session import limit_parquet_batch_size


class Responses:
    """The service's responses for a set of cycles, along with the accounts being polled.

    ``read`` loads a table. It is called on first use, so a job never lists files it does not need.
    ``item_retries`` lists, per ``cycle``, each ``contract_id`` whose items the poller had yet to fetch.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[Table], DataFrame],
        item_retries: DataFrame | None = None,
    ):
        limit_parquet_batch_size(spark)
        self.spark = spark
        self.item_retries = item_retries
        self.table = cache(read)
        self._cycles: list[int] | None = None

    @property
    def accounts(self) -> DataFrame:
        return self.table(ACCOUNTS)

    @property
    def transaction_pages(self) -> DataFrame:
        return self.of_feed("transactions")

    @property
    def contract_pages(self) -> DataFrame:
        return self.of_feed("contracts")

    @property
    def item_responses(self) -> DataFrame:
        return self.of_feed("items")

    @property
    def name_responses(self) -> DataFrame:
        return self.of_feed("names")

    def of_feed(self, feed: str) -> DataFrame:
        return self.table(RESPONSE_TABLES[feed])

    def where(self, condition: Column) -> "Responses":
        def read_filtered(table: Table) -> DataFrame:
            return (
                self.accounts
                if table == ACCOUNTS
                else self.table(table).where(condition)
            )

        return Responses(self.spark, read_filtered, self.item_retries)

    def of_cycles(self, cycles: Collection[int]) -> "Responses":
        return self.where(F.col("cycle").isin(list(cycles)))

    def cycles(self) -> list[int]:
        """Return the polled cycles in ascending order. Cycles are roughly daily, so the list is safe to collect."""
        if self._cycles is None:
            self._cycles = sorted(
                row.cycle
                for row in self.transaction_pages.select("cycle").distinct().collect()
            )
        return self._cycles

    def polls(self) -> DataFrame:
        """Return the ``cycle``, ``account_ord`` and ``character_id`` of every poll of an account in ``accounts``."""
        return (
            self.transaction_pages.select(*POLL_KEY)
            .distinct()
            .join(self.accounts, "account_ord")
        )

    def stacked(self) -> DataFrame:
        """Union all response tables, tagged by ``feed``. The name lookups' own ``feed`` becomes ``lookup_feed``."""
        return union_by_name(
            self.of_feed(feed)
            .withColumnRenamed("feed", "lookup_feed")
            .withColumn("feed", F.lit(feed))
            for feed in RESPONSE_TABLES
        )


def without_copies(
    responses: DataFrame, key: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Deduplicate responses. Rows of a table that share a response id are identical, so any one can be kept."""
    return responses.dropDuplicates(list(key))


def get_final_responses(responses: DataFrame, request_col: str) -> DataFrame:
    """Return each request's final response: the first one that is not rate limited.

    A request is identified by its poll and ``request_col``, which holds a page number or a contract id.
    """
    return keep_first(
        responses.where(is_final_response()),
        ["account_ord", "cycle", request_col],
        ["response_id"],
    )
