"""Validate the cursors used to paginate backwards through the transaction feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.feeds.responses import get_final_responses
from tradeloom.feeds.scans import (
    COMPLETE,
    FAILED,
    cursor_scan_status,
    summarise_transaction_pages,
)
from tradeloom.functions.aggregates import coalesce_zero
from tradeloom.operators.graphs import traverse_chains
from tradeloom.schemas import POLL_KEY, TRANSACTION_PAGES
from tradeloom.sources.dataset import read_table
from tradeloom.workspace import Scratch, checkpoint

# Default result for a poll whose first request has no response.
_NO_RESPONSE_DEFAULTS = {
    "outcome": FAILED,
    "requests": 1,
    "records": 0,
    "distinct_ids": 0,
}


def summarise_cursors(pages: DataFrame) -> DataFrame:
    """Return each valid page's id range, next cursor, and number of records overlapping the previous page."""
    overlap = F.array_size(
        F.filter("ids", lambda transaction_id: transaction_id >= F.col("from_id"))
    )
    id_stats = {
        "min_id": F.array_min("ids"),
        "max_id": F.array_max("ids"),
        "overlap": overlap,
    }
    summaries = summarise_transaction_pages(pages).withColumns(id_stats).drop("ids")
    return (
        get_final_responses(summaries, "page_no")
        .dropna(subset="records")
        .select(
            *POLL_KEY,
            "page_no",
            "from_id",
            F.col("records").cast("bigint"),
            "min_id",
            "max_id",
            "next_from_id",
            F.col("overlap").cast("bigint"),
        )
    )


def page_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a dataset's transaction pages to debug pagination and check whether the cursor is inclusive."""
    return summarise_cursors(read_table(spark, data_dir, TRANSACTION_PAGES))


def validate_cursor_chains(pages: DataFrame) -> DataFrame:
    """Traverse each poll's cursor chain, ignoring page numbers, and report the outcome.

    A full page links to the response whose cursor is the page's smallest id. The traversal uses
    pointer doubling, so a chain of a million pages takes twenty passes.
    """
    summaries = summarise_transaction_pages(
        pages.select(*POLL_KEY, "from_id", "response_id", "status", "body")
    )
    with Scratch(pages.sparkSession) as scratch:
        final_pages = scratch.keep(
            get_final_responses(summaries, "from_id").withColumn(
                "verdict", cursor_scan_status(F.col("from_id"))
            )
        )
        chain_summaries = checkpoint(_traverse_cursor_chains(final_pages))
    return (
        pages.select(*POLL_KEY)
        .distinct()
        .join(chain_summaries, list(POLL_KEY), "left")
        .fillna(_NO_RESPONSE_DEFAULTS)
    )


def walk_transaction_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a dataset's transaction histories are complete using only cursors, as a cross-check on page numbers."""
    return validate_cursor_chains(read_table(spark, data_dir, TRANSACTION_PAGES))


def _traverse_cursor_chains(pages: DataFrame) -> DataFrame:
    expects_next_page = F.col("verdict").isNull()
    edges = (
        pages.where(expects_next_page)
        .select(
            *POLL_KEY,
            F.col("next_from_id").alias("from_id"),
            F.col("response_id").alias("node"),
        )
        .join(
            pages.select(*POLL_KEY, "from_id", F.col("response_id").alias("next")),
            [*POLL_KEY, "from_id"],
        )
        .select("node", "next")
    )
    start_nodes = pages.where(F.col("from_id").isNull()).select(
        F.col("response_id").alias("node")
    )
    visited_pages = pages.join(
        traverse_chains(start_nodes, edges).toDF("response_id"),
        "response_id",
        "left_semi",
    )

    # A chain with no verdict has failed: the request for its next cursor got no response.
    chain_summaries = visited_pages.groupBy(*POLL_KEY).agg(
        F.coalesce(F.max("verdict"), F.lit(FAILED)).alias("outcome"),
        (F.count_if(expects_next_page) + 1).cast("int").alias("requests"),
        F.min(F.when(expects_next_page, F.col("next_from_id"))).alias("last_from_id"),
        F.sum("records").alias("records"),
    )
    ids = visited_pages.select(*POLL_KEY, F.explode("ids").alias("id"))
    distinct_id_counts = ids.groupBy(*POLL_KEY).agg(
        F.count_distinct("id").alias("distinct_ids")
    )
    is_complete = F.col("outcome") == COMPLETE
    return chain_summaries.join(distinct_id_counts, list(POLL_KEY), "left").withColumns(
        {
            name: coalesce_zero(F.when(is_complete, F.col(name)))
            for name in ("records", "distinct_ids")
        }
    )
