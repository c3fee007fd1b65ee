"""Determine from landed pages how far each poll paginated through its feeds and whether it completed.

A scan reads pages 1, 2, ... until it completes, fails or stalls. Instead of iterating over the pages,
each page is assigned the verdict it would produce if reached, and the scan ends at the lowest page with
a non-null verdict. This takes two aggregations over a few numbers per page: bodies are never shuffled,
and no task holds an entire poll.

A scan row has the poll key, ``character_id``, ``verdict``, ``last_page`` (where it ended), the
``status`` of that page's final response, and ``started_at``, the time of the first page's final response.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.bodies import (
    extract_field_values,
    record_count,
    is_final_response,
)
from tradeloom.functions.values import usable_id
from tradeloom.operators.joins import union_by_name
from tradeloom.schemas import FULL_PAGE_RECORDS, POLL_KEY

COMPLETE = "complete"
FAILED = "failed"
STALLED = "stalled"


def is_complete() -> Column:
    return F.col("verdict") == COMPLETE


def summarise_transaction_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's body with its ``records`` count, usable ``ids`` and, for full pages, ``next_from_id``."""
    ids = F.transform("id_texts", usable_id)
    num_records = F.array_size("id_texts")
    summary = {
        "records": num_records,
        "ids": ids,
        "next_from_id": F.when(num_records >= FULL_PAGE_RECORDS, F.array_min(ids)),
    }
    return (
        pages.withColumn("id_texts", extract_field_values("transaction_id"))
        .withColumns(summary)
        .drop("body", "id_texts")
    )


def cursor_scan_status(cursor: Column) -> Column:
    """Return the scan status for a summarised transaction page at ``cursor``, or null if pagination continues."""
    return (
        F.when(F.col("records").isNull(), FAILED)
        .when(F.col("records") < FULL_PAGE_RECORDS, COMPLETE)
        .when(
            F.col("next_from_id").isNull() | (F.col("next_from_id") >= cursor), STALLED
        )
    )


def classify_transaction_pages(pages: DataFrame) -> DataFrame:
    """Return every transaction page that a scan could request, with its ``records`` count and ``verdict``."""
    cursor = F.min_by("next_from_id", _response_rank(pages_back=1)).alias("cursor")
    slots = _build_page_slots(
        summarise_transaction_pages(pages),
        _final_response_value("next_from_id"),
        cursor,
    )
    return slots.withColumn(
        "verdict", cursor_scan_status(F.when(F.col("page_no") > 1, F.col("cursor")))
    )


def classify_contract_pages(pages: DataFrame) -> DataFrame:
    """Return every contract page that a scan could request, with its ``records`` count and ``verdict``."""
    slots = _build_page_slots(
        pages.withColumn("records", record_count()),
        _final_response_value("total_pages"),
    )
    is_last_page = (F.col("records") == 0) | (
        F.col("page_no") >= F.coalesce("total_pages", F.lit(1))
    )
    return slots.withColumn(
        "verdict",
        F.when(F.col("records").isNull(), FAILED).when(is_last_page, COMPLETE),
    )


def transaction_scans(classified_pages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one transaction scan per poll of an account in ``accounts``."""
    return _resolve_scan_status(classified_pages).join(accounts, "account_ord")


def contract_scans(
    classified_pages: DataFrame, transaction_scans: DataFrame
) -> DataFrame:
    """Return one contract scan per poll with a complete transaction scan. Other polls never request contracts."""
    polls = transaction_scans.where(is_complete()).select(*POLL_KEY, "character_id")
    return polls.join(
        _resolve_scan_status(classified_pages), list(POLL_KEY), "left"
    ).fillna({"verdict": FAILED, "last_page": 1})


def get_complete_scan_pages(pages: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the final response for each page of the complete scans, with the account's ``character_id``.

    Bodies are shuffled and sorted only once: a page's final response sorts immediately after its scan row.
    An account's polls mostly return the same records, so the same page from all cycles goes to one partition,
    where a later aggregation by key removes the duplicates before its shuffle.
    """
    page_no = F.explode(F.sequence(F.lit(1), "last_page")).alias("page_no")
    scan_pages = (
        scans.where(is_complete())
        .dropna(subset=POLL_KEY)
        .select(*POLL_KEY, F.struct("character_id").alias("scan"), page_no)
    )
    final_responses = pages.where(is_final_response()).select(
        *POLL_KEY, "page_no", "response_id", "status", "body"
    )
    page_window = Window.partitionBy("account_ord", "page_no", "cycle").orderBy(
        "is_response", "response_id"
    )
    cumulative_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        union_by_name([final_responses, scan_pages])
        .repartition("account_ord", "page_no")
        .withColumn("is_response", F.col("scan").isNull())
        .withColumns(
            {
                "scans": F.collect_list("scan").over(cumulative_window),
                "place": F.row_number().over(cumulative_window),
            }
        )
        .where(F.col("place") == F.array_size("scans") + 1)
        .select(*final_responses.columns, F.inline("scans"))
    )


def _response_rank(pages_back: int = 0) -> Column:
    """Return a sort key for non-rate-limited responses to the page ``pages_back`` before the slot, else null."""
    return F.when(
        is_final_response() & (F.col("slot") - F.col("page_no") == pages_back),
        F.col("response_id"),
    )


def _final_response_value(column: str) -> Column:
    return F.min_by(column, _response_rank()).alias(column)


def _build_page_slots(summaries: DataFrame, *aggregates: Column) -> DataFrame:
    """Build a row for each landed page, the page after it and page 1, so that missing pages also get a row."""
    page_no = F.col("page_no").cast("bigint")
    return (
        summaries.withColumn(
            "slot", F.explode(F.array_distinct(F.array(F.lit(1), page_no, page_no + 1)))
        )
        .where(F.col("slot") >= 1)
        .groupBy(*POLL_KEY, "slot")
        .agg(
            _final_response_value("records"),
            _final_response_value("status"),
            _final_response_value("received_at"),
            *aggregates
        )
        .withColumnRenamed("slot", "page_no")
    )


def _resolve_scan_status(classified_pages: DataFrame) -> DataFrame:
    terminal_page = F.when(F.col("verdict").isNotNull(), F.col("page_no"))
    return classified_pages.groupBy("account_ord", "cycle").agg(
        F.min_by("verdict", terminal_page).alias("verdict"),
        F.min(terminal_page).cast("int").alias("last_page"),
        F.min_by("status", terminal_page).alias("status"),
        F.min_by("received_at", "page_no").alias("started_at"),
    )
