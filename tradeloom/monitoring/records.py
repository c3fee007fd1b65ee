"""Data quality checks for invalid records, unparseable dates and late-arriving transactions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.feeds.delivery import FeedBatch
from tradeloom.feeds.items import get_final_item_responses
from tradeloom.feeds.records import decode, build_quarantine_rows, filter_valid_records
from tradeloom.feeds.responses import Responses
from tradeloom.feeds.scans import is_complete
from tradeloom.functions.clock import seconds_between
from tradeloom.operators.joins import lookup_join, union_by_name
from tradeloom.operators.merge import reduce_per_key
from tradeloom.schemas import (
    ARRIVAL_ORDER,
    CONTRACT_RECORD,
    ITEM_RECORD,
    POLL_KEY,
    TRANSACTION_RECORD,
    TRANSACTIONS,
    Field,
    RecordSchema,
)
from tradeloom.sinks.folders import write_and_reload_cycles
from tradeloom.sources.dataset import read_responses, read_table
from tradeloom.workspace import checkpoint, generate_temp_path


def find_invalid_records(responses: Responses) -> DataFrame:
    """Find invalid records in the delivered transactions and contracts and in all final item responses."""
    batch = FeedBatch(responses, keep_scans=checkpoint)
    items = decode(get_final_item_responses(responses.item_responses), ITEM_RECORD)
    return union_by_name(
        [
            build_quarantine_rows(batch.transactions, TRANSACTION_RECORD),
            build_quarantine_rows(batch.contracts, CONTRACT_RECORD),
            build_quarantine_rows(items, ITEM_RECORD),
        ]
    )


def rejected_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine a dataset's invalid records with their payloads, and return each one's first validation error."""
    responses = read_responses(spark, data_dir)
    quarantine = write_and_reload_cycles(
        find_invalid_records(responses),
        out_dir or generate_temp_path(spark, "quarantine"),
        responses.cycles,
    )
    return quarantine.select(
        "feed", "response_id", "pos", "record_key", "reason", "field"
    )


def find_unparseable_dates(pages: DataFrame, schema: RecordSchema) -> DataFrame:
    """Find date strings in valid records that fail to parse and are stored as null.

    The service uses an empty string for an unset optional date, so those are not reported.
    """

    def get_unparsed_text(field: Field) -> Column:
        raw_text = F.col("raw")[field.key]
        is_present = raw_text.isNotNull() if field.required else raw_text != ""
        return F.when(is_present & F.col(field.key).isNull(), raw_text).alias(field.key)

    date_fields = [field for field in schema.fields if field.type == "timestamp_ntz"]
    id_cols = ["response_id", "pos", "record_key"]
    return (
        filter_valid_records(decode(pages, schema, keep_raw=True))
        .withColumnRenamed(schema.id_key, "record_key")
        .select(*id_cols, *map(get_unparsed_text, date_fields))
        .unpivot(id_cols, None, "field", "raw_text")
        .dropna(subset="raw_text")
        .select(
            F.lit(schema.feed).alias("feed"),
            "response_id",
            "pos",
            "field",
            "record_key",
            "raw_text",
        )
    )


def unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text of each date in a dataset that a sync would store as null."""
    batch = FeedBatch(read_responses(spark, data_dir), keep_scans=checkpoint)
    return find_unparseable_dates(
        batch.transaction_pages, TRANSACTION_RECORD
    ).unionByName(find_unparseable_dates(batch.contract_pages, CONTRACT_RECORD))


def find_late_arrivals(responses: Responses, stored: DataFrame) -> DataFrame:
    """Find new transactions that earlier complete polls of the same account should have returned."""
    batch = FeedBatch(responses, keep_scans=checkpoint)
    # An account has one poll per cycle, so the window partition and the collected list stay small.
    prior_polls_window = (
        Window.partitionBy("account_ord")
        .orderBy("cycle")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    polls = batch.transaction_scans.where(is_complete()).select(
        *POLL_KEY,
        "started_at",
        F.collect_list("started_at").over(prior_polls_window).alias("earlier_polls"),
    )
    first_seen = reduce_per_key(
        filter_valid_records(batch.transactions),
        TRANSACTIONS.key,
        ARRIVAL_ORDER,
        first=[*POLL_KEY, "date"],
    )
    missed_polls = F.array_size(
        F.filter("earlier_polls", lambda polled_at: polled_at > F.col("date"))
    )
    return (
        lookup_join(
            first_seen.join(stored, "transaction_id", "left_anti"), polls, POLL_KEY
        )
        .select(
            "transaction_id",
            *POLL_KEY,
            "date",
            missed_polls.alias("missed_polls"),
            seconds_between("date", "started_at").alias("lag_seconds"),
        )
        .where(F.col("missed_polls") > 0)
    )


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a dataset's late-arriving transactions and the number of polls that missed each one."""
    return find_late_arrivals(
        read_responses(spark, data_dir), read_table(spark, data_dir, TRANSACTIONS)
    )
