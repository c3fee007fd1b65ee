"""Monitor drift between the contract feed and the contracts table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.feeds.delivery import FeedBatch, build_contract_rows
from tradeloom.feeds.items import summarise_contract_listings
from tradeloom.feeds.records import filter_valid_records
from tradeloom.feeds.responses import Responses
from tradeloom.feeds.scans import is_complete
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.merge import merge
from tradeloom.operators.ordered import with_previous_non_null
from tradeloom.schemas import ARRIVAL_ORDER, CONTRACTS
from tradeloom.sources.dataset import read_responses, read_table
from tradeloom.workspace import checkpoint

# Non-terminal contract statuses, in lifecycle order.
OPEN_STATUSES = ("outstanding", "in_progress")

TERM_COLUMNS = tuple(name for name in CONTRACTS.frozen if name != "character_id")


def contract_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a sync's item requests: per cycle, whether each listed contract is known and which account would fetch it."""
    records = FeedBatch(read_responses(spark, data_dir)).contracts
    fetch_account = F.when(~F.col("known"), F.col("offer.account_ord")).alias(
        "fetch_account_ord"
    )
    listings = summarise_contract_listings(
        records, read_table(spark, data_dir, CONTRACTS)
    )
    return listings.select(
        "cycle", "contract_id", "listings", "known", "has_valid", fetch_account
    )


def extract_status_reports(records: DataFrame) -> DataFrame:
    """Return the non-null statuses of valid contract records, with their arrival order columns."""
    return (
        filter_valid_records(records)
        .select("contract_id", *ARRIVAL_ORDER, "status")
        .dropna(subset="status")
    )


def detect_status_changes(reports: DataFrame, stored_statuses: DataFrame) -> DataFrame:
    """Return the reports whose ``new_status`` differs from the contract's ``old_status``.

    ``old_status`` comes from the previous report, falling back to ``stored_statuses``, which has one row
    per contract and whose other columns are passed through. ``reports`` is read several times.
    """
    with_previous = with_previous_non_null(
        reports, ["contract_id"], ARRIVAL_ORDER, "status", "previous"
    )
    candidate_changes = with_previous.where(
        ~F.col("status").eqNullSafe(F.col("previous"))
    ).withColumnRenamed("status", "new_status")
    return (
        lookup_join(candidate_changes, stored_statuses, ["contract_id"], "left")
        .withColumn("old_status", F.coalesce("previous", "status"))
        .where(F.col("old_status") != F.col("new_status"))
        .drop("previous", "status")
    )


def count_status_transitions(
    records: DataFrame, stored_contracts: DataFrame
) -> DataFrame:
    """Count transitions between each pair of statuses. A ``backwards`` transition indicates a stale response."""

    def get_status_rank(status_col: str) -> Column:
        position = F.array_position(F.lit(list(OPEN_STATUSES)), F.col(status_col))
        return F.when(position > 0, position).otherwise(len(OPEN_STATUSES) + 1)

    return (
        detect_status_changes(
            checkpoint(extract_status_reports(records)),
            stored_contracts.select("contract_id", "status"),
        )
        .groupBy(
            F.col("old_status").alias("from_status"),
            F.col("new_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("contract_id").alias("contracts"),
        )
        .withColumn(
            "backwards", get_status_rank("to_status") < get_status_rank("from_status")
        )
    )


def contract_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the status transitions of a dataset's contracts."""
    records = FeedBatch(read_responses(spark, data_dir)).contracts
    return count_status_transitions(records, read_table(spark, data_dir, CONTRACTS))


def find_ignored_changes(records: DataFrame, stored_contracts: DataFrame) -> DataFrame:
    """Count the records that differ from the value the sync retains, per contract and frozen column."""
    arrival_order = F.struct(*ARRIVAL_ORDER)
    variants = checkpoint(
        filter_valid_records(records)
        .groupBy("contract_id", F.struct(*TERM_COLUMNS).alias("terms"))
        .agg(
            F.count("*").alias("records"),
            F.min(arrival_order).alias("first_seen"),
            F.max(arrival_order).alias("last_seen"),
        )
    )
    retained_terms = (
        variants.groupBy("contract_id")
        .agg(
            F.min_by("terms", "first_seen").alias("first_terms"),
            F.max("last_seen").alias("latest"),
        )
        .join(
            stored_contracts.select(
                "contract_id", F.struct(*TERM_COLUMNS).alias("stored_terms")
            ),
            "contract_id",
            "left",
        )
        .select(
            "contract_id",
            F.coalesce("stored_terms", "first_terms").alias("kept"),
            "latest",
        )
    )
    changed_columns = F.array(
        *(
            F.when(~F.col(f"terms.{name}").eqNullSafe(F.col(f"kept.{name}")), name)
            for name in TERM_COLUMNS
        )
    )
    return (
        lookup_join(variants, retained_terms, ["contract_id"])
        .withColumn("column_name", F.explode(F.array_compact(changed_columns)))
        .groupBy("contract_id", "column_name")
        .agg(
            F.sum("records").alias("differing_records"),
            F.min("first_seen.cycle").alias("first_cycle"),
            F.bool_or(F.col("last_seen") == F.col("latest")).alias("still_differs"),
        )
    )


def ignored_contract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a dataset for changes to contract terms, which are never applied to the contracts table."""
    records = FeedBatch(read_responses(spark, data_dir)).contracts
    return find_ignored_changes(records, read_table(spark, data_dir, CONTRACTS))


def find_delisted_contracts(
    responses: Responses, stored_contracts: DataFrame
) -> DataFrame:
    """Return contracts that are open after the sync but missing from their character's last complete poll.

    The sync never deletes rows, so these would stay open indefinitely. Failed polls are inconclusive and ignored.
    """
    batch = FeedBatch(responses, keep_scans=checkpoint, keep_records=checkpoint)
    complete_polls = batch.contract_scans.where(is_complete())
    last_checked = complete_polls.groupBy("character_id").agg(
        F.max("cycle").alias("checked_cycle")
    )
    last_seen = batch.contracts.groupBy("contract_id").agg(
        F.max("cycle").alias("last_seen_cycle")
    )
    open_contracts = merge(
        stored_contracts, build_contract_rows(batch.contracts), CONTRACTS
    ).where(F.col("status").isin(*OPEN_STATUSES))
    return (
        lookup_join(
            open_contracts.join(last_seen, "contract_id", "left"),
            last_checked,
            ["character_id"],
        )
        .where(
            F.col("last_seen_cycle").isNull()
            | (F.col("last_seen_cycle") < F.col("checked_cycle"))
        )
        .select(
            "contract_id",
            "character_id",
            "status",
            "date_expired",
            "checked_cycle",
            "last_seen_cycle",
        )
    )


def vanished_open_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a dataset's contracts whose open status may be stale because polls no longer return them."""
    return find_delisted_contracts(
        read_responses(spark, data_dir), read_table(spark, data_dir, CONTRACTS)
    )
