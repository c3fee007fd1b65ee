"""Detect ownership conflicts: records that several characters list but that are stored with a single owner."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.feeds.delivery import FeedBatch
from tradeloom.feeds.records import filter_valid_records
from tradeloom.feeds.responses import Responses
from tradeloom.operators.joins import union_by_name
from tradeloom.schemas import (
    ARRIVAL_ORDER,
    CONTRACT_RECORD,
    CONTRACTS,
    TRANSACTION_RECORD,
    RecordSchema,
)
from tradeloom.sources.dataset import read_responses, read_table
from tradeloom.workspace import checkpoint


def find_shared_records(responses: Responses, stored_contracts: DataFrame) -> DataFrame:
    """Return transactions and contracts listed by multiple characters, with the ``owner_id`` the sync assigns.

    ``both_sides`` flags transactions reported as a buy in one listing and as a sale in another.
    """
    batch = FeedBatch(responses, keep_scans=checkpoint)
    arrival_order = F.struct(*ARRIVAL_ORDER)
    both_sides = (F.min("is_buy_order") != F.max("is_buy_order")).eqNullSafe(True)
    transactions = _aggregate_shared_records(
        batch.transactions,
        TRANSACTION_RECORD,
        F.max_by("character_id", arrival_order).alias("owner_id"),
        both_sides.alias("both_sides"),
    )
    # Wrap the owner in a struct so that a stored null owner still takes precedence in the coalesce.
    owner = F.struct("character_id")
    stored_owners = stored_contracts.select(
        F.col("contract_id").alias("record_key"), owner.alias("stored")
    )
    contracts = (
        _aggregate_shared_records(
            batch.contracts,
            CONTRACT_RECORD,
            F.min_by(owner, arrival_order).alias("first"),
        )
        .join(stored_owners, "record_key", "left")
        .withColumn("owner_id", F.coalesce("stored", "first")["character_id"])
    )
    shared_records = union_by_name([transactions, contracts])
    return shared_records.select(
        "feed", "record_key", "characters", "listings", "owner_id", "both_sides"
    )


def cross_account_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a dataset's shared records, each of which counts towards only one character's totals."""
    return find_shared_records(
        read_responses(spark, data_dir), read_table(spark, data_dir, CONTRACTS)
    )


def _aggregate_shared_records(
    records: DataFrame, schema: RecordSchema, *aggregates: Column
) -> DataFrame:
    return (
        filter_valid_records(records)
        .groupBy(F.col(schema.id_key).alias("record_key"))
        .agg(
            F.count_distinct("character_id").alias("characters"),
            F.count("*").alias("listings"),
            *aggregates
        )
        .where(F.col("characters") > 1)
        .withColumn("feed", F.lit(schema.feed))
    )
