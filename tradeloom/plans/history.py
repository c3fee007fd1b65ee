"""History tables and change feeds that preserve the values the sync overwrites."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.feeds.delivery import FeedBatch, build_transaction_rows
from tradeloom.feeds.items import get_final_item_responses
from tradeloom.feeds.records import decode, filter_valid_records
from tradeloom.operators.joins import union_by_name
from tradeloom.operators.merge import UPDATE, compute_changes, reduce_per_key
from tradeloom.schemas import (
    ARRIVAL_ORDER,
    CONTRACTS,
    ITEM_RECORD,
    ITEM_RESPONSES,
    ITEMS,
    POLL_KEY,
    TRANSACTIONS,
    Table,
)
from tradeloom.sinks.folders import write_and_reload_cycles
from tradeloom.sinks.warehouse import Warehouse
from tradeloom.sources.dataset import read_responses, read_table
from tradeloom.workspace import generate_temp_path

LIFECYCLE_HISTORY = Table(
    "contract_lifecycle_history",
    "contract_id bigint, version int, status string, acceptor_id bigint, date_accepted timestamp_ntz, "
    "date_completed timestamp_ntz, from_cycle int, to_cycle int, erased boolean",
)


def normalize_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all valid incoming transaction records with typed columns and arrival order, partitioned by cycle."""
    responses = read_responses(spark, data_dir)
    columns = [name for name in TRANSACTIONS.columns if name != "type_name"]
    valid_df = filter_valid_records(FeedBatch(responses).transactions).select(
        *ARRIVAL_ORDER, *columns
    )
    return write_and_reload_cycles(
        valid_df,
        out_dir or generate_temp_path(spark, "transaction-records"),
        responses.cycles,
    )


def normalize_contracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all valid incoming contract records with typed columns and arrival order, partitioned by cycle."""
    responses = read_responses(spark, data_dir)
    valid_df = filter_valid_records(FeedBatch(responses).contracts).select(
        *ARRIVAL_ORDER, *CONTRACTS.columns
    )
    return write_and_reload_cycles(
        valid_df,
        out_dir or generate_temp_path(spark, "contract-records"),
        responses.cycles,
    )


def normalize_contract_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, typed records from each item request's final response, with the requested contract ID."""
    valid_df = filter_valid_records(
        decode(
            get_final_item_responses(read_table(spark, data_dir, ITEM_RESPONSES)),
            ITEM_RECORD,
        )
    )
    columns = [
        name for name in ITEMS.columns if name not in ("contract_id", "type_name")
    ]
    return valid_df.select(*POLL_KEY, "contract_id", "pos", *columns)


def build_change_feed(
    existing_df: DataFrame, per_cycle_df: DataFrame, table: Table
) -> DataFrame:
    """Return each cycle's inserts and updates, excluding no-ops. Updates list their ``changed_columns``."""
    changed_name_exprs = (
        F.when(~F.col(name).eqNullSafe(F.col("before")[name]), name)
        for name in table.updates
    )
    changed_columns = F.when(
        F.col("change_type") == UPDATE, F.concat_ws(",", *changed_name_exprs)
    ).alias("changed_columns")
    changes_df = compute_changes([existing_df], per_cycle_df, table, per=["cycle"])
    return changes_df.select("cycle", "change_type", changed_columns, *table.columns)


def transaction_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the transaction table's change feed, partitioned by cycle."""
    responses = read_responses(spark, data_dir)
    per_cycle_df = build_transaction_rows(
        FeedBatch(responses).transactions, responses.name_responses, per=["cycle"]
    )
    changes_df = build_change_feed(
        read_table(spark, data_dir, TRANSACTIONS), per_cycle_df, TRANSACTIONS
    )
    return write_and_reload_cycles(
        changes_df,
        out_dir or generate_temp_path(spark, "transaction-changes"),
        responses.cycles,
    )


def build_lifecycle_versions(
    existing_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of each contract's lifecycle columns, with validity ranges in cycles.

    ``from_cycle`` is null for the pre-existing state and ``to_cycle`` is null for the current one.
    ``erased`` flags a version in which a value became null, as happens with a stale response.
    Records are reduced to one state per contract and cycle before the window is applied.
    """
    lifecycle_columns = CONTRACTS.updates
    states_df = union_by_name(
        [
            existing_df.select("contract_id", *lifecycle_columns),
            reduce_per_key(
                filter_valid_records(records_df),
                ["contract_id", "cycle"],
                ARRIVAL_ORDER,
                last=lifecycle_columns,
            ),
        ]
    )
    contract_window = Window.partitionBy("contract_id").orderBy(
        F.col("cycle").asc_nulls_first()
    )
    state = F.struct(*lifecycle_columns)

    def became_null(name: str) -> Column:
        return F.col(name).isNull() & F.col("previous")[name].isNotNull()

    return (
        states_df.withColumn("previous", F.lag(state).over(contract_window))
        .where(~state.eqNullSafe(F.col("previous")))
        .select(
            "contract_id",
            F.row_number().over(contract_window).alias("version"),
            *lifecycle_columns,
            F.col("cycle").alias("from_cycle"),
            F.lead("cycle").over(contract_window).alias("to_cycle"),
            F.greatest(*map(became_null, lifecycle_columns)).alias("erased"),
        )
    )


def contract_lifecycle_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lifecycle history of a dataset's contracts for point-in-time lookups by cycle."""
    records_df = FeedBatch(read_responses(spark, data_dir)).contracts
    history_df = build_lifecycle_versions(
        read_table(spark, data_dir, CONTRACTS), records_df
    )
    return Warehouse(spark, out_dir or generate_temp_path(spark, "lifecycle")).publish(
        LIFECYCLE_HISTORY, history_df
    )
