"""Detect and backfill data that failed requests would otherwise leave permanently missing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.feeds.names import with_directory_names
from tradeloom.feeds.records import decode, filter_valid_records
from tradeloom.functions.aggregates import coalesce_zero
from tradeloom.functions.bodies import record_count
from tradeloom.functions.trades import is_item_contract, placeholder_name
from tradeloom.operators.joins import lookup_join, union_by_name
from tradeloom.operators.merge import keep_first
from tradeloom.plans.sync import seeded_warehouse
from tradeloom.schemas import (
    CONTRACTS,
    ITEM_RECORD,
    ITEM_RESPONSES,
    ITEMS,
    NAME_DIRECTORY,
    TRANSACTIONS,
    Table,
)
from tradeloom.session import run_concurrently
from tradeloom.sinks.warehouse import Warehouse
from tradeloom.sources.dataset import read_table

NAME_REPAIRS = Table(
    "name_repairs",
    "table_name string, row_id bigint, type_id bigint, repaired boolean, type_name string",
)
CONTRACTS_WITHOUT_ITEMS = Table(
    "contracts_without_items", "contract_id bigint, character_id bigint, type string"
)


def find_integrity_violations(
    contracts_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Return contract IDs with orphaned items, missing items, or items that their contract type should not have."""
    item_counts_df = (
        items_df.dropna(subset="contract_id")
        .groupBy("contract_id")
        .agg(F.count("*").alias("item_rows"))
    )
    has_items = F.col("item_rows").isNotNull()
    needs_items = is_item_contract().eqNullSafe(True)
    violation_type = (
        F.when(F.col("is_stored").isNull(), "orphan_items")
        .when(needs_items & ~has_items, "missing_items")
        .when(has_items & ~needs_items, "unexpected_items")
    )
    return (
        contracts_df.withColumn("is_stored", F.lit(True))
        .join(item_counts_df, "contract_id", "full")
        .select(
            "contract_id",
            violation_type.alias("problem"),
            "character_id",
            "type",
            "item_rows",
        )
        .fillna({"item_rows": 0})
        .dropna(subset="problem")
    )


def contract_item_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between a dataset's stored contracts and items."""
    return find_integrity_violations(
        read_table(spark, data_dir, CONTRACTS), read_table(spark, data_dir, ITEMS)
    )


def repair_names(warehouse: Warehouse, name_directory_df: DataFrame) -> DataFrame:
    """Rewrite transactions and items, replacing placeholders with current names from the name directory.

    Returns the audit trail from the same commit: every row that had a placeholder, with its resulting name.
    Only those rows are joined; all others are copied without a shuffle.
    """
    update = warehouse.begin()
    is_placeholder = F.col("type_id").isNotNull() & F.col("type_name").eqNullSafe(
        placeholder_name()
    )
    repair_columns = {
        "repaired": F.col("resolved") & F.col("type_name").isNotNull(),
        "type_name": F.coalesce("type_name", placeholder_name()),
    }
    table_dfs, audit_dfs = {}, []
    for table in (TRANSACTIONS, ITEMS):
        existing_df = update.read(table)
        enriched_df = with_directory_names(
            existing_df.where(is_placeholder), name_directory_df
        ).withColumns(repair_columns)
        table_dfs[table] = union_by_name(
            [existing_df.where(~is_placeholder), enriched_df]
        )
        audit_dfs.append(
            enriched_df.withColumns(
                {"table_name": F.lit(table.name), "row_id": F.col(table.key[0])}
            )
        )
    table_dfs[NAME_REPAIRS] = union_by_name(audit_dfs)
    run_concurrently(
        warehouse.spark,
        *(partial(update.replace, table, df) for table, df in table_dfs.items())
    )
    return warehouse.read(NAME_REPAIRS, update.commit())


def repair_unknown_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair the placeholder names in a dataset's stored tables from its name directory."""
    warehouse = seeded_warehouse(spark, data_dir, out_dir, [TRANSACTIONS, ITEMS])
    return repair_names(warehouse, read_table(spark, data_dir, NAME_DIRECTORY))


def backfill_items(
    warehouse: Warehouse, item_responses_df: DataFrame, name_directory_df: DataFrame
) -> DataFrame:
    """Backfill items for contracts that have none, using the earliest non-empty response across all polls.

    The sync requests a contract's items only once and never retries a failed request. Returns the
    inserted rows and writes the contracts that still have no items to ``contracts_without_items``.
    """
    update = warehouse.begin()
    contracts_df = update.read(CONTRACTS)
    backfill_ids_df = _find_contracts_without_items(
        contracts_df, update.read(ITEMS)
    ).select("contract_id")
    candidates_df = lookup_join(
        item_responses_df.select("contract_id", "response_id", "status", "body"),
        backfill_ids_df,
        ["contract_id"],
    )
    # Rank empty responses last instead of filtering them out, so JSON parsing is not pushed down below the join.
    flagged_df = candidates_df.withColumn(
        "is_empty", coalesce_zero(record_count()) == 0
    )
    earliest_df = keep_first(flagged_df, ["contract_id"], ["is_empty", "response_id"])
    items_df = keep_first(
        filter_valid_records(decode(earliest_df, ITEM_RECORD)),
        ITEMS.key,
        ["response_id", "pos"],
    )

    update.merge(ITEMS, with_directory_names(items_df, name_directory_df))
    update.replace(
        CONTRACTS_WITHOUT_ITEMS,
        _find_contracts_without_items(contracts_df, update.read_own(ITEMS)),
    )
    return warehouse.read_updates(ITEMS, [update.commit().number]).select(
        *ITEMS.columns
    )


def backfill_missing_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the items of a dataset's stored contracts from its recorded item responses."""
    warehouse = seeded_warehouse(spark, data_dir, out_dir, [CONTRACTS, ITEMS])
    return backfill_items(
        warehouse,
        read_table(spark, data_dir, ITEM_RESPONSES),
        read_table(spark, data_dir, NAME_DIRECTORY),
    )


def _find_contracts_without_items(
    contracts_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    return contracts_df.where(is_item_contract()).join(
        items_df.select("contract_id").distinct(), "contract_id", "left_anti"
    )
