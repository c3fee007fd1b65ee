"""Readers for datasets: directories with one ``<table>.parquet`` file or directory per input table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradeloom import files
from tradeloom.feeds.responses import Responses
from tradeloom.schemas import (
    CONTRACTS,
    ITEMS,
    LEGACY_TRANSACTIONS,
    SYNCED_TABLES,
    TRANSACTIONS,
    Table,
)
from tradeloom.sinks.warehouse import Warehouse

# File names of the keyed tables' snapshots, taken before the dataset's responses were applied.
_TABLE_FILE_NAMES = {
    TRANSACTIONS: "stored_transactions",
    CONTRACTS: "stored_contracts",
    ITEMS: "stored_items",
    LEGACY_TRANSACTIONS: "legacy_transactions",
}


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{_TABLE_FILE_NAMES.get(table, table.name)}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a dataset. If ``data_dir`` is a warehouse, read synced tables at its latest commit."""
    if table in SYNCED_TABLES and not files.exists(spark, table_path(data_dir, table)):
        warehouse = Warehouse(spark, data_dir)
        if (commit := warehouse.latest()).number:
            return warehouse.read(table, commit)
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_responses(spark: SparkSession, data_dir: str) -> Responses:
    return Responses(spark, partial(read_table, spark, data_dir))
