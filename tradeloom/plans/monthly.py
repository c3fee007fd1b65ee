"""The transaction table as plain Parquet partitioned by month. Upserts rewrite only the affected partitions.

Overwriting a partition deletes it before its new files are in place. New partitions are therefore staged
in ``_staged``, which readers ignore, so that the next run can complete an interrupted overwrite.
"""

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom import files
from tradeloom.feeds.delivery import FeedBatch, build_transaction_rows
from tradeloom.functions.clock import month_label
from tradeloom.operators.joins import union_by_name
from tradeloom.operators.merge import (
    UPDATE,
    compute_changes,
    upsert_by_key,
    prune_to_batch_keys,
)
from tradeloom.schemas import TRANSACTIONS
from tradeloom.sinks.folders import (
    truncate_partition,
    read_folder,
    build_partition_overwrite_writer,
)
from tradeloom.sources.dataset import read_responses, read_table
from tradeloom.workspace import Scratch, checkpoint, generate_temp_path

_CHANGE_TYPES = ("added", "removed", "changed")


def read_monthly_partitions(spark: SparkSession, path: str) -> DataFrame:
    return read_folder(spark, path, f"{TRANSACTIONS.schema}, trade_month string")


def write_monthly_partitions(transactions_df: DataFrame, path: str) -> None:
    """Overwrite the monthly partitions present in the input, rebalancing large months across tasks and files."""
    rebalanced_df = transactions_df.withColumn(
        "trade_month", _trade_month("date")
    ).hint("rebalance", "trade_month")
    build_partition_overwrite_writer(rebalanced_df, "trade_month").parquet(path)


def upsert_monthly_partitions(incoming_df: DataFrame, path: str) -> DataFrame:
    """Upsert one row per transaction and return the added, removed and changed row counts per month.

    A row whose date is corrected moves to its new month's partition. Unaffected partitions are not rewritten.
    """
    spark = incoming_df.sparkSession
    _recover_interrupted_runs(spark, path)
    existing_df = read_monthly_partitions(spark, path)
    with Scratch(spark) as scratch:
        incoming_df = scratch.keep(incoming_df)
        changes_df = scratch.keep(
            compute_changes(
                prune_to_batch_keys([existing_df], incoming_df, TRANSACTIONS),
                incoming_df,
                TRANSACTIONS,
            )
        )
        change_counts_df = checkpoint(_count_changes_per_month(existing_df, changes_df))
        if affected_months := change_counts_df.where("rewritten").collect():
            affected_df = existing_df.where(
                F.col("trade_month").isin(
                    [month.trade_month for month in affected_months]
                )
            )
            merged_df = upsert_by_key(
                affected_df.drop("trade_month"),
                changes_df.select(*TRANSACTIONS.columns),
                TRANSACTIONS.key,
            )
            emptied_months = [
                month.trade_month
                for month in affected_months
                if month.rows_before + month.added == month.removed
            ]
            _replace_monthly_partitions(merged_df, emptied_months, path)

    row_counts_df = (
        read_monthly_partitions(spark, path)
        .groupBy("trade_month")
        .agg(F.count("*").alias("rows_after"))
    )
    return (
        change_counts_df.join(row_counts_df, "trade_month", "left")
        .fillna({"rows_after": 0})
        .select("trade_month", "rows_before", "rows_after", *_CHANGE_TYPES, "rewritten")
    )


def upsert_monthly_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seed the monthly partitions from a dataset's stored transactions if needed, then upsert all its cycles."""
    path = out_dir or generate_temp_path(spark, "monthly-transactions")
    _recover_interrupted_runs(spark, path)
    if not files.visible_names(spark, path):
        _replace_monthly_partitions(read_table(spark, data_dir, TRANSACTIONS), [], path)
    responses = read_responses(spark, data_dir)
    return upsert_monthly_partitions(
        build_transaction_rows(
            FeedBatch(responses).transactions, responses.name_responses
        ),
        path,
    )


def _replace_monthly_partitions(
    transactions_df: DataFrame, emptied_months: list[str], path: str
) -> None:
    spark = transactions_df.sparkSession
    staging_path = f"{path}/_staged/{uuid.uuid4().hex}"
    write_monthly_partitions(transactions_df, f"{staging_path}/months")
    files.write_text_atomically(
        spark, f"{staging_path}/emptied.json", json.dumps(emptied_months)
    )
    _apply(spark, staging_path, path)
    fs, staged_data_path = files.resolve_hadoop_path(spark, f"{staging_path}/months")
    fs.delete(staged_data_path, True)


def _recover_interrupted_runs(spark: SparkSession, path: str) -> None:
    for run_id in files.visible_names(spark, f"{path}/_staged"):
        staged_names = files.visible_names(spark, f"{path}/_staged/{run_id}")
        if "emptied.json" in staged_names and "applied" not in staged_names:
            _apply(spark, f"{path}/_staged/{run_id}", path)


def _apply(spark: SparkSession, staging_path: str, target_path: str) -> None:
    staged_df = read_monthly_partitions(spark, f"{staging_path}/months")
    build_partition_overwrite_writer(staged_df, "trade_month").parquet(target_path)
    for month in json.loads(files.read_text(spark, f"{staging_path}/emptied.json")):
        truncate_partition(staged_df, target_path, "trade_month", month)
    files.write_text_atomically(spark, f"{staging_path}/applied", "")


def _trade_month(timestamp_column: str) -> Column:
    return F.coalesce(month_label(timestamp_column), F.lit("unknown"))


def _count_changes_per_month(
    existing_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    new_month = _trade_month("date")
    old_month = _trade_month("before.date")
    is_update = F.col("change_type") == UPDATE
    is_same_month_update = is_update & (new_month == old_month)
    event_dfs = [
        existing_df.select("trade_month", F.lit("rows_before").alias("event")),
        changes_df.select(
            new_month.alias("trade_month"),
            F.when(is_same_month_update, "changed").otherwise("added").alias("event"),
        ),
        changes_df.where(is_update & ~is_same_month_update).select(
            old_month.alias("trade_month"), F.lit("removed").alias("event")
        ),
    ]
    return (
        union_by_name(event_dfs)
        .groupBy("trade_month")
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(event)
                for event in ("rows_before", *_CHANGE_TYPES)
            )
        )
        .withColumn("rewritten", F.greatest(*_CHANGE_TYPES) > 0)
    )
