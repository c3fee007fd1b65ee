"""Sessionization of trades per character, with support for late and out-of-order data.

Spark's ``session_window`` emits a session only after a watermark has closed it, and then drops
late trades. This module stores sessions in a table so that a late trade can still extend or merge them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeloom import files
from tradeloom.functions.aggregates import total
from tradeloom.functions.nulls import all_not_null
from tradeloom.functions.trades import has_value, trade_value
from tradeloom.operators.joins import union_by_name
from tradeloom.schemas import TRANSACTIONS, Table
from tradeloom.sinks.warehouse import Warehouse
from tradeloom.sources.dataset import read_table
from tradeloom.streaming.cycles import start
from tradeloom.workspace import Scratch, generate_temp_path

SESSIONS = Table(
    "trading_sessions",
    "character_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, trades bigint, "
    "bought double, sold double",
    key=("character_id", "session_start"),
).updating_all()

GAP_MINUTES = 30
_GAP = timedelta(minutes=GAP_MINUTES)
_TRADE_COLUMNS = ("character_id", "date", "unit_price", "quantity", "is_buy_order")
_METRIC_COLUMNS = ("trades", "bought", "sold")


def build_partial_sessions(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate trades into one partial session per character and tumbling window.

    The window duration equals the session gap, so trades in the same window always share a session.
    This caps each character at 48 rows per day, regardless of trade volume.
    """
    value = F.when(has_value(), trade_value())
    return (
        transactions.where(all_not_null("character_id", "date"))
        .groupBy("character_id", F.window("date", f"{GAP_MINUTES} minutes"))
        .agg(
            F.min("date").alias("session_start"),
            F.max("date").alias("session_end"),
            F.count("*").alias("trades"),
            total(value, where=F.col("is_buy_order")).alias("bought"),
            total(value, where=~F.col("is_buy_order")).alias("sold"),
        )
        .drop("window")
    )


def merge_sessions(
    stored_sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Merge new partial sessions with each other and with stored sessions within the session gap.

    A stored session that is merged into an earlier one is returned with zero trades, as a tombstone.
    """
    time_bounds = partial_sessions.groupBy("character_id").agg(
        F.min("session_start").alias("earliest"), F.max("session_end").alias("latest")
    )
    candidate_sessions = (
        stored_sessions.join(time_bounds, "character_id")
        .where(
            (F.col("earliest") - F.col("session_end") < _GAP)
            & (F.col("session_start") - F.col("latest") < _GAP)
        )
        .select(*SESSIONS.columns, F.lit(True).alias("is_stored"))
    )
    character_window = Window.partitionBy("character_id").orderBy("session_start")
    idle_time = F.col("session_start") - F.max("session_end").over(
        character_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_boundary = F.when(
        idle_time.isNull() | (idle_time >= _GAP), F.col("session_start")
    )

    # Emit a stored session under both its old and new start times, but count its metrics only under the new one.
    start_times = F.array_distinct(
        F.array_compact(
            F.array("new_start", F.when(F.col("is_stored"), F.col("session_start")))
        )
    )
    is_new_start = F.col("session_start") == F.col("new_start")
    return (
        union_by_name([candidate_sessions, partial_sessions])
        .withColumn("opening", session_boundary)
        .withColumn("new_start", F.max("opening").over(character_window))
        .withColumn("session_start", F.explode(start_times))
        .groupBy(*SESSIONS.key)
        .agg(
            F.max("session_end").alias("session_end"),
            *(total(name, is_new_start).alias(name) for name in _METRIC_COLUMNS),
        )
    )


def read_current_sessions(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(SESSIONS).where(F.col("trades") > 0)


def start_session_stream(
    transactions: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts trading sessions. The transaction stream must already be deduplicated."""

    def process_batch(trades: DataFrame, batch_id: int) -> None:
        update = warehouse.begin()
        if batch_id not in update.base.finished_for([SESSIONS]):
            with Scratch(warehouse.spark) as scratch:
                partial_sessions = scratch.keep(build_partial_sessions(trades))
                update.merge(
                    SESSIONS,
                    merge_sessions(read_current_sessions(warehouse), partial_sessions),
                )
            update.commit([batch_id], [SESSIONS])

    return start(
        transactions.select(*_TRADE_COLUMNS).writeStream.foreachBatch(process_batch),
        warehouse,
        trigger_interval,
    )


def stream_trading_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream a dataset's buys, then its other trades as late data after a restart, and return the sessions."""
    warehouse = Warehouse(
        spark, out_dir or generate_temp_path(spark, "trading-sessions")
    )
    landing_dir = f"{warehouse.root}/landing"
    transactions = read_table(spark, data_dir, TRANSACTIONS)
    is_buy = F.col("is_buy_order").eqNullSafe(True)

    def write_if_missing(name: str, condition: Column) -> bool:
        """Write the matching trades unless their completion marker exists, and return whether they were written.

        Partial output from an interrupted run is overwritten.
        """
        marker_path = f"{warehouse.root}/landed/{name}"
        if is_missing := not files.exists(spark, marker_path):
            transactions.where(condition).select(*_TRADE_COLUMNS).write.mode(
                "overwrite"
            ).parquet(f"{landing_dir}/{name}")
            files.write_text_atomically(spark, marker_path, "")
        return is_missing

    def process_available_trades() -> None:
        stream = (
            spark.readStream.schema(TRANSACTIONS.schema)
            .option("recursiveFileLookup", True)
            .parquet(landing_dir)
        )
        start_session_stream(stream, warehouse).awaitTermination()

    # If an earlier run wrote the buys, it may have left partial output in "others", which the stream must not read.
    if write_if_missing("buys", is_buy):
        process_available_trades()
    write_if_missing("others", ~is_buy)
    process_available_trades()
    return read_current_sessions(warehouse)
