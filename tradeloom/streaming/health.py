"""Rate limit and error metrics per feed over sliding windows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeloom.feeds.responses import without_copies
from tradeloom.functions.bodies import wait_seconds
from tradeloom.operators.joins import union_by_name
from tradeloom.schemas import OK, RATE_LIMITED, RESPONSE_TABLES, Table
from tradeloom.session import build_stateful_session
from tradeloom.sinks.warehouse import Warehouse
from tradeloom.sources.dataset import read_responses
from tradeloom.sources.landing import LandingZone
from tradeloom.streaming.cycles import start
from tradeloom.workspace import generate_temp_path

RESPONSE_HEALTH = Table(
    "response_health",
    "feed string, period_start timestamp_ntz, responses bigint, ok bigint, limited bigint, "
    "network_errors bigint, other_errors bigint, wait_seconds bigint",
    key=("feed", "period_start"),
).updating_all()


def _deduplicate_before_shuffle(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication only runs after the shuffle. This stateless pass reduces the skew
    caused by sending many duplicates to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def aggregate_health_by_window(
    responses: DataFrame,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
) -> DataFrame:
    """Count each feed's responses by outcome over sliding windows, for batch or streaming input.

    No watermark is set because each response must be counted once, however late it or a duplicate
    arrives. Streaming state therefore retains one entry for every response ID.
    """
    status = F.col("status")
    return (
        responses.select(
            "feed", "response_id", "received_at", "status", "reset_seconds"
        )
        .transform(_deduplicate_before_shuffle)
        .transform(without_copies, ["response_id", "feed"])
        .groupBy("feed", F.window("received_at", window_duration, slide_duration))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(status == OK).alias("ok"),
            F.count_if(status == RATE_LIMITED).alias("limited"),
            F.count_if(status.isNull()).alias("network_errors"),
            F.count_if(~status.isin(OK, RATE_LIMITED)).alias("other_errors"),
            F.sum(wait_seconds()).alias("wait_seconds"),
        )
        .withColumn("period_start", F.col("window.start"))
        .select(*RESPONSE_HEALTH.columns)
    )


def start_health_stream(
    landing: LandingZone, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts health metrics as responses arrive. Response bodies are never read."""
    landing = LandingZone(build_stateful_session(landing.spark), landing.root)
    responses = union_by_name(
        landing.response_stream(table).withColumn("feed", F.lit(feed))
        for feed, table in RESPONSE_TABLES.items()
    )

    def upsert_batch(window_metrics: DataFrame, batch_id: int) -> None:
        update = warehouse.begin()
        update.merge(RESPONSE_HEALTH, window_metrics)
        update.commit()

    return start(
        aggregate_health_by_window(responses)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch),
        warehouse,
        trigger_interval,
    )


def stream_response_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream a dataset's latest cycle, then the rest after a restart, and return metrics per feed and window."""
    warehouse = Warehouse(
        spark, out_dir or generate_temp_path(spark, "response-health")
    )
    landing = LandingZone(spark, f"{warehouse.root}/landing")
    responses = read_responses(spark, data_dir)
    is_latest = F.col("cycle").isin(responses.cycles()[-1:])
    for condition in (is_latest, ~is_latest):
        landing.land_tables(responses.where(condition), RESPONSE_TABLES.values())
        start_health_stream(landing, warehouse).awaitTermination()
    return warehouse.read(RESPONSE_HEALTH)
