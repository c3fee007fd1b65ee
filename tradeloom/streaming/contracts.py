"""Event streams for first-seen contracts and contract status changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.feeds.delivery import FeedBatch
from tradeloom.feeds.items import build_item_requests, listings
from tradeloom.feeds.records import filter_valid_records
from tradeloom.feeds.responses import Responses
from tradeloom.functions.aggregates import coalesce_zero
from tradeloom.monitoring.contracts import detect_status_changes, extract_status_reports
from tradeloom.operators.merge import reduce_per_key
from tradeloom.operators.ordered import with_row_number
from tradeloom.schemas import (
    ARRIVAL_ORDER,
    CONTRACT_PAGES,
    CONTRACTS,
    TRANSACTION_PAGES,
    Table,
)
from tradeloom.session import run_concurrently
from tradeloom.sinks.warehouse import Update, Warehouse
from tradeloom.sources.dataset import read_table
from tradeloom.streaming.cycles import CycleStream, replay_cycles
from tradeloom.workspace import Scratch, generate_temp_path

KNOWN_CONTRACTS = Table("known_contracts", "contract_id bigint", key=("contract_id",))
FIRST_SEEN_CONTRACTS = Table(
    "first_sightings",
    "cycle int, contract_id bigint, account_ord bigint, character_id bigint, type string, is_valid boolean",
)

LAST_STATUSES = Table(
    "last_statuses", "contract_id bigint, status string, alerts int", ("contract_id",)
).updating_all()
STATUS_ALERTS = Table(
    "status_alerts",
    "contract_id bigint, alert_no int, cycle int, account_ord bigint, old_status string, new_status string",
)

_PAGE_TABLES = (TRANSACTION_PAGES, CONTRACT_PAGES)


def first_seen_step(responses: Responses, update: Update) -> None:
    """Emit an item request for each new item contract and mark valid contracts as known."""
    spark = responses.spark
    with Scratch(spark) as scratch:
        records = scratch.keep(listings(FeedBatch(responses).contracts))
        run_concurrently(
            spark,
            lambda: update.append(
                FIRST_SEEN_CONTRACTS,
                build_item_requests(records, update.read(KNOWN_CONTRACTS)),
            ),
            lambda: update.merge(
                KNOWN_CONTRACTS,
                filter_valid_records(records).select("contract_id").distinct(),
            ),
        )


FIRST_SEEN_STREAM = CycleStream(
    first_seen_step, reads=_PAGE_TABLES, writes=(FIRST_SEEN_CONTRACTS, KNOWN_CONTRACTS)
)


def stream_first_seen_contracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream a dataset's cycles across a query restart and return the emitted item requests."""
    warehouse = Warehouse(spark, out_dir or generate_temp_path(spark, "first-seen"))
    warehouse.seed({KNOWN_CONTRACTS: read_table(spark, data_dir, CONTRACTS)})
    replay_cycles(spark, data_dir, FIRST_SEEN_STREAM, warehouse)
    return warehouse.read(FIRST_SEEN_CONTRACTS)


def status_alert_step(responses: Responses, update: Update) -> None:
    """Emit a numbered alert for each change to a known status and upsert the latest status per contract."""
    spark = responses.spark
    stored_statuses = update.read(LAST_STATUSES)
    with Scratch(spark) as scratch:
        reports = scratch.keep(extract_status_reports(FeedBatch(responses).contracts))
        status_changes = scratch.keep(detect_status_changes(reports, stored_statuses))
        alerts = with_row_number(
            status_changes, ["contract_id"], ARRIVAL_ORDER, "place"
        ).withColumn("alert_no", (coalesce_zero("alerts") + F.col("place")).cast("int"))
        latest_statuses = (
            reduce_per_key(reports, ["contract_id"], ARRIVAL_ORDER, last=["status"])
            .join(status_changes.groupBy("contract_id").count(), "contract_id", "left")
            .join(stored_statuses.drop("status"), "contract_id", "left")
            .withColumn(
                "alerts", (coalesce_zero("alerts") + coalesce_zero("count")).cast("int")
            )
        )
        run_concurrently(
            spark,
            lambda: update.append(STATUS_ALERTS, alerts),
            lambda: update.merge(LAST_STATUSES, latest_statuses),
        )


STATUS_ALERT_STREAM = CycleStream(
    status_alert_step, reads=_PAGE_TABLES, writes=(STATUS_ALERTS, LAST_STATUSES)
)


def stream_status_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream a dataset's cycles across a query restart and return the emitted status alerts."""
    warehouse = Warehouse(spark, out_dir or generate_temp_path(spark, "status-alerts"))
    warehouse.seed(
        {
            LAST_STATUSES: read_table(spark, data_dir, CONTRACTS).withColumn(
                "alerts", F.lit(0)
            )
        }
    )
    replay_cycles(spark, data_dir, STATUS_ALERT_STREAM, warehouse)
    return warehouse.read(STATUS_ALERTS)
