"""Poll the service and write its raw responses to a landing zone, which all downstream steps read from."""

import logging
from collections.abc import Callable
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeloom.feeds.delivery import FeedBatch
from tradeloom.feeds.items import (
    get_final_item_responses,
    build_item_requests,
    find_pending_item_requests,
)
from tradeloom.feeds.names import parse_name_entries, build_name_requests, with_names
from tradeloom.feeds.responses import Responses
from tradeloom.functions.aggregates import total
from tradeloom.functions.bodies import extract_field_values, record_count
from tradeloom.functions.values import usable_id
from tradeloom.monitoring.growth import compute_control_totals
from tradeloom.operators.joins import union_by_name
from tradeloom.operators.merge import reduce_per_key, stored_keys
from tradeloom.plans.sync import pending_cycles, seeded_warehouse, sync
from tradeloom.schemas import (
    CONTRACTS,
    ITEM_RESPONSES,
    ITEM_RETRIES,
    NAME_RESPONSES,
    POLL_KEY,
    RATE_LIMITED,
    RESPONSE_TABLES,
    SYNCED_TABLES,
)
from tradeloom.session import run_concurrently
from tradeloom.sinks.folders import write_and_reload_cycles
from tradeloom.sinks.warehouse import Warehouse
from tradeloom.sources.dataset import read_responses, read_table
from tradeloom.sources.http import Endpoints
from tradeloom.sources.landing import LandingZone
from tradeloom.sources.live import LiveService
from tradeloom.sources.recorded import RecordedService
from tradeloom.sources.replay import ReplayedService
from tradeloom.sources.service import Service
from tradeloom.workspace import Scratch, checkpoint, generate_temp_path

log = logging.getLogger(__name__)


def poll(
    service: Service,
    polls_df: DataFrame,
    find_existing_keys: Callable[[DataFrame], DataFrame],
    landing: LandingZone,
    then: Callable[[list[int], FeedBatch], object] | None = None,
) -> list[int]:
    """Land all responses needed to sync the given polls, mark their cycles complete and return those cycles.

    Fetches pages first, then the items of contracts not returned by ``find_existing_keys``, then the
    names of the item types seen in each poll. Stages run sequentially so that they never compete
    for the rate limit, and each is materialized before it is read to avoid duplicate requests.
    Item requests that failed in an earlier cycle are retried whenever their contract is listed.

    The ``then`` callback receives the completed cycles and their decoded pages, which are valid until it returns.
    """
    with Scratch(landing.spark) as scratch:
        polls_df = scratch.keep(polls_df)
        accounts_df = polls_df.select("account_ord", "character_id").distinct()
        cycles = sorted(
            row.cycle for row in polls_df.select("cycle").distinct().collect()
        )

        if earlier_cycles := [
            cycle for cycle in landing.announced() if cycle < min(cycles, default=cycle)
        ]:
            previous_responses = landing.read(accounts_df, earlier_cycles[-1:])
            retries_df = find_pending_item_requests(
                previous_responses.item_responses, previous_responses.item_retries
            ).withColumn("cycle", F.lit(cycles[0]))
            landing.land(ITEM_RETRIES, scratch.keep(retries_df), cycles)

        pages_df = scratch.keep(service.pages(polls_df))
        pages_by_table = {
            RESPONSE_TABLES[feed]: pages_df.where(F.col("feed") == feed)
            for feed in ("transactions", "contracts")
        }
        run_concurrently(
            landing.spark,
            *(
                partial(landing.land, table, df, cycles)
                for table, df in pages_by_table.items()
            ),
        )
        batch = FeedBatch(
            landing.read(accounts_df, cycles),
            keep_scans=scratch.keep,
            keep_records=scratch.keep,
        )

        def get_transaction_type_ids() -> DataFrame:
            # Decode full records only when there is a callback to reuse them.
            return (
                batch.transactions.select(*POLL_KEY, "type_id")
                if then
                else _extract_type_ids(batch.transaction_pages)
            )

        def fetch_item_type_ids() -> DataFrame:
            existing_keys_df = find_existing_keys(
                batch.contracts.select("contract_id").dropna()
            )
            requests_df = build_item_requests(
                batch.contracts, existing_keys_df, batch.responses.item_retries
            )
            landing.land(ITEM_RESPONSES, service.items(requests_df), cycles)
            return _extract_type_ids(
                get_final_item_responses(
                    landing.read(accounts_df, cycles).item_responses
                )
            )

        feed_type_ids = zip(
            ("transactions", "items"),
            run_concurrently(
                landing.spark, get_transaction_type_ids, fetch_item_type_ids
            ),
        )
        type_ids_df = union_by_name(
            df.withColumn("feed", F.lit(feed)) for feed, df in feed_type_ids
        )
        landing.land(
            NAME_RESPONSES,
            service.names(build_name_requests(type_ids_df, [*POLL_KEY, "feed"])),
            cycles,
        )
        landing.announce(cycles)
        if then:
            then(cycles, batch)
    return cycles


def plan_next_polls(
    accounts_df: DataFrame, landing: LandingZone, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one poll per account for the cycle after the latest landed or synced cycle.

    A cycle that was never marked complete is therefore retried.
    """
    synced_cycles = chain(*warehouse.latest().finished.values()) if warehouse else []
    return accounts_df.withColumn(
        "cycle", F.lit(max([*landing.announced(), *synced_cycles], default=0) + 1)
    )


def schedule_job(
    spark: SparkSession, job: Callable[[], object], interval: str = "24 hours"
) -> StreamingQuery:
    """Run a job now and then once per interval, until the returned query is stopped. A failed run is logged."""

    def run_job(tick_df: DataFrame, batch_id: int) -> None:
        try:
            job()
        except Exception:
            log.exception(
                "Run %d failed; the next one is due within %s.", batch_id, interval
            )

    tick_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = tick_stream.writeStream.foreachBatch(run_job).option(
        "checkpointLocation", generate_temp_path(spark, "ticks")
    )
    return writer.trigger(processingTime=interval).start()


def poll_live_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
    service_url: str | None = None,
    token_url: str | None = None,
) -> DataFrame:
    """Poll a dataset's accounts into a landing zone and return response and record counts per poll and feed.

    Given both URLs or a custom ``service``, this polls one new cycle and reads only the accounts
    and stored contracts from the dataset. Otherwise, the same poller replays all cycles from the
    dataset's recorded responses without using the network.
    """
    landing = LandingZone(spark, out_dir or generate_temp_path(spark, "landing"))
    responses = read_responses(spark, data_dir)
    service = service or _create_live_service(spark, service_url, token_url)
    find_existing_keys = partial(stored_keys, [read_table(spark, data_dir, CONTRACTS)])
    cycles = poll(
        *_resolve_service_and_polls(service, responses, landing),
        find_existing_keys,
        landing,
    )
    return (
        landing.read(responses.accounts, cycles)
        .stacked()
        .select(*POLL_KEY, "feed", "status", record_count().alias("records"))
        .groupBy(*POLL_KEY, "feed")
        .agg(
            F.count("*").alias("responses"),
            F.count("records").alias("good_responses"),
            F.count_if(F.col("status") == RATE_LIMITED).alias("rate_limited"),
            total("records").alias("records"),
        )
    )


def poll_and_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
    service_url: str | None = None,
    token_url: str | None = None,
) -> DataFrame:
    """Run the daily job end to end: poll as ``poll_live_service`` does, sync, and return the control totals."""
    warehouse = seeded_warehouse(spark, data_dir, out_dir, SYNCED_TABLES)
    landing = LandingZone(spark, f"{warehouse.root}/landing")
    responses = read_responses(spark, data_dir)
    service = service or _create_live_service(spark, service_url, token_url)
    find_existing_keys = partial(stored_keys, warehouse.layers(CONTRACTS))

    def sync_pending_cycles(polled_cycles: list[int], batch: FeedBatch) -> None:
        reusable_batch = (
            batch
            if polled_cycles
            == pending_cycles(warehouse, landing.announced(), SYNCED_TABLES)
            else None
        )
        sync(
            read_unsynced_responses(landing, responses.accounts, warehouse),
            warehouse,
            at_once=True,
            delivery=reusable_batch,
        )

    poll(
        *_resolve_service_and_polls(service, responses, landing, warehouse),
        find_existing_keys,
        landing,
        then=sync_pending_cycles,
    )
    return compute_control_totals(warehouse)


def read_unsynced_responses(
    landing: LandingZone, accounts_df: DataFrame, warehouse: Warehouse
) -> Responses:
    """Read the landed cycles not yet fully synced to the warehouse, including any backlog from earlier runs."""
    return landing.read(
        accounts_df, pending_cycles(warehouse, landing.announced(), SYNCED_TABLES)
    )


def poll_recorded_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Paginate both feeds for a dataset's polls, land the responses, and return each attempt with its wait time."""
    responses = read_responses(spark, data_dir)
    pages_df = (service or RecordedService(responses)).pages(responses.polls())
    landed_df = write_and_reload_cycles(
        pages_df, out_dir or generate_temp_path(spark, "polled-pages"), responses.cycles
    )
    return landed_df.select(
        "feed",
        "response_id",
        *POLL_KEY,
        "character_id",
        "page_no",
        "attempt",
        "status",
        "wait_seconds",
    )


def look_up_names(service: Service, type_ids_df: DataFrame) -> DataFrame:
    """Resolve each distinct ``type_id`` once, in maximum-size batches. A failed request affects only its own IDs."""
    requests_df = checkpoint(
        build_name_requests(type_ids_df.withColumn("feed", F.lit("all")), ["feed"])
    )
    entries_df = parse_name_entries(checkpoint(service.names(requests_df)))
    requested_ids_df = requests_df.select(
        F.explode("ids").alias("type_id"), "request_no"
    )
    names_df = reduce_per_key(
        entries_df, requested_ids_df.columns, ["pos"], last=["type_name"]
    )
    return with_names(requested_ids_df, names_df, requested_ids_df.columns).select(
        *requested_ids_df.columns, "resolved", "type_name"
    )


def batched_name_lookup(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Resolve every item type in a dataset's transaction and item responses, by default from its name directory."""
    responses = read_responses(spark, data_dir)
    type_ids_df = union_by_name(
        _extract_type_ids(responses.of_feed(feed)) for feed in ("transactions", "items")
    )
    return look_up_names(service or RecordedService(responses), type_ids_df)


def _extract_type_ids(responses_df: DataFrame) -> DataFrame:
    type_ids = F.transform(F.array_distinct(extract_field_values("type_id")), usable_id)
    return responses_df.select(*POLL_KEY, F.explode(type_ids).alias("type_id"))


def _create_live_service(
    spark: SparkSession, service_url: str | None, token_url: str | None
) -> Service | None:
    if bool(service_url) != bool(token_url):
        raise ValueError("give both service_url and token_url, or neither")
    return (
        LiveService.at(spark, Endpoints(service_url, token_url))
        if service_url
        else None
    )


def _resolve_service_and_polls(
    service: Service | None,
    responses: Responses,
    landing: LandingZone,
    warehouse: Warehouse | None = None,
) -> tuple[Service, DataFrame]:
    if service is not None:
        return service, plan_next_polls(responses.accounts, landing, warehouse)
    log.warning(
        "No live service given: the recorded responses stand in for the network."
    )
    return ReplayedService(responses), responses.polls()
