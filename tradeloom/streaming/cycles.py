"""Streaming queries that process complete cycles in micro-batches.

State is stored in warehouse tables and committed together with the output. It never expires and grows
with the history, so it is kept in files and joined to each batch rather than held in executor memory.
Each commit records the cycles it completes, which makes reprocessing a batch idempotent.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradeloom.feeds.responses import Responses
from tradeloom.schemas import Table
from tradeloom.session import run_concurrently
from tradeloom.sinks.warehouse import Update, Warehouse
from tradeloom.sources.dataset import read_responses
from tradeloom.sources.landing import LandingZone


@dataclass(frozen=True)
class CycleStream:
    """A ``step`` that writes the changes for a batch of complete cycles, plus its input and output tables.

    Cycles must arrive in ascending order and are processed once. Set ``any_order`` if the step
    handles out-of-order and duplicate cycles itself.
    """

    step: Callable[[Responses, Update], None]
    reads: Collection[Table]
    writes: Collection[Table]
    any_order: bool = False


def start(
    writer: DataStreamWriter, warehouse: Warehouse, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under the warehouse root.

    The query polls every ``trigger_interval``. Without one, it processes all available input and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{warehouse.root}/progress")
        .trigger(**trigger)
        .start()
    )


def start_cycle_stream(
    stream: CycleStream,
    landing: LandingZone,
    accounts: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply the stream's step to each micro-batch of newly announced cycles and commit the result."""

    def process_batch(announcements: DataFrame, batch_id: int) -> None:
        update = warehouse.begin()
        announced_cycles = [row.cycle for row in announcements.collect()]
        cycles = (
            announced_cycles
            if stream.any_order
            else update.base.unfinished(announced_cycles, stream.writes)
        )
        if cycles and not accounts.isEmpty():
            stream.step(landing.read(accounts, cycles), update)
            update.commit(cycles, stream.writes)

    return start(
        landing.announcement_stream().writeStream.foreachBatch(process_batch),
        warehouse,
        trigger_interval,
    )


def lowest_then_rest(cycles: Sequence[int]) -> list[Sequence[int]]:
    return [cycles[:1], cycles[1:]]


def replay_cycles(
    spark: SparkSession,
    data_dir: str,
    stream: CycleStream,
    warehouse: Warehouse,
    schedule: Callable[[Sequence[int]], Iterable[Sequence[int]]] = lowest_then_rest,
) -> None:
    """Copy a dataset's responses to the landing zone unchanged and run a stream over them.

    ``schedule`` splits the cycles into groups that are announced together. The query restarts
    between groups, so it must recover from its checkpoint and tables alone.
    """
    responses = read_responses(spark, data_dir)
    landing = LandingZone(spark, f"{warehouse.root}/landing")
    _, all_cycles = run_concurrently(
        spark, lambda: landing.land_tables(responses, stream.reads), responses.cycles
    )
    for cycles in filter(None, schedule(all_cycles)):
        landing.announce(cycles)
        start_cycle_stream(
            stream, landing, responses.accounts, warehouse
        ).awaitTermination()
