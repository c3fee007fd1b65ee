"""Poll a trading service, store its data in keyed tables, and run jobs on them."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradeloom.jobs import Jobs, get_all_jobs
from tradeloom.operators.merge import stored_keys
from tradeloom.plans.database_sync import sync_database
from tradeloom.plans.polling import (
    plan_next_polls,
    poll,
    schedule_job,
    read_unsynced_responses,
)
from tradeloom.plans.sync import sync
from tradeloom.schemas import ACCOUNTS, CONTRACTS, SYNCED_TABLES
from tradeloom.session import build_session
from tradeloom.sinks.database import Database
from tradeloom.sinks.warehouse import Warehouse
from tradeloom.sources.dataset import table_path
from tradeloom.sources.http import MAX_ATTEMPTS, Endpoints
from tradeloom.sources.landing import LandingZone
from tradeloom.sources.live import LiveService
from tradeloom.streaming.cycles import start_cycle_stream
from tradeloom.streaming.tables import SYNC_STREAM

_LOCATION_HELP = {
    "data": "a dataset: a folder with one <table>.parquet per table, or a warehouse",
    "accounts": "a Parquet table, or a .csv file with a header, of account_ord and character_id",
    "landing": "the folder in which responses land",
    "warehouse": "the folder of the keyed tables",
}


def list_jobs(options: argparse.Namespace) -> None:
    """List all jobs with their descriptions."""
    for name, job in options.jobs.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def run_job(options: argparse.Namespace) -> None:
    """Run one job on a dataset."""
    job = options.jobs[options.job]
    params = dict(options.set, **({"out_dir": options.out} if options.out else {}))
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(params.keys() - accepted):
        raise SystemExit(
            f"{options.job} takes no {', '.join(unknown)}; it takes {', '.join(accepted) or 'only data'}"
        )
    result = job(build_session(), options.data, **params)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=False)


def poll_service(options: argparse.Namespace) -> None:
    """Poll the live service for every account and sync the landed responses, once or on a schedule."""
    spark = build_session(settings={"spark.speculation": "false"})
    landing = LandingZone(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    endpoints = Endpoints(options.service_url, options.token_url)
    service = LiveService.at(
        spark,
        endpoints,
        options.workers,
        options.requests_per_second,
        options.max_attempts,
    )
    database = _make_database(spark, options.jdbc_url) if options.jdbc_url else None

    def run_cycle() -> None:
        accounts = _read_accounts(spark, options.accounts)
        if database:
            database.prepare(CONTRACTS)
            find_stored_keys = partial(database.stored_keys, CONTRACTS)
        else:
            find_stored_keys = partial(stored_keys, warehouse.layers(CONTRACTS))
        poll(
            service,
            plan_next_polls(accounts, landing, warehouse),
            find_stored_keys,
            landing,
        )
        if database:
            sync_database(
                read_unsynced_responses(landing, accounts, warehouse),
                database,
                warehouse,
            )
        elif not options.land_only:
            sync(read_unsynced_responses(landing, accounts, warehouse), warehouse)

    if options.every:
        schedule_job(spark, run_cycle, options.every).awaitTermination()
    else:
        run_cycle()


def follow_landing(options: argparse.Namespace) -> None:
    """Run a streaming sync of the cycles that a poller writes to the landing zone."""
    spark = build_session()
    landing = LandingZone(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    start_cycle_stream(
        SYNC_STREAM,
        landing,
        _read_accounts(spark, options.accounts),
        warehouse,
        options.every,
    ).awaitTermination()


def export_tables(options: argparse.Namespace) -> None:
    """Export a warehouse's current tables as a new plain Parquet dataset for other engines."""
    warehouse = Warehouse(build_session(), options.warehouse)
    commit = warehouse.latest()
    for table in SYNCED_TABLES:
        warehouse.read(table, commit).write.parquet(table_path(options.data, table))


def import_tables(options: argparse.Namespace) -> None:
    """Seed a warehouse from the three tables of an existing database, without modifying the database."""
    spark = build_session()
    database = _make_database(spark, options.jdbc_url)
    Warehouse(spark, options.warehouse).seed(
        {table: database.read(table) for table in SYNCED_TABLES}
    )


class Program:
    """A CLI that lists and runs the given jobs and can be extended with more subcommands."""

    def __init__(self, name: str, description: str, jobs: Jobs):
        self._parser = argparse.ArgumentParser(prog=name, description=description)
        self._parser.set_defaults(jobs=jobs)
        self._commands = self._parser.add_subparsers(required=True)
        self.command("list", list_jobs)

        run_parser = self.command("run", run_job, "data")
        run_parser.add_argument("job", choices=jobs, metavar="JOB")
        run_parser.add_argument(
            "--out", help="where a job that writes tables keeps them"
        )
        run_parser.add_argument(
            "--set",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "TEXT"),
            help="a parameter of the job",
        )
        run_parser.add_argument(
            "--result",
            help="write the job's rows here as Parquet instead of showing the first few",
        )

    def command(
        self, name: str, handler: Callable[..., None], *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = self._commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_LOCATION_HELP[option]
            )
        return subparser

    def run(self, argv: Sequence[str] | None) -> None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
        options = self._parser.parse_args(argv)
        options.action(options)


def main(argv: Sequence[str] | None = None) -> None:
    program = Program("tradeloom", __doc__, get_all_jobs())

    poll_parser = program.command(
        "poll", poll_service, "accounts", "landing", "warehouse"
    )
    poll_parser.add_argument("--service-url", required=True)
    poll_parser.add_argument("--token-url", required=True)
    poll_parser.add_argument(
        "--workers",
        type=int,
        default=8,
        help="how many tasks talk to the service at once",
    )
    poll_parser.add_argument(
        "--requests-per-second",
        type=float,
        default=10,
        help="the limit for all tasks together",
    )
    poll_parser.add_argument(
        "--max-attempts",
        type=int,
        default=MAX_ATTEMPTS,
        help="per rate-limited request and cycle",
    )
    poll_parser.add_argument(
        "--every", help="keep polling at this interval, such as '24 hours'"
    )
    sink_group = poll_parser.add_mutually_exclusive_group()
    sink_group.add_argument(
        "--jdbc-url",
        help="sync into this database; the warehouse then keeps only the reports",
    )
    sink_group.add_argument(
        "--land-only", action="store_true", help="leave the sync to the follow command"
    )

    follow_parser = program.command(
        "follow", follow_landing, "accounts", "landing", "warehouse"
    )
    follow_parser.add_argument(
        "--every", help="keep looking for cycles at this interval, such as '5 minutes'"
    )

    program.command("export", export_tables, "warehouse", "data")
    program.command("import", import_tables, "warehouse").add_argument(
        "--jdbc-url", required=True
    )
    program.run(argv)


def _read_accounts(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(ACCOUNTS.schema)
    return (
        reader.csv(path, header=True, mode="FAILFAST")
        if path.endswith(".csv")
        else reader.parquet(path)
    )


def _make_database(spark: SparkSession, url: str) -> Database:
    credentials = {
        name: os.environ.get(f"TRADELOOM_DB_{name.upper()}")
        for name in ("user", "password")
    }
    return Database(
        spark, url, {name: value for name, value in credentials.items() if value}
    )
