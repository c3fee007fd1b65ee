"""Landing zone for raw responses, written by polls and consumed by streaming jobs.

    <root>/<response table>/cycle=<n>/    raw responses
    <root>/item_retries/cycle=<n>/        contracts whose items earlier cycles failed to fetch
    <root>/ready/<sequence>.json          ready marker listing fully landed cycles

A scan can be validated only after all its pages have landed. Streams therefore read only the cycles
listed in ready markers, so they never see a partial cycle on any file system.
"""

import json
from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradeloom import files
from tradeloom.feeds.responses import Responses
from tradeloom.schemas import ACCOUNTS, ITEM_RETRIES, Table
from tradeloom.session import run_concurrently
from tradeloom.sinks.folders import create_empty_df, write_cycle_partitions


class LandingZone:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._announcements = f"{self.root}/ready"

    def land(
        self, table: Table, responses_df: DataFrame, cycles: Collection[int] = ()
    ) -> None:
        """Write responses to a landing table, overwriting the partitions for their ``cycles``."""
        write_cycle_partitions(
            responses_df.select(*table.columns),
            f"{self.root}/{table.name}",
            lambda: cycles,
        )

    def land_tables(self, responses: Responses, tables: Iterable[Table]) -> None:
        run_concurrently(
            self.spark,
            *(partial(self.land, table, responses.table(table)) for table in tables),
        )

    def announce(self, cycles: Iterable[int]) -> None:
        """Write a ready marker for cycles that have fully landed."""
        file_name = (
            f"{len(files.visible_names(self.spark, self._announcements)):010d}.json"
        )
        lines = "".join(json.dumps({"cycle": cycle}) + "\n" for cycle in cycles)
        if lines:
            files.write_text_atomically(
                self.spark, f"{self._announcements}/{file_name}", lines
            )

    def announced(self) -> list[int]:
        """Return the fully landed cycles in ascending order."""
        if not files.visible_names(self.spark, self._announcements):
            return []
        return sorted(
            {
                row.cycle
                for row in self.spark.read.schema("cycle int")
                .json(self._announcements)
                .collect()
            }
        )

    def announcement_stream(self) -> DataFrame:
        """Return a stream with one ``cycle`` row per cycle marked ready."""
        files.make_folder(self.spark, self._announcements)
        return self.spark.readStream.schema("cycle int").json(self._announcements)

    def response_stream(self, table: Table) -> DataFrame:
        """Stream a table's responses as they land, including those from incomplete cycles."""
        table_dir = f"{self.root}/{table.name}"
        files.make_folder(self.spark, table_dir)
        file_schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in table.types.items()
            if name != "cycle"
        )
        return (
            self.spark.readStream.schema(file_schema)
            .option("recursiveFileLookup", True)
            .parquet(table_dir)
        )

    def read(self, accounts_df: DataFrame, cycles: Collection[int]) -> Responses:
        """Read the responses for the given cycles without listing files in other partitions."""

        def read_table(table: Table) -> DataFrame:
            return accounts_df if table == ACCOUNTS else self._read(table, cycles)

        has_retries = files.visible_names(
            self.spark, f"{self.root}/{ITEM_RETRIES.name}"
        )
        return Responses(
            self.spark, read_table, read_table(ITEM_RETRIES) if has_retries else None
        )

    def _read(self, table: Table, cycles: Collection[int]) -> DataFrame:
        table_dir = f"{self.root}/{table.name}"
        partition_names = {f"cycle={cycle}" for cycle in cycles}
        paths = [
            f"{table_dir}/{name}"
            for name in files.visible_names(self.spark, table_dir)
            if name in partition_names
        ]
        if not paths:
            return create_empty_df(self.spark, table.schema)
        return (
            self.spark.read.schema(table.schema)
            .option("basePath", table_dir)
            .parquet(*paths)
            .select(*table.columns)
        )
