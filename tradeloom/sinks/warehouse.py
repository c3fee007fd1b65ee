"""Keyed Parquet tables with atomic multi-table commits.

    <root>/<table>/update_no=<n>/    rows written to the table by update n
    <root>/commits/<n>.json          commit manifest, written last; lists each table's updates

An update writes only inserted or updated rows, sorted by key, and readers apply the updated rows
over the inserted ones (merge-on-read). A merge therefore never rewrites or shuffles existing data:
it probes the stored keys, reads full rows only where keys match, and writes the changes.

Readers rely only on the latest commit. Files from an interrupted update are never visible, and no
file is ever overwritten. A warehouse supports one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable, Mapping
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom import files
from tradeloom.operators.joins import anti_join_keys
from tradeloom.operators.merge import (
    INSERT,
    UPDATE,
    compute_changes,
    keep_last,
    prune_to_batch_keys,
)
from tradeloom.schemas import Table
from tradeloom.session import run_concurrently
from tradeloom.sinks.folders import create_empty_df
from tradeloom.workspace import Scratch


@dataclass
class Commit:
    """Snapshot of the warehouse metadata after update ``number``.

    For each table, it records the ``finished`` cycles or stream batches, the ``updates`` to read
    (for a keyed table, the first is a full snapshot), and the ``columns``.
    """

    number: int = 0
    finished: dict[str, list[int]] = field(default_factory=dict)
    updates: dict[str, list[int]] = field(default_factory=dict)
    columns: dict[str, list[str]] = field(default_factory=dict)

    def updates_of(self, table: Table) -> list[int]:
        return self.updates.get(table.name, [])

    def finished_for(self, tables: Collection[Table]) -> list[int]:
        """Return the finished cycles for tables that are written together. Raise if they differ."""
        first, *others = (self.finished.get(table.name, []) for table in tables)
        if any(other != first for other in others):
            raise ValueError(
                f"{', '.join(table.name for table in tables)} are out of step; run a batch sync first"
            )
        return first

    def unfinished(self, cycles: Iterable[int], tables: Collection[Table]) -> list[int]:
        """Return the cycles not yet merged. Reject out-of-order cycles, which would overwrite newer data."""
        finished = self.finished_for(tables)
        pending = sorted(set(cycles) - set(finished))
        if pending and finished and pending[0] < finished[-1]:
            raise ValueError(
                f"cycle {pending[0]} came after cycle {finished[-1]} was merged"
            )
        return pending


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, fold_at: int = 16):
        """Open the warehouse at ``root``, which need not exist yet. Tables are compacted at ``fold_at`` updates."""
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.fold_at = max(fold_at, 3)
        self._commits_seen = 0

    def latest(self) -> Commit:
        commit_no = self._commits_seen or len(
            files.visible_names(self.spark, f"{self.root}/commits")
        )
        while files.exists(self.spark, self.commit_path(commit_no + 1)):
            commit_no += 1
        self._commits_seen = commit_no
        return self._commit(commit_no)

    def history(self) -> list[Commit]:
        """Return all commits, from the initial empty state to the latest."""
        return [
            self._commit(commit_no) for commit_no in range(self.latest().number + 1)
        ]

    def _commit(self, commit_no: int) -> Commit:
        return (
            Commit(
                **json.loads(files.read_text(self.spark, self.commit_path(commit_no)))
            )
            if commit_no
            else Commit()
        )

    def read(self, table: Table, commit: Commit | None = None) -> DataFrame:
        """Read a table as of a commit (the latest by default). A table that was never written is empty."""
        *updated_dfs, merged_df = self.layers(table, commit)
        for updated_df in updated_dfs:
            merged_df = anti_join_keys(
                merged_df, updated_df.select(*table.key)
            ).unionByName(updated_df)
        return merged_df.select(*table.columns)

    def layers(self, table: Table, commit: Commit | None = None) -> list[DataFrame]:
        """Return the latest version of each updated row, if any can exist, then all rows as originally inserted."""
        updates = (commit or self.latest()).updates_of(table)
        layers = [
            self.read_updates(table, updates).where(F.col("change_type") == INSERT)
        ]
        if table.key and len(updates) > 1:
            updated_df = self.read_updates(table, updates[1:]).where(
                F.col("change_type") == UPDATE
            )
            layers.insert(
                0,
                (
                    keep_last(updated_df, table.key, ["update_no"])
                    if len(updates) > 2
                    else updated_df
                ),
            )
        return [layer.select(*table.columns) for layer in layers]

    def read_updates(self, table: Table, updates: Iterable[int]) -> DataFrame:
        """Read the rows written by the given updates, including ``update_no`` and ``change_type``."""
        schema = f"{table.schema}, change_type string, update_no int"
        paths = [self.folder(table, update_no) for update_no in updates]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table.name}"
        )
        return reader.parquet(*paths).fillna({"change_type": INSERT})

    def folder(self, table: Table, update_no: int) -> str:
        return f"{self.root}/{table.name}/update_no={update_no}"

    def commit_path(self, update_no: int) -> str:
        return f"{self.root}/commits/{update_no:010d}.json"

    def begin(self) -> "Update":
        """Start an update. If the previous one was interrupted, first write an empty commit to skip its number."""
        update = Update(self, self.latest())
        dir_names = files.visible_names(self.spark, self.root)
        update_no = update.base.number + 1
        was_interrupted = any(
            files.exists(self.spark, f"{self.root}/{name}/update_no={update_no}")
            for name in dir_names
        )
        return Update(self, update.commit()) if was_interrupted else update

    def seed(self, tables: Mapping[Table, DataFrame]) -> "Warehouse":
        """Initialise tables from the given DataFrames. Existing tables are never overwritten."""
        update = self.begin()
        if missing := [table for table in tables if not update.base.updates_of(table)]:
            run_concurrently(
                self.spark,
                *(partial(update.replace, table, tables[table]) for table in missing),
            )
            update.commit()
        return self

    def add_missing_columns(self, table: Table) -> list[str]:
        """Evolve a table to its declared schema and return the added columns.

        No files are rewritten: a column missing from a file is read as null, in its declared position.
        """
        update = self.begin()
        existing_columns = update.base.columns.get(table.name, table.columns)
        if missing := [
            column for column in table.columns if column not in existing_columns
        ]:
            update.declare(table)
            update.commit()
        return missing

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` in a separate commit and read it back."""
        update = self.begin()
        update.replace(table, df)
        return self.read(table, update.commit())

    def fold(self, table: Table) -> None:
        """Compact a table's latest updates so that readers open fewer directories. The base snapshot is untouched.

        An earlier compaction is included only once the updates after it span as many commits as it does.
        """
        update = self.begin()
        updates = update.base.updates_of(table)
        candidates = (
            i
            for i in range(1, len(updates))
            if updates[i] - updates[i - 1] <= updates[-1] - updates[i]
        )
        start_index = next(candidates, len(updates) - 2)
        updates_df = self.read_updates(table, updates[start_index:])
        latest_df = (
            keep_last(updates_df, table.key, ["update_no"]) if table.key else updates_df
        )
        update.write(
            table,
            _repartition_by_key_range(latest_df.drop("update_no"), table),
            updates[:start_index],
        )
        update.commit()

    def superseded_folders(self, table: Table) -> list[str]:
        """List the directories that the latest commit does not reference. Deleting them is left to the operator."""
        commit = self.latest()
        unreferenced = sorted(
            set(range(1, commit.number)) - set(commit.updates_of(table))
        )
        return [
            path
            for update_no in unreferenced
            if files.exists(self.spark, path := self.folder(table, update_no))
        ]


class Update:
    """A transaction whose writes, at most one per table, become visible atomically on commit."""

    def __init__(self, warehouse: Warehouse, base: Commit):
        self.spark = warehouse.spark
        self.base = base
        self._warehouse = warehouse
        self._next = deepcopy(base)
        self._next.number += 1
        self._written: list[Table] = []

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the start of this update."""
        return self._warehouse.read(table, self.base)

    def layers(self, table: Table) -> list[DataFrame]:
        return self._warehouse.layers(table, self.base)

    def read_own(self, table: Table) -> DataFrame:
        """Read a table including this update's uncommitted write."""
        return self._warehouse.read(table, self._next)

    def merge(self, table: Table, batch_df: DataFrame) -> None:
        """Upsert a batch with one row per key using the table's merge rule. Create the table if it is missing."""
        with Scratch(self.spark) as scratch:
            batch_df = scratch.keep(batch_df.select(*table.columns))
            self.write_changes(
                table,
                compute_changes(
                    prune_to_batch_keys(self.layers(table), batch_df, table),
                    batch_df,
                    table,
                ),
            )

    def write_changes(self, table: Table, changes_df: DataFrame) -> None:
        """Write the output of ``operators.merge.compute_changes``."""
        if prior_updates := self.base.updates_of(table):
            compacted_df = _compact_partitions(
                changes_df.select(*table.columns, "change_type")
            )
            self.write(
                table, compacted_df.sortWithinPartitions(*table.key), prior_updates
            )
        else:
            self.replace(table, changes_df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to an unkeyed table."""
        self.write(
            table,
            _compact_partitions(df.select(*table.columns)),
            self.base.updates_of(table),
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.write(
            table, _repartition_by_key_range(df.select(*table.columns), table), []
        )

    def declare(self, table: Table) -> None:
        """Record a table's columns. Columns may be added but not dropped, which would lose data."""
        if dropped := set(self.base.columns.get(table.name, ())) - set(table.columns):
            raise ValueError(
                f"{table.name} has columns that this job does not know: {sorted(dropped)}"
            )
        self._next.columns[table.name] = list(table.columns)

    def commit(
        self, finished: Collection[int] = (), tables: Collection[Table] = ()
    ) -> Commit:
        """Commit the writes and mark the given cycles or batches as finished for ``tables``."""
        warehouse, commit = self._warehouse, self._next
        for table in tables:
            commit.finished[table.name] = sorted(
                {*commit.finished.get(table.name, ()), *finished}
            )
        files.write_text_atomically(
            self.spark, warehouse.commit_path(commit.number), json.dumps(asdict(commit))
        )
        for table in self._written:
            if len(commit.updates_of(table)) >= warehouse.fold_at:
                warehouse.fold(table)
        return commit

    def write(self, table: Table, df: DataFrame, prior_updates: list[int]) -> None:
        """Write ``df`` as a new update on top of ``prior_updates``."""
        self.add_folder(table, df.write.parquet, prior_updates)

    def add_folder(
        self, table: Table, write_fn: Callable[[str], None], prior_updates: list[int]
    ) -> None:
        """Call ``write_fn`` with this update's directory path and register it on top of ``prior_updates``."""
        if files.exists(self.spark, self._warehouse.commit_path(self._next.number)):
            raise FileExistsError(
                f"update {self._next.number} was already committed by another writer"
            )
        self.declare(table)
        write_fn(self._warehouse.folder(table, self._next.number))
        self._next.updates[table.name] = [*prior_updates, self._next.number]
        self._written.append(table)


def _repartition_by_key_range(df: DataFrame, table: Table) -> DataFrame:
    """Range-partition by key so that key filters can skip files. Adaptive execution sizes the partitions."""
    return (
        df.repartitionByRange(*table.key).sortWithinPartitions(*table.key)
        if table.key
        else _compact_partitions(df)
    )


def _compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance to avoid small files, since changes and rejects are a few rows spread across many tasks."""
    return df.hint("rebalance")
