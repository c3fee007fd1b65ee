"""Resolve item type names from a poll's lookups or from the name directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.bodies import parse_raw_records
from tradeloom.functions.trades import placeholder_name
from tradeloom.functions.values import usable_id
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.merge import reduce_per_key
from tradeloom.operators.ordered import with_row_number
from tradeloom.schemas import IDS_PER_NAME_REQUEST, ITEM_CATEGORY
from tradeloom.workspace import checkpoint


def build_name_requests(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Batch each group's distinct type ids into the fewest requests, each with a 1-based ``request_no`` and ``ids``."""
    type_ids = checkpoint(
        records.select(*group_cols, "type_id").dropna(subset="type_id").distinct()
    )
    request_no = (
        F.ceil(F.col("place") / IDS_PER_NAME_REQUEST).cast("int").alias("request_no")
    )
    return (
        with_row_number(type_ids, group_cols, ["type_id"], "place")
        .groupBy(*group_cols, request_no)
        .agg(F.sort_array(F.collect_list("type_id")).alias("ids"))
    )


def parse_name_entries(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per item entry, adding ``pos``, ``type_id`` and ``type_name``.

    An item entry with no id or name key makes the rest of its response unreliable, so that entry
    and all later ones are dropped.
    """

    def is_malformed(entry: Column) -> Column:
        has_required_keys = F.map_contains_key(entry, "id") & F.map_contains_key(
            entry, "name"
        )
        return (entry["category"] == ITEM_CATEGORY) & ~has_required_keys

    first_malformed_pos = F.array_position(F.transform("entries", is_malformed), True)
    entry = F.col("entry")
    return (
        responses.withColumn("entries", parse_raw_records(["name"]))
        .withColumn("first_broken", first_malformed_pos)
        .select("*", F.posexplode_outer("entries").alias("pos", "entry"))
        .where(
            (F.col("first_broken") == 0) | (F.col("pos") + 1 < F.col("first_broken"))
        )
        .where(entry["category"] == ITEM_CATEGORY)
        .withColumns({"type_id": usable_id(entry["id"]), "type_name": entry["name"]})
        .dropna(subset="type_id")
        .drop("body", "entries", "entry", "first_broken")
    )


def with_poll_names(df: DataFrame, name_responses: DataFrame, feed: str) -> DataFrame:
    """Add ``type_name`` using only the lookups that each row's own poll made for the given feed."""
    join_keys = ["account_ord", "type_id", "cycle"]
    entries = parse_name_entries(name_responses.where(F.col("feed") == feed))
    return with_names(
        df,
        reduce_per_key(entries, join_keys, ["response_id", "pos"], last=["type_name"]),
        join_keys,
    )


def with_directory_names(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the current ``type_name`` from the name directory."""
    names = directory.where(F.col("category") == ITEM_CATEGORY).select(
        F.col("entry_id").alias("type_id"), F.col("name").alias("type_name")
    )
    return with_names(df, names, ["type_id"])


def with_names(df: DataFrame, names: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Add ``resolved`` and ``type_name``. Matched names are kept even if null; unmatched rows get the placeholder."""
    joined = lookup_join(
        df.drop("type_name"),
        names.withColumn("resolved", F.lit(True)),
        join_keys,
        "left",
    )
    is_resolved = F.col("resolved").isNotNull()
    return joined.withColumns(
        {
            "type_name": F.when(is_resolved, F.col("type_name")).otherwise(
                placeholder_name()
            ),
            "resolved": is_resolved,
        }
    )
