"""Keyed merges. One implementation covers full upsert, selected-column upsert and insert-if-absent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.operators.joins import union_by_name, semi_join_keys
from tradeloom.schemas import Table

INSERT = "insert"
UPDATE = "update"


def reduce_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    first: Sequence[str] = (),
    last: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, taking the ``first`` columns from its first row and ``last`` from its last.

    Nulls are not skipped. Uses an aggregate rather than a window, so each task reduces a hot key to
    one row before the shuffle. The aggregation is sort-based, so list the most selective key column first.
    """
    sort_key = F.struct(*order_cols)
    aggregates = {
        name: agg_func(F.struct(*columns), sort_key).alias(name)
        for name, agg_func, columns in (
            ("_first", F.min_by, first),
            ("_last", F.max_by, last),
        )
        if columns
    }
    if not aggregates:
        return df.select(*key_cols).distinct()
    return (
        df.groupBy(*key_cols)
        .agg(*aggregates.values())
        .select(*key_cols, *(f"{name}.*" for name in aggregates))
    )


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order."""
    return reduce_per_key(
        df,
        key_cols,
        order_cols,
        first=[name for name in df.columns if name not in key_cols],
    )


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row in sort order."""
    return reduce_per_key(
        df,
        key_cols,
        order_cols,
        last=[name for name in df.columns if name not in key_cols],
    )


def stored_keys(stored: Sequence[DataFrame], keys: DataFrame) -> DataFrame:
    """Return the distinct materialised ``keys`` that exist in a table's layers. Only key columns are read."""
    existing_keys = union_by_name(layer.select(*keys.columns) for layer in stored)
    (matched_keys,) = semi_join_keys([existing_keys], keys)
    return matched_keys.distinct()


def prune_to_batch_keys(
    stored: Sequence[DataFrame], batch: DataFrame, table: Table
) -> list[DataFrame]:
    """Filter a table's layers to the rows whose keys appear in a materialised batch.

    The key columns are scanned first. Full rows are then read only between the minimum and maximum
    matched key, using a range filter that enables data skipping on key-sorted files. New keys, however
    old, do not widen that range. Insert-only tables need only their keys.
    """
    key_cols = list(table.key)
    leading_key = table.key[0]
    matched_layers = semi_join_keys(stored, batch.select(*key_cols))
    if not table.updates:
        return matched_layers
    # Collect the bounds as strings, because timestamps would be shifted by the session time zone.
    bounds = union_by_name(layer.select(leading_key) for layer in matched_layers).agg(
        F.min(leading_key).cast("string"), F.max(leading_key).cast("string")
    )
    in_range = F.col(leading_key).between(
        *(F.lit(bound).cast(table.types[leading_key]) for bound in bounds.first())
    )
    return [layer.where(in_range) for layer in matched_layers]


def compute_changes(
    stored: Sequence[DataFrame],
    incoming: DataFrame,
    table: Table,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute the inserts and updates from merging ``incoming``, which must have one row per key.

    Returns the table's post-merge columns, ``change_type``, and the previous row as the struct
    ``before``. Unchanged rows, usually most of a batch, are omitted.

    ``stored`` is the table as one or more layers; the first layer containing a key takes precedence.
    Filter a large table with ``prune_to_batch_keys`` first.

    With ``per=["cycle"]``, ``incoming`` has one row per key and cycle, and the result is equivalent to
    merging the cycles sequentially. The stored table is still read only once.
    """
    row_struct = F.struct(*table.columns)
    key_cols = list(table.key)
    incoming = incoming.select(*per, *table.columns)
    null_before = F.when(F.lit(False), row_struct).alias("before")
    if not table.updates:
        inserts = keep_first(incoming, key_cols, per) if per else incoming
        for layer in stored:
            inserts = inserts.join(layer, key_cols, "left_anti")
        return inserts.select(
            *incoming.columns, F.lit(INSERT).alias("change_type"), null_before
        )

    joined = incoming.select("*", null_before)
    for layer in stored:
        joined = joined.join(
            layer.select(*key_cols, row_struct.alias("found")), key_cols, "left"
        )
        joined = joined.withColumn("before", F.coalesce("before", "found")).drop(
            "found"
        )
    key_window = Window.partitionBy(*key_cols).orderBy(*per)
    if table.frozen:
        joined = joined.withColumn(
            "first",
            F.coalesce(
                "before", F.first(row_struct).over(key_window) if per else row_struct
            ),
        )
        joined = joined.withColumns(
            {name: F.col("first")[name] for name in table.frozen}
        )
    if per:
        joined = joined.withColumn(
            "before", F.coalesce(F.lag(row_struct).over(key_window), "before")
        )

    is_new = F.col("before").isNull()
    change_type = F.when(is_new, INSERT).otherwise(UPDATE).alias("change_type")
    return joined.where(is_new | _is_update(table)).select(
        *per, *table.columns, change_type, "before"
    )


def _is_update(table: Table) -> Column:
    before = F.col("before")
    has_changed = ~F.struct(*table.updates).eqNullSafe(
        F.struct(*(before[name].alias(name) for name in table.updates))
    )
    if table.version_by is None:
        return has_changed
    stored_version = before[table.version_by]
    return has_changed & (
        stored_version.isNull() | (F.col(table.version_by) >= stored_version)
    )


def upsert_by_key(
    stored: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return all ``incoming`` rows, plus the ``stored`` rows with no matching key in ``incoming``."""
    return (
        stored.join(incoming, list(key_cols), "left_anti")
        .unionByName(incoming)
        .select(*stored.columns)
    )


def merge(stored: DataFrame, incoming: DataFrame, table: Table) -> DataFrame:
    """Merge ``incoming`` (one row per key) using the table's merge rule and return the full table."""
    return upsert_by_key(
        stored,
        compute_changes([stored], incoming, table).select(*table.columns),
        table.key,
    )
