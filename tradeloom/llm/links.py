"""Tiled pairwise comparison within groups of any size, and reduction of the resulting edges to connected components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.graphs import connected_components
from tradeloom.operators.joins import lookup_join


def assign_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    slice_size: int,
    is_core: Column | bool = False,
) -> DataFrame:
    """Replicate rows into tiles of bounded size so that each pair in a group is compared in exactly one tile.

    Each group is hash-partitioned on ``id_col``, which must be unique within it, into slices of about
    ``slice_size`` rows. A tile is keyed by the group and a ``low`` and ``high`` slice, so a small group
    is a single tile. Two rows in a tile should be compared if their ``side`` values sum to zero.
    Single-row groups produce no tiles.

    Core rows are paired only with non-core rows, since the edges within the core are already known.
    """
    in_core = F.lit(is_core)
    counts = df.groupBy(*group_cols).agg(
        F.count_if(~in_core).alias("rim_rows"), F.count_if(in_core).alias("core_rows")
    )
    group_sizes = counts.where("rim_rows > 0 AND rim_rows + core_rows > 1")
    non_core_slices, core_slices = (
        F.ceil(F.col(count_col) / slice_size) for count_col in ("rim_rows", "core_rows")
    )
    id_hash = F.xxhash64(id_col)
    other = F.col("other")
    own = F.when(in_core, non_core_slices + F.pmod(id_hash, core_slices)).otherwise(
        F.pmod(id_hash, non_core_slices)
    )
    num_paired_slices = non_core_slices + F.when(in_core, 0).otherwise(core_slices)
    tile_cols = {
        "low": F.least(own, other),
        "high": F.greatest(own, other),
        "side": F.signum(own - other).cast("tinyint"),
    }
    return (
        lookup_join(df, group_sizes, group_cols)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_slices - 1)))
        .withColumns(tile_cols)
        .drop("rim_rows", "core_rows", "other")
    )


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges from ``left`` to ``right``.

    Linking each node to its root preserves connectivity with at most one edge per node.
    """
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each distinct ``node``, given (``src``, ``dst``) edges. Isolated nodes use their own id."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))
