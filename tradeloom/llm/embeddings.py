"""Near-duplicate detection for embeddings using sorted random-projection signatures.

Each pass computes a random-hyperplane signature per vector, sorts by signature, and compares each
vector with a bounded window of preceding vectors. Verified pairs from all passes are merged into
candidate clusters. Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
The passes shuffle int8 sketches and relax the threshold by the quantisation error, so quantisation drops no pairs.

A window cannot cover every pair in a dense cluster, so exact verification follows. Vectors within half
the threshold angle of their cluster's centroid form its core. By the triangle inequality they all match
each other, so they only need counting. The remaining pairs are compared exhaustively in tiles, each of
which emits only a count and one edge per vector. Identical vectors are deduplicated to one row throughout.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.aggregates import coalesce_zero
from tradeloom.llm.corpus import let, read_corpus
from tradeloom.llm.links import assign_tiles, find_component_roots, with_components
from tradeloom.llm.tasks import to_byte_buffer
from tradeloom.operators.graphs import connected_components
from tradeloom.operators.joins import broadcast_if_small, lookup_join
from tradeloom.operators.ordered import with_row_number
from tradeloom.workspace import Scratch, checkpoint

MIN_COSINE = 0.98

_SIGNATURE_BITS = 63
_WINDOWS_PER_BLOCK = 8
# Noisy copies of a vector are about 1.4 times as far from each other as from the original. Merging pairs up to this
# multiple of the threshold angle keeps a dense cluster connected, even if the copies push the original out of a window.
_NEIGHBOURHOOD_ANGLES = 1.5
# Tolerance well above the floating-point error of a cosine similarity.
_COSINE_MARGIN = 1e-9


def cluster_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = None,
    window: int = 256,
    num_passes: int | None = None,
    slice_size: int = 512,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows by linking pairs with cosine similarity of at least ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that id is its own). Similarity is
    computed in double precision, and pairs below the threshold are never linked. ``num_passes``
    defaults to the result of ``estimate_required_passes`` for the largest scope.

    Rows are compared only if they have the same dimension and the same non-null value in the column
    ``within``. Vectors that are null, empty or zero, or contain a null or non-finite element, are never
    linked. Duplicate rows link to each other. A row with a null id is compared too, but is kept only if
    no row in its component has an id. Other columns are ignored. Empty input gives an empty result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine is above 0 and at most 1")
    hashed = _with_content_hash(vectors, F.col(within) if within else F.lit(0))
    with Scratch(vectors.sparkSession) as scratch:
        nodes = scratch.keep(_deduplicate_vectors(hashed))
        if num_passes is None:
            (max_scope_size,) = (
                nodes.groupBy("scope")
                .count()
                .agg(coalesce_zero(F.max("count")))
                .first()
            )
            num_passes = estimate_required_passes(max_scope_size, min_cosine, window)
        max_angle = _NEIGHBOURHOOD_ANGLES * math.acos(min_cosine)
        sketches = scratch.keep(
            nodes.withColumn("summary", _sketch_embedding(num_passes)).select(
                "node", "scope", "summary.*"
            )
        )
        candidate_clusters = broadcast_if_small(
            connected_components(_find_candidate_edges(sketches, max_angle, window))
        )
        members = nodes.join(candidate_clusters, "node").select(
            "component", "node", "copies", "embedding"
        )
        members = scratch.keep(_with_core_flag(members, min_cosine))
        edges = scratch.keep(
            _find_core_edges(members).unionByName(
                _find_non_core_edges(members, min_cosine, slice_size)
            )
        )
        clusters = _classes(
            nodes.select("node", "content", "first_id", "copies"), edges
        )
        component_id = F.coalesce("component_id", "vec_id")
        return checkpoint(
            lookup_join(
                hashed.select("vec_id", "content"), clusters, ["content"], "left"
            ).select(
                "vec_id",
                coalesce_zero("n_links").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def estimate_required_passes(
    num_vectors: int, min_cosine: float, window: int, recall: float = 0.999
) -> int:
    """Estimate the number of passes needed to find a pair at the similarity threshold with probability ``recall``.

    A pair is compared if it has a common signature prefix shared by at most ``window`` other vectors.
    Assumes uniformly distributed vectors; those concentrated in a narrow cone need more passes.
    """
    prefix_bits = max(math.log2(max(num_vectors, 1) / window), 0) + 1
    collision_prob = min((1 - math.acos(min_cosine) / math.pi) ** prefix_bits, recall)
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _with_content_hash(vectors: DataFrame, label: Column) -> DataFrame:
    """Return each row with its ``scope`` and ``content``, a hash of scope and vector that is null for invalid rows."""
    vector = F.col("embedding")
    is_valid = (
        label.isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
    )
    scope = F.struct(F.array_size(vector).alias("length"), label.alias("label"))
    digest = F.struct(
        F.xxhash64(scope, vector).alias("high"), F.xxhash64(vector, scope).alias("low")
    )
    return vectors.select(
        F.col("vec_id").cast("bigint"),
        vector,
        scope.alias("scope"),
        F.when(is_valid, digest).alias("content"),
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    first_values = [F.first(name).alias(name) for name in ("scope", "embedding")]
    return (
        df.where(F.col("content").isNotNull())
        .groupBy("content")
        .agg(
            *first_values,
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _sketch_embedding(num_passes: int) -> Column:
    """Compute the signatures and quantised sketch of the ``embedding`` column.

    ``signatures`` holds one integer per pass, whose bits record which side of each hyperplane the vector
    is on. ``sketch`` is its direction quantised to int8, and ``rounding`` is the resulting angular error.
    """

    def compute_sketches(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        count = len(vectors)
        signatures = np.empty((count, num_passes), np.int64)
        sketches = np.empty(count, object)
        angle_errors = np.empty(count)
        for dim in np.unique(dims):
            dim_mask = dims == dim
            unit_vectors = _to_unit_matrix(vectors.filter(dim_mask))
            for pass_no in range(num_passes):
                hyperplanes = np.random.default_rng(pass_no).standard_normal(
                    (dim, _SIGNATURE_BITS)
                )
                signatures[dim_mask, pass_no] = (unit_vectors @ hyperplanes > 0) @ (
                    1 << np.arange(_SIGNATURE_BITS)
                )
            quantised = np.rint(
                127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
            ).astype(np.int8)
            sketches[dim_mask] = np.fromiter(map(bytes, quantised), object)
            angle_errors[dim_mask] = 2 * np.arcsin(
                np.linalg.norm(unit_vectors - _normalise_rows(quantised), axis=1) / 2
            )
        signature_lists = pa.ListArray.from_arrays(
            np.arange(count + 1) * num_passes, signatures.ravel()
        )
        fields = [
            signature_lists,
            pa.array(sketches, pa.binary()),
            angle_errors.astype(np.float32),
        ]
        return pa.StructArray.from_arrays(fields, ["signatures", "sketch", "rounding"])

    return F.arrow_udf(
        compute_sketches, "signatures array<bigint>, sketch binary, rounding float"
    )("embedding")


def _to_unit_matrix(vectors: pa.ListArray) -> np.ndarray:
    return _normalise_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _find_candidate_edges(
    sketches: DataFrame, max_angle: float, window: int
) -> DataFrame:
    """Find candidate edges by sorting each pass by signature and comparing sketches in overlapping blocks."""
    signatures = sketches.select(
        "node", "scope", F.posexplode("signatures").alias("pass_no", "signature")
    )
    ranked = with_row_number(
        signatures, ["pass_no"], ["scope", "signature", "node"], "place"
    )
    positions = ranked.groupBy("node").agg(
        F.collect_list(F.struct("pass_no", "place")).alias("places")
    )
    first_block, last_block = (
        F.floor((F.col("place") + offset) / (window * _WINDOWS_PER_BLOCK))
        for offset in (0, window)
    )
    return (
        sketches.join(positions, "node")
        .select("node", "scope", "sketch", "rounding", F.inline("places"))
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .groupBy("pass_no", "block")
        .applyInArrow(
            lambda block: _find_block_edges(block, max_angle, window),
            "src long, dst long",
        )
    )


def _find_block_edges(block: pa.Table, max_angle: float, window: int) -> pa.Table:
    block = block.sort_by("place")
    scopes = block["scope"].to_pylist()
    nodes = block["node"].to_numpy()
    angle_errors = block["rounding"].to_numpy()
    sketches, offsets = to_byte_buffer(
        block["sketch"].cast(pa.large_binary()).combine_chunks()
    )
    scope_bounds = [
        0,
        *(i for i in range(1, len(block)) if scopes[i] != scopes[i - 1]),
        len(block),
    ]
    pairs = []
    for start, end in zip(scope_bounds, scope_bounds[1:]):
        unit_vectors = _normalise_rows(
            sketches[offsets[start] : offsets[end]]
            .view(np.int8)
            .reshape(end - start, -1)
        )
        min_cosine = (
            math.cos(min(max_angle + 2 * float(angle_errors[start:end].max()), math.pi))
            - _COSINE_MARGIN
        )
        for i in range(0, len(unit_vectors), window):
            is_close = (
                unit_vectors[i : i + window] @ unit_vectors[i : i + 2 * window].T
                >= min_cosine
            )
            pairs.append(start + i + np.argwhere(np.tril(np.triu(is_close, 1), window)))
    roots = nodes[find_component_roots(len(nodes), *np.concatenate(pairs).T)]
    return pa.table({"src": nodes, "dst": roots}).filter(nodes != roots)


def _with_core_flag(members: DataFrame, min_cosine: float) -> DataFrame:
    """Add ``is_core``, true for vectors within half the threshold angle of their candidate cluster's centroid."""
    unit_vector = _direction(F.col("embedding"))
    centroids = (
        members.select("component", F.posexplode(unit_vector).alias("axis", "value"))
        .groupBy("component", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("component")
        .agg(
            F.array_sort(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "summed"
            )
        )
        .select("component", _direction(F.col("summed")).alias("centre"))
    )
    is_core = (
        _dot(unit_vector, F.col("centre"))
        >= math.cos(math.acos(min_cosine) / 2) + _COSINE_MARGIN
    )
    return (
        lookup_join(members, centroids, ["component"])
        .withColumn("is_core", is_core.eqNullSafe(True))
        .drop("centre")
    )


def _direction(vector: Column) -> Column:
    """L2-normalise a vector in double precision. A zero vector yields null elements."""

    def divide_elements(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda denom: F.transform(
                values, lambda value: F.try_divide(value.cast("double"), denom)
            ),
        )

    scaled = divide_elements(
        vector,
        F.array_max(F.transform(vector, lambda value: F.abs(value.cast("double")))),
    )
    return let(
        scaled, lambda values: divide_elements(values, F.sqrt(_dot(values, values)))
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _find_core_edges(members: DataFrame) -> DataFrame:
    """Return an edge from each core vector ``src`` to the core's root ``dst``, with its in-core match count as ``links``."""
    core = members.where("is_core").select(
        "component", F.col("node").alias("src"), "copies"
    )
    totals = core.groupBy("component").agg(
        F.min("src").alias("dst"), F.sum("copies").alias("all_copies")
    )
    return lookup_join(core, totals, ["component"]).selectExpr(
        "src", "dst", "all_copies - copies AS links"
    )


def _find_non_core_edges(
    members: DataFrame, min_cosine: float, slice_size: int
) -> DataFrame:
    """Return, per tile, an edge from each matched vector ``src`` to its root ``dst``, with its match count as ``links``."""
    tiles = assign_tiles(members, ["component"], "node", slice_size, F.col("is_core"))
    by_tile = tiles.groupBy("component", "low", "high")
    return by_tile.applyInArrow(
        lambda tile: _find_tile_edges(tile, min_cosine),
        "src long, dst long, links long",
    )


def _find_tile_edges(tile: pa.Table, min_cosine: float) -> pa.Table:
    nodes, copies, side = (tile[name].to_numpy() for name in ("node", "copies", "side"))
    unit_vectors = _to_unit_matrix(tile["embedding"].combine_chunks())
    is_linked = np.triu(
        (unit_vectors @ unit_vectors.T >= min_cosine) & (side[:, None] == -side), 1
    )
    link_counts = (is_linked | is_linked.T) @ copies
    roots = nodes[find_component_roots(len(nodes), *is_linked.nonzero())]
    return pa.table({"src": nodes, "dst": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _classes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``content`` hash."""
    link_counts = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    labelled = with_components(nodes, edges)
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    n_links = (coalesce_zero("links") + F.col("copies") - 1).alias("n_links")
    clusters = lookup_join(
        labelled.join(link_counts, "node", "left"), component_ids, ["component"]
    )
    return clusters.select("content", n_links, "component_id")


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate cluster among embeddings with the same label."""
    return cluster_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), within="label"
    )


EMBEDDING_CLASSES_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= {MIN_COSINE}
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""
