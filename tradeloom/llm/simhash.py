"""SimHash near-duplicate detection, using pivot distance tables for an exact Hamming distance search.

For each distinct fingerprint, Hamming distances are computed to a set of reference fingerprints
(pivots). By the triangle inequality, if two fingerprints are within ``max_bits``, their distances to
any pivot differ by at most ``max_bits``. Candidate pairs are pruned by their largest such difference,
and only the remaining pairs are compared bitwise.

Blocking relies on the pigeonhole principle: when split into ``max_bits + 2`` blocks, two fingerprints
within the threshold match in at least two blocks. Neither blocking nor splitting skewed buckets into
tiles causes false negatives. Identical fingerprints are deduplicated to one row for the whole search.
"""

import random
import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.corpus import to_keyed_rows, read_corpus, row_key
from tradeloom.llm.links import assign_tiles, find_component_roots, with_components
from tradeloom.llm.tasks import BLOCK_BYTES, map_texts, rebatch_by_key
from tradeloom.operators.joins import lookup_join
from tradeloom.workspace import Scratch, checkpoint

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_SEED = 42
_SPACE = re.compile(rb"\s")


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash fingerprint over the full ``text`` of each row.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, counting duplicates. Text shorter than a shingle is
    treated as one shingle, and null or blank text has fingerprint 0.
    """

    def fingerprint_block(texts: pa.LargeStringArray) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(fingerprint_block, "bigint")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in batches, to avoid materialising all words of a very long text at once."""
    start, words, is_short = 0, [], True
    while start < len(text):
        separator = _SPACE.search(text, start + BLOCK_BYTES)
        end = separator.end() if separator else len(text)
        words, start = words + text[start:end].lower().split(), end
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if is_short and words:
        yield iter([b" ".join(words)])


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_bits: int, pivots: int = 16, slice_size: int = 1024
) -> DataFrame:
    """Return ``(src, dst)`` edges that connect near-duplicate fingerprints, given as distinct ``node`` values.

    The connected components match those of the graph of all pairs within ``max_bits``.
    ``pivots`` and ``slice_size`` affect only performance, not connectivity.
    """
    if not 0 <= max_bits <= 30 or pivots < 1:
        raise ValueError("max_bits is 0 to 30, and there is at least one pivot")
    node, rng = F.col("node"), random.Random(_SEED)
    distances = [
        F.bit_count(node.bitwiseXOR(_to_signed_long(rng.getrandbits(64)))).cast(
            "tinyint"
        )
        for _ in range(pivots)
    ]
    buckets = [
        F.xxhash64(node.bitwiseAND(mask), mask)
        for mask in map(_to_signed_long, _build_blocking_masks(max_bits))
    ]
    distance_table = fingerprints.select(node, F.array(*distances).alias("distances"))
    bucketed = distance_table.withColumn("bucket", F.explode(F.array(*buckets)))

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            nodes = tiles["node"].to_numpy()
            roots = nodes[
                find_component_roots(len(nodes), *_find_close_pairs(tiles, max_bits))
            ]
            yield pa.record_batch({"src": nodes, "dst": roots}).filter(nodes != roots)

    return (
        assign_tiles(bucketed, ["bucket"], "node", slice_size)
        .select(
            F.xxhash64("bucket", "low", "high").alias("tile"),
            "side",
            "node",
            "distances",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", F.col("distances")[0])
        .mapInArrow(build_edges, "src long, dst long")
    )


def _build_blocking_masks(max_bits: int) -> list[int]:
    n_blocks = max_bits + 2
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return [first | second for first, second in combinations(block_masks, 2)]


def _to_signed_long(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("bigint")


def _find_close_pairs(tiles: pa.RecordBatch, max_bits: int) -> np.ndarray:
    """Return row indices of pairs within ``max_bits``. Rows are sorted by first pivot distance, limiting lookahead."""
    tile, side, nodes = (tiles[name].to_numpy() for name in ("tile", "side", "node"))
    distances = tiles["distances"].flatten().to_numpy().reshape(len(tiles), -1)
    active = np.arange(len(tiles))
    pairs = []
    offset = 0
    while len(active):
        offset += 1
        active = active[active + offset < len(tiles)]
        neighbours = active + offset
        active = active[
            (tile[neighbours] == tile[active])
            & (distances[neighbours, 0] - distances[active, 0] <= max_bits)
        ]
        eligible = active[side[active] + side[active + offset] == 0]
        candidates = eligible[
            np.abs(distances[eligible] - distances[eligible + offset]).max(axis=1)
            <= max_bits
        ]
        matches = candidates[
            np.bitwise_count(
                (nodes[candidates] ^ nodes[candidates + offset]).view(np.uint64)
            )
            <= max_bits
        ]
        pairs.append([matches, matches + offset])
    return np.concatenate(pairs, axis=1)


def _with_cluster_representative(
    docs: DataFrame, member: Column, shingle_words: int, max_bits: int
) -> DataFrame:
    """Return each document's ``member`` value, fingerprint (``node``) and smallest cluster member (``first``)."""
    with Scratch(docs.sparkSession) as scratch:
        members = scratch.keep(
            docs.select(member.alias("member"), simhash(shingle_words).alias("node"))
        )
        nodes = scratch.keep(
            members.groupBy("node").agg(F.min("member").alias("first"))
        )
        labelled = with_components(nodes, find_near_duplicate_edges(nodes, max_bits))
        representatives = labelled.groupBy("component").agg(
            F.min("first").alias("first")
        )
        clusters = lookup_join(
            labelled.drop("first"), representatives, ["component"]
        ).drop("component")
        return checkpoint(lookup_join(members, clusters, ["node"]))


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_bits`` bits. Null and blank
    texts have fingerprint 0 and are clustered like any other, and long text is never truncated.
    Duplicate rows are preserved. Rows with a null ID are included, but ``component_id`` is null only
    if every ID in the cluster is null. Other columns are ignored, and empty input returns no rows.
    """
    clusters = _with_cluster_representative(
        docs, F.col("doc_id"), shingle_words, max_bits
    )
    return clusters.selectExpr(
        "member AS doc_id", "node AS fingerprint", "first AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster, preserving all columns regardless of name.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by row hash.
    """
    member = F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", row_key(docs).alias("key")
    )
    clusters = _with_cluster_representative(docs, member, shingle_words, max_bits)
    representative_keys = (
        clusters.where(F.col("member.key") == F.col("first.key"))
        .select("member.key")
        .distinct()
    )
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(representative_keys, "key", "left_semi")
        .select("row.*")
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster ID."""
    clusters = cluster_near_duplicates(read_corpus(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
