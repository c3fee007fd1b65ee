"""Test SimHash and embedding clustering against brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    make_random_text,
    save_table,
    read_stored_rows,
    make_table,
    make_df_with_conflicting_columns,
    split_words,
)
from tradeloom.llm.embeddings import (
    EMBEDDING_CLASSES_SQL,
    embedding_classes,
    cluster_near_duplicate_vectors,
    estimate_required_passes,
)
from tradeloom.llm.links import assign_tiles, find_component_roots
from tradeloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    cluster_near_duplicates,
    simhash_classes,
)

VECTORS_SCHEMA = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float32()),
    "label": pa.int32(),
}


def reference_components(num_nodes: int, edges) -> list[int]:
    roots, edges = list(range(num_nodes)), list(edges)
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def reference_clusters(fingerprints: list[int], max_bits: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    return reference_components(
        len(values),
        np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_bits).tolist(),
    )


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = Counter(
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    weights = np.array(list(shingles.values()))
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * ((hashes >> bit & 1) @ weights) > weights.sum()
    )


def test_component_roots_match_reference():
    edges = np.random.default_rng(0).integers(300, size=(220, 2))
    assert find_component_roots(300, *edges.T).tolist() == reference_components(
        300, edges.tolist()
    )


def test_tiles_cover_each_pair_once_except_core_pairs(spark):
    df = spark.range(70).select("id", (F.col("id") < 40).alias("has_rim"))
    tiles_df = assign_tiles(df, ["has_rim"], "id", 5, F.col("id") >= 12).select(
        "has_rim", "low", "high", "side", "id"
    )
    assignments = sorted(tiles_df.collect(), key=lambda row: row.id)
    candidate_pairs = [
        (a.id, b.id)
        for a, b in combinations(assignments, 2)
        if a[:3] == b[:3] and a.side == -b.side
    ]
    assert sorted(candidate_pairs) == [
        pair for pair in combinations(range(40), 2) if pair[0] < 12
    ]
    assert all(row.has_rim for row in assignments)


def test_simhash_classes_match_reference_with_edge_case_rows(spark, data_dir, tmp_path):
    near_duplicates = [
        f"{make_random_text(1, 900)} {make_random_text(seed, 3)}" for seed in range(30)
    ]
    rows = read_stored_rows(
        data_dir, "documents", "doc_id", "text"
    ) + make_edge_case_documents(*near_duplicates)
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_clusters(fingerprints, 2)
    id_root_pairs = sorted(
        (
            (doc_id, root)
            for (doc_id, _), root in zip(rows, roots)
            if doc_id is not None
        ),
        reverse=True,
    )
    min_ids = {root: doc_id for doc_id, root in id_root_pairs}
    expected = [
        (doc_id, f"{value:016x}", min_ids.get(root))
        for (doc_id, _), value, root in zip(rows, fingerprints, roots)
    ]
    result = simhash_classes(spark, save_table(tmp_path, "documents", documents(rows)))
    assert Counter(map(tuple, result.collect())) == Counter(expected)
    assert len(set(roots)) < len(set(fingerprints))


@pytest.mark.parametrize(("max_bits", "pivots"), [(2, 16), (3, 1)])
def test_tiling_skewed_bucket_preserves_connectivity(
    spark, configure, max_bits, pivots
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(1)
    base_hash = rng.getrandbits(64)
    fingerprints = sorted(
        {
            base_hash ^ sum(1 << bit for bit in rng.sample(range(24, 64), 5))
            for _ in range(500)
        }
    )
    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"node": nodes})), max_bits, pivots, slice_size=5
    ).collect()
    expected = reference_clusters(fingerprints, max_bits)
    assert (
        reference_components(
            len(nodes), [(nodes.index(src), nodes.index(dst)) for src, dst in edges]
        )
        == expected
    )
    assert 1 < len(set(expected)) < len(fingerprints)


def test_deduplication_keeps_one_row_per_cluster(spark):
    first, second, third = (make_random_text(seed, 50) for seed in range(3))
    rows = [
        (2, first),
        (2, first),
        (2, first.upper()),
        (None, first),
        (9, first),
        (2, second),
        (None, third),
    ]
    docs = make_df_with_conflicting_columns(
        spark,
        documents([*rows, (4, None), (3, "")]),
        "key",
        "row",
        "node",
        "member",
        "first",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = Counter(
        (row.doc_id, row.text.lower(), row.key) for row in deduplicated_df.collect()
    )
    assert actual == Counter(
        [
            (2, first, "mine"),
            (2, second, "mine"),
            (None, third, "mine"),
            (3, "", "mine"),
        ]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(spark.createDataFrame(documents([]))).collect() == []
    assert (
        cluster_near_duplicate_vectors(
            spark.createDataFrame(make_table([], VECTORS_SCHEMA))
        ).collect()
        == []
    )


def make_synthetic_vectors() -> list[tuple]:
    """Build pairs straddling the cosine threshold, a chain, exact duplicates, and shell and dense-core clusters."""
    rng = np.random.default_rng(5)

    def sample_neighbor(vector: np.ndarray, cosine: float) -> np.ndarray:
        unit = vector / np.linalg.norm(vector)
        noise = rng.standard_normal(len(vector))
        noise -= noise @ unit * unit
        return cosine * unit + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(noise)

    vectors = list(rng.standard_normal((500, 64)))
    vectors += [
        sample_neighbor(vector, rng.uniform(0.97, 1)) for vector in vectors[:100]
    ]
    for _ in range(20):
        vectors.append(sample_neighbor(vectors[-1], 0.985))
    vectors += [sample_neighbor(vectors[200], 0.985) for _ in range(150)] + [
        vectors[200]
    ] * 40
    vectors += [
        sample_neighbor(vectors[300], math.cos(angle))
        for angle in np.linspace(0.01, 0.18, 90)
    ] + [vectors[300]] * 5
    return [
        (100_000 + 7 * index % 907, vector.tolist(), 1)
        for index, vector in enumerate(vectors)
    ]


def test_embedding_classes_match_reference_sql(spark, data_dir, tmp_path):
    edge_cases = [
        None,
        [],
        [0, 0],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, 2],
        [2, 4],
        [1, 2, 0],
        [-1, -2],
    ]
    labeled_vectors = [
        (vector, label) for vector in edge_cases for label in (1, 1, 2, None, None)
    ]
    rows = [(-1 - index, *row) for index, row in enumerate(labeled_vectors)]
    table = make_table(
        read_stored_rows(data_dir, "embeddings", *VECTORS_SCHEMA)
        + make_synthetic_vectors()
        + rows,
        VECTORS_SCHEMA,
    )
    input_dir = save_table(tmp_path, "embeddings", table)
    assert_same_rows(
        embedding_classes(spark, input_dir), run_sql(EMBEDDING_CLASSES_SQL, input_dir)
    )


def test_window_much_smaller_than_cluster_finds_all_edges(spark, tmp_path):
    table = make_table(make_synthetic_vectors(), VECTORS_SCHEMA)
    vectors_df = make_df_with_conflicting_columns(
        spark, table, "node", "scope", "content", "n_links", "kept"
    )
    result = cluster_near_duplicate_vectors(vectors_df, window=12, slice_size=40)
    assert_same_rows(
        result,
        run_sql(EMBEDDING_CLASSES_SQL, save_table(tmp_path, "embeddings", table)),
    )


def test_threshold_tighter_than_sketch_precision_finds_all_edges(spark):
    rng = np.random.default_rng(2)
    originals = rng.standard_normal((100, 64))
    vectors = np.concatenate(
        [originals, originals + 5e-4 * rng.standard_normal(originals.shape)]
    )
    table = make_table(
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)],
        VECTORS_SCHEMA,
    )
    result = cluster_near_duplicate_vectors(
        spark.createDataFrame(table), min_cosine=math.cos(1e-3)
    )
    assert sorted(map(tuple, result.collect())) == [
        (vec_id, 1, vec_id % 100, vec_id < 100) for vec_id in range(200)
    ]


def test_clusters_vectors_with_duplicate_and_null_ids(spark):
    rows = [
        (5, [1, 0], 0),
        (5, [1, 0], 0),
        (5, [0, 1], 0),
        (None, [1, 0.01], 0),
        (None, [-1, 0], 0),
    ]
    result = cluster_near_duplicate_vectors(
        spark.createDataFrame(make_table(rows, VECTORS_SCHEMA))
    ).collect()
    expected = [
        (5, 2, 5, True),
        (5, 2, 5, True),
        (5, 0, 5, True),
        (None, 2, 5, False),
        (None, 0, None, True),
    ]
    assert Counter(map(tuple, result)) == Counter(expected)


def test_more_vectors_and_looser_thresholds_require_more_passes():
    assert estimate_required_passes(0, 1.0, 256) == 1
    assert (
        estimate_required_passes(10**4, 0.98, 256)
        < estimate_required_passes(10**8, 0.98, 256)
        < estimate_required_passes(10**8, 0.95, 256)
    )
