from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, count_shuffles_after
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    save_table,
    read_stored_rows,
    make_df_with_conflicting_columns,
    split_words,
)
from tradeloom.llm.mixing import (
    MixConfig,
    build_mixed_blocks,
    build_mixed_documents,
    permute_index,
    plan_mix,
    source_mix,
    count_sampled_words,
)

RECIPE = MixConfig(
    {"big": 3, "small": 1, None: 1}, volume=1.0, block_words=16, blocks_per_shard=50
)
SIZES = {"big": 9000, "small": 900, None: 1800, "unwanted": 450}
TARGETS = {"big": 7762.5, "small": 1800, None: 2587.5, "unwanted": 0}


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: words_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in targets
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    """Build 45-word documents in which each word encodes its document id and position."""
    sources = [source for source, size in SIZES.items() for _ in range(size // 45)]
    texts = [
        " \n".join(f"{doc_id}/{position}" for position in range(45))
        for doc_id in range(len(sources))
    ]
    rows = [
        (doc_id, texts[doc_id], None, source) for doc_id, source in enumerate(sources)
    ]
    return make_df_with_conflicting_columns(
        spark, documents(rows), "size", "key", "entry", "shard", "row", "opening"
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, RECIPE)


def test_every_source_meets_target_with_edge_case_rows(
    spark, data_dir, tmp_path, configure
):
    edge_cases = [
        (*row, None, source)
        for row, source in zip(
            make_edge_case_documents(), cycle([None, "", "Z", "￿", "😀", "src1"])
        )
    ]
    rows = (
        read_stored_rows(data_dir, "documents", "doc_id", "text", "lang", "source")
        + edge_cases
        + [(-1, " ", None, "blank")]
    )
    input_dir = save_table(tmp_path, "documents", documents(rows))
    result = source_mix(spark, input_dir).toArrow()

    sizes, source_lookup = Counter(), {}
    for doc_id, text, _, source in rows:
        sizes[source] += len(split_words(text))
    for doc_id, text, _, source in rows:
        source_lookup[doc_id, len(split_words(text)), sizes[source]] = source
    targets = reference_targets(sizes)
    sampled_words = Counter()
    for row in result.to_pylist():
        source = source_lookup[row["doc_id"], row["size"], row["source_size"]]
        assert (
            row["target"] == pytest.approx(targets[source])
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        sampled_words[source] += row["taken"]
    assert result.num_rows == len(rows) and sampled_words == pytest.approx(
        targets, abs=0.5
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(source_mix(spark, input_dir), result)


def test_blocks_are_full_and_match_sampling_plan(docs, mix):
    blocks = build_mixed_blocks(docs, mix).collect()
    assert (
        max(
            Counter(block.source for block in blocks if len(block.words) != 16).values()
        )
        == 1
    )
    block_word_counts = Counter(word for block in blocks for word in block.words)
    assert max(block_word_counts.values()) == 2
    words_per_doc = Counter(
        int(word.split("/")[0]) for word in block_word_counts.elements()
    )
    sampled = count_sampled_words(mix).collect()
    assert words_per_doc == Counter({row.doc_id: row.taken for row in sampled})
    assert {(row.source_size, row.target) for row in sampled} == {
        (SIZES[name], TARGETS[name]) for name in SIZES
    }
    for block in blocks:
        positions = [int(word.split("/")[1]) for word in block.words]
        assert all(
            curr == (prev + 1) % 45 for prev, curr in zip(positions, positions[1:])
        )

    mixed_df = build_mixed_documents(docs, mix)
    rows = mixed_df.collect()
    texts = dict(docs.select("doc_id", "text").collect())
    assert mixed_df.columns == docs.columns
    assert (
        Counter(word for row in rows for word in row.text.split()) == block_word_counts
    )
    assert all(
        texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in rows
    )


def test_texts_shuffle_once_for_plan_join_and_once_for_sharding(
    spark, docs, mix, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs.write.parquet(str(tmp_path / "docs"))
    assert (
        count_shuffles_after(
            build_mixed_documents(spark.read.parquet(str(tmp_path / "docs")), mix),
            "FileScan",
        )
        == 2
    )


def test_every_shard_is_representative_of_the_mix(docs, mix):
    shards = defaultdict(dict)
    for block in build_mixed_blocks(docs, mix).collect():
        shards[block.shard][block.slot] = block.source
    shares = [
        list(slots.values()).count("big") / len(slots) for slots in shards.values()
    ]
    assert len(shards) == 15 and all(
        sorted(slots) == list(range(len(slots))) for slots in shards.values()
    )
    assert 0.4 < min(shares) < max(shares) < 0.85


def test_permute_index_is_bijective_and_varies_by_key(spark):
    cases_df = spark.sql(
        "VALUES (1L, 0), (2L, 0), (7L, 0), (1000L, 0), (1000L, 1) AS t(count, key)"
    )
    indexes = F.sequence(F.lit(0), F.col("count") - 1)
    permutations = cases_df.select(
        F.transform(
            indexes, lambda index: permute_index(index, F.col("count"), F.col("key"))
        )
    ).collect()
    assert all(
        sorted(permutation) == list(range(len(permutation)))
        for (permutation,) in permutations
    )
    assert (
        sum(
            left == right for left, right in zip(permutations[3][0], permutations[4][0])
        )
        < 10
    )


def test_empty_input_returns_empty_mix(spark):
    empty_df = spark.createDataFrame(documents([]))
    mix = plan_mix(empty_df)
    assert (
        count_sampled_words(mix).collect()
        == build_mixed_blocks(empty_df, mix).collect()
        == []
    )
