from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    make_random_text,
    save_table,
    sha256,
    make_df_with_conflicting_columns,
    split_words,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, library_encoding):
    clean_docs = [
        (100 + seed, make_random_text(100 + seed, 300), "en", "abc"[seed % 3])
        for seed in range(60)
    ]
    # Dummy password, used only for this test.
    secret_doc = (
        200,
        f"{make_random_text(200, 300)} password=hunter2hunter2",
        "en",
        "a",
    )
    duplicate_doc = (201, clean_docs[0][1].upper(), "en", "b")
    unknown_lang_doc = (202, make_random_text(1, 80, "абвгдежз"), None, "a")
    docs = make_df_with_conflicting_columns(
        spark,
        documents(
            [
                *clean_docs,
                secret_doc,
                duplicate_doc,
                unknown_lang_doc,
                *make_edge_case_documents(),
            ]
        ),
        "score",
        "key",
        "size",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    encoded = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    outputs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.dtypes == docs.dtypes for output in outputs)
    filtered, deduplicated, redacted, mixed = (
        [(row.doc_id, row.text) for row in output.collect()] for output in outputs
    )

    assert {row[:2] for row in (*clean_docs, secret_doc, duplicate_doc)} <= set(
        filtered
    )
    assert not {0, 1, 2, unknown_lang_doc[0]} & dict(filtered).keys()
    assert Counter(deduplicated) == Counter(
        set(filtered) - {duplicate_doc[:2], (6, EDGE_CASE_TEXTS[5])}
    )
    assert set(redacted) ^ set(deduplicated) == {
        secret_doc[:2],
        (200, secret_doc[1].replace("hunter2hunter2", "[SECRET]")),
    }
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows) for rows in (redacted, mixed)
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 2 and max(Counter(mixed).values()) == 2
    )
    expected = Counter(
        (doc_id, tuple(library_encoding.encode_ordinary(text)), sha256(text))
        for doc_id, text in mixed
    )
    assert (
        Counter(
            (row.doc_id, tuple(row.token_ids), row.decoded_sha256) for row in encoded
        )
        == expected
    )


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("language_id", [3, 3, None]),
        ("simhash_near_dedup", [1, 3]),
        ("secret_scan", [1, 2, 3, 3, None]),
        ("bpe_encoding", [1, 2, 3, 3, None]),
    ],
)
def test_stage_handles_nulls_and_duplicates_in_isolation(spark, stage, kept_ids):
    text = make_random_text(1, 60)
    rows = [
        (1, None),
        (2, ""),
        (3, text, "en", "a"),
        (3, text, "en", "a"),
        (None, text),
    ]
    docs = make_df_with_conflicting_columns(
        spark, documents(rows), "score", "key", "row", "n_tokens"
    )
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, "").collect()
    assert Counter((row.doc_id, row.key) for row in result) == Counter(
        (doc_id, "mine") for doc_id in kept_ids
    )


def test_mix_sources_skips_blank_texts_and_counts_duplicates_separately(spark):
    docs = make_df_with_conflicting_columns(
        spark,
        documents([(1, None), (2, " "), (None, "word"), (None, "word")]),
        "size",
        "key",
        "row",
    )
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert [(row.doc_id, row.text, row.key) for row in mixed] == [
        (None, "word", "mine")
    ] * 3


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, save_table(tmp_path, "documents", documents([]))
        ).collect()
        == []
    )
