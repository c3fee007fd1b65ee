from collections import Counter

import pytest
import xxhash

from tests.compare import get_executed_plan
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    make_random_text,
    save_table,
    sha256,
    read_stored_rows,
    make_df_with_conflicting_columns,
    split_words,
)
from tradeloom.llm.winnowing import (
    document_fingerprints,
    measure_edit_sensitivity,
    fingerprint,
)


def reference_winnow(
    tokens: list[str], gram: int = 5, window: int = 6
) -> list[tuple[int, int]]:
    """Compute a fingerprint by brute force, hashing each n-gram from scratch and scanning every window."""
    token_hashes = [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]
    hashes = []
    for start in range(max(len(tokens) - gram + 1, bool(tokens))):
        gram_hash = 0
        for token_hash in token_hashes[start : start + gram]:
            gram_hash = (gram_hash << 1 | gram_hash >> 63) % 2**64 ^ token_hash
        hashes.append((gram_hash + 2**63) % 2**64 - 2**63)
    positions = range(len(hashes))
    windows = (
        positions[start : start + window]
        for start in range(max(len(hashes) - window + 1, bool(hashes)))
    )
    return [
        (pos, hashes[pos])
        for pos in sorted(
            {min(reversed(span), key=hashes.__getitem__) for span in windows}
        )
    ]


def reference_report(rows: list[tuple]) -> list[tuple]:
    docs = sorted(
        ((doc_id, text or "") for doc_id, text in rows),
        key=lambda row: (row[0] is not None, *row),
    )[::-1]
    fingerprints = [reference_winnow(split_words(text.lower())) for _, text in docs]
    report = []
    for index, (doc_id, text) in enumerate(docs):
        next_index = (index + 1) % len(docs)
        half_length = len(text) // 2
        edited = text[: len(text) - half_length] + docs[next_index][1][:half_length]
        doc_fp, other_fps = fingerprints[index], [
            reference_winnow(split_words(edited.lower())),
            fingerprints[next_index],
        ]
        serialized = [
            ",".join(f"{pos}:{value % 2**64:X}" for pos, value in fp)
            for fp in (doc_fp, other_fps[0])
        ]
        doc_hashes, *other_hashes = (
            {value for _, value in fp} for fp in (doc_fp, *other_fps)
        )
        jaccard_scores = [
            (
                len(doc_hashes & hashes) / len(doc_hashes | hashes)
                if doc_hashes | hashes
                else 1.0
            )
            for hashes in other_hashes
        ]
        report.append((doc_id, len(text), sha256(edited), *serialized, *jaccard_scores))
    return report


def collect_fingerprints(spark, texts: list[str], **options) -> list[list[tuple]]:
    docs = spark.createDataFrame(documents(enumerate(texts))).select(
        "doc_id", fingerprint("text", **options)
    )
    return [list(map(tuple, doc_fp)) for _, doc_fp in sorted(docs.collect())]


def test_fingerprints_match_reference_on_edge_cases(spark, data_dir, tmp_path):
    rows = (
        read_stored_rows(data_dir, "documents", "doc_id", "text")
        + make_edge_case_documents()
    )
    result = document_fingerprints(
        spark, save_table(tmp_path, "documents", documents(rows))
    )
    assert Counter(map(tuple, result.collect())) == Counter(reference_report(rows))


@pytest.mark.parametrize(
    "rows",
    [[], [(7, "a lone document is its own next one")], [(None, None), (None, None)]],
)
def test_handles_small_inputs_with_conflicting_columns(spark, rows):
    result = measure_edit_sensitivity(
        make_df_with_conflicting_columns(
            spark, documents(rows), "chunk", "ring", "own", "fingerprint"
        )
    )
    assert list(map(tuple, result.collect())) == reference_report(rows)
    assert "Python" not in get_executed_plan(result)


def test_hash_ties_select_rightmost_position(spark):
    (doc_fp,) = collect_fingerprints(spark, ["la " * 12])
    assert [position for position, _ in doc_fp] == [5, 6, 7]


def test_locates_shared_ten_word_passage_at_any_offset(spark):
    passage = make_random_text(0, 10)
    texts = [
        f"{make_random_text(100 + offset, offset)} {passage} {make_random_text(200 + offset, 30)}"
        for offset in range(40)
    ]
    ((position, gram_hash),) = reference_winnow(passage.split())
    for offset, doc_fp in enumerate(collect_fingerprints(spark, texts)):
        assert (offset + position, gram_hash) in doc_fp


def test_supports_character_ngrams(spark):
    text = make_random_text(3, 60, "日本語の文章")
    expected = reference_winnow(list(text.replace(" ", "")), gram=20, window=9)
    assert collect_fingerprints(spark, [text], gram=20, window=9, unit=r"\S") == [
        expected
    ]
