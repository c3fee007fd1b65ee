"""Test pre-tokenization, encoding and token counting against the reference tokenizer libraries."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import get_executed_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SPLIT_PATTERN,
    documents,
    make_edge_case_documents,
    save_table,
    sha256,
    read_stored_rows,
    tricky_texts,
    make_df_with_conflicting_columns,
)
from tradeloom.llm.bpe import Vocabulary, bpe_round_trip, with_decoded, with_token_ids
from tradeloom.llm.pretokens import PreTokenizer, resolve_tokenizer_path
from tradeloom.llm.token_counts import (
    TOKENIZER_FILE,
    TokenCountTable,
    TokenCounter,
    document_token_counts,
    with_token_counts,
)

BYTES = [bytes([value]) for value in range(256)]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    return lambda texts: [
        len(encoding)
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


@pytest.fixture(scope="module")
def cramped_counter():
    counter = TokenCounter(resolve_tokenizer_path(TOKENIZER_FILE), cache_entries=6)
    counter.learn_frequent(
        pa.array(["the a é 7 's \n aaa"] * 2, pa.large_string()), entries=5
    )
    return counter


def test_pretokenizer_matches_split_pattern():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "x'",
        "s",
        " ",
        "y",
        "'re're'l",
        "a 　b",
        "?'s 's\n's",
    ]
    pretokens, offsets = PreTokenizer().split(
        pa.array(["skipped", *texts], pa.large_string())[1:]
    )
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert [
            token.decode() for token in pretokens[start:end].to_pylist()
        ] == regex.findall(SPLIT_PATTERN, text)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(tricky_texts, max_size=6))
def test_encoding_matches_library_and_round_trips(vocabulary, library_encoding, texts):
    ids = vocabulary.encode(pa.array(texts, pa.large_string()))
    assert ids.to_pylist() == [library_encoding.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_overlapping_pairs_merge_left_to_right():
    ids = Vocabulary([*BYTES, b"aa", b"aaaa", b"aaa"]).encode(
        pa.array(["aaa", "aaaaa", "aaaaaaa"], pa.large_string())
    )
    assert ids.to_pylist() == [[258], [257, ord("a")], [257, 258]]


@pytest.mark.parametrize(
    "tokens", [BYTES[1:], [*BYTES, b"abc"], [*BYTES, b"abc", b"ab"]]
)
def test_rejects_invalid_bpe_vocabulary(tokens):
    with pytest.raises(ValueError):
        Vocabulary(tokens)


def test_bpe_round_trip_matches_library_on_edge_cases(
    spark, data_dir, tmp_path, library_encoding
):
    rows = (
        read_stored_rows(data_dir, "documents", "doc_id", "text")
        + make_edge_case_documents()
    )
    result = bpe_round_trip(spark, save_table(tmp_path, "documents", documents(rows)))
    encoded = (
        (doc_id, text or "", library_encoding.encode_ordinary(text or ""))
        for doc_id, text in rows
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert Counter(map(tuple, result.collect())) == Counter(expected)
    plan = get_executed_plan(result)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_null_and_empty_token_ids_decode_to_empty_bytes(spark, vocabulary):
    df = spark.sql("VALUES (NULL), (array()), (array(NULL, 64)) AS t(token_ids)")
    assert [row.decoded for row in with_decoded(df, vocabulary).collect()] == [
        b"",
        b"",
        b"a",
    ]


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    df = with_token_ids(
        spark.sql("SELECT cast(X'61FF62' AS STRING) AS text"), vocabulary
    )
    assert with_decoded(df, vocabulary).first().decoded.decode() == "a�b"


def test_token_count_table_distinguishes_keys_with_shared_prefix():
    table = TokenCountTable(
        pa.array([b"a", b"a\0", b"x" * 15, b"12345678"], pa.large_binary()),
        np.array([1, 2, 3, 4]),
    )
    lookup_keys = [
        b"a",
        b"a\0",
        b"a\0\0",
        b"x" * 15,
        b"x" * 16,
        b"x" * 271,
        b"12345678",
        b"123456789",
    ]
    assert table.look_up(pa.array(lookup_keys, pa.large_binary())).tolist() == [
        1,
        2,
        0,
        3,
        0,
        0,
        4,
        0,
    ]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=6))
def test_token_counts_are_independent_of_cache_state(
    cramped_counter, library_count, texts
):
    assert cramped_counter.count(
        pa.array(texts, pa.large_string())
    ).to_pylist() == library_count(texts)


def test_token_counts_match_library_on_edge_cases(
    spark, data_dir, tmp_path, library_count
):
    rows = read_stored_rows(
        data_dir, "documents", "doc_id", "text"
    ) + make_edge_case_documents(" a" * 512, " a" * 513)
    result = document_token_counts(
        spark, save_table(tmp_path, "documents", documents(rows))
    )
    texts = [text or "" for _, text in rows]
    expected = [
        (row[0], len(text.encode()), n, n > 512)
        for row, text, n in zip(rows, texts, library_count(texts))
    ]
    assert Counter(map(tuple, result.collect())) == Counter(expected)
    assert "Exchange" not in get_executed_plan(result)


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError):
        TokenCounter(resolve_tokenizer_path("word_bpe_49k.json"), cache_entries=10)


@pytest.mark.parametrize("rows", [[], [(1, "a")]])
def test_overwrites_conflicting_columns_and_preserves_others(spark, vocabulary, rows):
    docs = make_df_with_conflicting_columns(
        spark, documents(rows), "token_ids", "decoded", "n_tokens", "words"
    )
    counts_df = with_token_counts(docs, resolve_tokenizer_path(TOKENIZER_FILE))
    result = with_decoded(with_token_ids(counts_df, vocabulary), vocabulary)
    assert result.columns == docs.columns
    assert [row[5:] for row in result.collect()] == [
        ([64], b"a", 1, "mine", {1: 2})
    ] * len(rows)
