import zlib

import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    make_random_text,
    save_table,
    read_stored_rows,
    make_df_with_conflicting_columns,
)
from tradeloom.llm.language import (
    document_languages,
    filter_by_language_score,
    train_language_model,
    with_languages,
)

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnoa"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_random_text(seed, 400, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(10)
    ]
    return train_language_model(
        spark.createDataFrame(
            documents([*rows, (1, None, "aa"), (2, "no label", None)])
        )
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels = dict(read_stored_rows(data_dir, "documents", "doc_id", "lang"))
    result = document_languages(spark, data_dir).collect()
    assert len(result) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text", "lang")
    relabeled = [
        (doc_id, text, "xx" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else lang)
        for doc_id, text, lang in rows
    ]
    relabeled_dir = save_table(tmp_path, "documents", documents(relabeled))
    assert_same_rows(
        document_languages(spark, relabeled_dir), document_languages(spark, data_dir)
    )


@pytest.mark.parametrize(
    "shares", [{"bb": 1.0}, {"aa": 0.7, "cc": 0.3}, {"cc": 0.5, "bb": 0.4, "aa": 0.1}]
)
def test_detects_languages_and_their_proportions(model, shares):
    text = " ".join(
        make_random_text(99, round(1000 * share), ALPHABETS[lang])
        for lang, share in shares.items()
    )
    prediction = model.identify(text.upper())
    assert dict(prediction["shares"]) == pytest.approx(shares, abs=0.03)
    assert (prediction["lang_pred"], prediction["score"]) == max(
        prediction["shares"], key=lambda entry: entry[1]
    )


def test_unknown_script_gets_known_language_with_low_score(model):
    prediction = model.identify(make_random_text(1, 100, "абвгдежз"))
    assert prediction["lang_pred"] in ALPHABETS and prediction["score"] < 0.1


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = make_edge_case_documents("12 + 34 = ½")
    docs = make_df_with_conflicting_columns(
        spark, documents(rows), "lang_pred", "score", "cell"
    )
    result = with_languages(docs, model).collect()
    assert len(result) == len(rows)
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (ALPHABETS if has_letter else ["und"])
        assert 0 <= row.score <= has_letter and row.cell == "mine"


def test_filter_keeps_only_documents_with_dominant_known_language(spark, model):
    multilingual_text = " ".join(
        make_random_text(50, 100, alphabet) for alphabet in ALPHABETS.values()
    )
    texts = [
        make_random_text(50, 30, ALPHABETS["aa"]),
        None,
        "1234",
        make_random_text(1, 30, "абвгдежз"),
        multilingual_text,
    ]
    docs = make_df_with_conflicting_columns(spark, documents(enumerate(texts)), "score")
    assert (
        filter_by_language_score(docs, model).collect()
        == docs.where("doc_id = 0").collect()
    )


def test_language_is_undetermined_without_training_labels(spark):
    empty_df = spark.createDataFrame(documents([]))
    model = train_language_model(empty_df)
    assert model.identify("some text")["lang_pred"] == "und"
    assert with_languages(empty_df, model).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError):
        train_language_model(
            spark.createDataFrame(documents([(1, "a", "aa"), (2, "b", "bb")])),
            max_languages=1,
        )
