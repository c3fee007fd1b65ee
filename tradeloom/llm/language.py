"""Language identification for documents that may mix languages.

Each language is a distribution over letter trigrams, and a document is a mixture of languages.
Expectation-maximisation estimates the mixture weights, and a language is selected only if it
improves the log-likelihood by more than a penalty. Based on Lui, Lau and Baldwin, "Automatic Detection
and Language Identification of Multilingual Documents" (2014).

A uniform background component absorbs trigrams that no language explains, such as those from an
unknown script. Trigrams are hashed, so the model size does not depend on the corpus.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.corpus import read_corpus, text_or_empty, with_fields
from tradeloom.llm.tasks import BLOCK_BYTES, map_texts, share

UNDETERMINED = "und"

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_UNSEEN_MASS = 0.05
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "shares": pa.map_(pa.string(), pa.float64()),
    }
)


def _build_letter_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its lowercase code point, or to 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [
            ord(character.lower()[0]) if character.isalpha() else 0
            for character in characters
        ],
        np.uint32,
    )


def _hash_trigrams(text: str, letter_table: np.ndarray) -> np.ndarray:
    """Return the hash bucket of the trigram centred on each letter."""
    padded = f" {text} "
    buckets = [np.zeros(0, np.int32)]
    for start in range(0, len(text), BLOCK_BYTES):
        chunk = padded[start : start + BLOCK_BYTES + 2].encode("utf-32-le")
        code_points = letter_table.take(np.frombuffer(chunk, "<u4")).astype(np.uint64)
        packed = (code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:])[
            code_points[1:-1] > 0
        ]
        buckets.append(
            (packed * np.uint64(0x9E3779B97F4A7C15) >> 64 - _BUCKET_BITS).astype(
                np.int32
            )
        )
    return np.concatenate(buckets)


class LanguageModel:
    """Trigram model built from a count matrix with one row per hash bucket and one column per language.

    Each additional language must improve the log-likelihood by ``penalty`` times the log of the text's letter
    count. The default is twice the Bayesian information criterion penalty when each letter is counted three times.
    """

    def __init__(
        self, languages: Sequence[str], counts: np.ndarray, penalty: float = 3.0
    ):
        self.languages = list(languages)
        self._penalty = penalty
        self._letters = _build_letter_table()
        smoothed = (1 - _UNSEEN_MASS) * counts / np.maximum(
            counts.sum(axis=0), 1
        ) + _UNSEEN_MASS / _BUCKETS
        self._probabilities = np.column_stack(
            [smoothed, np.full(_BUCKETS, 1 / _BUCKETS)]
        ).astype(np.float32)

    def identify(self, text: str) -> dict:
        buckets, counts = np.unique(
            _hash_trigrams(text, self._letters), return_counts=True
        )
        if not len(buckets) or not self.languages:
            return {"lang_pred": UNDETERMINED, "score": 0.0, "shares": []}
        selected, weights = self._select(
            self._probabilities[buckets].astype(np.float64), counts.astype(np.float64)
        )
        shares = [
            (self.languages[i], min(weight, 1.0))
            for i, weight in zip(selected, weights)
            if i < len(self.languages)
        ]
        shares.sort(key=lambda entry: (-entry[1], entry[0]))
        return {"lang_pred": shares[0][0], "score": shares[0][1], "shares": shares}

    def _select(
        self, likelihoods: np.ndarray, counts: np.ndarray
    ) -> tuple[list[int], np.ndarray]:
        """Greedily select components: start with the most likely language, then try the rest by full-mixture weight."""
        language_logliks = counts @ np.log(likelihoods[:, :-1])
        selected = [int(language_logliks.argmax())]
        weights = np.ones(1)
        loglik = language_logliks.max()
        min_gain = self._penalty * math.log(counts.sum() + 1)
        full_weights, full_loglik = _fit_mixture(likelihoods, counts)
        for candidate in np.argsort(-full_weights, kind="stable").tolist():
            if candidate not in selected and full_loglik - loglik > min_gain:
                trial_weights, trial_loglik = _fit_mixture(
                    likelihoods[:, [*selected, candidate]], counts
                )
                if trial_loglik - loglik > min_gain:
                    selected = [*selected, candidate]
                    weights = trial_weights
                    loglik = trial_loglik
        return selected, weights


def _fit_mixture(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit mixture weights by expectation-maximisation and return them with the log-likelihood."""
    frequencies = counts / counts.sum()
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(_MAX_ITERATIONS):
        prev_weights = weights
        weights = weights * (frequencies / (likelihoods @ weights) @ likelihoods)
        if (weights - prev_weights).max() < _TOLERANCE:
            break
    return weights, counts @ np.log(likelihoods @ weights)


def train_language_model(docs: DataFrame, max_languages: int = 200) -> LanguageModel:
    """Train a trigram model on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    Counts are pre-aggregated per task, so a dominant language does not become a hot key. The model
    uses half a megabyte per language. Raises ``ValueError`` if there are more than ``max_languages``.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).where(F.col("lang").isNotNull())
    languages = sorted(
        lang for (lang,) in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    letter_table = share(docs.sparkSession, _build_letter_table())

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                np.add.at(
                    counts_by_lang[lang],
                    _hash_trigrams(text.as_py(), letter_table.value),
                    1,
                )
        for lang, counts in counts_by_lang.items():
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": buckets * len(languages) + languages.index(lang),
                    "seen": counts[buckets],
                }
            )

    totals = (
        labelled.mapInArrow(count_trigrams, "cell long, seen long")
        .groupBy("cell")
        .sum("seen")
        .toArrow()
    )
    counts = np.zeros((_BUCKETS, len(languages)), np.float32)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return LanguageModel(languages, counts)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    shared_model = share(spark, model)
    return map_texts(
        lambda texts: pa.array(
            map(shared_model.value.identify, texts.to_pylist()), _PREDICTION_TYPE
        ),
        "lang_pred string, score double, shares map<string, double>",
    )


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``shares`` (language proportions of the full text), ``lang_pred`` (top language) and ``score`` (its share).

    Only ``text`` is read. The shares sum to 1 minus the background component's weight, and ties are
    broken by language name. Text that is null or has no letters is labelled ``und`` with score 0, as
    is all text if the model has no languages. All rows, including duplicates, and all other columns
    are preserved; existing columns with the output names are overwritten.
    """
    return with_fields(
        docs,
        _predict_language(docs.sparkSession, model),
        "lang_pred",
        "score",
        "shares",
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows whose top language's share exceeds ``min_score``. ``und`` rows are dropped."""
    return docs.where(_predict_language(docs.sparkSession, model)["score"] > min_score)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% marked ``held_out`` from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_corpus(spark, data_dir, "documents")
    predictions = with_languages(docs, train_language_model(docs.where(~held_out)))
    shares = F.to_json("shares").alias("shares")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", shares
    )
