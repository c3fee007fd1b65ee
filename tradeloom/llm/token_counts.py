"""Compute exact token counts without a shuffle and without encoding most of the text.

A text's token count is the sum of its pre-tokens' counts, which come from a two-tier lookup. The
first tier is a compact hash table of the most frequent pre-tokens, built once and broadcast. Misses
fall back to a per-worker cache, and only pre-tokens that miss both tiers are encoded.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeloom.llm.corpus import read_corpus, text_or_empty
from tradeloom.llm.pretokens import PreTokenizer, resolve_tokenizer_path
from tradeloom.llm.tasks import to_byte_buffer, map_texts, share

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

_KEY_BYTES = 15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# A byte-level vocabulary maps printable Latin-1 bytes to themselves, and these bytes to U+0100 onwards.
_UNPRINTABLE = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_CODE_POINT = {value: 0x100 + index for index, value in enumerate(_UNPRINTABLE)}


class TokenCountTable:
    """Open-addressing hash table of token counts for short pre-tokens, stored in flat arrays at 17 bytes per slot.

    Each slot stores the full pre-token rather than its hash, so collisions cannot cause false hits.
    """

    def __init__(self, pretokens: pa.LargeBinaryArray, token_counts: np.ndarray):
        self._bits = max(2 * len(pretokens), 1).bit_length()
        self._low, self._high = np.zeros((2, 1 << self._bits), np.uint64)
        self._lengths = np.zeros(1 << self._bits, np.uint8)
        low, high = _pack_keys(pretokens)
        for index, slot in enumerate(self._home_slots(low, high).tolist()):
            while self._lengths[slot]:
                slot = (slot + 1) % len(self._lengths)
            self._low[slot], self._high[slot], self._lengths[slot] = (
                low[index],
                high[index],
                token_counts[index],
            )

    def look_up(self, pretokens: pa.LargeBinaryArray) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        low, high = _pack_keys(pretokens)
        token_counts = np.zeros(len(pretokens), np.int64)
        pending = np.arange(len(pretokens))
        slots = self._home_slots(low, high)
        while len(pending):
            stored_counts = self._lengths[slots]
            is_hit = (self._low[slots] == low) & (self._high[slots] == high)
            token_counts[pending] = stored_counts * is_hit
            reprobe = np.flatnonzero(~is_hit & (stored_counts > 0))
            pending = pending[reprobe]
            low = low[reprobe]
            high = high[reprobe]
            slots = (slots[reprobe] + 1) % len(self._lengths)
        return token_counts

    def _home_slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        golden_ratio = np.uint64(0x9E3779B97F4A7C15)
        return (
            (low ^ high * golden_ratio) * golden_ratio >> np.uint64(64 - self._bits)
        ).astype(np.intp)


def _pack_keys(pretokens: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token into two 64-bit words holding up to 15 of its bytes and its length, capped at 16."""
    data, offsets = to_byte_buffer(pretokens)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    uint64_view = np.ndarray(
        len(data) + 9, "<u8", data.tobytes() + bytes(16), strides=1
    )
    low = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    high = uint64_view[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    return low, high << np.uint64(8) | sizes.astype(np.uint64)


class TokenCounter:
    """Token counter that matches the ``tokenizers`` library for byte-level BPE, without adding special tokens.

    Each occurrence of an added token in the text counts as one token. Raises ``ValueError`` if the
    tokenizer file configures a normaliser or an unsupported pre-tokenizer.
    """

    def __init__(self, path: str, cache_entries: int):
        config_json = Path(path).read_text(encoding="utf-8")
        self._added_tokens = "|".join(
            map(
                re.escape,
                sorted(_added_tokens(json.loads(config_json)), key=len, reverse=True),
            )
        )
        self._model = Tokenizer.from_str(config_json).model
        self._splitter = PreTokenizer()
        self._table = TokenCountTable(pa.array([], pa.large_binary()), np.zeros(0))
        self._generation_size = cache_entries // 2
        self._recent: dict[bytes, int] = {}
        self._older: dict[bytes, int] = {}

    def learn_frequent(self, texts: pa.LargeStringArray, entries: int) -> None:
        """Build the first-tier table from the most frequent short pre-tokens that occur more than once in ``texts``."""
        pretokens, _ = self._splitter.split(texts)
        frequencies = pretokens.filter(
            pc.less_equal(pc.binary_length(pretokens), _KEY_BYTES)
        ).value_counts()
        repeated = frequencies.filter(pc.greater(frequencies.field("counts"), 1))
        frequent = repeated.sort("descending", by="counts")[:entries].field("values")
        self._table = TokenCountTable(
            frequent,
            np.array(
                [self._encoded_length(pretoken) for pretoken in frequent.to_pylist()]
            ),
        )

    def count(self, texts: pa.LargeStringArray) -> pa.Int64Array:
        if not self._added_tokens:
            return pa.array(self._count_plain(texts))
        segments = pc.split_pattern_regex(texts, self._added_tokens)
        offsets = segments.offsets.to_numpy()
        return pa.array(
            _segment_sums(self._count_plain(segments.values), offsets)
            + np.diff(offsets)
            - 1
        )

    def _count_plain(self, texts: pa.LargeStringArray) -> np.ndarray:
        pretokens, offsets = self._splitter.split(texts)
        token_counts = self._table.look_up(pretokens)
        miss_indices = np.flatnonzero(token_counts == 0)
        misses = pretokens.take(miss_indices).dictionary_encode()
        fallback_counts = np.fromiter(
            map(self._cached_length, misses.dictionary.to_pylist()), np.int64
        )
        token_counts[miss_indices] = fallback_counts[misses.indices.to_numpy()]
        return _segment_sums(token_counts, offsets)

    def _cached_length(self, pretoken: bytes) -> int:
        """Return a token count from the second-tier cache, encoding the pre-token on a miss.

        The older generation is evicted when the recent one is full. Long pre-tokens are not cached.
        """
        token_count = self._recent.get(pretoken)
        if token_count is None:
            token_count = self._older.get(pretoken) or self._encoded_length(pretoken)
            if len(self._recent) >= self._generation_size:
                self._older, self._recent = self._recent, {}
            if len(pretoken) <= 4 * _KEY_BYTES:
                self._recent[pretoken] = token_count
        return token_count

    def _encoded_length(self, pretoken: bytes) -> int:
        return len(
            self._model.tokenize(
                pretoken.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
        )


def _added_tokens(config: dict) -> list[str]:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_options = any(
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    )
    if (
        config["normalizer"]
        or not is_standard_byte_level
        or pre_tokenizer["add_prefix_space"]
        or has_options
    ):
        raise ValueError(
            "only a byte-level tokenizer that neither normalises nor trims the text can be counted"
        )
    return [token["content"] for token in config["added_tokens"]]


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[offsets])


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = 250_000,
    cache_entries: int = 600_000,
    sample_rows: int = 10_000,
    sample_characters: int = 2_000,
) -> DataFrame:
    """Add an ``n_tokens`` column with the exact token count of the full ``text``.

    All rows, including duplicates, and all other columns are preserved; an existing ``n_tokens`` column
    is replaced. Null or empty text has 0 tokens, and there is no limit on text length.

    The tuning parameters affect only speed and memory use, not the counts. The broadcast table holds
    at most ``table_entries`` pre-tokens, with frequencies estimated from the first ``sample_characters``
    characters of each of ``sample_rows`` documents. Each worker caches up to ``cache_entries`` more.
    """
    counter = TokenCounter(tokenizer_path, cache_entries)
    sample = docs.select(F.left(text_or_empty(), F.lit(sample_characters))).take(
        sample_rows
    )
    counter.learn_frequent(
        pa.array([text for (text,) in sample], pa.large_string()), table_entries
    )
    broadcast_counter = share(docs.sparkSession, counter)
    return docs.withColumn(
        "n_tokens",
        map_texts(lambda texts: broadcast_counter.value.count(texts), "bigint"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 512-token context limit."""
    docs = read_corpus(spark, data_dir, "documents")
    return with_token_counts(
        docs, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
