"""Byte-level BPE encoding and decoding.

Encoding is vectorised across words. Each task deduplicates the words in a large batch of text and
applies the vocabulary's merges to all of them at once, in rank order, as in training. An inverted
index maps each token pair to its positions, so the cost scales with the number of merges actually
applied. No shuffle is required.
"""

import base64
import hashlib
import heapq
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.corpus import read_corpus, with_fields
from tradeloom.llm.pretokens import PreTokenizer, resolve_tokenizer_path
from tradeloom.llm.tasks import to_byte_buffer, from_byte_buffer, map_texts, share

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
REPLAY_BYTES = 4 << 20

_WORD_EDGE, _MERGED_AWAY = -1, -2


class Vocabulary:
    """A BPE vocabulary in rank order. A token's rank is both its ID and its merge priority.

    The vocabulary must contain all 256 bytes, and every longer token must be a merge of two lower-ranked
    tokens, as BPE training guarantees. Otherwise, ``ValueError`` is raised.
    """

    def __init__(self, tokens: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.tokens = pa.array(tokens, pa.large_binary())
        self._splitter = PreTokenizer()
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )

        merge_ranks = np.array(
            [rank for token, rank in ranks.items() if len(token) > 1], np.int32
        )
        self._halves = np.zeros((len(tokens), 2), np.int32)
        self._halves[merge_ranks] = np.reshape(
            [_find_merge_pair(tokens[rank], ranks) for rank in merge_ranks], (-1, 2)
        )
        keys = _pair_keys(*self._halves[merge_ranks].T)
        # Append a sentinel larger than any pair key so searchsorted never returns an out-of-bounds index.
        self._pairs = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._pair_ranks = merge_ranks[np.argsort(keys)]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file, where each line contains a base64-encoded token and its rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([tokens.get(rank, b"") for rank in range(max(tokens) + 1)])

    def __len__(self) -> int:
        return len(self.tokens)

    def encode(self, texts: pa.LargeStringArray) -> pa.ListArray:
        pretokens, row_offsets = self._splitter.split(texts)
        words = pretokens.dictionary_encode()
        ids = self._replay(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[row_offsets], ids.values)

    def decode(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        data, offsets = to_byte_buffer(self.tokens.take(ids.flatten()))
        row_offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        return from_byte_buffer(data, offsets[row_offsets])

    def _replay(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Return each word's token IDs by applying merges to one doubly linked list of sentinel-separated words."""
        data, offsets = to_byte_buffer(words)
        ids = np.insert(self._byte_ids[data], offsets, _WORD_EDGE)
        all_positions = np.arange(len(ids))
        prev_pos = all_positions - 1
        next_pos = all_positions + 1

        pair_index = _PairIndex()
        pair_index.add(*self._merges_at(all_positions[:-1], ids, next_pos))
        for rank, positions in pair_index.in_rank_order():
            left, right = self._halves[rank].tolist()
            positions = positions[
                (ids[positions] == left) & (ids[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = _select_non_overlapping_pairs(
                    np.unique(positions), next_pos
                )
            right_positions = next_pos[positions]
            ids[positions], ids[right_positions] = rank, _MERGED_AWAY
            next_pos[positions] = successors = next_pos[right_positions]
            prev_pos[successors] = positions
            pair_index.add(
                *self._merges_at(
                    np.concatenate([prev_pos[positions], positions]), ids, next_pos
                )
            )

        ids = ids[ids != _MERGED_AWAY]
        word_boundaries = np.flatnonzero(ids == _WORD_EDGE)
        return pa.ListArray.from_arrays(
            word_boundaries - np.arange(len(word_boundaries)), ids[ids != _WORD_EDGE]
        )

    def _merges_at(
        self, positions: np.ndarray, ids: np.ndarray, next_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranks and positions of the mergeable pairs that start at the given positions."""
        keys = _pair_keys(ids[positions], ids[next_pos[positions]])
        indices = self._pairs.searchsorted(keys)
        is_mergeable = self._pairs[indices] == keys
        return self._pair_ranks[indices[is_mergeable]], positions[is_mergeable]


class _PairIndex:
    """An inverted index from merge rank to pair positions. Entries may become stale as other merges are applied."""

    def __init__(self):
        self._places: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        group_starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[group_starts].tolist(), group_starts, [*group_starts[1:], len(ranks)]
        ):
            if rank not in self._places:
                self._places[rank] = []
                heapq.heappush(self._ranks, rank)
            self._places[rank].append(positions[start:end])

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop all entries in rank order, including any added during iteration."""
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            yield rank, np.concatenate(self._places.pop(rank))


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Select every other pair in each run of identical tokens, starting with the first, so merges do not overlap."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def _find_merge_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Return the two token IDs that remain after applying all lower-ranked merges to a token's bytes."""
    parts = [bytes([value]) for value in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(parts[i] + parts[i + 1], token_rank), i)
            for i in range(len(parts) - 1)
        )
        if rank >= token_rank:
            raise ValueError(
                f"token {token!r} is not a merge of two tokens of lower rank"
            )
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def with_token_ids(
    docs_df: DataFrame, vocab: Vocabulary, batch_bytes: int = REPLAY_BYTES
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without truncation or special tokens.

    All rows, including duplicates, and all other columns are preserved; an existing ``token_ids`` column is
    replaced. Null or empty text produces an empty array. When pairs overlap, the leftmost is merged.
    ``batch_bytes`` sets how much text is encoded at once, and a longer text gets its own batch. It affects
    task memory usage but never the result.
    """
    shared = share(docs_df.sparkSession, vocab)
    return docs_df.withColumn(
        "token_ids",
        map_texts(lambda texts: shared.value.encode(texts), "array<int>", batch_bytes),
    )


def with_decoded(df: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing it if it already exists.

    The output is binary because a slice of token IDs may end in the middle of a character. Null arrays
    and null IDs decode to empty bytes. An out-of-vocabulary ID raises an error.
    """
    shared = share(df.sparkSession, vocab)

    def decode(ids: pa.Array) -> pa.Array:
        return shared.value.decode(ids).cast(pa.binary())

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def encode_and_verify(docs_df: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add ``token_ids`` (see ``with_token_ids``), ``n_tokens``, and SHA-256 digests of the IDs and decoded bytes.

    Encoding and decoding run in a single UDF call, so each task needs one Python worker instead of two.
    """
    shared = share(docs_df.sparkSession, vocab)

    def round_trip(texts: pa.LargeStringArray) -> pa.Array:
        ids = shared.value.encode(texts)
        decoded_digests = [
            hashlib.sha256(content).hexdigest()
            for content in shared.value.decode(ids).to_pylist()
        ]
        return pa.StructArray.from_arrays(
            [ids, decoded_digests], ["token_ids", "decoded_sha256"]
        )

    encoded = map_texts(
        round_trip, "token_ids array<int>, decoded_sha256 string", REPLAY_BYTES
    )
    summary_columns = {
        "n_tokens": F.array_size("token_ids").cast("bigint"),
        "ids_sha256": F.sha2(
            F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256
        ),
    }
    return with_fields(docs_df, encoded, "token_ids", "decoded_sha256").withColumns(
        summary_columns
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning token counts and digests for comparing tokenisations."""
    vocab = Vocabulary.load(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    encoded_df = encode_and_verify(read_corpus(spark, data_dir, "documents"), vocab)
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
