"""Token-level chat templating.

Rather than rendering a conversation to one string and tokenising it, each text is encoded separately
and the template's special tokens are inserted as reserved IDs. Tokens therefore never cross turn boundaries,
text cannot inject special tokens, and the loss mask is computed from prefix sums of the segment lengths.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.bpe import RANKS_FILE, Vocabulary
from tradeloom.llm.corpus import read_corpus, text_or_empty
from tradeloom.llm.pretokens import resolve_tokenizer_path
from tradeloom.llm.tasks import share
from tradeloom.operators.joins import broadcast_if_small
from tradeloom.workspace import checkpoint

TURNS_PER_EXAMPLE = 1024

_ASSEMBLED_CHARACTERS = 4_000_000
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Template:
    """A chat template defining the special tokens that start a conversation and delimit each role's turns.

    For a role without dedicated tokens, the name is wrapped in the ``role_name`` tokens and the text ends
    with ``end_of_other``. The loss mask includes text from ``learned_roles``; if ``learn_to_stop`` is set,
    it also includes their end-of-turn tokens.
    """

    begin: str = "<s>"
    turns: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    role_name: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    end_of_other: str = "[END]"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_to_stop: bool = False

    def control_strings(self) -> list[str]:
        """Return the distinct special tokens in ID order."""
        turn_tokens = (token for tokens in self.turns.values() for token in tokens)
        return list(
            dict.fromkeys(
                [self.begin, *turn_tokens, *self.role_name, self.end_of_other]
            )
        )


class Escaper:
    r"""Escapes special tokens by inserting a backslash after the first character: ``</s>`` becomes ``<\/s>``.

    Already escaped tokens get an extra backslash, so escaping is reversible. Other backslashes are unchanged.
    """

    def __init__(self, special_tokens: list[str]):
        tails = "".join(token[1:] for token in special_tokens)
        if any(
            len(token) < 2 or "\\" in token or token[0] in tails
            for token in special_tokens
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and a first that none has later on"
            )
        token_parts = [
            (re.escape(token[0]), re.escape(token[1:])) for token in special_tokens
        ]
        self._plain = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in token_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in token_parts)
        )

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)


class ChatFormat:
    """Applies a chat template using a vocabulary. Special token IDs start after the last vocabulary ID."""

    def __init__(self, vocabulary: Vocabulary, template: Template = Template()):
        self.vocabulary = vocabulary
        self.template = template
        self.reserved = {
            token: len(vocabulary) + index
            for index, token in enumerate(template.control_strings())
        }
        self._escaper = Escaper(list(self.reserved))
        self._roles = {
            self.reserved[start_token]: role
            for role, (start_token, _) in template.turns.items()
        }
        if len(self._roles.keys() - {self.reserved[template.role_name[0]]}) < len(
            template.turns
        ):
            raise ValueError("each role needs an opening marker of its own")
        self._token_bytes = vocabulary.tokens.to_pylist()

    def assemble(
        self, conversations: list[list[tuple[str, str]]]
    ) -> dict[str, pa.Array]:
        """Build ``input_ids``, ``loss_mask`` and ``formatted`` from each conversation's (role, text) turns."""
        segment_lists = [list(self._segments(turns)) for turns in conversations]
        strings, is_text, is_target = zip(
            *(segment for segments in segment_lists for segment in segments)
        )
        strings, is_text, is_target = (
            pa.array(strings, pa.large_string()),
            np.array(is_text),
            np.array(is_target),
        )
        encoded = self.vocabulary.encode(strings.filter(is_text))

        lengths = np.ones(len(strings), np.int64)
        lengths[is_text] = encoded.value_lengths()
        offsets = np.append(0, np.cumsum(lengths))
        ids = np.empty(offsets[-1], np.int32)
        ids[np.repeat(is_text, lengths)] = encoded.values
        ids[offsets[:-1][~is_text]] = [
            self.reserved[token] for token in strings.filter(~is_text).to_pylist()
        ]

        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        np.add.at(mask_deltas, offsets[:-1][is_target], 1)
        np.add.at(mask_deltas, offsets[1:][is_target], -1)
        row_offsets = offsets[np.cumsum([0, *map(len, segment_lists)])]
        return {
            "input_ids": pa.ListArray.from_arrays(row_offsets, ids),
            "loss_mask": pa.ListArray.from_arrays(
                row_offsets, np.cumsum(mask_deltas[:-1], dtype=np.int8)
            ),
            "formatted": pa.array(
                ["".join(map(itemgetter(0), segments)) for segments in segment_lists]
            ),
        }

    def _segments(
        self, turns: list[tuple[str, str]]
    ) -> Iterator[tuple[str, bool, bool]]:
        """Yield (string, is_text, is_target) for each text or special token. Targets contribute to the loss."""
        template = self.template
        yield template.begin, False, False
        for role, text in turns:
            start_token, end_token = template.turns.get(
                role, (template.role_name[1], template.end_of_other)
            )
            if role not in template.turns:
                yield template.role_name[0], False, False
                yield self._escaper.escape(role), True, False
            is_target = role in template.learned_roles
            yield start_token, False, False
            yield self._escaper.escape(text), True, is_target
            yield end_token, False, is_target and template.learn_to_stop

    def turns_of(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Decode an example's token IDs back into (role, text) turns."""
        special_positions = iter(
            np.flatnonzero(ids >= len(self.vocabulary)).tolist()[1:]
        )
        for start in special_positions:
            role = self._roles.get(ids[start])
            if role is None:
                name_start = start + 1
                start = next(special_positions)
                role = self._text_of(ids[name_start:start])
            yield role, self._text_of(ids[start + 1 : next(special_positions)])

    def learned_texts(self, ids: np.ndarray, loss_mask: np.ndarray) -> Iterator[str]:
        """Return the unescaped text spans selected by an example's loss mask."""
        is_target = (loss_mask > 0) & (ids < len(self.vocabulary))
        boundaries = np.flatnonzero(np.diff(is_target, prepend=False, append=False))
        return (
            self._text_of(ids[start:end]) for start, end in boundaries.reshape(-1, 2)
        )

    def _text_of(self, ids: np.ndarray) -> str:
        return self._escaper.unescape(
            b"".join(map(self._token_bytes.__getitem__, ids.tolist())).decode()
        )


def format_conversations(
    df: DataFrame, chat: ChatFormat, turns_per_example: int = TURNS_PER_EXAMPLE
) -> DataFrame:
    """Build training examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``piece``, ``input_ids``, ``loss_mask`` (1 for tokens included in the loss)
    and the ``formatted`` text, in which every unescaped special token comes from the template.

    Each conversation normally produces one example. Longer ones are distributed across tasks as one part per
    ``turns_per_example`` turn numbers. If duplicate turn numbers push a part over that many rows, it is split
    further into pieces. ``part`` and ``piece`` define the order; no turn is dropped or truncated.

    Turns are sorted by ``turn``, role and text; those with a null ``turn`` form a final part. Duplicate rows
    are kept as separate turns. Null roles and texts become empty strings. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces no examples.
    """
    shared = share(df.sparkSession, chat)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for keys, conversations in _batch_examples(
            _iter_examples(rows, turns_per_example)
        ):
            key_columns = zip(
                ("conv_id", "part", "piece"),
                (pa.array(values, pa.int64()) for values in zip(*keys)),
            )
            yield pa.record_batch(
                dict(key_columns) | shared.value.assemble(conversations)
            )

    text_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    schema = "conv_id long, part long, piece long, input_ids array<int>, loss_mask array<tinyint>, formatted string"
    return (
        df.select(
            F.col("conv_id").cast("bigint"),
            _part_index(turns_per_example).alias("part"),
            "turn",
            *text_cols,
        )
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", "turn", "role", "text")
        .drop("turn")
        .mapInArrow(format_partition, schema)
    )


def _part_index(turns_per_example: int) -> Column:
    return F.coalesce(F.floor(F.col("turn") / turns_per_example), F.lit(2**63 - 1))


def _iter_examples(
    rows: Iterable[tuple], max_turns: int
) -> Iterator[tuple[tuple, list[tuple[str, str]]]]:
    for key, group in groupby(rows, itemgetter(0, 1)):
        piece = 0
        while turns := [row[2:] for row in islice(group, max_turns)]:
            yield (*key, piece), turns
            piece += 1


def _batch_examples(
    examples: Iterable[tuple[tuple, list[tuple[str, str]]]],
) -> Iterator[tuple[list, list]]:
    """Yield (keys, conversations) batches for encoding, sized by approximate character count."""
    keys, conversations, batch_chars = [], [], 0
    for key, turns in examples:
        keys.append(key)
        conversations.append(turns)
        batch_chars += sum(len(role) + len(text) + 64 for role, text in turns)
        if batch_chars >= _ASSEMBLED_CHARACTERS:
            yield keys, conversations
            keys, conversations, batch_chars = [], [], 0
    if keys:
        yield keys, conversations


def audit_examples(examples_df: DataFrame, chat: ChatFormat) -> DataFrame:
    """Decode each conversation and compute metrics for verifying lossless formatting and a correct loss mask.

    Returns ``n_turns``, ``turns_sha256`` (over every role and text, each followed by a newline),
    ``loss_chars`` and ``loss_sha256`` (over the target text) and ``formatted_chars``. Partial digests cannot
    be combined, so all examples of a conversation are streamed sequentially through a single task.
    """
    df = examples_df.withColumn("formatted_chars", F.length("formatted"))
    return _audit_sorted_examples(
        df.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece"), chat
    )


def format_and_audit(
    df: DataFrame, chat: ChatFormat, turns_per_example: int = TURNS_PER_EXAMPLE
) -> DataFrame:
    """Run ``format_conversations`` and ``audit_examples``, shuffling only multi-example conversations twice."""
    df, part = df.select("conv_id", "turn", "role", "text"), _part_index(
        turns_per_example
    )
    is_split = (F.min(part) < F.max(part)) | (F.count("*") > turns_per_example)
    conversations_df = df.groupBy(F.col("conv_id").alias("cut_id")).agg(
        is_split.alias("is_cut")
    )
    split_ids_df = broadcast_if_small(checkpoint(conversations_df.where("is_cut")))

    def build_examples(join_type: str) -> DataFrame:
        selected_df = df.join(
            split_ids_df, F.col("conv_id").eqNullSafe(F.col("cut_id")), join_type
        )
        return format_conversations(selected_df, chat, turns_per_example)

    unsplit_df = _audit_sorted_examples(
        build_examples("left_anti").withColumn(
            "formatted_chars", F.length("formatted")
        ),
        chat,
    )
    return unsplit_df.unionByName(audit_examples(build_examples("left_semi"), chat))


def _audit_sorted_examples(examples_df: DataFrame, chat: ChatFormat) -> DataFrame:
    shared = share(examples_df.sparkSession, chat)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["conv_id"].to_pylist(), *batch.columns[1:])
        )
        digests = (
            _compute_digests(conv_id, group, shared.value)
            for conv_id, group in groupby(rows, itemgetter(0))
        )
        while records := list(islice(digests, _DIGESTS_PER_BATCH)):
            batch = pa.RecordBatch.from_pylist(records)
            yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))

    metrics_schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    input_df = examples_df.select(
        "conv_id", "input_ids", "loss_mask", "formatted_chars"
    )
    return input_df.mapInArrow(audit_partition, f"conv_id long, {metrics_schema}")


def _compute_digests(
    conv_id: int | None, examples: Iterable[tuple], chat: ChatFormat
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, ids, loss_mask, n_chars in examples:
        ids = ids.values.to_numpy()
        formatted_chars += n_chars.as_py()
        for role, text in chat.turns_of(ids):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for text in chat.learned_texts(ids, loss_mask.values.to_numpy()):
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def chat_examples(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Convert all conversations to training examples with token IDs and a loss mask over assistant responses."""
    chat = ChatFormat(
        Vocabulary.load(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    )
    return format_conversations(read_corpus(spark, data_dir, "conversations"), chat)
