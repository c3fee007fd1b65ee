"""Detect and redact credentials, matching all rules in a single pass over the bytes.

The rules are compiled into one DFA, so each byte costs one table lookup regardless of the number of
rules, with no backtracking. The DFA scans the text in reverse to find match start offsets. Only the
matches themselves are rescanned, to find their end offsets. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.automaton import (
    SEPARATOR,
    build_sequence_matcher,
    build_start_finder,
)
from tradeloom.llm.corpus import read_corpus, with_text
from tradeloom.llm.tasks import to_byte_buffer, map_texts, share


@dataclass(frozen=True)
class Rule:
    """A detection rule: a ``lead`` prefix pattern followed by a ``secret`` of at least ``min_length`` bytes."""

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Common credential formats that can be identified by their prefix.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    Rule("bearer", r"[\w+/.~=-]+", r"Bearer\x20+", 20),
)
RULES = BASE_RULES + FORMAT_RULES

_LEAD_ENDS, _MATCH_ENDS = 1, 2
_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "secret_start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
    }
)


class SecretScanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._starts = build_start_finder(
            [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
        )
        self._extents = [
            build_sequence_matcher([rule.lead, rule.secret]) for rule in rules
        ]

    def spans(self, texts: pa.LargeStringArray) -> pa.ListArray:
        """Return each text's match spans as code point offsets, sorted by start and then by rule order."""
        data, offsets = to_byte_buffer(texts)
        joined = np.insert(data, offsets[1:], SEPARATOR)
        text_starts = offsets + np.arange(len(offsets))
        matches = np.array(sorted(self._matches(joined.tobytes())), np.int64).reshape(
            -1, 4
        )
        list_offsets = np.searchsorted(matches[:, 0], text_starts)

        continuation_offsets = np.flatnonzero(joined & 0xC0 == 0x80)
        byte_offsets = np.column_stack(
            [np.repeat(text_starts[:-1], np.diff(list_offsets)), matches[:, [0, 2, 3]]]
        )
        base_offsets, *char_offsets = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).T
        kinds = pa.array([rule.kind for rule in self._rules], pa.string()).take(
            matches[:, 1]
        )
        spans = pa.StructArray.from_arrays(
            [*(col - base_offsets for col in char_offsets), kinds],
            fields=list(_SPAN_TYPE),
        )
        return pa.ListArray.from_arrays(list_offsets, spans)

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, rule_index, secret_start, end)`` for each rule's leftmost-longest matches."""
        reverse_offsets, flags = self._starts.run(data[::-1])
        for rule_index, rule in enumerate(self._rules):
            starts = len(data) - 1 - reverse_offsets[flags & 1 << rule_index > 0][::-1]
            end = 0
            while (next_index := starts.searchsorted(end)) < len(starts):
                start = int(starts[next_index])
                secret_start, end = self._extent(rule_index, data, start)
                if end - secret_start >= rule.min_length:
                    yield start, rule_index, secret_start, end

    def _extent(self, rule_index: int, data: bytes, start: int) -> tuple[int, int]:
        lead_end = secret_start = end = start
        for offset, flags in self._extents[rule_index].walk(data, start):
            if flags & _MATCH_ENDS:
                secret_start, end = lead_end, offset
            if flags & _LEAD_ENDS:
                lead_end = offset
        return secret_start, end

    def redacted(self, texts: pa.LargeStringArray, mask: str) -> pa.StringArray:
        """Return each text with its secrets masked, or null if it contains none."""
        text_spans = zip(texts, self.spans(texts).to_pylist())
        return pa.array(
            [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in text_spans
            ],
            pa.string(),
        )


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted((span["secret_start"], span["end"]) for span in spans):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*segments, text[cursor:]])


def with_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` array with the ``start``, ``secret_start``, ``end`` and ``kind`` of each match in ``text``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Each rule produces
    non-overlapping leftmost-longest matches; a match that is too short is dropped but still consumes
    its input. Matches from different rules may overlap. Results are sorted by start, then rule order.

    All rows, including duplicates, and all other columns are preserved; an existing ``secrets`` column
    is replaced. Null or empty text has no matches, and long text is never truncated.
    """
    scanner = share(docs.sparkSession, SecretScanner(rules))
    span_type = "struct<start: bigint, secret_start: bigint, end: bigint, kind: string>"
    return docs.withColumn(
        "secrets",
        map_texts(lambda texts: scanner.value.spans(texts), f"array<{span_type}>"),
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret detected by ``with_secrets`` with ``mask``, preserving all rows and columns.

    The ``lead`` prefix is kept, and overlapping secrets share one mask. Null text and text without secrets are unchanged.
    """
    scanner = share(docs.sparkSession, SecretScanner(rules))
    return with_text(
        docs,
        F.coalesce(
            map_texts(lambda texts: scanner.value.redacted(texts, mask), "string"),
            "text",
        ),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, plus counts and a digest of base rule matches, omitting secret values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", entries)

    base_kinds = [rule.kind for rule in BASE_RULES]
    return with_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.array_size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )
