"""All credentials in this module are fake test data."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    save_table,
    sha256,
    read_stored_rows,
    make_df_with_conflicting_columns,
)
from tradeloom.llm.automaton import build_sequence_matcher, build_start_finder
from tradeloom.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretScanner,
    document_secrets,
    redact_secrets,
    with_secrets,
)

# Secret kind -> (pattern, capture group, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
KEYWORDS = ["token", "PassWd", "api_key", "ſecret"]
FRAGMENTS = [
    *KEYWORDS,
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "A1" * 4,
    "0f" * 6,
    "é😀",
    "\n",
    "x" * 250,
]


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_spans(scanner: SecretScanner, texts: list[str]) -> list[list[tuple]]:
    spans_per_text = scanner.spans(pa.array(texts, pa.large_string())).to_pylist()
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in spans_per_text
    ]


@pytest.fixture(scope="module")
def base_scanner():
    return SecretScanner(BASE_RULES)


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_scanner_matches_reference_regexes(base_scanner, texts):
    assert find_spans(base_scanner, texts) == list(map(plain_spans, texts))


@settings(deadline=None)
@given(st.text("abc", max_size=600))
def test_start_finder_reports_all_match_starts(text):
    patterns = ["a(b|c)*a", "(ab){2,3}c?", "[^a]{3,}", "(?i:C).b", "(a|)(bc+)+"]
    positions, bitmasks = build_start_finder(patterns).run(text.encode()[::-1])
    for bit, pattern in enumerate(patterns):
        expected = [match.start() for match in re.finditer(f"(?={pattern})", text)]
        assert sorted(len(text) - 1 - positions[bitmasks >> bit & 1 == 1]) == expected


def test_automata_are_minimal():
    # Four live states plus the dead state.
    assert len(build_sequence_matcher(["(a|b)*abb"]).transitions) == 5
    assert len(build_sequence_matcher(["(a*b*)*a(bb|bb)"]).transitions) == 5


@pytest.mark.parametrize("pattern", [r"(a)\1", "a(?=b)", "^a", "a+?"])
def test_rejects_unsupported_regex_syntax(pattern):
    with pytest.raises(ValueError):
        build_start_finder([pattern])


def test_detects_each_credential_format():
    secrets = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n-----END TEST PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 20,
        "jwt": "eyJmade.eyJup.token",
        "bearer": "Bearer " + "X" * 20,
    }
    spans = find_spans(
        SecretScanner(RULES), [f"é {secret}, and on" for secret in secrets.values()]
    )
    assert spans == [[(kind, 2, 2 + len(secret))] for kind, secret in secrets.items()]


def test_document_secrets_matches_reference_on_edge_cases(spark, data_dir, tmp_path):
    edge_cases = [
        "token=token : abcdefgh",
        "a" * 23,
        "a" * 24,
        "é" * 600_000 + "secret: " + "7" * 5000,
        "AKIA" * 5,
    ]
    rows = read_stored_rows(
        data_dir, "documents", "doc_id", "text"
    ) + make_edge_case_documents(*edge_cases)
    expected = []
    for doc_id, text in rows:
        spans = plain_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    result = document_secrets(spark, save_table(tmp_path, "documents", documents(rows)))
    assert Counter(row[:6] for row in result.collect()) == Counter(expected)


def test_redaction_masks_secrets_and_preserves_other_data(spark):
    rows = [
        (1, f'é token = "{"ab" * 20}" and {"0" * 30}.'),
        (2, "nothing here"),
        (3, None),
        (4, ""),
    ]
    docs = make_df_with_conflicting_columns(spark, documents(rows), "secrets")
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    masked = 'é token = "[SECRET]" and [SECRET].'
    actual = [
        (row.text, row.n_chars, row.secrets) for row in sorted(redacted.collect())
    ]
    assert actual == [
        (masked, len(masked), "mine"),
        ("nothing here", 12, "mine"),
        (None, None, "mine"),
        ("", 0, "mine"),
    ]
    assert [row.secrets for row in with_secrets(redacted).collect()] == [[]] * 4


def test_empty_input_returns_no_rows(spark):
    assert with_secrets(spark.createDataFrame(documents([]))).collect() == []
