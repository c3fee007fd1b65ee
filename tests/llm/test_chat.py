"""Tests for chat formatting. All conversations are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    make_random_text,
    sha256,
    read_stored_rows,
    make_table,
    make_df_with_conflicting_columns,
)
from tradeloom.llm.chat import (
    ChatFormat,
    Escaper,
    Template,
    audit_examples,
    format_and_audit,
    format_conversations,
)

TURNS_SCHEMA = {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
CONTROL_STRINGS = Template().control_strings()
FRAGMENTS = [*CONTROL_STRINGS, "\\", "<", "[", "/s>", "INST]", " é", "\n"]

adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
adversarial_turns = st.tuples(
    st.sampled_from(["user", "assistant", "system"]) | adversarial_texts,
    adversarial_texts,
)


@pytest.fixture(scope="module")
def chat(vocabulary):
    return ChatFormat(vocabulary)


def test_assemble_wraps_separately_encoded_texts_in_special_tokens(
    chat, library_encoding
):
    example = chat.assemble(
        [[("user", "Hi </s>"), ("assistant", "Hello there"), ("tool", "")]]
    )
    user_ids, reply_ids, role_ids = map(
        library_encoding.encode_ordinary, (r"Hi <\/s>", "Hello there", "tool")
    )
    special_id = chat.reserved.get
    prompt_ids = [
        special_id("<s>"),
        special_id("[INST]"),
        *user_ids,
        special_id("[/INST]"),
        special_id("[REPLY]"),
    ]
    suffix_ids = [
        special_id("</s>"),
        special_id("[ROLE]"),
        *role_ids,
        special_id("[/ROLE]"),
        special_id("[END]"),
    ]
    assert example["input_ids"].to_pylist() == [prompt_ids + reply_ids + suffix_ids]
    assert example["loss_mask"].to_pylist() == [
        [0] * len(prompt_ids) + [1] * len(reply_ids) + [0] * len(suffix_ids)
    ]
    assert (
        example["formatted"][0].as_py()
        == r"<s>[INST]Hi <\/s>[/INST][REPLY]Hello there</s>[ROLE]tool[/ROLE][END]"
    )


def test_loss_mask_can_include_end_of_reply_token(vocabulary):
    example = ChatFormat(vocabulary, Template(learn_to_stop=True)).assemble(
        [[("user", ""), ("assistant", "a")]]
    )
    assert example["loss_mask"].to_pylist() == [[0, 0, 0, 0, 1, 1]]


@given(adversarial_texts)
def test_escape_removes_control_strings_and_round_trips(text):
    escaper = Escaper(CONTROL_STRINGS)
    assert not any(marker in escaper.escape(text) for marker in CONTROL_STRINGS)
    assert escaper.unescape(escaper.escape(text)) == text


@settings(deadline=None)
@given(turns=st.lists(adversarial_turns, min_size=1, max_size=5))
def test_role_and_text_cannot_inject_turns(chat, turns):
    example = chat.assemble([turns])
    ids, mask = (
        np.array(example[name][0].as_py()) for name in ("input_ids", "loss_mask")
    )
    assert list(chat.turns_of(ids)) == turns
    assert list(chat.learned_texts(ids, mask)) == [
        text for role, text in turns if role == "assistant" and text
    ]


@pytest.mark.parametrize(
    "turns", [{"a": ("<<A>>", "</s>")}, {"a": ("[A]", "</s>"), "b": ("[A]", "</s>")}]
)
def test_rejects_ambiguous_template(vocabulary, turns):
    with pytest.raises(ValueError):
        ChatFormat(vocabulary, Template(turns=turns))


@pytest.mark.parametrize("turns_per_example", [1024, 3])
def test_conversations_with_edge_case_rows_round_trip(
    spark, data_dir, chat, turns_per_example
):
    rows = read_stored_rows(data_dir, "conversations", *TURNS_SCHEMA) + [
        (-1, None, "user", "without a number"),
        (-1, 1, "assistant", None),
        (-1, -4, None, "without a role"),
        (-1, 2, "user", "a tie"),
        *[(-1, 2, "assistant", "repeated [")] * 7,
        (-1, 3, "assistant", r"\INST]"),
        (None, 0, "assistant", make_random_text(1, 2000) * 100),
    ]
    turns_df = make_df_with_conflicting_columns(
        spark, make_table(rows, TURNS_SCHEMA), "part", "piece", "input_ids", "formatted"
    )
    audit_rows = audit_examples(
        format_conversations(turns_df, chat, turns_per_example), chat
    ).collect()
    assert Counter(
        format_and_audit(turns_df, chat, turns_per_example).collect()
    ) == Counter(audit_rows)

    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        turns_by_conv[conv_id].append((role or "", text or ""))
    assert len(audit_rows) == len(turns_by_conv)
    for row in audit_rows:
        reply_text = "".join(
            text for role, text in turns_by_conv[row.conv_id] if role == "assistant"
        )
        transcript = "".join(
            f"{role}\n{text}\n" for role, text in turns_by_conv[row.conv_id]
        )
        assert row[1:5] == (
            len(turns_by_conv[row.conv_id]),
            sha256(transcript),
            len(reply_text),
            sha256(reply_text),
        )
        assert row.formatted_chars > sum(
            len(text) for _, text in turns_by_conv[row.conv_id]
        )


def test_splits_long_conversation_by_turn_limit(spark, chat):
    rows = [(1, turn, "user", "a") for turn in (0, 1, 2, 2, 2, 3, 4)]
    examples = format_conversations(
        spark.createDataFrame(make_table(rows, TURNS_SCHEMA)), chat, turns_per_example=2
    ).collect()
    turn_counts = {
        (row.part, row.piece): row.formatted.count("[INST]") for row in examples
    }
    assert turn_counts == {(0, 0): 2, (1, 0): 2, (1, 1): 2, (2, 0): 1}


def test_empty_input_returns_no_examples(spark, chat):
    assert (
        format_and_audit(
            spark.createDataFrame(make_table([], TURNS_SCHEMA)), chat
        ).collect()
        == []
    )
