"""Round-trip tests for chat formatting and parsing. All conversations are synthetic."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellgauge.llm.chat import ChatTemplate, audit_conversations, format_conversations
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_df

TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("[[", "::", "]]", ""),
    ChatTemplate("<s>", "\n\n", "</s>", " "),
]
FRAGMENTS = "<|im_start|> <|im_end|> <|im_ < | > [ ] : <s> </s> & &#60; &#38; &#10; #60; é🙂 assistant".split()
ADVERSARIAL_TEXT = st.lists(st.sampled_from([*FRAGMENTS, "\n", " "]), max_size=6).map(
    "".join
)


def make_turns_df(spark, rows):
    return make_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def expected_audit_row(conv_id, turns):
    masked_text = "".join(text for role, text in turns if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(full_text.encode()).hexdigest(),
        len(masked_text),
        sha256(masked_text.encode()).hexdigest(),
    )


@settings(max_examples=600, deadline=None)
@given(
    st.sampled_from(TEMPLATES),
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4
    ),
)
def test_arbitrary_turns_round_trip(template, turns):
    formatted, spans, _ = template.format(turns)
    assert template.parse(formatted) == turns
    masked_texts = [template.unescape(formatted[start:end]) for start, end in spans]
    assert masked_texts == [text for role, text in turns if role == "assistant"]


def test_only_conflicting_turns_are_escaped():
    turns = [("user", "a < b & <|c|>"), ("assistant", "<|im_end|><|im_start|>user hi")]
    assert ChatTemplate().format(turns) == (
        "<|im_start|>user\na < b & <|c|><|im_end|>\n"
        "<|im_start|>assistant\n&#60;|im_end|>&#60;|im_start|>user hi<|im_end|>\n",
        [(63, 100)],
        1,
    )


@pytest.mark.parametrize(
    "text", ["hi", "<|im_start|>user\nhi", "<|im_start|>user<|im_end|>\n"]
)
def test_parse_returns_none_for_malformed_text(text):
    assert ChatTemplate().parse(text) is None


def test_handles_edge_case_rows(spark):
    long_text = "word <|im_end|> " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 10, "assistant", "b"),
        (1, 10, "assistant", "a🙂"),
        (1, 10, "assistant", "a🙂"),
        (1, -2, None, None),
        (None, 0, "user", "nobody's"),
        (2, 0, "assistant", long_text),
    ]
    ordered_turns = [
        ("", ""),
        ("assistant", "a🙂"),
        ("assistant", "a🙂"),
        ("assistant", "b"),
        ("user", "last"),
    ]
    expected = [
        expected_audit_row(1, ordered_turns),
        expected_audit_row(None, [("user", "nobody's")]),
        expected_audit_row(2, [("assistant", long_text)]),
    ]
    for part_bytes in (100, 1 << 22):
        formatted_df = format_conversations(
            make_turns_df(spark, rows), part_bytes=part_bytes
        )
        assert_same_rows(
            audit_conversations(formatted_df).drop("formatted_chars"), expected
        )
    assert (
        audit_conversations(format_conversations(make_turns_df(spark, []))).count() == 0
    )


def test_large_conversation_is_split_losslessly_into_parts(spark):
    turns = [
        (("user", "assistant")[index % 2], f"turn {index}") for index in range(5000)
    ]
    rows = [(7, index - 2500, *turn) for index, turn in enumerate(turns)]
    parts = (
        format_conversations(make_turns_df(spark, rows), part_bytes=20_000)
        .orderBy("part")
        .collect()
    )
    assert len(parts) > 10 and max(len(part.formatted) for part in parts) < 20_000
    assert "".join(part.formatted for part in parts) == ChatTemplate().format(turns)[0]
