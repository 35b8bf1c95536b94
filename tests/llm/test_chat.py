"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from basketworks.llm import chat, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TINY_BATCH_SETTINGS,
    collect_by_id,
    documents,
    settings,
)

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        ["\\", "#", "### ", "<", "</turn>", "\n", ":", ": ", " ", "assistant"]
    )
).map("".join)


def digests(turns: list[tuple[str | None, str | None]]) -> tuple:
    """Compute the expected (n_turns, turns_sha256, loss_chars, loss_sha256) directly from the source turns."""
    serialized = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        len(turns),
        hashlib.sha256(serialized.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_render_and_parse_round_trip(turns):
    assert [
        turn[:2]
        for turn in chat.parse_turns("".join(chat.render_turn(*turn) for turn in turns))
    ] == turns


def test_render_turn_uses_minimal_escaping():
    assert chat.render_turn("user", r"a\n < b # c") == "### user: a\\n < b # c</turn>\n"
    assert (
        chat.render_turn("user", r"a\n ### b</turn>")
        == "### user: a\\n \\### b\\</turn></turn>\n"
    )
    assert chat.render_turn("user", r"\### b") == "### user: \\\\\\### b</turn>\n"


def test_parser_rejects_malformed_input():
    for malformed in (
        "hello",
        "### user: open",
        "### user: ### assistant: x</turn>\n",
        "### user: x</turn>\nrest",
    ):
        assert chat.parse_turns(malformed) is None


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "é</turn>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Hi"),
    ]
    [row] = chat.format_conversations(documents(spark, rows, SCHEMA)).collect()
    assert (
        row.formatted
        == "### system: Be brief</turn>\n### user: Hi</turn>\n### assistant: é\\</turn></turn>\n"
    )
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == [
        "é\\</turn>"
    ]


def test_formats_edge_case_rows_and_multipart_conversations(spark):
    texts = [*EDGE_CASE_TEXTS, "\\", "#</turn>\\" * 50_000] * 4
    long_turns = [
        (("user", "assistant")[turn % 2], text) for turn, text in enumerate(texts)
    ]
    edge_case_rows = [
        (0, None, "a"),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "b"),
        (None, "assistant", None),
    ]
    rows = [(1, turn - 3, *message) for turn, message in enumerate(long_turns)] + [
        (None, *row) for row in edge_case_rows
    ]
    short_turns = [("user", "Hi"), ("assistant", "Hello")]
    rows += [
        (2, 0, *short_turns[0]),
        (2, 1, *short_turns[1]),
        (3, 0, *short_turns[0]),
        (3, 50, *short_turns[1]),
    ]
    with settings(spark, TINY_BATCH_SETTINGS):
        formatted = chat.format_conversations(
            documents(spark, rows[::-1], SCHEMA), section_turns=10, part_chars=100
        )
        assert formatted.filter("conv_id = 1 AND section = 1 AND part = 1").count() == 1
        assert {row.conv_id for row in formatted.filter("is_whole").collect()} == {
            2,
            3,
            None,
        }
        actual = collect_by_id(chat.audit_formatted_conversations(formatted))
    assert actual[1][1:5] == digests(long_turns)
    assert actual[2][1:5] == actual[3][1:5] == digests(short_turns)
    assert actual[None][1:5] == digests([row[1:] for row in edge_case_rows])


def test_sample_round_trip_matches_source(spark, sample_dir):
    conversations = {}
    for row in (
        queries.read_corpus_table(spark, sample_dir, "conversations")
        .orderBy("turn")
        .collect()
    ):
        conversations.setdefault(row.conv_id, []).append((row.role, row.text))
    actual = {
        row.conv_id: row[1:5]
        for row in queries.chat_round_trip(spark, sample_dir).collect()
    }
    assert actual == {
        conv_id: digests(turns) for conv_id, turns in conversations.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.audit_formatted_conversations(
            chat.format_conversations(documents(spark, [], SCHEMA))
        ).collect()
        == []
    )
