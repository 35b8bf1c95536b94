"""Tests for conversation repair. All conversations and their faults are synthetic."""

import hashlib
import random
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from basketworks.llm.alignment import Aligner, align
from basketworks.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from basketworks.llm.sections import group_into_sections
from tests.llm import plain_repair
from tests.llm.samples import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    TINY_BATCH_SETTINGS,
    collect_by_id,
    documents,
    settings,
)

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "-": "user"}


def make_turns(pattern: str) -> list[tuple[str, str]]:
    texts = (
        "" if symbol == "-" else f"{n}" if symbol.isupper() else f"{n}."
        for n, symbol in enumerate(pattern)
    )
    return [(ROLES[symbol.lower()], text) for symbol, text in zip(pattern, texts)]


def make_random_rows(seed: int, n_turns: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice([turn] * 8 + [None, turn - 1, 3 * turn]),
            rng.choice(
                [("user", "assistant")[turn % 2]] * 9
                + ["user", "system", "agent", "tool", "User", "", None]
            ),
            rng.choice(
                [f"Line {turn}."] * 5
                + [
                    f"Line {turn}",
                    "Again!",
                    "So? \n",
                    "é。",
                    rng.choice(EDGE_CASE_TEXTS),
                ]
            ),
        )
        for turn in range(n_turns)
    ]


def test_alignment_matches_brute_force_for_all_short_patterns():
    for pattern in (
        "".join(symbols)
        for length in range(4)
        for symbols in product("suaoSUA-", repeat=length)
    ):
        assert align(pattern)[:2] == plain_repair.repair_brute_force(
            make_turns(pattern)
        ), pattern


@search(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([*"suaoSUAO-", "ua", "uaua", "--"]), max_size=25).map(
        "".join
    ),
    st.integers(1, 9),
)
def test_banding_and_windowing_preserve_cost_and_audit(pattern, window_turns):
    expected = plain_repair.repair_min_cost(make_turns(pattern))[:2]
    assert align(pattern)[:2] == Aligner(window_turns).best(pattern)[:2] == expected


def test_repair_matches_hand_computed_result(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello"),
        ("user", "Why?"),
        ("x", " "),
    ]
    rows = [(1, turn, *message) for turn, message in zip((0, 1, 1, 2, 5, 6), messages)]
    repaired = repair_conversations(documents(spark, rows[::-1], SCHEMA))
    [row] = repaired.collect()
    # KKDRKDI also costs 11, but ties are broken lexicographically.
    assert (row.roles, row.faults, row.audit, row.cost) == (
        "suuuuo",
        "..dt.b",
        "KKDDRD",
        11,
    )
    assert list(map(tuple, row.repaired)) == [*messages[:2], ("assistant", "Why?")]
    digest = hashlib.sha256(b"system:Be brief.\nuser:Hi.\nassistant:Why?").hexdigest()
    assert list(map(tuple, build_repair_report(repaired).collect())) == [
        (1, 2, 1, 1, 1, 4, 11, "KKDDRD", digest)
    ]


@pytest.mark.parametrize("section_turns", [1000, 7])
def test_edge_cases_match_reference_across_section_sizes(spark, section_turns):
    conversations = {
        conv_id: make_random_rows(conv_id, conv_id % 23 + 1) for conv_id in range(60)
    }
    conversations |= {
        None: make_random_rows(60, 30),
        -1: make_random_rows(61, 400),
        -2: [(None, "user", "Same.")] * 40,
        -3: [(0, "user", "long " * 300_000), (0, "assistant", "long " * 300_000 + "!")],
        -4: [(turn, "user", " ") for turn in range(20)] + [(20, "system", "Late.")],
        -5: [],
    }
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    expected_ids = documents(
        spark, [(conv_id,) for conv_id in [*conversations, -5]], "conv_id long"
    )
    with settings(spark, TINY_BATCH_SETTINGS | NO_BROADCAST_SETTINGS):
        repaired = repair_conversations(
            documents(spark, rows[::-1], SCHEMA), section_turns
        )
        actual = collect_by_id(build_repair_report(repaired, expected_ids))
    assert {key: row[1:] for key, row in actual.items()} == {
        conv_id: plain_repair.report(turns) for conv_id, turns in conversations.items()
    }


def test_repaired_rows_are_numbered_without_gaps_across_sections(spark):
    conversations = {
        1: make_random_rows(1, 5),
        2: make_random_rows(2, 200),
        None: make_random_rows(3, 30),
        4: [(0, "user", " ")],
    }
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    actual = (
        explode_repaired_turns(
            repair_conversations(documents(spark, rows, SCHEMA), section_turns=7)
        )
        .sort("turn")
        .collect()
    )
    for conv_id, turns in conversations.items():
        repaired_turns = [row for row in actual if row.conv_id == conv_id]
        serialized = "\n".join(f"{row.role}:{row.text}" for row in repaired_turns)
        assert [row.turn for row in repaired_turns] == list(range(len(repaired_turns)))
        assert (
            hashlib.sha256(serialized.encode()).hexdigest()
            == plain_repair.report(turns)[-1]
        )


def test_sections_respect_turn_and_byte_limits(spark):
    rows = (
        [(1, 0, "user", "x" * 40)] * 5
        + [(2, None, "user", "x")] * 9
        + [(3, 0, "user", "x" * 500)]
    )
    sections = group_into_sections(
        documents(spark, rows, SCHEMA), True, section_turns=4, section_bytes=100
    ).together()
    sizes = sorted(
        (row.conv_id, row.section, len(row.turns), row.is_whole)
        for row in sections.collect()
    )
    assert [size[2] for size in sizes] == [2, 2, 1, 4, 4, 1, 1]
    assert [size[0] for size in sizes if size[3]] == [3]


def test_empty_input_returns_no_rows(spark):
    repaired = repair_conversations(documents(spark, [], SCHEMA))
    assert (
        build_repair_report(repaired).collect()
        == explode_repaired_turns(repaired).collect()
        == []
    )
