r"""Format conversations for training, with round-trip validation of every turn.

    conversation = turn*
    turn         = "### " role ": " text "</turn>" newline

In a role or text, a backslash escapes a following `\`, `#`, `<` or `:`; any other backslash is literal.
The control strings `### ` and `</turn>` must be escaped, as must a colon in a role.

Each turn is first rendered verbatim and parsed back. If parsing fails or returns different content, the next escape
level is tried. Most turns, including code and formulas, therefore reach the model unchanged.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketworks.llm.columns import apply_document_udf
from basketworks.llm.sections import SECTION_TURNS, group_into_sections

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
PART_CHARS = 1 << 22

_CONTROL_PATTERN = r"#(?=## )|<(?=/turn>)"
# What to escape at each attempt: nothing, the control strings, then backslashes as well.
_ESCAPE_LEVELS = (r"(?!)", _CONTROL_PATTERN, rf"\\|{_CONTROL_PATTERN}")
_ESCAPE_SEQUENCE_RE = re.compile(r"\\([\\#<:])")
_SPECIAL_CHAR_PATTERN = rf"\\[\\#<:]?|(?!{_CONTROL_PATTERN})[#<]"
_TURN_RE = re.compile(
    rf"{TURN_START}((?:[^\\#<:]++|{_SPECIAL_CHAR_PATTERN})*+){ROLE_END}((?:[^\\#<]++|{_SPECIAL_CHAR_PATTERN})*+){TURN_END}"
)
_PART_SCHEMA = """conv_id long, section long, part int, is_whole boolean, formatted string,
            loss_spans array<struct<start: int, stop: int>>"""
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class Turn(NamedTuple):
    """A parsed turn, with the span of its escaped text in the formatted string."""

    role: str
    text: str
    span: tuple[int, int]


def unescape(escaped: str) -> str:
    """Return the original role or text for a substring of formatted output."""
    return _ESCAPE_SEQUENCE_RE.sub(r"\1", escaped)


def parse_turns(formatted: str) -> list[Turn] | None:
    """Parse a formatted string into turns without backtracking. Return None if it does not match the grammar."""
    turns, pos = [], 0
    while match := _TURN_RE.match(formatted, pos):
        turns.append(Turn(unescape(match[1]), unescape(match[2]), match.span(2)))
        pos = match.end()
    return turns if pos == len(formatted) else None


def render_turn(role: str, text: str) -> str:
    """Render a turn at the lowest escape level that round-trips exactly."""
    for escape_pattern in _ESCAPE_LEVELS:
        escaped_role = re.sub(f"{escape_pattern}|:", r"\\\g<0>", role)
        escaped_text = re.sub(escape_pattern, r"\\\g<0>", text)
        rendered = f"{TURN_START}{escaped_role}{ROLE_END}{escaped_text}{TURN_END}"
        if [turn[:2] for turn in parse_turns(rendered) or ()] == [(role, text)]:
            return rendered
    raise AssertionError("a fully escaped turn must parse back")


def format_conversations(
    turns: DataFrame,
    loss_role: str = "assistant",
    section_turns: int = SECTION_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Format rows (conv_id, turn, role, text) as (conv_id, section, part, is_whole, formatted, loss_spans).

    `loss_spans` are the code point ranges of `formatted` that hold the texts of `loss_role`. A conversation is normally
    one row, flagged `is_whole`. A very long one is distributed across tasks in sections of at most `section_turns`
    turns, and split at the next turn boundary after `part_chars` characters; (section, part) gives the row order.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties break as in `group_into_sections`, and
    duplicate rows are kept. Rows with a null `conv_id` form one conversation.
    """
    sections = group_into_sections(
        turns, null_turns_first=False, section_turns=section_turns
    ).together()
    return _map_rows(
        sections,
        lambda rows: _render_sections(rows, loss_role, part_chars),
        _PART_SCHEMA,
    )


def audit_formatted_conversations(formatted: DataFrame) -> DataFrame:
    r"""Compute counts and SHA-256 digests per conversation, using only the output of `format_conversations`.

    `turns_sha256` covers role, \n, text, \n of each parsed turn. `loss_chars` and `loss_sha256` cover the unescaped
    text within the loss spans. Single-row conversations are hashed before the shuffle. Hashing is sequential, so the
    parts of a split conversation are streamed through a single task, one at a time.
    """
    content = struct("formatted", "loss_spans")
    is_whole = col("is_whole")
    digests = apply_document_udf(
        lambda part: part and _compute_digests([part]),
        _DIGEST_SCHEMA,
        when(is_whole, content),
    )
    parts = formatted.select(
        "conv_id",
        "section",
        "part",
        digests.alias("digests"),
        when(~is_whole, content).alias("content"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "part"
    )
    return _map_rows(sorted_parts, _finalize_digests, f"conv_id long, {_DIGEST_SCHEMA}")


def _map_rows(rows: DataFrame, func: Callable, schema_ddl: str) -> DataFrame:
    """Stream each partition's rows through `func`, flushing the output whenever an input batch is consumed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_idx = 0

        def iter_rows() -> Iterator[dict]:
            nonlocal batch_idx
            for batch_idx, batch in enumerate(batches):
                yield from batch.to_pylist()

        for _, output_rows in groupby(func(iter_rows()), key=lambda _: batch_idx):
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=arrow_schema
            )

    return rows.mapInArrow(map_partition, schema_ddl)


def _render_sections(
    rows: Iterator[dict], loss_role: str, part_chars: int
) -> Iterator[tuple]:
    for conv_id, section, is_only_section, turns in map(
        itemgetter("conv_id", "section", "is_whole", "turns"), rows
    ):
        for part_idx, part_turns in enumerate(_parts(turns, part_chars)):
            formatted = "".join(render_turn(role, text) for role, text in part_turns)
            parsed_turns = parse_turns(formatted) or []
            if [turn[:2] for turn in parsed_turns] != part_turns:
                raise AssertionError(
                    "turns that parse back alone must parse back together"
                )
            is_whole = is_only_section and len(part_turns) == len(turns)
            loss_spans = [turn.span for turn in parsed_turns if turn.role == loss_role]
            yield conv_id, section, part_idx, is_whole, formatted, loss_spans


def _parts(rows: Iterable[dict], part_chars: int) -> Iterator[list[tuple[str, str]]]:
    turns, n_chars = [], 0
    for row in rows:
        if n_chars >= part_chars:
            yield turns
            turns, n_chars = [], 0
        turns.append((row["role"], row["text"]))
        n_chars += (
            len(row["role"]) + len(row["text"]) + len(TURN_START + ROLE_END + TURN_END)
        )
    yield turns


def _compute_digests(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted, turns = part["formatted"], parse_turns(part["formatted"])
        if turns is None:
            raise ValueError("a formatted conversation is not in the chat grammar")
        loss_text = "".join(
            unescape(formatted[span["start"] : span["stop"]])
            for span in part["loss_spans"]
        )
        turns_digest.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )


def _finalize_digests(rows: Iterator[dict]) -> Iterator[tuple]:
    for (conv_id, digests), parts in groupby(
        rows, key=itemgetter("conv_id", "digests")
    ):
        yield conv_id, *(
            digests.values()
            if digests
            else _compute_digests(part["content"] for part in parts)
        )
