"""Naive reference implementation of conversation repair, without alignment targets, banding, windows or sections."""

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"
REPAIR_ROLES = ("user", "assistant")
ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}


def detect_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    faults, seen = [], set()
    for role, text in turns:
        last_char = text.rstrip(WHITESPACE)[-1:]
        truncation_fault = None if last_char in (".", "!", "?") else "truncated"
        faults.append(
            "blank"
            if not last_char
            else "duplicate" if (role, text) in seen else truncation_fault
        )
        seen.add((role, text))
    return faults


def _iter_candidate_edits(
    role: str, text: str, fault: str | None
) -> Iterator[tuple[int, str, tuple]]:
    yield 3, "D", ()
    if fault in (None, "truncated"):
        yield bool(fault), "K", ((role, text),)
        yield from (
            (2 + bool(fault), "R", ((new_role, text),)) for new_role in REPAIR_ROLES
        )


def _encode_roles(turns: tuple) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def repair_brute_force(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Return the minimum (cost, audit) over all grammar-valid edit sequences with up to two insertions per position."""
    insertions = [
        (2 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    paths = insertions
    for (role, text), fault in zip(turns, detect_faults(turns)):
        edits = [
            (cost, edit, _encode_roles(new_turns))
            for cost, edit, new_turns in _iter_candidate_edits(role, text, fault)
        ]
        for steps in (edits, insertions):
            paths = [
                tuple(a + b for a, b in zip(path, step))
                for path in paths
                for step in steps
            ]
            paths = [path for path in paths if re.fullmatch("s?(ua)*u?", path[2])]
    return min(path[:2] for path in paths if re.fullmatch("(s?(ua)+)?", path[2]))


def repair_min_cost(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return (cost, audit, repaired turns) using dynamic programming, keeping the lowest-cost path per last role."""

    def extend_paths(paths: dict, steps: list) -> dict:
        best_paths = {}
        for last_role, (cost, audit, repaired_turns) in paths.items():
            for edit_cost, edit, new_turns in steps:
                next_role = _encode_roles(new_turns) or last_role
                if not new_turns or next_role in ROLE_TRANSITIONS[last_role]:
                    path = (cost + edit_cost, audit + edit, repaired_turns + new_turns)
                    best_paths[next_role] = min(path, best_paths.get(next_role, path))
        return best_paths

    insertions = [(0, "", ()), *((2, "I", ((role, ""),)) for role in REPAIR_ROLES)]
    paths = {"": (0, "", ())}
    for (role, text), fault in zip(turns, detect_faults(turns)):
        paths = extend_paths(
            extend_paths(extend_paths(paths, insertions), insertions),
            list(_iter_candidate_edits(role, text, fault)),
        )
    paths = extend_paths(extend_paths(paths, insertions), insertions)
    return min(paths[""], paths["a"])


def report(rows: list[tuple[int | None, str | None, str | None]]) -> tuple:
    """Compute the repair report metrics for one conversation's (turn, role, text) rows."""
    sorted_rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turns = [row[2:] for row in sorted_rows]
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, repaired_turns = repair_min_cost(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(detect_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(
            left[0][:1] + right[0][:1] not in ("su", "ua", "au")
            for left, right in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired_turns).encode()
        ).hexdigest(),
    )
