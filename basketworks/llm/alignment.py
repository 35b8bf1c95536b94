"""The cheapest edits that give a run of turns the roles `(s?(ua)+)?`, by Wagner-Fischer alignment.

A run is written as its *shape*, one character per turn: `s`, `u`, `a` or `o` for a system, user, assistant or other
role, in upper case if the turn is truncated, and `-` for a turn that has to go. A *target* is a string of role initials
that the grammar allows. Only the last initial matters to what may follow, so runs can be aligned apart and chained.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
TRUNCATION_COST = 1
FORCED_DELETION = "-"
# The last initial so far, empty before the first turn, and those on which a conversation may end.
STATES = ("", "s", "u", "a")
FINAL_STATES = ("", "a")
# Bands widen with the cost and so with the length. Aligning this many turns at a time keeps the work linear.
WINDOW_TURNS = 16
_CACHE_SIZE = 1 << 16


class Alignment(NamedTuple):
    """The `audit` holds the initial of each edit. Alignments compare by cost and then by audit."""

    cost: int
    audit: str
    target: str

    def sources(self) -> list[int | None]:
        """For each initial of the target, the number of the turn that takes it, or None for an inserted one."""
        found, turn = [], 0
        for edit in self.audit:
            if edit != "D":
                found.append(None if edit == "I" else turn)
            turn += edit != "I"
        return found


# The best alignment of a run for each state before it and state after it.
AlignmentOptions = dict[tuple[str, str], Alignment]


def align(
    shape: str, before: str = "", endings: Sequence[str] = FINAL_STATES
) -> Alignment | None:
    """The best alignment to any target that may follow the state `before` and leaves one of the `endings`.

    Targets are tried from the most similar length outwards, each within the band that the best cost so far allows.
    """
    live = shape.replace(FORCED_DELETION, "")
    best = None
    incumbent = _cost_upper_bound(live, endings)
    for target in sorted(
        _candidate_targets(before, endings, 2 * len(live) + 2),
        key=lambda each: abs(len(each) - len(live)),
    ):
        found = _align_in_band(live, target, incumbent)
        if found and (best is None or found < best):
            best, incumbent = found, found.cost
    return best and _add_forced_deletions(best, shape)


def _candidate_targets(before: str, endings: Sequence[str], longest: int) -> set[str]:
    alternating = ("au" if before == "u" else "ua") * longest
    strings = [alternating] if before else [alternating, "s" + alternating]
    return {
        text[:n]
        for text in strings
        for n in range(longest + 1)
        if (before + text[:n])[-1:] in endings
    }


def _cost_upper_bound(live: str, endings: Sequence[str]) -> int:
    """A cost that some alignment meets: one edit wherever the turns do not alternate, or else deleting them all."""
    if "u" not in endings and "a" not in endings:
        return DELETE * len(live)
    roles = live.lower()
    n_breaks = sum(
        roles[turn - 1 : turn + 1] not in ("ua", "au") for turn in range(1, len(roles))
    )
    return max(INSERT, REROLE) * (n_breaks + 2) + TRUNCATION_COST * sum(
        map(str.isupper, live)
    )


def _align_in_band(live: str, target: str, incumbent: int) -> Alignment | None:
    """The best alignment to one target, or None if it costs more than the `incumbent`.

    Every step to another diagonal has a price, so only a band of them can be reached (Ukkonen, 1985). The table is
    filled from the end, so that tracing it from the start meets the earliest edit first and can pick its least initial.
    """
    step_price = min(INSERT, DELETE - TRUNCATION_COST)
    shift = len(target) - len(live)
    n_steps = (incumbent - TRUNCATION_COST * sum(map(str.isupper, live))) // step_price
    if (slack := (n_steps - abs(shift)) // 2) < 0:
        return None
    lowest = min(shift, 0) - slack
    highest = max(shift, 0) + slack
    table = {(len(live), len(target)): (0, "", None)}
    for turn in reversed(range(len(live) + 1)):
        for place in reversed(
            range(max(turn + lowest, 0), min(turn + highest, len(target)) + 1)
        ):
            edits = _candidate_edits(
                live[turn : turn + 1], target[place : place + 1], turn, place
            )
            if ways := [
                (cost + table[cell][0], edit, cell)
                for edit, cost, cell in edits
                if cell in table
            ]:
                table[turn, place] = min(ways)
    if (0, 0) not in table or table[0, 0][0] > incumbent:
        return None
    audit, cell = "", (0, 0)
    while cell:
        _, edit, cell = table[cell]
        audit += edit
    return Alignment(table[0, 0][0], audit, target)


def _candidate_edits(
    found: str, wanted: str, turn: int, place: int
) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """The edits that apply at one cell, with their costs and next cells. Nothing can become a system turn."""
    if found:
        yield "D", DELETE, (turn + 1, place)
    if wanted in ("u", "a"):
        yield "I", INSERT, (turn, place + 1)
    if found and found.lower() == wanted:
        yield "K", KEEP + TRUNCATION_COST * found.isupper(), (turn + 1, place + 1)
    elif found and wanted in ("u", "a"):
        yield "R", REROLE + TRUNCATION_COST * found.isupper(), (turn + 1, place + 1)


def _add_forced_deletions(alignment: Alignment, shape: str) -> Alignment:
    """Add the forced deletions, each ahead of any insertion at its place, as D sorts before I."""
    audit, at = "", 0
    for turn in shape:
        if turn == FORCED_DELETION:
            audit += "D"
        else:
            stop = len(alignment.audit) - len(alignment.audit[at:].lstrip("I")) + 1
            audit, at = audit + alignment.audit[at:stop], stop
    return Alignment(
        alignment.cost + DELETE * shape.count(FORCED_DELETION),
        audit + alignment.audit[at:],
        alignment.target,
    )


def chain_alignments(
    runs: Sequence[AlignmentOptions],
    before: str = "",
    endings: Sequence[str] = FINAL_STATES,
) -> list[Alignment]:
    """One option of each consecutive run, such that together they are the best alignment; none if there is no way."""
    remaining = [dict.fromkeys(endings, 0)]
    for options in reversed(runs):
        later = remaining[-1]
        totals = [
            (option.cost + later[end], start)
            for (start, end), option in options.items()
            if end in later
        ]
        remaining.append(
            {start: total for total, start in sorted(totals, reverse=True)}
        )
    if before not in remaining.pop():
        return []
    chosen, state = [], before
    for options, later in zip(runs, reversed(remaining)):
        ways = [
            (option, end)
            for (start, end), option in options.items()
            if start == state and end in later
        ]
        option, state = min(
            ways, key=lambda way: (way[0].cost + later[way[1]], way[0].audit)
        )
        chosen.append(option)
    return chosen


class Aligner:
    """Aligns runs of any length window by window. Few shapes are common, so it remembers the recent ones."""

    def __init__(self, window_turns: int = WINDOW_TURNS) -> None:
        self.window_turns = window_turns
        self._known: dict[tuple, Alignment | None] = {}

    def best(self, shape: str) -> Alignment:
        """The best alignment of a whole conversation."""
        if len(shape) <= self.window_turns:
            return self._align(shape, "", FINAL_STATES)
        return _concat_alignments(chain_alignments(self._windows(shape)))

    def options(self, shape: str) -> AlignmentOptions:
        """The options of a part of a conversation, whose neighbors are not known yet."""
        windows = self._windows(shape)
        chains = {
            (start, end): chain_alignments(windows, start, [end])
            for start in STATES
            for end in STATES
        }
        return {
            states: _concat_alignments(parts)
            for states, parts in chains.items()
            if parts
        }

    def _windows(self, shape: str) -> list[AlignmentOptions]:
        windows = (
            shape[at : at + self.window_turns]
            for at in range(0, len(shape), self.window_turns)
        )
        return [
            {
                (start, end): found
                for start in STATES
                for end in STATES
                if (found := self._align(window, start, (end,)))
            }
            for window in windows
        ]

    def _align(self, *request) -> Alignment | None:
        if request not in self._known:
            if len(self._known) >= _CACHE_SIZE:
                self._known.clear()
            self._known[request] = align(*request)
        return self._known[request]


def _concat_alignments(parts: Sequence[Alignment]) -> Alignment:
    costs, audits, targets = zip(*parts)
    return Alignment(sum(costs), "".join(audits), "".join(targets))
