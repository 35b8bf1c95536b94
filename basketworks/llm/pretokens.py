r"""Splitting a block of texts into pre-tokens, the words within which byte-level BPE merges.

The result is that of matching `SPLIT_PATTERN` over each text. It is computed from the character classes of all bytes
at once, so no Python object is made for a word until it is known to be distinct.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketworks.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The endings that the pattern keeps together with an apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
OTHER, LETTER, NUMBER, SPACE = range(4)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def character_classes(matching: Callable[[str, str], str]) -> np.ndarray:
    """The class of every code point, where `matching(pattern, text)` keeps the characters that match.

    Tokenizer libraries follow different Unicode versions, so each is asked what it takes for a letter.
    """
    everything = (
        np.r_[0:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        for start in range(0, len(everything), 0x10000):
            classes[
                _code_points(matching(pattern, everything[start : start + 0x10000]))
            ] = kind
    return classes


@dataclass(frozen=True)
class Pretokens:
    """The pre-tokens of a block of texts, by position."""

    data: np.ndarray  # the bytes of all texts
    bounds: np.ndarray  # of the pre-tokens in `data`
    text_bounds: np.ndarray  # of the texts among the pre-tokens
    words: pa.Array  # the distinct pre-tokens, sorted
    slots: np.ndarray  # for each position, its place in `words`
    unstable: (
        np.ndarray
    )  # offsets in `data` at which a cut would change how the bytes before it are split

    def spread(self, per_word: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Given a list for each distinct word, the flat values and bounds of those lists by position."""
        return flatten_list_array(per_word.take(self.slots))


@dataclass(frozen=True)
class Splitter:
    """Splits texts by `SPLIT_PATTERN`. Each of the `specials` is one pre-token and ends the text before it."""

    classes: np.ndarray
    specials: Sequence[bytes] = ()

    def split(self, texts: pa.Array) -> Pretokens:
        """Split valid UTF-8 texts without nulls."""
        data, text_bounds = flatten_binary_array(texts)
        kinds = self._kinds(data)
        specials = self._special_spans(texts, text_bounds)
        edge = np.zeros(len(data) + 1, bool)
        edge[text_bounds] = edge[specials.ravel()] = True
        starts = edge.copy()
        starts[1:-1] |= kinds[1:] != kinds[:-1]
        unstable = [
            _split_white_space(data, kinds, edge, starts),
            _split_contractions(data, edge, starts),
        ]
        for start, stop in specials:
            starts[start + 1 : stop] = False
            unstable.append(np.arange(start + 1, stop))

        bounds = np.flatnonzero(starts)
        coded = build_binary_array(data, bounds).dictionary_encode()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        slots = np.argsort(order).astype(np.int32)[coded.indices.to_numpy()]
        words = coded.dictionary.take(order)
        return Pretokens(
            data,
            bounds,
            np.searchsorted(bounds, text_bounds),
            words,
            slots,
            np.concatenate(unstable),
        )

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """For each byte, the class of its character."""
        kinds = np.frombuffer(
            bytearray(data).translate(self.classes[:256].tobytes()), np.uint8
        )
        wide = np.flatnonzero(data >= 0x80)
        points = _code_points(data[wide].tobytes().decode())
        kinds[wide] = np.repeat(
            self.classes[points], 2 + (points >= 0x800) + (points >= 0x10000)
        )
        return kinds

    def _special_spans(self, texts: pa.Array, text_bounds: np.ndarray) -> np.ndarray:
        spans = [np.empty((0, 2), np.int64)]
        if self.specials:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            )
            for text, offset in zip(texts, text_bounds):
                spans += [
                    offset + np.array([found.span()])
                    for found in pattern.finditer(text.as_buffer())
                ]
        return np.concatenate(spans)


def _split_white_space(
    data: np.ndarray, kinds: np.ndarray, edge: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """White space gives up its last character when more text follows, and a plain space joins that text.

    Returns the ends of the runs that were split in two.
    """
    blank = kinds == SPACE
    after = np.flatnonzero(blank[:-1] & ~blank[1:] & ~edge[1:-1]) + 1
    last = after - 1
    final_byte = data[last]
    inside = np.flatnonzero(final_byte >= 0x80)
    while len(inside):
        last[inside] -= 1
        inside = inside[data[last[inside]] < 0xC0]
    was_split = ~starts[last]
    starts[last[was_split]] = True
    starts[after] = final_byte != ord(" ")
    return after[was_split]


def _split_contractions(
    data: np.ndarray, edge: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """An apostrophe that starts a pre-token takes its ending along. Returns the offsets inside such endings."""
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[starts[apostrophes]]
    inside = []
    for ending in CONTRACTIONS:
        found = apostrophes
        for step, letter in enumerate(ending, 1):
            found = found[~edge[found + step]]
            found = found[data[found + step] == letter]
        starts[found + 1] = False
        starts[found + 1 + len(ending)] = True
        inside += [found + step for step in range(2, 1 + len(ending))]
    return np.concatenate(inside)
