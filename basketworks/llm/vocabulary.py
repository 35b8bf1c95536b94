"""Load published byte-level BPE vocabularies. The driver reads the file and broadcasts the vocabulary to tasks."""

import base64
import json
import os
from dataclasses import dataclass
from functools import cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Regex, normalizers

from basketworks.llm.pretokens import Splitter, character_classes

SINGLE_BYTES = [bytes([value]) for value in range(256)]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. `ranks` maps token bytes to ids; lower ids merge first. `specials` never merge or split."""

    ranks: dict[bytes, int]
    specials: dict[bytes, int]
    splitter: Splitter

    def merge(self, word: bytes) -> list[int]:
        """Encode one pre-token as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

        A heap of (rank, start, middle, end) keeps the running time near linear even for very long words.
        """
        get_rank, size = self.ranks.get, len(word)
        if (token_id := get_rank(word)) is not None:
            return [token_id]
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := get_rank(word[starts[start] : end])) is not None:
                heappush(heap, (rank, starts[start], start, end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heappush(heap, (rank, start, end, ends[end]))
        return [get_rank(word[start:end]) for start, end in enumerate(ends) if end]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a `.tiktoken` rank file, or a `tokenizers` JSON file that describes plain byte-level BPE."""
    content = Path(path).read_bytes()
    vocabulary = (
        _parse_tokenizers_json(json.loads(content))
        if path.endswith(".json")
        else _parse_tiktoken_ranks(content)
    )
    if not all(byte in vocabulary.ranks for byte in SINGLE_BYTES):
        raise ValueError(f"{path} lacks a token for some byte")
    return vocabulary


def _parse_tiktoken_ranks(content: bytes) -> Vocabulary:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    return Vocabulary(ranks, {}, Splitter(_tiktoken_classes()))


def _parse_tokenizers_json(spec: dict) -> Vocabulary:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = spec.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    if (
        not is_byte_level
        or alters_text
        or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens)
    ):
        raise ValueError(
            "only byte-level BPE that leaves the text as it is can be read"
        )
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError("the tokens must be numbered in the order of their merges")
    specials = {token["content"].encode(): token["id"] for token in added_tokens}
    # The file stores printable Latin-1 bytes as is and maps the rest, in order, to code points starting at U+0100.
    unprintable = [
        value
        for value in range(256)
        if not chr(value).isprintable() or value == ord(" ")
    ]
    byte_decoder = dict(enumerate(unprintable, 0x100))
    ordinary_tokens = {
        token: rank
        for token, rank in model["vocab"].items()
        if token.encode() not in specials
    }
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in ordinary_tokens.items()
    }
    return Vocabulary(ranks, specials, Splitter(_tokenizers_classes(), tuple(specials)))


@cache
def _tiktoken_classes() -> np.ndarray:
    def extract_matches(pattern: str, text: str) -> str:
        ranks = {byte: value for value, byte in enumerate(SINGLE_BYTES)}
        encoding = tiktoken.Encoding(
            "probe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return bytes(encoding.encode_ordinary(text)).decode()

    return character_classes(extract_matches)


@cache
def _tokenizers_classes() -> np.ndarray:
    return character_classes(
        lambda pattern, text: normalizers.Replace(
            Regex(f"[^{pattern}]+"), ""
        ).normalize_str(text)
    )
