"""Byte-pair encoding of single pieces, in two forms that share one fact.

A sequence of tokens is what byte-pair encoding gives for the bytes they spell
exactly if that holds for every two neighbours on their own. So an encoding can
be extended or joined by looking at the tokens around the seam only. Tree
reduction joins the encodings of two halves that way; the prefix table extends
the encoding of one prefix to the next.
"""

from __future__ import annotations

import base64
import json
from functools import cached_property

from loanlens.llm.common import RecentCache

# How byte-level tokenizers cut a text into the pieces they encode one by one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def printable_bytes() -> dict[str, int]:
    """The characters by which byte-level vocabularies in JSON files write
    bytes: printable Latin-1 characters stand for themselves, the other bytes
    are numbered from code point 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens as bytes with their ids, and which neighbours merge in what order."""

    def __init__(self, ids: dict[bytes, int], merges: dict[tuple[bytes, bytes], int] | None = None):
        self.ids, self.merges = ids, merges
        self.longest = max(map(len, ids))
        self.fits = RecentCache(lambda pair: self.merge(pair[0] + pair[1]) == [*pair])

    @classmethod
    def from_ranks(cls, data: bytes) -> Vocabulary:
        """From lines of base64 token and rank: any two neighbours that spell a
        token merge, lowest rank first."""
        return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines()) if a})

    @classmethod
    def from_json(cls, data: bytes) -> Vocabulary:
        """From a tokenizer's JSON file, which lists the merges in order."""
        model, code = json.loads(data)["model"], printable_bytes()
        spell = lambda s: bytes(map(code.__getitem__, s))
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        return cls({spell(t): i for t, i in model["vocab"].items() if all(c in code for c in t)},
                   {(spell(a), spell(b)): i for i, (a, b) in enumerate(pairs)})

    @cached_property
    def by_id(self) -> dict[int, bytes]:
        return {i: t for t, i in self.ids.items()}

    def order(self, a: bytes, b: bytes) -> int | None:
        return self.ids.get(a + b) if self.merges is None else self.merges.get((a, b))

    def merge(self, piece: bytes) -> list[bytes]:
        """Byte-pair encoding by its definition, for short pieces."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while True:
            found = [(r, i) for i in range(len(parts) - 1) if (r := self.order(parts[i], parts[i + 1])) is not None]
            if not found:
                return parts
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]


def join(vocabulary: Vocabulary, left: list[bytes], right: list[bytes]) -> list[bytes]:
    """The encoding of two encoded neighbours: re-encode a window over the seam
    and widen it on each side until the tokens at its edges fit those outside,
    which proves that these stay as they are."""
    i = j = 1
    while True:
        i, j = min(i, len(left)), min(j, len(right))
        window = vocabulary.merge(b"".join(left[len(left) - i :] + right[:j]))
        low = i == len(left) or vocabulary.fits[left[-i - 1], window[0]]
        high = j == len(right) or vocabulary.fits[window[-1], right[j]]
        if low and high:
            return left[: len(left) - i] + window + right[j:]
        i, j = i + (not low) * i, j + (not high) * j


def encode_tree(vocabulary: Vocabulary, piece: bytes) -> list[bytes]:
    """Encode both halves and join them; a piece that is a token is done."""
    if len(piece) < 2 or piece in vocabulary.ids:
        return [piece] if piece else []
    half = len(piece) // 2
    return join(vocabulary, encode_tree(vocabulary, piece[:half]), encode_tree(vocabulary, piece[half:]))


def prefix_table(vocabulary: Vocabulary, piece: bytes) -> tuple[list[int], list[bytes]]:
    """For every prefix of a piece, the empty one first: how many tokens it has
    and which is its last. That is the one that fits the last token before it."""
    counts, last = [0], [b""]
    for end in range(1, len(piece) + 1):
        for start in range(max(0, end - vocabulary.longest), end):
            token = piece[start:end]
            if token in vocabulary.ids and (not start or vocabulary.fits[last[start], token]):
                break
        counts.append(counts[start] + 1)
        last.append(token)
    return counts, last
