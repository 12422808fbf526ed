"""Packing documents into training sequences by vector best-fit.

Every sequence has three capacities: tokens, documents and attention cost (the
sum of squared piece lengths). Pieces go, longest first, into the open sequence
that fits under all three and leaves the least behind.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm.common import texts
from loanlens.session import materialize

# White space to str.split that tokenizers keep as characters.
SEPARATORS = regex.compile(r"[\x1C-\x1F]")
# Anything but Latin letters and signs; one letter becomes two characters in lower case.
FOREIGN = regex.compile(r"[^\x00-\u012F\u0131-\u024F]")
# Of each UTF-16 code: 0 white space, 1 letter, 2 number, 3 another Latin
# character, 4 anything else.
KINDS = np.full(1 << 16, 4, np.uint8)
KINDS[:0x250] = [0 if c.isspace() else 1 if c.isalpha() else 2 if c.isnumeric() else 3 for c in map(chr, range(0x250))]
KINDS[0x130] = 4


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases, drops white space and
    marks the ends of words, so that each distinct word is encoded once."""

    def __init__(self, tokenizer: bytes, limit: int = 500_000, max_size: int = 16 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        settings = json.loads(tokenizer)
        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for t, i in settings["model"]["vocab"].items() if t.endswith(settings["model"]["end_of_word_suffix"])]] = True
        self.known, self.size, self.limit, self.max_size = {}, 0, limit, max_size

    def encode_alone(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def parts(self, text: str) -> list[str]:
        """Parts that the tokenizer encodes independently: words, cut where it cuts
        them between Latin letters, single numbers and other characters. There is
        no cut after an apostrophe, which may begin an ending, nor beside other
        scripts, whose marks may belong to the character before."""
        if SEPARATORS.search(text):
            return [text]
        lower = text if not text.isascii() and FOREIGN.search(text) else text.lower()
        if any(s in lower for s in self.special):
            return text.split()
        codes = np.frombuffer(lower.encode("utf-16-le"), "<u2")
        kinds = KINDS[codes]
        left, right = kinds[:-1], kinds[1:]
        cuts = np.flatnonzero(((left != right) | (right == 2)) & (left % 4 > 0) & (right % 4 > 0) & (codes[:-1] != ord("'")))
        spaced = np.full(len(codes) + len(cuts), ord(" "), "<u2")
        kept = np.ones(len(spaced), bool)
        kept[cuts + np.arange(1, len(cuts) + 1)] = False
        spaced[kept] = codes
        return spaced.tobytes().decode("utf-16-le").split()

    def learn(self, parts: set[str]) -> None:
        """Encode new parts. Latin words are put in one line together, and their ends
        found in its ids. When much is known, all but ``parts`` is forgotten."""
        new = parts.difference(self.known)
        words = [p for p in new if p.isalpha()]
        if FOREIGN.search("".join(words)):
            words = [w for w in words if not FOREIGN.search(w)]
        for at in range(0, len(words), 1000):
            line = words[at : at + 1000]
            spelled = self.encode_alone(" ".join(line))
            ends = (4 * np.flatnonzero(self.last[np.frombuffer(spelled, "<u4")]) + 4).tolist()
            if len(ends) == len(line):  # else each is encoded alone
                self.known.update(zip(line, [spelled[a:b] for a, b in pairwise([0, *ends])], strict=True))
        self.known.update([(p, self.encode_alone(p)) for p in new.difference(self.known)])
        self.size += sum(map(len, new))
        if len(self.known) > self.limit or self.size > self.max_size:
            self.known, self.size = {p: self.known[p] for p in parts}, sum(map(len, parts))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(texts), 100):
            parts = [self.parts(text) for text in texts[at : at + 100]]
            self.learn(set().union(*parts))
            for of_text in parts:
                yield b"".join(map(self.known.__getitem__, of_text))


@lru_cache(1)
def word_encoder(tokenizer: bytes) -> WordEncoder:
    """One for each Python worker, which keeps it from task to task."""
    return WordEncoder(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: bytes, max_tokens: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every text and an end id, cut into pieces of ``max_tokens``.

    Rows: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``,
    ``ids`` (binary, little-endian unsigned 32-bit). Null and empty texts are
    one piece with the end id alone; repeated rows give repeated pieces.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = word_encoder(tokenizer)
        # Few texts at a time, since their ids take more memory than they do.
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, len(b), 1000)):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), of.encode(batch["text"].to_pylist()), strict=True):
                ids += end
                rows += ((doc_id, k, k * max_tokens, len(part) // 4, part) for k in range(-(-len(ids) // (4 * max_tokens))) if (part := ids[4 * k * max_tokens : 4 * (k + 1) * max_tokens]))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids"])

    return texts(docs, id_col, text_col).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float] = (1, 1, 1), rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item. ``capacity`` limits tokens, documents and
    attention cost of a bin. Of the bins with room in every respect, rule
    ``norm`` takes the one with the smallest weighted norm of what is left
    afterwards, ``dot`` the one whose room is most like the item."""
    need = np.stack([lengths, np.ones_like(lengths), lengths**2]).astype(np.int64)
    scale = np.array(weights, float)[:, None] / np.array(capacity, float)[:, None] ** 2
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, names, used, made = np.zeros((3, len(lengths)), np.int64), np.zeros(len(lengths), np.int64), 0, 0
    order = np.argsort(-lengths, kind="stable")
    least = lengths.min(initial=capacity[0])
    for n, i in enumerate(order):
        item = need[:, i : i + 1]
        if n % 256 == 0:  # bins without room for the shortest item are closed
            keep = (room[0, :used] >= least) & (room[1, :used] > 0)
            kept = int(keep.sum())
            room[:, :kept], names[:kept], used = room[:, :used][:, keep], names[:used][keep], kept
        fits = np.flatnonzero((room[:, :used] >= item).all(0))
        if len(fits):
            left = room[:, fits]
            score = (scale * (left - item) ** 2).sum(0) if rule == "norm" else -(scale * left * item).sum(0)
            at = fits[np.argmin(score)]
        else:
            at, used = used, used + 1
            room[:, at], names[at], made = capacity, made, made + 1
        bins[i], offsets[i] = names[at], capacity[0] - room[0, at]
        room[:, at] -= item[:, 0]
    return bins, offsets


def pack(pieces: DataFrame, max_tokens: int = 2048, max_pieces: int | None = None, max_attention: int | None = None, group_rows: int = 20_000, weights: tuple[float, float, float] = (1, 1, 1), rule: str = "norm") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to
    ``max_tokens``. Without other limits, documents and attention cost are
    bounded by the tokens alone, but still count in the choice of a sequence by
    their ``weights`` and the ``rule`` (see :func:`best_fit`).

    The rows are dealt at random into groups of about ``group_rows``, packed
    side by side; each leaves a few sequences at most that could be fuller.
    Rows of equal or null ids spread over the groups as any others.
    """
    capacity = (max_tokens, max_pieces or max_tokens, max_attention or max_tokens**2)
    stored = materialize(pieces, "pieces")
    groups = max(1, round(stored.count() / group_rows))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([c for c in rows.columns if c != "packing_group"], ignore_index=True)
        bins, offsets = best_fit(rows["length"].to_numpy(np.int64), capacity, weights, rule)
        return rows.drop(columns="packing_group").assign(sequence_id=(rows["packing_group"].to_numpy(np.int64) << 32) + bins, offset=offsets)

    dealt = stored.withColumn("packing_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    kinds = ", ".join(f"`{c}` {t}" for c, t in stored.dtypes)
    return dealt.groupBy("packing_group").applyInPandas(place, f"{kinds}, sequence_id long, offset long")
