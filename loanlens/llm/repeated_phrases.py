"""Removal of passages that an earlier document has, by repeated-phrase automata.

Any passage as long as a window holds the phrase that hashes lowest in it, so
phrases that occur in several documents lead to all shared passages. Each bundle
of documents gets the text of the repeated phrases it holds from the first
document with them, compiles them into an Aho-Corasick automaton of its own and
streams its documents through it. Windows around the occurrences are compared
with those of all other bundles, word for word, by a hash of 96 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import WHITE, bucketed, texts
from loanlens.llm.words import Words
from loanlens.session import materialize

PHRASE = 16  # words
BUNDLE_BYTES = 8 << 20
LAST = (1 << 63) - 1  # stands for a null id, which comes after all others
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)  # odd, for rolling hashes


@lru_cache(2)
def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Of an odd number and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.full(n, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))


def rolling(hashes: np.ndarray, size: int, base: int = BASES[0]) -> np.ndarray:
    """A hash of each ``size`` consecutive words."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    up, down = (p[: len(hashes)] for p in powers(base, 1 << len(hashes).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up)])
    found = (sums[size:] - sums[:-size]) * down[: len(hashes) - size + 1]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


def lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each ``size`` consecutive values."""
    span = 1
    while 2 * span <= size:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (size - span)], values[size - span :]) if size > span else values


class Bundle(Words):
    """Some documents as one sequence of words, in which each knows its end."""

    def __init__(self, row: dict):
        super().__init__([text.encode() for text in row["texts"]])
        self.ids = np.array([LAST if i is None else i for i in row["doc_ids"]], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.doc = np.repeat(np.arange(len(self.ids)), self.sizes)

    def inside(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each place on are in one document."""
        n = max(0, len(self.doc) - size + 1)
        return self.doc[:n] == self.doc[size - 1 :][:n]


def by_key(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry with the smallest and with the largest id of each key."""
    order = np.lexsort((ids, keys))
    new = np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)]
    return order[new], order[np.append(new[1:], True)[: len(keys)]]


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, kinds = count(TaskContext.get().partitionId() << 32), (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()))
    ids, held, size = [], [], 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip((next(names), ids, held), kinds, strict=True)], ["bundle", "doc_ids", "texts"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids.append(doc_id)
            held.append(text)
            size += len(text) + 64
            if size >= BUNDLE_BYTES:
                yield packed()
                ids, held, size = [], [], 0
    if ids:
        yield packed()


def store(docs: DataFrame) -> DataFrame:
    """The documents in bundles that stay where they are from then on."""
    return bucketed(docs.mapInArrow(pack, "bundle long, doc_ids array<long>, texts array<string>"), "bundle")


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the words of passages that a document with a smaller
    id has too: all words in ``window`` consecutive ones that start there also.

    One row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``,
    the words that stay, joined by single spaces. Words are cut at ASCII white
    space and compared as they are. Null and empty texts have no words. Rows of
    one id don't take from each other; rows without an id come after all others.
    """
    bundles = store(texts(docs, id_col, text_col))

    def phrases_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                b = Bundle(row)
                hashes = rolling(b.hashes(), PHRASE)
                chosen = np.unique(lowest(hashes, window - PHRASE + 1)[b.inside(window)]) if len(b.doc) >= window else hashes[:0]
                at = np.flatnonzero(pc.is_in(pa.array(hashes), pa.array(chosen)).to_numpy(zero_copy_only=False) & b.inside(PHRASE))
                first, last = by_key(hashes[at], b.ids[b.doc[at]])
                columns = (np.full(len(first), row["bundle"]), hashes[at[first]].view(np.int64), b.ids[b.doc[at[first]]], b.ids[b.doc[at[last]]], at[first])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["bundle", "phrase", "first", "last", "at"])

    found = bundles.mapInArrow(phrases_of, "bundle long, phrase long, first long, last long, at long")
    same = Window.partitionBy("phrase")
    source = F.row_number().over(same.orderBy("first", "bundle")) == 1
    repeated = found.select("bundle", "phrase", "at", source.alias("source"), F.min("first").over(same).alias("first"), F.max("last").over(same).alias("last"))
    repeated = materialize(repeated.where("first < last").select("bundle", "phrase", "at", "source"), "phrases")

    def spell_out(one: pa.Table, wanted: pa.Table) -> pa.Table:
        kinds = pa.schema({"phrase": pa.int64(), "words": pa.string()})
        if not len(one) or not len(wanted):
            return kinds.empty_table()
        b = Bundle(one.to_pylist()[0])
        return pa.table([wanted["phrase"], pa.array((b.spell(at, at + PHRASE) for at in wanted["at"].to_pylist()), pa.string())], schema=kinds)

    here = bundles.groupBy("bundle")
    spelled = here.cogroup(repeated.where("source").select("bundle", "phrase", "at").groupBy("bundle")).applyInArrow(spell_out, "phrase long, words string")
    sent = repeated.select("bundle", "phrase").join(spelled, "phrase").select("bundle", "words")

    def locate(one: pa.Table, phrases: pa.Table) -> pa.Table:
        kinds = pa.schema({c: pa.int64() for c in ("bundle", "window", "first", "last")} | {"check": pa.int32()})
        if not len(one) or not len(phrases):
            return kinds.empty_table()
        row = one.to_pylist()[0]
        b, automaton = Bundle(row), ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for words in phrases["words"].to_pylist():
            automaton.add_word(words)
        automaton.make_automaton()
        near = np.zeros(len(b.doc) + 1, np.int64)  # +1 where windows with a phrase begin, -1 after them
        for start, end in zip((b.ends - b.sizes).tolist(), b.ends.tolist(), strict=True):
            if end - start >= window:
                text = b.spell(start, end)
                ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
                if len(ends):
                    blanks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
                    at = start + np.searchsorted(blanks, ends) - PHRASE
                    np.add.at(near, np.maximum(at + PHRASE - window, start), 1)
                    np.add.at(near, at + 1, -1)
        hashes = b.hashes()
        at = np.flatnonzero((np.cumsum(near)[: max(0, len(b.doc) - window + 1)] > 0) & b.inside(window))
        keys, checks = (rolling(hashes, window, base)[at] for base in BASES)
        first, last = by_key(keys, b.ids[b.doc[at]])
        columns = (np.full(len(first), row["bundle"]), keys[first].view(np.int64), b.ids[b.doc[at[first]]], b.ids[b.doc[at[last]]], (checks[first] >> np.uint64(33)).astype(np.int32))
        return pa.table([pa.array(c) for c in columns], schema=kinds)

    windows = here.cogroup(sent.groupBy("bundle")).applyInArrow(locate, "bundle long, window long, first long, last long, check int")
    shared = windows.select("bundle", "window", "last", F.min("first").over(Window.partitionBy("window", "check")).alias("first"))
    shared = shared.where("first < last").select("bundle", "window", "first")

    def mark(one: pa.Table, earlier: pa.Table) -> pa.Table:
        """How many words each document of a bundle has, and which of them go if any do."""
        row = one.to_pylist()[0]
        b = Bundle(row)
        taken = np.zeros(len(b.doc) + 1, np.int64)
        if len(earlier):
            keys, first = earlier["window"].to_numpy().view(np.uint64), earlier["first"].to_numpy()
            order = np.argsort(keys)
            keys, first = keys[order], first[order]
            own = rolling(b.hashes(), window)
            place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            at = np.flatnonzero((keys[place] == own) & b.inside(window) & (first[place] < b.ids[b.doc[: len(own)]]))
            taken[at] += 1
            taken[at + window] -= 1
        gone = np.cumsum(taken)[:-1] > 0
        total = np.append(0, np.cumsum(gone))
        bounds = np.append(0, b.ends)
        goes = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(gone), mask=pa.array(np.diff(total[bounds]) == 0))
        found = pa.StructArray.from_arrays([pa.array(b.sizes, pa.int64()), goes], ["n_words", "goes"])
        return pa.table([pa.array([row["bundle"]], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found)], ["bundle", "found"])

    marked = here.cogroup(materialize(shared, "windows").groupBy("bundle")).applyInArrow(mark, "bundle long, found array<struct<n_words: long, goes: array<boolean>>>")
    rows = bundles.join(marked, "bundle").select(F.explode(F.arrays_zip("doc_ids", "texts", "found")).alias("d")).select("d.doc_ids", "d.texts", "d.found.*")
    words = F.array_remove(F.split("texts", WHITE), "")
    stay = F.when(F.col("goes").isNull(), words).otherwise(F.filter(words, lambda word, i: ~F.get("goes", i)))
    n_removed = F.coalesce(F.size(F.filter("goes", lambda g: g)), F.lit(0)).cast("long")
    return rows.select(F.col("doc_ids").alias("doc_id"), "n_words", n_removed.alias("n_removed"), F.array_join(stay, " ").alias("kept"))
