"""Runs of words that repeat with a fixed period, found by seed and extend.

A stretch that repeats with a period of q words matches itself q words later. The
shorter the period, the shorter this overlap may be, so periods are searched in
classes from one power of two to the next: each has phrases as long as the
smallest overlap of its periods. Such a phrase returns after exactly one period,
which makes two neighbouring occurrences in a document the seed of a run.
Seeds are extended word by word along their diagonal; a table of the places that
each period has covered keeps other seeds of the same run from doing so again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import WHITE, texts
from loanlens.llm.repeated_phrases import rolling
from loanlens.llm.words import Words

RUN = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
PART_BYTES = 8 << 20  # of text that is searched together


def least(period: int, min_words: int, repeats: int) -> int:
    """Words of the shortest run with a period."""
    return max(min_words, repeats * period)


@lru_cache(256)
def overlap(low: int, min_words: int, repeats: int) -> int:
    """Words that any run with a period of ``low`` or more shares with itself one
    period later, at least. That is fewest where ``min_words`` stops to matter."""
    turn = max(low, min_words // repeats)
    return min(least(q, min_words, repeats) - q for q in (low, turn, turn + 1))


def seeds(words: np.ndarray, ends: np.ndarray, min_words: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of phrases that return within their document, class by
    class. A phrase can only return if its beginning does, so each class looks at
    the places that the one before found to repeat."""
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    at, low, longest = np.arange(len(words)), 1, int(np.diff(ends, prepend=0).max(initial=0))
    while len(at) and least(low, min_words, repeats) <= longest:
        size = overlap(low, min_words, repeats)
        hashes = rolling(words, size)
        at = at[at < len(hashes)]
        at = at[doc[at] == doc[at + size - 1]]
        at = at[np.argsort(hashes[at], kind="stable")]  # places stay in order within a phrase
        same = (hashes[at[1:]] == hashes[at[:-1]]) & (doc[at[1:]] == doc[at[:-1]])
        lag = np.diff(at)
        close = same & (lag >= low) & (lag < 2 * low)
        yield at[:-1][close], lag[close]
        repeated = np.zeros(len(at), bool)
        repeated[1:] |= same
        repeated[:-1] |= same
        at, low = np.sort(at[repeated]), 2 * low


def stretch(words: np.ndarray, at: int, lag: int, first: int, end: int) -> tuple[int, int]:
    """The longest stretch around a seed in which words ``lag`` apart are equal,
    within a document from ``first`` to ``end``; steps double while they match."""
    high, step = at, 16
    while high + lag < end:
        n = min(step, end - lag - high)
        differ = np.flatnonzero(words[high : high + n] != words[high + lag : high + lag + n])
        if len(differ):
            high += int(differ[0])
            break
        high, step = high + n, 2 * step
    low, step = at, 16
    while low > first:
        n = min(step, low - first)
        differ = np.flatnonzero(words[low - n : low] != words[low - n + lag : low + lag])
        if len(differ):
            low += int(differ[-1]) + 1 - n
            break
        low, step = low - n, 2 * step
    return low, high + lag


def find_runs(words: np.ndarray, sizes: np.ndarray, min_words: int = 6, repeats: int = 4) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each document, by start and period.

    ``words`` holds the hashed words of the documents one after the other, and
    ``sizes`` how many each has. A run is as long as it can be, repeats with no
    shorter period, and has ``min_words`` and ``repeats`` periods at least."""
    if repeats < 3:
        raise ValueError("phrases return after exactly one period only in runs of three or more")
    ends = np.cumsum(sizes)
    found: list[list[tuple[int, int, int]]] = [[] for _ in sizes]
    for at, lag in seeds(words, ends, min_words, repeats):
        covered: dict[int, int] = {}  # by period: where the last stretch examined ends
        new = np.ones(len(at), bool)
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        new[1:] = (np.diff(at) != 1) | (np.diff(lag) != 0)  # seeds side by side lie in one stretch
        docs = np.searchsorted(ends, at[new], "right")
        for place, period, doc in zip(at[new].tolist(), lag[new].tolist(), docs.tolist(), strict=True):
            if place < covered.get(period, 0):
                continue
            first, end = int(ends[doc] - sizes[doc]), int(ends[doc])
            start, stop = stretch(words, place, period, first, end)
            covered[period] = stop - period
            if stop - start >= least(period, min_words, repeats):
                found[doc].append((start - first, stop - start, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def repeats_of(n_words: int, runs: list[tuple[int, int, int]]) -> list[bool]:
    """Which words a run repeats after its first period."""
    change = np.zeros(n_words + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return (np.cumsum(change)[:-1] > 0).tolist()


def periodic_runs(docs: DataFrame, min_words: int = 6, repeats: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every whole text, and the text without their repetitions.

    One row per input row: ``doc_id``, ``runs`` (array of start, length and period
    in words, by start and period) and ``collapsed``, the words that stay, joined
    by single spaces. Words are cut at ASCII white space and compared as they
    are. Null and empty texts have no words and no runs; repeated rows give
    repeated rows; an empty table gives an empty one.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, repeated array<boolean>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts, start, size = [of_part(batch[:0])], 0, 0
            for k, text in enumerate(batch):
                size += len(text.as_buffer())
                if size >= PART_BYTES or k == len(batch) - 1:
                    parts.append(of_part(batch[start : k + 1]))
                    start, size = k + 1, 0
            yield pa.concat_arrays(parts)

    def of_part(part: pa.Array) -> pa.Array:
        words = Words(part.cast(pa.binary()).to_pylist())
        runs = find_runs(words.hashes(), words.sizes, min_words, repeats)
        named = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in of_text] for of_text in runs]
        repeated = [repeats_of(n, r) if r else None for n, r in zip(words.sizes.tolist(), runs, strict=True)]
        return pa.StructArray.from_arrays([pa.array(named, pa.list_(RUN)), pa.array(repeated, pa.list_(pa.bool_()))], ["runs", "repeated"])

    found = texts(docs, id_col, text_col).select("doc_id", "text", scan("text").alias("found"))
    words = F.array_remove(F.split("text", WHITE), "")
    once = F.filter("words", lambda word, i: ~F.get("found.repeated", i))
    left = F.array_join(F.when(F.col("found.repeated").isNull(), F.col("words")).otherwise(once), " ")
    return found.select("doc_id", "found", words.alias("words")).select("doc_id", "found.runs", left.alias("collapsed"))
