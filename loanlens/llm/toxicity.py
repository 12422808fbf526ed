"""Toxicity of whole texts, by a recurrent network over words and characters.

The network reads learned vectors of a word and of its character sequences, and
how much more often both occur in toxic than in clean documents. Characters also
cover words never seen before. Overlapping windows of words are scored; the
highest one decides about the text.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.recurrent import Network, Words, sigmoid

WINDOW, STEP = 64, 32
GRAMS = (4, 5, 6)
WEAK = 0.5  # evidence of character sequences below this is taken for none
PART = 4_000_000  # characters of text that are scored at once
GRAM_VECTORS = 4096  # shared by the character sequences of the network
EDGES = string.punctuation + "¡¿«»“”„…"


def core(word: str) -> str:
    return word.strip(EDGES).lower()


def grams(word: str) -> set[str]:
    marked = f"^{word}$"
    return {marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1)}


def evidence(toxic: Iterable[set[str]], clean: Iterable[set[str]], least: int = 3) -> dict[str, float]:
    """For all that occurs in ``least`` documents: the logarithm of how much more
    often it does in toxic ones, drawn towards zero where documents are few."""
    (a, n), (b, m) = map(document_counts, (toxic, clean))
    both = ((x, a[x], b[x]) for x in a.keys() | b.keys() if a[x] + b[x] >= least)
    return {x: (i + j) / (i + j + 2) * math.log((i + 0.5) / (n + 1) * (m + 1) / (j + 0.5)) for x, i, j in both}


def document_counts(docs: Iterable[set[str]]) -> tuple[Counter, int]:
    """In how many documents each item is, and how many there are; one at a time is held."""
    found, n = Counter(), 0
    for n, items in enumerate(docs, 1):
        found.update(items)
    return found, n


def windows(codes: list[int]) -> np.ndarray:
    """Overlapping stretches of one text, the last filled up with padding."""
    n = 1 + max(0, -(-(len(codes) - WINDOW) // STEP))
    padded = np.zeros((n - 1) * STEP + WINDOW, np.int32)
    padded[: len(codes)] = codes
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]


class Model:
    """Fitted on texts and labels (1: toxic), half of which give the evidence of
    words and the other half the network. ``shares``: how common each label is
    where the texts were drawn from."""

    def __init__(self, docs: list[str], labels: np.ndarray, shares: tuple[float, float] = (0.5, 0.5)):
        half = np.zeros(len(labels), bool)
        for label in (0, 1):
            half[np.flatnonzero(labels == label)[::2]] = True
        words = lambda label: ({core(w) for w in t.split()} for t, h, y in zip(docs, half, labels, strict=True) if h and y == label)
        found = evidence(words(1), words(0))
        self.number = {w: i for i, w in enumerate(sorted(found), 1)}  # 0: any other word
        self.of_word = np.array([0.0, *(found[w] for w in self.number)], np.float32)
        found = evidence(*((set().union(*map(grams, w)) for w in words(label)) for label in (1, 0)))
        self.of_gram = {g: x for g, x in found.items() if abs(x) >= WEAK}
        self.network = Network(3, len(self.of_word), GRAM_VECTORS)
        self.slope, self.offset = 0.0, math.log((shares[1] + 1e-3) / (shares[0] + 1e-3))
        if 0 < labels[~half].sum() < (~half).sum():
            self.fit(*self.read([t for t, h in zip(docs, half, strict=True) if not h]), labels[~half], shares)

    def read(self, texts: list[str]) -> tuple[Words, list[np.ndarray]]:
        """All distinct words, and the windows of each text in codes for them."""
        codes: dict[str, int] = {}
        docs = [windows([codes.setdefault(w, len(codes) + 1) for w in text.split()]) for text in texts]
        return self.describe(codes), docs

    def describe(self, words: Iterable[str]) -> Words:
        cores = ["", *map(core, words)]
        own = np.fromiter((self.number.get(w, 0) for w in cores), np.int64, len(cores))
        known = np.zeros((len(cores), 3), np.float32)
        for i, word in enumerate(cores):
            found = [self.of_gram.get(g, 0.0) for g in grams(word)] or [0.0]
            known[i, 1:] = max(found), sum(found) / len(found)
        known[:, 0] = self.of_word[own]
        n = np.fromiter(map(len, cores), np.int64, len(cores)) + 1
        chars = np.frombuffer("".join(f"^{w}$$" for w in cores).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        threes = (chars[:-2] * np.uint64(0x9E3779B1) + chars[1:-1] * np.uint64(0x85EBCA77) + chars[2:] * np.uint64(0xC2B2AE3D)) >> np.uint64(7)
        inside = np.ones(len(threes) + 2, bool)
        ends = np.cumsum(n + 2)
        inside[ends - 1] = inside[ends - 2] = False
        return Words(np.clip((known + 2) / 3.5 - 1, -1, 1), own, (threes[inside[:-2]] % np.uint64(GRAM_VECTORS)).astype(np.int64), n)

    def fit(self, words: Words, docs: list[np.ndarray], labels: np.ndarray, shares: tuple[float, float], rounds: int = 5) -> None:
        """Learn from the highest-scored window of each document, found anew in
        each round; then fit the probability to the shares of the labels."""
        importance = np.where(labels == 1, shares[1] / labels.mean(), shares[0] / (1 - labels.mean())).astype(np.float32)
        features = np.where(np.arange(len(words.own)) > 0, words.known.sum(1), 0)
        best = np.stack([w[np.argmax(np.maximum(features[w], 0).sum(1))] for w in docs])
        start = np.stack([w[0] for w, y in zip(docs, labels, strict=True) if y == 0])
        start[np.arange(WINDOW) >= (np.arange(len(start)) % (WINDOW // 2))[:, None]] = 0  # so short and empty texts are known
        known = np.concatenate([labels, np.zeros(len(start))]).astype(np.float32)
        balanced = np.where(known == 1, 0.5 / known.mean(), 0.5 / (1 - known.mean())).astype(np.float32)
        for _ in range(rounds):
            self.network.fit(words, np.concatenate([best, start]), known, balanced, max(4, 3000 // len(docs)))
            scores, owner = self.scored(words, docs)
            top = np.lexsort((-scores, owner))[np.searchsorted(owner, np.arange(len(docs)))]
            best, highest = np.concatenate(docs)[top], scores[top]
        self.slope, self.offset = 1.0, 0.0
        for _ in range(500):  # logistic regression on the highest score
            error = importance * (sigmoid(self.slope * highest + self.offset) - labels)
            self.slope, self.offset = self.slope - 0.1 * float((error * highest).mean() + 0.001 * self.slope), self.offset - 0.3 * float(error.mean())

    def scored(self, words: Words, docs: list[np.ndarray], batch: int = 4096) -> tuple[np.ndarray, np.ndarray]:
        """The logit of every window, and the number of the document it is in."""
        every, features = np.concatenate(docs), self.network.features(words)
        scores = [self.network.logits(features, every[at : at + batch]) for at in range(0, len(every), batch)]
        return np.concatenate(scores), np.repeat(np.arange(len(docs)), [len(w) for w in docs])

    def score(self, texts: list[str]) -> np.ndarray:
        """Probabilities of all texts. They are read in parts, so memory doesn't grow
        with the number of texts that come together."""
        part = np.cumsum([len(t) for t in texts]) // PART
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        return np.concatenate([np.zeros(0), *(self.score_part(texts[a:b]) for a, b in pairwise([*starts, len(texts)]))])

    def score_part(self, texts: list[str]) -> np.ndarray:
        scores, owner = self.scored(*self.read(texts))
        highest = np.maximum.reduceat(scores, np.searchsorted(owner, np.arange(len(texts))))
        return sigmoid(self.slope * highest.astype(float) + self.offset)


def fit(docs: DataFrame, labels: DataFrame, max_toxic: int = 2000, max_clean: int = 4000) -> Model:
    """Train on documents with a label (``doc_id``, ``toxic`` 0 or 1) in
    ``labels``. Rows without one are left out; of each label at most the given
    number are drawn, by a hash of the id, and collected for training. Without
    documents of both labels the model gives every text the share of toxic ones.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    drawn = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for y, most in ((1, max_toxic), (0, max_clean))]
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("doc_id", "text", "toxic").toPandas()
    sample = sample.sort_values(["doc_id", "text"], ignore_index=True)
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return Model(sample["text"].tolist(), sample["toxic"].to_numpy(int), (1 - share, share))


def score(docs: DataFrame, model: Model, text_col: str = "text") -> Column:
    """Probability that the whole text of a row is toxic. Null, empty and blank
    texts are scored as one empty window."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # workers keep it, and the words it has met

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return of(F.coalesce(docs[text_col], F.lit("")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Documents scored below ``threshold`` by a model fitted on them, with all
    their columns."""
    return docs.where(score(docs, fit(docs, labels)) < threshold)
