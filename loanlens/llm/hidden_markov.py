"""Scores of texts under a hidden Markov language model.

Latent states emit classes of words, and classes their words by the counts in the
training texts. Classes are ranges of word hashes; their number grows with the
vocabulary, so that most common words have one to themselves. Documents are kept
in bundles that number their own words. In each round of Baum-Welch training a
bundle gets the emission probabilities of its own classes, and Spark adds up the
expected counts; the driver sees only those of starts and moves between states.
Scaled forward recursion gives the exact likelihood of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import bucketed
from loanlens.session import materialize

STATES = 8
CLASS_WORDS, LEAST_BITS = 256, 12  # distinct words of a class on average, once there are 4,096 classes
SHARD_WORDS = 1 << 20  # words of all bundles that are counted together
CHUNK = 1 << 18  # words whose expected counts are added up together
BUNDLE_BYTES = 8 << 20
BUNDLE = "bundle long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, words binary, keys binary, known binary"
EMITS = [f"state_{s}" for s in range(STATES)]
END = b""  # the token after the last word of each text


class Model:
    """Start, transition (from, to) and emission (state, class) probabilities,
    the last for the classes of one bundle."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.start, self.moves, self.emits = start, moves, emits

    def expected_counts(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Forward-backward over whole texts, given as for ``log10_likelihoods``.
        The first words of all texts are stored together, then the second ones."""
        order = np.argsort(-lengths, kind="stable")
        going = np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left")
        firsts, n_texts = np.cumsum(going) - going, len(lengths)
        step = np.arange(len(classes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        seen = np.empty(len(classes), np.int32)
        seen[firsts[step] + np.repeat(np.argsort(order), lengths)] = classes
        emits = (self.emits / self.emits.max(0)).T.astype(np.float32)  # factors of a word cancel out
        start, moves, ones = self.start.astype(np.float32), self.moves.astype(np.float32), np.ones((STATES, 1), np.float32)
        here, steps = emits[seen], list(zip(firsts.tolist(), going.tolist(), strict=True))
        ahead, state = np.empty_like(here), np.broadcast_to(start, (n_texts, STATES))
        for first, n in steps:
            state = (state[:n] @ moves if first else state) * here[first : first + n]
            state /= state @ ones
            ahead[first : first + n] = state
        back = np.ones((n_texts, STATES), np.float32)
        for first, n in reversed(steps):
            now = here[first : first + n]
            now *= back[:n]
            before = now @ moves.T
            np.divide(before, before @ ones, out=back[:n])
        counts = np.zeros((1 + STATES + len(emits), STATES))
        began = start * here[:n_texts]
        here[:n_texts] = began / (began @ ones)
        counts[0] = here[:n_texts].sum(0)
        previous = np.arange(n_texts, len(seen)) - np.repeat(going[:-1], going[1:])
        for at in range(0, len(previous), CHUNK):
            before, now = ahead[previous[at : at + CHUNK]], here[n_texts + at : n_texts + at + CHUNK]
            reached = before @ moves
            now /= (reached * now) @ ones
            counts[1 : 1 + STATES] += before.T @ now
            now *= reached
        counts[1 : 1 + STATES] *= self.moves
        for s in range(STATES):
            counts[1 + STATES :, s] = np.bincount(seen, here[:, s], len(emits))
        return counts

    def log10_likelihoods(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Of the class sequences that follow each other in ``classes``, all
        longer than zero. Longest first, those that go on stay in front."""
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        going = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
        found, state, emits = np.zeros(len(lengths)), np.broadcast_to(self.start, (len(lengths), STATES)), self.emits.T.copy()
        for t, n in enumerate(going):
            state = (state[:n] @ self.moves if t else state[:n]) * emits[classes[starts[:n] + t]]
            total = state.sum(1)
            found[:n] += np.log10(total)
            state = state / total[:, None]
        return found[np.argsort(order, kind="stable")]


def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers of words in the order of their hashes (``keys``), with
    the count of each word in the bundle's training texts (``known``)."""
    names, task = count(TaskContext.get().partitionId() << 32), []

    def packed() -> pa.RecordBatch:
        numbers = {END: 0}
        words = np.fromiter((numbers.setdefault(w, len(numbers)) for _, _, text in task for w in (*text, END)), np.uint32)
        lengths, held = np.array([len(text) + 1 for *_, text in task]), np.array([h for _, h, _ in task])
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        known = np.bincount(words[np.repeat(~held, lengths)], minlength=len(numbers))
        order = np.argsort(keys)
        row = [next(names), [d for d, *_ in task], held.tolist(), lengths.tolist(), np.argsort(order).astype("<u4")[words].tobytes(), keys[order].tobytes(), known[order].astype("<u4").tobytes()]
        kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary())
        task.clear()
        return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], ["bundle", "doc_ids", "held_out", "lengths", "words", "keys", "known"])

    size = 0
    for batch in batches:
        for doc_id, held, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "held_out", "text")), strict=True):
            task.append((doc_id, held, text.encode().lower().split()))  # of bytes, lower and split know ASCII only
            size += len(text) + 64
            if size >= BUNDLE_BYTES:
                yield packed()
                size = 0
    if task:
        yield packed()


def ranges(keys: np.ndarray, bits: int) -> np.ndarray:
    """The first ``bits`` bits of sorted hashes, which cut them into equal ranges."""
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def word_counts(bundles: DataFrame) -> DataFrame:
    """Counts of the words over all bundles, by shards of hashes. A row for each
    bundle and shard has the counts of the bundle's words there; a row without a
    bundle has all words of the shard that training texts hold."""
    n_words = bundles.agg(F.sum(F.octet_length("keys"))).first()[0] or 0
    bits = (n_words // 8 // SHARD_WORDS).bit_length()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, known = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["known"], np.uint32)
                shards, first = np.unique(ranges(keys, bits), return_index=True)
                parts = [[p.tobytes() for p in np.split(x, first[1:])] for x in (keys, known)]
                yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array(np.full(len(shards), row["bundle"])), *(pa.array(p, pa.binary()) for p in parts)], ["shard", "bundle", "keys", "known"])

    def add(rows: pa.Table) -> pa.Table:
        keys, known = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("keys", np.uint64), ("known", np.uint32)))
        words, number = np.unique(keys, return_inverse=True)
        total = np.bincount(number, known).astype(np.int64)
        ends = np.cumsum([len(k) // 8 for k in rows["keys"].to_pylist()])
        own = [c.tobytes() for c in np.split(total[number], ends[:-1])]
        columns = ([*rows["bundle"].to_pylist(), None], [rows["shard"][0].as_py()] * (len(own) + 1), [None] * len(own) + [words[total > 0].tobytes()], [*own, total[total > 0].tobytes()])
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)], ["bundle", "shard", "keys", "counts"])

    dealt = bundles.select("bundle", "keys", "known").mapInArrow(deal, "shard long, bundle long, keys binary, known binary")
    return materialize(dealt.groupBy("shard").applyInArrow(add, "bundle long, shard long, keys binary, counts binary"), "word-counts")


def class_counts(counts: DataFrame, bits: int) -> DataFrame:
    """Tokens and distinct words of each class in training texts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, first = np.unique(ranges(np.frombuffer(row["keys"], np.uint64), bits), return_index=True)
                words = np.frombuffer(row["counts"], np.int64)
                tokens = np.add.reduceat(words, first) if len(first) else words
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (found, tokens, np.diff(first, append=len(words))))), ["class", "tokens", "distinct"])

    found = counts.where("bundle is null").select("keys", "counts").mapInArrow(add, "class long, tokens long, distinct long")
    return materialize(found.groupBy("class").agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct")), "classes")


class Bundle:
    """A bundle's texts as numbers of its own classes, and what is known of these."""

    def __init__(self, row: dict, classes: pa.Table, bits: int):
        self.row, self.lengths, self.used = row, np.array(row["lengths"]), ~np.array(row["held_out"])
        self.words = np.frombuffer(row["words"], "<u4")
        self.own, self.number = np.unique(ranges(np.frombuffer(row["keys"], np.uint64), bits), return_inverse=True)
        self.at = np.searchsorted(self.own, classes["class"].to_numpy())
        self.classes = classes

    def column(self, name: str, missing: float = 0) -> np.ndarray:
        """Of all own classes; those without training texts are not in the table."""
        values = np.full(len(self.own), missing, float)
        values[self.at] = self.classes[name].to_numpy()
        return values

    def model(self, start: np.ndarray, moves: np.ndarray, unseen: np.ndarray) -> Model:
        return Model(start, moves, np.stack([self.column(e, u) for e, u in zip(EMITS, unseen, strict=True)]))


def probabilities(expected: DataFrame, bits: int) -> tuple[DataFrame, np.ndarray]:
    """Emission probabilities of each class for its expected counts by state, each
    raised a little, and those of classes without any."""
    found = expected.where("class >= 0")
    sums = np.array([x or 0 for x in found.agg(*(F.sum(e) for e in EMITS)).first()]) + 0.01 * (1 << bits)
    return found.select("class", *(((F.col(e) + 0.01) / float(t)).alias(e) for e, t in zip(EMITS, sums, strict=True))), 0.01 / sums


def expected_counts(bundles: DataFrame, wanted: DataFrame, before: DataFrame, bits: int, start: np.ndarray, moves: np.ndarray) -> DataFrame:
    """One round of Baum-Welch over all training texts: by class and state for the
    counts of the round before. Classes below zero stand for the start (-9) and
    the moves from each state."""
    emits, unseen = probabilities(before, bits)

    def expect(one: pa.Table, known: pa.Table) -> pa.Table:
        b = Bundle(one.to_pylist()[0], known, bits)
        found = np.zeros((1 + STATES + len(b.own), STATES))
        if b.used.any():
            found = b.model(start, moves, unseen).expected_counts(b.number[b.words[np.repeat(b.used, b.lengths)]], b.lengths[b.used])
        names = np.concatenate([np.arange(-1 - STATES, 0), b.own])
        return pa.table([names, *found.T.astype(np.float32)], ["class", *EMITS]).filter(pa.array(found.any(1)))

    texts = bundles.select("bundle", "held_out", "lengths", "words", "keys").groupBy("bundle")
    found = texts.cogroup(wanted.join(emits, "class").groupBy("bundle")).applyInArrow(expect, ", ".join(["class long", *(f"{e} float" for e in EMITS)]))
    return materialize(found.groupBy("class").agg(*(F.sum(e).alias(e) for e in EMITS)), "expected-counts")


def scores(docs: DataFrame, held_out: Column, rounds: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Logarithms to base 10 of the probability of every whole text.

    Words are lower-cased (A to Z) and cut at ASCII white space; an end token
    follows. Training uses the rows for which ``held_out`` is not true. One row
    per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    that training texts have), ``train_tokens`` (their total), ``base_score``
    (by word frequency alone, one added to each count) and ``score``. Null and
    empty texts consist of the end token; repeated rows are texts of their own.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(text_col, F.lit("")).alias("text"))
    bundles = bucketed(rows.mapInArrow(bundle, BUNDLE), "bundle")
    counts = word_counts(bundles)
    vocabulary = (counts.where("bundle is null").agg(F.sum(F.octet_length("keys"))).first()[0] or 0) // 8
    bits = max(LEAST_BITS, (vocabulary // CLASS_WORDS).bit_length())
    classes = class_counts(counts, bits)
    total = classes.agg(F.sum("tokens")).first()[0] or 0

    def own_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = np.unique(ranges(np.frombuffer(row["keys"], np.uint64), bits))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), row["bundle"])), pa.array(own)], ["bundle", "class"])

    wanted = materialize(bundles.select("bundle", "keys").mapInArrow(own_classes, "bundle long, class long"), "own-classes")

    # States that tend to last, with the class frequencies disturbed at random.
    start, moves = np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1))
    noise = lambda s: F.exp(4 * F.pmod(F.xxhash64("class", F.lit(s)), F.lit(1 << 20)) / (1 << 20) - 2)
    expected = classes.select("class", *((F.col("tokens") * noise(s)).alias(e) for s, e in enumerate(EMITS)))
    for _ in range(rounds):
        expected = expected_counts(bundles, wanted, expected, bits, start, moves)
        steps = np.full((1 + STATES, STATES), 0.01)
        for row in expected.where("class < 0").collect():
            steps[row["class"] + 1 + STATES] += row[1:]
        start, moves = steps[0] / steps[0].sum(), steps[1:] / steps[1:].sum(1, keepdims=True)
    emits, unseen = probabilities(expected, bits)

    def score(one: pa.Table, known: pa.Table) -> pa.Table:
        b = Bundle(one.to_pylist()[0], known, bits)
        n = np.frombuffer(b"".join(b.row["counts"]), np.int64)
        in_class = np.log10((n + 1) / (b.column("tokens") + b.column("distinct") + 1)[b.number])
        starts = np.cumsum(b.lengths) - b.lengths
        add = lambda x: np.add.reduceat(x[b.words], starts)
        columns = {
            "doc_id": pa.array(b.row["doc_ids"], pa.int64()), "held_out": ~b.used, "n_tokens": b.lengths, "n_known": add((n > 0).astype(np.int64)), "train_tokens": np.full(len(b.lengths), total),
            "base_score": add(np.log10((n + 1) / (total + vocabulary + 1))), "score": add(in_class) + b.model(start, moves, unseen).log10_likelihoods(b.number[b.words], b.lengths),
        }
        return pa.table(columns)

    by_bundle = counts.where("bundle is not null").groupBy("bundle").agg(F.sort_array(F.collect_list(F.struct("shard", "counts")))["counts"].alias("counts"))
    known = wanted.join(emits, "class").join(classes, "class", "left").na.fill(0)
    both = bundles.drop("known").join(by_bundle, "bundle").groupBy("bundle").cogroup(known.groupBy("bundle"))
    return both.applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
