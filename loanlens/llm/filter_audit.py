"""How quality filters overlap, and what each removes in any order of them.

Every document fails some combination of the filters. One of them is about other
documents: it fails copies of a text that a smaller id has, found by a left semi
join of the documents with themselves on hash, exact text and id. What the filters
say is united by document, and since only the combination matters from there on,
counts of combinations give the effect of all orders without another look at texts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import WHITE
from loanlens.session import materialize


def quality_filters(text: Column, words: Column) -> dict[str, Column]:
    """What fails a document, from its text and its words: A too few words, B
    mostly repeated words, C many capitals, D signs of markup or code."""
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def later_copies(rows: DataFrame) -> DataFrame:
    """Rows (``doc_id``, ``key``, ``text``, ...) whose text a row with a smaller id
    has. Only texts whose hash occurs under several ids are compared. Of those,
    the other side of the join holds each text once, with its smallest id, so a
    text with many copies meets a single row."""
    several = rows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    candidates = rows.join(materialize(several.select("key"), "repeated-hashes"), "key", "left_semi")
    earliest = materialize(candidates.groupBy("key", "text").agg(F.min("doc_id").alias("doc_id")), "earliest-texts")
    a, b = candidates.alias("a"), earliest.alias("b")
    same = (F.col("a.key") == F.col("b.key")) & (F.col("a.text") == F.col("b.text")) & (F.col("b.doc_id") < F.col("a.doc_id"))
    return a.join(b, same, "left_semi")


def orders(names: str) -> list[tuple[str, int, int, int]]:
    """(order, step, bit of the step's filter, bits of the filters before it)."""
    bit = {name: 1 << i for i, name in enumerate(names)}
    return [("".join(p), k + 1, bit[name], sum(bit[n] for n in p[:k])) for p in permutations(names) for k, name in enumerate(p)]


def filter_effects(docs: DataFrame, labels: DataFrame, filters=quality_filters, copies: str = "E", part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What every filter removes at each step of each order, by part of the corpus.

    ``filters`` gives named conditions that fail a text; ``copies`` names the
    filter that fails texts which a smaller id has. ``labels`` (``doc_id``,
    ``quality``, ``toxic``) marks good and toxic documents. Rows: ``part``,
    ``filter_order``, ``step``, and counts of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter but removed before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    among the removed, and ``shapley``, the removed of its filter over all orders.

    Null texts count as empty ones and null parts as the empty part. Rows repeated
    under one id count one by one and are no copies of each other; rows without
    an id are never copies. A document labelled twice is good or toxic if any of
    its labels says so. An empty table gives an empty one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = rows.select("*", F.xxhash64("text").alias("key"))
    words = F.array_remove(F.split("text", WHITE), "").alias("words")
    conditions = filters(F.col("text"), F.col("words"))
    names = [*conditions, copies]
    bits = sum((F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(conditions.values())), F.lit(0))
    alone = keyed.select("*", words).select("doc_id", "part", "key", bits.alias("fails"), F.lit(1).alias("n"))
    repeated = later_copies(keyed).select("doc_id", "part", "key", F.lit(1 << len(conditions)).alias("fails"), F.lit(0).alias("n"))
    documents = alone.union(repeated).groupBy("doc_id", "part", "key").agg(F.bit_or("fails").alias("fails"), F.sum("n").alias("n"))

    mark = lambda c: F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c)
    marked = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(mark("quality"), mark("toxic"))
    total = lambda c, name: F.sum(F.col("n") * F.coalesce(F.col(c), F.lit(0))).alias(name)
    combinations = documents.join(marked, "doc_id", "left").groupBy("part", "fails").agg(F.sum("n").alias("n"), total("quality", "good"), total("toxic", "toxic"))

    # Of a filter and the set of those before it, in whatever order they ran.
    pairs = [(1 << i, before) for i in range(len(names)) for before in range(1 << len(names)) if not before >> i & 1]
    pair = F.explode(F.array(*(F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in pairs))).alias("pair")
    fails, own, before = F.col("fails"), F.col("own"), F.col("before")
    hit, gone = fails.bitwiseAND(own) != 0, fails.bitwiseAND(before) != 0
    count = lambda which, name, of="n": F.sum(F.when(which, F.col(of)).otherwise(F.lit(0))).alias(name)
    effects = combinations.select("*", pair).select("part", "fails", "n", "good", "toxic", "pair.*").groupBy("part", "own", "before").agg(
        count(~hit & ~gone, "kept"), count(hit & ~gone, "removed"), count(hit & gone, "redundant"), count(fails == own, "unique_fails"),
        count(hit & ~gone, "good_lost", "good"), count(hit & ~gone, "toxic_lost", "toxic"),
    )
    steps = docs.sparkSession.createDataFrame(orders("".join(names)), "filter_order string, step int, own int, before int")
    over_all = F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley")
    found = effects.join(F.broadcast(steps), ["own", "before"])  # as many rows as there are steps, whatever the data
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", over_all)
