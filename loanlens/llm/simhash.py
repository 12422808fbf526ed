"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are compared by the general pigeonhole principle: the bits are
dealt into parts with thresholds of their own, chosen so that two fingerprints
within the distance must agree in some part up to its threshold. Looking up
every value within the threshold of a part finds all candidates; these are
verified on all bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import texts
from loanlens.llm.components import components
from loanlens.llm.exact_dedup import keep_documents
from loanlens.session import materialize

BITS = 64
SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """A bit is one if it is in over half of the hashes of the word shingles."""
    words = text.encode().lower().split()  # of bytes, both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(shingle, len(words))
    cuts = map(slice, starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(SEED)), "<u8", len(words) - n + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``fingerprint`` (a long of 64 bits) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_sha256"], pa.array(found)], ["doc_id", "text_sha256", "fingerprint"])

    rows = texts(docs, id_col, text_col).withColumn("text_sha256", F.sha2("text", 256))
    return rows.mapInArrow(run, "doc_id long, text_sha256 string, fingerprint long")


def bit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together, as one row for each first bit."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        bits = np.unpackbits(batch["fingerprint"].to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        total += bits.T @ bits
    yield pa.RecordBatch.from_arrays([pa.array(range(BITS), pa.int32()), pa.array(total.tolist())], ["bit", "together"])


def group_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Parts of equal size, each grown from one bit by those most correlated
    with it, so that what repeats itself stays within a part."""
    p = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.clip(p * (1 - p), 1e-9, None))
    near = np.abs((together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread))
    free, found = list(range(BITS)), []
    for k in range(parts):
        part = [free.pop(0)]
        while len(part) < (BITS + k) // parts:
            part.append(free.pop(int(np.argmax(near[np.ix_(free, part)].sum(1)))))
        found.append(sorted(part))
    return found


def allot(p: np.ndarray, n: int, distance: int, parts: list[list[int]]) -> tuple[float, list[int]]:
    """Thresholds of the parts that add up to ``distance - len(parts) + 1``, by
    dynamic programming on their cost: values looked up plus candidates
    expected. A part with threshold -1 is not looked at."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # by the sum of thresholds + 1
    for part in parts:
        apart = np.zeros(distance + 1)  # chance of so many differing bits
        apart[0] = 1
        for q in 2 * p[part] * (1 - p[part]):
            apart = apart * (1 - q) + np.concatenate([[0], apart[:-1]]) * q
        ball = np.cumsum([math.comb(len(part), r) for r in range(distance + 1)])
        costs = [0.0, *(n * float(b) * (1 + n * float(near) / 2) for b, near in zip(ball, np.cumsum(apart), strict=True))]
        grown: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, more in enumerate(costs[: distance + 2 - total]):
                if total + t not in grown or cost + more < grown[total + t][0]:
                    grown[total + t] = (cost + more, [*chosen, t - 1])
        best = grown
    return best[distance + 1]


def plan_parts(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Bits and threshold of each part, from statistics of all fingerprints."""
    n = prints.count()
    counted = prints.select("fingerprint").mapInArrow(bit_counts, "bit int, together array<double>")
    sums = counted.select("bit", F.posexplode("together")).groupBy("bit", "pos").agg(F.sum("col")).collect()
    together = np.zeros((BITS, BITS))
    for i, j, x in sums:
        together[i, j] = x
    plans = []
    for k in range(1, distance + 2):
        parts = group_bits(together, n, k)
        cost, thresholds = allot(np.diag(together) / max(n, 1), n, distance, parts)
        plans.append((cost, [(part, t) for part, t in zip(parts, thresholds, strict=True) if t >= 0]))
    return min(plans)[1]


def group_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is within ``distance`` in one group: what is near
    a fingerprint leaves the rest, then is compared with what remains."""
    rest, links = prints, []
    while len(rest):
        front, rest = rest[:1], rest[1:]
        while len(front) and len(rest):
            one, front = front[0], front[1:]
            near = np.bitwise_count(rest ^ one) <= distance
            if near.any():
                links += zip(repeat(int(one)), rest[near].tolist())
                front, rest = np.concatenate([front, rest[near]]), rest[~near]
    return links


def similar_fingerprints(prints: DataFrame, distance: int, block_rows: int = 1 << 16) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most
    ``distance`` bits apart. Groups of candidates over ``block_rows`` are
    compared block by block, each two blocks in a task of their own."""
    parts = plan_parts(prints, distance)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy().view(np.uint64)
            for k, (bits, threshold) in enumerate(parts):
                value = own & np.uint64(sum(1 << b for b in bits))
                for r in range(threshold + 1):
                    for flips in combinations(bits, r):
                        near = (value ^ np.uint64(sum(1 << b for b in flips))).view(np.int64)
                        columns = [pa.array(np.full(len(own), k, np.int32)), pa.array(near), batch["fingerprint"]]
                        yield pa.RecordBatch.from_arrays(columns, ["part", "value", "fingerprint"])

    probes = materialize(prints.select("fingerprint").mapInArrow(probe, "part int, value long, fingerprint long"), "probes")
    sizes = probes.groupBy("part", "value").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / block_rows))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = probes.join(sizes, ["part", "value"]).select("part", "value", "fingerprint", own.alias("own"), other.alias("other"))
    dealt = dealt.select("part", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    key = ["part", "value", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 5), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], 1)])
            last = int(np.append(-1, np.flatnonzero((held[:, :4] != held[-1:, :4]).any(1)))[-1]) + 1
            yield linked(held[:last])  # the last group may go on in the next batch
            held = held[last:]
        yield linked(held)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        values = np.ascontiguousarray(rows[:, 4]).view(np.uint64)
        starts = np.flatnonzero(np.append(True, (rows[1:, :4] != rows[:-1, :4]).any(1))[: len(rows)])
        groups = np.diff(np.append(starts, len(rows)))
        two = starts[groups == 2]
        two = two[np.bitwise_count(values[two] ^ values[two + 1]) <= distance]
        found = [*zip(values[two].tolist(), values[two + 1].tolist(), strict=True)]
        for at, size in zip(starts[groups > 2].tolist(), groups[groups > 2].tolist(), strict=True):
            found += group_links(values[at : at + size], distance)
        both = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that chains of fingerprints at most ``distance`` bits
    apart connect.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits),
    ``component_id`` (smallest id of the group), ``text_sha256`` and ``root`` (a
    fingerprint that names the group, also where all ids are null). Texts of
    fewer words than a shingle are hashed whole; null, empty and blank ones have
    fingerprint zero, which links like any other.
    """
    rows = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = components(similar_fingerprints(prints, distance)).withColumnRenamed("node", "fingerprint")
    named = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rows.join(named.join(groups, "root").select("fingerprint", "root", "component_id"), "fingerprint")
    digits = F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id", "text_sha256", "root")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id,
    with all its columns."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_sha256")).alias("first")
    return keep_documents(docs, near_duplicates(docs).groupBy("root").agg(first).select("first.doc_id", "first.text_sha256"))
