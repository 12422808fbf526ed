"""Removal of lines that several documents share, by sharded minimal perfect hashes.

All distinct lines are spread over shards by their hash. Each shard numbers its
lines with a minimal perfect hash, which needs a few bits a line instead of a hash
table, and keeps arrays by these numbers: a fingerprint, the count of documents and
the largest id. Documents in bundles send their line hashes to the shards, which
look them up in the arrays and answer for repeated lines alone; no text travels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import texts
from loanlens.llm.repeated_phrases import store
from loanlens.session import materialize

SHARD_LINES = 1 << 20
FIRST = -(1 << 63)  # stands for a null id, which comes before all others
INDEX = "shard long, sizes array<long>, places binary, fingerprints binary, counts binary, last binary"


def mix(keys: np.ndarray, fingerprints: np.ndarray, level: int) -> np.ndarray:
    """Another hash of the lines for each level."""
    h = keys ^ (fingerprints.astype(np.uint64) + np.uint64(level << 32)) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class PerfectHash:
    """Numbers from 0 for a fixed set of lines, without gaps.

    Each level has a bit for every place; a line alone at its place of a level is
    numbered by the set bits before it, the others go on to the next level."""

    def __init__(self, sizes: list[int], places: np.ndarray):
        self.sizes, self.places = sizes, places
        self.before = np.cumsum(places, dtype=np.int64) - places

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            place = (mix(keys, fingerprints, len(levels)) % np.uint64(2 * len(keys))).astype(np.int64)
            levels.append(np.bincount(place, minlength=2 * len(keys)) == 1)
            crowded = ~levels[-1][place]
            keys, fingerprints = keys[crowded], fingerprints[crowded]
        return cls(list(map(len, levels)), np.concatenate(levels) if levels else np.zeros(0, bool))

    def numbers(self, keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """-1 for lines that are certainly not in the set. Others outside it get
        the number of some line, whose fingerprint tells them apart."""
        found, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = start + (mix(keys[left], fingerprints[left], level) % np.uint64(size)).astype(np.int64)
            here = self.places[place]
            found[left[here]] = self.before[place[here]]
            left, start = left[~here], start + size
        return found


def line_hashes(text: bytes, min_chars: int) -> list[bytes | None]:
    """96 bits for each line, None for short ones. White space around a line and
    the case of A to Z don't count. Of bytes, strip and lower know ASCII only."""
    keys = [line.strip().lower() for line in text.split(b"\n")]
    long = lambda k: len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode()) >= min_chars)
    return [xxhash.xxh3_128_digest(k)[:12] if long(k) else None for k in keys]


def columns_of(hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and fingerprints."""
    both = np.frombuffer(b"".join(hashes), [("key", ">u8"), ("fingerprint", ">u4")])
    return both["key"].astype(np.uint64), both["fingerprint"].astype(np.uint32)


def read_lines(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["key"].to_numpy().view(np.uint64), table["fingerprint"].to_numpy().view(np.uint32)


def bundle_lines(bundles: DataFrame, min_chars: int) -> DataFrame:
    """Each distinct long line of a bundle, how many of its documents have the
    line and the largest id of these."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n_docs, last = {}, {}
                for doc_id, text in zip(row["doc_ids"], row["texts"], strict=True):
                    doc_id = FIRST if doc_id is None else doc_id
                    for line in set(line_hashes(text.encode(), min_chars)) - {None}:
                        n_docs[line] = n_docs.get(line, 0) + 1
                        last[line] = max(last.get(line, FIRST), doc_id)
                keys, fingerprints = columns_of(list(n_docs))
                columns = (np.full(len(keys), row["bundle"]), keys.view(np.int64), fingerprints.view(np.int32), np.fromiter(n_docs.values(), np.int64, len(keys)), np.fromiter(last.values(), np.int64, len(keys)))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["bundle", "key", "fingerprint", "n_docs", "last"])

    return bundles.mapInArrow(scan, "bundle long, key long, fingerprint int, n_docs long, last long")


def build_shard(shard: tuple, lines: pa.Table) -> pa.Table:
    keys, fingerprints = read_lines(lines)
    order = np.lexsort((fingerprints, keys))
    keys, fingerprints = keys[order], fingerprints[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (fingerprints[1:] != fingerprints[:-1])))
    n_docs = np.add.reduceat(lines["n_docs"].to_numpy()[order], first)
    last = np.maximum.reduceat(lines["last"].to_numpy()[order], first)
    keys, fingerprints = keys[first], fingerprints[first]
    index = PerfectHash.build(keys, fingerprints)
    at = np.argsort(index.numbers(keys, fingerprints))
    arrays = (np.packbits(index.places), fingerprints[at], np.minimum(n_docs[at], (1 << 32) - 1).astype(np.uint32), last[at])
    row = {"shard": shard[0].as_py(), "sizes": index.sizes} | dict(zip(("places", "fingerprints", "counts", "last"), (a.tobytes() for a in arrays), strict=True))
    kinds = {"shard": pa.int64(), "sizes": pa.list_(pa.int64())} | dict.fromkeys(("places", "fingerprints", "counts", "last"), pa.binary())
    return pa.Table.from_pylist([row], pa.schema(kinds))


def remove_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the lines that ``min_docs`` or more documents have; only
    the document with the largest id keeps such a line, wherever it has it.

    One row per input row: ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``, the
    lines that stay. Lines end at line feeds and are compared without ASCII white
    space around them and without the case of A to Z; those with fewer than
    ``min_chars`` characters then always stay. Null and empty texts are one empty
    line. Rows repeated under one id count one by one and keep their lines
    together; rows without an id keep a line only if no other row has it.
    """
    bundles = store(texts(docs, id_col, text_col))
    lines = materialize(bundle_lines(bundles, min_chars), "lines")
    bits = max(0, (lines.count() // SHARD_LINES).bit_length())
    sharded = lines.withColumn("shard", F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long"))
    index = materialize(sharded.groupBy("shard").applyInArrow(build_shard, INDEX), "line-index")

    def probe(asked: pa.Table, shard: pa.Table) -> pa.Table:
        row, (keys, fingerprints) = shard.to_pylist()[0], read_lines(asked)
        known = PerfectHash(row["sizes"], np.unpackbits(np.frombuffer(row["places"], np.uint8), count=sum(row["sizes"])).astype(bool))
        at = known.numbers(keys, fingerprints)
        same = (at >= 0) & (np.frombuffer(row["fingerprints"], np.uint32)[at] == fingerprints)
        repeated = same & (np.frombuffer(row["counts"], np.uint32)[at] >= min_docs)
        return asked.select(["bundle", "key", "fingerprint"]).append_column("last", pa.array(np.frombuffer(row["last"], np.int64)[at])).filter(pa.array(repeated))

    asked = sharded.select("shard", "bundle", "key", "fingerprint").groupBy("shard")
    repeated = asked.cogroup(index.groupBy("shard")).applyInArrow(probe, "bundle long, key long, fingerprint int, last long")

    def mark(one: pa.Table, shared: pa.Table) -> pa.Table:
        """How many lines each document of a bundle has, and which of them go if any do."""
        row, found = one.to_pylist()[0], []
        keys, fingerprints = read_lines(shared)
        keeper = {k << 32 | f: i for k, f, i in zip(keys.tolist(), fingerprints.tolist(), shared["last"].to_pylist(), strict=True)}
        for doc_id, text in zip(row["doc_ids"], row["texts"], strict=True):
            own, text = FIRST if doc_id is None else doc_id, text.encode()
            goes = [h is not None and keeper.get(int.from_bytes(h), own) != own for h in line_hashes(text, min_chars)] if keeper else []
            found.append({"n_lines": text.count(b"\n") + 1, "goes": goes if any(goes) else None})
        kinds = pa.struct({"n_lines": pa.int64(), "goes": pa.list_(pa.bool_())})
        return pa.table([pa.array([row["bundle"]], pa.int64()), pa.array([found], pa.list_(kinds))], ["bundle", "found"])

    marked = bundles.groupBy("bundle").cogroup(repeated.groupBy("bundle")).applyInArrow(mark, "bundle long, found array<struct<n_lines: long, goes: array<boolean>>>")
    rows = bundles.join(marked, "bundle").select(F.explode(F.arrays_zip("doc_ids", "texts", "found")).alias("d")).select("d.doc_ids", "d.texts", "d.found.*")
    stay = F.filter(F.split("texts", "\n"), lambda line, i: ~F.get("goes", i))
    n_dropped = F.coalesce(F.size(F.filter("goes", lambda g: g)), F.lit(0)).cast("long")
    kept = F.when(F.col("goes").isNull(), F.col("texts")).otherwise(F.array_join(stay, "\n"))
    return rows.select(F.col("doc_ids").alias("doc_id"), "n_lines", n_dropped.alias("n_dropped"), kept.alias("kept"))
