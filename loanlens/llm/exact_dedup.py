"""Exact deduplication with an extendible-hash index on shared files.

The index is a directory of key prefixes over buckets. Buckets that hold too
many bytes are split, which doubles the directory where needed, so each covers
a range of keys that one owner task can process. There, texts of one key are
chained and told apart by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import texts
from loanlens.session import materialize

# Longest key prefix of the directory: 65,536 entries at most, whatever the data.
PREFIX_BITS = 16


def grow_directory(loads: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of every key prefix, given the load of each; their number is a
    power of two. A bucket over capacity is split in two until it has one
    prefix only; when it has a single entry of the directory, that doubles."""
    directory = np.zeros(1, np.int64)
    while True:
        sizes = np.bincount(directory, loads.reshape(len(directory), -1).sum(1))
        full = sizes > capacity
        if len(directory) < len(loads) and (full & (np.bincount(directory) == 1)).any():
            directory = np.repeat(directory, 2)
            continue
        entries = np.bincount(directory)
        first = np.searchsorted(directory, np.arange(len(sizes)))
        upper = np.arange(len(directory)) - first[directory] >= (entries // 2)[directory]
        split = (full & (entries > 1))[directory]
        if not split.any():
            return directory
        directory = np.unique(directory * 2 + (upper & split), return_inverse=True)[1]


def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal texts of a batch become one row before they are sent to an owner."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).group_by(["key", "text"]).aggregate([("doc_id", "max"), ([], "count_all")])
        yield from table.rename_columns(["key", "text", "keep_id", "group_size"]).to_batches()


def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text of a bucket whose rows come ordered by key."""
    kinds = pa.schema({"text_sha256": pa.string(), "keep_id": pa.int64(), "group_size": pa.int64()})
    key, chain, done = None, [], []
    for batch in batches:
        for k, text, keep, size in zip(*(batch[c].to_pylist() for c in ("key", "text", "keep_id", "group_size")), strict=True):
            if k != key:
                done += chain
                key, chain = k, []
            for entry in chain:
                if entry["text"] == text:
                    entry["keep_id"] = max((x for x in (entry["keep_id"], keep) if x is not None), default=None)
                    entry["group_size"] += size
                    break
            else:
                chain.append({"text": text, "text_sha256": hashlib.sha256(text.encode()).hexdigest(), "keep_id": keep, "group_size": size})
        yield pa.RecordBatch.from_pylist(done, kinds)
        done = []
    yield pa.RecordBatch.from_pylist(chain, kinds)


def exact_duplicates(docs: DataFrame, bucket_bytes: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents have the same text, byte for byte, and which one stays.

    One row per input row: ``doc_id``, ``keep_id`` (largest id with the text),
    ``group_size``, ``kept``, ``text_sha256``. Null texts count as empty ones
    and are equal to each other. Rows repeated under one id count one by one
    but stay or go together; an id of null stays only where a text has no other.
    """
    keyed = texts(docs, id_col, text_col).withColumn("key", F.xxhash64("text"))
    prefix = F.shiftrightunsigned("key", 64 - PREFIX_BITS).cast("int")
    loads = np.zeros(1 << PREFIX_BITS)
    for at, load in keyed.groupBy(prefix).agg(F.sum(F.octet_length("text") + 64)).collect():
        loads[at] = load
    directory = grow_directory(loads, bucket_bytes)
    shift = 64 - (len(directory).bit_length() - 1)
    entry = F.shiftrightunsigned("key", shift).cast("int") if shift < 64 else F.lit(0)
    buckets = docs.sparkSession.createDataFrame(list(enumerate(directory.tolist())), "entry int, bucket int")

    combined = keyed.mapInArrow(combine, "key long, text string, keep_id long, group_size long")
    owned = combined.withColumn("entry", entry).join(F.broadcast(buckets), "entry").repartitionById(int(directory[-1]) + 1, F.col("bucket"))
    index = materialize(owned.sortWithinPartitions("key").mapInArrow(resolve, "text_sha256 string, keep_id long, group_size long"), "text-index")

    rows = keyed.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    return rows.join(index, "text_sha256").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` and text are in ``kept`` (``doc_id``,
    ``text_sha256``), each once."""
    rows = docs.select(F.col("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"), F.struct("*").alias("row"))
    wanted = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha256")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_sha256") == F.col("kept_sha256"))
    return rows.dropDuplicates(["doc_id", "text_sha256"]).join(wanted, same, "left_semi").select("row.*")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each text, that with the largest id, with all its columns."""
    return keep_documents(docs, exact_duplicates(docs).where("kept"))
