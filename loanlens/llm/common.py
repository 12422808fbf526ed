"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import scratch_dir
from loanlens.sources.tables import table_path

# Words as every operator here understands them: runs of anything but ASCII
# white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a folder. Python workers on the same machine are told where
    this package lies, should it be neither installed nor in their folder."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(table_path(base_dir, name))


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids and whole texts only, a null text being an empty one. Other columns
    are left behind, so their names can't clash with those an operator adds."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def bucketed(df: DataFrame, key: str) -> DataFrame:
    """``df`` stored in the shared folder by ``key``: what is later brought to its
    rows by that key travels, the rows don't. The catalog needs to know the table
    only until it is resolved; its files stay."""
    spark, name = df.sparkSession, f"bundles_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", scratch_dir(spark, "bundles")).option("compression", "zstd").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file. The caller sends them to the executors
    (one to two MB), which need no access to the folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class RecentCache(dict):
    """A bounded memo of ``compute``: when ``limit`` keys are held, or keys of
    ``max_size`` characters or bytes together, they become the old generation, from
    which keys in use come back at their next use. Values are as long as their keys
    or shorter by a fixed factor, so memory is bounded with the keys."""

    def __init__(self, compute, limit: int = 300_000, max_size: int = 16 << 20):
        super().__init__()
        self.compute, self.limit, self.max_size, self.old, self.size = compute, limit, max_size, {}, 0

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        self.put(key, value)
        return value

    def put(self, key, value) -> None:
        size = len(key)
        if 16 * size > self.max_size:  # would push out much else and hardly comes again
            return
        if len(self) >= self.limit or self.size + size > self.max_size:
            self.old, self.size = dict(self), 0
            self.clear()
        self[key] = value
        self.size += size
