"""Streaming transaction jobs.

* :func:`dedup_trans_stream` cleans transactions and appends each ``trans_id``
  once to a parquet sink. Copies are dropped however late they come, so the
  set of seen keys is kept in the state store with no watermark; no row is
  dropped for arriving late.
* :func:`account_stats_stream` keeps per-account count and balance statistics.
* :func:`lookback_stream` keeps each loan's six-window balance statistics
  while transactions stream in against a fixed loan table. Copies are removed
  per (loan, transaction) pair after the band join, so the dedup state holds
  only pairs inside some loan's window.
* :func:`profile_stream` counts missing values and codes, delivery by delivery.

Keyed results are written as an update log: every micro-batch writes the rows
it changed into its own ``batch_id=<n>`` folder, overwriting that folder if the
batch is replayed after a failure. Reading takes, per key, the row of the
highest batch. The log is therefore idempotent and never double counts.
:func:`compact_update_log` writes the current rows as a snapshot, after which
readers skip the batches before it.

State is kept in RocksDB, on the executors' disks rather than in their heap, and
a backlog is worked off in batches of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens.operators.cleaning import clean_trans
from loanlens.operators.lookback import DAYS_PER_MONTH, MONTHS, loan_anchors, trans_events, window_aggregates
from loanlens.operators.joins import lookback_pairs
from loanlens.operators.profiling import PROFILE, value_profile
from loanlens.sources.schemas import RAW_SCHEMAS


BATCH_BYTES = 8 << 30
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_trans_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw transactions as an unbounded stream of parquet files, oldest first.

    ``source`` is a folder that receives files, or a single file, which is
    then streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["trans"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if not _is_directory(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    """Start a query with its state in RocksDB. A query keeps the settings it
    started with, so the session gets its own back at once."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        q = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    if available_now:
        q.awaitTermination()
    return q


def _update_log_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    return write


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_update_log(spark: SparkSession, sink: str, key: str, schema: str) -> DataFrame:
    """Latest row per key of an update log whose rows have ``schema`` (DDL,
    without the batch id). Before the first micro-batch the log is empty."""
    if not _exists(spark, sink):
        return spark.createDataFrame([], schema)
    log, snapshots = spark.read.parquet(sink), _snapshots(sink)
    if _exists(spark, snapshots):
        kept = spark.read.parquet(snapshots)
        last = kept.agg(F.max("batch_id")).first()[0]
        if last is not None:
            log = log.where(F.col("batch_id") > last).unionByName(kept.where(F.col("batch_id") == last))
    values = [c for c in log.columns if c not in (key, "batch_id")]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(key, "_v.*")


def _snapshots(sink: str) -> str:
    return f"{sink.rstrip('/')}-snapshots"


def compact_update_log(spark: SparkSession, sink: str, key: str, schema: str) -> None:
    """Store the latest row per key next to the log, under the highest batch it
    covers. Batches up to that one are read no more, and their owner may delete
    them, but for the last, which shows where the next snapshot begins."""
    last = spark.read.parquet(sink).agg(F.max("batch_id")).first()[0]
    folder = f"{_snapshots(sink)}/batch_id={last}"
    if not _exists(spark, folder):
        read_update_log(spark, sink, key, schema).write.parquet(folder)


ACCOUNT_STATE = (
    "account_id BIGINT, n_trans BIGINT, min_balance DECIMAL(18,2), max_balance DECIMAL(18,2), "
    "sum_balance DECIMAL(28,2), n_balance BIGINT"
)


# ------------------------------------------------------------ deduplication


def dedup_trans_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each cleaned transaction once to a parquet sink at ``sink``."""
    cleaned = clean_trans(read_trans_stream(spark, source, max_files_per_trigger)).dropDuplicates(["trans_id"])
    writer = cleaned.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", sink)
    return _run(spark, writer, available_now)


def read_dedup_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Committed rows of the dedup sink (the sink's log hides partial writes)."""
    return spark.read.schema(clean_trans_schema(spark)).parquet(sink)


def clean_trans_schema(spark: SparkSession):
    return clean_trans(spark.createDataFrame([], RAW_SCHEMAS["trans"])).schema


# ---------------------------------------------------------- account stats


def account_stats_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Per account: distinct transactions and balance min, max, sum and count."""
    rows = read_trans_stream(spark, source, max_files_per_trigger).select("trans_id", "account_id", "balance")
    stats = (
        rows.where(F.col("account_id").isNotNull())
        .dropDuplicates(["trans_id"])
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("n_trans"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
            F.sum("balance").alias("sum_balance"),
            F.count("balance").alias("n_balance"),
        )
    )
    writer = stats.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_update_log_writer(sink))
    return _run(spark, writer, available_now)


def read_account_stats(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-account statistics from the update log."""
    latest = read_update_log(spark, sink, "account_id", ACCOUNT_STATE)
    return latest.select(
        "account_id",
        "n_trans",
        "min_balance",
        "max_balance",
        F.try_divide(F.col("sum_balance").cast("double"), F.col("n_balance").cast("double")).alias("mean_balance"),
    )


# -------------------------------------------------------------- look-back


def lookback_stream(
    spark: SparkSession,
    loan: DataFrame,
    source: str,
    sink: str,
    checkpoint: str,
    months: Sequence[int] = MONTHS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Six-window balance statistics per loan over a transaction stream.

    ``loan`` is the cleaned, fixed loan table.
    """
    months = sorted(months)
    events = trans_events(clean_trans(read_trans_stream(spark, source, max_files_per_trigger)))
    pairs = lookback_pairs(
        loan_anchors(loan),
        events,
        key="account_id",
        anchor_date="date_loan",
        event_date="date_trans",
        max_days=DAYS_PER_MONTH * months[-1],
        salt_col="trans_id",
    )
    stats = (
        pairs.select("loan_id", "trans_id", "age", "balance")
        .dropDuplicates(["loan_id", "trans_id"])
        .groupBy("loan_id")
        .agg(*window_aggregates(months))
    )
    writer = stats.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_update_log_writer(sink))
    return _run(spark, writer, available_now)


def read_lookback(spark: SparkSession, loan: DataFrame, sink: str, months: Sequence[int] = MONTHS) -> DataFrame:
    """Per loan whose date parses: the current window statistics, NULL for
    windows without transactions."""
    anchors = loan_anchors(loan).select("loan_id", "account_id")
    cols = [f"{s}{m}" for m in sorted(months) for s in ("min", "max", "mean")]
    latest = read_update_log(spark, sink, "loan_id", "loan_id BIGINT, " + ", ".join(f"{c} DOUBLE" for c in cols))
    return anchors.join(latest, "loan_id", "left").select("loan_id", "account_id", *cols)


# -------------------------------------------------------------- profile

CODED = ("type", "operation", "k_symbol", "bank")


def profile_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Count missing values and codes of the transactions that arrived since the
    last run. Each batch of files keeps its own counts, which a repeated batch
    replaces, so a delivery is read and counted once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        value_profile(batch, CODED).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    rows = read_trans_stream(spark, source, max_files_per_trigger)
    return _run(spark, rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now)


def read_profile(spark: SparkSession, sink: str) -> DataFrame:
    """Counts over all deliveries, with a zero for columns without NULL."""
    columns = [c.split(" ")[0] for c in RAW_SCHEMAS["trans"].split(", ")]
    found = spark.createDataFrame([(c, None, 0) for c in columns], PROFILE)
    if _exists(spark, sink):
        found = found.unionByName(spark.read.parquet(sink).drop("batch_id"))
    return found.groupBy("column_name", "value").agg(F.sum("n").alias("n"))
