"""Streaming jobs run over a folder's transaction table until all of it has
arrived, returning the resulting table. Checkpoints and sinks live in a new
folder under the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans.cleaning import CLEAN_TRANS_SQL
from loanlens.plans.tables import cleaned
from loanlens.session import scratch_dir
from loanlens.sources.tables import table_path
from loanlens.streaming import transactions as st


def stream_trans_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned transaction once, kept in a sink table by a stream."""
    run = scratch_dir(spark, "trans-dedup")
    st.dedup_trans_stream(spark, table_path(base_dir, "trans"), f"{run}/sink", f"{run}/checkpoint")
    return st.read_dedup_sink(spark, f"{run}/sink")


def stream_account_balance_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-account transaction count and balance statistics kept by a stream."""
    run = scratch_dir(spark, "account-stats")
    st.account_stats_stream(spark, table_path(base_dir, "trans"), f"{run}/sink", f"{run}/checkpoint")
    return st.read_account_stats(spark, f"{run}/sink")


def stream_lookback_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-loan six-window balance statistics kept by a stream."""
    run = scratch_dir(spark, "lookback")
    loan = cleaned(spark, base_dir, "loan")
    st.lookback_stream(spark, loan, table_path(base_dir, "trans"), f"{run}/sink", f"{run}/checkpoint")
    return st.read_lookback(spark, loan, f"{run}/sink")


# Once every file has arrived, the dedup sink holds the distinct cleaned rows.
STREAM_TRANS_DEDUP_SQL = "SELECT DISTINCT * FROM (" + CLEAN_TRANS_SQL + ")"
