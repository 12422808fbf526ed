"""Streaming jobs: stop, restart and compare with the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from loanlens.operators.cleaning import clean_loan, clean_trans
from loanlens.operators.lookback import lookback_features
from loanlens.sources.tables import read_table
from loanlens.streaming import transactions as st


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def arrivals(odd):
    """The odd transaction table cut into four files, so that copies of a
    transaction land in different files and micro-batches."""
    table = pq.read_table(os.path.join(odd, "trans.parquet"))
    n = table.num_rows
    cuts = [0, n // 5, n // 2, (3 * n) // 4, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(4)]
    # Move the first rows to the end as well, as a late, repeated delivery.
    parts[3] = parts[3].__class__.from_batches(parts[3].to_batches() + table.slice(0, 50).to_batches())
    return parts


def _deliver(folder, parts, start):
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(folder, f"part-{start + i:03d}.parquet"))


def test_dedup_stream_survives_restarts(spark, odd, arrivals):
    run = tempfile.mkdtemp(prefix="stream-dedup-")
    src, sink, ckpt = f"{run}/in", f"{run}/sink", f"{run}/ckpt"
    os.makedirs(src)
    _deliver(src, arrivals[:2], 0)
    st.dedup_trans_stream(spark, src, sink, ckpt, max_files_per_trigger=1)
    first = st.read_dedup_sink(spark, sink).count()
    _deliver(src, arrivals[2:], 2)
    st.dedup_trans_stream(spark, src, sink, ckpt, max_files_per_trigger=1)
    st.dedup_trans_stream(spark, src, sink, ckpt, max_files_per_trigger=1)
    got = st.read_dedup_sink(spark, sink)
    want = clean_trans(read_table(spark, odd, "trans")).dropDuplicates(["trans_id"])
    assert 0 < first < got.count()
    assert got.select("trans_id").distinct().count() == got.count()
    assert _rows(got) == _rows(want)


def test_backlog_without_file_limit(spark, odd):
    """By default a batch is bounded by bytes, and a single file can be streamed."""
    run = tempfile.mkdtemp(prefix="stream-default-")
    st.dedup_trans_stream(spark, os.path.join(odd, "trans.parquet"), f"{run}/sink", f"{run}/ckpt")
    want = clean_trans(read_table(spark, odd, "trans")).dropDuplicates(["trans_id"])
    assert _rows(st.read_dedup_sink(spark, f"{run}/sink")) == _rows(want)


def test_lookback_stream_matches_batch(spark, odd, arrivals):
    run = tempfile.mkdtemp(prefix="stream-lookback-")
    src, sink, ckpt = f"{run}/in", f"{run}/sink", f"{run}/ckpt"
    os.makedirs(src)
    loan = clean_loan(read_table(spark, odd, "loan"))
    _deliver(src, arrivals[:3], 0)
    st.lookback_stream(spark, loan, src, sink, ckpt, max_files_per_trigger=1)
    _deliver(src, arrivals[3:], 3)
    st.lookback_stream(spark, loan, src, sink, ckpt, max_files_per_trigger=1)
    got = st.read_lookback(spark, loan, sink)
    want = lookback_features(loan, clean_trans(read_table(spark, odd, "trans")))
    assert _rows(got) == _rows(want)


def test_readers_before_the_first_batch(spark, odd):
    run = tempfile.mkdtemp(prefix="stream-empty-")
    loan = clean_loan(read_table(spark, odd, "loan"))
    assert st.read_account_stats(spark, f"{run}/none").count() == 0
    got = st.read_lookback(spark, loan, f"{run}/none")
    assert got.count() == loan.where("date IS NOT NULL").count()
    assert got.where("min6 IS NOT NULL").count() == 0
