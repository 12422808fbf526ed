"""Structured Streaming versions of the transaction jobs.

Transactions arrive as files in a folder. Each job keeps its progress and
state in a checkpoint folder, so it can be stopped and restarted at any point
without losing or double counting rows.
"""

from loanlens.streaming.transactions import (
    account_stats_stream,
    dedup_trans_stream,
    lookback_stream,
    read_account_stats,
    read_lookback,
    read_trans_stream,
)

__all__ = [
    "account_stats_stream",
    "dedup_trans_stream",
    "lookback_stream",
    "read_account_stats",
    "read_lookback",
    "read_trans_stream",
]
