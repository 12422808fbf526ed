"""Balance statistics: per account over the whole history, and per loan over
cumulative look-back windows of 30 to 180 days before the loan date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.features import KEYS, binary_label, borrower_features
from loanlens.operators.lookback import MONTHS, STAT_COLUMNS, lookback_features
from loanlens.operators.profiling import key_balance_stats
from loanlens.plans.borrowers import BORROWER_STAGES_SQL
from loanlens.plans.cleaning import CLEANED_CTES
from loanlens.plans.tables import borrowers, cleaned


def account_balance_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: distinct transactions and min/max/mean balance."""
    return key_balance_stats(cleaned(spark, base_dir, "trans"), "account_id")


def lookback_balance_stats_3m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loan: min/max/mean balance over the 90 days up to the loan date."""
    return lookback_features(cleaned(spark, base_dir, "loan"), cleaned(spark, base_dir, "trans"), months=[3])


def lookback_balance_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loan: min/max/mean balance in six cumulative windows."""
    return lookback_features(cleaned(spark, base_dir, "loan"), cleaned(spark, base_dir, "trans"))


def lookback_trans_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loan: distinct transactions in each of the six cumulative windows."""
    return lookback_features(cleaned(spark, base_dir, "loan"), cleaned(spark, base_dir, "trans"), stats=False, counts=True)


def borrower_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Borrower rows with their loan's six-window balance statistics."""
    stats = lookback_features(cleaned(spark, base_dir, "loan"), cleaned(spark, base_dir, "trans"))
    return borrower_features(borrowers(spark, base_dir), stats)


def borrower_balance_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per borrower row: six-window balance statistics and the loan label."""
    return borrower_stats(spark, base_dir).select(
        *KEYS, "account_id", *[F.col(c) for c in STAT_COLUMNS], binary_label("status").alias("response")
    )


ACCOUNT_BALANCE_STATS_SQL = CLEANED_CTES + """,
d AS (SELECT account_id, trans_id, max(balance) AS balance FROM trans_c WHERE account_id IS NOT NULL GROUP BY account_id, trans_id)
SELECT account_id, count(*) AS n_trans, min(balance) AS min_balance, max(balance) AS max_balance,
       CAST(sum(balance) AS DOUBLE) / count(balance) AS mean_balance
FROM d GROUP BY account_id
"""


def _window_sql(months, stats: bool = True, counts: bool = False) -> str:
    cols = []
    for m in months:
        inside = f"age <= {30 * m}"
        if stats:
            cols += [
                f"CAST(min(balance) FILTER (WHERE {inside}) AS DOUBLE) AS min{m}",
                f"CAST(max(balance) FILTER (WHERE {inside}) AS DOUBLE) AS max{m}",
                f"CAST(sum(balance) FILTER (WHERE {inside}) AS DOUBLE) / count(balance) FILTER (WHERE {inside}) AS mean{m}",
            ]
        if counts:
            cols.append(f"count(*) FILTER (WHERE {inside}) AS n{m}")
    return ", ".join(cols)


def _lookback_sql(months, stats: bool = True, counts: bool = False) -> str:
    out_cols = []
    for m in months:
        if stats:
            out_cols += [f"s.min{m}", f"s.max{m}", f"s.mean{m}"]
        if counts:
            out_cols.append(f"coalesce(s.n{m}, 0) AS n{m}")
    return CLEANED_CTES + f""",
p AS (
  SELECT l.loan_id, t.trans_id, max(date_diff('day', t.date, l.date)) AS age, max(t.balance) AS balance
  FROM loan_c l JOIN trans_c t ON l.account_id = t.account_id
  WHERE t.date IS NOT NULL AND l.date IS NOT NULL
    AND date_diff('day', t.date, l.date) BETWEEN 0 AND {30 * max(months)}
  GROUP BY l.loan_id, t.trans_id),
s AS (SELECT loan_id, {_window_sql(months, stats, counts)} FROM p GROUP BY loan_id)
SELECT l.loan_id, l.account_id, {", ".join(out_cols)}
FROM loan_c l LEFT JOIN s ON l.loan_id = s.loan_id
WHERE l.date IS NOT NULL
"""


LOOKBACK_BALANCE_STATS_3M_SQL = _lookback_sql([3])
LOOKBACK_BALANCE_FEATURES_SQL = _lookback_sql(MONTHS)
LOOKBACK_TRANS_COUNTS_SQL = _lookback_sql(MONTHS, stats=False, counts=True)

BORROWER_BALANCE_FEATURES_SQL = BORROWER_STAGES_SQL + """,
lb AS (""" + _lookback_sql(MONTHS).replace(CLEANED_CTES + ",", "WITH ", 1) + """)
SELECT bt.loan_id, bt.disp_id, bt.card_id, bt.account_id, """ + ", ".join(f"lb.{c}" for c in STAT_COLUMNS) + """,
  CASE WHEN bt.status IN ('A', 'C') THEN 1 WHEN bt.status IN ('B', 'D') THEN 0 END AS response
FROM bt LEFT JOIN lb ON bt.loan_id = lb.loan_id
"""
