"""Balance statistics over look-back windows before each loan.

Window M covers the transactions dated 0 to ``30 * M`` days before the loan
date, both ends included, so window M contains window M - 1. Transactions are
scanned once. Those within reach of a loan are reduced to totals of each account
and day, which can be merged into the statistics of any window. Copies of a
transaction (rows sharing ``trans_id``) count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.joins import lookback_pairs

DAYS_PER_MONTH = 30
MONTHS = (1, 2, 3, 4, 5, 6)


def loan_anchors(loan: DataFrame) -> DataFrame:
    """(loan_id, account_id, date_loan) of cleaned loans whose date parsed."""
    return loan.select("loan_id", "account_id", F.col("date").alias("date_loan")).where(
        F.col("date_loan").isNotNull()
    )


def trans_events(trans: DataFrame) -> DataFrame:
    """(trans_id, account_id, date_trans, balance) of cleaned transactions with
    an account. Rows without a date are dropped by the band predicate of the
    join, which keeps the date expression out of a separate filter."""
    return trans.select("trans_id", "account_id", F.col("date").alias("date_trans"), "balance").where(
        F.col("account_id").isNotNull()
    )


def distinct_loan_trans(loan: DataFrame, trans: DataFrame, max_days: int, salts: int = 4) -> DataFrame:
    """Distinct (loan, transaction) pairs with the transaction dated 0 to
    ``max_days`` days before the loan. Columns: loan_id, account_id, trans_id,
    age, balance (NULL kept), plus the join's bucket and salt."""
    pairs = lookback_pairs(
        loan_anchors(loan),
        trans_events(trans),
        key="account_id",
        anchor_date="date_loan",
        event_date="date_trans",
        max_days=max_days,
        salts=salts,
        salt_col="trans_id",
    )
    return pairs.groupBy("account_id", "lb_bucket", "lb_salt", "loan_id", "trans_id").agg(
        F.max("age").alias("age"), F.max("balance").alias("balance")
    )


def _mean(c: Column) -> Column:
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def window_aggregates(months: Sequence[int], stats: bool = True, counts: bool = False) -> list[Column]:
    """Conditional aggregates for cumulative windows over (age, balance) pairs."""
    out: list[Column] = []
    for m in months:
        inside = F.col("age") <= F.lit(DAYS_PER_MONTH * m)
        if stats:
            b = F.when(inside, F.col("balance"))
            out += [
                F.min(b).cast("double").alias(f"min{m}"),
                F.max(b).cast("double").alias(f"max{m}"),
                _mean(b).alias(f"mean{m}"),
            ]
        if counts:
            out.append(F.count(F.when(inside, F.lit(1))).alias(f"n{m}"))
    return out


def day_totals(trans: DataFrame) -> DataFrame:
    """Per account and day of cleaned transactions: their number ``n``, and the
    number, lowest, highest and sum of their balances. Totals of several
    days, or of separate deliveries without common days, can be merged.

    Rows are spread by account and day, so an account with a large share of
    all transactions is worked on by as many tasks as it has days."""
    spread = trans.select("account_id", F.col("date").alias("day"), "trans_id", "balance").where(F.col("account_id").isNotNull()).repartition("account_id", "day")
    once = spread.groupBy("account_id", "day", "trans_id").agg(F.max("balance").alias("balance"))
    return once.groupBy("account_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("balance").alias("n_balance"),
        F.min("balance").alias("lowest"),
        F.max("balance").alias("highest"),
        F.sum("balance").alias("total"),
    )


def within_reach(trans: DataFrame, loan: DataFrame, max_days: int) -> DataFrame:
    """Cleaned transactions dated 0 to ``max_days`` days before a loan of their
    account. Most transactions are not, so telling copies apart needs little memory
    afterwards, however long the history of the accounts is."""
    loans = loan_anchors(loan).select(F.col("account_id").alias("_account"), "date_loan")
    # A NULL age counts as -1, as below.
    near = F.coalesce(F.datediff("date_loan", "date"), F.lit(-1)).between(0, max_days)
    return trans.join(loans, (F.col("account_id") == F.col("_account")) & near, "left_semi")


def merged_windows(months: Sequence[int], stats: bool = True, counts: bool = False) -> list[Column]:
    """Statistics of cumulative windows from day totals with their ``age``."""
    out: list[Column] = []
    for m in months:
        inside = lambda c, days=DAYS_PER_MONTH * m: F.when(F.col("age") <= F.lit(days), F.col(c))
        if stats:
            mean = F.try_divide(F.sum(inside("total")).cast("double"), F.sum(inside("n_balance")).cast("double"))
            out += [F.min(inside("lowest")).cast("double").alias(f"min{m}"), F.max(inside("highest")).cast("double").alias(f"max{m}"), mean.alias(f"mean{m}")]
        if counts:
            out.append(F.coalesce(F.sum(inside("n")), F.lit(0)).alias(f"n{m}"))
    return out


def lookback_features(loan: DataFrame, trans: DataFrame, months: Sequence[int] = MONTHS, stats: bool = True, counts: bool = False) -> DataFrame:
    """Per cleaned loan whose date parses: ``min/max/mean M`` (and ``nM`` with
    ``counts``) for each window M in ``months``.

    An empty window gives NULL statistics and a zero count, and the loan keeps
    its row. Two loans on one account get their own windows.
    """
    months = sorted(months)
    # A NULL age counts as -1, outside the band: the predicate then implies no
    # is-not-NULL filter on the day, which would repeat the parsing of dates.
    age, max_days = F.datediff("date_loan", "day"), DAYS_PER_MONTH * months[-1]
    totals = day_totals(within_reach(trans, loan, max_days))
    paired = loan_anchors(loan).join(totals, "account_id").where(F.coalesce(age, F.lit(-1)).between(0, max_days))
    per_loan = paired.withColumn("age", age).groupBy("loan_id").agg(*merged_windows(months, stats, counts))
    out = loan_anchors(loan).select("loan_id", "account_id").join(per_loan, "loan_id", "left")
    cols = [F.col("loan_id"), F.col("account_id")]
    for m in months:
        if stats:
            cols += [F.col(f"min{m}"), F.col(f"max{m}"), F.col(f"mean{m}")]
        if counts:
            cols.append(F.coalesce(F.col(f"n{m}"), F.lit(0)).alias(f"n{m}"))
    return out.select(*cols)


STAT_COLUMNS = [f"{s}{m}" for m in MONTHS for s in ("min", "max", "mean")]
