"""Hot keys: one account with a third of all transactions, and a join side
whose keys are a third NULL. Results are checked against brute force."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from loanlens.operators import lookback
from loanlens.operators.joins import lookback_pairs, outer_join
from loanlens.operators.lookback import MONTHS, lookback_features, loan_anchors, trans_events

BASE = dt.date(1994, 1, 1)


def _data(spark):
    rnd = random.Random(11)
    trans, tid = [], 0
    for acct in range(1, 31):
        n = 600 if acct == 1 else 40
        for _ in range(n):
            tid += 1
            d = BASE + dt.timedelta(days=rnd.randint(0, 1500))
            row = (tid, acct, d, Decimal(rnd.randint(-500, 9000)))
            trans.append(row)
            if rnd.random() < 0.05:
                trans.append(row)  # a delivered copy
    loans = [(100 + a, a, BASE + dt.timedelta(days=300 + 37 * a)) for a in range(1, 31)]
    loans += [(500, 1, BASE + dt.timedelta(days=1200))]
    tr = spark.createDataFrame(trans, "trans_id bigint, account_id bigint, date date, balance decimal(18,2)")
    lo = spark.createDataFrame(loans, "loan_id bigint, account_id bigint, date date")
    return trans, loans, tr, lo


def test_hot_account_lookback_matches_brute_force(spark):
    trans, loans, tr, lo = _data(spark)
    assert sum(1 for t in trans if t[1] == 1) > len(trans) / 3
    got = {r.loan_id: r for r in lookback_features(lo, tr, counts=True).collect()}
    distinct = {t[0]: t for t in trans}
    for loan_id, acct, d in loans:
        for m in MONTHS:
            vals = [float(t[3]) for t in distinct.values() if t[1] == acct and 0 <= (d - t[2]).days <= 30 * m]
            r = got[loan_id]
            assert r[f"n{m}"] == len(vals)
            if vals:
                assert (r[f"min{m}"], r[f"max{m}"]) == (min(vals), max(vals))
                assert abs(r[f"mean{m}"] - sum(vals) / len(vals)) < 1e-9
            else:
                assert r[f"min{m}"] is None


def test_long_histories_are_left_out_before_totals(spark, monkeypatch):
    trans, loans, tr, lo = _data(spark)
    given, day_totals = [], lookback.day_totals
    monkeypatch.setattr(lookback, "day_totals", lambda rows: given.append(rows) or day_totals(rows))
    lookback_features(lo, tr, months=[1, 3])
    near = sorted(t[0] for t in trans if any(t[1] == a and 0 <= (d - t[2]).days <= 90 for _, a, d in loans))
    assert sorted(r.trans_id for r in given[0].collect()) == near


def test_hot_account_is_spread_over_join_keys(spark):
    _, _, tr, lo = _data(spark)
    pairs = lookback_pairs(loan_anchors(lo), trans_events(tr), "account_id", "date_loan", "date_trans", 180, salt_col="trans_id")
    keys = pairs.where("account_id = 1").select("lb_bucket", "lb_salt").distinct().count()
    assert keys >= 16


def test_null_heavy_outer_join(spark):
    left = spark.createDataFrame([(None if i % 3 == 0 else i % 50, f"l{i}") for i in range(300)], "k bigint, a string")
    right = spark.createDataFrame([(None if i % 3 == 0 else i, f"r{i}") for i in range(90)], "k bigint, b string")
    out = outer_join(left, right, "k", "full")
    lrows = left.collect()
    rrows = right.collect()
    expected = 0
    for lr in lrows:
        m = sum(1 for rr in rrows if lr.k is not None and rr.k == lr.k)
        expected += max(m, 1)
    expected += sum(1 for rr in rrows if rr.k is None or all(lr.k != rr.k for lr in lrows))
    assert out.count() == expected
    assert out.where(F.col("a").isNull() & F.col("b").isNull()).count() == 0
