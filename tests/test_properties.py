"""Property tests: window laws of the look-back statistics and split
repeatability."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.operators.lookback import MONTHS, lookback_features

LOAN_DATE = dt.date(1996, 7, 1)

histories = st.lists(
    st.tuples(st.integers(min_value=-20, max_value=200), st.integers(min_value=-5000, max_value=50000)),
    min_size=0,
    max_size=60,
)


@settings(max_examples=6, deadline=None)
@given(histories)
def test_window_laws_and_brute_force(spark, history):
    loan = spark.createDataFrame([(1, 9, LOAN_DATE)], "loan_id bigint, account_id bigint, date date")
    rows = [(i, 9, LOAN_DATE - dt.timedelta(days=age), Decimal(b)) for i, (age, b) in enumerate(history)]
    trans = spark.createDataFrame(rows, "trans_id bigint, account_id bigint, date date, balance decimal(18,2)")
    r = lookback_features(loan, trans, counts=True).first()
    prev = None
    for m in MONTHS:
        vals = [b for age, b in history if 0 <= age <= 30 * m]
        assert r[f"n{m}"] == len(vals)
        if vals:
            assert (r[f"min{m}"], r[f"max{m}"]) == (float(min(vals)), float(max(vals)))
            assert abs(r[f"mean{m}"] - sum(vals) / len(vals)) < 1e-9
        else:
            assert r[f"min{m}"] is None and r[f"max{m}"] is None and r[f"mean{m}"] is None
        if prev is not None:
            assert r[f"n{m}"] >= prev[f"n{m - 1}"]
            if prev[f"min{m - 1}"] is not None:
                assert r[f"min{m}"] <= prev[f"min{m - 1}"] and r[f"max{m}"] >= prev[f"max{m - 1}"]
        prev = r
