"""Operator edge cases on small hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlens.functions.birth import decode_birth_numeric, decode_birth_text
from loanlens.functions.codes import TRANS_PURPOSE
from loanlens.functions.dates import epoch_seconds, parse_compact_date
from loanlens.functions.text import recode_exact, replace_in_order
from loanlens.operators import joins
from loanlens.operators.cleaning import clean_district
from loanlens.operators.features import binary_label, feature_matrix, one_hot, presence_flag
from loanlens.operators.lookback import lookback_features

D = dt.date


def test_parse_compact_date(spark):
    df = spark.createDataFrame(
        [("930705",), ("931107 00:00:00",), ("50101",), ("930231",), (None,), ('"930705"',), ("930705.0",), ("9307",), ("1993070",), (" 930705",), ("950600",), ("000229",), ("010229",)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_compact_date("s")).collect()]
    assert got == [D(1993, 7, 5), D(1993, 11, 7), D(1905, 1, 1), None, None, D(1993, 7, 5), D(1993, 7, 5), None, None, None, None, None, None]


def test_birth_decoders(spark):
    df = spark.createDataFrame([("706213",), ("450204",), ("55101",), (None,), ("681304",), ('"706213"',), ("70621",), ("abcdef",)], "s string")
    for decode in (decode_birth_numeric, decode_birth_text):
        d, g = decode("s")
        got = [tuple(r) for r in df.select(d, g).collect()]
        assert got == [
            (D(1970, 12, 13), "F"),
            (D(1945, 2, 4), "M"),
            (D(1905, 1, 1), "F"),
            (None, None),
            (None, "M"),
            (D(1970, 12, 13), "F"),
            (D(1907, 6, 21), "M"),
            (None, None),
        ]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.from_regex(r"\A[0-9]{5,6}\Z", fullmatch=True), min_size=1, max_size=200))
def test_birth_decoders_agree(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    dn, gn = decode_birth_numeric("s")
    dt_, gt = decode_birth_text("s")
    assert df.where(~(dn.eqNullSafe(dt_) & gn.eqNullSafe(gt))).count() == 0


def test_recode_exact_and_ordered_rules(spark):
    df = spark.createDataFrame([("SANKC. UROK",), ("UROK",), ("OTHER",), (None,), ("UROK ",)], "s string")
    exact = [r[0] for r in df.select(recode_exact("s", TRANS_PURPOSE)).collect()]
    assert exact == ["sanction_interest", "interest_credited", "OTHER", None, "UROK "]
    ordered = [r[0] for r in df.select(replace_in_order("s", TRANS_PURPOSE.items())).collect()]
    assert ordered == ["SANKC. interest_credited", "interest_credited", "OTHER", None, "interest_credited "]


def test_epoch_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(D(1970, 1, 2),), (D(1969, 12, 31),), (None,)], "d date")
        assert [r[0] for r in df.select(epoch_seconds("d")).collect()] == [86400, -86400, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_district_question_marks(spark):
    row = (1, "n", "r", 1, 1, 1, 1, 1, 1, 1.0, 1, "?", 1.0, 1, "?", 1)
    ok = (2, "n", "r", 1, 1, 1, 1, 1, 1, 1.0, 1, "2.5", 1.0, 1, "70", 1)
    raw = spark.createDataFrame([row, ok], "a1 bigint, a2 string, a3 string, a4 int, a5 int, a6 int, a7 int, a8 int, a9 int, a10 double, a11 int, a12 string, a13 double, a14 int, a15 string, a16 int")
    got = [(r.unemployment_rate_95, r.nocc_95) for r in clean_district(raw).orderBy("district_id").collect()]
    assert got == [(None, None), (2.5, 70)]


def test_outer_join_null_keys(spark):
    left = spark.createDataFrame([(None, "l"), (1, "l1")], "k bigint, a string")
    right = spark.createDataFrame([(None, "r"), (1, "r1"), (2, "r2")], "k bigint, b string")
    rows = sorted(map(tuple, joins.outer_join(left, right, "k", "full").collect()), key=str)
    assert rows == sorted([(None, "l", None), (None, None, "r"), (1, "l1", "r1"), (2, None, "r2")], key=str)
    rows = sorted(map(tuple, joins.outer_join(left, right, "k", "left").collect()), key=str)
    assert rows == sorted([(None, "l", None), (1, "l1", "r1")], key=str)


def _tables(spark):
    account = spark.createDataFrame([(1, 10, "monthly_issuance", D(1993, 1, 1)), (2, 10, None, D(1993, 1, 1)), (4, 10, None, None)], "account_id bigint, district_id bigint, frequency string, date date")
    disposition = spark.createDataFrame([(11, 101, 1, "owner"), (12, 102, 1, "disponent"), (13, 103, 3, "owner")], "disp_id bigint, client_id bigint, account_id bigint, type string")
    loan = spark.createDataFrame(
        [(i, a, D(1995, 1, 1), Decimal(100), 12, Decimal(10), st_) for i, a, st_ in ((1001, 1, "A"), (1002, 2, "B"), (1003, 3, "C"), (1005, 5, "D"))],
        "loan_id bigint, account_id bigint, date date, amount decimal(18,2), duration int, payments decimal(18,2), status string",
    )
    client = spark.createDataFrame([(101, D(1970, 1, 1), "F", 1), (102, D(1971, 1, 1), "M", 1)], "client_id bigint, birth_number date, gender string, district_id bigint")
    card = spark.createDataFrame([(501, 11, "gold", D(1996, 1, 1))], "card_id bigint, disp_id bigint, type string, issued date")
    return account, disposition, loan, client, card


def test_borrower_table_row_counts(spark):
    bt = joins.borrower_table(*_tables(spark))
    per_loan = {r.loan_id: r["count"] for r in bt.groupBy("loan_id").count().collect()}
    # Two holders; account without holders; holder without account; neither.
    assert per_loan == {1001: 2, 1002: 1, 1003: 1}
    row = bt.where("card_id = 501").first()
    assert (row.type_card, row.date_card, row.gender) == ("gold", D(1996, 1, 1), "F")


def test_card_after_loan_flag(spark):
    bt = joins.borrower_table(*_tables(spark)).where("card_id = 501")
    r = bt.select(presence_flag("date_card").alias("a"), presence_flag("date_card", as_of="date_loan").alias("b")).first()
    assert (r.a, r.b) == (1, 0)


def test_lookback_window_bounds(spark):
    loan = spark.createDataFrame(
        [(1, 7, D(1996, 7, 1), "A"), (2, 8, D(1996, 7, 1), "A"), (3, 7, D(1996, 3, 1), "A")],
        "loan_id bigint, account_id bigint, date date, status string",
    )
    base = D(1996, 7, 1)
    rows = [(-1, 1), (0, 900), (30, 10000), (31, -400), (180, 500), (181, 2)]
    trans = [(i, 7, base - dt.timedelta(days=age), Decimal(b)) for i, (age, b) in enumerate(rows)]
    trans += [(99, 7, None, Decimal(3)), (0, 7, base + dt.timedelta(days=1), Decimal(1))]  # a NULL date and a copy of trans 0
    tr = spark.createDataFrame(trans, "trans_id bigint, account_id bigint, date date, balance decimal(18,2)")
    got = {r.loan_id: r for r in lookback_features(loan, tr, counts=True).collect()}
    a = got[1]
    assert (a.min1, a.max1, a.mean1, a.n1) == (900.0, 10000.0, 5450.0, 2)
    for m in (2, 3, 4, 5):
        assert (a[f"min{m}"], a[f"max{m}"], a[f"mean{m}"]) == (-400.0, 10000.0, 3500.0)
    assert (a.min6, a.max6, a.mean6, a.n6) == (-400.0, 10000.0, 2750.0, 4)
    empty = got[2]
    assert (empty.min6, empty.mean6, empty.n6) == (None, None, 0)
    # A second loan on the same account gets its own windows: only the
    # transactions 58 and 59 days before it.
    b = got[3]
    assert (b.n1, b.min1) == (0, None)
    assert (b.n2, b.min2, b.max2, b.mean2) == (2, 2.0, 500.0, 251.0)


def test_binary_label(spark):
    df = spark.createDataFrame([("A",), ("B",), ("C",), ("D",), ("X",), (None,), ('"A"',), ("a",)], "s string")
    assert [r[0] for r in df.select(binary_label("s")).collect()] == [1, 0, 1, 0, None, None, 1, None]
    assert [r[0] for r in df.select(binary_label("s", otherwise=0)).collect()] == [1, 0, 1, 0, 0, 0, 1, 0]


def test_one_hot_null_and_unknown(spark):
    df = spark.createDataFrame([("classic",), ("gold",), (None,), ("classic ",)], "type_card string")
    got = [tuple(r) for r in df.select(*one_hot({"type_card": ["classic", "gold"]})).collect()]
    assert got == [(1, 0), (0, 1), (0, 0), (0, 0)]


def test_feature_matrix_missing_policies(spark):
    df = spark.createDataFrame([(1, 1, 1, 2.0, 1), (2, 2, 2, None, 0), (3, 3, 3, float("nan"), 1), (4, 4, 4, 1.0, None)], "loan_id bigint, disp_id bigint, card_id bigint, x double, response int")
    filled = {r.loan_id: r.x for r in feature_matrix(df, "fill", predictors=["x"]).collect()}
    assert filled == {1: 2.0, 2: 0.0, 3: 0.0}
    assert [r.loan_id for r in feature_matrix(df, "drop", predictors=["x"]).collect()] == [1]
    with pytest.raises(Exception):
        feature_matrix(df, "error", predictors=["x"]).collect()


SCORED = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.3), (0, 0.1)]


def _scored(spark):
    df = spark.createDataFrame(SCORED, "label int, score double")
    return df.withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))
