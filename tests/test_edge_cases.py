"""Expected rows worked out by hand for input that used to go wrong. All rows
are made up for the tests."""

import os
import subprocess
import sys
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanlens.functions.birth import decode_birth_numeric, decode_birth_text
from loanlens.functions.dates import parse_compact_date
from loanlens.operators import features
from loanlens.operators.cleaning import clean_district
from loanlens.operators.features import KEYS
from loanlens.plans import model, profiles, risk
from loanlens.plans.features import feature_table_dummies, feature_table_dummies_as_of_loan
from loanlens.plans.warehouse import load_catalog
from loanlens.sources.catalog import CATALOG_TABLES
from loanlens.sources.schemas import RAW_SCHEMAS
from loanlens.sources.tables import read_table
from loanlens.sources.text import scan_csv, write_csv


def test_line_break_after_digits_is_no_date(spark):
    df = spark.createDataFrame([("706213",), ("706213\n",), ("960229\n",), ("960229",)], "v string")
    rows = df.select("v", decode_birth_numeric("v")[1].alias("n"), decode_birth_text("v")[1].alias("t"), parse_compact_date("v").alias("d")).collect()
    assert [(r.n, r.t, r.d) for r in rows] == [("F", "F", None), (None, None, None), (None, None, None), ("M", "M", date(1996, 2, 29))]


def test_only_plain_numbers_in_districts(spark):
    texts = ["3.5", " 12 ", "12d", "NaN", "Infinity", "?", None]
    row = lambda t: (1, "n", "r", *[1] * 6, 1.0, 1, t, 1.0, 1, t, 1)
    df = clean_district(spark.createDataFrame([row(t) for t in texts], RAW_SCHEMAS["district"]))
    assert [r[11] for r in df.collect()] == [3.5, 12.0, None, None, None, None, None]


def test_text_files_keep_line_breaks_and_refuse_other_headers(spark, tmp_path):
    df = spark.createDataFrame([(1, 'two\nlines, "quoted"'), (2, ""), (3, None), (4, " a ")], "a long, b string")
    write_csv(df, str(tmp_path / "t"))
    assert sorted(map(tuple, scan_csv(spark, str(tmp_path / "t"), "a long, b string").collect())) == sorted(map(tuple, df.collect()))
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        scan_csv(spark, str(tmp_path / "swapped.csv"), "a long, b long").collect()


def _formula_rows(spark, frequencies):
    rows = [(i, i, None, f, "owner", 1, 1.5) for i, f in enumerate(frequencies)]
    return spark.createDataFrame(rows, "loan_id long, disp_id long, card_id long, frequency string, type_disp string, response int, amount double")


def test_levels_of_any_text(spark):
    df = _formula_rows(spark, ["P. O.", "P. O.", "Owner", "owner", None])
    got = features.formula_long(df, ["amount"], ["frequency", "type_disp"]).collect()
    # Ranked: "P. O." twice, then "Owner" before "owner", which is last; type_disp has one level only.
    ones = {(r.loan_id, r.feature) for r in got if r.value == 1.0}
    assert len(got) == 5 * 3 and ones == {(0, "frequency_P. O."), (1, "frequency_P. O."), (2, "frequency_Owner")}


def test_more_than_a_thousand_levels(spark):
    got = features.formula_long(_formula_rows(spark, [f"level {i}" for i in range(1500)]), ["amount"], ["frequency"])
    assert got.where("feature <> 'amount'").select("feature").distinct().count() == 1499
    assert got.where("feature <> 'amount' and value = 1").count() == 1499


FOREST = """
import sys
from loanlens.operators.model import train_forest
from loanlens.session import build_session
spark = build_session(f"local[{sys.argv[1]}]", shuffle_partitions=int(sys.argv[1]), checkpoint_dir=sys.argv[2])
rows = spark.range(2000).selectExpr("id", "pmod(hash(id), 997) / 997D AS x", "pmod(hash(id, 1), 997) / 997D AS y", "CAST(pmod(hash(id), 997) + pmod(hash(id, 2), 300) > 650 AS DOUBLE) AS label")
print("FOREST", hash(train_forest(rows, ["x", "y"], ["id"]).toDebugString.split("\\n", 1)[1]))
"""


def test_forest_does_not_depend_on_cores(tmp_path):
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1]), "PYTHONHASHSEED": "0"}
    runs = [subprocess.run([sys.executable, "-c", FOREST, n, str(tmp_path / n)], env=env, capture_output=True, text=True, timeout=300) for n in ("2", "4")]
    trees = [[line for line in r.stdout.splitlines() if line.startswith("FOREST")] for r in runs]
    assert trees[0] == trees[1] != []


def test_catalog_numbers_stored_as_text(spark, small):
    for name, (table, columns) in CATALOG_TABLES.items():
        df = read_table(spark, small, name)
        if name == "trans":
            df = df.withColumn("balance", F.when(F.col("trans_id") % 2 == 0, F.lit(900)).otherwise(F.lit(10000)).cast("decimal(18,2)"))
        df.select(*[F.col(logical).cast("string").alias(physical) for physical, logical in columns]).createOrReplaceTempView(table)
    profile, tables = load_catalog(spark)
    row = profile.where("table_name = 'trans' and column_name = 'balance'").first()
    assert (row.min_value, row.max_value, len(tables)) == (Decimal(900), Decimal(10000), 7)
    result = model.run_formula_job_on_catalog(spark)
    for name in ("payment_order", "null_audit", "test_scores", "summary"):
        assert spark.read.parquet(f"{result.folder}/{name}").count() > 0
    assert spark.read.parquet(f"{result.folder}/payment_order").count() == read_table(spark, small, "payment_order").count()


def test_later_cards_do_not_leak(spark, base):
    plain, dated = (t(spark, base).select(*KEYS, "has_card", (F.col("type_card_classic") + F.col("type_card_gold") + F.col("type_card_junior")).alias("types")) for t in (feature_table_dummies, feature_table_dummies_as_of_loan))
    assert dated.where("types > has_card").count() == 0 and dated.count() == plain.count()
    assert dated.agg(F.sum("has_card")).first()[0] < plain.agg(F.sum("has_card")).first()[0]


@pytest.fixture()
def bank(spark, tmp_path):
    def write(name, *rows):
        spark.createDataFrame(list(rows), RAW_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))

    money = Decimal
    write("district", *((i, f"town {i}", "north", *[1] * 6, 1.0, 9000 + i, "1.5", 2.5, 1, "7", 1) for i in (1, 2)))
    write("account", (1, 1, "POPLATEK MESICNE", "930101"), (2, None, None, None), (3, 77, None, None))
    write("client", (1, "706213", 1), (2, "706213", 8))
    write("disposition", (11, 1, 1, "OWNER"), (12, 5, 9, "OWNER"))
    write("card", (21, 11, "gold", "940101"), (22, 99, "gold", "940101"))
    write("loan", *((i, a, "950101", money(100), 12, money(9), s) for i, a, s in ((31, 1, "A"), (32, 1, '"B"'), (33, 2, "A"), (34, 8, "X"), (35, 3, "D"))))
    write("payment_order", *((40 + i, 1, "AB", "1", money(1), k) for i, k in enumerate(["SIPO", '"SIPO"', "", " ", None])))
    trans = lambda i, a, d, t, amount, balance: (i, a, d, t, None, None if amount is None else money(amount), None if balance is None else money(balance), None, None, None)
    write(
        "trans", trans(1, 1, "950103", "PRIJEM", 50, 50), trans(1, 1, "950103", "PRIJEM", 50, 50), trans(2, 1, "950120", '"VYDAJ "', 20, 30), trans(3, 1, "950120", "VYBER", 5, 25),
        trans(4, 1, "950201", "prijem", 7, None), trans(5, 6, "950201", "PRIJEM", None, 1), trans(5, 6, "950201", "PRIJEM", None, 1), trans(6, None, "950201", "PRIJEM", 1, 1), trans(7, 1, "950231", "PRIJEM", 1, 1),
    )
    return str(tmp_path)


def test_monthly_cashflow(spark, bank):
    got = {tuple(r) for r in risk.account_monthly_cashflow(spark, bank).collect()}
    assert got == {(1, date(1995, 1, 1), 3, 50, 25, 25), (1, date(1995, 2, 1), 1, 0, 0, None), (6, date(1995, 2, 1), 1, 0, 0, 1)}


def test_broken_references(spark, bank):
    got = sorted(map(tuple, risk.broken_references(spark, bank).collect()))
    assert got == sorted([
        ("account", "district_id", 3, 77), ("client", "district_id", 2, 8), ("disposition", "account_id", 12, 9), ("disposition", "client_id", 12, 5),
        ("card", "disp_id", 22, 99), ("loan", "account_id", 34, 8), ("trans", "account_id", 5, 6),
    ])


def test_loan_risk_by_district(spark, bank):
    got = {r.district_id: tuple(r)[4:] for r in risk.district_loan_risk(spark, bank).collect()}
    assert got == {1: (2.5, 2, 1, 1, 0.5, 200), 2: (2.5, 0, 0, 0, None, 0), None: (None, 3, 1, 1, 0.5, 300)}


def test_payment_orders_by_purpose(spark, bank):
    assert [tuple(r) for r in profiles.payment_order_purpose_counts(spark, bank).collect()] == [("household_paymt", 2), (None, 1), ("", 1), (" ", 1)]


def test_new_loans_are_scored_from_the_saved_forest(spark, base):
    scored = model.score_new_loans(spark, base)
    assert scored.where("date_loan < date '1998-01-01' or probability not between 0 and 1").count() == 0
    assert scored.count() == feature_table_dummies_as_of_loan(spark, base).where("date_loan >= unix_seconds(timestamp '1998-01-01 00:00:00')").count() > 0
    folder = scored.inputFiles()[0].rsplit("/", 2)[0]
    assert spark.read.parquet(f"{folder}/top_importances").count() == 20 and spark.read.parquet(f"{folder}/roc_curve").count() > 1


def test_new_loans_without_a_past(spark, small):
    scored = model.score_new_loans(spark, small, since="1990-01-01")
    assert scored.count() > 0 and scored.where("probability is not null or prediction is not null").count() == 0


def test_settings_are_ranked_by_their_folds(spark, small):
    rows = model.forest_cross_validation(spark, small).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4] and len({(r.n_trees, r.max_depth) for r in rows}) == 4
    known = [r.mean_auc for r in rows if r.mean_auc is not None]
    assert known == sorted(known, reverse=True)
