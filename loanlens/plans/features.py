"""Model-ready feature tables, training matrices and repeatable splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import features as feat
from loanlens.operators.features import DUMMY_PREDICTORS, KEYS
from loanlens.operators.lookback import STAT_COLUMNS
from loanlens.operators.splits import random_split, stratified_split
from loanlens.operators.lookback import MONTHS
from loanlens.plans.balances import _lookback_sql, borrower_stats
from loanlens.plans.borrowers import BORROWER_STAGES_SQL
from loanlens.plans.cleaning import CLEANED_CTES
from loanlens.plans.sqlparts import epoch
from loanlens.session import materialize

SEED = 42
TEST_SHARE = 0.25


def feature_table_dummies(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per borrower: 34 numeric predictors (dummy-coded categories) and the label."""
    return feat.feature_table_dummies(borrower_stats(spark, base_dir))


def feature_table_dummies_as_of_loan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same with cards counted only if issued by the loan date."""
    return feat.feature_table_dummies(borrower_stats(spark, base_dir), card_as_of_loan=True)


def feature_table_formula(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per borrower: numeric predictors, two text categories and the label."""
    return feat.feature_table_formula(borrower_stats(spark, base_dir))


def formula_encode_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long form (keys, feature, value, label) of the formula encoding."""
    return feat.formula_long(materialize(feature_table_formula(spark, base_dir), "features"))


def feature_matrix_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows with missing predictors set to 0 and the label as DOUBLE."""
    return feat.feature_matrix(feature_table_dummies(spark, base_dir), missing="fill")


def feature_matrix_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows whose 34 predictors are all present."""
    return feat.feature_matrix(feature_table_dummies(spark, base_dir), missing="drop")


def random_split_75_25(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent per-row 75/25 split of the formula feature rows, seed 42."""
    rows = feature_table_formula(spark, base_dir).select(*KEYS)
    return random_split(rows, KEYS, TEST_SHARE, SEED)


def stratified_split_75_25(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact-size 75/25 split of the training matrix keeping class proportions."""
    rows = feature_matrix_filled(spark, base_dir).select(*KEYS, "label")
    return stratified_split(rows, "label", KEYS, TEST_SHARE, SEED).select(*KEYS, "split")


def stratified_split_by_loan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stratified 75/25 split whose units are loans, so co-holders stay together."""
    rows = feature_matrix_filled(spark, base_dir).select(*KEYS, "label")
    loans = rows.groupBy("loan_id").agg(F.max("label").alias("label"))
    split = stratified_split(loans, "label", ["loan_id"], TEST_SHARE, SEED)
    return rows.join(split.select("loan_id", "split"), "loan_id").select(*KEYS, "split")


_FEATURE_BASE = BORROWER_STAGES_SQL + """,
lb AS (""" + _lookback_sql(MONTHS).replace(CLEANED_CTES + ",", "WITH ", 1) + """),
f AS (SELECT bt.*, """ + ", ".join(f"lb.{c}" for c in STAT_COLUMNS) + """
      FROM bt LEFT JOIN lb ON bt.loan_id = lb.loan_id)
"""

_STATS = ", ".join(STAT_COLUMNS)

FEATURE_TABLE_DUMMIES_SQL = _FEATURE_BASE + f"""
SELECT loan_id, disp_id, card_id, {epoch('date_acct')} AS date_acct, {epoch('date_loan')} AS date_loan,
  {epoch('birth_number')} AS birth_number, CAST(amount AS DOUBLE) AS amount, CAST(duration AS DOUBLE) AS duration,
  CAST(payments AS DOUBLE) AS payments, {_STATS},
  CASE gender WHEN 'F' THEN 1 WHEN 'M' THEN 0 END AS gender,
  CASE WHEN date_card IS NOT NULL THEN 1 ELSE 0 END AS has_card,
  CASE WHEN frequency = 'issuance_after_transaction' THEN 1 ELSE 0 END AS frequency_issuance_after_transaction,
  CASE WHEN frequency = 'monthly_issuance' THEN 1 ELSE 0 END AS frequency_monthly_issuance,
  CASE WHEN frequency = 'weekly_issuance' THEN 1 ELSE 0 END AS frequency_weekly_issuance,
  CASE WHEN type_disp = 'disponent' THEN 1 ELSE 0 END AS type_disp_disponent,
  CASE WHEN type_disp = 'owner' THEN 1 ELSE 0 END AS type_disp_owner,
  CASE WHEN type_card = 'classic' THEN 1 ELSE 0 END AS type_card_classic,
  CASE WHEN type_card = 'gold' THEN 1 ELSE 0 END AS type_card_gold,
  CASE WHEN type_card = 'junior' THEN 1 ELSE 0 END AS type_card_junior,
  CASE WHEN status IN ('A', 'C') THEN 1 WHEN status IN ('B', 'D') THEN 0 END AS response
FROM f
"""

FEATURE_TABLE_FORMULA_SQL = _FEATURE_BASE + f"""
SELECT loan_id, disp_id, card_id, {epoch('date_acct')} AS date_acct_, {epoch('date_loan')} AS date_loan_,
  CAST(amount AS DOUBLE) AS amount, CAST(duration AS DOUBLE) AS duration, CAST(payments AS DOUBLE) AS payments,
  {epoch('birth_number')} AS birth_number_, {_STATS},
  CASE WHEN gender = 'F' THEN 1 ELSE 0 END AS gen,
  CASE WHEN date_card IS NOT NULL THEN 1 ELSE 0 END AS has_card,
  frequency, type_disp,
  CASE WHEN status IN ('A', 'C') THEN 1 ELSE 0 END AS response
FROM f
"""


def _matrix_sql(missing: str) -> str:
    if missing == "fill":
        cols = ", ".join(
            f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS {c}" for c in DUMMY_PREDICTORS
        )
        where = "response IS NOT NULL"
    else:
        cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in DUMMY_PREDICTORS)
        where = "response IS NOT NULL AND " + " AND ".join(
            f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in DUMMY_PREDICTORS
        )
    return f"WITH d AS ({FEATURE_TABLE_DUMMIES_SQL}) SELECT loan_id, disp_id, card_id, {cols}, CAST(response AS DOUBLE) AS label FROM d WHERE {where}"


FEATURE_MATRIX_FILLED_SQL = _matrix_sql("fill")
FEATURE_MATRIX_DROPPED_SQL = _matrix_sql("drop")

_FORMULA_NUMERIC = feat.FORMULA_NUMERIC

FORMULA_ENCODE_FEATURES_SQL = f"""
WITH ft AS ({FEATURE_TABLE_FORMULA_SQL}),
lv AS (
  SELECT 'frequency' AS col, frequency AS level, count(*) AS n FROM ft WHERE frequency IS NOT NULL GROUP BY frequency
  UNION ALL
  SELECT 'type_disp', type_disp, count(*) FROM ft WHERE type_disp IS NOT NULL GROUP BY type_disp),
rk AS (SELECT col, level, row_number() OVER (PARTITION BY col ORDER BY n DESC, level ASC) AS r,
              count(*) OVER (PARTITION BY col) AS k FROM lv),
keep AS (SELECT col, level FROM rk WHERE r < k),
nums AS (SELECT loan_id, disp_id, card_id, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _FORMULA_NUMERIC)},
                CAST(response AS DOUBLE) AS label FROM ft)
SELECT loan_id, disp_id, card_id, feature, value, label
FROM nums UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(_FORMULA_NUMERIC)}))
UNION ALL
SELECT ft.loan_id, ft.disp_id, ft.card_id, keep.col || '_' || keep.level AS feature,
       CASE WHEN (keep.col = 'frequency' AND ft.frequency = keep.level)
              OR (keep.col = 'type_disp' AND ft.type_disp = keep.level) THEN 1.0 ELSE 0.0 END AS value,
       CAST(ft.response AS DOUBLE) AS label
FROM ft CROSS JOIN keep
"""
