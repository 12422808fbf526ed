"""Profiles of the inputs and of the modelling table: value counts, shapes,
missing values and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import profiling
from loanlens.operators.features import binary_label, presence_flag
from loanlens.plans.borrowers import BORROWER_STAGES_SQL
from loanlens.plans.cleaning import CLEANED_CTES
from loanlens.operators.features import KEYS
from loanlens.operators.splits import stratified_split
from loanlens.plans.features import (
    FEATURE_TABLE_DUMMIES_SQL,
    SEED,
    TEST_SHARE,
    feature_matrix_filled,
    feature_table_dummies,
    feature_table_formula,
)
from loanlens.plans.tables import borrowers, cleaned
from loanlens.sources.schemas import RAW_TABLES
from loanlens.sources.tables import read_tables


def table_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of each raw table."""
    return profiling.table_shapes(read_tables(spark, base_dir, RAW_TABLES))


def loan_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans per unquoted status, largest first."""
    return profiling.value_counts(cleaned(spark, base_dir, "loan"), "status")


def payment_order_purpose_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment orders per translated purpose, largest first."""
    return profiling.value_counts(cleaned(spark, base_dir, "payment_order"), "category_of_payment")


def card_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards per unquoted type, largest first."""
    return profiling.value_counts(cleaned(spark, base_dir, "card"), "type")


def holder_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Borrower rows per account-holder type, largest first."""
    return profiling.value_counts(borrowers(spark, base_dir), "type_disp")


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Borrower rows per label: good (1), bad (0) or unknown (NULL)."""
    rows = borrowers(spark, base_dir).select(binary_label("status").alias("response"))
    return profiling.value_counts(rows, "response")


def has_card_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Borrower rows with and without a card."""
    rows = borrowers(spark, base_dir).select(presence_flag("date_card").alias("has_card"))
    return profiling.value_counts(rows, "has_card")


def accounts_with_loan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Borrower rows, distinct loans and distinct accounts of the modelling table."""
    return borrowers(spark, base_dir).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("loan_id").alias("n_loans"),
        F.count_distinct("account_id").alias("n_accounts"),
    )


def feature_null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per feature column."""
    return profiling.null_audit(feature_table_dummies(spark, base_dir))


def feature_schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name and type of each column of the formula feature table."""
    return profiling.schema_report(spark, feature_table_formula(spark, base_dir))


def split_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of the training matrix and of its stratified train and
    test parts, from one pass over the split matrix."""
    matrix = feature_matrix_filled(spark, base_dir)
    n_cols = len(matrix.columns)
    split = stratified_split(matrix.select(*KEYS, "label"), "label", KEYS, TEST_SHARE, SEED)
    counts = split.agg(
        F.count(F.lit(1)).alias("feature_matrix"),
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    )
    return counts.unpivot([], ["feature_matrix", "train", "test"], "table_name", "n_rows").select(
        "table_name", "n_rows", F.lit(n_cols).alias("n_cols")
    )


TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, {n} AS n_cols FROM {t}"
    for t, n in [("account", 4), ("card", 4), ("client", 3), ("disposition", 4), ("district", 16), ("loan", 7), ("payment_order", 6), ("trans", 10)]
)


def _counts_sql(source: str, col: str) -> str:
    return f"SELECT {col}, count(*) AS n FROM ({source}) GROUP BY {col} ORDER BY n DESC, {col} ASC NULLS FIRST"


LOAN_STATUS_COUNTS_SQL = CLEANED_CTES + " " + _counts_sql("SELECT status FROM loan_c", "status")
PAYMENT_ORDER_PURPOSE_COUNTS_SQL = CLEANED_CTES + " " + _counts_sql("SELECT category_of_payment FROM payment_order_c", "category_of_payment")
CARD_TYPE_COUNTS_SQL = CLEANED_CTES + " " + _counts_sql("SELECT type FROM card_c", "type")
HOLDER_TYPE_COUNTS_SQL = BORROWER_STAGES_SQL + " " + _counts_sql("SELECT type_disp FROM bt", "type_disp")
CLASS_BALANCE_SQL = BORROWER_STAGES_SQL + " " + _counts_sql(
    "SELECT CASE WHEN status IN ('A', 'C') THEN 1 WHEN status IN ('B', 'D') THEN 0 END AS response FROM bt", "response"
)
HAS_CARD_COUNTS_SQL = BORROWER_STAGES_SQL + " " + _counts_sql(
    "SELECT CASE WHEN date_card IS NOT NULL THEN 1 ELSE 0 END AS has_card FROM bt", "has_card"
)
ACCOUNTS_WITH_LOAN_SQL = BORROWER_STAGES_SQL + """
SELECT count(*) AS n_rows, count(DISTINCT loan_id) AS n_loans, count(DISTINCT account_id) AS n_accounts FROM bt
"""

_DOUBLE_COLS = {"amount", "duration", "payments"} | {f"{s}{m}" for m in range(1, 7) for s in ("min", "max", "mean")}
_DUMMY_COLUMNS = [
    "loan_id", "disp_id", "card_id", "date_acct", "date_loan", "birth_number", "amount", "duration", "payments",
    *[f"{s}{m}" for m in range(1, 7) for s in ("min", "max", "mean")],
    "gender", "has_card", "frequency_issuance_after_transaction", "frequency_monthly_issuance",
    "frequency_weekly_issuance", "type_disp_disponent", "type_disp_owner", "type_card_classic", "type_card_gold",
    "type_card_junior", "response",
]

FEATURE_NULL_AUDIT_SQL = f"WITH d AS ({FEATURE_TABLE_DUMMIES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in _DOUBLE_COLS else "")
    + ") AS n_missing FROM d"
    for c in _DUMMY_COLUMNS
)

_FORMULA_TYPES = (
    [("loan_id", "bigint"), ("disp_id", "bigint"), ("card_id", "bigint"), ("date_acct_", "bigint"), ("date_loan_", "bigint"),
     ("amount", "double"), ("duration", "double"), ("payments", "double"), ("birth_number_", "bigint")]
    + [(f"{s}{m}", "double") for m in range(1, 7) for s in ("min", "max", "mean")]
    + [("gen", "int"), ("has_card", "int"), ("frequency", "string"), ("type_disp", "string"), ("response", "int")]
)

FEATURE_SCHEMA_REPORT_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{n}', '{t}')" for i, (n, t) in enumerate(_FORMULA_TYPES, start=1)
) + ") AS t(position, column_name, data_type)"
