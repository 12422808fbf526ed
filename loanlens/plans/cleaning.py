"""Cleaning jobs: one typed, translated table per raw table, plus the date
validation audit and the birth-number decoders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.birth import decode_birth_numeric as _numeric
from loanlens.functions.birth import decode_birth_text as _text
from loanlens.functions.codes import (
    DISPOSITION_TYPE,
    DISTRICT_COLUMNS,
    FREQUENCY,
    ORDER_PURPOSE,
    TRANS_OPERATION,
    TRANS_PURPOSE,
    TRANS_TYPE,
)
from loanlens.functions.dates import parse_compact_date
from loanlens.operators import cleaning
from loanlens.operators.features import binary_flag, binary_label
from loanlens.plans.sqlparts import birth_parts, compact_date, recode, replace_chain, unquote
from loanlens.plans.tables import cleaned
from loanlens.sources.tables import read_table


def clean_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts: opening date parsed, statement frequency translated."""
    return cleaned(spark, base_dir, "account")


def clean_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards: type unquoted, issue date parsed."""
    return cleaned(spark, base_dir, "card")


def clean_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients: birth number decoded into birth date and gender."""
    return cleaned(spark, base_dir, "client")


def clean_disposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dispositions: holder type translated."""
    return cleaned(spark, base_dir, "disposition")


def clean_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """District census table with named, numeric columns."""
    return cleaned(spark, base_dir, "district")


def clean_loan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans: grant date parsed, status unquoted."""
    return cleaned(spark, base_dir, "loan")


def clean_payment_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment orders: unquoted, purpose translated into category_of_payment."""
    return cleaned(spark, base_dir, "payment_order")


def clean_trans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions: date parsed, codes translated by whole value."""
    return cleaned(spark, base_dir, "trans")


def clean_trans_substring_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions translated by the ordered substring rules."""
    return cleaning.clean_trans_substring_rules(read_table(spark, base_dir, "trans"))


def date_parse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per compact date column: rows, NULL inputs and inputs that fail to parse.
    One scan and one aggregation per table."""
    cols = [
        ("account", "date", parse_compact_date),
        ("card", "issued", parse_compact_date),
        ("client", "birth_number", lambda c: _text(c)[0]),
        ("loan", "date", parse_compact_date),
        ("trans", "date", parse_compact_date),
    ]
    parts = []
    for table, col, parse in cols:
        raw = read_table(spark, base_dir, table)
        parts.append(
            raw.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col(col).isNull()).alias("n_null"),
                F.count_if(F.col(col).isNotNull() & parse(col).isNull()).alias("n_invalid"),
            ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "n_rows", "n_null", "n_invalid")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def decode_birth_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Birth date and gender decoded arithmetically from the birth number."""
    d, g = _numeric("birth_number")
    return read_table(spark, base_dir, "client").select("client_id", d.alias("birth_date"), g.alias("gender"))


def decode_birth_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Birth date and gender decoded from the characters of the birth number."""
    d, g = _text("birth_number")
    return read_table(spark, base_dir, "client").select("client_id", d.alias("birth_date"), g.alias("gender"))


def gender_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client: decoded gender and its 1 (F) / 0 (M) flag."""
    c = cleaned(spark, base_dir, "client")
    return c.select("client_id", "gender", binary_flag("gender", "F", "M").alias("gen"))


def loan_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loan: unquoted status and the good (1) / bad (0) label."""
    lo = cleaned(spark, base_dir, "loan")
    return lo.select("loan_id", "status", binary_label("status").alias("response"))


_BIRTH_DATE, _GENDER = birth_parts("birth_number")

CLEAN_ACCOUNT_SQL = f"""
SELECT account_id, district_id, {recode(unquote('frequency'), FREQUENCY)} AS frequency, {compact_date('date')} AS date
FROM account
"""

CLEAN_CARD_SQL = f"""
SELECT card_id, disp_id, {unquote('type')} AS type, {compact_date('issued')} AS issued FROM card
"""

CLEAN_CLIENT_SQL = f"""
SELECT client_id, {_BIRTH_DATE} AS birth_number, {_GENDER} AS gender, district_id FROM client
"""

CLEAN_DISPOSITION_SQL = f"""
SELECT disp_id, client_id, account_id, {recode(unquote('type'), DISPOSITION_TYPE)} AS type FROM disposition
"""

CLEAN_DISTRICT_SQL = "SELECT " + ", ".join(
    (f"TRY_CAST(a{i} AS DOUBLE)" if i == 12 else f"TRY_CAST(a{i} AS INTEGER)" if i == 15 else f"a{i}") + f" AS {name}"
    for i, name in enumerate(DISTRICT_COLUMNS, start=1)
) + " FROM district"

CLEAN_LOAN_SQL = f"""
SELECT loan_id, account_id, {compact_date('date')} AS date, amount, duration, payments, {unquote('status')} AS status FROM loan
"""

CLEAN_PAYMENT_ORDER_SQL = f"""
SELECT order_id, account_id, {unquote('bank_to')} AS bank_to, {unquote('account_to')} AS account_to, amount,
       {recode(unquote('k_symbol'), ORDER_PURPOSE)} AS category_of_payment
FROM payment_order
"""

CLEAN_TRANS_SQL = f"""
SELECT trans_id, account_id, {compact_date('date')} AS date,
       {recode(unquote('type'), TRANS_TYPE)} AS type,
       {recode(unquote('operation'), TRANS_OPERATION)} AS operation,
       amount, balance,
       {recode(unquote('k_symbol'), TRANS_PURPOSE)} AS category_of_payment,
       bank, account
FROM trans
"""

CLEAN_TRANS_SUBSTRING_RULES_SQL = f"""
SELECT trans_id, account_id, {compact_date('date')} AS date,
       {replace_chain(unquote('type'), TRANS_TYPE)} AS type,
       {replace_chain(unquote('operation'), TRANS_OPERATION)} AS operation,
       amount, balance,
       {replace_chain(unquote('k_symbol'), TRANS_PURPOSE)} AS category_of_payment,
       bank, account
FROM trans
"""

DATE_PARSE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {p} IS NULL) AS n_invalid FROM {t}"
    for t, c, p in [
        ("account", "date", compact_date("date")),
        ("card", "issued", compact_date("issued")),
        ("client", "birth_number", _BIRTH_DATE),
        ("loan", "date", compact_date("date")),
        ("trans", "date", compact_date("date")),
    ]
)

DECODE_BIRTH_SQL = f"SELECT client_id, {_BIRTH_DATE} AS birth_date, {_GENDER} AS gender FROM client"

GENDER_FLAG_SQL = f"""
SELECT client_id, {_GENDER} AS gender, CASE {_GENDER} WHEN 'F' THEN 1 WHEN 'M' THEN 0 END AS gen FROM client
"""

LOAN_LABELS_SQL = f"""
SELECT loan_id, {unquote('status')} AS status,
       CASE WHEN {unquote('status')} IN ('A', 'C') THEN 1 WHEN {unquote('status')} IN ('B', 'D') THEN 0 END AS response
FROM loan
"""


# The cleaned tables as common table expressions, for check queries that
# start from cleaned data.
CLEANED_CTES = (
    "WITH account_c AS (" + CLEAN_ACCOUNT_SQL + "), "
    "card_c AS (" + CLEAN_CARD_SQL + "), "
    "client_c AS (" + CLEAN_CLIENT_SQL + "), "
    "disposition_c AS (" + CLEAN_DISPOSITION_SQL + "), "
    "loan_c AS (" + CLEAN_LOAN_SQL + "), "
    "payment_order_c AS (" + CLEAN_PAYMENT_ORDER_SQL + "), "
    "trans_c AS (" + CLEAN_TRANS_SQL + ")"
)
