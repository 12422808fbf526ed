"""Table cleaners: each turns one raw table into its typed, translated form.

A cleaner is two projections in the scan's code-generated stage. The first
removes quotes and cuts the date digits; the second translates codes and
builds dates from those columns. Spark keeps the two apart because the
intermediate values are used several times, so each is computed once per row
instead of once per branch of a translation. Columns a later step does not
use are pruned at the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.birth import decode_birth_text
from loanlens.functions.codes import (
    DISPOSITION_TYPE,
    DISTRICT_COLUMNS,
    FREQUENCY,
    ORDER_PURPOSE,
    TRANS_OPERATION,
    TRANS_PURPOSE,
    TRANS_TYPE,
)
from loanlens.functions.dates import compact_digits, date_from_digits
from loanlens.functions.text import recode_exact, replace_in_order, strip_quotes


def clean_account(raw: DataFrame) -> DataFrame:
    """Accounts with the opening date parsed and the statement frequency translated."""
    stage = raw.select("account_id", "district_id", strip_quotes("frequency").alias("frequency"), compact_digits("date").alias("_d"))
    return stage.select(
        "account_id",
        "district_id",
        recode_exact("frequency", FREQUENCY).alias("frequency"),
        date_from_digits(F.col("_d")).alias("date"),
    )


def clean_card(raw: DataFrame) -> DataFrame:
    """Cards with the type unquoted and the time-suffixed issue date parsed."""
    stage = raw.select("card_id", "disp_id", strip_quotes("type").alias("type"), compact_digits("issued").alias("_d"))
    return stage.select("card_id", "disp_id", "type", date_from_digits(F.col("_d")).alias("issued"))


def clean_client(raw: DataFrame) -> DataFrame:
    """Clients with the birth number replaced by the birth date, plus gender."""
    birth, gender = decode_birth_text("birth_number")
    return raw.select(
        "client_id",
        birth.alias("birth_number"),
        gender.alias("gender"),
        "district_id",
    )


def clean_disposition(raw: DataFrame) -> DataFrame:
    """Dispositions with the holder type translated to owner or disponent."""
    stage = raw.select("disp_id", "client_id", "account_id", strip_quotes("type").alias("type"))
    return stage.select("disp_id", "client_id", "account_id", recode_exact("type", DISPOSITION_TYPE).alias("type"))


# Plain decimal numbers; a cast alone also takes 12d, NaN and Infinity.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def clean_district(raw: DataFrame) -> DataFrame:
    """District census table with named columns; the 1995 unemployment rate and
    crime count become numbers, with '?' or other non-numbers as NULL."""
    src = [f"a{i}" for i in range(1, 17)]
    cols = []
    for raw_name, name in zip(src, DISTRICT_COLUMNS, strict=True):
        c = F.col(raw_name)
        if raw_name in ("a12", "a15"):
            c = F.when(c.rlike(_NUMBER), c.try_cast("double" if raw_name == "a12" else "int"))
        cols.append(c.alias(name))
    return raw.select(*cols)


def clean_loan(raw: DataFrame) -> DataFrame:
    """Loans with the grant date parsed and the status unquoted."""
    stage = raw.select(
        "loan_id", "account_id", compact_digits("date").alias("_d"), "amount", "duration", "payments", strip_quotes("status").alias("status")
    )
    return stage.select(
        "loan_id", "account_id", date_from_digits(F.col("_d")).alias("date"), "amount", "duration", "payments", "status"
    )


def clean_payment_order(raw: DataFrame) -> DataFrame:
    """Payment orders unquoted; the purpose translated and named category_of_payment."""
    stage = raw.select(
        "order_id",
        "account_id",
        strip_quotes("bank_to").alias("bank_to"),
        strip_quotes("account_to").alias("account_to"),
        "amount",
        strip_quotes("k_symbol").alias("k_symbol"),
    )
    return stage.select(
        "order_id", "account_id", "bank_to", "account_to", "amount", recode_exact("k_symbol", ORDER_PURPOSE).alias("category_of_payment")
    )


def _trans_stage(raw: DataFrame) -> DataFrame:
    return raw.select(
        "trans_id",
        "account_id",
        compact_digits("date").alias("_d"),
        strip_quotes("type").alias("type"),
        strip_quotes("operation").alias("operation"),
        "amount",
        "balance",
        strip_quotes("k_symbol").alias("k_symbol"),
        "bank",
        "account",
    )


def clean_trans(raw: DataFrame) -> DataFrame:
    """Transactions with the booking date parsed and codes translated by whole value.

    Repeated rows are kept; deduplication belongs to the aggregations that
    need it.
    """
    return _trans_stage(raw).select(
        "trans_id",
        "account_id",
        date_from_digits(F.col("_d")).alias("date"),
        recode_exact("type", TRANS_TYPE).alias("type"),
        recode_exact("operation", TRANS_OPERATION).alias("operation"),
        "amount",
        "balance",
        recode_exact("k_symbol", TRANS_PURPOSE).alias("category_of_payment"),
        "bank",
        "account",
    )


def clean_trans_substring_rules(raw: DataFrame) -> DataFrame:
    """Transactions translated by ordered substring replacement instead of whole
    values, the older cleaning rule set. Because ``UROK`` is replaced before
    ``SANKC. UROK`` is tried, penalty interest becomes ``SANKC. interest_credited``,
    and ``VYBER`` inside ``VYBER KARTOU`` is never reached because the longer
    code is replaced first."""
    return _trans_stage(raw).select(
        "trans_id",
        "account_id",
        date_from_digits(F.col("_d")).alias("date"),
        replace_in_order("type", TRANS_TYPE.items()).alias("type"),
        replace_in_order("operation", TRANS_OPERATION.items()).alias("operation"),
        "amount",
        "balance",
        replace_in_order("k_symbol", TRANS_PURPOSE.items()).alias("category_of_payment"),
        "bank",
        "account",
    )


CLEANERS = {
    "account": clean_account,
    "card": clean_card,
    "client": clean_client,
    "disposition": clean_disposition,
    "district": clean_district,
    "loan": clean_loan,
    "payment_order": clean_payment_order,
    "trans": clean_trans,
}


def clean_all(raw_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean every table present in ``raw_tables``."""
    return {name: CLEANERS[name](df) for name, df in raw_tables.items() if name in CLEANERS}
