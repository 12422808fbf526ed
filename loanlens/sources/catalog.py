"""Catalog tables stored under physical column names.

The warehouse keeps the banking tables under abbreviated physical names; jobs
select them renamed to the logical names the rest of the library uses. The
spellings are the warehouse's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Catalog table of each logical table, and its physical columns in logical order:
# (catalog table, [(physical column, logical column), ...]).
CATALOG_TABLES: dict[str, tuple[str, list[tuple[str, str]]]] = {
    "account": ("account", [("ac_id", "account_id"), ("dstc_id", "district_id"), ("frq", "frequency"), ("ac_opn_dt", "date")]),
    "card": ("card_cz", [("card_id", "card_id"), ("card_dspl_id", "disp_id"), ("card_tp", "type"), ("card_issu_dt", "issued")]),
    "client": ("client_cz", [("clnt_identn_nbr", "client_id"), ("dob", "birth_number"), ("dstc_id", "district_id")]),
    "disposition": ("disp_cz", [("dspn_id", "disp_id"), ("clnt_identn_nbr", "client_id"), ("ac_id", "account_id"), ("dspn_tp", "type")]),
    "loan": (
        "loan_cz",
        [
            ("loan_id", "loan_id"),
            ("ac_id", "account_id"),
            ("loan_dt", "date"),
            ("loan_amt", "amount"),
            ("loan_drtn", "duration"),
            ("mo_pymt", "payments"),
            ("loan_st", "status"),
        ],
    ),
    "payment_order": (
        "payment_order_cz",
        [
            ("ordr_id", "order_id"),
            ("ac_id", "account_id"),
            ("bnk_code_receipient", "bank_to"),
            ("ac_nbr_receipient", "account_to"),
            ("amt", "amount"),
            ("pymt_characterization", "k_symbol"),
        ],
    ),
    "trans": (
        "trans",
        [
            ("txn_id", "trans_id"),
            ("ac_id", "account_id"),
            ("txn_dt", "date"),
            ("txn_tp", "type"),
            ("mode_of_txn", "operation"),
            ("txn_amt", "amount"),
            ("txn_bal", "balance"),
            ("tranaction_characterization", "k_symbol"),
            ("partner_bnk", "bank"),
            ("partner_bnk_ac_nbr", "account"),
        ],
    ),
}


def scan_catalog(spark: SparkSession, logical_name: str, database: str | None = None) -> DataFrame:
    """Select a catalog table with its physical columns renamed to logical ones.

    ``database`` qualifies the table name; without it the session's current
    catalog and database (or a temporary view of that name) are used.
    """
    table, columns = CATALOG_TABLES[logical_name]
    name = f"{database}.{table}" if database else table
    return spark.table(name).select(*[F.col(p).alias(l) for p, l in columns])


def physical_columns(logical_name: str) -> list[str]:
    return [p for p, _ in CATALOG_TABLES[logical_name][1]]
