"""Raw schemas of the eight banking tables, as the export delivers them.

Dates are compact ``YYMMDD`` text, codes are text (sometimes wrapped in double
quotes), money is DECIMAL(18,2) and keys are BIGINT. Declaring the schema keeps
reads free of type inference and lets Spark prune columns at the scan.
"""

from __future__ import annotations

RAW_DDL = {
    "account": "account_id BIGINT, district_id BIGINT, frequency STRING, date STRING",
    "card": "card_id BIGINT, disp_id BIGINT, type STRING, issued STRING",
    "client": "client_id BIGINT, birth_number STRING, district_id BIGINT",
    "disposition": "disp_id BIGINT, client_id BIGINT, account_id BIGINT, type STRING",
    "district": (
        "a1 BIGINT, a2 STRING, a3 STRING, a4 INT, a5 INT, a6 INT, a7 INT, a8 INT, a9 INT, "
        "a10 DOUBLE, a11 INT, a12 STRING, a13 DOUBLE, a14 INT, a15 STRING, a16 INT"
    ),
    "loan": (
        "loan_id BIGINT, account_id BIGINT, date STRING, amount DECIMAL(18,2), duration INT, "
        "payments DECIMAL(18,2), status STRING"
    ),
    "payment_order": (
        "order_id BIGINT, account_id BIGINT, bank_to STRING, account_to STRING, "
        "amount DECIMAL(18,2), k_symbol STRING"
    ),
    "trans": (
        "trans_id BIGINT, account_id BIGINT, date STRING, type STRING, operation STRING, "
        "amount DECIMAL(18,2), balance DECIMAL(18,2), k_symbol STRING, bank STRING, account STRING"
    ),
}

RAW_TABLES = tuple(RAW_DDL)

# Spark readers accept these DDL strings as schemas directly.
RAW_SCHEMAS: dict[str, str] = dict(RAW_DDL)
