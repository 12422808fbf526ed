"""Czech code words of the banking export and their English names.

The mappings are listed in the order the cleaning rules apply them. The
spelling ``insurrance_paymt`` is part of the established output vocabulary.
``SIPO`` translates differently in payment orders and in transactions.
"""

# account.frequency: statement frequency.
FREQUENCY = {
    "POPLATEK MESICNE": "monthly_issuance",
    "POPLATEK TYDNE": "weekly_issuance",
    "POPLATEK PO OBRATU": "issuance_after_transaction",
}

# disposition.type: right of the client to the account.
DISPOSITION_TYPE = {
    "OWNER": "owner",
    "DISPONENT": "disponent",
}

# payment_order.k_symbol: purpose of a standing order.
ORDER_PURPOSE = {
    "POJISTNE": "insurrance_paymt",
    "SIPO": "household_paymt",
    "LEASING": "leasing_paymt",
    "UVER": "loan_paymt",
}

# trans.type: direction of a transaction.
TRANS_TYPE = {
    "PRIJEM": "credit",
    "VYDAJ": "withdrawal",
}

# trans.operation: how the money moved.
TRANS_OPERATION = {
    "VYBER KARTOU": "creditcard_wd",
    "VKLAD": "credit_in_cash",
    "PREVOD Z UCTU": "coll_from_bank",
    "VYBER": "cash_wd",
    "PREVOD NA UCET": "remi_to_bank",
}

# trans.k_symbol: purpose of a transaction.
TRANS_PURPOSE = {
    "POJISTNE": "insurrance_paymt",
    "SLUZBY": "paymt_for_stmt",
    "UROK": "interest_credited",
    "SANKC. UROK": "sanction_interest",
    "SIPO": "household",
    "DUCHOD": "pension",
    "UVER": "loan_paymt",
}

# district a1..a16: names of the census columns, in column order.
DISTRICT_COLUMNS = [
    "district_id",
    "district_name",
    "region",
    "noi",
    "noi_less_500",
    "noi_less_2k",
    "noi_less_10k",
    "noi_greater_10k",
    "noc",
    "ratio_of_urban_in",
    "avg_sal",
    "unemployment_rate_95",
    "unemployment_rate_96",
    "num_of_entp_1k_in",
    "nocc_95",
    "nocc_96",
]

# Loan status: A finished and repaid, B finished and unpaid, C running and
# current, D running and in debt. A and C are good loans.
GOOD_STATUS = ("A", "C")
BAD_STATUS = ("B", "D")
