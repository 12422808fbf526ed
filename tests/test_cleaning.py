import pytest

from loanlens.plans import cleaning as C
from tests.conftest import assert_same

CASES = [
    (C.clean_account, C.CLEAN_ACCOUNT_SQL),
    (C.clean_card, C.CLEAN_CARD_SQL),
    (C.clean_client, C.CLEAN_CLIENT_SQL),
    (C.clean_disposition, C.CLEAN_DISPOSITION_SQL),
    (C.clean_district, C.CLEAN_DISTRICT_SQL),
    (C.clean_loan, C.CLEAN_LOAN_SQL),
    (C.clean_payment_order, C.CLEAN_PAYMENT_ORDER_SQL),
    (C.clean_trans, C.CLEAN_TRANS_SQL),
    (C.clean_trans_substring_rules, C.CLEAN_TRANS_SUBSTRING_RULES_SQL),
    (C.date_parse_audit, C.DATE_PARSE_AUDIT_SQL),
    (C.decode_birth_numeric, C.DECODE_BIRTH_SQL),
    (C.decode_birth_text, C.DECODE_BIRTH_SQL),
    (C.gender_flag, C.GENDER_FLAG_SQL),
    (C.loan_labels, C.LOAN_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_same(job(spark, base), sql, base)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
