import pytest

from loanlens.plans import balances as B
from loanlens.plans import borrowers as J
from tests.conftest import assert_same

CASES = [
    (J.account_disposition_full_join, J.ACCOUNT_DISPOSITION_FULL_JOIN_SQL),
    (J.borrower_table, J.BORROWER_TABLE_SQL),
    (J.join_stage_counts, J.JOIN_STAGE_COUNTS_SQL),
    (J.trans_with_loan_age, J.TRANS_WITH_LOAN_AGE_SQL),
    (J.loan_trans_lookback_join, J.LOAN_TRANS_LOOKBACK_JOIN_SQL),
    (J.epoch_dates, J.EPOCH_DATES_SQL),
    (J.has_card_flag, J.HAS_CARD_FLAG_SQL),
    (J.has_card_as_of_loan, J.HAS_CARD_AS_OF_LOAN_SQL),
    (J.one_hot_categories, J.ONE_HOT_CATEGORIES_SQL),
    (B.account_balance_stats, B.ACCOUNT_BALANCE_STATS_SQL),
    (B.lookback_balance_stats_3m, B.LOOKBACK_BALANCE_STATS_3M_SQL),
    (B.lookback_balance_features, B.LOOKBACK_BALANCE_FEATURES_SQL),
    (B.lookback_trans_counts, B.LOOKBACK_TRANS_COUNTS_SQL),
    (B.borrower_balance_features, B.BORROWER_BALANCE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_same(job(spark, base), sql, base)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
