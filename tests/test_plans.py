"""Physical-plan checks: one transaction scan for all windows, no Python
UDF anywhere, and filters pushed to the scans."""

import pytest

from loanlens.__main__ import jobs
from loanlens.plans import balances, borrowers

# Jobs that train models or run streams execute work when called; their
# DataFrame plans are covered by the operator tests.
EAGER = {
    "forest_scores_default",
    "forest_scores_deep",
    "forest_tree_stats",
    "feature_importance",
    "feature_importance_top20",
    "model_confusion_matrix",
    "model_roc_curve",
    "notebook_credit_model",
    "stream_trans_dedup",
    "stream_account_balance_stats",
    "stream_lookback_features",
    "stratified_split_75_25",
    "stratified_split_by_loan",
    "split_shapes",
    "forest_scores_deep_by_loan",
    "forest_cross_validation",
    "score_new_loans",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_scans_transactions_once(spark, small):
    plan = _plan(balances.lookback_balance_features(spark, small))
    assert plan.count("trans.parquet") == 1
    assert "PushedFilters: [IsNotNull(account_id)]" in plan


@pytest.mark.parametrize("name", sorted(set(jobs()) - EAGER))
def test_no_python_udf(spark, small, name):
    plan = _plan(jobs()[name](spark, small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, name


def test_borrower_joins_stay_linear(spark, small):
    plan = _plan(borrowers.borrower_table(spark, small))
    for table in ("account", "disposition", "loan", "client", "card"):
        assert plan.count(f"/{table}.parquet") == 1, table
