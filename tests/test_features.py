import pytest
from pyspark.sql import functions as F

from loanlens.operators.features import DUMMY_PREDICTORS, KEYS
from loanlens.plans import features as FT
from loanlens.plans import profiles as P
from tests.conftest import assert_same

CASES = [
    (P.table_shapes, P.TABLE_SHAPES_SQL, False),
    (P.loan_status_counts, P.LOAN_STATUS_COUNTS_SQL, True),
    (P.card_type_counts, P.CARD_TYPE_COUNTS_SQL, True),
    (P.holder_type_counts, P.HOLDER_TYPE_COUNTS_SQL, True),
    (P.class_balance, P.CLASS_BALANCE_SQL, True),
    (P.has_card_counts, P.HAS_CARD_COUNTS_SQL, True),
    (P.accounts_with_loan, P.ACCOUNTS_WITH_LOAN_SQL, False),
    (P.feature_null_audit, P.FEATURE_NULL_AUDIT_SQL, False),
    (P.feature_schema_report, P.FEATURE_SCHEMA_REPORT_SQL, True),
    (FT.feature_table_dummies, FT.FEATURE_TABLE_DUMMIES_SQL, False),
    (FT.feature_table_formula, FT.FEATURE_TABLE_FORMULA_SQL, False),
    (FT.formula_encode_features, FT.FORMULA_ENCODE_FEATURES_SQL, False),
    (FT.feature_matrix_filled, FT.FEATURE_MATRIX_FILLED_SQL, False),
    (FT.feature_matrix_dropped, FT.FEATURE_MATRIX_DROPPED_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql, ordered):
    assert_same(job(spark, base), sql, base, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, ordered):
    assert_same(job(spark, odd), sql, odd, ordered=ordered)


def test_dummy_layout_has_34_predictors():
    assert len(DUMMY_PREDICTORS) == 34


def _check_stratified(split, labels, key_cols):
    # card_id may be NULL, so the keys are matched NULL-safely.
    cond = [split[k].eqNullSafe(labels[k]) for k in key_cols]
    joined = split.join(labels, cond)
    assert joined.count() == split.count() == labels.count()
    rows = joined.groupBy("label", "split").count().collect()
    counts = {(r["label"], r["split"]): r["count"] for r in rows}
    return counts


def test_stratified_split_quotas(spark, base):
    split = FT.stratified_split_75_25(spark, base)
    labels = FT.feature_matrix_filled(spark, base).select(*KEYS, "label")
    counts = _check_stratified(split, labels, KEYS)
    n = {c: counts.get((c, "test"), 0) + counts.get((c, "train"), 0) for c in (0.0, 1.0)}
    total = n[0.0] + n[1.0]
    t = -(-total // 4)
    test = {c: counts.get((c, "test"), 0) for c in (0.0, 1.0)}
    assert sum(test.values()) == t
    for c in (0.0, 1.0):
        assert n[c] // 4 <= test[c] <= n[c] // 4 + 1


def test_stratified_split_is_repeatable_under_repartitioning(spark, base):
    a = FT.stratified_split_75_25(spark, base)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = FT.stratified_split_75_25(spark, base)
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_split_by_loan_keeps_coholders_together(spark, base):
    s = FT.stratified_split_by_loan(spark, base)
    mixed = s.groupBy("loan_id").agg(F.count_distinct("split").alias("k")).where("k > 1").count()
    assert mixed == 0
    assert s.count() == FT.feature_matrix_filled(spark, base).count()


def test_random_split_share(spark, base):
    s = FT.random_split_75_25(spark, base)
    n = s.count()
    test = s.where("split = 'test'").count()
    assert abs(test / n - 0.25) <= 4 * (0.1875 / n) ** 0.5
    assert s.select(*KEYS).distinct().count() == n
