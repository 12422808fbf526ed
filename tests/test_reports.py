"""Reports on overdrafts, holders and drift against their SQL, and profiles of deliveries."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from loanlens.operators.joins import outer_join
from loanlens.plans import borrowers, risk
from loanlens.plans.features import feature_table_dummies_as_of_loan
from loanlens.streaming import transactions as st
from tests.conftest import assert_same, duck, normalize


@pytest.mark.parametrize("folder", ["odd", "base"])
def test_overdrafts_and_holders(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(risk.overdraft_spells(spark, tables), risk.OVERDRAFT_SPELLS_SQL, tables)
    assert_same(borrowers.all_holders_join(spark, tables), borrowers.ALL_HOLDERS_JOIN_SQL, tables)


def test_drift_of_predictors(spark, base):
    con = duck(base)
    features = feature_table_dummies_as_of_loan(spark, base).toArrow()
    con.register("features", features)
    got = risk.predictor_drift(spark, base).collect()
    assert normalize(map(tuple, got)) == normalize(con.execute(risk.PREDICTOR_DRIFT_SQL).fetchall())


def test_clashing_names_get_suffixes(spark):
    a, b = spark.createDataFrame([(1, 2, 3)], "k int, x int, y int"), spark.createDataFrame([(1, 4, 5)], "k int, x int, z int")
    assert outer_join(a, b, "k", suffixes=("_a", "_b")).first().asDict() == {"k": 1, "x_a": 2, "y": 3, "x_b": 4, "z": 5}
    with pytest.raises(ValueError):
        outer_join(a, b, "k")
    with pytest.raises(ValueError):
        outer_join(a, b.withColumnRenamed("z", "x_a"), "k", suffixes=("_a", "_b"))


def test_each_delivery_is_counted_once(spark, odd):
    run = tempfile.mkdtemp(prefix="profile-")
    table, seen = pq.read_table(os.path.join(odd, "trans.parquet")), []
    os.makedirs(f"{run}/in")
    assert st.read_profile(spark, f"{run}/counts").where("n <> 0").isEmpty()
    for k, part in enumerate((table.slice(0, 100), table.slice(100, 50), table.slice(150))):
        pq.write_table(part, f"{run}/in/part-{k}.parquet")
        for _ in range(2):  # a run without a new delivery changes nothing
            st.profile_stream(spark, f"{run}/in", f"{run}/counts", f"{run}/progress")
            seen.append({(r.column_name, r.value): r.n for r in st.read_profile(spark, f"{run}/counts").collect()})
    assert seen[0] == seen[1] != seen[2] == seen[3] != seen[4] == seen[5]
    values = table["type"].to_pylist()
    assert {v: n for (c, v), n in seen[5].items() if c == "type" and n} == {v: values.count(v) for v in set(values)}
    assert seen[5]["balance", None] == table["balance"].null_count and ("balance", "0.00") not in seen[5]
