"""Forest presets, scores and summaries on rows with a planted signal."""

import random
import threading

import pytest
from pyspark.sql import functions as F

KEYS = ["k"]
PREDICTORS = ["x", "noise"]


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(3)
    rows = []
    for k in range(600):
        x = rnd.random()
        label = 1.0 if x + rnd.gauss(0, 0.15) > 0.5 else 0.0
        rows.append((k, x, rnd.random(), label))
    return spark.createDataFrame(rows, "k bigint, x double, noise double, label double")


def test_dummy_job_without_leaks(spark, small):
    from loanlens.plans.model import run_dummy_job
    from loanlens.sources.tables import read_tables

    r = run_dummy_job(spark, read_tables(spark, small), split_by_loan=True, card_as_of_loan=True)
    mixed = r.scores.groupBy("loan_id").agg(F.count_distinct("split").alias("k")).where("k > 1").count()
    assert mixed == 0
    assert {row.metric for row in r.report.collect()} == {"recall", "precision", "roc"}
