"""Forests in batches: saved with their encoder, fitted once, applied in any session."""

import os
import subprocess
import sys
import tempfile

import pytest
from loanlens.sources.tables import read_tables

KEYS = ["k"]


@pytest.fixture(scope="module")
def rows(spark):
    """Loans of good and bad regions, made up for the test."""
    made = [(k, float(k % 17), ["north", "south", "west", None][k % 4], float(k % 4 < 2)) for k in range(400)]
    return spark.createDataFrame([*made, (400, None, "isle", 1.0)], "k long, x double, region string, label double")


def folder():
    return f"{tempfile.mkdtemp(prefix='forest-')}/model"


NEW_SESSION = """
import sys
from loanlens.plans import offers
from loanlens.session import build_session
from loanlens.sources.tables import read_tables
spark = build_session("local[2]", "scoring", 4, checkpoint_dir=sys.argv[3])
scores = offers.score_loans(spark, read_tables(spark, sys.argv[1]), sys.argv[2])
scores.coalesce(1).write.parquet(sys.argv[3] + "/scores")
"""


def test_loan_dates_in_a_western_time_zone(spark, small):
    from loanlens.plans.model import score_new_loans

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.loan_id: r.date_loan for r in score_new_loans(spark, small).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    from loanlens.operators.cleaning import clean_loan

    dates = {r.loan_id: r.date for r in clean_loan(read_tables(spark, small)["loan"]).collect()}
    assert got and all(dates[k] == day for k, day in got.items())
