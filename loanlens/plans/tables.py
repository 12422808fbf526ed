"""Cleaned tables and the borrower table, shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import cleaning, joins
from loanlens.sources.tables import read_table


def cleaned(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return cleaning.CLEANERS[name](read_table(spark, base_dir, name))


def borrowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per loan and account holder from the cleaned tables."""
    t = {n: cleaned(spark, base_dir, n) for n in ("account", "disposition", "loan", "client", "card")}
    return joins.borrower_table(t["account"], t["disposition"], t["loan"], t["client"], t["card"])
