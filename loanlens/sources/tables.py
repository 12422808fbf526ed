"""Parquet readers for a folder holding one ``<table>.parquet`` per raw table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table under its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}
