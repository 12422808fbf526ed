"""Loading the warehouse's tables, which may be stored as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.cleaning import clean_all
from loanlens.plans.model import FORMULA_TABLES, typed
from loanlens.session import materialize, run_folder, store
from loanlens.sources.catalog import scan_catalog
from loanlens.sources.schemas import RAW_SCHEMAS
from loanlens.sources.text import scan_csv_with_rejects

NUMBERS = {"loan": ("amount", "duration", "payments"), "payment_order": ("amount",), "trans": ("amount", "balance")}


def load_catalog(spark: SparkSession, database: str | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Give the seven catalog tables their declared types, clean them and write
    them to one new folder. Returns a profile of their numeric columns (rows,
    NULLs, smallest, largest and mean value) and the tables."""
    raw = {name: typed(scan_catalog(spark, name, database), RAW_SCHEMAS[name]) for name in FORMULA_TABLES}
    with run_folder(spark, "catalog") as folder:
        tables = {name: store(df, f"{folder}/{name}") for name, df in clean_all(raw).items()}
    profile = None
    for name, columns in NUMBERS.items():
        money = lambda c: c.cast("decimal(18,2)")
        found = [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(c).isNull()).alias("n_null"), money(F.min(c)).alias("min_value"),
                money(F.max(c)).alias("max_value"), F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double")).alias("mean_value"),
            )
            for c in columns
        ]
        rows = tables[name].agg(F.array(*found).alias("found")).select(F.inline("found"))
        profile = rows if profile is None else profile.unionByName(rows)
    return profile, tables


def load_text(spark: SparkSession, path: str, schema: str, folder: str, sep: str = ",") -> DataFrame:
    """Load delimited text files that may hold damaged records. Good rows go to the
    table ``loaded`` in ``folder`` and the text of bad ones, with their file, to
    ``rejected``. Returns both, as read."""
    rows = materialize(scan_csv_with_rejects(spark, path, schema, sep), "text-load")
    loaded = store(rows.where("rejected_line IS NULL"), f"{folder}/loaded")
    rejected = store(rows.where("rejected_line IS NOT NULL").select("rejected_line", "source_file"), f"{folder}/rejected")
    return loaded.unionByName(rejected, allowMissingColumns=True)
