"""Delimited text files with a header, read under a declared schema.

Transactions arrive separated by ';', the other tables by ','. Writing and
reading use the same quoting rules so that NULL, empty text, blanks and double
quotes inside values survive a round trip: a NULL field is left empty, an empty
string is written as ``""`` and a quote inside a value is doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The reader compares every field with ``nullValue``. The default (empty
# text) would turn a quoted empty value into NULL, so reading uses a marker
# that cannot occur in data: an unquoted empty field, which is how NULL is
# written, comes back as that marker and hence NULL, and a quoted empty field
# stays empty text.
_NULL_MARKER = "\u0000null\u0000"


def scan_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", line_breaks: bool = True) -> DataFrame:
    """Read headed delimited text under ``schema`` without type inference.

    Leading and trailing blanks are kept. Headers must name the columns in
    the order of the schema; a file with others is an error, and so is a record
    that does not fit. Quoted values may hold line breaks, for which each file is
    read by one task; ``line_breaks=False`` lets several tasks share a file
    without such values.
    """
    return _reader(spark, schema, sep, line_breaks).option("mode", "FAILFAST").csv(path)


def scan_csv_with_rejects(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", line_breaks: bool = True) -> DataFrame:
    """Like :func:`scan_csv`, but records that do not fit the schema stop nothing:
    their columns are NULL and ``rejected_line`` has their text. ``source_file``
    names the file of each record."""
    columns = spark.createDataFrame([], schema).schema
    damaged = StructType([*columns.fields, StructField("rejected_line", StringType())])
    rows = _reader(spark, damaged, sep, line_breaks).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "rejected_line").csv(path)
    good = F.col("rejected_line").isNull()
    return rows.select(*[F.when(good, F.col(c)).alias(c) for c in columns.names], "rejected_line", F.col("_metadata.file_path").alias("source_file"))


def _reader(spark: SparkSession, schema: StructType | str, sep: str, line_breaks: bool) -> DataFrameReader:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", line_breaks)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
    )


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write headed delimited text that :func:`scan_csv` reads back unchanged."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
