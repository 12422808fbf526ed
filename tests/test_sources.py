"""Readers: declared-schema parquet, delimited text and catalog tables."""

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from loanlens.sources.catalog import CATALOG_TABLES, scan_catalog
from loanlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from loanlens.sources.tables import read_table
from loanlens.sources.text import scan_csv, scan_csv_with_rejects, write_csv


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_declared_schemas_read_every_table(spark, base):
    widths = {"account": 4, "card": 4, "client": 3, "disposition": 4, "district": 16, "loan": 7, "payment_order": 6, "trans": 10}
    for name in RAW_TABLES:
        df = read_table(spark, base, name)
        assert df.count() > 0
        assert len(df.columns) == widths[name]


def test_text_round_trip_keeps_every_value(spark, odd):
    trans = read_table(spark, odd, "trans")
    # Invented awkward values: quotes, separators, blanks, empty text, NULL, Unicode.
    extra = spark.createDataFrame(
        [
            (1, 2, '"930705"', "VYDAJ ", 'a "quoted" op', Decimal("1.50"), Decimal("-2.25"), "", " ", "Příjem;x"),
            (3, None, None, "PRIJEM", None, None, None, None, "", "\\"),
        ],
        RAW_SCHEMAS["trans"],
    )
    df = trans.unionByName(extra)
    path = tempfile.mkdtemp(prefix="csv-") + "/trans"
    write_csv(df, path, sep=";")
    back = scan_csv(spark, path, RAW_SCHEMAS["trans"], sep=";")
    assert back.schema == df.schema
    assert _rows(back) == _rows(df)


def test_catalog_names_map_to_logical_names(spark, base):
    table, cols = CATALOG_TABLES["trans"]
    trans = read_table(spark, base, "trans")
    trans.select(*[F.col(lg).alias(ph) for ph, lg in cols]).createOrReplaceTempView(table)
    got = scan_catalog(spark, "trans")
    assert got.columns == trans.columns
    assert _rows(got) == _rows(trans)


def test_damaged_records_stop_nothing(spark):
    """The records are made up; two do not fit the types, two have the wrong number of fields."""
    folder = tempfile.mkdtemp(prefix="damaged-")
    good = ['1;"a;b";1.50', '2;"two\nlines ""quoted""";', '3;"";2.00', "4; blank ;-1.00"]
    lines = ["k;name;amount", good[0], "5;cut", good[1], "x;no number;1.00", good[2], "6;too;1.00;many", good[3], "7;text;12x"]
    with open(f"{folder}/part.csv", "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    got = scan_csv_with_rejects(spark, folder, "k long, name string, amount decimal(18,2)", sep=";").collect()
    assert [(r.k, r.name) for r in got if r.rejected_line is None] == [(1, "a;b"), (2, 'two\nlines "quoted"'), (3, ""), (4, " blank ")]
    bad = [r for r in got if r.rejected_line is not None]
    assert [r.rejected_line for r in bad] == ["5;cut", "x;no number;1.00", "6;too;1.00;many", "7;text;12x"]
    assert all(r[:3] == (None, None, None) and r.source_file.endswith("part.csv") for r in bad)
