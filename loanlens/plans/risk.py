"""Reports on what borrowers can afford, where loans go bad and where the
tables don't fit together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import SECONDS_PER_DAY, compact_digits, date_from_digits
from loanlens.functions.text import strip_quotes
from loanlens.operators.features import DUMMY_PREDICTORS, binary_label
from loanlens.operators.metrics import distribution_distance
from loanlens.plans.cleaning import CLEANED_CTES
from loanlens.plans.features import feature_table_dummies_as_of_loan
from loanlens.plans.tables import cleaned
from loanlens.session import materialize
from loanlens.sources.tables import read_table

# Referring table, its key, the reference, and the table and column referred to.
REFERENCES = [
    ("account", "account_id", "district_id", "district", "a1"),
    ("client", "client_id", "district_id", "district", "a1"),
    ("disposition", "disp_id", "account_id", "account", "account_id"),
    ("loan", "loan_id", "account_id", "account", "account_id"),
    ("payment_order", "order_id", "account_id", "account", "account_id"),
    ("trans", "trans_id", "account_id", "account", "account_id"),
    ("disposition", "disp_id", "client_id", "client", "client_id"),
    ("card", "card_id", "disp_id", "disposition", "disp_id"),
]


def account_monthly_cashflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money in and out and closing balance of every account in every month.

    Copies of a transaction count once. Amounts of unknown types count in
    neither sum; the closing balance is that of the month's last transaction."""
    raw = read_table(spark, base_dir, "trans").where(F.col("account_id").isNotNull()).dropDuplicates(["trans_id"])
    rows = raw.select("trans_id", "account_id", compact_digits("date").alias("digits"), F.trim(strip_quotes("type")).alias("type"), "amount", "balance")
    rows = rows.withColumn("date", date_from_digits(F.col("digits"))).where(F.col("date").isNotNull())
    total = lambda *types: F.coalesce(F.sum(F.when(F.col("type").isin(*types), F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
    return rows.groupBy("account_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_trans"),
        total("PRIJEM").alias("credited"),
        total("VYDAJ", "VYBER").alias("withdrawn"),
        F.max_by("balance", F.struct("date", "trans_id")).alias("closing_balance"),
    )


def broken_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that point at a missing account, client, disposition or district."""
    found = []
    for table, key, column, other, other_column in REFERENCES:
        rows = read_table(spark, base_dir, table).where(F.col(column).isNotNull())
        known = read_table(spark, base_dir, other).select(F.col(other_column).alias(column))
        broken = rows.join(known, column, "left_anti").select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(key).alias("row_id"), F.col(column).alias("missing_id"))
        found.append(broken.dropDuplicates(["row_id"]) if table == "trans" else broken)
    every = found[0]
    for broken in found[1:]:
        every = every.unionByName(broken)
    return every


def district_loan_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans, share of bad ones and lent amount per branch district.

    Loans whose account or district is unknown share one row without a district."""
    districts = cleaned(spark, base_dir, "district").select("district_id", "district_name", "region", "avg_sal", "unemployment_rate_96")
    accounts = cleaned(spark, base_dir, "account").select("account_id", "district_id")
    loans = cleaned(spark, base_dir, "loan").select("account_id", "amount", binary_label("status").alias("response"))
    placed = loans.join(accounts, "account_id", "left").join(districts.select("district_id", F.col("district_id").alias("place")), "district_id", "left")
    sums = placed.groupBy("place").agg(F.count(F.lit(1)).alias("n_loans"), F.count_if(F.col("response") == 1).alias("n_good"), F.count_if(F.col("response") == 0).alias("n_bad"), F.sum("amount").alias("total_amount"))
    joined = districts.join(sums, F.col("district_id") == F.col("place"), "full")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_loans", "n_good", "n_bad")]
    share = F.try_divide(F.col("n_bad").cast("double"), (F.col("n_good") + F.col("n_bad")).cast("double"))
    return joined.select(*districts.columns, *counts, share.alias("bad_share"), F.coalesce("total_amount", F.lit(0)).cast("decimal(28,2)").alias("total_amount"))


def overdraft_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stretch of time in which an account stayed overdrawn.

    A day closes with the balance of its last transaction, which holds until the
    account's next day with transactions; a spell that still goes on has no end."""
    trans = cleaned(spark, base_dir, "trans").select("trans_id", "account_id", F.col("date").alias("day"), "balance").where("account_id is not null and balance is not null")
    # Days come first, so that a busy account's transactions spread over tasks.
    days = trans.repartition("account_id", "day").groupBy("account_id", "day").agg(F.max_by("balance", "trans_id").alias("closing")).where("day is not null")
    by_day = Window.partitionBy("account_id").orderBy("day")
    below = F.col("closing") < 0
    marked = days.select("*", F.lead("day").over(by_day).alias("next_day"), (below & ~F.coalesce(F.lag(below).over(by_day), F.lit(False))).cast("int").alias("begins"))
    spells = marked.select("*", F.sum("begins").over(by_day).alias("spell")).where(below).groupBy("account_id", "spell")
    found = spells.agg(F.min("day").alias("start_date"), F.max_by("next_day", "day").alias("end_date"), F.min("closing").alias("lowest_balance"))
    return found.select("account_id", "start_date", "end_date", F.datediff("end_date", "start_date").alias("n_days"), "lowest_balance")


def predictor_drift(spark: SparkSession, base_dir: str, since: str = "1998-01-01") -> DataFrame:
    """How far each predictor's values for loans granted since a date differ from
    those of earlier loans: the shares without a value, and the largest distance
    between the two cumulative distributions."""
    table = feature_table_dummies_as_of_loan(spark, base_dir).where("date_loan is not null")
    new = F.col("date_loan") >= F.unix_date(F.lit(since).cast("date")).cast("long") * SECONDS_PER_DAY
    rows = table.select(new.cast("int").alias("new"), *[F.col(c).cast("double").alias(c) for c in DUMMY_PREDICTORS])
    counts = rows.unpivot(["new"], DUMMY_PREDICTORS, "feature", "value").groupBy("feature", "value").agg(F.count_if(F.col("new") == 0).alias("old"), F.sum("new").alias("new"))
    return distribution_distance(materialize(counts, "value-counts"))


OVERDRAFT_SPELLS_SQL = CLEANED_CTES + """,
d AS (SELECT account_id, date, max_by(balance, trans_id) AS closing FROM trans_c WHERE account_id IS NOT NULL AND balance IS NOT NULL AND date IS NOT NULL GROUP BY account_id, date),
m AS (SELECT *, lead(date) OVER w AS next_day, count(*) FILTER (WHERE closing >= 0) OVER (w ROWS UNBOUNDED PRECEDING) AS spell FROM d WINDOW w AS (PARTITION BY account_id ORDER BY date))
SELECT account_id, min(date) AS start_date, CASE WHEN bool_and(next_day IS NOT NULL) THEN max(next_day) END AS end_date,
       CASE WHEN bool_and(next_day IS NOT NULL) THEN CAST(max(next_day) - min(date) AS INTEGER) END AS n_days, min(closing) AS lowest_balance
FROM m WHERE closing < 0 GROUP BY account_id, spell
"""

PREDICTOR_DRIFT_SQL = f"""
WITH r AS (SELECT date_loan >= epoch(DATE '1998-01-01') AS new, * EXCLUDE (loan_id, disp_id, card_id, response) FROM features WHERE date_loan IS NOT NULL),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, new, CAST({c} AS DOUBLE) AS value FROM r" for c in DUMMY_PREDICTORS)}),
c AS (SELECT feature, value, count(*) FILTER (WHERE new) OVER w AS n, count(*) FILTER (WHERE NOT new) OVER w AS o,
      count(*) FILTER (WHERE new) OVER (PARTITION BY feature) AS all_n, count(*) FILTER (WHERE NOT new) OVER (PARTITION BY feature) AS all_o
      FROM v WHERE value IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY value)),
m AS (SELECT feature, avg((value IS NULL)::INT) FILTER (WHERE NOT new) AS missing_old, avg((value IS NULL)::INT) FILTER (WHERE new) AS missing_new FROM v GROUP BY feature)
SELECT m.*, (SELECT max(abs(n / nullif(all_n, 0) - o / nullif(all_o, 0))) FROM c WHERE c.feature = m.feature) AS drift FROM m
"""
