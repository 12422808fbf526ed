"""Jobs on the borrower table: one row per loan and account holder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import joins
from loanlens.operators.features import KEYS, ONE_HOT_LEVELS, epoch_columns, found_levels, one_hot, presence_flag
from loanlens.operators.lookback import distinct_loan_trans
from loanlens.operators.profiling import stage_counts
from loanlens.plans.cleaning import CLEANED_CTES
from loanlens.plans.sqlparts import epoch
from loanlens.plans.tables import borrowers, cleaned
from loanlens.session import materialize


def account_disposition_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account with every holder, keeping either side's unmatched rows."""
    return joins.account_holders(cleaned(spark, base_dir, "account"), cleaned(spark, base_dir, "disposition"))


def borrower_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per loan and account holder with account, client and card attributes."""
    return borrowers(spark, base_dir)


def all_holders_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account holder, with or without a loan or card, in one wide table."""
    return joins.all_holders(*(cleaned(spark, base_dir, t) for t in ("account", "disposition", "loan", "client", "card")))


def join_stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count after each join of the borrower table and after the loan filter."""
    return stage_counts(joins.join_audit(*(cleaned(spark, base_dir, t) for t in ("account", "disposition", "loan", "client", "card"))))


def trans_with_loan_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction of an account with a loan, with its age before the loan."""
    return joins.trans_with_loan_age(cleaned(spark, base_dir, "trans"), cleaned(spark, base_dir, "loan"))


def loan_trans_lookback_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (loan, transaction) pairs booked 0 to 180 days before the loan."""
    pairs = distinct_loan_trans(cleaned(spark, base_dir, "loan"), cleaned(spark, base_dir, "trans"), max_days=180)
    return pairs.select("loan_id", "trans_id", "age", "balance")


def epoch_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account, loan and birth dates of each borrower row as UTC epoch seconds."""
    return borrowers(spark, base_dir).select(*KEYS, *epoch_columns("_"))


def has_card_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 when the borrower row has a card, issued at any time."""
    return borrowers(spark, base_dir).select(*KEYS, presence_flag("date_card").alias("has_card"))


def has_card_as_of_loan(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 when the borrower row's card was issued on or before the loan date."""
    return borrowers(spark, base_dir).select(*KEYS, presence_flag("date_card", as_of="date_loan").alias("has_card"))


def one_hot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 indicators of statement frequency, holder type and card type."""
    return borrowers(spark, base_dir).select(*KEYS, *one_hot())


def one_hot_found_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 indicators of every frequency, holder type and card type that occurs."""
    rows = borrowers(spark, base_dir).select(*KEYS, *ONE_HOT_LEVELS)
    return found_levels(materialize(rows, "categories"), list(ONE_HOT_LEVELS), KEYS).withColumn("value", F.col("value").cast("int"))


ACCOUNT_DISPOSITION_FULL_JOIN_SQL = CLEANED_CTES + """
SELECT coalesce(a.account_id, d.account_id) AS account_id, a.district_id, a.frequency, a.date AS date_acct,
       d.disp_id, d.client_id, d.type AS type_disp
FROM account_c a FULL JOIN disposition_c d ON a.account_id = d.account_id
"""

# Stage tables of the borrower joins, shared by the queries below.
_STAGES = CLEANED_CTES + """,
ad AS (
  SELECT coalesce(a.account_id, d.account_id) AS account_id, a.district_id AS district_id_bank, a.frequency,
         a.date AS date_acct, d.disp_id, d.client_id, d.type AS type_disp
  FROM account_c a FULL JOIN disposition_c d ON a.account_id = d.account_id),
wl AS (
  SELECT ad.*, l.loan_id, l.date AS date_loan, l.amount, l.duration, l.payments, l.status
  FROM ad LEFT JOIN loan_c l ON ad.account_id = l.account_id),
wc AS (
  SELECT wl.account_id, wl.district_id_bank, wl.frequency, wl.date_acct, wl.disp_id,
         coalesce(wl.client_id, c.client_id) AS client_id, wl.type_disp, wl.loan_id, wl.date_loan, wl.amount,
         wl.duration, wl.payments, wl.status, c.birth_number, c.district_id AS district_id_client, c.gender
  FROM wl FULL JOIN client_c c ON wl.client_id = c.client_id),
wk AS (
  SELECT wc.account_id, wc.district_id_bank, wc.frequency, wc.date_acct, coalesce(wc.disp_id, k.disp_id) AS disp_id,
         wc.client_id, wc.type_disp, wc.loan_id, wc.date_loan, wc.amount, wc.duration, wc.payments, wc.status,
         wc.birth_number, wc.district_id_client, wc.gender, k.card_id, k.type AS type_card, k.issued AS date_card
  FROM wc FULL JOIN card_c k ON wc.disp_id = k.disp_id),
bt AS (SELECT * FROM wk WHERE loan_id IS NOT NULL)
"""

BORROWER_TABLE_SQL = _STAGES + "SELECT * FROM bt"

JOIN_STAGE_COUNTS_SQL = _STAGES + """
SELECT 'account_disposition' AS stage, count(*) AS n_rows FROM ad
UNION ALL SELECT 'with_loan', count(*) FROM wl
UNION ALL SELECT 'with_client', count(*) FROM wc
UNION ALL SELECT 'with_card', count(*) FROM wk
UNION ALL SELECT 'loan_rows', count(*) FROM bt
"""

TRANS_WITH_LOAN_AGE_SQL = CLEANED_CTES + """
SELECT l.loan_id, t.trans_id, t.account_id, l.date AS date_loan, t.date AS date_trans, t.balance,
       CAST(date_diff('day', t.date, l.date) AS INTEGER) AS age
FROM trans_c t JOIN loan_c l ON t.account_id = l.account_id
"""

LOAN_TRANS_LOOKBACK_JOIN_SQL = CLEANED_CTES + """
SELECT l.loan_id, t.trans_id, CAST(max(date_diff('day', t.date, l.date)) AS INTEGER) AS age, max(t.balance) AS balance
FROM loan_c l JOIN trans_c t ON l.account_id = t.account_id
WHERE t.date IS NOT NULL AND l.date IS NOT NULL AND date_diff('day', t.date, l.date) BETWEEN 0 AND 180
GROUP BY l.loan_id, t.trans_id
"""

EPOCH_DATES_SQL = _STAGES + f"""
SELECT loan_id, disp_id, card_id, {epoch('date_acct')} AS date_acct_, {epoch('date_loan')} AS date_loan_,
       {epoch('birth_number')} AS birth_number_
FROM bt
"""

HAS_CARD_FLAG_SQL = _STAGES + """
SELECT loan_id, disp_id, card_id, CASE WHEN date_card IS NOT NULL THEN 1 ELSE 0 END AS has_card FROM bt
"""

HAS_CARD_AS_OF_LOAN_SQL = _STAGES + """
SELECT loan_id, disp_id, card_id, CASE WHEN date_card IS NOT NULL AND date_loan IS NOT NULL AND date_card <= date_loan
       THEN 1 ELSE 0 END AS has_card FROM bt
"""

ONE_HOT_CATEGORIES_SQL = _STAGES + """
SELECT loan_id, disp_id, card_id,
  CASE WHEN frequency = 'issuance_after_transaction' THEN 1 ELSE 0 END AS frequency_issuance_after_transaction,
  CASE WHEN frequency = 'monthly_issuance' THEN 1 ELSE 0 END AS frequency_monthly_issuance,
  CASE WHEN frequency = 'weekly_issuance' THEN 1 ELSE 0 END AS frequency_weekly_issuance,
  CASE WHEN type_disp = 'disponent' THEN 1 ELSE 0 END AS type_disp_disponent,
  CASE WHEN type_disp = 'owner' THEN 1 ELSE 0 END AS type_disp_owner,
  CASE WHEN type_card = 'classic' THEN 1 ELSE 0 END AS type_card_classic,
  CASE WHEN type_card = 'gold' THEN 1 ELSE 0 END AS type_card_gold,
  CASE WHEN type_card = 'junior' THEN 1 ELSE 0 END AS type_card_junior
FROM bt
"""

BORROWER_STAGES_SQL = _STAGES

ALL_HOLDERS_JOIN_SQL = CLEANED_CTES + """,
a AS (SELECT coalesce(x.account_id, d.account_id) AS account_id, x.district_id, x.frequency, x.date, d.disp_id, d.client_id, d.type FROM account_c x FULL JOIN disposition_c d ON x.account_id = d.account_id),
b AS (SELECT a.*, l.loan_id, l.date AS date_loan, l.amount, l.duration, l.payments, l.status FROM a LEFT JOIN loan_c l ON a.account_id = l.account_id),
c AS (SELECT b.* EXCLUDE (client_id), coalesce(b.client_id, k.client_id) AS client_id, k.birth_number, k.gender, k.district_id AS district_id_client FROM b FULL JOIN client_c k ON b.client_id = k.client_id)
SELECT account_id, district_id AS district_id_bank, frequency, date AS date_acct, coalesce(c.disp_id, r.disp_id) AS disp_id, client_id, c.type AS type_disp, loan_id, date_loan,
       amount, duration, payments, status, birth_number, district_id_client, gender, card_id, r.type AS type_card, issued AS date_card
FROM c FULL JOIN card_c r ON c.disp_id = r.disp_id
"""
