"""Joins that assemble the borrower table and pair loans with transactions.

Outer joins keep rows whose join key is NULL from piling into one task: such
rows can never match, but an ordinary hash join sends them all to the reducer
of the NULL key. Here each side's key becomes a (flag, value) pair: 0 and the
key when present; 1 (left) or 2 (right) and a hash of the row when NULL. The
flags keep NULL rows from ever matching, and the hash spreads them over all
tasks. The plan stays one join per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import days_between
from loanlens.session import materialize


def _flagged(df: DataFrame, key: str, side: int, alias: str) -> DataFrame:
    k = F.col(key)
    key_type = df.schema[key].dataType
    spread = F.xxhash64(F.lit(side), *[F.col(c) for c in df.columns if c != key]).cast(key_type)
    # coalesce with a literal makes the join value provably non-NULL, so the
    # optimizer adds no is-not-NULL filter that would evaluate the hash.
    value = F.coalesce(k, spread, F.lit(0).cast(key_type))
    return df.select(
        "*",
        F.when(k.isNull(), F.lit(side)).otherwise(F.lit(0)).alias(f"_{alias}_f"),
        value.alias(f"_{alias}_v"),
    ).alias(alias)


def outer_join(left: DataFrame, right: DataFrame, key: str, how: str = "full", suffixes: tuple[str, str] | None = None) -> DataFrame:
    """Equi-join on one column with SQL NULL semantics (NULL keys never match).

    ``how`` is ``full`` or ``left``. The key column appears once and is taken
    from whichever side has it. Output columns: the key, then the left side's
    other columns, then the right side's. Other names that both sides have get
    the suffix of their side; without ``suffixes`` they are an error.
    """
    if how not in ("full", "left"):
        raise ValueError(f"unsupported join type: {how}")
    clashing = [c for c in left.columns if c in right.columns and c != key]
    if clashing and suffixes is None:
        raise ValueError(f"columns on both sides of the join: {', '.join(clashing)}")
    if clashing:
        left, right = (df.withColumnsRenamed({c: c + suffix for c in clashing}) for df, suffix in zip((left, right), suffixes, strict=True))
        if len({*left.columns, *right.columns}) < len(left.columns) + len(right.columns) - 1:
            raise ValueError(f"suffixes {suffixes} do not tell the columns of the sides apart")
    if how == "left":
        # Right rows without a key can neither match nor appear in the result.
        right = right.where(F.col(key).isNotNull())
    lf, rf = _flagged(left, key, 1, "l"), _flagged(right, key, 2, "r")
    cond = (F.col("l._l_f") == F.col("r._r_f")) & (F.col("l._l_v") == F.col("r._r_v"))
    joined = lf.join(rf, cond, how)
    out_key = F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")) if how == "full" else F.col(f"l.{key}")
    return joined.select(
        out_key.alias(key),
        *[F.col(f"l.{c}") for c in left.columns if c != key],
        *[F.col(f"r.{c}") for c in right.columns if c != key],
    )


def account_holders(account: DataFrame, disposition: DataFrame) -> DataFrame:
    """Cleaned account full outer join cleaned disposition on account_id."""
    acct = account.withColumnsRenamed({"date": "date_acct"})
    disp = disposition.withColumnsRenamed({"type": "type_disp"})
    return outer_join(acct, disp, "account_id", "full").select(
        "account_id", "district_id", "frequency", "date_acct", "disp_id", "client_id", "type_disp"
    )


def all_holders(account: DataFrame, disposition: DataFrame, loan: DataFrame, client: DataFrame, card: DataFrame) -> DataFrame:
    """Every account, holder, client and card in one wide table, with or without
    a loan; names that clash get a suffix for their side."""
    wide = outer_join(account, disposition, "account_id")
    wide = outer_join(wide, loan, "account_id", "left", suffixes=("_acct", "_loan"))
    wide = outer_join(wide, client, "client_id", suffixes=("_bank", "_client"))
    wide = outer_join(wide, card.withColumnRenamed("issued", "date_card"), "disp_id", suffixes=("_disp", "_card"))
    return wide.select(*BORROWER_COLUMNS)


def join_audit(account: DataFrame, disposition: DataFrame, loan: DataFrame, client: DataFrame, card: DataFrame) -> dict[str, DataFrame]:
    """The keys that remain after each join of the full tables, by stage name,
    to see where rows appear or get lost: accounts with their holders, then
    loans, clients and cards, and finally the rows with a loan. Each stage is
    stored once and feeds the next."""
    holders = materialize(outer_join(account.select("account_id"), disposition.select("account_id", "disp_id", "client_id"), "account_id"), "join-audit")
    with_loan = materialize(outer_join(holders, loan.select("account_id", "loan_id"), "account_id", "left"), "join-audit")
    with_client = materialize(outer_join(with_loan, client.select("client_id"), "client_id"), "join-audit")
    with_card = materialize(outer_join(with_client, card.select("disp_id", "card_id"), "disp_id"), "join-audit")
    return {
        "account_disposition": holders,
        "with_loan": with_loan,
        "with_client": with_client,
        "with_card": with_card,
        "loan_rows": with_card.where(F.col("loan_id").isNotNull()),
    }


BORROWER_COLUMNS = [
    "account_id",
    "district_id_bank",
    "frequency",
    "date_acct",
    "disp_id",
    "client_id",
    "type_disp",
    "loan_id",
    "date_loan",
    "amount",
    "duration",
    "payments",
    "status",
    "birth_number",
    "district_id_client",
    "gender",
    "card_id",
    "type_card",
    "date_card",
]


def borrower_table(
    account: DataFrame, disposition: DataFrame, loan: DataFrame, client: DataFrame, card: DataFrame
) -> DataFrame:
    """One row per loan and account holder (and that holder's card).

    A loan gets one row per disposition of its account, one row with NULL
    holder columns when its account exists but has no disposition, and no row
    when its account is in neither account nor disposition. The few loans come
    first, so accounts and holders without one are never carried along; both
    joins on ``account_id`` use one partitioning of the loans.
    """
    loans = loan.withColumnsRenamed({"date": "date_loan"}).where(F.col("account_id").isNotNull())
    accounts = account.select("account_id", F.col("district_id").alias("district_id_bank"), "frequency", F.col("date").alias("date_acct"), F.col("account_id").alias("_account"))
    holders = disposition.select("account_id", "disp_id", "client_id", F.col("type").alias("type_disp"), F.col("account_id").alias("_holder"))
    known = loans.join(accounts, "account_id", "left").join(holders, "account_id", "left").where(F.coalesce("_account", "_holder").isNotNull())
    with_client = outer_join(known, client.withColumnRenamed("district_id", "district_id_client"), "client_id", "left")
    cards = card.withColumnsRenamed({"type": "type_card", "issued": "date_card"})
    return outer_join(with_client, cards, "disp_id", "left").select(*BORROWER_COLUMNS)


def salted_join(big: DataFrame, small: DataFrame, key: str, salts: int = 8, salt_cols: list[str] | None = None) -> DataFrame:
    """Inner equi-join on ``key`` that splits every key of ``big`` over
    ``salts`` tasks: ``big`` rows get a salt from a hash of ``salt_cols`` (all
    columns by default) and ``small`` rows are repeated once per salt. Only
    the small side grows. NULL keys never match."""
    src = [F.col(c) for c in (salt_cols or big.columns)]
    b = big.where(F.col(key).isNotNull()).select("*", F.pmod(F.xxhash64(*src), F.lit(salts)).cast("int").alias("_salt"))
    s = small.where(F.col(key).isNotNull()).select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    return b.join(s, [key, "_salt"], "inner").drop("_salt")


def trans_with_loan_age(trans: DataFrame, loan: DataFrame, salts: int = 8) -> DataFrame:
    """Every transaction of an account paired with each loan of that account,
    with ``age`` = loan date minus transaction date in days. Transactions of
    one account are spread over ``salts`` tasks."""
    t = trans.select("trans_id", "account_id", F.col("date").alias("date_trans"), "balance")
    lo = loan.select("loan_id", "account_id", F.col("date").alias("date_loan"))
    return salted_join(t, lo, "account_id", salts, salt_cols=["trans_id"]).select(
        "loan_id",
        "trans_id",
        "account_id",
        "date_loan",
        "date_trans",
        "balance",
        days_between("date_loan", "date_trans").alias("age"),
    )


_NO_BUCKET = -(1 << 62)


def lookback_pairs(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    anchor_date: str,
    event_date: str,
    max_days: int,
    bucket_days: int = 30,
    salts: int = 4,
    salt_col: str | None = None,
) -> DataFrame:
    """Range join: pair each anchor with the events of its key dated 0 to
    ``max_days`` days before the anchor date, both ends included.

    Written as an equi-join on (key, time bucket, salt) followed by the exact
    band filter, so neither a key with a long history nor a key that is hot
    within one period lands in a single task:

    * events fall in one ``bucket_days``-wide bucket of their date; each anchor
      is repeated over the few buckets its window touches
      (``max_days / bucket_days + 2`` at most);
    * events of a bucket are spread over ``salts`` sub-keys by a hash of
      ``salt_col`` (or of the whole event), and anchors are repeated once per
      salt.

    Only the anchor side is replicated; it is the small side. Events with a
    NULL key or date never pair. Output: the anchor's columns, the event's
    columns, ``age`` (days from the event to the anchor) and the join's
    ``lb_bucket`` and ``lb_salt``. Copies of one event share all three join
    keys, so grouping by (key, lb_bucket, lb_salt, ...) needs no new shuffle.
    """
    if salts < 1 or bucket_days < 1:
        raise ValueError("salts and bucket_days must be positive")
    # An event without a date gets a bucket no anchor has; the band predicate
    # drops it in any case. Keeping the join key non-NULL stops the optimizer
    # from adding an is-not-NULL filter that would copy the date expression.
    ev_bucket = F.coalesce(F.floor(F.unix_date(F.col(event_date)) / bucket_days), F.lit(_NO_BUCKET))
    salt_src = [F.col(salt_col)] if salt_col else [F.col(c) for c in events.columns]
    ev = events.where(F.col(key).isNotNull()).select(
        "*",
        ev_bucket.alias("_bucket"),
        (F.pmod(F.xxhash64(*salt_src), F.lit(salts)) if salts > 1 else F.lit(0)).cast("int").alias("_salt"),
    )
    d = F.unix_date(F.col(anchor_date))
    first = F.floor((d - max_days) / bucket_days)
    last = F.floor(d / bucket_days)
    an = anchors.where(F.col(key).isNotNull() & F.col(anchor_date).isNotNull()).select(
        "*",
        F.explode(F.sequence(first, last)).alias("_bucket"),
    )
    if salts > 1:
        an = an.select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    else:
        an = an.select("*", F.lit(0).alias("_salt"))
    age = days_between(F.col(anchor_date), F.col(event_date))
    # A NULL age counts as -1, outside the band: the predicate then implies no
    # is-not-NULL filter on the event date, which would repeat its parsing.
    paired = an.join(ev, [key, "_bucket", "_salt"], "inner").where(F.coalesce(age, F.lit(-1)).between(0, max_days))
    return paired.select("*", age.alias("age")).withColumnsRenamed({"_bucket": "lb_bucket", "_salt": "lb_salt"})
