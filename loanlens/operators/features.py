"""Labels, flags, category indicators and the model-ready feature tables.

Two layouts share 26 numeric predictors (three epoch dates, amount, duration,
payments, 18 balance statistics, a gender flag and ``has_card``):

* ``dummies``: every level of frequency, holder type and card type becomes a
  0/1 column (34 predictors);
* ``formula``: frequency and holder type stay text and are dummy-coded by
  frequency rank without the rarest level, as an R-style formula does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.codes import BAD_STATUS, GOOD_STATUS
from loanlens.functions.dates import epoch_seconds
from loanlens.functions.text import strip_quotes
from loanlens.operators.joins import salted_join
from loanlens.operators.lookback import STAT_COLUMNS

KEYS = ["loan_id", "disp_id", "card_id"]

# Fixed category levels of the dummy layout, in column order.
ONE_HOT_LEVELS = {
    "frequency": ["issuance_after_transaction", "monthly_issuance", "weekly_issuance"],
    "type_disp": ["disponent", "owner"],
    "type_card": ["classic", "gold", "junior"],
}


def binary_label(status: str | Column, otherwise: int | None = None) -> Column:
    """1 for a good loan (A, C), 0 for a bad one (B, D). Any other status,
    compared exactly after removing double quotes, gives ``otherwise``
    (NULL by default, so a missing status is not labelled bad)."""
    s = strip_quotes(status)
    out = F.when(s.isin(*GOOD_STATUS), F.lit(1)).when(s.isin(*BAD_STATUS), F.lit(0))
    return (out.otherwise(F.lit(otherwise)) if otherwise is not None else out).cast("int")


def binary_flag(c: str | Column, positive: str, negative: str | None = None) -> Column:
    """1 where the value equals ``positive``. With ``negative`` given, 0 only
    where it equals ``negative`` and NULL otherwise; without it, 0 otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    if negative is None:
        return F.when(c == positive, F.lit(1)).otherwise(F.lit(0)).cast("int")
    return F.when(c == positive, F.lit(1)).when(c == negative, F.lit(0)).cast("int")


def presence_flag(date_card: str | Column, as_of: str | Column | None = None) -> Column:
    """1 when a card date is present (and, with ``as_of``, on or before that
    date), else 0."""
    d = F.col(date_card) if isinstance(date_card, str) else date_card
    present = d.isNotNull()
    if as_of is not None:
        a = F.col(as_of) if isinstance(as_of, str) else as_of
        present = present & a.isNotNull() & (d <= a)
    return F.when(present, F.lit(1)).otherwise(F.lit(0)).cast("int")


def one_hot(levels: dict[str, Sequence[str]] = ONE_HOT_LEVELS) -> list[Column]:
    """``<column>_<level>`` indicators: 1 on an exact match, else 0 (NULL and
    unknown values give 0 everywhere)."""
    return [
        F.when(F.col(c) == F.lit(level), F.lit(1)).otherwise(F.lit(0)).cast("int").alias(f"{c}_{level}")
        for c, lv in levels.items()
        for level in lv
    ]


def epoch_columns(suffix: str = "") -> list[Column]:
    return [
        epoch_seconds("date_acct").alias(f"date_acct{suffix}"),
        epoch_seconds("date_loan").alias(f"date_loan{suffix}"),
        epoch_seconds("birth_number").alias(f"birth_number{suffix}"),
    ]


def _money() -> list[Column]:
    return [F.col(c).cast("double").alias(c) for c in ("amount", "duration", "payments")]


def borrower_features(borrowers: DataFrame, stats: DataFrame) -> DataFrame:
    """Borrower rows with the look-back statistics of their loan attached."""
    return borrowers.join(stats.drop("account_id"), "loan_id", "left")


DUMMY_PREDICTORS = (
    ["date_acct", "date_loan", "birth_number", "amount", "duration", "payments"]
    + STAT_COLUMNS
    + ["gender", "has_card"]
    + [f"{c}_{level}" for c, lv in ONE_HOT_LEVELS.items() for level in lv]
)

FORMULA_NUMERIC = (
    ["date_acct_", "date_loan_", "amount", "duration", "payments", "birth_number_"]
    + STAT_COLUMNS
    + ["gen", "has_card"]
)
FORMULA_CATEGORICAL = ["frequency", "type_disp"]


def feature_table_dummies(with_stats: DataFrame, card_as_of_loan: bool = False, indicators: bool = True) -> DataFrame:
    """One row per borrower: 34 numeric predictors and ``response``; NULLs kept.
    Without ``indicators`` the categories stay text, for an encoder that learns
    their levels.

    ``card_as_of_loan`` counts only cards issued on or before the loan date,
    so cards issued later do not leak into the predictors, nor does their type."""
    if card_as_of_loan:
        known = presence_flag("date_card", as_of="date_loan") == 1
        with_stats = with_stats.withColumn("type_card", F.when(known, F.col("type_card")))
    return with_stats.select(
        *KEYS,
        *epoch_columns(),
        *_money(),
        *[F.col(c) for c in STAT_COLUMNS],
        binary_flag("gender", "F", "M").alias("gender"),
        presence_flag("date_card", as_of="date_loan" if card_as_of_loan else None).alias("has_card"),
        *(one_hot() if indicators else map(F.col, ONE_HOT_LEVELS)),
        binary_label("status").alias("response"),
    )


NUMERIC_PREDICTORS = DUMMY_PREDICTORS[: -sum(map(len, ONE_HOT_LEVELS.values()))]


def feature_table_formula(with_stats: DataFrame) -> DataFrame:
    """One row per borrower in the formula layout: numbers, the two text
    categories and ``response``. Here gender and label follow the formula
    job's coding: anything but F is 0, anything but A or C is 0."""
    return with_stats.select(
        *KEYS,
        epoch_seconds("date_acct").alias("date_acct_"),
        epoch_seconds("date_loan").alias("date_loan_"),
        *_money(),
        epoch_seconds("birth_number").alias("birth_number_"),
        *[F.col(c) for c in STAT_COLUMNS],
        binary_flag("gender", "F").alias("gen"),
        presence_flag("date_card").alias("has_card"),
        "frequency",
        "type_disp",
        binary_label("status", otherwise=0).alias("response"),
    )


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, level, n): rows per distinct non-NULL value of each column."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in cols]))
    found = df.select(pairs.alias("p")).select("p.*").where(F.col("level").isNotNull())
    return found.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"))


def formula_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``level_counts`` without the last level of each column, where the most
    frequent comes first and ties go by value."""
    counts = level_counts(df, cols)
    last = counts.groupBy("column").agg(F.max(F.struct(-F.col("n"), "level"))["level"].alias("last"))
    return counts.join(last, "column").where(F.col("level") != F.col("last")).drop("last")


def found_levels(df: DataFrame, cols: Sequence[str], keep: Sequence[str], levels: DataFrame | None = None) -> DataFrame:
    """Long indicators (``keep``, feature, value): for each row of ``df`` and each
    of ``levels`` (by default all found), feature ``<column>_<level>`` is 1.0 on
    an exact match, else 0.0, also for NULL. Levels are values in a table,
    joined by column name, so any text and any number of them will do."""
    levels = level_counts(df, cols) if levels is None else levels
    own = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("own")) for c in cols]))
    rows = df.select(*keep, own.alias("p")).select(*keep, "p.*")
    salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value = F.when(F.col("own") == F.col("level"), F.lit(1.0)).otherwise(F.lit(0.0))
    return salted_join(rows, levels, "column", salts).select(*keep, F.concat_ws("_", "column", "level").alias("feature"), value.alias("value"))


def formula_long(df: DataFrame, numeric: Sequence[str] = FORMULA_NUMERIC, categorical: Sequence[str] = FORMULA_CATEGORICAL, label: str = "response") -> DataFrame:
    """Long form (keys, feature, value, label) of the formula encoding."""
    rows = df.withColumn("label", F.col(label).cast("double"))
    numbers = rows.select(*KEYS, "label", *[F.col(c).cast("double").alias(c) for c in numeric]).unpivot([*KEYS, "label"], list(numeric), "feature", "value")
    dummies = found_levels(rows, categorical, [*KEYS, "label"], formula_levels(df, categorical))
    return numbers.unionByName(dummies).select(*KEYS, "feature", "value", "label")


def feature_matrix(dummies: DataFrame, missing: str = "fill", fill_value: float = 0.0, predictors: Sequence[str] = DUMMY_PREDICTORS) -> DataFrame:
    """Training matrix of labelled rows: predictors as DOUBLE and ``label``.

    ``missing``: ``fill`` replaces NULL or NaN by ``fill_value``; ``drop``
    keeps only rows with every predictor present; ``error`` fails on the
    first missing value when the result is computed.
    """
    labelled = dummies.where(F.col("response").isNotNull())
    vals = {c: F.col(c).cast("double") for c in predictors}
    if missing == "fill":
        cols = [F.when(vals[c].isNull() | F.isnan(vals[c]), F.lit(fill_value)).otherwise(vals[c]).alias(c) for c in predictors]
        out = labelled.select(*KEYS, *cols, F.col("response").cast("double").alias("label"))
    elif missing == "drop":
        ok = F.lit(True)
        for c in predictors:
            ok = ok & vals[c].isNotNull() & ~F.isnan(vals[c])
        out = labelled.where(ok).select(*KEYS, *[vals[c].alias(c) for c in predictors], F.col("response").cast("double").alias("label"))
    elif missing == "error":
        cols = [
            F.when(vals[c].isNull() | F.isnan(vals[c]), F.raise_error(F.lit(f"missing value in {c}"))).otherwise(vals[c]).cast("double").alias(c)
            for c in predictors
        ]
        out = labelled.select(*KEYS, *cols, F.col("response").cast("double").alias("label"))
    else:
        raise ValueError(f"unknown missing policy: {missing}")
    return out


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace NULL or NaN in ``cols`` by ``value``, keeping the column order."""
    fixed = {c: F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(value)).otherwise(F.col(c)).cast("double") for c in cols}
    return df.select(*[fixed[c].alias(c) if c in fixed else F.col(c) for c in df.columns])
