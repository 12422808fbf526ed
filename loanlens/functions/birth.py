"""Birth numbers: ``YYMMDD`` with 50 added to the month for women.

Both decoders return ``(birth_date, gender)`` and agree row for row. Input is
accepted when, after removing double quotes, it is five or six ASCII digits (a
five-digit value lost the leading zero of a year 1900-1909). Anything else,
including NULL, decodes to NULL in both columns. A month over 50 means ``F``
and 50 is subtracted; the gender is kept even when the date is impossible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.dates import checked_date
from loanlens.functions.text import strip_quotes

_VALID = r"^[0-9]{5,6}\z"  # unlike $, \z lets no line break follow


def _valid_digits(c) -> tuple[Column, Column]:
    s = strip_quotes(c)
    return s, s.rlike(_VALID)


def decode_birth_numeric(c) -> tuple[Column, Column]:
    """Decode arithmetically: year 1900 + n div 10000, month (n div 100) mod 100,
    day n mod 100."""
    s, ok = _valid_digits(c)
    n = s.try_cast("int")
    raw_month = F.pmod(F.floor(n / 100), F.lit(100)).cast("int")
    female = raw_month > 50
    year = (F.lit(1900) + F.floor(n / 10000)).cast("int")
    month = F.when(female, raw_month - 50).otherwise(raw_month)
    day = F.pmod(n, F.lit(100)).cast("int")
    gender = F.when(ok, F.when(female, F.lit("F")).otherwise(F.lit("M")))
    return checked_date(year, month, day, valid=ok), gender


def decode_birth_text(c) -> tuple[Column, Column]:
    """Decode from the characters: pad to six, take year, month and day pairs,
    take 50 off a month over 50, then parse ``19YYMMDD``."""
    s, ok = _valid_digits(c)
    six = F.lpad(s, 6, "0")
    month_text = F.substring(six, 3, 2)
    raw_month = month_text.try_cast("int")
    female = raw_month > 50
    month = F.when(female, F.lpad((raw_month - 50).cast("string"), 2, "0")).otherwise(month_text)
    text = F.concat(F.lit("19"), F.substring(six, 1, 2), month, F.substring(six, 5, 2))
    gender = F.when(ok, F.when(female, F.lit("F")).otherwise(F.lit("M")))
    return F.when(ok, F.try_to_date(text, "yyyyMMdd")), gender
