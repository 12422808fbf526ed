"""Compact ``YYMMDD`` dates, day differences and epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.text import _col, strip_quotes

SECONDS_PER_DAY = 86400


def compact_digits(c: str | Column) -> Column:
    """The date text of a raw value: quotes removed, cut at the first blank or '.'."""
    return F.substring_index(F.substring_index(strip_quotes(c), " ", 1), ".", 1)


def days_in_month(year: Column, month: Column) -> Column:
    """Days in a month of the Gregorian calendar (month 1-12)."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def checked_date(year: Column, month: Column, day: Column, valid: Column | None = None) -> Column:
    """The date ``year-month-day`` when it exists (and ``valid`` holds), else
    NULL. Checked with integer arithmetic so no exception is raised under
    ANSI mode and no formatter runs per row. All checks sit in one predicate,
    which lets code generation compute the shared parts once."""
    real = month.between(1, 12) & day.between(1, days_in_month(year, month))
    if valid is not None:
        real = valid & real
    return F.when(real, F.date_add(F.make_date(year, month, F.lit(1)), day - 1))


def date_from_digits(digits: Column, century: str = "19") -> Column:
    """DATE from the cut digit text of :func:`compact_digits`: five or six
    ASCII digits read as ``<century>YYMMDD`` after left-padding with 0; NULL
    for other text or an impossible date.

    The value is checked with one pattern match and converted by a single
    ISO-text cast, which validates the day of the month without a formatter.
    """
    six = F.lpad(digits, 6, "0")
    iso = F.concat(
        F.lit(century), F.substring(six, 1, 2), F.lit("-"), F.substring(six, 3, 2), F.lit("-"), F.substring(six, 5, 2)
    )
    return F.when(digits.rlike(r"^[0-9]{5,6}\z"), iso.try_cast("date"))


def parse_compact_date(c: str | Column, century: str = "19") -> Column:
    """Parse ``YYMMDD`` text (optionally followed by a time or ``.0``) into a DATE.

    Double quotes are removed and only the text before the first blank or '.'
    is used. Five digits get a leading zero (the zero lost from years 00-09),
    six digits are read as ``<century>YY-MM-DD``. NULL, any other text and
    impossible dates such as 960231 give NULL. The year never goes through a
    two-digit year pattern, which would put 93 in 2093.

    On large tables, project :func:`compact_digits` first and apply
    :func:`date_from_digits` to that column in a second projection: Spark
    keeps the two projections apart because the digits are used several
    times, so they are computed once per row.
    """
    return date_from_digits(compact_digits(c), century)


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))


def epoch_seconds(c: str | Column) -> Column:
    """Seconds from 1970-01-01 UTC to midnight UTC of a DATE, independent of
    the session time zone; negative before 1970."""
    return F.unix_date(_col(c)).cast("long") * F.lit(SECONDS_PER_DAY)
