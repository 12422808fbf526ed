"""Text clean-up and code translation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c: str | Column) -> Column:
    """Remove every double quote from a text value; NULL stays NULL."""
    return F.translate(_col(c), '"', "")


def recode_exact(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Translate whole values by ``mapping``.

    Only an exact match is translated: case, blanks and Unicode are compared
    as they are, and any other value (or NULL) passes through unchanged.
    Compiles to one CASE expression.
    """
    c = _col(c)
    out = None
    for code, word in mapping.items():
        out = F.when(c == F.lit(code), F.lit(word)) if out is None else out.when(c == F.lit(code), F.lit(word))
    return c if out is None else out.otherwise(c)


def replace_in_order(c: str | Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply literal substring replacements one after another.

    Each rule replaces every occurrence of its text in the value produced by
    the previous rule, so an earlier rule can change what a later one sees
    (``UROK`` fires inside ``SANKC. UROK`` before that rule is reached).
    """
    out = _col(c)
    for search, repl in rules:
        out = F.replace(out, F.lit(search), F.lit(repl))
    return out
