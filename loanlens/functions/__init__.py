"""Column-expression builders. Every function returns a ``Column`` built from
Spark's native functions, so it stays inside whole-stage code generation."""

from loanlens.functions.birth import decode_birth_numeric, decode_birth_text
from loanlens.functions.dates import days_between, epoch_seconds, parse_compact_date
from loanlens.functions.text import recode_exact, replace_in_order, strip_quotes

__all__ = [
    "decode_birth_numeric",
    "decode_birth_text",
    "days_between",
    "epoch_seconds",
    "parse_compact_date",
    "recode_exact",
    "replace_in_order",
    "strip_quotes",
]
