"""Reusable DuckDB SQL fragments for the check queries.

They restate the library's column rules in SQL: compact date parsing, quote
removal, whole-value translation, birth-number decoding and epoch seconds.
"""

from __future__ import annotations

from collections.abc import Mapping


def unquote(c: str) -> str:
    return f"replace({c}, '\"', '')"


def compact_date(c: str) -> str:
    """YYMMDD text -> DATE, NULL when not five or six digits or impossible."""
    d = f"regexp_extract({unquote(c)}, '^[^ .]*', 0)"
    return (
        f"(CASE WHEN regexp_full_match({d}, '[0-9]{{5,6}}') "
        f"THEN CAST(try_strptime('19' || lpad({d}, 6, '0'), '%Y%m%d') AS DATE) END)"
    )


def recode(expr: str, mapping: Mapping[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {expr} {whens} ELSE {expr} END)"


def replace_chain(expr: str, mapping: Mapping[str, str]) -> str:
    out = expr
    for k, v in mapping.items():
        out = f"replace({out}, '{k}', '{v}')"
    return out


def birth_parts(c: str) -> tuple[str, str]:
    """(birth date, gender) of a birth number column, decoded from its text."""
    s = unquote(c)
    ok = f"regexp_full_match({s}, '[0-9]{{5,6}}')"
    six = f"lpad({s}, 6, '0')"
    m = f"CAST(substr({six}, 3, 2) AS INTEGER)"
    month = f"lpad(CAST(CASE WHEN {m} > 50 THEN {m} - 50 ELSE {m} END AS VARCHAR), 2, '0')"
    date = f"(CASE WHEN {ok} THEN CAST(try_strptime('19' || substr({six}, 1, 2) || {month} || substr({six}, 5, 2), '%Y%m%d') AS DATE) END)"
    gender = f"(CASE WHEN {ok} THEN CASE WHEN {m} > 50 THEN 'F' ELSE 'M' END END)"
    return date, gender


def epoch(c: str) -> str:
    return f"(CAST(date_diff('day', DATE '1970-01-01', {c}) AS BIGINT) * 86400)"
