"""Column casts that stay safe under ANSI mode."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast the named columns, keeping the column order. With ``strict`` a
    value that does not convert raises; otherwise it becomes NULL (money
    text such as ``'?'`` or ``'1.2.3'`` never stops a job)."""
    cols = []
    for c in df.columns:
        if c in types:
            col = F.col(c).cast(types[c]) if strict else F.col(c).try_cast(types[c])
            cols.append(col.alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
