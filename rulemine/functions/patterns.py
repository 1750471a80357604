"""Column expressions over written relation patterns such as 'X lead to Y'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def written_reversed(pattern: Column) -> Column:
    """True when the pattern was written in the 'Y ... X' direction."""
    return pattern.startswith("Y")


def normalize_pattern(pattern: Column) -> Column:
    """Rewrite 'Y ... X' as 'X ... Y' by replacing the first and last characters.

    Only the two end characters change; the middle is kept as written and no
    trimming or case change happens.  Other patterns are returned unchanged.
    """
    inner = F.when(F.length(pattern) >= 2, pattern.substr(F.lit(2), F.length(pattern) - 2)).otherwise(F.lit(""))
    return F.when(written_reversed(pattern), F.concat(F.lit("X"), inner, F.lit("Y"))).otherwise(pattern)
