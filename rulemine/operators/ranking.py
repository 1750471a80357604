"""Top rows per group without sorting a whole large group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Salt buckets for the first ranking round.
RANK_SALT = 64


def top_rows(
    df: DataFrame, keys: list[str], order: list, n: int, spread: list[str], rank: str | None = None
) -> DataFrame:
    """The first ``n`` rows of each ``keys`` group in ``order``, ranked in two rounds.

    The first round ranks within (keys, hash of ``spread`` mod RANK_SALT),
    so a group holding a large share of all rows is sorted by RANK_SALT
    tasks; the second ranks at most RANK_SALT * n survivors per group.
    ``order`` must be a total order within a group for the result to be
    deterministic.  With ``rank`` the 1-based rank is kept in that column.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(RANK_SALT)))
    local = Window.partitionBy(*keys, "_salt").orderBy(*order)
    kept = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= n).drop("_r", "_salt")
    final = Window.partitionBy(*keys).orderBy(*order)
    ranked = kept.withColumn("_r", F.row_number().over(final).cast("int")).where(F.col("_r") <= n)
    return ranked.withColumnRenamed("_r", rank) if rank else ranked.drop("_r")
