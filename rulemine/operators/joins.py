"""Joining a small table to a large one without trusting a size guess.

A side is broadcast only after counting it: a table within ``max_rows``
rows goes to every task, so the large side is never shuffled on a key that
may be very skewed (a common head word or slot label).  A larger table is
joined by shuffle.  Adaptive execution does not split skewed partitions there when a
side is a fresh aggregate, so ``join_totals`` spreads common keys itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a side that may be broadcast; at a few dozen bytes per row this
# stays well below executor memory.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``side`` marked for broadcast when it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so checking a large
    table stops early.
    """
    rows = side.limit(max_rows + 1).count()
    return F.broadcast(side) if rows <= max_rows else side


#: Keys that ``join_totals`` sends to the rows; any other key holds at most a thousandth of them.
HOT_KEYS = 1_000
HOT_SALT = 512


def join_totals(rows: DataFrame, totals: DataFrame, keys: list[str], total: str) -> DataFrame:
    """``rows`` with the column ``total`` of their key, however many rows one key has.

    ``totals`` has one row per key, with the number of its rows as ``key_rows``.  The keys
    with the most rows are broadcast, and their rows spread over all tasks instead of
    meeting in one; the others meet their total in a shuffle join.
    """
    hot = totals.orderBy(F.desc("key_rows"), *keys).limit(HOT_KEYS).select(*keys, F.col(total).alias("_hot_total"))
    marked = rows.join(F.broadcast(hot), keys, "left")
    salt = F.when(F.col("_hot_total").isNotNull(), 1 + F.pmod(F.xxhash64(*rows.columns), F.lit(HOT_SALT))).otherwise(F.lit(0))
    cold = totals.select(*keys, total, F.pmod("key_rows", F.lit(1)).alias("_salt"))  # 0, but not as a constant, which would leave the join key
    joined = marked.withColumn("_salt", salt.cast("bigint")).join(cold, [*keys, "_salt"], "left")
    return joined.select(*rows.columns, F.coalesce("_hot_total", total).alias(total))
