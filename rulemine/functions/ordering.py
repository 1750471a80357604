"""Global row positions without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order given by ``order``.

    The rows are range-partitioned and sorted in parallel; each sorted
    partition numbers its rows and a per-partition count gives the offsets.
    Only one row per partition ever meets in a single task, never the data.
    The sorted, numbered rows are checkpointed to the session's checkpoint
    folder so both uses read one stable copy, even after a lost executor.
    """
    numbered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    local = F.col("_row_id") - F.shiftleft(part, _LOCAL_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("bigint"))
        .drop("_part", "_offset", "_row_id")
    )


def with_running_totals(df: DataFrame, order: list[Column], columns: list[str], suffix: str = "_cum") -> DataFrame:
    """Add inclusive running sums of ``columns`` along the total order ``order``.

    Same shape as ``with_positions``: sums run inside each sorted partition and
    per-partition totals give the offsets, so no task ever holds all rows.
    """
    numbered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    numbered = numbered.withColumn("_part", part)
    totals = numbered.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in columns])
    inside = Window.partitionBy("_part").orderBy("_row_id").rowsBetween(Window.unboundedPreceding, 0)
    out = numbered.join(F.broadcast(offsets), "_part")
    for c in columns:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_o_{c}") + F.sum(c).over(inside))
    return out.drop("_part", "_row_id", *[f"_o_{c}" for c in columns])
