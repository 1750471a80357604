"""Totals joined to rows of which one key holds half."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rulemine.operators import joins


@pytest.fixture
def fixed_partitions(spark):
    """Shuffle joins with as many partitions as asked for, so that they can be counted."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_rows_of_a_common_key_stay_spread(spark, fixed_partitions, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 500).alias("word"))
    totals = rows.groupBy("word").agg(F.sum("id").alias("total"), F.count(F.lit(1)).alias("key_rows"))
    joined = joins.join_totals(rows, totals, ["word"], "total").cache()
    assert joined.count() == 20_000 and joined.exceptAll(rows.join(totals, "word").select("id", "word", "total")).isEmpty()
    tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 16 and max(task["count"] for task in tasks) < 3_000
