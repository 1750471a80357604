"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulemine.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b); the component is its smallest node.

    Alternates two steps (Kiveris et al., 2014): every node tells its larger
    neighbours, then its smaller ones, about the smallest neighbour it knows.
    Links end up as stars around each component's smallest node, after a number
    of rounds that grows with the logarithm of the graph.  Runs until nothing
    changes.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "components")
    while True:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "components")
        larger = around.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.distinct(), "components")
        lowest = stored(larger.groupBy("a").agg(F.min("b").alias("low")), "components")
        smaller = larger.join(lowest, "a")
        smaller = smaller.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        after = stored(smaller.select("link.*").filter("a <> b").distinct(), "components")
        if after.count() == links.count() and after.exceptAll(links).isEmpty():
            break
        links = after
    own = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(own)
