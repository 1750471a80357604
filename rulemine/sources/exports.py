"""Text sinks for results, and readers that parse them back.

Doubles are written with Spark's string cast, which prints the shortest
decimal that reads back to the same double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulemine.functions.ordering import with_positions
from rulemine.sources import workspace

TEXT_LINE = T.StructType([T.StructField("value", T.StringType())])

# Where a score line's two patterns meet: the first pattern ends with 'Y'
# and the second starts with 'X'.
PATTERN_SEAM = " Y X "


def write_score_file(scores: DataFrame, folder: str) -> str:
    """Write one text file: path2, a space, path1, a tab, the score.

    Lines are in ascending byte order of path2 '@' path1.  One file means one
    writer task, which sorts its rows with Spark's spilling sorter.  The file
    is a new version under ``folder``; its version folder is returned.
    """
    lines = scores.select(
        F.concat_ws("@", "path2", "path1").alias("_key"),
        F.concat(F.col("path2"), F.lit(" "), F.col("path1"), F.lit("\t"), F.col("score").cast("string")).alias("value"),
    )
    single = lines.repartition(1).sortWithinPartitions("_key").select("value")
    return workspace.write_version(single, folder, text=True)


def read_score_file(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the newest score file under ``folder`` into (line_no, path2, path1, score).

    line_no follows file order; the patterns split at the first ' Y X '.
    """
    latest = workspace.latest_version(spark, folder)
    raw = spark.read.schema(TEXT_LINE).option("lineSep", "\n").text(latest).withColumn("_file_order", F.monotonically_increasing_id())
    numbered = with_positions(raw, [F.col("_file_order")], "line_no")
    split = numbered.select(
        "line_no",
        F.substring_index(F.col("value"), "\t", 1).alias("_patterns"),
        F.substring_index(F.col("value"), "\t", -1).alias("_score"),
    )
    seam = F.locate(PATTERN_SEAM, F.col("_patterns"))
    return split.select(
        "line_no",
        F.col("_patterns").substr(F.lit(1), seam + 1).alias("path2"),
        F.col("_patterns").substr(seam + 3, F.length("_patterns")).alias("path1"),
        F.col("_score").cast("double").alias("score"),
    )


def write_weights_file(weights: DataFrame, folder: str) -> str:
    """Write weights as text lines 'path,slot,word' TAB weight, in any order, in parallel."""
    lines = weights.select(
        F.concat(
            F.col("path"), F.lit(","), F.col("slot"), F.lit(","), F.col("word"), F.lit("\t"), F.col("weight").cast("string")
        ).alias("value")
    )
    return workspace.write_version(lines, folder, text=True)


def read_weights_file(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the newest weights text under ``folder`` into (path, slot, word, weight).

    A line splits at its last tab; the key then splits at its first and last
    comma, since paths and words never hold one.
    """
    latest = workspace.latest_version(spark, folder)
    raw = spark.read.schema(TEXT_LINE).option("lineSep", "\n").text(latest)
    weight = F.substring_index(F.col("value"), "\t", -1)
    keyed = raw.select(
        F.col("value").substr(F.lit(1), F.length("value") - F.length(weight) - 1).alias("_key"),
        weight.cast("double").alias("weight"),
    )
    path = F.substring_index(F.col("_key"), ",", 1)
    word = F.substring_index(F.col("_key"), ",", -1)
    return keyed.select(
        path.alias("path"),
        F.col("_key").substr(F.length(path) + 2, F.length("_key") - F.length(path) - F.length(word) - 2).alias("slot"),
        word.alias("word"),
        "weight",
    )
