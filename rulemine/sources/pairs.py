"""Labelled pair lists: which list a run scores, and pair lines as columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulemine.functions.fragments import strip_one_cr

POSITIVE_LIST = "positive.tsv"
NEGATIVE_LIST = "negative.tsv"

TEXT_LINE = T.StructType([T.StructField("value", T.StringType())])


def is_positive_mode(mode: str | None) -> bool:
    """Only 'positive' in any letter case, untrimmed, selects the positive list."""
    return mode is not None and mode.lower() == "positive"


def mode_list(mode: Column) -> Column:
    """'positive' or 'negative' for a run's mode column."""
    return F.when(F.coalesce(F.lower(mode) == "positive", F.lit(False)), F.lit("positive")).otherwise(
        F.lit("negative")
    )


def label_of(list_name: Column) -> Column:
    return F.when(list_name == POSITIVE_LIST, F.lit("positive")).otherwise(F.lit("negative"))


def pair_fields(value: Column) -> Column:
    return F.split(strip_one_cr(value), "\t", -1)


def pair_status(value: Column) -> Column:
    """Why a pair-list line is not a pair ('empty', 'no_tab', 'comma'), else null."""
    clean = strip_one_cr(value)
    return (
        F.when(clean == "", F.lit("empty"))
        .when(F.size(F.split(clean, "\t", -1)) < 2, F.lit("no_tab"))
        .when(clean.contains(","), F.lit("comma"))
    )


def parse_pair_lines(pair_lists: DataFrame) -> DataFrame:
    """Every pair-list line with label, raw patterns and its non-pair status."""
    fields = pair_fields(F.col("value"))
    return pair_lists.select(
        "pair_id",
        label_of(F.col("list_name")).alias("label"),
        F.get(fields, 0).alias("path1"),
        F.get(fields, 1).alias("path2"),
        pair_status(F.col("value")).alias("status"),
        "value",
    )


def scan_pairs(pair_lists: DataFrame, mode: str | None = "positive") -> DataFrame:
    """Pair lines of the list that ``mode`` selects, patterns as written."""
    name = POSITIVE_LIST if is_positive_mode(mode) else NEGATIVE_LIST
    return (
        parse_pair_lines(pair_lists.where(F.col("list_name") == name))
        .where(F.col("status").isNull())
        .select("pair_id", "label", "path1", "path2")
    )


def all_pairs(pair_lists: DataFrame) -> DataFrame:
    """Pair lines of both lists, each labelled by its list, patterns as written."""
    return parse_pair_lines(pair_lists).where(F.col("status").isNull()).select("pair_id", "label", "path1", "path2")


def read_pair_text(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read one pair-list text file with an explicit schema as pair_lists rows.

    Text files carry no line identity; pair_id is assigned from the line's
    position in the read, which is stable for one read of one file.  Lines
    end at a newline only, so a carriage return before it stays in the
    value, as the pair-line parser expects.
    """
    return (
        spark.read.schema(TEXT_LINE)
        .option("lineSep", "\n")
        .text(path)
        .select(F.monotonically_increasing_id().alias("pair_id"), F.lit(list_name).alias("list_name"), "value")
    )


def read_pair_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read whole pair-list files as pair_lists rows, each named after its file.

    Lines end at a newline, a carriage return or both together; pair_id only tells
    the lines of one read apart.
    """
    lines = spark.read.schema(TEXT_LINE).text(paths)
    return lines.select(F.monotonically_increasing_id().alias("pair_id"), F.col("_metadata.file_name").alias("list_name"), "value")
