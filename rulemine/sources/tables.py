"""Explicit schemas and readers for the input tables.

Inputs are read with a declared schema, never inferred, so a malformed or
drifting file fails loudly instead of silently changing column types.  Each
reader selects only the columns it declares, which lets the Parquet scan
prune the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FRAGMENT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

FRAGMENT_REVISIONS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

PAIR_LISTS = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("pos", T.StringType()),
    ]
)

RUN_REQUESTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("mode", T.StringType()),
        T.StructField("inputs", T.ArrayType(T.StringType())),
    ]
)

SCHEMAS = {
    "fragment_lines": FRAGMENT_LINES,
    "fragment_revisions": FRAGMENT_REVISIONS,
    "pair_lists": PAIR_LISTS,
    "lexicon": LEXICON,
    "run_requests": RUN_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).select(*schema.fieldNames())


def fragment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fragment_lines")


def fragment_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fragment_revisions")


def pair_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_lists")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_requests")


def spread(df: DataFrame) -> DataFrame:
    """Rows dealt round-robin over the cluster's cores when the input has fewer splits.

    A small table stored as one or two Parquet row groups is read by as many
    tasks, which would leave the per-line parsing on one or two cores.  A
    large input already has more splits than cores and is returned as it is,
    with no shuffle.  The check reads only the plan, not the data.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
