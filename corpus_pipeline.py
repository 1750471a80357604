"""Clean a document table for training: five stages, each stored before the next.

1. Language: documents whose language cannot be told are dropped.
2. Near copies: of each group of similar documents, one stays.
3. Benchmarks: documents that hold a benchmark item are dropped.
4. Personal data: finds are replaced by their kind.
5. Mix: how many words to take from each document, towards target source weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulemine.llm import decontamination, jaccard_join, language, mixing, personal_data
from rulemine.llm.texts import read_documents, stored

LEAST_LANGUAGE_SCORE = 0.5


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells its rows apart, and that column's name.

    This is doc_id where every row has one of its own.  Otherwise rows get numbers in
    the order of their ids, null last, and are stored with them, so that every later
    read finds the same number.
    """
    counts = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if counts[0] == counts[1]:
        return docs, "doc_id"
    key = "_row"
    while key in docs.columns:
        key += "_"
    return stored(docs.orderBy(F.asc_nulls_last("doc_id")).withColumn(key, F.monotonically_increasing_id()), "pipeline-rows"), key


def by_row(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` as operators read them, with the row's key for doc_id."""
    return docs if key == "doc_id" else docs.withColumn("doc_id", F.col(key)).drop(key)


def without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``docs`` but for rows whose ``key`` is a doc_id of ``dropped``.

    The ids are stored first: where they are few, Spark then sees their size and
    sends them to the documents instead of moving the texts.
    """
    ids = stored(dropped.select(F.col("doc_id").alias(key)).distinct(), "pipeline-dropped")
    return docs.join(ids, key, "left_anti").select(*[name for name in docs.columns if name == "doc_id" or name != key])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised with a fair probability.

    Null texts and texts without a letter go; rows with null or repeated ids are judged one by one.
    """
    rows, key = numbered(docs)
    found = language.identify(by_row(rows, key), language.train(docs))
    return without(rows, key, found.filter((F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest id of each group of near copies; one of them where ids repeat."""
    rows, key = numbered(docs)
    return without(rows, key, jaccard_join.similar_documents(by_row(rows, key)).filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; of rows with the same id, only those that hold one go."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    rows, key = numbered(docs)
    return without(rows, key, decontamination.find_items(by_row(rows, key), benchmark))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with the words to take from each.

    Adds size, target and taken; columns of these names that the documents bring are replaced.
    """
    rows, key = numbered(docs.drop("size", "target", "taken"))
    mixed = mixing.mix_sources(by_row(rows, key)).filter("taken > 0")
    taken = mixed.select(F.col("doc_id").alias(key), "size", "target", "taken")
    return rows.join(taken, key).select(*[name for name in rows.columns if name == "doc_id" or name != key], "size", "target", "taken")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
