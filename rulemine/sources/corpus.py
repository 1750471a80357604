"""Corpus sources: delivered lines, raw text files and the typed fragment table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulemine.functions.fragments import fence, is_malformed, line_count, line_fields, token_pieces, typed_tokens

UNUSED_INPUT = "NA"

TEXT_LINE = T.StructType([T.StructField("value", T.StringType())])


def used_inputs(inputs: Iterable[str] | None) -> list[str] | None:
    """The listed corpus files, without the 'NA' placeholders; None means all."""
    if inputs is None:
        return None
    return [name for name in inputs if name != UNUSED_INPUT]


def scan_corpus(lines: DataFrame, inputs: Iterable[str] | None = None) -> DataFrame:
    """One row per delivered corpus line of the listed files.

    ``lines`` holds delivered lines (line_id, shard, value, ...).  Re-delivered
    copies share a line_id and collapse to one row; equal text under different
    line_ids stays as separate rows.  'NA' entries of ``inputs`` are ignored
    and a listed file with no lines adds nothing.  The shard filter is a plain
    IN predicate, so it reaches the Parquet scan.
    """
    wanted = used_inputs(inputs)
    if wanted is not None:
        lines = lines.where(F.col("shard").isin(wanted))
    # Copies are whole-row repeats, so any one of them represents the line.
    return lines.dropDuplicates(["line_id"])


def text_lines(spark: SparkSession, paths: list[str], any_line_end: bool = False) -> DataFrame:
    """Lines of text files as ``value``; they end at a newline, or also at a carriage return or both."""
    reader = spark.read.schema(TEXT_LINE)
    return (reader if any_line_end else reader.option("lineSep", "\n")).text(paths)


def read_corpus_text(spark: SparkSession, paths: Iterable[str], any_line_end: bool = False) -> DataFrame:
    """Read raw corpus text files as (shard, value), one row per text line.

    The reader gets an explicit one-column schema, so no inference pass runs;
    'NA' placeholders are skipped.  ``shard`` is the file name.  Text files
    carry no line identity, so every line read counts as delivered once.
    """
    files = used_inputs(list(paths)) or []
    if not files:
        return spark.createDataFrame([], "shard string, value string")
    return text_lines(spark, files, any_line_end).select(F.col("_metadata.file_name").alias("shard"), "value")


def load_fragments(lines: DataFrame, keep: Iterable[str] = ("line_id",)) -> DataFrame:
    """Type each raw line: head_word, tokens, n and the malformed flag.

    ``keep`` names the input columns carried along (line_id by default).  The
    fences make every line be split once, not once for each column read from it.
    """
    split = fence(lines.select(*keep, line_fields(F.col("value")).alias("_fields")))
    pieces = fence(
        split.select(
            *keep,
            F.get("_fields", 0).alias("head_word"),
            token_pieces(F.get("_fields", 1)).alias("_pieces"),
            line_count(F.get("_fields", 2)).alias("n"),
        )
    )
    return pieces.select(
        *keep,
        "head_word",
        typed_tokens(F.col("_pieces")).alias("tokens"),
        "n",
        is_malformed(F.col("n"), F.col("_pieces")).alias("malformed"),
    )
