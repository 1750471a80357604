"""Lemmatizing the head word and root verb of corpus lines with a lexicon.

The lexicon is a table like any other and is joined, not collected: it is
broadcast when a count shows it small, and shuffled otherwise; either way
the corpus side is never pulled to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulemine.functions.fragments import root_position, token_at
from rulemine.operators.joins import broadcast_if_small


def lemma_table(lexicon: DataFrame) -> DataFrame:
    """(form, lemma) for forms with exactly one distinct lemma.

    Forms are matched exactly (case-sensitive, untrimmed); repeated rows do not
    matter, the tag is ignored, and a form with two or more lemmas is
    ambiguous and left out, so it stays unchanged.
    """
    return (
        lexicon.groupBy("form")
        .agg(F.count_distinct("lemma").alias("_lemmas"), F.min("lemma").alias("lemma"))
        .where(F.col("_lemmas") == 1)
        .select("form", "lemma")
    )


def lemmatize_fragments(fragments: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Replace head_word and the first root token's word by their lemmas.

    All other tokens, tags, head links, counts and flags are unchanged.
    """
    cols = fragments.columns
    # Head words are heavily skewed, so the lexicon is broadcast when its size allows.
    lemmas = broadcast_if_small(lemmas)
    head = lemmas.select(F.col("form").alias("_head_form"), F.col("lemma").alias("_head_lemma"))
    root = lemmas.select(F.col("form").alias("_root_form"), F.col("lemma").alias("_root_lemma"))
    with_root = fragments.withColumns(
        {
            "_root_pos": root_position(F.col("tokens")),
        }
    ).withColumn("_root_word", token_at(F.col("tokens"), F.col("_root_pos"))["word"])
    joined = with_root.join(head, F.col("head_word") == F.col("_head_form"), "left").join(
        root, F.col("_root_word") == F.col("_root_form"), "left"
    )
    tokens = F.transform(
        "tokens",
        lambda t, i: F.when(
            (i + 1 == F.col("_root_pos")) & F.col("_root_lemma").isNotNull(),
            t.withField("word", F.col("_root_lemma")),
        ).otherwise(t),
    )
    replaced = joined.withColumns(
        {
            "head_word": F.coalesce(F.col("_head_lemma"), F.col("head_word")),
            "tokens": tokens,
        }
    )
    return replaced.select(*cols)


def lemma_path_groups(surface: DataFrame, lemmatized: DataFrame) -> DataFrame:
    """Which surface paths collapse into each lemmatized path.

    Both inputs are path instances (line_id, path, n, ...).  Only lines with an
    instance in both are counted.
    """
    pairs = lemmatized.select("line_id", F.col("path").alias("lemma_path"), "n").join(
        surface.select("line_id", "path"), "line_id"
    )
    return pairs.groupBy("lemma_path", "path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("n").cast("bigint").alias("total")
    )
