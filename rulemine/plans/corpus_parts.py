"""Scoring the listed pairs over parts of the corpus: historical periods, and fewer files."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulemine.functions.fragments import fence, strip_one_cr
from rulemine.operators import evaluation, extraction, similarity, weights
from rulemine.plans.corpus import analyzed_of, delivered_lines
from rulemine.plans.features import features_of, stored, stored_triples
from rulemine.plans.scoring import SCORE_COLUMNS, labelled_scores, listed_pairs

DEFAULT_SPAN = 50


def yearly_counts(value: Column) -> Column:
    """(year, n) of every 'year,count' field of a raw corpus line; other fields are left out."""
    rest = F.get(F.split(strip_one_cr(value), "\t", 4), 3)
    fields = F.filter(F.split(F.coalesce(rest, F.lit("")), "\t", -1), lambda field: field.rlike("^[0-9]+,[0-9]+\\z"))
    return F.transform(
        fields,
        lambda field: F.struct(
            F.substring_index(field, ",", 1).try_cast("bigint").alias("year"), F.substring_index(field, ",", -1).try_cast("bigint").alias("n")
        ),
    )


def period_counts(years: Column, span: int) -> Column:
    """(period, n) with the counts of each period summed, for periods with more than 0."""

    def period(entry: Column) -> Column:
        return entry["year"] - entry["year"] % span

    def total(wanted: Column) -> Column:
        return F.aggregate(years, F.lit(0).cast("bigint"), lambda sum_, entry: sum_ + F.when(period(entry) == wanted, entry["n"]).otherwise(0))

    periods = F.array_distinct(F.transform(years, period))
    summed = F.transform(periods, lambda wanted: F.struct(wanted.alias("period"), total(wanted).alias("n")))
    return F.filter(summed, lambda entry: entry["n"] > 0)


def period_instances(lines: DataFrame, span: int) -> DataFrame:
    """One relation instance per accepted line and period, with the period's count as ``n``.

    Years are summed within the row before anything is moved, so that a line with
    hundreds of them is one short row until it is parsed, and then one per period.
    """
    dated = fence(lines.select("line_id", "value", yearly_counts(F.col("value")).alias("years")))
    summed = fence(dated.select("line_id", "value", period_counts(F.col("years"), span).alias("periods")))
    analyzed = analyzed_of(summed, ("line_id", "periods"))
    instances = extraction.path_instances(analyzed, ("line_id", "periods")).dropDuplicates(["line_id"])
    return instances.select("line_id", "path", "slot_x", "x", "slot_y", "y", F.inline("periods"))


def period_pair_scores(spark: SparkSession, data_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Non-zero scores of the listed pairs in each period of ``span`` years, from its own counts alone.

    All periods are weighted and scored in one plan, keyed by period.
    """
    by = ("period",)
    triples = stored_triples(extraction.slot_observations(period_instances(delivered_lines(spark, data_dir), span), by), by)
    features = stored(weights.side_features(weights.assign_sides(weights.weights_of_triples(triples, by), by), by))
    labelled = similarity.distinct_pairs(listed_pairs(spark, data_dir), ("label",))
    # A pair can only score in periods that know its first path.
    seen = features.select("period", F.col("path").alias("path1")).distinct()
    pairs = stored(similarity.distinct_pairs(labelled).join(seen, "path1"))
    scored = similarity.nonzero_scores(similarity.score_pairs(pairs, features, by=by))
    return labelled.join(scored, ["path1", "path2"]).select("period", *SCORE_COLUMNS)


def halved_sizes(files: int, halvings: int) -> list[int]:
    """``files`` and what halving it again and again gives, each rounded up, without repeats."""
    sizes = [files]
    for _ in range(halvings):
        sizes.append(ceil(sizes[-1] / 2))
    return sorted(set(sizes), reverse=True)


def corpus_size_curve(spark: SparkSession, data_dir: str, halvings: int = 3) -> DataFrame:
    """How well the labelled lists are told apart by the first half, quarter, ... of the corpus files.

    One row per size: accepted lines, scored pairs and the best threshold with its
    precision, recall and F1.  The corpus is parsed once and each size reads the stored
    instances of its files.
    """
    analyzed = analyzed_of(delivered_lines(spark, data_dir), ("line_id", "shard"))
    instances = stored(extraction.path_instances(analyzed, ("line_id", "shard")).dropDuplicates(["line_id"]))
    names = [row.shard for row in delivered_lines(spark, data_dir).select("shard").distinct().orderBy("shard").collect()]
    pairs = stored(listed_pairs(spark, data_dir))
    rows = []
    for size in halved_sizes(len(names), halvings) if names else []:
        own = instances.where(F.col("shard").isin(names[:size]))
        units = stored(labelled_scores(pairs, stored(features_of(extraction.slot_observations(own)))))
        best = evaluation.best_threshold(evaluation.precision_recall_curve(units)).first()
        rows.append((size, own.count(), similarity.nonzero_scores(units).count(), *(best or [None] * 4)))
    return spark.createDataFrame(rows, "files bigint, lines_accepted bigint, pairs_scored bigint, threshold double, precision double, recall double, f1 double")
