"""How well scores separate the positive pair list from the negative one.

A unit is a distinct (label, path1, path2) listed pair, self-pairs excluded;
its score is the pair's similarity with an undefined score counted as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulemine.functions.ordering import with_positions, with_running_totals

DEFAULT_THRESHOLDS = [round(0.1 * i, 1) for i in range(1, 10)]
DEFAULT_QUANTILES = DEFAULT_THRESHOLDS


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def _metrics(tp: Column, fp: Column, fn: Column, tn: Column) -> list[Column]:
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = F.try_divide(2 * precision * recall, F.when(precision + recall != 0, precision + recall))
    return [
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"),
        tn.cast("bigint").alias("tn"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    ]


def labelled_units(units: DataFrame) -> DataFrame:
    """(label, score) with null scores as 0."""
    return units.select("label", F.coalesce(F.col("score"), F.lit(0.0)).alias("score"))


def evaluate_pairs(units: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Confusion counts, precision, recall and F1 at each threshold.

    Each unit is tested against every threshold by a generator over the
    literal threshold list, then counted with map-side partial aggregation.
    """
    scored = labelled_units(units)
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    tested = scored.select(
        "label", "score", F.explode(ts).alias("threshold")
    )
    pos = F.col("label") == "positive"
    hit = F.col("score") >= F.col("threshold")
    counts = tested.groupBy("threshold").agg(
        F.count_if(pos & hit).alias("tp"),
        F.count_if(~pos & hit).alias("fp"),
        F.count_if(pos & ~hit).alias("fn"),
        F.count_if(~pos & ~hit).alias("tn"),
    )
    return counts.select("threshold", *_metrics(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")))


def precision_recall_curve(units: DataFrame) -> DataFrame:
    """The evaluation at every distinct positive score, used as the threshold.

    Units are counted per distinct score, then running sums from the highest
    score down give the counts at or above each threshold.
    """
    scored = labelled_units(units)
    # The two list sizes are scalars: one aggregate row, used as literals.
    totals = scored.agg(
        F.count_if(F.col("label") == "positive").alias("n_pos"),
        F.count_if(F.col("label") != "positive").alias("n_neg"),
    ).first()
    per_score = (
        scored.groupBy("score")
        .agg(
            F.count_if(F.col("label") == "positive").alias("pos"),
            F.count_if(F.col("label") != "positive").alias("neg"),
        )
    )
    running = with_running_totals(per_score, [F.col("score").desc()], ["pos", "neg"])
    at = running.where(F.col("score") > 0)
    tp, fp = F.col("pos_cum"), F.col("neg_cum")
    n_pos, n_neg = F.lit(totals["n_pos"]).cast("bigint"), F.lit(totals["n_neg"]).cast("bigint")
    return at.select(F.col("score").alias("threshold"), *_metrics(tp, fp, n_pos - tp, n_neg - fp))


def best_threshold(curve: DataFrame) -> DataFrame:
    """The curve row with the largest F1; among equals the smallest threshold."""
    return (
        curve.where(F.col("f1").isNotNull())
        .orderBy(F.col("f1").desc(), F.col("threshold").asc())
        .limit(1)
        .select("threshold", "precision", "recall", "f1")
    )


def score_summary(scores: DataFrame) -> DataFrame:
    """Per label: pairs, mean, min, max and the exact median of the scores.

    The median comes from each score's rank within its label, computed by a
    parallel sort, so no label's scores are ever gathered into one task.
    """
    stats = scores.groupBy("label").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    ranked = with_positions(scores.select("label", "score"), [F.col("label"), F.col("score")], "_pos")
    first = ranked.groupBy("label").agg(F.min("_pos").alias("_first"))
    middle = (
        ranked.join(first, "label")
        .join(stats.select("label", "pairs"), "label")
        .withColumn("_rank", F.col("_pos") - F.col("_first") + 1)
        .where(
            (F.col("_rank") == F.floor((F.col("pairs") + 1) / 2))
            | (F.col("_rank") == F.ceil((F.col("pairs") + 1) / 2))
        )
        .groupBy("label")
        .agg(F.avg("score").alias("median_score"))
    )
    return stats.join(middle, "label").select("label", "pairs", "mean_score", "min_score", "max_score", "median_score")


def approx_score_quantiles(
    scores: DataFrame, quantiles: Sequence[float] = DEFAULT_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Per label, approximate quantiles with rank error about n / accuracy.

    The sketch is a fixed-size mergeable summary, so it aggregates partially
    on every task before one small merge per label.
    """
    qs = [float(q) for q in quantiles]
    sketch = scores.groupBy("label").agg(F.percentile_approx("score", qs, accuracy).alias("_values"))
    return sketch.select(
        "label",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("score"))),
    )
