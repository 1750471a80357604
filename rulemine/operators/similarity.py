"""Scoring pairs of paths by the fillers they share.

For a side s, ``sim_s = sum over shared words of (w1 + w2) / (total1 + total2)``
and ``score = sqrt(sim_x * sim_y)``.  An undefined value (zero denominator,
negative product) is null rather than NaN.

Shared fillers are found with two equi-joins: the pairs meet the features
of their first path on ``path``, then the features of their second path on
``(path, side, word)``, the feature table's unique key.  Nothing is copied
per pair beyond the first path's features, and no (side, word) group is
ever expanded into all of its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulemine.functions.ordering import with_positions
from rulemine.functions.patterns import normalize_pattern, written_reversed
from rulemine.operators.weights import side_totals


def normalize_pairs(pairs: DataFrame) -> DataFrame:
    """Rewrite 'Y ... X' patterns as 'X ... Y' and flag pairs with exactly one reversed."""
    r1, r2 = written_reversed(F.col("path1")), written_reversed(F.col("path2"))
    return pairs.select(
        "pair_id",
        "label",
        normalize_pattern(F.col("path1")).alias("path1"),
        normalize_pattern(F.col("path2")).alias("path2"),
        (r1 != r2).alias("inverted"),
        F.when(r1 & ~r2, F.lit(1)).when(r2 & ~r1, F.lit(2)).otherwise(F.lit(0)).alias("reversed"),
    )


def distinct_pairs(pairs: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (keys..., path1, path2) with the two patterns different."""
    return pairs.where(F.col("path1") != F.col("path2")).select(*keys, "path1", "path2").distinct()


def pair_endpoints(pairs: DataFrame) -> DataFrame:
    """Each distinct pair listed under both of its paths (members 1 and 2)."""
    return distinct_pairs(pairs).select(
        "path1",
        "path2",
        F.posexplode(F.array("path1", "path2")).alias("member", "path"),
    ).select("path1", "path2", (F.col("member") + 1).cast("int").alias("member"), "path")


def pair_features(endpoints: DataFrame, features: DataFrame) -> DataFrame:
    """Each path's features copied to every pair that names it."""
    return endpoints.join(features, "path").select("path1", "path2", "member", "side", "word", "weight")


def _swap(side: Column) -> Column:
    return F.when(side == "X", F.lit("Y")).otherwise(F.lit("X"))


def shared_fillers(
    pairs: DataFrame,
    features: DataFrame,
    keys: tuple[str, ...] = (),
    swap1: Column | None = None,
    swap2: Column | None = None,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Words filling the same side of both patterns of a pair, with both weights.

    ``swap1`` and ``swap2`` are optional boolean columns of ``pairs``; where
    true, that member's sides X and Y trade places before matching.  ``side``
    in the result is in the first member's (possibly swapped) terms.
    ``by`` names key columns shared by pairs and features (such as a run id).
    """
    no = F.lit(False)
    units = pairs.select(
        *by, *keys, "path1", "path2", (swap1 if swap1 is not None else no).alias("_s1"),
        (swap2 if swap2 is not None else no).alias("_s2"),
    )
    first = features.select(
        *by, F.col("path").alias("path1"), F.col("side").alias("_side1"), "word", F.col("weight").alias("weight1")
    )
    second = features.select(
        *by, F.col("path").alias("path2"), F.col("side").alias("_side2"), "word", F.col("weight").alias("weight2")
    )
    side = F.when(F.col("_s1"), _swap(F.col("_side1"))).otherwise(F.col("_side1"))
    return (
        units.join(first, [*by, "path1"])
        .withColumn("side", side)
        .withColumn("_side2", F.when(F.col("_s2"), _swap(F.col("side"))).otherwise(F.col("side")))
        .join(second, [*by, "path2", "_side2", "word"])
        .select(*by, *keys, "path1", "path2", "side", "word", "weight1", "weight2")
    )


def similarity_columns(num_x: Column, num_y: Column, den_x: Column, den_y: Column) -> list[Column]:
    """sim_x, sim_y and score from side numerators and denominators."""
    sim_x = F.try_divide(num_x, F.when(den_x != 0, den_x))
    sim_y = F.try_divide(num_y, F.when(den_y != 0, den_y))
    product = sim_x * sim_y
    score = F.when(product >= 0, F.sqrt(product))
    return [sim_x.alias("sim_x"), sim_y.alias("sim_y"), score.alias("score")]


def score_pairs(
    pairs: DataFrame,
    features: DataFrame,
    keys: tuple[str, ...] = (),
    swap1: Column | None = None,
    swap2: Column | None = None,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Score every row of ``pairs``, which must be distinct on keys + (path1, path2).

    A pattern without features has totals 0, so its pair scores 0 or null.
    ``swap1`` / ``swap2`` swap a member's sides, as in ``shared_fillers``.

    The measure is symmetric, so each unordered pair is scored once, with
    its paths in byte order, and that one result serves both listed
    directions.  Both directions then carry bit-identical values (floating
    sums taken in another order could differ in the last place), and a pair
    listed both ways costs one score.
    """
    no = F.lit(False)
    units = pairs.select(
        *by, *keys, "path1", "path2", (swap1 if swap1 is not None else no).alias("_s1"),
        (swap2 if swap2 is not None else no).alias("_s2"),
    )
    flip = F.col("path1") > F.col("path2")
    oriented = units.withColumns(
        {
            "_c1": F.least("path1", "path2"),
            "_c2": F.greatest("path1", "path2"),
            "_cs1": F.when(flip, F.col("_s2")).otherwise(F.col("_s1")),
            "_cs2": F.when(flip, F.col("_s1")).otherwise(F.col("_s2")),
        }
    )
    canonical = oriented.select(
        *by,
        F.col("_c1").alias("path1"),
        F.col("_c2").alias("path2"),
        F.col("_cs1").alias("_s1"),
        F.col("_cs2").alias("_s2"),
    ).distinct()
    scored = _score_units(canonical, features, by).select(
        *by,
        F.col("path1").alias("_c1"),
        F.col("path2").alias("_c2"),
        F.col("_s1").alias("_cs1"),
        F.col("_s2").alias("_cs2"),
        "sim_x",
        "sim_y",
        "score",
    )
    return oriented.join(scored, [*by, "_c1", "_c2", "_cs1", "_cs2"]).select(
        *by, *keys, "path1", "path2", "sim_x", "sim_y", "score"
    )


def _score_units(units: DataFrame, features: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Scores of distinct (by, path1, path2, _s1, _s2) units, flags kept."""
    keys = ("_s1", "_s2")
    totals = side_totals(features, by)
    # The flags travel as keys under their own names; shared_fillers reads them as swaps.
    flagged = units.withColumns({"_f1": F.col("_s1"), "_f2": F.col("_s2")})
    shared = shared_fillers(flagged, features, ("_f1", "_f2"), F.col("_s1"), F.col("_s2"), by)
    both = F.col("weight1") + F.col("weight2")
    numerators = shared.groupBy(*by, F.col("_f1").alias("_s1"), F.col("_f2").alias("_s2"), "path1", "path2").agg(
        F.sum(F.when(F.col("side") == "X", both).otherwise(F.lit(0.0))).alias("num_x"),
        F.sum(F.when(F.col("side") == "Y", both).otherwise(F.lit(0.0))).alias("num_y"),
    )
    t1 = totals.select(*by, F.col("path").alias("path1"), F.col("total_x").alias("tx1"), F.col("total_y").alias("ty1"))
    t2 = totals.select(*by, F.col("path").alias("path2"), F.col("total_x").alias("tx2"), F.col("total_y").alias("ty2"))
    joined = (
        units.join(numerators, [*by, *keys, "path1", "path2"], "left")
        .join(t1, [*by, "path1"], "left")
        .join(t2, [*by, "path2"], "left")
        .fillna(0.0, ["num_x", "num_y", "tx1", "ty1", "tx2", "ty2"])
    )
    x1 = F.when(F.col("_s1"), F.col("ty1")).otherwise(F.col("tx1"))
    y1 = F.when(F.col("_s1"), F.col("tx1")).otherwise(F.col("ty1"))
    x2 = F.when(F.col("_s2"), F.col("ty2")).otherwise(F.col("tx2"))
    y2 = F.when(F.col("_s2"), F.col("tx2")).otherwise(F.col("ty2"))
    return joined.select(
        *by, "path1", "path2", *keys, *similarity_columns(F.col("num_x"), F.col("num_y"), x1 + x2, y1 + y2)
    )


def path_similarity(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Scores of every distinct listed pair, zero and undefined scores included."""
    return score_pairs(distinct_pairs(pairs), features)


def nonzero_scores(scores: DataFrame) -> DataFrame:
    """Scores that are defined and not zero, as the final output shows them."""
    score = F.col("score")
    return scores.where(score.isNotNull() & ~F.isnan(score) & (score != 0))


def sort_scores(scores: DataFrame) -> DataFrame:
    """Final scores in output-file order: ascending bytes of path2 '@' path1."""
    key = F.concat_ws("@", "path2", "path1")
    return with_positions(scores.select("path1", "path2", "score"), [key]).select(
        "position", "path1", "path2", "score"
    )


def inverse_similarity(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Score pairs where one pattern was written 'Y ... X' with that pattern's sides swapped.

    ``pairs`` are normalized pairs with label and ``reversed`` (0, 1 or 2).
    Member k's features and totals trade sides when ``reversed`` is k.  A
    reversed self-pair is scored; an unreversed one is dropped.
    """
    keys = ("label", "reversed")
    units = (
        pairs.where((F.col("path1") != F.col("path2")) | (F.col("reversed") != 0))
        .select(*keys, "path1", "path2")
        .distinct()
    )
    scored = score_pairs(units, features, keys, F.col("reversed") == 1, F.col("reversed") == 2)
    return nonzero_scores(scored).select("label", "path1", "path2", "reversed", "sim_x", "sim_y", "score")
