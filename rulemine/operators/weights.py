"""Marginal counts, association weights and per-path features.

The additive weight is ``ln((n + N(*,s,*)) / (N(p,s,*) + N(*,s,w)))`` with n
the count of one collapsed observation.  Its quirks are part of the measure
and are kept on purpose:

* the slot total counts every observation, while the path-slot and
  slot-word totals count observations collapsed on (path, slot, word, n, x,
  y), so repeated observations weigh in only once there;
* a triple's counts are never summed; when several observations share a
  (path, slot, word) the largest weight is kept.

``pmi_weights`` is the published alternative: pointwise mutual information
per (path, role, word) from summed counts, clamped at zero.

Every total is a grouped sum with map-side partial aggregation, so a hot
slot or word collapses to one row per map task before the shuffle.  Totals
are joined back on their full keys, the slot totals by broadcast after a
count shows them small and the slot-word totals so that a word on a large share
of all rows stays spread over tasks.  The weights join totals to one row per (path,
slot, word), not to every observation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulemine.operators.joins import broadcast_if_small, join_totals

OBSERVATION_KEY = ["path", "slot", "word", "n", "x", "y"]


def slot_totals(observations: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """N(*,s,*): every observation's count, repeats included.

    ``by`` names extra key columns (such as a run id) that scope every total
    in this module, so several corpora are weighted in one plan.
    """
    return observations.groupBy(*by, "slot").agg(F.sum("n").alias("n_slot"))


def distinct_observations(observations: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Collapse observations equal in path, slot, word, count and both fillers."""
    return observations.select(*by, *OBSERVATION_KEY).distinct()


def path_slot_totals(distinct_obs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """N(p,s,*) over collapsed observations."""
    return distinct_obs.groupBy(*by, "path", "slot").agg(F.sum("n").alias("n_path_slot"))


def slot_word_totals(distinct_obs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """N(*,s,w) over collapsed observations, across all paths."""
    return distinct_obs.groupBy(*by, "slot", "word").agg(F.sum("n").alias("n_slot_word"))


def collapse(observations: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct observation with ``copies``, how many observations it stands for.

    Repeated observations combine on the map side, so a line text repeated
    across files shuffles once per task, not once per copy.
    """
    return observations.groupBy(*by, *OBSERVATION_KEY).agg(F.count(F.lit(1)).alias("copies"))


def marginals_of_collapsed(collapsed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each row of ``collapse`` with its three marginal totals.

    Every total derives from the one collapsed table: copies of an
    observation share its count, so the slot total over all observations is
    the sum of ``n * copies``, and the other two sum ``n`` once per row.
    """
    slot_sums = collapsed.groupBy(*by, "slot").agg(F.sum(F.col("n") * F.col("copies")).alias("n_slot"))
    # A few slot labels hold most observations; joining their totals by
    # broadcast keeps those labels from landing in one shuffle partition.
    return marginals_of(collapsed.drop("copies"), broadcast_if_small(slot_sums), by)


def attach_marginals(observations: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each collapsed observation with its three marginal totals."""
    return marginals_of_collapsed(collapse(observations, by), by)


def marginals_of(distinct_obs: DataFrame, slot_sums: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Join collapsed observations with given slot totals and their own two totals."""
    counted = _with_own_totals(distinct_obs.join(slot_sums, [*by, "slot"]), distinct_obs, by)
    return counted.select(*by, *OBSERVATION_KEY, "n_slot", "n_path_slot", "n_slot_word")


def _with_own_totals(rows: DataFrame, counts: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """``rows`` with the path-slot and slot-word totals of ``counts``, common paths and words spread."""
    rows = join_totals(rows, _summed(counts, [*by, "path", "slot"], "n_path_slot"), [*by, "path", "slot"], "n_path_slot")
    return join_totals(rows, _summed(counts, [*by, "slot", "word"], "n_slot_word"), [*by, "slot", "word"], "n_slot_word")


def _summed(counts: DataFrame, keys: list[str], total: str, n: str = "n") -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum(n).alias(total), F.count(F.lit(1)).alias("key_rows"))


def additive_weight(n, n_slot, n_path_slot, n_slot_word):
    top = n.cast("double") + n_slot.cast("double")
    bottom = n_path_slot.cast("double") + n_slot_word.cast("double")
    return F.ln(F.try_divide(top, bottom))


def record_weights(counted: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Additive weight of each collapsed observation."""
    weight = additive_weight(F.col("n"), F.col("n_slot"), F.col("n_path_slot"), F.col("n_slot_word"))
    return counted.select(*by, *OBSERVATION_KEY, weight.alias("weight"))


def triple_weights(weighted: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One weight per (path, slot, word): the largest of its observations."""
    return weighted.groupBy(*by, "path", "slot", "word").agg(F.max("weight").alias("weight"))


def corpus_weights(observations: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Observations to the additive (path, slot, word, weight) table."""
    return weights_of_collapsed(collapse(observations, by), by)


def weights_of_collapsed(collapsed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The additive (path, slot, word, weight) table from a ``collapse`` result."""
    return weights_of_triples(counted_triples(collapsed, by), by)


def counted_triples(collapsed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (path, slot, word) with all that its weight and the totals need.

    All observations of a triple share its three totals, so its largest weight is
    that of its largest count, ``most``.  A word that fills a slot in half of all
    lines then meets its total once per path, not once per line.  Every total
    derives from this table, so a job that stores it groups observations once.
    """
    return collapsed.groupBy(*by, "path", "slot", "word").agg(
        F.max("n").alias("most"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("copies")).alias("delivered")
    )


def weights_of_triples(triples: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The additive (path, slot, word, weight) table from ``counted_triples``."""
    slot_sums = triples.groupBy(*by, "slot").agg(F.sum("delivered").alias("n_slot"))
    counted = _with_own_totals(triples.join(broadcast_if_small(slot_sums), [*by, "slot"]).drop("n", "delivered"), triples, by)
    weight = additive_weight(F.col("most"), F.col("n_slot"), F.col("n_path_slot"), F.col("n_slot_word"))
    return counted.select(*by, "path", "slot", "word", weight.alias("weight"))


def side_of_slot(slot):
    """Side X for a slot label starting with N, else Y (whatever the true role)."""
    return F.when(slot.startswith("N"), F.lit("X")).otherwise(F.lit("Y"))


def assign_sides(weights: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return weights.select(*by, "path", "slot", "word", "weight", side_of_slot(F.col("slot")).alias("side"))


def side_features(sided: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One weight per (path, side, word): the largest over the side's slots."""
    return sided.groupBy(*by, "path", "side", "word").agg(F.max("weight").alias("weight"))


def additive_features(observations: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Observations to (path, side, word, weight) under the additive measure."""
    return side_features(assign_sides(corpus_weights(observations, by), by), by)


def side_totals(features: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per path, the sums of its side-X and side-Y weights (0 for an empty side)."""
    return features.groupBy(*by, "path").agg(
        F.sum(F.when(F.col("side") == "X", F.col("weight")).otherwise(F.lit(0.0))).alias("total_x"),
        F.sum(F.when(F.col("side") == "Y", F.col("weight")).otherwise(F.lit(0.0))).alias("total_y"),
    )


def pmi_weights(observations: DataFrame) -> DataFrame:
    """Pointwise mutual information per (path, side = role, word), clamped at 0.

    Counts are summed over all observations (no collapsing), with the true
    role of the filler in place of the slot label.
    """
    return pmi_of_triples(role_triples(observations))


def role_triples(observations: DataFrame) -> DataFrame:
    """N(p,r,w): counts summed per path, true role (as side) and word."""
    return observations.groupBy("path", F.col("role").alias("side"), "word").agg(F.sum("n").alias("n_prw"))


def pmi_of_triples(triples: DataFrame) -> DataFrame:
    """PMI weights, clamped at 0, from ``role_triples``."""
    by_role = triples.groupBy("side").agg(F.sum("n_prw").alias("n_r"))
    ratio = F.try_divide(
        F.col("n_prw").cast("double") * F.col("n_r").cast("double"),
        F.col("n_pr").cast("double") * F.col("n_rw").cast("double"),
    )
    counted = triples.join(F.broadcast(by_role), "side")  # two roles
    for keys, total in ((["path", "side"], "n_pr"), (["side", "word"], "n_rw")):
        counted = join_totals(counted, _summed(triples, keys, total, "n_prw"), keys, total)
    return counted.select("path", "side", "word", F.greatest(F.lit(0.0), F.ln(ratio)).alias("weight"))


def path_vectors(sided: DataFrame) -> DataFrame:
    """One row per path with all its (side, word, weight) features, sorted.

    A (side, word) appears once per slot it filled.  This collects a path's
    features into one row, so it is meant for export; scoring works on the
    long feature table instead.
    """
    feature = F.struct(F.col("side"), F.col("word"), F.col("weight"))
    return sided.groupBy("path").agg(F.sort_array(F.collect_list(feature)).alias("features"))
