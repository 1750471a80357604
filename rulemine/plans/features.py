"""Marginals, weights and per-path features over a corpus folder.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulemine.plans import sqltext
from rulemine.operators import weights
from rulemine.operators.ranking import top_rows
from rulemine.plans.corpus import corpus_instances, corpus_observations
from rulemine.sources import workspace

ADDITIVE = "additive"
PMI = "pmi"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    The corpus extraction is the costly part of every weight; the grouped
    tables below feed several totals that are joined back, and Spark does not
    reuse such branches, so each would parse and walk the corpus again.
    Storing the grouped table once makes the extraction run once, and cuts
    the lineage so a lost executor recomputes from the stored table.
    """
    workspace.shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def collapsed_of(observations: DataFrame) -> DataFrame:
    """The stored distinct observations with their copy counts."""
    return stored(weights.collapse(observations))


def stored_triples(observations: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The stored (path, slot, word) counts that weights and their totals derive from."""
    return stored(weights.counted_triples(weights.collapse(observations, by), by))


def features_of(observations: DataFrame, measure: str = ADDITIVE) -> DataFrame:
    """(path, side, word, weight) under the chosen measure."""
    if measure == ADDITIVE:
        triples = weights.weights_of_triples(stored_triples(observations))
        return weights.side_features(weights.assign_sides(triples))
    if measure == PMI:
        return weights.pmi_of_triples(stored(weights.role_triples(observations)))
    raise ValueError(f"unknown measure {measure!r}; use {ADDITIVE!r} or {PMI!r}")


def corpus_features(
    spark: SparkSession, data_dir: str, measure: str = ADDITIVE, inputs: Iterable[str] | None = None
) -> DataFrame:
    return features_of(corpus_observations(spark, data_dir, inputs), measure)


def stored_features(
    spark: SparkSession, data_dir: str, measure: str = ADDITIVE, inputs: Iterable[str] | None = None
) -> DataFrame:
    """Corpus features written once to the shared checkpoint folder and read back.

    Scoring plans read the features three or more times (both pair members
    and the side totals); reading a stored copy runs the extraction and the
    marginals once instead of once per branch, and cuts the lineage so a
    lost executor recomputes from the stored table, not from the corpus.
    """
    workspace.shared_root(spark)
    return corpus_features(spark, data_dir, measure, inputs).checkpoint(eager=True)


def slot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return weights.slot_totals(corpus_observations(spark, data_dir))


def distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return weights.distinct_observations(corpus_observations(spark, data_dir))


def path_slot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return weights.path_slot_totals(weights.distinct_observations(corpus_observations(spark, data_dir)))


def slot_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return weights.slot_word_totals(weights.distinct_observations(corpus_observations(spark, data_dir)))


def _collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return collapsed_of(corpus_observations(spark, data_dir))


def attach_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    return weights.marginals_of_collapsed(_collapsed(spark, data_dir))


def record_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return weights.record_weights(weights.marginals_of_collapsed(_collapsed(spark, data_dir)))


def triple_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return weights.weights_of_triples(stored_triples(corpus_observations(spark, data_dir)))


def assign_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return weights.assign_sides(triple_weights(spark, data_dir))


def side_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_features(spark, data_dir)


def side_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return weights.side_totals(corpus_features(spark, data_dir))


def pmi_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_features(spark, data_dir, PMI)


# --- corpus reports ---------------------------------------------------------


def top_fillers_of(features: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-weighted words per (path, side); ties by word, byte order."""
    order = [F.col("weight").desc(), F.col("word").asc()]
    return top_rows(features, ["path", "side"], order, k, ["word"], rank="rank").select(
        "path", "side", "rank", "word", "weight"
    )


def top_fillers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """What each relation typically connects: its k strongest fillers per side.

    Ranking runs in two rounds (salted, then per path and side), so a very
    common path is never sorted whole in one task.
    """
    return top_fillers_of(corpus_features(spark, data_dir), k)


def frequent_paths_of(instances: DataFrame, k: int = 100) -> DataFrame:
    """The k paths with the largest total count.

    Each task keeps its own best k paths first, so only k rows per partial
    aggregate meet in the final ranking, whatever the number of paths.
    """
    per_path = instances.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("n").cast("bigint").alias("total")
    )
    top = per_path.orderBy(F.col("total").desc(), F.col("path").asc()).limit(k)
    order = Window.orderBy(F.col("total").desc(), F.col("path").asc())
    return top.select("path", F.row_number().over(order).cast("int").alias("rank"), "lines", "total")


def frequent_paths(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return frequent_paths_of(corpus_instances(spark, data_dir), k)


def path_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path: instances, total count and distinct fillers and slot labels."""
    return (
        corpus_instances(spark, data_dir)
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("n").cast("bigint").alias("total"),
            F.count_distinct("x").alias("x_words"),
            F.count_distinct("y").alias("y_words"),
            F.count_distinct("slot_x").alias("x_slots"),
            F.count_distinct("slot_y").alias("y_slots"),
        )
    )


def slot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slot label: side, observations, total count, distinct paths and words."""
    return (
        corpus_observations(spark, data_dir)
        .groupBy("slot")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.sum("n").cast("bigint").alias("n_slot"),
            F.count_distinct("path").alias("paths"),
            F.count_distinct("word").alias("words"),
        )
        .select("slot", weights.side_of_slot(F.col("slot")).alias("side"), "observations", "n_slot", "paths", "words")
    )


def approx_filler_counts_of(rows: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated number of distinct words per (path, side), from one sketch at every size.

    ``rows`` are (path, side, word) rows, words possibly repeated.  With 2^14
    buckets a HyperLogLog sketch counts about a thousand words almost exactly and
    has a standard error under 1% beyond.  Sketches are merged on every task
    first, so a common path costs one row a task.
    """
    sketch = F.hll_sketch_agg("word", log2_buckets)
    return rows.groupBy("path", "side").agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_words"))


def approx_filler_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filler-vocabulary size per path and side, within about 1%."""
    return approx_filler_counts_of(stored_features(spark, data_dir))


def slot_skew(observations: DataFrame) -> DataFrame:
    """Share of all observations that each slot, each word and each (slot, word) holds.

    All three groupings come from one pass with map-side counts.  A grouping's other
    column reads ``*``.
    """
    sets = [[F.col("slot")], [F.col("word")], [F.col("slot"), F.col("word")]]
    rows = observations.select("slot", "word").groupingSets(sets, "slot", "word").agg(
        F.grouping("slot").alias("_any_slot"), F.grouping("word").alias("_any_word"), F.count(F.lit(1)).alias("observations")
    )
    counted = stored(rows)
    total = counted.where(F.col("_any_word") == 1).agg(F.sum("observations")).first()[0]
    any_slot, any_word = F.col("_any_slot") == 1, F.col("_any_word") == 1
    kind = F.when(any_word, "slot").when(any_slot, "word").otherwise("slot_word")
    return counted.select(
        kind.alias("kind"),
        F.when(any_slot, "*").otherwise(F.col("slot")).alias("slot"),
        F.when(any_word, "*").otherwise(F.col("word")).alias("word"),
        "observations",
        (F.col("observations") / F.lit(total).cast("double")).alias("share"),
    )


def slot_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which slots and words hold how much of the corpus, to size salting and broadcast limits."""
    return slot_skew(corpus_observations(spark, data_dir))


# --- the same results as plain SQL (see plans.sqltext) -------------------------

_WEIGHTS = sqltext.CORPUS + sqltext.WEIGHTS
SLOT_TOTALS_SQL = _WEIGHTS + "SELECT slot, n_slot FROM slot_sums"
DISTINCT_OBSERVATIONS_SQL = _WEIGHTS + "SELECT path, slot, word, n, x, y FROM collapsed"
PATH_SLOT_TOTALS_SQL = _WEIGHTS + "SELECT path, slot, n_path_slot FROM path_slot_sums"
SLOT_WORD_TOTALS_SQL = _WEIGHTS + "SELECT slot, word, n_slot_word FROM slot_word_sums"
ATTACH_MARGINALS_SQL = _WEIGHTS + (
    "SELECT path, slot, word, n, x, y, n_slot, n_path_slot, n_slot_word FROM counted"
)
RECORD_WEIGHTS_SQL = _WEIGHTS + "SELECT path, slot, word, n, x, y, weight FROM record_weighted"
TRIPLE_WEIGHTS_SQL = _WEIGHTS + "SELECT path, slot, word, weight FROM triples"
ASSIGN_SIDES_SQL = _WEIGHTS + "SELECT path, slot, word, weight, side FROM sided"
SIDE_FEATURES_SQL = _WEIGHTS + "SELECT path, side, word, weight FROM features"
SIDE_TOTALS_SQL = _WEIGHTS + "SELECT path, total_x, total_y FROM totals"
PMI_WEIGHTS_SQL = _WEIGHTS + "SELECT path, side, word, weight FROM pmi_features"
TOP_FILLERS_SQL = _WEIGHTS + (
    "SELECT path, side, rank, word, weight FROM (SELECT path, side, word, weight, "
    "CAST(row_number() OVER (PARTITION BY path, side ORDER BY weight DESC, word) AS INTEGER) AS rank "
    "FROM features) WHERE rank <= 10"
)
FREQUENT_PATHS_SQL = _WEIGHTS + (
    "SELECT path, rank, lines, total FROM (SELECT path, lines, total, "
    "CAST(row_number() OVER (ORDER BY total DESC, path) AS INTEGER) AS rank FROM "
    "(SELECT path, count(*) AS lines, CAST(sum(n) AS BIGINT) AS total FROM instances GROUP BY path)) "
    "WHERE rank <= 100"
)
PATH_CATALOG_SQL = _WEIGHTS + (
    "SELECT path, count(*) AS lines, CAST(sum(n) AS BIGINT) AS total, count(DISTINCT x) AS x_words, "
    "count(DISTINCT y) AS y_words, count(DISTINCT slot_x) AS x_slots, count(DISTINCT slot_y) AS y_slots "
    "FROM instances GROUP BY path"
)
SLOT_INVENTORY_SQL = _WEIGHTS + (
    "SELECT slot, CASE WHEN starts_with(slot, 'N') THEN 'X' ELSE 'Y' END AS side, count(*) AS observations, "
    "CAST(sum(n) AS BIGINT) AS n_slot, count(DISTINCT path) AS paths, count(DISTINCT word) AS words "
    "FROM observations GROUP BY slot"
)
SLOT_SKEW_REPORT_SQL = sqltext.CORPUS + sqltext.WEIGHTS + """SELECT kind, slot, word, count(*) AS observations,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM observations) AS share
FROM (SELECT 'slot' AS kind, slot, '*' AS word FROM observations
      UNION ALL SELECT 'word', '*', word FROM observations
      UNION ALL SELECT 'slot_word', slot, word FROM observations)
GROUP BY kind, slot, word"""
