"""Pair-list jobs: scoring listed pairs, evaluating the lists, checking them.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
Path features are computed once per job and shared by both lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulemine.plans import sqltext
from rulemine.operators import evaluation, lemmas, similarity
from rulemine.plans.corpus import (
    _distinct_fragments,
    corpus_instances,
    delivered_lines,
    instances_of,
    observations_of,
)
from rulemine.plans.features import ADDITIVE, PMI, corpus_features, features_of, stored_features
from rulemine.sources import pairs as pair_sources
from rulemine.sources import tables, workspace

SCORE_COLUMNS = ["label", "path1", "path2", "sim_x", "sim_y", "score"]


def listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair lines of both lists, labelled and normalized."""
    return similarity.normalize_pairs(pair_sources.all_pairs(tables.pair_lists(spark, data_dir)))


def labelled_scores(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Every distinct (label, path1, path2), self-pairs excluded, with its scores.

    Each distinct (path1, path2) is scored once, whichever lists name it, and
    the scores are joined back to the labels.
    """
    units = similarity.distinct_pairs(pairs, ("label",))
    scored = similarity.score_pairs(similarity.distinct_pairs(pairs), features)
    return units.join(scored, ["path1", "path2"]).select(*SCORE_COLUMNS)


def final_scores(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Labelled scores that are defined and non-zero, as a run reports them."""
    return similarity.nonzero_scores(labelled_scores(pairs, features))


def scored_lists(spark: SparkSession, data_dir: str, measure: str = ADDITIVE) -> DataFrame:
    return final_scores(listed_pairs(spark, data_dir), stored_features(spark, data_dir, measure))


# --- sources and pair shaping ------------------------------------------------


def scan_pairs(spark: SparkSession, data_dir: str, mode: str = "positive") -> DataFrame:
    """Pair lines of the list a run's mode selects, patterns as written."""
    return pair_sources.scan_pairs(tables.pair_lists(spark, data_dir), mode)


def normalize_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return listed_pairs(spark, data_dir).select("pair_id", "label", "path1", "path2", "inverted")


def pair_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.pair_endpoints(listed_pairs(spark, data_dir))


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    endpoints = similarity.pair_endpoints(listed_pairs(spark, data_dir))
    return similarity.pair_features(endpoints, stored_features(spark, data_dir))


def shared_fillers(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = similarity.distinct_pairs(listed_pairs(spark, data_dir))
    return similarity.shared_fillers(pairs, stored_features(spark, data_dir))


def path_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.path_similarity(listed_pairs(spark, data_dir), stored_features(spark, data_dir))


def nonzero_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.nonzero_scores(path_similarity(spark, data_dir))


def sort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.sort_scores(nonzero_scores(spark, data_dir))


def pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero additive scores of both lists, one row per (label, path1, path2)."""
    return scored_lists(spark, data_dir, ADDITIVE)


def pmi_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed pairs scored with pointwise mutual information weights."""
    return scored_lists(spark, data_dir, PMI)


def inverse_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.inverse_similarity(listed_pairs(spark, data_dir), stored_features(spark, data_dir))


def score_one_pair(
    spark: SparkSession, data_dir: str, path1: str = "X build Y", path2: str = "X construct Y"
) -> DataFrame:
    """How similar two patterns are over the whole corpus: exactly one row.

    Features are restricted to the two paths; the optimizer pushes that
    filter below the per-path aggregates, while the corpus-wide totals the
    weights need are still computed over everything.
    """
    written = spark.createDataFrame([(0, "query", path1, path2)], "pair_id long, label string, path1 string, path2 string")
    pair = similarity.normalize_pairs(written).select("path1", "path2")
    features = corpus_features(spark, data_dir).where(F.col("path").isin(_normalized(path1), _normalized(path2)))
    return similarity.score_pairs(pair, features)


def _normalized(pattern: str) -> str:
    return "X" + pattern[1:-1] + "Y" if pattern.startswith("Y") else pattern


# --- lemmatized corpus --------------------------------------------------------


def lemmatize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct corpus lines with head word and root verb replaced by their lemma."""
    table = lemmas.lemma_table(tables.lexicon(spark, data_dir))
    return lemmas.lemmatize_fragments(_distinct_fragments(spark, data_dir), table)


def lemma_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed pairs scored against the lemmatized corpus."""
    lexicon = tables.lexicon(spark, data_dir)
    workspace.shared_root(spark)
    features = features_of(observations_of(delivered_lines(spark, data_dir), lexicon)).checkpoint(eager=True)
    return final_scores(listed_pairs(spark, data_dir), features)


def lemma_path_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = delivered_lines(spark, data_dir)
    lemmatized = instances_of(lines, tables.lexicon(spark, data_dir))
    return lemmas.lemma_path_groups(instances_of(lines), lemmatized)


# --- evaluation -------------------------------------------------------------------


def evaluation_units(spark: SparkSession, data_dir: str, measure: str = ADDITIVE) -> DataFrame:
    return labelled_scores(listed_pairs(spark, data_dir), stored_features(spark, data_dir, measure))


def evaluate_pairs(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = evaluation.DEFAULT_THRESHOLDS
) -> DataFrame:
    return evaluation.evaluate_pairs(evaluation_units(spark, data_dir), thresholds)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.precision_recall_curve(evaluation_units(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.best_threshold(precision_recall_curve(spark, data_dir))


def measure_comparison(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = evaluation.DEFAULT_THRESHOLDS
) -> DataFrame:
    """The evaluation under the additive and the PMI weighting, side by side."""
    out = None
    for measure in (ADDITIVE, PMI):
        rows = evaluation.evaluate_pairs(evaluation_units(spark, data_dir, measure), thresholds).select(
            F.lit(measure).alias("measure"), "*"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.score_summary(pair_scores(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.approx_score_quantiles(pair_scores(spark, data_dir))


# --- pair-list checks -----------------------------------------------------------


def pair_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair-list line with the first reason it will not give a score, or 'ok'."""
    parsed = pair_sources.parse_pair_lines(tables.pair_lists(spark, data_dir))
    normalized = parsed.select(
        "pair_id",
        "label",
        "status",
        F.when(F.col("status").isNull(), F.struct("path1", "path2")).alias("_raw"),
    ).select("pair_id", "label", "status", F.col("_raw.path1").alias("path1"), F.col("_raw.path2").alias("path2"))
    norm = similarity.normalize_pairs(normalized.select("pair_id", "label", "path1", "path2")).select(
        "pair_id", "path1", "path2", "inverted"
    )
    lines = normalized.select("pair_id", "label", "status").join(norm, "pair_id")
    key = ["label", "path1", "path2", "inverted"]
    first = lines.where(F.col("status").isNull()).groupBy(*key).agg(F.min("pair_id").alias("_first"))
    paths = corpus_instances(spark, data_dir).select(F.col("path").alias("_seen")).distinct()
    seen1 = paths.select(F.col("_seen").alias("path1"), F.lit(True).alias("_seen1"))
    seen2 = paths.select(F.col("_seen").alias("path2"), F.lit(True).alias("_seen2"))
    checked = (
        lines.join(first, key, "left")
        .join(seen1, "path1", "left")
        .join(seen2, "path2", "left")
    )
    status = (
        F.when(F.col("status").isNotNull(), F.col("status"))
        .when((F.col("path1") == F.col("path2")) & ~F.col("inverted"), F.lit("self_pair"))
        .when(F.col("pair_id") > F.col("_first"), F.lit("repeated"))
        .when(F.col("_seen1").isNull() | F.col("_seen2").isNull(), F.lit("unseen"))
        .otherwise(F.lit("ok"))
    )
    return checked.select("pair_id", "label", "path1", "path2", status.alias("status"))


# --- the same results as plain SQL (see plans.sqltext) -------------------------

_PAIRS = sqltext.CORPUS + sqltext.WEIGHTS + sqltext.PAIRS
_THRESHOLDS = "(VALUES (0.1), (0.2), (0.3), (0.4), (0.5), (0.6), (0.7), (0.8), (0.9)) AS ts(t)"


def _evaluation(score: str) -> str:
    """Confusion counts and metrics of eval_units at the default thresholds."""
    return f"""SELECT CAST(t AS DOUBLE) AS threshold, tp, fp, fn, tn,
       CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision,
       CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall,
       2 * (CAST(tp AS DOUBLE) / nullif(tp + fp, 0)) * (CAST(tp AS DOUBLE) / nullif(tp + fn, 0))
         / nullif((CAST(tp AS DOUBLE) / nullif(tp + fp, 0)) + (CAST(tp AS DOUBLE) / nullif(tp + fn, 0)), 0) AS f1
FROM (SELECT t, count(*) FILTER (WHERE label = 'positive' AND {score} >= t) AS tp,
             count(*) FILTER (WHERE label <> 'positive' AND {score} >= t) AS fp,
             count(*) FILTER (WHERE label = 'positive' AND {score} < t) AS fn,
             count(*) FILTER (WHERE label <> 'positive' AND {score} < t) AS tn
      FROM eval_units, {_THRESHOLDS} GROUP BY t)"""


_CURVE = """SELECT threshold, tp, fp, n_pos - tp AS fn, n_neg - fp AS tn,
       CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision,
       CAST(tp AS DOUBLE) / nullif(n_pos, 0) AS recall,
       2 * (CAST(tp AS DOUBLE) / nullif(tp + fp, 0)) * (CAST(tp AS DOUBLE) / nullif(n_pos, 0))
         / nullif((CAST(tp AS DOUBLE) / nullif(tp + fp, 0)) + (CAST(tp AS DOUBLE) / nullif(n_pos, 0)), 0) AS f1
FROM (SELECT score AS threshold,
             sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
             sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
             (SELECT count(*) FILTER (WHERE label = 'positive') FROM eval_units) AS n_pos,
             (SELECT count(*) FILTER (WHERE label <> 'positive') FROM eval_units) AS n_neg
      FROM (SELECT score, count(*) FILTER (WHERE label = 'positive') AS pos,
                   count(*) FILTER (WHERE label <> 'positive') AS neg
            FROM eval_units GROUP BY score))
WHERE threshold > 0"""

SCAN_PAIRS_SQL = _PAIRS + (
    "SELECT pair_id, label, f[1] AS path1, f[2] AS path2 FROM pair_checked WHERE status IS NULL AND label = 'positive'"
)
NORMALIZE_PAIRS_SQL = _PAIRS + "SELECT pair_id, label, path1, path2, inverted FROM normalized"
_ENDPOINTS = "(SELECT path1, path2, 1 AS member, path1 AS path FROM units UNION ALL SELECT path1, path2, 2, path2 FROM units)"
PAIR_ENDPOINTS_SQL = _PAIRS + f"SELECT path1, path2, CAST(member AS INTEGER) AS member, path FROM {_ENDPOINTS}"
PAIR_FEATURES_SQL = _PAIRS + (
    f"SELECT e.path1, e.path2, CAST(e.member AS INTEGER) AS member, f.side, f.word, f.weight "
    f"FROM {_ENDPOINTS} e JOIN features f ON f.path = e.path"
)
SHARED_FILLERS_SQL = _PAIRS + "SELECT path1, path2, side, word, weight1, weight2 FROM shared"
PATH_SIMILARITY_SQL = _PAIRS + "SELECT path1, path2, sim_x, sim_y, score FROM scored"
NONZERO_SCORES_SQL = _PAIRS + (
    "SELECT path1, path2, sim_x, sim_y, score FROM scored WHERE score IS NOT NULL AND NOT isnan(score) AND score <> 0"
)
SORT_SCORES_SQL = _PAIRS + (
    "SELECT row_number() OVER (ORDER BY path2 || '@' || path1) AS position, path1, path2, score FROM scored "
    "WHERE score IS NOT NULL AND NOT isnan(score) AND score <> 0"
)
SCORE_ONE_PAIR_SQL = _PAIRS + """SELECT 'X build Y' AS path1, 'X construct Y' AS path2, sim_x, sim_y,
       CASE WHEN sim_x * sim_y >= 0 THEN sqrt(sim_x * sim_y) END AS score
FROM (SELECT coalesce((SELECT sum(f1.weight + f2.weight) FROM features f1 JOIN features f2
                       ON f2.side = f1.side AND f2.word = f1.word
                       WHERE f1.path = 'X build Y' AND f2.path = 'X construct Y' AND f1.side = 'X'), 0.0)
             / nullif(coalesce((SELECT total_x FROM totals WHERE path = 'X build Y'), 0.0)
                      + coalesce((SELECT total_x FROM totals WHERE path = 'X construct Y'), 0.0), 0.0) AS sim_x,
             coalesce((SELECT sum(f1.weight + f2.weight) FROM features f1 JOIN features f2
                       ON f2.side = f1.side AND f2.word = f1.word
                       WHERE f1.path = 'X build Y' AND f2.path = 'X construct Y' AND f1.side = 'Y'), 0.0)
             / nullif(coalesce((SELECT total_y FROM totals WHERE path = 'X build Y'), 0.0)
                      + coalesce((SELECT total_y FROM totals WHERE path = 'X construct Y'), 0.0), 0.0) AS sim_y)"""
PMI_PAIR_SCORES_SQL = _PAIRS + """SELECT l.label, s.path1, s.path2, s.sim_x, s.sim_y, s.score
FROM labelled l JOIN pmi_scored s ON s.path1 = l.path1 AND s.path2 = l.path2
WHERE s.score IS NOT NULL AND NOT isnan(s.score) AND s.score <> 0"""
INVERSE_SIMILARITY_SQL = _PAIRS + """, inv_units AS (
    SELECT DISTINCT label, path1, path2, reversed FROM normalized WHERE path1 <> path2 OR reversed <> 0
), inv_nums AS (
    SELECT u.label, u.path1, u.path2, u.reversed,
           sum(f1.weight + f2.weight) FILTER (WHERE s1 = 'X') AS num_x,
           sum(f1.weight + f2.weight) FILTER (WHERE s1 = 'Y') AS num_y
    FROM inv_units u
    JOIN (SELECT path, word, weight, side FROM features) f1 ON f1.path = u.path1
    CROSS JOIN LATERAL (SELECT CASE WHEN u.reversed = 1 THEN (CASE WHEN f1.side = 'X' THEN 'Y' ELSE 'X' END) ELSE f1.side END AS s1)
    JOIN features f2 ON f2.path = u.path2 AND f2.word = f1.word
         AND (CASE WHEN u.reversed = 2 THEN (CASE WHEN f2.side = 'X' THEN 'Y' ELSE 'X' END) ELSE f2.side END) = s1
    GROUP BY u.label, u.path1, u.path2, u.reversed
), inv_sims AS (
    SELECT u.label, u.path1, u.path2, u.reversed,
           coalesce(n.num_x, 0.0) / nullif(
               (CASE WHEN u.reversed = 1 THEN coalesce(t1.total_y, 0.0) ELSE coalesce(t1.total_x, 0.0) END)
             + (CASE WHEN u.reversed = 2 THEN coalesce(t2.total_y, 0.0) ELSE coalesce(t2.total_x, 0.0) END), 0.0) AS sim_x,
           coalesce(n.num_y, 0.0) / nullif(
               (CASE WHEN u.reversed = 1 THEN coalesce(t1.total_x, 0.0) ELSE coalesce(t1.total_y, 0.0) END)
             + (CASE WHEN u.reversed = 2 THEN coalesce(t2.total_x, 0.0) ELSE coalesce(t2.total_y, 0.0) END), 0.0) AS sim_y
    FROM inv_units u
    LEFT JOIN inv_nums n ON n.label = u.label AND n.path1 = u.path1 AND n.path2 = u.path2 AND n.reversed = u.reversed
    LEFT JOIN totals t1 ON t1.path = u.path1
    LEFT JOIN totals t2 ON t2.path = u.path2
)
SELECT label, path1, path2, CAST(reversed AS INTEGER) AS reversed, sim_x, sim_y, score
FROM (SELECT *, CASE WHEN sim_x * sim_y >= 0 THEN sqrt(sim_x * sim_y) END AS score FROM inv_sims)
WHERE score IS NOT NULL AND NOT isnan(score) AND score <> 0"""
LEMMATIZE_CORPUS_SQL = sqltext.lemmatized(
    sqltext.CORPUS + "SELECT line_id, head_word, tokens, n, malformed FROM corpus"
)
LEMMA_PAIR_SCORES_SQL = sqltext.lemmatized(
    _PAIRS + "SELECT label, path1, path2, sim_x, sim_y, score FROM final_scores"
)
EVALUATE_PAIRS_SQL = _PAIRS + _evaluation("score")
PRECISION_RECALL_CURVE_SQL = _PAIRS + _CURVE
BEST_THRESHOLD_SQL = _PAIRS + (
    f"SELECT threshold, precision, recall, f1 FROM ({_CURVE}) WHERE f1 IS NOT NULL "
    "ORDER BY f1 DESC, threshold ASC LIMIT 1"
)
MEASURE_COMPARISON_SQL = _PAIRS + (
    f"SELECT 'additive' AS measure, * FROM ({_evaluation('score')}) "
    f"UNION ALL SELECT 'pmi' AS measure, * FROM ({_evaluation('pmi_score')})"
)
SCORE_SUMMARY_SQL = _PAIRS + (
    "SELECT label, count(*) AS pairs, avg(score) AS mean_score, min(score) AS min_score, "
    "max(score) AS max_score, median(score) AS median_score FROM final_scores GROUP BY label"
)
PAIR_LIST_CHECK_SQL = _PAIRS + """, firsts AS (
    SELECT label, path1, path2, inverted, min(pair_id) AS first_id FROM normalized GROUP BY label, path1, path2, inverted
), seen AS (
    SELECT DISTINCT path FROM instances
)
SELECT c.pair_id, c.label, n.path1, n.path2,
       CASE WHEN c.status IS NOT NULL THEN c.status
            WHEN n.path1 = n.path2 AND NOT n.inverted THEN 'self_pair'
            WHEN c.pair_id > f.first_id THEN 'repeated'
            WHEN n.path1 NOT IN (SELECT path FROM seen) OR n.path2 NOT IN (SELECT path FROM seen) THEN 'unseen'
            ELSE 'ok' END AS status
FROM pair_checked c
LEFT JOIN normalized n ON n.pair_id = c.pair_id
LEFT JOIN firsts f ON f.label = n.label AND f.path1 = n.path1 AND f.path2 = n.path2 AND f.inverted = n.inverted"""
