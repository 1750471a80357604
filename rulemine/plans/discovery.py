"""Pair-list-free jobs: the similarity graph, nearest paths and paraphrase clusters.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulemine.operators import discovery
from rulemine.plans import sqltext
from rulemine.plans.features import stored_features
from rulemine.plans.scoring import labelled_scores, listed_pairs


def all_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full similarity graph: every pair of paths sharing a filler, scored."""
    return discovery.all_pair_scores(stored_features(spark, data_dir))


def discover_rules(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every path, its k most similar paths; no pair list needed."""
    return discovery.discover_rules(stored_features(spark, data_dir), k).select("path", "other", "score", "rank")


def approx_similar_paths(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Near neighbours of every path from a cheaper candidate set, scored exactly."""
    return discovery.approx_similar_paths(stored_features(spark, data_dir), k)


def neighbour_agreement(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Whether list-free discovery recovers the labelled pairs.

    One row per distinct listed (label, path1, path2), self-pairs excluded:
    the pair's score (null when undefined) and the rank of each pattern
    among the other's k nearest paths (null when it is not among them).
    Positive pairs found as mutual neighbours confirm the discovery; negative
    pairs found there point at fillers that do not separate meanings.
    """
    features = stored_features(spark, data_dir)
    scored = labelled_scores(listed_pairs(spark, data_dir), features)
    neighbours = discovery.discover_rules(features, k)
    forward = neighbours.select(
        F.col("path").alias("path1"), F.col("other").alias("path2"), F.col("rank").alias("rank_1to2")
    )
    backward = neighbours.select(
        F.col("other").alias("path1"), F.col("path").alias("path2"), F.col("rank").alias("rank_2to1")
    )
    return (
        scored.join(forward, ["path1", "path2"], "left")
        .join(backward, ["path1", "path2"], "left")
        .select("label", "path1", "path2", "score", "rank_1to2", "rank_2to1")
    )


def rule_components(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Clusters of mutual paraphrases: components of the graph of scores >= threshold."""
    features = stored_features(spark, data_dir)
    nodes = features.select(F.col("path").alias("node")).distinct()
    edges = (
        discovery.all_pair_scores(features)
        .where(F.col("score") >= threshold)
        .select(F.col("path1").alias("src"), F.col("path2").alias("dst"))
    )
    labels = discovery.connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("path"), F.col("label").alias("component"), F.col("size").cast("bigint").alias("size")
    )


# --- the same results as plain SQL (see plans.sqltext) -------------------------

_ALL_PAIRS_TAIL = """, candidates AS (
    SELECT DISTINCT f1.path AS path1, f2.path AS path2
    FROM features f1 JOIN features f2 ON f2.side = f1.side AND f2.word = f1.word AND f1.path < f2.path
), candidate_sims AS (
    SELECT c.path1, c.path2,
           coalesce(n.num_x, 0.0) / nullif(t1.total_x + t2.total_x, 0.0) AS sim_x,
           coalesce(n.num_y, 0.0) / nullif(t1.total_y + t2.total_y, 0.0) AS sim_y
    FROM candidates c
    LEFT JOIN (SELECT f1.path AS path1, f2.path AS path2,
                      sum(f1.weight + f2.weight) FILTER (WHERE f1.side = 'X') AS num_x,
                      sum(f1.weight + f2.weight) FILTER (WHERE f1.side = 'Y') AS num_y
               FROM features f1 JOIN features f2 ON f2.side = f1.side AND f2.word = f1.word AND f1.path < f2.path
               GROUP BY f1.path, f2.path) n ON n.path1 = c.path1 AND n.path2 = c.path2
    JOIN totals t1 ON t1.path = c.path1
    JOIN totals t2 ON t2.path = c.path2
), graph AS (
    SELECT path1, path2, sim_x, sim_y, sqrt(sim_x * sim_y) AS score
    FROM candidate_sims WHERE sim_x * sim_y > 0
)
"""
GRAPH_SQL = sqltext.CORPUS + sqltext.WEIGHTS + _ALL_PAIRS_TAIL
ALL_PAIR_SCORES_SQL = GRAPH_SQL + "SELECT path1, path2, sim_x, sim_y, score FROM graph"
_RANKED = """SELECT path, other, score, rank FROM (
    SELECT path, other, score,
           CAST(row_number() OVER (PARTITION BY path ORDER BY round(score, 9) DESC, other) AS INTEGER) AS rank
    FROM (SELECT path1 AS path, path2 AS other, score FROM graph UNION ALL SELECT path2, path1, score FROM graph))
WHERE rank <= 10"""
DISCOVER_RULES_SQL = GRAPH_SQL + _RANKED
NEIGHBOUR_AGREEMENT_SQL = (
    sqltext.CORPUS
    + sqltext.WEIGHTS
    + sqltext.PAIRS
    + _ALL_PAIRS_TAIL
    + f""", ranked AS ({_RANKED})
SELECT l.label, l.path1, l.path2, s.score, r1.rank AS rank_1to2, r2.rank AS rank_2to1
FROM labelled l
JOIN scored s ON s.path1 = l.path1 AND s.path2 = l.path2
LEFT JOIN ranked r1 ON r1.path = l.path1 AND r1.other = l.path2
LEFT JOIN ranked r2 ON r2.path = l.path2 AND r2.other = l.path1"""
)
RULE_COMPONENTS_SQL = sqltext.CORPUS + sqltext.WEIGHTS + """, candidates AS (
    SELECT DISTINCT f1.path AS path1, f2.path AS path2
    FROM features f1 JOIN features f2 ON f2.side = f1.side AND f2.word = f1.word AND f1.path < f2.path
), nums AS (
    SELECT f1.path AS path1, f2.path AS path2,
           sum(f1.weight + f2.weight) FILTER (WHERE f1.side = 'X') AS num_x,
           sum(f1.weight + f2.weight) FILTER (WHERE f1.side = 'Y') AS num_y
    FROM features f1 JOIN features f2 ON f2.side = f1.side AND f2.word = f1.word AND f1.path < f2.path
    GROUP BY f1.path, f2.path
), edges AS (
    SELECT c.path1 AS src, c.path2 AS dst FROM candidates c
    JOIN nums n ON n.path1 = c.path1 AND n.path2 = c.path2
    JOIN totals t1 ON t1.path = c.path1 JOIN totals t2 ON t2.path = c.path2
    WHERE sqrt((coalesce(n.num_x, 0.0) / nullif(t1.total_x + t2.total_x, 0.0))
             * (coalesce(n.num_y, 0.0) / nullif(t1.total_y + t2.total_y, 0.0))) >= 0.5
), links AS (
    SELECT src, dst FROM edges UNION SELECT dst, src FROM edges
), reach(node, origin) AS (
    SELECT DISTINCT path, path FROM features
    UNION
    SELECT l.dst, r.origin FROM reach r JOIN links l ON l.src = r.node
), labels AS (
    SELECT node AS path, min(origin) AS component FROM reach GROUP BY node
)
SELECT path, component, count(*) OVER (PARTITION BY component) AS size FROM labels"""
