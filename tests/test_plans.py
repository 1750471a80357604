"""Physical plans: no cross products, no per-row Python, filters at the scan."""

from __future__ import annotations

import os

import pytest

from rulemine.plans import corpus, features, scoring
from rulemine.sources import tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

QUERIES = [
    corpus.reject_reasons,
    corpus.path_instances,
    corpus.reject_summary,
    corpus.head_word_profile,
    features.triple_weights,
    features.pmi_weights,
    features.top_fillers,
    features.frequent_paths,
    scoring.path_similarity,
    scoring.pair_scores,
    scoring.evaluate_pairs,
    scoring.precision_recall_curve,
    scoring.lemma_pair_scores,
    scoring.pair_list_check,
]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cross_product_or_row_python(spark, folder, query):
    plan = _plan(query(spark, folder))
    for node in FORBIDDEN:
        assert node not in plan


def test_shard_filter_and_pruning_reach_the_scan(spark, folder):
    names = ["fragments-000-00.tsv", "NA", "fragments-000-01.tsv"]
    lines = corpus.delivered_lines(spark, folder, names).select("line_id", "value")
    plan = _plan(lines)
    pushed = plan[plan.index("PushedFilters: ["):]
    assert pushed[: pushed.index("ReadSchema")].count("In(shard, [fragments-000-00.tsv,fragments-000-01.tsv])") == 1
    assert "ReadSchema: struct<line_id:bigint,shard:string,value:string>" in plan


def test_small_input_is_spread_and_large_is_not(spark, folder):
    cores = spark.sparkContext.defaultParallelism
    lines = tables.fragment_lines(spark, folder)
    assert tables.spread(lines).rdd.getNumPartitions() >= min(cores, lines.rdd.getNumPartitions() * cores)
    wide = lines.repartition(cores + 3)
    assert tables.spread(wide) is wide
