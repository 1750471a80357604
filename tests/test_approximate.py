"""Approximate and composite queries checked against exact or brute-force results."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from rulemine.operators import discovery as discovery_ops
from rulemine.plans import corpus, discovery, features, scoring
from rulemine.plans.corpus import delivered_lines, instances_of
from rulemine.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_filler_counts_within_stated_error(spark, folder):
    estimates = {(r.path, r.side): r.est_words for r in features.approx_filler_counts(spark, folder).collect()}
    exact = Counter((r.path, r.side) for r in features.side_features(spark, folder).collect())
    assert set(estimates) == set(exact)
    close = 0
    for key, truth in exact.items():
        est = estimates[key]
        if truth <= 100:
            assert abs(est - truth) <= 1
        assert abs(est - truth) <= 0.10 * truth
        close += abs(est - truth) <= 0.05 * truth
    assert close >= 0.95 * len(exact)


def test_score_deciles_within_rank_error(spark, folder):
    scores = {}
    for r in scoring.pair_scores(spark, folder).collect():
        scores.setdefault(r.label, []).append(r.score)
    rows = scoring.approx_score_quantiles(spark, folder).collect()
    by_label = {}
    for r in rows:
        by_label.setdefault(r.label, []).append((r.q, r.score))
    assert set(by_label) == set(scores)
    for label, qs in by_label.items():
        values = sorted(scores[label])
        n = len(values)
        previous = None
        for q, score in sorted(qs):
            ranks = [i + 1 for i, v in enumerate(values) if v == score]
            assert ranks, "an estimate must be one of the scores"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
            assert previous is None or score >= previous
            previous = score


def test_approximate_neighbours_are_exact_and_recall(spark, folder):
    exact_pairs = {}
    for r in discovery.all_pair_scores(spark, folder).collect():
        exact_pairs[(r.path1, r.path2)] = r.score
        exact_pairs[(r.path2, r.path1)] = r.score
    approx = discovery.approx_similar_paths(spark, folder).collect()
    per_path = Counter(r.path for r in approx)
    assert max(per_path.values()) <= 10
    for r in approx:
        assert r.path != r.other
        assert r.score > 0
        assert r.score == pytest.approx(exact_pairs[(r.path, r.other)], abs=1e-9)
    found = {(r.path, r.other) for r in approx}
    top = [(r.path, r.other) for r in discovery.discover_rules(spark, folder).collect()]
    assert sum(pair in found for pair in top) >= 0.9 * len(top)


def test_lemma_path_groups_by_brute_force(spark, folder):
    surface = {r.line_id: r.path for r in corpus.path_instances(spark, folder).collect()}
    lemmatized = instances_of(delivered_lines(spark, folder), tables.lexicon(spark, folder)).collect()
    expected = Counter()
    totals = Counter()
    for r in lemmatized:
        if r.line_id in surface:
            expected[(r.path, surface[r.line_id])] += 1
            totals[(r.path, surface[r.line_id])] += r.n
    got = {(r.lemma_path, r.path): (r.lines, r.total) for r in scoring.lemma_path_groups(spark, folder).collect()}
    assert got == {key: (expected[key], totals[key]) for key in expected}


def test_capped_search_recall(spark, folder):
    """The capped candidate search alone, as used when exact search is too costly."""
    stored = features.stored_features(spark, folder)
    exact = {}
    for r in discovery_ops.all_pair_scores(stored).collect():
        exact[(r.path1, r.path2)] = exact[(r.path2, r.path1)] = r.score
    capped = discovery_ops.capped_similar_paths(stored, 10, max_paths_per_word=16).collect()
    for r in capped:
        assert r.score == pytest.approx(exact[(r.path, r.other)], abs=1e-9)
    top = [(r.path, r.other) for r in discovery_ops.discover_rules(stored, 10).collect()]
    found = {(r.path, r.other) for r in capped}
    assert sum(pair in found for pair in top) >= 0.9 * len(top)


def test_filler_counts_with_repeated_words(spark):
    rows = [("X a Y", "X", f"w{i % 7}") for i in range(50)]
    rows += [("X b Y", "Y", f"v{i}") for i in range(400)] * 2
    counted = {
        (r.path, r.side): r.est_words
        for r in features.approx_filler_counts_of(spark.createDataFrame(rows, "path string, side string, word string")).collect()
    }
    assert counted[("X a Y", "X")] == 7
    assert abs(counted[("X b Y", "Y")] - 400) <= 0.05 * 400



def test_components_of_a_long_chain(spark):
    from rulemine.operators.discovery import connected_components

    names = [f"p{i:03d}" for i in range(300)]
    chain = names[::2] + names[1::2]
    nodes = spark.createDataFrame([(name,) for name in names], "node string")
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src string, dst string")
    assert {row.label for row in connected_components(nodes, edges).collect()} == {"p000"}
