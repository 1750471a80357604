"""Weights and scores on a small instance table, checked to 6 places."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rulemine.operators import extraction, similarity, weights

INSTANCES = [
    ("X cause Y", "smoke", "V:dobj:N", "cough", 10),
    ("X cause Y", "smoke", "V:dobj:N", "cancer", 4),
    ("X cause Y", "virus", "V:dobj:N", "fever", 6),
    ("X cause Y", "virus", "V:dobj:N", "fever", 6),
    ("X lead to Y", "smoke", "V::to:N", "cancer", 5),
    ("X lead to Y", "stress", "V::to:N", "fever", 3),
    ("X treat Y", "drug", "V:dobj:N", "fever", 8),
    ("X treat Y", "doctor", "V:dobj:N", "patient", 12),
    ("X result from Y", "cancer", "V::from:N", "smoke", 7),
    ("X come from Y", "wine", "V::from:N", "grape", 9),
    ("X go to Y", "doctor", "V::to:N", "town", 20),
]

ADDITIVE = {
    ("X cause Y", "X", "smoke"): 0.941609, ("X cause Y", "X", "virus"): 1.306252,
    ("X cause Y", "Y", "cancer"): 0.733969, ("X cause Y", "Y", "cough"): 0.624154,
    ("X cause Y", "Y", "fever"): 0.424883, ("X come from Y", "X", "wine"): 1.704748,
    ("X come from Y", "Y", "grape"): 0.328504, ("X go to Y", "X", "doctor"): 0.749237,
    ("X go to Y", "Y", "town"): 0.182322, ("X lead to Y", "X", "smoke"): 1.258040,
    ("X lead to Y", "X", "stress"): 2.134704, ("X lead to Y", "Y", "cancer"): 0.931558,
    ("X lead to Y", "Y", "fever"): 1.036092, ("X result from Y", "X", "cancer"): 1.935654,
    ("X result from Y", "Y", "smoke"): 0.496437, ("X treat Y", "X", "doctor"): 0.673729,
    ("X treat Y", "X", "drug"): 1.252763, ("X treat Y", "Y", "fever"): 0.462624,
    ("X treat Y", "Y", "patient"): 0.594707,
}
PMI = {
    ("X cause Y", "X", "smoke"): 0.936331, ("X cause Y", "X", "virus"): 1.241713,
    ("X cause Y", "Y", "cancer"): 0.430783, ("X cause Y", "Y", "cough"): 1.241713,
    ("X cause Y", "Y", "fever"): 0.591126, ("X come from Y", "X", "wine"): 2.302585,
    ("X come from Y", "Y", "grape"): 2.302585, ("X go to Y", "X", "doctor"): 1.034074,
    ("X go to Y", "Y", "town"): 1.504077, ("X lead to Y", "X", "smoke"): 1.085367,
    ("X lead to Y", "X", "stress"): 2.420368, ("X lead to Y", "Y", "cancer"): 1.832581,
    ("X lead to Y", "Y", "fever"): 0.383486, ("X result from Y", "X", "cancer"): 2.553900,
    ("X result from Y", "Y", "smoke"): 2.553900, ("X treat Y", "X", "doctor"): 0.523248,
    ("X treat Y", "X", "drug"): 1.504077, ("X treat Y", "Y", "fever"): 0.448025,
    ("X treat Y", "Y", "patient"): 1.504077,
}


@pytest.fixture(scope="module")
def observations(spark):
    rows = [(i + 1, p, "N:nsubj:V", x, sy, y, n) for i, (p, x, sy, y, n) in enumerate(INSTANCES)]
    inst = spark.createDataFrame(rows, "line_id long, path string, slot_x string, x string, slot_y string, y string, n long")
    return extraction.slot_observations(inst).cache()


def _as_dict(df):
    return {(r.path, r.side, r.word): r.weight for r in df.collect()}


def test_additive_weights(observations):
    got = _as_dict(weights.additive_features(observations))
    assert set(got) == set(ADDITIVE)
    for key, value in ADDITIVE.items():
        assert got[key] == pytest.approx(value, abs=1e-6), key


def test_pmi_weights(observations):
    got = _as_dict(weights.pmi_weights(observations))
    for key, value in PMI.items():
        assert got[key] == pytest.approx(value, abs=1e-6), key


def _pairs(spark, rows):
    return spark.createDataFrame(
        [(i, "positive", a, b) for i, (a, b) in enumerate(rows)], "pair_id long, label string, path1 string, path2 string"
    ).transform(similarity.normalize_pairs)


def test_scores(spark, observations):
    pairs = _pairs(spark, [("X cause Y", "X lead to Y"), ("X cause Y", "X treat Y"), ("X cause Y", "Y result from X"),
                           ("X cause Y", "X unseen Y"), ("X cause Y", "X cause Y")])
    for features, expected in [
        (weights.additive_features(observations), (0.389967, 0.833588, 0.570151, 0.312465)),
        (weights.pmi_weights(observations), (0.355696, 0.722813, 0.507052, 0.246494)),
    ]:
        scores = {(r.path1, r.path2): r for r in similarity.path_similarity(pairs, features).collect()}
        lead = scores[("X cause Y", "X lead to Y")]
        assert (lead.sim_x, lead.sim_y, lead.score) == pytest.approx(expected[:3], abs=1e-6)
        treat = scores[("X cause Y", "X treat Y")]
        assert treat.sim_x == 0 and treat.score == 0
        assert treat.sim_y == pytest.approx(expected[3], abs=1e-6)
        assert scores[("X cause Y", "X result from Y")].score == 0
        assert ("X cause Y", "X cause Y") not in scores
        final = {(r.path1, r.path2) for r in similarity.nonzero_scores(similarity.path_similarity(pairs, features)).collect()}
        assert final == {("X cause Y", "X lead to Y")}


def test_inverse_similarity(spark, observations):
    pairs = _pairs(spark, [("X cause Y", "Y result from X"), ("Y cause X", "Y cause X"), ("X cause Y", "X cause Y")])
    for features, expected in [
        (weights.additive_features(observations), (0.524012, 0.717899, 0.613342)),
        (weights.pmi_weights(observations), (0.737589, 0.619547, 0.675997)),
    ]:
        got = {(r.path1, r.path2, r.reversed): r for r in similarity.inverse_similarity(pairs, features).collect()}
        row = got[("X cause Y", "X result from Y", 2)]
        assert (row.sim_x, row.sim_y, row.score) == pytest.approx(expected, abs=1e-6)
        assert ("X cause Y", "X cause Y", 0) not in got


def test_symmetry(spark, observations):
    features = weights.additive_features(observations)
    pairs = _pairs(spark, [("X cause Y", "X lead to Y"), ("X lead to Y", "X cause Y")])
    rows = {(r.path1, r.path2): r.score for r in similarity.path_similarity(pairs, features).collect()}
    assert rows[("X cause Y", "X lead to Y")] == pytest.approx(rows[("X lead to Y", "X cause Y")], abs=1e-12)


def test_sort_scores(spark):
    scores = spark.createDataFrame(
        [("X b Y", "X a Y", 0.5), ("X a Y", "X b Y", 0.5), ("X A Y", "X c Y", 0.2)], "path1 string, path2 string, score double"
    )
    rows = [(r.position, r.path1, r.path2) for r in similarity.sort_scores(scores).orderBy("position").collect()]
    assert rows == [(1, "X b Y", "X a Y"), (2, "X a Y", "X b Y"), (3, "X A Y", "X c Y")]


def test_large_counts_do_not_wrap(spark):
    rows = [(1, "X cause Y", "N:nsubj:V", "a", "V:dobj:N", "b", 2_000_000_000),
            (2, "X cause Y", "N:nsubj:V", "c", "V:dobj:N", "d", 2_000_000_000)]
    inst = spark.createDataFrame(rows, "line_id long, path string, slot_x string, x string, slot_y string, y string, n long")
    totals = {r.slot: r.n_slot for r in weights.slot_totals(extraction.slot_observations(inst)).collect()}
    assert totals["N:nsubj:V"] == 4_000_000_000
    assert F is not None


def test_pairs_listed_both_ways_score_identically(spark, data_root):
    """Each unordered pair is scored once, so both listed directions carry the same bits."""
    import os

    from rulemine.plans import scoring

    rows = scoring.path_similarity(spark, os.path.join(data_root, "sf0.01")).collect()
    values = {(r.path1, r.path2): (r.sim_x, r.sim_y, r.score) for r in rows}
    mirrored = [(a, b) for (a, b) in values if (b, a) in values]
    assert mirrored
    for a, b in mirrored:
        assert repr(values[(a, b)]) == repr(values[(b, a)])
