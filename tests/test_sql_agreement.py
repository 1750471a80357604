"""Each query agrees with its plain-SQL statement over the small tables.

The SQL statements (``plans/*.sql`` and the ``*_SQL`` constants) restate
the pipeline independently in DuckDB; results are compared as bags, with
doubles rounded to 9 places and NaN read as null.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from rulemine.plans import corpus, features, revisions, scoring


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


# The tables with nulls, repeated rows and repeated keys, for the core chain.
ODD_CASES = [
    (revisions.weights_revision_merge, revisions.WEIGHTS_REVISION_MERGE_SQL),
    (corpus.reject_reasons, corpus.REJECT_REASONS_SQL),
    (corpus.path_instances, corpus.PATH_INSTANCES_SQL),
    (features.triple_weights, features.TRIPLE_WEIGHTS_SQL),
    (features.pmi_weights, features.PMI_WEIGHTS_SQL),
    (scoring.path_similarity, scoring.PATH_SIMILARITY_SQL),
    (scoring.precision_recall_curve, scoring.PRECISION_RECALL_CURVE_SQL),
    (scoring.pair_list_check, scoring.PAIR_LIST_CHECK_SQL),
]


def _tables(folder):
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


@pytest.fixture(scope="module")
def small(data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = _tables(folder)
    yield folder, con
    con.close()


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    con = _tables(folder)
    yield folder, con
    con.close()


def _agree(spark, folder, con, query, sql):
    expected = Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())
    rows = query(spark, folder).collect()
    actual = Counter(tuple(_norm(tuple(v) if hasattr(v, "asDict") else v) for v in row) for row in rows)
    assert actual == expected


@pytest.mark.parametrize("query, sql", ODD_CASES, ids=[q.__name__ for q, _ in ODD_CASES])
def test_query_matches_sql_on_odd_rows(spark, odd, query, sql):
    _agree(spark, *odd, query, sql)
