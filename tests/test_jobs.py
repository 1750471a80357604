"""Jobs with stored state: reruns, restarts and per-run results."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from rulemine.sources import tables, workspace


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _frozen(value):
    if isinstance(value, list):
        return tuple(_frozen(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_frozen(v) for v in value)
    return value


def _bag(df):
    return Counter(tuple(_frozen(v) for v in row) for row in df.collect())


def test_snapshot_folder_follows_input_files(spark, tmp_path):
    data = tmp_path / "tables"
    table = data / "fragment_lines.parquet"
    table.mkdir(parents=True)
    (table / "part-0.parquet").write_bytes(b"first")
    before = workspace.job_folder(spark, "runs", str(data), ("fragment_lines",))
    assert workspace.job_folder(spark, "runs", str(data), ("fragment_lines",)) == before
    (table / "part-1.parquet").write_bytes(b"second")
    assert workspace.job_folder(spark, "runs", str(data), ("fragment_lines",)) != before
    assert workspace.job_folder(spark, "landing", str(data)) == workspace.job_folder(spark, "landing", str(data))
