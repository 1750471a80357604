"""Text-file sources: corpus files and pair-list files read as raw lines."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rulemine.operators import extraction
from rulemine.sources import corpus as corpus_sources
from rulemine.sources import pairs as pair_sources
from rulemine.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _write_lines(path, values):
    with open(path, "w", encoding="utf-8", newline="") as out:
        for value in values:
            out.write(value + "\n")


def test_corpus_text_files_parse_like_the_table(spark, folder, tmp_path):
    lines = tables.fragment_lines(spark, folder).dropDuplicates(["line_id"])
    shards = sorted(r.shard for r in lines.select("shard").distinct().collect())[:2]
    paths = []
    expected = Counter()
    for shard in shards:
        rows = lines.where(F.col("shard") == shard).orderBy("line_id").collect()
        path = str(tmp_path / shard)
        _write_lines(path, [r.value for r in rows])
        paths.append(path)
        expected[shard] = len(rows)
    read = corpus_sources.read_corpus_text(spark, [paths[0], "NA", paths[1]])
    assert Counter(r.shard for r in read.collect()) == expected

    from_text = extraction.analyze(corpus_sources.load_fragments(read.withColumn("line_id", F.lit(0)), ("shard",)))
    from_table = extraction.analyze(
        corpus_sources.load_fragments(lines.where(F.col("shard").isin(shards)), ("shard",))
    )
    assert Counter(tuple(r) for r in from_text.select("shard", "reason").collect()) == Counter(
        tuple(r) for r in from_table.select("shard", "reason").collect()
    )


def test_pair_text_file_keeps_every_line(spark, folder, tmp_path):
    pairs = tables.pair_lists(spark, folder).where(F.col("list_name") == "positive.tsv").orderBy("pair_id")
    values = [r.value for r in pairs.collect()]
    path = str(tmp_path / "positive.tsv")
    _write_lines(path, values)
    read = pair_sources.read_pair_text(spark, path, "positive.tsv")
    assert Counter(r.value for r in read.collect()) == Counter(values)
    scanned = pair_sources.scan_pairs(read, "POSITIVE")
    expected = pair_sources.scan_pairs(pairs, "positive")
    assert Counter((r.path1, r.path2) for r in scanned.collect()) == Counter(
        (r.path1, r.path2) for r in expected.collect()
    )
