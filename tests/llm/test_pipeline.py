"""The cleaning pipeline on rows with null and repeated ids and clashing columns."""

from __future__ import annotations

import random

import corpus_pipeline


def test_rows_are_kept_and_dropped_one_by_one(spark, tmp_path):
    draw = random.Random(12)
    words = {"en": "the of and house river green walks quickly under".split(), "de": "der und das Haus Fluss grün geht schnell unter".split()}

    def text(lang):
        return " ".join(draw.choice(words[lang]) + str(draw.randrange(1000)) for _ in range(30))

    langs = ["en", "de"] * 60
    rows = [(n, text(lang), lang, "web", "own") for n, lang in enumerate(langs)]
    copied = rows[0][1]
    item = " ".join(f"question{n}" for n in range(12))
    odd = [
        (None, text("en"), "en", "web", "null id"),
        (None, text("de"), "de", "web", "null id too"),
        (5, text("en"), "en", "web", "same id, other text"),
        (5, None, "en", "web", "no text"),
        (6, "½ ² ① 12", "en", "web", "no letter"),
        (None, copied, "en", "web", "copy"),
        (7, f"{text('en')} {item} {text('en')}", "en", "web", "leak"),
    ]
    schema = "doc_id bigint, text string, lang string, source string, size string"
    spark.createDataFrame(rows + odd, schema).selectExpr("*", "length(text) AS n_chars", "1 AS taken").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    kept = [row["size"] for row in docs.collect()]
    assert sorted(kept) == sorted(["own"] * len(rows) + ["null id", "null id too", "same id, other text"])
    made = corpus_pipeline.run(spark, str(tmp_path))
    found = made.collect()
    assert made.columns.count("size") == 1 and all(row["size"] == 30 and row.taken > 0 for row in found)
    # The only source is taken as a whole.
    assert len(found) == len(kept) and sum(row.doc_id is None for row in found) == 2
