"""Find secrets in texts with a trigram inverted index in front of the rules.

Each rule's pattern says which trigrams any match must hold.  The index lists,
for every trigram that a rule names, the documents that hold it.  Intersecting
those postings gives each rule's candidates, and only they are searched with
the pattern.  Rules without a mandatory trigram search every text.

Everything is built from DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulemine.llm.secret_rules import RULES, Query, SecretRule, trigram_query
from rulemine.llm.texts import read_documents, stored

BASE_KINDS = ("assign", "access", "hex")


def trigram_index(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given lower-case trigrams, once per document row."""
    lowered = F.lower("text")
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda trigram: F.contains(F.col("_lowered"), trigram))
    return documents.select("doc_id", lowered.alias("_lowered")).select("doc_id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query each document's postings satisfy."""
    spark = index.sparkSession
    rows = [
        (kind, number, len(clause), trigram)
        for kind, query in queries.items()
        for number, clause in enumerate(sorted(map(sorted, query)))
        for trigram in clause
    ]
    clauses = spark.createDataFrame(rows, "kind string, clause int, needed int, trigram string")
    hits = index.join(F.broadcast(clauses), "trigram").groupBy("doc_id", "kind", "clause", "needed").agg(F.countDistinct("trigram").alias("held"))
    return hits.filter("held = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def matches(text: Column, rule: SecretRule) -> Column:
    """Leftmost non-overlapping matches of a rule as array<struct<start, end, kind>>.

    Positions are code points, end exclusive.  Splitting at the pattern gives
    the text between matches, so running lengths give the positions.
    """
    between = F.split(text, rule.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    pieces = F.zip_with(
        F.zip_with(between, found, lambda gap, whole: F.struct(F.length(gap).alias("gap"), F.length(whole).alias("size"))),
        value,
        lambda place, kept: F.struct(place["gap"].alias("gap"), place["size"].alias("size"), F.length(kept).alias("kept")),
    )
    empty = F.array().cast("array<struct<start: int, end: int, kind: string>>")
    state = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + piece["gap"]
        end = start + F.coalesce(piece["size"], F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        keeps = F.coalesce(piece["kept"] >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keeps, F.array_append(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(pieces, state, step, lambda end: end["spans"])


def find_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """(doc_id, spans): every secret found in each document, by start and then rule order.

    One row per row of ``documents``; other columns are ignored.  Null text
    counts as empty and has no spans.  Spans of different rules may overlap.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({trigram for query in queries.values() for clause in query for trigram in clause})
    chosen = stored(candidates(trigram_index(docs, trigrams), queries), "secret-scan").withColumnRenamed("doc_id", "_doc_id")
    docs = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_doc_id"]), "left")

    empty = F.array().cast("array<struct<start: int, end: int, kind: string>>")
    order = F.array(*[F.lit(rule.kind) for rule in rules])
    found = []
    for rule in rules:
        test = F.array_contains("kinds", rule.kind) if rule.kind in queries else F.col("text").rlike(rule.pattern)
        found.append(F.when(test, matches(F.col("text"), rule)).otherwise(empty))
    ranked = F.transform(
        F.concat(*found), lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rule"), s["end"].alias("end"), s["kind"].alias("kind"))
    )
    spans = F.transform(F.array_sort(ranked), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return docs.select("doc_id", spans.alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the basic kinds, and all spans."""
    found = find_secrets(read_documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    basic = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(span_text(basic), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )
