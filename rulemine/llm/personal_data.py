"""Find personal data by format, and more of it by the words that introduce it.

E-mail and IP addresses, payment cards and phone numbers are found by their
format.  These finds are the seeds of a bootstrap: the words before a seed form
a lexical pattern, and other identifiers (words with several digits or an @)
that follow the same words become its instances.  Spark scores the graph of
patterns and instances in rounds: a pattern is as good as the share of its
instances that are believed to be personal data, an instance as good as its
best pattern.  Patterns that stay above a high bar then mark identifiers that no
format rule knows.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulemine.llm.texts import read_documents, slices, stored

KINDS = ("email", "ip", "card", "phone")
#: Prefix of the kind of a span found by context, such as likely_card.
LIKELY = "likely_"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where its first run of digits starts, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_IDENTIFIER = re.compile(r"(?<![^\s,;:!?\"'()|])[^\s,;:!?\"'()|]*[0-9@][^\s,;:!?\"'()|]*")
_WORD = re.compile(r"\w+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1)
        done = at + 1
        if start < at and found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", done)


def _is_card(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def by_format(text: str) -> list[Span]:
    """Personal data that its format gives away, by kind and then start."""
    spans = [Span("email", *place) for place in _emails(text)]
    if _DIGIT.search(text):
        # Parts are compared as text first: a part with very many digits need not become a number.
        small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
        spans += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(map(small, m[0].split(".")))]
        spans += [Span("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
        spans += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def identifiers(text: str, known: list[Span], context_words: int, least_digits: int) -> Iterator[tuple[str, str, str | None, int, int]]:
    """(pattern, instance, kind or None, start, end) of seeds and of other identifier-like words.

    The pattern is the words just before, lower case; a find with fewer words
    before it has none and is left out.
    """
    places = [(span.start, span.end, span.kind) for span in known]
    taken = sorted(places)
    for match in _IDENTIFIER.finditer(text) if known or _DIGIT.search(text) else ():
        if len(_DIGIT.findall(match[0])) >= least_digits or "@" in match[0].strip("@"):
            if not any(start < match.end() and match.start() < end for start, end, _ in taken):
                places.append((match.start(), match.end(), None))
    words = [match.span() for match in _WORD.finditer(text)] if places else []
    for start, end, kind in places:
        before = bisect_left(words, (start, 0))
        if before >= context_words:
            pattern = " ".join(text[first : min(last, start)] for first, last in words[before - context_words : before])
            yield pattern.lower(), text[start:end], kind, start, end


_FOUND = "doc_id bigint, text_hash bigint, spans array<struct<kind: string, start: int, end: int>>, uses array<struct<pattern: string, instance: string, kind: string, start: int, end: int>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_USE = pa.struct([("pattern", pa.string()), ("instance", pa.string()), ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def scan(documents: DataFrame, context_words: int = 2, least_digits: int = 5) -> DataFrame:
    """Format finds and pattern uses of every document, without its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans, uses = [], []
            for text in batch.column("text").to_pylist():
                found = by_format(text)
                spans.append([span._asdict() for span in found])
                uses.append([dict(zip(("pattern", "instance", "kind", "start", "end"), use)) for use in identifiers(text, found, context_words, least_digits)])
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "text_hash": batch.column("text_hash"),
                    "spans": pa.array(spans, pa.list_(_SPAN)),
                    "uses": pa.array(uses, pa.list_(_USE)),
                }
            )

    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash")).mapInArrow(run, _FOUND)


def score_patterns(uses: DataFrame, rounds: int = 3, least_seeds: int = 5, prior: float = 1.0) -> DataFrame:
    """(pattern, kind, score) of the patterns that introduce personal data.

    Takes uses (pattern, instance, kind), kind null for unknown identifiers.  A
    pattern needs ``least_seeds`` different seeds of a kind.  Its score is the
    believed share of its different instances, with ``prior`` doubtful ones
    added.  Tables written between rounds hold one row per pattern or edge.
    """
    edges = stored(uses.select("pattern", "instance").distinct(), "personal-data")
    seeds = uses.filter("kind is not null").select("instance", "kind", F.lit(1.0).alias("belief")).distinct()
    seeds = stored(seeds, "personal-data")
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    supported = (
        edges.join(seeds, "instance").groupBy("pattern", "kind").agg(F.count("*").alias("seeds")).filter(F.col("seeds") >= least_seeds)
    )
    supported = stored(supported.join(sizes, "pattern").select("pattern", "kind", "instances"), "personal-data")
    edges = stored(edges.join(supported.select("pattern").distinct(), "pattern", "left_semi"), "personal-data")
    beliefs = seeds
    for turn in range(rounds):
        sums = edges.join(beliefs, "instance").groupBy("pattern", "kind").agg(F.sum("belief").alias("believed"))
        scores = supported.join(sums, ["pattern", "kind"]).select(
            "pattern", "kind", (F.col("believed") / (F.col("instances") + prior)).alias("score")
        )
        scores = stored(scores, "personal-data")
        if turn < rounds - 1:
            spread = edges.join(scores, "pattern").select("instance", "kind", F.col("score").alias("belief"))
            beliefs = stored(spread.unionByName(seeds).groupBy("instance", "kind").agg(F.max("belief").alias("belief")), "personal-data")
    return scores


def find_personal_data(documents: DataFrame, least_score: float = 0.8) -> DataFrame:
    """(doc_id, text_hash, spans, likely): format finds and finds by context of every document.

    One row per row of ``documents``, of which only doc_id and text are read;
    null text counts as empty.  Positions are characters, end exclusive.
    ``likely`` holds spans of identifiers that follow a pattern scored at least
    ``least_score``; they never overlap the format finds.
    """
    found = stored(scan(documents), "personal-data")
    uses = found.select("doc_id", "text_hash", F.inline("uses"))
    good = score_patterns(uses).filter(F.col("score") >= least_score)
    best = good.groupBy("pattern").agg(F.max_by("kind", F.struct("score", "kind")).alias("found_kind"))
    span = F.struct(F.concat(F.lit(LIKELY), "found_kind").alias("kind"), "start", "end")
    extra = uses.filter("kind is null").join(best, "pattern").groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    extra = extra.agg(F.array_sort(F.collect_set(span)).alias("likely"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    return found.join(extra, same, "left").select("doc_id", "text_hash", "spans", F.coalesce("likely", none).alias("likely"))


def mask_personal_data(documents: DataFrame, column: str = "text") -> DataFrame:
    """``documents`` with every find in ``column`` replaced by its kind, such as <EMAIL>.

    Rows, other columns and null texts stay as they are.
    """
    found = find_personal_data(documents.select("doc_id", F.col(column).alias("text")))
    found = found.filter("size(spans) + size(likely) > 0").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.array_sort(F.transform(F.concat("spans", "likely"), _by_start)).alias("_spans")
    )
    found = stored(found.distinct(), "personal-data")
    same = documents["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(F.coalesce(documents[column], F.lit(""))) == found["_hash"])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cover(so_far: Column, span: Column) -> Column:
        # A find that overlaps the one before only adds what sticks out.
        gap = F.substring(column, so_far["at"] + 1, F.greatest(F.lit(0), span["start"] - so_far["at"]))
        mark = F.when(span["start"] >= so_far["at"], F.concat(gap, F.lit("<"), F.upper(span["kind"]), F.lit(">"))).otherwise("")
        return F.struct(F.greatest(span["end"], so_far["at"]).alias("at"), F.concat(so_far["text"], mark).alias("text"))

    rest = lambda end: F.concat(end["text"], F.substring(F.col(column), end["at"] + 1, F.length(column)))
    masked = F.when(F.col("_spans").isNull(), F.col(column)).otherwise(F.aggregate("_spans", start, cover, rest))
    joined = documents.join(found, same, "left").withColumn("_masked", masked)
    return joined.select(*[F.col("_masked").alias(name) if name == column else documents[name] for name in documents.columns])


def _by_start(span: Column) -> Column:
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest by format, and all spans."""
    found = find_personal_data(read_documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    text = lambda spans: F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    )
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(text("spans"), 256).alias("base_sha256"), text(F.concat("spans", "likely")).alias("spans")
    )
