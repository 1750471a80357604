"""Find and remove long byte strings that occur more than once, across all texts.

A suffix array would bring equal strings together by sorting every suffix.  Its
bucket-pointer refinement (Schuermann and Stoye, 2007) sorts suffixes into
buckets by their first q bytes, then splits only the buckets that still matter
by the buckets found for other offsets.  The same idea runs here as shuffles:

1. Every string of ``length`` bytes is placed by its anchor, the q-gram with the
   lowest hash inside it.  Equal strings have equal anchors at the same offset,
   and neighbouring strings mostly share theirs, so a run of strings with one
   anchor is handled as one row.  Rows with the same anchor form a bucket.
2. In a bucket, runs with equal content are repeated as a whole.  Buckets of one
   run, or of equal runs only, are settled.
3. One run of each different content in the other buckets goes on: it is cut
   into shorter runs at fixed offsets from the anchor, and at last into single
   strings.  Their buckets are the bytes that all strings of a run share, so most
   runs that occur once are settled at each cut.

Hashes of 64 bits stand for byte strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulemine.llm.texts import keep_likely, known_id, mix, prefix_sums, read_documents, slices, span_hashes, stored, texts_of, utf8_values

LENGTH = 400
GRAM = 160
#: Offsets that the runs of each refinement step cover; the last must be 1.
STEPS = (16, 4, 1)

_RUN = ["doc_id", "text_hash", "start", "strings", "anchor", "offset", "content"]
_RUN_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
_RUN_SCHEMA = "doc_id bigint, text_hash bigint, start int, strings int, anchor bigint, offset int, content bigint"


def anchors(raw: np.ndarray, sums: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For the string at each start, the place of its anchor; the last one where hashes tie.

    Lowest values over a sliding window come from running minima within blocks,
    forwards and backwards (van Herk, 1992).
    """
    places = np.arange(len(raw) - gram + 1)
    # The place in the low half settles ties the same way in every window and text.
    low = np.uint64((1 << 32) - 1)
    ranks = (span_hashes(sums, places, places + gram) & ~low) | (len(places) - places).astype(np.uint64)
    width = length - gram + 1
    padded = np.full(-(-len(ranks) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranks)] = ranks
    blocks = padded.reshape(-1, width)
    forwards = np.minimum.accumulate(blocks, axis=1).ravel()
    backwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(ranks) - width + 1
    lowest = np.minimum(backwards[:count], forwards[width - 1 : width - 1 + count])
    return len(places) - (lowest & low).astype(np.int64)


def _runs(data: bytes, length: int, gram: int) -> list[np.ndarray]:
    """start, strings, anchor, offset, content of each run of strings with one anchor."""
    raw = np.frombuffer(data, np.uint8)
    sums = prefix_sums(raw)
    at = anchors(raw, sums, length, gram)
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    ends = np.append(starts[1:], len(at))
    places = at[starts]
    anchor = span_hashes(sums, places, places + gram)
    return [starts, ends - starts, anchor.view(np.int64), places - (ends - 1), span_hashes(sums, starts, ends - 1 + length).view(np.int64)]


def _batch(rows: list[tuple[int, int, list[np.ndarray]]]) -> pa.RecordBatch:
    lengths = [len(parts[0]) for _, _, parts in rows]
    columns = [np.repeat(np.array([row[i] for row in rows], np.int64), lengths) for i in (0, 1)]
    columns += [np.concatenate([np.zeros(0, np.int64), *(parts[i] for _, _, parts in rows)]) for i in range(5)]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _RUN_TYPES)], _RUN)


def _text_runs(documents: DataFrame, length: int, gram: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, hashes = batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist()
            found = zip(ids, hashes, utf8_values(batch.column("text")))
            yield _batch([(doc, key, _runs(data, length, gram)) for doc, key, data in found if len(data) >= length])

    return documents.select(known_id(), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, _RUN_SCHEMA)


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repeated, open): runs that occur again as a whole, and runs to refine.

    Contents are counted before rows move, so one that fills a third of the table
    adds one row a task.  Of each content in a bucket that holds several, one run
    is refined; for a content that occurs again it only serves as a witness for
    the others.
    """
    runs = stored(runs, "repeats")
    buckets = runs.groupBy("anchor").agg(F.count("*").alias("runs")).filter("runs > 1").select("anchor")
    runs = stored(keep_likely(runs, "anchor", stored(buckets, "repeats")), "repeats")
    # Equal content has an equal anchor at an equal offset; any one of its runs will do.
    others = [F.first(name).alias(name) for name in runs.columns if name != "content"]
    contents = stored(runs.groupBy("content").agg(F.count("*").alias("times"), *others), "repeats")
    several = stored(contents.groupBy("anchor").agg(F.count("*").alias("contents")).filter("contents > 1").select("anchor"), "repeats")
    again = stored(contents.filter("times > 1").select("content"), "repeats")
    return runs.join(again, "content", "left_semi").select("doc_id", "text_hash", "start", "strings"), contents.join(several, "anchor", "left_semi")


def _contexts(documents: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``runs`` with the bytes that their strings cover."""
    wanted = runs.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "strings", "anchor", "offset")).alias("runs"))
    wanted = stored(wanted, "repeats")
    texts = texts_of(documents, wanted).withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"])
    data = F.encode("text", "UTF-8")
    found = texts.join(wanted, ["doc_id", "text_hash"]).select("doc_id", "text_hash", data.alias("data"), F.explode("runs").alias("run"))
    covered = F.substring("data", F.col("run.start") + 1, F.col("run.strings") + length - 1)
    return found.select("doc_id", "text_hash", "run.*", covered.alias("bytes"))


def _cut(contexts: DataFrame, length: int, step: int) -> DataFrame:
    """Runs cut where the offset to the anchor is a multiple of ``step``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            numbers = [batch.column(name).to_numpy().astype(np.int64) for name in _RUN[:-1]]
            doc_id, text_hash, start, strings, anchor, offset = numbers
            data = batch.column("bytes").to_pylist()
            begins = np.cumsum([0, *map(len, data)])[:-1]
            # One entry per string: its row, its place in the row's run and its offset to the anchor.
            row = np.repeat(np.arange(len(strings)), strings)
            place = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
            offsets = (offset + strings - 1)[row] - place
            group = offsets // step
            first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0))
            last = np.append(first[1:], len(row)) - 1
            row, at = row[first], (begins[row] + place)[first]
            length_here = last - first + 1
            sums = prefix_sums(np.frombuffer(b"".join(data), np.uint8))
            content = span_hashes(sums, at, at + length_here - 1 + length)
            # Every string of a group of offsets holds the same core of bytes around the anchor.
            # Equal strings have equal cores, so the core is the bucket: a core of its own settles a run.
            core = at + offsets[first] - group[first] * step
            bucket = mix(span_hashes(sums, core, core - step + 1 + length) + group[first].astype(np.uint64))
            columns = [doc_id[row], text_hash[row], start[row] + place[first], length_here, bucket.view(np.int64), offsets[last], content.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(k.to_pandas_dtype())) for c, k in zip(columns, _RUN_TYPES)], _RUN)

    return contexts.mapInArrow(run, _RUN_SCHEMA)


def repeated_strings(documents: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(doc_id, text_hash, start, strings): all starts of strings of ``length`` bytes that occur again.

    A row covers ``strings`` neighbouring starts.  Strings never cross texts;
    the other occurrence may lie in the same text and overlap.  text_hash is
    xxhash64 of the text, which tells repeated ids apart; a null id comes as the
    lowest number.
    """
    found, unsettled = _settle(_text_runs(documents, length, gram))
    contexts = stored(_contexts(documents, unsettled, length), "repeats")
    for step in STEPS:
        again, unsettled = _settle(_cut(contexts, length, step))
        found = found.unionByName(again)
        contexts = _narrowed(contexts, unsettled, length)
    return found


def _narrowed(contexts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The part of each context that a run inside it covers."""
    inner = runs.select("doc_id", "text_hash", *[F.col(name).alias(f"_{name}") for name in ("start", "strings", "anchor", "offset")])
    inside = (F.col("_start") >= F.col("start")) & (F.col("_start") < F.col("start") + F.col("strings"))
    covered = F.substring("bytes", F.col("_start") - F.col("start") + 1, F.col("_strings") + length - 1)
    parts = contexts.select("doc_id", "text_hash", "start", "strings", "bytes").join(inner, ["doc_id", "text_hash"]).filter(inside)
    return parts.select("doc_id", "text_hash", F.col("_start").alias("start"), F.col("_strings").alias("strings"), F.col("_anchor").alias("anchor"), F.col("_offset").alias("offset"), covered.alias("bytes"))


def remove_repeats(documents: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): each text without the bytes that repeated strings cover.

    One row per row of ``documents``, of which only doc_id and text are read; a
    null text counts as empty.  ``spans`` are the removed byte ranges (start, end
    exclusive), joined where they touch, and ``kept`` the remaining bytes, which
    may cut a character.  All occurrences go, the first included.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    starts = repeated_strings(documents, length, gram)
    covered = starts.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("strings") - 1 + length).alias("end")))).alias("_covered")
    )
    covered = stored(covered, "repeats")
    same = (F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))) == F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return documents.join(covered, same, "left").select("doc_id", "text", "_covered").mapInArrow(_without, _KEPT)


_KEPT = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = utf8_values(batch.column("text"))
        all_spans, kept = [], []
        for data, covered in zip(texts, batch.column("_covered").to_pylist()):
            spans: list[dict[str, int]] = []
            for span in covered or []:
                if spans and span["start"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], span["end"])
                else:
                    spans.append(span)
            edges = [0, *(edge for span in spans for edge in (span["start"], span["end"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            all_spans.append(spans)
        columns = [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(all_spans, _SPANS), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats, and a digest of what is left."""
    left = remove_repeats(read_documents(spark, data_dir))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return left.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
