"""Pick documents that look like a target text collection, by importance resampling.

Each document gets a weight from hashed word features (after Xie and others, 2023):
how much more frequent its features are in the target than in all documents.  Adding
random noise of the right shape and taking the highest sums draws without replacement
with probabilities that follow the weights.

A feature's bucket is its CRC-32 modulo the number of buckets.  Words are very unevenly
frequent, so features are counted in two ways.  The head, the most frequent words and
pairs of words, is looked up in a broadcast table of bounded size that holds each
word's CRC, from which a pair's CRC goes on, and each pair's bucket.  The tail is
hashed directly.  Both give the same buckets, so totals are exact whatever the head.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulemine.functions.ordering import with_positions
from rulemine.llm.texts import read_documents, slices, stored, utf8_values

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

#: Features in the broadcast head, and those a task counts before it hashes the rarest.
HEAD_FEATURES = 1 << 16
COUNTED_FEATURES = 1 << 18

# Bytes of a word are digits, letters and all bytes beyond ASCII; A-Z are lowered.
_WORD_BYTES = bytes(byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def features_of(words: list[bytes], longest: int) -> Iterator[bytes]:
    """All single words and, where ``longest`` is 2, all pairs of neighbours joined by a space."""
    yield from words
    if longest == 2:
        yield from (one + b" " + two for one, two in zip(words, words[1:]))


def count_buckets(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, list[bytes]]:
    """How many features of all texts fall in each bucket, and the most frequent features.

    A task counts features in a table of bounded size.  When that is full, the rarer
    half is hashed into the task's bucket totals and leaves the table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, table = np.zeros(buckets, np.int64), Counter()

        def settle(features: list[tuple[bytes, int]]) -> None:
            hashed = np.array([crc32(feature) % buckets for feature, _ in features], np.int64)
            np.add.at(totals, hashed, np.array([times for _, times in features], np.int64))

        for batch in slices(batches):
            for text in utf8_values(batch.column("text")):
                table.update(features_of(words_of(text), longest))
                if len(table) > COUNTED_FEATURES:
                    ordered = table.most_common()
                    settle(ordered[COUNTED_FEATURES // 2 :])
                    table = Counter(dict(ordered[: COUNTED_FEATURES // 2]))
        settle(list(table.items()))
        frequent = table.most_common(HEAD_FEATURES // 8)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.nulls(len(used), pa.binary()), pa.array(totals[used])], names)
        features = pa.array([feature for feature, _ in frequent], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.nulls(len(features), pa.int64()), features, pa.array([times for _, times in frequent], pa.int64())], names)

    names = ["bucket", "feature", "times"]
    counted = stored(texts.select("text").mapInArrow(run, "bucket bigint, feature binary, times bigint"), "importance-counts")
    totals = np.zeros(buckets, np.int64)
    sums = counted.filter("bucket is not null").groupBy("bucket").agg(F.sum("times").alias("times")).toArrow()
    totals[sums["bucket"].to_numpy()] = sums["times"].to_numpy()
    head = counted.filter("feature is not null").groupBy("feature").agg(F.sum("times").alias("times"))
    return totals, head.orderBy(F.desc("times"), "feature").limit(HEAD_FEATURES).toArrow()["feature"].to_pylist()


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of each bucket's share in the target over that in all documents."""
    buckets, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (all_documents + buckets) / ((s + 1) * (all_target + buckets))))
            for s, t in zip(documents.tolist(), target.tolist())
        ],
        np.int64,
    )


class BucketTable(dict):
    """Bucket of every feature: words of the head from their CRC, pairs of the head as stored, others hashed."""

    def __init__(self, head: list[bytes], buckets: int) -> None:
        self.buckets = buckets
        self.states = {feature: crc32(feature) for feature in head if b" " not in feature}
        super().__init__({word: state % buckets for word, state in self.states.items()})
        self.pairs = {tuple(feature.split(b" ")): crc32(feature) % buckets for feature in head if b" " in feature}

    def __missing__(self, word: bytes) -> int:
        return crc32(word) % self.buckets

    def find(self, words: list[bytes], longest: int) -> list[int]:
        found = list(map(self.__getitem__, words))
        if longest == 2:
            for pair in zip(words, words[1:]):
                bucket = self.pairs.get(pair)
                if bucket is None:
                    state = self.states.get(pair[0])
                    bucket = crc32(b" " + pair[1], crc32(pair[0]) if state is None else state) % self.buckets
                found.append(bucket)
        return found


def weigh_documents(documents: DataFrame, gains: np.ndarray, head: list[bytes], longest: int = 1) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the floored mean gain of a document's features, 0 without any."""
    shared = documents.sparkSession.sparkContext.broadcast((gains, head))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_gains, own_head = shared.value
        table = BucketTable(own_head, len(own_gains))
        for batch in slices(batches):
            rows = []
            for text in utf8_values(batch.column("text")):
                words = words_of(text)
                found = table.find(words, longest)
                rows.append((len(words), len(found), int(own_gains[found].sum()) // len(found) if found else 0))
            counts = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts)], ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
    )


def resample(
    documents: DataFrame, target: DataFrame, longest: int = 1, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; rank is null for those not drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, in order
    of their score, ties by doc_id.  The noise depends on ``seed`` and doc_id alone, so
    reruns agree; rows with the same id share it, and rows without one share theirs.
    A null text has no words.  An empty target makes rare features weigh more.
    """
    if longest not in (1, 2):
        raise ValueError("features are single words, or words and pairs")
    totals, head = count_buckets(documents, longest)
    wanted, _ = count_buckets(target, longest)
    weighed = weigh_documents(documents, bucket_gains(totals, wanted), head, longest)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.ln(-F.ln(uniform)))
    scored = stored(weighed.withColumn("score", (F.col("weight") + noise).cast("bigint")), "importance-scores")
    eligible = scored.filter(F.col("n_words") >= least_words)
    drawn = percent * eligible.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    placed = with_positions(eligible.select(*columns), [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features")], "rank")
    ranked = placed.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    short = scored.filter(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    return ranked.unionByName(short)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw documents that resemble the benchmark texts."""
    return resample(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
