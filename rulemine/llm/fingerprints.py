"""Bottom-k fingerprints of documents: small, mergeable sketches of word shingles.

A fingerprint holds the ``k`` smallest 64-bit hashes of a text's distinct
five-word shingles, ascending, as signed longs.  Equal texts have equal
fingerprints, and the fingerprint of several parts together is the ``k``
smallest hashes of the parts' fingerprints.  From two fingerprints follow
estimates of resemblance (Jaccard similarity), containment and the number of
distinct shingles, with a standard error of about ``1 / sqrt(k)``; sets of at
most ``k`` shingles are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulemine.llm.texts import shingle_set, slices, utf8_values, word_hashes

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_SHIFT = np.uint64(1 << 63)
_SPAN = float(1 << 64)


def add_fingerprints(
    df: DataFrame, texts: dict[str, str], k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``df`` with one fingerprint column per text column.

    ``texts`` maps each text column to the name of its fingerprint, which must
    not be a column of ``df`` yet.  The text columns named there are left out
    of the result, so long texts do not travel on.  A null or wordless text
    gives an empty fingerprint.
    """
    taken = sorted(set(texts.values()) & set(df.columns))
    if taken:
        raise ValueError(f"columns exist already: {taken}")
    kept = [field for field in df.schema if field.name not in texts]
    sketches = [T.StructField(name, T.ArrayType(T.LongType(), False), False) for name in texts.values()]

    def sketch(data: bytes) -> np.ndarray:
        # Flipping the top bit keeps the unsigned order when read as signed longs.
        return (shingle_set(word_hashes(data), shingle_words)[:k] ^ _SHIFT).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = {field.name: batch.column(field.name) for field in kept}
            for source, name in texts.items():
                rows = [sketch(data) for data in utf8_values(batch.column(source))]
                offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
                values = np.concatenate(rows) if rows else np.zeros(0, np.int64)
                columns[name] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, T.StructType(kept + sketches))


def _shared_view(a: Column, b: Column, k: int) -> tuple[Column, Column]:
    """The k smallest hashes of both sets together, and how many of them both sets hold."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, k)
    return union, F.size(F.array_intersect(union, F.array_intersect(a, b)))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated shared share of two shingle sets, 0 to 1; two empty sets give 1."""
    union, shared = _shared_view(a, b, k)
    return F.when(F.size(union) == 0, 1.0).otherwise(shared / F.size(union))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact up to ``k``, save at exactly ``k``."""
    share = (F.element_at(a, -1).cast("double") + _SPAN / 2) / _SPAN
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b holds too, 0 to 1; an empty ``a`` gives 1."""
    union, shared = _shared_view(a, b, k)
    total = F.when(F.size(union) < k, F.size(union).cast("double")).otherwise(distinct_shingles(union, k))
    both = total * shared / F.size(union)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def merge_fingerprints(df: DataFrame, keys: list[str], fingerprint: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One fingerprint per group of parts: that of all their texts' shingles together.

    Hashes are first cut to the k smallest within salted shares of a group, so
    a group with very many parts is never gathered in one task.
    """
    hashes = df.select(*keys, F.explode(fingerprint).alias("_hash"), F.pmod(F.xxhash64("_hash"), F.lit(64)).alias("_salt"))
    for by in ([*keys, "_salt"], keys):
        order = Window.partitionBy(*by).orderBy("_hash")
        hashes = hashes.distinct().withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= k).drop("_rank")
    merged = hashes.groupBy(*keys).agg(F.array_sort(F.collect_list("_hash")).alias(fingerprint))
    empty = F.array().cast("array<bigint>")
    groups = df.select(*keys).distinct().withColumn("_none", F.lit(True))
    same = [groups[key].eqNullSafe(merged[key]) for key in keys]
    return groups.join(merged, same, "left").select(
        *[groups[key] for key in keys], F.coalesce(merged[fingerprint], empty).alias(fingerprint)
    )


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as one string of fixed-width hexadecimal hashes."""
    return F.concat_ws("", F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0")))
