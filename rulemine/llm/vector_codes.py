"""Compress vectors to short codes with one trained codebook per part of a vector.

A vector's components become whole numbers and are cut into equal parts.  Each part is
replaced by the number of the nearest entry in the codebook of its position (product
quantization; Jegou, Douze and Schmid, 2011).  Codebooks are trained in a fixed number
of rounds over all vectors.  Arithmetic is on whole numbers throughout, so that results
depend neither on the order of rows nor on how Spark splits them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulemine.llm.split_tree import SplitTree
from rulemine.llm.texts import slices, stored
from rulemine.operators.joins import broadcast_if_small

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024


def usable_vectors(vectors: DataFrame, vector: str, parts: int = PARTS) -> tuple[DataFrame, int]:
    """Rows whose vector can be coded, and the length of their vectors.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    So are those whose length differs from that of the smallest vec_id's vector that
    can be cut into ``parts``.
    """
    size = F.size(vector)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.filter(F.col(vector).isNotNull() & finite)
    first = kept.filter((size > 0) & (size % parts == 0)).orderBy(F.asc_nulls_last("vec_id"), vector).select(size).head()
    length = first[0] if first else 0
    return kept.filter(size == length) if length else kept.limit(0), length


def _whole(column: pa.Array, length: int, parts: int, scale: int) -> np.ndarray:
    """Rows by parts by places of floor(scale * x).

    Components too large for squared distances to fit 64 bits count as the largest that do.
    """
    most = isqrt((1 << 62) // length) // 2
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return np.clip(values, -most, most).astype(np.int64).reshape(-1, parts, length // parts)


def train_codebooks(
    vectors: DataFrame, vector: str, length: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> np.ndarray:
    """Codebooks, parts by entries by places, trained on all ``vectors``.

    They start as the parts of the smallest vec_ids' vectors.  Each round gives every
    vector's parts to their nearest entries and moves each entry to the floored mean of
    its parts.  Tasks send only sums per entry, however many vectors they read.
    """
    start = vectors.orderBy(F.asc_nulls_last("vec_id"), vector).select(vector).limit(entries).toArrow()
    books = _whole(start[vector].combine_chunks(), length, parts, scale).transpose(1, 0, 2)
    context = vectors.sparkSession.sparkContext

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        trees = [SplitTree(book) for book in known]
        totals, members = np.zeros(known.shape, np.int64), np.zeros(known.shape[:2], np.int64)
        for batch in slices(batches, 4000):
            values = _whole(batch.column(vector), length, parts, scale)
            for part, tree in enumerate(trees):
                nearest, _ = tree.nearest(values[:, part])
                np.add.at(totals[part], nearest, values[:, part])
                members[part] += np.bincount(nearest, minlength=known.shape[1])
        part, entry = np.nonzero(members)
        places = np.arange(known.shape[2])
        columns = [np.repeat(part, len(places)), np.repeat(entry, len(places)), np.tile(places, len(part)), totals[part, entry].ravel(), np.repeat(members[part, entry], len(places))]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["part", "entry", "place", "total", "members"])

    for _ in range(rounds if len(start) else 0):
        shared = context.broadcast(books)
        partial = vectors.select(vector).mapInArrow(sums, "part bigint, entry bigint, place bigint, total bigint, members bigint")
        moved = partial.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).toArrow()
        part, entry, place, total, members = (moved[name].to_numpy() for name in ("part", "entry", "place", "total", "members"))
        books = books.copy()
        books[part, entry, place] = total // members
    return books


def encode_vectors(vectors: DataFrame, vector: str, books: np.ndarray, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, code, error): two hex digits a part, and the squared distance to what they stand for."""
    parts, entries, places = books.shape
    if entries > 256:
        raise ValueError("a code holds two hex digits a part: at most 256 entries")
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    label = vectors.schema["label"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(book) for book in shared.value]
        for batch in slices(batches, 4000):
            values = _whole(batch.column(vector), parts * places, parts, scale)
            found = [tree.nearest(values[:, part]) for part, tree in enumerate(trees)]
            codes = np.stack([numbers for numbers, _ in found], 1).astype(np.uint8)
            errors = np.sum([distances for _, distances in found], axis=0, dtype=np.int64)
            columns = [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(errors)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    kinds = f"vec_id bigint, label {label.dataType.simpleString()}, code string, error bigint"
    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", vector).mapInArrow(encode, kinds)


def codebook_digest(books: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of every vector that can be coded.

    ``label_error`` is the error of all vectors with the same label, null labels together.
    Repeated ids are coded row by row; fewer vectors than entries make smaller codebooks;
    an empty table gives no rows.
    """
    usable, length = usable_vectors(vectors, vector)
    if not length:
        nothing = "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string"
        return vectors.sparkSession.createDataFrame([], nothing)
    books = train_codebooks(usable, vector, length)
    coded = stored(encode_vectors(usable, vector, books), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short code of every embedding, and how far it is from what it stands for."""
    return compress_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
