"""Reading text tables, hashing their words and storing intermediate results.

Words are maximal runs of anything but ASCII white space, compared with A-Z
lowered; every operator of this package that counts or compares words uses
this one definition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulemine.sources import workspace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bits that tell hashed keys apart: four megabytes, whatever the number of keys.
KEY_BITS = 1 << 25

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps then read only the columns they need, and a lost executor
    costs a re-read instead of a recomputation of everything before.  Spark
    deletes the shuffle files of a finished step when the driver's JVM collects
    its garbage, so that is asked for here; else a job of many steps would fill
    the disks.
    """
    folder = workspace.fresh_folder(df.sparkSession, job)
    df.write.parquet(folder)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def utf8_values(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty text."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def known_id() -> Column:
    """doc_id with the lowest number for null, so that rows without an id can be found again."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("doc_id")


def keep_likely(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``, and a few others; neither may hold nulls.

    Use it before a join with a table that holds few of many keys: a bit per
    hashed key keeps most other rows from being moved.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(KEY_BITS))
    marks = keys.select((bit + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
    flags = np.zeros(KEY_BITS >> 3, np.uint8)
    for mark in marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect():
        own = np.frombuffer(mark["bits"], np.uint8)
        flags[(mark["bucket"] - 1) * len(own) :][: len(own)] = own
    shared, columns = df.sparkSession.sparkContext.broadcast(flags), df.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4000):
            bits = batch.column("_bit").to_numpy()
            wanted = shared.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1
            yield batch.filter(pa.array(wanted.astype(bool))).select(columns)

    return df.withColumn("_bit", bit).mapInArrow(keep, df.schema)


def texts_of(documents: DataFrame, members: DataFrame) -> DataFrame:
    """(doc_id, text) of documents whose id is in ``members``, and of a few others.

    Null ids come as the lowest number.
    """
    return keep_likely(documents.select(known_id(), "text"), "doc_id", members)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that copies of long texts stay few."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order and low bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""
    if len(_powers[0]) < length:
        size = 1 << (length - 1).bit_length()
        for slot, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[slot] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def prefix_sums(raw: np.ndarray) -> np.ndarray:
    """Polynomial hash sums of every prefix of ``raw``; see :func:`span_hashes`."""
    powers, _ = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[: len(raw)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span [start, end), equal for equal bytes wherever they stand."""
    _, inverses = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order."""
    raw = np.frombuffer(data.lower(), dtype=np.uint8)  # bytes.lower changes A-Z only
    solid = np.zeros(len(raw) + 2, dtype=bool)
    np.logical_not(_SPACE[raw], out=solid[1:-1])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return span_hashes(prefix_sums(raw), edges[::2], edges[1::2])


def shingle_set(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words.

    Fewer words than ``size`` count as one shingle; no words give none.
    """
    if len(words) == 0:
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    runs = np.full(count, size, dtype=np.uint64)
    for offset in range(size):
        runs = runs * _BASE + words[offset : offset + count]
    return np.unique(mix(runs))
