"""Join documents whose word n-gram sets overlap, with a size-aware heavy-light join.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 75%.  For sets of sizes a and b that means at least
ceil(3/7 * (a + b)) common shingles, which the join uses in two ways (after
Deng, Tao and Li, 2018):

* Small sets list all their subsets of that fixed size.  Sets that list the same
  subset link, with no further check.
* Large sets scan inverted lists.  A set enters the lists of its rarest
  shingles only: as many as it takes for any two linked sets to meet.  Sets that
  meet are then compared in full.

The size where small ends is the one where listing subsets would cost more than
scanning.  Documents with equal sets are joined as one.  Within a list, sets
are first compared with the list's smallest, then with a few random neighbours;
only sets that this leaves in different groups are compared with each other, so
a large group of near copies costs a few comparisons a member and not one a
pair, and still no link is lost.
Bitmaps of the sets rule out most pairs that merely share a passage before any
text is moved (after Sandes, Teodoro and Melo, 2020); the rest are compared in full.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulemine.llm.components import connected_components
from rulemine.llm.texts import known_id, mix, read_documents, shingle_set, slices, stored, texts_of, utf8_values, word_hashes

SHINGLE_WORDS = 5
#: Shingles whose frequency is told apart when choosing the rarest; rarer ones count as equal.
COMMON_SHINGLES = 1 << 18
LARGEST_SMALL = 16
#: Shingles that a task gathers before it counts them.
WAITING_SHINGLES = 1 << 19
#: Random neighbours that a set is compared with before all sets of a list are.
NEIGHBOURS = 4


def least_overlap(a: int, b: int) -> int:
    """Common shingles that sets of sizes a and b need for a similarity of 75%."""
    return -(-3 * (a + b) // 7)


def prefix_length(size):
    """How many of its shingles a set must enter in the lists to meet every set it links with."""
    return size + 1 + (-3 * size // 4)  # size - ceil(0.75 * size) + 1


def subset_count(size: int) -> int:
    """How many subsets a set of this size lists, over all sizes a partner can have."""
    return sum(comb(size, least_overlap(size, other)) for other in _partners(size))


def _partners(size: int) -> range:
    return range(-(-3 * size // 4), 4 * size // 3 + 1)


def _set_key(shingles: np.ndarray) -> int:
    total = np.add.reduce(shingles, dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _parities(shingles: np.ndarray) -> bytes:
    """A bitmap that tells for each hash slot whether it holds an odd number of shingles.

    It has two to four slots a shingle, a power of two.  Each slot where two
    bitmaps differ stands for at least one shingle that only one of the sets has.
    """
    slots = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    held = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((held & 1).astype(bool), bitorder="little").tobytes()


def _least_difference(one: bytes, other: bytes) -> int:
    """Shingles that only one of two sets has, at the least, by their bitmaps."""
    short, long = sorted((one, other), key=len)
    few, many, width = int.from_bytes(short, "little"), int.from_bytes(long, "little"), 8 * len(long)
    while width > 8 * len(short):  # slots of a smaller bitmap are sums of slots of a larger one
        width //= 2
        many = (many >> width) ^ (many & ((1 << width) - 1))
    return (few ^ many).bit_count()


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for data in utf8_values(batch.column("text")):
        yield shingle_set(word_hashes(data), SHINGLE_WORDS)


class CommonShingles:
    """The most frequent shingles of a stream with bounded memory (Misra and Gries, 1982).

    Counts can fall short by at most the number of shingles seen over ``most``.
    """

    def __init__(self, most: int) -> None:
        self.most = most
        self.keys = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int64)
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, shingles: np.ndarray) -> None:
        self.waiting.append(shingles)
        self.held += len(shingles)
        if self.held >= WAITING_SHINGLES:
            self.settle()

    def settle(self) -> None:
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.waiting]), return_counts=True)
        keys, where = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([self.counts, counts]), len(keys)).astype(np.int64)
        if len(keys) > self.most:
            counts -= np.partition(counts, -self.most - 1)[-self.most - 1]
        self.keys, self.counts = keys[counts > 0], counts[counts > 0]
        self.waiting, self.held = [], 0


def _describe(documents: DataFrame) -> DataFrame:
    """(doc_id, size, set_key) of every document, and each task's common shingles in rows of their own.

    The first document of each set in a task also has the set's bitmap.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = CommonShingles(COMMON_SHINGLES), set()
        for batch in slices(batches):
            sizes, keys, bitmaps = [], [], []
            for shingles in _sets(batch):
                sizes.append(len(shingles))
                keys.append(_set_key(shingles))
                bitmaps.append(None)
                if keys[-1] not in seen:
                    seen.add(keys[-1])
                    common.add(shingles)
                    bitmaps[-1] = _parities(shingles) if len(shingles) else None
            none = pa.nulls(batch.num_rows, pa.int64())
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(bitmaps, pa.binary()), none, none]
            yield pa.RecordBatch.from_arrays(columns, names)
        common.settle()
        often = common.counts > 1
        none = pa.nulls(int(often.sum()), pa.int64())
        columns = [none, none, none, pa.nulls(len(none), pa.binary()), pa.array(common.keys[often].view(np.int64)), pa.array(common.counts[often])]
        yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "size", "set_key", "bitmap", "shingle", "times"]
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, size bigint, set_key bigint, bitmap binary, shingle bigint, times bigint"
    )


def _small_sizes(sizes: dict[int, int], common: np.ndarray) -> int:
    """The largest size for which listing subsets costs no more than scanning lists."""
    total = max(1, sum(size * count for size, count in sizes.items()))
    list_length = 1 + float((common.astype(float) ** 2).sum()) / total  # sets met on an average entry
    small = 0
    while small < LARGEST_SMALL and subset_count(small + 1) <= list_length * prefix_length(small + 1):
        small += 1
    return small


_ENTRY = "shingle bigint, set_key bigint, size int, place int, partner int"


def _entries(documents: DataFrame, common: tuple[np.ndarray, np.ndarray], small: int) -> DataFrame:
    """Subsets of small sets (partner > 0: the other set's size) and list entries (partner 0)."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = shared.value
        seen: set[int] = set()
        for batch in slices(batches):
            parts: list[tuple[np.ndarray, int, int, np.ndarray, np.ndarray]] = []
            for shingles in _sets(batch):
                size, key = len(shingles), _set_key(shingles)
                if size == 0 or key in seen:
                    continue
                seen.add(key)
                if size <= small:
                    for other in _partners(size):
                        if other <= small:
                            subsets = np.array(list(combinations(shingles, least_overlap(size, other))), np.uint64)
                            hashes = np.full(len(subsets), min(size, other) * 1000 + max(size, other), np.uint64)
                            for column in subsets.T:
                                hashes = mix(hashes + column)
                            parts.append((hashes, key, size, np.zeros(len(hashes), np.int64), np.full(len(hashes), other)))
                if 4 * size // 3 > small:
                    at = np.searchsorted(known, shingles)
                    at[at == len(known)] = 0
                    often = np.where(known[at] == shingles, times[at], 0) if len(known) else np.zeros(size, np.int64)
                    rarest = shingles[np.lexsort((shingles, often))][: prefix_length(size)]
                    parts.append((rarest, key, size, np.arange(len(rarest)), np.zeros(len(rarest), np.int64)))
            lengths = [len(part[0]) for part in parts]
            join = lambda column: np.concatenate([np.zeros(0, np.int64), *(part[column] for part in parts)])
            spread = lambda column: np.repeat(np.array([part[column] for part in parts], np.int64), lengths)
            hashes = np.concatenate([np.zeros(0, np.uint64), *(part[0] for part in parts)]).view(np.int64)
            columns = [hashes, spread(1), spread(2).astype(np.int32), join(3).astype(np.int32), join(4).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "set_key", "size", "place", "partner"])

    return documents.select("text").mapInArrow(run, _ENTRY)


def _lists(entries: DataFrame) -> DataFrame:
    """Entries that share a list with another set, each with the list's hub at that point.

    The hub is the first set of a list, by size and key, until one comes that it
    is too small to link with, which then takes its place.  Lists are read as a
    sorted stream, so a long list needs no more memory than a short one.
    """
    names = ["shingle", "partner", "set_key", "size", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = last_key = hub = waiting = None
        for batch in batches:
            columns = [batch.column(name).to_numpy() for name in names]
            same = columns[0][1:] == columns[0][:-1]
            # Rows at either end may belong to a list of the batch before or after.
            shared = np.concatenate([[True], same]) | np.concatenate([same, [True]]) if len(columns[0]) else np.zeros(0, bool)
            out = []
            for row in zip(*(column[shared].tolist() for column in columns)):
                shingle, partner, key, size, place = row
                if shingle != current:
                    current, last_key, hub, waiting = shingle, key, (key, size, place), row
                    continue
                if key == last_key:  # the same set, kept by another task
                    continue
                last_key = key
                if waiting:
                    out.append((*waiting, *hub))
                    waiting = None
                if partner == 0 and 4 * hub[1] < 3 * size:
                    hub = (key, size, place)
                out.append((*row, *hub))
            values = np.array(out, np.int64).reshape(-1, 8).T
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in values], [*names, "hub", "hub_size", "hub_place"])

    kinds = "shingle bigint, partner bigint, set_key bigint, size bigint, place bigint, hub bigint, hub_size bigint, hub_place bigint"
    ordered = entries.repartition("shingle").sortWithinPartitions("shingle", "size", "set_key")
    return ordered.mapInArrow(run, kinds)


def _can_link(size: Column, place: Column, other_size: Column, other_place: Column) -> Column:
    """Whether two sets that meet at these places of their rarity order can still overlap enough."""
    most = F.least(place, other_place) + F.least(size - place, other_size - other_place)
    return (4 * F.least(size, other_size) >= 3 * F.greatest(size, other_size)) & (7 * most >= 3 * (size + other_size))


def _can_begin(size: Column, place: Column, other_size: Column, other_place: Column) -> Column:
    """Whether the shingle at these places can be the first that two linked sets share.

    All that they share then stands at these places or later.  Every linked pair
    passes in one of its lists, and sets that share no more than a passage in few.
    """
    return 7 * F.least(size - place, other_size - other_place) >= 3 * (size + other_size)


def _member_texts(documents: DataFrame, members: DataFrame) -> DataFrame:
    """(set_key, text) of the documents in ``members`` (doc_id, set_key)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.append_column("set_key", pa.array(map(_set_key, _sets(batch)), pa.int64()))

    keyed = texts_of(documents, members).mapInArrow(run, "doc_id bigint, text string, set_key bigint")
    return keyed.join(members, ["doc_id", "set_key"]).dropDuplicates(["doc_id", "set_key"]).select("set_key", "text")


def _likely(bitmaps: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set keys but for those whose bitmaps differ too much for a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4000):
            most = batch.column("most").to_pylist()
            found = zip(batch.column("own").to_pylist(), batch.column("other").to_pylist(), most)
            close = [_least_difference(own, other) <= differing for own, other, differing in found]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    with_b = pairs.join(bitmaps.select(F.col("set_key").alias("b"), F.col("bitmap").alias("other"), F.col("size").alias("other_size")), "b")
    both = with_b.join(bitmaps.select(F.col("set_key").alias("a"), F.col("bitmap").alias("own"), "size"), "a")
    most = F.floor((F.col("size") + F.col("other_size")) / 7)  # what least_overlap leaves
    return both.select("a", "b", "own", "other", most.alias("most")).mapInArrow(run, "a bigint, b bigint")


def _verified(documents: DataFrame, docs: DataFrame, bitmaps: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set keys whose sets have a similarity of at least 75%.

    Texts are joined to the pairs and not their shingles, which take up three
    times as much room.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = own = None  # pairs come in order of a, so its set is mostly known already
        for batch in slices(batches):
            enough = []
            for key, text, other in zip(batch.column("a").to_pylist(), utf8_values(batch.column("own")), _sets(batch.select(["other"]).rename_columns(["text"]))):
                if key != last:
                    last, own = key, shingle_set(word_hashes(text), SHINGLE_WORDS)
                shared = len(np.intersect1d(own, other, assume_unique=True))
                enough.append(7 * shared >= 3 * (len(own) + len(other)))
            yield batch.select(["a", "b"]).filter(pa.array(enough, pa.bool_()))

    pairs = stored(_likely(bitmaps, pairs.distinct()), "jaccard-join")
    named = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    members = docs.select("set_key", known_id()).join(named, "set_key", "left_semi").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    texts = stored(_member_texts(documents, stored(members, "jaccard-join")), "jaccard-join")
    with_b = pairs.join(texts.select(F.col("set_key").alias("b"), F.col("text").alias("other")), "b")
    both = with_b.join(texts.select(F.col("set_key").alias("a"), F.col("text").alias("own")), "a")
    return both.select("a", "b", "own", "other").mapInArrow(run, "a bigint, b bigint")


def _open_lists(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """(shingle, set_key, size, place, component) of the lists that hold sets of several groups.

    Shingles of one passage often have the same sets in their lists.  Of such
    lists the one of the rarest shingle stays, which all its sets hold first.
    """
    component = F.coalesce("component", "set_key").alias("component")
    grouped = entries.select("shingle", "set_key", "size", "place").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    grouped = stored(grouped.select("shingle", "set_key", "size", "place", component), "jaccard-join")
    members = [F.bit_xor(F.xxhash64("set_key", F.lit(part))).alias(f"members_{part}") for part in range(2)]
    lists = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("place").alias("places"), *members)
    kept = lists.filter("low < high").groupBy("members_0", "members_1").agg(F.min_by("shingle", "places").alias("shingle"))
    return stored(grouped.join(kept, "shingle", "left_semi"), "jaccard-join")


def _neighbours(open_lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets of different groups that stand side by side in a list shuffled by size class.

    Every set gets a few such partners, whatever the length of its lists.  Near
    copies that have no one set in common to link with find together this way
    without a comparison of each with each.
    """
    order = Window.partitionBy("shingle").orderBy(F.floor(3 * F.log2("size")), F.xxhash64("set_key", "shingle"), "set_key")
    before = [F.lag(name).over(order).alias(f"other_{name}") for name in ("set_key", "size", "place", "component")]
    met = open_lists.select("*", *before).filter("component <> other_component")
    met = met.filter(_can_link(F.col("size"), F.col("place"), F.col("other_size"), F.col("other_place")))
    picks = [F.min_by("other_set_key", F.xxhash64("shingle", F.lit(pick))) for pick in range(NEIGHBOURS)]
    pairs = met.groupBy("set_key").agg(F.array(*picks).alias("others")).select("set_key", F.explode("others").alias("other"))
    return pairs.select(F.least("set_key", "other").alias("a"), F.greatest("set_key", "other").alias("b"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents joined by links.

    One row per row of ``documents``, of which only doc_id and text are read.
    Words are compared with A-Z lowered.  A text of fewer than five words has one
    shingle, all of it; a null or wordless one has none and stays alone.
    ``component_id`` is the smallest doc_id of the group; a null doc_id takes part
    but is never chosen while the group has another.
    """
    described = stored(_describe(documents), "jaccard-join")
    docs = described.filter("size is not null").select("doc_id", "size", "set_key")
    bitmaps = stored(described.filter("bitmap is not null").dropDuplicates(["set_key"]).select("set_key", "size", "bitmap"), "jaccard-join")
    top = described.filter("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
    top = top.orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES).toArrow()
    common, times = top["shingle"].to_numpy().view(np.uint64), top["times"].to_numpy()
    order = np.argsort(common)
    sizes = {row["size"]: row["count"] for row in docs.groupBy("size").count().collect()}

    entries = _entries(documents, (common[order], times[order]), _small_sizes(sizes, times))
    lists = stored(_lists(entries), "jaccard-join")
    same_subset = lists.filter("partner > 0 and set_key <> hub and hub_size = least(size, partner)").select(F.col("hub").alias("a"), F.col("set_key").alias("b"))
    scanned = lists.filter("partner = 0")
    meets = _can_link(F.col("size"), F.col("place"), F.col("hub_size"), F.col("hub_place"))
    first = scanned.filter((F.col("set_key") != F.col("hub")) & meets).select(F.least("hub", "set_key").alias("a"), F.greatest("hub", "set_key").alias("b"))

    links = stored(_verified(documents, docs, bitmaps, first).unionByName(same_subset.distinct()), "jaccard-join")
    groups = stored(connected_components(links), "jaccard-join")

    open_lists = _open_lists(scanned, groups)
    near = stored(_verified(documents, docs, bitmaps, _neighbours(open_lists)), "jaccard-join")
    if not near.isEmpty():
        links = links.unionByName(near)
        groups = stored(connected_components(links), "jaccard-join")
        open_lists = _open_lists(open_lists, groups)
    left, right = open_lists.alias("l"), open_lists.alias("r")
    apart = (F.col("l.component") < F.col("r.component")) & _can_begin(F.col("l.size"), F.col("l.place"), F.col("r.size"), F.col("r.place"))
    rest = left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & apart).select(
        F.least("l.set_key", "r.set_key").alias("a"), F.greatest("l.set_key", "r.set_key").alias("b")
    )
    more = stored(_verified(documents, docs, bitmaps, rest), "jaccard-join")
    if not more.isEmpty():
        groups = stored(connected_components(links.unionByName(more)), "jaccard-join")

    placed = docs.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    placed = stored(placed.withColumn("component", F.when(F.col("size") > 0, F.coalesce("component", "set_key"))), "jaccard-join")
    lowest = stored(placed.filter("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")), "jaccard-join")
    return placed.join(lowest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(read_documents(spark, data_dir))
