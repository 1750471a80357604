"""Finding similar paths without a pair list.

Every pair of paths that shares a filler is a candidate, however common the
filler.  Enumerating candidates through a join on (side, word) would expand
each word into all pairs of its paths and shuffle one row per (pair, shared
word); with pronoun fillers shared by most paths that is both skewed and
quadratic.  Instead, each path's features are packed into one row, paths are
hashed into B blocks and each block pair (i <= j) becomes one group that
receives the rows of blocks i and j (every row is copied B times) and adds up
the shared weights of all its path pairs with vectorized numpy, a bounded
number of shared words at a time.  B grows with the feature count, so every
group holds a bounded slice of features however skewed the fillers are, and
nothing per (pair, word) is ever shuffled.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulemine.operators.ranking import top_rows

try:
    from pyspark import cloudpickle

    # Ship this module's Arrow functions by value, so executors need not
    # have the package installed to run them.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

PAIR_SCORES_SCHEMA = "path1 string, path2 string, sim_x double, sim_y double, score double"
PAIR_COVERS_SCHEMA = PAIR_SCORES_SCHEMA + ", cover_x1 double, cover_x2 double, cover_y1 double, cover_y2 double"
NEIGHBOURS_SCHEMA = "path string, other string, score double"

# Feature rows per block: a block-pair group holds two blocks of features.
DEFAULT_BLOCK_ROWS = 1_000_000
# Decimal places the ranking compares scores at, so that scores equal up to
# floating-point summation noise tie and fall back to the path order.
RANK_DIGITS = 9


def _block_count(features: DataFrame, block_rows: int) -> int:
    """Blocks so that a block pair fits one task and block pairs fill the cluster.

    At least ``block_rows`` per block bounds a task's memory; at least
    enough blocks that the B (B + 1) / 2 block pairs give every core two
    tasks keeps a small corpus from running as one task.  Each extra block
    copies every feature row once more, so the parallelism floor is kept
    small (B grows with the square root of the cores).
    """
    by_size = math.ceil(features.count() / block_rows)
    cores = features.sparkSession.sparkContext.defaultParallelism
    by_cores = math.ceil((math.sqrt(1 + 16 * cores) - 1) / 2)
    return max(1, by_size, by_cores)


def _blocked(features: DataFrame, blocks: int) -> DataFrame:
    """One row per path with its fillers and weights, copied to every block pair of the path's block.

    Fillers carry their side in front and are sorted, so that the sums of a pair are
    taken in the same order wherever they are computed.
    """
    filler = F.struct(F.concat("side", "word").alias("filler"), "weight")
    packed = (
        features.where(F.col("path").isNotNull() & F.col("weight").isNotNull())
        .groupBy("path")
        .agg(F.sort_array(F.collect_list(filler)).alias("_features"))
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    return (
        packed.withColumn("home", F.pmod(F.xxhash64("path"), F.lit(blocks)).cast("int"))
        .select("*", other.alias("_other"))
        .select(
            F.least("home", "_other").alias("bi"),
            F.greatest("home", "_other").alias("bj"),
            "home",
            "path",
            F.col("_features.filler").alias("fillers"),
            F.col("_features.weight").alias("weights"),
        )
    )


# Shared words that a block-pair group expands at once; left paths are
# processed in chunks of about this many.
MAX_SHARED_ROWS = 1_000_000


def _ratio(top: np.ndarray, bottom: np.ndarray) -> np.ndarray:
    """``top / bottom``, NaN where the divisor is 0."""
    return np.divide(top, bottom, out=np.full(len(top), np.nan), where=bottom != 0)


def _scored_chunks(block: pa.Table) -> Iterator[dict[str, np.ndarray]]:
    """All positive-scored pairs of one block pair, a chunk of left paths at a time.

    ``block`` is sorted by path.  ``path1`` and ``path2`` are row numbers in it, the
    smaller one first.  A chunk holds whole paths, so its pairs are complete.
    """
    home = block["home"].to_numpy()
    bi, bj = block["bi"][0].as_py(), block["bj"][0].as_py()
    fillers = block["fillers"].combine_chunks()
    sizes = pc.list_value_length(fillers).to_numpy()
    words = fillers.flatten().dictionary_encode()
    word = words.indices.to_numpy()
    weight = block["weights"].combine_chunks().flatten().to_numpy()
    side = pc.starts_with(words.dictionary, "Y").to_numpy(zero_copy_only=False).astype(np.int64)[word]
    path = np.repeat(np.arange(len(home)), sizes)
    totals = np.bincount(path * 2 + side, weight, 2 * len(home)).reshape(-1, 2)

    # The right block's features by word: those of word w start at first[w].
    in_right = np.flatnonzero((home == bj)[path])
    by_word = in_right[np.argsort(word[in_right], kind="stable")]
    holders = np.bincount(word[in_right], minlength=len(words.dictionary))
    first = np.cumsum(holders) - holders

    left = np.flatnonzero((home == bi)[path])
    met = np.cumsum(np.bincount(path[left], holders[word[left]], len(home)))
    chunk = (met // MAX_SHARED_ROWS).astype(np.int64)[path[left]]
    for mine in np.split(left, np.flatnonzero(np.diff(chunk)) + 1):
        count = holders[word[mine]]
        one = np.repeat(mine, count)
        if not len(one):
            continue
        step = np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count)
        two = by_word[np.repeat(first[word[mine]], count) + step]
        start = path[mine[0]]
        pair = (path[one] - start) * len(home) + path[two]
        pairs = np.arange((path[mine[-1]] - start + 1) * len(home))
        if len(pairs) > 4 * len(pair):  # few of all possible pairs share a word
            pairs, pair = np.unique(pair, return_inverse=True)
        cell = pair * 2 + side[one]
        shared1, shared2 = (np.bincount(cell, weight[w], 2 * len(pairs)).reshape(-1, 2) for w in (one, two))
        p, q = pairs // len(home) + start, pairs % len(home)
        # Within one block every pair is met from both of its paths.
        found = np.flatnonzero((shared1 + shared2 != 0).all(axis=1) & ((p < q) | (bi != bj)))
        p, q, shared1, shared2 = p[found], q[found], shared1[found], shared2[found]
        sim_x, sim_y = (_ratio(shared1[:, s] + shared2[:, s], totals[p, s] + totals[q, s]) for s in (0, 1))
        product = sim_x * sim_y
        keep = np.flatnonzero(np.isfinite(product) & (product > 0))
        p, q, shared1, shared2 = p[keep], q[keep], shared1[keep], shared2[keep]
        swap = (p > q)[:, None]
        path1, path2 = np.minimum(p, q), np.maximum(p, q)
        shared1, shared2 = np.where(swap, shared2, shared1), np.where(swap, shared1, shared2)
        yield {
            "path1": path1,
            "path2": path2,
            "sim_x": sim_x[keep],
            "sim_y": sim_y[keep],
            "score": np.sqrt(product[keep]),
            "cover_x1": _ratio(shared1[:, 0], totals[path1, 0]),
            "cover_x2": _ratio(shared2[:, 0], totals[path2, 0]),
            "cover_y1": _ratio(shared1[:, 1], totals[path1, 1]),
            "cover_y2": _ratio(shared2[:, 1], totals[path2, 1]),
        }


def _named(columns: dict[str, np.ndarray], paths: pa.Array, names: list[str]) -> pa.RecordBatch:
    """The named columns as Arrow, row numbers replaced by their paths and NaN by null."""
    arrays = [
        paths.take(pa.array(columns[name])) if columns[name].dtype.kind == "i" else pa.array(columns[name], from_pandas=True)
        for name in names
    ]
    return pa.RecordBatch.from_arrays(arrays, names)


def _sorted_block(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, pa.Array]:
    block = pa.Table.from_batches(batches).sort_by("path")
    return block, block["path"].combine_chunks()


def _pairs_of_block(schema: str) -> Callable:
    names = [column.split()[0] for column in schema.split(", ")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, paths = _sorted_block(batches)
        for columns in _scored_chunks(block):
            yield _named(columns, paths, names)

    # Spark recognises a function over batches by these types, which this module would keep as text.
    scored.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return scored


def all_pair_scores(features: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, covers: bool = False) -> DataFrame:
    """Every unordered pair of paths sharing a filler, with a positive score.

    path1 precedes path2 in byte order.  Scores are those of the listed-pair
    scoring: per side, shared weights over the two totals; then the
    geometric mean.  With ``covers`` also the share of each path's own weight
    on each side that lies on shared fillers: cover_x1 is that of path1 on X.
    """
    schema = PAIR_COVERS_SCHEMA if covers else PAIR_SCORES_SCHEMA
    blocks = _block_count(features, block_rows)
    return _blocked(features, blocks).groupBy("bi", "bj").applyInArrow(_pairs_of_block(schema), schema)


def _best(parts: list[dict[str, np.ndarray]], k: int) -> dict[str, np.ndarray]:
    """The k best rows of each path: highest score first, then the smallest other path."""
    rows = {name: np.concatenate([part[name] for part in parts]) for name in ("path", "other", "score")}
    order = np.lexsort((rows["other"], -rows["score"].round(RANK_DIGITS), rows["path"]))
    path = rows["path"][order]
    kept = order[np.arange(len(path)) - np.searchsorted(path, path) < k]
    return {name: values[kept] for name, values in rows.items()}


def _top_k_block(k: int) -> Callable:
    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, paths = _sorted_block(batches)
        parts, waiting = [], 0
        for pairs in _scored_chunks(block):
            for path, other in (("path1", "path2"), ("path2", "path1")):
                parts.append({"path": pairs[path], "other": pairs[other], "score": pairs["score"]})
            waiting += len(pairs["score"])
            if waiting > MAX_SHARED_ROWS:
                parts, waiting = [_best(parts, k)], 0
        if parts:
            yield _named(_best(parts, k), paths, ["path", "other", "score"])

    top.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return top


def rank_neighbours(neighbours: DataFrame, k: int) -> DataFrame:
    """Keep each path's k best (path, other, score) rows, ranked 1..k."""
    order = [F.round("score", RANK_DIGITS).desc(), F.col("other").asc()]
    return top_rows(neighbours, ["path"], order, k, ["other"], rank="rank").select("path", "other", "score", "rank")


def discover_rules(features: DataFrame, k: int = 10, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """For every path, its k most similar other paths over the whole corpus.

    Each block pair keeps only its local top k per path, so the final
    ranking window sees at most k rows per path and block.
    """
    blocks = _block_count(features, block_rows)
    local = _blocked(features, blocks).groupBy("bi", "bj").applyInArrow(_top_k_block(k), NEIGHBOURS_SCHEMA)
    return rank_neighbours(local, k)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node (byte order) of its component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``.  Each
    round takes the smallest label among a node's neighbours and then jumps
    to the label's own label, which roughly halves the remaining distance,
    so large components settle in a logarithmic number of rounds.  The links
    are stored before the first round, so the edges are computed once.  Each
    round's labels are checkpointed to the shared checkpoint folder, cutting
    the lineage so a lost executor never replays earlier rounds.  The loop
    stops when a round changes nothing; further rounds would not change the
    result.
    """
    ways = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = edges.where(F.col("src") != F.col("dst")).select(F.inline(ways)).distinct().checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint(eager=True)
    while True:
        offered = (
            links.join(labels.select(F.col("node").alias("src"), F.col("label").alias("offer")), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("offer").alias("offer"))
        )
        stepped = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        jumped = (
            stepped.join(stepped.select(F.col("node").alias("label"), F.col("label").alias("hop")), "label", "left")
            .select("node", F.least("label", F.coalesce("hop", "label")).alias("label"))
            .checkpoint(eager=True)
        )
        changed = (
            jumped.join(labels.select("node", F.col("label").alias("before")), "node")
            .where(F.col("label") != F.col("before"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels


# A filler shared by more paths than this does not propose candidates in the
# approximate search; it still counts fully in every score.
DEFAULT_MAX_PATHS_PER_WORD = 64


# Above this many (pair, shared word) combinations the exact search is
# considered too costly and the capped candidate search takes over.  The exact
# search adds up tens of millions of them a second on each core and moves none,
# while the capped search moves every feature of each candidate.
DEFAULT_EXACT_BUDGET = 1_000_000_000_000


def shared_word_cost(features: DataFrame) -> int:
    """Sum over (side, word) of its path count squared: the exact search's work.

    One small aggregate over the features, one row per distinct word.
    """
    degree = features.groupBy("side", "word").agg(F.count(F.lit(1)).alias("_paths"))
    total = degree.agg(F.sum(F.col("_paths") * F.col("_paths"))).first()[0]
    return int(total or 0)


def approx_similar_paths(
    features: DataFrame,
    k: int = 10,
    max_paths_per_word: int = DEFAULT_MAX_PATHS_PER_WORD,
    rarest_per_path: int = 1,
    exact_budget: int = DEFAULT_EXACT_BUDGET,
) -> DataFrame:
    """Up to k near neighbours per path, every returned score exact.

    When the exact search's work (``shared_word_cost``) is within
    ``exact_budget`` the exact top k is returned, which misses nothing.
    Beyond it, the capped candidate search below trades a bounded share of
    missed neighbours for work that no longer grows with the square of the
    most common fillers.
    """
    if shared_word_cost(features) <= exact_budget:
        return discover_rules(features, k).select("path", "other", "score")
    return capped_similar_paths(features, k, max_paths_per_word, rarest_per_path)


def capped_similar_paths(
    features: DataFrame,
    k: int = 10,
    max_paths_per_word: int = DEFAULT_MAX_PATHS_PER_WORD,
    rarest_per_path: int = 2,
) -> DataFrame:
    """Up to k near neighbours per path from a bounded candidate set, scored exactly.

    With c = ``max_paths_per_word``, a pair becomes a candidate when

    (a) the two paths share a (side, word) held by at most c paths;
    (b) both are among the c holders with the largest weight of a more
        common (side, word): a common word proposes only pairs of the paths
        it characterises best;
    (c) one is among those top holders of one of the other path's
        ``rarest_per_path`` least common words, so a path whose fillers are
        all common still meets the paths that use those fillers most.

    Each rule proposes at most c pairs per feature row, so candidates grow
    linearly with the features whatever the fillers' popularity, and no
    common filler expands into all pairs of its paths.  Candidates are
    scored exactly on all features, common fillers included, so every
    returned score equals the exact one; a pair found by no rule is the
    bounded loss this search trades for speed.
    """
    from rulemine.operators.similarity import nonzero_scores, score_pairs

    c = max_paths_per_word
    degree = features.groupBy("side", "word").agg(F.count(F.lit(1)).alias("_paths"))
    keyed = features.select("path", "side", "word", "weight").join(degree, ["side", "word"])
    uncommon = keyed.where(F.col("_paths") <= c)
    a = uncommon.select(F.col("path").alias("path1"), "side", "word")
    b = uncommon.select(F.col("path").alias("path2"), "side", "word")
    by_uncommon = a.join(b, ["side", "word"]).where(F.col("path1") < F.col("path2")).select("path1", "path2")
    common = keyed.where(F.col("_paths") > c)
    holders = top_rows(
        common, ["side", "word"], [F.col("weight").desc(), F.col("path").asc()], c, ["path"]
    ).select("path", "side", "word")
    h1 = holders.select(F.col("path").alias("path1"), "side", "word")
    h2 = holders.select(F.col("path").alias("path2"), "side", "word")
    by_holders = h1.join(h2, ["side", "word"]).where(F.col("path1") < F.col("path2")).select("path1", "path2")
    rarest = top_rows(
        common, ["path"], [F.col("_paths").asc(), F.col("side").asc(), F.col("word").asc()], rarest_per_path,
        ["side", "word"],
    ).select(F.col("path").alias("_proposer"), "side", "word")
    met = rarest.join(holders.select(F.col("path").alias("_met"), "side", "word"), ["side", "word"]).where(
        F.col("_proposer") != F.col("_met")
    )
    by_rarest = met.select(
        F.least("_proposer", "_met").alias("path1"), F.greatest("_proposer", "_met").alias("path2")
    )
    candidates = by_uncommon.unionByName(by_holders).unionByName(by_rarest).distinct()
    scored = nonzero_scores(score_pairs(candidates, features)).where(F.col("score") > 0)
    both = scored.select(F.col("path1").alias("path"), F.col("path2").alias("other"), "score").unionByName(
        scored.select(F.col("path2").alias("path"), F.col("path1").alias("other"), "score")
    )
    return rank_neighbours(both, k).select("path", "other", "score")
