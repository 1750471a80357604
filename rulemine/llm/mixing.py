"""Mix sources to target weights by Sainte-Lague apportionment of equal-token blocks.

The mix is made of blocks of ``block_words`` words.  Blocks go to sources by
the highest quotients target / (2 * blocks so far + 1).  A source's documents
lie in shards, and its blocks are dealt to them in proportion to their words,
so every shard has an integer quota.  Within a shard, documents are laid end to
end in an order drawn from the seed and cut into blocks; the quota takes blocks
from the start, and starts again when the shard is used up.

Everything is built from DataFrame operations.  Per-source tables have one row
per source; no step gathers a source's documents in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulemine.llm.texts import WORD_PATTERN, read_documents, stored

MIX_WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_WORDS = 128
SHARD_WORDS = 2_000_000
MAX_REPEATS = 3


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = MIX_WEIGHTS) -> DataFrame:
    """``sources`` with a weight each: ``weights`` repeated over the sources by code point, null last."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))


def capped_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source, source_size, weight) with the words to take from each as ``target``.

    All sources' words together are shared by weight.  No target exceeds
    ``max_repeats`` times its source's size; what such a source cannot give is
    shared again among the others by weight, until no target is above.
    """
    everything = Window.partitionBy()
    limit = F.col("source_size") * float(max_repeats)
    by_need = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    # Sources reach their limit in this order, so each sees what the earlier ones left over.
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = sources.select("*", F.row_number().over(by_need).alias("_place"), (words_left / weight_left).alias("_share"))
    ranked = ranked.withColumn("_free", F.when(F.col("_share") * F.col("weight") < limit, F.struct("_place", "_share")))
    share = F.min("_free").over(everything)["_share"]
    return ranked.withColumn("target", F.when(F.col("_free").isNull(), limit).otherwise(share * F.col("weight"))).drop(
        "_place", "_share", "_free"
    )


def apportion(sources: DataFrame, blocks: int) -> DataFrame:
    """``sources`` (source, target) with its whole number of ``blocks`` as ``quota``.

    Gives the seats of the highest quotients target / 1, target / 3, target / 5
    and so on.  Rounding each exact share misses the total by a few blocks, and
    every source's quota lies within those few of its rounded share, so only
    the quotients there are compared.  Ties go to the first source.
    """
    everything = Window.partitionBy()
    exact = F.coalesce(F.try_divide(F.col("target") * blocks, F.sum("target").over(everything)), F.lit(0.0))
    rounded = sources.withColumn("_rounded", F.round(exact).cast("bigint"))
    off = F.abs(F.sum("_rounded").over(everything) - blocks)
    sure = rounded.withColumn("_off", off).withColumn("_sure", F.greatest(F.lit(0), F.col("_rounded") - F.col("_off")))
    open_seats = F.lit(blocks) - F.sum("_sure").over(everything)
    offers = sure.withColumn("_open", open_seats).withColumn("_seat", F.explode(F.sequence(F.lit(0), 2 * F.col("_off"))))
    quotient = F.col("target") / (2 * (F.col("_sure") + F.col("_seat")) + 1)
    best = Window.orderBy(quotient.desc(), F.col("source").asc_nulls_last(), "_seat")
    won = offers.withColumn("_won", (F.row_number().over(best) <= F.col("_open")).cast("bigint"))
    return won.groupBy(*sources.columns).agg((F.first("_sure") + F.sum("_won")).alias("quota"))


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = MIX_WEIGHTS,
    seed: int = 17,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns doc_id, source, size, source_size, target, quota, taken: one row per
    row of ``documents``, whose other columns are ignored.  Null text has size
    0.  Null sources form one source.  A document is taken at most
    ``max_repeats`` times whole, so repeated rows may be taken as often each.
    The same input and seed give the same mix.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")
    docs = stored(documents.select("doc_id", "source", words.alias("size")), "mixing")
    sources = capped_targets(repeating_weights(docs.groupBy("source").agg(F.sum("size").alias("source_size"))), max_repeats)
    total = docs.agg(F.sum("size")).first()[0] or 0
    sources = stored(apportion(sources, round(total / block_words)), "mixing")

    drawn = F.xxhash64(F.lit(seed), "doc_id", "size")
    own = sources.withColumnRenamed("source", "_source")
    dealt = docs.join(own, docs["source"].eqNullSafe(own["_source"])).drop("_source")
    shards = F.ceil((F.col("source_size") + 1) / shard_words)
    dealt = dealt.withColumn("_drawn", drawn).withColumn("_shard", F.pmod(F.xxhash64("_drawn"), shards))

    shard = ["source", "_shard"]
    sizes = dealt.groupBy("source", "_shard", "source_size", "quota").agg(F.sum("size").alias("_words"))
    up_to = F.sum("_words").over(Window.partitionBy("source").orderBy("_shard"))
    share = lambda words: F.round(F.coalesce(F.try_divide(words * F.col("quota"), F.col("source_size")), F.lit(0.0)))
    quotas = sizes.select(
        F.struct(*shard).alias("_at"), "_words", ((share(up_to) - share(up_to - F.col("_words"))) * block_words).alias("_take")
    )
    start = F.sum("size").over(Window.partitionBy(*shard).orderBy("_drawn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = dealt.withColumn("_start", start).withColumn("_at", F.struct(*shard))
    take = F.least(F.col("_take"), F.col("_words") * max_repeats).cast("bigint")
    rounds = F.coalesce(F.try_divide(take - take % F.greatest(F.col("_words"), F.lit(1)), F.col("_words")), F.lit(0.0)).cast("bigint")
    rest = take - rounds * F.col("_words")
    taken = F.col("size") * rounds + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_start")))
    return placed.join(quotas, "_at").select("doc_id", "source", "size", "source_size", "target", "quota", taken.alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: words taken from each, towards its source's target."""
    return mix_sources(read_documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "source", "quota")
