"""Corpus-side jobs over a folder of input tables.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds the
input tables as Parquet (``fragment_lines``, ``lexicon``, ...), and returns a
DataFrame.  The helpers at the top build the shared stages once per call;
Spark plans each job as a whole, so the parse and tree walk run once per
delivered line and re-delivered copies are dropped on narrow columns right
after extraction instead of shuffling raw text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulemine.plans import sqltext
from rulemine.operators import extraction, filters
from rulemine.operators.lemmas import lemma_table, lemmatize_fragments
from rulemine.sources import stages, tables, workspace
from rulemine.sources.corpus import load_fragments as parse_lines
from rulemine.sources.corpus import scan_corpus as scan_lines
from rulemine.sources.corpus import used_inputs

ORIGIN = ("line_id", "shard", "ingested_at")


def delivered_lines(spark: SparkSession, data_dir: str, inputs: Iterable[str] | None = None) -> DataFrame:
    """Delivered corpus rows of the listed shards, re-deliveries still present."""
    lines = tables.fragment_lines(spark, data_dir)
    wanted = used_inputs(inputs)
    if wanted is not None:
        lines = lines.where(F.col("shard").isin(wanted))
    return tables.spread(lines)


def fragments_of(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return parse_lines(lines, keep)


def analyzed_of(
    lines: DataFrame, keep: tuple[str, ...] = ("line_id",), lexicon: DataFrame | None = None
) -> DataFrame:
    """Typed and annotated lines; lemmatized first when a lexicon is given."""
    fragments = fragments_of(lines, keep)
    if lexicon is not None:
        fragments = lemmatize_fragments(fragments, lemma_table(lexicon))
    return extraction.analyze(fragments)


def instances_of(lines: DataFrame, lexicon: DataFrame | None = None) -> DataFrame:
    """One relation instance per accepted distinct line_id."""
    return extraction.path_instances(analyzed_of(lines, lexicon=lexicon)).dropDuplicates(["line_id"])


def observations_of(lines: DataFrame, lexicon: DataFrame | None = None) -> DataFrame:
    return extraction.slot_observations(instances_of(lines, lexicon))


def corpus_instances(spark: SparkSession, data_dir: str, inputs: Iterable[str] | None = None) -> DataFrame:
    return instances_of(delivered_lines(spark, data_dir, inputs))


def corpus_observations(spark: SparkSession, data_dir: str, inputs: Iterable[str] | None = None) -> DataFrame:
    return observations_of(delivered_lines(spark, data_dir, inputs))


def _analyzed(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return analyzed_of(delivered_lines(spark, data_dir), keep)


def _distinct_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    return fragments_of(delivered_lines(spark, data_dir)).dropDuplicates(["line_id"])


# --- sources ---------------------------------------------------------------


def scan_corpus(spark: SparkSession, data_dir: str, inputs: Iterable[str] | None = None) -> DataFrame:
    """Raw lines of the listed corpus files (all by default), each line_id once."""
    return scan_lines(tables.fragment_lines(spark, data_dir), inputs).select("line_id", "shard", "value")


def load_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line typed: head word, token array, count, malformed flag."""
    return _distinct_fragments(spark, data_dir)


# --- filters and reject reasons ------------------------------------------


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first reason each distinct line is rejected, null when accepted."""
    return extraction.reject_reasons(_analyzed(spark, data_dir)).dropDuplicates(["line_id"])


def filter_content_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_content_heads(_distinct_fragments(spark, data_dir))


def filter_alpha_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_alpha_heads(_distinct_fragments(spark, data_dir))


def filter_verb_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_verb_roots(_distinct_fragments(spark, data_dir))


def filter_two_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_two_nouns(_distinct_fragments(spark, data_dir))


def filter_subject_object(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_subject_object(_distinct_fragments(spark, data_dir))


def filter_clean_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_clean_words(_distinct_fragments(spark, data_dir))


def filter_argument_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_argument_order(_analyzed(spark, data_dir)).dropDuplicates(["line_id"])


UNEXTRACTABLE = ("malformed", "broken_chain", "preposition_filler")


def unextractable_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines no relation can be extracted from, with reason and raw text."""
    analyzed = analyzed_of(lines, ("line_id", "shard", "value"))
    return (
        analyzed.where(F.col("reason").isin(*UNEXTRACTABLE))
        .select("line_id", "shard", "reason", "value")
        .dropDuplicates(["line_id"])
    )


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside the lines nothing can be extracted from, in a quarantine table.

    The quarantine is stored under the job's folder in the shared workspace
    (a re-run replaces it, never appends) and the stored rows are returned.
    """
    store = workspace.job_folder(spark, "quarantine", data_dir, ("fragment_lines",))
    return stages.resume_stage(
        spark, store, "corpus", "unextractable", lambda: unextractable_lines(delivered_lines(spark, data_dir))
    )


# --- extraction ---------------------------------------------------------------


def locate_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.locate_arguments(_analyzed(spark, data_dir)).dropDuplicates(["line_id"])


def dependency_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.dependency_chains(_analyzed(spark, data_dir)).dropDuplicates(["line_id"])


def label_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.label_slots(_analyzed(spark, data_dir)).dropDuplicates(["line_id"])


def path_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_instances(spark, data_dir)


def slot_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_observations(spark, data_dir)


# --- corpus reports ---------------------------------------------------------


def head_word_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per head word: distinct lines, accepted lines and total count.

    Head words are the corpus's natural key and are heavily skewed; the
    grouped counts aggregate partially on every task, so a head word holding
    a large share of lines still reaches the final reducer as one row per task.
    """
    outcomes = _analyzed(spark, data_dir).select("line_id", "head_word", "n", "reason").dropDuplicates(["line_id"])
    return outcomes.groupBy("head_word").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
    )


def outcome(reason):
    return F.coalesce(reason, F.lit("accepted"))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus file and outcome: distinct lines and their total count."""
    outcomes = (
        _analyzed(spark, data_dir, ("line_id", "shard"))
        .select("line_id", "shard", "n", "reason")
        .dropDuplicates(["line_id"])
    )
    return outcomes.groupBy("shard", outcome(F.col("reason")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered corpus file: rows, lines, re-deliveries, blanks, arrival times.

    Late lines arrive more than 24 hours after the file's first arrival.
    """
    rows = tables.fragment_lines(spark, data_dir)
    per_line = rows.groupBy("shard", "line_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("ingested_at").alias("_arrival"),
        F.max(F.coalesce(F.trim(F.col("value")) == "", F.lit(False)).cast("int")).alias("_blank"),
        F.max(F.col("ingested_at").isNull().cast("int")).alias("_no_arrival"),
    )
    per_shard = per_line.groupBy("shard").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("_blank").cast("bigint").alias("blank"),
        F.sum("_no_arrival").cast("bigint").alias("null_arrival"),
        F.min("_arrival").alias("first_arrival"),
        F.max("_arrival").alias("last_arrival"),
    )
    late = (
        per_line.join(per_shard.select("shard", "first_arrival"), "shard")
        .where(F.col("_arrival") > F.col("first_arrival") + F.expr("INTERVAL 24 HOURS"))
        .groupBy("shard")
        .agg(F.count(F.lit(1)).alias("late"))
    )
    return per_shard.join(late, "shard", "left").select(
        "shard",
        "rows",
        "lines",
        (F.col("rows") - F.col("lines")).alias("redelivered"),
        "blank",
        "null_arrival",
        "first_arrival",
        "last_arrival",
        F.coalesce(F.col("late"), F.lit(0)).cast("bigint").alias("late"),
    )


# --- the same results as plain SQL (see plans.sqltext) -------------------------

_NOUNS = "len(list_filter(tokens, lambda t: starts_with(t.pos, 'NN') OR starts_with(t.pos, 'PRP')))"
SCAN_CORPUS_SQL = sqltext.CORPUS + "SELECT line_id, shard, value FROM lines"
LOAD_FRAGMENTS_SQL = sqltext.CORPUS + "SELECT line_id, head_word, tokens, n, malformed FROM typed"
REJECT_REASONS_SQL = sqltext.CORPUS + "SELECT line_id, reason FROM outcomes"
FILTER_CONTENT_HEADS_SQL = sqltext.CORPUS + (
    "SELECT line_id, head_word FROM typed WHERE NOT malformed AND head_word NOT IN "
    "('am', 'is', 'are', 'were', 'be', 'been', 'have', 'has', 'had', 'do', 'does', 'did')"
)
FILTER_ALPHA_HEADS_SQL = sqltext.CORPUS + (
    "SELECT line_id, head_word FROM typed WHERE NOT malformed AND regexp_matches(head_word, '^[a-z]')"
)
FILTER_VERB_ROOTS_SQL = sqltext.CORPUS + (
    "SELECT line_id, tokens[root_pos].word AS root_word FROM located WHERE starts_with(tokens[root_pos].pos, 'VB')"
)
FILTER_TWO_NOUNS_SQL = sqltext.CORPUS + (
    f"SELECT line_id, CAST({_NOUNS} AS INTEGER) AS nouns FROM located WHERE {_NOUNS} >= 2"
)
FILTER_SUBJECT_OBJECT_SQL = sqltext.CORPUS + (
    "SELECT line_id, subj_pos, obj_pos FROM located WHERE subj_pos IS NOT NULL AND obj_pos IS NOT NULL"
)
FILTER_CLEAN_WORDS_SQL = sqltext.CORPUS + (
    "SELECT line_id FROM located WHERE len(list_filter(tokens, lambda t: regexp_matches(t.word, '[-:,@!]'))) = 0"
)
FILTER_ARGUMENT_ORDER_SQL = sqltext.CORPUS + (
    "SELECT line_id FROM walked WHERE root_pos IS NOT NULL AND subj_pos IS NOT NULL AND obj_pos IS NOT NULL "
    "AND walk_ok AND len(list_filter(obj_walk[2:], lambda p: lower(tokens[p].word) = lower(tokens[subj_pos].word) "
    "AND tokens[p].pos = tokens[subj_pos].pos)) = 0"
)
DROP_MALFORMED_SQL = sqltext.CORPUS + (
    "SELECT line_id, shard, reason, value FROM outcomes WHERE reason IN ('malformed', 'broken_chain', 'preposition_filler')"
)
LOCATE_ARGUMENTS_SQL = sqltext.CORPUS + "SELECT line_id, root_pos, subj_pos, obj_pos FROM located"
DEPENDENCY_CHAINS_SQL = sqltext.CORPUS + (
    "SELECT line_id, root_pos, subj_chain, obj_chain FROM outcomes "
    "WHERE reason IS NULL OR reason IN ('object_under_subject', 'preposition_filler')"
)
LABEL_SLOTS_SQL = sqltext.CORPUS + "SELECT line_id, slot_x, x, slot_y, y FROM outcomes WHERE reason IS NULL"
PATH_INSTANCES_SQL = sqltext.CORPUS + (
    "SELECT line_id, path, slot_x, x, slot_y, y, n FROM outcomes WHERE reason IS NULL"
)
SLOT_OBSERVATIONS_SQL = sqltext.CORPUS + sqltext.WEIGHTS + (
    "SELECT line_id, role, path, slot, word, x, y, n FROM observations"
)
HEAD_WORD_PROFILE_SQL = sqltext.CORPUS + (
    "SELECT head_word, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted, "
    "CAST(coalesce(sum(n), 0) AS BIGINT) AS total FROM outcomes GROUP BY head_word"
)
REJECT_SUMMARY_SQL = sqltext.CORPUS + (
    "SELECT shard, coalesce(reason, 'accepted') AS outcome, count(*) AS lines, "
    "CAST(coalesce(sum(n), 0) AS BIGINT) AS total FROM outcomes GROUP BY shard, coalesce(reason, 'accepted')"
)
INGEST_AUDIT_SQL = """
WITH per_shard AS (
    SELECT shard, count(*) AS rows, count(DISTINCT line_id) AS lines,
           count(DISTINCT line_id) FILTER (WHERE trim(value) = '') AS blank,
           count(DISTINCT line_id) FILTER (WHERE ingested_at IS NULL) AS null_arrival,
           min(ingested_at) AS first_arrival, max(ingested_at) AS last_arrival
    FROM fragment_lines GROUP BY shard
)
SELECT p.shard, p.rows, p.lines, p.rows - p.lines AS redelivered, p.blank, p.null_arrival,
       p.first_arrival, p.last_arrival,
       (SELECT count(DISTINCT f.line_id) FROM fragment_lines f
        WHERE f.shard = p.shard AND f.ingested_at > p.first_arrival + INTERVAL 24 HOURS) AS late
FROM per_shard p
"""
