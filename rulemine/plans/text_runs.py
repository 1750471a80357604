"""A whole run over plain text: corpus files and pair-list files in, score files out."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulemine.operators import extraction, similarity, weights
from rulemine.plans.corpus import analyzed_of
from rulemine.plans.scoring import SCORE_COLUMNS, labelled_scores
from rulemine.sources import exports, stages, tables, workspace
from rulemine.sources import pairs as pair_sources
from rulemine.sources.corpus import read_corpus_text, used_inputs

LABELS = ("positive", "negative")


def score_text_files(spark: SparkSession, corpus_files: Iterable[str], pair_files: Iterable[str]) -> DataFrame:
    """Non-zero scores of the pairs in ``pair_files`` over the lines of ``corpus_files``.

    ``NA`` entries of ``corpus_files`` are skipped.  A line ends at a newline, a
    carriage return or both together.  Files hold no line ids, so every line counts,
    equal ones too.  The pairs of a file named positive.tsv are labelled positive, all
    others negative.

    The run's folder in the shared workspace keeps what each stage gave: ``lines`` (in
    folders of their own for accepted lines and for quarantined ones with their reason),
    ``pairs``, ``pair_quarantine``, ``features`` and ``scores``, and one score file per
    label.  A stopped run goes on after its last complete stage; changed files start a
    new one.
    """
    corpus = used_inputs(corpus_files) or []
    listed = list(pair_files)
    root = workspace.files_folder(spark, "text_runs", [*corpus, *listed])

    def stage(name, build, partition_by=None) -> DataFrame:
        return stages.resume_stage(spark, root, "run", name, build, partition_by)

    def outcomes() -> DataFrame:
        lines = tables.spread(read_corpus_text(spark, corpus, any_line_end=True))
        return extraction.line_outcomes(analyzed_of(lines, ("shard", "value")), ("shard",))

    def features() -> DataFrame:
        # Lines are not told apart: no id is needed once every line counts.
        instances = stage("lines", outcomes, ["status"]).where(F.col("status") == "accepted").withColumn("line_id", F.lit(None).cast("bigint"))
        collapsed = stage("observations", lambda: weights.collapse(extraction.slot_observations(instances)))
        return weights.side_features(weights.assign_sides(weights.weights_of_collapsed(collapsed)))

    parsed = pair_sources.parse_pair_lines(pair_sources.read_pair_files(spark, listed))
    stage("pair_quarantine", lambda: parsed.where(F.col("status").isNotNull()).select("label", "status", "value"))
    pairs = stage("pairs", lambda: similarity.normalize_pairs(parsed.where(F.col("status").isNull())))
    run_features = stage("features", features)
    scores = stage("scores", lambda: similarity.nonzero_scores(labelled_scores(pairs, run_features)))
    for label in LABELS:
        folder = f"{root}/score_files/{label}"
        if workspace.latest_version(spark, folder) is None:
            exports.write_score_file(scores.where(F.col("label") == label), folder)
    return scores.select(*SCORE_COLUMNS)
