"""Corpus files that are issued anew: the current corpus, its stored weights, changed rules.

A re-issue holds a whole file and replaces the file's earlier lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulemine.operators import discovery, extraction, weights
from rulemine.operators.joins import broadcast_if_small
from rulemine.plans import sqltext
from rulemine.plans.corpus import analyzed_of
from rulemine.plans.discovery import GRAPH_SQL
from rulemine.plans.features import features_of, stored
from rulemine.plans.jobs import latest_snapshot
from rulemine.sources import tables, workspace

#: Revision of files as first delivered; re-issues count from 2.
FIRST_ISSUE = 1

FILES_SCHEMA = "shard string, revision int"
IDS_SCHEMA = "shard string, revision int, line_id bigint"
INSTANCES_SCHEMA = f"{IDS_SCHEMA}, path string, slot_x string, x string, slot_y string, y string, n bigint"
COUNTS_SCHEMA = "path string, slot string, word string, n bigint, x string, y string, copies bigint"


def issued_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(shard, revision, line_id, value) of every delivered line, first issues and re-issues."""
    columns = ["shard", "revision", "line_id", "value"]
    first = tables.fragment_lines(spark, data_dir).withColumn("revision", F.lit(FIRST_ISSUE)).select(*columns)
    return first.unionByName(tables.fragment_revisions(spark, data_dir).select(*columns))


def newest_issues(issued: DataFrame) -> DataFrame:
    """The highest revision of each file."""
    return issued.groupBy("shard").agg(F.max("revision").alias("revision"))


def current_lines(issued: DataFrame) -> DataFrame:
    """The lines of each file's highest revision, re-deliveries still present."""
    return issued.join(broadcast_if_small(newest_issues(issued)), ["shard", "revision"], "left_semi")


def _instances(lines: DataFrame) -> DataFrame:
    """Instances of accepted lines; a line is known by its revision and id, which first issues and re-issues share."""
    key = ("shard", "revision", "line_id")
    return extraction.path_instances(analyzed_of(lines, key), key).dropDuplicates(["revision", "line_id"])


def merge_issues(spark: SparkSession, store: str, issued: DataFrame) -> str | None:
    """Merge delivered lines of corpus files into the stored counts; returns the current snapshot.

    The store records which revision of each file is merged and keeps, for each distinct
    observation, how many current lines gave it.  Every merge is a sum of signed changes
    to these: new lines add to them, and lines of a revision that a higher one replaces
    are taken back, from their stored instances and not from the old file.  Observations
    left with no line go.  The totals behind the weights all follow from this table.

    Lines of a revision below the recorded one change nothing, whenever they arrive, and
    neither do lines merged before; so issues can come in any order, one or several at a
    time, and again.  A merge writes a new snapshot and commits it with a marker written
    last: one that was cut off is done again from the snapshot before.
    """
    past = committed_snapshots(spark, store)

    def known(name: str, schema: str) -> DataFrame:
        """A table of the newest snapshot."""
        return spark.read.schema(schema).parquet(f"{past[-1]}/{name}") if past else spark.createDataFrame([], schema)

    def gathered(name: str, schema: str) -> DataFrame:
        """A table that each snapshot only adds to."""
        return spark.read.schema(schema).parquet(*[f"{folder}/{name}" for folder in past]) if past else spark.createDataFrame([], schema)

    recorded = known("files", FILES_SCHEMA)
    files = stored(newest_issues(recorded.unionByName(issued.select("shard", "revision"))))
    small_files = broadcast_if_small(files)
    wanted = issued.join(small_files, ["shard", "revision"], "left_semi")
    ids = wanted.select("shard", "revision", "line_id").distinct()
    fresh = stored(ids.join(gathered("ids", IDS_SCHEMA), ["revision", "line_id"], "left_anti").select("shard", "revision", "line_id"))
    if fresh.isEmpty():
        return past[-1] if past else None

    # Only files with something new are parsed.
    touched = broadcast_if_small(fresh.select("shard", "revision").distinct())
    parsed = _instances(tables.spread(wanted.join(touched, ["shard", "revision"], "left_semi")))
    added = parsed.join(fresh.select("revision", "line_id"), ["revision", "line_id"], "left_semi")
    target = f"{store}/{workspace.fresh_folder(spark, 'v').rsplit('/', 1)[1].replace('run-', 'v=')}"
    added.select(*[column.split()[0] for column in INSTANCES_SCHEMA.split(", ")]).write.parquet(f"{target}/instances")
    added = spark.read.schema(INSTANCES_SCHEMA).parquet(f"{target}/instances")

    replaced = broadcast_if_small(recorded.join(files, ["shard", "revision"], "left_anti"))
    taken_back = gathered("instances", INSTANCES_SCHEMA).join(replaced, ["shard", "revision"], "left_semi")
    changes = [known("counts", COUNTS_SCHEMA)]
    for sign, instances in ((1, added), (-1, taken_back)):
        counted = weights.collapse(extraction.slot_observations(instances))
        changes.append(counted.withColumn("copies", sign * F.col("copies")))
    summed = changes[0].unionByName(changes[1]).unionByName(changes[2])
    counts = summed.groupBy(*weights.OBSERVATION_KEY).agg(F.sum("copies").alias("copies")).where(F.col("copies") > 0)
    counts.write.parquet(f"{target}/counts")
    fresh.write.parquet(f"{target}/ids")
    files.write.parquet(f"{target}/files")
    workspace.write_text_marker(spark, f"{target}/_COMMITTED", "merged")
    return target


def committed_snapshots(spark: SparkSession, store: str) -> list[str]:
    """Folders of all finished merges, oldest first."""
    folders = [f"{store}/{name}" for name in workspace.list_children(spark, store) if name.startswith("v=")]
    return [folder for folder in sorted(folders) if workspace.exists(spark, f"{folder}/_COMMITTED")]


def merged_weights(spark: SparkSession, store: str) -> DataFrame:
    """The weights that the stored counts give, computed once per snapshot."""
    snapshot = latest_snapshot(spark, store)
    if snapshot is None:
        return spark.createDataFrame([], "path string, slot string, word string, weight double")
    table = workspace.read_version(spark, f"{snapshot}/weights")
    if table is None:
        counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{snapshot}/counts")
        workspace.write_version(weights.weights_of_collapsed(counts), f"{snapshot}/weights")
        table = workspace.read_version(spark, f"{snapshot}/weights")
    return table.select("path", "slot", "word", "weight")


def weights_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep stored weights right as corpus files arrive and are issued anew.

    First deliveries are merged before re-issues, as they arrive in practice, so that
    the counts of replaced lines are taken back and not merely left out.
    """
    store = workspace.job_folder(spark, "weights_revisions", data_dir)
    issued = issued_lines(spark, data_dir)
    merge_issues(spark, store, issued.where(F.col("revision") == FIRST_ISSUE))
    merge_issues(spark, store, issued.where(F.col("revision") > FIRST_ISSUE))
    return merged_weights(spark, store)


def changed_rules(before: DataFrame, after: DataFrame, threshold: float) -> DataFrame:
    """Pairs with score >= threshold in exactly one of two tables of pair scores."""
    was = before.select("path1", "path2", F.col("score").alias("score_before"))
    now = after.select("path1", "path2", F.col("score").alias("score_after"))
    held = F.coalesce(F.col("score_before") >= threshold, F.lit(False))
    holds = F.coalesce(F.col("score_after") >= threshold, F.lit(False))
    change = F.when(holds, F.lit("added")).otherwise(F.lit("removed"))
    return was.join(now, ["path1", "path2"], "full").where(held != holds).select(
        "path1", "path2", change.alias("change"), "score_before", "score_after"
    )


def rule_changes(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Which paraphrase rules the re-issued corpus files add, and which no longer hold."""
    issued = issued_lines(spark, data_dir)
    graphs = []
    for lines in (issued.where(F.col("revision") == FIRST_ISSUE), current_lines(issued)):
        observations = extraction.slot_observations(_instances(tables.spread(lines)))
        graphs.append(discovery.all_pair_scores(stored(features_of(observations))))
    return changed_rules(*graphs, threshold)


# --- the same results as plain SQL (see plans.sqltext) -------------------------

WEIGHTS_REVISION_MERGE_SQL = sqltext.revised(sqltext.CORPUS + sqltext.WEIGHTS + "SELECT path, slot, word, weight FROM triples")
RULE_CHANGES_SQL = f"""WITH before AS ({GRAPH_SQL} SELECT path1, path2, score FROM graph),
after AS ({sqltext.revised(GRAPH_SQL)} SELECT path1, path2, score FROM graph)
SELECT path1, path2, CASE WHEN coalesce(a.score >= 0.3, false) THEN 'added' ELSE 'removed' END AS change,
       b.score AS score_before, a.score AS score_after
FROM before b FULL JOIN after a USING (path1, path2)
WHERE coalesce(b.score >= 0.3, false) <> coalesce(a.score >= 0.3, false)"""
