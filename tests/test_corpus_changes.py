"""Re-issued files, text runs, periods, sizes and rules against plain Python on made-up corpora."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from plain import features_of, score, weights_of
from rulemine.plans import corpus_parts, features, revisions
from rulemine.sources.tables import FRAGMENT_LINES, PAIR_LISTS, RUN_REQUESTS

VERBS = ["build", "make", "erect", "raise"]
NAMES = ["John", "Ada", "they", "firm", "crew", "town", "We", "king"]
THINGS = ["house", "Bridge", "wall", "élan", "tower", "shed"]


def made_line(draw, years=""):
    """A corpus line and its instance (path, slot_x, x, slot_y, y, n); some lines are rejected and have none."""
    place = draw.randrange(len(VERBS))  # verbs share some fillers and not others
    verb, name, thing, n = VERBS[place], draw.choice(NAMES[place : place + 5]), draw.choice(THINGS[place % 3 : place + 3]), draw.choice([10, 10, 25])
    if draw.random() < 0.1:
        return f"is\tThey/PRP/nsubj/2 {verb}/VB/ROOT/0 {thing}/NN/dobj/2\t{n}{years}", None
    line = f"{verb}\t{name}/NN/nsubj/2 {verb}/VB/ROOT/0 {thing}/NN/dobj/2\t{n}{years}"
    return line, (f"X {verb} Y", "N:nsubj:V", name, "V:dobj:N", thing, n)


def same_scores(rows, wanted):
    """Rows of (key..., sim_x, sim_y, score) against {key: (sim_x, sim_y, score)}."""
    found = {tuple(row[:-3]): tuple(row[-3:]) for row in rows}
    assert len(found) == len(rows) and set(found) == set(wanted) and found
    assert all(found[key] == pytest.approx(wanted[key], rel=1e-9) for key in wanted)


def listed_scores(instances, pairs):
    """{(label, path1, path2): scores} of the listed pairs, undefined and zero scores left out."""
    known = features_of(instances)
    made = {(label, a, b): score(known, *sorted((a, b))) for label, a, b in pairs if a != b}
    return {key: value for key, value in made.items() if value[2]}


PAIRS = [("positive", "X build Y", "X make Y"), ("positive", "X make Y", "X build Y"), ("negative", "X erect Y", "X raise Y"), ("negative", "X build Y", "X build Y")]


def write_pairs(spark, folder):
    lines = [f"{a}\t{b}\r" if label == "positive" else f"{a}\t{b}" for label, a, b in PAIRS]
    rows = [(n, f"{pair[0]}.tsv", line) for n, (pair, line) in enumerate(zip(PAIRS, lines))] + [(90, "negative.tsv", "no tab here"), (91, "negative.tsv", "")]
    spark.createDataFrame(rows, PAIR_LISTS).write.parquet(f"{folder}/pair_lists.parquet")


def test_issues_merge_in_any_order(spark, tmp_path):
    draw = random.Random(8)
    issues = {("a", 1): 40, ("a", 2): 30, ("a", 3): 35, ("b", 1): 30, ("c", 2): 20}
    rows, made, late = [], {}, []
    for number, ((shard, revision), size) in enumerate(issues.items()):
        lines = [made_line(draw) for _ in range(size)]
        made[shard, revision] = [instance for _, instance in lines if instance]
        # First issues and re-issues reuse the same line ids.
        rows += [(shard, revision, number % 2 * 1000 + 100 * revision + n, line) for n, (line, _) in enumerate(lines)]
        late.append(rows.pop())
    table = spark.createDataFrame(rows + rows[:20] + late, "shard string, revision int, line_id bigint, value string").cache()
    late_ids = [row[2] for row in late]
    current = made["a", 3] + made["b", 1] + made["c", 2]
    wanted = weights_of(current)
    orders = [[[("a", 1)], [("a", 3)], [("b", 1), ("c", 2)], [("a", 2)]], [[("a", 2), ("b", 1)], [("a", 3), ("a", 1), ("c", 2)], [("a", 2)]]]
    for number, order in enumerate(orders):
        store = str(tmp_path / f"store{number}")
        for step in order:
            chosen = table.where(F.struct("shard", "revision").isin([F.struct(F.lit(s).alias("shard"), F.lit(r).alias("revision")) for s, r in step]))
            revisions.merge_issues(spark, store, chosen.where(~F.col("line_id").isin(late_ids)))
        last = revisions.merge_issues(spark, store, table)  # the late lines, and everything else again
        found = {tuple(row[:3]): row.weight for row in revisions.merged_weights(spark, store).collect()}
        assert found == pytest.approx(wanted, rel=1e-12) and set(found) == set(wanted)
        assert revisions.merge_issues(spark, store, table) == last
        recorded = spark.read.parquet(f"{last}/files").collect()
        assert {row.shard: row.revision for row in recorded} == {"a": 3, "b": 1, "c": 2}


@pytest.fixture(scope="module")
def made_tables(spark, tmp_path_factory):
    """A folder with a made-up corpus of five files, pair lists and runs; returns it with the instances by file."""
    folder, draw = str(tmp_path_factory.mktemp("made")), random.Random(10)
    rows, by_file = [], defaultdict(list)
    for n in range(200):
        years = Counter({draw.choice([1849, 1850, 1899, 1900, 1951]): draw.randrange(4) for _ in range(3)})
        more = draw.choice([[], ["1850"], ["1850,2,3", "x,1"], ["1850,1"]])
        fields = [f"{year},{count}" for year, count in years.items()] + more
        line, instance = made_line(draw, "\t" + "\t".join(fields) + draw.choice(["", "\r"]))
        shard = f"f{n % 5}.tsv"
        rows += [(n, shard, None, line)] * draw.choice([1, 1, 2])
        if more == ["1850,1"]:
            years[1850] += 1
        by_file[shard].append((instance, years))
    spark.createDataFrame(rows, FRAGMENT_LINES).write.parquet(f"{folder}/fragment_lines.parquet")
    write_pairs(spark, folder)
    runs = [(1, None, "Positive", ["f0.tsv", "f0.tsv", "f9.tsv", "NA"]), (2, None, "", ["NA", None, "f1.tsv", "f2.tsv"]), (3, None, "positive", ["NA"] * 4)]
    spark.createDataFrame(runs, RUN_REQUESTS).write.parquet(f"{folder}/run_requests.parquet")
    return folder, by_file


def accepted(by_file, files):
    return [instance for name in files for instance, _ in by_file[name] if instance]


def test_periods_are_scored_from_their_own_counts(spark, made_tables):
    folder, by_file = made_tables
    periods = defaultdict(list)
    for instance, years in (entry for entries in by_file.values() for entry in entries):
        sums = Counter()
        for year, count in years.items():
            sums[year - year % 50] += count
        for period, n in sums.items():
            if instance and n:
                periods[period].append((*instance[:5], n))
    wanted = {(period, *key): value for period, instances in periods.items() for key, value in listed_scores(instances, PAIRS).items()}
    same_scores(corpus_parts.period_pair_scores(spark, folder).collect(), wanted)


def test_size_curve_reads_the_first_files(spark, made_tables):
    folder, by_file = made_tables
    rows = {row.files: row for row in corpus_parts.corpus_size_curve(spark, folder).collect()}
    assert sorted(rows) == [1, 2, 3, 5]
    for size, row in rows.items():
        instances = accepted(by_file, sorted(by_file)[:size])
        scores = listed_scores(instances, PAIRS)
        assert (row.lines_accepted, row.pairs_scored) == (len(instances), len(scores))
        best = (0, None)
        for threshold in {value[2] for value in scores.values()}:
            hits = [label for (label, _, _), value in scores.items() if value[2] >= threshold]
            f1 = 2 * hits.count("positive") / (len(hits) + 2)  # two positive pairs are listed
            best = max(best, (f1, -threshold))
        assert (row.f1, row.threshold) == pytest.approx((best[0], -best[1]))


def test_skew_report_counts_every_observation(spark, made_tables):
    folder, by_file = made_tables
    seen = [(slot, word) for _, sx, x, sy, y, _ in accepted(by_file, by_file) for slot, word in ((sx, x), (sy, y))]
    wanted = Counter(("slot", slot, "*") for slot, _ in seen) + Counter(("word", "*", word) for _, word in seen) + Counter(("slot_word", *key) for key in seen)
    rows = features.slot_skew_report(spark, folder).collect()
    assert {tuple(row[:3]): row.observations for row in rows} == wanted
    assert all(row.share == pytest.approx(row.observations / len(seen)) for row in rows)


def rule_pairs(known, threshold):
    scored = {pair: score(known, *pair)[2] for pair in combinations(sorted(known), 2)}
    return {pair: value for pair, value in scored.items() if value and value >= threshold}


def test_changed_rules_tell_gained_from_lost(spark):
    schema = "path1 string, path2 string, score double"
    before = spark.createDataFrame([("a", "b", 0.5), ("a", "c", 0.5), ("a", "d", 0.1), ("b", "c", 0.4)], schema)
    after = spark.createDataFrame([("a", "b", 0.6), ("a", "d", 0.3), ("b", "c", 0.2), ("c", "d", 0.9)], schema)
    found = sorted(map(tuple, revisions.changed_rules(before, after, 0.3).collect()))
    assert found == [("a", "c", "removed", 0.5, None), ("a", "d", "added", 0.1, 0.3), ("b", "c", "removed", 0.4, 0.2), ("c", "d", "added", None, 0.9)]


def test_years_are_summed_before_lines_are_moved(spark):
    lines = spark.createDataFrame([(1, "a.tsv", None, "causes\tsmoke/NN/nsubj/2 causes/VBZ/ROOT/0 cough/NN/dobj/2\t10\t1901,3\t1949,4\t1950,3")], FRAGMENT_LINES)
    instances = corpus_parts.period_instances(lines, 50)
    assert sorted((row.period, row.n) for row in instances.collect()) == [(1900, 7), (1950, 3)]
    moved = instances._jdf.queryExecution().optimizedPlan().toString()
    assert "first(periods" in moved and "first(years" not in moved
