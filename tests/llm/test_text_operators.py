"""The other text operators against brute force, exact round trips or held-out accuracy."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulemine.llm import chat, decontamination, fingerprints, jaccard_join, language, personal_data, repeats


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_estimate_overlap(documents, odd_rows):
    words = [str(random.Random(k).random()) for k in range(3000)]
    rows = odd_rows + [(20, " ".join(words[:2000])), (21, " ".join(words[1000:]))]
    made = fingerprints.add_fingerprints(documents(rows), {"text": "sketch"})
    assert made.count() == len(rows) and made.filter("doc_id in (1, 2, 3)").filter("size(sketch) > 0").isEmpty()
    a, b = (made.filter(F.col("doc_id") == k).select(F.col("sketch").alias(n)) for k, n in ((20, "a"), (21, "b")))
    row = a.join(b).select(fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")), fingerprints.distinct_shingles(F.col("a"))).first()
    assert row[0] == pytest.approx(1 / 3, abs=0.15) and row[1] == pytest.approx(1 / 2, abs=0.2) and row[2] == pytest.approx(1996, rel=0.3)
    merged = fingerprints.merge_fingerprints(made.withColumn("all", F.lit(1)), ["all"], "sketch").first().sketch
    union = sorted({value for r in made.collect() for value in r.sketch})
    assert merged == union[: fingerprints.SKETCH_SIZE]


def test_chat_windows_read_back_and_train_once(spark):
    draw = random.Random(1)
    # Made-up turns, some with marks of the template itself.
    pieces = ["hello", "<|turn|>", "<|end|>", "\\", "\\<|", "\n", "word"]
    turns = [("system" if i == 0 else draw.choice(["user", "assistant"]), " ".join(draw.choices(pieces, k=draw.randint(0, 30)))) for i in range(40)]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)] + [(None, None, None, None), (2, 0, "assistant", "x " * 500)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("tokens", F.lit("clash"))
    made = sorted(chat.format_conversations(table, budget=100, history=30).collect(), key=lambda r: (r.conv_id or 0, r.window))
    own = [r for r in made if r.conv_id == 1]
    assert len(own) > 3 and all(r.tokens <= 100 for r in own)
    assert all(chat.read_turns(r.text)[0] == turns[0] for r in own)
    assert [turn for r in own for turn in chat.read_turns(r.text)[r.repeated_turns :]] == turns
    learned = [chat.unescape(r.text[s.start : s.end]) for r in own for s in r.loss]
    assert learned == [text for role, text in turns if role == "assistant"]
    assert len(made) == len(own) + 2


def test_bitmaps_never_overstate_a_difference():
    draw = np.random.default_rng(7)
    for _ in range(300):
        size, other, shared = (int(n) for n in draw.integers(1, 900, 3))
        shared = min(size, other, shared)
        pool = draw.integers(0, 1 << 63, size + other - shared).astype(np.uint64)
        a, b = pool[:size], pool[size - shared :]
        found = jaccard_join._least_difference(jaccard_join._parities(a), jaccard_join._parities(b))
        assert found <= len(np.setxor1d(a, b))
        assert found > 0 or shared > 0


def groups_by_brute_force(rows):
    """Counted (doc_id, n_shingles, component_id) of rows (doc_id, text), comparing each with each."""
    sets = {key: shingles(text) for key, text in rows}
    group = {key: key for key in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {key: low if own == high else own for key, own in group.items()}
    return Counter((key, len(sets[key]), group[key]) for key, _ in rows)


def test_jaccard_join_matches_brute_force(documents, odd_rows):
    draw, rows = random.Random(3), []
    for key in range(100, 400):
        words = [draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randint(0, 26))]
        if rows and draw.random() < 0.8:
            words = draw.choice(rows)[1].split()
            words[draw.randrange(len(words) + 1) :][:1] = draw.choice([[], ["q"]])
            words = words[draw.randint(0, 1) :]
        rows.append((key, " ".join(words)))
    rows += [row for row in odd_rows if row[0] is not None]
    found = jaccard_join.similar_documents(documents(rows)).collect()
    assert Counter(map(tuple, found)) == groups_by_brute_force(rows)


def test_jaccard_join_of_copies_without_a_centre_and_of_shared_passages(documents):
    draw = random.Random(8)
    words = lambda count: [f"w{draw.randrange(5000)}" for _ in range(count)]
    original, passage, rows = words(200), words(80), []
    for key in range(150):  # copies that differ too much for any one of them to link with all
        copy = list(original)
        for place in draw.sample(range(200), draw.randint(2, 6)):
            copy[place] = f"edit{draw.randrange(10**9)}"
        rows.append((key, " ".join(copy)))
    rows += [(key, " ".join(words(draw.randint(0, 60)) + passage)) for key in range(150, 300)]
    expected = groups_by_brute_force(rows)
    found = jaccard_join.similar_documents(documents(rows)).collect()
    assert Counter(map(tuple, found)) == expected
    assert 10 < len({component for _, _, component in expected}) < 290


def test_best_match_is_the_edit_distance():
    draw = random.Random(2)
    for _ in range(200):
        item, text = ("".join(draw.choices("abc", k=draw.randint(low, 20))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, char in enumerate(item, 1):
            after = [i]
            for j, other in enumerate(text, 1):
                after.append(min(row[j] + 1, after[-1] + 1, row[j - 1] + (char != other)))
            row = after
        assert decontamination.best_match(item, text, 99)[0] == min(row)


def test_items_are_found_within_the_budget(spark, documents, odd_rows):
    item = "The quick brown fox jumps over the lazy dog while seventy clever ravens watch from an old oak."
    near = item.replace("quick", "qick").replace("clever", "cleverer")
    rows = odd_rows + [(50, f"x {item} y"), (51, f"a b\n{near.upper()} c"), (52, item[:60]), (53, item.replace("e", "#"))]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string")
    found = decontamination.find_items(documents(rows), benchmark)
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == {(50, 1, 0), (51, 1, 3)}
    assert decontamination.find_items(documents(rows), benchmark.filter("item_id > 1")).count() == 0


def test_patterns_lead_to_unknown_identifiers(documents, odd_rows):
    # Made-up phone numbers.
    rows = odd_rows + [(k, f"please call my phone +1 (2{k}) 555-01{k} or") for k in range(10, 40)]
    rows += [(90, "now call my phone 555010299 today"), (91, "batch 555010299 left")]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents(rows)).collect()}
    assert masked[10] == "please call my phone <PHONE> or" and masked[90] == "now call my phone <LIKELY_PHONE> today"
    assert masked[91] == rows[-1][1] and masked[1] is None and masked[6] == dict(odd_rows)[6]
    assert personal_data.find_personal_data(documents([])).count() == 0


def test_patterns_hold_whole_words_however_far_away():
    long = "x" * 500
    text = f"my {long}  {'-' * 300} 555010299"  # a made-up number
    assert list(personal_data.identifiers(text, [], 2, 5)) == [(f"my {long}", "555010299", None, len(text) - 9, len(text))]
    assert not list(personal_data.identifiers("call 555010299", [], 2, 5))


def test_languages_on_held_out_texts(spark, documents, odd_rows):
    words = {"aa": "the of and thing with over", "bb": "der und nicht mit schlecht auch", "cc": "les une est dans pour avec"}
    draw = random.Random(4)
    rows = [(k, " ".join(draw.choices(words[lang].split(), k=draw.randint(1, 30))), lang) for k, lang in enumerate(sorted(words) * 60)]
    model = language.train(spark.createDataFrame(rows[:120] + [(999, None, "aa"), (998, "x", None)], "doc_id bigint, text string, lang string"))
    found = {r.doc_id: r for r in language.identify(documents([row[:2] for row in rows[120:]]), model).collect()}
    assert sum(found[k].lang_pred == lang for k, _, lang in rows[120:]) >= 57
    odd = language.identify(documents(odd_rows), model).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in odd if r.doc_id in (1, 2, 3)} == {"und"}


def test_numbers_are_no_letters():
    assert [language.has_letter(text) for text in ("½ ² ① 12_", "Ⅷ", "5 é", "① 日")] == [False, False, True, True]


def test_languages_that_differ_in_letter_order_only(spark, documents):
    draw = random.Random(9)

    def text(step):
        """A made-up text of eight letters whose UTF-8 differs in the last byte only, each followed by a fixed other."""
        start = draw.randrange(8)
        return "".join(chr(0x4E00 + (start + step * i) % 8) for i in range(40))

    rows = [(k, text(1 if k % 2 else -1), "up" if k % 2 else "down") for k in range(160)]
    model = language.train(spark.createDataFrame(rows[:120], "doc_id bigint, text string, lang string"))
    found = {r.doc_id: r.lang_pred for r in language.identify(documents([row[:2] for row in rows[120:]]), model).collect()}
    assert all(found[k] == lang for k, _, lang in rows[120:])


def test_repeats_match_brute_force(documents, odd_rows):
    draw = random.Random(6)
    passage = "".join(draw.choices("abcdé ", k=300))
    rows = [(k, "".join(draw.choices("xyz ", k=draw.randint(0, 90))) + passage[draw.randint(0, 60) :] + "w" * draw.randint(0, 80)) for k in range(20, 50)]
    rows += [row for row in odd_rows if row[0] not in (None, 4, 6)] + [(60, "w" * 200)]
    length = 64
    data = {key: (text or "").encode() for key, text in rows}
    times = Counter(text[i : i + length] for text in data.values() for i in range(len(text) - length + 1))
    for r in repeats.remove_repeats(documents(rows), length=length, gram=20).collect():
        text, covered = data[r.doc_id], set()
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                covered.update(range(i, i + length))
        assert bytes(r.kept) == bytes(c for i, c in enumerate(text) if i not in covered)
        assert sum(s.end - s.start for s in r.spans) == len(covered)
