"""Tokenization, vector codes and importance resampling against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from struct import unpack
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from rulemine.llm import importance_resampling, split_tree, tokenization, vector_codes


@pytest.fixture(scope="module")
def vocabulary():
    return tokenization.read_vocabulary()


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokenization.VOCABULARY_FILE))


def test_token_ids_equal_the_library(vocabulary, reference):
    draw = random.Random(2)
    alphabets = ["aaabenti  \n\t'srdLl!.<|>", "<|endoftext|> ab", "09aé日ü½Ⅷ   ՘\U0003d000"]
    # Made-up strings that mix letters, signs, marks of the vocabulary and rare code points.
    texts = ["".join(draw.choice(draw.choice(alphabets)) for _ in range(draw.randrange(50))) for _ in range(4000)]
    texts += ["x<|endoftext|> y <|endoftext|><|endoftext|>", " " * 3000 + "x", "a" * 5000, "".join(map(chr, range(0x3000)))]
    texts += ["".join(chr(draw.choice([draw.randrange(0xD800), draw.randrange(0xE000, 0x110000)])) for _ in range(30)) for _ in range(500)]
    encoder = tokenization.TextEncoder(vocabulary)
    for text, wanted in zip(texts, reference.encode_batch(texts, add_special_tokens=False)):
        packed = encoder.encode(text)
        assert list(unpack(f"<{len(packed) // 4}I", packed)) == wanted.ids


def test_long_texts_are_cut_between_words(vocabulary, reference, monkeypatch):
    monkeypatch.setattr(tokenization, "_PIECE_CHARS", 7)
    text = "some words  and\n\n more   spaces, it's 12 34 " * 40 + "  "
    packed = tokenization.TextEncoder(vocabulary).encode(text)
    assert list(unpack(f"<{len(packed) // 4}I", packed)) == reference.encode(text, add_special_tokens=False).ids


def test_tokens_decode_to_the_same_text(documents, odd_rows, vocabulary):
    df = documents(odd_rows)
    back = tokenization.decode_ids(tokenization.encode_texts(df, vocabulary), vocabulary)
    assert Counter((r.doc_id, r.text, r.size) for r in back.collect()) == Counter((key, text or "", "x") for key, text in odd_rows)
    assert tokenization.encode_texts(documents([]), vocabulary).count() == 0
    with pytest.raises(ValueError):
        tokenization.encode_texts(df, vocabulary, ids="size")


@pytest.mark.parametrize("spread", [2, 300, 1 << 27])
def test_split_tree_finds_the_nearest_and_first(spread):
    draw = np.random.default_rng(spread)
    entries, queries = draw.integers(-spread, spread + 1, (256, 5)), draw.integers(-spread, spread + 1, (3000, 5))
    entries[100:130] = entries[7]
    numbers, distances = split_tree.SplitTree(entries).nearest(queries)
    plain = ((queries[:, None] - entries) ** 2).sum(2)
    assert (numbers == plain.argmin(1)).all() and (distances == plain.min(1)).all()


def plain_codes(rows, entries=256, rounds=4):
    """The rules of the codes in plain Python: {vec_id: (code, error)} and all codebooks."""
    kept = sorted((key, [math.floor(1024 * x) for x in vector]) for key, vector, _ in rows if vector and all(x is not None and math.isfinite(x) for x in vector))
    width = len(kept[0][1]) // 4
    parts = [[tuple(v[p * width : (p + 1) * width]) for _, v in kept] for p in range(4)]
    books = [part[:entries] for part in parts]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(entry, part)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(4):
            members = defaultdict(list)
            for part in parts[p]:
                members[nearest(books[p], part)[1]].append(part)
            books[p] = [tuple(sum(c) // len(members[n]) for c in zip(*members[n])) if members[n] else e for n, e in enumerate(books[p])]
    found = [[nearest(books[p], part) for part in parts[p]] for p in range(4)]
    codes = {key: ("".join(f"{f[i][1]:02x}" for f in found), sum(f[i][0] for f in found)) for i, (key, _) in enumerate(kept)}
    return codes, hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()


def test_vector_codes_equal_a_plain_version(spark):
    draw = random.Random(4)
    rows = [(key, [draw.choice([-1.0, 0.25, 0.5]) + draw.gauss(0, 0.2) for _ in range(8)], key % 3 or None) for key in range(400)]
    rows += [(900, None, 1), (901, [None] + [0.1] * 7, 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, None)]
    rows += [(904 + n, rows[5][1], 2) for n in range(5)]
    draw.shuffle(rows)
    schema = "vec_id bigint, embedding array<double>, label int"
    codes, digest = plain_codes(rows)
    labels = {key: label for key, _, label in rows}
    by_label = Counter()
    for key, (_, error) in codes.items():
        by_label[labels[key]] += error
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, schema).repartition(5)).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == codes and len(found) == len(codes)
    assert all(r.label_error == by_label[labels[r.vec_id]] and r.codebooks_sha256 == digest for r in found)
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema)).count() == 0
    few = vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 4, 1), (1, [0.5] * 4, 1), (2, [0.5] * 3, 1)], schema)).collect()
    assert [(r.code, r.error) for r in few] == [("00000000", 0)] * 2


def plain_resample(rows, target, longest):
    """The rules of the draw in plain Python."""

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), words + ([" ".join(pair) for pair in zip(words, words[1:])] if longest == 2 else [])

    def totals(texts):
        return Counter(crc32(f.encode()) % 10000 for text in texts for f in features(text)[1])

    own, wanted = totals(text for _, text in rows), totals(target)
    size, target_size = own.total(), wanted.total()
    made = []
    for key, text in rows:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (size + 10000) / ((own[b] + 1) * (target_size + 10000)))) for b in (crc32(f.encode()) % 10000 for f in found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        made.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words])
    eligible = sorted((r for r in made if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(eligible[: 10 * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(tuple(row[:5]) for row in made)


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_a_plain_version(spark, documents, odd_rows, longest, monkeypatch):
    monkeypatch.setattr(importance_resampling, "COUNTED_FEATURES", 64)  # so that tasks hash rare words early
    draw = random.Random(6)
    vocabulary = [f"w{n}é" if n % 7 == 0 else f"W{n}" for n in range(300)]
    rows = odd_rows + [(key, ", ".join(vocabulary[min(299, int(draw.expovariate(0.02)))] for _ in range(draw.randrange(60)))) for key in range(10, 400)]
    target = [" ".join(vocabulary[:40]), None, "", "W1 W2 W3"]
    table = spark.createDataFrame([(text, 1) for text in target], "text string, weight int")
    found = importance_resampling.resample(documents(rows), table, longest).collect()
    assert Counter(map(tuple, found)) == plain_resample(rows, target, longest)
    assert importance_resampling.resample(documents([]), table).count() == 0
