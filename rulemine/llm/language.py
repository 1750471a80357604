"""Language identification by sparse multinomial logistic regression.

Texts are described by TF-IDF weights of hashed character n-grams (one to three
code points, A-Z lowered).  Document frequencies come from every labelled
document.  The weights are fitted with the follow-the-regularised-leader
(FTRL-Proximal) update, whose elastic-net penalties keep them sparse, on a
bounded sample; a temperature fitted on samples set aside then makes the scores
behave like probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulemine.llm.texts import read_documents, slices, utf8_values
from rulemine.operators.joins import broadcast_if_small
from rulemine.operators.ranking import top_rows

UNDETERMINED = "und"
SAMPLES_PER_LANGUAGE = 800
#: Where the slots of single characters, pairs and triples end.
SLOT_ENDS = (1 << 14, 5 << 14, 1 << 18)
FEATURES = SLOT_ENDS[-1]
_WORD_SIGN = re.compile(r"[^\W\d_]")  # a letter, or a number sign such as ½


def gram_counts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a text's n-grams, ascending, and how often each occurs."""
    text = f" {data.lower().decode(errors='replace')} ".encode("utf-32-le")
    points = np.frombuffer(text, dtype=np.uint32).astype(np.uint64)
    grams, slots, start = points, [], 0
    for length, end in enumerate(SLOT_ENDS, 1):
        if length > 1:
            grams = grams[:-1] << np.uint64(21) | points[length - 1 :]  # a code point has 21 bits
        slots.append(start + (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % (end - start))
        start = end
    return np.unique(np.concatenate(slots), return_counts=True)


def has_letter(text: str) -> bool:
    return any(match[0].isalpha() for match in _WORD_SIGN.finditer(text))


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows of ``texts`` (text) each slot occurs, and the number of rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(FEATURES + 1, dtype=np.int64)  # the last entry counts rows
        for batch in slices(batches):
            for data in utf8_values(batch.column("text")):
                held[gram_counts(data)[0]] += 1
            held[-1] += batch.num_rows
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"slot": used, "held": held[used]})

    totals = texts.select("text").mapInArrow(count, "slot bigint, held bigint").groupBy("slot").agg(F.sum("held").alias("held")).toArrow()
    frequencies = np.zeros(FEATURES + 1, dtype=np.int64)
    frequencies[totals["slot"].to_numpy()] = totals["held"].to_numpy()
    return frequencies[:-1], int(frequencies[-1])


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # a row per slot, a column per language
    temperature: float

    def vector(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        slots, counts = gram_counts(data)
        values = (1 + np.log(counts)) * self.idf[slots]
        return slots, (values / max(np.linalg.norm(values), 1e-12)).astype(np.float32)

    def probabilities(self, data: bytes) -> np.ndarray:
        slots, values = self.vector(data)
        return _softmax(values @ self.weights[slots] / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _ftrl(rows: list, labels: np.ndarray, classes: int, alpha: float, beta: float, l1: float, l2: float, passes: int) -> np.ndarray:
    """Weights after ``passes`` rounds of FTRL-Proximal over the rows."""
    pull = np.zeros((FEATURES, classes))
    squares = np.zeros((FEATURES, classes))

    def solve(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        step = (beta + np.sqrt(n)) / alpha + l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / step)

    for turn in range(passes):
        for row in np.random.default_rng(turn).permutation(len(rows)):
            slots, values = rows[row]
            z, n = pull[slots], squares[slots]
            weights = solve(z, n)
            error = _softmax(values @ weights)
            error[labels[row]] -= 1
            slope = values[:, None] * error
            grown = n + slope**2
            pull[slots] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / alpha * weights
            squares[slots] = grown
    return solve(pull, squares).astype(np.float32)


def train(
    labelled: DataFrame,
    samples_per_language: int = SAMPLES_PER_LANGUAGE,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.002,
    l2: float = 0.0005,
    passes: int = 3,
) -> Model:
    """Fit a model on rows (doc_id, text, lang).

    Rows with null text or lang are not learned from.  The regression sees at
    most ``samples_per_language`` documents of each language, those with the
    lowest hashed ids, so the sample is the same on every run; document
    frequencies cover all rows.
    """
    labelled = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    held, rows = document_frequencies(labelled)
    # Ids are ranked first and texts fetched for the chosen ones only; equal rows count once.
    keyed = labelled.withColumn("_text", F.xxhash64("text"))
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("_text")]
    ranked = top_rows(keyed.select("lang", "doc_id", "_text").distinct(), ["lang"], order, samples_per_language, ["doc_id", "_text"], rank="_rank")
    wanted = broadcast_if_small(ranked.select(F.col("lang").alias("_lang"), F.col("doc_id").alias("_id"), F.col("_text").alias("_hash"), "_rank"))
    same = (F.col("lang") == F.col("_lang")) & F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash"))
    chosen = keyed.join(wanted, same).select("lang", "text", "_rank").dropDuplicates(["lang", "_rank"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [gram_counts(data) for data in utf8_values(batch.column("text"))]
            slots = pa.array([row[0] for row in found], pa.list_(pa.int64()))
            counts = pa.array([row[1] for row in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "rank": batch.column("_rank"), "slots": slots, "counts": counts})

    sample = chosen.mapInArrow(describe, "lang string, rank int, slots array<bigint>, counts array<bigint>").toArrow()
    languages = sorted(set(sample["lang"].to_pylist()))
    idf = np.where(held > 0, np.log((1 + rows) / (1 + held)) + 1, 0.0).astype(np.float32)
    if not languages:
        return Model([], idf, np.zeros((FEATURES, 0), np.float32), 1.0)

    ranks = sample["rank"].to_numpy()
    order_of = np.lexsort((ranks, np.array(sample["lang"].to_pylist())))
    vectors, labels, aside = [], [], []
    slot_lists, count_lists = sample["slots"].combine_chunks(), sample["counts"].combine_chunks()
    for row in order_of:
        slots = slot_lists[row].values.to_numpy()
        values = (1 + np.log(count_lists[row].values.to_numpy())) * idf[slots]
        vectors.append((slots, values / max(np.linalg.norm(values), 1e-12)))
        labels.append(languages.index(sample["lang"][int(row)].as_py()))
        aside.append(ranks[row] % 5 == 0)
    labels, aside = np.array(labels), np.array(aside)
    learned = [vector for vector, kept in zip(vectors, aside) if not kept]
    weights = _ftrl(learned, labels[~aside], len(languages), alpha, beta, l1, l2, passes)

    temperature = 1.0
    if aside.any():
        scores = np.array([values @ weights[slots] for (slots, values), kept in zip(vectors, aside) if kept])
        choices = np.geomspace(0.05, 20, 121)
        at = (np.arange(len(scores)), labels[aside])
        temperature = float(min(choices, key=lambda t: -np.log(_softmax(scores / t)[at] + 1e-12).mean()))
    return Model(languages, idf, weights, temperature)


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score): the most likely language of each text and its probability.

    One row per row of ``documents``, of which only doc_id and text are read.
    A text that is null, empty or has no letter gets ``und`` and score 0, as
    does every text under a model that has learned no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in slices(batches):
            names, scores = [], []
            for data in utf8_values(batch.column("text")):
                if not fitted.languages or not has_letter(data.decode()):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                chances = fitted.probabilities(data)
                names.append(fitted.languages[int(chances.argmax())])
                scores.append(float(chances.max()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())})

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a third of all, by checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled two thirds."""
    docs = read_documents(spark, data_dir)
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
