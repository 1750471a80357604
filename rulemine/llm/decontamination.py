"""Find benchmark items inside documents, even when a few characters were changed.

An item of m characters may differ from the document by k = floor(share * m)
edits.  Cut into k + 1 pieces, at least one piece must then occur unchanged.
One automaton finds every piece of every item in a single pass over a text; each
hit is checked around its place with Myers' bit-parallel edit distance.

Texts are compared in lower case, with each run of white space as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rulemine.llm.texts import read_documents, slices

EDIT_SHARE = 0.05
#: Items are searched in blocks of at most this many characters, which bounds the automaton.
BLOCK_CHARS = 4_000_000


def normalized(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> Iterator[tuple[int, str]]:
    """The item cut into edits + 1 pieces of nearly equal length, with their places."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    for start, end in zip(cuts, cuts[1:]):
        yield start, item[start:end]


def best_match(item: str, text: str, most: int) -> tuple[int, int] | None:
    """(edits, end) of the part of ``text`` closest to ``item``, or None beyond ``most`` edits.

    Myers (1999): a column of the edit distance table is kept as two bit
    vectors of its vertical differences, updated in a few operations a character.
    """
    bits: dict[str, int] = {}
    for i, char in enumerate(item):
        bits[char] = bits.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        equal = bits.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full  # the match may start anywhere
        up = right_down | ~(diagonal | right_up) & full
        down = right_up & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best if best[0] <= most else None


def _search(text: str, items: list[str], budgets: list[int], automaton: ahocorasick.Automaton) -> Iterator[tuple[int, int, int]]:
    """(item number, edits, end in text) of every item in the text, at its best place."""
    spots: dict[int, list[int]] = {}
    for last, (length, owners) in automaton.iter(text):
        for number, offset in owners:
            spots.setdefault(number, []).append(last + 1 - length - offset)
    for number, starts in spots.items():
        item, most = items[number], budgets[number]
        best, searched = None, -1
        for start in sorted(starts):
            low, high = max(0, start - most, searched), start + len(item) + most
            # Hits that lie close share one search; the overlap keeps matches across its border.
            if high <= searched:
                continue
            found = best_match(item, text[max(0, start - most) : high], most)
            searched = high
            if found and (best is None or found[0] < best[0]):
                best = (found[0], max(0, start - most) + found[1])
        if best:
            yield number, *best


RESULT = "doc_id bigint, item_id bigint, edits int, item_chars int, matched string"


def find_items(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document and benchmark item that it holds within the edit budget.

    Reads doc_id and text of ``documents`` and item_id and text of
    ``benchmark``; other columns are ignored and empty or null texts match
    nothing.  ``matched`` is the stretch of the normalised document that ends
    where the match does and is as long as the item.  Repeated rows on either
    side give repeated rows.  A benchmark larger than ``block_chars`` is
    searched in several passes, so its size does not bound the memory used.
    """
    found = None
    for block in _blocks(benchmark, block_chars):
        part = _find_block(documents, block, edit_share)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else documents.sparkSession.createDataFrame([], RESULT)


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        if text := normalized(text):
            block.append((item_id, text))
            size += len(text)
            if size >= block_chars:
                yield block
                block, size = [], 0
    if block:
        yield block


def _find_block(documents: DataFrame, block: list[tuple[int, str]], edit_share: float) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items = zip(*shared.value)
        budgets = [int(edit_share * len(item)) for item in items]
        owners: dict[str, list[tuple[int, int]]] = {}
        for number, (item, most) in enumerate(zip(items, budgets)):
            for offset, piece in pieces(item, most):
                owners.setdefault(piece, []).append((number, offset))
        automaton = ahocorasick.Automaton()
        for piece, places in owners.items():
            automaton.add_word(piece, (len(piece), places))
        automaton.make_automaton()
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text = normalized(text)
                for number, edits, end in _search(text, items, budgets, automaton):
                    length = len(items[number])
                    rows.append((doc_id, ids[number], edits, length, text[max(0, end - length) : end]))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string()]
            names = [part.split()[0] for part in RESULT.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    return documents.select("doc_id", "text").mapInArrow(run, RESULT)


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with the number of edits."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return find_items(read_documents(spark, data_dir), benchmark)
