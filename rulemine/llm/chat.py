"""Training windows from conversations, cut at turns under a token budget.

Each conversation becomes one or more windows of formatted text.  Running sums
of the turns' token counts choose the longest run of turns that fits.  Every
window after the first starts with the conversation's opening system turn and
as many of the latest turns as the history budget allows; these repeats are
context only, so each assistant text is trained on exactly once.

A turn is written ``<|turn|>role``, a newline, the text and ``<|end|>``.  Inside
roles and texts a backslash goes before every backslash and between the two
characters of ``<|``, so texts can hold the marks themselves and still read
back unchanged.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulemine.llm.texts import WORD_PATTERN

TURN_MARK = "<|turn|>"
END_MARK = "<|end|>"
WINDOW_SCHEMA = (
    "conv_id bigint, window int, repeated_turns int, turns int, tokens bigint, text string, "
    "loss array<struct<start: int, end: int>>"
)
_LOSS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_ARROW = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("window", pa.int32()),
        ("repeated_turns", pa.int32()),
        ("turns", pa.int32()),
        ("tokens", pa.int64()),
        ("text", pa.string()),
        ("loss", _LOSS),
    ]
)


class Turn(NamedTuple):
    role: str
    text: str
    start: int  # tokens of the conversation before this turn
    end: int  # and up to its end


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], text, flags=re.DOTALL)


def read_turns(window_text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted window, as they were before formatting."""
    turns = []
    for part in window_text.split(TURN_MARK)[1:]:
        role, _, text = part.removesuffix(END_MARK).partition("\n")
        turns.append((unescape(role), unescape(text)))
    return turns


def _formatted(repeated: list[Turn], new: list[Turn]) -> tuple[str, list[dict[str, int]]]:
    parts, loss, at = [], [], 0
    for number, turn in enumerate([*repeated, *new]):
        head = TURN_MARK + escape(turn.role).replace("\n", "\\n") + "\n"
        body = escape(turn.text)
        if turn.role == "assistant" and number >= len(repeated):
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END_MARK]
        at += len(head) + len(body) + len(END_MARK)
    return "".join(parts), loss


def windows(turns: Iterable[tuple[str, str, int]], budget: int, history: int) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """(repeated turns, new turns) of each window of one conversation.

    Holds one window and its history in memory, however long the conversation.
    """
    system: Turn | None = None
    repeated: list[Turn] = []
    new: list[Turn] = []
    recent: deque[Turn] = deque()
    total = room = 0
    for number, (role, text, tokens) in enumerate(turns):
        turn = Turn(role, text, total, total + tokens)
        total = turn.end
        if new and turn.end - new[0].start > room:
            yield repeated, new
            fixed = system.end - system.start if system else 0
            allowed = min(history, budget - fixed - tokens)
            latest = [old for old in recent if turn.start - old.start <= allowed]
            room = budget - fixed - (turn.start - latest[0].start if latest else 0)
            repeated, new = ([system] if system else []) + latest, []
        elif number == 0:
            room = budget
        new.append(turn)
        if number == 0 and role == "system":
            system = turn
        else:
            recent.append(turn)
        while recent and total - recent[0].start > history:
            recent.popleft()
    if new:
        yield repeated, new


def format_conversations(conversations: DataFrame, budget: int = 512, history: int = 128) -> DataFrame:
    """Formatted windows of every conversation, in order within each partition.

    Takes conv_id, turn, role and text; other columns are ignored.  Turns are
    ordered by turn number (null first), then role and text, and repeated rows
    are kept.  A null role or text counts as empty; a null conv_id is a
    conversation of its own.  Tokens are words.  ``budget`` bounds a window's
    tokens, repeats included; a single turn longer than that still gets its own
    window, whole.  ``history`` bounds the tokens of repeated turns after the
    system turn.

    ``loss`` lists the spans of ``text`` (characters, end exclusive) that
    training should predict: the new assistant texts.  A conversation's windows
    come one after the other in one partition.
    """
    if budget < 1 or history < 0:
        raise ValueError("budget must be positive and history not negative")
    turns = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("tokens", F.regexp_count("text", F.lit(WORD_PATTERN)))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "tokens"))))
        out = []
        for conv_id, own in grouped(rows):
            for number, (repeated, new) in enumerate(windows((row[1:] for row in own), budget, history)):
                text, loss = _formatted(repeated, new)
                tokens = sum(turn.end - turn.start for turn in (*repeated, *new))
                out.append((conv_id, number, len(repeated), len(repeated) + len(new), tokens, text, loss))
                if len(out) >= 500:
                    yield _batch(out)
                    out = []
        yield _batch(out)

    return ordered.mapInArrow(run, WINDOW_SCHEMA)


def grouped(rows: Iterable[tuple]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Neighbouring rows with the same first value, without holding a group in memory."""
    return groupby(rows, key=lambda row: row[0])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, windows bigint"
)


def digest_windows(formatted: DataFrame) -> DataFrame:
    """One row per conversation with what its windows say when read back.

    Takes the output of :func:`format_conversations` as it comes, before any
    step that reorders it.  turns_sha256 covers role, newline, text, newline of
    each turn once; loss_chars and loss_sha256 cover all text under the loss
    spans, unescaped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("conv_id", "repeated_turns", "text", "loss")
        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in names)))
        out = []
        for conv_id, own in grouped(rows):
            said, learned = sha256(), sha256()
            turns = loss_chars = formatted_chars = count = 0
            for _, repeated, text, loss in own:
                count += 1
                formatted_chars += len(text)
                for role, body in read_turns(text)[repeated:]:
                    said.update(f"{role}\n{body}\n".encode())
                    turns += 1
                for span in loss:
                    target = unescape(text[span["start"] : span["end"]])
                    learned.update(target.encode())
                    loss_chars += len(target)
            out.append((conv_id, turns, said.hexdigest(), loss_chars, learned.hexdigest(), formatted_chars, count))
        names = [part.split()[0] for part in DIGEST_SCHEMA.split(", ")]
        kinds = [pa.string() if "sha" in name else pa.int64() for name in names]
        columns = list(zip(*out)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    return formatted.mapInArrow(run, DIGEST_SCHEMA)
