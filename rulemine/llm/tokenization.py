"""Encode texts to token ids and decode them again, with a byte-level BPE vocabulary.

A vocabulary is a ``tokenizers`` JSON file.  Its merges are compiled into an automaton
(see :mod:`rulemine.llm.merge_automaton`); each text is cut into words by the
vocabulary's split pattern, and words are encoded by following the automaton's table.
Ids are kept packed, as little-endian unsigned 32-bit integers in one binary value a
text: the form training jobs read, and a quarter of the size of an array in memory.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulemine.llm.merge_automaton import WordEncoder
from rulemine.llm.texts import read_documents, slices

VOCABULARY_FILE = "byte_bpe_50k.json"

#: Code points (first, last) that became letters or numbers after Unicode 16, the version that
#: byte-level vocabularies are split by: there they count as other signs.
LATER_LETTERS = [
    (0x558, 0x558), (0x58B, 0x58C), (0x88F, 0x88F), (0xC5C, 0xC5C), (0xCDC, 0xCDC), (0x208F, 0x208F), (0x209D, 0x209F),
    (0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4), (0xA7DD, 0xA7DD), (0xA7E2, 0xA7E2), (0xA7F1, 0xA7F1),
    (0xAB6C, 0xAB6D), (0x107BB, 0x107BF), (0x10940, 0x10959), (0x10EC5, 0x10EC7), (0x10ED9, 0x10EEE), (0x11B0A, 0x11B0A),
    (0x11DB0, 0x11DDB), (0x11DE0, 0x11DE9), (0x11DF1, 0x11DF1), (0x1246F, 0x1246F), (0x12475, 0x1247F), (0x12550, 0x12686),
    (0x16EA0, 0x16EB8), (0x16EBB, 0x16ED3), (0x16FF2, 0x16FF6), (0x187F8, 0x187FF), (0x18CD6, 0x18CDA), (0x18D09, 0x18D20),
    (0x18D80, 0x18DF2), (0x18E00, 0x19191), (0x191A0, 0x191D2), (0x1B123, 0x1B128), (0x1B168, 0x1B168), (0x1D6A6, 0x1D6A6),
    (0x1DF1F, 0x1DF24), (0x1DF2B, 0x1DF81), (0x1DF90, 0x1DF96), (0x1DFCD, 0x1DFFF), (0x1E6C0, 0x1E6DE), (0x1E6E0, 0x1E6E2),
    (0x1E6E4, 0x1E6E5), (0x1E6E7, 0x1E6ED), (0x1E6F0, 0x1E6F4), (0x1E6FE, 0x1E6FF), (0x2B73A, 0x2B73F), (0x2B81E, 0x2B81E),
    (0x2CEA2, 0x2CEAD), (0x323B0, 0x33479), (0x3D000, 0x3FC3F),
]

_LATER = "".join(f"{chr(first)}-{chr(last)}" for first, last in LATER_LETTERS)
_LETTER, _NUMBER = rf"[\p{{L}}--[{_LATER}]]", rf"[\p{{N}}--[{_LATER}]]"
_OTHER = rf"[[^\s\p{{L}}\p{{N}}]||[{_LATER}]]"
WORD = regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?{_OTHER}+|\s+(?!\S)|\s+")

#: A space where one word surely ends and the next begins, so that a text can be cut there.
_CUT = regex.compile(r"(?<=\S) (?=\S)")
_PIECE_CHARS = 1 << 20
_MOST_WORDS = 1 << 18
_LONGEST_KEPT = 40


@dataclass(frozen=True)
class Vocabulary:
    """What encoding and decoding need of a byte-level BPE vocabulary."""

    merges: list[tuple[int, int]]
    ids: list[int]
    texts: list[bytes]
    added: dict[str, int]


def byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + place): byte for place, byte in enumerate(rest)}


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE vocabulary; by default the one in the folder TOKENIZER_DIR.

    Raises ValueError for a file of another kind, whose ids would come out wrong.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        content = json.load(file)
    model, split = content["model"], content["pre_tokenizer"] or {}
    plain = not content["normalizer"] and split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
    if model["type"] != "BPE" or not plain or model.get("ignore_merges") or model.get("continuing_subword_prefix") or model.get("end_of_word_suffix"):
        raise ValueError("not a byte-level BPE vocabulary with its usual split")
    if any(token[flag] for token in content["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that take in their surroundings are not supported")
    signs, known = byte_signs(), model["vocab"]
    labels = {sign: byte for sign, byte in signs.items()}
    ids = [0] * 256
    for sign, byte in signs.items():
        ids[byte] = known[sign]
    merges = []
    for merge in model["merges"]:
        left, right = merge if isinstance(merge, list) else merge.split(" ")
        merges.append((labels[left], labels[right]))
        ids.append(known[left + right])
        labels.setdefault(left + right, 255 + len(merges))
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    texts = [b""] * (1 + max([*known.values(), *added.values()]))
    for text, number in known.items():
        texts[number] = bytes(signs[sign] for sign in text) if all(sign in signs for sign in text) else text.encode()
    for text, number in added.items():
        texts[number] = text.encode()
    return Vocabulary(merges, ids, texts, added)


class TextEncoder(dict):
    """Encodes whole texts; as a mapping it holds the packed ids of words met lately.

    A full mapping is set aside and a new one begun, which takes over what is met again.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.words = WordEncoder(vocabulary.merges, vocabulary.ids)
        self.aside: dict[str, bytes] = {}
        self.added = {text: number.to_bytes(4, "little") for text, number in vocabulary.added.items()}
        longest_first = sorted(map(regex.escape, self.added), key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(longest_first) + ")") if longest_first else None

    def __missing__(self, word: str) -> bytes:
        packed = self.aside.get(word)
        if packed is None:
            packed = self.words.encode(word.encode())
        if len(word) <= _LONGEST_KEPT:
            if len(self) >= _MOST_WORDS:
                self.aside = self.copy()
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The text's token ids, packed; added tokens in it count as such."""
        parts = self.marks.split(text) if self.marks else [text]
        return b"".join(self.added[part] if place % 2 else self._encode_plain(part) for place, part in enumerate(parts))

    def _encode_plain(self, text: str) -> bytes:
        packed, start = [], 0
        while start < len(text):
            cut = _CUT.search(text, start + _PIECE_CHARS) if len(text) - start > _PIECE_CHARS else None
            end = cut.start() if cut else len(text)
            packed.append(b"".join(map(self.__getitem__, WORD.findall(text, start, end))))
            start = end
        return b"".join(packed)


_encoders: dict[int, TextEncoder] = {}


def _encoder(vocabulary: Vocabulary) -> TextEncoder:
    """This worker's encoder, compiled once for all its tasks."""
    key = hash((tuple(vocabulary.merges), tuple(vocabulary.ids), tuple(vocabulary.added.items())))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(vocabulary)
    return _encoders[key]


def _with_column(df: DataFrame, source: str, name: str, kind: T.DataType, shared, convert) -> DataFrame:
    """``df`` with the column ``source`` replaced by ``convert`` of its values, named ``name``."""
    kept = [field for field in df.schema if field.name != source]
    if name in [field.name for field in kept]:
        raise ValueError(f"column exists already: {name}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = convert(shared.value)
        for batch in slices(batches):
            columns = {field.name: batch.column(field.name) for field in kept}
            columns[name] = pa.array(map(change, batch.column(source).to_pylist()), arrow_kind)
            yield pa.RecordBatch.from_pydict(columns)

    arrow_kind = pa.binary() if kind == T.BinaryType() else pa.string()
    return df.mapInArrow(run, T.StructType([*kept, T.StructField(name, kind)]))


def encode_texts(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with its text column replaced by packed token ids; null counts as empty text."""

    def convert(shared: Vocabulary):
        encode = _encoder(shared).encode
        return lambda value: encode(value or "")

    return _with_column(df, text, ids, T.BinaryType(), df.sparkSession.sparkContext.broadcast(vocabulary), convert)


def decode_ids(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``df`` with its packed token ids replaced by the text that they spell.

    Added tokens are spelled out too.  Bytes that are not valid UTF-8, as in a text
    cut within a character, become replacement characters; null ids give an empty text.
    """

    def convert(texts: list[bytes]):
        return lambda value: b"".join(map(texts.__getitem__, np.frombuffer(value or b"", "<u4").tolist())).decode(errors="replace")

    return _with_column(df, ids, text, T.StringType(), df.sparkSession.sparkContext.broadcast(vocabulary.texts), convert)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text they decode to."""
    vocabulary = read_vocabulary(vocabulary_path)
    encoded = encode_texts(read_documents(spark, data_dir).select("doc_id", "text"), vocabulary)
    counted = encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint")).withColumn("ids_sha256", F.sha2("token_ids", 256))
    return decode_ids(counted, vocabulary, text="decoded").select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
