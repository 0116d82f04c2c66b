"""Cost-balanced packing of tokenized documents into training sequences.

Training on a piece of ``n`` tokens costs ``linear * n + quadratic * n * n``, since tokens
attend to each other inside a piece. Documents are taken from the longest down, and each
goes to the sequence with the lowest cost so far that still has room for it. What fits
nowhere is cut to fill the room that is left, so every sequence is full.

Each task packs the documents it reads, a window at a time, so nothing is shuffled. What a
window leaves over joins the next one. The last few tokens of a task go to sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from tidyshop.llm.common import slices

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r"!-&(-/:-@\[-`{-~"
_PLAIN_WORD = re.compile(f"([{_MARKS}]*)([{_LETTERS}]+)([{_MARKS}]*)")


@dataclass(frozen=True)
class PackingPlan:
    """Sequence length, end-of-document token, cost weights and tokens packed at a time."""

    capacity: int = 4096
    end_token: int = 2
    linear: float = 1.0
    quadratic: float = 1 / 2048
    window_tokens: int = 1 << 21


class _WordNumbers(dict):
    """Numbers of words; a word seen for the first time is encoded and gets the next one."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.ids = array("I")
        self.ends = array("q", [0])

    def __missing__(self, word: str) -> int:
        self.ids.extend(self.encode(word))
        self.ends.append(len(self.ids))
        number = len(self.ends) - 1
        self[word] = number
        return number


class WordTokenizer:
    """Token ids of whole texts, from a tokenizer that drops white space and lower-cases.

    Such a tokenizer treats the words of a text one by one, so the ids of a word are
    computed once and kept; Arrow splits the texts and finds their distinct words. A special token that a
    text spells out has its one id, as the tokenizer gives it. A word of Latin letters between punctuation is split further,
    since letters and punctuation never share a token. ``max_words`` bounds the memory;
    beyond it the kept words are forgotten and computed again.
    """

    def __init__(self, path: str, max_words: int = 650_000):
        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.max_words = max_words
        self.parts: dict[str, bytes] = {}
        self.numbers = _WordNumbers(self._word)

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _part(self, part: str) -> array:
        kept = self.parts.get(part)
        if kept is None:
            if len(self.parts) >= self.max_words:
                self.parts.clear()
            letters = part.isascii() and part.isalpha()
            ids = [t.id for t in self.tokenizer.model.tokenize(part)] if letters else self._encode(part)
            kept = self.parts[part] = array("I", ids).tobytes()
        return array("I", kept)

    def _word(self, word: str) -> array | list[int]:
        plain = _PLAIN_WORD.fullmatch(word)
        if not plain or self.special.search(word):
            return self._encode(word)
        before, core, after = plain.groups()
        ids = self._part(core.lower())
        if before:
            ids = self._part(before) + ids
        return ids + self._part(after) if after else ids

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        if len(self.numbers) >= self.max_words:
            self.numbers = _WordNumbers(self._word)
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        known = words.flatten().dictionary_encode()
        numbers = np.fromiter(map(self.numbers.__getitem__, known.dictionary.to_pylist()), np.int64, len(known.dictionary))
        flat, ends = np.array(self.numbers.ids, np.uint32), np.array(self.numbers.ends)
        at = numbers[known.indices.to_numpy()]
        start, size = ends[at - 1], ends[at] - ends[at - 1]
        after = np.append(0, np.cumsum(size))
        ids = flat[np.repeat(start - after[:-1], size) + np.arange(after[-1])]
        return np.split(ids, after[np.cumsum(pc.list_value_length(words).to_numpy())])[:-1]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


@dataclass
class Piece:
    """Tokens of one document from ``start`` on; ``total`` is the length of the document."""

    key: object
    start: int
    ids: np.ndarray
    total: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.key, self.start, self.ids[:size], self.total),
            Piece(self.key, self.start + size, self.ids[size:], self.total),
        )


def pack_window(pieces: list[Piece], plan: PackingPlan) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences made of ``pieces``, and less than one sequence of what is left."""
    full, short = [], []
    for piece in pieces:
        while len(piece.ids) >= plan.capacity:
            head, piece = piece.cut(plan.capacity)
            full.append([head])
        if len(piece.ids):
            short.append(piece)
    count = sum(len(p.ids) for p in short) // plan.capacity
    if count == 0:
        return full, short
    sequences: list[list[Piece]] = [[] for _ in range(count)]
    room = np.full(count, plan.capacity)
    cost = np.zeros(count)
    rest = []
    for piece in sorted(short, key=lambda p: -len(p.ids)):
        size = len(piece.ids)
        best = int(np.argmin(np.where(room >= size, cost, np.inf)))
        if room[best] < size:
            rest.append(piece)
            continue
        sequences[best].append(piece)
        room[best] -= size
        cost[best] += plan.linear * size + plan.quadratic * size * size
    for at in np.flatnonzero(room):
        while room[at]:
            piece = rest.pop()
            if len(piece.ids) > room[at]:
                piece, later = piece.cut(int(room[at]))
                rest.append(later)
            sequences[at].append(piece)
            room[at] -= len(piece.ids)
    return full + sequences, rest


def pack_rest(pieces: list[Piece], plan: PackingPlan) -> list[list[Piece]]:
    """Sequences for less than ``capacity`` tokens, each as long as a power of two."""
    left, sequences = sum(len(p.ids) for p in pieces), []
    pieces = pieces[::-1]
    while left:
        room, sequence = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            piece = pieces.pop()
            if len(piece.ids) > room:
                piece, later = piece.cut(room)
                pieces.append(later)
            sequence.append(piece)
            room -= len(piece.ids)
        sequences.append(sequence)
    return sequences


def _packer(path: str, plan: PackingPlan, schema: pa.Schema):
    def rows(sequences: list[list[Piece]], first: int) -> pa.RecordBatch:
        flat = [(p, first + i, offset) for i, s in enumerate(sequences) for p, offset in _offsets(s)]
        columns = [
            [p.key for p, _, _ in flat],
            [p.start for p, _, _ in flat],
            [len(p.ids) for p, _, _ in flat],
            [p.total for p, _, _ in flat],
            [number for _, number, _ in flat],
            [offset for _, _, offset in flat],
            [p.ids.astype("<u4").tobytes() for p, _, _ in flat],
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        number = TaskContext.get().partitionId() << 40
        pieces, size = [], 0
        end = np.array([plan.end_token], np.uint32)
        for part in slices(batches, "text", 2 << 20):
            for key, ids in zip(part.column("key").to_pylist(), tokenizer.encode(part.column("text")), strict=True):
                pieces.append(Piece(key, 0, np.concatenate([ids, end]), len(ids) + 1))
                size += len(ids) + 1
            if size >= plan.window_tokens:
                sequences, pieces = pack_window(pieces, plan)
                size = sum(len(p.ids) for p in pieces)
                for at in range(0, len(sequences), 256):
                    yield rows(sequences[at : at + 256], number + at)
                number += len(sequences)
        sequences, pieces = pack_window(pieces, plan)
        sequences += pack_rest(pieces, plan)
        for at in range(0, len(sequences), 256):
            yield rows(sequences[at : at + 256], number + at)

    return run


def _offsets(sequence: list[Piece]) -> Iterator[tuple[Piece, int]]:
    offset = 0
    for piece in sequence:
        yield piece, offset
        offset += len(piece.ids)


def pack_documents(df: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", plan: PackingPlan | None = None) -> DataFrame:
    """One row for each piece of a document in a training sequence.

    Columns: the key, ``start`` (tokens of the document before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence) and ``ids`` (unsigned
    32-bit little-endian token ids). Every document ends with the end token, so null and empty
    texts have one token. Rows with equal or null keys are packed like any other.
    """
    plan = plan or PackingPlan()
    source = df.select(df[key].alias("key"), df[text].alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    names = ("start", "length", "doc_tokens", "sequence_id", "offset")
    schema = pa.schema([("key", to_arrow_type(source.schema["key"].dataType)), *[(n, pa.int64()) for n in names], ("ids", pa.binary())])
    ddl = f"key {kind}, " + ", ".join(f"`{n}` bigint" for n in names) + ", ids binary"
    return source.mapInArrow(_packer(tokenizer_path, plan, schema), ddl).withColumnRenamed("key", key)
