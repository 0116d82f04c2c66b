"""Quality rule on repetition inside a document, from a suffix array over its words.

All suffixes of a document are sorted. Neighbours that share their first words form
longest-common-prefix intervals, and each interval is a maximal repeated word sequence.
The union of all their occurrences is the repeated part of the text. A document is
rejected if that part is too large or if one sequence that repeats is too long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyshop.llm.common import free_name

_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SLICE_BYTES = 4 << 20

STATS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("n_covered_words", pa.int64()),
        ("longest_repeat", pa.int64()),
    ]
)
_STATS_DDL = ", ".join(f"{f.name} bigint" for f in STATS)


@dataclass(frozen=True)
class RepetitionLimits:
    """When a document counts as repetitive.

    ``min_words`` is the shortest repeat that counts as covered text, ``max_covered`` the
    largest share of words inside such repeats, ``max_longest`` the largest share of the
    document that one repeated sequence may have.
    """

    min_words: int = 8
    max_covered: float = 0.4
    max_longest: float = 0.35


def longest_repeats(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word position, the longest sequence starting there that the document repeats.

    ``words`` holds the word numbers of several documents in a row, ``ends`` for each
    position the end of its document. Suffixes are sorted by prefix doubling; only those
    still equal to a neighbour are sorted again. The length is the value of the deepest
    longest-common-prefix interval that holds the suffix.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64)
    place = np.arange(n)
    order = np.argsort(ends * (int(words.max()) + 1) + words, kind="stable")
    key = (ends * (int(words.max()) + 1) + words)[order]
    fresh = np.empty(n, bool)
    fresh[0] = True
    np.not_equal(key[1:], key[:-1], out=fresh[1:])
    heads = np.maximum.accumulate(np.where(fresh, place, 0))
    rank = np.empty(n, np.int64)
    rank[order] = heads
    suffixes = order.copy()
    levels = [rank.copy()]
    shared = ~fresh | ~np.append(fresh[1:], True)
    active = order[shared]
    width = 1
    while len(active):
        ahead = active + width
        second = np.where(ahead < ends[active], rank[np.minimum(ahead, n - 1)] + 1, 0)
        first = rank[active]
        key = first * (n + 1) + second
        by = np.argsort(key, kind="stable")
        active, key, first = active[by], key[by], first[by]
        index = np.arange(len(active))
        group = np.empty(len(active), bool)
        group[0] = True
        np.not_equal(first[1:], first[:-1], out=group[1:])
        position = first + index - np.maximum.accumulate(np.where(group, index, 0))
        fresh = np.empty(len(active), bool)
        fresh[0] = True
        np.not_equal(key[1:], key[:-1], out=fresh[1:])
        suffixes[position] = active
        rank[active] = position[np.maximum.accumulate(np.where(fresh, index, 0))]
        levels.append(rank.copy())
        active = active[~fresh | ~np.append(fresh[1:], True)]
        width *= 2
    left, right = suffixes[:-1], suffixes[1:]
    near = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right = left[near], right[near]
    common = np.zeros(len(near), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < ends[left]) & (b < ends[right])
        equal = inside & (levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)])
        common += equal * (1 << level)
    longest = np.zeros(n, np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """True for each of ``n`` positions inside a span [start, start + length)."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + lengths, -1)
    return np.cumsum(steps[:-1]) > 0


def repetition_stats(texts: list[bytes], min_words: int) -> np.ndarray:
    """One row of ``STATS`` for each text."""
    rows = np.zeros((len(texts), len(STATS)), np.int64)
    numbers: dict[bytes, int] = {}
    ids: list[int] = []
    for i, text in enumerate(texts):
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        ids += [numbers.setdefault(w, len(numbers)) for w in words]
        rows[i, :4] = (
            len(words),
            len(text.translate(None, _SPACE + _CONTINUATION)),
            len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)),
        )
    counts = rows[:, 0]
    n = int(counts.sum())
    if n == 0:
        return rows
    document = np.repeat(np.arange(len(texts)), counts)
    longest = longest_repeats(np.array(ids, np.int64), np.cumsum(counts)[document])
    triples = np.flatnonzero(longest >= 3)
    spans = np.flatnonzero(longest >= min_words)
    rows[:, 4] = np.bincount(document[_covered(triples, np.full(len(triples), 3), n)], minlength=len(texts))
    rows[:, 5] = np.bincount(document[_covered(spans, longest[spans], n)], minlength=len(texts))
    np.maximum.at(rows[:, 6], document, longest)
    return rows


def repetition(text: Column, min_words: int = RepetitionLimits.min_words) -> Column:
    """A struct of word, symbol, line and repetition counts of a text (null counts as empty)."""

    @F.arrow_udf(f"struct<{_STATS_DDL.replace(' bigint', ': bigint')}>")
    def stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in batches:
            rows, group, size = [], [], 0
            for value in array.cast(pa.binary()).to_pylist():
                group.append(value or b"")
                size += len(group[-1])
                if size >= _SLICE_BYTES:
                    rows.append(repetition_stats(group, min_words))
                    group, size = [], 0
            rows.append(repetition_stats(group, min_words))
            table = np.concatenate(rows)
            yield pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(len(STATS))], fields=list(STATS))

    return stats(text)


def judge_repetition(df: DataFrame, text: str = "text", limits: RepetitionLimits | None = None) -> DataFrame:
    """``df`` with one more column ``repetition`` (underscores are added if the name is taken).

    The struct holds the counts of :func:`repetition`, ``base_failed`` (fewer than 50 words,
    or more than half of them in three-word windows that repeat) and ``kept``, false if the
    base check or one of the limits fails. Null and empty texts have no words and fail. Rows
    are neither merged nor dropped.
    """
    limits = limits or RepetitionLimits()
    out = free_name(df, "repetition")
    counted = df.withColumn(out, repetition(df[text], limits.min_words))
    s = lambda name: F.col(f"`{out}`.{name}")
    failed = (s("n_words") < 50) | (100 * s("n_repeat_words") > 50 * s("n_words"))
    fine = (s("n_covered_words") <= limits.max_covered * s("n_words")) & (
        s("longest_repeat") <= limits.max_longest * s("n_words")
    )
    return counted.withColumn(out, F.col(f"`{out}`").withField("base_failed", failed).withField("kept", ~failed & fine))


def drop_repetitive(df: DataFrame, text: str = "text", limits: RepetitionLimits | None = None) -> DataFrame:
    """The rows of ``df`` that :func:`judge_repetition` keeps, with their own columns."""
    judged = judge_repetition(df, text, limits)
    return judged.where(F.col(f"`{judged.columns[-1]}`.kept")).drop(judged.columns[-1])
