"""Document fingerprints from closed syncmers.

A text is read as a row of words. Of every ``WORDS`` neighbouring words the hashes of all pairs of
neighbours are compared; if the smallest belongs to the first or last pair, these words become an
anchor. Whether they do depends on nothing outside them. So a passage keeps its anchors, in the same
order and at the same distances, wherever it is copied to and whatever surrounds it, and the anchors
of two texts can be matched by place. About two of seven places are anchors.

Everything here is a column expression over the whole text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 8

#: An ideograph, or a run of other characters without white space.
_WORD = r"\p{IsIdeographic}|[^\s\p{IsIdeographic}]+"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _pairs(words: Column) -> Column:
    """A hash of each word and the one after it."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _with(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1))))


def _chosen(pairs: Column) -> Column:
    """The places whose smallest pair lies at an edge; ties count as the edge's."""
    last = WORDS - 2

    def anchor(x: Column, i: Column) -> Column:
        edge = F.least(x, F.get(pairs, i + last))
        # The middle pair alone rules out half of the places, and the rest is not looked at then.
        smallest = (edge <= F.get(pairs, i + last // 2)) & (edge <= F.least(*[F.get(pairs, i + j) for j in range(1, last) if j != last // 2]))
        return F.when(smallest, F.struct(i.alias("place"), F.hash(x, *[F.get(pairs, i + j) for j in range(2, last + 1, 2)]).alias("hash")))

    starts = F.slice(pairs, 1, F.greatest(F.size(pairs) - (WORDS - 1), F.lit(0)))
    return F.filter(F.transform(starts, anchor), lambda a: a.isNotNull())


def anchors(text: Column) -> Column:
    """The anchors of a text in its order: ``place`` (words before it) and ``hash`` (32 bits).

    A text too short or too uniform to have an anchor gets one for all its words; a null text and one
    without words have none.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))

    def chosen_or_all(w: Column) -> Column:
        everything = F.array(F.struct(F.lit(0).alias("place"), F.hash(w).alias("hash")))
        return _with(_with(_pairs(w), _chosen), lambda c: F.when((F.size(c) > 0) | (F.size(w) == 0), c).otherwise(everything))

    return _with(words, chosen_or_all)


def fingerprint(hashes: Column) -> Column:
    """The hashes of a text's :func:`anchors` in its order, eight hex digits each."""
    return F.array_join(F.transform(hashes, lambda h: F.right(F.hex(h.cast("long") + (1 << 32)), F.lit(8))), "")


def likeness(a: Column, b: Column) -> Column:
    """How much two texts share, from the hashes of their :func:`anchors`: 0 (nothing) to 1 (the same anchors).

    Twice the number of different hashes in both, over the sum of those in each; 1 if neither has any.
    """
    shared = F.size(F.array_intersect(a, b))
    each = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(each == 0, 1.0).otherwise(2 * shared / F.nullif(each, F.lit(0)))
