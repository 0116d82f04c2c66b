"""Removal of long byte strings that occur more than once in a collection of texts.

1. Every window of ``length`` bytes is named by the smallest hash of the short strings inside it.
   Neighbouring windows mostly share their name, so a text falls into segments of a few hundred
   bytes, and equal windows always lie in segments of one name, wherever they occur.
2. Only segments whose name occurs again can hold a repeat. Equal segments are counted once.
3. The different segments of a name meet in one task. It builds their Burrows-Wheeler transform in
   run-compressed form: match lengths are measured only where a run starts or ends. From such a
   sample on, each next byte of the text has a match that is one byte shorter, which gives the
   matching statistics of all positions in one pass. Positions with a match of ``length`` bytes or
   more start a repeat.
4. The repeats are carried back to all places of a segment, and the bytes they cover are removed.

A name with very many different segments is not indexed in one task. Its windows are counted by
their own hashes instead, spread over all tasks, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyshop.llm.common import stored

_GRAM = 32
_STEPS = [np.uint64(xxhash.xxh64_intdigest(b"step %d" % i) | 1) for i in range(5)]
_INDEX_BYTES = 1 << 16
_MAX_GROUP_BYTES = 16 << 20
_SEGMENT = "id bigint, hash int, name bigint, segment bigint, start int, size int, again boolean"


def _gram_hashes(text: bytes) -> np.ndarray:
    """A hash of the 32 bytes from each position on."""
    h, width = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1
    for step in _STEPS:
        h = h[:-width] * step + h[width:]
        h ^= h >> np.uint64(29)
        width *= 2
    return h


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def text_segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names, starts and sizes of the segments of a text, and whether one may repeat inside itself.

    A segment keeps its name while the smallest hash leaves the window only if the same hash
    follows, so that is the sign of a repeat inside it.
    """
    hashes = _gram_hashes(text)
    names = _window_minima(hashes, length - _GRAM + 1)
    first = np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1])
    last = np.append(first[1:], len(names)) - 1
    stays = np.append((hashes[: len(names) - 1] == names[:-1]) & (names[1:] == names[:-1]), False)
    return names[first].view(np.int64), first, last - first + length, np.logical_or.reduceat(stays, first)


def _segments(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, digests = [], []
            for i, value in enumerate(batch.column("text")):
                text = value.as_py()
                if text is None or len(text) < length:
                    continue
                names, starts, sizes, again = text_segments(text, length)
                digests += [xxhash.xxh3_64_intdigest(text[a : a + n]) for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
                parts.append((np.full(len(names), i), names, starts, sizes, again))
                if len(digests) > 200_000:
                    yield _segment_batch(batch, parts, digests)
                    parts, digests = [], []
            if parts:
                yield _segment_batch(batch, parts, digests)

    return run


def _segment_batch(batch: pa.RecordBatch, parts: list[tuple], digests: list[int]) -> pa.RecordBatch:
    rows, names, starts, sizes, again = (np.concatenate(c) for c in zip(*parts, strict=True))
    columns = [
        batch.column("id").take(pa.array(rows)),
        batch.column("hash").take(pa.array(rows)),
        pa.array(names),
        pa.array(np.array(digests, np.uint64).view(np.int64)),
        pa.array(starts.astype(np.int32)),
        pa.array(sizes.astype(np.int32)),
        pa.array(again),
    ]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _SEGMENT.split(", ")])


def suffix_order(text: np.ndarray, length: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffixes sorted by ``length`` symbols or more, and their ranks by ever longer prefixes.

    The first sort packs as many symbols as fit into one number. Each round then joins the ranks of
    three neighbouring prefixes (two in a very long text) and touches only suffixes that are still
    equal to another. Suffixes that stay equal to the end keep one rank, in any order.
    """
    n = len(text)
    used = np.bincount(text) > 0
    base = int(used.sum()) + 1
    width = max(w for w in range(1, 64) if base**w < 1 << 63)
    padded = np.append(np.cumsum(used)[text], np.zeros(width, np.int64))
    key = padded[:n].copy()
    for i in range(1, width):
        key *= base
        key += padded[i : n + i]
    parts = 3 if (n + 1) ** 3 < 1 << 63 else 2
    order = np.argsort(key)
    fresh = _changes(key[order])
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(1, n + 1), 0))
    levels = [(width, rank.astype(np.int32))]
    active = order[~fresh | ~np.append(fresh[1:], True)]
    while width < length and len(active):
        first = key = rank[active]
        for part in range(1, parts):
            key = key * (n + 1) + rank[np.minimum(active + part * width, n)]
        by = np.argsort(key)
        active, first, fresh = active[by], first[by], _changes(key[by])
        index = np.arange(len(active))
        position = first + index - np.maximum.accumulate(np.where(_changes(first), index, 0))
        order[position - 1] = active
        rank[active] = position[np.maximum.accumulate(np.where(fresh, index, 0))]
        active = active[~fresh | ~np.append(fresh[1:], True)]
        width *= parts
        levels.append((width, rank.astype(np.int32)))
    return order, levels


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; the first does."""
    return np.append(True, values[1:] != values[:-1])


def matching_statistics(text: np.ndarray, length: int) -> np.ndarray:
    """For each position, the longest match that starts there and also elsewhere.

    Only whether it reaches ``length`` is exact: shorter matches may be given as still shorter, and
    longer ones as any number from ``length`` on.

    The matches of a suffix with its neighbours in sorted order are measured at the ends of the
    runs of the Burrows-Wheeler transform only. Inside a run both neighbours extend to the left by
    the same symbol, so the match of the next position is one shorter. Suffixes that the sort left
    equal are in no such order, so they are measured as well.
    """
    n = len(text)
    order, levels = suffix_order(text, length)
    transform = text[order - 1]
    ranks = levels[-1][1][order]
    sampled = (transform[1:] != transform[:-1]) | (order[1:] == 0) | (order[:-1] == 0) | (ranks[1:] == ranks[:-1])
    for width, level in levels:
        if width <= length:
            ranks = level[order]
            sampled &= ranks[1:] == ranks[:-1]
    edges = np.flatnonzero(sampled)
    above, below = order[edges], order[edges + 1]
    common = np.zeros(len(edges), np.int64)
    for width, level in [(w, k) for w, k in reversed(levels) for _ in range(2)]:
        a, b = np.minimum(above + common, n), np.minimum(below + common, n)
        common += (level[a] == level[b]) * width
    symbols = np.append(text, -1)
    for _ in range(levels[0][0] - 1):
        a, b = np.minimum(above + common, n), np.minimum(below + common, n)
        common += symbols[a] == symbols[b]
    reach = np.zeros(n, np.int64)
    np.maximum.at(reach, above, above + common)
    np.maximum.at(reach, below, below + common)
    return np.maximum.accumulate(reach) - np.arange(n)


def repeated_starts(segments: list[bytes], length: int) -> list[np.ndarray]:
    """For each segment the positions where a string of ``length`` bytes starts that occurs elsewhere in them."""
    ends = np.cumsum([len(s) + 1 for s in segments])
    text = np.frombuffer(b"\0".join(segments) + b"\0", np.uint8).astype(np.int64) + 1
    text[ends - 1] = 0
    longest = matching_statistics(text, length)
    inside = np.repeat(ends, np.diff(ends, prepend=0)) - 1 - np.arange(len(text))
    starts = np.flatnonzero(np.minimum(longest, inside) >= length)
    bounds = np.searchsorted(starts, np.append(0, ends))
    return [starts[a:b] - e + len(s) + 1 for a, b, e, s in zip(bounds, bounds[1:], ends, segments, strict=False)]


def spans_from_starts(starts: np.ndarray, length: int) -> list[list[int]]:
    """The union of [start, start + length) over sorted starts."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    return np.stack([starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)] + length], axis=1).tolist()


def _index(length: int):
    """Spans of segments that repeat; windows of names too large to index are passed on by hash."""
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int32())), pa.int64(), pa.int32()]

    def found(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["name", "segment", "spans", "window", "at"])

    def solve(group: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        starts = repeated_starts([g[2] for g in group], length)
        rows = [(name, digest, spans_from_starts(s, length), None, None) for (name, digest, _), s in zip(group, starts, strict=True) if len(s)]
        if rows:
            yield found(rows)

    def windows(group: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        for name, digest, text in group:
            hashes = (xxhash.xxh3_64_intdigest(text[i : i + length]) for i in range(len(text) - length + 1))
            yield found([(name, digest, None, h - (1 << 64) if h >> 63 else h, i) for i, h in enumerate(hashes)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[tuple[int, int, bytes]] = []
        group: list[tuple[int, int, bytes]] = []
        ready_size = group_size = 0
        large = False
        for row in chain(_rows(batches), [(None, None, b"")]):
            if group and row[0] != group[-1][0]:
                if large:
                    yield from windows(group)
                else:
                    ready, ready_size = ready + group, ready_size + group_size
                group, group_size, large = [], 0, False
                if ready_size > _INDEX_BYTES or (row[0] is None and ready):
                    yield from solve(ready)
                    ready, ready_size = [], 0
            group.append(row)
            group_size += len(row[2])
            if group_size > _MAX_GROUP_BYTES:
                large = True
            if large and len(group) > 1:
                yield from windows(group[:-1])
                group = group[-1:]

    return run


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in ("name", "segment", "text")), strict=True)


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (w["name"], w["segment"], text[w["start"] : w["start"] + w["size"]])
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist(), strict=True)
            for w in wanted
        ]
        for at in range(0, len(rows), 20_000):
            names, segments, texts = zip(*rows[at : at + 20_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(segments, pa.int64()), pa.array(texts, pa.binary())], ["name", "segment", "text"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            kept, done, removed, count = [], 0, 0, 0
            open_end = -1
            for start, end in sorted((s["a"], s["b"]) for s in spans or ()):
                if start > open_end:
                    count += 1
                if start > done:
                    kept.append(text[done:start])
                if end > done:
                    removed += end - max(start, done)
                    done = end
                open_end = max(open_end, end)
            rows.append((len(text), removed, count, b"".join([*kept, text[done:]])))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int64(), pa.int64(), pa.int64(), pa.binary()], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_spans(source: DataFrame, length: int) -> DataFrame:
    """``id``, ``hash`` and ``spans`` (byte ranges) of each text in ``source`` that holds repeats."""
    segments = stored(source.mapInArrow(_segments(length), _SEGMENT))
    names = segments.groupBy("name").agg(F.count("*").alias("n"), F.max("again").alias("a")).where("n > 1 OR a")
    places = stored(segments.join(stored(names.select("name")), "name", "left_semi"))
    different = places.groupBy("name", "segment").agg(F.count("*").alias("n"), F.min(F.struct("id", "hash", "start", "size")).alias("at"))
    different = stored(different)
    wanted = different.groupBy("at.id", "at.hash").agg(
        F.collect_list(F.struct("name", "segment", "at.start", "at.size")).alias("wanted")
    )
    texts = source.join(wanted.withColumnsRenamed({"id": "i", "hash": "h"}), F.col("id").eqNullSafe(F.col("i")) & (F.col("hash") == F.col("h")))
    cut = texts.select("text", "wanted").mapInArrow(_cut_segments, "name bigint, segment bigint, text binary")
    dealt = cut.repartition("name").sortWithinPartitions("name")
    indexed = stored(dealt.mapInArrow(_index(length), "name bigint, segment bigint, spans array<array<int>>, window bigint, at int"))
    counted = indexed.where("window IS NOT NULL").groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    windows = indexed.where("window IS NOT NULL").join(stored(counted), "window", "left_semi")
    whole = different.where("n > 1").select("name", "segment", F.lit(0).alias("a"), F.col("at.size").alias("b"))
    partly = indexed.where("spans IS NOT NULL").select("name", "segment", F.explode("spans").alias("s")).selectExpr("name", "segment", "s[0] AS a", "s[1] AS b")
    single = windows.selectExpr("name", "segment", "at AS a", f"at + {length} AS b")
    covered = partly.unionByName(single).join(different.where("n = 1").select("name", "segment"), ["name", "segment"], "left_semi")
    found = stored(whole.unionByName(covered))
    return (
        places.join(found, ["name", "segment"])
        .groupBy("id", "hash")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b")).alias("b"))).alias("spans"))
    )


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """One row per document: key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left).

    Removed is every byte covered by a string of ``length`` bytes that also starts anywhere else in
    the collection, the same document included. Texts are taken as UTF-8, null as empty. Shorter texts
    stay as they are. Rows that repeat a document are copies and lose everything they share.
    ``length`` must be above 32.
    """
    content = F.coalesce(df[text], F.lit("")).cast("binary")
    source = df.select(F.col(key).cast("bigint").alias("id"), F.hash(df[text]).alias("hash"), content.alias("text"))
    spans = stored(repeated_spans(source, length)).withColumnsRenamed({"id": "i", "hash": "h"})
    joined = source.join(spans, F.col("id").eqNullSafe(F.col("i")) & (F.col("hash") == F.col("h")), "left")
    result = joined.select("id", "text", "spans").mapInArrow(_without, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return result.withColumnRenamed("id", key)
