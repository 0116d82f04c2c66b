"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

Every text gets a 64-bit fingerprint. Two texts are linked if their fingerprints differ in
at most a few bits, and groups are everything reachable over such links.

Equal fingerprints are merged first. The rest are dealt into buckets that at least one
linked pair must share: with ``d`` differing bits at most and the bits cut into ``d + 2``
blocks, two blocks are equal. Inside a bucket no pair is compared bit by bit at first: each
fingerprint carries its Hamming distances to fixed reference fingerprints (pivots), and by
the triangle inequality a pair whose distances to any pivot differ by more than ``d`` is not
linked. Only the survivors are verified. A bucket is searched from one member outwards, each
member found once, so a large group of near copies gives one link per member, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyshop.llm.common import free_name, stored

_BITS = 64
_PIVOTS = np.array([xxhash.xxh64_intdigest(b"pivot %d" % i) for i in range(16)], np.uint64)


def text_fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The SimHash of a text as an unsigned number; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(p, 42) for p in parts]), np.uint8).reshape(-1, 8)
    ones = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def simhash(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit number with the same bits."""

    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in batches:
            found = [text_fingerprint(t.as_py(), shingle) for t in array.cast(pa.binary())]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprint(text)


def _bucket_masks(distance: int) -> list[int]:
    """Bit masks of all pairs out of ``distance + 2`` blocks, as signed numbers."""
    edges = np.linspace(0, _BITS, distance + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << _BITS) if m >> (_BITS - 1) else m for m in masks]


def bucket_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links (positions) that join the members of a bucket within ``distance`` bits of each other."""
    table = np.bitwise_count(prints[:, None] ^ _PIVOTS).astype(np.int8)
    left = np.arange(len(prints))
    while len(left) > 1:
        root, left = left[0], left[1:]
        frontier = [root]
        while frontier and len(left):
            at = frontier.pop()
            near = np.flatnonzero(np.abs(table[left] - table[at]).max(axis=1) <= distance)
            near = near[np.bitwise_count(prints[left[near]] ^ prints[at]) <= distance]
            for found in left[near]:
                frontier.append(found)
                yield root, found
            left = np.delete(left, near)


def _links(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        for last, batch in _with_last(batches):
            columns = [np.concatenate([old, batch.column(i).to_numpy()]) for i, old in enumerate(rest)]
            table, bucket, prints = columns
            new = np.flatnonzero((table[1:] != table[:-1]) | (bucket[1:] != bucket[:-1])) + 1
            starts = np.concatenate([[0], new, [len(table)]])
            whole = len(starts) - 1 if last else len(starts) - 2
            source, target = [], []
            for g in np.flatnonzero(np.diff(starts[: whole + 1]) > 1):
                group = prints[starts[g] : starts[g + 1]]
                for a, b in bucket_links(group.view(np.uint64), distance):
                    source.append(group[a])
                    target.append(group[b])
            rest = tuple(c[starts[whole] :] for c in columns)
            if source:
                yield pa.RecordBatch.from_arrays([pa.array(source, pa.int64()), pa.array(target, pa.int64())], ["a", "b"])

    return run


def _with_last(items: Iterator) -> Iterator[tuple[bool, object]]:
    previous = next(items, None)
    if previous is None:
        return
    for item in items:
        yield False, previous
        previous = item
    yield True, previous


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``links(a, b)``.

    Alternating star contraction: every node hands its larger neighbours to its smallest
    one, until each group is a star. Each round is written to shared storage.
    """
    edges = stored(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(lowest, "a").where("b > a").selectExpr("b AS a", "m AS b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.expr("array(struct(b AS a, m AS b), struct(a AS a, m AS b))")).alias("e"))
        edges = stored(small.select("e.*").where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.selectExpr("a AS node", "b AS root").unionByName(edges.selectExpr("b AS node", "b AS root").distinct())
        state = now


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row (``key``, ``fingerprint``, ``component``) for each row of ``df``.

    ``fingerprint`` is the SimHash as a signed number. ``component`` is the smallest key
    among all rows reachable over links of at most ``distance`` differing bits, the row
    itself included. Null and empty texts have fingerprint 0 and link like any other. Null
    keys are kept but never name a group unless it has no other key.
    """
    prints = stored(df.select(df[key].alias("key"), simhash(df[text], shingle).alias("fp")))
    nodes = stored(prints.groupBy("fp").agg(F.min("key").alias("first")))
    masks = _bucket_masks(distance)
    buckets = nodes.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("table", "bucket"))
    dealt = (
        buckets.select(F.col("table").cast("bigint").alias("table"), "bucket", "fp")
        .repartition("table", "bucket")
        .sortWithinPartitions("table", "bucket", "fp")
    )
    roots = connected(dealt.mapInArrow(_links(distance), "a bigint, b bigint"))
    member = nodes.join(roots, nodes["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = member.groupBy("root").agg(F.min("first").alias("component"))
    groups = stored(member.join(smallest, "root").select("fp", "component"))
    return prints.join(groups, "fp").select(F.col("key").alias(key), F.col("fp").alias("fingerprint"), "component")


def keep_one_of_each(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``df`` without near duplicates: of each group the row with the smallest key.

    A row is known by its key and a hash of its text, so different texts with a null or repeated key
    are judged apart. Rows without a key stay only if no row of their group has one.
    """
    name = free_name(df, "identity")
    marked = df.withColumn(name, F.struct(df[key].isNull().alias("unnamed"), df[key].alias("key"), F.xxhash64(df[text]).alias("hash")))
    groups = near_duplicates(marked, name, text, shingle, distance)
    kept = groups.where(F.col(name) == F.col("component")).select(F.col(name).alias(f"{name}_kept")).distinct()
    return marked.join(kept, F.col(name) == F.col(f"{name}_kept"), "left_semi").dropDuplicates([name]).drop(name)
