"""Shards for training files from a weighted hash tree of regions, racks and shards.

A row starts at the root. On each level every child draws a number from the hash of the row's
key and the child's name, scaled by the child's weight (the weight of all shards below it), and
the row follows the lowest draw. Each child gets its share of rows, and only a child whose weight
changes wins or loses rows; all others keep theirs. Everything is a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyshop.llm.common import free_name, stored

_RANGE = float(1 << 53)


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, the names above it and its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def regular_tree(shards: int, racks: int = 4, shards_per_rack: int = 2) -> list[Shard]:
    """``shards`` equal leaves; racks and regions are filled one after the other.

    One more shard opens a rack of its own whenever all racks are full, and a region of its
    own whenever all regions are. Then rows move to the new shard and nowhere else.
    """
    per_region = racks * shards_per_rack
    return [Shard(i, f"region{i // per_region}", f"rack{i // shards_per_rack}") for i in range(shards)]


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``: the lowest of several falls on each by its weight."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(_RANGE)) / F.lit(float(weight))


def _descend(key: Column, children: dict[str, tuple[float, Column]]) -> Column:
    """What the child with the lowest draw returns."""
    if len(children) == 1:
        return next(iter(children.values()))[1]
    draws = [F.struct(_draw(key, name, weight).alias("d"), F.lit(i).alias("i")) for i, (name, (weight, _)) in enumerate(children.items())]
    chosen, result = F.least(*draws)["i"], None
    for i, (_, below) in enumerate(children.values()):
        result = F.when(chosen == i, below) if result is None else result.when(chosen == i, below)
    return result


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number of a key. Weights must be above zero; a null key is a key like any other."""
    regions: dict[str, tuple[float, Column]] = {}
    for region in dict.fromkeys(s.region for s in tree):
        racks: dict[str, tuple[float, Column]] = {}
        for rack in dict.fromkeys(s.rack for s in tree if s.region == region):
            leaves = [s for s in tree if (s.region, s.rack) == (region, rack)]
            below = _descend(key, {f"{region}/{rack}/{s.number}": (s.weight, F.lit(s.number)) for s in leaves})
            racks[f"{region}/{rack}"] = (sum(s.weight for s in leaves), below)
        regions[region] = (sum(weight for weight, _ in racks.values()), _descend(key, racks))
    return _descend(key, regions)


def with_slots(df: DataFrame, shard: str, order: str, rows_per_range: int = 100_000) -> DataFrame:
    """``df`` with one more column ``slot``: 0, 1, 2, ... inside each shard.

    Rows are numbered inside small hash ranges of ``order``, which are sorted in parallel, and
    each range starts where the one before it ends. No task holds a whole shard. The name gets
    underscores if it is taken.
    """
    slot, part = free_name(df, "slot"), free_name(df, "hash_range")
    ranges = max(1, df.count() // rows_per_range)
    dealt = df.withColumn(part, F.pmod(F.xxhash64(order), F.lit(ranges)))
    sizes = dealt.groupBy(shard, part).agg(F.count("*").alias("rows"))
    before = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.select(F.col(shard).alias("s"), F.col(part).alias("p"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")))
    place = F.row_number().over(Window.partitionBy(shard, part).orderBy(order))
    numbered = dealt.withColumn(slot, place.cast("long") - 1)
    joined = numbered.join(starts, (F.col(shard) == F.col("s")) & (F.col(part) == F.col("p")))
    return joined.withColumn(slot, F.col(slot) + F.col("first")).select(*df.columns, slot)


def assign_shards(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text in UTF-8 bytes plus 8 (null: 8), ``grown_shard`` the shard if there were
    one more. Only the key and the number of shards decide, so rows with equal keys, null keys
    included, share a shard.
    """
    base = df.select(
        df[key],
        (F.coalesce(F.octet_length(df[text]), F.lit(0)).cast("long") + 8).alias("size"),
        F.crc32(F.coalesce(df[text], F.lit("")).cast("binary")).alias("text_crc32"),
        shard_of(df[key], regular_tree(shards)).cast("int").alias("shard"),
        shard_of(df[key], regular_tree(shards + 1)).cast("int").alias("grown_shard"),
    )
    return with_slots(stored(base), "shard", key)
