"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Anchors with similar directions form a cluster. For a cluster, the candidates of a block are sorted once by
the highest inner product that their angle to the cluster's centre allows, and all members walk this one
list. A member stops when that bound, times its own length, can no longer reach what it looks for; then
the rest of the list is certified to hold nothing for it. Blocks of anchors meet blocks of
candidates, so a task holds one of each, and the best rows of all blocks are merged per anchor.

There are two walks: for the nearest rows of the anchor's label (its positives), then, for every
positive, for the nearest rows of other labels within a band below its score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyshop.llm.common import best_rows, reaches_best, stored

_TILE = 1024
_FOUND = "slot bigint, positive_id bigint, id bigint, score double"


def scaled_rows(df: DataFrame, is_anchor: Column, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id``, ``label``, ``v`` (whole numbers) and ``asked`` (it is an anchor) of all usable rows."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = df.where(df[key].isNotNull() & df[label].isNotNull() & df[vector].isNotNull() & good)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    one = rows.select(df[key].cast("long").alias("id"), F.struct(df[label].alias("label"), whole.alias("v")).alias("row"), is_anchor.alias("asked"))
    return one.groupBy("id").agg(F.min("row").alias("row"), F.max("asked").alias("asked")).select("id", "row.*", "asked")


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _directions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows made one long, and their lengths; a row of zeros stays."""
    lengths = np.linalg.norm(rows, axis=1)
    return rows / np.where(lengths > 0, lengths, 1)[:, None], lengths


def clustered_anchors(rows: DataFrame, clusters: int, block: int) -> DataFrame:
    """``id``, ``label``, ``v``, ``cluster`` and ``part`` of all anchors; a part holds about ``block`` of them.

    Centres are anchors drawn by a hash, at most ``clusters``. Parts follow the clusters: small ones
    share a part, and a large one is dealt over several.
    """
    asked = rows.where("asked").select("id", "label", "v")
    total = asked.count()
    sample = asked.orderBy(F.xxhash64("id"), "id").limit(min(clusters, total // 32 + 1)).select("v").collect()
    centres = _directions(np.array([r.v for r in sample]))[0] if sample else None

    @F.arrow_udf("int")
    def nearest(v: pa.Array) -> pa.Array:
        return pa.array((_matrix(pa.chunked_array([v])) @ centres.T).argmax(axis=1) if len(v) else [], pa.int32())

    near = stored(asked.withColumn("cluster", nearest("v")))
    sizes = near.groupBy("cluster").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("cluster").rowsBetween(Window.unboundedPreceding, -1))
    starts = F.broadcast(sizes.withColumn("start", F.coalesce(before, F.lit(0))))
    place = F.col("start") + F.pmod(F.xxhash64("id"), "size")
    return near.join(starts, "cluster").select("id", "label", "v", "cluster", F.floor(place / block).cast("int").alias("part"))


def _walk(count: int, same: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``count`` best candidates of each member within its limits, of its own or of other labels."""

    def run(members: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if members.num_rows and rows.num_rows:
            cluster = members["cluster"].to_numpy()
            own = [members[c].to_numpy() for c in ("slot", "id", "floor", "ceiling")]
            labels, vectors = members["label"].to_numpy(), _matrix(members["v"])
            theirs = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["v"])
            for c in np.unique(cluster):
                at = np.flatnonzero(cluster == c)
                found += [(at[m], i, s) for m, i, s in _walk_list([x[at] for x in own], labels[at], vectors[at], *theirs, count, same)]
        at, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, int), np.empty(0, int), np.empty(0))
        return pa.table({"slot": members["slot"].take(pa.array(at)), "positive_id": members["positive_id"].take(pa.array(at)), "id": ids, "score": scores})

    return run


def _walk_list(own, labels, vectors, ids, id_labels, candidates, count, same):
    """Walks one cluster's list, and yields places of members, ids and scores."""
    _, own_ids, floors, ceilings = own
    (units, lengths), (directions, sizes) = _directions(vectors), _directions(candidates)
    centre = _directions(units.sum(axis=0, keepdims=True))[0][0]
    angle = lambda x: np.arccos(np.clip(x @ centre, -1, 1))
    spread = angle(units[lengths > 0]).max(initial=0)
    bound = sizes * (np.cos(np.maximum(0, angle(directions) - spread)) + 1e-6)
    order = np.argsort(-bound, kind="stable")
    member, key, score = np.empty(0, int), np.empty(0, np.int64), np.empty(0)
    least = floors.astype(float)
    for start in range(0, len(order), _TILE):
        open_ = np.flatnonzero(lengths * bound[order[start]] >= least)
        if not len(open_):
            break
        tile = order[start : start + _TILE]
        scores = vectors[open_] @ candidates[tile].T
        fits = (labels[open_, None] == id_labels[tile]) == same
        fits &= (scores >= least[open_, None]) & (scores <= ceilings[open_, None]) & (own_ids[open_, None] != ids[tile])
        fits &= reaches_best(np.where(fits, scores, -np.inf), count)
        x, y = np.nonzero(fits)
        member, key, score = np.append(member, open_[x]), np.append(key, ids[tile[y]]), np.append(score, scores[x, y])
        best = best_rows(member, key, score, count)
        member, key, score = member[best], key[best], score[best]
        full = np.bincount(member, minlength=len(floors)) == count
        least[full] = np.maximum(least[full], score[np.searchsorted(member, np.flatnonzero(full), side="right") - 1])
    yield member, key, score


def _search(members: DataFrame, rows: DataFrame, blocks: int, parts: int, count: int, same: bool) -> DataFrame:
    """``slot``, ``positive_id``, ``id``, ``score`` and ``rank`` of the best rows for each member."""
    left = members.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = rows.select("id", "label", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    right = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(_walk(count, same), _FOUND)
    rank = F.row_number().over(Window.partitionBy("slot", "positive_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def mine(
    df: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    band: int = 80,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    clusters: int = 64,
    block: int = 8192,
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    Components are multiplied by ``scale`` and rounded down, so scores are whole numbers, exact while
    squared lengths stay below 2^53. Positives are the ``positives`` nearest other rows of the anchor's
    label. Negatives are the ``negatives`` nearest rows of other labels that score at least ``band``
    percent of the positive and no more than it; a positive below zero has none. Ties go to smaller keys.

    ``is_anchor`` selects anchors by the column ``key``, which holds whole numbers. Rows with a null key, label
    or vector, or with a component that is null or not finite, take no part. Of rows that share a key, the one
    with the smallest label and vector counts. All vectors must have one length.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    """
    rows = stored(scaled_rows(df, is_anchor, key, vector, label, scale))
    anchors = stored(clustered_anchors(rows, clusters, block))
    total, parts = rows.count(), (anchors.agg(F.max("part")).first()[0] or 0) + 1
    blocks = total // block + 1
    anywhere = [F.lit(-float("inf")).alias("floor"), F.lit(float("inf")).alias("ceiling")]
    first = _search(anchors.select(F.col("id").alias("slot"), F.lit(None).cast("long").alias("positive_id"), "*", *anywhere), rows, blocks, parts, positives, same=True)
    near = stored(first.select("slot", F.col("id").alias("positive_id"), F.col("score").alias("ceiling")))
    lowest = (-F.floor(-F.col("ceiling") * band / 100)).cast("double").alias("floor")
    members = near.join(anchors.withColumnRenamed("id", "slot"), "slot").select("slot", "positive_id", F.col("slot").alias("id"), "label", "v", "cluster", "part", lowest, "ceiling")
    found = _search(members, rows, blocks, parts, negatives, same=False).join(near, ["slot", "positive_id"])
    scores = F.col("ceiling").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score")
    return found.select(F.col("slot").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), *scores)
