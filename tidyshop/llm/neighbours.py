"""Approximate nearest neighbours by inner product, from a neighbour graph built by NN-descent.

Equal vectors become one node. A first graph links vectors that lie in the same small block near a
common landmark. Then neighbours of neighbours are compared again and again: a join gathers the
codes of all neighbours of a node, in both directions, and any two of them that are nearer to each
other than what they have become neighbours. Rounds end when few links change.

A query starts at its own node and follows the graph greedily: the best nodes found so far that it
has not visited yet are joined to their neighbours, until nothing near is unvisited. The nodes found are
scored again with the original vectors.

Vectors are compared as codes of one byte per component, each with a step of its own, so that a very long
vector does not blur the others. The graph compares vectors as if one more component made all of them
equally long; then the nearest has the largest inner product, whatever the lengths of the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyshop.llm.common import stored

_BLOCK = 1024
_LINK = "array<struct<s: float, w: bigint>>"
_PAIRS = "node bigint, w bigint, s float"
_LINK_TYPE = pa.list_(pa.struct([("s", pa.float32()), ("w", pa.int64())]))


@dataclass(frozen=True)
class SearchPlan:
    """``degree``: links kept per node and direction. ``beam``: nodes a query keeps while it searches,
    ``width``: how many of them it visits at a time. ``change``: NN-descent ends when no more than this
    share of all links is new. ``landmarks``: most vectors sampled to form blocks. ``cells``: how many of
    its nearest landmarks a vector joins.
    """

    degree: int = 24
    beam: int = 384
    width: int = 384
    change: float = 0.15
    landmarks: int = 2048
    cells: int = 8


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes as rows of small whole numbers, their steps, and what their added component lacks to 1.

    The column must not be empty.
    """
    data = column.to_pylist()
    rows = np.frombuffer(b"".join(data), np.int8).reshape(len(data), -1)
    step, lack = np.ascontiguousarray(rows[:, -8:]).view(np.float32).T
    return rows[:, :-8].astype(np.float32), step, lack


def _nearness(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> np.ndarray:
    """Inner products of equally long vectors, less 1, which keeps small differences.

    Products of whole numbers are exact, so a pair has the same score in every task.
    """
    (x, x_step, x_lack), (y, y_step, y_lack) = a, b
    return (x @ y.T) * np.outer(x_step, y_step) - (x_lack[:, None] + y_lack - np.outer(x_lack, y_lack))


def _links(scores: list[np.ndarray], nodes: list[np.ndarray]) -> pa.Array:
    """One list of (score, node) for each pair of arrays."""
    offsets = np.cumsum([0, *map(len, nodes)]).astype(np.int32)
    flat = pa.StructArray.from_arrays(
        [pa.array(np.concatenate(scores).astype(np.float32)), pa.array(np.concatenate(nodes).astype(np.int64))], fields=list(_LINK_TYPE.value_type)
    )
    return pa.ListArray.from_arrays(pa.array(offsets), flat, type=_LINK_TYPE)


def distinct_vectors(df: DataFrame, key: str, vector: str, members: int) -> DataFrame:
    """``node`` (smallest key), ``vector``, ``length`` and the smallest ``members`` keys of each usable vector."""
    values = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = df.select(df[key].alias("key"), values.alias("v")).where(F.col("v").isNotNull() & F.col("key").isNotNull()).where(usable)
    place = F.row_number().over(Window.partitionBy("v").orderBy("key"))
    first = rows.withColumn("place", place).where(F.col("place") <= members)
    grouped = first.groupBy("v").agg(F.min("key").alias("node"), F.sort_array(F.collect_list("key")).alias("members"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    return grouped.select("node", F.col("v").alias("vector"), length.alias("length"), "members")


def vector_codes(nodes: DataFrame) -> DataFrame:
    """``node`` and ``code``: a byte for each component, then the step and the lack (see :func:`_codes`) as floats."""
    longest = nodes.agg(F.max("length")).first()[0] or 1.0

    @F.arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        codes = []
        for vector in vectors.to_pylist():
            v = np.array(vector, np.float64) / longest
            step, square = np.abs(v).max() / 127, min(1.0, v @ v)
            tail = np.array([step, square / (1 + np.sqrt(1 - square))], np.float32)
            codes.append((v / step).round().astype(np.int8).tobytes() + tail.tobytes())
        return pa.array(codes, pa.binary())

    return nodes.select("node", encode("vector").alias("code"))


def _closest(links: DataFrame, degree: int) -> DataFrame:
    """The best ``degree`` links of each node out of rows (``node``, ``w``, ``s``, ``old``), and how many are not old.

    A link that several tasks found has one rank, so repeats need no shuffle of their own.
    """
    best = links.withColumn("place", F.dense_rank().over(Window.partitionBy("node").orderBy(F.desc("s"), "w"))).where(F.col("place") <= degree)
    kept = best.groupBy("node").agg(F.sort_array(F.collect_set(F.struct("s", "w")), asc=False).alias("links"), F.collect_set(F.when(F.col("old"), F.col("w"))).alias("old"))
    return kept.select("node", "links", (F.size("links") - F.size("old")).alias("fresh"))


def _block_links(degree: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(start, _BLOCK)
                nodes, codes = part.column("node").to_numpy(), _codes(part.column("code"))
                scores = _nearness(codes, codes)
                np.fill_diagonal(scores, -np.inf)
                count = min(degree, len(nodes) - 1)
                if count:
                    near = np.argpartition(-scores, count - 1, axis=1)[:, :count]
                    found = np.repeat(nodes, count), nodes[near].ravel(), np.take_along_axis(scores, near, 1).ravel()
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["node", "w", "s"])

    return run


def first_graph(codes: DataFrame, plan: SearchPlan) -> DataFrame:
    """Links inside blocks of vectors that share one of their nearest landmarks.

    A landmark with more vectors than a block holds orders them by their other landmarks.
    """
    count = min(plan.landmarks, codes.count() // (_BLOCK // 2) + 1)
    sample = codes.orderBy(F.xxhash64("node"), "node").limit(count).select("code").collect()
    landmarks = _codes(pa.array([bytes(r.code) for r in sample])) if sample else None

    @F.arrow_udf("array<int>")
    def nearest(code: pa.Array) -> pa.Array:
        return pa.array(np.argsort(-_nearness(_codes(code), landmarks), axis=1)[:, : plan.cells].tolist() if len(code) else [], pa.list_(pa.int32()))

    near = codes.select("node", "code", nearest("code").alias("near"))
    dealt = near.select("*", F.explode("near").alias("cell")).repartition("cell").sortWithinPartitions("cell", "near", "node").select("node", "code")
    return _closest(dealt.mapInArrow(_block_links(plan.degree), _PAIRS).withColumn("old", F.lit(False)), plan.degree)


def neighbourhoods(graph: DataFrame, codes: DataFrame, degree: int) -> DataFrame:
    """For each node the ``ids``, ``codes`` and weakest links (``floors``) of its neighbours in both directions.

    Every link meets the node it leads to, where both ends learn each other's code. Of the nodes that
    lead to a node the nearest stay, until it has twice ``degree`` neighbours.
    """
    known = graph.join(codes.select("node", "code"), "node").select("node", "links", F.struct(F.col("node").alias("w"), "code", F.element_at("links", -1)["s"].alias("floor")).alias("me"))
    sent = known.select(F.col("me").alias("sender"), F.explode("links").alias("l")).select("sender", F.col("l.w").alias("node"), "l.s")
    met = sent.join(known.select("node", "me"), "node")
    ahead = F.struct(F.col("sender.w").alias("node"), F.lit(False).alias("back"), F.col("me").alias("n"))
    back = F.struct("node", F.lit(True).alias("back"), F.col("sender").alias("n"))
    ends = met.select("s", F.explode(F.array(ahead, back)).alias("e")).select("s", "e.*")
    place = F.row_number().over(Window.partitionBy("node").orderBy("back", F.desc("s"), "n.w"))
    rows = ends.withColumn("place", place).where(F.col("place") <= 2 * degree).groupBy("node").agg(F.collect_set("n").alias("n"))
    return rows.select("node", F.col("n.w").alias("ids"), F.col("n.code").alias("codes"), F.col("n.floor").alias("floors"))


def _best_pairs(source: np.ndarray, target: np.ndarray, score: np.ndarray, degree: int) -> tuple[np.ndarray, ...]:
    """The pairs without repeats, at most the ``degree`` best of each source."""
    order = np.lexsort((target, -score, source))
    source, target, score = source[order], target[order], score[order]
    once = np.append(True, (source[1:] != source[:-1]) | (target[1:] != target[:-1]))[: len(source)]
    source, target, score = source[once], target[once], score[once]
    near = np.arange(len(source)) - np.searchsorted(source, source) < degree
    return source[near], target[near], score[near]


def _compare_neighbours(degree: int):
    """Pairs of neighbours of one node that are nearer to each other than their weakest links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, _BLOCK) for b in batches for start in range(0, b.num_rows, _BLOCK)):
            flat, floors = _codes(batch.column("codes").flatten()), batch.column("floors").flatten().to_numpy()
            ids, ends = batch.column("ids").flatten().to_numpy(), np.cumsum(batch.column("ids").value_lengths().to_numpy())
            found = []
            for a, b in zip(np.append(0, ends[:-1]), ends, strict=True):
                part = tuple(c[a:b] for c in flat)
                scores = _nearness(part, part)
                np.fill_diagonal(scores, -np.inf)
                x, y = np.nonzero(scores > floors[a:b, None])
                found.append((ids[a:b][x], ids[a:b][y], scores[x, y]))
            best = _best_pairs(*(np.concatenate(c) for c in zip(*found, strict=True)), degree)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["node", "w", "s"])

    return run


def neighbour_graph(codes: DataFrame, plan: SearchPlan) -> DataFrame:
    """``node`` and its ``links`` (score, node), best first."""
    graph = stored(first_graph(codes, plan))
    while True:
        found = neighbourhoods(graph, codes, plan.degree).mapInArrow(_compare_neighbours(plan.degree), _PAIRS)
        known = graph.select("node", F.explode("links").alias("l")).select("node", "l.w", "l.s", F.lit(True).alias("old"))
        graph = stored(_closest(known.unionByName(found.withColumn("old", F.lit(False))), plan.degree))
        new, links = graph.agg(F.sum("fresh"), F.sum(F.size("links"))).first()
        if not links or new <= plan.change * links:
            return graph


def _score(queries: pa.Array, ids: pa.Array, codes: pa.Array, floors: pa.Array) -> pa.Array:
    """Neighbours that score above the weakest node a query keeps."""
    if not len(queries):
        return pa.array([], _LINK_TYPE)
    (flat, steps, _), names = _codes(codes.flatten()), ids.flatten().to_numpy()
    ends, floor = np.cumsum(ids.value_lengths().to_numpy()), floors.to_numpy()
    scores, nodes = [], []
    for i, (query, a, b) in enumerate(zip(_codes(queries)[0], np.append(0, ends[:-1]), ends, strict=True)):
        found = (flat[a:b] @ query) * steps[a:b]
        near = found > floor[i]
        scores.append(found[near])
        nodes.append(names[a:b][near])
    return _links(scores, nodes)


def _next_step(beam: int, width: int):
    """The ``beam`` best of all links found, and the first ``width`` of them that are not among the nodes seen."""

    @F.arrow_udf(f"struct<pool: {_LINK}, next: array<bigint>>")
    def step(links: pa.Array, seen: pa.Array) -> pa.Array:
        if not len(links):
            return pa.array([], pa.struct([("pool", _LINK_TYPE), ("next", pa.list_(pa.int64()))]))
        flat, ends, scores, nodes, after = links.flatten(), np.cumsum(links.value_lengths().to_numpy()), [], [], []
        all_scores, all_nodes = flat.field("s").to_numpy(), flat.field("w").to_numpy()
        for a, b, known in zip(np.append(0, ends[:-1]), ends, seen, strict=True):
            _, node, score = _best_pairs(np.zeros(b - a, np.int8), all_nodes[a:b], all_scores[a:b], beam)
            scores.append(score)
            nodes.append(node)
            after.append(node[~np.isin(node, known.values.to_numpy())][:width])
        return pa.StructArray.from_arrays([_links(scores, nodes), pa.array(after, pa.list_(pa.int64()))], ["pool", "next"])

    return step


def search_graph(queries: DataFrame, around: DataFrame, plan: SearchPlan) -> DataFrame:
    """``node`` and ``pool``, the best nodes found, of each query (``node``, ``query``)."""
    scored, step = F.arrow_udf(_score, _LINK), _next_step(plan.beam, plan.width)
    none = F.array().cast("array<bigint>")
    state = queries.select("node", "query", F.array().cast(_LINK).alias("pool"), none.alias("seen"), F.array("node").alias("next"))
    while True:
        full = F.size("pool") >= plan.beam // 2
        steps = state.select("node", "query", F.when(full, F.element_at("pool", -1)["s"]).otherwise(-1e9).cast("float").alias("floor"), F.explode("next").alias("at"))
        reached = steps.join(around.select(F.col("node").alias("at"), "ids", "codes"), "at")
        found = reached.select("node", scored("query", "ids", "codes", "floor").alias("pool"))
        before = state.select("node", "pool", F.struct("query", F.concat("seen", "next").alias("seen")).alias("own"))
        both = before.unionByName(found, allowMissingColumns=True).groupBy("node").agg(F.first("own", ignorenulls=True).alias("own"), F.flatten(F.collect_list("pool")).alias("pool"))
        state = stored(both.select("node", "own.*", step("pool", "own.seen").alias("step")).select("node", "query", "seen", "step.*"))
        if not state.where(F.size("next") > 0).limit(1).count():
            return state.select("node", "pool")


def nearest(df: DataFrame, is_query: Column, count: int = 20, key: str = "vec_id", vector: str = "embedding", plan: SearchPlan | None = None) -> DataFrame:
    """The ``count`` nearest rows of each query row: ``query_id``, ``rank`` (from 1), the key and ``score``.

    ``is_query`` selects queries by the column ``key``. All other rows of ``df`` are candidates, equal
    vectors included; ties go to the smaller key. Rows whose key or vector is null, whose vector is
    zero or holds nulls or numbers that are not finite take no part. All vectors must have one length.
    """
    plan = plan or SearchPlan()
    nodes = stored(distinct_vectors(df, key, vector, count + 1))
    codes = stored(vector_codes(nodes))
    around = stored(neighbourhoods(neighbour_graph(codes, plan), codes, plan.degree))
    wanted = df.where(is_query).select(df[key].alias("query_id"), F.transform(vector, lambda x: x.cast("double")).alias("vector"))
    asked = stored(wanted.join(nodes.select("vector", "node"), "vector").select("query_id", "node"))
    queries = asked.select("node").distinct()
    pools = search_graph(codes.join(queries, "node").select("node", F.col("code").alias("query")), around, plan)
    near = F.explode(F.array_distinct(F.concat(F.array("node"), F.slice("pool.w", 1, 3 * count)))).alias("found")
    found = pools.select("node", near).join(nodes.select("node", "vector"), "node").join(nodes.select(F.col("node").alias("found"), F.col("vector").alias("other"), "members"), "found")
    score = F.aggregate(F.zip_with("vector", "other", lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x)
    rows = found.select("node", score.alias("score"), F.explode("members").alias("key"))
    # Queries with equal vectors share one list; it has a row more than asked for, as each leaves itself out.
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "key"))
    best = rows.withColumn("place", place).where(F.col("place") <= count + 1).groupBy("node").agg(F.sort_array(F.collect_list(F.struct("place", "key", "score"))).alias("best"))
    others = F.slice(F.filter("best", lambda b: b["key"] != F.col("query_id")), 1, count)
    ranked = asked.join(best, "node").select("query_id", F.posexplode(others).alias("rank", "b"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("b.key").alias(key), "b.score")
