"""Ranked search for the words of stated items, as products of dense matrices.

The items, a bounded tile at a time, have a small vocabulary of their own. One pass over the texts counts its terms
per document and finds how many documents hold each term. A second pass turns blocks of documents into
dense tiles of term impacts (how much an occurrence counts in a document of this length) and multiplies
them with the tile of item weights. All factors are whole numbers, and sums of their products stay
below 2^53 in a tile, so float64 products are exact and equal scores are really equal.

Every task keeps the best rows per item, ties at the edge included, before they meet.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyshop.llm.common import best_rows, reaches_best, slices, stored

#: ASCII letters in lower case; other ASCII characters but digits are spaces.
_CLEAN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: No impact reaches this.
_IMPACT = 1_000_000
_DOCUMENTS, _TERMS = 1024, 4096


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of all texts, repeats included, and the place of the text that each comes from.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII. A null text has none.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[ends[0] : ends[-1]].tobytes().translate(_CLEAN)
    clean = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(data))
    words = pc.ascii_split_whitespace(clean)
    flat, owner = words.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    real = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(real), owner[real.to_numpy(zero_copy_only=False)]


def _count_terms(vocabulary: pa.Array, key: str, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number of terms of each document, and its terms in the vocabulary with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            terms, owner = split_terms(part.column(text))
            known = pc.fill_null(pc.index_in(terms, vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            pairs, counts = np.unique((owner * len(vocabulary) + known)[known >= 0], return_counts=True)
            ends = pa.array(np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in ((pairs % len(vocabulary)).astype(np.int32), counts.astype(np.int64))]
            size = pa.array(np.bincount(owner, minlength=part.num_rows).astype(np.int64))
            yield pa.RecordBatch.from_arrays([part.column(key), size, *lists], ["key", "size", "terms", "counts"])

    return run


def _score(item: np.ndarray, term: np.ndarray, weight: np.ndarray, documents: int, length: int, count: int):
    """The best documents of a task for each item; item ``item[i]`` holds ``term[i]`` with weight ``weight[i]``."""
    items = int(item.max()) + 1

    def scores(size: np.ndarray, owner: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        norm = np.array([25 + 75 * n * documents // length for n in size.tolist()], np.int64)
        impact = 1_000_000_000 * counts // (1000 * counts + 8 * norm[owner])
        total = np.zeros((items, len(size)), np.int64)
        for start in range(0, int(term.max()) + 1, _TERMS):
            mine, theirs = (term >= start) & (term < start + _TERMS), (terms >= start) & (terms < start + _TERMS)
            exact = np.bincount(item[mine], weight[mine], items).max() * _IMPACT < 2**53
            left = np.zeros((items, _TERMS), np.float64 if exact else np.int64)
            right = np.zeros((_TERMS, len(size)), left.dtype)
            left[item[mine], term[mine] - start] = weight[mine]
            right[terms[theirs] - start, owner[theirs]] = impact[theirs]
            total += (left @ right).astype(np.int64)
        return total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, key, score = np.empty(0, int), np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in (b.slice(start, _DOCUMENTS) for b in batches for start in range(0, b.num_rows, _DOCUMENTS)):
            keys, size, terms = batch.column("key").to_numpy(), batch.column("size").to_numpy(), batch.column("terms")
            owner = np.repeat(np.arange(len(keys)), terms.value_lengths().to_numpy())
            found = scores(size, owner, terms.flatten().to_numpy(), batch.column("counts").flatten().to_numpy())
            x, y = np.nonzero(reaches_best(found, count) & (found > 0))
            place, key, score = np.append(place, x), np.append(key, keys[y]), np.append(score, found[x, y])
            best = best_rows(place, key, score, count)
            place, key, score = place[best], key[best], score[best]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (place, key, score)], ["place", "key", "score"])

    return run


def _search_tile(docs: DataFrame, key: str, text: str, texts: list[str], count: int) -> DataFrame | None:
    """``place`` (of an item in the tile), ``key`` and ``score`` of the best documents of every task."""
    terms, owner = split_terms(pa.array(texts, pa.string()))
    vocabulary = terms.unique()
    if not len(vocabulary):
        return None
    pairs, repeats = np.unique(owner * len(vocabulary) + pc.index_in(terms, vocabulary).to_numpy(), return_counts=True)
    item, term = np.divmod(pairs, len(vocabulary))
    kind = docs.schema[key].dataType.simpleString()
    counted = stored(docs.select(key, text).mapInArrow(_count_terms(vocabulary, key, text), f"key {kind}, size bigint, terms array<int>, counts array<bigint>"))
    documents, length = counted.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        holding[row[0]] = row[1]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holding.tolist()], np.int64)
    run = _score(item, term, weight[term] * repeats, documents, length or 1, count)
    return counted.where("size > 0 AND key IS NOT NULL").mapInArrow(run, "place bigint, key bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, count: int = 10, key: str = "doc_id", item: str = "item_id", text: str = "text", tile: int = 256) -> DataFrame:
    """The ``count`` documents that score highest for each item: the item's id, ``rank`` (from 1), the key and ``score``.

    A term counts more the fewer documents hold it, and less in longer documents. Documents without any
    term of an item are not listed for it; equal scores are in the order of the key, a whole number.

    Documents with a null key count in the statistics but are not listed; repeated rows are documents of
    their own. Rows of ``items`` that share an id, null included, are one item with the words of all their
    different texts. Null texts have no words.

    ``items`` are taken ``tile`` at a time, each with one pass over the documents' texts, so no task holds
    the words of more items than that.
    """
    spark = docs.sparkSession
    joined = stored(items.groupBy(item).agg(F.array_join(F.sort_array(F.collect_set(text)), " ").alias("text")).withColumnRenamed(item, "name"))
    tiles = joined.count() // tile + 1
    kind = joined.schema["name"].dataType.simpleString()
    found = spark.createDataFrame([], f"name {kind}, key bigint, score bigint")
    for number in range(tiles):
        rows = joined.where(F.pmod(F.xxhash64("name"), F.lit(tiles)) == number).collect()
        names = spark.createDataFrame([(i, r.name) for i, r in enumerate(rows)], f"place bigint, name {kind}")
        best = _search_tile(docs, key, text, [r.text for r in rows], count)
        if best is not None:
            found = found.unionByName(best.join(F.broadcast(names), "place").drop("place"))
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select(F.col("name").alias(item), "rank", F.col("key").alias(key), "score")
