"""The operators applied to the stored tables.

Every function takes a session and the folder that holds the tables, and returns the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshop.llm import lexical, mixing, neighbours, packing, personal_data, repeats, repetition, sharding, simhash, warc, wrappers
from tidyshop.llm.common import read_table, shared_path

SHARDS = 24


def word_tokenizer_path() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the quality rule keeps it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repetition.judge_repetition(docs).select("doc_id", "repetition.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id in its group of near copies."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences, with a checksum of its tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), word_tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard if one were added."""
    shards = sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives in the shared folder and lists the records read back."""
    path = shared_path(spark)
    warc.write_archives(warc.resolve_revisits(read_table(spark, folder, "pages")), path)
    records = warc.read_archives(spark, path, with_payload=False)
    ids = [F.col(c).cast("bigint").alias(name) for c, name in (("id", "page_id"), ("refers_to", "refers_to"))]
    return records.select(ids[0], "payload_bytes", "payload_digest", "record_type", ids[1])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document.

    The counts and the checksum cover what the fixed patterns find; ``spans`` also holds what the
    model adds.
    """
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data.personal_spans(docs["text"]).alias("found"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    fixed = F.filter("found", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    digest = F.sha2(F.array_join(F.transform("fixed", place), ",").cast("binary"), 256).alias("base_sha256")
    spans = F.array_join(F.transform("found", place), ",").alias("spans")
    return found.withColumn("fixed", fixed).select("doc_id", *counts, digest, spans)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of every document in a balanced mix of sources, languages and topics, and the draw."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    return mixing.mix(docs).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return wrappers.extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 200 bytes, and a digest of the rest."""
    result = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return result.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
