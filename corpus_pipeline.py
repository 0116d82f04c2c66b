"""From raw documents to packed training sequences.

The stages, in order: drop repetitive or very short texts, keep one text of each group of near
copies, replace personal data, draw a balanced mix of sources, languages and topics, and pack
what is left into sequences. Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshop.llm import mixing, packing, personal_data, repetition, simhash
from tidyshop.llm.common import read_table, stored
from tidyshop.llm.jobs import word_tokenizer_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with at least 50 words and little repetition."""
    return repetition.drop_repetitive(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id."""
    return simhash.keep_one_of_each(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with e-mail and IP addresses, card and phone numbers replaced by their kind."""
    kind = docs.schema["n_chars"].dataType
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(kind))


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which no source, language or topic outweighs the others as much as before."""
    return mixing.sample_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece of a document, with its place in a training sequence."""
    return packing.pack_documents(docs, word_tokenizer_path())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_copy),
    ("personal data", hide_personal_data),
    ("source mix", draw_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table; each result is written to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
