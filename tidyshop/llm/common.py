"""Helpers shared by the operators: tables, free column names and stored results."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidyshop.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores before it until no column of ``df`` has the name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def shared_path(spark: SparkSession) -> str:
    """A new path below the checkpoint folder that the driver and all executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/llm/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    The result no longer depends on executors that may be lost, and its size is known, so
    Spark broadcasts it in later joins only if it is below the session's threshold.
    """
    spark = df.sparkSession
    path = shared_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the values of ``column`` hold about ``max_bytes`` at most.

    A single value above the limit gets a slice of its own.
    """
    for batch in batches:
        array = batch.column(column)
        start = 0
        while start < batch.num_rows:
            rows = batch.num_rows - start
            while rows > 1 and array.slice(start, rows).nbytes > max_bytes:
                rows = (rows + 1) // 2
            yield batch.slice(start, rows)
            start += rows


def best_rows(owner: np.ndarray, key: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of each owner, best first; ties go to the smaller key."""
    order = np.lexsort((key, -score, owner))
    mine = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(mine, mine) < count]


def reaches_best(scores: np.ndarray, count: int) -> np.ndarray:
    """Which entries are among the ``count`` highest of their row, all ties of the last one included."""
    if scores.shape[1] <= count:
        return np.ones(scores.shape, bool)
    return scores >= np.partition(scores, -count, axis=1)[:, -count, None]
