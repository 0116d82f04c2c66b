"""Spark session and storage helpers.

Jobs that persist state (exports, stream checkpoints, the incrementally merged
master) write below the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
fresh temporary folder of its own, since there every task runs on one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tidyshop", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if missing in local mode."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tidyshop-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder below the checkpoint root; ``fresh`` adds a unique run folder."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "tidyshop", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once below the checkpoint folder and read back.

    Its rows are computed a single time, take little space, and their size is known when later joins are planned."""
    path = os.path.join(work_dir(df.sparkSession, "stored", fresh=True), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def isolated_session(spark: SparkSession) -> SparkSession:
    """A new session on the same SparkContext with the caller's runtime SQL settings
    (shuffle partitions, time zone, adaptive execution, ...) but its own SQL state."""
    fresh = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") or key == _CHECKPOINT_KEY:
            try:
                fresh.conf.set(key, value)
            except Exception:  # static settings cannot be changed at runtime; they are shared anyway
                pass
    return fresh
