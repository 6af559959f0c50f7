"""Session-level helpers: table loading, checkpoint location and size-checked broadcasts.

Nothing here creates a SparkSession; every function takes the caller's session so the
same code runs in a notebook, a scheduled job or a test.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Largest number of rows a side may hold to be sent to every task as a broadcast.
# Per-hub and per-watched-tag lookup tables stay far below it; anything above falls
# back to a shuffle join.
BROADCAST_ROW_LIMIT = 1_000_000
# The same in bytes.
BROADCAST_BYTE_LIMIT = 256 << 20

CHECKPOINT_CONF = "spark.checkpoint.dir"


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """One warehouse table stored as Parquet under ``table_dir``."""
    return spark.read.parquet(table_path(table_dir, name))


# What Spark answers for a folder that is missing or holds no Parquet file yet.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def raise_unless_absent(error: AnalysisException) -> None:
    """Pass over errors that only say that nothing was written yet."""
    if error.getCondition() not in NOTHING_WRITTEN:
        raise error


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or stage output write below it. It must
    be set by whoever starts the session (a cluster names a shared file system here).
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints and job output"
            )
        # A single-machine session has no shared file system; its own scratch folder
        # serves the same purpose.
        root = tempfile.mkdtemp(prefix="tagfleet-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "tagfleet", purpose, uuid.uuid4().hex)


def run_dir(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    """A new folder for what one run writes: below ``out_dir``, or below the checkpoint
    root if none is given. Runs never mix, so a job returns exactly what it wrote."""
    return os.path.join(out_dir, f"run={uuid.uuid4().hex}") if out_dir else scratch_dir(spark, purpose)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a job finished writing the folder ``path``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this same run."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop, True)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage so that a plan with physical partition ids is computed exactly once.

    A reliable checkpoint in the shared folder survives the loss of executors; the
    result is read back with the same partitioning it was written with.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Sides cached by small_side and not yet released; beyond this number the oldest go.
MOST_CACHED_SIDES = 64
_CACHED_SIDES: list[DataFrame] = []


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``limit`` rows
    and BROADCAST_BYTE_LIMIT bytes.

    The side is cached first so the count and the join read the same computed rows.
    Above a limit the frame is returned unmarked and Spark plans a shuffle join,
    whose skew handling adaptive execution takes care of.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    _CACHED_SIDES.append(cached)
    while len(_CACHED_SIDES) > MOST_CACHED_SIDES:
        _CACHED_SIDES.pop(0).unpersist()
    # Few values vary in length, so only those are measured; the rest take 8 bytes each at most.
    texts = [F.octet_length(f.name) for f in df.schema.fields if isinstance(f.dataType, (StringType, BinaryType))]
    nested = [F.octet_length(F.to_json(F.struct(f.name))) for f in df.schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType))]
    size = F.lit(8 * len(df.columns))
    for length in texts + nested:
        size = size + F.coalesce(length, F.lit(0))
    rows, size = cached.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    if rows <= limit and size <= BROADCAST_BYTE_LIMIT:
        return F.broadcast(cached)
    return cached


def release_small_sides() -> None:
    """Drop the cached copies made by ``small_side`` so far.

    A long-running stream calls this after each micro-batch has written its output,
    so cached lookup sides do not pile up over its lifetime. A plan that still refers
    to a released side recomputes it and gives the same rows.
    """
    while _CACHED_SIDES:
        _CACHED_SIDES.pop().unpersist()
