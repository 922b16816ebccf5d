"""Helpers of the corpus operators: scratch tables and per-worker caches."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.workspace import shared_root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder on the cluster's shared storage, deleted when the session's JVM ends."""
    path = posixpath.join(shared_root(spark), "ledgerlake", "corpus", f"{name}-{uuid.uuid4().hex}")
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to shared storage and read back.

    Cuts the lineage: a lost executor costs the tasks it ran, not the work
    behind this table, and readers get one and the same result.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def worker_cache(spark: SparkSession):
    """A broadcast dict that tasks may fill; it lives as long as the Python worker does."""
    return spark.sparkContext.broadcast({})


def id_hash(column: str = "doc_id"):
    """crc32 of an id written as text: a fixed, data-independent way to deal rows into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary"))
