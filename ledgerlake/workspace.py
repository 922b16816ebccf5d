"""Where a run keeps what it writes: tables, streaming progress, models.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``. That folder must be visible to every executor
(HDFS, object storage, a shared mount), because written tables and
checkpoints have to outlive the executors that wrote them. Only a local
session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile

from pyspark.sql import SparkSession

from ledgerlake import __version__

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Without the setting, a checkpoint folder already registered on the
    SparkContext is used. A local session with neither gets a new
    temporary folder, registered as the checkpoint folder so
    ``DataFrame.checkpoint`` works too. A cluster session with neither is
    an error: a machine-local folder would lose data with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
        root = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


class Workspace:
    """Paths of one pipeline's stored tables, progress logs and models.

    A workspace is keyed by the landing folder it loads and the library
    version, so two landing folders never share tables or streaming
    progress, while reruns over the same landing folder find (and replace
    or resume) their own state. Its database holds the tables and views of
    that landing folder alone. A new library version starts new state
    rather than merging into tables written under different rules.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, database: str | None = None):
        self.spark = spark
        self.landing_dir = landing_dir.rstrip("/")
        key = hashlib.sha1(self.landing_dir.encode("utf-8")).hexdigest()[:12]
        self.database = database or f"banking_{key}"
        self.root = posixpath.join(shared_root(spark), "ledgerlake", f"v{__version__}", key)

    def path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    def table_path(self, name: str) -> str:
        return self.path("tables", name)

    def progress_path(self, name: str) -> str:
        return self.path("progress", name)

    def model_path(self, name: str) -> str:
        return self.path("models", name)

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def ensure_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.path('catalog')}'"
        )
