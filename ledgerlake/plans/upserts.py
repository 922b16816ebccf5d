"""Current-state tables kept by merging batches: the latest version per key wins.

Parquet files cannot be updated in place, so a merge appends only what the
batch brings, as a numbered change set, and the state is resolved on read:
the winning row per key among the change sets. Every so many merges the state
is folded into one full set, from which later reads start.

A set counts once it is recorded, which happens after its write has finished.
Files of a merge that died part way belong to no recorded set and are replaced
by the next merge, so running a merge again is always safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlake.operators.cleaning import first_row_per_key
from ledgerlake.workspace import Workspace

VERSION = "version"
#: Change sets after which they are folded into one.
FOLD_AFTER = 8


def latest_per_key(rows: DataFrame, keys: list[str], newest_first: list[Column]) -> DataFrame:
    """One row per key, the first under ``newest_first`` (then row order)."""
    return first_row_per_key(rows, keys, newest_first)


def recorded_sets(spark: SparkSession, record: str) -> list[int]:
    """Versions that make up the state, oldest first: the last full set and the changes after it."""
    try:
        rows = sorted(map(tuple, spark.read.parquet(record).select(VERSION, "whole").collect()))
    except AnalysisException:
        return []
    start = max((k for k, (_, whole) in enumerate(rows) if whole), default=0)
    return [version for version, _ in rows[start:]]


def current_state(
    ws: Workspace, table: str, columns: list[str], keys: list[str], newest_first: list[Column]
) -> DataFrame | None:
    """The winning row of every key, or None before the first merge. Ties go to the row merged first."""
    versions = recorded_sets(ws.spark, ws.progress_path(table))
    if not versions:
        return None
    rows = ws.spark.read.parquet(ws.table_path(table)).filter(F.col(VERSION).isin(versions))
    return latest_per_key(rows, keys, [*newest_first, F.col(VERSION)]).select(*columns)


def _append(ws: Workspace, table: str, rows: DataFrame, version: int, whole: bool) -> None:
    """Write a set in place of any unfinished one of its number, then record it."""
    (
        rows.withColumn(VERSION, F.lit(version))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(VERSION)
        .parquet(ws.table_path(table))
    )
    done = ws.spark.createDataFrame([(version, whole)], f"{VERSION} int, whole boolean")
    done.write.mode("append").parquet(ws.progress_path(table))


def merge_latest(
    ws: Workspace,
    table: str,
    batch: DataFrame,
    keys: list[str],
    newest_first: list[Column],
    fold_after: int = FOLD_AFTER,
) -> DataFrame:
    """Merge ``batch`` into the stored current-state ``table`` and return the new state.

    Stored rows come before batch rows when everything else ties, so an
    identical re-sent row does not displace the stored one.
    """
    columns = batch.columns
    versions = recorded_sets(ws.spark, ws.progress_path(table))
    version = versions[-1] + 1 if versions else 1
    _append(ws, table, latest_per_key(batch, keys, newest_first).select(*columns), version, not versions)
    if len(versions) >= fold_after:
        _append(ws, table, current_state(ws, table, columns, keys, newest_first), version + 1, True)
    return current_state(ws, table, columns, keys, newest_first)
