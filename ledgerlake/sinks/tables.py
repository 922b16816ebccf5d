"""Table sinks: named Parquet tables with comments, tags and partitions.

Tables are external tables of the session catalog whose files live in the
run's :class:`~ledgerlake.workspace.Workspace`, so they are on storage
every executor shares. A write of a task is committed atomically by
Spark's commit protocol, so a lost executor only reruns its tasks; a
rerun of the whole job overwrites the table, which makes loads
repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.workspace import Workspace


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def store_table(
    df: DataFrame,
    ws: Workspace,
    name: str,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
) -> DataFrame:
    """Overwrite table ``name`` with ``df`` and set its comment and properties.

    Returns the stored table with the columns in ``df``'s order (a
    partitioned table otherwise lists its partition columns last).
    """
    spark = df.sparkSession
    ws.ensure_database()
    qualified = ws.qualified(name)
    if partition_by:
        # Group rows of a partition value into few, evenly sized tasks (and so few files);
        # adaptive execution splits a value too large for one task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format("parquet").option("path", ws.table_path(name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.saveAsTable(qualified)
    if comment:
        spark.sql(f"COMMENT ON TABLE {qualified} IS {_quote(comment)}")
    if properties:
        props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({props})")
    return spark.table(qualified).select(*df.columns)


def partitioned_write(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite a path-based table partitioned by ``partition_by``.

    A ``rebalance`` on the partition columns makes each partition
    directory come from few tasks (few files), while adaptive execution
    splits a partition value too large for one task (a hot month).
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def compacted_write(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    max_records_per_file: int = 1_000_000,
) -> None:
    """Rewrite ``df`` as evenly sized files.

    ``rebalance`` asks adaptive execution for evenly sized shuffle
    partitions (a hot key is split over several tasks rather than landing
    in one), and ``maxRecordsPerFile`` caps each file. Rows are unchanged.
    """
    hinted = df.hint("rebalance", *(partition_by or []))
    writer = hinted.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_merge_schema(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append a batch that may carry columns earlier batches lacked."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_merged(spark, path: str) -> DataFrame:
    """Read a table appended in batches with different columns."""
    return spark.read.option("mergeSchema", True).parquet(path)


def create_views(spark, views: dict[str, str], database: str | None = None) -> None:
    """Create or replace one ``SELECT *`` view per (view name -> table)."""
    for view, table in views.items():
        qualified = f"{database}.{view}" if database else view
        spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS SELECT * FROM {table}")


def show_views(spark, database: str, names: list[str] | None = None) -> DataFrame:
    """The views of ``database`` (``SHOW VIEWS`` also lists temporary views)."""
    from pyspark.sql import functions as F

    views = spark.sql(f"SHOW VIEWS IN {database}").filter(~F.col("isTemporary"))
    if names is not None:
        views = views.filter(F.col("viewName").isin(names))
    return views.select(F.col("viewName").alias("view_name"))
