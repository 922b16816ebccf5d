"""Storage jobs: partitioned and compacted writes, schema evolution and
resumable batch loads of the clean tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlake.plans.silver import transactions_recipe, with_clean_tables
from ledgerlake.sinks.tables import (
    append_merge_schema,
    compacted_write,
    partitioned_write,
    read_merged,
)
from ledgerlake.workspace import Workspace

BATCH = "load_batch"


def rows_per_partition(spark: SparkSession, path: str, partition_by: list[str]) -> DataFrame:
    """Row count of each partition of a stored table."""
    return spark.read.parquet(path).groupBy(*partition_by).agg(F.count(F.lit(1)).alias("row_count"))


def write_partitioned_transactions(ws: Workspace, clean: DataFrame) -> DataFrame:
    """Write clean transactions partitioned by year and month; report rows per partition."""
    path = ws.table_path("transactions_by_month")
    partitioned_write(clean, path, ["year", "month"])
    return rows_per_partition(clean.sparkSession, path, ["year", "month"]).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "row_count"
    )


def write_compacted_transactions(ws: Workspace, clean: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Rewrite clean transactions as evenly sized files of at most ``max_rows`` rows."""
    path = ws.table_path("transactions_compacted")
    compacted_write(clean, path, ["year", "month"], max_rows)
    back = clean.sparkSession.read.parquet(path)
    return back.select(
        *[F.col(c).cast("int").alias(c) if c in ("year", "month") else F.col(c) for c in clean.columns]
    )


def append_evolving_loans(
    ws: Workspace,
    clean_loans: DataFrame,
    split: dt.date = dt.date(2022, 1, 1),
    added: tuple[str, ...] = ("annual_income", "months_since_last_delinquent"),
) -> DataFrame:
    """Append loans in two batches, the later one adding columns, and read back merged.

    Batch one (sanctioned before ``split`` or undated) lacks ``added``;
    batch two carries every column. The table is started afresh by batch
    one, so a rerun gives the same table.
    """
    path = ws.table_path("loans_evolving")
    early = F.col("loan_sanctioned_date").isNull() | (F.col("loan_sanctioned_date") < F.lit(split))
    first = clean_loans.filter(early).drop(*added)
    second = clean_loans.filter(~early)
    first.write.mode("overwrite").parquet(path)
    append_merge_schema(second, path)
    return read_merged(clean_loans.sparkSession, path).select(*clean_loans.columns)


def loaded_until(spark: SparkSession, progress: str) -> dt.datetime | None:
    """The greatest landing time of all finished batches."""
    try:
        return spark.read.parquet(progress).agg(F.max("loaded_until")).first()[0]
    except AnalysisException:
        return None


def batch_bounds(
    raw: DataFrame, unit: str = "year", after: dt.datetime | None = None
) -> list[tuple[dt.datetime | None, dt.datetime]]:
    """``(after, until)`` of every batch still to load, in landing order.

    A batch holds what landed in one ``unit`` of time, later than ``after``.
    One row per batch (bounded by the time span, not the data) reaches the
    driver.
    """
    landed = raw.select(F.col("Ingested_At").cast("timestamp_ntz").alias("at"))
    if after is not None:
        landed = landed.filter(F.col("at") > _wall_clock(after))
    ends = landed.groupBy(F.date_trunc(unit, F.col("at")).alias("start")).agg(F.max("at").alias("until"))
    untils = sorted(r.until for r in ends.collect() if r.until is not None)
    return list(zip([after, *untils[:-1]], untils, strict=True)) if untils else []


def _wall_clock(t: dt.datetime):
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def write_batch(raw: DataFrame, batch: tuple[dt.datetime | None, dt.datetime], table: str) -> None:
    """Clean one landing batch and write it as its own partition of ``table``.

    The batch is selected with a range on ``Ingested_At``, which the scan
    pushes down (row groups and files outside the range are skipped). The
    partition is named by where the batch starts, and dynamic partition
    overwrite replaces only that one: a batch that was in flight is written
    anew, with whatever landed meanwhile, and never doubled.
    """
    after, until = batch
    in_batch = F.col("Ingested_At") <= _wall_clock(until)
    if after is not None:
        in_batch = in_batch & (F.col("Ingested_At") > _wall_clock(after))
    key = after.strftime("%Y-%m-%d %H:%M:%S.%f") if after is not None else "start"
    rows = transactions_recipe(raw.filter(in_batch).withColumn(BATCH, F.lit(key))).clean()
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(table)
    )


def incremental_transactions_load(
    ws: Workspace, raw: DataFrame, unit: str = "year", stop_after: int | None = None
) -> DataFrame:
    """Load raw transactions into the clean table batch by batch in landing order.

    A run takes what landed after the greatest ``Ingested_At`` loaded so far,
    in batches of one ``unit`` of landing time. Each batch is cleaned and
    written into its own partition, and its greatest ``Ingested_At`` is
    recorded after the write commits; a restart redoes at most the batch that
    was in flight. ``stop_after`` ends the run after that many batches (to
    stop and resume a load on purpose).
    """
    spark = raw.sparkSession
    table = ws.table_path("transactions_incremental")
    progress = ws.progress_path("transactions_incremental")
    for batch in batch_bounds(raw, unit, loaded_until(spark, progress))[:stop_after]:
        write_batch(raw, batch, table)
        done = spark.createDataFrame([(batch[1],)], "loaded_until timestamp_ntz")
        done.write.mode("append").parquet(progress)
    columns = transactions_recipe(raw).clean().columns
    try:
        return spark.read.parquet(table).select(*columns)
    except AnalysisException:
        return transactions_recipe(raw.filter(F.lit(False))).clean()


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

TRANSACTIONS_PARTITIONED_WRITE_SQL = with_clean_tables(
    "SELECT year, month, count(*) AS row_count FROM transactions_clean GROUP BY ALL",
    "transactions_clean",
)

SCHEMA_EVOLVING_APPEND_SQL = with_clean_tables(
    """
SELECT loan_id, customer_id, loan_status, current_loan_amount, term,
       CASE WHEN late THEN annual_income END AS annual_income, years_in_current_job, home_ownership,
       purpose, monthly_debt, years_of_credit_history,
       CASE WHEN late THEN months_since_last_delinquent END AS months_since_last_delinquent,
       number_of_open_accounts, current_credit_balance, loan_sanctioned_date
FROM (SELECT *, coalesce(loan_sanctioned_date >= DATE '2022-01-01', false) AS late FROM loans_clean)
""",
    "loans_clean",
)
