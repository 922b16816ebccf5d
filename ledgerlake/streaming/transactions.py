"""Structured Streaming jobs over the transactions landing area.

The landing area is a folder that extract files arrive in. Each job reads
it as a file stream, cleans rows with the same recipe as the batch load,
and writes to a file sink with a checkpoint: the sink's commit log and the
checkpoint's offsets make every run exactly-once, so a stopped job
restarted on the same checkpoint resumes where it stopped without losing
or doubling rows. Jobs use ``availableNow`` triggers (process what has
landed, then stop); the same queries run continuously with a processing-
time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ledgerlake.plans.silver import TRANSACTIONS_CLEAN_SQL, transactions_recipe


def landing_stream(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    suffix: str = ".parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw transaction files arriving under ``pattern``, oldest first: single files and folders of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if suffix == ".csv":
        return reader.option("header", True).csv(pattern)
    return reader.parquet(pattern)


def _run(df: DataFrame, sink: str, checkpoint: str, partition_by: list[str] | None = None, mode: str = "append") -> None:
    writer = (
        df.writeStream.format("parquet")
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start(sink).awaitTermination()


def _run_batches(df: DataFrame, record: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer.foreachBatch(record).start().awaitTermination()


def ingest(stream: DataFrame, sink: str, checkpoint: str, pieces: int = 4) -> None:
    """Clean every arriving row and append it to the clean table at ``sink``.

    Rows are grouped by (year, month) before the partitioned sink, each month
    in ``pieces`` by a hash of the transaction id: a micro-batch writes at
    most that many files per partition, and a busy month as many tasks.
    """
    piece = F.pmod(F.xxhash64("transaction_id"), F.lit(pieces))
    clean = transactions_recipe(stream).clean().repartition("year", "month", piece)
    _run(clean, sink, checkpoint, ["year", "month"])


def dedup(stream: DataFrame, log: str, checkpoint: str) -> None:
    """Store in ``log``, once per transaction id, the copy that landed first.

    Files are read in the order in which they arrive, so an id that an earlier
    micro-batch stored is settled: only the ids of those are read again, and the
    stream itself keeps no state that grows with them. A micro-batch owns one
    folder of ``log``, so a replay replaces what it wrote before.
    """
    clean = transactions_recipe(stream).clean()

    def record(batch: DataFrame, batch_id: int) -> None:
        first = F.min_by(F.struct(*clean.columns), F.col("ingested_at")).alias("first")
        copies = batch.groupBy("transaction_id").agg(first).select("first.*")
        earlier = first_copies(batch.sparkSession, log, clean.schema, before=batch_id).select("transaction_id")
        copies.join(earlier, "transaction_id", "left_anti").write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    _run_batches(clean, record, checkpoint)


def first_copies(spark: SparkSession, log: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The first landed copy of each transaction id, as stored by :func:`dedup` (``before`` a micro-batch).

    Before any micro-batch has written to the log the table is empty.
    """
    try:
        rows = spark.read.parquet(log)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return (rows if before is None else rows.filter(F.col("batch") < before)).select(*schema.fieldNames())


def branch_day_totals(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count and amount of clean transactions per day and branch.

    Transactions are added up per account and day before they meet the
    accounts: one account may hold a tenth of all rows, and a join gathers
    what it gets of an account in one task.
    """
    day = F.col("transaction_date").alias("day")
    daily = transactions.groupBy("account_id", day).agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount"))
    placed = daily.join(accounts.select("account_id", "branch_id"), "account_id")
    return placed.groupBy("day", "branch_id").agg(F.sum("transactions").alias("transactions"), F.sum("amount").alias("amount"))


def branch_daily_arrivals(stream: DataFrame, accounts: DataFrame, log: str, checkpoint: str) -> None:
    """Record what each micro-batch brings, as a count and amount per day and branch.

    A micro-batch owns one folder of ``log``, so a replay replaces what it
    wrote before. Branches come from the clean accounts; pass the stored
    clean table, so each micro-batch reads it rather than recomputing the
    deduplication.
    """
    clean = transactions_recipe(stream).clean().filter(F.col("transaction_date").isNotNull())

    def record(batch: DataFrame, batch_id: int) -> None:
        branch_day_totals(batch, accounts).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    _run_batches(clean.select("account_id", "transaction_date", "amount"), record, checkpoint)


def closed_days(spark: SparkSession, log: str, lateness_days: int = 3) -> DataFrame:
    """Totals of the days that have closed, with the rows that came too late for them.

    A day closes once a transaction ``lateness_days`` or more after it has
    arrived, and then its totals stay as they are. Rows of later
    micro-batches are counted in ``late_transactions`` and ``late_amount``
    instead, so both together are all rows of the day.
    """
    arrivals = spark.read.parquet(log)
    # One row per micro-batch, so one task orders them all.
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    batches = arrivals.groupBy("batch").agg(F.max("day").alias("latest"))
    batches = batches.select("batch", F.max("latest").over(earlier).alias("latest_before"))
    latest = arrivals.agg(F.max("day")).scalar()
    late = F.coalesce(F.col("day") <= F.date_sub("latest_before", lateness_days), F.lit(False))

    def count(which: Column) -> Column:
        return F.sum(F.when(which, F.col("transactions")).otherwise(0))

    return (
        arrivals.filter(F.col("day") <= F.date_sub(latest, lateness_days))
        .join(batches, "batch")
        .groupBy("day", "branch_id")
        .agg(
            count(~late).alias("transactions"),
            F.sum(F.when(~late, F.col("amount"))).alias("total_amount"),
            count(late).alias("late_transactions"),
            F.sum(F.when(late, F.col("amount"))).alias("late_amount"),
        )
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests: the
# first landed copy of each clean transaction (ties go to stored order).

FIRST_LANDED_COPY_SQL = f"""
SELECT transaction_id, account_id, transaction_date, amount, transaction_type, channel,
       counterparty_accountid, description, status, ingested_at, year, month
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, pos) AS rk
      FROM (SELECT *, row_number() OVER () AS pos FROM ({TRANSACTIONS_CLEAN_SQL})))
WHERE rk = 1
"""
