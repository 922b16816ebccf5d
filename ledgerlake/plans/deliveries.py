"""The whole load from delivered archives, and taking a faulty delivery back out.

The records of all deliveries are read once into a stored table. The raw and
clean tables are built from it, leaving out withdrawn deliveries, so building
them again always ends in the same tables.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlake.plans import bronze, pipeline
from ledgerlake.sinks.tables import store_table
from ledgerlake.sources.deliveries import EXTRACTS, UNREADABLE, delivered_records, raw_rows
from ledgerlake.sources.files import drop_position
from ledgerlake.workspace import Workspace

RECORDS = "delivered_records"
WITHDRAWN = "withdrawn_deliveries"

#: The column that each table's control total sums; the other tables have none.
CONTROLS = {table: extract.control for table, extract in EXTRACTS.items()} | {
    "accounts_clean": "balance",
    "branch_clean": None,
    "customers_clean": None,
    "transactions_clean": "amount",
    "loans_clean": "current_loan_amount",
    "credit_clean": "credit_score",
}


def refresh_from_deliveries(ws: Workspace, archives: DataFrame) -> DataFrame:
    """Load every delivered archive into the raw and clean tables; what each delivery brought.

    ``archives`` has path and content. Archives that can't be read load nothing
    and are listed in table ``unreadable_archives``. Equal bytes under two paths
    load twice. Withdrawn deliveries stay out.

    Returns archive, table_name, row_count and control_total (the sum of the
    balances, amounts or scores as delivered) for every extract of every
    archive that is loaded, also stored as table ``deliveries``.
    """
    delivered_records(archives).write.mode("overwrite").partitionBy("table_name").parquet(ws.table_path(RECORDS))
    records = stored_records(ws)
    problems = records.where(F.col("table_name") == UNREADABLE).select("archive", "problem")
    store_table(problems, ws, UNREADABLE, "Delivered archives that could not be read, and why", {"quality": "bronze"})
    build_tables(ws)
    brought = delivery_report(without_withdrawn(ws, records))
    return store_table(brought, ws, "deliveries", "Records and control totals of every delivered extract", {"quality": "bronze"})


def stored_records(ws: Workspace) -> DataFrame:
    return ws.spark.read.parquet(ws.table_path(RECORDS))


def delivery_report(records: DataFrame) -> DataFrame:
    """Records and control total per archive and raw table."""
    control = reduce(
        lambda rest, table: F.when(F.col("table_name") == table, F.col(f"{table}.{CONTROLS[table]}")).otherwise(rest),
        [table for table in EXTRACTS if CONTROLS[table]],
        F.lit(None).cast("string"),
    )
    return (
        records.where(F.col("table_name") != UNREADABLE)
        .groupBy("archive", "table_name")
        .agg(F.count_if(F.col("row") > 0).alias("row_count"), F.sum(control.try_cast("double")).alias("control_total"))
    )


def build_tables(ws: Workspace) -> None:
    """Store the six raw and six clean tables from the delivered records."""
    records = without_withdrawn(ws, stored_records(ws))
    raw = {kind: raw_rows(records, table) for kind, (table, _) in pipeline.LOAD_ORDER.items()}
    for kind, rows in raw.items():
        spec = bronze.BRONZE_TABLES[kind]
        store_table(drop_position(rows), ws, spec.table, spec.comment, {"quality": "bronze"})
    for recipe in pipeline.recipes(raw):
        store_table(recipe.clean(), ws, recipe.table, recipe.comment, recipe.properties, recipe.partition_by)


# Withdrawals -----------------------------------------------------------------


def withdrawn(ws: Workspace) -> DataFrame | None:
    """The recorded withdrawals with each table's figures before them; None if there are none."""
    try:
        return ws.spark.read.parquet(f"{ws.progress_path(WITHDRAWN)}/*")
    except AnalysisException:
        return None


def without_withdrawn(ws: Workspace, records: DataFrame) -> DataFrame:
    gone = withdrawn(ws)
    return records if gone is None else records.join(gone.select("archive").distinct(), "archive", "left_anti")


def table_figures(ws: Workspace) -> DataFrame:
    """table_name, rows and control total of the twelve stored tables."""
    parts = []
    for table, control in CONTROLS.items():
        total = F.sum(F.col(control).cast("double")) if control else F.lit(None).cast("double")
        figures = ws.spark.table(ws.qualified(table)).agg(F.count(F.lit(1)).alias("rows"), total.alias("control"))
        parts.append(figures.select(F.lit(table).alias("table_name"), "rows", "control"))
    return reduce(DataFrame.union, parts)


def latest_delivery(ws: Workspace, archives: DataFrame) -> str | None:
    """The readable archive that was modified last; of several, the one with the greatest path."""
    unreadable = ws.spark.table(ws.qualified(UNREADABLE)).select(F.col("archive").alias("path"))
    readable = archives.select("path", "modificationTime").join(unreadable, "path", "left_anti")
    return readable.agg(F.max_by("path", F.struct("modificationTime", "path"))).first()[0]


def withdraw_delivery(ws: Workspace, archive: str) -> DataFrame:
    """Rebuild the loaded tables as if ``archive`` had never been delivered.

    The withdrawal is recorded first, together with every table's figures at that
    time. From then on no build takes the archive in, so one that stopped part
    way is finished by asking again, and a later refresh keeps it out.

    Returns table_name, rows_before, rows_after, control_before and control_after.
    """
    record = f"{ws.progress_path(WITHDRAWN)}/{hashlib.sha1(archive.encode('utf-8')).hexdigest()}"
    past = withdrawn(ws)
    if past is None or past.where(F.col("archive") == archive).isEmpty():
        figures = table_figures(ws).select(
            F.lit(archive).alias("archive"), "table_name", F.col("rows").alias("rows_before"), F.col("control").alias("control_before")
        )
        # One file, so the record is there whole or not at all.
        figures.coalesce(1).write.mode("overwrite").parquet(record)
    build_tables(ws)
    before = ws.spark.read.parquet(record)
    return before.join(table_figures(ws), "table_name").select(
        "table_name", "rows_before", F.col("rows").alias("rows_after"), "control_before", F.col("control").alias("control_after")
    )
