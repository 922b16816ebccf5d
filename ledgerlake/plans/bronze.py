"""Bronze loads: landed extracts stored unchanged as raw tables.

Only column names may change, and only for the extracts whose headers
contain spaces (loans and credit): each space becomes '_', case kept.
Values are never trimmed, recased, converted or filled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.columns import sanitize_column_names
from ledgerlake.sinks.tables import store_table
from ledgerlake.sources.files import extract_scan
from ledgerlake.workspace import Workspace


@dataclass(frozen=True)
class BronzeTable:
    table: str
    comment: str
    sanitize_names: bool = False


BRONZE_TABLES = {
    "accounts": BronzeTable("accounts_raw", "Raw accounts, loaded unchanged from the landed extract"),
    "branches": BronzeTable("branches_raw", "Raw branches, loaded unchanged from the landed extract"),
    "customers": BronzeTable("customers_raw", "Raw customers, loaded unchanged from the landed extract"),
    "transactions": BronzeTable(
        "transactions_raw", "Raw transactions, loaded unchanged from the landed extract"
    ),
    "loans": BronzeTable(
        "loans_raw", "Raw loans from the first landed partition; spaces in names become '_'", True
    ),
    "credit": BronzeTable(
        "credits_raw", "Raw credit scores from the JSON extract; spaces in names become '_'", True
    ),
}


def read_extract(spark: SparkSession, path: str | list[str], sanitize_names: bool = False, schema=None) -> DataFrame:
    """Read one landed extract with its header and types, names optionally sanitised."""
    df = extract_scan(spark, path, schema)
    return sanitize_column_names(df) if sanitize_names else df


def load_bronze(spark: SparkSession, ws: Workspace, kind: str, path: str | list[str], schema=None) -> DataFrame:
    """Load the extract at ``path`` into its raw table; a rerun replaces it."""
    spec = BRONZE_TABLES[kind]
    df = read_extract(spark, path, spec.sanitize_names, schema)
    return store_table(df, ws, spec.table, spec.comment, {"quality": "bronze"})


# Reference SQL (DuckDB dialect): a bronze table holds its extract unchanged.

BRONZE_SQL = {kind: f"SELECT * FROM {spec.table}" for kind, spec in BRONZE_TABLES.items()}
