"""Column-name operators: sanitising, lower-casing and renaming.

Each renames all columns in one projection (``toDF``) instead of one
``withColumnRenamed`` per column, which keeps analysis time flat for wide
extracts.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from ledgerlake.sources.files import POSITION


def sanitized_name(name: str) -> str:
    """Each space becomes '_', one for one; nothing else changes."""
    return name.replace(" ", "_")


def _check_unique(old: list[str], new: list[str]) -> None:
    seen = Counter(n.lower() for n in new)
    clashes = sorted({o for o, n in zip(old, new) if seen[n.lower()] > 1})
    if clashes:
        raise ValueError(f"column names collide after renaming: {clashes}")


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores, keeping case."""
    names = [c if c == POSITION else sanitized_name(c) for c in df.columns]
    _check_unique(df.columns, names)
    return df.toDF(*names)


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    names = [c if c == POSITION else c.lower() for c in df.columns]
    _check_unique(df.columns, names)
    return df.toDF(*names)


def rename_keys(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, matching old names without regard to case.

    A name that is absent is ignored, so a recipe can list every spelling
    it knows.
    """
    lowered = {k.lower(): v for k, v in mapping.items()}
    names = [lowered.get(c.lower(), c) for c in df.columns]
    _check_unique(df.columns, names)
    return df.toDF(*names)


NAME_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("position", IntegerType(), False),
        StructField("original", StringType(), False),
        StructField("sanitized", StringType(), False),
        StructField("lowered", StringType(), False),
        StructField("collides", BooleanType(), False),
    ]
)


def column_name_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """How each table's column names normalise: spaces to '_', then lower case.

    ``collides`` is true when another column of the same table lowers to
    the same name. Only schemas are read; the rows stay in the files.
    """
    rows = []
    for table, df in tables.items():
        names = [c for c in df.columns if c != POSITION]
        lowered = [sanitized_name(c).lower() for c in names]
        counts = Counter(lowered)
        for i, (orig, low) in enumerate(zip(names, lowered), start=1):
            rows.append((table, i, orig, sanitized_name(orig), low, counts[low] > 1))
    return spark.createDataFrame(rows, NAME_REPORT_SCHEMA)
