"""Cleaning operators: placeholders, fills, relabels, score repair, dedup.

All of them are column expressions or one window, so they fuse into the
surrounding whole-stage-codegen stage; deduplication is the only one that
shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ledgerlake.sources.files import POSITION, stored_order


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def placeholder_to_null(df: DataFrame, token: str = "?") -> DataFrame:
    """Text cells exactly equal to ``token`` become NULL; other types untouched."""
    cols = string_columns(df)
    if not cols:
        return df
    return df.withColumns({c: F.when(F.col(c) != token, F.col(c)) for c in cols})


def fill_strings(df: DataFrame, text: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Fill NULL in text columns only, even when ``text`` looks like a number."""
    cols = [c for c in string_columns(df) if c not in exclude]
    return df.na.fill(text, subset=cols) if cols else df


def fill_numerics(df: DataFrame, number: float | int, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Fill NULL in numeric columns only."""
    cols = [c for c in numeric_columns(df) if c not in exclude]
    return df.na.fill(number, subset=cols) if cols else df


def fill_by_type(df: DataFrame, text: str, number: float | int) -> DataFrame:
    """Fill text columns with ``text`` and numeric columns with ``number``."""
    return fill_numerics(fill_strings(df, text), number)


def fill_by_column(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Fill named columns with their own defaults."""
    return df.na.fill(defaults)


def recode_values(df: DataFrame, column: str, mapping: dict[str, str]) -> DataFrame:
    """Replace exact spellings in one column, e.g. ``{'other': 'Other'}``."""
    return df.na.replace(mapping, subset=[column])


def relabel_on_sentinel(
    df: DataFrame, probe: str, sentinel: object, target: str, label: str
) -> DataFrame:
    """Set ``target`` to ``label`` where ``probe`` equals ``sentinel``.

    The probe is compared as a number when the sentinel is numeric, so a
    text column holding '99999999' matches too; a NULL probe leaves the
    row alone.
    """
    probe_col = F.col(probe)
    if isinstance(sentinel, (int, float)) and dict(df.dtypes)[probe] == "string":
        probe_col = probe_col.try_cast("double")
    hit = probe_col == F.lit(sentinel)
    return df.withColumn(target, F.when(hit, F.lit(label)).otherwise(F.col(target)))


def repaired_score(score: Column, ceiling: float = 850, divisor: float = 10, zero_as: float = 300) -> Column:
    """Scores above ``ceiling`` are divided once by ``divisor``; 0 becomes ``zero_as``.

    Anything else, NULL included, is kept. The result is a double.
    """
    s = score.try_cast("double")
    return (
        F.when(s > ceiling, s / divisor)
        .when(s == 0, F.lit(float(zero_as)))
        .otherwise(s)
    )


def first_row_per_key(df: DataFrame, keys: list[str], order_by: list[Column] | None = None) -> DataFrame:
    """Keep one whole row per key: the first under ``order_by``.

    The stored position always breaks remaining ties, so without an order
    the survivor is "the first raw row of the key in stored order". NULL
    keys form one group.

    Planned as ``row_number() = 1`` so Spark inserts a partial group
    limit before the shuffle: a key that holds a third of the rows is cut
    to one row per input task before it is exchanged.
    """
    df = df.withColumn("_order", stored_order(df))
    w = Window.partitionBy(*keys).orderBy(*(order_by or []), F.col("_order"))
    ranked = df.withColumn("_rank", F.row_number().over(w))
    return ranked.filter(F.col("_rank") == 1).drop("_rank", "_order")


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Count exact repeated rows once (the stored position is ignored)."""
    cols = [c for c in df.columns if c != POSITION]
    return df.select(*cols).dropDuplicates()
