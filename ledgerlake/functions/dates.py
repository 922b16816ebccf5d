"""Date scalars built from Spark's own expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO calendar date, optionally followed by a space or 'T' and a clock time
# with optional fraction and zone.
ISO_DATE_TEXT = r"^(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text: Column | str) -> Column:
    """The date of ``yyyy-mm-dd`` text, optionally followed by a time.

    Surrounding spaces are ignored. Anything else (day-first dates,
    impossible dates such as 0000-00-00 or 2021-02-30, the year 0000,
    placeholders, blanks) gives NULL instead of an error, whatever the
    ANSI setting.
    """
    t = F.trim(_col(text).cast("string"))
    day = F.regexp_extract(t, ISO_DATE_TEXT, 1)
    usable = t.rlike(ISO_DATE_TEXT) & ~t.startswith("0000")
    return F.when(usable, F.try_to_date(day, "yyyy-MM-dd"))


def to_day(value: Column | str) -> Column:
    """Reduce a date, a timestamp or ISO text to a date."""
    return F.to_date(_col(value)) if not isinstance(value, str) else F.to_date(F.col(value))


def normalize_date_column(df, name: str):
    """Replace ``name`` with its date, whatever its stored type.

    Timestamps lose the time of day; text goes through :func:`iso_date`;
    dates pass through, and so does a frame without the column.
    """
    dtypes = dict(df.dtypes)
    if name not in dtypes:
        return df
    dtype = dtypes[name]
    if dtype == "string":
        return df.withColumn(name, iso_date(name))
    if dtype == "date":
        return df
    return df.withColumn(name, F.to_date(F.col(name)))


def whole_years_between(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end`` (birthday arithmetic)."""
    years = F.year(end) - F.year(start)
    before_birthday = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return years - F.when(before_birthday, 1).otherwise(0)
