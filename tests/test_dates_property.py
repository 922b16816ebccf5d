"""The ISO date parser against an independent Python statement of the rule."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.functions.dates import iso_date

TIME = r"([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?"


def expected(text: str | None) -> dt.date | None:
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})" + TIME, t)
    if not m or m.group(1) == "0000":
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31))
texts = st.one_of(
    st.none(),
    dates.map(lambda d: d.isoformat()),
    dates.map(lambda d: f"  {d.isoformat()} 10:11:12 "),
    dates.map(lambda d: f"{d.isoformat()}T23:59:59.123456Z"),
    dates.map(lambda d: d.strftime("%d/%m/%Y")),
    st.tuples(st.integers(0, 9999), st.integers(0, 19), st.integers(0, 39)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"
    ),
    st.text(alphabet="0123456789-/: T?x", max_size=20),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=200, max_size=200))
def test_iso_date_matches_python_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(iso_date("t")).collect()]
    assert got == [expected(v) for v in values]
