"""Generic operators on small hand-built frames, including odd rows."""

from __future__ import annotations

import datetime as dt
import io
import random
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.dates import iso_date
from ledgerlake.operators import cleaning, columns, quality
from ledgerlake.operators.graph import connected_components
from ledgerlake.operators.ordered import hour_bucket, magnitude_bucket, previous_value, rank_and_running_sum
from ledgerlake.plans.reports import tier
from ledgerlake.sources import landing


def test_placeholder_to_null_only_exact_text(spark):
    df = spark.createDataFrame(
        [("?", 1, "??"), (" ?", None, "what?"), (None, 3, "?")], "a string, n bigint, b string"
    )
    rows = cleaning.placeholder_to_null(df).collect()
    assert [tuple(r) for r in rows] == [(None, 1, "??"), (" ?", None, "what?"), (None, 3, None)]


def test_fills_respect_column_types(spark):
    df = spark.createDataFrame([(None, None, None)], "t string, n bigint, d double")
    assert tuple(cleaning.fill_strings(df, "0").first()) == ("0", None, None)
    assert tuple(cleaning.fill_numerics(df, 0).first()) == (None, 0, 0.0)
    assert tuple(cleaning.fill_by_type(df, "missing data", 0).first()) == ("missing data", 0, 0.0)


def test_name_operators(spark):
    df = spark.createDataFrame([(1, 2)], "`Loan ID` int, `Annual  Income` int")
    assert columns.sanitize_column_names(df).columns == ["Loan_ID", "Annual__Income"]
    assert columns.lowercase_column_names(df).columns == ["loan id", "annual  income"]
    renamed = columns.rename_keys(spark.createDataFrame([(1,)], "AccountId int"), {"accountid": "account_id", "absent": "x"})
    assert renamed.columns == ["account_id"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, a_b int")
    with pytest.raises(ValueError):
        columns.sanitize_column_names(clash)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2021-03-04", dt.date(2021, 3, 4)),
        (" 2021-03-04 ", dt.date(2021, 3, 4)),
        ("2021-03-04 10:11:12", dt.date(2021, 3, 4)),
        ("2021-03-04T10:11:12.5", dt.date(2021, 3, 4)),
        ("04/03/2021", None),
        ("0000-00-00", None),
        ("2021-02-30", None),
        ("?", None),
        ("missing data", None),
        ("", None),
        ("2021", None),
        (None, None),
    ],
)
def test_iso_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(iso_date("t")).first()[0] == expected


def test_repaired_score(spark):
    df = spark.createDataFrame([(9000,), (851,), (850,), (0,), (None,), (720,)], "s bigint")
    got = [r[0] for r in df.select(cleaning.repaired_score(F.col("s"))).collect()]
    assert got == [900.0, 85.1, 850.0, 300.0, None, 720.0]
    # Not idempotent: a score repaired twice shrinks again.
    twice = df.select(cleaning.repaired_score(cleaning.repaired_score(F.col("s")))).first()[0]
    assert twice == 90.0


def test_first_row_per_key_keeps_first_in_order_and_groups_nulls(spark):
    df = spark.createDataFrame(
        [(1, "a"), (None, "n1"), (1, "b"), (2, "c"), (None, "n2")], "k bigint, v string"
    ).repartition(1)
    got = sorted(
        (tuple(r) for r in cleaning.first_row_per_key(df, ["k"]).collect()),
        key=lambda r: (r[0] is None, r[0] or 0),
    )
    assert got == [(1, "a"), (2, "c"), (None, "n1")]


def test_rules_count_null_as_failure(spark):
    df = spark.createDataFrame([(1, "0123456789"), (None, None), (3, "123")], "id bigint, phone string")
    rules = [quality.not_null("id"), quality.Rule("valid_phone", "length(phone) = 10", quality.RECORD)]
    counts = {r.rule: (r.passed, r.failed) for r in quality.rule_counts(df, rules, "t").collect()}
    assert counts == {"valid id": (2, 1), "valid_phone": (1, 2)}
    assert quality.expect_or_drop(df, rules).count() == 2


def test_tier_boundaries(spark):
    df = spark.createDataFrame(
        [(700.0, 1), (699.5, 10), (699.0, 10), (650.0, 10), (None, 1000), (None, 600), (600.0, 699), (600.0, 698), (None, 5)],
        "a double, n bigint",
    )
    plain = [r[0] for r in df.select(tier(F.col("a"), F.col("n"))).collect()]
    fixed = [r[0] for r in df.select(tier(F.col("a"), F.col("n"), repair=True)).collect()]
    assert plain == ["Tier 1", "Tier 3", "Tier 2", "Tier 2", "Tier 1", "Tier 2", "Tier 3", "Tier 2", "Tier 3"]
    assert fixed == ["Tier 1", "Tier 2", "Tier 2", "Tier 2", "Tier 1", "Tier 2", "Tier 2", "Tier 2", "Tier 3"]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b in edges if a is not None and b is not None and a != b for n in (a, b)}
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    # Made-up graph: a long chain, a star, random edges, a self-loop and a NULL end.
    edges = [(i, i + 1) for i in range(100, 140)]
    edges += [(500, j) for j in range(501, 530)]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(80)]
    edges += [(7, 7), (8, None)]
    df = spark.createDataFrame(edges, "s bigint, d bigint")
    got = {r.node: r.component for r in connected_components(df, "s", "d").collect()}
    assert got == _union_find(edges)


def test_running_sum_and_rank_match_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    # Made-up rows: one hot key with many hours, small keys, ties in time broken by id.
    rows = [(1 if i % 3 else rng.randrange(2, 6), i, base + dt.timedelta(minutes=rng.randrange(0, 3000)), rng.uniform(-50, 50)) for i in range(600)]
    df = spark.createDataFrame(rows, "k bigint, id bigint, ts timestamp_ntz, v double")
    out = rank_and_running_sum(df, ["k"], [F.col("ts"), F.col("id")], hour_bucket(F.col("ts")), value="v", sum_col="run")
    got = {r.id: (r.row_in_key, r.run) for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "id", "ts", "v"]).sort_values(["k", "ts", "id"])
    pdf["rank"] = pdf.groupby("k").cumcount() + 1
    pdf["run"] = pdf.groupby("k")["v"].cumsum()
    for r in pdf.itertuples():
        assert got[r.id][0] == r.rank
        assert got[r.id][1] == pytest.approx(r.run, abs=1e-6)


def test_previous_value_matches_brute_force(spark):
    rng = random.Random(9)
    rows = [(rng.randrange(0, 4), i, float(rng.randrange(-300, 300))) for i in range(300)]
    df = spark.createDataFrame(rows, "k bigint, id bigint, x double")
    out = previous_value(df, ["k"], [F.col("x"), F.col("id")], magnitude_bucket(F.col("x")), "x", "prev")
    got = {r.id: r.prev for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "id", "x"]).sort_values(["k", "x", "id"])
    pdf["prev"] = pdf.groupby("k")["x"].shift(1)
    for r in pdf.itertuples():
        assert (got[r.id] is None and pd.isna(r.prev)) or got[r.id] == r.prev


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_expand_archives_quarantines_bad_input(spark):
    good = _zip({"a.csv": b"x,y\n1,2\n", "dir/": b"", "dir/b.json": b"[]", "empty.csv": b"", "../evil.csv": b"1", "/abs.csv": b"2"})
    # Made-up broken inputs: a truncated archive and bytes that are not an archive at all.
    truncated = good[: len(good) // 2]
    rows = [("good.zip", good), ("copy.zip", good), ("cut.zip", truncated), ("note.txt", b"not a zip"), ("none.zip", _zip({}))]
    files = spark.createDataFrame(rows, "path string, content binary")
    expanded = landing.expand_archives(files).cache()
    members = {(r.archive, r.member): r.size for r in landing.archive_members(expanded).collect()}
    assert members == {
        ("good.zip", "a.csv"): 8, ("good.zip", "dir/b.json"): 2, ("good.zip", "empty.csv"): 0,
        ("copy.zip", "a.csv"): 8, ("copy.zip", "dir/b.json"): 2, ("copy.zip", "empty.csv"): 0,
    }
    problems = {(r.archive, r.member) for r in landing.quarantine(expanded).collect()}
    assert ("cut.zip", None) in problems and ("note.txt", None) in problems
    assert ("good.zip", "../evil.csv") in problems and ("good.zip", "/abs.csv") in problems
    assert not any(a == "none.zip" for a, _ in problems)
    sizes = landing.archive_members(expanded).select((F.col("size") == F.length("content")).alias("ok"))
    assert all(r.ok for r in sizes.collect())


def test_large_members_leave_in_small_batches(spark):
    # Made-up archives: many members beyond the batch size, a backslash in a name, and one member with a damaged byte.
    members = {f"m{k}.bin": bytes([65 + k]) * 5_000 for k in range(20)} | {"a\\..\\b.csv": b"1"}
    good = _zip(members)
    damaged = good.replace(b"T" * 5_000, b"T" * 4_999 + b"!")
    files = spark.createDataFrame([("good.zip", good), ("bad.zip", damaged)], "path string, content binary")
    rows = landing.expand_archives(files, batch_bytes=8_000).collect()
    assert {r.member: bytes(r.content) for r in rows if r.archive == "good.zip"} == members
    assert [(r.member, r.problem) for r in rows if r.archive == "bad.zip"] == [(None, "unreadable archive: BadZipFile")]


def test_manifest_reconcile_statuses(spark):
    rows = [
        ("landing", "same", 10), ("uploaded", "same", 10),
        ("landing", "twice", 5), ("landing", "twice", 5), ("uploaded", "twice", 5),
        ("landing", "gone", 3),
        ("uploaded", "extra", 4),
        ("landing", "resized", 7), ("uploaded", "resized", 8),
        ("landing", "Case", 1), ("uploaded", "case", 1),
    ]
    df = spark.createDataFrame(rows, "listing string, path string, size bigint")
    got = {r.path: (r.status, r.landed_size, r.uploaded_size) for r in landing.manifest_reconcile(df).collect()}
    assert got == {
        "same": ("matched", 10, 10), "twice": ("matched", 5, 5), "gone": ("missing", 3, None),
        "extra": ("unexpected", None, 4), "resized": ("different", 7, 8),
        "Case": ("missing", 1, None), "case": ("unexpected", None, 1),
    }
