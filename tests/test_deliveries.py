"""Loading archives of extracts, and withdrawing one. All archives are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import json
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import deliveries
from ledgerlake.workspace import Workspace
from tests.conftest import assert_same_rows, data_dir, spark_rows

ACCOUNTS = '"AccountId","CustomerId","AccountType","Branch_Id","Account_Created","Last_KYC_Updated","Balance","Account_Status"\n'
CUSTOMERS = '"Customer_Id","Customer_Name","Customer_Phone","Email","DOB","Address","City"\n'
LOANS = '"Loan ID","Customer Id","Loan Status","Current Loan Amount","Loan Sanctioned Date"\n'


def zipped(members: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return out.getvalue()


FIRST = zipped(
    {
        "accounts.csv": ACCOUNTS + '1,10,"Savings",5,"2020-01-02",2021-01-02 03:04:05.000006,12.5,"Active"\n2,,"?",,,,,\n',
        "customers.csv": CUSTOMERS + '10,"Said ""Ann"", twice","",,1990-02-03,"a, b",\n',
        "loans_partition_1.csv": LOANS + '"L1",10,"Fully Paid",99999999,"2020-01-02"\n',
        "credit.json": '[\n {"Customer Id": 10, "Credit Score": 7200, "Score Date": "2020-01-02", "Bureau": "é"},\n {"Customer Id": null, "Credit Score": null}\n]',
        "notes.txt": "ignored",
        "loans_partition_2.csv": LOANS + '"L9",10,"Fully Paid",5,"2020-01-02"\n',
    }
)
SECOND = zipped({"accounts.csv": ACCOUNTS + '1,10,"Current",6,"2020-01-02",2022-01-02 00:00:00,1.5,"Closed"\n3,11,"Current",6,,,2.5,"Active"\n', "branches.csv": "", "credit.json": "[]"})
DAY = dt.datetime(2024, 1, 1)
LANDED = "path string, modificationTime timestamp_ntz, length bigint, content binary"


def landed(spark, *archives):
    return spark.createDataFrame([(path, DAY + dt.timedelta(days=day), len(content), content) for path, day, content in archives], LANDED)


@pytest.fixture()
def ws(spark):
    return Workspace(spark, tempfile.mkdtemp(prefix="ledgerlake-deliveries-"))


def table(ws, name):
    return spark_rows(ws.spark.table(ws.qualified(name)))


def test_every_member_loads_with_its_types_and_a_rerun_changes_nothing(spark, ws):
    broken = bytearray(FIRST)
    broken[60] ^= 0xFF  # inside the first member's data
    archives = landed(spark, ("b.zip", 0, SECOND), ("a.zip", 1, FIRST), ("c.zip", 2, FIRST[:400]), ("d.zip", 2, bytes(broken)), ("a2.zip", 3, FIRST))
    for _ in range(2):
        report = {tuple(r)[:2]: tuple(r)[2:] for r in deliveries.refresh_from_deliveries(ws, archives).collect()}
        brought = {"accounts_raw": (2, 12.5), "customers_raw": (1, None), "loans_raw": (1, 99999999.0), "credits_raw": (2, 7200.0)}
        assert report == {(path, t): figures for path in ("a.zip", "a2.zip") for t, figures in brought.items()} | {
            ("b.zip", "accounts_raw"): (2, 4.0),
            ("b.zip", "branches_raw"): (0, None),
            ("b.zip", "credits_raw"): (0, None),
        }
        assert sorted(r[0] for r in table(ws, "unreadable_archives")) == ["c.zip", "d.zip"]
        customer = (10, 'Said "Ann", twice', "", None, dt.date(1990, 2, 3), "a, b", None)
        assert table(ws, "customers_raw") == [customer] * 2
        first = (1, 10, "Savings", 5, "2020-01-02", dt.datetime(2021, 1, 2, 3, 4, 5, 6), 12.5, "Active")
        assert table(ws, "accounts_raw").count(first) == 2 and len(table(ws, "accounts_raw")) == 6
        # a.zip comes before b.zip, so its row of account 1 is the one that counts.
        assert sorted(r[:4] for r in table(ws, "accounts_clean")) == [(1, 10, "Savings", 5), (3, 11, "Current", 6)]
        assert table(ws, "credit_clean") == [(10, 720.0, dt.date(2020, 1, 2), "é")] * 2
        assert {r[8] for r in table(ws, "loans_clean")} == {"Buisness funding"}


def test_a_withdrawn_delivery_leaves_no_trace_and_stays_out(spark, ws):
    archives = landed(spark, ("a.zip", 5, FIRST), ("b.zip", 1, SECOND), ("c.zip", 9, b"no archive"))
    deliveries.refresh_from_deliveries(ws, archives)
    latest = deliveries.latest_delivery(ws, archives)
    assert latest == "a.zip"
    result = spark_rows(deliveries.withdraw_delivery(ws, latest))
    figures = {r[0]: r[1:] for r in result}
    assert len(figures) == 12
    assert figures["accounts_raw"] == (4, 2, 16.5, 4.0)
    assert figures["accounts_clean"] == (2, 2, 15.0, 4.0)
    assert figures["credit_clean"] == (1, 0, 720.0, None)
    # The row of the other delivery takes the place of the withdrawn one.
    assert sorted(r[:4] for r in table(ws, "accounts_clean")) == [(1, 10, "Current", 6), (3, 11, "Current", 6)]
    assert_same_rows(spark_rows(deliveries.withdraw_delivery(ws, latest)), result)
    deliveries.refresh_from_deliveries(ws, archives)
    assert len(table(ws, "accounts_raw")) == 2
    other = Workspace(spark, tempfile.mkdtemp(prefix="ledgerlake-deliveries-"))
    deliveries.refresh_from_deliveries(other, archives.where("path <> 'a.zip'"))
    for name in deliveries.CONTROLS:
        assert_same_rows(table(ws, name), table(other, name))


def test_delivered_extracts_add_up(spark):
    folder = data_dir("sf0.01")
    want = {}
    for path, content in spark.read.parquet(f"{folder}/landed_extracts.parquet").select("path", "content").collect():
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            continue
        for name in archive.namelist():
            lines = archive.read(name).decode().strip().split("\n")
            want[path, name] = len(json.loads("\n".join(lines))) if name.endswith("json") else len(lines) - 1
    members = {t: e.member for t, e in deliveries.EXTRACTS.items()}
    got = {(r[0], members[r[1]]): r[2] for r in spark_rows(jobs.landed_extracts_refresh(spark, folder))}
    assert got == {k: n for k, n in want.items() if k[1] != "loans_partition_2.csv"}


def test_json_text_that_ends_early_is_a_problem(spark, ws):
    cut = zipped({"credit.json": '[{"Customer Id": 1, "Bureau": "x"}, {"Customer'})
    records = deliveries.delivered_records(landed(spark, ("a.zip", 0, cut))).select("table_name", F.col("problem").isNotNull())
    assert spark_rows(records) == [("unreadable_archives", True)]
