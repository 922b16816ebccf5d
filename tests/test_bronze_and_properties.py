"""Bronze readers on the extract formats, and properties of the clean recipes."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import bronze, silver
from ledgerlake.sources.files import LandingTables, with_stored_position
from tests.conftest import assert_same_rows, data_dir, spark_rows


def test_csv_extract_round_trip_with_header_and_types(spark):
    folder = tempfile.mkdtemp(prefix="ledgerlake-csv-")
    path = os.path.join(folder, "loans_partition_1.csv")
    # Made-up extract with spaces in the header, as loan extracts carry them.
    with open(path, "w") as f:
        f.write("Loan ID,Customer Id,Current Loan Amount,Purpose,Loan Sanctioned Date\n")
        f.write("a1,10,99999999,other,2021-03-04\n")
        f.write("a2,,2500,Buy Car,04/03/2021\n")
    df = bronze.read_extract(spark, path, sanitize_names=True)
    assert df.columns == ["Loan_ID", "Customer_Id", "Current_Loan_Amount", "Purpose", "Loan_Sanctioned_Date"]
    assert dict(df.dtypes)["Current_Loan_Amount"] in ("int", "bigint")
    clean = silver.silver_loans(with_stored_position(df))
    rows = {r.loan_id: (r.customer_id, r.purpose, str(r.loan_sanctioned_date)) for r in clean.collect()}
    assert rows == {"a1": (10, "Buisness funding", "2021-03-04"), "a2": (0, "Buy Car", "None")}


def test_multiline_json_extract_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="ledgerlake-json-")
    path = os.path.join(folder, "credit.json")
    # Made-up credit pulls, one JSON array over many lines.
    records = [
        {"Customer Id": 1, "Credit Score": 7200, "Bureau": "North"},
        {"Customer Id": 2, "Credit Score": 0, "Bureau": None},
        {"Customer Id": None, "Credit Score": 700, "Bureau": "North"},
    ]
    with open(path, "w") as f:
        f.write(json.dumps(records, indent=2))
    df = bronze.read_extract(spark, path, sanitize_names=True)
    assert sorted(df.columns) == ["Bureau", "Credit_Score", "Customer_Id"]
    clean = {r.customer_id: (r.credit_score, r.bureau) for r in silver.silver_credit(df).collect()}
    assert clean == {1: (720.0, "North"), 2: (300.0, "0")}


def test_bronze_load_keeps_every_row_and_reruns_identically(spark):
    landing = data_dir("odd")
    first = spark_rows(jobs.bronze_transactions(spark, landing))
    raw = pd.read_parquet(os.path.join(landing, "transactions_raw.parquet"))
    assert len(first) == len(raw)
    assert_same_rows(spark_rows(jobs.bronze_transactions(spark, landing)), first)


def test_unknown_columns_pass_through_the_recipes(spark):
    raw = LandingTables(spark, data_dir("sf0.001"))
    extra = raw.accounts.withColumn("Risk_Flag", F.lit("x"))
    assert "risk_flag" in silver.silver_accounts(extra).columns
    loans = raw.loans.withColumn("Broker Code", F.lit(7))
    assert "broker_code" in silver.silver_loans(loans).columns


def test_dedup_ignores_how_the_input_is_partitioned(spark):
    raw = LandingTables(spark, data_dir("odd")).accounts
    once = spark_rows(silver.silver_accounts(raw))
    shuffled = spark_rows(silver.silver_accounts(raw.repartition(7, F.rand(3))))
    assert_same_rows(shuffled, once)
    keys = [r[0] for r in once]
    assert len(keys) == len(set(keys))


def test_quality_counts_cover_every_checked_row(spark):
    raw = LandingTables(spark, data_dir("odd"))
    recipe = silver.customers_recipe(raw.customers)
    n = recipe.checked().count()
    report = jobs.silver_quality_report(spark, data_dir("odd")).filter(F.col("table_name") == "customers_clean")
    assert all(r.passed + r.failed == n for r in report.collect())
