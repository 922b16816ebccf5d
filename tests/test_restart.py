"""Reruns, restarts and batch splits leave the same tables."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import activity, storage, upserts
from ledgerlake.plans.silver import TRANSACTIONS_CLEAN_SQL
from ledgerlake.sources.files import LandingTables
from ledgerlake.streaming import transactions as streams
from ledgerlake.workspace import Workspace
from tests.conftest import assert_same_rows, data_dir, duck_rows, spark_rows


def fresh_landing(tables=("transactions_raw",), scale="sf0.001") -> str:
    folder = tempfile.mkdtemp(prefix="ledgerlake-landing-")
    for t in tables:
        shutil.copyfile(os.path.join(data_dir(scale), f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    return folder


def test_incremental_load_resumes_without_loss_or_doubles(spark):
    landing = fresh_landing()
    ws = Workspace(spark, landing)
    raw = LandingTables(spark, landing).read("transactions_raw", position=False)
    partial = storage.incremental_transactions_load(ws, raw, stop_after=2)
    assert 0 < partial.count()
    # A crash after writing the next batch but before recording it: the batch is written again on restart.
    batches = storage.batch_bounds(raw)
    storage.write_batch(raw, batches[2], ws.table_path("transactions_incremental"))
    full = storage.incremental_transactions_load(ws, raw)
    want = duck_rows(landing, TRANSACTIONS_CLEAN_SQL)
    assert_same_rows(spark_rows(full), want)
    again = storage.incremental_transactions_load(ws, raw)
    assert_same_rows(spark_rows(again), want)


def _split_by_ingestion(landing: str) -> None:
    path = os.path.join(landing, "transactions_raw.parquet")
    table = pq.read_table(path)
    order = pc.sort_indices(table, sort_keys=[("Ingested_At", "ascending")])
    table = table.take(order)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), path)
    return table.slice(half)


def test_stream_ingest_and_dedup_resume_after_restart(spark):
    landing = fresh_landing()
    rest = _split_by_ingestion(landing)
    jobs.transactions_stream_ingest(spark, landing)
    jobs.transactions_stream_dedup(spark, landing)
    pq.write_table(rest, os.path.join(landing, "transactions_raw_0002.parquet"))
    ingested = jobs.transactions_stream_ingest(spark, landing)
    first_copies = jobs.transactions_stream_dedup(spark, landing)
    stored = spark.read.parquet(Workspace(spark, landing).table_path("transactions_first_copies"))
    assert stored.count() == stored.select("transaction_id").distinct().count()
    full = fresh_landing()
    assert_same_rows(spark_rows(ingested), duck_rows(full, TRANSACTIONS_CLEAN_SQL))
    assert_same_rows(spark_rows(first_copies), duck_rows(full, streams.FIRST_LANDED_COPY_SQL))
    # Running again with nothing new changes nothing.
    assert_same_rows(spark_rows(jobs.transactions_stream_ingest(spark, landing)), duck_rows(full, TRANSACTIONS_CLEAN_SQL))


def test_transactions_upsert_same_at_once_or_in_ingestion_batches(spark):
    landing = fresh_landing()
    ws = Workspace(spark, landing)
    raw = LandingTables(spark, landing).transactions
    cut = raw.agg(F.percentile_approx("Ingested_At", 0.5)).first()[0]
    order = [F.col("ingested_at").desc_nulls_last()]
    for part in (raw.filter(F.col("Ingested_At") <= cut), raw.filter(F.col("Ingested_At") > cut)):
        split = upserts.merge_latest(ws, "transactions_split", activity.transactions_current_state(part), ["transaction_id"], order)
    at_once = jobs.transactions_upsert(spark, landing)
    assert_same_rows(spark_rows(split.select(*at_once.columns)), spark_rows(at_once))
    # Re-applying a batch changes nothing.
    again = upserts.merge_latest(
        ws, "transactions_split", activity.transactions_current_state(raw.filter(F.col("Ingested_At") > cut)), ["transaction_id"], order
    )
    assert_same_rows(spark_rows(again.select(*at_once.columns)), spark_rows(at_once))


def test_accounts_upsert_reapplied_is_unchanged(spark):
    landing = fresh_landing(("accounts_raw",))
    first = spark_rows(jobs.accounts_upsert(spark, landing))
    assert_same_rows(spark_rows(jobs.accounts_upsert(spark, landing)), first)


def test_refresh_rerun_gives_same_tables(spark):
    landing = fresh_landing(
        ("accounts_raw", "branches_raw", "customers_raw", "transactions_raw", "loans_raw", "credits_raw")
    )
    first = sorted(spark_rows(jobs.banking_refresh(spark, landing)))
    second = sorted(spark_rows(jobs.banking_refresh(spark, landing)))
    assert first == second
    ws = Workspace(spark, landing)
    views = {r.viewName for r in spark.sql(f"SHOW VIEWS IN {ws.database}").collect()}
    assert {"accounts", "branch", "credit", "customers", "loans", "transactions"} <= views
    stored = {(r.table_name, r.rule): (r.passed, r.failed) for r in spark.table(ws.qualified("quality_counts")).collect()}
    report = {(r.table_name, r.rule): (r.passed, r.failed) for r in jobs.silver_quality_report(spark, landing).collect()}
    assert stored == report and len(stored) == 10
    comment = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {ws.qualified('accounts_clean')}").collect() if r.col_name == "Comment"]
    assert comment and comment[0].data_type


def test_partitioned_write_reads_back_the_clean_rows(spark):
    landing = fresh_landing()
    ws = Workspace(spark, landing)
    counts = jobs.transactions_partitioned_write(spark, landing)
    back = spark.read.parquet(ws.table_path("transactions_by_month"))
    want = duck_rows(landing, TRANSACTIONS_CLEAN_SQL)
    columns = [c for c in jobs.Clean(spark, landing).transactions().columns]
    assert_same_rows(spark_rows(back.select(*[F.col(c).cast("int") if c in ("year", "month") else F.col(c) for c in columns])), want)
    assert sum(r.row_count for r in counts.collect()) == len(want)
    nulls = [r for r in counts.collect() if r.year is None]
    assert len(nulls) <= 1


def test_compacted_files_respect_the_row_cap(spark):
    landing = fresh_landing()
    ws = Workspace(spark, landing)
    clean = jobs.Clean(spark, landing).transactions()
    out = storage.write_compacted_transactions(ws, clean, max_rows=200)
    per_file = out.groupBy(F.col("_metadata.file_path")).count().collect()
    assert max(r["count"] for r in per_file) <= 200
    assert len(per_file) >= clean.count() // 200
    assert_same_rows(spark_rows(out), duck_rows(landing, TRANSACTIONS_CLEAN_SQL))


def test_unrecorded_version_is_not_read_as_state(spark):
    landing = fresh_landing(("accounts_raw",))
    first = spark_rows(jobs.accounts_upsert(spark, landing))
    ws = Workspace(spark, landing)
    path = ws.table_path("accounts_current")
    # A merge that died half way: some of its rows are written, its version isn't recorded.
    half = spark.read.parquet(path).filter("version = 1").drop("version").limit(20)
    half.write.parquet(os.path.join(path, "version=2"))
    assert upserts.recorded_sets(spark, ws.progress_path("accounts_current")) == [1]
    assert_same_rows(spark_rows(jobs.accounts_upsert(spark, landing)), first)
    assert upserts.recorded_sets(spark, ws.progress_path("accounts_current")) == [1, 2]


def test_later_review_of_the_same_day_wins_and_sets_fold(spark):
    ws = Workspace(spark, fresh_landing(("accounts_raw",)))
    order = [F.col("at").desc_nulls_last()]
    for hour, balance in (("09", 1), ("17", 2), ("12", 3)):
        batch = spark.createDataFrame([(7, f"2024-03-01 {hour}:00:00", balance)], "id int, at string, balance int")
        state = upserts.merge_latest(ws, "reviews", batch, ["id"], order, fold_after=2)
    assert [r.balance for r in state.collect()] == [2]
    assert upserts.recorded_sets(spark, ws.progress_path("reviews")) == [4]


def test_rows_that_land_later_in_a_loaded_year_are_loaded(spark):
    landing = fresh_landing()
    ws = Workspace(spark, landing)
    raw = jobs.LandingTables(spark, landing).read("transactions_raw", position=False)
    half = raw.filter(F.col("Ingested_At") < F.lit("2021-06-15 10:00:00").cast("timestamp_ntz"))
    some = storage.incremental_transactions_load(ws, half).count()
    whole = storage.incremental_transactions_load(ws, raw)
    assert 0 < some < whole.count()
    assert_same_rows(spark_rows(whole), duck_rows(landing, TRANSACTIONS_CLEAN_SQL))


def test_daily_totals_and_late_rows_are_all_rows_of_closed_days(spark):
    landing = fresh_landing(("transactions_raw", "accounts_raw"))
    rest = _split_by_ingestion(landing)
    before = {(r.day, r.branch_id): r for r in jobs.branch_daily_totals_stream(spark, landing).collect()}
    assert before and all(r.late_transactions == 0 for r in before.values())
    half = rest.num_rows // 2
    for k, part in enumerate((rest.slice(0, half), rest.slice(half))):
        pq.write_table(part, os.path.join(landing, f"transactions_raw_000{k + 2}.parquet"))
        after = {(r.day, r.branch_id): r for r in jobs.branch_daily_totals_stream(spark, landing).collect()}
    for key, row in before.items():
        assert (after[key].transactions, after[key].total_amount) == (row.transactions, row.total_amount)
    assert sum(r.late_transactions for r in after.values()) > 0
    placed = jobs.silver_transactions(spark, landing).join(jobs.silver_accounts(spark, landing), "account_id")
    want = placed.groupBy("transaction_date", "branch_id").count().collect()
    closed = max(day for day, _ in after)
    want = {(r[0], r[1]): r[2] for r in want if r[0] is not None and r[0] <= closed}
    assert {key: r.transactions + r.late_transactions for key, r in after.items()} == want


def test_every_layout_of_an_extract_gives_the_same_rows(spark):
    source = fresh_landing(("transactions_raw", "accounts_raw", "branches_raw", "customers_raw", "loans_raw", "credits_raw"))
    rows = spark.read.parquet(f"{source}/transactions_raw.parquet").filter("Description NOT LIKE '%\\n%' OR Description IS NULL")
    want = rows.filter("Transaction_Id IS NOT NULL").count()
    folder, files = tempfile.mkdtemp(), tempfile.mkdtemp()
    rows.repartition(3).write.parquet(f"{folder}/transactions_raw.parquet")
    rows.filter("AccountId % 2 = 0").write.parquet(f"{files}/transactions_raw.parquet")
    rows.filter("AccountId % 2 != 0 OR AccountId IS NULL").write.parquet(f"{files}/transactions_raw_0002.parquet")
    for landing in (folder, files):
        assert jobs.LandingTables(spark, landing).transactions.count() == rows.count()
        batch, stream = jobs.silver_transactions(spark, landing), jobs.transactions_stream_ingest(spark, landing)
        assert batch.count() == stream.count() <= want


def test_refresh_loads_csv_and_json_and_leaves_other_landings_alone(spark):
    source = fresh_landing(("transactions_raw", "accounts_raw", "branches_raw", "customers_raw", "loans_raw", "credits_raw"))
    jobs.banking_refresh(spark, source).collect()
    before = spark.table(f"{Workspace(spark, source).database}.accounts").count()
    text = tempfile.mkdtemp()
    for name in ("transactions_raw", "accounts_raw", "branches_raw", "customers_raw", "loans_raw"):
        spark.read.parquet(f"{source}/{name}.parquet").limit(50).write.option("header", True).csv(f"{text}/{name}.csv")
    spark.read.parquet(f"{source}/credits_raw.parquet").limit(50).coalesce(1).write.json(f"{text}/credits_raw.json")
    counts = {r.table_name: r.row_count for r in jobs.banking_refresh(spark, text).collect()}
    assert len(counts) == 6 and all(n > 0 for n in counts.values())
    assert spark.table(f"{Workspace(spark, source).database}.accounts").count() == before


def test_customers_record_their_quality_counts(spark):
    landing = fresh_landing(("transactions_raw", "accounts_raw", "branches_raw", "customers_raw", "loans_raw", "credits_raw"))
    jobs.silver_customers(spark, landing)
    stored = {tuple(r) for r in spark.table(Workspace(spark, landing).qualified("customers_quality")).collect()}
    assert stored == {tuple(r) for r in jobs.silver_quality_report(spark, landing).collect() if r.table_name == "customers_clean"}


def test_models_still_score_after_a_full_refresh_in_the_same_session(spark):
    landing = fresh_landing(
        ("accounts_raw", "branches_raw", "customers_raw", "transactions_raw", "loans_raw", "loans_partition_2_raw", "credits_raw")
    )
    jobs.banking_refresh(spark, landing).collect()
    preds = jobs.loan_default_model(spark, landing).collect()
    assert preds and all(0.0 <= r.probability <= 1.0 for r in preds)


def test_rows_of_a_busy_account_are_added_up_before_the_join(spark):
    """All rows of an account meet in one task of the join, so it may get one row per account and day only."""
    day = datetime.date(2024, 3, 1)
    rows = [(7, day, 1.5)] * 500 + [(7, day, None), (7, day + datetime.timedelta(1), None), (8, day, 2.0), (9, day, 4.0)]
    transactions = spark.createDataFrame(rows, "account_id long, transaction_date date, amount double")
    accounts = spark.createDataFrame([(7, 1), (8, 1), (10, 2)], "account_id long, branch_id long")
    totals = streams.branch_day_totals(transactions, accounts)
    assert sorted(map(tuple, totals.collect())) == [(day, 1, 502, 752.0), (day + datetime.timedelta(1), 1, 1, None)]
    plan = totals._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(k for k, line in enumerate(plan) if "Join Inner" in line)
    assert any("Aggregate [account_id" in line for line in plan[join:])
