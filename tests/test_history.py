"""What was known when: account versions, month-end figures, scores at sanction, merged persons. All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import accounts, forecast, loans, month_end, silver, upserts
from ledgerlake.sources.files import POSITION, LandingTables
from ledgerlake.workspace import Workspace
from tests.conftest import assert_same_rows, data_dir, spark_rows


def test_extracts_merged_one_by_one_give_the_same_history(spark, odd):
    raw = LandingTables(spark, odd).accounts
    ws = Workspace(spark, tempfile.mkdtemp(prefix="ledgerlake-history-"))
    keys = ["account_id", accounts.VALID_FROM]
    position = raw.agg(F.percentile_approx(f"{POSITION}.row", F.array(F.lit(0.3), F.lit(0.6)))).first()[0]
    for low, high in zip([-1, *position], [*position, 1 << 60], strict=True):
        part = raw.where((F.col(f"{POSITION}.row") > low) & (F.col(f"{POSITION}.row") <= high))
        versions = upserts.merge_latest(ws, "versions", accounts.account_versions(part), keys, [])
    whole = accounts.accounts_history(accounts.account_versions(raw))
    assert_same_rows(spark_rows(accounts.accounts_history(versions)), spark_rows(whole))
    current = whole.where("is_current").drop("valid_from", "valid_to", "is_current")
    assert_same_rows(spark_rows(current), spark_rows(accounts.accounts_current_state(raw).select(*current.columns)))


def test_a_version_that_changes_nothing_merges_into_the_one_before(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [(1, "a", None), (1, "a", day(2)), (1, "b", day(3)), (1, None, day(4)), (1, None, day(5)), (1, "a", day(6))]
    got = accounts.accounts_history(spark.createDataFrame(rows, "account_id long, accounttype string, valid_from timestamp_ntz"))
    assert sorted(spark_rows(got), key=lambda r: (r[2] is not None, r[2])) == [
        (1, "a", None, day(3), False),
        (1, "b", day(3), day(4), False),
        (1, None, day(4), day(6), False),
        (1, "a", day(6), None, True),
    ]


def test_a_correction_after_the_close_shows_in_the_final_figures_only(spark):
    at = lambda month, day, hour=0: dt.datetime(2024, month, day, hour)
    rows = [
        (1, 7, at(1, 10), 5.0, at(1, 11)),  # published with 5, corrected after the close
        (1, 7, at(1, 10), 8.0, at(2, 4)),
        (2, 7, at(1, 31), 1.0, at(2, 3, 23)),  # corrected before the close
        (2, 7, at(1, 31), 2.0, at(2, 3, 23)),  # same time: the first in stored order stays
        (3, 7, at(1, 5), None, at(3, 1)),  # late: final only
        (4, 7, at(1, 5), 4.0, at(1, 6)),  # moves to February after January has closed
        (4, 7, at(2, 5), 4.0, at(2, 6)),
        (5, 9, None, 4.0, at(2, 6)),  # no date: nowhere
        (6, 9, at(2, 6), 4.0, at(2, 6)),  # unknown account
    ]
    raw = spark.createDataFrame(rows, "Transaction_Id long, AccountId long, Transaction_Date timestamp_ntz, Amount double, Ingested_At timestamp_ntz").coalesce(1)
    known = spark.createDataFrame([(7, 70)], "account_id long, branch_id long")
    versions = silver.transactions_recipe(raw).passed().withColumn(POSITION, F.struct(F.lit("").alias("file"), F.monotonically_increasing_id().alias("row")))
    assert_same_rows(
        spark_rows(month_end.month_end_restatement(versions, known)),
        [(70, 2024, 1, 3, 10.0, 3, 9.0), (70, 2024, 2, 1, 4.0, 1, 4.0), (None, 2024, 2, 1, 4.0, 1, 4.0)],
    )


def test_later_scores_never_reach_a_loan(spark, odd):
    clean = jobs.Clean(spark, odd)
    before = spark_rows(loans.loan_score_at_sanction(clean.loans(), clean.credit()))
    latest = clean.loans().groupBy("customer_id").agg(F.max("loan_sanctioned_date").alias("d")).where("d IS NOT NULL")
    later = latest.select("customer_id", F.lit(1.0).alias("credit_score"), F.date_add("d", 1).alias("score_date"), F.lit("x").alias("bureau"))
    assert later.count() > 0
    assert_same_rows(spark_rows(loans.loan_score_at_sanction(clean.loans(), clean.credit().unionByName(later))), before)


def test_persons_and_cities_keep_the_totals_of_customers_and_branches(spark):
    folder = data_dir("sf0.001")
    sums = lambda df, *columns: df.agg(*(F.round(F.sum(c), 4) for c in columns)).first()
    figures = ("accounts", "total_balance", "loans", "total_loan")
    assert sums(jobs.customer_master(spark, folder), *figures) == sums(jobs.customer_profile(spark, folder), *figures)
    figures = ("customers", "loans", "total_amount")
    assert sums(jobs.branch_loan_exposure_by_city(spark, folder), *figures) == sums(jobs.branch_loan_exposure(spark, folder), *figures)


def test_forecasts_beat_the_last_month_and_ignore_what_landed_later(spark):
    clean = jobs.Clean(spark, data_dir("sf0.1"))
    transactions, known = clean.transactions(), clean.accounts()
    rows = forecast.branch_volume_forecast(transactions, known).toPandas()
    landed = transactions.where("ingested_at < '2024-10-01'")
    volume = forecast.branch_monthly_volume(landed, known).where("year = 2024 AND month = 9").toPandas()
    september = dict(zip(volume.branch_id.fillna(-1), volume.txn_count, strict=True))
    repeated = rows.branch_id.fillna(-1).map(september).fillna(0)
    assert (rows.forecast - rows.actual).abs().sum() <= (repeated - rows.actual).abs().sum()
    early = forecast.branch_volume_forecast(landed, known).drop("actual")
    assert_same_rows(spark_rows(early), [tuple(None if x != x else x for x in r) for r in rows.drop(columns="actual").itertuples(index=False, name=None)])
