"""The standing reports and clean tables against their reference SQL."""

from __future__ import annotations

import pytest

from ledgerlake import jobs
from ledgerlake.plans import reports, silver
from tests.conftest import assert_same_rows, duck_rows, duck_schema, spark_rows, spark_schema

CASES = {
    "account_types_by_branch": reports.ACCOUNT_TYPES_BY_BRANCH_SQL,
    "multi_loan_customers": reports.MULTI_LOAN_CUSTOMERS_SQL,
    "loan_purposes": reports.LOAN_PURPOSES_SQL,
    "monthly_loan_trend": reports.MONTHLY_LOAN_TREND_SQL,
    "monthly_loan_trend_repaired": reports.MONTHLY_LOAN_TREND_REPAIRED_SQL,
    "branch_tiers": reports.BRANCH_TIERS_SQL,
    "branch_tiers_repaired": reports.BRANCH_TIERS_REPAIRED_SQL,
    "below_average_credit": reports.BELOW_AVERAGE_CREDIT_SQL,
    "silver_loans_repaired": silver.with_clean_tables(
        "SELECT * FROM loans_clean", "loans_clean", repaired=True
    ),
    "silver_credit_repaired": silver.with_clean_tables(
        "SELECT * FROM credit_clean", "credit_clean", repaired=True
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, name, scale):
    from tests.conftest import data_dir

    landing = data_dir(scale) if scale != "odd" else data_dir("odd")
    df = getattr(jobs, name)(spark, landing)
    assert spark_schema(df) == duck_schema(landing, CASES[name])
    got = spark_rows(df)
    want = duck_rows(landing, CASES[name])
    assert_same_rows(got, want, ordered=name.startswith("monthly_loan_trend"))


@pytest.mark.parametrize("table", sorted(silver.CLEAN_TABLES_SQL))
def test_clean_tables_match_reference_sql(spark, sf001, table):
    job = {
        "accounts_clean": jobs.silver_accounts,
        "branch_clean": jobs.silver_branches,
        "customers_clean": jobs.silver_customers,
        "transactions_clean": jobs.silver_transactions,
        "loans_clean": jobs.silver_loans,
        "credit_clean": jobs.silver_credit,
    }[table]
    df = job(spark, sf001)
    assert spark_schema(df) == duck_schema(sf001, silver.CLEAN_TABLES_SQL[table])
    got = spark_rows(df)
    want = duck_rows(sf001, silver.CLEAN_TABLES_SQL[table])
    assert_same_rows(got, want)


def test_branch_tiers_reaches_all_tiers(spark, sf001):
    tiers = {r.tiers for r in jobs.branch_tiers(spark, sf001).collect()}
    assert tiers == {"Tier 1", "Tier 2", "Tier 3"}


def test_monthly_trend_is_in_time_order(spark, sf001):
    keys = [(r.year, r.month) for r in jobs.monthly_loan_trend(spark, sf001).collect()]
    assert keys[0] == (None, None)
    assert keys[1:] == sorted(keys[1:])
