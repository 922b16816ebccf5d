"""Every deterministic query against an independent SQL statement of it (DuckDB)."""

from __future__ import annotations

import pytest

from ledgerlake import jobs
from ledgerlake.plans import (
    accounts,
    activity,
    bronze,
    circular,
    credit,
    customers,
    forecast,
    integrity,
    loans,
    month_end,
    pipeline,
    storage,
)
from ledgerlake.sources import landing
from ledgerlake.streaming import transactions as streams
from ledgerlake.plans import silver
from tests.conftest import assert_same_rows, data_dir, duck_rows, duck_schema, spark_rows, spark_schema

CASES = {
    "bronze_accounts": bronze.BRONZE_SQL["accounts"],
    "bronze_loans": bronze.BRONZE_SQL["loans"],
    "bronze_credit": bronze.BRONZE_SQL["credit"],
    "silver_quality_report": pipeline.SILVER_QUALITY_REPORT_SQL,
    "report_views": pipeline.REPORT_VIEWS_SQL,
    "banking_refresh": pipeline.BANKING_REFRESH_SQL,
    "sanitize_column_names": pipeline.SANITIZE_COLUMN_NAMES_SQL,
    "placeholder_to_null": pipeline.PLACEHOLDER_TO_NULL_SQL,
    "normalize_dates": pipeline.NORMALIZE_DATES_SQL,
    "type_aware_fill": pipeline.TYPE_AWARE_FILL_SQL,
    "landing_manifest": landing.LANDING_MANIFEST_SQL,
    "landing_reconcile": landing.LANDING_RECONCILE_SQL,
    "kyc_overdue": accounts.KYC_OVERDUE_SQL,
    "monthly_new_accounts": accounts.MONTHLY_NEW_ACCOUNTS_SQL,
    "accounts_per_customer": accounts.ACCOUNTS_PER_CUSTOMER_SQL,
    "branch_city_normalization": accounts.BRANCH_CITY_NORMALIZATION_SQL,
    "accounts_history": accounts.ACCOUNTS_HISTORY_SQL,
    "branch_volume_forecast": forecast.BRANCH_VOLUME_FORECAST_SQL,
    "branch_loan_exposure_by_city": loans.BRANCH_LOAN_EXPOSURE_BY_CITY_SQL,
    "customer_master": customers.CUSTOMER_MASTER_SQL,
    "loan_score_at_sanction": loans.LOAN_SCORE_AT_SANCTION_SQL,
    "month_end_restatement": month_end.MONTH_END_RESTATEMENT_SQL,
    "accounts_upsert": accounts.ACCOUNTS_UPSERT_SQL,
    "customer_age_bands": customers.CUSTOMER_AGE_BANDS_SQL,
    "contact_quality_report": customers.CONTACT_QUALITY_REPORT_SQL,
    "customer_profile": customers.CUSTOMER_PROFILE_SQL,
    "loan_status_by_purpose": loans.LOAN_STATUS_BY_PURPOSE_SQL,
    "branch_loan_exposure": loans.BRANCH_LOAN_EXPOSURE_SQL,
    "debt_to_income": loans.DEBT_TO_INCOME_SQL,
    "loan_trend_by_home_ownership": loans.LOAN_TREND_BY_HOME_OWNERSHIP_SQL,
    "latest_credit_score": credit.LATEST_CREDIT_SCORE_SQL,
    "credit_score_bands": credit.CREDIT_SCORE_BANDS_SQL,
    "credit_score_changes": credit.CREDIT_SCORE_CHANGES_SQL,
    "late_arrival_report": activity.LATE_ARRIVAL_REPORT_SQL,
    "account_monthly_activity": activity.ACCOUNT_MONTHLY_ACTIVITY_SQL,
    "branch_monthly_volume": activity.BRANCH_MONTHLY_VOLUME_SQL,
    "dormant_accounts": activity.DORMANT_ACCOUNTS_SQL,
    "duplicate_transaction_report": activity.DUPLICATE_TRANSACTION_REPORT_SQL,
    "running_balance": activity.RUNNING_BALANCE_SQL,
    "top_accounts_per_branch": activity.TOP_ACCOUNTS_PER_BRANCH_SQL,
    "large_transaction_alerts": activity.LARGE_TRANSACTION_ALERTS_SQL,
    "transfer_flows_between_branches": activity.TRANSFER_FLOWS_BETWEEN_BRANCHES_SQL,
    "heavy_hitter_accounts": activity.HEAVY_HITTER_ACCOUNTS_SQL,
    "circular_transfers": circular.CIRCULAR_TRANSFERS_SQL,
    "orphan_references": integrity.ORPHAN_REFERENCES_SQL,
    "transactions_upsert": activity.TRANSACTIONS_UPSERT_SQL,
    "transactions_partitioned_write": storage.TRANSACTIONS_PARTITIONED_WRITE_SQL,
    "compacted_write": silver.TRANSACTIONS_CLEAN_SQL,
    "schema_evolving_append": storage.SCHEMA_EVOLVING_APPEND_SQL,
    "transactions_incremental_load": silver.TRANSACTIONS_CLEAN_SQL,
    "transactions_stream_ingest": silver.TRANSACTIONS_CLEAN_SQL,
    "transactions_stream_dedup": streams.FIRST_LANDED_COPY_SQL,
}


# Among copies landed at the same instant, any one may be kept; the odd tables hold
# such ties with different contents, so there only the chosen instants must match.
AMBIGUOUS_ON_ODD = {"transactions_stream_dedup"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    if scale == "odd" and name in AMBIGUOUS_ON_ODD:
        pytest.skip("ties allow several answers; see test_first_copies_on_odd_rows")
    landing_dir = data_dir(scale)
    df = getattr(jobs, name)(spark, landing_dir)
    assert spark_schema(df) == duck_schema(landing_dir, CASES[name])
    got = spark_rows(df)
    want = duck_rows(landing_dir, CASES[name])
    assert_same_rows(got, want)


def test_first_copies_on_odd_rows(spark):
    landing_dir = data_dir("odd")
    got = spark_rows(jobs.transactions_stream_dedup(spark, landing_dir))
    want = duck_rows(landing_dir, streams.FIRST_LANDED_COPY_SQL)
    assert sorted((r[0], r[9]) for r in got) == sorted((r[0], r[9]) for r in want)
    clean = {tuple(r) for r in duck_rows(landing_dir, silver.TRANSACTIONS_CLEAN_SQL)}
    assert all(tuple(r) in clean for r in got)
