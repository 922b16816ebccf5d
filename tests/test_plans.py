"""Physical plans: no Cartesian products, no Python outside the few operators
that need it, filters pushed into the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerlake import jobs
from tests.conftest import data_dir

PLANNED = [
    "silver_loans_repaired",
    "account_types_by_branch",
    "multi_loan_customers",
    "monthly_loan_trend",
    "branch_tiers",
    "below_average_credit",
    "silver_quality_report",
    "kyc_overdue",
    "monthly_new_accounts",
    "customer_profile",
    "contact_quality_report",
    "branch_loan_exposure",
    "debt_to_income",
    "loan_audit_sample",
    "credit_score_bands",
    "credit_score_changes",
    "late_arrival_report",
    "branch_monthly_volume",
    "approx_active_accounts",
    "dormant_accounts",
    "duplicate_transaction_report",
    "running_balance",
    "top_accounts_per_branch",
    "large_transaction_alerts",
    "transfer_flows_between_branches",
    "transaction_amount_quantiles",
    "heavy_hitter_accounts",
    "orphan_references",
    "transaction_anomaly_scores",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_cartesian_product_or_python(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_key_rules_reach_the_scan(spark):
    plan = plan_text(jobs.branch_tiers(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(Transaction_Id), IsNotNull(AccountId)]" in plan
    assert "ReadSchema: struct<Transaction_Id:bigint,AccountId:bigint" in plan
    assert "WindowGroupLimit" in plan
