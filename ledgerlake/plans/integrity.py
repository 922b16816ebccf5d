"""Referential checks between the clean tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.silver import with_clean_tables


# Each check: name, referring table and column, referenced table and column.
CHECKS = [
    ("transaction_account", "transactions", "account_id", "accounts", "account_id"),
    ("account_customer", "accounts", "customer_id", "customers", "customer_id"),
    ("account_branch", "accounts", "branch_id", "branches", "branch_id"),
    ("loan_customer", "loans", "customer_id", "customers", "customer_id"),
    ("credit_customer", "credit", "customer_id", "customers", "customer_id"),
]


def _labelled(tables: dict[str, DataFrame], side: int) -> DataFrame:
    """``(check, value)`` rows for one side of every check; each table is read once,
    emitting one row per check that uses it (``stack``)."""
    parts = []
    for table, df in tables.items():
        uses = [(c[0], c[side + 1]) for c in CHECKS if c[side] == table]
        if not uses:
            continue
        pairs = ", ".join(f"'{check}', `{col}`" for check, col in uses)
        parts.append(df.selectExpr(f"stack({len(uses)}, {pairs}) AS (check, value)"))
    return reduce(DataFrame.unionByName, parts)


def orphan_references(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    loans: DataFrame,
    credit: DataFrame,
) -> DataFrame:
    """``(check, rows, distinct_keys)`` for references that point to no row.

    All references are counted per (check, value) in one partial
    aggregate (a hot account is one row per task), then anti-joined once
    with all referenced keys labelled the same way. NULL references never
    match, so they count as orphans, and as one distinct key. Checks
    without orphans report zeros.
    """
    tables = {
        "transactions": transactions,
        "accounts": accounts,
        "customers": customers,
        "branches": branches,
        "loans": loans,
        "credit": credit,
    }
    refs = _labelled(tables, 1).groupBy("check", "value").agg(F.count(F.lit(1)).alias("n"))
    keys = _labelled(tables, 3).distinct()
    missing = refs.join(
        keys, (refs["check"] == keys["check"]) & (refs["value"] == keys["value"]), "left_anti"
    )
    found = missing.groupBy("check").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_keys")
    )
    names = transactions.sparkSession.createDataFrame([(c[0],) for c in CHECKS], "check string")
    return names.join(found, "check", "left").select(
        "check",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

_ORPHANS = """
SELECT '{check}' AS "check", CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_keys
FROM (SELECT {ref} AS ref, count(*) AS n FROM {referring} GROUP BY 1) r
WHERE NOT EXISTS (SELECT 1 FROM {referenced} k WHERE k.{key} = r.ref)
"""

ORPHAN_REFERENCES_SQL = with_clean_tables(
    "\nUNION ALL\n".join(
        _ORPHANS.format(check=c, ref=r, referring=a, referenced=b, key=k)
        for c, a, r, b, k in [
            ("transaction_account", "transactions_clean", "account_id", "accounts_clean", "account_id"),
            ("account_customer", "accounts_clean", "customer_id", "customers_clean", "customer_id"),
            ("account_branch", "accounts_clean", "branch_id", "branch_clean", "branch_id"),
            ("loan_customer", "loans_clean", "customer_id", "customers_clean", "customer_id"),
            ("credit_customer", "credit_clean", "customer_id", "customers_clean", "customer_id"),
        ]
    ),
    "transactions_clean",
    "accounts_clean",
    "customers_clean",
    "branch_clean",
    "loans_clean",
    "credit_clean",
)
