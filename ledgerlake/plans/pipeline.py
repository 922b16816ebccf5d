"""The whole load: landed extracts -> raw tables -> clean tables -> views.

``refresh`` is idempotent: every table is overwritten from its inputs,
so a rerun, or a run restarted after a failure part way, ends in the same
tables. Quality counts are computed from the same rows the clean tables
are built from, before any rule drops a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import iso_date
from ledgerlake.operators.quality import rule_counts
from ledgerlake.plans import bronze, silver
from ledgerlake.plans.silver import CLEAN_TABLES_SQL, ISO_DATE_SQL, with_clean_tables
from ledgerlake.sinks.tables import create_views, show_views, store_table
from ledgerlake.sources.files import with_stored_position
from ledgerlake.workspace import Workspace

# Report view name -> clean table it exposes.
REPORT_VIEWS = {
    "accounts": "accounts_clean",
    "branch": "branch_clean",
    "credit": "credit_clean",
    "customers": "customers_clean",
    "loans": "loans_clean",
    "transactions": "transactions_clean",
}

# Bronze kind -> (landed extract name, recipe building its clean table).
LOAD_ORDER = {
    "accounts": ("accounts_raw", silver.accounts_recipe),
    "branches": ("branches_raw", silver.branches_recipe),
    "customers": ("customers_raw", silver.customers_recipe),
    "transactions": ("transactions_raw", silver.transactions_recipe),
    "loans": ("loans_raw", silver.loans_recipe),
    "credit": ("credits_raw", silver.credit_recipe),
}


def recipes(raw: dict[str, DataFrame]) -> list[silver.Recipe]:
    """The six clean-table recipes over raw frames keyed by bronze kind."""
    return [build(raw[kind]) for kind, (_, build) in LOAD_ORDER.items()]


def quality_report(recipes_: list[silver.Recipe]) -> DataFrame:
    """``(table_name, rule, action, passed, failed)`` for every rule of every recipe."""
    parts = [rule_counts(r.checked(), r.rules, r.table) for r in recipes_]
    return reduce(DataFrame.unionByName, parts)


def report_views(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Create or replace the report views and list them with their tables."""
    create_views(spark, {v: ws.qualified(t) for v, t in REPORT_VIEWS.items()}, ws.database)
    listed = show_views(spark, ws.database, list(REPORT_VIEWS))
    mapping = spark.createDataFrame(
        list(REPORT_VIEWS.items()), "view_name string, source_table string"
    )
    return listed.join(mapping, "view_name")


def refresh(spark: SparkSession, ws: Workspace, extract_paths: dict[str, list[str]]) -> DataFrame:
    """Load every landed extract, build every clean table, count rules, create views.

    ``extract_paths`` maps each bronze kind (accounts, branches,
    customers, transactions, loans, credit) to its landed files. Clean tables
    follow the landed files' row order, which stored tables don't keep. Returns
    the row count of each stored clean table, read back from storage.
    """
    raw = {}
    for kind, paths in extract_paths.items():
        bronze.load_bronze(spark, ws, kind, paths)
        raw[kind] = with_stored_position(bronze.read_extract(spark, paths, bronze.BRONZE_TABLES[kind].sanitize_names))
    built = recipes(raw)
    counts = []
    for recipe in built:
        stored = store_table(
            recipe.clean(), ws, recipe.table, recipe.comment, recipe.properties, recipe.partition_by
        )
        counts.append((recipe.table, stored))
    store_table(
        quality_report(built),
        ws,
        "quality_counts",
        "Passed and failed rows per data-quality rule of the clean tables",
        {"quality": "silver"},
    )
    report_views(spark, ws)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t, df in counts
    ]
    return reduce(DataFrame.unionByName, parts)


def date_text_report(texts: DataFrame) -> DataFrame:
    """Each distinct non-NULL date text (column ``text``) with its date and validity."""
    distinct = texts.filter(F.col("text").isNotNull()).distinct()
    return distinct.select("text", iso_date("text").alias("as_date")).withColumn(
        "valid", F.col("as_date").isNotNull()
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

_QUALITY_RULES = [
    ("accounts_clean", "valid account_id", "drop", "accounts_checked", "account_id IS NOT NULL"),
    ("accounts_clean", "valid customer_id", "drop", "accounts_checked", "customer_id IS NOT NULL"),
    ("branch_clean", "valid branch_id", "drop", "branches_raw", "BranchId IS NOT NULL"),
    ("customers_clean", "valid customer_id", "drop", "customers_checked", "customer_id IS NOT NULL"),
    ("customers_clean", "valid_phone", "record", "customers_checked", "length(customer_phone) = 10"),
    ("transactions_clean", "valid transaction_id", "drop", "transactions_raw", "Transaction_Id IS NOT NULL"),
    ("transactions_clean", "valid account_id", "drop", "transactions_raw", "AccountId IS NOT NULL"),
    ("loans_clean", "valid loan_id", "drop", "loans_raw", "Loan_ID IS NOT NULL"),
    ("loans_clean", "valid customer_id", "drop", "loans_raw", "coalesce(Customer_Id, 0) IS NOT NULL"),
    ("credit_clean", "valid customer_id", "drop", "credits_raw", "Customer_Id IS NOT NULL"),
]

SILVER_QUALITY_REPORT_SQL = (
    """
WITH accounts_checked AS (
  SELECT AccountId AS account_id, CustomerId AS customer_id FROM (
    SELECT *, row_number() OVER (PARTITION BY AccountId ORDER BY pos) AS rk
    FROM (SELECT *, row_number() OVER () AS pos FROM accounts_raw)) WHERE rk = 1),
customers_checked AS (
  SELECT Customer_Id AS customer_id, coalesce(Customer_Phone, 'missing data') AS customer_phone FROM (
    SELECT *, row_number() OVER (PARTITION BY Customer_Id ORDER BY pos) AS rk
    FROM (SELECT *, row_number() OVER () AS pos FROM customers_raw)) WHERE rk = 1)
"""
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{r}' AS rule, '{a}' AS action, "
        f"CAST(count_if(coalesce({p}, false)) AS BIGINT) AS passed, "
        f"CAST(count_if(NOT coalesce({p}, false)) AS BIGINT) AS failed FROM {src}"
        for t, r, a, src, p in _QUALITY_RULES
    )
)

REPORT_VIEWS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{v}', '{t}')" for v, t in REPORT_VIEWS.items()
) + ") AS v(view_name, source_table)"

BANKING_REFRESH_SQL = with_clean_tables(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in CLEAN_TABLES_SQL
    ),
    *CLEAN_TABLES_SQL,
)

SANITIZE_COLUMN_NAMES_SQL = """
SELECT table_name, CAST(ordinal_position AS INT) AS position, column_name AS original,
       replace(column_name, ' ', '_') AS sanitized, lower(replace(column_name, ' ', '_')) AS lowered,
       count(*) OVER (PARTITION BY table_name, lower(replace(column_name, ' ', '_'))) > 1 AS collides
FROM information_schema.columns
WHERE table_name IN ('accounts_raw', 'branches_raw', 'customers_raw', 'transactions_raw',
                     'loans_raw', 'credits_raw')
"""

PLACEHOLDER_TO_NULL_SQL = """
SELECT AccountId, CustomerId, nullif(AccountType, '?') AS AccountType, Branch_Id,
       nullif(Account_Created, '?') AS Account_Created, Last_KYC_Updated, Balance,
       nullif(Account_Status, '?') AS Account_Status
FROM accounts_raw
"""

NORMALIZE_DATES_SQL = f"""
SELECT text, {ISO_DATE_SQL.format(x="text")} AS as_date, ({ISO_DATE_SQL.format(x="text")}) IS NOT NULL AS valid
FROM (SELECT DISTINCT text FROM (SELECT Account_Created AS text FROM accounts_raw
                                 UNION ALL SELECT Loan_Sanctioned_Date FROM loans_raw)
      WHERE text IS NOT NULL)
"""

TYPE_AWARE_FILL_SQL = """
SELECT coalesce(Loan_ID, 'missing data') AS Loan_ID, coalesce(Customer_Id, 0) AS Customer_Id,
       coalesce(Loan_Status, 'missing data') AS Loan_Status,
       coalesce(Current_Loan_Amount, 0) AS Current_Loan_Amount, coalesce(Term, 'missing data') AS Term,
       coalesce(Annual_Income, 0) AS Annual_Income,
       coalesce(Years_in_current_job, 'missing data') AS Years_in_current_job,
       coalesce(Home_Ownership, 'missing data') AS Home_Ownership,
       coalesce(Purpose, 'missing data') AS Purpose, coalesce(Monthly_Debt, 0) AS Monthly_Debt,
       coalesce(Years_of_Credit_History, 0) AS Years_of_Credit_History,
       coalesce(Months_since_last_delinquent, 0) AS Months_since_last_delinquent,
       coalesce(Number_of_Open_Accounts, 0) AS Number_of_Open_Accounts,
       coalesce(Current_Credit_Balance, 0) AS Current_Credit_Balance,
       coalesce(Loan_Sanctioned_Date, 'missing data') AS Loan_Sanctioned_Date
FROM loans_raw
"""
