"""Silver recipes: one raw banking table in, one clean table out.

Each recipe is a chain of generic operators (``DataFrame.transform``)
followed by named quality rules. A :class:`Recipe` keeps the rows *just
before* any rule drops one, so the same plan feeds both the clean table
and the rule counts.

``repair=True`` opts into what the cleaning evidently intends where the
plain recipe falls short: one spelling of 'Other', missing purposes as
'Other', no loans pooled under customer 0, and a missing score as 300.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import normalize_date_column
from ledgerlake.operators.cleaning import (
    fill_numerics,
    fill_strings,
    first_row_per_key,
    placeholder_to_null,
    recode_values,
    relabel_on_sentinel,
    repaired_score,
)
from ledgerlake.operators.columns import lowercase_column_names, rename_keys, sanitize_column_names
from ledgerlake.operators.quality import RECORD, Rule, expect_or_drop, not_null
from ledgerlake.sources.files import drop_position

MISSING_TEXT = "missing data"
# Loan amount the extracts use for "amount not known", and the purpose such loans get.
SENTINEL_AMOUNT = 99999999
SENTINEL_PURPOSE = "Buisness funding"


@dataclass
class Recipe:
    """A cleaned table before its rules are applied, plus its metadata."""

    table: str
    prepared: DataFrame
    rules: list[Rule]
    comment: str
    partition_by: list[str] = field(default_factory=list)
    properties: dict[str, str] = field(default_factory=lambda: {"quality": "silver"})

    def clean(self) -> DataFrame:
        """The clean rows: every ``drop`` rule passed, helper columns removed."""
        return drop_position(expect_or_drop(self.prepared, self.rules))

    def checked(self) -> DataFrame:
        """The rows the rules are counted on (nothing dropped yet)."""
        return drop_position(self.prepared)

    def passed(self) -> DataFrame:
        """The rows passing every ``drop`` rule, stored position kept."""
        return expect_or_drop(self.prepared, self.rules)


def accounts_recipe(raw: DataFrame, dedup: bool = True) -> Recipe:
    """One row per account: the first raw row of each account_id in stored order.

    ``dedup=False`` keeps every raw row, for callers that choose the
    surviving version themselves.
    """
    df = (
        raw.transform(lowercase_column_names)
        .transform(placeholder_to_null)
        .transform(rename_keys, {"customerid": "customer_id", "accountid": "account_id"})
    )
    if dedup:
        df = df.transform(first_row_per_key, ["account_id"])
    df = (
        df.transform(fill_strings, MISSING_TEXT)
        .transform(normalize_date_column, "last_kyc_updated")
        .transform(normalize_date_column, "account_created")
    )
    return Recipe(
        "accounts_clean",
        df,
        [not_null("account_id"), not_null("customer_id")],
        "Clean accounts: one row per account, typed dates, required ids",
    )


def branches_recipe(raw: DataFrame) -> Recipe:
    df = (
        raw.transform(lowercase_column_names)
        .transform(fill_strings, MISSING_TEXT)
        .transform(rename_keys, {"branchid": "branch_id"})
    )
    return Recipe(
        "branch_clean",
        df,
        [not_null("branch_id")],
        "Clean branches, ingested from the raw extract",
        partition_by=["bank_city"],
    )


def customers_recipe(raw: DataFrame) -> Recipe:
    """One row per customer; phones that are not 10 characters are only recorded."""
    df = (
        raw.transform(lowercase_column_names)
        .transform(first_row_per_key, ["customer_id"])
        .transform(fill_strings, MISSING_TEXT)
        .transform(normalize_date_column, "dob")
    )
    return Recipe(
        "customers_clean",
        df,
        [
            not_null("customer_id"),
            Rule("valid_phone", "length(CAST(customer_phone AS STRING)) = 10", RECORD),
        ],
        "Clean customers: one row per customer",
    )


def transactions_recipe(raw: DataFrame) -> Recipe:
    """Every raw row is kept (no dedup); year and month come from the raw timestamp."""
    df = (
        raw.transform(lowercase_column_names)
        .transform(rename_keys, {"accountid": "account_id"})
        .withColumns(
            {
                "year": F.year("transaction_date").cast("int"),
                "month": F.month("transaction_date").cast("int"),
            }
        )
        .transform(fill_strings, MISSING_TEXT)
        .transform(normalize_date_column, "transaction_date")
    )
    return Recipe(
        "transactions_clean",
        df,
        [not_null("transaction_id"), not_null("account_id")],
        "Clean transactions, partitioned by year and month",
        partition_by=["year", "month"],
    )


def loans_recipe(raw: DataFrame, repair: bool = False) -> Recipe:
    """Sentinel amounts are relabelled, numbers zero-filled, dates typed.

    Without repair a loan without a customer is filed under customer 0;
    with repair it is dropped, and 'other' or a missing purpose become
    'Other'.
    """
    df = (
        raw.transform(sanitize_column_names)
        .transform(lowercase_column_names)
        .transform(
            relabel_on_sentinel, "current_loan_amount", SENTINEL_AMOUNT, "purpose", SENTINEL_PURPOSE
        )
    )
    if repair:
        df = df.transform(recode_values, "purpose", {"other": "Other"}).withColumn(
            "purpose", F.coalesce(F.col("purpose"), F.lit("Other"))
        )
    df = df.transform(fill_numerics, 0, ("customer_id",) if repair else ()).transform(
        normalize_date_column, "loan_sanctioned_date"
    )
    return Recipe(
        "loans_clean",
        df,
        [not_null("loan_id"), not_null("customer_id")],
        "Clean loans: sentinel amounts flagged, numbers filled, dates typed",
    )


def credit_recipe(raw: DataFrame, repair: bool = False) -> Recipe:
    """Scores scaled by ten are divided back; 0 (and with repair NULL) means 300."""
    df = (
        raw.transform(sanitize_column_names)
        .transform(lowercase_column_names)
        .transform(fill_strings, "0", ("customer_id",) if repair else ())
    )
    score = repaired_score(F.col("credit_score"))
    if repair:
        score = F.coalesce(score, F.lit(300.0))
    df = df.withColumn("credit_score", score)
    return Recipe(
        "credit_clean",
        df,
        [not_null("customer_id")],
        "Clean credit scores with scaled and zero scores repaired",
    )


def silver_accounts(raw: DataFrame) -> DataFrame:
    return accounts_recipe(raw).clean()


def silver_branches(raw: DataFrame) -> DataFrame:
    return branches_recipe(raw).clean()


def silver_customers(raw: DataFrame) -> DataFrame:
    return customers_recipe(raw).clean()


def silver_transactions(raw: DataFrame) -> DataFrame:
    return transactions_recipe(raw).clean()


def silver_loans(raw: DataFrame, repair: bool = False) -> DataFrame:
    return loans_recipe(raw, repair).clean()


def silver_credit(raw: DataFrame, repair: bool = False) -> DataFrame:
    return credit_recipe(raw, repair).clean()


# Reference SQL ---------------------------------------------------------------
#
# The same clean tables written as plain SQL over the raw tables (DuckDB
# dialect), used by the tests as an independent statement of each recipe.
# ``row_number() OVER ()`` numbers rows in stored order.

MISSING = "'missing data'"
ISO_DATE_SQL = (
    "CASE WHEN regexp_full_match(trim({x}), "
    "'(\\d{{4}}-\\d{{2}}-\\d{{2}})([ T]\\d{{1,2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?(Z|[+-]\\d{{2}}:?\\d{{2}})?)?') "
    "AND NOT starts_with(trim({x}), '0000') "
    "THEN CAST(try_strptime(substr(trim({x}), 1, 10), '%Y-%m-%d') AS DATE) END"
)

ACCOUNTS_CLEAN_SQL = f"""
SELECT account_id, customer_id, accounttype, branch_id, account_created,
       last_kyc_updated, balance, account_status
FROM (
  SELECT AccountId AS account_id, CustomerId AS customer_id,
         coalesce(nullif(AccountType, '?'), {MISSING}) AS accounttype,
         Branch_Id AS branch_id,
         {ISO_DATE_SQL.format(x="nullif(Account_Created, '?')")} AS account_created,
         CAST(Last_KYC_Updated AS DATE) AS last_kyc_updated,
         Balance AS balance,
         coalesce(nullif(Account_Status, '?'), {MISSING}) AS account_status,
         row_number() OVER (PARTITION BY AccountId ORDER BY pos) AS rk
  FROM (SELECT *, row_number() OVER () AS pos FROM accounts_raw)
)
WHERE rk = 1 AND account_id IS NOT NULL AND customer_id IS NOT NULL
"""

BRANCH_CLEAN_SQL = f"""
SELECT BranchId AS branch_id, coalesce(Bank_City, {MISSING}) AS bank_city,
       coalesce(Branch_Name, {MISSING}) AS branch_name,
       coalesce(Branch_State, {MISSING}) AS branch_state, Opened_On AS opened_on
FROM branches_raw WHERE BranchId IS NOT NULL
"""

CUSTOMERS_CLEAN_SQL = f"""
SELECT customer_id, customer_name, customer_phone, email, dob, address, city
FROM (
  SELECT Customer_Id AS customer_id,
         coalesce(Customer_Name, {MISSING}) AS customer_name,
         coalesce(Customer_Phone, {MISSING}) AS customer_phone,
         coalesce(Email, {MISSING}) AS email, DOB AS dob,
         coalesce(Address, {MISSING}) AS address, coalesce(City, {MISSING}) AS city,
         row_number() OVER (PARTITION BY Customer_Id ORDER BY pos) AS rk
  FROM (SELECT *, row_number() OVER () AS pos FROM customers_raw)
)
WHERE rk = 1 AND customer_id IS NOT NULL
"""

TRANSACTIONS_CLEAN_SQL = f"""
SELECT Transaction_Id AS transaction_id, AccountId AS account_id,
       CAST(Transaction_Date AS DATE) AS transaction_date, Amount AS amount,
       coalesce(Transaction_Type, {MISSING}) AS transaction_type,
       coalesce(Channel, {MISSING}) AS channel,
       Counterparty_AccountId AS counterparty_accountid,
       coalesce(Description, {MISSING}) AS description,
       coalesce(Status, {MISSING}) AS status, Ingested_At AS ingested_at,
       CAST(year(Transaction_Date) AS INT) AS year, CAST(month(Transaction_Date) AS INT) AS month
FROM transactions_raw WHERE Transaction_Id IS NOT NULL AND AccountId IS NOT NULL
"""

_LOANS_SQL = """
SELECT Loan_ID AS loan_id, {customer} AS customer_id, Loan_Status AS loan_status,
       coalesce(Current_Loan_Amount, 0) AS current_loan_amount, Term AS term,
       coalesce(Annual_Income, 0) AS annual_income,
       Years_in_current_job AS years_in_current_job, Home_Ownership AS home_ownership,
       CASE WHEN Current_Loan_Amount = 99999999 THEN 'Buisness funding' {other} ELSE Purpose END AS purpose,
       coalesce(Monthly_Debt, 0) AS monthly_debt,
       coalesce(Years_of_Credit_History, 0) AS years_of_credit_history,
       coalesce(Months_since_last_delinquent, 0) AS months_since_last_delinquent,
       coalesce(Number_of_Open_Accounts, 0) AS number_of_open_accounts,
       coalesce(Current_Credit_Balance, 0) AS current_credit_balance,
       {date} AS loan_sanctioned_date
FROM loans_raw WHERE Loan_ID IS NOT NULL {where}
"""

LOANS_CLEAN_SQL = _LOANS_SQL.format(
    customer="coalesce(Customer_Id, 0)",
    other="",
    date=ISO_DATE_SQL.format(x="Loan_Sanctioned_Date"),
    where="",
)

LOANS_CLEAN_REPAIRED_SQL = _LOANS_SQL.format(
    customer="Customer_Id",
    other="WHEN Purpose = 'other' OR Purpose IS NULL THEN 'Other'",
    date=ISO_DATE_SQL.format(x="Loan_Sanctioned_Date"),
    where="AND Customer_Id IS NOT NULL",
)

_CREDIT_SQL = """
SELECT Customer_Id AS customer_id,
       CASE WHEN Credit_Score > 850 THEN CAST(Credit_Score AS DOUBLE) / 10
            WHEN Credit_Score = 0 THEN 300.0
            {null_score}
            ELSE CAST(Credit_Score AS DOUBLE) END AS credit_score,
       Score_Date AS score_date, coalesce(Bureau, '0') AS bureau
FROM credits_raw WHERE Customer_Id IS NOT NULL
"""

CREDIT_CLEAN_SQL = _CREDIT_SQL.format(null_score="")
CREDIT_CLEAN_REPAIRED_SQL = _CREDIT_SQL.format(null_score="WHEN Credit_Score IS NULL THEN 300.0")

CLEAN_TABLES_SQL = {
    "accounts_clean": ACCOUNTS_CLEAN_SQL,
    "branch_clean": BRANCH_CLEAN_SQL,
    "customers_clean": CUSTOMERS_CLEAN_SQL,
    "transactions_clean": TRANSACTIONS_CLEAN_SQL,
    "loans_clean": LOANS_CLEAN_SQL,
    "credit_clean": CREDIT_CLEAN_SQL,
}


def with_clean_tables(query: str, *tables: str, repaired: bool = False) -> str:
    """Prefix ``query`` with the clean tables it reads, as common table expressions."""
    defs = dict(CLEAN_TABLES_SQL)
    if repaired:
        defs["loans_clean"] = LOANS_CLEAN_REPAIRED_SQL
        defs["credit_clean"] = CREDIT_CLEAN_REPAIRED_SQL
    ctes = ",\n".join(f"{t} AS ({defs[t]})" for t in tables)
    body = query.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"

# Clean transactions reduced to the latest landed version per id (greatest
# Ingested_At, then stored order), keeping the raw timestamp as txn_ts.
CURRENT_TRANSACTIONS_SQL = f"""
SELECT transaction_id, account_id, transaction_date, amount, transaction_type, channel,
       counterparty_accountid, description, status, ingested_at, year, month, txn_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC NULLS LAST, pos) AS rk
  FROM (
    SELECT Transaction_Id AS transaction_id, AccountId AS account_id,
           CAST(Transaction_Date AS DATE) AS transaction_date, Amount AS amount,
           coalesce(Transaction_Type, {MISSING}) AS transaction_type,
           coalesce(Channel, {MISSING}) AS channel,
           Counterparty_AccountId AS counterparty_accountid,
           coalesce(Description, {MISSING}) AS description,
           coalesce(Status, {MISSING}) AS status, Ingested_At AS ingested_at,
           CAST(year(Transaction_Date) AS INT) AS year, CAST(month(Transaction_Date) AS INT) AS month,
           Transaction_Date AS txn_ts, pos
    FROM (SELECT *, row_number() OVER () AS pos FROM transactions_raw)
    WHERE Transaction_Id IS NOT NULL AND AccountId IS NOT NULL))
WHERE rk = 1
"""
