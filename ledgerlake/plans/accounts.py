"""Account reports over the clean accounts."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.operators.cleaning import first_row_per_key
from ledgerlake.plans.silver import ISO_DATE_SQL, MISSING_TEXT, accounts_recipe, with_clean_tables
from ledgerlake.sources.files import drop_position


def kyc_overdue(accounts: DataFrame, as_of: dt.date = dt.date(2025, 1, 1), years: int = 2) -> DataFrame:
    """Active accounts whose last KYC review is missing or older than ``years``."""
    as_of_col = F.lit(as_of)
    cutoff = F.add_months(as_of_col, -12 * years)
    active = F.lower(F.trim(F.col("account_status"))) == "active"
    stale = F.col("last_kyc_updated").isNull() | (F.col("last_kyc_updated") < cutoff)
    return accounts.filter(active & stale).select(
        "account_id",
        "customer_id",
        "branch_id",
        "last_kyc_updated",
        F.datediff(as_of_col, F.col("last_kyc_updated")).alias("days_since_kyc"),
    )


def monthly_new_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts opened per branch and month, with a running total per branch.

    The running total runs over the monthly counts, so a branch's window
    holds one row per month, however many accounts it has.
    """
    monthly = (
        accounts.filter(F.col("account_created").isNotNull())
        .groupBy(
            "branch_id",
            F.year("account_created").cast("int").alias("year"),
            F.month("account_created").cast("int").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("opened"))
    )
    w = (
        Window.partitionBy("branch_id")
        .orderBy("year", "month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly.withColumn("cumulative", F.sum("opened").over(w))


def accounts_per_customer(accounts: DataFrame) -> DataFrame:
    """How many customers hold 1, 2, ... accounts, and how many of them hold a business account."""
    per_customer = accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.max(F.lower(F.trim(F.col("accounttype"))) == "business").alias("business"),
    )
    return per_customer.groupBy("accounts").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("business")).alias("business_holders"),
    )


KYC_TIME = "kyc_updated_at"


def accounts_current_state(raw: DataFrame) -> DataFrame:
    """Clean accounts where a re-sent row with a later KYC time replaces older ones.

    Rows are cleaned as the clean accounts (ids required) but not
    deduplicated; the winner per account is then the latest raw
    ``Last_KYC_Updated`` timestamp (NULL oldest), then the first in stored
    order. The timestamp stays as ``kyc_updated_at``, so that later merges
    can tell two reviews of one day apart.
    """
    recipe = accounts_recipe(raw.withColumn("_kyc_ts", F.col("Last_KYC_Updated")), dedup=False)
    latest = first_row_per_key(recipe.passed(), ["account_id"], [F.col("_kyc_ts").desc_nulls_last()])
    return drop_position(latest).withColumnRenamed("_kyc_ts", KYC_TIME)


def _nfc_udf():
    """Unicode NFC as a Pandas UDF, self-contained so it ships to Python workers by value."""

    @F.pandas_udf(StringType())
    def nfc(text: pd.Series) -> pd.Series:
        import unicodedata

        return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))

    return nfc


def canonical_city(city) -> "F.Column":
    """Trimmed, inner spaces single, NFC-normalised, lower case; 'missing data' kept."""
    squeezed = F.lower(_nfc_udf()(F.regexp_replace(F.trim(city), r"\s+", " ")))
    return F.when(city == MISSING_TEXT, city).otherwise(squeezed)


def branch_city_normalization(branches: DataFrame) -> DataFrame:
    """One row per canonical city with its spellings and branches."""
    return branches.groupBy(canonical_city(F.col("bank_city")).alias("canonical")).agg(
        F.count_distinct("bank_city").alias("spellings"),
        F.count_distinct("branch_id").alias("branches"),
    )


VALID_FROM = "valid_from"


def account_versions(raw: DataFrame) -> DataFrame:
    """Clean accounts as one row per account and KYC time (``valid_from``), the first of it in stored order."""
    recipe = accounts_recipe(raw.withColumn(VALID_FROM, F.col("Last_KYC_Updated")), dedup=False)
    versions = first_row_per_key(recipe.passed(), ["account_id", VALID_FROM])
    return drop_position(versions).drop("last_kyc_updated")


def accounts_history(versions: DataFrame) -> DataFrame:
    """When each version of each account was valid.

    A version holds from its KYC time (NULL: since ever) until the next one's; the
    newest has no end. A version that repeats the one before it is no change and
    merges into it.
    """
    # An account is reviewed now and then, so one task can order its versions.
    in_order = Window.partitionBy("account_id").orderBy(F.col(VALID_FROM).asc_nulls_first())
    content = F.struct(*(c for c in versions.columns if c != VALID_FROM))
    repeats = F.lag(content).over(in_order).eqNullSafe(content)
    changes = versions.withColumn("_repeats", repeats).filter(~F.col("_repeats")).drop("_repeats")
    following = F.lead(F.struct(VALID_FROM)).over(in_order)
    return changes.withColumn("_next", following).select(
        *changes.columns, F.col(f"_next.{VALID_FROM}").alias("valid_to"), F.col("_next").isNull().alias("is_current")
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

KYC_OVERDUE_SQL = with_clean_tables(
    """
SELECT account_id, customer_id, branch_id, last_kyc_updated,
       CAST(date_diff('day', last_kyc_updated, DATE '2025-01-01') AS INT) AS days_since_kyc
FROM accounts_clean
WHERE lower(trim(account_status)) = 'active'
  AND (last_kyc_updated IS NULL OR last_kyc_updated < DATE '2023-01-01')
""",
    "accounts_clean",
)

MONTHLY_NEW_ACCOUNTS_SQL = with_clean_tables(
    """
SELECT branch_id, year, month, opened,
       CAST(sum(opened) OVER (PARTITION BY branch_id ORDER BY year, month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM (SELECT branch_id, CAST(year(account_created) AS INT) AS year,
             CAST(month(account_created) AS INT) AS month, count(*) AS opened
      FROM accounts_clean WHERE account_created IS NOT NULL GROUP BY ALL)
""",
    "accounts_clean",
)

ACCOUNTS_PER_CUSTOMER_SQL = with_clean_tables(
    """
SELECT accounts, count(*) AS customers, CAST(count_if(business) AS BIGINT) AS business_holders
FROM (SELECT customer_id, count(*) AS accounts,
             bool_or(lower(trim(accounttype)) = 'business') AS business
      FROM accounts_clean GROUP BY customer_id)
GROUP BY accounts
""",
    "accounts_clean",
)

ACCOUNTS_UPSERT_SQL = f"""
SELECT account_id, customer_id, accounttype, branch_id, account_created, last_kyc_updated,
       balance, account_status
FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY kyc_ts DESC NULLS LAST, pos) AS rk
  FROM (
    SELECT AccountId AS account_id, CustomerId AS customer_id,
           coalesce(nullif(AccountType, '?'), 'missing data') AS accounttype,
           Branch_Id AS branch_id,
           {ISO_DATE_SQL.format(x="nullif(Account_Created, '?')")} AS account_created,
           CAST(Last_KYC_Updated AS DATE) AS last_kyc_updated, Last_KYC_Updated AS kyc_ts,
           Balance AS balance, coalesce(nullif(Account_Status, '?'), 'missing data') AS account_status,
           pos
    FROM (SELECT *, row_number() OVER () AS pos FROM accounts_raw)
    WHERE AccountId IS NOT NULL AND CustomerId IS NOT NULL))
WHERE rk = 1
"""

ACCOUNTS_HISTORY_SQL = f"""
WITH versions AS (
  SELECT * EXCLUDE (pos, rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, valid_from ORDER BY pos) AS rk
    FROM (
      SELECT AccountId AS account_id, CustomerId AS customer_id,
             coalesce(nullif(AccountType, '?'), 'missing data') AS accounttype, Branch_Id AS branch_id,
             {ISO_DATE_SQL.format(x="nullif(Account_Created, '?')")} AS account_created, Balance AS balance,
             coalesce(nullif(Account_Status, '?'), 'missing data') AS account_status,
             Last_KYC_Updated AS valid_from, pos
      FROM (SELECT *, row_number() OVER () AS pos FROM accounts_raw)
      WHERE AccountId IS NOT NULL AND CustomerId IS NOT NULL))
  WHERE rk = 1),
changes AS (
  SELECT * EXCLUDE (before) FROM (
    SELECT *, lag((customer_id, accounttype, branch_id, account_created, balance, account_status)) OVER w AS before
    FROM versions WINDOW w AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST))
  WHERE before IS DISTINCT FROM (customer_id, accounttype, branch_id, account_created, balance, account_status))
SELECT *, lead(valid_from) OVER w AS valid_to, lead(true) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
"""

BRANCH_CITY_NORMALIZATION_SQL = with_clean_tables(
    """
SELECT canonical, count(DISTINCT bank_city) AS spellings, count(DISTINCT branch_id) AS branches
FROM (SELECT bank_city, branch_id,
             CASE WHEN bank_city = 'missing data' THEN bank_city
                  ELSE lower(nfc_normalize(regexp_replace(trim(bank_city), '\\s+', ' ', 'g'))) END AS canonical
      FROM branch_clean)
GROUP BY canonical
""",
    "branch_clean",
)
