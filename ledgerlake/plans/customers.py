"""Customer reports: ages, contact quality, profiles and identity clusters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import whole_years_between
from ledgerlake.operators.graph import connected_components
from ledgerlake.plans.credit import LATEST_CREDIT_SQL, latest_credit_score
from ledgerlake.plans.silver import MISSING_TEXT, with_clean_tables

# Age bands by lower bound in whole years, highest first.
AGE_BANDS = [("60_plus", 60), ("40_59", 40), ("25_39", 25), ("under_25", 0)]

# A usable e-mail: one '@' with text before it and a '.' somewhere after it, no spaces.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]*\.[^@\s]*$"


def age_band(dob: Column, as_of: dt.date) -> Column:
    age = whole_years_between(dob, F.lit(as_of))
    expr = F.when(dob.isNull() | (age < 0), F.lit("unknown"))
    for name, low in AGE_BANDS:
        expr = expr.when(age >= low, F.lit(name))
    return expr


def customer_age_bands(customers: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Customers per (city, age band); cities compared trimmed and without case."""
    return customers.groupBy(
        F.lower(F.trim(F.col("city"))).alias("city"),
        age_band(F.col("dob"), as_of).alias("band"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def phone_digits(phone: Column) -> Column:
    return F.regexp_replace(phone, r"[^0-9]", "")


def phone_status(phone: Column) -> Column:
    digits = phone_digits(phone)
    return (
        F.when(F.lower(phone) == MISSING_TEXT, F.lit("missing"))
        .when(F.length(digits) == 10, F.lit("valid"))
        .when((F.length(digits) == 11) & digits.startswith("1"), F.lit("valid_with_prefix"))
        .otherwise(F.lit("invalid"))
    )


def email_status(email: Column) -> Column:
    trimmed = F.trim(email)
    return (
        F.when(F.lower(email) == MISSING_TEXT, F.lit("missing"))
        .when(trimmed.rlike(EMAIL_PATTERN), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def contact_quality_report(customers: DataFrame) -> DataFrame:
    """Phone and e-mail classification per customer."""
    return customers.select(
        "customer_id",
        phone_digits(F.col("customer_phone")).alias("digits"),
        phone_status(F.col("customer_phone")).alias("phone_status"),
        email_status(F.col("email")).alias("email_status"),
    )


def customer_profile(
    customers: DataFrame,
    accounts: DataFrame,
    loans: DataFrame,
    credit: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """One row per customer with accounts, balances, loans, latest score and activity.

    Every side is first reduced to one row per customer, so the joins are
    one-to-one on ``customer_id`` and no fact table is fanned out.
    Transactions are counted per account (a partial aggregate) and
    attached to the accounts before the per-customer roll-up, so accounts
    are read once for both their own measures and the activity.
    """
    per_account = transactions.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    acc = (
        accounts.select("account_id", "customer_id", "balance")
        .join(per_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("balance").alias("total_balance"),
            F.sum("n").alias("transactions"),
        )
    )
    lo = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("current_loan_amount").alias("total_loan")
    )
    score = latest_credit_score(credit).select("customer_id", F.col("credit_score").alias("latest_score"))
    out = (
        customers.select("customer_id")
        .join(acc, "customer_id", "left")
        .join(lo, "customer_id", "left")
        .join(score, "customer_id", "left")
    )
    return out.select(
        "customer_id",
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.col("total_balance").cast("double"),
        F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("total_loan", F.lit(0)).cast("bigint").alias("total_loan"),
        F.col("latest_score").cast("double"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
    )


def identity_keys(raw_customers: DataFrame) -> DataFrame:
    """``(customer_id, key)`` pairs: phone digits (9 or more) and lower-cased e-mails with '@'."""
    rows = raw_customers.select(
        F.col("Customer_Id").alias("customer_id"),
        F.col("Customer_Phone").alias("phone"),
        F.col("Email").alias("email"),
    ).filter(F.col("customer_id").isNotNull())
    digits = phone_digits(F.col("phone"))
    email = F.lower(F.trim(F.col("email")))
    phones = rows.select(
        "customer_id", F.when(F.length(digits) >= 9, F.concat(F.lit("phone:"), digits)).alias("key")
    )
    emails = rows.select(
        "customer_id", F.when(email.contains("@"), F.concat(F.lit("email:"), email)).alias("key")
    )
    return phones.unionByName(emails).filter(F.col("key").isNotNull())


def customer_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Customers linked transitively by a shared phone or e-mail.

    Customers sharing a key are linked as a star to the key's smallest
    customer id (not as all pairs), so a key shared by a million rows
    makes a million edges, not a trillion. Components then come from
    :func:`connected_components`.
    """
    keys = identity_keys(raw_customers).distinct()
    hub = keys.groupBy("key").agg(F.min("customer_id").alias("hub"))
    edges = keys.join(hub, "key").select("customer_id", "hub")
    comps = connected_components(edges, "customer_id", "hub")
    ids = raw_customers.select(F.col("Customer_Id").alias("customer_id")).filter(
        F.col("customer_id").isNotNull()
    ).distinct()
    placed = ids.join(comps, ids["customer_id"] == comps["node"], "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("cluster_id")
    )
    sizes = placed.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return placed.join(sizes, "cluster_id").select("customer_id", "cluster_id", "size")


def usable(value: Column) -> Column:
    """Whether a field says anything: not NULL, blank, '?' or 'missing data'."""
    return value.isNotNull() & ~F.trim(value.cast("string")).isin("", "?", MISSING_TEXT)


def customer_master(persons: DataFrame, customers: DataFrame, accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """One record per person, over all of the person's customer ids.

    ``persons`` has customer_id and person_id. Each field comes from the smallest
    customer id that has a usable one. Accounts and loans are totalled per
    customer before they meet the persons.
    """
    acc = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts"), F.sum("balance").alias("balance"))
    lo = loans.groupBy("customer_id").agg(F.count(F.lit(1)).alias("loans"), F.sum("current_loan_amount").alias("loan"))
    rows = customers.join(persons, "customer_id").join(acc, "customer_id", "left").join(lo, "customer_id", "left")

    def first(field: str) -> Column:
        return F.min(F.when(usable(F.col(field)), F.struct("customer_id", field)))[field].alias(field)

    return rows.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("customer_ids"),
        *map(first, ("customer_name", "customer_phone", "email", "dob", "city")),
        F.coalesce(F.sum("accounts"), F.lit(0)).alias("accounts"),
        F.sum("balance").alias("total_balance"),
        F.coalesce(F.sum("loans"), F.lit(0)).alias("loans"),
        F.coalesce(F.sum("loan"), F.lit(0)).cast("bigint").alias("total_loan"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

CUSTOMER_AGE_BANDS_SQL = with_clean_tables(
    """
SELECT lower(trim(city)) AS city,
       CASE WHEN dob IS NULL OR age < 0 THEN 'unknown' WHEN age >= 60 THEN '60_plus'
            WHEN age >= 40 THEN '40_59' WHEN age >= 25 THEN '25_39' ELSE 'under_25' END AS band,
       count(*) AS customers
FROM (SELECT *, 2025 - year(dob)
                - CASE WHEN month(dob) > 1 OR (month(dob) = 1 AND day(dob) > 1) THEN 1 ELSE 0 END AS age
      FROM customers_clean)
GROUP BY ALL
""",
    "customers_clean",
)

CONTACT_QUALITY_REPORT_SQL = with_clean_tables(
    """
SELECT customer_id, digits,
       CASE WHEN lower(customer_phone) = 'missing data' THEN 'missing'
            WHEN length(digits) = 10 THEN 'valid'
            WHEN length(digits) = 11 AND digits LIKE '1%' THEN 'valid_with_prefix'
            ELSE 'invalid' END AS phone_status,
       CASE WHEN lower(email) = 'missing data' THEN 'missing'
            WHEN regexp_full_match(trim(email), '[^@\\s]+@[^@\\s]*\\.[^@\\s]*') THEN 'valid'
            ELSE 'invalid' END AS email_status
FROM (SELECT *, regexp_replace(customer_phone, '[^0-9]', '', 'g') AS digits FROM customers_clean)
""",
    "customers_clean",
)

def _first_usable_sql(field: str) -> str:
    return (
        f"min(struct_pack(id := c.customer_id, v := {field})) "
        f"FILTER (trim(CAST({field} AS VARCHAR)) NOT IN ('', '?', 'missing data')).v AS {field}"
    )


CUSTOMER_MASTER_SQL = with_clean_tables(
    f"""
WITH persons AS (WITH RECURSIVE keys AS (
  SELECT DISTINCT Customer_Id AS id, 'p' || regexp_replace(Customer_Phone, '[^0-9]', '', 'g') AS k FROM customers_raw
  WHERE Customer_Id IS NOT NULL AND length(regexp_replace(Customer_Phone, '[^0-9]', '', 'g')) >= 9
  UNION SELECT DISTINCT Customer_Id, 'e' || lower(trim(Email)) FROM customers_raw
  WHERE Customer_Id IS NOT NULL AND contains(Email, '@')),
links AS (SELECT DISTINCT a.id, b.id AS other FROM keys a JOIN keys b ON a.k = b.k),
reach AS (SELECT customer_id AS id, customer_id AS other FROM customers_clean
          UNION SELECT r.id, l.other FROM reach r JOIN links l ON r.other = l.id)
SELECT id AS customer_id, min(other) AS person_id FROM reach GROUP BY id),
acc AS (SELECT customer_id, count(*) AS n, sum(balance) AS total FROM accounts_clean GROUP BY 1),
lo AS (SELECT customer_id, count(*) AS n, sum(current_loan_amount) AS total FROM loans_clean GROUP BY 1)
SELECT person_id, count(*) AS customer_ids,
       {", ".join(map(_first_usable_sql, ("customer_name", "customer_phone", "email", "dob", "city")))},
       CAST(coalesce(sum(acc.n), 0) AS BIGINT) AS accounts, sum(acc.total) AS total_balance,
       CAST(coalesce(sum(lo.n), 0) AS BIGINT) AS loans, CAST(coalesce(sum(lo.total), 0) AS BIGINT) AS total_loan
FROM customers_clean c JOIN persons USING (customer_id)
LEFT JOIN acc USING (customer_id) LEFT JOIN lo USING (customer_id)
GROUP BY person_id
""",
    "customers_clean",
    "accounts_clean",
    "loans_clean",
)

CUSTOMER_PROFILE_SQL = with_clean_tables(
    f"""
WITH acc AS (SELECT customer_id, count(*) AS accounts, sum(balance) AS total_balance
             FROM accounts_clean GROUP BY 1),
lo AS (SELECT customer_id, count(*) AS loans, sum(current_loan_amount) AS total_loan
       FROM loans_clean GROUP BY 1),
sc AS ({LATEST_CREDIT_SQL}),
tx AS (SELECT a.customer_id, count(*) AS transactions
       FROM transactions_clean t JOIN accounts_clean a ON t.account_id = a.account_id GROUP BY 1)
SELECT c.customer_id, CAST(coalesce(acc.accounts, 0) AS BIGINT) AS accounts,
       CAST(acc.total_balance AS DOUBLE) AS total_balance,
       CAST(coalesce(lo.loans, 0) AS BIGINT) AS loans,
       CAST(coalesce(lo.total_loan, 0) AS BIGINT) AS total_loan,
       CAST(sc.credit_score AS DOUBLE) AS latest_score,
       CAST(coalesce(tx.transactions, 0) AS BIGINT) AS transactions
FROM customers_clean c
LEFT JOIN acc ON c.customer_id = acc.customer_id
LEFT JOIN lo ON c.customer_id = lo.customer_id
LEFT JOIN sc ON c.customer_id = sc.customer_id
LEFT JOIN tx ON c.customer_id = tx.customer_id
""",
    "customers_clean",
    "accounts_clean",
    "loans_clean",
    "credit_clean",
    "transactions_clean",
)
