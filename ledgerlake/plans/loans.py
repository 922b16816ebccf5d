"""Loan reports over the clean loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import drop_exact_repeats
from ledgerlake.plans.accounts import canonical_city
from ledgerlake.plans.silver import MISSING_TEXT, SENTINEL_AMOUNT, with_clean_tables

# Debt-to-income bands by upper bound (exclusive); anything higher is 'high'.
DTI_BANDS = [("low", 0.2), ("medium", 0.4)]


def loan_status_by_purpose(loans: DataFrame) -> DataFrame:
    """Charge-off rate per (purpose, term), exact repeats counted once."""
    return (
        drop_exact_repeats(loans)
        .groupBy("purpose", "term")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(F.col("loan_status") == "Charged Off").alias("charged_off"),
        )
        .withColumn("rate", F.col("charged_off") / F.col("loans"))
    )


def known_loans(loans: DataFrame) -> DataFrame:
    """Loans with a real amount and a real customer, exact repeats once."""
    return drop_exact_repeats(
        loans.filter(
            (F.col("current_loan_amount") != SENTINEL_AMOUNT) & (F.col("customer_id") != 0)
        )
    )


def home_branches(accounts: DataFrame) -> DataFrame:
    """Each customer's branch: that of the oldest account (NULL dates last,
    then the smallest account id)."""
    oldest_first = F.struct(
        F.col("account_created").isNull(), F.col("account_created"), F.col("account_id")
    )
    return accounts.groupBy("customer_id").agg(
        F.min_by("branch_id", oldest_first).alias("branch_id")
    )


def branch_loan_exposure(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outstanding loan amount per home branch of the borrowing customers."""
    per_customer = known_loans(loans).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("current_loan_amount").alias("amount")
    )
    placed = per_customer.join(home_branches(accounts), "customer_id", "left")
    return placed.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("loans").cast("bigint").alias("loans"),
        F.sum("amount").cast("bigint").alias("total_amount"),
    )


def debt_to_income(loans: DataFrame) -> DataFrame:
    """Monthly debt times 12 over the best-known annual income, per customer."""
    per_customer = (
        drop_exact_repeats(loans.filter(F.col("customer_id") != 0))
        .groupBy("customer_id")
        .agg(
            F.sum("monthly_debt").cast("double").alias("monthly_debt"),
            F.max(F.when(F.col("annual_income") != 0, F.col("annual_income")))
            .cast("double")
            .alias("annual_income"),
        )
    )
    dti = F.col("monthly_debt") * 12 / F.col("annual_income")
    band = F.when(dti.isNull(), F.lit(None).cast("string"))
    for name, upper in DTI_BANDS:
        band = band.when(dti < upper, F.lit(name))
    return per_customer.withColumn("dti", dti).withColumn("band", band.otherwise(F.lit("high")))


def loan_trend_by_home_ownership(loans: DataFrame) -> DataFrame:
    """Monthly loans and amounts per home-ownership status and purpose."""
    dated = loans.filter(
        (F.col("current_loan_amount") != SENTINEL_AMOUNT) & F.col("loan_sanctioned_date").isNotNull()
    )
    return dated.groupBy(
        F.year("loan_sanctioned_date").cast("int").alias("year"),
        F.month("loan_sanctioned_date").cast("int").alias("month"),
        "home_ownership",
        "purpose",
    ).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("current_loan_amount").cast("bigint").alias("total_amount"),
    )


def loan_audit_sample(loans: DataFrame, per_stratum: int = 50, seed: int = 17) -> DataFrame:
    """Up to ``per_stratum`` uniformly drawn loans per purpose, with stratum sizes.

    Each row gets a seeded random key and the ``per_stratum`` smallest keys
    of a purpose are kept. Spark plans the ``row_number() <= k`` filter
    with a partial group limit before the shuffle, so even a purpose with
    a third of all loans sends only k rows per task, and the stratum sizes
    are a partial aggregate.
    """
    keyed = loans.withColumn("_draw", F.rand(seed))
    w = Window.partitionBy("purpose").orderBy("_draw", "loan_id")
    drawn = keyed.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") <= per_stratum)
    sizes = loans.groupBy("purpose").agg(F.count(F.lit(1)).alias("stratum_rows"))
    return drawn.join(sizes, drawn["purpose"].eqNullSafe(sizes["purpose"])).select(
        "loan_id",
        "customer_id",
        drawn["purpose"],
        "current_loan_amount",
        "loan_status",
        "stratum_rows",
    )


def branch_loan_exposure_by_city(exposure: DataFrame, branches: DataFrame) -> DataFrame:
    """The exposure of all branches of a city, under the city's one canonical spelling.

    A branch listed under several cities counts for the first of them by name, and
    for 'missing data' only if it has no other. Unknown branches go to a NULL city.
    """
    city = canonical_city(F.col("bank_city"))
    cities = branches.select("branch_id", city.alias("city")).groupBy("branch_id").agg(
        F.coalesce(F.min(F.when(F.col("city") != MISSING_TEXT, F.col("city"))), F.min("city")).alias("city")
    )
    return exposure.join(cities, "branch_id", "left").groupBy("city").agg(
        F.count("branch_id").alias("branches"), *(F.sum(c).cast("bigint").alias(c) for c in ("customers", "loans", "total_amount"))
    )


def loan_score_at_sanction(loans: DataFrame, credit: DataFrame) -> DataFrame:
    """Each loan with its customer's latest credit score on or before the day it was sanctioned.

    A customer's pulls are gathered as one score a day (the highest), so what a
    loan is joined to has at most as many entries as the bureau has had days, and
    a customer with very many loans can be spread over tasks.
    """
    known = credit.filter(F.col("credit_score").isNotNull() & F.col("score_date").isNotNull())
    daily = known.groupBy("customer_id", "score_date").agg(F.max("credit_score").alias("credit_score"))
    pulls = daily.groupBy("customer_id").agg(F.collect_list(F.struct("score_date", "credit_score")).alias("pulls"))
    distinct = loans.select("loan_id", "customer_id", "loan_sanctioned_date").distinct()
    earlier = F.filter("pulls", lambda pull: pull["score_date"] <= F.col("loan_sanctioned_date"))
    found = distinct.join(pulls, "customer_id", "left").withColumn("pull", F.array_max(earlier))
    return found.select(
        *distinct.columns,
        "pull.credit_score",
        "pull.score_date",
        F.date_diff("loan_sanctioned_date", "pull.score_date").alias("score_age_days"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

LOAN_STATUS_BY_PURPOSE_SQL = with_clean_tables(
    """
SELECT purpose, term, count(*) AS loans,
       CAST(count_if(loan_status = 'Charged Off') AS BIGINT) AS charged_off,
       CAST(count_if(loan_status = 'Charged Off') AS DOUBLE) / count(*) AS rate
FROM (SELECT DISTINCT * FROM loans_clean) GROUP BY purpose, term
""",
    "loans_clean",
)

_EXPOSURE_SQL = """
WITH known AS (SELECT DISTINCT * FROM loans_clean
               WHERE current_loan_amount <> 99999999 AND customer_id <> 0),
per_customer AS (SELECT customer_id, count(*) AS loans, sum(current_loan_amount) AS amount
                 FROM known GROUP BY customer_id),
home AS (SELECT customer_id, branch_id FROM (
           SELECT customer_id, branch_id,
                  row_number() OVER (PARTITION BY customer_id
                                     ORDER BY account_created NULLS LAST, account_id) AS rk
           FROM accounts_clean) WHERE rk = 1)
SELECT h.branch_id, count(*) AS customers, CAST(sum(p.loans) AS BIGINT) AS loans,
       CAST(sum(p.amount) AS BIGINT) AS total_amount
FROM per_customer p LEFT JOIN home h ON p.customer_id = h.customer_id
GROUP BY h.branch_id
"""

BRANCH_LOAN_EXPOSURE_SQL = with_clean_tables(_EXPOSURE_SQL, "loans_clean", "accounts_clean")

BRANCH_LOAN_EXPOSURE_BY_CITY_SQL = with_clean_tables(
    f"""
WITH exposure AS ({_EXPOSURE_SQL}),
cities AS (
  SELECT branch_id, coalesce(min(canonical) FILTER (canonical <> 'missing data'), min(canonical)) AS city
  FROM (SELECT branch_id,
               CASE WHEN bank_city = 'missing data' THEN bank_city
                    ELSE lower(nfc_normalize(regexp_replace(trim(bank_city), '\\s+', ' ', 'g'))) END AS canonical
        FROM branch_clean)
  GROUP BY branch_id)
SELECT city, count(e.branch_id) AS branches, CAST(sum(customers) AS BIGINT) AS customers,
       CAST(sum(loans) AS BIGINT) AS loans, CAST(sum(total_amount) AS BIGINT) AS total_amount
FROM exposure e LEFT JOIN cities c ON e.branch_id = c.branch_id GROUP BY city
""",
    "loans_clean",
    "accounts_clean",
    "branch_clean",
)

LOAN_SCORE_AT_SANCTION_SQL = with_clean_tables(
    """
SELECT l.loan_id, l.customer_id, l.loan_sanctioned_date, c.credit_score, c.score_date,
       CAST(l.loan_sanctioned_date - c.score_date AS INT) AS score_age_days
FROM (SELECT DISTINCT loan_id, customer_id, loan_sanctioned_date FROM loans_clean) l
ASOF LEFT JOIN (SELECT customer_id, score_date, max(credit_score) AS credit_score FROM credit_clean
                WHERE credit_score IS NOT NULL AND score_date IS NOT NULL GROUP BY ALL) c
  ON l.customer_id = c.customer_id AND l.loan_sanctioned_date >= c.score_date
""",
    "loans_clean",
    "credit_clean",
)

DEBT_TO_INCOME_SQL = with_clean_tables(
    """
SELECT customer_id, monthly_debt, annual_income, monthly_debt * 12 / annual_income AS dti,
       CASE WHEN monthly_debt * 12 / annual_income IS NULL THEN NULL
            WHEN monthly_debt * 12 / annual_income < 0.2 THEN 'low'
            WHEN monthly_debt * 12 / annual_income < 0.4 THEN 'medium' ELSE 'high' END AS band
FROM (SELECT customer_id, CAST(sum(monthly_debt) AS DOUBLE) AS monthly_debt,
             CAST(max(CASE WHEN annual_income <> 0 THEN annual_income END) AS DOUBLE) AS annual_income
      FROM (SELECT DISTINCT * FROM loans_clean WHERE customer_id <> 0) GROUP BY customer_id)
""",
    "loans_clean",
)

LOAN_TREND_BY_HOME_OWNERSHIP_SQL = with_clean_tables(
    """
SELECT CAST(year(loan_sanctioned_date) AS INT) AS year, CAST(month(loan_sanctioned_date) AS INT) AS month,
       home_ownership, purpose, count(*) AS loans, CAST(sum(current_loan_amount) AS BIGINT) AS total_amount
FROM loans_clean
WHERE current_loan_amount <> 99999999 AND loan_sanctioned_date IS NOT NULL
GROUP BY ALL
""",
    "loans_clean",
)
