"""The bank's six standing reports over the clean tables.

Each takes clean DataFrames and returns one; nothing is collected to the
driver. Output columns are lower snake case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.silver import with_clean_tables

# Account types the branch report counts, exactly as spelt in the data.
ACCOUNT_TYPES = {"current": "Current", "savings": "Savings", "business": "Business"}

# Loan purposes the monthly trend sums, exactly as spelt in the data.
TREND_PURPOSES = {
    "home_improvements": "Home Improvements",
    "buy_car": "Buy Car",
    "buy_house": "Buy House",
    "debt_consolidation": "Debt Consolidation",
    "other": "Other",
}


def account_types_by_branch(accounts: DataFrame) -> DataFrame:
    """Accounts of each listed type per branch; NULL where a branch has none.

    One aggregation with conditional sums instead of ``pivot``, which
    would plan two aggregations and two shuffles.
    """
    counts = [
        F.sum(F.when(F.col("accounttype") == value, F.lit(1))).cast("bigint").alias(name)
        for name, value in ACCOUNT_TYPES.items()
    ]
    return accounts.groupBy("branch_id").agg(*counts)


def multi_loan_customers(loans: DataFrame) -> DataFrame:
    """Customers with more than one loan row, with their totals."""
    return (
        loans.groupBy("customer_id")
        .agg(
            F.sum("current_loan_amount").cast("bigint").alias("total_loan"),
            F.sum("monthly_debt").cast("double").alias("total_monthly_debt"),
            F.count(F.lit(1)).alias("no_of_loans"),
        )
        .filter(F.col("no_of_loans") > 1)
    )


def loan_purposes(loans: DataFrame) -> DataFrame:
    """Distinct purposes, compared exactly; NULL is one value."""
    return loans.select("purpose").distinct()


def monthly_loan_trend(loans: DataFrame) -> DataFrame:
    """Loan amounts per sanction month for the listed purposes, in time order.

    A purpose with no loans in a month sums to 0; months whose loans have
    only other purposes still appear.
    """
    sums = [
        F.sum(
            F.when(F.col("purpose") == value, F.col("current_loan_amount")).otherwise(F.lit(0))
        )
        .cast("bigint")
        .alias(name)
        for name, value in TREND_PURPOSES.items()
    ]
    return (
        loans.groupBy(
            F.year("loan_sanctioned_date").cast("int").alias("year"),
            F.month("loan_sanctioned_date").cast("int").alias("month"),
        )
        .agg(*sums)
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def tier(avg_score: Column, count: Column, repair: bool = False) -> Column:
    """Branch tier; the first matching rule wins and a NULL average fails its tests.

    The plain rule has gaps (an average between 699 and 700, or 699 to 999
    transactions, fall to Tier 3); ``repair`` closes them.
    """
    tier1 = (avg_score >= 700) | (count >= 1000)
    if repair:
        tier2 = (avg_score >= 650) | (count >= 500)
    else:
        tier2 = avg_score.between(650, 699) | ((count >= 500) & (count < 699))
    return (
        F.when(F.coalesce(tier1, F.lit(False)), "Tier 1")
        .when(F.coalesce(tier2, F.lit(False)), "Tier 2")
        .otherwise("Tier 3")
    )


def branch_tiers(
    transactions: DataFrame,
    accounts: DataFrame,
    credit: DataFrame,
    branches: DataFrame,
    repair: bool = False,
) -> DataFrame:
    """Average credit score and transaction count per branch, with its tier.

    The answer is defined on transactions ⋈ accounts ⋈ credit ⋈ branches,
    where duplicate credit or branch rows multiply and the average is
    weighted by transactions. Materialising that join would carry every
    transaction row through three shuffles and fan it out by credit pulls.
    Instead each side is reduced to one row per key first and the
    multiplicities are carried as counts:

    * transactions -> per account: n (a partial aggregate, so the hot
      settlement account shrinks to one row per task before the shuffle);
    * credit -> per customer: k rows, s = sum of scores, c = non-NULL scores;
    * branches -> per (branch, city): m rows.

    Then per (branch, city): count = sum(n*k*m) and the average is
    sum(n*s*m) / sum(n*c*m), exactly the joined-rows average.
    """
    per_account = transactions.groupBy("account_id").agg(F.count("transaction_id").alias("n"))
    per_customer = credit.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("credit_score").alias("s"),
        F.count("credit_score").alias("c"),
    )
    per_branch = branches.groupBy("branch_id", "bank_city").agg(F.count(F.lit(1)).alias("m"))
    joined = (
        per_account.join(accounts.select("account_id", "customer_id", "branch_id"), "account_id")
        .join(per_customer, "customer_id")
        .join(per_branch, "branch_id")
    )
    result = joined.groupBy("branch_id", "bank_city").agg(
        F.sum(F.col("n") * F.col("k") * F.col("m")).cast("bigint").alias("num_transactions"),
        F.sum(F.col("n") * F.col("s") * F.col("m")).alias("score_sum"),
        F.sum(F.col("n") * F.col("c") * F.col("m")).alias("score_count"),
    )
    avg = F.when(F.col("score_count") > 0, F.col("score_sum") / F.col("score_count"))
    return result.select(
        "branch_id",
        "bank_city",
        avg.cast("double").alias("avg_credit_score"),
        "num_transactions",
        tier(avg, F.col("num_transactions"), repair).alias("tiers"),
    )


def below_average_credit(credit: DataFrame) -> DataFrame:
    """Distinct (customer, score) pairs strictly below the mean of all scores.

    The mean is an uncorrelated scalar subquery: Spark computes it once
    and ships the single value to every task.
    """
    mean = credit.agg(F.avg("credit_score")).scalar()
    return (
        credit.filter(F.col("credit_score") < mean)
        .select("customer_id", "credit_score")
        .distinct()
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

ACCOUNT_TYPES_BY_BRANCH_SQL = with_clean_tables(
    """
SELECT branch_id,
       CAST(sum(CASE WHEN accounttype = 'Current' THEN 1 END) AS BIGINT) AS "current",
       CAST(sum(CASE WHEN accounttype = 'Savings' THEN 1 END) AS BIGINT) AS savings,
       CAST(sum(CASE WHEN accounttype = 'Business' THEN 1 END) AS BIGINT) AS business
FROM accounts_clean GROUP BY branch_id
""",
    "accounts_clean",
)

MULTI_LOAN_CUSTOMERS_SQL = with_clean_tables(
    """
SELECT customer_id, CAST(sum(current_loan_amount) AS BIGINT) AS total_loan,
       sum(monthly_debt) AS total_monthly_debt, count(*) AS no_of_loans
FROM loans_clean GROUP BY customer_id HAVING count(*) > 1
""",
    "loans_clean",
)

LOAN_PURPOSES_SQL = with_clean_tables("SELECT DISTINCT purpose FROM loans_clean", "loans_clean")

_MONTHLY_LOAN_TREND = """
SELECT CAST(year(loan_sanctioned_date) AS INT) AS year,
       CAST(month(loan_sanctioned_date) AS INT) AS month,
       CAST(sum(CASE WHEN purpose = 'Home Improvements' THEN current_loan_amount ELSE 0 END) AS BIGINT) AS home_improvements,
       CAST(sum(CASE WHEN purpose = 'Buy Car' THEN current_loan_amount ELSE 0 END) AS BIGINT) AS buy_car,
       CAST(sum(CASE WHEN purpose = 'Buy House' THEN current_loan_amount ELSE 0 END) AS BIGINT) AS buy_house,
       CAST(sum(CASE WHEN purpose = 'Debt Consolidation' THEN current_loan_amount ELSE 0 END) AS BIGINT) AS debt_consolidation,
       CAST(sum(CASE WHEN purpose = 'Other' THEN current_loan_amount ELSE 0 END) AS BIGINT) AS other
FROM loans_clean GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

MONTHLY_LOAN_TREND_SQL = with_clean_tables(_MONTHLY_LOAN_TREND, "loans_clean")
MONTHLY_LOAN_TREND_REPAIRED_SQL = with_clean_tables(_MONTHLY_LOAN_TREND, "loans_clean", repaired=True)

_BRANCH_TIERS = """
SELECT b.branch_id, b.bank_city, avg(c.credit_score) AS avg_credit_score,
       count(t.transaction_id) AS num_transactions,
       CASE WHEN avg(c.credit_score) >= 700 OR count(t.transaction_id) >= 1000 THEN 'Tier 1'
            WHEN {tier2} THEN 'Tier 2'
            ELSE 'Tier 3' END AS tiers
FROM transactions_clean t
JOIN accounts_clean a ON t.account_id = a.account_id
JOIN credit_clean c ON a.customer_id = c.customer_id
JOIN branch_clean b ON a.branch_id = b.branch_id
GROUP BY b.branch_id, b.bank_city
"""
_TIER_TABLES = ("transactions_clean", "accounts_clean", "credit_clean", "branch_clean")

BRANCH_TIERS_SQL = with_clean_tables(
    _BRANCH_TIERS.format(
        tier2="avg(c.credit_score) BETWEEN 650 AND 699 "
        "OR (count(t.transaction_id) >= 500 AND count(t.transaction_id) < 699)"
    ),
    *_TIER_TABLES,
)

BRANCH_TIERS_REPAIRED_SQL = with_clean_tables(
    _BRANCH_TIERS.format(tier2="avg(c.credit_score) >= 650 OR count(t.transaction_id) >= 500"),
    *_TIER_TABLES,
)

BELOW_AVERAGE_CREDIT_SQL = with_clean_tables(
    """
SELECT DISTINCT customer_id, credit_score FROM credit_clean
WHERE credit_score < (SELECT avg(credit_score) FROM credit_clean)
""",
    "credit_clean",
)
