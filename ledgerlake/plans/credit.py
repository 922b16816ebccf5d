"""Credit-score reports over the clean credit pulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import drop_exact_repeats
from ledgerlake.plans.silver import with_clean_tables

# Credit bands by lower bound, highest first; anything lower is 'poor'.
CREDIT_BANDS = [("excellent", 800), ("very_good", 740), ("good", 670), ("fair", 580)]


def latest_credit_score(credit: DataFrame) -> DataFrame:
    """The most recent pull per customer, with the customer's number of pulls.

    Latest ``score_date`` wins (NULL dates oldest), then the highest score
    (NULL lowest), then the greatest bureau name so the choice is total.
    ``max_by`` over a struct keeps it one partially aggregated shuffle.
    """
    pick = F.struct("score_date", "credit_score", "bureau")
    return credit.groupBy("customer_id").agg(
        F.max_by(F.struct("credit_score", "score_date", "bureau"), pick).alias("latest"),
        F.count(F.lit(1)).alias("pulls"),
    ).select(
        "customer_id",
        "latest.credit_score",
        "latest.score_date",
        "latest.bureau",
        "pulls",
    )


def credit_band(score: Column) -> Column:
    """Band of a score; NULL is 'unknown'."""
    expr = F.when(score.isNull(), F.lit("unknown"))
    for name, low in CREDIT_BANDS:
        expr = expr.when(score >= low, F.lit(name))
    return expr.otherwise(F.lit("poor"))


def credit_score_bands(credit: DataFrame) -> DataFrame:
    """Customers per band of their latest score."""
    latest = latest_credit_score(credit)
    return latest.groupBy(credit_band(F.col("credit_score")).alias("band")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def credit_score_changes(credit: DataFrame) -> DataFrame:
    """Change between each customer's successive pulls (dated, scored, deduplicated)."""
    pulls = drop_exact_repeats(
        credit.filter(F.col("score_date").isNotNull() & F.col("credit_score").isNotNull())
    ).select("customer_id", "score_date", "credit_score", "bureau")
    # A customer has a handful of pulls, so one task can order them.
    in_order = Window.partitionBy("customer_id").orderBy("score_date", "credit_score", "bureau")
    with_prev = pulls.withColumn("previous_score", F.lag("credit_score").over(in_order))
    return with_prev.filter(F.col("previous_score").isNotNull()).select(
        "customer_id",
        "score_date",
        "credit_score",
        "previous_score",
        (F.col("credit_score") - F.col("previous_score")).alias("change"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

LATEST_CREDIT_SQL = """
SELECT customer_id, credit_score, score_date, bureau, pulls FROM (
  SELECT *, count(*) OVER (PARTITION BY customer_id) AS pulls,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY score_date DESC NULLS LAST, credit_score DESC NULLS LAST,
                                     bureau DESC NULLS LAST) AS rk
  FROM credit_clean)
WHERE rk = 1
"""

LATEST_CREDIT_SCORE_SQL = with_clean_tables(LATEST_CREDIT_SQL, "credit_clean")

CREDIT_SCORE_BANDS_SQL = with_clean_tables(
    f"""
WITH latest AS ({LATEST_CREDIT_SQL})
SELECT CASE WHEN credit_score IS NULL THEN 'unknown' WHEN credit_score >= 800 THEN 'excellent'
            WHEN credit_score >= 740 THEN 'very_good' WHEN credit_score >= 670 THEN 'good'
            WHEN credit_score >= 580 THEN 'fair' ELSE 'poor' END AS band,
       count(*) AS customers
FROM latest GROUP BY 1
""",
    "credit_clean",
)

CREDIT_SCORE_CHANGES_SQL = with_clean_tables(
    """
SELECT customer_id, score_date, credit_score, previous_score, credit_score - previous_score AS change
FROM (
  SELECT customer_id, score_date, credit_score,
         lag(credit_score) OVER (PARTITION BY customer_id ORDER BY score_date, credit_score, bureau) AS previous_score
  FROM (SELECT DISTINCT customer_id, credit_score, score_date, bureau FROM credit_clean
        WHERE score_date IS NOT NULL AND credit_score IS NOT NULL))
WHERE previous_score IS NOT NULL
""",
    "credit_clean",
)
