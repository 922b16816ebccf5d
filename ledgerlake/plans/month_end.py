"""Monthly figures as published at month-end close, against what they became later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.plans.silver import with_clean_tables
from ledgerlake.sources.files import stored_order

#: A month closes at the start of this day of the next one.
CLOSING_DAY = 4


def month_end_restatement(versions: DataFrame, accounts: DataFrame, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Transactions and amounts per branch and month, as known at the close and finally.

    ``versions`` are clean transactions with all landed versions of each id. The one
    landed last replaces the others (of several at one time, the first in stored
    order), and counts in the month of its own date. A version was published if it
    had landed before its month closed and the version after it had not, so looking
    one version ahead settles both figures in one ordering of the ids' versions.
    """
    in_order = Window.partitionBy("transaction_id").orderBy(F.col("ingested_at").asc_nulls_first(), stored_order(versions).desc())
    next_version = F.lead(F.struct("ingested_at")).over(in_order)
    month_start = F.make_date("year", "month", F.lit(1))
    close = F.date_add(F.add_months(month_start, 1), closing_day - 1).cast("timestamp_ntz")
    judged = versions.select("account_id", "year", "month", "amount", "ingested_at", next_version.alias("next"), close.alias("close"))
    replaced = F.col("next").isNotNull()
    published = (F.col("ingested_at") < F.col("close")) & (~replaced | (F.col("next.ingested_at") >= F.col("close")))
    counted = judged.filter("year IS NOT NULL").select(
        "account_id", "year", "month", "amount", F.coalesce(published, F.lit(False)).alias("published"), (~replaced).alias("final")
    )

    def figures(which: str) -> list[Column]:
        return [F.count_if(which).alias(f"{which}_count"), F.sum(F.when(F.col(which), F.col("amount"))).alias(f"{which}_amount")]

    # Totals per account first: a busy account meets the accounts table as one row a month.
    per_account = counted.filter("published OR final").groupBy("account_id", "year", "month").agg(*figures("published"), *figures("final"))
    placed = per_account.join(accounts.select("account_id", "branch_id"), "account_id", "left")
    return placed.groupBy("branch_id", "year", "month").agg(
        *(
            total
            for which in ("published", "final")
            for total in (
                F.sum(f"{which}_count").alias(f"{which}_count"),
                F.coalesce(F.sum(f"{which}_amount"), F.lit(0.0)).alias(f"{which}_amount"),
            )
        )
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests: the winner of
# every id is chosen anew for every month.

MONTH_END_RESTATEMENT_SQL = with_clean_tables(
    """
WITH versions AS (
  SELECT Transaction_Id AS id, AccountId AS account_id, Transaction_Date AS day, Amount AS amount, Ingested_At AS landed, pos
  FROM (SELECT *, row_number() OVER () AS pos FROM transactions_raw)
  WHERE Transaction_Id IS NOT NULL AND AccountId IS NOT NULL),
months AS (SELECT DISTINCT CAST(date_trunc('month', day) AS TIMESTAMP) AS m FROM versions WHERE day IS NOT NULL),
published AS (
  SELECT m, account_id, day, amount FROM months JOIN versions ON landed < m + INTERVAL 1 MONTH + INTERVAL 3 DAY
  QUALIFY row_number() OVER (PARTITION BY m, id ORDER BY landed DESC, pos) = 1),
final AS (
  SELECT account_id, day, amount FROM versions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed DESC NULLS LAST, pos) = 1),
both_figures AS (
  SELECT account_id, day, amount, 1 AS p, 0 AS f FROM published WHERE date_trunc('month', day) = m
  UNION ALL SELECT account_id, day, amount, 0, 1 FROM final WHERE day IS NOT NULL)
SELECT a.branch_id, CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month,
       CAST(sum(p) AS BIGINT) AS published_count, coalesce(sum(amount) FILTER (p = 1), 0) AS published_amount,
       CAST(sum(f) AS BIGINT) AS final_count, coalesce(sum(amount) FILTER (f = 1), 0) AS final_amount
FROM both_figures b LEFT JOIN accounts_clean a ON b.account_id = a.account_id
GROUP BY ALL
""",
    "accounts_clean",
)
