"""Forecast of branch activity from what was known on a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.activity import branch_monthly_volume
from ledgerlake.plans.silver import with_clean_tables

AS_OF = dt.date(2024, 10, 1)
#: Two whole years: every season counts twice, and one unusual month for little.
PAST_MONTHS = 24


def branch_volume_forecast(
    transactions: DataFrame, accounts: DataFrame, as_of: dt.date = AS_OF, months: int = 3, past_months: int = PAST_MONTHS
) -> DataFrame:
    """Expected and actual transactions of each branch in the ``months`` from ``as_of`` on.

    A branch is expected to go on at its mean over the ``past_months`` before, counted
    from the transactions that had landed by then, so later ones change no forecast.
    ``as_of`` is the first of a month.
    """
    landed = transactions.filter(F.col("ingested_at") < F.lit(as_of).cast("timestamp_ntz"))
    start = F.make_date("year", "month", F.lit(1))
    recent = (start >= F.add_months(F.lit(as_of), -past_months)) & (start < F.lit(as_of))
    expected = branch_monthly_volume(landed, accounts).groupBy("branch_id").agg(
        (F.coalesce(F.sum(F.when(recent, F.col("txn_count"))), F.lit(0)) / past_months).alias("forecast")
    )
    ahead = F.explode(F.array(*(F.add_months(F.lit(as_of), k) for k in range(months)))).alias("start")
    rows = expected.select("branch_id", ahead, "forecast").alias("f")
    actual = branch_monthly_volume(transactions, accounts).select("branch_id", start.alias("start"), "txn_count").alias("a")
    same = F.col("f.branch_id").eqNullSafe(F.col("a.branch_id")) & (F.col("f.start") == F.col("a.start"))
    return rows.join(actual, same, "left").select(
        "f.branch_id",
        F.year("f.start").cast("int").alias("year"),
        F.month("f.start").cast("int").alias("month"),
        "forecast",
        F.coalesce("txn_count", F.lit(0)).alias("actual"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

BRANCH_VOLUME_FORECAST_SQL = with_clean_tables(
    """
WITH placed AS (SELECT a.branch_id, make_date(year, month, 1) AS start, ingested_at < TIMESTAMP '2024-10-01' AS known
                FROM transactions_clean t JOIN accounts_clean a ON t.account_id = a.account_id
                WHERE transaction_date IS NOT NULL),
expected AS (SELECT branch_id, count_if(start >= DATE '2022-10-01' AND start < DATE '2024-10-01') / 24 AS forecast
             FROM placed WHERE known GROUP BY branch_id),
ahead AS (SELECT unnest([DATE '2024-10-01', DATE '2024-11-01', DATE '2024-12-01']) AS start)
SELECT e.branch_id, CAST(year(h.start) AS INT) AS year, CAST(month(h.start) AS INT) AS month,
       CAST(any_value(forecast) AS DOUBLE) AS forecast, count(p.start) AS actual
FROM expected e CROSS JOIN ahead h LEFT JOIN placed p ON p.branch_id IS NOT DISTINCT FROM e.branch_id AND p.start = h.start
GROUP BY e.branch_id, h.start
""",
    "transactions_clean",
    "accounts_clean",
)
