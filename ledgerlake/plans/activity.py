"""Transaction reports: volumes, lateness, duplicates, balances and outliers.

Transactions are the largest table and one internal settlement account
holds about a tenth of them, so every report here aggregates per account
(a partial aggregate, which collapses the hot account to one row per
task) *before* joining to accounts, and nothing orders all of one
account's rows inside a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import first_row_per_key
from ledgerlake.operators.graph import connected_components
from ledgerlake.operators.ordered import magnitude_bucket, month_bucket, rank_and_running_sum
from ledgerlake.plans.silver import CURRENT_TRANSACTIONS_SQL, transactions_recipe, with_clean_tables
from ledgerlake.sources.files import drop_position

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def txn_type(col: str = "transaction_type") -> Column:
    """Transaction type trimmed and lower-cased ('DEBIT', 'credit ' -> 'debit', 'credit')."""
    return F.lower(F.trim(F.col(col)))


def dated(transactions: DataFrame) -> DataFrame:
    return transactions.filter(F.col("transaction_date").isNotNull())


def transactions_current_state(raw: DataFrame, keep_timestamp: bool = False) -> DataFrame:
    """One row per transaction id among the clean rows: the latest landed
    version (greatest ``ingested_at``), ties to the first in stored order.

    ``keep_timestamp`` keeps the raw transaction timestamp as ``_txn_ts``
    for reports that order by time of day.
    """
    if keep_timestamp:
        raw = raw.withColumn("_txn_ts", F.col("Transaction_Date"))
    passed = transactions_recipe(raw).passed()
    latest = first_row_per_key(passed, ["transaction_id"], [F.col("ingested_at").desc_nulls_last()])
    return drop_position(latest)


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Rows per transaction month and lateness band, with the largest delay.

    Works on the raw rows (repeats included); the delay is landing time
    minus transaction time, computed on the wall-clock values.
    """
    rows = raw.select(
        F.col("Transaction_Date").alias("t"), F.col("Ingested_At").alias("i")
    ).filter(F.col("t").isNotNull())
    delay = F.timestamp_diff("MICROSECOND", F.col("t"), F.col("i"))
    band = (
        F.when(delay < 0, F.lit("early"))
        .when(delay < MICROS_PER_DAY, F.lit("on_time"))
        .when(delay < 30 * MICROS_PER_DAY, F.lit("late"))
        .otherwise(F.lit("very_late"))
    )
    return (
        rows.withColumn("_delay", delay)
        .groupBy(
            F.year("t").cast("int").alias("year"),
            F.month("t").cast("int").alias("month"),
            band.alias("band"),
        )
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (F.max("_delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
        )
    )


def account_monthly_activity(transactions: DataFrame) -> DataFrame:
    """Debits, credits, outgoing transfers and row counts per account and month."""
    t = txn_type()

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(t == kind, F.col("amount"))), F.lit(0.0))

    return dated(transactions).groupBy("account_id", "year", "month").agg(
        total("debit").alias("debits"),
        total("credit").alias("credits"),
        total("transfer").alias("transfers_out"),
        F.count(F.lit(1)).alias("txn_count"),
    )


def _monthly_per_account(transactions: DataFrame) -> DataFrame:
    return dated(transactions).groupBy("account_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )


def branch_monthly_volume(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions, amount and active accounts per branch and month.

    Per (account, month) first, so the join moves one row per active
    account-month and ``active_accounts`` is an exact count of those rows.
    """
    monthly = _monthly_per_account(transactions).join(
        accounts.select("account_id", "branch_id"), "account_id"
    )
    return monthly.groupBy("branch_id", "year", "month").agg(
        F.sum("n").cast("bigint").alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.count(F.lit(1)).alias("active_accounts"),
    )


def approx_active_accounts(transactions: DataFrame, accounts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active accounts per branch and month (HyperLogLog++).

    Transactions are first reduced to distinct (account, month) pairs (a
    partial aggregate, so the join sees one row per active account-month,
    not every transaction); the sketch is then merged across tasks, so
    memory per group stays a few kilobytes whatever the number of accounts.
    """
    active = dated(transactions).select("account_id", "year", "month").distinct()
    joined = active.join(accounts.select("account_id", "branch_id"), "account_id")
    return joined.groupBy("branch_id", "year", "month").agg(
        F.approx_count_distinct("account_id", rsd).alias("active_accounts")
    )


def dormant_accounts(transactions: DataFrame, accounts: DataFrame, idle_days: int = 365) -> DataFrame:
    """Accounts with no transaction in the ``idle_days`` before the latest transaction date.

    The latest date overall is taken from the per-account latest dates (one
    row per account) rather than from a second pass over transactions.
    """
    last = transactions.groupBy("account_id").agg(F.max("transaction_date").alias("last_txn_date"))
    as_of = last.agg(F.max("last_txn_date")).scalar()
    joined = accounts.select("account_id", "customer_id", "branch_id").join(last, "account_id", "left")
    idle = F.col("last_txn_date").isNull() | (F.col("last_txn_date") < F.date_sub(as_of, idle_days))
    return joined.filter(idle).select(
        "account_id",
        "customer_id",
        "branch_id",
        "last_txn_date",
        F.datediff(as_of, F.col("last_txn_date")).alias("days_idle"),
    )


def duplicate_transaction_report(raw: DataFrame) -> DataFrame:
    """Transaction ids landed more than once: exact repeats or conflicting versions.

    A version is known by its landing time and a 64-bit hash of all columns
    (NULLs compare equal), so descriptions are not shuffled. Copies of a
    version are counted first, then versions of an id.
    """
    cols = [c for c in raw.columns if not c.startswith("_")]
    # The hash skips NULLs, so where they stand is hashed as well.
    version = F.xxhash64(*cols, *(F.col(c).isNull() for c in cols)).alias("_version")
    versions = (
        raw.filter(F.col("Transaction_Id").isNotNull())
        .select("Transaction_Id", "Ingested_At", version)
        .groupBy("Transaction_Id", "Ingested_At", "_version")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_id = versions.groupBy(F.col("Transaction_Id").alias("transaction_id")).agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("Ingested_At").alias("first_ingested"),
        F.max("Ingested_At").alias("last_ingested"),
    )
    return per_id.filter(F.col("copies") > 1).select(
        "transaction_id",
        "copies",
        "versions",
        F.when(F.col("versions") == 1, F.lit("exact")).otherwise(F.lit("conflicting")).alias("kind"),
        "first_ingested",
        "last_ingested",
    )


def running_balance(current: DataFrame) -> DataFrame:
    """Running signed total of completed transactions per account in time order.

    ``current`` is one row per transaction id (see
    :func:`transactions_current_state`) carrying the raw timestamp in
    ``_txn_ts``. Credits add, every other type subtracts. The running sum
    is computed by :func:`rank_and_running_sum`, which splits the hot
    settlement account over many tasks by month of the transaction.
    """
    done = current.filter(
        F.col("transaction_date").isNotNull()
        & F.col("amount").isNotNull()
        & (F.col("status") == "Completed")
    )
    signed = F.when(txn_type() == "credit", F.col("amount")).otherwise(-F.col("amount"))
    rows = done.select("transaction_id", "account_id", "transaction_date", "_txn_ts", signed.alias("signed"))
    summed = rank_and_running_sum(
        rows,
        ["account_id"],
        [F.col("_txn_ts"), F.col("transaction_id")],
        month_bucket(F.col("_txn_ts")),
        value="signed",
        sum_col="running_total",
    )
    return summed.select("transaction_id", "account_id", "transaction_date", "signed", "running_total")


def top_accounts_per_branch(transactions: DataFrame, accounts: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` accounts by total amount in each branch (ties by account id)."""
    totals = transactions.groupBy("account_id").agg(F.sum("amount").alias("total_amount"))
    placed = totals.join(accounts.select("account_id", "branch_id"), "account_id")
    w = Window.partitionBy("branch_id").orderBy(
        F.col("total_amount").desc_nulls_last(), F.col("account_id")
    )
    ranked = placed.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("branch_id", F.col("rank").cast("int"), "account_id", "total_amount")


def account_medians(transactions: DataFrame) -> DataFrame:
    """Exact median amount per account without gathering an account in one task.

    Amounts are counted per account and magnitude class first. The counts
    tell which one or two classes hold the middle rows, and only the rows of
    those are ordered; the median is the mean of the one or two middle rows.
    """
    amounts = transactions.select("account_id", "amount", magnitude_bucket(F.col("amount")).alias("_class"))
    account = Window.partitionBy("account_id")
    before = account.orderBy("_class").rowsBetween(Window.unboundedPreceding, -1)
    rows = F.sum("_n").over(account)
    counts = amounts.groupBy("account_id", "_class").agg(F.count(F.lit(1)).alias("_n")).select(
        "account_id",
        "_class",
        "_n",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.floor((rows + 1) / 2).alias("_low"),
        F.ceil((rows + 1) / 2).alias("_high"),
    )
    central = counts.filter(
        (F.col("_before") < F.col("_high")) & (F.col("_before") + F.col("_n") >= F.col("_low"))
    ).drop("_n")
    rank = F.row_number().over(Window.partitionBy("account_id", "_class").orderBy("amount")) + F.col("_before")
    middle = amounts.join(central, ["account_id", "_class"]).withColumn("_rank", rank)
    middle = middle.filter((F.col("_rank") == F.col("_low")) | (F.col("_rank") == F.col("_high")))
    return middle.groupBy("account_id").agg(F.avg("amount").alias("median"))


def large_transaction_alerts(
    current: DataFrame, factor: float = 10.0, floor_amount: float = 10_000.0
) -> DataFrame:
    """Transactions above ``factor`` times their account's median and at least ``floor_amount``."""
    amounts = current.filter(F.col("amount").isNotNull())
    medians = account_medians(amounts).filter(F.col("median") > 0)
    flagged = amounts.join(medians, "account_id").filter(
        (F.col("amount") > factor * F.col("median")) & (F.col("amount") >= floor_amount)
    )
    return flagged.select(
        "transaction_id",
        "account_id",
        "amount",
        "median",
        (F.col("amount") / F.col("median")).alias("ratio"),
    )


def transfers(transactions: DataFrame) -> DataFrame:
    return transactions.filter(
        (txn_type() == "transfer") & F.col("counterparty_accountid").isNotNull()
    )


def transfer_flows_between_branches(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transfers and money moved per (source branch, destination branch)."""
    pairs = transfers(transactions).groupBy("account_id", "counterparty_accountid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    src = accounts.select("account_id", F.col("branch_id").alias("from_branch"))
    dst = accounts.select(
        F.col("account_id").alias("counterparty_accountid"), F.col("branch_id").alias("to_branch")
    )
    flows = pairs.join(src, "account_id").join(dst, "counterparty_accountid")
    return flows.groupBy("from_branch", "to_branch").agg(
        F.sum("n").cast("bigint").alias("transfers"), F.sum("amount").alias("total_amount")
    )


def transaction_amount_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of amount per channel, with exact row counts.

    ``percentile_approx`` keeps a mergeable quantile sketch per task;
    ``accuracy`` 10,000 bounds the rank error at 0.01% of the rows.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        transactions.filter(F.col("amount").isNotNull())
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "channel",
            "rows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def heavy_hitter_accounts(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``share`` of all transaction rows.

    Counting per account is a partial aggregate (each task ships one
    counter per account it saw) and the total is a scalar subquery over
    those counts, so the counts reported are exact, well inside the
    allowed error, and transactions are read once.
    """
    counts = transactions.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.filter(F.col("rows") >= total * F.lit(share))


def transfer_network_components(transactions: DataFrame) -> DataFrame:
    """Connected groups of accounts linked by transfers, with size and money moved."""
    edges = transfers(transactions).select(
        "account_id", "counterparty_accountid", "amount"
    )
    links = edges.select("account_id", "counterparty_accountid").distinct()
    comps = connected_components(links, "account_id", "counterparty_accountid")
    nodes = links.select(F.col("account_id").alias("node")).unionByName(
        links.select(F.col("counterparty_accountid").alias("node"))
    ).distinct()
    placed = nodes.join(comps, "node", "left").select(
        F.col("node").alias("account_id"), F.coalesce("component", "node").alias("component_id")
    )
    per_account = edges.groupBy("account_id").agg(F.sum("amount").alias("moved"))
    totals = (
        placed.join(per_account, "account_id", "left")
        .groupBy("component_id")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sum("moved").alias("volume"))
    )
    return placed.join(totals, "component_id").select("account_id", "component_id", "accounts", "volume")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

_TRANSACTION_COLUMNS = (
    "transaction_id, account_id, transaction_date, amount, transaction_type, channel, "
    "counterparty_accountid, description, status, ingested_at, year, month"
)

TRANSACTIONS_UPSERT_SQL = f"SELECT {_TRANSACTION_COLUMNS} FROM ({CURRENT_TRANSACTIONS_SQL})"

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(year(Transaction_Date) AS INT) AS year, CAST(month(Transaction_Date) AS INT) AS month,
       band, count(*) AS rows, CAST(max(delay) AS DOUBLE) / 3600000000 AS max_delay_hours
FROM (SELECT Transaction_Date, epoch_us(Ingested_At) - epoch_us(Transaction_Date) AS delay,
             CASE WHEN epoch_us(Ingested_At) - epoch_us(Transaction_Date) < 0 THEN 'early'
                  WHEN epoch_us(Ingested_At) - epoch_us(Transaction_Date) < 86400000000 THEN 'on_time'
                  WHEN epoch_us(Ingested_At) - epoch_us(Transaction_Date) < 30 * 86400000000 THEN 'late'
                  ELSE 'very_late' END AS band
      FROM transactions_raw WHERE Transaction_Date IS NOT NULL)
GROUP BY ALL
"""

ACCOUNT_MONTHLY_ACTIVITY_SQL = with_clean_tables(
    """
SELECT account_id, year, month,
       coalesce(sum(CASE WHEN lower(trim(transaction_type)) = 'debit' THEN amount END), CAST(0 AS DOUBLE)) AS debits,
       coalesce(sum(CASE WHEN lower(trim(transaction_type)) = 'credit' THEN amount END), CAST(0 AS DOUBLE)) AS credits,
       coalesce(sum(CASE WHEN lower(trim(transaction_type)) = 'transfer' THEN amount END), CAST(0 AS DOUBLE)) AS transfers_out,
       count(*) AS txn_count
FROM transactions_clean WHERE transaction_date IS NOT NULL GROUP BY ALL
""",
    "transactions_clean",
)

BRANCH_MONTHLY_VOLUME_SQL = with_clean_tables(
    """
SELECT a.branch_id, t.year, t.month, count(*) AS txn_count, sum(t.amount) AS total_amount,
       count(DISTINCT t.account_id) AS active_accounts
FROM transactions_clean t JOIN accounts_clean a ON t.account_id = a.account_id
WHERE t.transaction_date IS NOT NULL
GROUP BY ALL
""",
    "transactions_clean",
    "accounts_clean",
)

DORMANT_ACCOUNTS_SQL = with_clean_tables(
    """
WITH last AS (SELECT account_id, max(transaction_date) AS last_txn_date FROM transactions_clean GROUP BY 1),
cutoff AS (SELECT max(transaction_date) AS as_of FROM transactions_clean)
SELECT a.account_id, a.customer_id, a.branch_id, l.last_txn_date,
       CAST(date_diff('day', l.last_txn_date, cutoff.as_of) AS INT) AS days_idle
FROM accounts_clean a LEFT JOIN last l ON a.account_id = l.account_id CROSS JOIN cutoff
WHERE l.last_txn_date IS NULL OR l.last_txn_date < CAST(cutoff.as_of - INTERVAL 365 DAY AS DATE)
""",
    "transactions_clean",
    "accounts_clean",
)

DUPLICATE_TRANSACTION_REPORT_SQL = """
SELECT Transaction_Id AS transaction_id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions,
       CASE WHEN count(*) = 1 THEN 'exact' ELSE 'conflicting' END AS kind,
       min(Ingested_At) AS first_ingested, max(Ingested_At) AS last_ingested
FROM (SELECT *, count(*) AS c FROM transactions_raw WHERE Transaction_Id IS NOT NULL GROUP BY ALL)
GROUP BY Transaction_Id HAVING sum(c) > 1
"""

RUNNING_BALANCE_SQL = f"""
SELECT transaction_id, account_id, transaction_date, signed,
       sum(signed) OVER (PARTITION BY account_id ORDER BY txn_ts, transaction_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM (SELECT *, CASE WHEN lower(trim(transaction_type)) = 'credit' THEN amount ELSE -amount END AS signed
      FROM ({CURRENT_TRANSACTIONS_SQL})
      WHERE transaction_date IS NOT NULL AND amount IS NOT NULL AND status = 'Completed')
"""

TOP_ACCOUNTS_PER_BRANCH_SQL = with_clean_tables(
    """
SELECT branch_id, CAST(rk AS INT) AS rank, account_id, total_amount
FROM (SELECT a.branch_id, t.account_id, t.total_amount,
             row_number() OVER (PARTITION BY a.branch_id ORDER BY t.total_amount DESC NULLS LAST, t.account_id) AS rk
      FROM (SELECT account_id, sum(amount) AS total_amount FROM transactions_clean GROUP BY 1) t
      JOIN accounts_clean a ON t.account_id = a.account_id)
WHERE rk <= 5
""",
    "transactions_clean",
    "accounts_clean",
)

LARGE_TRANSACTION_ALERTS_SQL = f"""
WITH cur AS ({CURRENT_TRANSACTIONS_SQL}),
med AS (SELECT account_id, median(amount) AS median FROM cur WHERE amount IS NOT NULL GROUP BY 1)
SELECT c.transaction_id, c.account_id, c.amount, m.median, c.amount / m.median AS ratio
FROM cur c JOIN med m ON c.account_id = m.account_id
WHERE m.median > 0 AND c.amount > 10 * m.median AND c.amount >= 10000
"""

TRANSFER_FLOWS_BETWEEN_BRANCHES_SQL = with_clean_tables(
    """
SELECT s.branch_id AS from_branch, d.branch_id AS to_branch, count(*) AS transfers,
       sum(t.amount) AS total_amount
FROM transactions_clean t
JOIN accounts_clean s ON t.account_id = s.account_id
JOIN accounts_clean d ON t.counterparty_accountid = d.account_id
WHERE lower(trim(t.transaction_type)) = 'transfer' AND t.counterparty_accountid IS NOT NULL
GROUP BY ALL
""",
    "transactions_clean",
    "accounts_clean",
)

HEAVY_HITTER_ACCOUNTS_SQL = with_clean_tables(
    """
SELECT account_id, count(*) AS rows FROM transactions_clean GROUP BY account_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM transactions_clean)
""",
    "transactions_clean",
)
