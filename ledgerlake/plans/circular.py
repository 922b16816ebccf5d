"""Money that comes back to the account it left, by way of one or two others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.activity import transfers
from ledgerlake.plans.silver import CURRENT_TRANSACTIONS_SQL
from ledgerlake.workspace import shared_root

#: A loop is closed within so many days of 24 hours.
LOOP_DAYS = 365


def _triangles(moves: DataFrame) -> DataFrame:
    """Triples (x, y, z) of accounts that all deal with each other, whatever the direction, each once.

    Every pair is held by its account with fewer partners, and only pairs held
    by one account are put together. A settlement account that deals with
    everybody holds next to none, so its partners never meet as all their pairs.
    """
    pairs = moves.select(F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")).distinct()
    partners = pairs.select(F.explode(F.array("a", "b")).alias("account")).groupBy("account").count()
    for side in "ab":
        size = partners.select(F.col("account").alias(side), F.col("count").alias(f"n_{side}"))
        pairs = pairs.join(size, side)
    ends = [F.struct(F.col(f"n_{side}").alias("n"), F.col(side).alias("id")) for side in "ab"]
    held = pairs.select(F.least(*ends)["id"].alias("x"), F.greatest(*ends)["id"].alias("other"))
    wedges = held.withColumnRenamed("other", "y").join(held.withColumnRenamed("other", "z"), "x").filter("y < z")
    return wedges.join(pairs.select(F.col("a").alias("y"), F.col("b").alias("z")), ["y", "z"]).select("x", "y", "z")


def circular_transfers(transactions: DataFrame, days: int = LOOP_DAYS) -> DataFrame:
    """Chains of two or three completed transfers that end where they began, one row each.

    ``transactions`` has one row per id, with the time of day as ``_txn_ts``. Each
    transfer is strictly later than the one before, the last at most ``days`` after
    the first. Loops of three are looked for only among accounts that form a triangle.
    """
    shared_root(transactions.sparkSession)
    completed = transfers(transactions).filter("status = 'Completed' AND _txn_ts IS NOT NULL AND counterparty_accountid != account_id")
    moves = completed.select(
        F.col("account_id").alias("source"), F.col("counterparty_accountid").alias("target"),
        F.struct(F.col("transaction_id").alias("id"), F.col("_txn_ts").alias("at"), "amount").alias("move"),
    ).checkpoint()  # read by every join below

    def leg(source: str, target: str, name: str) -> DataFrame:
        return moves.select(F.col("source").alias(source), F.col("target").alias(target), F.col("move").alias(name))

    def in_time(earlier: str, later: str):
        limit = F.col("first.at") + F.make_dt_interval(F.lit(days))
        return (F.col(f"{later}.at") > F.col(f"{earlier}.at")) & (F.col(f"{later}.at") <= limit)

    two = leg("a", "b", "first").join(leg("b", "a", "last"), ["a", "b"]).filter(in_time("first", "last"))
    orders = [F.struct(*(F.col(c).alias(n) for c, n in zip(order, "abc", strict=True))) for order in ("xyz", "yzx", "zxy", "xzy", "zyx", "yxz")]
    routes = _triangles(moves).select(F.inline(F.array(*orders)))
    three = routes.join(leg("a", "b", "first"), ["a", "b"]).join(leg("b", "c", "second"), ["b", "c"]).filter(in_time("first", "second"))
    three = three.join(leg("c", "a", "last"), ["c", "a"]).filter(in_time("second", "last"))
    loops = two.select("a", "first", F.col("last.id").alias("second_id"), F.lit(None).cast("bigint").alias("third_id"), "last")
    loops = loops.union(three.select("a", "first", "second.id", "last.id", "last"))
    return loops.select(
        F.col("first.id").alias("first_id"), "second_id", "third_id", F.col("a").alias("account_id"),
        F.col("first.at").alias("started"), F.col("last.at").alias("ended"),
        F.col("first.amount").alias("sent"), F.col("last.amount").alias("returned"),
    )


CIRCULAR_TRANSFERS_SQL = f"""
WITH moves AS (
  SELECT transaction_id AS id, account_id AS source, counterparty_accountid AS target, txn_ts AS at, amount
  FROM ({CURRENT_TRANSACTIONS_SQL})
  WHERE status = 'Completed' AND lower(trim(transaction_type)) = 'transfer' AND txn_ts IS NOT NULL
    AND counterparty_accountid != account_id)
SELECT f.id AS first_id, l.id AS second_id, CAST(NULL AS BIGINT) AS third_id, f.source AS account_id,
       f.at AS started, l.at AS ended, f.amount AS sent, l.amount AS returned
FROM moves f JOIN moves l ON l.source = f.target AND l.target = f.source
WHERE l.at > f.at AND l.at <= f.at + INTERVAL {LOOP_DAYS} DAY
UNION ALL
SELECT f.id, s.id, l.id, f.source, f.at, l.at, f.amount, l.amount
FROM moves f JOIN moves s ON s.source = f.target JOIN moves l ON l.source = s.target AND l.target = f.source
WHERE s.target != f.source AND s.at > f.at AND l.at > s.at AND l.at <= f.at + INTERVAL {LOOP_DAYS} DAY
"""
