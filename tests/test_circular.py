"""Loops of transfers among a few busy accounts. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from ledgerlake.plans.circular import circular_transfers
from tests.conftest import spark_rows

SCHEMA = (
    "transaction_id long, account_id long, counterparty_accountid long, _txn_ts timestamp_ntz, "
    "amount double, transaction_type string, status string"
)


def test_loops_match_all_chains(spark):
    rng = random.Random(5)
    day = lambda: dt.datetime(2023, 1, 1) + dt.timedelta(days=rng.randrange(600))
    rows = []
    for k in range(160):
        source, target = rng.choice([0, *range(9)]), rng.choice([0, None, *range(9)])
        kind, status = rng.choice(["Transfer", " transfer ", "TRANSFER", "Debit"]), rng.choice(["Completed"] * 5 + ["completed"])
        rows.append((k, source, target, rng.choice([day(), day(), day(), None]), rng.choice([None, float(k)]), kind, status))
    # The last day of a loop, and a moment later.
    start = dt.datetime(2023, 3, 1, 12)
    rows += [(200, 50, 51, start, 1.0, "transfer", "Completed"), (201, 51, 50, start + dt.timedelta(days=365), 2.0, "transfer", "Completed")]
    rows += [(202, 51, 50, start + dt.timedelta(days=365, microseconds=1), 2.0, "transfer", "Completed")]
    moves = [r for r in rows if r[2] not in (None, r[1]) and r[3] and r[5].strip().lower() == "transfer" and r[6] == "Completed"]
    want = []
    for size in (2, 3):
        for chain in itertools.permutations(moves, size):
            linked = all(a[2] == b[1] and a[3] < b[3] for a, b in itertools.pairwise(chain)) and chain[-1][2] == chain[0][1]
            if linked and len({r[1] for r in chain}) == size and chain[-1][3] - chain[0][3] <= dt.timedelta(days=365):
                first, last = chain[0], chain[-1]
                ids = [r[0] for r in chain] + [None] * (3 - size)
                want.append((*ids, first[1], first[3], last[3], first[4], last[4]))
    assert {r[2] is None for r in want} == {True, False} and (200, 201) in {r[:2] for r in want}
    key = lambda r: (r[0], r[1], r[2] or -1)
    assert sorted(map(tuple, spark_rows(circular_transfers(spark.createDataFrame(rows, SCHEMA)))), key=key) == sorted(want, key=key)
    assert circular_transfers(spark.createDataFrame([], SCHEMA)).collect() == []
