"""Queries without a fixed SQL answer, checked by brute force or by their error bounds."""

from __future__ import annotations

import io
import math
import re
import zipfile
import zlib

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans.silver import TRANSACTIONS_CLEAN_SQL, LOANS_CLEAN_SQL, with_clean_tables
from tests.conftest import data_dir, duck_rows
from tests.test_operators import _union_find


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landing_dir(request):
    return data_dir(request.param)


def test_customer_identity_clusters_match_union_find(spark, landing_dir):
    raw = pd.read_parquet(f"{landing_dir}/customers_raw.parquet")
    raw = raw[raw.Customer_Id.notna()]
    keys = []
    for cid, phone, email in zip(raw.Customer_Id, raw.Customer_Phone, raw.Email):
        if isinstance(phone, str):
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) >= 9:
                keys.append((int(cid), "p" + digits))
        if isinstance(email, str) and "@" in email:
            keys.append((int(cid), "e" + email.strip(" ").lower()))
    by_key: dict[str, list[int]] = {}
    for cid, k in keys:
        by_key.setdefault(k, []).append(cid)
    edges = [(ids[0], other) for ids in by_key.values() for other in ids[1:]]
    comp = _union_find(edges)
    ids = {int(c) for c in raw.Customer_Id}
    want = {c: comp.get(c, c) for c in ids}
    sizes = pd.Series(list(want.values())).value_counts().to_dict()
    got = {r.customer_id: (r.cluster_id, r.size) for r in jobs.customer_identity_clusters(spark, landing_dir).collect()}
    assert got == {c: (want[c], sizes[want[c]]) for c in ids}


def test_transfer_network_components_match_union_find(spark, landing_dir):
    rows = duck_rows(
        landing_dir,
        with_clean_tables(
            "SELECT account_id, counterparty_accountid, amount FROM transactions_clean "
            "WHERE lower(trim(transaction_type)) = 'transfer' AND counterparty_accountid IS NOT NULL",
            "transactions_clean",
        ),
    )
    comp = _union_find([(a, b) for a, b, _ in rows])
    nodes = {a for a, _, _ in rows} | {b for _, b, _ in rows}
    comp = {n: comp.get(n, n) for n in nodes}
    size = pd.Series(list(comp.values())).value_counts().to_dict()
    volume: dict[int, float] = {}
    for a, _, amount in rows:
        if amount is not None:
            volume[comp[a]] = volume.get(comp[a], 0.0) + amount
    got = {r.account_id: r for r in jobs.transfer_network_components(spark, landing_dir).collect()}
    assert set(got) == nodes
    for n in nodes:
        r = got[n]
        assert (r.component_id, r.accounts) == (comp[n], size[comp[n]])
        assert r.volume == pytest.approx(volume.get(comp[n]), rel=1e-9)


def test_archive_expand_matches_zipfile(spark, landing_dir):
    archives = pd.read_parquet(f"{landing_dir}/landed_archives.parquet")
    want = {}
    for path, content in zip(archives.path, archives.content):
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                members = {}
                for info in zf.infolist():
                    name = info.filename
                    if name.endswith("/") or name.startswith("/") or ".." in name.split("/"):
                        continue
                    members[(path, name)] = len(zf.read(info))
            want.update(members)
        except Exception:
            continue
    got = {(r.archive, r.member): r.size for r in jobs.archive_expand(spark, landing_dir).collect()}
    assert got == want


def test_transaction_amount_quantiles_within_rank_error(spark, landing_dir):
    amounts = duck_rows(
        landing_dir,
        with_clean_tables("SELECT channel, amount FROM transactions_clean WHERE amount IS NOT NULL", "transactions_clean"),
    )
    by_channel: dict[str, list[float]] = {}
    for ch, a in amounts:
        by_channel.setdefault(ch, []).append(a)
    got = {r.channel: r for r in jobs.transaction_amount_quantiles(spark, landing_dir).collect()}
    assert set(got) == set(by_channel)
    for ch, values in by_channel.items():
        values.sort()
        n = len(values)
        assert got[ch].rows == n
        for q, v in ((0.5, got[ch].p50), (0.9, got[ch].p90), (0.99, got[ch].p99)):
            exact_rank = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_approx_active_accounts_within_error(spark, landing_dir):
    exact = {
        (b, y, m): n
        for b, y, m, n in duck_rows(
            landing_dir,
            with_clean_tables(
                "SELECT a.branch_id, t.year, t.month, count(DISTINCT t.account_id) FROM transactions_clean t "
                "JOIN accounts_clean a ON t.account_id = a.account_id WHERE t.transaction_date IS NOT NULL GROUP BY ALL",
                "transactions_clean",
                "accounts_clean",
            ),
        )
    }
    got = {(r.branch_id, r.year, r.month): r.active_accounts for r in jobs.approx_active_accounts(spark, landing_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 1)


def test_loan_audit_sample_is_a_stratified_draw(spark, landing_dir):
    sample = jobs.loan_audit_sample(spark, landing_dir).toPandas()
    sizes = {
        p: n
        for p, n in duck_rows(landing_dir, with_clean_tables("SELECT purpose, count(*) FROM loans_clean GROUP BY 1", "loans_clean"))
    }
    counts = sample.groupby(sample.purpose.fillna("<null>")).size().to_dict()
    for p, n in sizes.items():
        key = "<null>" if p is None else p
        assert counts.get(key, 0) == min(n, 50)
        assert set(sample[sample.purpose.fillna("<null>") == key].stratum_rows) <= {n}
    clean_ids = {r[0] for r in duck_rows(landing_dir, with_clean_tables("SELECT loan_id FROM loans_clean", "loans_clean"))}
    assert set(sample.loan_id) <= clean_ids


def test_loan_default_model_scores_exactly_the_held_out_loans(spark):
    landing = data_dir("sf0.1")
    preds = jobs.loan_default_model(spark, landing).toPandas()
    loans = duck_rows(
        landing,
        """SELECT Loan_ID, bool_or(Loan_Status = 'Charged Off')
           FROM (SELECT * FROM loans_raw UNION ALL SELECT * FROM loans_partition_2_raw) WHERE Loan_ID IS NOT NULL GROUP BY 1""",
    )
    want = {loan_id: label for loan_id, label in loans if zlib.crc32(loan_id.encode()) % 5 == 4}
    assert len(preds) == len(want) and dict(zip(preds.loan_id, preds.label)) == want
    assert preds.probability.between(0, 1).all()
    # Area under the ROC curve: how often a charged-off loan ranks above another one.
    ranks = preds.probability.rank()
    bad = preds.label.sum()
    assert (ranks[preds.label].sum() - bad * (bad + 1) / 2) / (bad * (len(preds) - bad)) >= 0.6


def test_credit_score_imputation_beats_the_mean_bar(spark):
    landing = data_dir("sf0.01")
    preds = jobs.credit_score_imputation(spark, landing).toPandas()
    assert preds.predicted_score.between(300, 850).all()
    assert preds.customer_id.is_unique
    metrics = spark.read.json(jobs.Workspace(spark, landing).model_path("credit_score_imputation_metrics")).first()
    import json

    m = json.loads(metrics.metrics)
    assert m["heldout_mae"] <= 1.1 * m["mean_baseline_mae"]


def test_customer_segments_cover_every_customer(spark):
    landing = data_dir("sf0.001")
    seg = jobs.customer_segments(spark, landing).toPandas()
    customers = duck_rows(landing, with_clean_tables("SELECT customer_id FROM customers_clean", "customers_clean"))
    assert sorted(seg.customer_id) == sorted(c for (c,) in customers)
    assert seg.segment.between(0, 4).all()


def test_anomaly_scores_cover_every_clean_transaction(spark):
    landing = data_dir("sf0.001")
    scores = jobs.transaction_anomaly_scores(spark, landing)
    n = duck_rows(landing, with_clean_tables("SELECT count(*) FROM transactions_clean", "transactions_clean"))[0][0]
    assert scores.count() == n
    assert scores.filter(F.col("anomaly_score") < 0).count() == 0


def test_branch_daily_totals_equal_batch_totals_for_closed_days(spark):
    landing = data_dir("sf0.001")
    got = {(r.day, r.branch_id): (r.transactions, r.total_amount) for r in jobs.branch_daily_totals_stream(spark, landing).collect()}
    want = {
        (d, b): (n, s)
        for d, b, n, s in duck_rows(
            landing,
            with_clean_tables(
                "SELECT t.transaction_date, a.branch_id, count(*), sum(t.amount) FROM transactions_clean t "
                "JOIN accounts_clean a ON t.account_id = a.account_id WHERE t.transaction_date IS NOT NULL GROUP BY ALL",
                "transactions_clean",
                "accounts_clean",
            ),
        )
    }
    assert got and set(got) <= set(want)
    last_day = max(d for d, _ in want)
    for key, (n, s) in got.items():
        assert n == want[key][0]
        if want[key][1] is None:
            assert s is None
        else:
            assert s == pytest.approx(want[key][1], rel=1e-9, abs=1e-6)
    closed = {k for k in want if (last_day - k[0]).days > 3}
    assert closed <= set(got)


def test_archive_members_become_loadable_files(spark):
    landing = data_dir("sf0.01")
    members = jobs.archive_expand(spark, landing).count()
    ws = jobs.Workspace(spark, landing)
    files = spark.table(ws.qualified("archive_member_files")).collect()
    assert len(files) == members
    csv = next(r for r in files if r.member.endswith(".csv") and r.size > 0)
    loaded = spark.read.option("header", True).csv(csv.file)
    assert loaded.count() >= 0 and loaded.columns
    raw = spark.read.format("binaryFile").load(csv.file).first()
    assert raw.length == csv.size
