"""Runnable jobs: each takes a SparkSession and a landing folder.

The landing folder holds the landed extracts as ``<table>.parquet``
(``accounts_raw``, ``branches_raw``, ``customers_raw``,
``transactions_raw``, ``loans_raw``, ``credits_raw``, ``file_listings``,
``landed_archives``). Every job returns a DataFrame; jobs that store
tables write them under the run's workspace (see
:mod:`ledgerlake.workspace`) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import cleaning, columns
from ledgerlake.operators.quality import rule_counts
from ledgerlake.plans import (
    accounts,
    activity,
    bronze,
    circular,
    credit,
    customers,
    deliveries,
    forecast,
    integrity,
    loans,
    models,
    month_end,
    pipeline,
    reports,
    silver,
    storage,
    upserts,
)
from ledgerlake.sinks.tables import store_table
from ledgerlake.sources import landing
from ledgerlake.sources.files import LandingTables
from ledgerlake.streaming import transactions as streams
from ledgerlake.workspace import Workspace


class Clean:
    """Lazily built clean tables of one landing folder (nothing is cached).

    Only accounts and customers keep one row per key, so only their scans
    carry each row's stored position.
    """

    def __init__(self, spark: SparkSession, landing_dir: str):
        self.raw = LandingTables(spark, landing_dir)

    def accounts(self) -> DataFrame:
        return silver.silver_accounts(self.raw.accounts)

    def branches(self) -> DataFrame:
        return silver.silver_branches(self.raw.read("branches_raw", position=False))

    def customers(self) -> DataFrame:
        return silver.silver_customers(self.raw.customers)

    def transactions(self) -> DataFrame:
        return silver.silver_transactions(self.raw.read("transactions_raw", position=False))

    def loans(self, repair: bool = False) -> DataFrame:
        return silver.silver_loans(self.raw.read("loans_raw", position=False), repair)

    def credit(self, repair: bool = False) -> DataFrame:
        return silver.silver_credit(self.raw.read("credits_raw", position=False), repair)


def _store_recipe(spark: SparkSession, landing_dir: str, recipe: silver.Recipe) -> DataFrame:
    ws = Workspace(spark, landing_dir)
    return store_table(
        recipe.clean(),
        ws,
        recipe.table,
        recipe.comment,
        recipe.properties,
        recipe.partition_by,
    )


# Bronze loads ---------------------------------------------------------------


def _bronze(spark: SparkSession, landing_dir: str, kind: str, table: str) -> DataFrame:
    ws = Workspace(spark, landing_dir)
    return bronze.load_bronze(spark, ws, kind, LandingTables(spark, landing_dir).paths(table))


def bronze_accounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the landed accounts extract unchanged as table accounts_raw."""
    return _bronze(spark, landing_dir, "accounts", "accounts_raw")


def bronze_branches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the landed branches extract unchanged as table branches_raw."""
    return _bronze(spark, landing_dir, "branches", "branches_raw")


def bronze_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the landed customers extract unchanged as table customers_raw."""
    return _bronze(spark, landing_dir, "customers", "customers_raw")


def bronze_transactions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the landed transactions extract unchanged as table transactions_raw."""
    return _bronze(spark, landing_dir, "transactions", "transactions_raw")


def bronze_loans(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the first landed loans partition as table loans_raw; spaces in names become '_'."""
    return _bronze(spark, landing_dir, "loans", "loans_raw")


def bronze_credit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the landed credit JSON extract as table credits_raw; spaces in names become '_'."""
    return _bronze(spark, landing_dir, "credit", "credits_raw")


# Silver tables --------------------------------------------------------------


def silver_accounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean accounts (one row per account, typed dates, ids required), stored as accounts_clean."""
    raw = LandingTables(spark, landing_dir)
    return _store_recipe(spark, landing_dir, silver.accounts_recipe(raw.accounts))


def silver_branches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean branches (ids required), stored as branch_clean partitioned by city."""
    raw = LandingTables(spark, landing_dir)
    return _store_recipe(spark, landing_dir, silver.branches_recipe(raw.branches))


def silver_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean customers (one row per customer), stored as customers_clean.

    Bad phones stay; how many rows passed and failed each rule is stored as
    customers_quality.
    """
    recipe = silver.customers_recipe(LandingTables(spark, landing_dir).customers)
    store_table(
        rule_counts(recipe.checked(), recipe.rules, recipe.table),
        Workspace(spark, landing_dir),
        "customers_quality",
        "Passed and failed rows per data-quality rule of the clean customers",
        {"quality": "silver"},
    )
    return _store_recipe(spark, landing_dir, recipe)


def silver_transactions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean transactions with year and month, stored as transactions_clean partitioned by them."""
    raw = LandingTables(spark, landing_dir)
    return _store_recipe(spark, landing_dir, silver.transactions_recipe(raw.transactions))


def silver_loans(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean loans (sentinel amounts flagged, numbers filled, dates typed), stored as loans_clean."""
    raw = LandingTables(spark, landing_dir)
    return _store_recipe(spark, landing_dir, silver.loans_recipe(raw.loans))


def silver_credit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean credit pulls (scaled and zero scores repaired), stored as credit_clean."""
    raw = LandingTables(spark, landing_dir)
    return _store_recipe(spark, landing_dir, silver.credit_recipe(raw.credits))


def silver_loans_repaired(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean loans with one spelling of 'Other', missing purposes as 'Other', no customer 0."""
    return Clean(spark, landing_dir).loans(repair=True)


def silver_credit_repaired(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean credit pulls where a missing score counts as 300."""
    return Clean(spark, landing_dir).credit(repair=True)


# Standing reports -----------------------------------------------------------


def account_types_by_branch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current, savings and business accounts per branch (NULL where a branch has none)."""
    return reports.account_types_by_branch(Clean(spark, landing_dir).accounts())


def multi_loan_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers with more than one loan row, with loan and monthly-debt totals."""
    return reports.multi_loan_customers(Clean(spark, landing_dir).loans())


def loan_purposes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct loan purposes."""
    return reports.loan_purposes(Clean(spark, landing_dir).loans())


def monthly_loan_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly loan amounts for five purposes, in time order."""
    return reports.monthly_loan_trend(Clean(spark, landing_dir).loans())


def monthly_loan_trend_repaired(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly loan amounts for five purposes over the repaired loans."""
    return reports.monthly_loan_trend(Clean(spark, landing_dir).loans(repair=True))


def _branch_tiers(spark: SparkSession, landing_dir: str, repair: bool) -> DataFrame:
    clean = Clean(spark, landing_dir)
    return reports.branch_tiers(
        clean.transactions(), clean.accounts(), clean.credit(), clean.branches(), repair
    )


def branch_tiers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Transaction-weighted average credit score and transactions per branch, with its tier."""
    return _branch_tiers(spark, landing_dir, repair=False)


def branch_tiers_repaired(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Branch tiers with the gaps between tier bounds closed."""
    return _branch_tiers(spark, landing_dir, repair=True)


def below_average_credit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct customer and score pairs below the mean of all scores."""
    return reports.below_average_credit(Clean(spark, landing_dir).credit())


# Column and value operators over the raw tables --------------------------------


def sanitize_column_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How each raw column name normalises, and whether it collides."""
    raw = LandingTables(spark, landing_dir)
    tables = {name: raw.read(name, position=False) for name in LandingTables.NAMES[:6]}
    return columns.column_name_report(spark, tables)


def placeholder_to_null(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw accounts with every text cell that is exactly '?' made NULL."""
    return cleaning.placeholder_to_null(LandingTables(spark, landing_dir).read("accounts_raw", False))


def normalize_dates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each distinct landed date text with its date, if it is one."""
    raw = LandingTables(spark, landing_dir)
    texts = (
        raw.read("accounts_raw", False)
        .select(F.col("Account_Created").alias("text"))
        .unionByName(raw.read("loans_raw", False).select(F.col("Loan_Sanctioned_Date").alias("text")))
    )
    return pipeline.date_text_report(texts)


def type_aware_fill(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw loans with text gaps filled with 'missing data' and number gaps with 0."""
    loans = LandingTables(spark, landing_dir).read("loans_raw", False)
    return cleaning.fill_by_type(loans, silver.MISSING_TEXT, 0)


# Pipeline --------------------------------------------------------------------


def _extract_paths(spark: SparkSession, landing_dir: str) -> dict[str, list[str]]:
    landed = LandingTables(spark, landing_dir)
    return {kind: landed.paths(name) for kind, (name, _) in pipeline.LOAD_ORDER.items()}


def silver_quality_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Passed and failed rows per data-quality rule of the six clean tables."""
    raw = LandingTables(spark, landing_dir)
    frames = {kind: raw.read(name) for kind, (name, _) in pipeline.LOAD_ORDER.items()}
    return pipeline.quality_report(pipeline.recipes(frames))


def report_views(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Create the report views over the stored clean tables and list them."""
    ws = Workspace(spark, landing_dir)
    for job in (silver_accounts, silver_branches, silver_credit, silver_customers, silver_loans, silver_transactions):
        job(spark, landing_dir)
    return pipeline.report_views(spark, ws)


def banking_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run the whole load (raw, clean, quality counts, views); row count per clean table."""
    ws = Workspace(spark, landing_dir)
    return pipeline.refresh(spark, ws, _extract_paths(spark, landing_dir))


# Landing area ------------------------------------------------------------------


def landing_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed files as path, name, size and modification time."""
    return landing.file_manifest(LandingTables(spark, landing_dir).landed_archives)


def landing_reconcile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each landed or uploaded path marked matched, missing, unexpected or different."""
    return landing.manifest_reconcile(LandingTables(spark, landing_dir).file_listings)


def archive_expand(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Expand the landed archives once into a stored table (members and
    quarantined problems), write every safe member out as a landing file
    under the workspace, and return the members."""
    ws = Workspace(spark, landing_dir)
    expanded = landing.expand_archives(LandingTables(spark, landing_dir).landed_archives)
    stored = store_table(
        expanded,
        ws,
        "archive_members",
        "Members of the landed ZIP archives; rows with a problem are quarantined",
        {"quality": "bronze"},
    )
    members = landing.archive_members(stored)
    store_table(
        landing.write_member_files(members, _file_uri(ws.path("expanded"))),
        ws,
        "archive_member_files",
        "Landing files written from the archive members",
        {"quality": "bronze"},
    )
    return members


def _file_uri(path: str) -> str:
    """A URI ``pyarrow.fs`` understands for a workspace path (``file:/x`` -> ``file:///x``)."""
    if "://" in path:
        return path
    if path.startswith("file:"):
        path = path[len("file:"):]
    return "file://" + path


def _deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    return LandingTables(spark, landing_dir).read("landed_extracts", position=False)


def landed_extracts_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load every delivered archive of extracts into raw and clean tables, in a
    database of their own; records and control total per archive and table."""
    ws = Workspace(spark, f"{landing_dir.rstrip('/')}/landed_extracts")
    return deliveries.refresh_from_deliveries(ws, _deliveries(spark, landing_dir))


def delivery_withdrawal(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the delivered archives, then withdraw the one delivered last; every table's
    rows and control total before and after. The tables are apart from those of
    :func:`landed_extracts_refresh`, which keep the delivery."""
    ws = Workspace(spark, f"{landing_dir.rstrip('/')}/landed_extracts/corrected")
    landed = _deliveries(spark, landing_dir)
    deliveries.refresh_from_deliveries(ws, landed)
    return deliveries.withdraw_delivery(ws, deliveries.latest_delivery(ws, landed))


# Accounts ----------------------------------------------------------------------


def kyc_overdue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Active accounts whose KYC review is missing or more than two years old."""
    return accounts.kyc_overdue(Clean(spark, landing_dir).accounts())


def monthly_new_accounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accounts opened per branch and month, with a running total per branch."""
    return accounts.monthly_new_accounts(Clean(spark, landing_dir).accounts())


def accounts_per_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers by number of accounts held, and how many hold a business account."""
    return accounts.accounts_per_customer(Clean(spark, landing_dir).accounts())


def branch_city_normalization(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Canonical branch cities with their spellings and branches."""
    return accounts.branch_city_normalization(Clean(spark, landing_dir).branches())


def accounts_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge accounts into the current-state table (latest KYC update wins) and return it."""
    ws = Workspace(spark, landing_dir)
    batch = accounts.accounts_current_state(LandingTables(spark, landing_dir).accounts)
    newest_first = [F.col(accounts.KYC_TIME).desc_nulls_last()]
    return upserts.merge_latest(ws, "accounts_current", batch, ["account_id"], newest_first).drop(accounts.KYC_TIME)


def accounts_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge the accounts extract into the stored versions and rebuild table
    accounts_history: every version with the time span in which it was valid."""
    ws = Workspace(spark, landing_dir)
    batch = accounts.account_versions(LandingTables(spark, landing_dir).accounts)
    versions = upserts.merge_latest(ws, "accounts_versions", batch, ["account_id", accounts.VALID_FROM], [])
    history = accounts.accounts_history(versions)
    return store_table(history, ws, "accounts_history", "Every version of every account, with its time span", {"quality": "silver"})


# Customers ---------------------------------------------------------------------


def customer_age_bands(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers per city and age band."""
    return customers.customer_age_bands(Clean(spark, landing_dir).customers())


def contact_quality_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each customer's phone and e-mail classified as valid, invalid or missing."""
    return customers.contact_quality_report(Clean(spark, landing_dir).customers())


def customer_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One profile row per customer: accounts, balance, loans, latest score, transactions."""
    clean = Clean(spark, landing_dir)
    return customers.customer_profile(
        clean.customers(), clean.accounts(), clean.loans(), clean.credit(), clean.transactions()
    )


def customer_identity_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer ids grouped transitively by shared phone numbers and e-mails."""
    return customers.customer_identity_clusters(LandingTables(spark, landing_dir).read("customers_raw", False))


def customer_master(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One record per person with the accounts and loans of all of the person's customer
    ids; which id belongs to whom is stored as table customer_persons."""
    clean = Clean(spark, landing_dir)
    persons = store_table(
        customer_identity_clusters(spark, landing_dir).select("customer_id", F.col("cluster_id").alias("person_id")),
        Workspace(spark, landing_dir),
        "customer_persons",
        "The person behind each customer id",
        {"quality": "silver"},
    )
    return customers.customer_master(persons, clean.customers(), clean.accounts(), clean.loans())


# Loans -------------------------------------------------------------------------


def loan_status_by_purpose(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Charge-off rate per loan purpose and term."""
    return loans.loan_status_by_purpose(Clean(spark, landing_dir).loans())


def branch_loan_exposure(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loan amount per home branch (the branch of each borrower's oldest account)."""
    clean = Clean(spark, landing_dir)
    return loans.branch_loan_exposure(clean.loans(), clean.accounts())


def branch_loan_exposure_by_city(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Loan amount per canonical city of the home branches."""
    exposure = branch_loan_exposure(spark, landing_dir)
    return loans.branch_loan_exposure_by_city(exposure, Clean(spark, landing_dir).branches())


def loan_score_at_sanction(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each loan with the credit score known on the day it was sanctioned."""
    clean = Clean(spark, landing_dir)
    return loans.loan_score_at_sanction(clean.loans(), clean.credit())


def debt_to_income(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Debt-to-income ratio and band per borrower."""
    return loans.debt_to_income(Clean(spark, landing_dir).loans())


def loan_trend_by_home_ownership(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly loans and amounts per home-ownership status and purpose."""
    return loans.loan_trend_by_home_ownership(Clean(spark, landing_dir).loans())


def loan_audit_sample(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A stratified random sample of up to 50 loans per purpose, with stratum sizes."""
    return loans.loan_audit_sample(Clean(spark, landing_dir).loans())


# Credit ------------------------------------------------------------------------


def latest_credit_score(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each customer's most recent credit pull and number of pulls."""
    return credit.latest_credit_score(Clean(spark, landing_dir).credit())


def credit_score_bands(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers per band of their latest credit score."""
    return credit.credit_score_bands(Clean(spark, landing_dir).credit())


def credit_score_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Change in score between each customer's successive pulls."""
    return credit.credit_score_changes(Clean(spark, landing_dir).credit())


# Transactions ------------------------------------------------------------------


def late_arrival_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Transactions per month and lateness band, with the largest delay."""
    return activity.late_arrival_report(LandingTables(spark, landing_dir).read("transactions_raw", False))


def account_monthly_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Debits, credits, outgoing transfers and counts per account and month."""
    return activity.account_monthly_activity(Clean(spark, landing_dir).transactions())


def branch_monthly_volume(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Transactions, amount and active accounts per branch and month."""
    clean = Clean(spark, landing_dir)
    return activity.branch_monthly_volume(clean.transactions(), clean.accounts())


def month_end_restatement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each branch's monthly figures as known at the close and after late and corrected rows."""
    raw = LandingTables(spark, landing_dir).transactions
    return month_end.month_end_restatement(silver.transactions_recipe(raw).passed(), Clean(spark, landing_dir).accounts())


def branch_volume_forecast(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Expected and actual transactions per branch in the last quarter of 2024, as of its first day."""
    clean = Clean(spark, landing_dir)
    return forecast.branch_volume_forecast(clean.transactions(), clean.accounts())


def approx_active_accounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct active accounts per branch and month."""
    clean = Clean(spark, landing_dir)
    return activity.approx_active_accounts(clean.transactions(), clean.accounts())


def dormant_accounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accounts without a transaction in the year before the latest transaction date."""
    clean = Clean(spark, landing_dir)
    return activity.dormant_accounts(clean.transactions(), clean.accounts())


def duplicate_transaction_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Transaction ids landed more than once: exact repeats or conflicting versions."""
    return activity.duplicate_transaction_report(LandingTables(spark, landing_dir).read("transactions_raw", False))


def running_balance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Running signed total of completed transactions per account in time order."""
    raw = LandingTables(spark, landing_dir).transactions
    return activity.running_balance(activity.transactions_current_state(raw, keep_timestamp=True))


def top_accounts_per_branch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The five accounts with the largest transaction amount in each branch."""
    clean = Clean(spark, landing_dir)
    return activity.top_accounts_per_branch(clean.transactions(), clean.accounts())


def large_transaction_alerts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Transactions above ten times their account's median amount (and at least 10,000)."""
    raw = LandingTables(spark, landing_dir).transactions
    return activity.large_transaction_alerts(activity.transactions_current_state(raw))


def transfer_flows_between_branches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Transfers and amounts per source and destination branch."""
    clean = Clean(spark, landing_dir)
    return activity.transfer_flows_between_branches(clean.transactions(), clean.accounts())


def transaction_amount_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th amount percentiles per channel."""
    return activity.transaction_amount_quantiles(Clean(spark, landing_dir).transactions())


def heavy_hitter_accounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accounts carrying at least 1% of all transaction rows."""
    return activity.heavy_hitter_accounts(Clean(spark, landing_dir).transactions())


def transfer_network_components(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Groups of accounts connected by transfers, with size and money moved."""
    return activity.transfer_network_components(Clean(spark, landing_dir).transactions())


def circular_transfers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Chains of two or three transfers that bring money back to the account it left."""
    raw = LandingTables(spark, landing_dir).transactions
    return circular.circular_transfers(activity.transactions_current_state(raw, keep_timestamp=True))


def orphan_references(spark: SparkSession, landing_dir: str) -> DataFrame:
    """References between clean tables that point to no row, per check."""
    clean = Clean(spark, landing_dir)
    return integrity.orphan_references(
        clean.transactions(), clean.accounts(), clean.customers(), clean.branches(), clean.loans(), clean.credit()
    )


def transactions_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge transactions into the current-state table (latest landed version wins) and return it."""
    ws = Workspace(spark, landing_dir)
    batch = activity.transactions_current_state(LandingTables(spark, landing_dir).transactions)
    return upserts.merge_latest(
        ws, "transactions_current", batch, ["transaction_id"], [F.col("ingested_at").desc_nulls_last()]
    )


# Storage -------------------------------------------------------------------------


def transactions_partitioned_write(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write clean transactions partitioned by year and month; rows per partition."""
    ws = Workspace(spark, landing_dir)
    return storage.write_partitioned_transactions(ws, Clean(spark, landing_dir).transactions())


def compacted_write(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rewrite clean transactions as files of at most a million rows; the rows read back."""
    ws = Workspace(spark, landing_dir)
    return storage.write_compacted_transactions(ws, Clean(spark, landing_dir).transactions())


def schema_evolving_append(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Append loans in two batches, the later adding columns; the table read back."""
    ws = Workspace(spark, landing_dir)
    return storage.append_evolving_loans(ws, Clean(spark, landing_dir).loans())


def transactions_incremental_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load transactions batch by batch in landing order, resuming after a stop."""
    ws = Workspace(spark, landing_dir)
    raw = LandingTables(spark, landing_dir).read("transactions_raw", position=False)
    return storage.incremental_transactions_load(ws, raw)


# Streaming -----------------------------------------------------------------------


def _transactions_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    raw = LandingTables(spark, landing_dir)
    schema = raw.read("transactions_raw", position=False).schema
    return streams.landing_stream(spark, raw.pattern("transactions_raw"), schema, raw.suffix("transactions_raw"))


def _stream_output(spark: SparkSession, ws: Workspace, name: str, columns: list[str] | None = None) -> DataFrame:
    out = spark.read.parquet(ws.table_path(name))
    return out.select(*columns) if columns else out


def transactions_stream_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream landed transaction files into the clean table, exactly once."""
    ws = Workspace(spark, landing_dir)
    stream = _transactions_stream(spark, landing_dir)
    streams.ingest(stream, ws.table_path("transactions_stream"), ws.progress_path("transactions_stream"))
    columns = Clean(spark, landing_dir).transactions().columns
    out = _stream_output(spark, ws, "transactions_stream")
    return out.select(*[F.col(c).cast("int").alias(c) if c in ("year", "month") else c for c in columns])


def transactions_stream_dedup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream transactions keeping the first landed copy of each id."""
    ws = Workspace(spark, landing_dir)
    stream = _transactions_stream(spark, landing_dir)
    log = ws.table_path("transactions_first_copies")
    streams.dedup(stream, log, ws.progress_path("transactions_first_copies"))
    schema = Clean(spark, landing_dir).transactions().schema
    return streams.first_copies(spark, log, schema)


def branch_daily_totals_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream daily transaction totals per branch, closing days after three days and counting later rows apart."""
    ws = Workspace(spark, landing_dir)
    stream = _transactions_stream(spark, landing_dir)
    log = ws.table_path("branch_daily_arrivals")
    accounts = silver_accounts(spark, landing_dir)
    streams.branch_daily_arrivals(stream, accounts, log, ws.progress_path("branch_daily_arrivals"))
    return streams.closed_days(spark, log)


# Models --------------------------------------------------------------------------


def loan_default_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Train a charge-off model on both loan extracts, store it, and score the held-out fifth of loans."""
    ws = Workspace(spark, landing_dir)
    clean = Clean(spark, landing_dir)
    second = silver.silver_loans(clean.raw.read("loans_partition_2_raw", position=False))
    both = clean.loans().unionByName(second)
    run = models.loan_default_model(both, clean.credit(), ws.model_path("loan_default"))
    models.save_metrics(spark, ws.model_path("loan_default_metrics"), run.metrics)
    return run.predictions


def credit_score_imputation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Predict missing latest credit scores from loans and accounts."""
    ws = Workspace(spark, landing_dir)
    clean = Clean(spark, landing_dir)
    run = models.credit_score_imputation(
        clean.credit(), clean.loans(), clean.accounts(), ws.model_path("credit_score_imputation")
    )
    models.save_metrics(spark, ws.model_path("credit_score_imputation_metrics"), run.metrics)
    return run.predictions


def customer_segments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """K-means customer segments from balances, activity, loans and score."""
    ws = Workspace(spark, landing_dir)
    clean = Clean(spark, landing_dir)
    run = models.customer_segments(
        clean.customers(),
        clean.accounts(),
        clean.transactions(),
        clean.loans(),
        clean.credit(),
        model_path=ws.model_path("customer_segments"),
    )
    models.save_metrics(spark, ws.model_path("customer_segments_metrics"), run.metrics)
    return run.predictions


def transaction_anomaly_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How unusual each transaction is for its account's amounts, channels and hours."""
    raw = LandingTables(spark, landing_dir).read("transactions_raw", position=False)
    clean = silver.silver_transactions(raw.withColumn("_txn_ts", F.col("Transaction_Date")))
    return models.transaction_anomaly_scores(clean)


def archive_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Archives that could not be read and members with unsafe names, with the reason."""
    expanded = landing.expand_archives(LandingTables(spark, landing_dir).landed_archives)
    return landing.quarantine(expanded)


def landing_reconcile_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed and uploaded paths per reconcile status."""
    return landing.reconcile_summary(landing_reconcile(spark, landing_dir))
