"""Learned models with Spark MLlib: loan default, score imputation,
customer segments, and unsupervised transaction anomaly scores.

Features are built with DataFrame aggregations (one row per loan or per
customer, joined on keys) and models are MLlib pipelines, so training and
scoring are distributed. Train/test splits hash a key rather than sample,
so a row's side of the split never changes between runs.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import drop_exact_repeats
from ledgerlake.plans.credit import latest_credit_score
from ledgerlake.plans.silver import SENTINEL_AMOUNT
from ledgerlake.workspace import shared_root

# Loan attributes used to predict a charge-off.
LOAN_NUMBERS = [
    "amount",
    "amount_unknown",
    "long_term",
    "annual_income",
    "monthly_debt",
    "debt_to_income",
    "months_since_last_delinquent",
    "years_of_credit_history",
    "number_of_open_accounts",
    "current_credit_balance",
    "credit_score",
]
LOAN_LABELS = ["home_ownership", "purpose", "years_in_current_job"]


def _reloaded(path: str) -> PipelineModel:
    """The stored pipeline, for scoring.

    A freshly fitted model keeps its training summary, which refers to the
    session; scoring with the stored copy keeps the session out of the
    tasks' closures.
    """
    return PipelineModel.load(path)


def holdout(key: Column, folds: int = 5) -> Column:
    """True for the last of ``folds`` equal hash buckets of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(folds)) == folds - 1


@dataclass
class ModelRun:
    predictions: DataFrame
    metrics: dict


def loan_features(loans: DataFrame, credit: DataFrame) -> DataFrame:
    """One row per distinct clean loan row: label, attributes and the customer's latest score.

    The sentinel amount becomes ``amount_unknown`` = 1 with ``amount`` 0; an
    unknown score is 0, which no known one is.
    """
    latest = latest_credit_score(credit).select("customer_id", "credit_score")
    unknown = F.col("current_loan_amount") == SENTINEL_AMOUNT
    derived = {
        "label": (F.col("loan_status") == "Charged Off").cast("double"),
        "amount": F.when(unknown, F.lit(0)).otherwise(F.col("current_loan_amount")),
        "amount_unknown": unknown,
        "long_term": F.coalesce(F.col("term") == "Long Term", F.lit(False)),
        "debt_to_income": F.when(F.col("annual_income") > 0, F.col("monthly_debt") * 12 / F.col("annual_income")).otherwise(0),
        "credit_score": F.coalesce("credit_score", F.lit(0)),
    }
    rows = drop_exact_repeats(loans).join(latest, "customer_id", "left").withColumns(derived)
    return rows.select("loan_id", "label", *(F.col(c).cast("double").alias(c) for c in LOAN_NUMBERS), *LOAN_LABELS)


def loan_checksum(loan_id: Column) -> Column:
    """CRC-32 of a loan id, by which loans are dealt into folds: the same on every run and machine."""
    return F.crc32(loan_id.cast("binary"))


def loan_default_model(loans: DataFrame, credit: DataFrame, model_path: str | None = None) -> ModelRun:
    """Learn from four fifths of the loans which are charged off, and score the last fifth.

    The depth of the forest is chosen by cross-validation among the loans it learns
    from. The fitted pipeline is saved to ``model_path`` when given.

    Returns loan_id, label and probability, one row per scored loan: a loan that
    landed with several contents is charged off if any of them says so, and has their
    mean probability. The metrics hold the area under the ROC curve of these rows.
    """
    shared_root(loans.sparkSession)
    data = loan_features(loans, credit).checkpoint()  # every fit reads it again
    held_out = loan_checksum(F.col("loan_id")) % 5 == 4
    indexed = [f"{c}_index" for c in LOAN_LABELS]
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=60, minInstancesPerNode=10, seed=7)
    stages = [
        StringIndexer(inputCols=LOAN_LABELS, outputCols=indexed, handleInvalid="keep"),
        VectorAssembler(inputCols=LOAN_NUMBERS + indexed, outputCol="features"),
        forest,
    ]
    validator = CrossValidator(
        estimator=Pipeline(stages=stages),
        estimatorParamMaps=ParamGridBuilder().addGrid(forest.maxDepth, [4, 8]).build(),
        evaluator=BinaryClassificationEvaluator(labelCol="label"),
        numFolds=3,
        foldCol="fold",
        parallelism=3,
    )
    fold = F.floor(loan_checksum(F.col("loan_id")) / 5 % 3).cast("int")
    model = validator.fit(data.filter(~held_out).withColumn("fold", fold)).bestModel
    if model_path:
        model.write().overwrite().save(model_path)
        model = _reloaded(model_path)
    scored = model.transform(data.filter(held_out)).withColumn("chance", vector_to_array("probability")[1])
    per_loan = scored.groupBy("loan_id").agg(F.max("label").alias("label"), F.avg("chance").alias("probability"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability").evaluate(per_loan)
    return ModelRun(per_loan.withColumn("label", F.col("label") == 1), {"test_auc": auc})


def customer_features(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per customer: loan and account aggregates (customer 0, 'no customer', excluded)."""
    lo = loans.filter(F.col("customer_id") != 0).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("loan_count"),
        F.avg(F.when(F.col("current_loan_amount") != SENTINEL_AMOUNT, F.col("current_loan_amount"))).alias("avg_amount"),
        F.max(F.when(F.col("annual_income") > 0, F.col("annual_income"))).alias("income"),
        F.sum("monthly_debt").alias("monthly_debt"),
        F.max("years_of_credit_history").alias("credit_history"),
        F.avg("months_since_last_delinquent").alias("delinquency"),
        F.avg("number_of_open_accounts").alias("open_accounts"),
        F.avg("current_credit_balance").alias("credit_balance"),
        F.avg((F.col("loan_status") == "Charged Off").cast("double")).alias("charged_off_share"),
    )
    acc = accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("account_count"),
        F.sum("balance").alias("balance"),
        F.avg(F.datediff(F.lit("2025-01-01").cast("date"), F.col("account_created"))).alias("account_age_days"),
    )
    return lo.join(acc, "customer_id", "full")


CUSTOMER_NUMBERS = [
    "loan_count",
    "avg_amount",
    "income",
    "monthly_debt",
    "credit_history",
    "delinquency",
    "open_accounts",
    "credit_balance",
    "charged_off_share",
    "account_count",
    "balance",
    "account_age_days",
]


def credit_score_imputation(
    credit: DataFrame, loans: DataFrame, accounts: DataFrame, model_path: str | None = None
) -> ModelRun:
    """Predict the score of customers whose latest pull has none.

    A Huber-loss linear regression on standardised loan and account
    features: scores have a long low tail (repaired scores such as 85.1),
    which a squared loss would chase. It learns from customers with a
    known latest score; a hashed fifth of them is held out to compare the
    model's mean absolute error with that of always predicting the mean.
    """
    latest = latest_credit_score(credit).select("customer_id", "credit_score")
    feats = customer_features(loans, accounts)
    known = latest.filter(F.col("credit_score").isNotNull()).join(feats, "customer_id")
    targets = latest.filter(F.col("credit_score").isNull()).select("customer_id").join(feats, "customer_id")
    imputed = [f"{c}_imp" for c in CUSTOMER_NUMBERS]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=CUSTOMER_NUMBERS, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LinearRegression(labelCol="credit_score", featuresCol="features", loss="huber", regParam=1.0),
        ]
    )
    held = holdout(F.col("customer_id"))
    train, test = known.filter(~held), known.filter(held)
    fitted = pipeline.fit(train)
    mean_score = train.agg(F.avg("credit_score")).first()[0]
    errors = fitted.transform(test).agg(
        F.avg(F.abs(F.col("prediction") - F.col("credit_score"))).alias("model_mae"),
        F.avg(F.abs(F.lit(mean_score) - F.col("credit_score"))).alias("mean_mae"),
    ).first()
    final = pipeline.fit(known)
    if model_path:
        final.write().overwrite().save(model_path)
        final = _reloaded(model_path)
    predicted = final.transform(targets).select(
        "customer_id", F.least(F.greatest(F.col("prediction"), F.lit(300.0)), F.lit(850.0)).alias("predicted_score")
    )
    return ModelRun(predicted, {"heldout_mae": errors["model_mae"], "mean_baseline_mae": errors["mean_mae"]})


SEGMENT_FEATURES = ["balance", "accounts", "transactions", "amount_moved", "loans", "loan_amount", "score"]


def customer_segments(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    loans: DataFrame,
    credit: DataFrame,
    k: int = 5,
    model_path: str | None = None,
) -> ModelRun:
    """K-means segments of customers from balances, activity, loans and score.

    Heavy-tailed measures are log-scaled, then standardised, so no single
    measure dominates the distance.
    """
    per_account = transactions.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.abs("amount")).alias("moved")
    )
    acc = (
        accounts.select("account_id", "customer_id", "balance")
        .join(per_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum("balance").alias("balance"),
            F.count(F.lit(1)).alias("accounts"),
            F.sum("n").alias("transactions"),
            F.sum("moved").alias("amount_moved"),
        )
    )
    lo = loans.filter(F.col("current_loan_amount") != SENTINEL_AMOUNT).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("current_loan_amount").alias("loan_amount")
    )
    score = latest_credit_score(credit).select("customer_id", F.col("credit_score").alias("score"))
    base = (
        customers.select("customer_id")
        .join(acc, "customer_id", "left")
        .join(lo, "customer_id", "left")
        .join(score, "customer_id", "left")
    )
    logged = base.select(
        "customer_id",
        *[
            (F.signum(F.coalesce(F.col(c), F.lit(0))) * F.log1p(F.abs(F.coalesce(F.col(c), F.lit(0)))))
            .cast("double")
            .alias(c)
            if c != "score"
            else F.col(c).cast("double").alias(c)
            for c in SEGMENT_FEATURES
        ],
    )
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["score"], outputCols=["score_filled"], strategy="median"),
            VectorAssembler(
                inputCols=[c if c != "score" else "score_filled" for c in SEGMENT_FEATURES],
                outputCol="raw_features",
            ),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=11, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(logged)
    cost = model.stages[-1].summary.trainingCost
    if model_path:
        model.write().overwrite().save(model_path)
        model = _reloaded(model_path)
    out = model.transform(logged).join(base.select("customer_id", *[F.col(c).alias(f"{c}_raw") for c in SEGMENT_FEATURES]), "customer_id")
    return ModelRun(
        out.select(
            "customer_id",
            F.col("segment").cast("int").alias("segment"),
            F.coalesce(F.col("balance_raw"), F.lit(0.0)).alias("balance"),
            F.coalesce(F.col("transactions_raw"), F.lit(0)).cast("bigint").alias("transactions"),
            F.coalesce(F.col("loans_raw"), F.lit(0)).cast("bigint").alias("loans"),
            F.col("score_raw").alias("latest_score"),
        ),
        {"k": k, "training_cost": cost},
    )


def transaction_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """How unusual each transaction is for its account, channel and hour.

    Three signals, each from per-account statistics:

    * ``amount_z``: z-score of log(1 + |amount|) against the account's mean
      and sample standard deviation;
    * ``channel_rarity``: -log of the share of the account's rows on this
      channel;
    * ``hour_rarity``: -log of the share of the account's rows in this hour
      of day.

    ``anomaly_score`` is the sum of ``|amount_z|`` and the two rarities.

    The profile is one linear plan: a grouping-sets aggregate computes the
    (account, channel), (account, hour) and (account) levels in a single
    pass with partial aggregation, and a second aggregate folds them into
    one row per account (count, mean and deviation of the log amount, and
    small maps of channel and hour counts: a few channels, 24 hours). The
    transactions are read twice in all, for the profile and to score each
    row with a single join on the account id, where adaptive execution
    splits the hot settlement account's side.
    """
    t = transactions.withColumns(
        {
            "hour": F.hour("_txn_ts"),
            "log_amount": F.log1p(F.abs(F.col("amount"))),
        }
    )
    levels = t.groupingSets(
        [["account_id", "channel"], ["account_id", "hour"], ["account_id"]],
        "account_id",
        "channel",
        "hour",
    ).agg(
        F.grouping_id().alias("level"),
        F.count(F.lit(1)).alias("n"),
        F.count("log_amount").alias("n_log"),
        F.sum("log_amount").alias("s"),
        F.sum(F.col("log_amount") * F.col("log_amount")).alias("ss"),
    )
    by_channel, by_hour, whole = F.col("level") == 1, F.col("level") == 2, F.col("level") == 3
    folded = levels.groupBy("account_id").agg(
        F.max(F.when(whole, F.col("n"))).alias("rows"),
        F.max(F.when(whole, F.col("n_log"))).alias("n_log"),
        F.max(F.when(whole, F.col("s"))).alias("s_log"),
        F.max(F.when(whole, F.col("ss"))).alias("ss_log"),
        F.map_from_entries(
            F.collect_list(F.when(by_channel, F.struct("channel", "n")))
        ).alias("channel_counts"),
        F.map_from_entries(
            F.collect_list(F.when(by_hour & F.col("hour").isNotNull(), F.struct("hour", "n")))
        ).alias("hour_counts"),
    )
    n_log, s_log, ss_log = F.col("n_log"), F.col("s_log"), F.col("ss_log")
    variance = F.when(n_log > 1, (ss_log - s_log * s_log / n_log) / (n_log - 1))
    profile = folded.select(
        "account_id",
        "rows",
        (s_log / n_log).alias("mean_log"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("std_log"),
        "channel_counts",
        "hour_counts",
    )
    scored = t.join(profile, "account_id")
    z = F.when(
        F.col("std_log") > 1e-12, (F.col("log_amount") - F.col("mean_log")) / F.col("std_log")
    ).otherwise(F.lit(0.0))
    channel_share = F.element_at("channel_counts", F.col("channel")) / F.col("rows")
    hour_share = F.element_at("hour_counts", F.col("hour")) / F.col("rows")
    return scored.select(
        "transaction_id",
        "account_id",
        "channel",
        F.col("hour").cast("int"),
        "amount",
        F.coalesce(z, F.lit(0.0)).alias("amount_z"),
        (-F.log(channel_share)).alias("channel_rarity"),
        F.coalesce(-F.log(hour_share), F.lit(0.0)).alias("hour_rarity"),
    ).withColumn(
        "anomaly_score", F.abs(F.col("amount_z")) + F.col("channel_rarity") + F.col("hour_rarity")
    )


def save_metrics(spark, path: str, metrics: dict) -> None:
    """Store a model run's metrics as one JSON row next to the model."""
    spark.createDataFrame([(json.dumps(metrics, sort_keys=True),)], "metrics string").write.mode(
        "overwrite"
    ).json(path)
