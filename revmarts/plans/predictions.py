"""Predictive jobs: deal win probability, customer segments, churn risk and revenue forecast.

Models are fitted with Spark ML on the feeds themselves; every scoring step
is a projection over all rows, so the jobs grow with the data like the marts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmarts.functions import days_between, month_start
from revmarts.operators import learning
from revmarts.operators import payments as pay
from revmarts.schemas import TOTAL
from revmarts.sources.feeds import read_feed
from revmarts.sources.storage import cut_lineage
from revmarts.plans.customers import engagement

TRAIN_BEFORE = "2024-01-01"  # closed deals before this date train the win model
SEGMENTS = 4
CHURN_DAYS = 90
FORECAST_MONTHS = 3

DEAL_NUMERIC = ["f_amount", "f_amount_missing", "f_close_month"]
DEAL_CATEGORICAL = ["c_owner", "c_product", "c_domain"]


def distinct_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Each exported deal once, with its features and win label (NULL when open)."""
    deals = read_feed(spark, folder, "crm_deals").dropDuplicates(["deal_id"])
    return learning.deal_features(deals).withColumn("label", learning.win_label())


def fit_win_model(deals: DataFrame, train_before: str = TRAIN_BEFORE):
    """Logistic regression on closed deals closing before ``train_before``."""
    train = deals.where(F.col("label").isNotNull() & (F.col("close_date") < F.lit(train_before).cast("date")))
    return learning.classifier(DEAL_NUMERIC, DEAL_CATEGORICAL).fit(train)


def deal_win_probability(spark: SparkSession, folder: str, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Every open deal with the learned probability that it is won."""
    deals = cut_lineage(distinct_deals(spark, folder))
    model = fit_win_model(deals, train_before)
    open_deals = deals.where(F.col("label").isNull())
    scored = learning.positive_probability(model, open_deals, "win_probability")
    return scored.select(F.col("deal_id").cast("long"), F.coalesce("win_probability", F.lit(0.5)).alias("win_probability"))


def _payment_history(spark: SparkSession, folder: str) -> DataFrame:
    return pay.clean_payments(read_feed(spark, folder, "billing_payments")).where(F.col("customer_email").isNotNull())


def _latest_payment_day(payments: DataFrame):
    return payments.agg(F.max(F.to_date("created_at"))).first()[0]


def customer_segments(spark: SparkSession, folder: str, k: int = SEGMENTS, as_of: str | None = None) -> DataFrame:
    """Paying customers clustered by recency, payment count and spend (k-means on scaled logs).

    ``as_of`` defaults to the day of the latest payment. Each segment gets its
    mean recency, payments and spend so it can be read without the model.
    """
    payers = engagement(spark, folder).where(F.col("payment_count") > 0)
    day = F.lit(as_of).cast("date") if as_of else F.lit(_latest_payment_day(_payment_history(spark, folder)))
    features = cut_lineage(
        payers.select(
            "customer_id",
            "customer_email",
            days_between("last_payment_at", day).alias("recency_days"),
            "payment_count",
            "total_payment_amount",
        ).select(
            "*",
            learning.signed_log("recency_days").alias("f_recency"),
            learning.signed_log("payment_count").alias("f_frequency"),
            learning.signed_log(F.col("total_payment_amount").cast("double")).alias("f_monetary"),
        )
    )
    model = learning.clusterer(["f_recency", "f_frequency", "f_monetary"], k).fit(features)
    clustered = model.transform(features)
    profile = clustered.groupBy("segment").agg(
        F.count("*").alias("segment_customers"),
        F.avg("recency_days").alias("segment_avg_recency_days"),
        F.avg("payment_count").alias("segment_avg_payments"),
        F.avg(F.col("total_payment_amount").cast("double")).alias("segment_avg_spend"),
    )
    return clustered.select("customer_id", "customer_email", "recency_days", "payment_count", "total_payment_amount", "segment").join(
        profile, "segment"
    )


def churn_features(payments: DataFrame, at: F.Column) -> DataFrame:
    """Per customer, from payments before ``at``: recency, frequency, spend, tenure, recent activity."""
    before = payments.where(F.col("created_at") < at)
    recent = F.col("created_at") >= at - F.make_interval(days=F.lit(CHURN_DAYS))
    per = before.groupBy("customer_email").agg(
        F.max("created_at").alias("last_at"),
        F.min("created_at").alias("first_at"),
        F.count("*").alias("payments"),
        F.sum("amount").cast(TOTAL).alias("revenue"),
        F.count_if(recent).alias("recent_payments"),
    )
    return per.select(
        "*",
        days_between("last_at", at).alias("recency_days"),
        learning.signed_log(days_between("last_at", at)).alias("f_recency"),
        learning.signed_log(days_between("first_at", at)).alias("f_tenure"),
        learning.signed_log("payments").alias("f_frequency"),
        learning.signed_log(F.col("revenue").cast("double")).alias("f_monetary"),
        learning.signed_log("recent_payments").alias("f_recent"),
    )


CHURN_NUMERIC = ["f_recency", "f_tenure", "f_frequency", "f_monetary", "f_recent"]


def churn_training_rows(payments: DataFrame, cutoff: F.Column) -> DataFrame:
    """Features at ``cutoff`` with label 1 when the customer pays nothing in the next 90 days."""
    horizon = cutoff + F.make_interval(days=F.lit(CHURN_DAYS))
    active = (
        payments.where((F.col("created_at") >= cutoff) & (F.col("created_at") < horizon))
        .select("customer_email")
        .distinct()
        .withColumn("_paid", F.lit(True))
    )
    rows = churn_features(payments, cutoff).join(active, "customer_email", "left")
    return rows.withColumn("label", F.when(F.col("_paid"), 0.0).otherwise(1.0)).drop("_paid")


def customer_churn_risk(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Every paying customer's probability of making no payment in the next 90 days.

    The model learns from the customers as they stood 90 days before
    ``as_of`` (default: day after the latest payment), labelled by whether
    they paid in the following 90 days, and scores everyone as of ``as_of``.
    """
    payments = cut_lineage(_payment_history(spark, folder).select("customer_email", "amount", "created_at"))
    if as_of is None:
        last = _latest_payment_day(payments)
        at = F.date_add(F.lit(last), 1).cast("timestamp_ntz") if last else F.current_timestamp().cast("timestamp_ntz")
    else:
        at = F.lit(as_of).cast("timestamp_ntz")
    cutoff = at - F.make_interval(days=F.lit(CHURN_DAYS))
    model = learning.classifier(CHURN_NUMERIC, []).fit(churn_training_rows(payments, cutoff))
    current = churn_features(payments, at)
    scored = learning.positive_probability(model, current, "churn_risk")
    return scored.select(
        "customer_email",
        "recency_days",
        "payments",
        "revenue",
        F.col("recent_payments").cast("long").alias("payments_last_90d"),
        F.coalesce("churn_risk", F.lit(0.5)).alias("churn_risk"),
    )


def monthly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of distinct payments per currency and month, with a month index for fitting and the last day paid on."""
    payments = pay.clean_payments(read_feed(spark, folder, "billing_payments"))
    monthly = payments.groupBy("currency", month_start("created_at").alias("month")).agg(
        F.sum("amount").cast(TOTAL).alias("revenue"), F.max(F.to_date("created_at")).alias("last_day")
    )
    return monthly.withColumn("month_index", (F.year("month") * 12 + F.month("month") - 1).cast("long"))


def last_complete_month(history: DataFrame) -> int:
    """Index of the latest month that the payments of all currencies together cover to its last day."""
    day = history.agg(F.max("last_day")).first()[0]
    if day is None:
        return 0
    ended = (day + timedelta(days=1)).day == 1
    return day.year * 12 + day.month - 1 - (not ended)


def forecast_months(history: DataFrame, last: int, months: int) -> DataFrame:
    """The ``months`` months after month ``last``, from each currency's least-squares trend up to it."""
    trend = learning.linear_trend(history.where(F.col("month_index") <= last), "currency", "month_index", "revenue")
    ahead = trend.select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("_step"))
    index = F.lit(last) + F.col("_step")
    value = F.col("intercept") + F.col("slope") * index
    return ahead.select(
        "currency",
        F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        F.col("_step").cast("int").alias("months_ahead"),
        F.greatest(value, F.lit(0.0)).cast(TOTAL).alias("forecast_revenue"),
        F.col("slope").alias("monthly_trend"),
        F.col("points").alias("history_months"),
    )


def revenue_forecast_monthly(spark: SparkSession, folder: str, months: int = FORECAST_MONTHS) -> DataFrame:
    """The ``months`` months of revenue per currency that follow the last complete month.

    A month that is still filling up is left out of the fit and forecast.
    """
    history = cut_lineage(monthly_history(spark, folder))
    return forecast_months(history, last_complete_month(history), months)
