"""Customer rollup, the customer dimension and the engagement mart.

Both marts are projections of one rollup: each feed is projected to a common
shape (email, feed label, amount, date, timestamp), the three are unioned,
NULL emails are dropped and a single ``groupBy`` produces every first/last
date, count and total. That is one shuffle for the whole customer layer,
with partial aggregation before it, instead of six aggregates and six joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmarts.functions import latest_activity, surrogate_key, zero_fill
from revmarts.schemas import TOTAL

DEAL, PAYMENT, ORDER = "deal", "payment", "order"


def activity(deals: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per feed row with a non-NULL email: (customer_email, feed, amount, day, ts)."""
    def shape(df: DataFrame, feed: str, amount: str, day: str | None, ts: str | None) -> DataFrame:
        return df.select(
            "customer_email",
            F.lit(feed).alias("feed"),
            F.col(amount).alias("amount"),
            (F.col(day) if day else F.lit(None).cast("date")).alias("day"),
            (F.col(ts) if ts else F.lit(None).cast("timestamp_ntz")).alias("ts"),
        )

    return (
        shape(deals, DEAL, "amount", "close_date", None)
        .unionByName(shape(payments, PAYMENT, "amount", None, "created_at"))
        .unionByName(shape(orders, ORDER, "total_amount", "order_date", None))
        .where(F.col("customer_email").isNotNull())
    )


def customer_rollup(deals: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per email: counts, totals, first and last dates of each feed."""
    feed = F.col("feed")

    def total(name: str) -> F.Column:
        return zero_fill(F.sum(F.when(feed == name, F.col("amount"))).cast(TOTAL)).cast(TOTAL)

    return (
        activity(deals, payments, orders)
        .groupBy("customer_email")
        .agg(
            F.count_if(feed == DEAL).alias("deal_count"),
            total(DEAL).alias("total_deal_amount"),
            F.min(F.when(feed == DEAL, F.col("day"))).alias("first_deal_date"),
            F.max(F.when(feed == DEAL, F.col("day"))).alias("last_deal_date"),
            F.count_if(feed == PAYMENT).alias("payment_count"),
            total(PAYMENT).alias("total_payment_amount"),
            F.min(F.when(feed == PAYMENT, F.col("ts"))).alias("first_payment_date"),
            F.max(F.when(feed == PAYMENT, F.col("ts"))).alias("last_payment_at"),
            F.count_if(feed == ORDER).alias("order_count"),
            total(ORDER).alias("total_order_amount"),
            F.min(F.when(feed == ORDER, F.col("day"))).alias("first_order_date"),
            F.max(F.when(feed == ORDER, F.col("day"))).alias("last_order_date"),
        )
        .withColumn("customer_id", surrogate_key("customer_email"))
    )


def dim_customers_from_rollup(rollup: DataFrame) -> DataFrame:
    return rollup.select(
        "customer_id",
        "customer_email",
        "first_deal_date",
        "first_payment_date",
        "first_order_date",
        "total_deal_amount",
        "total_payment_amount",
        "total_order_amount",
    )


def engagement_from_rollup(rollup: DataFrame) -> DataFrame:
    return rollup.select(
        "customer_id",
        "customer_email",
        F.col("deal_count").cast("long").alias("deal_count"),
        "total_deal_amount",
        "last_deal_date",
        F.col("payment_count").cast("long").alias("payment_count"),
        "total_payment_amount",
        "last_payment_at",
        F.col("order_count").cast("long").alias("order_count"),
        "total_order_amount",
        "last_order_date",
        latest_activity("last_deal_date", "last_payment_at", "last_order_date").alias("last_engagement_at"),
    )


def dim_customers(deals: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per distinct non-NULL email in any feed, with MD5 key, first dates and totals."""
    return dim_customers_from_rollup(customer_rollup(deals, payments, orders))


def fct_customer_engagement(deals: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: counts, totals and latest activity per feed, and overall."""
    return engagement_from_rollup(customer_rollup(deals, payments, orders))


def engagement_from_payments(payments: DataFrame) -> DataFrame:
    """Engagement rows for the customers of some staged payments, as if they had no deals or orders.

    Used as the increment of an incremental refresh: merged with the stored
    rows by ``merge_engagement`` it adds these payments to each customer.
    """
    rollup = (
        payments.where(F.col("customer_email").isNotNull())
        .groupBy("customer_email")
        .agg(
            F.count("*").alias("payment_count"),
            zero_fill(F.sum("amount")).cast(TOTAL).alias("total_payment_amount"),
            F.max("created_at").alias("last_payment_at"),
        )
    )
    return rollup.select(
        surrogate_key("customer_email").alias("customer_id"),
        "customer_email",
        F.lit(0).cast("long").alias("deal_count"),
        F.lit(0).cast(TOTAL).alias("total_deal_amount"),
        F.lit(None).cast("date").alias("last_deal_date"),
        "payment_count",
        "total_payment_amount",
        "last_payment_at",
        F.lit(0).cast("long").alias("order_count"),
        F.lit(0).cast(TOTAL).alias("total_order_amount"),
        F.lit(None).cast("date").alias("last_order_date"),
        latest_activity(F.lit(None).cast("date"), "last_payment_at", F.lit(None).cast("date")).alias("last_engagement_at"),
    )


def merge_engagement(rows: DataFrame) -> DataFrame:
    """Combine engagement rows of the same customers: counts and totals add, latest dates take the max."""
    merged = rows.groupBy("customer_id", "customer_email").agg(
        F.sum("deal_count").cast("long").alias("deal_count"),
        F.sum("total_deal_amount").cast(TOTAL).alias("total_deal_amount"),
        F.max("last_deal_date").alias("last_deal_date"),
        F.sum("payment_count").cast("long").alias("payment_count"),
        F.sum("total_payment_amount").cast(TOTAL).alias("total_payment_amount"),
        F.max("last_payment_at").alias("last_payment_at"),
        F.sum("order_count").cast("long").alias("order_count"),
        F.sum("total_order_amount").cast(TOTAL).alias("total_order_amount"),
        F.max("last_order_date").alias("last_order_date"),
    )
    return merged.withColumn(
        "last_engagement_at", latest_activity("last_deal_date", "last_payment_at", "last_order_date")
    )
