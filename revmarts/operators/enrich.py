"""Intermediate models: per-customer lookups attached to each row.

Every lookup is aggregated to one row per email *before* the join, so the
shuffle carries partial aggregates rather than raw rows and hot customers
are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_payment_per_customer(payments: DataFrame) -> DataFrame:
    """Earliest ``created_at`` per non-NULL email."""
    return (
        payments.where(F.col("customer_email").isNotNull())
        .groupBy("customer_email")
        .agg(F.min("created_at").alias("first_payment_at"))
    )


def first_order_per_customer(orders: DataFrame) -> DataFrame:
    """Each customer's first order: least order_date (NULL dates last), then least order_id.

    ``min`` over a struct is an ordinary partial aggregate, so this is one
    shuffle of one row per customer and partition, with no sort of the raw rows.
    """
    best = F.min(
        F.struct(
            F.col("order_date").isNull().alias("no_date"),
            F.col("order_date"),
            F.col("order_id"),
            F.col("total_amount"),
        )
    ).alias("o")
    return (
        orders.where(F.col("customer_email").isNotNull())
        .groupBy("customer_email")
        .agg(best)
        .select(
            "customer_email",
            F.col("o.order_id").alias("order_id"),
            F.col("o.total_amount").alias("order_total"),
            F.col("o.order_date").alias("order_date"),
        )
    )


def deals_with_first_payment(deals: DataFrame, payments: DataFrame) -> DataFrame:
    """Every staged deal plus its customer's earliest payment time."""
    first = first_payment_per_customer(payments)
    d = deals.alias("d")
    return d.join(first.alias("f"), F.col("d.customer_email") == F.col("f.customer_email"), "left").select(
        "d.*", F.col("f.first_payment_at")
    )


def payments_enriched(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Every staged payment plus its customer's first order and a match flag."""
    first = first_order_per_customer(orders)
    p = payments.alias("p")
    return p.join(first.alias("o"), F.col("p.customer_email") == F.col("o.customer_email"), "left").select(
        "p.*",
        F.col("o.order_id").alias("order_id"),
        F.col("o.order_total").alias("order_total"),
        F.col("o.customer_email").isNotNull().alias("has_matching_order"),
    )
