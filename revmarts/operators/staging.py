"""Staging models: typed, cleaned copies of each raw feed, same grain.

Staging never filters or deduplicates; repeated rows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmarts.functions import cast_money, email_key, payment_email_key


def stg_deals(raw: DataFrame) -> DataFrame:
    """Deals with an int id, money in cents and the email key; stage untouched."""
    return raw.select(
        F.col("deal_id").cast("int").alias("deal_id"),
        "deal_name",
        "deal_owner",
        cast_money("amount").alias("amount"),
        F.col("close_date").cast("date").alias("close_date"),
        "stage",
        email_key("customer_email").alias("customer_email"),
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    """Payments with money in cents and the email key; the text ``null`` becomes NULL."""
    return raw.select(
        "payment_id",
        "customer_id",
        payment_email_key("customer_email").alias("customer_email"),
        cast_money("amount").alias("amount"),
        "currency",
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
    )


def stg_orders(raw: DataFrame) -> DataFrame:
    """Orders with int ids and quantities, money in cents and the email key."""
    return raw.select(
        F.col("order_id").cast("int").alias("order_id"),
        "customer_name",
        email_key("customer_email").alias("customer_email"),
        "product_name",
        F.col("quantity").cast("int").alias("quantity"),
        cast_money("unit_price").alias("unit_price"),
        cast_money("total_amount").alias("total_amount"),
        F.col("order_date").cast("date").alias("order_date"),
    )
