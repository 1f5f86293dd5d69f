"""Distinct payments and order copies.

The billing feed delivers some payments more than once (redeliveries with a
later ``received_at``, and exact repeats). A payment's copy of record is the
one received first. ``min`` over a struct led by ``received_at`` picks it in
one partially aggregated shuffle, with no sort or window over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmarts.functions import cast_money, currency_code, email_key, payment_email_key

PAYMENT_FIELDS = ["customer_id", "customer_email", "amount", "currency", "created_at"]
ORDER_COLUMNS = [
    "order_id",
    "customer_name",
    "customer_email",
    "product_name",
    "quantity",
    "unit_price",
    "total_amount",
    "order_date",
]


def dedupe_payments(raw: DataFrame) -> DataFrame:
    """One row per payment_id: the earliest-received copy, plus ``deliveries``."""
    first = F.min(F.struct("received_at", *PAYMENT_FIELDS)).alias("p")
    return (
        raw.groupBy("payment_id")
        .agg(first, F.count("*").alias("deliveries"))
        .select("payment_id", *[F.col(f"p.{c}").alias(c) for c in PAYMENT_FIELDS], F.col("p.received_at").alias("received_at"), "deliveries")
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """Distinct payments with money in cents, currency code and email key (``null`` text as NULL).

    Keeps ``raw_email`` (as delivered) for attribution checks.
    """
    return dedupe_payments(raw).select(
        "payment_id",
        "customer_id",
        payment_email_key("customer_email").alias("customer_email"),
        email_key("customer_email").alias("email_key_raw"),
        F.col("customer_email").alias("raw_email"),
        cast_money("amount").alias("amount"),
        currency_code("currency").alias("currency"),
        "created_at",
        "received_at",
    )


def dedupe_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged orders into (one row per order whose copies all agree, every copy of the others).

    Copies agree exactly when the least and greatest full rows of an order are
    equal, NULL matching NULL; that needs one aggregate, no distinct count.
    """
    row = F.struct(*ORDER_COLUMNS)
    summary = orders.groupBy("order_id").agg(
        F.min(row).alias("lo"), F.max(row).alias("hi"), F.count("*").alias("copies")
    )
    agree = F.col("lo").eqNullSafe(F.col("hi"))
    clean = summary.where(agree).select(*[F.col(f"lo.{c}").alias(c) for c in ORDER_COLUMNS], "copies")
    disputed_ids = summary.where(~agree).select("order_id")
    disputed = orders.join(disputed_ids, "order_id", "left_semi")
    return clean, disputed
