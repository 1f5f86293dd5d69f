"""Approximate payment statistics with bounded error and bounded memory.

* Distinct payers per month: HyperLogLog++ sketches (``approx_count_distinct``)
  merged map-side, so each month costs a few kilobytes whatever its volume.
* Amount quantiles per currency: Greenwald-Khanna summaries
  (``percentile_approx``), also combined map-side.
* Heavy hitters: a partially aggregated count per email, stored once; the
  total is summed from the stored counts and the share threshold applied to
  them, so a hot email costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmarts.functions import month_start, payment_email_key
from revmarts.operators import payments as pay
from revmarts.sources.feeds import read_feed
from revmarts.sources.storage import cut_lineage

DISTINCT_RSD = 0.01  # relative standard deviation of the HyperLogLog++ estimate
QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy
QUANTILES = [0.5, 0.9, 0.99]
HEAVY_SHARE = 0.01  # an email making this share of all payments is a heavy hitter


def approx_distinct_payers_monthly(spark: SparkSession, folder: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct paying emails per month of ``created_at``, over every delivered row."""
    raw = read_feed(spark, folder, "billing_payments")
    emails = raw.select(month_start("created_at").alias("month"), payment_email_key("customer_email").alias("email"))
    return (
        emails.where(F.col("email").isNotNull())
        .groupBy("month")
        .agg(F.approx_count_distinct("email", rsd).cast("double").alias("payers_estimate"))
    )


def approx_payment_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per currency: distinct payments and the approximate 50th, 90th and 99th percentile amount."""
    payments = pay.clean_payments(read_feed(spark, folder, "billing_payments"))
    q = F.percentile_approx("amount", QUANTILES, accuracy)
    return (
        payments.groupBy("currency")
        .agg(F.count("*").alias("payments"), q.alias("_q"))
        .select(
            "currency",
            "payments",
            *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
        )
    )


def approx_top_payers(spark: SparkSession, folder: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Emails making at least ``share`` of all distinct payments, with their count and share."""
    payments = pay.clean_payments(read_feed(spark, folder, "billing_payments")).select("customer_email")
    counted = cut_lineage(payments.groupBy("customer_email").agg(F.count("*").alias("_payments")))
    n = counted.agg(F.sum("_payments")).first()[0] or 0
    return counted.where(F.col("customer_email").isNotNull() & (F.col("_payments") >= F.lit(share * n))).select(
        "customer_email",
        F.col("_payments").cast("double").alias("payments_estimate"),
        (F.col("_payments") / F.lit(max(n, 1))).cast("double").alias("share"),
    )
