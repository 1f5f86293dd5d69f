"""Replacing a past period's payments by a corrected export.

Landed payments and the engagement mart are change logs. A backfill appends the
period's corrected payments, which hide those landed for it earlier, and new
mart rows for the customers whose payments differ. Nothing else is written.
The mart is written first: a run that stops in between finds the same
differences again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmarts.operators import customers, quality, staging
from revmarts.sources.changelog import append_batch, read_merged, start_table
from revmarts.sources.storage import cut_lineage

PERIOD = "struct<start: timestamp_ntz, end: timestamp_ntz>"


def _loaded(df: DataFrame, load: int) -> DataFrame:
    return df.withColumn("_load", F.lit(load).cast("long"))


def current_payments(rows: DataFrame) -> DataFrame:
    """Landed payments without those that a later load replaced; repeated rows stay repeated."""
    loads = rows.where("_replaces is not null").select(F.col("_load").alias("_later"), "_replaces.start", "_replaces.end")
    landed = rows.where("_replaces is null").drop("_replaces")
    hidden = (F.col("created_at") >= F.col("start")) & (F.col("created_at") < F.col("end")) & (F.col("_load") < F.col("_later"))
    return landed.join(F.broadcast(loads), hidden, "left_anti").drop("_load")  # one row per backfill


def current_engagement(rows: DataFrame) -> DataFrame:
    """The latest row of each customer; customers whose latest row has no id are gone."""
    columns = [c for c in rows.columns if c not in ("customer_email", "_load")]
    latest = rows.groupBy("customer_email").agg(F.max_by(F.struct(*columns), "_load").alias("r"))
    names = [c for c in rows.columns if c != "_load"]
    return latest.where("r.customer_id is not null").select(*[F.col(c if c == "customer_email" else f"r.{c}").alias(c) for c in names])


def land(payments: DataFrame, deals: DataFrame, orders: DataFrame, payments_log: str, mart_log: str) -> None:
    """Begin both logs: the raw payments as they are, and the engagement mart built from them."""
    start_table(_loaded(payments, 0).withColumn("_replaces", F.lit(None).cast(PERIOD)), payments_log)
    mart = customers.fct_customer_engagement(staging.stg_deals(deals), staging.stg_payments(payments), staging.stg_orders(orders))
    start_table(_loaded(mart, 0), mart_log)


def backfill_payments(
    spark: SparkSession, corrected: DataFrame, start: str, end: str, deals: DataFrame, orders: DataFrame, payments_log: str, mart_log: str
) -> DataFrame:
    """Replace the payments created from ``start`` to before ``end``; return the engagement mart after the update.

    ``corrected`` holds raw payments of that period only. If they equal the
    landed ones, nothing is written.
    """
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    within = (F.col("created_at") >= first) & (F.col("created_at") < last)
    if not corrected.where(~within).isEmpty():
        raise ValueError(f"corrected payments must be created from {start} to before {end}")
    landed = read_merged(spark, payments_log, current_payments)
    changed = cut_lineage(quality.changed_rows(landed.where(within), corrected))
    if not changed.isEmpty():
        affected = staging.stg_payments(changed).select("customer_email").where("customer_email is not null").distinct()
        payments = landed.where(~within).unionByName(corrected)
        feeds = [staging.stg_deals(deals), staging.stg_payments(payments), staging.stg_orders(orders)]
        rows = customers.fct_customer_engagement(*[df.join(affected, "customer_email", "left_semi").select(df.columns) for df in feeds])
        load = time.time_ns()
        append_batch(_loaded(affected.join(rows, "customer_email", "left").select(rows.columns), load), mart_log)
        replaced = F.struct(first.alias("start"), last.alias("end")).cast(PERIOD).alias("_replaces")
        batch = _loaded(corrected, load).withColumn("_replaces", F.lit(None).cast(PERIOD))
        append_batch(batch.unionByName(_loaded(spark.range(1).select(replaced), load), allowMissingColumns=True), payments_log)
    return read_merged(spark, mart_log, current_engagement)
