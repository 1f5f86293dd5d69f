"""Streaming jobs over the payments feed: landing, per-customer totals and daily revenue.

The feed may deliver a payment several times and in any order; the copy
received first counts. The stream's state keeps the copies of each payment. When
the first of them changes, a batch gets the new copy and the one it replaces,
so that sums can add one and subtract the other.

Batches are appended to tables kept as change logs (``sources.changelog``) and
merged when read. A batch costs as much as its own payments, and one repeated
after a restart is already in the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmarts.functions import cast_money, currency_code, payment_email_key
from revmarts.schemas import FEED_SCHEMAS, TOTAL
from revmarts.sources.changelog import BATCHES_PER_BASE, append_batch, compact, read_merged
from revmarts.sources.storage import table_path
from revmarts.streaming.sources import FILES_PER_BATCH, checkpoint_location, stream_feed, stream_location

SCHEMA = FEED_SCHEMAS["billing_payments"]
PAYMENT_COLUMNS = SCHEMA.fieldNames()
VALUE_COLUMNS = [c for c in PAYMENT_COLUMNS if c not in ("payment_id", "received_at")]
LATE_HOURS = 72


def earliest_copies(payments: DataFrame) -> DataFrame:
    """Each payment once: the copy with the earliest ``received_at`` (ties are identical copies)."""
    first = F.min(F.struct("received_at", *VALUE_COLUMNS)).alias("c")
    return payments.groupBy("payment_id").agg(first).select("payment_id", *[F.col(f"c.{c}").alias(c) for c in VALUE_COLUMNS], "c.received_at")


def changed_copies(payments: DataFrame) -> DataFrame:
    """Stream of payments whose earliest copy changes: ``new`` and ``old`` (NULL at first) copies.

    The state holds each payment's copies, marked with the time of the batch
    that brought them. Spark records that time with the batch, so a repeated
    batch gives the same changes.
    """
    marked = payments.withColumn("batch", F.current_timestamp())
    copies = F.collect_set(F.struct("received_at", "batch", *VALUE_COLUMNS))
    seen = marked.groupBy("payment_id").agg(copies.alias("copies"), F.max("batch").alias("now"))
    best = seen.select(
        "payment_id", "now", F.array_min("copies").alias("best"), F.array_min(F.filter("copies", lambda c: c["batch"] < F.col("now"))).alias("before")
    )

    def payment(source: str) -> Column:
        return F.struct(*[F.col(c if c == "payment_id" else f"{source}.{c}").alias(c) for c in PAYMENT_COLUMNS])

    changed = best.where(F.col("best.batch") == F.col("now"))
    return changed.select(payment("best").alias("new"), F.when(F.col("before").isNotNull(), payment("before")).alias("old"))


def run_stream(spark: SparkSession, stream: DataFrame, handler: Callable[[DataFrame, int], None], name: str, location: str, once: bool = True):
    """Start ``handler`` over ``stream`` with progress kept under ``name``; wait when ``once``."""
    writer = stream.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint_location(spark, name, location))
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


def _signed(changes: DataFrame, shape: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One contribution row per copy: +1 for each new copy, -1 for each replaced one."""
    plus = shape(changes.select("new.*")).withColumn("_sign", F.lit(1))
    minus = shape(changes.where(F.col("old").isNotNull()).select("old.*")).withColumn("_sign", F.lit(-1))
    return plus.unionByName(minus)


def _sums() -> list[Column]:
    return [
        F.sum(F.col("payments") * F.col("_sign")).cast("long").alias("payments"),
        F.sum(F.col("amount") * F.col("_sign")).cast(TOTAL).alias("amount"),
    ]


# --- landing ---------------------------------------------------------------------------------------

LANDED_TABLE = "payments_landed"


def landing_batch(landed: str):
    def run(changes: DataFrame, batch_id: int) -> None:
        append_batch(changes.select("new.*"), landed, batch_id + 1)
        compact(changes.sparkSession, landed, earliest_copies, BATCHES_PER_BASE)

    return run


def stream_payments_landing(
    spark: SparkSession, folder: str, location: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Land the payments stream once per payment (earliest copy); return the landed table."""
    location = stream_location(spark, folder, location)
    path = table_path(spark, LANDED_TABLE, location)
    run_stream(spark, changed_copies(stream_feed(spark, folder, "billing_payments", files_per_batch)), landing_batch(path), LANDED_TABLE, location)
    return read_merged(spark, path, earliest_copies)


# --- running totals per customer -------------------------------------------------------------------

TOTALS_TABLE = "customer_payment_totals"
TOTALS_KEY = ["customer_email", "currency"]


def _totals_shape(copies: DataFrame) -> DataFrame:
    return copies.select(
        payment_email_key("customer_email").alias("customer_email"),
        currency_code("currency").alias("currency"),
        F.lit(1).cast("long").alias("payments"),
        cast_money("amount").cast(TOTAL).alias("amount"),
        "created_at",
    ).where(F.col("customer_email").isNotNull())


def merged_totals(landed: str) -> Callable[[DataFrame], DataFrame]:
    """Rule that adds up the batches of the totals table.

    Replacing a copy may take away a customer's latest payment time. Such
    rows are marked ``stale``, and their time is looked up in the landed payments.
    """

    def merge(rows: DataFrame) -> DataFrame:
        summed = rows.groupBy(*TOTALS_KEY).agg(
            F.sum("payments").alias("payments"), F.sum("amount").cast(TOTAL).alias("amount"), F.max("last_payment_at").alias("last_payment_at"), F.bool_or("stale").alias("stale")
        )
        stale = summed.where("stale").select(*[F.col(c).alias(f"_{c}") for c in TOTALS_KEY])
        if not stale.isEmpty():
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TOTALS_KEY]
            copies = _totals_shape(read_merged(rows.sparkSession, landed, earliest_copies)).join(stale, same, "left_semi")
            exact = copies.groupBy(*[F.col(c).alias(f"_{c}") for c in TOTALS_KEY]).agg(F.max("created_at").alias("_exact"))
            latest = F.when(F.col("stale"), F.col("_exact")).otherwise(F.col("last_payment_at"))
            summed = summed.join(exact, same, "left").withColumn("last_payment_at", latest)
        return summed.where("payments > 0").select(*TOTALS_KEY, "payments", "amount", "last_payment_at", F.lit(False).alias("stale"))

    return merge


def totals_batch(landed: str, totals: str):
    def run(changes: DataFrame, batch_id: int) -> None:
        changes = changes.persist()
        deltas = _signed(changes, _totals_shape).groupBy(*TOTALS_KEY).agg(
            *_sums(), F.max(F.when(F.col("_sign") > 0, F.col("created_at"))).alias("last_payment_at"), F.bool_or(F.col("_sign") < 0).alias("stale")
        )
        append_batch(changes.select("new.*"), landed, batch_id + 1)
        append_batch(deltas, totals, batch_id + 1)
        changes.unpersist()
        compact(changes.sparkSession, landed, earliest_copies, BATCHES_PER_BASE)
        compact(changes.sparkSession, totals, merged_totals(landed), BATCHES_PER_BASE)

    return run


def stream_customer_payment_totals(
    spark: SparkSession, folder: str, location: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Running distinct-payment count, total and latest payment per customer email and currency."""
    location = stream_location(spark, folder, location)
    landed, path = table_path(spark, f"{TOTALS_TABLE}_landed", location), table_path(spark, TOTALS_TABLE, location)
    run_stream(spark, changed_copies(stream_feed(spark, folder, "billing_payments", files_per_batch)), totals_batch(landed, path), TOTALS_TABLE, location)
    return read_merged(spark, path, merged_totals(landed)).select(*TOTALS_KEY, "payments", F.col("amount").alias("total"), "last_payment_at")


# --- daily revenue with late payments set aside ----------------------------------------------------

DAILY_TABLE = "daily_revenue"
DAILY_KEY = ["day", "currency"]
QUARANTINE_TABLE = "late_payments_quarantine"


def is_late(received: Column, created: Column, hours: int = LATE_HOURS) -> Column:
    """Received more than ``hours`` after it was created."""
    return received > created + F.make_interval(hours=F.lit(hours))


def _daily_shape(copies: DataFrame) -> DataFrame:
    return copies.where(~is_late(F.col("received_at"), F.col("created_at"))).select(
        F.to_date("created_at").alias("day"),
        currency_code("currency").alias("currency"),
        F.lit(1).cast("long").alias("payments"),
        cast_money("amount").cast(TOTAL).alias("amount"),
    )


def merged_days(rows: DataFrame) -> DataFrame:
    summed = rows.groupBy(*DAILY_KEY).agg(F.sum("payments").alias("payments"), F.sum("amount").cast(TOTAL).alias("amount"))
    return summed.where("payments > 0")


def still_late(rows: DataFrame) -> DataFrame:
    """Late payments, without those of which a copy in time was received even earlier."""
    return earliest_copies(rows).where(is_late(F.col("received_at"), F.col("created_at")))


def daily_batch(daily: str, quarantine: str):
    def run(changes: DataFrame, batch_id: int) -> None:
        changes = changes.persist()
        append_batch(_signed(changes, _daily_shape).groupBy(*DAILY_KEY).agg(*_sums()), daily, batch_id + 1)
        # A copy in time is filed only if it releases a late one.
        late = [F.coalesce(is_late(F.col(f"{c}.received_at"), F.col(f"{c}.created_at")), F.lit(False)) for c in ("new", "old")]
        append_batch(changes.where(late[0] | late[1]).select("new.*"), quarantine, batch_id + 1)
        changes.unpersist()
        compact(changes.sparkSession, daily, merged_days, BATCHES_PER_BASE)
        compact(changes.sparkSession, quarantine, still_late, BATCHES_PER_BASE)

    return run


def stream_daily_revenue(
    spark: SparkSession, folder: str, location: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """On-time payments and revenue per day and currency; late payments go to the quarantine table, unchanged."""
    location = stream_location(spark, folder, location)
    path, quarantine = table_path(spark, DAILY_TABLE, location), table_path(spark, QUARANTINE_TABLE, location)
    run_stream(spark, changed_copies(stream_feed(spark, folder, "billing_payments", files_per_batch)), daily_batch(path, quarantine), DAILY_TABLE, location)
    compact(spark, quarantine, still_late)
    return read_merged(spark, path, merged_days).select(*DAILY_KEY, "payments", F.col("amount").alias("revenue"))


def late_payments(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The quarantined late payments of the stream over ``folder``, unchanged."""
    return read_merged(spark, table_path(spark, QUARANTINE_TABLE, stream_location(spark, folder, location)), still_late)
