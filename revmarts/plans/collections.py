"""Jobs that tie payments to won deals: who earned the revenue, and how much of each deal was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmarts.functions import month_start, owner_key
from revmarts.operators import changes as chg
from revmarts.operators import payments as pay
from revmarts.operators import sequence, staging
from revmarts.plans.models import STAGED_FEEDS_SQL
from revmarts.plans.revenue import DISTINCT_PAYMENTS_SQL
from revmarts.schemas import TOTAL, WON_STAGE
from revmarts.sources.feeds import read_feed


def _feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Distinct payments, and won deals, each once."""
    deals = staging.stg_deals(chg.distinct_export(read_feed(spark, folder, "crm_deals")))
    return pay.clean_payments(read_feed(spark, folder, "billing_payments")), deals.where(F.col("stage") == WON_STAGE)


def collected_revenue_by_rep(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and revenue per month, currency and sales rep of the customer's latest deal won by then.

    Payments are summed per customer, day and currency before they look for
    their deal, so a customer with very many payments is no large group.
    """
    payments, won = _feeds(spark, folder)
    daily = payments.groupBy("customer_email", F.to_date("created_at").alias("paid_on"), "currency").agg(
        F.count("*").alias("payments"), F.sum("amount").cast(TOTAL).alias("revenue")
    )
    credited = sequence.with_latest_event(daily, F.col("paid_on"), won, "close_date", ["deal_id", "deal_owner"], "deal")
    return credited.groupBy(month_start("paid_on").alias("month"), "currency", owner_key("deal.deal_owner").alias("owner_key")).agg(
        F.sum("payments").alias("payments"), F.sum("revenue").cast(TOTAL).alias("revenue")
    )


def _first_reaching(wanted: DataFrame, steps: DataFrame, group: list[str], found: str) -> DataFrame:
    """Add ``found`` of the first step of the same group whose running ``total`` reaches ``target``; NULL if none does."""
    asked = wanted.withColumn("_asks", F.lit(True)).withColumn("_level", F.col("target"))
    offered = steps.select(*group, F.col("total").alias("_level"), F.col(found), F.lit(False).alias("_asks"))
    onwards = Window.partitionBy(*group).orderBy(F.desc("_level"), F.asc("_asks"), F.desc(found)).rowsBetween(Window.unboundedPreceding, 0)
    both = asked.unionByName(offered, allowMissingColumns=True)
    answer = F.last(found, ignorenulls=True).over(onwards)
    return both.withColumn(found, answer).where("_asks").drop("_asks", "_level")


def won_deal_collections(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every won deal the customer's payments in USD cover, and when it was paid in full.

    Payments cover a customer's deals in order of close date. The day that
    completes a deal is found among the customer's daily totals, the payment
    among those of that day alone.
    """
    payments, won = _feeds(spark, folder)
    deals = won.where("amount > 0").select("deal_id", "customer_email", "amount", "close_date")
    paid = payments.where("currency = 'USD' and amount > 0 and customer_email is not null").select(
        "customer_email", "payment_id", "amount", "created_at", F.to_date("created_at").alias("paid_on")
    )
    known = deals.where("customer_email is not null")
    due = sequence.with_running_total(known, F.col("close_date"), ["deal_id"], "amount", "target")

    days = paid.groupBy("customer_email", "paid_on").agg(F.sum("amount").alias("day_total"), F.max("created_at").alias("last_at"))
    so_far = Window.partitionBy("customer_email").orderBy("paid_on").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("total", F.sum("day_total").over(so_far).cast(TOTAL))
    reached = _first_reaching(due, days, ["customer_email"], "paid_on")
    steps = sequence.with_running_total(paid, F.col("paid_on"), ["created_at", "payment_id"], "amount", "total")
    timed = _first_reaching(reached.where("paid_on is not null"), steps, ["customer_email", "paid_on"], "created_at")

    sums = days.groupBy("customer_email").agg(F.sum("day_total").cast(TOTAL).alias("paid"))
    left = F.coalesce("paid", F.lit(0)) - (F.col("target") - F.col("amount"))
    collected = F.greatest(F.lit(0).cast(TOTAL), F.least(F.col("amount").cast(TOTAL), left.cast(TOTAL)))
    covered = timed.select("deal_id", "customer_email", "amount", F.col("amount").cast(TOTAL).alias("collected"), F.col("created_at").alias("paid_in_full_at"))
    open_ = reached.where("paid_on is null").join(sums, "customer_email", "left")
    never = F.lit(None).cast("timestamp_ntz").alias("paid_in_full_at")
    unpaid = open_.select("deal_id", "customer_email", "amount", collected.cast(TOTAL).alias("collected"), never)
    unknown = deals.where("customer_email is null").select("deal_id", "customer_email", "amount", F.lit(0).cast(TOTAL).alias("collected"), never)
    return covered.unionByName(unpaid).unionByName(unknown)


# Independent SQL statements of these jobs over the raw feeds (DuckDB), for checks.

WON_DEALS_SQL = f"""
{DISTINCT_PAYMENTS_SQL},
{STAGED_FEEDS_SQL},
won AS (SELECT DISTINCT deal_id, customer_email, amount, close_date, deal_owner FROM stg_deals WHERE stage = 'Closed-Won')"""

COLLECTED_REVENUE_BY_REP_SQL = f"""
WITH {WON_DEALS_SQL},
credited AS (
    SELECT p.payment_id, any_value(p.created_at) AS created_at, any_value(p.currency) AS currency, any_value(p.amount) AS amount,
           arg_max(w.deal_id, (w.close_date, w.deal_id)) AS deal_id
    FROM payments p LEFT JOIN won w ON w.customer_email = p.customer_email AND w.close_date <= CAST(p.created_at AS DATE)
    GROUP BY p.payment_id
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, currency, lower(trim(deal_owner, ' ')) AS owner_key,
       count(*) AS payments, CAST(sum(c.amount) AS DECIMAL(38,2)) AS revenue
FROM credited c LEFT JOIN won USING (deal_id) GROUP BY ALL"""

WON_DEAL_COLLECTIONS_SQL = f"""
WITH {WON_DEALS_SQL},
due AS (
    SELECT *, sum(amount) OVER (PARTITION BY customer_email ORDER BY close_date NULLS LAST, deal_id) AS target
    FROM won WHERE amount > 0
),
paid AS (
    SELECT customer_email, created_at, sum(amount) OVER (PARTITION BY customer_email ORDER BY created_at) AS total
    FROM payments WHERE currency = 'USD' AND amount > 0 AND customer_email IS NOT NULL
)
SELECT d.deal_id, any_value(d.customer_email), any_value(d.amount),
       CAST(greatest(0, least(any_value(d.amount), coalesce(max(p.total), 0) - any_value(d.target) + any_value(d.amount))) AS DECIMAL(38,2)),
       min(p.created_at) FILTER (WHERE p.total >= d.target)
FROM due d LEFT JOIN paid p ON p.customer_email = d.customer_email GROUP BY d.deal_id"""
