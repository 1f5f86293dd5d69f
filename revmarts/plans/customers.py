"""Customer jobs: identities, activity, overlap, repeat purchases and RFM scores.

Every job starts from the staged feeds or the engagement mart and works
with partially aggregated ``groupBy`` shuffles; none collects rows to the
driver or orders all customers in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmarts.functions import days_between
from revmarts.operators import customers, graph, staging
from revmarts.operators.ranking import count_below
from revmarts.operators.typos import one_character_apart
from revmarts.plans.models import FCT_CUSTOMER_ENGAGEMENT_SQL, STAGED_FEEDS_SQL
from revmarts.sources.feeds import read_feed
from revmarts.sources.changelog import append_batch, read_merged, start_table
from revmarts.sources.storage import cut_lineage, table_path

INACTIVE_AS_OF = "2025-01-01 00:00:00"
INACTIVE_DAYS = 90
RFM_AS_OF = "2025-01-01"
SCORE_BUCKETS = 5


def _staged(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        staging.stg_deals(read_feed(spark, folder, "crm_deals")),
        staging.stg_payments(read_feed(spark, folder, "billing_payments")),
        staging.stg_orders(read_feed(spark, folder, "shop_orders")),
    )


def engagement(spark: SparkSession, folder: str) -> DataFrame:
    """The engagement mart computed from the feeds in ``folder`` (lazy)."""
    return customers.fct_customer_engagement(*_staged(spark, folder))


def customer_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per email: the identity it belongs to when emails sharing billing accounts are linked.

    The identity id is the least email of the connected component; the
    component's email and billing-account counts come with it.
    """
    payments = staging.stg_payments(read_feed(spark, folder, "billing_payments")).select("customer_email", "customer_id")
    emails = payments.where(F.col("customer_email").isNotNull()).select(F.col("customer_email").alias("email"))
    edges = payments.where(F.col("customer_email").isNotNull() & F.col("customer_id").isNotNull()).select(
        F.col("customer_email").alias("email"), F.col("customer_id").alias("account")
    )
    labels = graph.email_components(edges, emails)
    return graph.component_summary(edges, labels)


def inactive_customers(spark: SparkSession, folder: str, as_of: str = INACTIVE_AS_OF, days: int = INACTIVE_DAYS) -> DataFrame:
    """Customers whose latest activity in any feed is older than ``days`` before ``as_of``."""
    at = F.lit(as_of).cast("timestamp_ntz")
    cutoff = at - F.make_interval(days=F.lit(days))
    return (
        engagement(spark, folder)
        .where(F.col("last_engagement_at") < cutoff)
        .select(
            "customer_id",
            "customer_email",
            "last_engagement_at",
            days_between("last_engagement_at", at).alias("days_inactive"),
        )
    )


def customer_feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Number of customers per combination of feeds (deals, payments, orders) they appear in."""
    deals, payments, orders = _staged(spark, folder)

    def present(df: DataFrame, flag: str) -> DataFrame:
        return df.where(F.col("customer_email").isNotNull()).select(
            "customer_email",
            F.lit(flag == "d").alias("d"),
            F.lit(flag == "p").alias("p"),
            F.lit(flag == "o").alias("o"),
        )

    seen = present(deals, "d").unionByName(present(payments, "p")).unionByName(present(orders, "o"))
    per_email = seen.groupBy("customer_email").agg(
        F.bool_or("d").alias("in_deals"), F.bool_or("p").alias("in_payments"), F.bool_or("o").alias("in_orders")
    )
    return per_email.groupBy("in_deals", "in_payments", "in_orders").agg(F.count("*").alias("customers"))


def similar_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of customer emails that differ by one character, where a typo may have split one customer in two."""
    emails = customers.activity(*_staged(spark, folder)).select("customer_email")
    return one_character_apart(emails, "customer_email").withColumnsRenamed({"a": "email_a", "b": "email_b"})


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per year of first order: ordering customers, those with two or more orders, and their share."""
    orders = staging.stg_orders(read_feed(spark, folder, "shop_orders")).where(
        F.col("customer_email").isNotNull() & F.col("order_date").isNotNull()
    )
    per_customer = orders.groupBy("customer_email").agg(
        F.min("order_date").alias("first_order"), F.count_distinct("order_id").alias("orders")
    )
    return (
        per_customer.groupBy(F.year("first_order").alias("first_order_year"))
        .agg(F.count("*").alias("customers"), F.count_if(F.col("orders") >= 2).alias("repeat_customers"))
        .withColumn("rate", F.col("repeat_customers").cast("double") / F.col("customers"))
    )


def _score(below: str, n: F.Column) -> F.Column:
    """1 + floor(5 * below / n): the quintile score of a value with ``below`` worse values."""
    return (F.lit(1) + F.floor(F.lit(SCORE_BUCKETS) * F.col(below) / n)).cast("int")


def rfm_scores(spark: SparkSession, folder: str, as_of: str = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintile scores for every paying customer.

    A customer's score on a measure counts the paying customers with a
    strictly worse value (earlier last payment, fewer payments, smaller
    total), so tied customers share a score.
    """
    payers = cut_lineage(
        engagement(spark, folder)
        .where(F.col("payment_count") > 0)
        .select("customer_id", "customer_email", "last_payment_at", "payment_count", "total_payment_amount")
    )
    n = payers.count()
    scored = payers
    for measure, below in (("last_payment_at", "_r"), ("payment_count", "_f"), ("total_payment_amount", "_m")):
        scored = scored.join(count_below(payers, measure, below), measure, "left")
    total = F.lit(max(n, 1))
    r, f, m = _score("_r", total), _score("_f", total), _score("_m", total)
    return scored.select(
        "customer_id",
        "customer_email",
        days_between("last_payment_at", F.lit(as_of).cast("date")).alias("recency_days"),
        "payment_count",
        "total_payment_amount",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
        (r * 100 + f * 10 + m).cast("int").alias("rfm"),
    )


# Independent SQL statements of these jobs over the raw feeds (DuckDB), for checks.

INACTIVE_CUSTOMERS_SQL = f"""
WITH engagement AS ({FCT_CUSTOMER_ENGAGEMENT_SQL})
SELECT customer_id, customer_email, last_engagement_at,
       CAST(DATE '{INACTIVE_AS_OF[:10]}' - CAST(last_engagement_at AS DATE) AS BIGINT) AS days_inactive
FROM engagement
WHERE last_engagement_at < TIMESTAMP '{INACTIVE_AS_OF}' - INTERVAL {INACTIVE_DAYS} DAY"""

CUSTOMER_FEED_OVERLAP_SQL = f"""
WITH {STAGED_FEEDS_SQL},
emails AS (
    SELECT customer_email FROM stg_deals WHERE customer_email IS NOT NULL
    UNION SELECT customer_email FROM stg_payments WHERE customer_email IS NOT NULL
    UNION SELECT customer_email FROM stg_orders WHERE customer_email IS NOT NULL
),
flags AS (
    SELECT e.customer_email,
           e.customer_email IN (SELECT customer_email FROM stg_deals WHERE customer_email IS NOT NULL) AS in_deals,
           e.customer_email IN (SELECT customer_email FROM stg_payments WHERE customer_email IS NOT NULL) AS in_payments,
           e.customer_email IN (SELECT customer_email FROM stg_orders WHERE customer_email IS NOT NULL) AS in_orders
    FROM emails e
)
SELECT in_deals, in_payments, in_orders, count(*) AS customers FROM flags GROUP BY ALL"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {STAGED_FEEDS_SQL},
per_customer AS (
    SELECT customer_email, min(order_date) AS first_order, count(DISTINCT order_id) AS orders
    FROM stg_orders WHERE customer_email IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_email
)
SELECT CAST(year(first_order) AS INTEGER) AS first_order_year, count(*) AS customers,
       count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS rate
FROM per_customer GROUP BY ALL"""

RFM_SCORES_SQL = f"""
WITH engagement AS ({FCT_CUSTOMER_ENGAGEMENT_SQL}),
payers AS (SELECT * FROM engagement WHERE payment_count > 0),
ranked AS (
    SELECT *, count(*) OVER () AS n,
           rank() OVER (ORDER BY last_payment_at) - 1 AS r_below,
           rank() OVER (ORDER BY payment_count) - 1 AS f_below,
           rank() OVER (ORDER BY total_payment_amount) - 1 AS m_below
    FROM payers
),
scored AS (
    SELECT *, CAST(1 + floor(5 * r_below / n) AS INTEGER) AS r_score,
           CAST(1 + floor(5 * f_below / n) AS INTEGER) AS f_score,
           CAST(1 + floor(5 * m_below / n) AS INTEGER) AS m_score
    FROM ranked
)
SELECT customer_id, customer_email,
       CAST(DATE '{RFM_AS_OF}' - CAST(last_payment_at AS DATE) AS BIGINT) AS recency_days,
       payment_count, total_payment_amount, r_score, f_score, m_score,
       100 * r_score + 10 * f_score + m_score AS rfm
FROM scored"""


ROLLUP_SPLIT = "2024-10-01 00:00:00"
ENGAGEMENT_TABLE = "fct_customer_engagement_keyed"


def refresh_engagement(new_payments: DataFrame, path: str) -> None:
    """Merge newly received staged payments into the stored engagement table.

    Appends one row per customer of ``new_payments``. Rows of other customers
    are neither read nor written; readers merge the appended rows.
    """
    append_batch(customers.engagement_from_payments(new_payments), path)


def incremental_customer_rollup(
    spark: SparkSession, folder: str, location: str | None = None, split: str = ROLLUP_SPLIT
) -> DataFrame:
    """Engagement built from payments received before ``split``, then refreshed with the later ones.

    The result equals the engagement mart built from every payment at once.
    """
    deals, _, orders = _staged(spark, folder)
    raw = read_feed(spark, folder, "billing_payments")
    cut = F.lit(split).cast("timestamp_ntz")
    path = f"{table_path(spark, ENGAGEMENT_TABLE, location)}/{uuid.uuid4().hex}"
    start_table(customers.fct_customer_engagement(deals, staging.stg_payments(raw.where(F.col("received_at") < cut)), orders), path)
    refresh_engagement(staging.stg_payments(raw.where(F.col("received_at") >= cut)), path)
    return read_merged(spark, path, customers.merge_engagement)
