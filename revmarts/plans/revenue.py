"""Revenue jobs over distinct payments and staged orders.

Every revenue figure counts each payment once: the billing feed is first
reduced to its copies of record (see ``operators.payments``). Amounts of
different currencies are never converted or added together across the
currency key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmarts.functions import SPACE_CHARS, month_start
from revmarts.operators import payments as pay
from revmarts.operators import sequence, staging
from revmarts.schemas import TOTAL
from revmarts.sources.feeds import read_feed
from revmarts.sources.storage import publish_table
from revmarts.plans.models import STAGED_FEEDS_SQL


def _payments(spark: SparkSession, folder: str) -> DataFrame:
    return pay.clean_payments(read_feed(spark, folder, "billing_payments"))


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_orders(read_feed(spark, folder, "shop_orders"))


def _total(c: str) -> F.Column:
    return F.sum(c).cast(TOTAL)


def dedupe_payments(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """One row per payment (earliest-received copy) with its delivery count, written as a table."""
    return publish_table(pay.dedupe_payments(read_feed(spark, folder, "billing_payments")), "payments_deduped", location)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, revenue and distinct paying emails per calendar month and currency."""
    return (
        _payments(spark, folder)
        .groupBy(month_start("created_at").alias("month"), "currency")
        .agg(
            F.count("*").alias("payments"),
            _total("amount").alias("revenue"),
            F.count_distinct("customer_email").alias("customers"),
        )
    )


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime payments, revenue, first/last payment and active days per email and currency."""
    return (
        _payments(spark, folder)
        .where(F.col("customer_email").isNotNull())
        .groupBy("customer_email", "currency")
        .agg(
            F.count("*").alias("payments"),
            _total("amount").alias("revenue"),
            F.min("created_at").alias("first_payment_at"),
            F.max("created_at").alias("last_payment_at"),
        )
        .withColumn(
            "active_days",
            (F.datediff(F.to_date("last_payment_at"), F.to_date("first_payment_at")) + 1).cast("long"),
        )
    )


def currency_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each currency's share of a month's revenue (NULL when the month's total is 0)."""
    monthly = (
        _payments(spark, folder)
        .groupBy(month_start("created_at").alias("month"), "currency")
        .agg(_total("amount").alias("revenue"))
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return monthly.select(
        "month",
        "currency",
        "revenue",
        F.when(month_total != 0, F.col("revenue").cast("double") / month_total.cast("double")).alias("share"),
    )


def payment_to_order_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the share of payments (non-NULL email) whose email also appears on an order."""
    buyers = _orders(spark, folder).where(F.col("customer_email").isNotNull()).select(F.col("customer_email").alias("buyer")).distinct()
    p = _payments(spark, folder).where(F.col("customer_email").isNotNull())
    flagged = p.join(buyers, p["customer_email"] == buyers["buyer"], "left")
    return (
        flagged.groupBy(month_start("created_at").alias("month"))
        .agg(F.count("*").alias("payments"), F.count_if(F.col("buyer").isNotNull()).alias("with_order"))
        .withColumn("conversion", F.col("with_order").cast("double") / F.col("payments").cast("double"))
    )


def payment_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-payment-month cohort paying again N calendar months later."""
    active = (
        _payments(spark, folder)
        .where(F.col("customer_email").isNotNull())
        .select("customer_email", month_start("created_at").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_email").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    since = F.months_between("month", "cohort_month").cast("int")
    return (
        active.join(cohorts, "customer_email")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            (F.col("active_customers").cast("double") / F.col("cohort_size").cast("double")).alias("retention"),
        )
    )


def top_customers_by_revenue(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest USD revenue, with their position."""
    ranked = (
        _payments(spark, folder)
        .where((F.col("currency") == "USD") & F.col("customer_email").isNotNull())
        .groupBy("customer_email")
        .agg(_total("amount").alias("revenue"), F.count("*").alias("payments"))
        .orderBy(F.desc("revenue"), F.asc("customer_email"))
        .limit(n)
    )
    order = Window.orderBy(F.desc("revenue"), F.asc("customer_email"))
    return ranked.select(F.row_number().over(order).cast("int").alias("position"), "customer_email", "revenue", "payments")


def unattributed_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly payments with no usable email: missing, the text ``null``, or blank."""
    p = _payments(spark, folder)
    reason = (
        F.when(F.col("raw_email").isNull(), "missing")
        .when(F.col("email_key_raw") == "null", "sentinel")
        .when(F.col("email_key_raw") == "", "blank")
    )
    return (
        p.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy(month_start("created_at").alias("month"), "currency", "reason")
        .agg(F.count("*").alias("payments"), _total("amount").alias("amount"))
    )


def late_payment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: deliveries, deliveries more than 72 hours after payment, and the longest delay."""
    raw = read_feed(spark, folder, "billing_payments")
    delay_us = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("received_at"))
    return raw.groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.count("*").alias("deliveries"),
        F.count_if(delay_us > 72 * 3600 * 1_000_000).alias("late_deliveries"),
        F.max(F.timestamp_diff("SECOND", F.col("created_at"), F.col("received_at"))).cast("long").alias("max_delay_seconds"),
    )


def product_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows, units and revenue per product and month; exact repeats counted once."""
    orders = _orders(spark, folder).where(F.col("order_date").isNotNull()).distinct()
    return orders.groupBy(month_start("order_date").alias("month"), "product_name").agg(
        F.count("*").alias("order_rows"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(_total("total_amount"), F.lit(0)).cast(TOTAL).alias("revenue"),
    )


def order_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders whose total differs from quantity times unit price (exact decimals)."""
    o = _orders(spark, folder).where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("total_amount").isNotNull()
    )
    expected = F.col("quantity") * F.col("unit_price")
    return o.where(F.col("total_amount") != expected).select(
        "order_id",
        "quantity",
        "unit_price",
        "total_amount",
        expected.alias("expected_total"),
        (F.col("total_amount") - expected).alias("difference"),
    )


def billing_accounts_multi_email(spark: SparkSession, folder: str) -> DataFrame:
    """Billing accounts used with two or more distinct emails, with the sorted emails."""
    p = staging.stg_payments(read_feed(spark, folder, "billing_payments"))
    pairs = p.where(F.col("customer_id").isNotNull() & F.col("customer_email").isNotNull()).select("customer_id", "customer_email").distinct()
    return (
        pairs.groupBy("customer_id")
        .agg(F.count("*").alias("email_count"), F.array_sort(F.collect_list("customer_email")).alias("emails"))
        .where(F.col("email_count") >= 2)
    )


def revenue_by_billing_account(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, revenue and distinct emails per billing account and currency."""
    return (
        _payments(spark, folder)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "currency")
        .agg(F.count("*").alias("payments"), _total("amount").alias("revenue"), F.count_distinct("customer_email").alias("emails"))
    )


def dedupe_orders(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Orders whose copies all agree, once each with their copy count; disagreeing copies are quarantined."""
    clean, disputed = pay.dedupe_orders(_orders(spark, folder))
    publish_table(disputed, "orders_quarantine", location)
    return publish_table(clean, "orders_deduped", location)


def rolling_revenue_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and currency: that day's payments and revenue, and the trailing 30 days'."""
    daily = (
        _payments(spark, folder)
        .groupBy(F.to_date("created_at").alias("day"), "currency")
        .agg(F.count("*").alias("payments_day"), _total("amount").alias("revenue_day"))
    )
    rolled = sequence.rolling_window_sums(daily, "currency", "day", {"payments_30d": "payments_day", "revenue_30d": "revenue_day"}, 30)
    return rolled.select(
        "day",
        "currency",
        "payments_day",
        "revenue_day",
        F.col("payments_30d").cast("long").alias("payments_30d"),
        F.col("revenue_30d").cast(TOTAL).alias("revenue_30d"),
    )


def payment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """For each attributed payment: the customer's previous payment, the gap in seconds, and its number."""
    p = _payments(spark, folder).where(F.col("customer_email").isNotNull())
    return sequence.payment_gaps(p)


def fct_payments_prior_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged payment with the customer's latest order dated on or before the payment."""
    payments = staging.stg_payments(read_feed(spark, folder, "billing_payments"))
    return sequence.latest_prior_order(payments, _orders(spark, folder))


# Independent SQL statements of these jobs over the raw feeds (DuckDB), for checks.

DISTINCT_PAYMENTS_SQL = f"""
payments AS (
    SELECT payment_id, customer_id, customer_email AS raw_email,
           nullif(lower(trim(customer_email, '{SPACE_CHARS}')), 'null') AS customer_email,
           lower(trim(customer_email, '{SPACE_CHARS}')) AS email_key,
           CAST(ROUND(amount, 2) AS DECIMAL(14,2)) AS amount, upper(trim(currency)) AS currency, created_at, received_at
    FROM billing_payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)"""

MONTHLY_REVENUE_SQL = f"""
WITH {DISTINCT_PAYMENTS_SQL}
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, currency, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(DISTINCT customer_email) AS customers
FROM payments GROUP BY ALL"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {DISTINCT_PAYMENTS_SQL}
SELECT customer_email, currency, count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue,
       min(created_at) AS first_payment_at, max(created_at) AS last_payment_at,
       CAST(CAST(max(created_at) AS DATE) - CAST(min(created_at) AS DATE) + 1 AS BIGINT) AS active_days
FROM payments WHERE customer_email IS NOT NULL GROUP BY ALL"""

CURRENCY_MIX_SQL = f"""
WITH {DISTINCT_PAYMENTS_SQL},
monthly AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, currency, sum(amount) AS revenue
            FROM payments GROUP BY ALL)
SELECT month, currency, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE), 0) AS share
FROM monthly"""

PAYMENT_TO_ORDER_CONVERSION_SQL = f"""
WITH {DISTINCT_PAYMENTS_SQL},
buyers AS (SELECT DISTINCT lower(trim(customer_email, '{SPACE_CHARS}')) AS customer_email FROM shop_orders
           WHERE customer_email IS NOT NULL)
SELECT CAST(date_trunc('month', p.created_at) AS DATE) AS month, count(*) AS payments,
       count(b.customer_email) AS with_order, count(b.customer_email) / count(*) AS conversion
FROM payments p LEFT JOIN buyers b ON b.customer_email = p.customer_email
WHERE p.customer_email IS NOT NULL GROUP BY ALL"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH {DISTINCT_PAYMENTS_SQL},
usd AS (SELECT customer_email, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS payments
        FROM payments WHERE currency = 'USD' AND customer_email IS NOT NULL GROUP BY ALL)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_email) AS INTEGER) AS position, customer_email, revenue, payments
    FROM usd)
WHERE position <= 100"""

UNATTRIBUTED_PAYMENTS_SQL = f"""
WITH {DISTINCT_PAYMENTS_SQL},
reasons AS (
    SELECT *, CASE WHEN raw_email IS NULL THEN 'missing' WHEN email_key = 'null' THEN 'sentinel'
                   WHEN email_key = '' THEN 'blank' END AS reason
    FROM payments)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, currency, reason, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM reasons WHERE reason IS NOT NULL GROUP BY ALL"""

LATE_PAYMENT_REPORT_SQL = """
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS deliveries,
       count(*) FILTER (WHERE received_at > created_at + INTERVAL 72 HOUR) AS late_deliveries,
       CAST(max(floor((epoch_us(received_at) - epoch_us(created_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM billing_payments GROUP BY ALL"""

PRODUCT_SALES_MONTHLY_SQL = f"""
WITH {STAGED_FEEDS_SQL},
distinct_orders AS (SELECT DISTINCT * FROM stg_orders WHERE order_date IS NOT NULL)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_name, count(*) AS order_rows,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM distinct_orders GROUP BY ALL"""

DEDUPE_PAYMENTS_SQL = """
SELECT payment_id, customer_id, customer_email, amount, currency, created_at, received_at, deliveries FROM (
    SELECT *, count(*) OVER (PARTITION BY payment_id) AS deliveries,
           row_number() OVER (PARTITION BY payment_id ORDER BY received_at) AS copy_rank
    FROM billing_payments)
WHERE copy_rank = 1"""

ORDER_TOTAL_MISMATCH_SQL = f"""
WITH {STAGED_FEEDS_SQL}
SELECT order_id, quantity, unit_price, total_amount,
       CAST(quantity * unit_price AS DECIMAL(25,2)) AS expected_total,
       CAST(total_amount - quantity * unit_price AS DECIMAL(26,2)) AS difference
FROM stg_orders
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
  AND total_amount <> quantity * unit_price"""

BILLING_ACCOUNTS_MULTI_EMAIL_SQL = f"""
WITH {STAGED_FEEDS_SQL}
SELECT customer_id, count(DISTINCT customer_email) AS email_count, list_sort(list(DISTINCT customer_email)) AS emails
FROM stg_payments WHERE customer_id IS NOT NULL AND customer_email IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT customer_email) >= 2"""

REVENUE_BY_BILLING_ACCOUNT_SQL = f"""
WITH {DISTINCT_PAYMENTS_SQL}
SELECT customer_id, currency, count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT customer_email) AS emails
FROM payments WHERE customer_id IS NOT NULL GROUP BY ALL"""

PAYMENT_GAPS_SQL = f"""
WITH {DISTINCT_PAYMENTS_SQL},
ordered AS (
    SELECT payment_id, customer_email, created_at,
           lag(created_at) OVER w AS previous_payment_at, row_number() OVER w AS payment_number
    FROM payments WHERE customer_email IS NOT NULL
    WINDOW w AS (PARTITION BY customer_email ORDER BY created_at, payment_id))
SELECT payment_id, customer_email, created_at, previous_payment_at,
       CAST((epoch_us(created_at) - epoch_us(previous_payment_at)) // 1000000 AS BIGINT) AS gap_seconds,
       CAST(payment_number AS BIGINT) AS payment_number
FROM ordered"""

ROLLING_REVENUE_30D_SQL = f"""
WITH {DISTINCT_PAYMENTS_SQL},
daily AS (SELECT CAST(created_at AS DATE) AS day, currency, count(*) AS payments_day, sum(amount) AS revenue_day
          FROM payments GROUP BY ALL)
SELECT day, currency, payments_day, CAST(revenue_day AS DECIMAL(38,2)) AS revenue_day,
       CAST(sum(payments_day) OVER w AS BIGINT) AS payments_30d,
       CAST(sum(revenue_day) OVER w AS DECIMAL(38,2)) AS revenue_30d
FROM daily
WINDOW w AS (PARTITION BY currency ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)"""

PAYMENT_COHORT_RETENTION_SQL = f"""
WITH {DISTINCT_PAYMENTS_SQL},
attributed AS (SELECT customer_email, CAST(date_trunc('month', created_at) AS DATE) AS month
               FROM payments WHERE customer_email IS NOT NULL),
cohorts AS (SELECT customer_email, min(month) AS cohort_month FROM attributed GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
active AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
                  count(DISTINCT a.customer_email) AS active_customers
           FROM attributed a JOIN cohorts c USING (customer_email) GROUP BY ALL)
SELECT a.cohort_month, a.months_since, a.active_customers, s.cohort_size,
       a.active_customers / s.cohort_size AS retention
FROM active a JOIN sizes s USING (cohort_month)"""

DEDUPE_ORDERS_SQL = f"""
WITH {STAGED_FEEDS_SQL},
copies AS (SELECT order_id, count(*) AS copies FROM stg_orders GROUP BY order_id),
distinct_rows AS (SELECT DISTINCT * FROM stg_orders),
agreeing AS (SELECT * FROM distinct_rows QUALIFY count(*) OVER (PARTITION BY order_id) = 1)
SELECT a.*, c.copies FROM agreeing a JOIN copies c ON c.order_id IS NOT DISTINCT FROM a.order_id"""

FCT_PAYMENTS_PRIOR_ORDER_SQL = f"""
WITH {STAGED_FEEDS_SQL},
numbered AS (SELECT *, row_number() OVER () AS payment_row FROM stg_payments),
matched AS (
    SELECT p.*, o.order_id AS prior_order_id, o.total_amount AS prior_order_total, o.order_date AS prior_order_date
    FROM numbered p LEFT JOIN stg_orders o
      ON o.customer_email = p.customer_email AND o.order_date IS NOT NULL AND o.order_date <= CAST(p.created_at AS DATE)
    QUALIFY row_number() OVER (
        PARTITION BY p.payment_row
        ORDER BY o.order_date DESC NULLS LAST, o.order_id DESC NULLS LAST, o.total_amount DESC NULLS LAST) = 1
)
SELECT payment_id, customer_id, customer_email, amount, currency, created_at,
       prior_order_id, prior_order_total, prior_order_date, prior_order_date IS NOT NULL AS has_prior_order
FROM matched"""
