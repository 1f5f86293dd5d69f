"""The ten models, wired from the three raw feeds.

``build_models`` returns lazy DataFrames: nothing runs until a caller writes
or collects one. The jobs below each return one model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmarts.functions import SPACE_CHARS
from revmarts.operators import customers, enrich, facts, staging
from revmarts.operators.ranking import with_positions
from revmarts.sources.feeds import read_feed
from revmarts.sources.storage import publish_table, publish_view
from pyspark.sql import functions as F


def staged_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staged deals, payments and orders read from ``folder``."""
    return (
        staging.stg_deals(read_feed(spark, folder, "crm_deals")),
        staging.stg_payments(read_feed(spark, folder, "billing_payments")),
        staging.stg_orders(read_feed(spark, folder, "shop_orders")),
    )


def build_models(deals_raw: DataFrame, payments_raw: DataFrame, orders_raw: DataFrame) -> dict[str, DataFrame]:
    """The models as lazy DataFrames, keyed by name; all but ``fct_payments``, whose plan depends on its size."""
    deals = staging.stg_deals(deals_raw)
    payments = staging.stg_payments(payments_raw)
    orders = staging.stg_orders(orders_raw)
    return build_from_staged(deals, payments, orders)


def build_from_staged(deals: DataFrame, payments: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    rollup = customers.customer_rollup(deals, payments, orders)
    dwfp = enrich.deals_with_first_payment(deals, payments)
    return {
        "stg_deals": deals,
        "stg_payments": payments,
        "stg_orders": orders,
        "deals_with_first_payment": dwfp,
        "payments_enriched": enrich.payments_enriched(payments, orders),
        "dim_customers": customers.dim_customers_from_rollup(rollup),
        "fct_customer_engagement": customers.engagement_from_rollup(rollup),
        "fct_deal_outcomes": facts.fct_deal_outcomes(deals),
        "fct_won_deals": facts.fct_won_deals(dwfp),
    }


def models_from_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return build_models(
        read_feed(spark, folder, "crm_deals"),
        read_feed(spark, folder, "billing_payments"),
        read_feed(spark, folder, "shop_orders"),
    )


PAIR_WEIGHTS = {"fct_payments": "pair_rows"}


def models_for_checks(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All ten models for counting rules: ``fct_payments`` at payment grain, weighted.

    Its rows carry ``pair_rows`` (see ``PAIR_WEIGHTS``), so rules count the
    payment-order pairing exactly without building it.
    """
    models = models_from_folder(spark, folder)
    pairs = facts.fct_payments_pair_rows(models["stg_payments"], models["stg_orders"])
    return {**models, "fct_payments": pairs}


def stg_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Typed deals, published as the view ``stg_deals``."""
    return publish_view(staged_feeds(spark, folder)[0], "stg_deals")


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payments, published as the view ``stg_payments``."""
    return publish_view(staged_feeds(spark, folder)[1], "stg_payments")


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders, published as the view ``stg_orders``."""
    return publish_view(staged_feeds(spark, folder)[2], "stg_orders")


def deals_with_first_payment(spark: SparkSession, folder: str) -> DataFrame:
    deals, payments, _ = staged_feeds(spark, folder)
    return enrich.deals_with_first_payment(deals, payments)


def payments_enriched(spark: SparkSession, folder: str) -> DataFrame:
    _, payments, orders = staged_feeds(spark, folder)
    return enrich.payments_enriched(payments, orders)


def dim_customers(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The customer dimension, written as the table ``dim_customers``."""
    return publish_table(customers.dim_customers(*staged_feeds(spark, folder)), "dim_customers", location)


def fct_customer_engagement(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The engagement mart, written as the table ``fct_customer_engagement``."""
    return publish_table(customers.fct_customer_engagement(*staged_feeds(spark, folder)), "fct_customer_engagement", location)


def fct_payments(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Payments paired with every order of the customer, written as ``fct_payments``."""
    _, payments, orders = staged_feeds(spark, folder)
    return publish_view(spark.read.parquet(facts.store_fct_payments(payments, orders, location)), "fct_payments")


def fct_payments_first(spark: SparkSession, folder: str) -> DataFrame:
    _, payments, orders = staged_feeds(spark, folder)
    return facts.fct_payments_first(payments, orders)


def fct_deal_outcomes(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Deals with key and outcome, written as ``fct_deal_outcomes``."""
    deals, _, _ = staged_feeds(spark, folder)
    return publish_table(facts.fct_deal_outcomes(deals), "fct_deal_outcomes", location)


def fct_won_deals(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Won deals with days from first payment to close, written as ``fct_won_deals``."""
    deals, payments, _ = staged_feeds(spark, folder)
    won = facts.fct_won_deals(enrich.deals_with_first_payment(deals, payments))
    return publish_table(won, "fct_won_deals", location)


def customers_by_deal_total(spark: SparkSession, folder: str) -> DataFrame:
    """All customers ranked by total deal amount, largest first, ties by email."""
    dim = customers.dim_customers(*staged_feeds(spark, folder))
    return with_positions(dim, [F.desc("total_deal_amount"), F.asc("customer_email")])


# Independent SQL statements of the models, for checking the DataFrame jobs
# on a second engine (DuckDB) over the raw feeds registered under their names.
# The outer space characters are the ones of ``functions.SPACE_CHARS``.

STAGED_FEEDS_SQL = f"""
stg_deals AS (
    SELECT CAST(deal_id AS INTEGER) AS deal_id, deal_name, deal_owner,
           CAST(ROUND(amount, 2) AS DECIMAL(14,2)) AS amount, close_date, stage,
           lower(trim(customer_email, '{SPACE_CHARS}')) AS customer_email
    FROM crm_deals
),
stg_payments AS (
    SELECT payment_id, customer_id,
           nullif(lower(trim(customer_email, '{SPACE_CHARS}')), 'null') AS customer_email,
           CAST(ROUND(amount, 2) AS DECIMAL(14,2)) AS amount, currency, created_at
    FROM billing_payments
),
stg_orders AS (
    SELECT CAST(order_id AS INTEGER) AS order_id, customer_name,
           lower(trim(customer_email, '{SPACE_CHARS}')) AS customer_email, product_name,
           CAST(quantity AS INTEGER) AS quantity,
           CAST(ROUND(unit_price, 2) AS DECIMAL(14,2)) AS unit_price,
           CAST(ROUND(total_amount, 2) AS DECIMAL(14,2)) AS total_amount, order_date
    FROM shop_orders
)"""

STG_DEALS_SQL = f"WITH {STAGED_FEEDS_SQL} SELECT * FROM stg_deals"
STG_PAYMENTS_SQL = f"WITH {STAGED_FEEDS_SQL} SELECT * FROM stg_payments"
STG_ORDERS_SQL = f"WITH {STAGED_FEEDS_SQL} SELECT * FROM stg_orders"

CUSTOMER_TOTALS_SQL = f"""
{STAGED_FEEDS_SQL},
emails AS (
    SELECT customer_email FROM stg_deals WHERE customer_email IS NOT NULL
    UNION SELECT customer_email FROM stg_payments WHERE customer_email IS NOT NULL
    UNION SELECT customer_email FROM stg_orders WHERE customer_email IS NOT NULL
),
d AS (SELECT customer_email, count(*) AS n, sum(amount) AS total, min(close_date) AS first_day, max(close_date) AS last_day
      FROM stg_deals GROUP BY customer_email),
p AS (SELECT customer_email, count(*) AS n, sum(amount) AS total, min(created_at) AS first_at, max(created_at) AS last_at
      FROM stg_payments GROUP BY customer_email),
o AS (SELECT customer_email, count(*) AS n, sum(total_amount) AS total, min(order_date) AS first_day, max(order_date) AS last_day
      FROM stg_orders GROUP BY customer_email),
joined AS (
    SELECT e.customer_email, md5(e.customer_email) AS customer_id,
           d.n AS dn, d.total AS dt, d.first_day AS d_first, d.last_day AS d_last,
           p.n AS pn, p.total AS pt, p.first_at AS p_first, p.last_at AS p_last,
           o.n AS on_, o.total AS ot, o.first_day AS o_first, o.last_day AS o_last
    FROM emails e
    LEFT JOIN d ON d.customer_email = e.customer_email
    LEFT JOIN p ON p.customer_email = e.customer_email
    LEFT JOIN o ON o.customer_email = e.customer_email
)"""

DIM_CUSTOMERS_SQL = f"""
WITH {CUSTOMER_TOTALS_SQL}
SELECT customer_id, customer_email, d_first AS first_deal_date, p_first AS first_payment_date, o_first AS first_order_date,
       CAST(coalesce(dt, 0) AS DECIMAL(38,2)) AS total_deal_amount,
       CAST(coalesce(pt, 0) AS DECIMAL(38,2)) AS total_payment_amount,
       CAST(coalesce(ot, 0) AS DECIMAL(38,2)) AS total_order_amount
FROM joined"""

FCT_CUSTOMER_ENGAGEMENT_SQL = f"""
WITH {CUSTOMER_TOTALS_SQL}
SELECT customer_id, customer_email,
       CAST(coalesce(dn, 0) AS BIGINT) AS deal_count, CAST(coalesce(dt, 0) AS DECIMAL(38,2)) AS total_deal_amount,
       d_last AS last_deal_date,
       CAST(coalesce(pn, 0) AS BIGINT) AS payment_count, CAST(coalesce(pt, 0) AS DECIMAL(38,2)) AS total_payment_amount,
       p_last AS last_payment_at,
       CAST(coalesce(on_, 0) AS BIGINT) AS order_count, CAST(coalesce(ot, 0) AS DECIMAL(38,2)) AS total_order_amount,
       o_last AS last_order_date,
       greatest(coalesce(CAST(d_last AS TIMESTAMP), TIMESTAMP '1900-01-01 00:00:00'),
                coalesce(p_last, TIMESTAMP '1900-01-01 00:00:00'),
                coalesce(CAST(o_last AS TIMESTAMP), TIMESTAMP '1900-01-01 00:00:00')) AS last_engagement_at
FROM joined"""

DEALS_WITH_FIRST_PAYMENT_SQL = f"""
WITH {STAGED_FEEDS_SQL},
firsts AS (SELECT customer_email, min(created_at) AS first_payment_at FROM stg_payments
           WHERE customer_email IS NOT NULL GROUP BY customer_email)
SELECT d.*, f.first_payment_at FROM stg_deals d LEFT JOIN firsts f ON f.customer_email = d.customer_email"""

FCT_DEAL_OUTCOMES_SQL = f"""
WITH {STAGED_FEEDS_SQL}
SELECT *, md5(customer_email) AS customer_id,
       CASE WHEN stage = 'Closed-Won' THEN 'won' WHEN stage = 'Closed-Lost' THEN 'lost' ELSE 'open' END AS deal_outcome
FROM stg_deals"""

FCT_WON_DEALS_SQL = f"""
WITH {STAGED_FEEDS_SQL},
firsts AS (SELECT customer_email, min(created_at) AS first_payment_at FROM stg_payments
           WHERE customer_email IS NOT NULL GROUP BY customer_email)
SELECT d.deal_id, d.deal_name, d.deal_owner, d.amount, d.close_date, d.customer_email,
       md5(d.customer_email) AS customer_id, f.first_payment_at,
       CAST(d.close_date - CAST(f.first_payment_at AS DATE) AS BIGINT) AS days_to_first_payment
FROM stg_deals d LEFT JOIN firsts f ON f.customer_email = d.customer_email
WHERE d.stage = 'Closed-Won'"""

CUSTOMERS_BY_DEAL_TOTAL_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_deal_amount DESC, customer_email ASC) AS position
FROM ({DIM_CUSTOMERS_SQL})"""

FCT_PAYMENTS_SQL = f"""
WITH {STAGED_FEEDS_SQL}
SELECT p.*, o.order_id AS matched_order_id, o.total_amount AS matched_order_total, o.order_date AS matched_order_date,
       o.customer_email IS NOT NULL AS has_matching_order
FROM stg_payments p LEFT JOIN stg_orders o ON o.customer_email = p.customer_email"""

# The customer's first order; ties on date and id take the least total, as the jobs do.
FIRST_ORDER_SQL = """
first_order AS (
    SELECT customer_email, order_id, total_amount AS order_total, order_date
    FROM stg_orders WHERE customer_email IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_email ORDER BY order_date NULLS LAST, order_id NULLS FIRST, total_amount NULLS FIRST) = 1
)"""

PAYMENTS_ENRICHED_SQL = f"""
WITH {STAGED_FEEDS_SQL}, {FIRST_ORDER_SQL}
SELECT p.*, f.order_id, f.order_total, f.customer_email IS NOT NULL AS has_matching_order
FROM stg_payments p LEFT JOIN first_order f ON f.customer_email = p.customer_email"""

FCT_PAYMENTS_FIRST_SQL = f"""
WITH {STAGED_FEEDS_SQL}, {FIRST_ORDER_SQL}
SELECT p.*, f.order_id AS matched_order_id, f.order_total AS matched_order_total, f.order_date AS matched_order_date,
       f.customer_email IS NOT NULL AS has_matching_order
FROM stg_payments p LEFT JOIN first_order f ON f.customer_email = p.customer_email"""
