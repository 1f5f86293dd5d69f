"""Which products the same customers buy, as a basis for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmarts.operators import staging
from revmarts.plans.models import STAGED_FEEDS_SQL
from revmarts.sources.feeds import read_feed


def pairs_bought(orders: DataFrame) -> DataFrame:
    """Pairs of products that at least one customer bought both of, with customer counts and lift.

    Customers with the same products are counted together before any pair is
    made. A customer's list is no longer than the catalogue, and its pairs are
    made one product at a time.
    """
    bought = orders.where(F.col("customer_email").isNotNull() & F.col("product_name").isNotNull())
    baskets = (
        bought.groupBy("customer_email")
        .agg(F.sort_array(F.collect_set("product_name")).alias("products"))
        .groupBy("products")
        .agg(F.count("*").alias("customers"))
    )
    buyers = baskets.select(F.explode("products").alias("product"), "customers").groupBy("product").agg(F.sum("customers").alias("buyers"))
    everyone = baskets.agg(F.sum("customers").alias("everyone"))
    firsts = baskets.select(F.posexplode("products").alias("at", "product_a"), "products", "customers")
    pairs = (
        firsts.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"), "customers")
        .groupBy("product_a", "product_b")
        .agg(F.sum("customers").alias("customers_both"))
    )
    a = buyers.select(F.col("product").alias("product_a"), F.col("buyers").alias("customers_a"))
    b = buyers.select(F.col("product").alias("product_b"), F.col("buyers").alias("customers_b"))
    one_row = F.broadcast(everyone)
    lift = F.col("customers_both").cast("double") * F.col("everyone") / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return pairs.join(a, "product_a").join(b, "product_b").join(one_row, F.lit(True)).select(
        "product_a", "product_b", "customers_a", "customers_b", "customers_both", lift.alias("lift")
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought by the same customers, from all orders."""
    return pairs_bought(staging.stg_orders(read_feed(spark, folder, "shop_orders")))


# Independent SQL statement of the job over the raw feeds (DuckDB), for checks.

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {STAGED_FEEDS_SQL},
bought AS (SELECT DISTINCT customer_email, product_name FROM stg_orders WHERE customer_email IS NOT NULL AND product_name IS NOT NULL),
buyers AS (SELECT product_name, count(*) AS customers FROM bought GROUP BY ALL),
pairs AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS customers_both
    FROM bought a JOIN bought b ON a.customer_email = b.customer_email AND a.product_name < b.product_name GROUP BY ALL
)
SELECT product_a, product_b, x.customers, y.customers, customers_both,
       CAST(customers_both AS DOUBLE) * (SELECT count(DISTINCT customer_email) FROM bought) / (x.customers * y.customers)
FROM pairs JOIN buyers x ON x.product_name = product_a JOIN buyers y ON y.product_name = product_b"""
