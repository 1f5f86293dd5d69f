"""Fact marts: payments paired with orders, deal outcomes, won deals.

The customer key is the MD5 of the email. Every non-NULL email of a feed is
in the customer dimension by construction, so looking the key up in the
dimension and computing it from the email give the same value; the facts
compute it directly and save a shuffle join per fact.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmarts.functions import days_between, deal_outcome, surrogate_key
from revmarts.operators import pairing
from revmarts.operators.enrich import first_order_per_customer
from revmarts.schemas import WON_STAGE
from revmarts.sources.storage import cut_lineage, is_folder, write_arrow_version, write_version

cloudpickle.register_pickle_by_value(pairing)  # tasks get its code with the job: the marts need no library on the executors

PAYMENT_COLUMNS = ["payment_id", "customer_id", "customer_email", "amount", "currency", "created_at"]
MATCHED_COLUMNS = {"order_id": "matched_order_id", "total_amount": "matched_order_total", "order_date": "matched_order_date"}
CELL = ["customer_email", "_across", "_down"]  # payments and orders of one cell are all paired


def customer_key(email: str = "customer_email") -> F.Column:
    """The dimension key for a fact's email; NULL for a NULL email."""
    return surrogate_key(email)


ROWS_PER_TASK = 2_000_000
STORED_ROWS_PER_TASK = 16_000_000  # for tasks that write Arrow columns
MAX_TASKS = 100_000  # beyond this, tasks get larger instead of more
CELLS_PER_TASK = 8  # a task gets several small cells, so that tasks come out even


def pairing_sizes(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """(customer_email, n, m): how many payments and orders each customer with payments has."""
    rows = payments.select("customer_email", F.lit(1).alias("n"), F.lit(0).alias("m")).unionByName(
        orders.select("customer_email", F.lit(0).alias("n"), F.lit(1).alias("m"))
    )
    return rows.where(F.col("customer_email").isNotNull()).groupBy("customer_email").agg(F.sum("n").alias("n"), F.sum("m").alias("m")).where("n > 0")


def pairing_grids(sizes: DataFrame, rows_per_cell: int) -> DataFrame:
    """(customer_email, across, down): customers whose pairs fill more than one cell.

    The payments are cut into ``across`` parts and the orders into ``down``,
    in proportion to their numbers, which copies the fewest rows.
    """
    n, m = F.col("n"), F.greatest(F.col("m"), F.lit(1))
    cells = F.ceil(n * m / rows_per_cell)
    across = F.least(F.greatest(F.ceil(F.sqrt(cells * n / m)), F.lit(1)), n)
    return sizes.where(cells > 1).select("customer_email", across.cast("int").alias("across"), F.ceil(cells / across).cast("int").alias("down"))


def dealt_pairs(payments: DataFrame, orders: DataFrame, rows_per_task: int) -> tuple[DataFrame, DataFrame, int]:
    """Payments and orders with the cell of ``CELL`` in which they meet, and a number of tasks for the cells.

    The number of tasks follows from the number of pairs, which is counted
    first. A customer with a large share of them gets a grid: the payments and
    the orders are both cut into parts, and each pair of parts is a cell of its
    own. So neither side piles up in one task. There are at most
    ``MAX_TASKS * CELLS_PER_TASK`` such customers, few enough to broadcast.
    Payments without an email match nothing and are dealt evenly.
    """
    sizes = cut_lineage(pairing_sizes(payments, orders))
    pairs = sizes.agg(F.sum(F.col("n") * F.greatest("m", F.lit(1)))).first()[0] or 0
    least = int(payments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    budget = max(rows_per_task, pairs // MAX_TASKS)
    tasks = max(least, -(-3 * pairs // (2 * budget)))
    rows_per_cell = min(budget, max(ROWS_PER_TASK, pairs // least)) // CELLS_PER_TASK
    grids = F.broadcast(pairing_grids(sizes, max(rows_per_cell, 1)))

    def placed(df: DataFrame, own: str, other: str) -> DataFrame:
        """Rows with their part of the own side, once for each part of the other side."""
        part = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.coalesce(own, F.lit(1)).cast("long"))
        parts = F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1).cast("array<bigint>")
        return df.join(grids, "customer_email", "left").withColumn(f"_{own}", part).withColumn(f"_{other}", F.explode(parts))

    anywhere = F.when(F.col("customer_email").isNull(), F.xxhash64(*[F.col(c) for c in payments.columns])).otherwise(F.col("_across"))
    p = placed(payments, "across", "down").withColumn("_across", anywhere)
    return p, placed(orders.where(F.col("customer_email").isNotNull()), "down", "across"), tasks


def fct_payments(payments: DataFrame, orders: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Each payment paired with every order of the same customer (one row when none).

    Row count is ``max(1, matching orders)`` per payment: a many-to-many left
    join whose output is the product of a customer's payments and orders. It is
    joined cell by cell (see :func:`dealt_pairs`).
    """
    p, o, tasks = dealt_pairs(payments, orders, rows_per_task)
    p, o = p.repartition(tasks, *CELL).alias("p"), o.repartition(tasks, *CELL).alias("o")
    paired = p.join(o, [F.col(f"p.{c}") == F.col(f"o.{c}") for c in CELL], "left")
    # A payment copied for several parts of the orders has a match in one of them: copies without any are dropped.
    whole = F.col("o.customer_email").isNotNull() | (F.coalesce("p.down", F.lit(1)) == 1)
    return paired.where(whole).select(
        *[F.col(f"p.{c}") for c in PAYMENT_COLUMNS],
        *[F.col(f"o.{c}").alias(name) for c, name in MATCHED_COLUMNS.items()],
        F.col("o.customer_email").isNotNull().alias("has_matching_order"),
    )


def store_fct_payments(
    payments: DataFrame, orders: DataFrame, location: str | None = None, built_from: str | None = None, rows_per_task: int = STORED_ROWS_PER_TASK
) -> str:
    """Store the rows of :func:`fct_payments` as a new version of the table; return its folder.

    Nearly all of these rows repeat a payment and an order that a task already
    has, so tasks pair them as Arrow columns and write those, which takes a
    small part of the time of writing row by row. Where tasks can't open the
    warehouse as a folder, or have nothing to write, Spark writes the joined rows.
    """
    if payments.isEmpty() or not is_folder(payments.sparkSession, location):
        return write_version(fct_payments(payments, orders), "fct_payments", location, built_from=built_from)
    p, o, tasks = dealt_pairs(payments, orders, rows_per_task)
    p = p.select(*CELL, *[c for c in PAYMENT_COLUMNS if c not in CELL], F.lit(False).alias("_is_order"), (F.coalesce("down", F.lit(1)) == 1).alias("_whole"))
    o = o.select(*CELL, *[F.col(c).alias(name) for c, name in MATCHED_COLUMNS.items()], F.lit(True).alias("_is_order"))
    cells = p.unionByName(o, allowMissingColumns=True).repartition(tasks, *CELL).sortWithinPartitions(*CELL, F.desc("_is_order"))
    return write_arrow_version(cells, partial(pairing.paired_tables, cell=CELL, left=PAYMENT_COLUMNS, right=list(MATCHED_COLUMNS.values())), "fct_payments", location, built_from)


def fct_payments_pair_rows(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """``fct_payments`` folded back to payment grain: each payment with ``pair_rows``.

    ``pair_rows`` is how many rows the payment has in :func:`fct_payments`,
    ``max(1, orders of its customer)``. Counting rules weighted by it give
    the exact counts over the pairing without building the product. The
    per-customer order count has one row per email, so a hot customer
    cannot grow the join beyond its payment rows.
    """
    per_customer = (
        orders.where(F.col("customer_email").isNotNull()).groupBy("customer_email").agg(F.count("*").alias("_orders"))
    )
    return payments.join(per_customer, "customer_email", "left").select(
        *PAYMENT_COLUMNS,
        F.col("_orders").isNotNull().alias("has_matching_order"),
        F.coalesce(F.col("_orders"), F.lit(1)).alias("pair_rows"),
    )


def fct_payments_first(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Each payment once, with the customer's first order (the documented grain)."""
    first = first_order_per_customer(orders).alias("o")
    p = payments.alias("p")
    return p.join(first, F.col("p.customer_email") == F.col("o.customer_email"), "left").select(
        *[F.col(f"p.{c}") for c in PAYMENT_COLUMNS],
        F.col("o.order_id").alias("matched_order_id"),
        F.col("o.order_total").alias("matched_order_total"),
        F.col("o.order_date").alias("matched_order_date"),
        F.col("o.customer_email").isNotNull().alias("has_matching_order"),
    )


def fct_deal_outcomes(deals: DataFrame) -> DataFrame:
    """Every staged deal with its customer key and won / lost / open outcome."""
    return deals.select("*", customer_key().alias("customer_id"), deal_outcome("stage").alias("deal_outcome"))


def fct_won_deals(deals_with_payment: DataFrame) -> DataFrame:
    """Deals staged exactly ``Closed-Won``, with key and days from first payment to close.

    ``days_to_first_payment`` is close date minus the first payment's date:
    positive when the customer paid before the close.
    """
    return deals_with_payment.where(F.col("stage") == WON_STAGE).select(
        "deal_id",
        "deal_name",
        "deal_owner",
        "amount",
        "close_date",
        "customer_email",
        customer_key().alias("customer_id"),
        "first_payment_at",
        days_between("first_payment_at", "close_date").alias("days_to_first_payment"),
    )
