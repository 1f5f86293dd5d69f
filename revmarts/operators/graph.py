"""Connected components by alternating star contraction.

Each round relinks every node to the least node in its neighbourhood, first
the larger neighbours, then the smaller ones and the node itself. Chains halve
at least, so the number of rounds grows with the logarithm of the longest
chain, and the loop ends when a round changes nothing. Edges stay linear in
number, minima combine before the shuffle, and each round's edges are
checkpointed, so the lineage stays one round deep. Only two numbers per round
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmarts.sources.storage import cut_lineage


def _relink_larger(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least node around it."""
    both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high"))).select(F.col("low").alias("node"), F.col("high").alias("other"))
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    larger = both.where(F.col("other") > F.col("node"))
    return larger.join(least, "node").select(F.col("least").alias("low"), F.col("other").alias("high")).distinct()


def _relink_smaller(edges: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where(F.col("low") != F.col("least")).select(F.col("least").alias("low"), F.col("low").alias("high"))
    return moved.unionByName(least.select(F.col("least").alias("low"), "high")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the least node reachable from each linked node.

    ``links`` holds pairs of comparable ids in any order; repeats, pairs of a
    node with itself and rows with a NULL add nothing.
    """
    x, y = links[a], links[b]
    edges = cut_lineage(links.where(x != y).select(F.least(x, y).alias("low"), F.greatest(x, y).alias("high")).distinct())
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if seen == now:
            break
        seen = now
        edges = cut_lineage(_relink_smaller(_relink_larger(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def email_components(edges: DataFrame, emails: DataFrame) -> DataFrame:
    """Least reachable email per email.

    ``edges`` has (email, account) pairs, both non-NULL; ``emails`` every
    non-NULL email, linked or not. Returns (email, label).
    """
    pairs = edges.select("email", "account").distinct()
    first = pairs.groupBy("account").agg(F.min("email").alias("first"))
    components = connected_components(pairs.join(first, "account"), "email", "first")
    return (
        emails.select("email").distinct().join(components.withColumnRenamed("node", "email"), "email", "left")
        .select("email", F.coalesce("component", "email").alias("label"))
    )


def component_summary(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Per email: its component id, and the component's email and account counts."""
    emails_per = labels.groupBy("label").agg(F.count("*").alias("component_emails"))
    accounts_per = (
        edges.join(labels, "email").select("label", "account").distinct().groupBy("label").agg(F.count("*").alias("component_accounts"))
    )
    return (
        labels.join(emails_per, "label")
        .join(accounts_per, "label", "left")
        .select(
            F.col("email").alias("customer_email"),
            F.col("label").alias("component_id"),
            F.col("component_emails").cast("long"),
            F.coalesce(F.col("component_accounts"), F.lit(0)).cast("long").alias("component_accounts"),
        )
    )
