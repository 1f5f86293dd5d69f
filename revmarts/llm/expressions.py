"""Small helpers for Spark expressions and inputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it.

    The optimizer may copy a plain expression to each of its uses, even into
    the function that runs for every element of an array.
    """
    return F.transform(F.array(value), body)[0]


def id_and_text(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, text) of every row that has an id; other columns, whatever their names, are left behind."""
    return docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")).where(F.col("doc_id").isNotNull())


def with_group_total(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows of equal ``key``; null keys are equal.

    Keys that hold over a thousandth of the rows, at most a thousand of them,
    are looked up from a broadcast table. So the join of the other keys has no
    large group in one task.
    """
    totals = rows.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias("_total"), F.count("*").alias("_rows"))
    large = F.col("_rows") * 1000 > rows.count()
    common = totals.where(large).select(F.col("_key").alias("_common"), F.col("_total").alias("_common_total"))
    seen = rows.join(F.broadcast(common), rows[key].eqNullSafe(F.col("_common")), "left")
    # Rows that have their total are spread evenly: they match no rare key.
    spread = F.when(F.col("_common_total").isNotNull(), F.xxhash64(*[F.col(c) for c in rows.columns]).bitwiseOR(F.lit(1))).otherwise(0)
    rare = totals.where(~large).withColumn("_spread", F.lit(0).cast("long"))
    both = seen.withColumn("_place", spread).join(rare, (F.col("_place") == F.col("_spread")) & F.col(key).eqNullSafe(F.col("_key")), "left")
    return both.select(*rows.columns, F.coalesce("_common_total", "_total").alias(name))
