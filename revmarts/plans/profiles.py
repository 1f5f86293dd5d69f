"""A profile of every column of the raw feeds, to see what a delivery holds before writing rules for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from revmarts.schemas import FEED_SCHEMAS
from revmarts.sources.feeds import read_feed

PROFILED_FEEDS = ("billing_payments", "shop_orders", "crm_deals", "deal_changes", "rep_quotas")


def profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, nulls, different values, rows of the most frequent value, least and greatest value.

    All counts are exact. Values are counted as text, combined before the
    shuffle, so a value that fills a column is no large group.
    """

    def text(column: Column, field) -> Column:
        timed = isinstance(field.dataType, (TimestampType, TimestampNTZType))
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS") if timed else column.cast("string")

    fields = df.schema.fields
    values = F.array(*[F.struct(F.lit(f.name).alias("column_name"), text(df[f.name], f).alias("value")) for f in fields])
    counted = df.select(F.inline(values)).where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    often = counted.groupBy("column_name").agg(F.count("*").alias("distinct_values"), F.max("n").alias("top_count"))
    ranges = df.agg(
        F.count("*").alias("rows"),
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.count_if(df[f.name].isNull()).alias("nulls"),
                    text(F.min(df[f.name]), f).alias("min_value"),
                    text(F.max(df[f.name]), f).alias("max_value"),
                )
                for f in fields
            ]
        ).alias("columns"),
    ).select("rows", F.inline("columns"))
    zero = F.lit(0).cast("long")
    return ranges.join(often, "column_name", "left").select(
        F.lit(name).alias("feed"),
        "column_name",
        "rows",
        "nulls",
        F.coalesce("distinct_values", zero).alias("distinct_values"),
        F.coalesce("top_count", zero).alias("top_count"),
        "min_value",
        "max_value",
    )


def profile_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The profiles of all raw feeds."""
    return reduce(DataFrame.unionByName, [profile(read_feed(spark, folder, feed), feed) for feed in PROFILED_FEEDS])


def _column_sql(feed: str, field) -> str:
    def text(value: str) -> str:
        timed = isinstance(field.dataType, (TimestampType, TimestampNTZType))
        return f"strftime({value}, '%Y-%m-%d %H:%M:%S.%f')" if timed else f"CAST({value} AS VARCHAR)"

    c = f'"{field.name}"'
    top = f"(SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {feed} WHERE {c} IS NOT NULL GROUP BY {c}))"
    return f"SELECT '{feed}', '{field.name}', count(*), count(*) - count({c}), count(DISTINCT {c}), {top}, {text(f'min({c})')}, {text(f'max({c})')} FROM {feed}"


# Independent SQL statement of the job over the raw feeds (DuckDB), for checks.

PROFILE_FEEDS_SQL = "\nUNION ALL ".join(_column_sql(feed, field) for feed in PROFILED_FEEDS for field in FEED_SCHEMAS[feed].fields)
