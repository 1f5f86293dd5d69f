"""Raw feed readers with declared-schema checks.

Feeds are Parquet tables named after the source system export
(``billing_payments``, ``shop_orders``, ``crm_deals``, ``deal_changes``,
``rep_quotas``) under one folder, or headered CSV files. Reading never
cleans anything: staging does the typing and normalization.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmarts.schemas import FEED_SCHEMAS


#: Columns that the landing adds, so that exports lack them.
NOT_EXPORTED = {"billing_payments": ("received_at",)}
#: Stands for a field without a value while a file is read; no text of an export holds these noncharacters.
NO_VALUE = "\ufdd0\ufdd1"


class FeedSchemaError(ValueError):
    """A feed's columns or types differ from its declaration."""


def feed_path(folder: str, feed: str) -> str:
    return f"{folder.rstrip('/')}/{feed}.parquet"


def schema_problems(actual: T.StructType, expected: T.StructType) -> list[str]:
    """Missing, extra and differently typed columns, as readable messages."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in expected.fields}
    problems = [f"missing column {n}" for n in want if n not in have]
    problems += [f"extra column {n}" for n in have if n not in want]
    problems += [
        f"column {n} is {have[n].simpleString()}, expected {t.simpleString()}"
        for n, t in want.items()
        if n in have and have[n] != t
    ]
    return problems


def check_schema(df: DataFrame, feed: str) -> DataFrame:
    """Raise :class:`FeedSchemaError` unless ``df`` matches the feed's declaration."""
    problems = schema_problems(df.schema, FEED_SCHEMAS[feed])
    if problems:
        raise FeedSchemaError(f"{feed}: " + "; ".join(problems))
    return df.select(*[f.name for f in FEED_SCHEMAS[feed].fields])


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Scan one Parquet feed and check it against its declared schema.

    The scan is lazy; Catalyst pushes later filters and column selections
    into the Parquet reader.
    """
    return check_schema(spark.read.parquet(feed_path(folder, feed)), feed)


def _typed(column: str, kind: T.DataType) -> Column:
    """The text as a value of its type. A text that doesn't fit, or a number that would lose digits, stops the job."""
    text = F.col(column)
    value = text.try_cast(kind)
    fits = value.isNotNull()
    if isinstance(kind, T.DecimalType):
        fits = fits & (value == text.try_cast(T.DecimalType(38, 12)))
    wrong = F.raise_error(F.concat(F.lit(f"column {column} can't hold "), text))
    return F.when(text.isNull() | F.coalesce(fits, F.lit(False)), value).otherwise(wrong).alias(column)


def read_csv_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a CSV export, one file or a folder of files, with the feed's declared types.

    Every value comes back as written: an empty field is NULL, a quoted empty
    one is an empty text, and quotes (doubled inside a value), line breaks,
    tabs and outer spaces are kept. The header has to name exactly the
    declared columns, in any order; if the first file's doesn't, this raises
    :class:`FeedSchemaError`, and a later file with another header stops the
    read. As values may hold line breaks, each file is read by one task:
    export large feeds as many files.
    """
    declared = T.StructType([f for f in FEED_SCHEMAS[feed].fields if f.name not in NOT_EXPORTED.get(feed, ())])
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', nullValue=NO_VALUE, emptyValue="")
    names = reader.csv(path).columns
    as_text = T.StructType([T.StructField(name, T.StringType()) for name in names])
    problems = schema_problems(as_text, T.StructType([T.StructField(f.name, T.StringType()) for f in declared.fields]))
    if problems:
        raise FeedSchemaError(f"{feed}: " + "; ".join(problems))
    texts = reader.options(enforceSchema=False, mode="FAILFAST").schema(as_text).csv(path)
    return texts.select(*[F.col(f.name) if f.dataType == T.StringType() else _typed(f.name, f.dataType) for f in declared.fields])
