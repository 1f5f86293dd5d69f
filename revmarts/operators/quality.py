"""Declarative data-quality rules and their evaluation.

A rule returns its violations as a DataFrame. ``quality_report`` evaluates
every declared rule together, reading each model once.

A model may be given at a coarser grain with a weight column holding how
many rows of the real model each row stands for (``weights`` maps model to
column). Counts are then sums of the weight, so a fan-out fact is checked
exactly without building it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revmarts.schemas import CURRENCIES, OUTCOMES, STAGES


UNIQUE_RULES = [
    ("stg_deals", "deal_id"),
    ("stg_payments", "payment_id"),
    ("stg_orders", "order_id"),
    ("deals_with_first_payment", "deal_id"),
    ("payments_enriched", "payment_id"),
    ("dim_customers", "customer_id"),
    ("dim_customers", "customer_email"),
    ("fct_customer_engagement", "customer_id"),
    ("fct_payments", "payment_id"),
    ("fct_deal_outcomes", "deal_id"),
    ("fct_won_deals", "deal_id"),
]

NOT_NULL_RULES = [
    ("stg_deals", ["deal_id", "amount", "customer_email"]),
    ("stg_payments", ["payment_id", "customer_id", "amount", "created_at"]),
    ("stg_orders", ["order_id", "customer_name", "customer_email", "quantity", "unit_price", "total_amount", "order_date"]),
    ("deals_with_first_payment", ["deal_id", "customer_email", "amount"]),
    ("payments_enriched", ["payment_id", "amount", "created_at"]),
    ("dim_customers", ["customer_id", "customer_email"]),
    (
        "fct_customer_engagement",
        [
            "customer_id",
            "customer_email",
            "deal_count",
            "total_deal_amount",
            "payment_count",
            "total_payment_amount",
            "order_count",
            "total_order_amount",
            "last_engagement_at",
        ],
    ),
    ("fct_payments", ["payment_id", "amount", "currency", "created_at", "has_matching_order"]),
    ("fct_deal_outcomes", ["deal_id", "amount", "stage", "deal_outcome"]),
    ("fct_won_deals", ["deal_id", "amount", "customer_email", "customer_id"]),
]

ACCEPTED_VALUES_RULES = [
    ("stg_deals", "stage", STAGES),
    ("stg_payments", "currency", CURRENCIES),
    ("deals_with_first_payment", "stage", STAGES),
    ("payments_enriched", "currency", CURRENCIES),
    ("fct_payments", "currency", CURRENCIES),
    ("fct_deal_outcomes", "stage", STAGES),
    ("fct_deal_outcomes", "deal_outcome", OUTCOMES),
]


#: Models that repeat each payment for all orders of its customer: equal rows are counted before the rules look at them.
PAIRED_MODELS = ("fct_payments",)


def _rows(weight: str | None) -> F.Column:
    return F.sum(weight) if weight else F.count("*")


def check_unique(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """One row per non-NULL value held by more than one row, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(_rows(weight).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: list[str], weight: str | None = None) -> DataFrame:
    """One row per distinct non-NULL value outside ``values`` (exact text), with its count."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column).agg(_rows(weight).alias("occurrences"))


def check_row_count(df: DataFrame, expected: int) -> DataFrame:
    """No rows when ``df`` has ``expected`` rows; else one row with actual and expected counts."""
    counted = df.agg(F.count("*").alias("actual_rows"))
    return counted.select("actual_rows", F.lit(expected).cast("long").alias("expected_rows")).where("actual_rows != expected_rows")


def missing_parents(relationships: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """(child, value, rows): non-NULL child values with no equal parent value, as text, and how many child rows hold them.

    Each relationship is a label, the child table and column, and the parent
    table and column. Children and parents of all relationships are counted in
    one shuffle, a parent as no row: a value is missing if even its least count
    is one. Equal values combine before the shuffle, and no side is sorted or
    held whole for a join.
    """

    def side(number: int, df: DataFrame, column: str, rows: int) -> DataFrame:
        value = df[column].cast("string").alias("value")
        return df.select(F.lit(number).alias("number"), value, F.lit(rows).cast("long").alias("rows")).where(F.col("value").isNotNull())

    sides = [s for i, (_, child, c, parent, p) in enumerate(relationships) for s in (side(i, child, c, 1), side(i, parent, p, 0))]
    counted = _union(sides).groupBy("number", "value").agg(F.sum("rows").alias("rows"), F.min("rows").alias("least"))
    labels = F.array(*[F.lit(label) for label, *_ in relationships])
    return counted.where("least = 1").select(F.get(labels, F.col("number")).alias("child"), "value", "rows")


def _value_text(column: str) -> F.Column:
    return F.col(column).cast("string").alias("value")


def unique_violations(models: dict[str, DataFrame], rules=UNIQUE_RULES, weights: dict[str, str] | None = None) -> DataFrame:
    weights = weights or {}
    parts = [
        check_unique(models[m], c, weights.get(m)).select(F.lit(m).alias("model"), F.lit(c).alias("column_name"), _value_text(c), "occurrences")
        for m, c in rules
    ]
    return _union(parts)


def not_null_counts(models: dict[str, DataFrame], rules=NOT_NULL_RULES, weights: dict[str, str] | None = None) -> DataFrame:
    """One aggregate per model counts the NULLs of all its declared columns."""
    weights = weights or {}
    parts = []
    for model, cols in rules:
        w = weights.get(model)
        if w:
            nulls = [F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col(w))), F.lit(0)).alias(c) for c in cols]
        else:
            nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        counts = models[model].agg(*nulls)
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)").select(
                F.lit(model).alias("model"), "column_name", F.col("null_rows").cast("long")
            )
        )
    return _union(parts)


def accepted_values_violations(
    models: dict[str, DataFrame], rules=ACCEPTED_VALUES_RULES, weights: dict[str, str] | None = None
) -> DataFrame:
    weights = weights or {}
    parts = [
        check_accepted_values(models[m], c, v, weights.get(m)).select(
            F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.col(c).alias("value"), "occurrences"
        )
        for m, c, v in rules
    ]
    return _union(parts)


def _findings(model: str, df: DataFrame) -> DataFrame:
    """(model, rows, rule, column_name, value) per row and rule that has to look at it, from one pass over the model."""
    if model in PAIRED_MODELS:
        ruled = {c for m, columns in NOT_NULL_RULES if m == model for c in columns} | {c for m, c in UNIQUE_RULES if m == model}
        df = df.groupBy(*sorted(ruled)).agg(F.count("*").alias("_rows"))
    else:
        df = df.withColumn("_rows", F.lit(1).cast("long"))

    def finding(rule: str, column: str | None) -> Column:
        value = F.col(column).cast("string") if column else F.lit(None).cast("string")
        return F.struct(F.lit(rule).alias("rule"), F.lit(column).cast("string").alias("column_name"), value.alias("value"))

    always = [finding("unique", c) for m, c in UNIQUE_RULES if m == model] + [finding("row_count", None)] * (model == "fct_won_deals")
    broken = [(F.col(c).isNull(), finding("not_null", c)) for m, columns in NOT_NULL_RULES if m == model for c in columns]
    broken += [(F.col(c).isNotNull() & ~F.col(c).isin(*values), finding("accepted_values", c)) for m, c, values in ACCEPTED_VALUES_RULES if m == model]
    clean = ~reduce(Column.__or__, [test for test, _ in broken])
    found = F.when(clean, F.array(*always)).otherwise(F.array_compact(F.array(*always, *[F.when(test, f) for test, f in broken])))
    return df.select(F.lit(model).alias("model"), "_rows", F.inline(found))


def _stored_findings(model: str, df: DataFrame) -> DataFrame:
    """The rows of :func:`_findings`, counted, for a ``df`` that holds exactly the rows of its Parquet files.

    A stored pairing repeats its values over and over. Read as codes of a
    dictionary, they are counted in a small part of the time. Files that
    tasks can't open as such are left to Spark's reader.
    """
    files = [urlparse(file) for file in df.inputFiles()]
    if not files or any(file.scheme != "file" for file in files):
        return _findings(model, df)
    unique = [c for m, c in UNIQUE_RULES if m == model]
    required = [c for m, columns in NOT_NULL_RULES if m == model for c in columns]
    accepted = {c: pa.array(values) for m, c, values in ACCEPTED_VALUES_RULES if m == model}
    columns = sorted({*unique, *required, *accepted})
    texts = [c for c in columns if df.schema[c].dataType == StringType()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rule: str, column: str, values: pa.Array, rows: pa.Array) -> pa.RecordBatch:
            n = len(values)
            return pa.record_batch({"rule": pa.repeat(rule, n), "column_name": pa.repeat(column, n), "value": values, "_rows": rows})

        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with pq.ParquetFile(path, read_dictionary=texts) as file:
                for rows in file.iter_batches(1_000_000, columns=columns, use_threads=False):
                    for c in required:
                        yield found("not_null", c, pa.nulls(1, pa.string()), pa.array([rows[c].null_count]))
                    counts = {c: rows[c].value_counts().flatten() for c in {*unique, *accepted}}
                    counts = {c: (values.cast(pa.string()), n) for c, (values, n) in counts.items()}
                    for c in unique:
                        yield found("unique", c, *counts[c])
                    for c, known in accepted.items():
                        values, n = counts[c]
                        outside = pc.and_(values.is_valid(), pc.invert(pc.is_in(values, known)))
                        yield found("accepted_values", c, values.filter(outside), n.filter(outside))

    spark = df.sparkSession
    paths = spark.createDataFrame(spark.sparkContext.parallelize([(unquote(file.path),) for file in files], len(files)), "path string")
    return paths.mapInArrow(count, "rule string, column_name string, value string, _rows long").select(F.lit(model).alias("model"), "*")


def quality_report(models: dict[str, DataFrame], expected_won_rows: int, stored: tuple[str, ...] = ()) -> DataFrame:
    """Every declared rule with its failure count: 11 unique, 44 not-null, 7 accepted-values, 1 row-count.

    Each model is read once, for all its rules, and one shuffle counts the
    values of all models. ``stored`` names models that are whole Parquet tables
    and repeat their values a lot, which are counted faster.
    """
    names = [m for m, _ in NOT_NULL_RULES]
    values = _union([(_stored_findings if m in stored else _findings)(m, models[m]) for m in names]).groupBy("model", "rule", "column_name", "value").agg(F.sum("_rows").alias("n"))
    seen = values.groupBy("model", "rule", "column_name").agg(
        F.sum("n").alias("rows"), F.count("*").alias("values"), F.count_if(F.col("value").isNotNull() & (F.col("n") > 1)).alias("repeated")
    )
    rules = [(m, c, "unique") for m, c in UNIQUE_RULES] + [(m, c, "not_null") for m, columns in NOT_NULL_RULES for c in columns]
    rules += [(m, c, "accepted_values") for m, c, _ in ACCEPTED_VALUES_RULES] + [("fct_won_deals", None, "row_count")]
    r, s = _rule_frame(next(iter(models.values())).sparkSession, rules).alias("r"), seen.alias("s")
    same = (F.col("r.model") == F.col("s.model")) & (F.col("r.rule") == F.col("s.rule")) & F.col("r.column_name").eqNullSafe(F.col("s.column_name"))
    rule, rows = F.col("r.rule"), F.coalesce("rows", F.lit(0))
    count = F.when(rule == "unique", F.col("repeated")).when(rule == "accepted_values", F.col("values")).when(rule == "not_null", rows)
    failures = F.coalesce(count.otherwise((rows != expected_won_rows).cast("long")), F.lit(0)).cast("long")
    return r.join(F.broadcast(s), same, "left").select("r.model", "r.column_name", "r.rule", failures.alias("failures"), (failures == 0).alias("passed"))


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of two tables of the same columns has, or has more often, with ``change``: removed or added.

    NULL equals NULL.
    """
    more = F.sum(F.when(F.col("_is_new"), 1).otherwise(-1))
    both = old.withColumn("_is_new", F.lit(False)).unionByName(new.withColumn("_is_new", F.lit(True)))
    counted = both.groupBy(*old.columns).agg(more.alias("_more")).where("_more != 0")
    change = F.when(F.col("_more") < 0, "removed").otherwise("added")
    return counted.select(*old.columns, F.explode(F.array_repeat(change, F.abs("_more").cast("int"))).alias("change"))


def _rule_frame(spark: SparkSession, rows: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(rows, "model string, column_name string, rule string")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
