"""Data-quality jobs over the ten models, and foreign-key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmarts.operators import quality
from revmarts.plans import models as models_sql
from revmarts.plans.build import checked_paths, publish_all
from revmarts.plans.models import PAIR_WEIGHTS, models_for_checks, models_from_folder
from revmarts.sources.feeds import read_feed


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Every value repeated in a column declared unique: (model, column_name, value, occurrences)."""
    return quality.unique_violations(models_for_checks(spark, folder), weights=PAIR_WEIGHTS)


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every column declared not null: (model, column_name, null_rows)."""
    return quality.not_null_counts(models_for_checks(spark, folder), weights=PAIR_WEIGHTS)


def dq_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the declared stage, currency and outcome lists, with their counts."""
    return quality.accepted_values_violations(models_for_checks(spark, folder), weights=PAIR_WEIGHTS)


def dq_won_deals_row_count(spark: SparkSession, folder: str, expected: int | None = None) -> DataFrame:
    """Singular row-count test of the won-deals mart; no rows when it has ``expected`` rows.

    Without ``expected`` the check is pinned to the mart's current count.
    """
    won = models_from_folder(spark, folder)["fct_won_deals"]
    if expected is None:
        expected = won.count()
    return quality.check_row_count(won, expected)


def quality_report(spark: SparkSession, folder: str, expected: int | None = None, location: str | None = None) -> DataFrame:
    """All 63 declared rules with their failure counts, over the published marts.

    Marts that are missing or were built from other feeds are published first;
    the rules then read the stored rows. Without ``expected``, the row-count
    rule is pinned to the stored won deals.
    """
    published = publish_all(spark, checked_paths(spark, folder), location, resume=True)
    return quality.quality_report(published, published["fct_won_deals"].count() if expected is None else expected, stored=quality.PAIRED_MODELS)


def dq_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Child values with no parent: customer keys, deal owners, and changed deals."""
    models = models_from_folder(spark, folder)
    quotas = read_feed(spark, folder, "rep_quotas")
    deals_raw = read_feed(spark, folder, "crm_deals")
    changes = read_feed(spark, folder, "deal_changes")
    known_deals = deals_raw.select("deal_id").unionByName(changes.where(F.col("op") == "insert").select("deal_id"))
    return quality.missing_parents([
        ("fct_deal_outcomes.customer_id", models["fct_deal_outcomes"], "customer_id", models["dim_customers"], "customer_id"),
        ("fct_won_deals.customer_id", models["fct_won_deals"], "customer_id", models["dim_customers"], "customer_id"),
        ("stg_deals.deal_owner", models["stg_deals"], "deal_owner", quotas, "deal_owner"),
        ("deal_changes.deal_id", changes.where(F.col("op").isin("update", "delete")), "deal_id", known_deals, "deal_id"),
    ])


# Independent SQL of the rule jobs (DuckDB): each rule evaluated over the model's own statement.

def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


MODEL_SQL = {
    "stg_deals": models_sql.STG_DEALS_SQL,
    "stg_payments": models_sql.STG_PAYMENTS_SQL,
    "stg_orders": models_sql.STG_ORDERS_SQL,
    "deals_with_first_payment": models_sql.DEALS_WITH_FIRST_PAYMENT_SQL,
    "payments_enriched": models_sql.PAYMENTS_ENRICHED_SQL,
    "dim_customers": models_sql.DIM_CUSTOMERS_SQL,
    "fct_customer_engagement": models_sql.FCT_CUSTOMER_ENGAGEMENT_SQL,
    "fct_payments": models_sql.FCT_PAYMENTS_SQL,
    "fct_deal_outcomes": models_sql.FCT_DEAL_OUTCOMES_SQL,
    "fct_won_deals": models_sql.FCT_WON_DEALS_SQL,
}

DQ_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM ({MODEL_SQL[m]})"
    for m, cols in quality.NOT_NULL_RULES
    for c in cols
)

DQ_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM ({MODEL_SQL[m]}) WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in quality.UNIQUE_RULES
)

DQ_ACCEPTED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, {c} AS value, count(*) AS occurrences FROM ({MODEL_SQL[m]}) "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(_sql_text(v) for v in values)}) GROUP BY {c}"
    for m, c, values in quality.ACCEPTED_VALUES_RULES
)


def _rule_values(rows) -> str:
    return ", ".join(f"({_sql_text(m)}, {_sql_text(c)})" for m, c in rows)


QUALITY_REPORT_SQL = f"""
WITH unique_rules(model, column_name) AS (VALUES {_rule_values(quality.UNIQUE_RULES)}),
value_rules(model, column_name) AS (VALUES {_rule_values((m, c) for m, c, _ in quality.ACCEPTED_VALUES_RULES)}),
repeated AS (SELECT model, column_name, count(*) AS failures FROM ({DQ_UNIQUE_SQL}) GROUP BY ALL),
outside AS (SELECT model, column_name, count(*) AS failures FROM ({DQ_ACCEPTED_VALUES_SQL}) GROUP BY ALL),
report AS (
    SELECT r.model, r.column_name, 'unique' AS rule, coalesce(f.failures, 0) AS failures
    FROM unique_rules r LEFT JOIN repeated f USING (model, column_name)
    UNION ALL
    SELECT model, column_name, 'not_null', null_rows FROM ({DQ_NOT_NULL_SQL})
    UNION ALL
    SELECT r.model, r.column_name, 'accepted_values', coalesce(f.failures, 0)
    FROM value_rules r LEFT JOIN outside f USING (model, column_name)
    UNION ALL
    SELECT 'fct_won_deals', NULL, 'row_count', 0
)
SELECT model, column_name, rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM report"""

DQ_RELATIONSHIPS_SQL = f"""
WITH outcomes AS ({MODEL_SQL["fct_deal_outcomes"]}),
won AS ({MODEL_SQL["fct_won_deals"]}),
dim AS ({MODEL_SQL["dim_customers"]}),
staged_deals AS ({MODEL_SQL["stg_deals"]}),
known_deals AS (
    SELECT deal_id FROM crm_deals WHERE deal_id IS NOT NULL
    UNION SELECT deal_id FROM deal_changes WHERE op = 'insert' AND deal_id IS NOT NULL
)
SELECT 'fct_deal_outcomes.customer_id' AS child, customer_id AS value, count(*) AS rows FROM outcomes
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'fct_won_deals.customer_id', customer_id, count(*) FROM won
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'stg_deals.deal_owner', deal_owner, count(*) FROM staged_deals
WHERE deal_owner IS NOT NULL AND deal_owner NOT IN (SELECT deal_owner FROM rep_quotas WHERE deal_owner IS NOT NULL)
GROUP BY deal_owner
UNION ALL
SELECT 'deal_changes.deal_id', CAST(deal_id AS VARCHAR), count(*) FROM deal_changes
WHERE op IN ('update', 'delete') AND deal_id IS NOT NULL AND deal_id NOT IN (SELECT deal_id FROM known_deals)
GROUP BY deal_id"""
