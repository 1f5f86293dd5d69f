"""Feed schemas, output enumerations and domain tags."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
TOTAL = T.DecimalType(38, 2)
RAW_MONEY = T.DecimalType(18, 3)

# Raw feeds, with the column names and types their documentation declares.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "billing_payments": T.StructType(
        [
            T.StructField("payment_id", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("customer_email", T.StringType()),
            T.StructField("amount", RAW_MONEY),
            T.StructField("currency", T.StringType()),
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("received_at", T.TimestampNTZType()),
        ]
    ),
    "shop_orders": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("customer_name", T.StringType()),
            T.StructField("customer_email", T.StringType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("unit_price", RAW_MONEY),
            T.StructField("total_amount", RAW_MONEY),
            T.StructField("order_date", T.DateType()),
        ]
    ),
    "crm_deals": T.StructType(
        [
            T.StructField("deal_id", T.LongType()),
            T.StructField("deal_name", T.StringType()),
            T.StructField("deal_owner", T.StringType()),
            T.StructField("amount", RAW_MONEY),
            T.StructField("close_date", T.DateType()),
            T.StructField("stage", T.StringType()),
            T.StructField("customer_email", T.StringType()),
        ]
    ),
    "deal_changes": T.StructType(
        [
            T.StructField("change_id", T.LongType()),
            T.StructField("deal_id", T.LongType()),
            T.StructField("op", T.StringType()),
            T.StructField("changed_at", T.TimestampNTZType()),
            T.StructField("deal_name", T.StringType()),
            T.StructField("deal_owner", T.StringType()),
            T.StructField("amount", RAW_MONEY),
            T.StructField("close_date", T.DateType()),
            T.StructField("stage", T.StringType()),
            T.StructField("customer_email", T.StringType()),
        ]
    ),
    "rep_quotas": T.StructType(
        [
            T.StructField("deal_owner", T.StringType()),
            T.StructField("quarter_start", T.DateType()),
            T.StructField("quota_amount", T.DecimalType(14, 2)),
        ]
    ),
}

DEAL_COLUMNS = ["deal_id", "deal_name", "deal_owner", "amount", "close_date", "stage", "customer_email"]

# Accepted values of the declared enumerations.
STAGES = ["Closed-Won", "Closed-Lost", "Negotiation", "Qualification", "Prospecting"]
CURRENCIES = ["USD", "EUR"]
OUTCOMES = ["won", "lost", "open"]

WON_STAGE = "Closed-Won"
LOST_STAGE = "Closed-Lost"

# Stage probabilities of open deals used by the weighted forecast.
STAGE_WEIGHTS = {"Prospecting": 0.1, "Qualification": 0.3, "Negotiation": 0.6}

# Business domain of each mart table.
MART_DOMAINS: dict[str, tuple[str, ...]] = {
    "dim_customers": ("customer",),
    "fct_customer_engagement": ("customer",),
    "fct_payments": ("revenue",),
    "fct_deal_outcomes": ("sales",),
    "fct_won_deals": ("sales", "revenue"),
}

VIEW_MODELS = ["stg_deals", "stg_payments", "stg_orders", "deals_with_first_payment", "payments_enriched"]
MART_MODELS = ["dim_customers", "fct_customer_engagement", "fct_payments", "fct_deal_outcomes", "fct_won_deals"]
