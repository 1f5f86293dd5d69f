"""The ten models against independent DuckDB SQL over the same feeds."""

from __future__ import annotations

import pytest

from revmarts.plans import models
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("stg_deals", models.STG_DEALS_SQL),
    ("stg_payments", models.STG_PAYMENTS_SQL),
    ("stg_orders", models.STG_ORDERS_SQL),
    ("deals_with_first_payment", models.DEALS_WITH_FIRST_PAYMENT_SQL),
    ("dim_customers", models.DIM_CUSTOMERS_SQL),
    ("fct_customer_engagement", models.FCT_CUSTOMER_ENGAGEMENT_SQL),
    ("fct_deal_outcomes", models.FCT_DEAL_OUTCOMES_SQL),
    ("fct_won_deals", models.FCT_WON_DEALS_SQL),
    ("fct_payments", models.FCT_PAYMENTS_SQL),
    ("customers_by_deal_total", models.CUSTOMERS_BY_DEAL_TOTAL_SQL),
    ("payments_enriched", models.PAYMENTS_ENRICHED_SQL),
    ("fct_payments_first", models.FCT_PAYMENTS_FIRST_SQL),
]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(spark, data_dir, sample, name, sql):
    folder = f"{data_dir}/{sample}"
    df = getattr(models, name)(spark, folder)
    assert_same_rows(df, duck_rows(folder, sql))


def test_split_pairing_matches_sql(spark, data_dir):
    """A small budget cuts many customers into grids; the rows must not change."""
    from revmarts.operators import facts
    from revmarts.plans.models import staged_feeds

    folder = f"{data_dir}/odd"
    _, payments, orders = staged_feeds(spark, folder)
    got = facts.fct_payments(payments, orders, rows_per_task=2_000)
    assert_same_rows(got, duck_rows(folder, models.FCT_PAYMENTS_SQL))
