"""Revenue jobs against independent DuckDB SQL over the same feeds."""

from __future__ import annotations

import pytest

from revmarts.plans import revenue
from tests.conftest import assert_same_rows, bag, duck_rows

CASES = [
    ("monthly_revenue", revenue.MONTHLY_REVENUE_SQL),
    ("customer_lifetime_value", revenue.CUSTOMER_LIFETIME_VALUE_SQL),
    ("currency_mix", revenue.CURRENCY_MIX_SQL),
    ("payment_to_order_conversion", revenue.PAYMENT_TO_ORDER_CONVERSION_SQL),
    ("top_customers_by_revenue", revenue.TOP_CUSTOMERS_BY_REVENUE_SQL),
    ("unattributed_payments", revenue.UNATTRIBUTED_PAYMENTS_SQL),
    ("late_payment_report", revenue.LATE_PAYMENT_REPORT_SQL),
    ("product_sales_monthly", revenue.PRODUCT_SALES_MONTHLY_SQL),
    ("dedupe_payments", revenue.DEDUPE_PAYMENTS_SQL),
    ("order_total_mismatch", revenue.ORDER_TOTAL_MISMATCH_SQL),
    ("billing_accounts_multi_email", revenue.BILLING_ACCOUNTS_MULTI_EMAIL_SQL),
    ("revenue_by_billing_account", revenue.REVENUE_BY_BILLING_ACCOUNT_SQL),
    ("payment_gaps", revenue.PAYMENT_GAPS_SQL),
    ("rolling_revenue_30d", revenue.ROLLING_REVENUE_30D_SQL),
    ("payment_cohort_retention", revenue.PAYMENT_COHORT_RETENTION_SQL),
    ("dedupe_orders", revenue.DEDUPE_ORDERS_SQL),
    ("fct_payments_prior_order", revenue.FCT_PAYMENTS_PRIOR_ORDER_SQL),
]


def _lists_as_tuples(rows):
    return [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_revenue_job_matches_sql(spark, data_dir, scratch, sample, name, sql):
    folder = f"{data_dir}/{sample}"
    if name == "dedupe_orders":
        got = revenue.dedupe_orders(spark, folder, location=f"{scratch}/dedupe-orders-{sample}")
    else:
        got = getattr(revenue, name)(spark, folder)
    want = duck_rows(folder, sql)
    if name == "top_customers_by_revenue":
        got = got.select("position", "customer_email", "revenue", "payments")
    if name == "billing_accounts_multi_email":
        assert bag(_lists_as_tuples(got.collect())) == bag(_lists_as_tuples(want))
        return
    assert_same_rows(got, want)
