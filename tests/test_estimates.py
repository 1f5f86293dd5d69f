"""Approximate payment statistics stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from revmarts.functions import month_start, payment_email_key
from revmarts.operators import payments as pay
from revmarts.plans import estimates
from revmarts.sources.feeds import read_feed


def test_distinct_payers_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = read_feed(spark, folder, "billing_payments")
    exact = dict(
        raw.select(month_start("created_at").alias("m"), payment_email_key("customer_email").alias("e"))
        .where("e IS NOT NULL")
        .groupBy("m")
        .agg(F.count_distinct("e"))
        .collect()
    )
    got = dict(estimates.approx_distinct_payers_monthly(spark, folder).collect())
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    amounts = {}
    for r in pay.clean_payments(read_feed(spark, folder, "billing_payments")).select("currency", "amount").collect():
        if r["amount"] is not None:
            amounts.setdefault(r["currency"], []).append(float(r["amount"]))
    for row in estimates.approx_payment_amount_quantiles(spark, folder).collect():
        values = sorted(amounts.get(row["currency"], []))
        n = len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= row[name] <= values[hi - 1]


def test_top_payers_bounds(spark, data_dir):
    folder = f"{data_dir}/odd"
    emails = [r[0] for r in pay.clean_payments(read_feed(spark, folder, "billing_payments")).select("customer_email").collect()]
    n = len(emails)
    counts = {}
    for e in emails:
        if e is not None:
            counts[e] = counts.get(e, 0) + 1
    got = {r["customer_email"]: r for r in estimates.approx_top_payers(spark, folder).collect()}
    for e, c in counts.items():
        if c >= 0.01 * n:
            assert e in got
        if c < 0.005 * n:
            assert e not in got
    for e, r in got.items():
        assert abs(r["payments_estimate"] - counts[e]) <= 0.001 * n
        assert math.isclose(r["share"], r["payments_estimate"] / n)
