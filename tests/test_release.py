"""Releasing a build only if it is no worse, and replacing a past period's payments."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revmarts.plans import backfill, build
from revmarts.plans.models import FCT_CUSTOMER_ENGAGEMENT_SQL
from revmarts.sources.changelog import read_merged
from revmarts.sources.feeds import read_feed
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_backfill_equals_a_new_build(spark, data_dir, scratch, sample):
    folder, start, end = f"{data_dir}/{sample}", "2024-06-01", "2024-07-01"
    deals, payments, orders = (read_feed(spark, folder, feed) for feed in build.MODEL_FEEDS)
    within = (F.col("created_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("created_at") < F.lit(end).cast("timestamp_ntz"))
    faulty = payments.withColumn("customer_email", F.when(within, F.concat(F.lit("x"), "customer_email")).otherwise(F.col("customer_email")))
    logs = f"{scratch}/backfill-{sample}/payments", f"{scratch}/backfill-{sample}/mart"
    backfill.land(faulty, deals, orders, *logs)
    want = duck_rows(folder, FCT_CUSTOMER_ENGAGEMENT_SQL)
    corrected = payments.where(within)
    assert_same_rows(backfill.backfill_payments(spark, corrected, start, end, deals, orders, *logs), want)
    steps = [len(os.listdir(log)) for log in logs]
    assert_same_rows(backfill.backfill_payments(spark, corrected, start, end, deals, orders, *logs), want)
    assert [len(os.listdir(log)) for log in logs] == steps == [2, 2]
    landed = read_merged(spark, logs[0], backfill.current_payments)
    assert landed.exceptAll(payments).isEmpty() and payments.exceptAll(landed).isEmpty()
    with pytest.raises(ValueError, match="must be created"):
        backfill.backfill_payments(spark, payments, start, end, deals, orders, *logs)
