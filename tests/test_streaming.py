"""Streaming jobs end equal to their batch counterparts, whatever the batch split and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revmarts.functions import currency_code
from revmarts.operators import payments as pay
from revmarts.sources.feeds import read_feed
from revmarts.streaming import payments as spay
from tests.conftest import assert_same_rows

CHUNKS = 4


def _split_feed(source: str, feed: str, target: str, order: str, chunks: int = CHUNKS) -> list[str]:
    """Write ``feed`` as ``chunks`` files in descending ``order`` (late rows first); return their paths, unwritten."""
    table = pq.read_table(f"{source}/{feed}.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "descending")]))
    size = -(-table.num_rows // chunks)
    staged = []
    for i in range(chunks):
        path = f"{target}/.staged-{feed}-{i:04d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        staged.append(path)
    return staged


def _release(staged: list[str], target: str, feed: str, upto: int) -> None:
    """Make the first ``upto`` staged chunks visible to the stream as new files."""
    for i, path in enumerate(staged[:upto]):
        final = f"{target}/{feed}-{i:04d}.parquet"
        if not os.path.exists(final):
            shutil.copyfile(path, final)


@pytest.fixture()
def stream_input(data_dir):
    target = tempfile.mkdtemp(prefix="stream-input-")
    shutil.copyfile(f"{data_dir}/odd/crm_deals.parquet", f"{target}/crm_deals.parquet")
    return target


def _batch_payments(spark, data_dir):
    return pay.dedupe_payments(read_feed(spark, f"{data_dir}/odd", "billing_payments"))


def _run_twice(job, spark, folder, staged, feed, location):
    """Run the stream over half the files, stop, add the rest and restart from its progress."""
    _release(staged, folder, feed, CHUNKS // 2)
    job(spark, folder, location, files_per_batch=1)
    _release(staged, folder, feed, CHUNKS)
    return job(spark, folder, location, files_per_batch=1)


def test_landing_keeps_earliest_copy_once(spark, data_dir, stream_input, scratch):
    staged = _split_feed(f"{data_dir}/odd", "billing_payments", stream_input, "received_at")
    got = _run_twice(spay.stream_payments_landing, spark, stream_input, staged, "billing_payments", f"{scratch}/landing")
    want = _batch_payments(spark, data_dir).select(*spay.PAYMENT_COLUMNS)
    assert_same_rows(got, [tuple(r) for r in want.collect()])


def _expected_totals(spark, data_dir):
    clean = pay.clean_payments(read_feed(spark, f"{data_dir}/odd", "billing_payments"))
    return clean.where("customer_email IS NOT NULL").groupBy("customer_email", "currency").agg(
        F.count("*").cast("long"), F.sum("amount").cast("decimal(38,2)"), F.max("created_at")
    )


def test_totals_match_batch_aggregate(spark, data_dir, stream_input, scratch):
    staged = _split_feed(f"{data_dir}/odd", "billing_payments", stream_input, "received_at")
    got = _run_twice(spay.stream_customer_payment_totals, spark, stream_input, staged, "billing_payments", f"{scratch}/totals")
    assert_same_rows(got, [tuple(r) for r in _expected_totals(spark, data_dir).collect()])


def _changes(spark, data_dir, sql):
    """Changes as the stream's state reports them, for payments of one copy each."""
    copies = _batch_payments(spark, data_dir).select(*spay.PAYMENT_COLUMNS)
    new = F.struct(*[F.col(c) for c in spay.PAYMENT_COLUMNS])
    return copies.where(sql).select(new.alias("new"), F.lit(None).cast(copies.schema).alias("old"))


def test_batch_stopped_half_way_is_repeated_without_loss(spark, data_dir, scratch):
    landed, totals = f"{scratch}/replay-landed", f"{scratch}/replay-totals"
    handler = spay.totals_batch(landed, totals)
    first, second = (_changes(spark, data_dir, f"received_at {sign} '2024-06-01'") for sign in ("<", ">="))
    handler(second, 0)
    handler(second, 0)  # the same batch again, as after a crash before its commit
    first.select("new.*").write.parquet(f"{landed}/{2:020d}-batch-stopped")
    os.remove(f"{landed}/{2:020d}-batch-stopped/_SUCCESS")  # the next one stopped while it landed payments
    assert spay.read_merged(spark, landed, spay.earliest_copies).count() == second.count()
    handler(first, 1)
    got = spay.read_merged(spark, totals, spay.merged_totals(landed)).drop("stale")
    assert_same_rows(got, [tuple(r) for r in _expected_totals(spark, data_dir).collect()])
    spay.compact(spark, totals, spay.merged_totals(landed))
    handler(first, 1)  # repeated even after its rows went into a base
    got = spay.read_merged(spark, totals, spay.merged_totals(landed)).drop("stale")
    assert_same_rows(got, [tuple(r) for r in _expected_totals(spark, data_dir).collect()])
    assert spay.read_merged(spark, landed, spay.earliest_copies).count() == first.count() + second.count()


def test_batch_writes_only_its_own_rows(spark, data_dir, scratch):
    landed = f"{scratch}/own-rows"
    handler = spay.landing_batch(landed)
    handler(_changes(spark, data_dir, "received_at < '2024-12-01'"), 0)
    before = {f for f in os.listdir(landed)}
    last = _changes(spark, data_dir, "received_at >= '2024-12-01'")
    handler(last, 1)
    (added,) = set(os.listdir(landed)) - before
    assert spark.read.parquet(f"{landed}/{added}").count() == last.count()


def test_totals_without_any_email(spark, data_dir, scratch):
    landed, totals = f"{scratch}/nameless-landed", f"{scratch}/nameless-totals"
    spay.totals_batch(landed, totals)(_changes(spark, data_dir, "customer_email IS NULL"), 0)
    assert spay.read_merged(spark, totals, spay.merged_totals(landed)).count() == 0


def test_daily_revenue_and_quarantine(spark, data_dir, stream_input, scratch):
    staged = _split_feed(f"{data_dir}/odd", "billing_payments", stream_input, "received_at")
    location = f"{scratch}/daily"
    got = _run_twice(spay.stream_daily_revenue, spark, stream_input, staged, "billing_payments", location)
    copies = _batch_payments(spark, data_dir)
    late = spay.is_late(F.col("received_at"), F.col("created_at"))
    want = (
        copies.where(~late)
        .groupBy(F.to_date("created_at"), currency_code("currency"))
        .agg(F.count("*").cast("long"), F.sum(F.col("amount").cast("decimal(14,2)")).cast("decimal(38,2)"))
    )
    assert_same_rows(got, [tuple(r) for r in want.collect()])
    quarantined = spay.late_payments(spark, stream_input, location)
    wanted = [tuple(r) for r in copies.where(late).select(*spay.PAYMENT_COLUMNS).collect()]
    assert_same_rows(quarantined, wanted)
    stored = f"{location}/{spay.QUARANTINE_TABLE}"
    base = max(name for name in os.listdir(stored) if "-base-" in name)
    assert_same_rows(spark.read.parquet(f"{stored}/{base}"), wanted)  # the stored table holds late payments only, unchanged
