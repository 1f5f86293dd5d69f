"""Published tables: rebuilds, resumed builds, new sessions and histories that only grow."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from revmarts.operators import facts, quality, staging
from revmarts.plans import build, checks, customers
from revmarts.schemas import MART_MODELS, VIEW_MODELS
from revmarts.sources.feeds import FeedSchemaError, read_csv_feed, read_feed
from revmarts.sources.storage import current_version, publish_table, table_path
from tests.conftest import assert_same_rows, bag


def test_rebuild_leaves_earlier_readers_alone(spark, scratch):
    location = f"{scratch}/rebuild"
    first = publish_table(spark.range(5), "numbers", location)
    second = publish_table(first.where("id > 2"), "numbers", location)  # reads the table it replaces
    assert (first.count(), second.count(), spark.table("numbers").count()) == (5, 2, 2)


def test_build_resume_and_open(spark, data_dir, scratch):
    folder, location = f"{data_dir}/sf0.001", f"{scratch}/build"
    report = build.build_all_marts(spark, folder, location)
    assert report.where("rule = 'row_count' and passed").count() == 1
    built = {name: current_version(spark, name, location) for name in MART_MODELS}
    os.remove(f"{built['fct_won_deals'].removeprefix('file:')}/_SUCCESS")  # as if the build had stopped in this write
    build.resume_build(spark, folder, location)
    now = {name: current_version(spark, name, location) for name in MART_MODELS}
    assert [name for name in MART_MODELS if now[name] != built[name]] == ["fct_won_deals"]
    other = spark.newSession()
    assert list(build.open_marts(other, location)) == VIEW_MODELS + MART_MODELS
    won = other.sql("select * from fct_won_deals").count()
    assert won > 0
    assert checks.dq_won_deals_row_count(spark, folder, won).count() == 0
    assert checks.dq_won_deals_row_count(spark, folder, won + 1).count() == 1


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_new_session_reads_one_build(spark, data_dir, scratch):
    location = f"{scratch}/one-build"
    other = spark.newSession()
    with pytest.raises(FileNotFoundError):
        build.query_stored_marts(other, "select 1", location)
    build.publish_domain_marts(spark, f"{data_dir}/sf0.001", "customer", location)
    with pytest.raises(AnalysisException):
        build.query_stored_marts(other, "select * from fct_won_deals", location)
    build.publish_all(spark, build.checked_paths(spark, f"{data_dir}/odd"), location)
    won = build.query_stored_marts(other, "select * from fct_won_deals", location)
    assert_same_rows(won, _rows(build.publish_all(spark, build.checked_paths(spark, f"{data_dir}/odd"), f"{scratch}/again")["fct_won_deals"]))
    publish_table(spark.range(3), "fct_won_deals", location)  # a table that belongs to no build doesn't show
    assert build.query_stored_marts(other, "select * from fct_won_deals", location).columns == won.columns


def test_domain_marts_leave_the_others_alone(spark, data_dir, scratch):
    location = f"{scratch}/domain"
    tables = build.publish_all(spark, build.checked_paths(spark, f"{data_dir}/sf0.001"), location)
    before = {name: current_version(spark, name, location) for name in MART_MODELS}
    written = dict(_rows(build.publish_domain_marts(spark, f"{data_dir}/odd", "sales", location)))
    after = {name: current_version(spark, name, location) for name in MART_MODELS}
    assert {name for name in MART_MODELS if before[name] != after[name]} == set(written) == {"fct_deal_outcomes", "fct_won_deals"}
    assert written["fct_deal_outcomes"] == read_feed(spark, f"{data_dir}/odd", "crm_deals").count()
    assert build.open_marts(spark, location)["dim_customers"].count() == tables["dim_customers"].count()
    with pytest.raises(ValueError, match="unknown domain"):
        build.publish_domain_marts(spark, f"{data_dir}/odd", "weather", location)


def test_feeds_are_landed_unchanged_or_not_at_all(spark, data_dir, scratch):
    source, folder = f"{data_dir}/odd", tempfile.mkdtemp(prefix="feeds-")
    landed = build.land_feeds(spark, source, f"{scratch}/landed")
    for feed, path in landed.items():
        raw = read_feed(spark, source, feed)
        assert spark.read.parquet(path).dtypes == raw.dtypes
        assert_same_rows(spark.read.parquet(path), _rows(raw))
        raw.write.parquet(f"{folder}/{feed}.parquet", mode="overwrite") if feed != "shop_orders" else raw.drop("quantity").write.parquet(f"{folder}/{feed}.parquet")
    with pytest.raises(FeedSchemaError, match="missing column quantity"):
        build.load_raw_feeds(spark, folder, f"{scratch}/not-landed")
    assert not os.path.exists(f"{scratch}/not-landed")


def test_quarantine_splits_every_row(spark, data_dir, scratch):
    folder, location = f"{data_dir}/odd", f"{scratch}/quarantine"
    counts = {(r["feed"], r["reason"]): r["rows"] for r in build.stage_with_quarantine(spark, folder, location).collect()}
    payments = staging.stg_payments(read_feed(spark, folder, "billing_payments"))
    nameless, odd = F.col("customer_id").isNull(), F.coalesce(~F.col("currency").isin("USD", "EUR"), F.lit(True))
    assert counts["billing_payments", "not_null:customer_id"] == payments.where(nameless).count()
    assert counts["billing_payments", "accepted_values:currency"] == payments.where(~nameless & odd).count()
    accepted = spark.read.parquet(current_version(spark, "accepted_payments", location))
    assert_same_rows(accepted, _rows(payments.where(~nameless & ~odd)))
    refused = spark.read.parquet(current_version(spark, "quarantine_billing_payments", location))
    assert bag(_rows(refused.drop("reason"))) == bag(_rows(payments.where(nameless | odd)))


EXPORTS = {
    "crm_deals": "deal_id,deal_name,deal_owner,amount,close_date,stage,customer_email",
    "billing_payments": "payment_id,customer_id,customer_email,amount,currency,created_at",
    "shop_orders": "order_id,customer_name,customer_email,product_name,quantity,unit_price,total_amount,order_date",
}


def _export(folder: str, **lines: str) -> str:
    for feed, header in EXPORTS.items():
        with open(f"{folder}/{feed}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(lines.get(feed) or f"{header}\n")
    return folder


def test_csv_values_come_back_as_written(spark):
    # Values made up for the test.
    names = [None, "", "null", "  outer  ", "tab\t", 'say "hi", twice', "two\nlines", "two\r\nlines", "back\\slash\\", "Zoë 名 \u3000", "'", '"', ",", '""', "a" * 10_000]
    lines = [f"{i},{'' if n is None else chr(34) + n.replace(chr(34), chr(34) * 2) + chr(34)},  plain ,1.255,2024-01-31,,x@y" for i, n in enumerate(names)]
    folder = _export(tempfile.mkdtemp(prefix="exports-"), crm_deals="\n".join([EXPORTS["crm_deals"], *lines]))
    rows = read_csv_feed(spark, f"{folder}/crm_deals.csv", "crm_deals").orderBy("deal_id").collect()
    assert [r["deal_name"] for r in rows] == names
    assert {(r["deal_owner"], str(r["amount"]), str(r["close_date"]), r["stage"]) for r in rows} == {("  plain ", "1.255", "2024-01-31", None)}


@pytest.mark.parametrize("line", ["x,,,1,,,", "1,,,1.2345,,,", "1,,,1,31/01/2024,,", "1,,,12345678901234567890,,,"])
def test_csv_value_of_another_type_stops_the_build(spark, scratch, line):
    folder = _export(tempfile.mkdtemp(prefix="exports-"), crm_deals=f"{EXPORTS['crm_deals']}\n{line}\n")
    location = f"{folder}/marts"
    with pytest.raises(Exception, match="can't hold"):
        build.build_from_csv_exports(spark, folder, location)
    assert not any(os.path.exists(table_path(spark, name, location)) for name in MART_MODELS)


@pytest.mark.parametrize("header", ["deal_id,deal_name", EXPORTS["crm_deals"] + ",note", EXPORTS["crm_deals"].replace("stage", "Stage"), ""])
def test_csv_header_is_checked_before_the_build(spark, header):
    folder = _export(tempfile.mkdtemp(prefix="exports-"), crm_deals=f"{header}\n")
    with pytest.raises(FeedSchemaError):
        build.build_from_csv_exports(spark, folder, f"{folder}/marts")
    assert not os.path.exists(f"{folder}/marts")


def test_report_reads_the_stored_marts(spark, data_dir, scratch):
    folder, location = f"{data_dir}/sf0.001", f"{scratch}/report"
    first = bag(_rows(checks.quality_report(spark, folder, location=location)))
    built = {name: current_version(spark, name, location) for name in MART_MODELS}
    assert bag(_rows(checks.quality_report(spark, folder, location=location))) == first
    assert built == {name: current_version(spark, name, location) for name in MART_MODELS}
    wrong = checks.quality_report(spark, folder, expected=-1, location=location).where("rule = 'row_count'").first()
    assert (wrong["failures"], wrong["passed"]) == (1, False)


def test_changed_rows_count_repeats(spark, scratch):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "x")], "id int, t string")
    new = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "X")], "id int, t string")
    rows = bag(_rows(quality.changed_rows(old, new)))
    assert rows == bag([(1, "a", "removed")] * 2 + [(2, None, "added"), (3, "x", "removed"), (3, "X", "added")])


def test_erased_customers_leave_no_copy(spark, data_dir, scratch):
    location = f"{scratch}/erased"
    landed = build.land_feeds(spark, f"{data_dir}/odd", location)
    before = {feed: spark.read.parquet(path).toPandas() for feed, path in landed.items()}
    build.publish_all(spark, {feed: landed[feed] for feed in build.MODEL_FEEDS}, location)

    def key(email):
        return None if email is None else email.strip(" \u00a0\u3000").lower()

    emails = sorted({key(e) for e in before["shop_orders"]["customer_email"] if e and e.strip()})[::3]
    gone = set(emails)
    report, left = build.erase_customers(spark, landed, spark.createDataFrame([(f" {e.upper()} ",) for e in emails] + [(None,)], "email string"), location)
    assert left == []
    deal_ids = {i for feed in ("crm_deals", "deal_changes") for i, e in zip(before[feed]["deal_id"], before[feed]["customer_email"], strict=True) if key(e) in gone}
    erased = {feed: sum(key(e) in gone for e in before[feed]["customer_email"]) for feed in ("billing_payments", "shop_orders")}
    erased |= {feed: int(before[feed]["deal_id"].isin(deal_ids).sum()) for feed in ("crm_deals", "deal_changes")}
    assert {r["feed"]: (r["rows_erased"], r["rows_kept"]) for r in report.collect()} == {f: (n, len(before[f]) - n) for f, n in erased.items()}
    assert not gone & {r["customer_email"] for r in build.open_marts(spark, location)["dim_customers"].collect()}
    now = {feed: current_version(spark, f"raw_{feed}", location) for feed in landed}
    again, _ = build.erase_customers(spark, now, spark.createDataFrame([(e,) for e in emails], "email string"), location)
    assert again.agg(F.sum("rows_erased")).first()[0] == 0


def test_pairing_tasks_stay_within_their_budget(spark):
    """A hot customer, one with orders only in part, payments without email: no task builds far more rows than asked."""
    payments = spark.range(6000).selectExpr(
        "concat('p', id) AS payment_id", "'c' AS customer_id", "CASE WHEN id < 2000 THEN 'hot' WHEN id < 4000 THEN NULL WHEN id < 5000 THEN 'lone' ELSE concat('e', id % 50) END AS customer_email",
        "CAST(1 AS DECIMAL(14,2)) AS amount", "'USD' AS currency", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS created_at",
    )
    orders = spark.range(500).selectExpr(
        "CAST(id AS INT) AS order_id", "CASE WHEN id < 300 THEN 'hot' ELSE concat('e', id % 50) END AS customer_email", "CAST(1 AS DECIMAL(14,2)) AS total_amount", "DATE '2024-01-01' AS order_date"
    )
    paired = facts.fct_payments(payments, orders, rows_per_task=5_000)
    tasks = [r["count"] for r in paired.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 2000 * 300 + 3000 + 1000 * 4
    assert max(tasks) < 2 * 5_000
    assert paired.distinct().count() == sum(tasks)


def test_emails_one_character_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    emails = sorted(r[0] for r in customers.engagement(spark, folder).select("customer_email").collect())

    def one_apart(a: str, b: str) -> bool:
        k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        return a[k + 1 :] == b[k + 1 :] or a[k:] == b[k + 1 :] or a[k + 1 :] == b[k:]

    want = {(a, b) for i, a in enumerate(emails) for b in emails[i + 1 :] if abs(len(a) - len(b)) < 2 and one_apart(a, b)}
    got = _rows(customers.similar_customer_emails(spark, folder))
    assert len(got) == len(want)
    assert set(got) == want
