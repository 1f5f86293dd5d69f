"""Counting rules over the weighted payment-grain form equal the rules over the pairing itself."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa

from revmarts.operators import facts, pairing, quality

PAYMENTS_SCHEMA = (
    "payment_id string, customer_id string, customer_email string, amount decimal(14,2), "
    "currency string, created_at timestamp"
)
ORDERS_SCHEMA = "order_id int, customer_email string, total_amount decimal(14,2), order_date date"


def _frames(spark):
    t = datetime(2024, 1, 1, 12, 0)
    payments = spark.createDataFrame(
        [
            # a hot customer: many payments and orders
            *[(f"h{i}", "cus_h", "hot@x.com", Decimal("10.00"), "USD", t) for i in range(6)],
            # a repeated payment id, one copy with another currency outside the list
            ("dup", "cus_d", "dup@x.com", Decimal("5.00"), "USD", t),
            ("dup", "cus_d", "dup@x.com", Decimal("5.00"), "XXX", t),
            # no matching order, NULL email, NULL amount and NULL currency
            ("lone", None, "lone@x.com", None, None, t),
            ("anon", "cus_a", None, Decimal("1.00"), "EUR", None),
            (None, "cus_n", "hot@x.com", Decimal("2.00"), "usd", t),
        ],
        PAYMENTS_SCHEMA,
    )
    orders = spark.createDataFrame(
        [
            *[(i, "hot@x.com", Decimal("3.00"), date(2024, 1, i + 1)) for i in range(4)],
            (10, "dup@x.com", Decimal("4.00"), date(2024, 2, 1)),
            (11, "dup@x.com", Decimal("4.00"), date(2024, 2, 2)),
            (12, None, Decimal("9.00"), date(2024, 2, 3)),
        ],
        ORDERS_SCHEMA,
    )
    return payments, orders


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_pair_rows_match_the_pairing(spark):
    payments, orders = _frames(spark)
    full = facts.fct_payments(payments, orders, rows_per_task=3)
    folded = facts.fct_payments_pair_rows(payments, orders)
    assert folded.agg({"pair_rows": "sum"}).first()[0] == full.count()
    assert folded.count() == payments.count()


def test_weighted_rules_equal_rules_on_the_pairing(spark):
    payments, orders = _frames(spark)
    full = {"fct_payments": facts.fct_payments(payments, orders, rows_per_task=3)}
    folded = {"fct_payments": facts.fct_payments_pair_rows(payments, orders)}
    weights = {"fct_payments": "pair_rows"}
    unique_rules = [("fct_payments", "payment_id")]
    null_rules = [("fct_payments", ["payment_id", "amount", "currency", "created_at", "has_matching_order"])]
    value_rules = [("fct_payments", "currency", ("USD", "EUR", "GBP"))]

    expected = _sorted(quality.unique_violations(full, unique_rules))
    assert expected  # hot and repeated payments repeat in the pairing
    assert _sorted(quality.unique_violations(folded, unique_rules, weights)) == expected

    expected = _sorted(quality.not_null_counts(full, null_rules))
    assert _sorted(quality.not_null_counts(folded, null_rules, weights)) == expected

    expected = _sorted(quality.accepted_values_violations(full, value_rules))
    assert _sorted(quality.accepted_values_violations(folded, value_rules, weights)) == expected


def test_stored_pairing_has_the_rows_of_the_join(spark, tmp_path):
    payments, orders = _frames(spark)
    stored = spark.read.parquet(facts.store_fct_payments(payments, orders, str(tmp_path), rows_per_task=3))
    joined = facts.fct_payments(payments, orders)
    assert stored.dtypes == joined.dtypes
    assert _sorted(stored) == _sorted(joined)
    none = spark.read.parquet(facts.store_fct_payments(payments.limit(0), orders, str(tmp_path)))
    assert (none.dtypes, none.count()) == (joined.dtypes, 0)


def test_pairs_span_batches_and_tables(monkeypatch):
    """Cells larger than what is read or written at a time are still paired in full."""
    monkeypatch.setattr(pairing, "READ_ROWS", 4)
    monkeypatch.setattr(pairing, "TABLE_ROWS", 5)
    sides = {"a": (7, 6), "b": (3, 0), "c": (0, 5), "d": (1, 9), "e": (9, 1)}
    rows = []
    for k, (lefts, rights) in sides.items():
        rows += [(k, True, None, n) for n in range(rights)] + [(k, False, f"{k}{n}", None) for n in range(lefts)]
    table = pa.table({name: list(values) for name, values in zip(["cell", "_is_order", "left", "right"], zip(*rows), strict=True)})
    table = table.append_column("_whole", pa.array([True] * len(rows)))
    tables = list(pairing.paired_tables(iter(table.to_batches(3)), ["cell"], ["left"], ["right"]))
    got = sorted(((r["left"], r["right"]) for t in tables for r in t.to_pylist()), key=repr)
    assert got == sorted(((f"{k}{i}", j) for k, (n, m) in sides.items() for i in range(n) for j in (range(m) if m else [None])), key=repr)
    assert max(t.num_rows for t in tables) < 5 + 9


def test_stored_pairing_is_reported_like_its_rows(spark, tmp_path):
    payments, orders = _frames(spark)
    stored = spark.read.parquet(facts.store_fct_payments(payments, orders, str(tmp_path)))

    def failures(found):
        counted = found.groupBy("rule", "column_name", "value").agg({"_rows": "sum"})
        return _sorted(counted.where("rule != 'unique' or value is not null").where("`sum(_rows)` > 0"))

    fast = quality._stored_findings("fct_payments", stored)
    assert "MapInArrow" in fast._jdf.queryExecution().toString()
    assert failures(fast) == failures(quality._findings("fct_payments", stored))


def test_missing_parents_are_counted_without_a_join(spark):
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,), (3,)], "id bigint")
    names = spark.createDataFrame([("a",), ("b",), (None,), ("b",), ("2",)], "name string")
    known = spark.createDataFrame([(1,), (1,), (4,), (None,)], "id bigint")
    missing = quality.missing_parents([("x.id", ids, "id", known, "id"), ("y.name", names, "name", names.where("name = 'a'"), "name")])
    assert _sorted(missing) == [("x.id", "2", 1), ("x.id", "3", 2), ("y.name", "2", 1), ("y.name", "b", 2)]
    assert "Join" not in missing._jdf.queryExecution().toString()
