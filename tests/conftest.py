"""Shared fixtures: one local Spark session, the sample feed folders, and a DuckDB checker."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

FEEDS = ["crm_deals", "billing_payments", "shop_orders", "deal_changes", "rep_quotas"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd sample feeds."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="revmarts-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("revmarts-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_rows(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every feed of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v
    return v


def bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(a, b) -> bool:
    return math.isclose(a, b, rel_tol=1e-8) if isinstance(a, float) and isinstance(b, float) else a == b


def assert_same_rows(df, expected: list[tuple], digits: int = 9) -> None:
    """The DataFrame holds exactly ``expected`` as a multiset of rows; floats may differ in the last digits."""
    got = bag([tuple(r) for r in df.collect()], digits)
    want = bag(expected, digits)
    missing, extra = sorted((want - got).elements(), key=repr), sorted((got - want).elements(), key=repr)
    same = len(missing) == len(extra) and all(all(map(_close, a, b)) for a, b in zip(missing, extra, strict=True))
    assert same, f"missing {missing[:5]} extra {extra[:5]}"
