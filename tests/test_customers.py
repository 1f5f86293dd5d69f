"""Customer jobs: SQL cross-checks and a brute-force check of identity components."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revmarts.operators import graph, typos
from revmarts.plans import customers
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("inactive_customers", customers.INACTIVE_CUSTOMERS_SQL),
    ("customer_feed_overlap", customers.CUSTOMER_FEED_OVERLAP_SQL),
    ("repeat_purchase_rate", customers.REPEAT_PURCHASE_RATE_SQL),
    ("rfm_scores", customers.RFM_SCORES_SQL),
]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_customer_job_matches_sql(spark, data_dir, sample, name, sql):
    folder = f"{data_dir}/{sample}"
    assert_same_rows(getattr(customers, name)(spark, folder), duck_rows(folder, sql))


def _components_by_union_find(pairs, emails):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for email, account in pairs:
        a, b = find(("e", email)), find(("a", account))
        if a != b:
            parent[a] = b
    groups = {}
    for email in emails:
        groups.setdefault(find(("e", email)), set()).add(email)
    accounts = {}
    for email, account in pairs:
        accounts.setdefault(find(("e", email)), set()).add(account)
    out = []
    for root, members in groups.items():
        for email in members:
            out.append((email, min(members), len(members), len(accounts.get(root, ()))))
    return out


def test_components_match_union_find_on_built_rows(spark):
    # A chain a-1-b-2-c, a separate pair, an email with no account and a
    # repeated link; the least email must win whatever the link order.
    pairs = [("c", "2"), ("b", "2"), ("b", "1"), ("a", "1"), ("z", "9"), ("y", "9"), ("a", "1")]
    emails = ["a", "b", "c", "y", "z", "lonely"]
    edges = spark.createDataFrame(pairs, "email string, account string")
    nodes = spark.createDataFrame([(e,) for e in emails], "email string")
    labels = graph.email_components(edges, nodes)
    got = graph.component_summary(edges, labels)
    assert_same_rows(got, _components_by_union_find(pairs, emails))


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_identity_components_match_union_find(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    got = customers.customer_identity_components(spark, folder)
    from revmarts.operators import staging
    from revmarts.sources.feeds import read_feed

    p = staging.stg_payments(read_feed(spark, folder, "billing_payments")).select("customer_email", "customer_id").collect()
    pairs = {(r[0], r[1]) for r in p if r[0] is not None and r[1] is not None}
    emails = {r[0] for r in p if r[0] is not None}
    assert_same_rows(got, _components_by_union_find(sorted(pairs), sorted(emails)))


def test_rfm_scores_stay_in_range(spark, data_dir):
    scores = customers.rfm_scores(spark, f"{data_dir}/sf0.001")
    bad = scores.where(~F.col("r_score").between(1, 5) | ~F.col("f_score").between(1, 5) | ~F.col("m_score").between(1, 5))
    assert bad.count() == 0


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_incremental_rollup_equals_full_build(spark, data_dir, scratch, sample):
    folder = f"{data_dir}/{sample}"
    got = customers.incremental_customer_rollup(spark, folder, f"{scratch}/{sample}-incremental")
    full = customers.engagement(spark, folder)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in full.schema]
    assert_same_rows(got, [tuple(r) for r in full.collect()])


def test_second_increment_applies_on_top(spark, data_dir, scratch):
    from revmarts.operators import staging
    from revmarts.sources.changelog import compact, read_merged, start_table
    from revmarts.sources.feeds import read_feed

    folder = f"{data_dir}/odd"
    path = f"{scratch}/two-increments"
    deals, payments, orders = customers._staged(spark, folder)
    raw = read_feed(spark, folder, "billing_payments")
    parts = [
        raw.where("received_at < '2024-06-01'"),
        raw.where("received_at >= '2024-06-01' AND received_at < '2024-10-01'"),
        raw.where("received_at >= '2024-10-01'"),
    ]
    start_table(customers.customers.fct_customer_engagement(deals, staging.stg_payments(parts[0]), orders), path)
    for part in parts[1:]:
        customers.refresh_engagement(staging.stg_payments(part), path)
    full = customers.engagement(spark, folder)
    merge = customers.customers.merge_engagement
    assert_same_rows(read_merged(spark, path, merge), [tuple(r) for r in full.collect()])
    assert compact(spark, path, merge)
    assert_same_rows(read_merged(spark, path, merge), [tuple(r) for r in full.collect()])


def test_only_texts_that_share_a_variant_are_compared(spark):
    alone = [("".join(chr(97 + (i * k) % 23) for k in range(1, 20)),) for i in range(1, 20)]
    near = [("anna",), ("ana",), ("anne",), ("a",), ("",), ("b",)]
    texts = spark.createDataFrame([*alone, *near, *near, (None,)], "text string")
    filed, whole = typos.shared_variants(texts.dropna().distinct())
    assert {r["text"] for r in filed.collect()} == {"anna", "anne", "a", "b"}
    assert {r["text"] for r in whole.collect()} == {"ana", ""}
    pairs = [tuple(r) for r in typos.one_character_apart(texts, "text").collect()]
    assert sorted(pairs) == [("", "a"), ("", "b"), ("a", "b"), ("ana", "anna"), ("anna", "anne")]
