"""Build jobs: land raw feeds, build and publish every model, test them, compare builds, erase customers.

Views (staging and intermediate models) are session views; marts are
Parquet tables under a warehouse location, each build in folders of its own.
A build is published as a whole once all its marts are stored, so a reader in
any session finds the ten models of one build.
The customer rollup behind ``dim_customers`` and ``fct_customer_engagement``
is computed once, checkpointed, and both marts are projections of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmarts.functions import email_key
from revmarts.operators import changes, customers, enrich, facts, quality, staging
from revmarts.schemas import CURRENCIES, FEED_SCHEMAS, MART_DOMAINS, MART_MODELS, STAGES
from revmarts.sources.builds import Build, current_build, has_build, record_build
from revmarts.sources.feeds import check_schema, feed_path, read_csv_feed, read_feed
from revmarts.sources.storage import (
    built_from,
    current_version,
    cut_lineage,
    drop_superseded,
    input_fingerprint,
    publish_table,
    publish_view,
    write_version,
)

MODEL_FEEDS = ("crm_deals", "billing_payments", "shop_orders")


def checked_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Paths of the feeds that models read, after a check of their columns and types."""
    for feed in MODEL_FEEDS:
        read_feed(spark, folder, feed)
    return {feed: feed_path(folder, feed) for feed in MODEL_FEEDS}


class _Plan:
    """Lazy models of one build; the customer rollup is materialized once on first use."""

    def __init__(self, deals_raw: DataFrame, payments_raw: DataFrame, orders_raw: DataFrame):
        self.deals = staging.stg_deals(deals_raw)
        self.payments = staging.stg_payments(payments_raw)
        self.orders = staging.stg_orders(orders_raw)
        self.dwfp = enrich.deals_with_first_payment(self.deals, self.payments)
        self._rollup: DataFrame | None = None

    @classmethod
    def over(cls, spark: SparkSession, feeds: dict[str, str]) -> _Plan:
        return cls(*[spark.read.parquet(feeds[feed]) for feed in MODEL_FEEDS])

    def rollup(self) -> DataFrame:
        if self._rollup is None:
            self._rollup = cut_lineage(customers.customer_rollup(self.deals, self.payments, self.orders))
        return self._rollup

    def views(self) -> dict[str, DataFrame]:
        return {
            "stg_deals": self.deals,
            "stg_payments": self.payments,
            "stg_orders": self.orders,
            "deals_with_first_payment": self.dwfp,
            "payments_enriched": enrich.payments_enriched(self.payments, self.orders),
        }

    def mart(self, name: str) -> DataFrame:
        if name == "dim_customers":
            return customers.dim_customers_from_rollup(self.rollup())
        if name == "fct_customer_engagement":
            return customers.engagement_from_rollup(self.rollup())
        if name == "fct_payments":
            return facts.fct_payments(self.payments, self.orders)
        if name == "fct_deal_outcomes":
            return facts.fct_deal_outcomes(self.deals)
        if name == "fct_won_deals":
            return facts.fct_won_deals(self.dwfp)
        raise KeyError(name)

    def store(self, name: str, location: str | None = None, built_from: str | None = None) -> str:
        """Store a mart as a new version of its table; return the folder."""
        if name == "fct_payments":
            return facts.store_fct_payments(self.payments, self.orders, location, built_from)
        return write_version(self.mart(name), name, location, built_from=built_from)


def _store_marts(spark: SparkSession, feeds: dict[str, str], location: str | None, resume: bool = False) -> Build:
    """Write the five marts (dimension first) without publishing them."""
    plan = _Plan.over(spark, feeds)
    fingerprint = input_fingerprint(spark, list(feeds.values()))
    tables = {}
    for name in MART_MODELS:
        stored = current_version(spark, name, location) if resume else None
        if stored is None or built_from(spark, stored) != fingerprint:
            stored = plan.store(name, location, fingerprint)
        tables[name] = stored
    return Build(feeds, tables)


def publish_all(spark: SparkSession, feeds: dict[str, str], location: str | None = None, resume: bool = False) -> dict[str, DataFrame]:
    """Write the five marts, publish the build, and open its ten models by name.

    With ``resume``, marts whose current version was built from the same files
    are kept, so a build that stopped part-way is only finished.
    """
    record_build(spark, _store_marts(spark, feeds, location, resume), location)
    return open_marts(spark, location)


def _models(spark: SparkSession, build: Build) -> dict[str, DataFrame]:
    """The ten models of a build: views over its feeds, marts as stored."""
    return _Plan.over(spark, build.feeds).views() | {name: spark.read.parquet(path) for name, path in build.tables.items()}


def open_marts(spark: SparkSession, location: str | None = None) -> dict[str, DataFrame]:
    """Make the ten models of the last complete build available by name, as in ``select * from fct_won_deals``.

    Works in any session. The five marts are read as stored; the views are
    defined over the feeds the build used.
    """
    return {name: publish_view(df, name) for name, df in _models(spark, current_build(spark, location)).items()}


def release_tested_build(spark: SparkSession, feeds: dict[str, str], location: str | None = None) -> DataFrame:
    """Build the marts from new feeds, test them, and publish them only if no data rule got worse.

    Until the new build is published, readers find the current one, and they
    keep it if any rule has more failures than it has now. Returns each rule's
    failures for both builds.
    """
    published = _models(spark, current_build(spark, location))
    candidate = _store_marts(spark, feeds, location)
    rule = ["model", "column_name", "rule"]

    def failures(models: dict[str, DataFrame], name: str) -> DataFrame:
        return quality.quality_report(models, 0, stored=quality.PAIRED_MODELS).where("rule != 'row_count'").select(*rule, F.col("failures").alias(name))

    both = failures(published, "failures_published").join(failures(_models(spark, candidate), "failures_candidate"), rule)
    tested = cut_lineage(both.withColumn("regressed", F.col("failures_candidate") > F.col("failures_published")))
    released = tested.where("regressed").isEmpty()
    if released:
        record_build(spark, candidate, location)
    return tested.withColumn("released", F.lit(released))


def query_stored_marts(spark: SparkSession, query: str, location: str | None = None) -> DataFrame:
    """Answer one SQL query over the models of the last complete build, without rebuilding any."""
    open_marts(spark, location)
    return spark.sql(query)


def build_all_marts(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Stage the feeds, build and publish every model, then run every data test on what was published.

    Returns the quality report; the row-count rule expects as many won deals
    as were built. A failing rule is reported; nothing is unpublished.
    """
    published = publish_all(spark, checked_paths(spark, folder), location)
    return quality.quality_report(published, published["fct_won_deals"].count(), stored=quality.PAIRED_MODELS)


def build_from_csv_exports(spark: SparkSession, exports: str, location: str | None = None) -> DataFrame:
    """Build and publish every model from ``<feed>.csv`` exports in a folder; return the engagement mart.

    All headers are checked first. The exports are then landed as typed
    tables, so a value that doesn't fit its column stops the job before any
    model is built.
    """
    read = {feed: read_csv_feed(spark, f"{exports.rstrip('/')}/{feed}.csv", feed) for feed in MODEL_FEEDS}
    landed = {feed: write_version(df, f"export_{feed}", location) for feed, df in read.items()}
    return publish_all(spark, landed, location)["fct_customer_engagement"]


def publish_domain_marts(spark: SparkSession, folder: str, domain: str = "sales", location: str | None = None) -> DataFrame:
    """Write only the marts tagged with ``domain``; return (model, rows) per written table.

    Models they depend on are computed but not published; tables of other
    domains are left as they are.
    """
    chosen = [m for m in MART_MODELS if domain in MART_DOMAINS[m]]
    if not chosen:
        raise ValueError(f"unknown domain {domain!r}")
    feeds = checked_paths(spark, folder)
    plan = _Plan.over(spark, feeds)
    written = {name: plan.store(name, location) for name in chosen}
    earlier = current_build(spark, location).tables if has_build(spark, location) else {}
    record_build(spark, Build(feeds, earlier | written), location)
    models = open_marts(spark, location)
    return spark.createDataFrame([(name, models[name].count()) for name in chosen], "model string, rows bigint")


def resume_build(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Finish a build that stopped part-way: write only marts missing or not complete for these inputs.

    Returns (model, rows) for every mart after the run.
    """
    published = publish_all(spark, checked_paths(spark, folder), location, resume=True)
    return spark.createDataFrame([(name, published[name].count()) for name in MART_MODELS], "model string, rows bigint")


#: Marts that change with the deals.
DEAL_MARTS = ("dim_customers", "fct_customer_engagement", "fct_deal_outcomes", "fct_won_deals")


def compare_builds(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """What merging the CRM change log would do to the marts: per mart, rows that stay, vanish and appear.

    Rows are equal if all their columns are; repeated rows count as often as
    they occur. The rows that differ are stored as ``changed_<mart>``, with
    ``change`` telling the removed from the added ones.
    """
    export, payments, orders = (read_feed(spark, folder, feed) for feed in MODEL_FEEDS)
    log = changes.distinct_changes(read_feed(spark, folder, "deal_changes"))
    merged = changes.apply_changes(changes.distinct_export(export), log)
    old, new = _Plan(export, payments, orders), _Plan(merged, payments, orders)
    counts = []
    for name in DEAL_MARTS:
        # Counted from the stored rows, not observed: a session that has observed rows can't apply Spark ML classifiers any more.
        changed = spark.read.parquet(write_version(quality.changed_rows(old.mart(name), new.mart(name)), f"changed_{name}", location))
        totals = dict(changed.groupBy("change").count().collect())
        removed, added = totals.get("removed", 0), totals.get("added", 0)
        counts.append((name, old.mart(name).count() - removed, removed, added))
    return spark.createDataFrame(counts, "model string, rows_same bigint, rows_removed bigint, rows_added bigint")


#: Feeds that hold customer data.
CUSTOMER_FEEDS = ("crm_deals", "deal_changes", "billing_payments", "shop_orders")


def without_customers(feeds: dict[str, DataFrame], emails: DataFrame) -> dict[str, DataFrame]:
    """The feeds without the rows of the customers in ``emails`` (one column of emails, in any spelling).

    A deal goes, with all its changes, if any of its rows names such a
    customer. Repeated rows stay repeated.
    """
    erased = emails.select(email_key(emails.columns[0]).alias("_erased")).where(F.col("_erased").isNotNull()).distinct()

    def others(df: DataFrame) -> DataFrame:
        return df.join(erased, email_key("customer_email") == F.col("_erased"), "left_anti")

    def theirs(df: DataFrame) -> DataFrame:
        return df.join(erased, email_key("customer_email") == F.col("_erased"), "left_semi").select("deal_id")

    deals = theirs(feeds["crm_deals"]).unionByName(theirs(feeds["deal_changes"])).distinct()
    kept = {feed: others(feeds[feed]) for feed in ("billing_payments", "shop_orders")}
    return kept | {feed: feeds[feed].join(deals, "deal_id", "left_anti").select(feeds[feed].columns) for feed in ("crm_deals", "deal_changes")}


def erase_customers(spark: SparkSession, landed: dict[str, str], emails: DataFrame, location: str | None = None) -> tuple[DataFrame, list[str]]:
    """Rewrite the landed feeds without the customers in ``emails`` and rebuild the marts from what is left.

    ``landed`` maps each feed to the folder of its landed version. Returns
    (feed, rows_erased, rows_kept), and the folders that may still hold erased
    rows. Versions that this process stored under ``location`` are deleted;
    those of earlier runs are only named, for whoever keeps the warehouse to
    delete.
    """
    before = {feed: spark.read.parquet(landed[feed]) for feed in CUSTOMER_FEEDS}
    kept = without_customers(before, emails)
    rewritten = {feed: write_version(kept[feed], f"raw_{feed}", location) for feed in CUSTOMER_FEEDS}
    rows = []
    for feed, path in rewritten.items():
        left = spark.read.parquet(path).count()
        rows.append((feed, before[feed].count() - left, left))
    publish_all(spark, {feed: rewritten[feed] for feed in MODEL_FEEDS}, location)
    current = {*rewritten.values(), *current_build(spark, location).tables.values(), *(p for feed, p in landed.items() if feed not in CUSTOMER_FEEDS)}
    return spark.createDataFrame(rows, "feed string, rows_erased bigint, rows_kept bigint"), drop_superseded(spark, current, location)


def land_feeds(spark: SparkSession, folder: str, location: str | None = None) -> dict[str, str]:
    """Check every feed's columns and types, then land each unchanged as ``raw_<feed>``; return their folders.

    All checks run before the first write, so one bad feed writes nothing.
    """
    checked = {feed: check_schema(spark.read.parquet(feed_path(folder, feed)), feed) for feed in FEED_SCHEMAS}
    return {feed: write_version(df, f"raw_{feed}", location) for feed, df in checked.items()}


def load_raw_feeds(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Land every feed (see :func:`land_feeds`), replacing an earlier load; return (feed, rows) per landed table."""
    landed = land_feeds(spark, folder, location)
    rows = [(feed, publish_view(spark.read.parquet(path), f"raw_{feed}").count()) for feed, path in landed.items()]
    return spark.createDataFrame(rows, "feed string, rows bigint")


def _first_failure(rules: list[tuple[str, F.Column]]) -> F.Column:
    reason = F.lit("ok")
    for name, failed in reversed(rules):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def quarantine_reasons() -> dict[str, list[tuple[str, F.Column]]]:
    """Declared staging rules per feed, in the order they are checked."""
    def nn(column: str) -> tuple[str, F.Column]:
        return f"not_null:{column}", F.col(column).isNull()

    return {
        "crm_deals": [
            nn("amount"),
            nn("customer_email"),
            ("accepted_values:stage", F.col("stage").isNull() | ~F.col("stage").isin(*STAGES)),
        ],
        "billing_payments": [
            nn("customer_id"),
            ("accepted_values:currency", F.col("currency").isNull() | ~F.col("currency").isin(*CURRENCIES)),
        ],
        "shop_orders": [nn(c) for c in ["customer_name", "customer_email", "quantity", "total_amount", "order_date"]],
    }


def stage_with_quarantine(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Stage the three feeds; rows breaking a declared rule go to a quarantine table.

    Each staged row gets the first failing rule as its reason (``ok`` when none).
    ``ok`` rows are written as ``accepted_<model>`` tables, the rest, with their
    reason, as ``quarantine_<feed>``. Returns (feed, reason, rows).
    """
    stagers = {"crm_deals": ("accepted_deals", staging.stg_deals), "billing_payments": ("accepted_payments", staging.stg_payments), "shop_orders": ("accepted_orders", staging.stg_orders)}
    rules = quarantine_reasons()
    counts = []
    for feed, (model, stage) in stagers.items():
        staged = stage(read_feed(spark, folder, feed))
        reasoned = cut_lineage(staged.withColumn("reason", _first_failure(rules[feed])))
        publish_table(reasoned.where(F.col("reason") == "ok").drop("reason"), model, location)
        publish_table(reasoned.where(F.col("reason") != "ok"), f"quarantine_{feed}", location)
        counts.append(reasoned.groupBy("reason").agg(F.count("*").alias("rows")).select(F.lit(feed).alias("feed"), "reason", "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
