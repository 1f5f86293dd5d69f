"""Streaming merge of the CRM change log into the deals table.

The deals table is keyed by ``deal_id`` and keeps, per deal, the change that
set its state (``_changed_at``, ``_change_id``) and whether that change was a
delete. Each micro-batch appends the last of its changes per deal to the
table's change log; readers take the greatest (changed_at, change_id): a
redelivered or late change never beats a newer one, and a deleted deal stays
as a tombstone so an older update cannot bring it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmarts.operators import changes as chg
from revmarts.schemas import DEAL_COLUMNS
from revmarts.sources.feeds import read_feed
from revmarts.sources.changelog import BATCHES_PER_BASE, append_batch, compact, is_started, read_merged, start_table
from revmarts.sources.storage import table_path
from revmarts.streaming.payments import run_stream
from revmarts.streaming.sources import FILES_PER_BATCH, stream_feed, stream_location

DEALS_TABLE = "deals_streamed"
EXPORT_FLOOR = "0001-01-01 00:00:00"  # order key of exported state, older than any change
STATE = ["_changed_at", "_change_id", "_deleted"]
VALUES = DEAL_COLUMNS[1:]


def export_state(export: DataFrame) -> DataFrame:
    """Exported deals as state rows that any change outranks."""
    return chg.distinct_export(export).select(
        *DEAL_COLUMNS,
        F.lit(EXPORT_FLOOR).cast("timestamp_ntz").alias("_changed_at"),
        F.lit(-1).cast("long").alias("_change_id"),
        F.lit(False).alias("_deleted"),
    )


def change_state(changes: DataFrame) -> DataFrame:
    """Each deal's last change in ``changes`` as a state row."""
    last = chg.last_change_per_deal(chg.distinct_changes(changes))
    return last.select(
        *DEAL_COLUMNS,
        F.col("changed_at").alias("_changed_at"),
        F.col("change_id").alias("_change_id"),
        (F.col("op") == "delete").alias("_deleted"),
    )


def latest_state(states: DataFrame) -> DataFrame:
    """Per deal, the state row with the greatest (changed_at, change_id)."""
    best = F.max(F.struct("_changed_at", "_change_id", "_deleted", *VALUES)).alias("s")
    return (
        states.groupBy("deal_id")
        .agg(best)
        .select("deal_id", *[F.col(f"s.{c}").alias(c) for c in VALUES], *[F.col(f"s.{c}").alias(c) for c in STATE])
    )


def merge_batch(path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        append_batch(change_state(batch), path, batch_id + 1)
        compact(batch.sparkSession, path, latest_state, BATCHES_PER_BASE)

    return run


def stream_deal_changes_merge(
    spark: SparkSession, folder: str, location: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Start from the deals export (first run only), upsert the change stream; return the live deals."""
    location = stream_location(spark, folder, location)
    path = table_path(spark, DEALS_TABLE, location)
    if not is_started(spark, path):
        start_table(export_state(read_feed(spark, folder, "crm_deals")), path)
    stream = stream_feed(spark, folder, "deal_changes", files_per_batch)
    run_stream(spark, stream, merge_batch(path), DEALS_TABLE, location)
    return read_merged(spark, path, latest_state).where(~F.col("_deleted")).select(*DEAL_COLUMNS)
