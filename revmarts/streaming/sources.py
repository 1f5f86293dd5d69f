"""Streaming readers of the feeds and where streams keep their progress."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from revmarts.schemas import FEED_SCHEMAS
from revmarts.sources.storage import warehouse_location

FILES_PER_BATCH = 1000


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_feed(spark: SparkSession, folder: str, feed: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read a feed as a stream of Parquet files with its declared schema.

    A feed stored as a folder of part files is read as that folder. Otherwise
    every file of ``folder`` named ``<feed>*.parquet`` is picked up, so new
    exports dropped beside the first (``billing_payments-0002.parquet``, ...)
    arrive as new data. Each file is read once across restarts.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option("maxFilesPerTrigger", files_per_batch)
    own = f"{folder.rstrip('/')}/{feed}.parquet"
    if _is_directory(spark, own):
        return reader.parquet(own)
    return reader.option("pathGlobFilter", f"{feed}*.parquet").parquet(folder)


def checkpoint_location(spark: SparkSession, name: str, location: str) -> str:
    """Progress folder of the stream ``name`` writing under ``location``.

    With ``spark.sql.streaming.checkpointLocation`` set, progress goes under
    that root instead, in a folder named for the stream and its location.
    """
    root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if root:
        return f"{root.rstrip('/')}/{name}-{source_scope(location)}"
    return f"{location.rstrip('/')}/_streams/{name}"


def source_scope(folder: str) -> str:
    """Short digest naming a source folder, so streams of different sources never share state."""
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]


def stream_location(spark: SparkSession, folder: str, location: str | None = None) -> str:
    """Where a stream over ``folder`` keeps its tables: ``location``, or a per-source folder of the warehouse."""
    return location or f"{warehouse_location(spark)}/streams/{source_scope(folder)}"
