"""Publishing views and tables, and cutting lineage.

Tables are Parquet folders under a warehouse location. By default that is
the session's ``spark.sql.warehouse.dir``, which on a cluster points at
shared storage; callers may pass their own location.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_BUILT_FROM"
_written: set[str] = set()  # versions that this process has stored


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the path as its own type."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = file_system(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Contents of a small file."""
    fs, hpath = file_system(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def warehouse_location(spark: SparkSession, location: str | None = None) -> str:
    """Folder that holds the published tables."""
    if location:
        return location.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/revmarts"


def table_path(spark: SparkSession, name: str, location: str | None = None) -> str:
    return f"{warehouse_location(spark, location)}/{name}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name without storing rows (a session view)."""
    df.createOrReplaceTempView(name)
    return df


def is_folder(spark: SparkSession, location: str | None = None) -> bool:
    """Whether the warehouse is a folder that every machine has mounted, not a store of its own kind."""
    return file_system(spark, warehouse_location(spark, location))[0].getUri().getScheme() == "file"


def _new_version(spark: SparkSession, name: str, location: str | None) -> str:
    path = f"{table_path(spark, name, location)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _written.add(path)
    return path


def write_version(df: DataFrame, name: str, location: str | None = None, partition_by: list[str] | None = None, built_from: str | None = None) -> str:
    """Store a new version of a table in a folder of its own; return the folder.

    It becomes the table's current version once its write has committed.
    Readers of earlier versions and overlapping builds are not disturbed;
    earlier versions stay until whoever keeps the warehouse removes them.
    ``built_from`` marks the version with the fingerprint of its inputs.
    """
    spark = df.sparkSession
    path = _new_version(spark, name, location)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if built_from:
        write_text(spark, f"{path}/{MARKER}", built_from)
    return path


def write_arrow_version(
    df: DataFrame, tables: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]], name: str, location: str | None = None, built_from: str | None = None
) -> str:
    """Like :func:`write_version`, for the Arrow tables that ``tables`` makes of each partition of ``df``.

    Needs a warehouse that :func:`is_folder`. Each task writes one file into a
    hidden folder. Files of tasks that succeeded are moved into the version
    at the end, so a task that failed or ran twice adds no rows.
    """
    spark = df.sparkSession
    path = _new_version(spark, name, location)
    fs, version = file_system(spark, path)
    hidden = f"{version.toUri().getPath()}/_unfinished"
    fs.mkdirs(file_system(spark, f"{path}/_unfinished")[1])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, writer = f"part-{uuid.uuid4().hex}.parquet", None
        for table in tables(batches):
            writer = writer or pq.ParquetWriter(os.path.join(hidden, file), table.schema, compression="zstd", store_schema=False, store_decimal_as_integer=True, write_batch_size=65_536)
            writer.write_table(table)
        if writer:
            writer.close()
            yield pa.record_batch({"file": [file]})

    files = [row.file for row in df.mapInArrow(write, "file string").collect()]
    for file in files:
        if not fs.rename(file_system(spark, f"{path}/_unfinished/{file}")[1], file_system(spark, f"{path}/{file}")[1]):
            raise OSError(f"can't move {file} into {path}")
    fs.delete(file_system(spark, f"{path}/_unfinished")[1], True)
    write_text(spark, f"{path}/_SUCCESS", "")
    if built_from:
        write_text(spark, f"{path}/{MARKER}", built_from)
    return path


def publish_table(df: DataFrame, name: str, location: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Store a model by full rebuild, then expose the stored rows by name."""
    return publish_view(df.sparkSession.read.parquet(write_version(df, name, location, partition_by)), name)


def built_from(spark: SparkSession, version: str) -> str | None:
    """Fingerprint of the inputs that a version was built from; None if it has none."""
    path = f"{version}/{MARKER}"
    return read_text(spark, path) if table_exists(spark, path) else None


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the files under ``paths`` (path, length and modification time). Their contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    seen = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha256(repr((sorted(paths), tuple(seen))).encode()).hexdigest()


def current_version(spark: SparkSession, name: str, location: str | None = None) -> str | None:
    """Folder of the latest complete version of a stored table; None if there is none."""
    fs, hpath = file_system(spark, table_path(spark, name, location))
    if not fs.exists(hpath):
        return None
    versions = sorted((s.getPath().toString() for s in fs.listStatus(hpath)), reverse=True)
    return next((v for v in versions if table_exists(spark, f"{v}/_SUCCESS")), None)


def drop_superseded(spark: SparkSession, current: set[str], location: str | None = None) -> list[str]:
    """Delete the versions under ``location`` that this process stored and that aren't ``current``.

    Returns the other versions found there, which earlier runs left.
    """
    root = f"{warehouse_location(spark, location)}/"
    for path in [p for p in _written if p.startswith(root) and p not in current]:
        fs, hpath = file_system(spark, path)
        fs.delete(hpath, True)
        _written.discard(path)
    fs, hpath = file_system(spark, root)
    known = {file_system(spark, p)[1].toUri().getPath() for p in current}
    tables = [t.getPath() for t in fs.listStatus(hpath) if t.isDirectory() and not t.getPath().getName().startswith("_")]
    versions = [v.getPath() for table in tables for v in fs.listStatus(table) if v.isDirectory()]
    return sorted(v.toString() for v in versions if v.toUri().getPath() not in known)


def ensure_checkpoint_dir(spark: SparkSession, location: str | None = None) -> str:
    """The cluster's checkpoint folder; set one under the warehouse only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{warehouse_location(spark, location)}/_checkpoints/{uuid.uuid4().hex}"
    sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the checkpoint folder and drop its lineage.

    Reliable checkpoints survive the loss of an executor, unlike local ones.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
