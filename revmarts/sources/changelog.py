"""Tables kept as a log of changes: append, merge on read, compact separately.

A table is a folder of steps. Each step is a folder of Parquet files with a
number: a batch of changes, or a base that holds the merged rows of all steps
up to its number. Readers take the latest base and the batches after it and
merge them with the table's own rule. So a batch writes its own rows only,
however large the table is.

A step counts once Spark has committed it, and the first complete step of a
number wins. A write that stopped half-way is therefore ignored, and a batch
that is repeated after a restart changes nothing. Steps are never changed or
removed; those before the latest base may be deleted by whoever keeps the
warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from revmarts.sources.storage import file_system, table_exists

Merge = Callable[[DataFrame], DataFrame]

BATCH, BASE = "batch", "base"
BATCHES_PER_BASE = 50


def _steps(spark: SparkSession, path: str) -> dict[tuple[int, str], str]:
    """Folder of each complete step by (number, kind), in order."""
    fs, hpath = file_system(spark, path)
    names = sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []
    steps: dict[tuple[int, str], str] = {}
    for name in names:
        number, kind, _ = name.split("-")
        if (int(number), kind) not in steps and table_exists(spark, f"{path}/{name}/_SUCCESS"):
            steps[int(number), kind] = f"{path}/{name}"
    return steps


def _live(steps: dict[tuple[int, str], str]) -> list[str]:
    """The latest base and the batches after it."""
    base = max((n for n, kind in steps if kind == BASE), default=-1)
    return [folder for (n, kind), folder in steps.items() if (n > base and kind == BATCH) or (n == base and kind == BASE)]


def _write(df: DataFrame, path: str, number: int, kind: str) -> None:
    df.write.parquet(f"{path}/{number:020d}-{kind}-{uuid.uuid4().hex[:8]}")


def is_started(spark: SparkSession, path: str) -> bool:
    return bool(_steps(spark, path))


def start_table(df: DataFrame, path: str) -> None:
    """Begin a table with ``df`` as its rows; batches are numbered from 1."""
    _write(df, path, 0, BASE)


def append_batch(df: DataFrame, path: str, number: int | None = None) -> bool:
    """Add a batch of changes; False if a batch of this number is stored already.

    Without a ``number``, the batch follows the last step.
    """
    steps = _steps(df.sparkSession, path)
    if number is None:
        number = max((n for n, _ in steps), default=-1) + 1
    elif (number, BATCH) in steps or any(kind == BASE and n >= number for n, kind in steps):
        return False
    _write(df, path, number, BATCH)
    return True


def read_merged(spark: SparkSession, path: str, merge: Merge) -> DataFrame:
    """The table's current rows."""
    folders = _live(_steps(spark, path))
    if not folders:
        raise FileNotFoundError(f"no table in {path}")
    return merge(spark.read.parquet(*folders))


def compact(spark: SparkSession, path: str, merge: Merge, after: int = 1) -> bool:
    """Write the merged rows as the new base if at least ``after`` batches came since the last one."""
    steps = _steps(spark, path)
    last = max((n for n, _ in steps), default=-1)
    base = max((n for n, kind in steps if kind == BASE), default=-1)
    if sum(n > base for n, kind in steps if kind == BATCH) < after:
        return False
    _write(read_merged(spark, path, merge), path, last, BASE)
    return True
