"""Short codes for embedding vectors: each part of a vector is replaced by the nearest entry of a codebook.

The nearest entry is found by equal-average search. The entries are sorted by
the sum of their components. By the Cauchy-Schwarz inequality, the squared gap
between two sums, divided by the number of components, never exceeds the
squared distance. So the search begins at a part's own sum, goes outward, and
ends as soon as that bound exceeds the best distance found.

All arithmetic is on integers, so results don't depend on how rows are
partitioned. A codebook holds some thousand numbers; it is all that reaches
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 4096
LARGEST = 1 << 24  # larger scaled components count as this, so that squared sums of up to 64 components fit in 64 bits
_FAR = np.int64(1 << 61)


def is_complete(vector: Column) -> Column:
    """The vector has components, and all are finite numbers."""
    infinite = F.lit(float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)), F.lit(False))


def to_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Whole numbers ``floor(4096 x)``, shaped (row, part, place); zeros fill up the last part."""
    whole = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    missing = -whole.shape[1] % parts
    return np.pad(whole, ((0, 0), (0, missing))).reshape(len(whole), parts, -1)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry, the lower one of equals, and the squared distance."""
    order = np.argsort(entries.sum(axis=1), kind="stable")
    book, width = entries[order], entries.shape[1]
    sums, own = book.sum(axis=1), points.sum(axis=1)
    above = np.searchsorted(sums, own)
    below = above - 1
    code = np.full(len(points), len(book))
    best = np.full(len(points), _FAR)
    open_rows = np.arange(len(points))
    while len(open_rows):
        low, high, mine = below[open_rows], above[open_rows], own[open_rows]
        gap_low = np.where(low >= 0, mine - sums[low], _FAR)
        gap_high = np.where(high < len(book), sums[np.minimum(high, len(book) - 1)] - mine, _FAR)
        down = gap_low <= gap_high
        gap = np.minimum(gap_low, gap_high)
        # gap² / width > best ends the search; whole numbers allow the same test without a product that overflows.
        near = gap < _FAR
        near[near] = -(-(gap[near] ** 2) // width) <= best[open_rows[near]]
        open_rows, down, entry = open_rows[near], down[near], np.where(down, low, high)[near]
        distance = ((points[open_rows] - book[entry]) ** 2).sum(axis=1)
        index = order[entry]
        better = (distance < best[open_rows]) | ((distance == best[open_rows]) & (index < code[open_rows]))
        best[open_rows[better]] = distance[better]
        code[open_rows[better]] = index[better]
        below[open_rows[down]] -= 1
        above[open_rows[~down]] += 1
    return code, best


def _assigned(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    column = batch.column(batch.schema.get_field_index("vector"))
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    points = to_parts(values, len(books))
    found = [nearest_entries(points[:, k], book) for k, book in enumerate(books)]
    return points, np.stack([c for c, _ in found], axis=1), sum(d for _, d in found)


def _vectors_like(table: DataFrame, vector: str, width: int) -> DataFrame:
    return table.where(is_complete(table[vector]) & (F.size(table[vector]) == width))


def learn_codebooks(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[np.ndarray, int]:
    """One codebook per part position, shaped (part, entry, place), and the length of the vectors.

    A codebook starts as that part of the vectors with the least ids. Each
    round assigns all parts and replaces every used entry by the mean of its
    parts, rounded down. The table is read once a round.
    """
    first = table.where(is_complete(table[vector])).select(table[vec_id].alias("i"), table[vector].cast("array<double>").alias("v"))
    start = [r["v"] for r in first.orderBy(F.asc_nulls_last("i"), "v").limit(entries).collect()]
    if not start:
        return np.zeros((parts, 0, 0), np.int64), 0
    width = len(start[0])
    books = to_parts(np.array([v for v in start if len(v) == width]), parts).transpose(1, 0, 2).copy()
    points = _vectors_like(table, vector, width).select(table[vector].alias("vector"))
    for _ in range(rounds):
        books = _next_codebooks(points, books)
    return books, width


def _next_codebooks(points: DataFrame, books: np.ndarray) -> np.ndarray:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            parts, codes, _ = _assigned(batch, books)
            for k in range(len(books)):
                np.add.at(totals[k], codes[:, k], parts[:, k])
                counts[k] += np.bincount(codes[:, k], minlength=books.shape[1])
        place = np.arange(totals.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()), pa.array(np.repeat(counts.ravel(), totals.shape[2]))], ["place", "total", "n"])

    sums = points.mapInArrow(add_up, "place long, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n")).collect()
    new = books.copy().ravel()
    for place, total, n in sums:  # one row per number in the codebooks
        if n:
            new[place] = total // n
    return new.reshape(books.shape)


def encode_vectors(table: DataFrame, books: np.ndarray, width: int, vec_id: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """(vec_id, kept columns, code, error): one byte per part, and the squared distance to what the code stands for.

    Vectors that are null, empty or hold a null or non-finite component get no
    code and are left out, and so are those of another length than the vector
    with the least id. Repeated rows each keep their row.
    """
    rows = _vectors_like(table, vector, width).select(table[vec_id].alias("vec_id"), *[table[c].alias(f"kept_{c}") for c in keep], table[vector].alias("vector"))
    schema = rows.drop("vector").withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")}).schema

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, error = _assigned(batch, books)
            packed = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
            kept = [batch.column(k) for k in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, packed, pa.array(error)], schema.names)

    return rows.mapInArrow(code, schema).withColumnsRenamed({f"kept_{c}": c for c in keep})
