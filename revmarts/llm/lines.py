"""Removing lines that many documents repeat.

A line's key is the line without blanks at its ends and with A-Z in lower
case. Keys of at least ``min_chars`` characters found in at least
``min_docs`` documents lose all their lines except those of the largest
document id that holds the key.

Keys travel as 128-bit hashes, dealt out by range and sorted by key, then
document (largest first) and position. Each task streams over its range and
names the lines to drop; it remembers only the current key. A key as frequent
as one line in a third of all documents spans several ranges: the keys at the
edges of the ranges, and very long keys, are settled by counts afterwards.
The result is one compressed bitmap of kept lines per document; texts are not
shuffled until a caller applies the bitmaps.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmarts.llm.expressions import id_and_text
from revmarts.llm.text_arrays import line_hashes, text_blocks
from revmarts.sources.storage import cut_lineage

def keyed_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """(k1, k2, doc_id, line): one row per line that is long enough, with its key's hash."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_blocks(batch, "text"):
                owner, line, k1, k2 = line_hashes(data, offsets, min_chars)
                columns = [k1.view(np.int64), k2.view(np.int64), ids[first:end][owner], line]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["k1", "k2", "doc_id", "line"])

    texts = id_and_text(docs, doc_id, text)
    return texts.mapInArrow(keys, "k1 long, k2 long, doc_id long, line long")


def _repeats(min_docs: int, most_held: int = 1 << 16):
    """Stream over rows sorted by key and falling document id; name the lines to drop.

    Rows of keys that this task can't settle are passed on with ``open`` set:
    the range's first and last key, which may go on in a neighbouring range,
    and keys of more than ``most_held`` rows.
    """

    def out(rows: np.ndarray, is_open: bool) -> pa.RecordBatch:
        columns = [pa.array(rows[:, i]) for i in range(4)] + [pa.array(np.full(len(rows), is_open))]
        return pa.RecordBatch.from_arrays(columns, ["k1", "k2", "doc_id", "line", "open"])

    def settled(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Of whole keys, the rows outside each key's first document, where documents are many."""
        new_doc = np.ones(len(rows), dtype=bool)
        new_doc[1:] = rows[1:, 2] != rows[:-1, 2]
        new_doc[starts] = True
        number = np.cumsum(new_doc)
        sizes = np.diff(np.append(starts, len(rows)))
        rank = number - np.repeat(number[starts] - 1, sizes)
        docs = np.repeat(rank[np.append(starts[1:], len(rows)) - 1], sizes)
        return rows[(docs >= min_docs) & (rank > 1)]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, open_key = np.zeros((0, 4), np.int64), None
        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
            rows = np.concatenate([held, rows])
            if not len(rows):
                continue
            if open_key is None:
                open_key = rows[0, :2].copy()
            going_on = int(np.argmin(np.append((rows[:, :2] == open_key).all(axis=1), False)))
            if going_on:
                yield out(rows[:going_on], True)
                rows = rows[going_on:]
            if not len(rows):
                held = rows
                continue
            starts = np.append(0, np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1)
            if len(starts) > 1:
                yield out(settled(rows[: starts[-1]], starts[:-1]), False)
            held = rows[starts[-1] :]
            if len(held) > most_held:
                yield out(held, True)
                held, open_key = held[:0], held[0, :2].copy()
        if len(held):
            yield out(held, True)

    return stream


def dropped_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """(doc_id, line): numbers of the lines to drop, from 0."""
    order = ["k1", "k2", F.col("doc_id").desc(), "line"]
    keyed = keyed_lines(docs, doc_id, text, min_chars).repartitionByRange(*order).sortWithinPartitions(*order)
    found = cut_lineage(keyed.mapInArrow(_repeats(min_docs), "k1 long, k2 long, doc_id long, line long, open boolean"))
    edge = found.where("open").drop("open")
    per_key = edge.select("k1", "k2", "doc_id").distinct().groupBy("k1", "k2").agg(F.count("*").alias("docs"), F.max("doc_id").alias("largest"))
    frequent = per_key.where(F.col("docs") >= min_docs)
    settled = edge.join(frequent, ["k1", "k2"]).where(F.col("doc_id") != F.col("largest"))
    return found.where(~F.col("open")).select("doc_id", "line").unionByName(settled.select("doc_id", "line"))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch.column(1):
            dropped = np.asarray(lines.values.to_numpy(), dtype=np.int64)
            bits = np.ones((int(dropped.max()) // 8 + 1) * 8, dtype=bool)
            bits[dropped] = False
            maps.append(zlib.compress(np.packbits(bits).tobytes(), 6))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(maps, pa.binary())], ["doc_id", "keep"])


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """(doc_id, keep) for every document that loses a line.

    ``keep`` is a zlib-compressed bit per line, up to the byte of the last
    line dropped; all later lines stay.
    """
    dropped = dropped_lines(docs, doc_id, text, min_chars, min_docs)
    return dropped.groupBy("doc_id").agg(F.collect_list("line").alias("lines")).mapInArrow(_bitmaps, "doc_id long, keep binary")


def kept_text(text: str | None, keep: bytes | None) -> tuple[str, int, int]:
    """Text without its dropped lines, the number of lines it had, and how many went."""
    text = text or ""
    total = text.count("\n") + 1
    if keep is None:
        return text, total, 0
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:total]
    kept = [line for line, stays in zip(lines, bits) if stays] + lines[len(bits) :]
    return "\n".join(kept), total, total - len(kept)


def dedupe_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Every document with its kept text and counts: doc_id, text, n_lines, n_dropped, kept_sha256.

    A null text counts as one empty line.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [kept_text(t.as_py(), k.as_py()) for t, k in zip(batch.column(1), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([r[0] for r in rows], pa.string()),
                    pa.array([r[1] for r in rows], pa.int64()),
                    pa.array([r[2] for r in rows], pa.int64()),
                    pa.array([hashlib.sha256(r[0].encode()).hexdigest() for r in rows], pa.string()),
                ],
                ["doc_id", "text", "n_lines", "n_dropped", "kept_sha256"],
            )

    maps = keep_bitmaps(docs, doc_id, text, min_chars, min_docs)
    texts = id_and_text(docs, doc_id, text)
    return texts.join(maps, "doc_id", "left").mapInArrow(apply, "doc_id long, text string, n_lines long, n_dropped long, kept_sha256 string")


def without_lines(docs: DataFrame, maps: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, in their own columns, with the lines cut that ``maps`` (see :func:`keep_bitmaps`) names.

    Documents without a map stay as they are, a null text included.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = [t.as_py() if k is None else kept_text(t.as_py(), k)[0] for t, k in zip(batch.column(at), batch.column(batch.num_columns - 1).to_pylist(), strict=True)]
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    joined = docs.join(maps.select(F.col("doc_id").alias("_cut_id"), F.col("keep").alias("_cut_lines")), docs[doc_id] == F.col("_cut_id"), "left")
    return joined.select(*[docs[c] for c in docs.columns], "_cut_lines").mapInArrow(cut, docs.schema)
