"""Removing text that repeats byte for byte anywhere in a corpus.

A byte goes if it lies in a ``WIDTH``-byte string that also starts somewhere
else, in the same document or another. Everything is judged on the input.

1. Each window of ``WIDTH`` bytes has an anchor: the least hash of the short
   strings in it. Equal windows have equal anchors, so only windows with a
   common anchor need comparing. Windows of one document that follow each
   other and have the same anchor travel as one stretch.
2. Equal stretches are counted before anything else: text inside long copies
   is settled there, however many copies there are.
3. What is left lies at the ends of copied passages. There the stretches of an
   anchor are lined up and cut into blocks of windows with a common core. The
   core becomes one symbol, and a suffix array over these short strings shows
   which windows are equal.
4. An anchor with more than ``MOST_IN_TASK`` places in different stretches, or
   more than ``MOST_IN_STRETCH`` in one, doesn't go to one task; its windows are
   counted by hash with combining instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmarts.llm.expressions import id_and_text
from revmarts.llm.suffix_array import suffix_array
from revmarts.llm.text_arrays import PrefixHash, mixed, text_blocks
from revmarts.sources.storage import cut_lineage

WIDTH = 200
ANCHOR = 32
MOST_IN_TASK, MOST_IN_STRETCH = 5_000, 8
#: Strings that are sorted together, but for larger groups with a common core.
SORTED_STRINGS = 2_000
#: Windows in one stretch at most, and in one block of windows with a common core.
STRETCH, BLOCK = 256, 16
#: Bytes of texts that are cut into stretches at a time.
PART_BYTES = 1 << 18
STRETCH_COLUMNS = "anchor long, body long, size int, places int, doc_id long, start long"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values that follow each other."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the given stretches, and the stretch each belongs to."""
    owner = np.repeat(np.arange(len(starts)), sizes)
    return starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes), owner


def _parts(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts, and long texts in parts that overlap, so that every window lies in exactly one part.

    Yields first row, end row, where the part starts in its text, bytes and offsets.
    """
    for first, end, data, offsets in text_blocks(batch, "text", PART_BYTES):
        if len(data) <= PART_BYTES:
            yield first, end, 0, data, offsets
            continue
        for skipped in range(0, len(data) - width + 1, PART_BYTES):
            part = data[skipped : skipped + PART_BYTES + width - 1]
            yield first, end, skipped, part, np.array([0, len(part)])


def stretches(docs: DataFrame, width: int = WIDTH, anchor: int = ANCHOR) -> DataFrame:
    """Stretches of windows with a common anchor: hash of the anchor and of all their bytes, number of windows, place.

    ``places`` is how often the anchor occurs in the stretch; one with several may repeat itself.
    """
    reach = width - anchor + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, skipped, data, offsets in _parts(batch, width):
                if len(data) < width:
                    continue
                prefix = PrefixHash(data)
                grams = mixed(prefix.windows(anchor))
                least = _least(grams, reach)
                fits = np.zeros(len(least), bool)
                sizes = np.diff(offsets)
                fits[_ragged(offsets[:-1], np.maximum(0, sizes - width + 1))[0]] = True
                new = np.ones(len(least), bool)
                new[1:] = (least[1:] != least[:-1]) | ~fits[:-1]
                new[offsets[:-1][offsets[:-1] < len(new)]] = True
                starts = np.flatnonzero(new)
                lengths = np.diff(np.append(starts, len(least)))
                kept = fits[starts]
                tail = np.add.reduceat(fits, starts)
                starts, lengths = starts[kept], np.minimum(lengths, tail)[kept]
                pieces = -(-lengths // STRETCH)
                number, owner = _ragged(np.zeros(len(starts), np.int64), pieces)
                begin = starts[owner] + number * STRETCH
                count = np.minimum(STRETCH, lengths[owner] - number * STRETCH)
                value = least[begin]
                slot = (grams >> np.uint64(44)).astype(np.int64)
                doubtful = np.flatnonzero(np.bincount(slot, minlength=1 << 20)[(value >> np.uint64(44)).astype(np.int64)] > 1)
                places = np.ones(len(begin), np.int32)
                at, which = _ragged(begin[doubtful], count[doubtful] + reach - 1)
                places[doubtful] = np.bincount(which, grams[at] == value[doubtful][which], minlength=len(doubtful))
                text = np.searchsorted(offsets, begin, side="right") - 1
                body = mixed(prefix(begin, begin + count - 1 + width))
                columns = [value.view(np.int64), body.view(np.int64), count.astype(np.int32), places, ids[first:end][text], begin - offsets[text] + skipped]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "body", "size", "places", "doc_id", "start"])

    return docs.mapInArrow(cut, STRETCH_COLUMNS)


def _with_bytes(kinds: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Add the bytes of each stretch, read from its document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, rows = (batch.column(1)[i].as_py() or "").encode(), batch.column(2)[i].values
                field = {rows.type[k].name: rows.field(k) for k in range(rows.type.num_fields)}
                start, size = field["start"].to_numpy(), field["size"].to_numpy()
                taken = [text[a : a + n - 1 + width] for a, n in zip(start, size, strict=True)]
                columns = [pa.array([batch.column(0)[i].as_py()] * len(taken), pa.int64()), *(field[k] for k in ("anchor", "start", "size", "known")), pa.array(taken, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "anchor", "start", "size", "known", "bytes"])

    per_doc = kinds.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "size", "known")).alias("rows"))
    return docs.join(per_doc, "doc_id").select("doc_id", "text", "rows").mapInArrow(
        read, "doc_id long, anchor long, start long, size int, known boolean, bytes binary"
    )


def equal_windows(anchors: np.ndarray, sizes: np.ndarray, texts: list[bytes], width: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows (stretch number, window number) that are equal to another window of the same anchor."""
    lengths = np.array([len(t) for t in texts], np.int64)
    offsets = np.append(0, np.cumsum(lengths))
    data = np.frombuffer(b"".join(texts), np.uint8)
    prefix = PrefixHash(data)
    grams = mixed(prefix.windows(anchor))
    at, owner = _ragged(offsets[:-1], lengths - anchor + 1)
    hits = grams[at] == anchors[owner]
    at, owner = at[hits] - offsets[owner[hits]], owner[hits]  # every place of the anchor in each stretch

    # Blocks of windows by their distance to the anchor. ``low``: the block's first window; all share the bytes from its last.
    nearest = np.maximum(0, at - sizes[owner] + 1) // BLOCK
    farthest = np.minimum(width - anchor, at) // BLOCK
    block, row = _ragged(nearest, np.maximum(0, farthest - nearest + 1))
    owner, low = owner[row], at[row] - (block + 1) * BLOCK + 1
    core = offsets[owner] + low + BLOCK - 1
    inside = (low + BLOCK - 1 >= 0) & (core + width - BLOCK + 1 <= offsets[owner + 1])
    owner, low, core, block = owner[inside], low[inside], core[inside], block[inside]
    key = mixed(mixed(prefix(core, core + width - BLOCK + 1)) + anchors[owner] + block.astype(np.uint64))
    _, group, often = np.unique(key, return_inverse=True, return_counts=True)
    shared = often[group] > 1
    owner, low, group = owner[shared], low[shared], group[shared]

    # Around the core: BLOCK - 1 bytes on each side, 1 where the stretch has none.
    side = np.arange(BLOCK - 1)
    around = np.concatenate([side, side + width], axis=0)[None, :] + low[:, None]
    there = (around >= 0) & (around < lengths[owner][:, None])
    symbols = np.where(there, data[np.where(there, around + offsets[owner][:, None], 0)].astype(np.int64) + 2, 1)
    rows = np.concatenate([symbols[:, : BLOCK - 1], 300 + group[:, None], symbols[:, BLOCK - 1 :]], axis=1)
    distinct, same, copies = np.unique(rows.astype(np.int32).view([("", np.int32)] * rows.shape[1]).ravel(), return_inverse=True, return_counts=True)
    strings = distinct.view(np.int32).reshape(len(distinct), rows.shape[1])
    repeated = np.repeat(copies[:, None] > 1, BLOCK, axis=1)
    _, kind, kinds = np.unique(strings[:, BLOCK - 1], return_inverse=True, return_counts=True)
    mixed_rows = np.flatnonzero(kinds[kind] > 1)
    mixed_rows = mixed_rows[np.argsort(kind[mixed_rows], kind="stable")]
    edges = np.flatnonzero(np.diff(kind[mixed_rows])) + 1
    cuts = edges[np.diff(edges // SORTED_STRINGS, prepend=0) > 0]
    for part in np.split(mixed_rows, cuts) if len(mixed_rows) else []:
        joined = strings[part].ravel()
        order = np.array(suffix_array(joined.tolist()))
        order = order[order % strings.shape[1] < BLOCK]
        windows = np.lib.stride_tricks.sliding_window_view(joined, BLOCK)
        equal = np.concatenate([(windows[order[i + 1 : i + 50_001]] == windows[order[i : i + 50_000][: len(order) - i - 1]]).all(axis=1) for i in range(0, len(order), 50_000)])
        found = order[np.append(equal, False) | np.append(False, equal)]
        repeated[part[found // strings.shape[1]], found % strings.shape[1]] = True
    line, step = np.nonzero(repeated[same])
    stretch, window = owner[line], low[line] + step
    valid = (window >= 0) & (window < sizes[stretch])
    return stretch[valid], window[valid]


def _runs(doc: np.ndarray, start: np.ndarray, width: int) -> pa.RecordBatch:
    """Windows of documents merged into covered spans."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + width)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return pa.RecordBatch.from_arrays([pa.array(doc[first]), pa.array(start[first]), pa.array(start[last] + width)], ["doc_id", "start", "end"])


def _compare(width: int, anchor: int, batch_rows: int = 2_000):
    """Stream over stretches sorted by anchor; compare those of whole anchors together."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        anchors = rows["anchor"].to_numpy().view(np.uint64)
        stretch, window = equal_windows(anchors, rows["size"].to_numpy().astype(np.int64), rows["bytes"].to_pylist(), width, anchor)
        unknown = ~rows["known"].to_numpy()[stretch]
        stretch, window = stretch[unknown], window[unknown]
        return _runs(rows["doc_id"].to_numpy()[stretch], rows["start"].to_numpy()[stretch] + window, width)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for whole in batches:
            for at in range(0, whole.num_rows, batch_rows):
                batch = whole.slice(at, batch_rows)
                anchors = batch.column(1).to_numpy()
                first_of_last = int(np.searchsorted(anchors, anchors[-1]))
                if held and (first_of_last or anchors[0] != held[-1].column(1)[-1].as_py()):
                    yield settle(pa.Table.from_batches([*held, batch.slice(0, first_of_last)]))
                    held = []
                elif first_of_last:
                    yield settle(pa.Table.from_batches([batch.slice(0, first_of_last)]))
                held.append(batch.slice(first_of_last))
        if held:
            yield settle(pa.Table.from_batches(held))

    return stream


def _counted_windows(crowded: DataFrame, width: int) -> DataFrame:
    """Repeated windows among stretches of anchors with too many of them for one task."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = np.frombuffer(batch.column(5)[i].as_py(), np.uint8)
                hashes = [mixed(PrefixHash(data, turn=turn).windows(width)).view(np.int64) for turn in (0, 1)]
                start = batch.column(2)[i].as_py() + np.arange(len(hashes[0]))
                doc, known = np.full(len(start), batch.column(0)[i].as_py()), np.full(len(start), batch.column(4)[i].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*hashes, doc, start, known)], ["h1", "h2", "doc_id", "start", "known"])

    windows = crowded.mapInArrow(explode, "h1 long, h2 long, doc_id long, start long, known boolean")
    place = F.struct("doc_id", "start")
    often = windows.groupBy("h1", "h2").agg(F.min(place).alias("x"), F.max(place).alias("y")).where("x < y").select("h1", "h2")
    return windows.where("not known").join(often, ["h1", "h2"]).select("doc_id", "start", (F.col("start") + width).alias("end"))


def repeated_spans(docs: DataFrame, width: int = WIDTH, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, start, end): byte spans covered by repeated strings; spans may overlap. ``docs``: doc_id, text."""
    found = stretches(docs, width, anchor)
    common = found.groupBy("anchor").agg(F.count("*").alias("n"), F.max("places").alias("most")).where("n > 1 or most > 1").select("anchor", "most")
    busy = cut_lineage(found.join(common, "anchor"))
    bodies = cut_lineage(busy.groupBy("anchor", "body", "size").agg(F.count("*").alias("copies"), F.max("places").alias("places"), F.max("most").alias("most"), F.min(F.struct("doc_id", "start")).alias("at")))
    copied = busy.join(bodies.where("copies > 1").select("anchor", "body", "size"), ["anchor", "body", "size"], "left_semi")
    whole = copied.select("doc_id", "start", (F.col("start") + F.col("size") - 1 + width).alias("end"))
    kinds = bodies.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("places").alias("total"))
    mixed_kinds = bodies.join(kinds, "anchor").where("kinds > 1 or most > 1").withColumn("crowd", (F.col("total") > MOST_IN_TASK) | (F.col("most") > MOST_IN_STRETCH))
    chosen = mixed_kinds.select("anchor", "size", "crowd", (F.col("copies") > 1).alias("known"), F.col("at.doc_id").alias("doc_id"), F.col("at.start").alias("start"))
    crowded = _with_bytes(chosen.where("crowd"), docs, width)
    few = _with_bytes(chosen.where("not crowd"), docs, width).repartition("anchor").sortWithinPartitions("anchor")
    edges = few.mapInArrow(_compare(width, anchor), "doc_id long, start long, end long")
    return whole.unionByName(edges).unionByName(_counted_windows(crowded, width))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256): every document's bytes without repeated strings.

    ``kept`` is binary, since a cut may fall inside a character. A null text is empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text_, spans in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                data = (text_ or "").encode()
                merged: list[list[int]] = []
                if spans.is_valid:
                    start, end = spans.values.field(0).to_numpy(), spans.values.field(1).to_numpy()
                    for i in np.argsort(start, kind="stable"):
                        if merged and start[i] <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], int(end[i]))
                        else:
                            merged.append([int(start[i]), int(end[i])])
                edges = [0, *(x for span in merged for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((len(data), len(data) - len(kept), len(merged), kept, hashlib.sha256(kept).hexdigest()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            columns = [pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    docs = id_and_text(docs, doc_id, text)
    spans = repeated_spans(docs, width, anchor).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)
