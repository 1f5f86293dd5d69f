"""Documents whose word-shingle sets are similar (Jaccard), joined without comparing all pairs.

Two sets that are similar enough share at least one of their first elements,
whatever order the elements are put in. Filters under two orders of all
shingles are intersected before any pair is compared:

1. Order by hash, with very frequent shingles last. Each set keeps the first
   part of its shingles, long enough that similar sets share several there.
2. Order by rarity among what is left. Most shingles are now known to occur in
   one set only; a set whose rare shingles are too many can't have a partner
   and leaves. The others must share one of their rarest.

Equal sets are merged first and count as one. Sets that share a rare shingle
are compared with the least id among them, which settles large groups of near
copies in one comparison each. The comparison also tells how a set differs from
that least one, its head. How much two sets of different groups share follows
from these differences alone, so they are compared in blocks, without their
texts, and only links that connect further groups are returned. All comparisons
are exact, by the hashes of all shingles.

A shingle is ``WIDTH`` words, without regard to A-Z case; a shorter text is one
shingle; a text without words is similar to nothing. Ids must be distinct.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmarts.llm.expressions import id_and_text
from revmarts.llm.text_arrays import mixed, shingle_sets, text_blocks
from revmarts.operators.graph import connected_components
from revmarts.sources.storage import cut_lineage, ensure_checkpoint_dir

WIDTH = 5
#: Similarity as a fraction: 3/4 of the union must be shared.
SHARED, OF = 3, 4
#: A shingle in more than this share of all sets comes last in the first order.
FREQUENT = 0.005
#: Similar sets share at least this part of their size within the first prefix.
MARGIN = 0.1
#: The sets around one head are cut into parts with about this many differences to the head.
PART_DIFFERENCES = 1 << 21
#: Sets, and differences told apart, in one product of matrices.
MATRIX_ROWS, MATRIX_COLUMNS = 512, 2048


def _least_common(n):
    """Of a set of ``n``, how many elements any similar set shares at least."""
    return -(-n * SHARED // OF)


def _prefix_size(n):
    """Elements that the first order keeps: similar sets share ``margin(n)`` of them or more."""
    return np.minimum(n, n - _least_common(n) + np.maximum(1, (n * MARGIN).astype(np.int64)))


def _rare_size(n):
    """Elements that the second order keeps, counted from the rarest of the first prefix."""
    smallest_partner = np.maximum(1, (_least_common(n) * MARGIN).astype(np.int64))
    return _prefix_size(n) - smallest_partner + 1


def _set_sizes(text: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(text, minlength=texts)


def set_signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n, k1, k2): the size of each document's set and a 128-bit hash of it."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch, "text"):
                text, value = shingle_sets(data, offsets, WIDTH)
                sums = []
                for salt in (1, 2):
                    total = np.zeros(end - first, np.uint64)
                    np.add.at(total, text, mixed(value ^ np.uint64(salt)))
                    sums.append(pa.array(total.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(_set_sizes(text, end - first)), *sums], ["doc_id", "n", "k1", "k2"])

    return docs.mapInArrow(sign, "doc_id long, n long, k1 long, k2 long")


def frequent_shingles(docs: DataFrame, total: int) -> np.ndarray:
    """Hashes of shingles in at least about ``FREQUENT`` of all sets, sorted.

    A shingle that frequent is as frequent in some block of texts; only those
    are counted. Their number is bounded by the mean set size over ``FREQUENT``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch, "text", 4 << 20):
                value, often = np.unique(shingle_sets(data, offsets, WIDTH)[1], return_counts=True)
                kept = often >= max(3, FREQUENT * (end - first))
                yield pa.RecordBatch.from_arrays([pa.array(value[kept].view(np.int64)), pa.array(often[kept])], ["token", "sets"])

    counts = docs.select("text").mapInArrow(count, "token long, sets long").groupBy("token").agg(F.sum("sets").alias("sets"))
    rows = counts.where(F.col("sets") >= F.lit(FREQUENT * total / 2)).select("token").toPandas()
    return np.sort(rows["token"].to_numpy(np.int64).view(np.uint64))


def first_prefixes(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(token, doc_id): each set's first shingles by hash, frequent ones last. Of a block's equal sets only the least id appears."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, low = np.uint64(1 << 63), np.uint64((1 << 63) - 1)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_blocks(batch, "text"):
                text, value = shingle_sets(data, offsets, WIDTH)
                if not len(text):
                    continue
                late = np.zeros(len(value), bool)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, value), len(frequent) - 1)
                    late = frequent[at] == value
                key = np.where(late, value | top, value & low)
                order = np.lexsort((key, text))
                text, key = text[order], key[order]
                sizes = _set_sizes(text, end - first)
                starts = np.cumsum(sizes) - sizes
                sums = np.zeros(end - first, np.uint64)
                np.add.at(sums, text, mixed(key))
                by_id = np.argsort(ids[first:end], kind="stable")
                _, kept = np.unique(np.stack([sums, sizes.astype(np.uint64)])[:, by_id], axis=1, return_index=True)
                single = np.zeros(end - first, bool)
                single[by_id[kept]] = True
                inside = (np.arange(len(text)) - starts[text] < _prefix_size(sizes)[text]) & single[text]
                yield pa.RecordBatch.from_arrays([pa.array(key[inside].view(np.int64)), pa.array(ids[first:end][text[inside]])], ["token", "doc_id"])

    return docs.mapInArrow(cut, "token long, doc_id long")


def _shared(most_held: int = 1 << 16):
    """Stream over rows sorted by token; keep tokens of several rows, with their number or ``most_held`` if that is less."""

    def out(token: np.ndarray, doc: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        kept = rows > 1
        return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (token, doc, np.minimum(rows, most_held))], ["token", "doc_id", "sets"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = doc = np.zeros(0, np.int64)
        passed = None  # a token with so many rows that the first ones are already out
        for batch in batches:
            token = np.concatenate([token, batch.column(0).to_numpy()])
            doc = np.concatenate([doc, batch.column(1).to_numpy()])
            if not len(token):
                continue
            starts = np.append(0, np.flatnonzero(token[1:] != token[:-1]) + 1)
            rows = np.diff(np.append(starts, len(token)))
            if token[0] == passed:
                rows[0] = most_held
            last = len(token) if rows[-1] >= most_held else int(starts[-1])
            passed = token[-1] if last == len(token) else None
            yield out(token[:last], doc[:last], np.repeat(rows, np.diff(np.append(starts, len(token))))[:last])
            token, doc = token[last:], doc[last:]
        if len(token):
            yield out(token, doc, np.full(len(token), len(token)))

    return stream


def _rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, n, shared tokens with their counts) to the tokens that the second order keeps."""
    for batch in batches:
        sizes = batch.column(1).to_numpy()
        room = _rare_size(sizes) - _prefix_size(sizes)
        ids, tokens, counts = [], [], []
        for doc, n, spare, shared in zip(batch.column(0).to_pylist(), sizes, room, batch.column(2), strict=True):
            fields = shared.values
            sets, token = fields.field(0).to_numpy(), fields.field(1).to_numpy()
            kept = np.lexsort((token, sets))[: max(0, len(token) + int(spare))]
            ids += [doc] * len(kept)
            counts += [int(n)] * len(kept)
            tokens.append(token[kept])
        token = np.concatenate(tokens) if tokens else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(ids, pa.int64()), pa.array(counts, pa.int64())], ["token", "doc_id", "n"])


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder; compressed, unlike a checkpoint."""
    path = f"{ensure_checkpoint_dir(rows.sparkSession)}/sets-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b), compared by all shingles: how many they share, whether they are similar, and the hash of each shingle that only one has.

    The last bit of such a hash tells which of the two has it.
    """

    def hashed(column, width: int = WIDTH) -> list[np.ndarray]:
        sets = []
        for first, end, data, offsets in text_blocks(pa.RecordBatch.from_arrays([column], ["text"]), "text"):
            text, value = shingle_sets(data, offsets, width)
            sets += np.split(value, np.searchsorted(text, np.arange(1, end - first)))
        return sets

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                a, b = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                _, once, which = np.unique(b, return_index=True, return_inverse=True)
                left, right = hashed(batch.column(2)), hashed(batch.column(3).take(pa.array(once)))
                alone = [np.setdiff1d(x, right[k], assume_unique=True) for x, k in zip(left, which, strict=True)]
                missing = [np.setdiff1d(right[k], x, assume_unique=True) for x, k in zip(left, which, strict=True)]
                marked = [np.concatenate([x | np.uint64(1), y & ~np.uint64(1)]) for x, y in zip(alone, missing, strict=True)]
                differs = pa.array([x.view(np.int64) for x in marked], pa.list_(pa.int64()))
                common = np.array([len(x) - len(y) for x, y in zip(left, alone, strict=True)], np.int64)
                union = np.array([len(y) + len(right[k]) for y, k in zip(alone, which, strict=True)], np.int64)
                columns = [pa.array(c) for c in (a, b, common, common * OF >= union * SHARED)]
                yield pa.RecordBatch.from_arrays([*columns, differs], ["a", "b", "common", "similar", "differs"])

    first = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, common long, similar boolean, differs array<long>")


def _cell_links(cell: pa.Table) -> pa.Table:
    """Links (a, b) that connect the groups of a cell's sets; none between sets that are connected already.

    Rows are (doc_id, group, part, surplus, head_n, differs). Sets of one part
    are compared with each other, those of two parts with the other part only.
    A product of matrices, where rare differences share columns, tells how many
    two sets have in common at most; what passes is counted exactly.
    """
    cell = cell.sort_by("part")
    ids, group, part, surplus, head_n = (cell[c].to_numpy() for c in ("doc_id", "group", "part", "surplus", "head_n"))
    differs = cell["differs"].combine_chunks()
    _, item, sets = np.unique(differs.flatten().to_numpy(), return_inverse=True, return_counts=True)
    rank = np.empty(len(sets), np.int64)
    rank[np.argsort(-sets, kind="stable")] = np.arange(len(sets))
    several = sets[item] > 1
    owner, item = np.repeat(np.arange(len(ids)), differs.value_lengths().to_numpy())[several], rank[item[several]]
    starts = np.searchsorted(owner, np.arange(len(ids) + 1))
    columns = int(min(max(1, (sets > 1).sum()), MATRIX_COLUMNS))
    label = np.unique(group, return_inverse=True)[1]
    held = np.zeros(len(sets), bool)

    def matrix(first: int, end: int) -> np.ndarray:
        inside = slice(starts[first], starts[end])
        places = (owner[inside] - first) * columns + item[inside] % columns
        return np.bincount(places, minlength=(end - first) * columns).astype(np.float32).reshape(-1, columns)

    links = []
    left_end = int(np.searchsorted(part, part[0], side="right"))
    for first in range(0, left_end, MATRIX_ROWS):
        end = min(first + MATRIX_ROWS, left_end)
        left = matrix(first, end)
        for other in range(first if left_end == len(ids) else left_end, len(ids), MATRIX_ROWS):
            last = min(other + MATRIX_ROWS, len(ids))
            need = head_n[0] - (surplus[first:end, None] + surplus[None, other:last]) / (SHARED + OF)
            possible = left @ matrix(other, last).T >= need * 0.999  # leaves room for rounding
            possible &= label[first:end, None] != label[None, other:last]
            right = slice(starts[other], starts[last])
            for row in np.flatnonzero(possible.any(axis=1)):
                a = first + row
                apart = possible[row] & (label[other:last] != label[a])
                if not apart.any():
                    continue
                own = item[starts[a] : starts[a + 1]]
                held[own] = True
                common = np.bincount(owner[right][held[item[right]]] - other, minlength=last - other)
                held[own] = False
                similar = other + np.flatnonzero(apart & ((SHARED + OF) * (common - head_n[0]) + surplus[a] + surplus[other:last] >= 0))
                joined, once = np.unique(label[similar], return_index=True)
                links += [(ids[a], ids[b]) for b in similar[once]]
                if len(joined):
                    label[np.isin(label, joined)] = label[a]
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _links_between_groups(open_sets: DataFrame, compared: DataFrame) -> DataFrame:
    """Links (a, b) between similar sets of different groups that were compared with the same head.

    ``open_sets`` has (doc_id, n, group, head_id, head_n), ``compared`` the
    sets' comparisons with their heads. What two sets share follows from what
    each shares with the head, and from the differences to the head that both
    have, so no text is read again. The sets around a head are cut into parts
    of bounded size, and each pair of parts is a cell of its own. A cell returns
    fewer links than it has sets.
    """
    to_head = compared.withColumnsRenamed({"a": "doc_id", "b": "head_id"})
    differences = F.col("n") + F.col("head_n") - 2 * F.col("common")
    around = open_sets.join(to_head.select("doc_id", "head_id", "common"), ["doc_id", "head_id"]).groupBy("head_id").agg(
        F.ceil(F.sum(differences) / PART_DIFFERENCES).cast("int").alias("parts"), F.min("group").alias("x"), F.max("group").alias("y")
    )
    sets = open_sets.join(around.where("x < y").select("head_id", "parts"), "head_id").join(to_head, ["doc_id", "head_id"])
    # Similar: (SHARED + OF) * shared >= SHARED * (n_a + n_b).
    surplus = ((SHARED + OF) * F.col("common") - SHARED * F.col("n")).alias("surplus")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part")
    placed = sets.select("head_id", "doc_id", "group", part, surplus, "head_n", "differs", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    cells = placed.groupBy("head_id", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))
    return cells.applyInArrow(_cell_links, "a long, b long")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id): the least id reachable by links between similar documents."""
    docs = id_and_text(docs, doc_id, text)
    signed = cut_lineage(set_signatures(docs))
    equal = signed.where("n > 0").groupBy("n", "k1", "k2").agg(F.min("doc_id").alias("same"))
    members = cut_lineage(signed.join(equal, ["n", "k1", "k2"], "left").select("doc_id", "n", F.coalesce("same", "doc_id").alias("same")))

    prefixes = first_prefixes(docs, frequent_shingles(docs, signed.count())).repartition("token").sortWithinPartitions("token")
    shared = prefixes.mapInArrow(_shared(), "token long, doc_id long, sets long")
    single = members.where("doc_id = same").select("doc_id", "n").distinct()
    per_set = shared.join(single, "doc_id").groupBy("doc_id", "n").agg(F.collect_set(F.struct("sets", "token")).alias("shared"))
    rare = cut_lineage(per_set.select("doc_id", "n", "shared").mapInArrow(_rarest, "token long, doc_id long, n long"))

    heads = rare.groupBy("token").agg(F.min(F.struct("doc_id", "n")).alias("head"), F.max("doc_id").alias("last")).where("head.doc_id < last")
    rare = cut_lineage(rare.join(heads, "token").select("token", "doc_id", "n", "head"))
    texts = _stored(docs.join(rare.select("doc_id").distinct(), "doc_id", "left_semi"))
    near = rare.where(F.col("doc_id") != F.col("head.doc_id"))
    compared = _stored(_verified(near.select(F.col("doc_id").alias("a"), F.col("head.doc_id").alias("b")).distinct(), texts))
    links = compared.where("similar").select("a", "b")

    groups = connected_components(links)
    placed = rare.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id"))
    split = placed.groupBy("token").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y").select("token")
    open_sets = placed.join(split, "token").select("doc_id", "n", "group", F.col("head.doc_id").alias("head_id"), F.col("head.n").alias("head_n")).distinct()
    late = _links_between_groups(open_sets, compared)

    joined = connected_components(links.unionByName(late)).withColumnRenamed("node", "same")
    return members.join(joined, "same", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "same").alias("component_id"))
