"""A prefix trie of conversations, built as a burst trie.

Conversations that begin with the same turns share the nodes of those turns,
so a node tells how many conversations a cached prefix serves and how many
words it saves.

Every turn becomes a digest, and every conversation the sequence of its turns'
digests. Sequences lie in containers below trie heads; the first head is the
root, with one container for each first turn. A container that holds too many
turns bursts: the turns that all its sequences share become one head, and its
sequences are dealt by their next turn to new containers. No container is then
larger than a task can hold, however many conversations begin alike. Each
remaining container is sorted and swept into nodes, and the heads add up what
lies below them.

Copies of one conversation are merged before all this. A conversation itself
has to fit in memory, with some 40 bytes for each of its turns.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmarts.sources.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
TURN_BYTES = 16
IDS_PER_ROW_BITS = 10  # conversations of one sequence are listed in rows of up to 1024 ids
CONTAINER_TURNS = 2_000
MAX_BURSTS = 100_000  # containers that can burst at once: the limit of a container grows with the input to keep this bound
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): each conversation as its turns' digests in order, with each turn's number of words."""
    role, text = F.coalesce(turns["role"], F.lit("")), F.coalesce(turns["text"], F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(turns["turn"].alias("turn"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conversations["conv_id"].cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.words").alias("words"))


def _prefix(path: str | Column, depth: Column) -> Column:
    """Name of the trie node that the first ``depth`` turns lead to."""
    return F.md5(F.substring(path, F.lit(1), depth * TURN_BYTES))


def _shared_turns(a: Column, b: Column) -> Column:
    """Number of leading turns that two sequences share."""
    count = (F.least(F.length(a), F.length(b)) / TURN_BYTES).cast("int")

    def differs(k: Column) -> Column:
        return F.substring(a, k * TURN_BYTES + 1, F.lit(TURN_BYTES)) != F.substring(b, k * TURN_BYTES + 1, F.lit(TURN_BYTES))

    first = F.array_position(F.transform(F.sequence(F.lit(0), count - 1), differs), True).cast("int")
    return F.when(count == 0, 0).when(first == 0, count).otherwise(first - 1)


def burst(rows: DataFrame, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Split containers of more than ``limit`` turns, unless of one sequence, until none is left; return all rows and the new heads."""
    settled, heads = [], []
    while True:
        inner = rows.where(F.length("path") > F.col("depth") * TURN_BYTES)
        sizes = inner.groupBy("box").agg(F.sum(F.length("path") / TURN_BYTES - F.col("depth")).alias("turns")).where(F.col("turns") > limit).select("box")
        large = cut_lineage(
            rows.join(F.broadcast(sizes), "box")
            .groupBy("box")
            .agg(
                F.min("path").alias("low"), F.max("path").alias("high"), F.sum("n").alias("n"), F.min("least").alias("least"),
                F.first("words").alias("words"), F.first("depth").alias("above_depth"), F.first("above").alias("above"), F.first("heads").alias("heads"),
            )
            .where("low != high")
            .withColumn("depth", _shared_turns(F.col("low"), F.col("high")))
            .select(
                "box", "depth", "above_depth", "above", "n", "least", "heads", _prefix("low", F.col("depth")).alias("head"),
                F.slice("words", F.col("above_depth") + 1, F.col("depth") - F.col("above_depth")).alias("words"),
            )
        )
        if large.isEmpty():
            return reduce(DataFrame.unionByName, settled, rows), reduce(DataFrame.unionByName, heads) if heads else None
        heads.append(large)
        settled.append(rows.join(F.broadcast(large.select("box")), "box", "left_anti"))
        new = large.select("box", F.col("depth").alias("to"), F.col("least").alias("by"), F.col("head"))
        rows = cut_lineage(
            rows.join(F.broadcast(new), "box").select(
                _prefix("path", F.col("to") + 1).alias("box"), F.col("to").alias("depth"), F.col("by").alias("above"),
                F.array_append("heads", F.col("head")).alias("heads"), "path", "part", "words", "n", "least", "ends",
            )
        )


def _common(a: bytes, b: bytes) -> int:
    return len(os.path.commonprefix([a, b])) // TURN_BYTES


def sweep_container(depth: int, rows: Iterator[dict]) -> list[list]:
    """Nodes of one sorted container: [depth, least, convs, children, leaves, saved, ends, parent, words].

    The first node is the container's head, as far as this container adds to it.
    """
    nodes = [[depth, None, 0, 0, 0, 0, None, 0, 0]]
    way, before = [0], b""
    for row in rows:
        path = row["path"]
        if path != before:
            del way[max(_common(before, path) - depth, 0) + 1 :]
            for k in range(depth + len(way) - 1, len(path) // TURN_BYTES):
                nodes.append([k + 1, None, 0, 0, 0, 0, None, way[-1], row["words"][k]])
                way.append(len(nodes) - 1)
            before = path
        for k in way:
            node = nodes[k]
            node[2] += row["n"]
            node[1] = row["least"] if node[1] is None else min(node[1], row["least"])
        end = nodes[way[-1]]
        if end[6] is None:
            end[6] = hashlib.sha256(row["ends"].encode())
        else:
            end[6].update(f",{row['ends']}".encode())
    for node in reversed(nodes[1:]):
        node[4] = node[4] or 1
        node[5] += (node[2] - 1) * node[8]
        parent = nodes[node[7]]
        parent[3] += 1
        parent[4] += node[4]
        parent[5] += node[5]
    return nodes


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "heads"]
    schema = pa.schema([(n, pa.int64()) for n in names[:7]] + [("ends_sha256", pa.string()), ("heads", pa.list_(pa.string()))])
    out: list[tuple] = []
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda row: row["box"]):
        first = next(group)
        nodes = sweep_container(first["depth"], (r for part in ([first], group) for r in part))
        for k, (depth, least, convs, children, leaves, saved, ends, parent, _) in enumerate(nodes):
            above = nodes[parent][1] if parent else first["above"]
            out.append((least, depth, above, convs, children, leaves, saved, ends and ends.hexdigest(), None if k else first["heads"]))
        if len(out) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)


def _head_nodes(heads: DataFrame, below: DataFrame) -> DataFrame:
    """Nodes of the heads: each stands for the turns from its upper head's last one to its own last one."""
    own = (F.col("n") - 1) * F.aggregate("words", F.lit(0).cast("long"), lambda a, w: a + w)
    parts = below.select("heads", "n_children", "n_leaves", "saved_tokens", "ends_sha256").unionByName(
        heads.where(F.size("heads") > 0).select(
            "heads", F.lit(1).cast("long").alias("n_children"), F.lit(0).cast("long").alias("n_leaves"), own.alias("saved_tokens"), F.lit(None).cast("string").alias("ends_sha256")
        )
    )
    direct = F.col("place") == F.size("heads") - 1
    totals = (
        parts.select("*", F.posexplode("heads").alias("place", "head"))
        .groupBy("head")
        .agg(
            F.sum(F.when(direct, F.col("n_children"))).alias("children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).alias("leaves"),
            F.sum("saved_tokens").alias("saved"),
            F.max(F.when(direct, F.col("ends_sha256"))).alias("ends"),
        )
    )
    at, last = F.col("at"), F.col("at") == F.col("depth")
    deeper = F.aggregate(F.slice("words", at - F.col("above_depth"), F.size("words")), F.lit(0).cast("long"), lambda a, w: a + w)
    return heads.join(totals, "head").withColumn("at", F.explode(F.sequence(F.col("above_depth") + 1, F.col("depth")))).select(
        F.col("least").alias("conv_id"),
        at.cast("long").alias("depth"),
        F.when(at == F.col("above_depth") + 1, F.col("above")).otherwise(F.col("least")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.when(last, F.col("children")).otherwise(1).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("saved") + (F.col("n") - 1) * deeper).alias("saved_tokens"),
        F.when(last, F.coalesce("ends", F.lit(NO_ENDS))).otherwise(F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per trie node of ``turns`` (conv_id, turn, role, text).

    A node is a distinct sequence of leading turns (role and text), from the
    root without any; its members are the conversations that begin with it.
    ``conv_id`` is the least member, ``parent_conv_id`` its parent's (null for
    the root). ``n_convs`` counts members, ``n_children`` child nodes,
    ``n_leaves`` childless nodes in the subtree. ``saved_tokens`` adds up, over
    the subtree, the words of each node's last turn for all members but one.
    ``ends_sha256`` is the digest of the ids, ascending and comma-joined, of
    the conversations that end there.

    ``conversations`` (conv_id) may name conversations without any turn. Turns
    are ordered by number, nulls first, and equal numbers in a fixed order; a
    null role or text counts as empty. Rows without conv_id belong to no
    conversation. Without conversations there are no nodes. Other columns are
    ignored.
    """
    part = F.shiftright("conv_id", IDS_PER_ROW_BITS)
    sequences = cut_lineage(
        turn_sequences(turns, conversations)
        .groupBy("path", part.alias("part"))
        .agg(
            F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("least"),
            F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ends"),
        )
    )
    total = sequences.agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.sum(F.length("path") / TURN_BYTES).alias("turns")).first()
    spark = turns.sparkSession
    if total["n"] is None:
        return spark.createDataFrame([], NODE)
    root = hashlib.md5(b"").hexdigest()
    rows = sequences.select(
        _prefix("path", F.lit(1)).alias("box"), F.lit(0).alias("depth"), F.lit(total["least"]).alias("above"), F.array(F.lit(root)).alias("heads"),
        "path", "part", "words", "n", "least", "ends",
    )
    rows, heads = burst(rows, max(container_turns, int(total["turns"]) // MAX_BURSTS))
    top = spark.createDataFrame(
        [(root, 0, -1, None, total["n"], total["least"], [], [0])],
        "head string, depth int, above_depth int, above long, n long, least long, heads array<string>, words array<int>",
    )
    heads = top if heads is None else top.unionByName(heads.drop("box"))
    swept = cut_lineage(
        rows.repartition("box")
        .sortWithinPartitions("box", "path", "part")
        .mapInArrow(_sweep, f"{NODE}, heads array<string>")
    )
    nodes = swept.where(F.col("heads").isNull()).drop("heads").fillna(NO_ENDS, ["ends_sha256"])
    return nodes.unionByName(_head_nodes(heads, swept.where(F.col("heads").isNotNull())))
