"""Benchmark decontamination (native).

Finds documents that contain benchmark items, whole or slightly changed.

1. Word shingles that a document shares with an item place windows of the
   item's length over the document; two texts that are similar share at least
   one shingle, so no window that matters is missed.
2. Each window gets a 64-bit SimHash fingerprint. Fingerprints are cut into
   ``RADIUS + 1`` blocks; two fingerprints that differ in at most ``RADIUS``
   bits agree in a block, so an equality join on the blocks finds every pair
   within the radius.
3. Pairs within the radius are compared exactly, by the Jaccard similarity of
   their shingles, plain and weighted; the greater one counts. A shingle that
   several different items share weighs less, so an item is also found by its
   distinctive part where text that it shares with others was changed. Pairs of
   at least ``similarity`` count.

Items of fewer words than a shingle are one shingle as a whole. Null and empty
texts contain nothing; a null or empty item is never found. Benchmark tables
are joined in broadcast blocks of a fixed number of shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmarts.llm.expressions import let

WIDTH = 5
SIMILARITY = 0.75
RADIUS = 21
BROADCAST_SHINGLES = 500_000
SIEVE_BITS = 1 << 18
GAP = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), GAP), "")


def shingles(words: Column, width: int) -> Column:
    """Hashes of all stretches of ``width`` words, in text order."""

    def hashed(w: Column) -> Column:
        starts = F.when(F.size(w) >= width, F.sequence(F.lit(0), F.size(w) - width)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))

    return let(words, hashed)


def fingerprint(hashes: Column) -> Column:
    """SimHash: bit b is set if it is set in at least half of the hashes."""
    masks = [1 << b for b in range(63)] + [-(1 << 63)]

    def has(mask: int):
        return lambda x: x.bitwiseAND(F.lit(mask)) != 0

    def bits(h: Column) -> Column:
        return sum((F.when(F.size(F.filter(h, has(m))) * 2 >= F.size(h), F.lit(m)).otherwise(F.lit(0)) for m in masks), F.lit(0).cast("long"))

    return let(hashes, bits)


def blocks(bits: Column, radius: int = RADIUS) -> Column:
    """The fingerprint cut into ``radius + 1`` numbered blocks of nearly equal width."""
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    parts = [F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:], strict=False)]
    return F.array(*[F.struct(F.lit(k).alias("block"), part.alias("value")) for k, part in enumerate(parts)])


def _hashes(words: Column, width: Column, most: int) -> Column:
    """Shingles of ``width`` words, where ``width`` is a column of 1 to ``most``."""
    chosen = shingles(words, most)
    for k in range(1, most):
        chosen = F.when(width == k, shingles(words, k)).otherwise(chosen)
    return chosen


def benchmark_items(benchmark: DataFrame, item_id: str, text: str, width: int) -> DataFrame:
    """(item_id, size, width, hashes) of every item that has words, with the hashes in text order."""
    items = benchmark.select(benchmark[item_id].alias("item_id"), words_of(benchmark[text]).alias("words")).where(F.size("words") > 0)
    items = items.withColumns({"size": F.size("words"), "width": F.least(F.size("words"), F.lit(width))})
    return items.select("item_id", "size", "width", _hashes(F.col("words"), F.col("width"), width).alias("hashes")).distinct()


def _weighted(items: DataFrame) -> DataFrame:
    """(item_id, size, width, weights, item_bits): each distinct shingle weighs 1 over the number of different texts that have it."""
    single = items.select("item_id", "size", "width", F.xxhash64("hashes").alias("words"), F.explode(F.array_distinct("hashes")).alias("hash"))
    weight = single.select("hash", "words").distinct().groupBy("hash").agg((1.0 / F.count("*")).alias("weight"))
    listed = F.sort_array(F.collect_list(F.struct("hash", "weight")))
    joined = single.join(weight, "hash").groupBy("item_id", "size", "width", "words").agg(listed.alias("weights")).drop("words")
    return joined.withColumn("item_bits", fingerprint(F.col("weights.hash")))


def _sieve(items: DataFrame) -> Column:
    """A bit mask of ``SIEVE_BITS`` bits with a bit set for each shingle of the items."""
    slot = F.col("hash").bitwiseAND(F.lit(SIEVE_BITS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    single = items.select(F.explode("hashes").alias("hash"))
    rows = single.groupBy(F.shiftright(slot, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).collect()
    words = [0] * (SIEVE_BITS // 64)
    for row in rows:
        words[row["at"]] = row["bits"]
    return F.lit(words).cast("array<long>")


def _in_sieve(sieve: Column, h: Column) -> Column:
    slot = h.bitwiseAND(F.lit(SIEVE_BITS - 1))
    word = F.get(sieve, F.shiftright(slot, 6).cast("int"))
    return F.call_function("getbit", word, slot.bitwiseAND(F.lit(63)).cast("int")) == 1


def _placed_windows(texts: DataFrame, items: DataFrame, widths: list[int]) -> DataFrame:
    """(doc_id, windows): per document the item-sized windows around shingles that an item shares."""
    found, sieve = None, _sieve(items)
    for width in widths:
        places = items.where(F.col("width") == width).select("size", F.posexplode("hashes").alias("offset", "hash")).distinct()
        seen = F.transform(shingles(words_of(F.col("text")), width), lambda h, i: F.struct(i.alias("at"), h.alias("hash")))
        passed = F.filter(seen, lambda x: _in_sieve(sieve, x["hash"]))
        hits = texts.select("doc_id", F.explode(passed).alias("x")).select("doc_id", "x.at", "x.hash").join(F.broadcast(places), "hash")
        start = F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start")
        starts = hits.select("doc_id", F.struct(start, "size", F.lit(width).alias("width")).alias("window"))
        found = starts if found is None else found.unionByName(starts)
    return found.groupBy("doc_id").agg(F.collect_set("window").alias("windows"))


def _matches(texts: DataFrame, items: DataFrame, known: DataFrame, widths: list[int], similarity: float) -> DataFrame:
    most = max(widths)
    placed = _placed_windows(texts, items, widths).join(texts, "doc_id").withColumn("words", words_of(F.col("text")))
    w = F.col("w")
    windows = placed.select("doc_id", "words", F.explode("windows").alias("w")).select(
        "doc_id", w["start"].alias("start"), w["size"].alias("size"), w["width"].alias("width"),
        F.array_distinct(_hashes(F.slice("words", w["start"] + 1, w["size"]), w["width"], most)).alias("seen"),
    ).where(F.size("seen") > 0)
    marked = windows.withColumn("bits", fingerprint(F.col("seen")))
    left = marked.withColumn("b", F.explode(blocks(F.col("bits"))))
    right = known.withColumn("b", F.explode(blocks(F.col("item_bits"))))
    near = left.join(F.broadcast(right), ["size", "width", "b"]).where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
    pairs = near.dropDuplicates(["doc_id", "item_id", "start"])

    def total(weights: Column) -> Column:
        return F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x["weight"])

    shared = F.filter("weights", lambda x: F.array_contains(F.col("seen"), x["hash"]))
    alone = F.size("seen") - F.size(shared)
    plain = F.size(shared) / (F.size("weights") + alone)
    # A shingle outside the item weighs as much as the item's shingles do on average.
    weighted = total(shared) / (total(F.col("weights")) * (1 + alone / F.size("weights")))
    scored = pairs.withColumn("similarity", F.greatest(plain, weighted))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("at")))
    return (
        scored.where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.at")).alias("start_word"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = WIDTH,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """(doc_id, item_id, similarity, start_word): each item that a document contains, at its best place.

    Documents are told apart by ``doc_id``; repeated rows count once.
    """
    items = benchmark_items(benchmark, item_id, item_text, width)
    sizes = {r["width"]: r["n"] for r in items.groupBy("width").agg(F.sum(F.size("hashes")).alias("n")).collect()}  # a row per width
    widths = sorted(sizes) or [width]
    texts = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    parts = max(1, -(-sum(sizes.values()) // BROADCAST_SHINGLES))
    known = _weighted(items)

    def matches(part: int) -> DataFrame:
        own = F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part
        return _matches(texts, items.where(own), known.where(own), widths, similarity)

    found = matches(0)
    for part in range(1, parts):
        found = found.unionByName(matches(part))
    return found
