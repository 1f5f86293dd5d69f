"""Pairs of texts that differ by one character.

Two texts are one edit apart exactly if one character can be left out of one
or both so that the rest is equal: of both at the same place (a replaced
character), or of the longer one only (an added one). So every text is filed
under itself and under each variant with one character left out, and only
texts filed under the same variant are compared: the work grows with the
length of the texts, not with the number of pairs.

Most variants belong to one text alone. They are found by their hashes first,
so only the few texts that share one are shuffled with their variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmarts.sources.storage import cut_lineage

BROADCAST_FILES = 1_000_000  # so many shared hashes are sent to all tasks, which saves shuffling the variants


def _without(text: Column, place: Column) -> Column:
    """``text`` without its character at ``place``, counted from 1."""
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))


def shared_variants(each: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of distinct texts filed under what another text is filed under, too.

    The first table has (text, place, file, first), one row for each character
    that can be left out; the second has (text, file), for the texts themselves.
    In a run of equal characters it doesn't matter which one is left out, so
    only the first of them is marked.
    """
    text, place = F.col("text"), F.col("place")
    first = (place == 1) | (F.substring(text, place, F.lit(1)) != F.substring(text, place - 1, F.lit(1)))
    places = each.where(F.length(text) > 0).select("text", F.explode(F.sequence(F.lit(1), F.length(text))).alias("place"))
    variants = places.select("text", "place", F.xxhash64(_without(text, place)).alias("file"), first.alias("first"))
    whole = each.select("text", F.xxhash64("text").alias("file"))
    files = variants.where("first").select("file").unionByName(whole.select("file"))
    shared = cut_lineage(files.groupBy("file").agg(F.count("*").alias("texts")).where("texts > 1").select("file"))
    if shared.count() <= BROADCAST_FILES:
        shared = F.broadcast(shared)
    return cut_lineage(variants.join(shared, "file")), whole.join(shared, "file")


def one_character_apart(texts: DataFrame, column: str) -> DataFrame:
    """(a, b): every pair of texts where adding, leaving out or replacing one character turns one into the other.

    ``a`` is the lesser by code point. NULL is in no pair, and repeated texts
    count once. No file grows with the data: texts under the same variant and
    place differ in one character only, so there are at most as many as there
    are characters.
    """
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = texts.select(F.col(column).alias("text")).where(F.col("text").isNotNull()).distinct()
    # The texts are few bytes, but each becomes as many rows as it has characters: they are dealt to all tasks.
    filed, whole = shared_variants(cut_lineage(distinct.repartition(tasks)))
    a, b = filed.alias("a"), filed.alias("b")

    replaced = (
        a.join(b, [F.col("a.file") == F.col("b.file"), F.col("a.place") == F.col("b.place")])
        .where(F.col("a.text") < F.col("b.text"))
        .where(_without(F.col("a.text"), F.col("a.place")) == _without(F.col("b.text"), F.col("b.place")))
        .select(F.col("a.text").alias("a"), F.col("b.text").alias("b"))
    )
    longer, shorter = filed.where("first").alias("l"), whole.alias("s")
    added = (
        longer.join(shorter, F.col("l.file") == F.col("s.file"))
        .where(_without(F.col("l.text"), F.col("l.place")) == F.col("s.text"))
        .select(F.least("l.text", "s.text").alias("a"), F.greatest("l.text", "s.text").alias("b"))
    )
    return replaced.unionByName(added)
