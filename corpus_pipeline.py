"""Prepare a corpus for language-model training, stage by stage.

Each stage is a function of (spark, docs, folder). It works on all documents
its predecessor kept and returns them with the same columns; the last one
returns token sequences. Documents without an id pass all filters that compare
documents. ``run`` writes every stage's result as Parquet under
the session's checkpoint folder and reads it back, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmarts.llm import decontamination, lines, packing, quality, similarity
from revmarts.sources.storage import ensure_checkpoint_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return docs.where(quality.quality_of(docs["text"])["kept"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many documents repeat; each stays in one of them.

    Documents that share their id can't be told apart and keep all lines.
    """
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    cut = lines.without_lines(docs, lines.keep_bitmaps(docs).join(repeated, "doc_id", "left_anti"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    others = similarity.similar_documents(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    An item of fewer words than a shingle, such as a lone "yes", is no sign of
    a leak inside a text: it counts only if it is the whole document.
    """
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    width = decontamination.WIDTH

    def few_words() -> Column:
        """The words of a text of fewer than ``width``, in lower case; NULL for others."""
        words = F.split(F.lower(F.regexp_replace("text", "^[ \\t-\\r]+|[ \\t-\\r]+$", "")), "[ \\t-\\r]+", width)
        return F.when((F.size(words) < width) & (words[0] != ""), words)

    marked = items.select("item_id", "text", few_words().alias("words"))
    leaks = decontamination.find_contamination(docs, marked.where("words is null").drop("words")).select("doc_id")
    short = docs.select("doc_id", few_words().alias("words")).join(marked.select("words"), "words", "left_semi").select("doc_id")
    return docs.join(leaks.unionByName(short), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and cut into sequences: one row per piece, with its ids."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    base = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
