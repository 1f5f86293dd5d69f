"""Ready-made corpus jobs: each applies one operator to the whole ``documents`` table of a folder.

Results carry counts and digests instead of texts, so that they stay small and
can be compared; the operators themselves return texts, spans and ids.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmarts.llm import decontamination, language, licenses, lines, packing, privacy, quality, secrets, similarity, substrings, toxicity, vectors
from revmarts.llm.expressions import with_group_total
from revmarts.sources.storage import cut_lineage

BASE_KINDS = ("email", "ip", "card", "phone")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(doc_id: str | Column = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of their ids: models are not trained on them."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their similarity and place."""
    return decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes lie in 200-byte strings that occur elsewhere, and a digest of the rest."""
    return substrings.remove_repeats(_table(spark, folder, "documents")).drop("kept")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data per document."""
    found = privacy.find_personal_data(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in BASE_KINDS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents")
    q = F.col("q")
    failed = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    counts = [q[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return docs.select("doc_id", quality.quality_of(docs["text"]).alias("q")).select("doc_id", *counts, failed.alias("base_failed"), (q["kept"] & ~failed).alias("kept"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of a document in training sequences of 2048 tokens, with a checksum of its ids."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document, learned from the labels of the documents not held out."""
    docs = _table(spark, folder, "documents")
    pieces = language.vocabulary(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    model = language.learn_pieces(docs.where(~_held_out()), pieces)
    return language.identify_languages(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices found in documents."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by similar word shingles."""
    return similarity.similar_documents(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines go because many documents repeat them, and a digest of the rest."""
    return lines.dedupe_lines(_table(spark, folder, "documents")).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity per document, with a grammar learned from the labels of the documents not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~_held_out()).select("doc_id", "toxic")
    weights = toxicity.learn_lexicon(docs.join(labels, "doc_id"), "toxic")
    scored = toxicity.score_toxicity(docs, weights)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte code per embedding, with its error and the error of all embeddings of the same label."""
    table = _table(spark, folder, "embeddings")
    books, width = vectors.learn_codebooks(table)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = cut_lineage(vectors.encode_vectors(table, books, width, keep=("label",)))
    totals = with_group_total(coded, "label", "error", "label_error")
    return totals.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def text_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets per document."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(kind) for kind in secrets.KINDS[:3]], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
