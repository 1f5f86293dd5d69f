"""Packing tokenized documents into fixed-length training sequences.

All documents are laid end to end and cut every ``length`` tokens, so only
the last sequence can be short. Two passes:

1. Texts are tokenized once. Each task numbers the tokens of its own rows from
   0; ids are stored with those offsets in the shared checkpoint folder.
2. A running sum over the tasks' token totals (one row per task) turns them
   into global offsets. A document that crosses a window boundary gives one
   piece per window.

A null text is an empty one: only the end-of-document id. Repeated rows and rows
without an id are packed like all others.
"""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmarts.llm.text_arrays import text_blocks
from revmarts.sources.storage import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
END_ID = 1
REMEMBERED_WORDS = 1 << 19
TEXT_BYTES = 8 << 20  # texts encoded together: words they share are looked up once
WORDS_AT_ONCE = 50
IDLE_SECONDS = 5
#: A space as byte-level tokenizers write it in their vocabulary.
SPACE = "\u0120"
BLANK = r"[\t-\r\x{85}\p{Z}]"
#: A space between two blanks, or between one and the end: no place to cut a text.
AMID_BLANKS = f"{BLANK} ({BLANK}|$)"


class ChunkedEncoder:
    """Token ids of texts as bytes, from a byte-level BPE tokenizer and a bounded memory of frequent words.

    Such a tokenizer starts a new token at every space that isn't amid other
    blanks, so a text is cut there and each distinct word is encoded once. Texts
    with a space amid blanks, or a blank in front, are encoded whole. When half
    the memory is full, words not met since it was last half full are forgotten.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self._tokenizer.get_vocab()
        self._spaced = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that begin with a space
        self._spaced[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words with a space before each. Several go through the tokenizer as one text, unless their blanks run together."""
        groups = [words[first : first + WORDS_AT_ONCE] for first in range(0, len(words), WORDS_AT_ONCE)]
        joined = [f" {' '.join(group)}" for group in groups]
        out = []
        for group, text, amid in zip(groups, joined, pc.match_substring_regex(pa.array(joined, pa.string()), AMID_BLANKS).to_pylist(), strict=True):
            if amid:
                out += self._encode([f" {w}" for w in group])
                continue
            (ids,) = self._encode([text])
            starts = (np.flatnonzero(self._spaced[np.frombuffer(ids, "<u4")]) * 4).tolist()
            out += [ids[a:b] for a, b in pairwise([*starts, len(ids)])]
        return out

    def _remember(self, words: list[str]) -> None:
        """Have the ids of all these words in ``_known``."""
        if len(self._known) > REMEMBERED_WORDS // 2:
            self._older, self._known = self._known, {}
        known, older = self._known, self._older
        new = [w for w in words if w not in known]
        known.update((w, older[w]) for w in new if w in older)
        new = [w for w in new if w not in older]
        known.update(zip(new, self._encode_words(new), strict=True))

    def __call__(self, texts: list[str]) -> list[bytes]:
        column = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(column, f"^{BLANK}|{AMID_BLANKS}")
        cut = pc.split_pattern(pc.if_else(whole, "", column), " ")
        bounds = cut.offsets.to_numpy()
        words = cut.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._remember(distinct)
        # A text's first word has no space before it: its ids, or those of a whole text, follow the distinct words' ones.
        heads = [text if is_whole else text.split(" ", 1)[0] for text, is_whole in zip(texts, whole.to_pylist(), strict=True)]
        ids = pa.array([*map(self._known.__getitem__, distinct), *self._encode(heads)], pa.large_binary())
        places = words.indices.to_numpy().copy()
        places[bounds[:-1]] = len(distinct) + np.arange(len(texts))
        laid = ids.take(pa.array(places))
        ends = np.frombuffer(laid.buffers()[1], np.int64)[bounds].tolist()
        data = memoryview(laid.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in pairwise(ends)]


_idle: dict[str, tuple[ChunkedEncoder, threading.Timer]] = {}


def _forget(tokenizer_file: str) -> None:
    _idle.pop(tokenizer_file, None)
    pa.default_memory_pool().release_unused()


@contextmanager
def _encoder(tokenizer_file: str) -> Iterator[ChunkedEncoder]:
    """The Python worker's encoder: later tasks find the words of earlier ones.

    Workers outlive a job, so an encoder that no task has used for
    ``IDLE_SECONDS`` gives its memory back to the jobs that follow.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder, timer = _idle.pop(tokenizer_file, None) or (ChunkedEncoder(tokenizer_file), None)
    if timer:
        timer.cancel()
    try:
        yield encoder
    finally:
        timer = threading.Timer(IDLE_SECONDS, _forget, [tokenizer_file])
        timer.daemon = True
        _idle[tokenizer_file] = encoder, timer
        timer.start()


def tokenized(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids, tokens, task, before): little-endian 32-bit ids, and the tokens before them in the task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, before = TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        with _encoder(tokenizer_file) as encoder:
            for batch in batches:
                for first, end_row, *_ in text_blocks(batch, "text", TEXT_BYTES):
                    part = batch.slice(first, end_row - first)
                    ids = [x + end for x in encoder([t or "" for t in part.column(1).to_pylist()])]
                    sizes = np.array([len(x) // 4 for x in ids], np.int64)
                    starts = before + np.cumsum(sizes) - sizes
                    before += int(sizes.sum())
                    columns = [part.column(0), pa.array(ids, pa.binary()), pa.array(sizes), pa.array([task] * len(ids), pa.int64()), pa.array(starts)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "tokens", "task", "before"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary, tokens long, task long, before long")


def pack(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset and the piece's ids as bytes."""
    spark = docs.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokenized(docs, tokenizer_file, doc_id, text, end_id).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    totals = stored.groupBy("task").agg(F.sum("tokens").alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))  # one row per task of the first pass
    placed = stored.join(F.broadcast(bases), "task").withColumn("at", F.col("base") + F.col("before"))
    first, last = F.expr(f"at div {length}"), F.expr(f"(at + tokens - 1) div {length}")
    at = F.col("at")

    def piece(sequence: Column) -> Column:
        start = F.greatest(sequence * length - at, F.lit(0))
        size = F.least((sequence + 1) * length - at, F.col("tokens")) - start
        ids = F.substring("ids", start.cast("int") * 4 + 1, size.cast("int") * 4)
        parts = {"start": start, "length": size, "doc_tokens": F.col("tokens"), "sequence_id": sequence, "offset": at + start - sequence * length, "ids": ids}
        return F.struct(*[value.alias(name) for name, value in parts.items()])

    # Cut before the rows are multiplied: a long document's ids are copied once, not once per piece.
    return placed.select("doc_id", F.inline(F.transform(F.sequence(first, last), piece)))
