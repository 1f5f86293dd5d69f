"""Language identification by unigrams over word pieces.

Each language has a probability for every piece of a fixed public vocabulary
(a SentencePiece model's). The probability of a word is the sum over all ways
to cut it into pieces, computed by a forward pass over its characters; a
text's probability is the product over its words. Nothing depends on how a
tokenizer would cut the word.

Piece probabilities are counted from labelled texts, at most ``SAMPLE_DOCS``
of them; prediction covers every text whole. Words are made lower case and cut
at everything but letters, so digits and markup say nothing about language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmarts.llm.expressions import id_and_text

SAMPLE_DOCS = 40_000
UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
BLOCK_CHARS = 1 << 21
#: Characters of words that are looked up together.
PART_CHARS = 1 << 17
#: Forward values are brought back to 1 every so many characters, so that words of any length stay in range.
RESCALED_EVERY = 8
#: Probability of a character that no piece of a language covers.
UNKNOWN = 1e-7
_SLOTS = 1 << 21
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PieceModel:
    """Languages, the vocabulary's pieces as hashes in an open table, and log-free probabilities per piece."""

    languages: list[str]
    longest: int
    slots: np.ndarray
    hashes: np.ndarray
    probabilities: np.ndarray


def vocabulary(model_file: str) -> list[str]:
    """Pieces made of letters, with a leading space where a piece starts a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).replace("▁", " ").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.strip().isalpha() and " " not in p[1:])


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a leading space added: one row per word."""
    return np.array([" " + w for w in words]).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def _extended(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of a string one character longer."""
    h = (hashes + codes + np.uint64(1)) * _MULTIPLIER
    return h ^ (h >> np.uint64(29))


def _hash_pieces(pieces: list[str]) -> np.ndarray:
    out = np.zeros(len(pieces), np.uint64)
    for n, piece in enumerate(pieces):
        h = np.zeros(1, np.uint64)
        for c in piece:
            h = _extended(h, np.array([ord(c)], np.uint64))
        out[n] = h[0]
    return out


def build_model(pieces: list[str], counts: dict[str, np.ndarray]) -> PieceModel:
    """Smoothed probabilities of the pieces, from each language's counts."""
    languages = sorted(counts)
    table = np.stack([counts[x].astype(float) + 0.05 for x in languages], axis=1)
    hashes = _hash_pieces(pieces)
    slots = np.full(_SLOTS, -1, np.int32)
    for n, h in enumerate(hashes):
        at = int(h) % _SLOTS
        while slots[at] >= 0:
            at = (at + 1) % _SLOTS
        slots[at] = n
    return PieceModel(languages, max(map(len, pieces), default=0), slots, np.append(hashes, 0), table / table.sum(axis=0))


def _lookup(model: PieceModel, hashes: np.ndarray) -> np.ndarray:
    """Number of each hash's piece, or -1."""
    at = (hashes % np.uint64(_SLOTS)).astype(np.int64)
    piece = model.slots[at]
    wrong = np.flatnonzero((piece >= 0) & (model.hashes[piece] != hashes))
    while len(wrong):
        at[wrong] = (at[wrong] + 1) % _SLOTS
        piece[wrong] = model.slots[at[wrong]]
        wrong = wrong[(piece[wrong] >= 0) & (model.hashes[piece[wrong]] != hashes[wrong])]
    return piece


def _by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Numbers of words of equal length, in parts of bounded size; a very long word is a part of its own."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, PART_CHARS // (int(length) + 1))
        for first in range(0, len(rows), step):
            yield rows[first : first + step]


def _pieces_in(model: PieceModel, codes: np.ndarray) -> list[np.ndarray]:
    """For each piece length from 1: the number of the piece that starts at each character, or -1."""
    hashes = np.zeros(codes.shape, np.uint64)
    found = []
    for length in range(1, min(model.longest, codes.shape[1]) + 1):
        hashes = _extended(hashes[:, : codes.shape[1] - length + 1], codes[:, length - 1 :])
        found.append(_lookup(model, hashes.ravel()).reshape(hashes.shape))
    return found


def word_likelihoods(model: PieceModel, words: list[str]) -> np.ndarray:
    """Log probability of each word in each language, summed over all segmentations."""
    out = np.zeros((len(words), len(model.languages)))
    for rows in _by_length(words):
        codes = _codes([words[i] for i in rows])
        size = codes.shape[1]
        ending: list[list[tuple[int, np.ndarray]]] = [[] for _ in range(size + 1)]
        for length, pieces in enumerate(_pieces_in(model, codes), start=1):
            for start in np.flatnonzero((pieces >= 0).any(axis=0)):
                ending[start + length].append((start, pieces[:, start]))
        forward = np.zeros((size + 1, len(rows), len(model.languages)))
        forward[0] = 1.0
        for end in range(1, size + 1):
            forward[end] = forward[end - 1] * UNKNOWN
            for start, pieces in ending[end]:
                found = np.flatnonzero(pieces >= 0)
                forward[end, found] += forward[start, found] * model.probabilities[pieces[found]]
            if end % RESCALED_EVERY == 0:
                scale = forward[end].copy()
                out[rows] += np.log(scale)
                forward[max(0, end - model.longest) : end + 1] /= scale
        out[rows] += np.log(forward[size])
    return out


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case. Numbers such as a half or a raised two are no letters."""
    words = LETTERS.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    return [part for w in words for part in "".join(c if c.isalpha() else " " for c in w).split()]


def learn_pieces(docs: DataFrame, pieces: list[str], lang: str = "lang", text: str = "text", sample: int = SAMPLE_DOCS) -> PieceModel:
    """Count the pieces of labelled texts: every occurrence inside a word, longer pieces weighing more.

    Rows without a text or label are passed over; at most about ``sample``
    rows are used, chosen by the hash of their text.
    """
    rows = docs.select(docs[lang].alias("lang"), docs[text].alias("text")).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    total = rows.count()
    if total > sample:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(int((1 << 20) * sample / total)))
    empty = build_model(pieces, {"": np.zeros(len(pieces))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for lang_, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words.setdefault(lang_, Counter()).update(words_of(t))
        for lang_, counter in words.items():
            totals = np.zeros(len(pieces))
            distinct = list(counter)
            for rows in _by_length(distinct):
                often = np.array([counter[distinct[i]] for i in rows], float)
                for length, piece in enumerate(_pieces_in(empty, _codes([distinct[i] for i in rows])), start=1):
                    row, start = np.nonzero(piece >= 0)
                    totals += np.bincount(piece[row, start], often[row] * length, minlength=len(pieces))
            used = np.flatnonzero(totals)
            columns = [pa.array([lang_] * len(used), pa.string()), pa.array(used), pa.array(totals[used])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "piece", "weight"])

    counts: dict[str, np.ndarray] = {}
    counted = rows.mapInArrow(count, "lang string, piece long, weight double").groupBy("lang", "piece").agg(F.sum("weight").alias("weight"))
    for r in counted.orderBy("lang", "piece").collect():  # at most one row per language and piece of the vocabulary
        counts.setdefault(r["lang"], np.zeros(len(pieces)))[r["piece"]] = r["weight"]
    return build_model(pieces, counts or {UNDETERMINED: np.zeros(len(pieces))})


def identify_languages(docs: DataFrame, model: PieceModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score): the likeliest language and its probability.

    A null text, or one without a letter, is ``und`` with score 0.
    """

    def predict(texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        words = [words_of(t) if t else [] for t in texts]
        sizes = np.array([len(w) for w in words])
        number: dict[str, int] = {}
        index = np.fromiter((number.setdefault(w, len(number)) for ws in words for w in ws), np.int64, int(sizes.sum()))
        sums = np.zeros((len(texts), len(model.languages)))
        if len(number):
            likelihood = word_likelihoods(model, list(number))
            owner = np.repeat(np.arange(len(texts)), sizes)
            for k in range(len(model.languages)):
                sums[:, k] = np.bincount(owner, likelihood[index, k], minlength=len(texts))
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        best = odds.argmax(axis=1)
        names = [model.languages[b] if n else UNDETERMINED for b, n in zip(best, sizes, strict=True)]
        return names, np.where(sizes > 0, odds[np.arange(len(texts)), best], 0.0)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first = batch.column(1).to_pylist(), 0
            while first < len(texts):
                end, chars = first, 0
                while end < len(texts) and (end == first or chars < BLOCK_CHARS):
                    chars += len(texts[end] or "")
                    end += 1
                names, scores = predict(texts[first:end])
                columns = [batch.column(0)[first:end], pa.array(names, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])
                first = end

    return id_and_text(docs, doc_id, text).mapInArrow(stream, "doc_id long, lang_pred string, score double")
