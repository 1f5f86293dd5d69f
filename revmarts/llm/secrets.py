"""Secrets in texts: assigned values, access keys, hexadecimal keys and strings too random to be language.

Three kinds are found by pattern (``assign``, ``access`` and ``hex``) and always
count. A fourth, ``random``, is decided by tests. Its candidates are strings of
20 or more letters, digits and ``+ / _ = -`` with a letter and a digit. From a
candidate's characters its encoding is inferred (hexadecimal, base 32,
letters and digits, or base 64), and a battery of tests looks at its symbols:

- uniformity: the chi-squared statistic against equal use of all symbols,
- runs: how often letters, capitals and digits take turns,
- serial correlation: how well each symbol foretells the next one.

A candidate that fails a test of randomness is ordinary: words, dates and
sequences do. One that passes all may still be ordinary if it is short. So the
same three figures are compared with what ordinary text shows, learned from all
adjacent pairs of characters in the corpus outside candidates. The three
scores are combined, each limited so that no single one decides, and give the
chance that ordinary text looks like this. With many candidates some ordinary
ones look random by accident: a false-discovery procedure sets the limit so
that at most one in a thousand findings is expected to be false. It is
length-aware: long candidates, where the tests have more power, get a larger
share of the allowance. Names of 20 to 25 characters that mix capitals and digits
can still be reported: they are too short to tell from keys.

Only tables of fixed size reach the driver: the pair counts, and the number of
candidates by rounded score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmarts.llm.text_arrays import text_blocks
from revmarts.sources.storage import cut_lineage

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
SHORTEST = 20
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
NAMES = ("passw", "secret", "token", "apikey", "api_key")

SYMBOLS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-"
#: Encodings from the narrowest alphabet to the widest; a candidate has the first that holds all its symbols.
ENCODINGS = ("0123456789abcdef", "0123456789ABCDEF", "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ", SYMBOLS[:62], SYMBOLS)

FALSE_SHARE = 1e-5
SCORE_LIMIT = 3.5
NOT_RANDOM = 2.94  # normal score that one random string in a hundred exceeds in any of three two-sided tests
ORDINARY = -10.0  # score of a candidate that is not random
KINDS = ("assign", "access", "hex", "random")

_CODE = np.full(256, -1, np.int64)
_CODE[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))
_CLASS = np.array([0] * 10 + [1] * 26 + [2] * 26 + [3] * 5)


def pair_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each symbol follows each other one in the corpus, candidates left out."""
    size = len(SYMBOLS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for _, _, data, _ in text_blocks(batch, "text"):
                code = _CODE[data]
                edge = np.flatnonzero(np.diff(np.concatenate([[False], code >= 0, [False]]).astype(np.int8)))
                start, end = edge[::2], edge[1::2]
                digits = np.concatenate([[0], np.cumsum((code >= 0) & (code < 10))])
                long = (end - start >= SHORTEST) & (digits[end] > digits[start])
                for a, b in zip(start[long], end[long], strict=True):
                    code[a:b] = -1
                both = (code[:-1] >= 0) & (code[1:] >= 0)
                pairs += np.bincount(code[:-1][both] * size + code[1:][both], minlength=size * size)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "n"])

    out = np.zeros(size * size)
    for pair, n in docs.select(docs[text].alias("text")).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        out[pair] = n
    return out.reshape(size, size)


@dataclass(frozen=True)
class Expected:
    """What ordinary text shows in one encoding's alphabet."""

    places: np.ndarray  # symbol number -> place in the alphabet, or -1
    kinds: np.ndarray  # place -> digit, capital, letter or sign
    twins: float  # chance that two symbols are equal
    triplets: float
    turns: float  # chance that the next symbol is of another class
    bond: np.ndarray  # log of how much likelier a pair is than by chance
    mean_bond: float
    spread_bond: float

    @classmethod
    def of(cls, alphabet: str, pairs: np.ndarray) -> Expected:
        chosen = np.array([SYMBOLS.index(c) for c in alphabet])
        places = np.full(len(SYMBOLS), -1)
        places[chosen] = np.arange(len(chosen))
        joint = pairs[np.ix_(chosen, chosen)] + 1.0 / len(chosen)
        joint /= joint.sum()
        first = joint.sum(axis=1)
        kinds = _CLASS[chosen]
        # Names join words by capitals, digits and signs. So capitals count as small letters here, and in wide alphabets only pairs of letters speak.
        folded = np.array([alphabet.lower().index(c) for c in alphabet.lower()])
        merged = np.zeros_like(joint)
        np.add.at(merged, (folded[:, None], folded[None, :]), joint)
        chance = np.outer(merged.sum(axis=1), merged.sum(axis=0))
        bond = np.log(np.maximum(merged, 1e-12) / np.maximum(chance, 1e-12))[np.ix_(folded, folded)]
        spoken = np.isin(kinds, (1, 2))[:, None] & np.isin(kinds, (1, 2))[None, :] | (len(chosen) <= 16)
        mean = float((joint * bond)[spoken].sum() / joint[spoken].sum())
        bond = np.where(spoken, bond, mean)
        turns = float(joint[kinds[:, None] != kinds[None, :]].sum())
        return cls(places, kinds, float((first**2).sum()), float((first**3).sum()), turns, bond, mean, float((joint * (bond - mean) ** 2).sum()))


def passes_as_random(symbols: np.ndarray, kinds: np.ndarray, size: int) -> bool:
    """Whether a string may have been drawn evenly from its alphabet of ``size`` symbols."""
    n = len(symbols)
    counts = np.bincount(symbols, minlength=size)
    chi = float((counts**2).sum()) * size / n - n
    uniform = (chi - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n)
    of_kind = np.bincount(kinds) / size
    turns = 1 - float((of_kind**2).sum())
    changes = float((kinds[symbols[1:]] != kinds[symbols[:-1]]).sum())
    runs = (changes - (n - 1) * turns) / math.sqrt((n - 1) * turns * (1 - turns))
    centred = symbols - symbols.mean()
    serial = (float((centred[1:] * centred[:-1]).sum()) / max(float((centred**2).sum()), 1.0) + 1 / n) * math.sqrt(n)
    return uniform <= NOT_RANDOM and abs(runs) <= NOT_RANDOM and abs(serial) <= NOT_RANDOM


def randomness(codes: np.ndarray, expected: list[Expected]) -> float:
    """How far a string lies from ordinary text towards a random one, as a normal score."""
    e = next(x for x in expected if (x.places[codes] >= 0).all())
    symbols, n = e.places[codes], len(codes)
    if not passes_as_random(symbols, e.kinds, len(e.kinds)):
        return ORDINARY
    # The chi-squared statistic grows with the number of equal pairs, whose mean and variance are known.
    counts = np.bincount(symbols)
    equal, possible = float((counts * (counts - 1)).sum()) / 2, n * (n - 1) / 2
    spread = possible * (e.twins + 2 * (n - 2) * e.triplets - (2 * n - 3) * e.twins**2)
    uniform = (possible * e.twins - equal) / math.sqrt(max(spread, 1.0))
    kinds = _CLASS[codes]
    changes = float((kinds[1:] != kinds[:-1]).sum())
    runs = (changes - (n - 1) * e.turns) / math.sqrt(max((n - 1) * e.turns * (1 - e.turns), 1.0))
    bond = float(e.bond[symbols[:-1], symbols[1:]].sum())
    serial = ((n - 1) * e.mean_bond - bond) / math.sqrt(max((n - 1) * e.spread_bond, 1.0))
    return sum(max(-SCORE_LIMIT, min(SCORE_LIMIT, z)) for z in (uniform, runs, serial)) / math.sqrt(3)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of the kinds with a fixed pattern, by start, then kind."""
    low = text.lower()
    spans = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= 6] if any(name in low for name in NAMES) else []
    spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    k = 0
    reach = -1
    for m in CANDIDATE.finditer(text):
        while k < len(taken) and taken[k][0] < m.end():
            reach = max(reach, taken[k][1])
            k += 1
        if reach <= m.start():
            yield m.start(), m.end()


def scan(docs: DataFrame, pairs: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, found, suspects): spans found by pattern, and candidates with their scores."""
    expected = [Expected.of(alphabet, pairs) for alphabet in ENCODINGS]
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    span = "struct<start:int,end:int,kind:int>"
    suspect = "struct<start:int,end:int,score:double>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.struct([("start", pa.int32()), ("end", pa.int32()), (name, kind)]) for name, kind in (("kind", pa.int32()), ("score", pa.float64()))]
        for batch in batches:
            found, suspects = [], []
            for value in batch.column(1):
                body = value.as_py() or ""
                spans = pattern_spans(body)
                found.append([{"start": a, "end": b, "kind": k} for a, b, k in spans])
                scored = ((a, b, randomness(_CODE[np.frombuffer(body[a:b].encode(), np.uint8)], expected)) for a, b in _candidates(body, spans))
                suspects.append([{"start": a, "end": b, "score": s} for a, b, s in scored])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(types[0])), pa.array(suspects, pa.list_(types[1]))], ["doc_id", "found", "suspects"])

    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, found array<{span}>, suspects array<{suspect}>"
    return rows.mapInArrow(search, schema)


def allowed_chance(suspects: DataFrame, false_share: float = FALSE_SHARE) -> tuple[float, float]:
    """(limit, mean length): a candidate counts if its chance, over its length's share, is within the limit.

    This is the weighted Benjamini-Hochberg procedure on chances rounded up
    to a tenth of a power of e, with weights in proportion to the length.
    """
    total = suspects.agg(F.count("*").alias("n"), F.avg(F.col("end") - F.col("start")).alias("length")).first()
    if not total["n"]:
        return 0.0, 1.0
    step = F.floor(-10 * (F.col("log_chance") - F.log((F.col("end") - F.col("start")) / F.lit(total["length"]))))
    counts = sorted(suspects.groupBy(step.alias("step")).agg(F.count("*").alias("n")).collect(), reverse=True)
    limit, below = 0.0, 0
    for k, n in counts:
        below += n
        if math.exp(-k / 10) <= false_share * below / total["n"]:
            limit = math.exp(-k / 10)
    return limit, total["length"]


def _log_chance(score: F.Column) -> F.Column:
    """Log of the normal distribution's upper tail, by its usual approximation with a logistic curve."""
    return -F.log1p(F.exp(1.5976 * score + 0.070566 * score**3))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """(doc_id, spans): every document with its spans as (start, end, kind), by start, then kind.

    Spans count characters (code points), end exclusive. A string that lies in
    a span found by pattern isn't reported as random too. Null and empty texts
    have no spans; repeated rows each keep their row; other columns are ignored.
    """
    scanned = cut_lineage(scan(docs, pair_counts(docs, text), doc_id, text))
    suspects = scanned.select(F.inline("suspects")).withColumn("log_chance", _log_chance(F.col("score")))
    limit, length = allowed_chance(suspects, false_share)
    names = F.array(*map(F.lit, KINDS))

    def random(s: F.Column) -> F.Column:
        return F.exp(_log_chance(s["score"])) * length / (s["end"] - s["start"]) <= F.lit(limit)

    spans = F.array_sort(
        F.concat("found", F.transform(F.filter("suspects", random), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(3).alias("kind")))),
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"]),
    )
    named = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.element_at(names, s["kind"] + 1).alias("kind")))
    return scanned.select("doc_id", named.alias("spans"))
