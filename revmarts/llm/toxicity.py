"""Toxicity scores from a weighted pattern grammar.

A text is read clause by clause. Five small weighted transducers watch the
words of a clause: insults, threats, targets (someone is addressed), negation
and reported speech. They are composed into one machine, which reads a clause
once for each of its words that may offend: that word is the head, all others
are its context. A threat counts only if it is aimed at someone. A clause that
names a target counts more; a head that a denial or a quotation precedes counts
less, while one that precedes them counts in full. A clause weighs the sum over
its readings, and a text's score comes from the sum over its clauses.

The words that insult or threaten, and their weights, are learned from
labelled texts: words and word beginnings that are much more frequent in toxic
texts. Word beginnings cover inflected forms. The sample of labelled texts is
bounded by ``SAMPLE_DOCS``; scoring covers every text whole.

A null or empty text scores as a text without matches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmarts.llm.decontamination import shingles, words_of
from revmarts.llm.expressions import id_and_text

SAMPLE_DOCS = 20_000
STEM_LENGTHS = (4, 5, 6, 7)
#: A stem enters the grammar if it is this many times likelier in toxic texts, and if chance doesn't explain it:
#: among a million stems, a likelihood-ratio statistic above 30 hardly ever comes from chance.
LEAST_RATIO, LEAST_EVIDENCE = 20.0, 30.0
#: Matched clauses of this weight make a score of one half.
EVEN_WEIGHT = 2.0
WORDS = re.compile(r"[^\W\d_]+|[.!?;,\n]")

TARGETS = frozenset("you your yours yourself u they them he she him her du dich dir ihr euch tu te toi vous ton ta tú tu usted ustedes te eres".split())
NEGATIONS = frozenset("not no never without nicht kein keine nie pas jamais aucun nunca jamás ningún".split())
REPORTS = frozenset("said says wrote reported quoted called claims sagte schrieb berichtete dit écrit déclaré dijo escribió informó".split())
THREATS = frozenset("kill hurt destroy burn shoot beat töten schlagen umbringen tuer frapper matar golpear".split())
#: Weight of a threat that the labels say nothing about: it counts only when it is aimed at someone. Clean texts that use
#: the word lower its weight, as if ``PRIOR_TEXTS`` toxic ones had used it already.
THREAT_WEIGHT, PRIOR_TEXTS = 1.6, 2.0
#: Whom a threat can be aimed at: words that follow the verb, and pronouns that may also stand before it.
OBJECTS = frozenset("you your yours yourself u them him her usted ustedes".split())
CLITICS = frozenset("dich dir euch te toi vous".split())

#: What such words do to a clause's weight.
AIMED, ADDRESSED, DENIED, REPORTED = 1.2, 1.3, 0.6, 0.7
#: The class of a word as context; any other word is "other". Objects and clitics are targets too.
CONTEXT = {word: kind for kind, words in (("target", TARGETS), ("object", OBJECTS), ("clitic", CLITICS), ("negation", NEGATIONS), ("report", REPORTS), ("threat", THREATS)) for word in words} | {",": "comma"}
#: The classes of a clause's head.
HEADS = ("insult head", "threat head")


class Transducer:
    """A weighted finite-state machine over word classes: {(state, class): (next state, weight)}.

    A class without an entry leaves the state as it is, at weight 1.
    """

    def __init__(self, moves: dict, final: dict):
        self.moves, self.final = moves, final

    def __mul__(self, other: Transducer) -> Transducer:
        """The machine that runs both at once and multiplies their weights."""
        moves = {}
        classes = {c for _, c in [*self.moves, *other.moves]}
        for a in self.final:
            for b in other.final:
                for c in classes:
                    (x, v), (y, w) = self.moves.get((a, c), (a, 1.0)), other.moves.get((b, c), (b, 1.0))
                    moves[(a, b), c] = ((x, y), v * w)
        return Transducer(moves, {(a, b): v * w for a, v in self.final.items() for b, w in other.final.items()})


def _before_head(kind: str, weight: float) -> Transducer:
    """Multiplies by ``weight`` if such a word precedes the head, with no comma in between."""
    return Transducer({(0, kind): (1, 1.0), (1, "comma"): (0, 1.0)} | {(1, head): (0, weight) for head in HEADS}, {0: 1.0, 1: 1.0})


#: Accepts clauses with one head.
INSULT = Transducer({(k, head): (1, 1.0 - k) for k in (0, 1) for head in HEADS}, {0: 0.0, 1: 1.0})
#: Accepts a threat that is aimed at someone: a pronoun before it, or an object with at most two words in between, which
#: further threats may precede ("hurt and kill you"). States: 1 after such a pronoun, 2 to 4 waiting for the object, 5 aimed, 6 not aimed.
THREAT = Transducer(
    {(0, "clitic"): (1, 1.0), (0, "threat head"): (2, 1.0), (1, "threat head"): (5, 1.0)}
    | {(k, aim): (5, 1.0) for k in (2, 3, 4) for aim in ("object", "clitic")}
    | {(k, "threat"): (2, 1.0) for k in (2, 3, 4)}
    | {(k, kind): (k + 1 if k < 4 else 6, 1.0) for k in (2, 3, 4) for kind in ("other", "target", "negation", "report")},
    {0: 1.0, 1: 1.0, 2: 0.0, 3: 0.0, 4: 0.0, 5: AIMED, 6: 0.0},
)
TARGET = Transducer({(0, kind): (1, 1.0) for kind in ("target", "object", "clitic")}, {0: 1.0, 1: ADDRESSED})


def clause_grammar() -> tuple[Transducer, object]:
    """The composed machine and its start state."""
    machine, start = INSULT, 0
    for part in (THREAT, TARGET, _before_head("negation", DENIED), _before_head("report", REPORTED)):
        machine, start = machine * part, (start, 0)
    return machine, start


def clause_weight(words: list[tuple[str, str, float]], machine: Transducer, start) -> float:
    """Sum over all readings of a clause, given each word's class as context, as head, and its weight as head."""
    paths = {start: 1.0}
    for context, head, weight in words:
        ahead: dict = {}
        for state, so_far in paths.items():
            for kind, factor in ((context, 1.0), (head, weight)):
                after, by = machine.moves.get((state, kind), (state, 1.0))
                if factor * by:
                    ahead[after] = ahead.get(after, 0.0) + so_far * factor * by
        paths = ahead
    return sum(weight * machine.final[state] for state, weight in paths.items())


def word_stems(word: str) -> list[str]:
    """The word itself (marked by ^ and $) and its beginnings."""
    return [f"^{word}$", *(word[:n] for n in STEM_LENGTHS if len(word) >= n)]


def _turned(turn: int):
    return lambda h: F.xxhash64(F.lit(turn), h)


def evidence(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """Likelihood-ratio statistic that toxic texts have a stem more often than others."""
    share = all_bad / (all_bad + all_good)
    seen = bad + good
    return 2 * sum(n * math.log(n / (seen * p)) for n, p in ((bad, share), (good, 1 - share)) if n and p)


def learn_lexicon(docs: DataFrame, toxic: Column | str, text: str = "text", sample: int = SAMPLE_DOCS) -> dict[str, float]:
    """Weights (log ratio of frequencies) of the stems that mark toxic texts.

    ``docs`` has a text and a 0/1 label; at most ``sample`` rows are used,
    chosen by the hash of their text.
    """
    label = docs[toxic] if isinstance(toxic, str) else toxic
    rows = docs.select(docs[text].alias("text"), label.cast("int").alias("toxic")).where(F.col("toxic").isNotNull() & F.col("text").isNotNull())
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    total = rows.count()
    if total > sample:
        rows = rows.where(share < F.lit(int((1 << 20) * sample / total)))

    # Copies and near copies of one text are no evidence of their own: texts with the same least shingle hash count once.
    for turn in range(4):
        least = F.array_min(F.transform(shingles(words_of(F.col("text")), 5), _turned(turn)))
        rows = rows.withColumn("family", F.coalesce(least, F.xxhash64("text"))).dropDuplicates(["family"]).drop("family")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found[bool(y)].update({s for w in set(WORDS.findall(t.lower())) for s in word_stems(w)} | {""})
        stems = list(found[0] | found[1])
        columns = [pa.array(stems, pa.string())] + [pa.array([c[s] for s in stems], pa.int64()) for c in found]
        yield pa.RecordBatch.from_arrays(columns, ["stem", "good", "bad"])

    counts = rows.mapInArrow(count, "stem string, good long, bad long").groupBy("stem").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    unlearned = [f"^{word}$" for word in sorted(THREATS)]
    kept = counts.where(((F.col("bad") >= 4) & (F.col("bad") >= F.col("good"))) | F.col("stem").isin("", *unlearned)).collect()
    sizes = next(((r["bad"], r["good"]) for r in kept if r["stem"] == ""), (0, 0))
    weights = dict.fromkeys(unlearned, THREAT_WEIGHT)
    for r in kept:
        if r["stem"] in weights:
            expected = (r["bad"] + r["good"]) * sizes[0] / sum(sizes)
            weights[r["stem"]] *= min(1.0, (r["bad"] + PRIOR_TEXTS) / (expected + PRIOR_TEXTS))
        if r["stem"] and r["bad"] >= 4 and r["bad"] >= r["good"]:
            ratio = (r["bad"] + 0.1) / (sizes[0] + 1) / ((r["good"] + 0.5) / (sizes[1] + 1))
            if ratio >= LEAST_RATIO and evidence(r["bad"], r["good"], *sizes) >= LEAST_EVIDENCE:
                weights[r["stem"]] = math.log(ratio)
    return weights


def text_score(text: str | None, weights: dict[str, float], machine: Transducer, start) -> float:
    """0 to 1; 0.5 where the matched clauses weigh ``EVEN_WEIGHT``."""
    total, clause, offends = 0.0, [], False
    for word in [*WORDS.findall((text or "").lower().replace("\u2019", "'").replace("n't", " not")), "."]:
        if word in ".!?;\n":
            total += clause_weight(clause, machine, start) if offends else 0.0
            clause, offends = [], False
            continue
        weight = 0.0 if word == "," else max((weights.get(s, 0.0) for s in word_stems(word)), default=0.0)
        head = "threat head" if word in THREATS and weight <= THREAT_WEIGHT else "insult head"
        clause.append((CONTEXT.get(word, "other"), head, weight))
        offends = offends or weight > 0
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, 2 * (total - EVEN_WEIGHT)))))


def score_toxicity(docs: DataFrame, weights: dict[str, float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) of every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, start = clause_grammar()
        known: dict[str, bool] = {}
        for batch in batches:
            if len(known) > 1 << 19:
                known.clear()
            scores = []
            for t in batch.column(1).to_pylist():
                hit = False
                for word in set((t or "").lower().split()):
                    found = known.get(word)
                    if found is None:
                        found = known[word] = any(s in weights for w in WORDS.findall(word) for s in word_stems(w))
                    hit = hit or found
                scores.append(text_score(t if hit else "", weights, machine, start))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return id_and_text(docs, doc_id, text).mapInArrow(score, "doc_id long, score double")
