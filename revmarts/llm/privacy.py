"""Personal data in texts (native).

Four kinds are found by pattern: email, IP address, payment card (16 to 19
digits with a valid check digit) and phone number (8 to 15 digits after a
plus sign). Their spans always count.

Credentials (keys, tokens, passwords) have no fixed pattern. Candidates are
values after a credential's name and long runs of letters and digits; several labelers vote on each: its shape, a
gazetteer of key names and prefixes, and the characters around it. No labels
are needed: expectation-maximisation over the counts of vote patterns
estimates how reliable each labeler is, and the resulting probabilities train
a classifier on the candidate's votes and length, which decides every span
except keys in an issuer's own format: those always count.
Only the table of vote patterns, at most 2^5 x 4 rows, reaches the driver.

Spans count characters (code points), end exclusive. Null and empty texts
have no spans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmarts.llm.expressions import let

# Possessive groups and the look-behind keep matching linear in the text's length; \G lets a match start where the last one ended.
_LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

#: Names that stand before a credential, and prefixes that issuers give to keys.
CREDENTIAL_NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key", "auth", "credential", "bearer")
KEY_PREFIXES = ("AKIA", "ASIA", "ghp", "gho", "glpat", "xoxb", "xoxp", "AIza", "sk[_-]")

#: Keys in a format of their issuer's own. They are too rare in most corpora to be learned, and always count.
ISSUED_KEY = (
    "^(?:gh[po]_[A-Za-z0-9]{20,}|glpat-[A-Za-z0-9_-]{16,}|xox[bp]-[0-9]{8,}-[A-Za-z0-9-]+|sk[_-](?:(?:live|test|proj)[_-])?[A-Za-z0-9]{16,}.*"
    "|A[KS]IA[0-9A-Z]{16}|AIza[A-Za-z0-9_-]{35})$"
)

#: A credential's name with the sign after it. "The secret: never stop" is prose, so a plain word after such a name and a colon is none.
_PROSE = r"(?<!(?i:secret|token|auth|credential|bearer)[ \t]{0,3}:[ \t]{1,3}(?=[A-Za-z]{1,40}+(?![^\s.,;:!?])))"
ASSIGNMENT = rf"(?i:{'|'.join(CREDENTIAL_NAMES)})[\"'`]?[ \t]{{0,3}}[:=][ \t]{{0,3}}+{_PROSE}[\"'`]?+"
#: The value after a credential's name, or a run of 16 or more letters, digits, "_" and "-" with a letter and a digit.
_RUN = r"[A-Za-z0-9_-]"
LONG_RUN = rf"(?<!{_RUN})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z]){_RUN}{{16,}}+"
CANDIDATE = (
    rf"{ASSIGNMENT}[^\s\"'`<>]*[^\s\"'`<>.,;:)\]}}]"
    rf"|(?<!{_RUN})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])(?!{_RUN}*?{ASSIGNMENT}){_RUN}{{16,}}+"
)

LABELERS = ("regex_hex", "regex_upper_key", "named", "known_prefix", "assigned_or_quoted")
LENGTH_STEPS = (18, 20, 40)


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (value, before, start, end); ``before`` is the text since the last match."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"), F.split(text, pattern, -1).alias("before"))
    matches = F.filter(pairs, lambda p: p["value"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<value:string,before:string,start:int,end:int>>").alias("spans"))

    def step(acc: Column, m: Column) -> Column:
        first = acc["at"] + F.length(m["before"])
        end = first + F.length(m["value"])
        span = F.struct(m["value"].alias("value"), F.right(m["before"], F.lit(24)).alias("before"), first.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans"))

    return F.aggregate(matches, start, step)["spans"]


def candidates(text: Column) -> Column:
    """Spans that may be credentials, without the name before them and without "_" or "-" around them."""

    def bare(span: Column) -> Column:
        value = F.regexp_replace(span["value"], f"^{ASSIGNMENT}", "")
        named = F.length(value) < F.length(span["value"])
        value = F.when(named, value).otherwise(F.ltrim(value, F.lit("_-")))
        head = F.length(span["value"]) - F.length(value)
        kept = F.when(named, value).otherwise(F.rtrim(value, F.lit("_-")))
        before = F.right(F.concat(span["before"], F.left(span["value"], head)), F.lit(24))
        start = span["start"] + head
        return F.struct(kept.alias("value"), before.alias("before"), start.alias("start"), (start + F.length(kept)).alias("end"))

    # Most texts name no credential; the shorter pattern finds the same in them, much faster.
    named = let(F.lower(text), lambda low: F.exists(F.array(*map(F.lit, CREDENTIAL_NAMES)), lambda name: F.contains(low, name)))
    return F.transform(F.when(named, located(text, CANDIDATE)).otherwise(_where(text.rlike("[0-9]"), located(text, LONG_RUN))), bare)


def _is_issued_key(value: Column) -> Column:
    return value.rlike(ISSUED_KEY)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_check_digit(digits: Column) -> Column:
    """The Luhn test: every second digit from the right doubled, digit sums divisible by ten."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (i % 2 + 1))
    return F.aggregate(places, F.lit(0), lambda acc, x: acc + F.coalesce(F.when(x > 9, x - 9).otherwise(x), F.lit(0))) % 10 == 0


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255))


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(16, 19) & passes_check_digit(_digits(value))


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def _where(needed: Column, spans: Column) -> Column:
    return F.when(needed, spans).otherwise(F.array().cast("array<struct<value:string,before:string,start:int,end:int>>"))


def votes(span: Column) -> Column:
    """One 0/1 vote per labeler, in the order of ``LABELERS``, and the candidate's length class."""
    names, prefixes = "|".join(CREDENTIAL_NAMES), "|".join(KEY_PREFIXES)
    value, before = span["value"], span["before"]
    marks = [
        value.rlike("(^|[_-])[0-9a-f]{16,}$"),
        value.rlike("(^|[_-])[0-9A-Z]{16,}$"),
        before.rlike(rf"(?i)({names})[^\p{{L}}\p{{N}}\n]{{0,6}}$"),
        value.rlike(f"^({prefixes})"),
        before.rlike(r"[=:\"'`]\s?[\"'`]?$"),
    ]
    length = F.lit(0)
    for step in LENGTH_STEPS:
        length = length + (F.length(value) >= step).cast("int")
    return F.array(*[m.cast("int") for m in marks], length)


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability of a true span for each (votes, count), by expectation-maximisation.

    Labelers are taken as independent given the truth. The start favours
    candidates with more votes.
    """
    labelers = len(LABELERS)
    posterior = [min(0.95, 0.05 + 0.4 * sum(v[:labelers])) for v, _ in patterns]
    for _ in range(rounds):
        true = sum(p * n for p, (_, n) in zip(posterior, patterns, strict=True)) + 1.0
        false = sum((1 - p) * n for p, (_, n) in zip(posterior, patterns, strict=True)) + 1.0
        hit = [(sum(p * n for p, (v, n) in zip(posterior, patterns, strict=True) if v[k]) + 0.5) / true for k in range(labelers)]
        slip = [(sum((1 - p) * n for p, (v, n) in zip(posterior, patterns, strict=True) if v[k]) + 0.05) / false for k in range(labelers)]
        posterior = []
        for v, _ in patterns:
            odds = math.log(true / false)
            for k in range(labelers):
                a, b = min(hit[k], 0.999), min(slip[k], 0.999)
                odds += math.log(a / b) if v[k] else math.log((1 - a) / (1 - b))
            posterior.append(1 / (1 + math.exp(-max(-50.0, min(50.0, odds)))))
    return posterior


def train_classifier(patterns: list[tuple[tuple[int, ...], int]], truth: list[float], steps: int = 300) -> list[float]:
    """Logistic weights (votes, length class, bias) fitted to the estimated probabilities."""
    weights = [0.0] * (len(LABELERS) + 2)
    total = sum(n for _, n in patterns) or 1
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for (v, n), p in zip(patterns, truth, strict=True):
            x = [*v, 1]
            guess = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x, strict=True))))
            for k, value in enumerate(x):
                slope[k] += n / total * (guess - p) * value
        weights = [w - 0.5 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def credential_weights(docs: DataFrame, text: str = "text") -> list[float]:
    """Fit the span classifier on the vote patterns of all candidates in the corpus."""
    body = docs[text]
    found = docs.select(F.explode(candidates(body)).alias("span")).select(votes(F.col("span")).alias("v"))
    patterns = [(tuple(r["v"]), r["n"]) for r in found.groupBy("v").agg(F.count("*").alias("n")).orderBy("v").collect()]
    return train_classifier(patterns, estimate_reliability(patterns))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, spans): every document with its spans as (kind, start, end), by kind, then start.

    Kinds are email, ip, card, phone and credential, in this order.
    """
    weights = credential_weights(docs, text)
    body = F.coalesce(docs[text], F.lit(""))
    has_digit = F.col("has_digit")

    def kind(name: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(name).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def trusted(span: Column) -> Column:
        v = votes(span)
        return (sum((v[k] * F.lit(w) for k, w in enumerate(weights[:-1])), F.lit(weights[-1])) > 0) | _is_issued_key(span["value"])

    marked = docs.select(docs[doc_id].alias("doc_id"), body.alias("body"), body.rlike("[0-9]").alias("has_digit"))
    body = F.col("body")
    kinds = F.concat(
        kind("email", _where(F.contains(body, F.lit("@")), located(body, EMAIL))),
        kind("ip", F.filter(_where(has_digit, located(body, IP)), lambda s: _is_ip(s["value"]))),
        kind("card", F.filter(_where(has_digit, located(body, CARD)), lambda s: _is_card(s["value"]))),
        kind("phone", F.filter(_where(F.contains(body, F.lit("+")), located(body, PHONE)), lambda s: _is_phone(s["value"]))),
        kind("credential", F.filter(candidates(body), trusted)),
    )
    return marked.select("doc_id", kinds.alias("spans"))
