"""Quality rules (native): a table of thresholds compiled into one projection.

Each measure is a Spark expression of the text; each rule bounds one measure
from below or above. Nothing is shuffled and no user function runs.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A null or empty text has no words and is
rejected. Other columns are not touched, whatever their names.

The share of stop words tells sentences from lists of terms in the languages of
``STOP_WORDS``. Texts written mostly in other scripts pass that rule; a text in
Latin or Cyrillic letters in a language not listed may fail it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from revmarts.llm.expressions import let

GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

#: Common function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish, Danish and Norwegian,
#: Polish, Czech, Romanian, Turkish, Indonesian, Finnish, Hungarian, Vietnamese, Russian, Ukrainian and Bulgarian.
STOP_WORDS = (
    "the of and to in is that it was for on as with be by at from this are or an a he not but "
    "der die das und ist nicht ein eine zu den von mit sich des auf für dem als im auch es "
    "le la les de des et est un une du en que qui dans pour pas sur au par avec ce il "
    "el los las que y se del por con para su al lo como más no una "
    "di che è e il per non si da sono gli della nel anche "
    "o os as um uma não em do na dos mais foi "
    "het een van niet dat op te zijn voor met er "
    "och att det som är på av inte till og at ikke er ikkje jeg "
    "i w z na do że się jest to nie jak od po "
    "a v se je že ve s k by ale "
    "și în nu cu pe care sunt este din "
    "ve bir bu için ile da çok olarak ne "
    "yang dan di itu dengan untuk tidak ini dari dalam "
    "ja on ei että se oli mutta kun "
    "az és hogy nem egy is van meg "
    "và của là có không được trong một cho "
    "и в не на что с он как это по но из у за к от "
    "і у що не з та до це як від "
    "е се да са от за ще"
).split()

#: Letters of scripts without words in the list above: Greek, Hebrew, Arabic, Indic, East Asian and others.
OTHER_SCRIPTS = r"[\u0370-\u03FF\u0530-\u1DFF\u2E80-\uD7FF]"


@dataclass(frozen=True)
class Rule:
    """Reject a text whose ``measure`` is under ``least`` or over ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Texts outside any of these bounds are rejected.
RULES = (
    Rule("n_words", least=50),
    Rule("repeated_share", most=0.5),
    Rule("mean_word_chars", least=2.0, most=25.0),
    Rule("symbol_share", most=0.1),
    Rule("exclamation_share", most=0.3),
    Rule("stop_word_share", least=0.02),
    Rule("duplicate_line_share", most=0.5),
)


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more in the same text."""

    def grams(w: Column) -> Column:
        return F.transform(
            F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>")),
            lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)),
        )

    def marked(pairs: Column) -> Column:
        """Starts of the repeated windows in text order; ``pairs`` is sorted by hash, then start."""

        def same(a: Column, b: Column) -> Column:
            return F.get(pairs, a)["hash"] == F.get(pairs, b)["hash"]

        places = F.filter(
            F.sequence(F.lit(0), F.size(pairs) - 1),
            lambda k: F.coalesce((k > 0) & same(F.greatest(k - 1, F.lit(0)), k), F.lit(False)) | F.coalesce(same(k, k + 1), F.lit(False)),
        )
        return F.sort_array(F.transform(places, lambda k: F.get(pairs, k)["start"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(-3).alias("last"), F.lit(0).alias("total")),
            lambda acc, i: F.struct(i.alias("last"), (acc["total"] + F.least(F.lit(3), i - acc["last"])).alias("total")),
        )["total"]

    def count(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(let(F.sort_array(pairs), marked)))

    return let(let(words, grams), count)


def text_measures(text: Column) -> Column:
    """All counts of a text as one struct."""

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(sorted(set(STOP_WORDS))))).cast("long").alias("n_stop_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("all"), F.size(F.array_distinct(lines)).alias("distinct"))

    def of_text(body: Column) -> Column:
        return F.struct(
            let(F.array_remove(F.split(body, GAP), ""), of_words).alias("words"),
            F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(body, F.lit(OTHER_SCRIPTS)).cast("long").alias("n_other_letters"),
            (F.length(body) - F.length(F.replace(body, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
            let(F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)), of_lines).alias("lines"),
        )

    return let(F.coalesce(text, F.lit("")), of_text)


def compile_rules(counts: Column, rules: tuple[Rule, ...]) -> Column:
    """One boolean expression over the fields of ``counts``: true where every rule holds."""
    held = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            held = held & (counts[rule.measure] >= F.lit(rule.least))
        if rule.most is not None:
            held = held & (counts[rule.measure] <= F.lit(rule.most))
    return held


def quality_of(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """A struct of the text's counts and shares, and ``kept``: whether every rule holds."""

    def shares(m: Column) -> Column:
        words, lines, n = m["words"], m["lines"], F.greatest(m["words"]["n_words"], F.lit(1))
        repeated_lines = (lines["all"] - lines["distinct"]).cast("long")
        return F.struct(
            words["n_words"].alias("n_words"),
            words["word_chars"].alias("word_chars"),
            m["n_symbols"].alias("n_symbols"),
            repeated_lines.alias("n_dup_lines"),
            words["n_repeat_words"].alias("n_repeat_words"),
            (words["n_repeat_words"] / n).alias("repeated_share"),
            (words["word_chars"] / n).alias("mean_word_chars"),
            (m["n_symbols"] / F.greatest(words["word_chars"], F.lit(1))).alias("symbol_share"),
            (m["n_exclamations"] / n).alias("exclamation_share"),
            F.when(2 * m["n_other_letters"] > words["word_chars"], 1.0).otherwise(words["n_stop_words"] / n).alias("stop_word_share"),
            (repeated_lines / F.greatest(lines["all"], F.lit(1))).alias("duplicate_line_share"),
        )

    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *dict.fromkeys(r.measure for r in rules))
    return let(let(text_measures(text), shares), lambda c: F.struct(*[c[f].alias(f) for f in dict.fromkeys(fields)], compile_rules(c, rules).alias("kept")))
