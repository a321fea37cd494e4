"""Quality rules whose outcome is stored once and judged by any policy later.

``ledger`` measures every text and evaluates every rule: it keeps the
measurements and one bit per failed rule.  A policy is a version with the rules
that it applies, so a new policy, or the question what a rule alone costs, needs
the ledger and not the texts.  The rules on symbols, letters, word length and
repeated lines take thresholds that are usual for web text.

Words are what white space separates.  Null texts have none.  Rows that repeat an
id are judged one by one, and null ids are kept.  An empty table gives an empty
ledger.  All work is done by DataFrame functions, on one row at a time: nothing
is shuffled, however often a line or a document repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words")

# Each rule names what makes a text fail.  A rule's bit is its place here, so new rules go to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "few_letters": "10 * n_letter_words < 8 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}

# Policies by version; a published version is never changed.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: tuple(RULES),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where ``body`` looks at it for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _without(characters: str) -> Column:
    """Length of ``text`` without some characters."""
    return F.length(F.translate("text", characters, ""))


def _covered(hashes: Column) -> Column:
    """Number of words in windows whose hash occurs more than once."""

    def starts(ranked: Column) -> Column:
        twice = F.filter(
            ranked,
            lambda w, i: (w["hash"] == F.get(ranked, i - 1)["hash"]) | (w["hash"] == F.get(ranked, i + 1)["hash"]),
        )
        return F.sort_array(F.transform(twice, lambda w: w["start"]))

    def widen(seen: Column, start: Column) -> Column:
        return F.struct(
            (start + WINDOW).alias("end"), (seen["n"] + start + WINDOW - F.greatest(seen["end"], start)).alias("n")
        )

    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(_let(ranked, starts), nothing, widen, lambda seen: seen["n"])


def _repeated_words(words: Column) -> Column:
    """Number of words in windows of five that occur more than once; windows are told apart by 64-bit hashes."""

    def hashes(first: Column) -> Column:
        return F.xxhash64(*(F.get(words, first + k) for k in range(WINDOW)))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_covered(hashes))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), hashes)
    return F.when(F.size(words) < WINDOW, 0).otherwise(_let(windows, count))


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its measurements and ``failed``, a bit per failed rule."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    measured = texts.select(
        "doc_id",
        _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated"))).alias("words"),
        _let(lines, lambda k: F.struct(F.size(k).alias("n"), F.size(F.array_distinct(k)).alias("distinct"))).alias("lines"),
        _without(SPACES).alias("word_chars"),
        (F.length("text") - _without(SYMBOLS)).alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{L}[^\x20\x09-\x0D]*")).alias("n_letter_words"),
    ).withColumns(
        {
            "n_words": F.col("words.n"),
            "n_repeat_words": F.col("words.repeated"),
            "n_lines": F.col("lines.n"),
            "n_dup_lines": F.col("lines.n") - F.col("lines.distinct"),
        }
    )
    measured = measured.select("doc_id", *(F.col(c).cast("long") for c in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0).cast("long") for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]))


def mask(version: int) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[version])


def passes(version: int) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(version))) == 0


def ablations(ledger: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy does: ``rule, failing, alone``.

    ``failing`` counts the documents that fail the rule, ``alone`` those that no
    other rule of the policy rejects, which would come back without it.
    """
    applied = F.col("failed").bitwiseAND(F.lit(mask(version)))
    # There are at most as many rows as combinations of rules, whatever the size of the ledger.
    kinds = ledger.groupBy(applied.alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in POLICIES[version]))
    return kinds.select("failed", "n", F.inline(rules)).groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("alone"),
    )
