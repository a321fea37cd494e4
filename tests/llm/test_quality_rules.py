"""Quality measurements against plain counting, and policies over a stored ledger."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ordercraft.llm import quality_rules

SCHEMA = "doc_id long, text string, failed string, n_words string"


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    found = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(5)}
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines),
        len(lines) - len(set(lines)),
        len(covered),
        sum(any(c.isalpha() for c in w) for w in words),
    )


def _texts():
    rng = random.Random(4)
    words = ["aa", "bé", "c#", "日本", "|", "12", "word", "x\x1cy"]
    texts = ["".join(rng.choice(words) + rng.choice(" \n\t\r ") for _ in range(rng.randint(0, 90))) for _ in range(80)]
    phrase = "one two three four five six"
    return [*texts, None, "", " \n\n ", "a b c d e", phrase, f"{phrase}\n{phrase} ", "same " * 3000, f"{phrase} x {phrase} y {phrase}", "line\nline\n\nline"]


def test_measurements_equal_plain_counts(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "a row without id", None, None)] * 2, SCHEMA)
    rows = quality_rules.ledger(docs).collect()
    got = {r.doc_id: tuple(r[m] for m in quality_rules.MEASURES) for r in rows}
    assert len(rows) == len(texts) + 2
    assert {i: got[i] for i in range(len(texts))} == {i: _plain(t) for i, t in enumerate(texts)}


def test_policies_and_ablations_need_only_the_ledger(spark):
    good = " ".join(f"word{i}" for i in range(40))
    texts = {1: good, 2: "too short", 3: good + " #" * 5, 4: " ".join(["| | | |"] * 10), 5: None}
    found = quality_rules.ledger(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id for r in found.where(quality_rules.passes(1)).collect()} == {1, 3}
    assert {r.doc_id for r in found.where(quality_rules.passes(2)).collect()} == {1}
    told = {r.rule: (r.failing, r.alone) for r in quality_rules.ablations(found, 2).collect()}
    assert told["few_words"] == (2, 2) and told["many_symbols"] == (2, 1) and told["few_letters"] == (1, 0)
    assert quality_rules.ablations(found.where(F.lit(False)), 1).count() == 0
