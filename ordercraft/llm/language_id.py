"""Language of a text by cross-parsing against labelled text of each language.

A suffix automaton of each language's sample walks along the text and takes
the longest match, again and again.  Few phrases mean that the text is made of
pieces the language's sample has too.  The count is normalised to bits per
letter, and the language with the fewest wins; of equals, the first by name.

Texts are read whole, cut into stretches that are parsed side by side; a cut
starts a new phrase in every language alike.  Only letters count, lower-cased;
all between them is one gap.

Each language has a letter table of its own.  It tells its frequent letters
apart, takes the others that it uses as one, and matches none that it never
uses.  So the number of languages and scripts does not matter.

The language of a null text, or of one without any letter, is ``und`` with
score 0, and so is every text when no labelled text is given.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.arrow import batches, held

UNKNOWN = "und"
#: Letters of labelled text kept per language.
SAMPLE_CHARS = 60_000
#: Texts drawn per language at least, if it has as many.
DRAWN = 200
#: Longest stretch taken from one place of a text.
PIECE = 1_000
#: Letters that a language tells apart: those that make up this share of its text, and at most so many.
SHARE, LETTERS = 0.999, 60
STRETCH = 256
_GAP, _CODES = 0, 0x110000
PREDICTED = "doc_id long, lang_pred string, score double"

Samples = tuple[tuple[str, str], ...]


def sample(labelled: DataFrame, chars: int = SAMPLE_CHARS) -> Samples:
    """``chars`` characters of labelled text for each language, or all it has, from random places of random documents.

    Every language that has a text with a letter is in the sample.  Its texts
    are drawn by smallest hash, at least ``DRAWN`` of them and enough to fill
    the sample, or all; each gives its share.  So what reaches the caller is bounded
    by the number of languages, whatever the size of the table or its texts.
    """
    place = (F.xxhash64(F.lit(11), "text").bitwiseAND(F.lit((1 << 40) - 1)) + 1) / float(1 << 40)
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", place.alias("place"), F.length("text").alias("size")
    )
    # Each level halves the hashes of the one before.  Copies of a text count once.
    known = known.withColumn("level", F.floor(-F.log2("place")))
    width = F.floor(F.log2("size")).alias("width")
    levels: dict[str, list[tuple[int, int, int]]] = {}
    for r in known.select("lang", "place", "level", "size").distinct().groupBy("lang", "level", width).count().collect():
        levels.setdefault(r["lang"], []).append((r["level"], 1 << r["width"], r["count"]))
    if not levels:
        return ()
    lowest, share = {}, {}
    for lang, found in levels.items():
        lowest[lang] = count = volume = 0
        for level, w, n in sorted(found, reverse=True):
            if count >= DRAWN and volume >= chars and level < lowest[lang]:
                break
            lowest[lang], count, volume = level, count + n, volume + n * w
        share[lang] = 1
        while share[lang] < chars and sum(n * min(w, share[lang]) for x, w, n in found if x >= lowest[lang]) < chars:
            share[lang] *= 2

    def of_language(values: dict[str, int]) -> F.Column:
        return F.element_at(F.create_map(*[F.lit(x) for item in values.items() for x in item]), F.col("lang"))

    drawn = known.where(F.col("level") >= of_language(lowest)).withColumn("share", of_language(share))
    # A large share comes in pieces, each from a random place of its own stretch of the text.
    n = F.ceil(F.col("share") / PIECE)
    stretch, piece = F.floor(F.col("size") / n), F.floor(F.col("share") / n)

    def cut(i: F.Column) -> F.Column:
        start = i * stretch + F.pmod(F.xxhash64("place", i), stretch - piece + 1) + 1
        return F.col("text").substr(start.cast("int"), piece.cast("int"))

    pieces = F.array_join(F.transform(F.sequence(F.lit(0).cast("long"), n - 1), cut), "\n")
    text = F.when(F.col("size") <= F.col("share"), F.col("text")).otherwise(pieces)
    texts: dict[str, list[str]] = {k: [] for k in sorted(levels)}
    for r in drawn.select("lang", "place", text.alias("text")).distinct().orderBy("place").collect():
        texts[r["lang"]].append(r["text"])
    return tuple((k, "\n".join(v)[:chars]) for k, v in texts.items())


class Automaton:
    """Suffix automaton as one table: state and letter give next state and phrase end."""

    def __init__(self, codes: np.ndarray):
        found = Counter(codes[codes != _GAP].tolist()).most_common()
        upto = np.cumsum([n for _, n in found])
        apart = min(LETTERS, int(np.searchsorted(upto, SHARE * upto[-1])) + 1)
        # Gap, frequent letters, the language's other letters, letters of other languages, and padding.
        width = apart + 4
        self.letters = np.full(_CODES + 1, apart + 2, np.uint8)
        self.letters[[c for c, _ in found]] = np.minimum(np.arange(len(found)), apart) + 1
        self.letters[_GAP], self.letters[_CODES] = 0, width - 1
        letters = self.letters[codes]
        size = 2 * len(letters) + 2
        to, link, length = array("i", [-1]) * (size * width), array("i", [-1]) * size, array("i", [0]) * size
        last, n = 0, 1
        for c in letters.tolist():
            new, n = n, n + 1
            length[new] = length[last] + 1
            at = last
            while at >= 0 and to[at * width + c] < 0:
                to[at * width + c] = new
                at = link[at]
            if at < 0:
                link[new] = 0
            elif length[at] + 1 == length[old := to[at * width + c]]:
                link[new] = old
            else:
                twin, n = n, n + 1
                length[twin], link[twin] = length[at] + 1, link[old]
                to[twin * width : (twin + 1) * width] = to[old * width : (old + 1) * width]
                while at >= 0 and to[at * width + c] == old:
                    to[at * width + c] = twin
                    at = link[at]
                link[old] = link[new] = twin
            last = new
        table = np.frombuffer(to, np.int32)[: n * width].reshape(n, width)
        # Where a match ends, the next phrase starts with this letter; the lowest bit counts it.
        again = np.maximum(table[0], 0) * (width * 2) + 1
        steps = np.where(table >= 0, table * (width * 2), again)
        steps[:, -1] = 0
        self.steps = steps.ravel()
        self.bits = np.log2(len(letters) + 1)

    def phrases(self, stretches: np.ndarray) -> np.ndarray:
        """Phrases per column of ``stretches``, one letter per row."""
        at = np.zeros(stretches.shape[1], np.int32)
        count = np.ones(stretches.shape[1], np.int32)
        for letters in stretches:
            found = self.steps[at + self.letters[letters]]
            count += found & 1
            at = found >> 1
        return count


class Model:
    def __init__(self, samples: Samples):
        self.small = np.array([ord(c.lower()[0]) if c.isalpha() else _GAP for c in map(chr, range(_CODES))], np.int32)
        self.names = [name for name, _ in samples]
        self.automata = [Automaton(self.letters(text)) for _, text in samples]

    def letters(self, text: str) -> np.ndarray:
        """Code points of the letters in lower case, and one gap wherever there is anything else between them."""
        found = self.small[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        return found[(found != _GAP) | (np.concatenate(([1], found[:-1])) != _GAP)]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        letters = [self.letters(t or "") for t in texts]
        rows = [-(-len(x) // STRETCH) if x.any() else 0 for x in letters]
        lanes = np.full((sum(rows), STRETCH), _CODES, np.int32)
        flat, at = lanes.ravel(), 0
        for x, n in zip(letters, rows, strict=True):
            if n:
                flat[at : at + len(x)] = x
                at += n * STRETCH
        if not at or not self.automata:
            return [(UNKNOWN, 0.0)] * len(texts)
        lanes = np.ascontiguousarray(lanes.T)
        starts = np.cumsum([0, *rows])
        sums = np.array([a.bits * np.concatenate(([0], np.cumsum(a.phrases(lanes)))) for a in self.automata])
        bits = sums[:, starts[1:]] - sums[:, starts[:-1]]
        best = bits.argmin(0)
        least = bits.min(0)
        second = np.partition(bits, 1, 0)[1] if len(bits) > 1 else np.full(len(texts), np.inf)
        with np.errstate(divide="ignore", invalid="ignore"):
            score = 1 - least / (least + second)
        return [(self.names[b], float(s)) if n else (UNKNOWN, 0.0) for b, s, n in zip(best, score, rows, strict=True)]


def model(samples: Samples) -> Model:
    """The automata of ``samples``, kept by a Python worker between tasks."""
    return held(samples, lambda: Model(samples))


def _portions(batch: pa.RecordBatch, chars: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``chars`` characters."""
    start = volume = 0
    for i, text in enumerate(batch.column("text")):
        volume += len(text.as_py() or "")
        if volume >= chars:
            yield batch.slice(start, i + 1 - start)
            start, volume = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def predict(docs: DataFrame, samples: Samples) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row; the score is the lead over the second language."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for some in _portions(batch):
                found = model(samples).predict(some.column("text").to_pylist())
                yield from batches(
                    ((i, *f) for i, f in zip(some.column("doc_id").to_pylist(), found, strict=True)), PREDICTED
                )

    return docs.select("doc_id", "text").mapInArrow(run, PREDICTED)


def drop_unidentified(docs: DataFrame, samples: Samples) -> DataFrame:
    """The rows of ``docs`` whose text is in a language, with all their columns.

    Without a learned language, every text with a letter counts as being in one.
    """
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))

    @F.arrow_udf("boolean")
    def identified(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = (model(samples).predict(some.column("text").to_pylist()) for some in _portions(batch))
        return pa.array([name != UNKNOWN for names in found for name, _ in names], pa.bool_())

    # Only texts travel to Python, and only verdicts come back.
    return docs.where(identified("text"))
