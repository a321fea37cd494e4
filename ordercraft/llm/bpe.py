"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word there is exactly one token that can end its
encoding.  An automaton with suffix links over the vocabulary reports the
tokens that end at each position; the one that may stand after the last token
of the shorter prefix is stored.  Following the stored tokens back from the
end of the word gives the exact ids that merging in rank order would give,
without merging.

Null texts count as empty; an empty text has no ids.  Texts of any length are
taken whole.  Strings of special tokens inside a text give their own ids.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from ordercraft.llm.arrow import batches, held

ENCODED = StructType().add("doc_id", LongType()).add("ids", ArrayType(IntegerType())).add("decoded", StringType())


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Bpe:
    """Encoder and decoder of a lower-casing vocabulary whose words end in a suffix.

    ``vocabulary`` is the JSON text of a tokenizer file with NFC and lower-case
    normalisation, a split pattern, byte letters and a word-end suffix.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.ids = dict(model["vocab"])
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.letters = byte_letters()
        self.merged, self.halves = {}, {}
        for left, right in model["merges"]:
            pair = self.ids[left], self.ids[right]
            self.merged[pair] = whole = self.ids[left + right]
            self.halves[whole] = pair
        # A word end is one symbol of its own in the automaton, part of the last letter's token.
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            name = token.removesuffix(self.end) + "\0" if token.endswith(self.end) else token
            self.automaton.add_word(name, (i, len(name)))
        self.automaton.make_automaton()
        self.fits = lru_cache(maxsize=400_000)(self._fits)

    def _fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``: no merge across the border comes first.

        Both tokens are taken apart, the latest merge first.  At each moment
        the two symbols at the border must not merge before one of them is
        taken up inside its own token; of equal merges the leftmost is first.
        """
        left_until = right_until = 1 << 40
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < left_until and across <= right_until:
                return False
            if left > right and left in self.halves:
                left_until, left = left, self.halves[left][1]
            elif right in self.halves:
                right_until, right = right, self.halves[right][0]
            elif left in self.halves:
                left_until, left = left, self.halves[left][1]
            else:
                return True

    def piece(self, piece: str) -> list[int]:
        """Ids of one piece of the split pattern, already normalised."""
        word = piece if piece.isascii() and piece.isprintable() else "".join(map(self.letters.__getitem__, piece.encode()))
        if (whole := self.ids.get(word + self.end)) is not None and len(word) == 1:
            return [whole]
        last: list[tuple[int, int] | None] = [None] * (len(word) + 2)
        for at, (token, size) in self.automaton.iter(word + "\0"):
            stop = at + 1
            if last[stop] is None:
                start = stop - size
                if start == 0 or last[start] is not None and self.fits(last[start][0], token):
                    last[stop] = token, start
        found, at = [], len(word) + 1
        while at:
            token, at = last[at]
            found.append(token)
        return found[::-1]

    def encode(self, text: str) -> list[int]:
        if "<" not in text:
            return self._encode(text)
        found: list[int] = []
        for part in self.cut.split(text):
            found += [self.special[part]] if part in self.special else self._encode(part)
        return found

    def _encode(self, text: str) -> list[int]:
        if not text.isascii():
            # Letters change case one by one: a capital sigma never becomes a final one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return [i for piece in self.pattern.findall(text.lower()) for i in self.piece(piece)]

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


class _Words(dict):
    """Encoded words of a Python worker: ids as bytes, and the decoded text."""

    limit = 400_000
    longest = 64

    def __init__(self, vocabulary: str):
        self.bpe = Bpe(vocabulary)
        self.before: dict[str, tuple[bytes, bytes]] = {}

    def __missing__(self, word: str) -> tuple[bytes, bytes]:
        if (found := self.before.get(word)) is None:
            ids = self.bpe.encode(word)
            found = np.array(ids, np.int32).tobytes(), self.bpe.decode(ids).encode()
        if len(word) <= self.longest:  # longer ones hardly ever come back, and would fill the memory
            self[word] = found
        return found

    def age(self) -> None:
        """Once half full, forget what was not asked for since the last time."""
        if len(self) >= self.limit // 2:
            self.before = dict(self)
            self.clear()


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every whole ``text`` and decode its ids again: ``doc_id, ids, decoded`` of every row."""
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = held(("words", shared.value), lambda: _Words(shared.value))

        def rows():
            for batch in parts:
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                    words.age()
                    # White space gives no ids, so it leaves no trace in the decoded text either.
                    found = [words[w] for w in (text.as_py() or "").replace("\n", " ").split(" ") if w]
                    ids = b"".join([ids for ids, _ in found])
                    decoded = b" ".join([back for ids, back in found if ids])
                    yield doc_id.as_py(), np.frombuffer(ids, np.int32), decoded

        yield from batches(rows(), ENCODED, 64)

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)
