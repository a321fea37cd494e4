"""Log probability of texts under a bigram model with Katz backoff.

Counts of words and word pairs are discounted after Good and Turing.  What
the seen followers of a word give up goes to all other words by their own
probability, scaled by a backoff weight that makes the distribution of every
word sum to one.  Words never seen in training share the mass that seen words
give up.

The corpus is cut into chunks, stored once with a small word list each.  A
chunk asks for the totals of the keys it holds: counts of its words, counts of
its pairs, and the sums behind the backoff weight of each word.  Equal keys of
all chunks meet in one task, are summed, and the totals go back to a table
partitioned by chunk.  So no task holds more than a chunk or a slice of the
keys, and a word that fills a third of the corpus is one number per chunk.

Letters A to Z are lower-cased; words end at ASCII white space.  Every text
has an end token, which is all that null and empty texts have.  Without any
training text every word is unseen and has probability 1.  Null ids stay null,
and rows that repeat an id are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.arrow import batches, fresh_dir, single, stored
from ordercraft.llm.exchange import KEYS_PER_TASK, LARGEST, answer, load_chunk, pack, save_chunk, spread, totals, unpack
from ordercraft.llm.hashing import mixed, span_hashes

CHUNK_TOKENS = 800_000
#: Counts above ``LARGEST`` are discounted by this much, smaller ones after Good and Turing.
HALF = 0.5
END, START = np.uint64(1), np.uint64(2)

_CHUNK = "chunk long, n_tokens long, n_words long"
_SCORED = (
    "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, then the end token."""
    data = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not data:
        return np.array([END])
    letters = np.frombuffer(data, np.uint8)
    gaps = np.flatnonzero(letters == 32)
    return np.append(span_hashes(letters, np.append(0, gaps + 1), np.append(gaps, len(data))), END)


def _chunks(parts: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Save documents (``doc_id, text, known``) as chunks and list them."""

    def rows():
        ids, known, texts, held = [], [], [], 0

        def packed():
            found, tokens = np.unique(np.concatenate([*texts, [START]]), return_inverse=True)
            content = {
                "ids": np.array([i or 0 for i in ids], "<i8").tobytes(),
                "named": np.array([i is not None for i in ids], np.uint8).tobytes(),
                "known": np.array(known, np.uint8).tobytes(),
                "lengths": np.array([len(t) for t in texts], "<i8").tobytes(),
                "words": pack(found),
                "tokens": pack(tokens[:-1].astype("<u4")),
            }
            yield save_chunk(folder, content), held, len(found)

        for batch in parts:
            for doc_id, text, trained in zip(*batch.columns, strict=True):
                ids.append(doc_id.as_py())
                texts.append(words(text.as_py()))
                known.append(bool(trained.as_py()))
                held += len(texts[-1])
                if held >= CHUNK_TOKENS:
                    yield from packed()
                    ids, known, texts, held = [], [], [], 0
        if ids:
            yield from packed()

    yield from batches(rows(), _CHUNK, 1)


class Chunk:
    """A chunk with its words and its distinct word pairs, both in order of their keys."""

    def __init__(self, folder: str, chunk: int):
        self.chunk, row = chunk, load_chunk(folder, chunk)
        ids, named = np.frombuffer(row["ids"], "<i8").tolist(), np.frombuffer(row["named"], np.uint8).tolist()
        self.ids = [i if n else None for i, n in zip(ids, named, strict=True)]
        self.known = np.frombuffer(row["known"], np.uint8).astype(bool)
        self.lengths = np.frombuffer(row["lengths"], "<i8")
        self.words = unpack(row["words"], "<u8")
        self.tokens = unpack(row["tokens"], "<u4").astype(np.int64)
        self.trained = np.repeat(self.known, self.lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys, first and second words of the distinct pairs, and each token's pair."""
        before = np.roll(self.tokens, 1)
        before[self.starts] = np.searchsorted(self.words, START)
        both, place = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        first, second = np.divmod(both, len(self.words))
        keys = mixed(self.words[first] * np.uint64(0x9E3779B97F4A7C15) + self.words[second])
        order = np.argsort(keys)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return keys[order], first[order], second[order], rank[place]


class Discounts:
    """Discounted counts from how many keys have each small count."""

    def __init__(self, summary: np.ndarray):
        self.types, self.total = summary[:2]
        n = np.append(0, summary[2:])
        r = np.arange(1, LARGEST + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            cut = (LARGEST + 1) * n[LARGEST + 1] / n[1]
            share = ((r + 1) * n[r + 1] / n[r] / r - cut) / (1 - cut)
        # Small or odd samples can give shares that are no discount; half a count is one everywhere.
        good = np.isfinite(share) & (share > 0) & (share < 1)
        self.small = np.append(0, np.where(good, share * r, r - HALF))
        self.freed = (n[r] * (r - self.small[1:])).sum() + HALF * (self.types - n[r].sum())

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        small = np.minimum(counts, LARGEST).astype(int)
        return np.where(counts > LARGEST, counts - HALF, self.small[small])


def score(docs: DataFrame, is_training: Column) -> DataFrame:
    """Score every text with a model learnt from the rows where ``is_training`` holds.

    ``base_score`` is the add-one unigram score for comparison; both are log10.
    """
    folder = fresh_dir(docs.sparkSession, "backoff-model")
    rows = docs.select("doc_id", "text", is_training.alias("known"))
    chunks = stored(rows.mapInArrow(lambda parts: _chunks(parts, folder), _CHUNK), f"{folder}/chunks")
    volume = chunks.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    few = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair_slices, word_slices = (max(few, (n or 0) // KEYS_PER_TASK) for n in volume)
    chunks = spread(chunks)

    def ask_words(row: dict) -> tuple[np.ndarray, np.ndarray]:
        c = Chunk(folder, row["chunk"])
        return c.words, np.bincount(c.tokens[c.trained], minlength=len(c.words))[None]

    def ask_pairs(row: dict) -> tuple[np.ndarray, np.ndarray]:
        c = Chunk(folder, row["chunk"])
        keys, _, _, place = c.pairs()
        return keys, np.bincount(place[c.trained], minlength=len(keys))[None]

    one = Discounts(totals(chunks, ask_words, word_slices, f"{folder}/words"))
    two = Discounts(totals(chunks, ask_pairs, pair_slices, f"{folder}/pairs"))
    unseen = one.freed / one.total if one.total else 1.0

    def looked_up(c: Chunk):
        """Counts and probabilities of the chunk's words, its pairs, and their probabilities where seen."""
        counts = answer(f"{folder}/words", c.chunk, 1)[0]
        alone = np.where(counts > 0, one(counts) / max(one.total, 1), unseen)
        _, first, second, place = c.pairs()
        pairs, owned = answer(f"{folder}/pairs", c.chunk, 1)
        # A text starts as often as one ends.
        histories = counts.copy()
        histories[np.searchsorted(c.words, START)] = counts[np.searchsorted(c.words, END)]
        seen = np.where(pairs > 0, two(pairs) / np.maximum(histories[first], 1), 0)
        return counts, alone, histories, first, second, place, seen, owned > 0

    def ask_weights(row: dict) -> tuple[np.ndarray, np.ndarray]:
        c = Chunk(folder, row["chunk"])
        _, alone, _, first, second, _, seen, owned = looked_up(c)
        mine = owned & (seen > 0)
        n = len(c.words)
        # Single precision would lose what a frequent word with one follower gives up.
        return c.words, np.array([np.bincount(first[mine], p[mine], n) for p in (seen, alone[second])])

    totals(chunks, ask_weights, word_slices, f"{folder}/weights")

    def evaluate(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for row in single(batch):
                c = Chunk(folder, row["chunk"])
                counts, alone, histories, first, second, place, seen, _ = looked_up(c)
                given, covered, _ = answer(f"{folder}/weights", c.chunk, 2)
                weight = np.where(histories > 0, np.maximum(1 - given, 1e-12) / np.maximum(1 - covered, 1e-12), 1)
                pair = np.log10(np.where(seen > 0, seen, weight[first] * alone[second]))
                base = np.log10((counts + 1) / (one.total + one.types + 1))

                def summed(x: np.ndarray, starts=c.starts) -> list:
                    return np.add.reduceat(x, starts).tolist()

                known = summed((counts[c.tokens] > 0).astype(np.int64))
                total = [int(one.total)] * len(c.ids)
                yield from batches(
                    zip(c.ids, c.known.tolist(), c.lengths.tolist(), known, total, summed(base[c.tokens]), summed(pair[place]), strict=True),
                    _SCORED,
                )

    return chunks.mapInArrow(evaluate, _SCORED)
