"""Token ids of whole texts, encoding each distinct word once per worker.

White space always separates tokens of the supported vocabularies, so the ids
of a text are the ids of its words in a row.  Words follow a long-tailed
distribution: nearly all of a corpus is answered from a bounded cache.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

CACHED_WORDS = 600_000
#: Longer words are not kept: they hardly ever come back, and texts without spaces are full of them.
LONGEST_CACHED = 64
#: Texts are taken together until they have this many bytes, as they share most of their words.
GROUP_BYTES = 8 << 20
#: Words handed to the library at once: what it returns takes far more memory than the ids.
AT_ONCE = 250
#: Python and every version of the library agree which signs below are letters, so punctuation behind can be cut off.
SETTLED = "\u0500"


class WordIds(dict):
    """Maps a word to its ids as little-endian unsigned integers of ``dtype``.

    Most words are letters, perhaps with punctuation behind.  Their stems are
    encoded many at a time as one text, which is cheaper than one by one, and
    cut where a token ends a word.
    """

    def __init__(self, tokenizer: Tokenizer, word_end: str, dtype: str, limit: int = CACHED_WORDS):
        self.tokenizer, self.dtype, self.limit = tokenizer, dtype, limit
        # Lower-case Latin letters stay as they are when normalised, so their stems skip that.
        self.normal = Tokenizer.from_str(tokenizer.to_str())
        self.normal.normalizer, self.normal.pre_tokenizer = None, WhitespaceSplit()
        self.before: dict[str, bytes] = {}
        self.ends = np.zeros(tokenizer.get_vocab_size(), bool)
        for token, i in tokenizer.get_vocab().items():
            self.ends[i] = token.endswith(word_end)

    def _encode(self, words: list[str]) -> None:
        for i in range(0, len(words), AT_ONCE):
            some = words[i : i + AT_ONCE]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self[word] = np.array(found.ids, self.dtype).tobytes()

    def _encode_joined(self, stems: list[str], tokenizer: Tokenizer) -> None:
        for i in range(0, len(stems), AT_ONCE):
            some = stems[i : i + AT_ONCE]
            ids = np.array(tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, self.dtype)
            cuts = (np.flatnonzero(self.ends[ids]) + 1) * ids.itemsize
            if len(cuts) != len(some):  # Python knows newer letters than the library
                self._encode(some)
                continue
            data, at = ids.tobytes(), 0
            for stem, cut in zip(some, cuts.tolist(), strict=True):
                self[stem], at = data[at:cut], cut

    def _learn(self, words: list[str]) -> None:
        parts, others = {}, set()
        for word in words:
            if len(word) > LONGEST_CACHED:
                self._encode([word])
                continue
            stem = word.rstrip(punctuation)
            lower = stem.lower()  # a dotted capital I becomes a letter and a mark
            if lower.isalpha() and (stem == word or max(stem) < SETTLED):
                parts[word] = lower if stem.isascii() else stem, word[len(stem) :]
            else:
                others.add(word)
        stems = {stem for stem, _ in parts.values() if stem not in self}
        self._encode_joined([s for s in stems if s.isascii()], self.normal)
        self._encode_joined([s for s in stems if not s.isascii()], self.tokenizer)
        self._encode(list(others.union(tail for _, tail in parts.values() if tail not in self)))
        for word, (stem, tail) in parts.items():
            self[word] = self[stem] + self[tail]

    def _group(self, texts: pa.Array) -> Iterator[bytes]:
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self) >= self.limit // 2:  # words not asked for again until the next time are forgotten then
            self.before = dict(self)
            self.clear()
        unknown = [w for w in words if w not in self]
        self.update({w: self.before[w] for w in unknown if w in self.before})
        if new := [w for w in unknown if w not in self]:
            self._learn(new)
        ids = pa.array(map(self.__getitem__, words), pa.large_binary()).take(coded.indices)
        for word in new:
            if len(word) > LONGEST_CACHED:
                del self[word]
        # The ids of all texts now lie one behind the other.
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[split.offsets.to_numpy()].tolist()
        for start, stop in zip(ends, ends[1:], strict=False):
            yield data[start:stop].to_pybytes()

    def texts(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each whole text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        groups = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // GROUP_BYTES
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
        for start, stop in zip(edges, edges[1:], strict=False):
            yield from self._group(texts[start:stop])

    def text(self, text: str | None) -> bytes:
        """The ids of one whole text."""
        return next(self.texts(pa.array([text], pa.string())))


@lru_cache(maxsize=2)
def word_ids(vocabulary: str, dtype: str) -> WordIds:
    """The cache of a tokenizer given as JSON text, kept by a Python worker between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordIds(tokenizer, json.loads(vocabulary)["model"]["end_of_word_suffix"], dtype)
