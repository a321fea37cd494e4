"""Toxicity categories by a chain of linear classifiers.

Each category has a logistic model over the words, word stems and symbol runs of a text.
The models stand in a chain: a later one also sees the probabilities that the
earlier ones give.  While training, those probabilities come from models that
have not seen the document (out of fold), so a later model learns how far an
earlier one can be trusted on new text.

The models learn from a bounded random sample of labelled documents and score
every whole text.  A null or empty text has no words; its probabilities are
those of the models' constants.  Without labelled rows every probability is 0.
Null labels are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.arrow import batches

#: Labelled documents that the models learn from, at most about this many.
SAMPLE_ROWS = 6000
FOLDS = 4
#: A word is a feature if it tells a category apart by so many standard errors.
LEAST_Z = 5.0
MOST_TERMS = 500
STEMS = (4, 6)
TERMS = re.compile(r"[^\W\d_]+|[^\w\s]+")


def terms(text: str | None) -> set[str]:
    """Distinct lower-case words, runs of symbols, and stems of words: ``start-``.

    Stems carry over to inflected and compound words that no labelled text has.
    """
    words = set(TERMS.findall((text or "").lower()))
    return words.union(*[{w[:n] + "-" for w in words if len(w) > n} for n in STEMS])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a logistic model by Newton steps; the last column of ``x`` is constant."""
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        weights -= np.linalg.solve(curve, slope)
    return weights


class Chain:
    """Classifiers for ``names`` in turn, learnt from term sets and a 0/1 column for each name."""

    def __init__(self, names: list[str], telling: list[str], docs: list[set[str]], labels: np.ndarray):
        self.names = names
        self.terms = {t: i for i, t in enumerate(telling)}
        x = self.features(docs)
        fold = np.arange(len(docs)) % FOLDS
        self.weights = []
        for y in labels.T:
            self.weights.append(fit(x, y))
            unseen = np.zeros(len(docs))
            for f in range(FOLDS):
                if (own := fold == f).any() and not own.all():
                    unseen[own] = _sigmoid(x[own] @ fit(x[~own], y[~own]))
            x = np.column_stack((unseen, x))

    def features(self, docs: list[set[str]]) -> np.ndarray:
        x = np.zeros((len(docs), len(self.terms) + 1))
        x[:, -1] = 1
        for row, words in zip(x, docs, strict=True):
            for t in words & self.terms.keys():
                row[self.terms[t]] = 1
        return x

    def predict(self, docs: list[set[str]]) -> np.ndarray:
        """A probability per document and category."""
        x, found = self.features(docs), []
        for weights in self.weights:
            found.append(_sigmoid(x @ weights))
            x = np.column_stack((found[-1], x))
        return np.column_stack(found)


def _with_terms(texts: DataFrame, only: frozenset[str] | None = None) -> DataFrame:
    """``texts`` with the terms of each text, or those in ``only``, in place of it."""

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            found = [terms(t.as_py()) if only is None else terms(t.as_py()) & only for t in batch.column("text")]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(["\n".join(sorted(f)) for f in found], pa.string()))

    return texts.mapInArrow(read, texts.schema)


def telling_terms(texts: DataFrame, names: list[str]) -> list[str]:
    """The ``MOST_TERMS`` best terms whose share of documents differs between a category and the rest."""
    docs = _with_terms(texts)
    n = texts.agg(F.count("*").alias("_rows"), *[F.sum(c).alias(c) for c in names]).first()
    counts = docs.select(F.explode(F.split("text", "\n")).alias("term"), *names).groupBy("term").agg(
        F.count("*").alias("_rows"), *[F.sum(c).alias(c) for c in names]
    )
    share = F.col("_rows") / n["_rows"]
    found = []
    for c in names:
        inside, outside = max(n[c] or 0, 1), max(n["_rows"] - (n[c] or 0), 1)
        error = F.sqrt(share * (1 - share) * (1 / inside + 1 / outside))
        found.append(F.coalesce(F.abs(F.col(c) / inside - (F.col("_rows") - F.col(c)) / outside) / F.nullif(error, F.lit(0)), F.lit(0.0)))
    best = counts.where("_rows >= 5 and term != ''").select("term", F.greatest(*found, F.lit(0.0)).alias("z"))
    return sorted(r["term"] for r in best.where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "term").limit(MOST_TERMS).collect())


def train(docs: DataFrame, labels: DataFrame, names: list[str], rows: int = SAMPLE_ROWS) -> Chain | None:
    """Learn a chain for the 0/1 columns ``names`` of ``labels``, about ``rows`` documents at random."""
    known = labels.select("doc_id", *[F.col(n).cast("double").alias(n) for n in names]).dropna()
    share = rows / max(known.count(), 1)
    place = F.xxhash64(F.lit(5), "doc_id").bitwiseAND(F.lit((1 << 40) - 1)) / float(1 << 40)
    drawn = F.broadcast(known.where(place < share))  # no more than the sample's rows
    texts = docs.select("doc_id", "text").join(drawn, "doc_id")
    telling = telling_terms(texts, names) if share else []
    sample = sorted(_with_terms(texts, frozenset(telling)).collect())
    if not sample:
        return None
    return Chain(names, telling, [set(r["text"].split("\n")) for r in sample], np.array([r[2:] for r in sample]))


def score(docs: DataFrame, chain: Chain | None, names: list[str]) -> DataFrame:
    """``doc_id`` and a probability per category, named ``p_<name>``, of every row."""
    schema = ", ".join(["doc_id long", *[f"p_{n} double" for n in names]])
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = shared.value
        for batch in parts:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                ids = some.column("doc_id").to_pylist()
                if chain is None:
                    found = np.zeros((len(ids), len(names)))
                else:  # only the terms that count are kept of each text
                    found = chain.predict([terms(t.as_py()) & chain.terms.keys() for t in some.column("text")])
                yield from batches(((i, *p) for i, p in zip(ids, found.tolist(), strict=True)), schema)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
