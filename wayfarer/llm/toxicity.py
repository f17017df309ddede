"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.text import STEP, map_text
from wayfarer.session import ship_package
from wayfarer.sources.tables import read_table

# Lengths of the n-grams. The long ones tell words apart in languages whose words share short parts.
SHORTEST, LONGEST = 3, 8
TABLE_BITS = 22
# Labelled texts to learn from, at most so many of each class. They are read whole.
TEXTS_PER_CLASS = 2_000
# n-grams of fewer labelled texts than this carry no weight.
MIN_TEXTS = 5
# Nor do n-grams whose number of toxic texts is within so many standard deviations of chance.
MIN_DEVIATION = 3
ROUNDS = 60
CHAR_HASHES = np.random.default_rng(5).integers(0, 1 << 63, 0x110000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class LinearModel:
    """Hash-table places of the n-grams that count, in order, a weight for each, and a constant, in log-odds."""

    places: np.ndarray
    weights: np.ndarray
    constant: float

    @cached_property
    def counts(self) -> np.ndarray:
        counts = np.zeros(1 << TABLE_BITS, bool)
        counts[self.places] = True
        return counts

    def found(self, text: str | None) -> np.ndarray:
        """Which of the model's n-grams a text holds, each once."""
        places = ngrams(text)
        return np.searchsorted(self.places, np.unique(places[self.counts[places]]))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        found = [self.found(t) for t in texts]
        odds = np.array([self.weights[f].sum(dtype=float) / max(1, len(f)) ** 0.5 for f in found]) + self.constant
        return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def ngrams(text: str | None) -> np.ndarray:
    """Hash-table places of all lower-case character n-grams of a text."""
    chars = CHAR_HASHES[np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)]
    labels, parts = chars, [np.zeros(0, np.int32)]
    for n in range(2, min(LONGEST, len(chars)) + 1):
        labels = labels[:-1] * np.uint64(STEP) + chars[n - 1:]
        if n >= SHORTEST:
            parts.append((labels >> np.uint64(64 - TABLE_BITS)).astype(np.int32))
    return np.concatenate(parts)


def telling_ngrams(texts: list[str | None], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the n-grams that toxic texts hold more or less often than chance explains, and their log-count ratios."""
    held = np.zeros((2, 1 << TABLE_BITS), np.int32)
    for text, kind in zip(texts, toxic.astype(int)):
        held[kind, np.unique(ngrams(text))] += 1
    n, n_toxic = len(texts), toxic.sum()
    places = np.flatnonzero(held.sum(axis=0) >= MIN_TEXTS)
    without, with_toxic = held[:, places]
    total = without + with_toxic
    expected = total * (n_toxic / n)
    spread = np.sqrt(expected * (1 - n_toxic / n) * (1 - total / n))
    telling = np.abs(with_toxic - expected) > MIN_DEVIATION * spread
    ratio = np.log((with_toxic + 1) / (n_toxic + 2)) - np.log((without + 1) / (n - n_toxic + 2))
    return places[telling].astype(np.int32), ratio[telling]


def fit(texts: list[str | None], toxic: np.ndarray, prior: float) -> LinearModel:
    """Logistic regression on the presence of telling n-grams, each feature scaled by its log-count ratio.

    A text's features are divided by the root of their number, so that long
    and short texts weigh alike.
    ``prior`` is the log-odds of toxic texts among all labelled ones; the
    sample's own share of them is taken out of the constant.
    """
    places, ratio = telling_ngrams(texts, toxic)
    model, size, n = LinearModel(places, ratio, 0.0), len(places), len(texts)
    found = [model.found(t) for t in texts]
    sizes = np.array([len(f) for f in found])
    which, row = np.concatenate(found), np.repeat(np.arange(n), sizes)
    values = ratio[which] / np.sqrt(sizes)[row]
    weights, constant = np.zeros(size), 0.0
    moves, constant_moves = np.full(size, 1e-12), 1e-12
    for _ in range(ROUNDS):  # gradient steps, each weight with its own step size
        odds = np.bincount(row, weights[which] * values, n) + constant
        error = (1 / (1 + np.exp(-np.clip(odds, -700, 700))) - toxic) / n
        slope = np.bincount(which, error[row] * values, size) + 1e-4 * weights
        moves += slope**2
        weights -= 0.3 * slope / np.sqrt(moves)
        constant_moves += error.sum() ** 2
        constant -= 0.3 * error.sum() / np.sqrt(constant_moves)
    sampled = np.log(toxic.sum() / (n - toxic.sum()))
    return LinearModel(places, (weights * ratio).astype(np.float32), float(constant + prior - sampled))


def train(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> LinearModel:
    """Learn from labelled documents: ``labels`` has doc_id and ``toxic`` (0 or 1; nulls are left out).

    At most ``texts_per_class`` texts of each class are used, chosen by a hash
    of doc_id, and fitted in one task. Without texts of both classes the model
    scores every text practically 0.
    """
    ship_package(docs.sparkSession)
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    nothing = LinearModel(np.zeros(0, np.int32), np.zeros(0, np.float32), -np.inf)
    if len(counts) < 2:
        return nothing
    sample = None
    for kind in (0, 1):
        part = known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_class)
        sample = part if sample is None else sample.union(part)
    # The sample has a fixed bound, so it can be sent to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")

    prior = float(np.log(counts[1] / counts[0]))

    def learn(table):
        toxic = table.column("toxic").to_numpy().astype(float)
        model = nothing
        if 0 < toxic.sum() < len(toxic):
            model = fit(table.column("text").to_pylist(), toxic, prior)
        return pa.table({"places": [model.places.tobytes()], "weights": [model.weights.tobytes()],
                         "constant": [model.constant]})

    rows = texts.groupBy().applyInArrow(learn, "places BINARY, weights BINARY, constant DOUBLE").collect()
    if not rows:
        return nothing
    return LinearModel(np.frombuffer(rows[0]["places"], np.int32), np.frombuffer(rows[0]["weights"], np.float32),
                       rows[0]["constant"])


def score_documents(docs: DataFrame, model: LinearModel) -> DataFrame:
    """doc_id and ``score``, 0 to 1, of every document's whole text.

    A null text counts as empty and gets the score of a text without n-grams.
    """
    def score(part):
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text").to_pylist()))],
                                          names=["doc_id", "score"])

    return map_text(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), score, "doc_id BIGINT, score DOUBLE")


def without_toxic(docs: DataFrame, model: LinearModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    def keep(part):
        return part.filter(pa.array(model.scores(part.column("text").to_pylist()) < threshold))

    return map_text(docs, keep, docs.schema)


def held_out() -> Column:
    """A fifth of the documents, by a checksum of doc_id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision for every document, learnt without the held-out fifth."""
    docs = read_table(spark, root, "documents")
    model = train(docs, read_table(spark, root, "labels").where(~held_out()))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
