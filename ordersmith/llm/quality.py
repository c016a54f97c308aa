"""Score how well-formed documents are with hashed word n-grams.

Every word gives five features: itself, itself with the word before it, and the
shapes of one, two and three words in a row.  A shape tells letter case, digits,
length, the closing symbol and whether the word repeats the one before.
Features are hashed into a fixed number of weights, which a logistic regression
learns with follow-the-regularised-leader updates.  A score is the sparse dot
product of weights and feature shares of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.tables import held_out, labelled_sample
from ordersmith.llm.words import Words, mix, slices

WEIGHTS = 1 << 18
#: Labelled documents to learn from, at most.
TRAINING_ROWS = 6000
#: A document is kept when its score reaches this value.
KEEP_FROM = 0.3
#: Feature shares are multiplied by this, so that one update moves a score visibly.
SCALE = 8.0
EPOCHS = 4


def _shapes(words: Words) -> np.ndarray:
    """A small number per word for its look."""
    data, starts, ends = words.data, words.starts, words.ends

    def count(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(mask, dtype=np.int32)))
        return sums[ends] - sums[starts]

    upper = count((data >= 65) & (data <= 90))
    lower = count((data >= 97) & (data <= 122))
    digits = count((data >= 48) & (data <= 57))
    length = ends - starts
    other = length - upper - lower - digits - count(data >= 128)
    last = data[ends - 1]
    closing = np.select([(last == 46) | (last == 44), last < 48, last < 128, last >= 128],
                        [1, 2, 0, 3], 0)
    case = np.select([(upper > 0) & (lower > 0), upper > 0, lower > 0], [1, 2, 3], 0)
    size = np.searchsorted([2, 4, 8, 16, 32], length, side="right")
    repeats = np.zeros(len(length), np.int64)
    repeats[1:] = words.hashes[1:] == words.hashes[:-1]
    return ((((case * 4 + closing) * 8 + size) * 4 + np.minimum(other, 3)) * 2
            + (digits > 0)) * 2 + repeats


def features(words: Words) -> np.ndarray:
    """Weight numbers of all words: one row for each of the five kinds."""
    n = len(words.hashes)
    before = np.zeros(n, np.uint64)
    before[1:] = words.hashes[:-1]
    shape = mix(_shapes(words).astype(np.uint64) + np.uint64(1))
    one, two = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    one[1:], two[2:] = shape[:-1], shape[:-2]
    # The first words of a text have no words before them.
    firsts = words.bounds[:-1][np.diff(words.bounds) > 0]
    before[firsts] = one[firsts] = two[firsts] = 0
    seconds = firsts[np.flatnonzero(np.diff(np.append(firsts, n)) > 1)] + 1
    two[seconds] = 0
    pair = mix(shape + np.uint64(3) * one)
    kinds = (words.hashes, mix(words.hashes + np.uint64(5) * before), shape, pair,
             mix(pair + np.uint64(7) * two))
    return np.stack([((x + np.uint64(k)) % np.uint64(WEIGHTS)).astype(np.int32)
                     for k, x in enumerate(kinds)])


@dataclass
class QualityModel:
    """Learnt weights; the bias is the score of a text without words."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        out = []
        for _, encoded in slices(list(texts)):
            words = Words(encoded)
            per_word = self.weights[features(words)].sum(axis=0, dtype=np.float64)
            sums = np.concatenate(([0.0], np.cumsum(per_word)))[words.bounds]
            counts = np.maximum(np.diff(words.bounds), 1)
            out.append(self.bias + SCALE * np.diff(sums) / counts)
        z = np.concatenate(out) if out else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def learn(examples: list[tuple[np.ndarray, np.ndarray, int]], alpha: float = 0.3,
          beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> QualityModel:
    """Fit weights to (feature numbers, shares, label) with FTRL-proximal updates.

    The last weight is the bias, a feature that every text has.
    """
    z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(EPOCHS):
        for at, share, label in examples:
            w = weights(at)
            p = 1 / (1 + np.exp(-np.clip(w @ share, -30, 30)))
            g = (p - label) * share
            n_new = n[at] + g * g
            z[at] += g - (np.sqrt(n_new) - np.sqrt(n[at])) / alpha * w
            n[at] = n_new
    w = weights(slice(None))
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def _example(text: str, label: int) -> tuple[np.ndarray, np.ndarray, int]:
    words = Words([text.encode("utf-8", "surrogatepass")])
    at, counts = np.unique(features(words), return_counts=True)
    share = SCALE * counts / max(len(words.hashes), 1)
    return np.append(at, WEIGHTS), np.append(share, 1.0), label


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from at most ``rows`` labelled documents, in one task.

    Without any labelled document every text scores one half.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = sorted(((i, t, y) for b in batches for i, t, y in zip(
            b.column("doc_id").to_pylist(), b.column("text").to_pylist(),
            b.column("label").to_pylist())), key=lambda r: (hash(r[0]) * 2654435761 % 2**32, r[1]))
        model = learn([_example(t, y) for _, t, y in examples])
        yield pa.RecordBatch.from_pydict({
            "weights": pa.array([model.weights.tobytes()], pa.binary()),
            "bias": pa.array([model.bias], pa.float64())})

    sample = labelled_sample(docs, labels, "quality", rows)
    row = sample.repartition(1).mapInArrow(train, "weights binary, bias double").first()
    if row is None:
        return QualityModel(np.zeros(WEIGHTS, np.float32), 0.0)
    return QualityModel(np.frombuffer(row["weights"], np.float32), row["bias"])


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the score of each whole text: 0 to 1, higher for better-formed text.

    A null text scores as an empty one.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return docs.withColumn(column, score(F.coalesce("text", F.lit(""))))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document."""
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_well_formed(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality score reaches ``KEEP_FROM``."""
    scored = score_quality(docs, fit_quality(docs, labels), "_quality_score")
    return scored.where(F.col("_quality_score") >= KEEP_FROM).select(*docs.columns)
