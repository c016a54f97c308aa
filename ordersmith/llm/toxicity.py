"""Score documents for insults with a subsequence string kernel.

The kernel compares two words by the letter triples that they share in order.
Triples may have gaps, which weigh less the wider they are, so an insult with
inserted or dropped characters stays close to the plain one.  Runs of very short words
are also read as one word, as an insult may be spelt with spaces.  A support vector
machine learns on the kernel's values at landmark words (Nyström's method).

Only whole documents carry labels.  Every word of a clean document's sentences is an
example of class 0, except for those that turn up in new sentences of toxic documents
far more often than in clean ones; these are examples of class 1.  A document's score
comes from its two most insulting words: one that is plainly an insult is enough, while
words that are only close to insults count from the second on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.tables import held_out, labelled_sample
from ordersmith.llm.words import Words, slices

#: Labelled documents to learn from, at most; half of them toxic.
TRAINING_ROWS = 6000
LANDMARKS = 192
EXAMPLES = 6000
TOXIC_FROM = 0.5
#: An insult has so many different neighbours in toxic documents, and is so many times as
#: frequent there as in clean ones.
CONTEXTS, TIMES = 3, 5
#: Most documents are clean, so a share of them found by mistake weighs more than as large a
#: share of toxic ones missed.
CLEAN_WEIGHT = 3
#: Words expected among the insults by chance, at most.
BY_CHANCE = 0.05
#: Places of a triple's second and third letter after the first, and their weight.
GAPS = {(1, 2): 1.0, (1, 3): 0.6, (2, 3): 0.6, (1, 4): 0.36, (2, 4): 0.36, (3, 4): 0.36}

#: Letters are numbered from 1.  Look-alikes count as letters, other signs as nothing,
#: and a letter outside ASCII by its last byte.
_LETTERS = np.zeros(256, np.int64)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(1, 27)
for _sign, _letter in zip("0134578@$", "oieastbas"):
    _LETTERS[ord(_sign)] = ord(_letter) - 96
_LETTERS[128:192] = 27 + np.arange(64) % 35
#: Marks of a word, so that the beginning of an insult isn't taken for the whole.
ENDING, BEGINNING = 62, 63

#: Three or more neighbouring words of one character, and of one or two.
RUNS = [re.compile(rf"(?<!\S)\S{{1,{size}}}(?!\S)(?:\s++\S{{1,{size}}}(?!\S)){{2,}}+") for size in (1, 2)]


def with_joined_runs(text: str) -> str:
    """``text``, followed by its runs of very short words, each written as one word."""
    joined = {"".join(run.split()) for runs in RUNS for run in runs.findall(text)}
    return "\n".join([text, *sorted(joined)]) if joined else text


class Triples:
    """Letter triples of some words of a slice of texts."""

    def __init__(self, words: Words, chosen: np.ndarray):
        # With the bytes around a word, which stand for its beginning and its end.
        starts, sizes = words.starts[chosen] - 1, (words.ends - words.starts)[chosen] + 2
        ends = np.cumsum(sizes)
        at = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        letters = _LETTERS[words.data[at]]
        letters[ends - sizes], letters[ends - 1] = BEGINNING, ENDING
        kept = letters > 0
        self.count = len(chosen)
        self.letters = np.append(letters[kept], np.zeros(4, np.int64))
        self.word = np.append(np.repeat(np.arange(len(chosen)), sizes)[kept], np.full(4, -1))

    def sums(self, table: np.ndarray | None) -> np.ndarray:
        """Per word: the weighted sum of table values, or of squared weights."""
        n = len(self.letters) - 4
        total = np.zeros(n)
        first = self.letters[:n] << 12
        for (j, k), weight in GAPS.items():
            whole = self.word[:n] == self.word[k:n + k]
            if table is None:
                total += whole * weight ** 2
            else:
                total += whole * (weight * table[
                    first | self.letters[j:n + j] << 6 | self.letters[k:n + k]])
        return np.bincount(self.word[:n], total, self.count)

    def table(self, word: int) -> np.ndarray:
        """The weights of one word's triples."""
        out = np.zeros(1 << 18, np.float32)
        own = np.flatnonzero(self.word == word)
        letters = self.letters[own]
        for (j, k), weight in GAPS.items():
            n = len(letters) - k
            if n > 0:
                np.add.at(out, letters[:n] << 12 | letters[j:n + j] << 6 | letters[k:], weight)
        return out


@dataclass
class ToxicityModel:
    """The machine as one weight per triple.

    A text is toxic if its most insulting word lies above ``alone``, or another one
    above ``second``.
    """

    table: np.ndarray
    bias: float
    alone: float
    second: float
    steepness: float = 8.0

    def words(self, triples: Triples) -> np.ndarray:
        norm = np.sqrt(triples.sums(None))
        return np.where(norm > 0, triples.sums(self.table) / np.maximum(norm, 1e-9) + self.bias, -2.0)

    def worst(self, texts: list[str]) -> np.ndarray:
        """Values of the two most insulting different words of each text; -2 where it has none."""
        out = [np.zeros((0, 2))]
        for _, encoded in slices([with_joined_runs(t) for t in texts]):
            words = Words(encoded)
            _, first, each = np.unique(words.hashes, return_index=True, return_inverse=True)
            text = np.repeat(np.arange(len(encoded)), np.diff(words.bounds))
            pairs = np.unique(text * len(first) + each)
            text, value = pairs // max(len(first), 1), self.words(Triples(words, first))[pairs % max(len(first), 1)]
            order = np.lexsort((-value, text))
            text, value = text[order], value[order]
            top = np.full((len(encoded), 2), -2.0)
            begins = np.searchsorted(text, np.arange(len(encoded) + 1))
            for rank in (0, 1):
                known = begins[:-1] + rank < begins[1:]
                top[known, rank] = value[begins[:-1][known] + rank]
            out.append(top)
        return np.concatenate(out)

    def scores(self, texts: list[str]) -> np.ndarray:
        above = (self.worst(texts) - (self.alone, self.second)).max(axis=1)
        return 1 / (1 + np.exp(-self.steepness * above))


def _machine(values: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.hstack([values, np.ones((len(values), 1))])
    y = np.where(truth, 1.0, -1.0)
    share = np.where(truth, 0.5 / max(truth.sum(), 1), 0.5 / max((~truth).sum(), 1))
    w = np.zeros(x.shape[1])
    for _ in range(25):
        active = y * (x @ w) < 1
        a = x[active] * share[active, None]
        w = np.linalg.solve(a.T @ x[active] + 1e-4 * np.eye(x.shape[1]), a.T @ y[active])
    return w


def _insults(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Which words are insults, by their contexts in toxic and in clean documents.

    Evidence is the likelihood ratio of two rates against a common one.  The more words
    are tried, the more of it chance can give, which grows with their logarithm only.
    """
    part = toxic.sum() / max(toxic.sum() + clean.sum(), 1)
    both = toxic + clean
    evidence = (toxic * np.log(np.maximum(toxic, 1) / np.maximum(both * part, 1e-9))
                + clean * np.log(np.maximum(clean, 1) / np.maximum(both * (1 - part), 1e-9)))
    tried = max((both >= CONTEXTS).sum(), 1)
    return ((toxic >= CONTEXTS) & (toxic * (1 - part) >= TIMES * clean * part)
            & (evidence >= np.log(tried / BY_CHANCE)))


def learn(texts: list[str], toxic: list[bool]) -> ToxicityModel | None:
    """Fit a model to labelled documents; None if no insult stands out."""
    encoded = [with_joined_runs(t).encode("utf-8", "surrogatepass") for t in texts]
    words, label = Words(encoded), np.array(toxic, bool)
    in_toxic = np.repeat(label, np.diff(words.bounds))
    before = np.append(np.uint64(0), words.hashes[:-1])
    kinds, first, each = np.unique(words.hashes, return_index=True, return_inverse=True)
    in_clean = np.bincount(each[~in_toxic], minlength=len(kinds))

    def contexts(of: np.ndarray) -> np.ndarray:
        # Copies of a document repeat its rare words beside the same neighbours.
        pairs = np.unique(np.stack([each[of].astype(np.uint64), before[of]]), axis=1)
        return np.bincount(pairs[0].astype(np.int64), minlength=len(kinds))

    seen = contexts(in_toxic)
    insulting = _insults(seen, contexts(~in_toxic))
    insults, clean = np.flatnonzero(insulting), np.flatnonzero((in_clean > 0) & ~insulting)
    if not len(insults) or not len(clean):
        return None
    insults = insults[np.argsort(-seen[insults], kind="stable")][:EXAMPLES]
    plain = clean[np.argsort(kinds[clean])][:EXAMPLES]  # by hash, that is at random
    everything = Triples(words, first[clean])
    model = None
    for _ in range(3):
        chosen = np.concatenate([insults, plain])
        truth = np.arange(len(chosen)) < len(insults)
        triples = Triples(words, first[chosen])
        norm = np.sqrt(np.maximum(triples.sums(None), 1e-9))
        marks = np.concatenate([np.flatnonzero(truth)[:LANDMARKS // 2],
                                np.flatnonzero(~truth)[-LANDMARKS // 2:]])
        tables = [triples.table(m) / norm[m] for m in marks]
        kernel = np.stack([triples.sums(t) / norm for t in tables], axis=1)
        size, vectors = np.linalg.eigh(kernel[marks])
        root = vectors / np.sqrt(np.maximum(size, 1e-3)) @ vectors.T
        w = _machine(kernel @ root, truth)
        weights = root @ w[:-1]
        table = sum(t * np.float32(v) for t, v in zip(tables, weights))
        model = ToxicityModel(table.astype(np.float32), float(w[-1]), 0.0, 0.0)
        # The clean words that look most like insults are the next examples.
        hard = clean[np.argsort(-model.words(everything))[:EXAMPLES // 4]]
        plain = np.unique(np.concatenate([plain, hard]))
        plain = np.concatenate([np.setdiff1d(plain, hard), hard])
    model.alone, model.second = _limits(model.worst(texts), label)
    return model


def _limits(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Limits for the most insulting word and the one after it with the fewest errors.

    Of equally good limits the middle ones are taken, none above the values that occur.
    """
    tried = np.linspace(-1.5, 0.01 + max(worst.max(), 0.0), 161)
    missed = np.zeros((len(tried), len(tried)))
    for i, alone in enumerate(tried):
        found = (worst[:, 0] >= alone)[:, None] | (worst[:, 1:] >= tried)
        missed[i] = (~found[toxic]).mean(axis=0) + CLEAN_WEIGHT * found[~toxic].mean(axis=0)
    best = missed <= missed.min() + 1e-12
    good = np.flatnonzero(best.any(axis=1))
    alone = good[len(good) // 2]
    return float(tried[alone]), float(np.median(tried[best[alone]]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents, in one task.

    If nothing can be learnt, every text scores below one half.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sorted({(t, y) for b in batches for t, y in zip(
            b.column("text").to_pylist(), b.column("label").to_pylist())})
        model = learn([t for t, _ in known], [y == 1 for _, y in known]) if known else None
        if model:
            yield pa.RecordBatch.from_pydict({
                "table": pa.array([model.table.tobytes()], pa.binary()),
                "bias": pa.array([model.bias]), "alone": pa.array([model.alone]),
                "second": pa.array([model.second])})

    sample = labelled_sample(docs, labels, "toxic", rows, per_class=True)
    row = sample.repartition(1).mapInArrow(train, "table binary, bias double, alone double, second double").first()
    if row is None:
        return ToxicityModel(np.zeros(1 << 18, np.float32), 0.0, 1.0, 1.0)
    return ToxicityModel(np.frombuffer(row["table"], np.float32), row["bias"], row["alone"], row["second"])


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    A null text scores as an empty one, which is close to 0.
    """
    model = fit_toxicity(docs, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(list(texts)))

    scored = docs.select("doc_id", score(F.coalesce("text", F.lit(""))).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
