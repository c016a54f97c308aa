"""Find stretches of words that repeat with a fixed period, and drop the repeats.

A run is a longest stretch of words in which each word equals the one ``period`` words
before it, the period being the smallest such number.  It counts from ``MIN_REPEATS``
periods and ``MIN_WORDS`` words on.  Words are runs of characters other than space, tab,
line feed, vertical tab, form feed and carriage return; upper and lower case differ.

Periods below ``SHORT`` are found by comparing each word with the one so many words on.
Longer ones are found at one scale for each power of two.  For periods from ``w`` to
``2 * w - 1``, every stretch of ``2 * w`` words is hashed, and the smallest hash of every
``w`` neighbouring ones is picked.  Inside a run the hashes repeat at the period and at no
shorter distance, so the picked ones do too: two equal picked hashes in a row tell a period,
and comparing words to both sides tells where the run begins and ends.

A null or empty text has no words and no runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordersmith.llm.words import Words, mix, slices

MIN_REPEATS = 4
MIN_WORDS = 6
SHORT = 8

RESULT = ("doc_id {}, n_runs long, start long, length long, period long, exponent_milli long, "
          "runs_sha256 string, collapsed_sha256 string, collapsed string")


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the longest stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], same, [False]))))
    return edges[0::2], edges[1::2]


def _reach(left: np.ndarray, right: np.ndarray) -> int:
    """How many values two arrays have in common from their beginnings on."""
    size = min(len(left), len(right))
    left, right, done, step = left[:size], right[:size], 0, 64
    while done < size:
        differ = left[done:done + step] != right[done:done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = min(size, done + step), step * 2
    return size


def _seeds(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of picked hashes that return, and the distance to their next return."""
    places = np.uint64((1 << len(hashes).bit_length()) - 1)
    # The low bits hold the position, so that the smallest value tells where it stands.
    least = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window:  # windows are powers of two
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    picked = np.unique(least & places).astype(np.int64)
    order = picked[np.argsort(hashes[picked], kind="stable")]
    again = hashes[order[:-1]] == hashes[order[1:]]
    return order[:-1][again], (order[1:] - order[:-1])[again]


def find_runs(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows of ``start, length, period`` for all runs among ``words``, by start and period.

    ``words`` are hashes of the words of one or many texts, longest text first, with a
    value that occurs once behind each text; ``counts`` tells the words of each text.
    """
    found = {}  # (start, end) of a run -> its smallest period

    def add(start: int, end: int, period: int) -> None:
        if end - start >= max(MIN_WORDS, MIN_REPEATS * period):
            found[start, end] = min(period, found.get((start, end), period))

    for period in range(1, min(SHORT, len(words))):
        starts, ends = _stretches(words[period:] == words[:-period])
        enough = ends - starts >= max(MIN_WORDS, MIN_REPEATS * period) - period
        for start, end in zip(starts[enough].tolist(), ends[enough].tolist()):
            add(start, end + period, period)

    hashes, span, window = words, 1, SHORT
    while MIN_REPEATS * window <= counts[0]:
        # Only the first texts are long enough for such periods.
        hashes = hashes[:np.sum(counts[counts >= MIN_REPEATS * window] + 1)]
        while span < 2 * window:
            hashes = mix(hashes[:-span] * np.uint64(3) + hashes[span:])
            span *= 2
        at, periods = _seeds(hashes, window)
        fits = (periods >= window) & (periods < 2 * window)
        at, periods = at[fits], periods[fits]
        order = np.lexsort((at, periods))
        last, end = 0, 0
        for place, period in zip(at[order].tolist(), periods[order].tolist()):
            if period == last and place < end - period:
                continue  # within the run found before
            end = place + period + _reach(words[place:], words[place + period:])
            start = place - _reach(words[:place][::-1], words[:place + period][::-1])
            last = period
            add(start, end, period)
        window *= 2
    runs = [(start, end - start, period) for (start, end), period in found.items()]
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _repeated(runs: np.ndarray, size: int) -> np.ndarray:
    """True for each of ``size`` words that some run holds after its first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _summary(runs: np.ndarray) -> tuple:
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs.tolist())
    digest = hashlib.sha256(lines.encode()).hexdigest()
    if not len(runs):
        return 0, None, None, None, None, digest
    start, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0], -runs[:, 1]))[0]].tolist()
    return len(runs), start, length, period, 1000 * length // period, digest


def _collapse(encoded: list[bytes], keep_text: bool) -> Iterator[tuple]:
    """Summary, digest and text without repeats of each text, in the order given."""
    counted = Words(encoded, fold_case=False)
    counts = np.diff(counted.bounds)
    order = np.argsort(-counts, kind="stable")
    # Every text is followed by a word of its own, so that no run goes on in the next text.
    hashes = np.concatenate([part for i in order.tolist() for part in (
        counted.hashes[counted.bounds[i]:counted.bounds[i + 1]], mix(np.array([i + 1], np.uint64)))])
    runs = find_runs(hashes, counts[order])
    firsts = np.concatenate(([0], np.cumsum(counts[order] + 1)))
    cuts = np.searchsorted(runs[:, 0], firsts)
    places = np.argsort(order)
    for i, place in enumerate(places.tolist()):
        own = runs[cuts[place]:cuts[place + 1]] - (firsts[place], 0, 0)
        first, last = counted.bounds[i], counted.bounds[i + 1]
        kept = first + np.flatnonzero(~_repeated(own, counts[i]))
        begins, ends = counted.starts[kept].tolist(), counted.ends[kept].tolist()
        base = counted.starts[first] if last > first else 0
        data = counted.data[base:counted.ends[last - 1]].tobytes() if last > first else b""
        text = b" ".join([data[b - base:e - base] for b, e in zip(begins, ends)])
        yield (*_summary(own), hashlib.sha256(text).hexdigest(),
               text.decode("utf-8", "replace") if keep_text else None)


def collapse_runs(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """One row per document: its runs, the longest one, and its text without the repeats.

    A word is a repeat if some run holds it after the run's first period.  ``collapsed``
    joins the other words by single spaces (null without ``with_text``); ``runs_sha256``
    is the digest of one ``start,length,period`` line per run.  Of runs of equal length the
    first counts as longest, then the one with the shorter period.
    """
    schema = RESULT.format(docs.schema["doc_id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                for start, encoded in slices(part.column("text").to_pylist()):
                    columns = list(zip(*_collapse(encoded, with_text)))
                    ids = part.column("doc_id").slice(start, len(encoded))
                    kinds = [pa.int64()] * 5 + [pa.string()] * 3
                    arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
                    yield pa.RecordBatch.from_arrays([ids, *arrays], [c.split()[0] for c in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, schema)
