"""Hash the words of many texts at once with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A to Z count as lower case.  Every word gets a
64-bit hash that depends on its bytes alone, so hashes can be compared across
tasks, tables and runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are hashed in slices of about so many bytes, which bounds the memory of
#: a task whatever the size of its batches.  A longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, 2 * SLICE_BYTES)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def slices(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (index of the first text, encoded texts) of about SLICE_BYTES each."""
    first, size, out = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if out and size + len(data) > SLICE_BYTES:
            yield first, out
            first, size, out = i, 0, []
        out.append(data)
        size += len(data)
    if out:
        yield first, out


def in_parts(batches: Iterator, rows: int = 512) -> Iterator:
    """Cut Arrow batches, so that few of their texts become Python objects at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


class Words:
    """Words of a slice of texts: hashes, byte positions and the text of each.

    ``data`` holds the bytes of all texts, each followed by a line feed;
    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, encoded: Sequence[bytes], fold_case: bool = True):
        self.data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
        folded = _LOWER[self.data] if fold_case else self.data
        n = len(folded)
        space = np.concatenate(([True], _SPACE[self.data]))
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[folded] * _powers_of(_BASE, n), out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts])
                          * _powers_of(_INVERSE, n)[self.starts])
        text_ends = np.cumsum([len(x) + 1 for x in encoded])
        self.bounds = np.concatenate(([0], np.searchsorted(self.starts, text_ends)))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence when shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k:k + n]
    return mix(out ^ np.uint64(size))
