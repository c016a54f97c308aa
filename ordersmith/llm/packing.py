"""Pack tokenized documents into sequences of fixed length.

Documents are cut into pieces only where they are longer than a sequence.  Pieces
are dealt evenly into batches, and each batch is packed by the sum-of-squares
rule: longest first, each piece goes where it leaves the smallest sum of squared
numbers of open sequences over all residual gaps.  Many sequences with the same
gap are hard to fill, so the rule keeps gaps varied.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.words import Words, slices
from ordersmith.session import checkpointed

SEQUENCE_TOKENS = 2048
#: Pieces in a batch on average; one task packs a batch.
BATCH_PIECES = 8192
#: Words whose ids a Python worker remembers, at most.
KNOWN_WORDS = 300_000


class WordTokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    For tokenizers that split at white space first and drop it.  Words are known by
    a 64-bit hash, and each is tokenized once until too many are known.
    """

    def __init__(self, path: str):
        # Spark already runs one worker for each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)  # sorted hashes; for each, its ids in the pool
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, "<u4")

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], np.int64)
        at = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, at, hashes)
        self.starts = np.insert(self.starts, at, len(self.pool) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.pool = np.concatenate((self.pool, np.fromiter(
            itertools.chain.from_iterable(found), "<u4", int(sizes.sum()))))

    def _ids_of(self, encoded: list[bytes]) -> Iterator[bytes]:
        words = Words(encoded, fold_case=False)
        hashes, first, each = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        new = ~np.isin(hashes, self.words, assume_unique=True)
        if new.any():
            data = words.data.tobytes()
            self._learn(hashes[new], [data[words.starts[i]:words.ends[i]].decode("utf-8", "replace")
                                      for i in first[new].tolist()])
        at = np.searchsorted(self.words, hashes)[each]
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        ids = self.pool[np.repeat(self.starts[at] - ends + sizes, sizes)
                        + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate(([0], ends))[words.bounds].tolist()
        return (ids[low:high].tobytes() for low, high in zip(bounds, bounds[1:]))

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        for _, encoded in slices(texts):
            yield from self._ids_of(encoded)


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer_for(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` tokens of every document, closed by the id 0.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, on
    request, the ``ids`` themselves.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_for(tokenizer_path)
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                row, piece, size, crc, ids = [], [], [], [], []
                texts = [text or "" for text in part.column("text").to_pylist()]
                for i, data in enumerate(tokenizer.ids(texts)):
                    data += b"\0\0\0\0"
                    for k, at in enumerate(range(0, len(data), 4 * length)):
                        own = data[at:at + 4 * length]
                        row.append(i)
                        piece.append(k)
                        size.append(len(own) // 4)
                        crc.append(zlib.crc32(own))
                        if with_ids:
                            ids.append(own)
                columns = [part.column("doc_id").take(pa.array(row, pa.int64())),
                           pa.array(piece, pa.int32()),
                           pa.array(np.array(piece, np.int64) * length),
                           pa.array(size, pa.int64()), pa.array(crc, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.concatenate(([0], np.cumsum(size))).astype(np.int32)),
                        pa.array(np.frombuffer(b"".join(ids), "<i4"))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
             + (", ids array<int>" if with_ids else ""))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; ``lengths`` must not rise.

    An item goes into an open bin if one has room: the one that leaves the
    smallest sum of squares, the fullest of equals.
    """
    count = np.zeros(capacity + 1, np.int64)  # open bins by residual gap
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i, size in enumerate(lengths.tolist()):
        left = count[size:]
        # A bin leaves gap g and joins those with gap g - size; full bins are closed.
        change = count[:capacity + 1 - size] - left
        change[0] = -left[0]
        at = np.where(left > 0, change, capacity * len(lengths)).argmin()
        if left[at]:
            gap = int(at) + size
            own = bins[gap].pop()
            count[gap] -= 1
        else:
            gap, own = capacity, opened
            opened += 1
        number[i], offset[i] = own, capacity - gap
        if gap > size:
            bins[gap - size].append(own)
            count[gap - size] += 1
    return number, offset


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS,
         batch_pieces: int = BATCH_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` column.

    Each sequence is filled from 0 without gaps.  Sequences mix pieces of one
    batch only, so each batch may leave a few sequences that are not full.
    """
    pieces = checkpointed(pieces)
    batches = -(-pieces.count() // batch_pieces) or 1
    keyed = pieces.withColumn("_row", F.monotonically_increasing_id())
    # Rows are dealt in turn, so that no value can gather in one batch.
    sizes = keyed.select("_row", F.col("length").alias("_length"),
                         (F.col("_row") % batches).alias("_batch"))

    def fill(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["_length", "_row"], ascending=[False, True])
        number, offset = sum_of_squares(batch["_length"].to_numpy(), length)
        return pd.DataFrame({"_row": batch["_row"], "offset": offset,
                             "sequence_id": (batch["_batch"].to_numpy() << 32) + number})

    placed = sizes.groupBy("_batch").applyInPandas(
        fill, "_row long, sequence_id long, offset long")
    return keyed.join(placed, "_row").drop("_row")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None,
                   with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences.

    A null text counts as empty and gives one piece with the closing id alone.
    Without a path, the tokenizer is ``word_bpe_49k.json`` in TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path, with_ids=with_ids))
