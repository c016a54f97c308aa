"""Find near-duplicate documents with an exact join on sets of word n-grams.

Two documents link when their sets of distinct word n-grams have a Jaccard
similarity of at least a threshold.  Such sets share one of their first few
n-grams in any common order, so only documents that share one are compared:

1. Documents with equal sets collapse into one class.
2. Classes with the same size and the same first n-grams collapse into one group.
   Frequent n-grams come last in the order, which keeps common passages out.
3. Every shared n-gram ties its groups to the smallest of them.  The groups tied
   to one leader form a unit, which contains all pairs that could link there.
   Units that lie within another one are dropped.
4. Units expand into their classes.  Counts of n-grams by hash bound how much two
   sets can share, and classes that can link to none in their unit drop out.
5. The texts of the others are compared in blocks of bounded size.
   In units of several blocks, members that link to the leader are not compared
   with each other, as they are connected already.
6. Links join classes into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.components import components
from ordersmith.llm.tables import bounded
from ordersmith.llm.words import Words, in_parts, mix, shingles, slices
from ordersmith.session import checkpointed

#: N-grams that occur at least so often come last in the common order, the most
#: frequent at the very end.  If there are too many to send to all tasks, only the
#: most frequent do; that changes the number of comparisons, not the result.
FREQUENT = 8
MOST_FREQUENT = 4_000_000
#: Classes, and n-grams of all of them, that one task compares at a time.
BLOCK_CLASSES = 256
BLOCK_GRAMS = 1 << 21
#: Sets are also counted by the last bits of their n-grams, in so many parts.
PARTS = 128
#: Units of at most so many classes are thinned out by these counts before any text moves.
THINNED_CLASSES = 1024


def gram_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, sorted."""
    for _, encoded in slices(texts):
        words = Words(encoded)
        grams = shingles(words.hashes, size)
        for start, end in zip(words.bounds[:-1], words.bounds[1:]):
            if end - start >= size:
                yield np.unique(grams[start:end - size + 1])
            else:
                yield shingles(words.hashes[start:end], size)


def _digests(grams: np.ndarray) -> tuple[int, int]:
    """Two numbers that equal sets share and other sets practically never do."""
    mixed = mix(grams)
    return (int(mixed.sum(dtype=np.uint64).astype(np.int64)),
            int(np.bitwise_xor.reduce(mix(mixed), initial=np.uint64(0)).astype(np.int64)))


def _pack(values: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as 16-bit steps; a step of 65535 leads to no number yet."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    ends = np.cumsum(steps // 65535 + 1)
    out = np.full(ends[-1] if len(ends) else 0, 65535, "<u2")
    out[ends - 1] = steps % 65535
    return out.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, "<u2")
    return np.cumsum(steps, dtype=np.int64)[steps < 65535]


def frequent_grams(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The frequent n-grams of all documents: first 32 bits, sorted, and how often.

    Every occurrence is counted.  N-grams travel as sorted lists by range.
    """
    bits = max(6, min(16, (docs.count() >> 12).bit_length()))
    flush = 1 << 23

    def listed(grams: list[np.ndarray]) -> pa.RecordBatch:
        values = np.sort(np.concatenate([np.zeros(0, np.uint32), *grams]))
        cuts = np.searchsorted(values, np.arange((1 << bits) + 1, dtype=np.int64) << (32 - bits))
        pieces = [_pack(values[low:high] - np.uint32(i << (32 - bits)))
                  for i, (low, high) in enumerate(zip(cuts, cuts[1:]))]
        return pa.RecordBatch.from_pydict({"piece": pa.array(range(1 << bits), pa.int32()),
                                           "grams": pa.array(pieces, pa.binary())})

    def by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in in_parts(batches):
            for _, encoded in slices(batch.column("text").to_pylist()):
                grams = shingles(Words(encoded).hashes, size)
                held.append((grams >> np.uint64(32)).astype(np.uint32))
                count += len(grams)
                if count >= flush:
                    yield listed(held)
                    held, count = [], 0
        yield listed(held)

    def count(piece: pd.DataFrame) -> pd.DataFrame:
        grams, counts = np.unique(np.concatenate([_unpack(x) for x in piece["grams"]]),
                                  return_counts=True)
        often = counts >= FREQUENT
        low = int(piece["piece"].iat[0]) << (32 - bits)
        return pd.DataFrame({"gram": grams[often] + low, "count": counts[often]})

    found = checkpointed(docs.select("text").mapInArrow(by_range, "piece int, grams binary")
                         .groupBy("piece").applyInPandas(count, "gram long, count long"))
    if found.count() > MOST_FREQUENT:
        found = found.orderBy(F.desc("count"), "gram").limit(MOST_FREQUENT)
    rows = found.toArrow()
    grams, counts = (rows.column(name).to_numpy() for name in ("gram", "count"))
    order = np.argsort(grams)
    return grams[order], counts[order]


def first_grams(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size ``n``, set digests, and its first n-grams in common order.

    Sets of n n-grams that link share one of their n - ceil(n * percent / 100) + 1
    first.  N-grams are cut to 32 bits there: that can only add comparisons.
    """
    frequent, counts = frequent_grams(docs, size)
    # A last entry that no n-gram has, with a count of zero, stands for all others.
    known = docs.sparkSession.sparkContext.broadcast((
        np.append(frequent, 1 << 32), np.append(np.log2(counts) * 4, 0).astype(np.uint8)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, levels = known.value
        for batch in in_parts(batches):
            rows, firsts, parts = [], [], []
            for grams in gram_sets(batch.column("text").to_pylist(), size):
                n = len(grams)
                top = (grams >> np.uint64(32)).astype(np.int64)
                at = np.searchsorted(frequent, top)
                level = np.where(frequent[at] == top, levels[at], 0)
                keys = (level.astype(np.uint64) << np.uint64(56)) | (grams >> np.uint64(8))
                count = n + (-percent * n) // 100 + 1 if n else 0
                keys = np.partition(keys, count - 1)[:count] if n else keys
                keys = mix(keys)
                rows.append((n, *_digests(grams), int(keys.sum(dtype=np.uint64).astype(np.int64))))
                parts.append(np.bincount((grams % np.uint64(PARTS)).astype(np.int64),
                                         minlength=PARTS).astype("<u4").tobytes())
                firsts.append((keys >> np.uint64(32)).astype(np.uint32).view(np.int32))
            n, set_a, set_b, first_digest = zip(*rows) if rows else ((), (), (), ())
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in firsts]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(set_a, pa.int64()),
                pa.array(set_b, pa.int64()), pa.array(first_digest, pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(
                    np.concatenate([np.zeros(0, np.int32), *firsts]))),
                pa.array(parts, pa.binary())],
                ["doc_id", "n", "set_a", "set_b", "first_digest", "firsts", "parts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n long, set_a long, set_b long, first_digest long, "
                  "firsts array<int>, parts binary")


def without_contained(units: DataFrame) -> DataFrame:
    """Drop units whose classes all belong to another unit, where they meet anyway.

    The other unit is the one with the smallest leader that each of them has, so
    it is never dropped itself.
    """
    lowest = units.groupBy("class").agg(F.min("leader").alias("lowest"))
    contained = (units.select("leader", "class").join(lowest, "class").groupBy("leader")
                 .agg(F.min("lowest").alias("lowest"), F.max("lowest").alias("highest"))
                 .where("lowest = highest and lowest <> leader").select("leader"))
    return units.join(bounded(checkpointed(contained)), "leader", "left_anti")


def _promising(percent: int):
    """A function that keeps the classes of a unit that could link to another one there.

    Two sets share at most the sum of their smaller counts over all parts.
    """
    def keep(unit: pd.DataFrame) -> pd.DataFrame:
        unit = unit.drop_duplicates("class")
        n = unit["n"].to_numpy()
        parts = np.stack([np.frombuffer(x, "<u4") for x in unit["parts"]]).astype(np.int32)
        found = np.zeros(len(unit), bool)
        for i in range(len(unit) - 1):
            most = np.minimum(parts[i], parts[i + 1:]).sum(axis=1, dtype=np.int64)
            could = 100 * most >= percent * (n[i] + n[i + 1:] - most)
            found[i] |= could.any()
            found[i + 1:] |= could
        return unit.loc[found, ["leader", "class", "n"]]
    return keep


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other."""
    grams = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, counts = np.unique(grams, return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    rows, column = rows[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        at = slice(*np.searchsorted(column, [low, low + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[rows[at], column[at] - low] = 1
        out += has @ has.T
    np.fill_diagonal(out, [len(x) for x in sets])
    return out


LINKED = "leader long, class long, root long, linked boolean, near boolean"


def _compare(size: int, percent: int):
    """A function that links the classes of one block of texts.

    It returns for each class the smallest class that it is connected to within
    the block and, if the leader is there too, whether it links to the leader and
    whether it is near enough to link to something that does.
    """
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sets = list(gram_sets(list(block["text"]), size))
        # An id may stand for several texts; only the class that was asked for counts.
        right = [i for i, s in enumerate(sets)
                 if _digests(s) == (block["set_a"].iat[i], block["set_b"].iat[i])]
        ids, first = np.unique(block["class"].to_numpy()[right], return_index=True)
        leader = block["leader"].iat[0]
        both = overlaps([sets[right[i]] for i in first]) if len(ids) else np.zeros((0, 0))
        n = np.diag(both)
        union = n[:, None] + n[None, :] - both
        linked = 100 * both >= percent * union
        root = np.arange(len(ids))
        while len(ids):
            low = np.where(linked, root[None, :], len(ids)).min(axis=1)
            low = low[low]
            if (low == root).all():
                break
            root = low
        at = np.flatnonzero(ids == leader)
        own = np.zeros(len(ids), bool)
        # Jaccard distance is a metric: what links to a link of the leader is at
        # most two link lengths away from the leader.
        near = 100 * (union - both) <= 2 * (100 - percent) * union
        return pd.DataFrame({
            "leader": np.full(len(ids), leader), "class": ids, "root": ids[root],
            "linked": linked[at[0]] if len(at) else own,
            "near": near[at[0]] if len(at) else own})
    return compare


def _blocks(count: str, grams: str):
    return F.ceil(F.greatest(F.col(count) / BLOCK_CLASSES, F.col(grams) / BLOCK_GRAMS))


def _number(blocks: str):
    return F.pmod(F.xxhash64("class"), F.col(blocks))


def links(docs: DataFrame, classes: DataFrame, units: DataFrame, size: int,
          percent: int) -> DataFrame:
    """Links that connect all classes (``a``, ``b``) that belong together in any unit."""
    sizes = units.groupBy("leader").agg(F.count("*").alias("count"), F.sum("n").alias("grams"))
    dealt = units.join(sizes.select("leader", _blocks("count", "grams").alias("blocks")), "leader")
    # The leader goes to every block of its unit.
    dealt = dealt.withColumn("block", F.explode(
        F.when(F.col("class") == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1))
        .otherwise(F.array(_number("blocks")))))

    def compared(rows: DataFrame, *keys: str) -> DataFrame:
        wanted = checkpointed(rows.join(classes.select("class", "doc_id", "set_a", "set_b"),
                                        "class"))
        texts = docs.select("doc_id", "text").join(bounded(wanted), "doc_id")
        return checkpointed(texts.groupBy("leader", *keys).applyInPandas(
            _compare(size, percent), LINKED))

    first = compared(dealt.select("leader", "class", "block"), "block")
    split = dealt.where("blocks > 1").select("leader", "class", "n").distinct().join(
        first.groupBy("leader", "class").agg(F.max("linked").alias("linked"),
                                             F.max("near").alias("near")), ["leader", "class"])
    out = first.select(F.col("class").alias("a"), F.col("root").alias("b"))
    split = checkpointed(split)
    if not split.where("not linked").take(1):
        return out
    # What does not link to the leader may link to anything in the unit.
    parts = split.groupBy("leader").agg(*[
        x for name, which in (("outer", "not linked"), ("near", "near and not linked"),
                              ("inner", "linked")) for x in (
            F.count_if(F.expr(which)).alias(f"{name}_count"),
            F.coalesce(F.sum(F.when(F.expr(which), F.col("n"))), F.lit(0)).alias(f"{name}_grams"))])
    parts = parts.select("leader", *[_blocks(f"{x}_count", f"{x}_grams").alias(x)
                                     for x in ("outer", "inner")],
                         F.greatest(F.lit(1), _blocks("near_count", "near_grams")).alias("nearer"),
                         (F.col("near_count") > 0).alias("any_near"))
    split = split.join(parts, "leader")

    def pairs(rows: DataFrame, kind: str, low, high) -> DataFrame:
        return rows.select("leader", "class", F.lit(kind).alias("kind"), low.alias("low"),
                           high.alias("high"))

    own, other = _number("outer"), F.col("other")
    outer = split.where("not linked").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("outer") - 1)))
    nearer = split.where("near and not linked and inner > 0").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("inner") - 1)))
    inner = split.where("linked and any_near").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("nearer") - 1)))
    rows = (pairs(outer, "outer", F.least(own, other), F.greatest(own, other))
            .unionAll(pairs(nearer, "inner", _number("nearer"), other))
            .unionAll(pairs(inner, "inner", other, _number("inner"))))
    second = compared(rows, "kind", "low", "high")
    return out.unionAll(second.select(F.col("class").alias("a"), F.col("root").alias("b")))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest id that links reach, the document's own
    included.  Links need ``100 * intersection >= percent * union``.  A text with
    fewer than ``size`` words is one n-gram; a null or empty text has none and
    links with nothing, nor does a row without an id, whose component is null.
    Repeated rows come back as often as they are given.
    """
    described = checkpointed(first_grams(docs, size, percent))
    as_set = ["n", "set_a", "set_b"]
    classes = checkpointed(
        described.where("n > 0 and doc_id is not null").groupBy(*as_set, "first_digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("class", F.monotonically_increasing_id()))
    alike = ["n", "first_digest"]
    groups = classes.groupBy(*alike).agg(F.min("class").alias("group"),
                                         F.count("*").alias("classes"))
    members = checkpointed(classes.join(groups, alike).select(
        "group", "class", "classes", "doc_id", *as_set))

    # The first class of each group stands for its n-grams.  These move once, whatever their number.
    heads = members.where("group = class").select("group", "doc_id", *as_set)
    entries = described.join(bounded(heads), ["doc_id", *as_set]).select(
        "group", F.explode("firsts").alias("gram"))
    sharing = Window.partitionBy("gram")
    tied = (entries.withColumns({"leader": F.min("group").over(sharing), "last": F.max("group").over(sharing)})
            .where("leader < last").select("leader", "group").distinct())
    tied = tied.unionAll(members.where("classes > 1").select(F.col("group").alias("leader"),
                                                             "group")).distinct()
    units = checkpointed(tied.join(members.drop("classes"), "group").drop("group"))
    units = checkpointed(without_contained(units))
    small = checkpointed(units.groupBy("leader").count().where(
        F.col("count") <= THINNED_CLASSES).select("leader"))
    thinned = (described.join(bounded(units.join(small, "leader", "left_semi")),
                              ["doc_id", *as_set]).select("leader", "class", "n", "parts")
               .groupBy("leader").applyInPandas(_promising(percent), "leader long, class long, n long"))
    units = checkpointed(thinned.unionAll(
        units.join(small, "leader", "left_anti").select("leader", "class", "n")))
    units = without_contained(units)

    joined = components(links(docs, classes, units, size, percent)).withColumnRenamed(
        "node", "class")
    resolved = classes.join(joined, "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    lowest = resolved.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    moved = checkpointed(resolved.join(lowest, "component").where(
        "copies > 1 or component_id <> doc_id").select(*as_set, "component_id"))
    return described.join(bounded(moved), as_set, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(
            F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows without an id stay.  Of repeated rows of the smallest id, one stays.
    """
    found = near_duplicates(docs, size, percent)
    gone = checkpointed(found.where("component_id <> doc_id").select("doc_id").distinct())
    kept = docs.join(bounded(gone), "doc_id", "left_anti")
    repeated = checkpointed(found.where("component_id = doc_id").groupBy("doc_id").count()
                            .where("count > 1").select("doc_id", F.lit(True).alias("_repeated")))
    kept = kept.join(bounded(repeated), "doc_id", "left")
    single = kept.where("_repeated is null").select(*docs.columns)
    return single.unionAll(kept.where("_repeated").select(*docs.columns)
                           .dropDuplicates(["doc_id"]))
