"""SimHash fingerprints of documents, and a search for all that are nearly equal.

Terms are pairs of neighbouring words.  Each term's 128-bit hash votes on every bit with the
length of its second word as weight, and a bit is set if its votes win.  Texts that share
four fifths of their five-word runs differ in about 12 of the 128 bits, unrelated ones in 64.

The search cuts fingerprints into six blocks and keeps one table for each, keyed by the
block.  Two fingerprints that differ in at most 17 bits differ in at most two bits of some
block, so every query looks up all values within two bits of its own in every table.
Only those found are compared as a whole, and no near fingerprint is missed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.session import checkpointed

TERM_WORDS = 2
#: Two counters of 32 bits share a number, so one sum serves two bits.
PAIR = 0x0000000100000001
#: Holds 19 of 20 pairs of texts that share 80 to 84 % of their five-word runs.
RADIUS = 17
#: First bit and number of bits of the blocks in each half of a fingerprint.
BLOCKS = ((0, 21), (21, 21), (42, 22))


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``fingerprint``, 32 hex digits, of each row's ``text``.

    ``keys`` must tell the rows apart.  Equal texts get equal fingerprints; white
    space counts only as a gap.  A text without words, or null, has an empty one.
    """
    text = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " "))
    words = texts.select(*keys, F.split(text, " ").alias("w"))
    shifted = [F.slice("w", k + 1, F.greatest(F.size("w") - TERM_WORDS + 1, F.lit(1))).alias(f"w{k}")
               for k in range(TERM_WORDS)]
    terms = words.select(*keys, F.explode(F.arrays_zip(*shifted)).alias("t")).select(
        *keys, *[F.col(f"t.w{k}").alias(f"w{k}") for k in range(TERM_WORDS)])
    run = [F.col(f"w{k}") for k in range(TERM_WORDS)]
    hashed = terms.select(
        *keys, F.xxhash64(*run).alias("h0"), F.xxhash64(F.lit(1), *run).alias("h1"),
        F.when(F.col("w0") != "", F.least(F.length(F.coalesce("w1", "w0")), F.lit(64))).otherwise(0)
        .cast("long").alias("weight"))
    votes = [F.sum(F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(PAIR)) * F.col("weight"))
             .alias(f"{h}_{bit}") for h in ("h0", "h1") for bit in range(32)]
    counted = hashed.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)

    def half(h: str) -> Column:
        out = F.lit(0).cast("long")
        for bit in range(32):
            votes = F.col(f"{h}_{bit}")
            low, high = votes.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(votes, 32)
            for number, at in ((low, bit), (high, bit + 32)):
                out = out.bitwiseOR(F.when(2 * number > F.col("total"), F.shiftleft(
                    F.lit(1).cast("long"), at)).otherwise(F.lit(0).cast("long")))
        return F.lpad(F.lower(F.hex(out)), 16, "0")

    return counted.select(*keys, F.when(F.col("total") > 0, F.concat(half("h0"), half("h1")))
                          .otherwise("").alias("fingerprint"))


def _bits(fingerprint: Column, at: int) -> Column:
    """32 bits of a fingerprint as a number."""
    return F.conv(F.substring(fingerprint, at * 8 + 1, 8), 16, 10).cast("long")


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    out = F.lit(0)
    for at in range(4):
        out = out + F.bit_count(_bits(a, at).bitwiseXOR(_bits(b, at)))
    return out


def likeness(a: Column, b: Column) -> Column:
    """0 for unrelated to 1 for equal: the cosine that the share of equal bits implies.

    Two texts without words are equal; one is unrelated to any other text.
    """
    angle = F.cos(distance(a, b) * F.lit(3.141592653589793 / 128))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.greatest(angle, F.lit(0.0)))


def _blocks(high: Column, low: Column) -> list[Column]:
    return [F.shiftrightunsigned(half, first).bitwiseAND(F.lit((1 << size) - 1))
            for half in (high, low) for first, size in BLOCKS]


def _tables(rows: DataFrame, name: str, flips: int) -> DataFrame:
    """Rows under each value within ``flips`` bits of their block, for every table."""
    def half(at: int) -> Column:
        return F.shiftleft(_bits(F.col(name), at), 32).bitwiseOR(_bits(F.col(name), at + 1))

    size = max(size for _, size in BLOCKS)
    masks = [sum(1 << bit for bit in bits) for n in range(flips + 1) for bits in combinations(range(size), n)]
    high, low = f"{name}_high", f"{name}_low"
    return (rows.where(F.col(name) != "").select("*", half(0).alias(high), half(2).alias(low))
            .select("*", F.posexplode(F.array(*_blocks(F.col(high), F.col(low)))).alias("table", "_own"))
            .select("*", F.explode(F.lit(masks)).alias("_mask"))
            .withColumn("block", F.col("_own").bitwiseXOR(F.col("_mask"))).drop("_own", "_mask"))


def _found(queries: DataFrame, known: DataFrame, radius: int) -> DataFrame:
    """``a``, ``b`` within ``radius`` bits, and the number of known rows with ``b``."""
    flips = radius // (2 * len(BLOCKS))
    a = checkpointed(queries.select(F.col("fingerprint").alias("a")).distinct())
    b = checkpointed(known.groupBy(F.col("fingerprint").alias("b")).agg(F.count("*").alias("copies")))
    high, low = (F.col(f"a_{half}").bitwiseXOR(F.col(f"b_{half}")) for half in ("high", "low"))
    # A pair counts in the first table that holds it.
    first = F.coalesce(*[F.when(F.bit_count(block) <= flips, table)
                         for table, block in enumerate(_blocks(high, low))])
    near = (_tables(b, "b", 0).join(_tables(a, "a", flips), ["table", "block"])
            .where((F.bit_count(high) + F.bit_count(low) <= radius) & (F.col("table") == first)))
    return near.select("a", "b", "copies").unionByName(b.where("b = ''").join(a, F.col("a") == F.col("b")))


def near_fingerprints(queries: DataFrame, known: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs ``a``, ``b`` of a query's and a known fingerprint within ``radius`` bits.

    Works on distinct fingerprints; those of texts without words are left out.
    """
    return _found(queries, known, radius).where("b <> ''").select("a", "b")


def near_counts(queries: DataFrame, known: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``fingerprint`` of every query and ``n``, the known rows within ``radius`` bits.

    Copies count one by one.  Texts without words are near each other only.
    """
    return _found(queries, known, radius).groupBy(F.col("a").alias("fingerprint")).agg(
        F.sum("copies").alias("n"))
