"""Find benchmark items inside documents, also with other numbers and names.

Texts become templates: every number, every capitalised word and every unit after
a number is replaced by a placeholder of its type.  Windows of eight template
words of the benchmark are hash-joined with those of all documents.  For each
document and item that share a window, the words behind the placeholders are then
compared: a re-parameterised question replaces each value of the item by the same
value throughout.  A document may hold an item several times with other values, so
each occurrence is judged by itself.  Windows of mostly placeholders, and items shorter
than a window, must be held word for word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.tables import bounded
from ordersmith.session import checkpointed

WINDOW_WORDS = 8
#: Placeholders a template may hold; one with more says too little, so its words count.
WINDOW_SLOTS = 4
#: Kind of the windows compared as templates; others are compared word for word, and
#: their kind is their number of words.
TEMPLATE = 0
#: A document leaks an item when it holds this share of the item's windows.
LEAKED_SHARE = 0.5

NUMBER, NAME, UNIT = "0", "N", "U"
UNITS = ("mm|cm|km|m|mi|miles?|ft|feet|inch(?:es)?|g|kg|mg|lbs?|pounds?|tons?|ml|l|lit(?:er|re)s?|"
         "seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|"
         "degrees?|met(?:er|re)s?|grams?|kilomet(?:er|re)s?|kilograms?")


def _plain(text: Column) -> Column:
    """A null text as an empty one, and numbers without decimal and thousands marks."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, "(?<=[0-9])[.,](?=[0-9])", "")
                  ).otherwise(text)


def _template(plain: Column) -> Column:
    """Replace names by N, numbers by 0 and units after a number by U, word for word."""
    named = F.regexp_replace(plain, r"\p{Lu}\p{L}*+", NAME)
    with_units = F.regexp_replace(F.regexp_replace(named, "[0-9]++", NUMBER),
                                  rf"(?<=0 )(?:{UNITS})(?![\p{{L}}\p{{N}}])", UNIT)
    return F.when(plain.rlike("[0-9]"), with_units).otherwise(named)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), "")


def _windows(kind: int, part: Callable[[Column, Column, int], Column]) -> Column:
    """``part`` of the start, hash and size of every window of a kind.

    A text shorter than a window gives one that matches nothing.
    """
    words, size = ("w", WINDOW_WORDS) if kind == TEMPLATE else ("raw", kind)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - size + 1))
    return F.transform(starts, lambda i: part(i, F.xxhash64(F.lit(kind), F.slice(words, i, size)), size))


def _both_words(texts: DataFrame, key: str) -> DataFrame:
    """``key``, template words ``w`` and original words ``raw``."""
    plain = _plain(F.col("text"))
    return texts.select(key, _words(_template(plain)).alias("w"), _words(plain).alias("raw"))


def window_hashes(texts: DataFrame, key: str, kinds: Iterable[int]) -> DataFrame:
    """``key`` and hash of every window of some kinds."""
    return _both_words(texts, key).select(key, F.explode(F.concat(*[
        _windows(kind, lambda i, found, size: found) for kind in kinds])).alias("hash"))


def slotted_windows(texts: DataFrame, key: str, kinds: Iterable[int]) -> DataFrame:
    """``key``, number of words, and kind, position, hash, template and original words of every window."""
    def parts(kind: int) -> Column:
        return _windows(kind, lambda i, found, size: F.struct(
            F.lit(kind).alias("kind"), F.lit(size).alias("size"), i.alias("at"), found.alias("hash"),
            F.slice("w", i, size).alias("template"), F.slice("raw", i, size).alias("raw")))

    return (_both_words(texts, key)
            .select(key, F.size("w").alias("words"), F.explode(F.concat(*map(parts, kinds))).alias("part"))
            .select(key, "words", "part.*").where(F.size("template") == F.col("size")).drop("size"))


def _places(shift: str, words: str) -> Column:
    """Groups of hits that may be one occurrence of an item of so many words.

    ``shift`` is a hit's position in the document minus that in the item.  Stretches as
    long as the item keep neighbouring occurrences apart; a second row of them, moved by
    half, holds those that the first one cuts.  The whole document is a group as well,
    for an item with much text in between.
    """
    half = F.floor(F.col(words) / 2)
    return F.array(*[F.struct(F.lit(row).alias("row"), place.cast("long").alias("stretch")) for row, place in enumerate(
        (F.lit(0), F.floor(F.col(shift) / F.col(words)), F.floor((F.col(shift) + half) / F.col(words))))])


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` of the item's windows that a document holds.

    The share is that of all windows or of those compared as templates, whichever is
    larger.  An item of a few common words is held by every text that uses them in a
    row.  Rows without an id are never reported, and repeated rows count once.
    """
    slots = F.size(F.filter("template", lambda x: x.isin(NUMBER, NAME, UNIT)))
    items = checkpointed(slotted_windows(
        benchmark.where("item_id is not null"), "item_id", range(WINDOW_WORDS + 1)).where(
            F.when(F.col("kind") == TEMPLATE, slots <= WINDOW_SLOTS)
            .when(F.col("kind") == WINDOW_WORDS, slots > WINDOW_SLOTS)
            .otherwise(F.col("kind") == F.col("words"))))
    kinds = sorted(r.kind for r in items.select("kind").distinct().collect()) or [TEMPLATE]
    # Few windows are the benchmark's, so this join comes before any shuffle.
    hashes = checkpointed(items.select("hash").distinct())
    hits = (window_hashes(docs.where("doc_id is not null"), "doc_id", kinds)
            .join(bounded(hashes), "hash", "left_semi"))
    suspects = checkpointed(hits.select("doc_id").distinct())

    own = slotted_windows(docs.join(bounded(suspects), "doc_id", "left_semi"), "doc_id", kinds).drop("words", "kind")
    found = own.join(bounded(items.select("item_id", "hash", "words", "kind", F.col("at").alias("item_at"),
                                          F.col("template").alias("item_template"),
                                          F.col("raw").alias("item_raw"))), "hash")
    same = F.when(F.col("kind") == TEMPLATE, F.col("template") == F.col("item_template")).otherwise(
        F.col("raw") == F.col("item_raw"))
    found = checkpointed(found.where(same).select(
        "doc_id", "item_id", "kind", "item_at", (F.col("at") - F.col("item_at")).alias("shift"), "words",
        "raw", "item_raw").distinct())
    placed = found.withColumn("place", F.explode(_places("shift", "words")))
    one_place = ["doc_id", "item_id", "place"]
    template_at = F.when(F.col("kind") == TEMPLATE, F.col("item_at"))
    held = placed.groupBy(*one_place).agg(F.size(F.collect_set("item_at")).alias("held"),
                                          F.size(F.collect_set(template_at)).alias("held_templates"))
    total = items.groupBy("item_id").agg(
        F.count_distinct("at").alias("total"),
        F.count_distinct(F.when(F.col("kind") == TEMPLATE, F.col("at"))).alias("templates"))

    # Each value of the item must stand for one value of the document; words that
    # start a sentence count as names too, and usually stand for themselves.
    slots = placed.select(*one_place, F.explode(F.arrays_zip("raw", "item_raw")).alias("s"))
    values = slots.groupBy(*one_place, F.col("s.item_raw").alias("value")).agg(
        (F.min("s.raw") == F.max("s.raw")).alias("one"))
    consistent = values.groupBy(*one_place).agg(F.avg(F.col("one").cast("int")).alias("ok"))
    return (held.join(bounded(total), "item_id")
            .join(consistent, one_place)
            .withColumn("share", F.greatest(
                F.col("held") / F.col("total"), F.col("held_templates") / F.nullif("templates", F.lit(0))))
            .where((F.col("share") >= LEAKED_SHARE) & (F.col("ok") >= 0.9))
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaked = checkpointed(leaks(docs, benchmark).select("doc_id").distinct())
    return docs.join(bounded(leaked), "doc_id", "left_anti").select(*docs.columns)
