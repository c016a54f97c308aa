"""Find and mask personal data with labelers that vote on candidate spans.

Plain patterns give the base spans: e-mail and IP addresses, card numbers that pass
the Luhn check and international phone numbers.  They are always reported.  Looser
patterns add candidates: written-out addresses, local phone numbers and national
id numbers.  Three labelers vote on every candidate: a strict format, word lists
(domains, issuers, reserved ranges) and the words before it.  Expectation
maximisation estimates how reliable each labeler is, and its probabilities train
the logistic regression that decides which looser candidates are personal data.

Texts stay in Spark expressions throughout.  Only counts by vote and feature, a
table whose size does not depend on the corpus, reach the driver for fitting.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.offsets import between, let, overlaps, pages, running

#: Base patterns by kind, in reporting order.  They are possessive and start at the
#: edge of a run, which finds the same spans in linear time.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Looser patterns by kind.
WRITTEN_EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++"
                 r"(?: ?(?:[(\[]dot[)\]]|\.) ?[A-Za-z0-9-]++)++")
LOCAL_PHONE = r"(?<![0-9A-Za-z+-])(?:\([0-9]{2,4}\) ?|0[0-9]{1,3}[ -])[0-9]{3,4}[ -][0-9]{3,4}(?![0-9A-Za-z-])"
NATIONAL_ID = r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])"

KINDS = ("email", "ip", "card", "phone", "id")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: What a careful writer would produce, by kind.
STRICT = {"email": r"^[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$",
          "ip": r"^(?:[1-9][0-9]{0,2}|0)(?:\.(?:[1-9][0-9]{0,2}|0)){3}$",
          "card": r"^[0-9]{13,16}$|^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
          "phone": r"^(?:\+[1-9][0-9]{0,2}[ -]?)?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}$",
          "id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$"}
#: Word lists: beginnings or endings that real values have, and ones they do not.
LISTED = {"email": r"(?i)[. ](?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at)$",
          "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]\.|2[3-5][0-9]\.)",
          "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
          "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|[(0])",
          "id": r"^(?!123-45-6789|078-05-1120)"}
FOR = r"(?i)\b(?:e-?mail|mail|contact|write|phone|tel|call|fax|mobile|card|visa|ip|host|ssn|social)\b\W*(?:\w+\W+)?$"
AGAINST = r"(?i)\b(?:version|release|order|invoice|isbn|serial|part|ref|item|page|section)\b\W*(?:\w+\W+)?$"
VOTES = ("format", "list", "context")


def _spans(text: Column, pattern: str, kind: str, when: Column, keep, base: bool) -> Column:
    """Start, kind, end and text of all matches, in code points, that ``keep`` accepts."""
    parts = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(
        text, F.lit(pattern), F.lit(0)).alias("hit")), lambda x: x["hit"].isNotNull())

    def placed(parts: Column) -> Column:
        sizes = F.transform(parts, lambda x: F.length(x["between"]) + F.length(x["hit"]))
        return F.zip_with(parts, running(sizes, lambda a, b: a + b), lambda x, at: F.struct(
            (at + F.length(x["between"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
            (at + F.length(x["between"]) + F.length(x["hit"])).alias("end"),
            x["hit"].alias("hit"), F.lit(base).alias("base")))

    none = F.array().cast("array<struct<start:int,kind:int,end:int,hit:string,base:boolean>>")
    return F.when(when, F.filter(let(parts, placed), lambda x: keep(x["hit"]))).otherwise(none)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def candidates(text: Column) -> Column:
    """All base spans and looser candidates that do not overlap them, by start and kind."""
    digits = text.rlike("[0-9]")

    def always(hit: Column) -> Column:
        return hit.isNotNull()

    base = F.array(
        _spans(text, EMAIL, "email", text.contains("@"), always, True),
        _spans(text, IP, "ip", digits, lambda h: h.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), True),
        _spans(text, CARD, "card", digits, lambda h: F.length(_digits(h)).between(12, 19)
               & F.call_function("luhn_check", _digits(h)), True),
        _spans(text, PHONE, "phone", text.contains("+"),
               lambda h: F.length(_digits(h)).between(9, 15), True))
    loose = F.concat(
        _spans(text, WRITTEN_EMAIL, "email", text.rlike(r"[(\[]at[)\]]"), always, False),
        _spans(text, LOCAL_PHONE, "phone", digits, always, False),
        _spans(text, NATIONAL_ID, "id", digits, always, False))
    return let(base, lambda kinds: F.array_sort(F.concat(F.flatten(kinds), F.filter(
        loose, lambda x: ~F.exists(kinds, lambda spans: overlaps(spans, x["start"], x["end"]))))))


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``_found``: candidates with the votes and features that the model needs."""
    docs = docs.withColumn("_text", F.coalesce("text", F.lit("")))

    def by_kind(patterns: dict[str, str], kind: Column, hit: Column) -> Column:
        out = F.lit(False)
        for name, pattern in patterns.items():
            out = F.when(kind == KINDS.index(name), hit.rlike(pattern)).otherwise(out)
        return out.cast("int")

    def described(paged: Column, x: Column) -> Column:
        after = between(paged, x["end"], x["end"] + 1)
        return let(between(paged, F.greatest(x["start"] - 30, F.lit(0)), x["start"]), lambda before: F.struct(
            x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"), x["base"].alias("base"),
            by_kind(STRICT, x["kind"], x["hit"]).alias("format"),
            by_kind(LISTED, x["kind"], x["hit"]).alias("list"),
            F.when(before.rlike(AGAINST), 0).when(before.rlike(FOR), 1).otherwise(-1).alias("context"),
            before.rlike(r"[\p{L}\p{N}]$").cast("int").alias("joined_before"),
            after.rlike(r"[\p{L}\p{N}]").cast("int").alias("joined_after")))

    # Only texts with candidates are cut into pages.
    return docs.withColumn("_found", let(candidates(F.col("_text")), lambda both: let(
        pages(F.when(F.size(both) > 0, F.col("_text")).otherwise("")),
        lambda paged: F.transform(both, lambda x: described(paged, x))))).drop("_text")


FEATURES = {"kind": range(len(KINDS)), "format": (0, 1), "list": (0, 1), "context": (-1, 0, 1),
            "joined_before": (0, 1), "joined_after": (0, 1)}


def estimate(votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray, rounds: int = 50
             ) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each row is personal data, and the labelers' reliabilities.

    ``votes`` has a column for each labeler with 1, 0 or -1 for no opinion.  A
    reliability is the chance that a vote is right; it starts at 0.8, and every
    estimate counts ten made-up votes at that rate, which keeps rare votes sane.
    """
    right = np.full(votes.shape[1], 0.8)
    prior = np.full(len(KINDS), 0.5)
    truth = np.full(len(votes), 0.5)
    voted = votes >= 0
    for _ in range(rounds):
        step = np.log(right / (1 - right))
        logit = np.log(prior / (1 - prior))[kinds] + np.where(
            voted, (2 * votes - 1) * step, 0).sum(axis=1)
        truth = 1 / (1 + np.exp(-logit))
        agrees = np.where(votes == 1, truth[:, None], 1 - truth[:, None]) * voted
        right = np.clip(((agrees * counts[:, None]).sum(axis=0) + 8)
                        / ((voted * counts[:, None]).sum(axis=0) + 10), 0.55, 0.99)
        total = np.bincount(kinds, counts, len(KINDS))
        prior = (np.bincount(kinds, counts * truth, len(KINDS)) + 5) / (total + 10)
    return truth, right


def fit_spans(found: DataFrame) -> dict[tuple[str, int], float]:
    """Weights of the span classifier by feature value, learnt from all candidates."""
    rows = (found.select(F.explode("_found").alias("x")).groupBy(
        *[F.col(f"x.{name}").alias(name) for name in FEATURES]).count().collect())
    if not rows:
        return {("format", 1): 1.0, ("format", 0): -1.0}
    counts = np.array([r["count"] for r in rows], float)
    truth, _ = estimate(np.array([[r[v] for v in VOTES] for r in rows]),
                        np.array([r["kind"] for r in rows]), counts)
    names = [(name, value) for name, values in FEATURES.items() for value in values]
    x = np.array([[float(r[name] == value) for name, value in names] for r in rows])
    share = counts / counts.sum()
    weights = np.zeros(len(names))
    for _ in range(30):  # Newton steps for a slightly regularised logistic regression
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (share * (p - truth)) + 1e-3 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(names))
        weights -= np.linalg.solve(curve, slope)
    return dict(zip(names, weights.tolist()))


def personal_spans(docs: DataFrame) -> DataFrame:
    """Add ``_spans``: start, kind, end and whether a span is a base span.

    Sorted by start, then kind.  A null text has no spans.
    """
    found = with_candidates(docs)
    weights = fit_spans(with_candidates(docs.select("text")))

    def accepted(x: Column) -> Column:
        logit = F.lit(0.0)
        for (name, value), weight in weights.items():
            logit = logit + F.when(x[name] == value, weight).otherwise(0.0)
        return x["base"] | (logit > 0)

    return found.withColumn("_spans", F.transform(
        F.filter("_found", accepted),
        lambda x: F.struct(x["start"], x["kind"], x["end"], x["base"]))).drop("_found")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts and digest of the base spans of each document, and all spans as text."""
    base = F.filter("_spans", lambda x: x["base"])

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda x: x["kind"] == KINDS.index(kind))).cast("long")

    counts = [number(kind).alias(f"n_{kind}") for kind in KINDS[:4]]
    return personal_spans(docs.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("_spans")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span by its kind in brackets; overlapping spans become one."""
    marks = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    ends = F.transform("_spans", lambda x: x["end"])

    def masked(paged: Column) -> Column:
        # A span that starts before an earlier one ends is part of that one.
        return F.concat(F.array_join(F.zip_with("_spans", running(ends, F.greatest), lambda x, done: F.when(
            x["start"] >= done, F.concat(between(paged, done, x["start"]), F.get(marks, x["kind"])))), ""),
            between(paged, F.array_max(ends), F.length("text")))

    spans = personal_spans(docs.select("text", F.struct("*").alias("_row")))
    text = F.when(F.size("_spans") > 0, let(pages(F.col("text")), masked)).otherwise(F.col("text"))
    return spans.select("_row", text.alias("text")).select(
        *[F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])
