"""Periodic runs against a comparison of every word with every later one."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ordersmith.llm.periodic_runs import collapse_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def expected(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
    longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    share = longest[0] is not None and 1000 * longest[1] // longest[2]
    return (len(runs), *longest, share if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(" ".join(kept).encode()).hexdigest(),
            " ".join(kept))


def repeating(pick: random.Random) -> str:
    """Words of a small or large vocabulary with some stretches that repeat earlier words."""
    words = [str(pick.randrange(pick.choice([2, 3, 900]))) for _ in range(pick.randrange(500))]
    for _ in range(pick.randrange(4)):
        period, first = pick.randint(1, 90), pick.randrange(500)
        for i in range(first + period, min(len(words), first + pick.randint(2, 9) * period)):
            words[i] = words[i - period]
    return "\t ".join(words)


def test_runs_match_plain_search(spark):
    pick = random.Random(11)
    texts = [repeating(pick) for _ in range(300)] + [
        None, "", " \n ", "one", "a a a a a", "a a a a a a", "A a A a A a A a", "\u00a0 x " * 40,
        "é ü " * 30_000, " ".join(map(str, range(3000))) + " " + " ".join(str(i % 1700) for i in range(7500))]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, start int, collapsed string")
    got = {r.doc_id: tuple(r)[1:] for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        if text and len(text) > 100_000:  # too long for the plain search, but known
            assert got[i][:5] == (1, 0, 60_000, 2, 30_000_000) and got[i][-1] == "é ü"
        else:
            assert got[i] == expected(text), i


@pytest.mark.parametrize("kind", ["long", "string"])
def test_empty_table_and_missing_ids(spark, kind):
    schema = f"doc_id {kind}, text string"
    assert collapse_runs(spark.createDataFrame([], schema)).collect() == []
    assert collapse_runs(spark.createDataFrame([(None, "a b")], schema)).first().collapsed == "a b"
