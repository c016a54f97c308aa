"""Cheapest repairs against a search over all edits, in order of cost and audit string."""

from __future__ import annotations

import hashlib
import heapq
import random

from ordersmith.llm.turn_repair import repair_conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"s": "system", "u": "user", "a": "assistant"}


def plain_repair(rows: list[tuple[str, str]]) -> tuple:
    """Faults, cost, audit and digest of one conversation, found by trying edits in order."""
    seen, faults = set(), []
    for role, text in rows:
        shown = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen
                      else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            break
        for role in NEXT[last]:
            if role != "s":
                heapq.heappush(heap, (cost + 2, audit + "I", i, role, (*out, f"{NAMES[role]}:")))
        if i == len(rows):
            continue
        heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
        if faults[i] in ("blank", "duplicate"):
            continue
        more = cost + (faults[i] == "truncated")
        for role in NEXT[last]:
            if rows[i][0][:1] == role:
                heapq.heappush(heap, (more, audit + "K", i + 1, role, (*out, ":".join(rows[i]))))
            if role != "s":
                heapq.heappush(heap, (more + 2, audit + "R", i + 1, role, (*out, f"{NAMES[role]}:{rows[i][1]}")))
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_repairs_match_plain_search(spark):
    pick, chats, rows = random.Random(4), {}, []
    texts = ["Hi.", "Hi.", "cut off", " ", "", "why?  \n", "two\nlines", "é!"]  # made up for this test
    for conv in range(400):
        turns = [(pick.choice(["user", "assistant", "system", "tool", ""]), pick.choice(texts) + str(pick.choice(["", 7])))
                 for _ in range(pick.randint(1, 9))]
        chats[str(conv)] = turns
        rows += [(str(conv), 2 * i, *t, "x") for i, t in enumerate(turns)]
    pick.shuffle(rows)
    got = repair_conversations(spark.createDataFrame(
        rows, "conv_id string, turn int, role string, text string, audit string")).collect()
    assert len(got) == len(chats)
    for r in got:
        assert tuple(r)[2:] == plain_repair(chats[r.conv_id]), chats[r.conv_id]
        assert r.gaps == len(chats[r.conv_id]) - 1


def test_odd_rows(spark):
    schema = "conv_id int, turn int, role string, text string"
    assert repair_conversations(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, None, None, None), (None, 1, "user", "a."), (None, 1, "user", "a."), (1, None, "user", "b.")]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert tuple(got[None])[1:7] == (0, 1, 1, 0, 2, 8) and got[None].audit == "DKDI"
    assert (got[1].gaps, got[1].audit) == (0, "KI")


def test_one_very_long_conversation(spark):
    rows = [(1, i, "user", f"{i}.") for i in range(30_000)] + [(2, 0, "assistant", "x.")]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(
        rows, "conv_id int, turn int, role string, text string")).collect()}
    assert got[1].cost == 30_000 and got[1].audit == "KR" * 15_000
    assert (got[2].cost, got[2].audit) == (2, "IK")
