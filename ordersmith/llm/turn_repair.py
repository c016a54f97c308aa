"""Repair the order of roles in conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Roles count by their first letter.  Each turn is kept, given another
role or deleted, and empty turns may be put in anywhere.  Turns that are blank or repeat an
earlier one must be deleted; a turn that ends without ``.``, ``!`` or ``?`` costs more when
it stays.  The edits are told as an audit string: K(eep), R(ole), D(elete), I(nsert).

Of the cheapest ways, the one with the smallest audit string is taken.  It is found by
prefix doubling: after the costs are known, every place of a conversation is ranked by the
next letter of its smallest cheapest audit, then by the next 2, 4, 8 and so on.  Each place
also points to where these letters lead, so that doubled pointers give the whole path.

Nulls in a role or text count as one space.  Rows are taken by turn, null turns first, then
by role and text.  Only a few numbers a turn are held for a conversation; its texts are
read as a stream, so a very long conversation doesn't fill a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.session import checkpointed

ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: What comes next: a system turn, the user turn that must follow it, an assistant turn, or a
#: user turn or the end.  Conversations begin with the first or the last of these states.
SYSTEM, FIRST_USER, ASSISTANT, USER = range(4)
STATES = 4
_FOLLOWING = np.array([FIRST_USER, ASSISTANT, USER, ASSISTANT])
_INITIALS = np.array([ord("s"), ord("u"), ord("a"), ord("u")])
_LETTERS = "DIKR"  # in the order of their codes, for the smallest audit string
_NEVER = 1 << 40

BATCH_TURNS = 20_000


def _costs(initials: np.ndarray, dropped: np.ndarray, extra: np.ndarray, firsts: np.ndarray,
           counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least cost from each place to the end, and the first letter of the smallest audit.

    Place ``firsts[c] + i`` lies before turn ``i`` of conversation ``c``; the last one lies
    behind all its turns.  Conversations must be sorted by falling number of turns.
    """
    cost = np.full((int(counts.sum()) + len(counts), STATES), _NEVER, np.int64)
    letter = np.zeros(cost.shape, np.int8)
    for left in range(int(counts[0]) + 1):  # turns that follow a place
        some = np.searchsorted(-counts, -left, side="right")
        place = firsts[:some] + counts[:some] - left
        options = np.full((some, STATES, 4), _NEVER, np.int64)
        if left:
            after, more = cost[place + 1], extra[place, None]
            options[:, :, 0] = DELETE_COST + after
            stays = after[:, _FOLLOWING] + more
            stays[dropped[place]] = _NEVER
            options[:, :, 2] = np.where(initials[place, None] == _INITIALS, stays, _NEVER)
            options[:, FIRST_USER:, 3] = ROLE_COST + stays[:, FIRST_USER:]
        best = options.min(axis=2)
        if not left:
            best[:, USER] = 0
        for _ in range(2):  # more than two empty turns in a row never pay
            options[:, FIRST_USER:, 1] = INSERT_COST + best[:, _FOLLOWING[FIRST_USER:]]
            best = np.minimum(best, options[:, :, 1])
        cost[place] = best
        letter[place] = 1 + options.argmin(axis=2)
        if not left:
            letter[place, USER] = 0  # the end
    return cost, letter


def _ranks(codes: np.ndarray, following: np.ndarray, longest: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rank places by the audits that start there; also pointers over 1, 2, 4, ... letters."""
    rank, pointers = codes.astype(np.int64), [following]
    while 1 << (len(pointers) - 1) < longest:
        ahead = pointers[-1]
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[ahead], return_inverse=True)[1]
        pointers.append(ahead[ahead])
    return rank, pointers


def cheapest_audits(initials: np.ndarray, dropped: np.ndarray, truncated: np.ndarray,
                    counts: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and smallest audit string of the cheapest repair of each conversation.

    ``counts`` tells how many turns each one has; the other arrays hold all their turns:
    the code of the first letter of a role, whether the turn must go, and whether it is
    cut off.
    """
    if not len(counts):
        return np.zeros(0, np.int64), []
    order = np.argsort(-counts, kind="stable")
    begins = np.cumsum(counts) - counts
    places = counts[order] + 1
    firsts = np.cumsum(places) - places
    # Each conversation gets one more place, behind its last turn.
    source = np.repeat(begins[order] - firsts, places) + np.arange(places.sum())
    source = np.minimum(source, len(initials) - 1)
    cost, letter = _costs(initials[source], dropped[source], truncated[source] * TRUNCATED_COST,
                          firsts, counts[order])

    node = np.arange(cost.size).reshape(cost.shape)
    moved = node - np.arange(STATES) + _FOLLOWING
    following = np.select([letter == 0, letter == 1, letter == 2], [node, node + STATES, moved],
                          moved + STATES).ravel()
    following = np.minimum(following, cost.size - 1)
    # An audit has at most two inserted turns before each turn and behind the last one.
    rank, pointers = _ranks(letter.ravel(), following, 3 * int(places[0]))

    starts = STATES * firsts[:, None] + (SYSTEM, USER)
    total = cost.ravel()[starts]
    user = (total[:, 1] < total[:, 0]) | ((total[:, 1] == total[:, 0]) & (rank[starts[:, 1]] < rank[starts[:, 0]]))
    start = np.where(user, starts[:, 1], starts[:, 0])
    audits, costs = [""] * len(counts), np.zeros(len(counts), np.int64)
    costs[order] = total.min(axis=1)
    for where, first, n in zip(order.tolist(), start.tolist(), places.tolist()):
        path = np.array([first])
        for ahead in pointers:  # the path so far, then as many letters more
            if letter.ravel()[path[-1]] == 0:
                break
            path = np.concatenate((path, ahead[path]))
        codes = letter.ravel()[path]
        audits[where] = "".join(_LETTERS[c - 1] for c in codes[codes > 0].tolist())
    return costs, audits


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut a stream of sorted rows into frames of whole conversations."""
    waiting, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        last = int((batch.conv_key == batch.conv_key.iloc[-1]).to_numpy().argmax())
        ended = last or (waiting and waiting[-1].conv_key.iloc[-1] != batch.conv_key.iloc[-1])
        if ended and size + last >= BATCH_TURNS:
            yield pd.concat([*waiting, batch[:last]], ignore_index=True)
            waiting, size, batch = [], 0, batch[last:]
        waiting.append(batch)
        size += len(batch)
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Faults and cheapest audit of each conversation."""
    for rows in _conversations(batches):
        new = (rows.conv_key != rows.conv_key.shift()).to_numpy()
        group = np.cumsum(new) - 1
        blank = rows.blank.to_numpy()
        seen = rows.duplicated(["conv_key", "digest"]).to_numpy() & ~blank
        cut = ~(blank | seen | rows.ended.to_numpy())
        initials = rows.initial.to_numpy().astype(np.int64)
        allowed = [(ord(a) << 32) + ord(b) for a, b in ("su", "ua", "au")]
        wrong = ~new
        wrong[1:] &= ~np.isin((initials[:-1] << 32) + initials[1:], allowed)
        costs, audits = cheapest_audits(initials, blank | seen, cut, np.bincount(group))
        turns = rows.turn.groupby(group).agg(["min", "max", "nunique"])
        gaps = (turns["max"] - turns["min"] + 1 - turns["nunique"]).fillna(0).astype(np.int64)

        def total(flags: np.ndarray) -> np.ndarray:
            return np.bincount(group, flags).astype(np.int64)

        yield pd.DataFrame({"conv_key": rows.conv_key.to_numpy()[new], "gaps": gaps.to_numpy(),
                            "blank": total(blank), "duplicate": total(seen), "truncated": total(cut),
                            "illegal": total(wrong), "cost": costs, "audit": audits})


class _Repaired:
    """SHA-256 of a conversation's repaired turns, given one by one."""

    def __init__(self, key: str, audit: str):
        self.key, self.audit, self.at, self.lines, self.sha = key, audit, 0, 0, hashlib.sha256()
        # An odd number of turns that stay begins with a system turn.
        self.role = "system" if (len(audit) - audit.count("D")) % 2 else "user"

    def _put(self, role: str, text: str) -> None:
        line = f"{role}:{text}"
        self.sha.update((f"\n{line}" if self.lines else line).encode("utf-8", "surrogatepass"))
        self.lines += 1
        self.role = "assistant" if self.role == "user" else "user"

    def _insert(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self._put(self.role, "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self._insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self._put(role if edit == "K" else self.role, text)

    def result(self) -> tuple[str, str]:
        self._insert()
        return self.key, self.sha.hexdigest()


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each repaired conversation; its audit comes before its turns."""
    names, now = ["conv_key", "repaired_sha256"], None
    for batch in batches:
        done = []
        for key, audit, role, text in zip(batch.conv_key, batch.audit, batch.role, batch.text):
            if role is None:
                if now:
                    done.append(now.result())
                now = _Repaired(key, audit)
            else:
                now.turn(role, text)
        yield pd.DataFrame(done, columns=names)
    if now:
        yield pd.DataFrame([now.result()], columns=names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cost, ``audit`` and digest of the repaired turns of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Each turn counts for its
    first fault only: blank, duplicate (role and text seen earlier), truncated.  ``gaps``
    counts missing turn numbers and ``illegal`` the neighbouring roles that can't follow
    each other.  ``repaired_sha256`` is the digest of one ``role:text`` line per repaired
    turn.  Rows without a ``conv_id`` form one conversation.
    """
    space, white = F.lit(" "), F.lit(" \t\n\x0b\f\r")
    rows = turns.select(
        "conv_id", F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv_key"),
        F.col("turn").cast("double").alias("turn"), F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text")).withColumn(
        "digest", F.md5(F.concat_ws("\n", F.length("role").cast("string"), "role", "text").cast("binary")))
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("digest")]
    shown = F.rtrim("text", white)
    marks = rows.select("conv_key", "turn", "role", "digest", F.ascii("role").alias("initial"),
                        (shown == "").alias("blank"), F.right(shown, F.lit(1)).isin(*".!?").alias("ended"))
    judged = checkpointed(
        marks.repartition("conv_key").sortWithinPartitions("conv_key", *order).drop("role")
        .mapInPandas(_judge, "conv_key string, gaps long, blank long, duplicate long, truncated long, "
                             "illegal long, cost long, audit string"))
    stream = judged.select("conv_key", "audit").unionByName(rows.drop("conv_id"), allowMissingColumns=True)
    digests = (stream.repartition("conv_key")
               .sortWithinPartitions("conv_key", F.col("role").isNotNull(), *order)
               .select("conv_key", "audit", "role", "text")
               .mapInPandas(_digest, "conv_key string, repaired_sha256 string"))
    ids = rows.groupBy("conv_key").agg(F.first("conv_id").alias("conv_id"))
    return ids.join(judged, "conv_key").join(digests, "conv_key").drop("conv_key")
