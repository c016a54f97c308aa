"""Customer versions under late, repeated and stopped merges, against a plain replay."""

from __future__ import annotations

import datetime as dt
import random

from ordersmith.plans import upserts
from ordersmith.schemas import RAW_CUSTOMER_SCHEMA
from ordersmith.session import fresh_work_dir

START = dt.datetime(2024, 1, 1)


def deliveries(seed: int) -> list[tuple]:
    """Made-up rows of few customers and values, so that versions return and ties happen."""
    pick = random.Random(seed)
    rows = []
    for _ in range(160):
        signup = pick.choice([None, "2023-01-01", "2023-02-01", "2023-03-01", "bad"])
        rows.append((pick.choice(["C1", "C2", "C3", "C4", None]), pick.choice(["Ann", "Bob", None]),
                     pick.choice(["a@x.org", "b", None]), "North", signup,
                     f"in/{pick.randrange(5)} {{x}}.csv", START + dt.timedelta(hours=pick.randrange(60))))
    return rows + rows[:20]


def plain_versions(rows: list[tuple]) -> list[tuple]:
    def value(x):
        return (x is not None, x if x is not None else "")

    out = []
    for customer in sorted({r[0] for r in rows if r[0]}):
        own = [r[:4] + (None if r[4] in (None, "bad") else r[4],) + r[5:] for r in rows if r[0] == customer]
        spans = []
        for now in sorted({r[6] for r in own}):
            record = max((r for r in own if r[6] <= now),
                         key=lambda r: (value(r[4]), r[6], r[5], value(r[1]), value(r[2])))
            name, email, signup = record[1], record[2], record[4]
            if not spans or spans[-1][1:4] != (name, email, signup):
                spans.append((customer, name, email, signup, now))
        ends = [s[4] for s in spans[1:]] + [None]
        out += [(*s, end) for s, end in zip(spans, ends)]
    return out


def test_versions_do_not_depend_on_merges(spark):
    rows = deliveries(3)
    work = fresh_work_dir(spark, "versions-test")
    stored = upserts.stored_by_file(spark.createDataFrame(rows, RAW_CUSTOMER_SCHEMA), f"{work}/delivered")
    files = sorted({r[5] for r in rows})
    want = plain_versions(rows)

    def versions(merged):
        found = merged.collect()
        assert all(r.is_current == (r.valid_to is None) for r in found)
        return sorted(((r.customer_id, r.name, r.email, r.signup_date and str(r.signup_date), r.valid_from, r.valid_to)
                       for r in found), key=lambda r: (r[0], r[4]))

    upserts.customer_versions_run(stored, files, f"{work}/in-order", stop_after=2)
    assert versions(upserts.customer_versions_run(stored, files, f"{work}/in-order")) == want
    random.Random(1).shuffle(files)
    assert versions(upserts.customer_versions_run(stored, files, f"{work}/shuffled")) == want
    # A file delivered again replaces its own rows only.
    values = upserts._customer_values(stored.where(stored.source_file == files[0]))
    upserts.merge_rows(upserts.customer_records(values), f"{work}/shuffled")
    assert versions(upserts.customer_versions_run(stored, files, f"{work}/shuffled")) == want


def merges_of(run, spark, monkeypatch) -> tuple[int, list]:
    """How often ``run`` writes to its table for five waiting files, and its rows."""
    merges, merge = [], upserts.merge_rows
    monkeypatch.setattr(upserts, "merge_rows", lambda *args: merges.append(args) or merge(*args))
    rows = deliveries(4)
    found = run(spark.createDataFrame(rows, RAW_CUSTOMER_SCHEMA), sorted({r[5] for r in rows}),
                fresh_work_dir(spark, "versions-test")).collect()
    return len(merges), found


def test_waiting_customer_files_share_a_merge(spark, monkeypatch):
    merges, found = merges_of(upserts.customer_upsert_run, spark, monkeypatch)
    assert merges == 2  # the empty table, then all files
    assert len(found) == len({r.customer_id for r in found}) == 5  # one of them without an id


def test_waiting_versions_share_a_merge(spark, monkeypatch):
    merges, found = merges_of(upserts.customer_versions_run, spark, monkeypatch)
    assert merges == 2
    assert {(r.customer_id, r.name, r.email, r.valid_from, r.valid_to) for r in found} == {
        (v[0], v[1], v[2], v[4], v[5]) for v in plain_versions(deliveries(4))}


def test_empty_table(spark):
    empty = spark.createDataFrame([], RAW_CUSTOMER_SCHEMA)
    for run in (upserts.customer_versions_run, upserts.customer_upsert_run):
        assert run(empty, [], fresh_work_dir(spark, "versions-test")).collect() == []
