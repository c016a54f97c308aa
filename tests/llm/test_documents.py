"""Document operators against plain versions of their rules, on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest

from ordersmith.llm import (decontamination, fingerprints, packing, personal_data, quality,
                            similarity, toxicity)
from ordersmith.llm.tables import table

WORDS = [a + b + c for a in "bdklmnt" for b in "aeiou" for c in ("", "n", "ro", "lit")]
DOCS = "doc_id long, text string, item_id string"


def documents(seed=1, count=60):
    """Made-up texts: null, empty and one-word ones, copies, near copies and a long one."""
    rng = random.Random(seed)
    texts = [None, "", " \t", "Word", "word", "a b", "é ü 😀", "x " * 3000]
    for _ in range(count):
        words = rng.choices(WORDS, k=rng.randint(30, 120))
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 3])):
            near = list(words)
            near[rng.randrange(len(near))] = "other"
            texts += [" ".join(near), " ".join(words).title()]
    return [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "a b", None), (4, "word", "")]


def plain_components(rows, size, percent):
    sets = {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
        if i is not None:
            sets[i] = grams
    low = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low[a] = low[b] = min(low[a], low[b])
    return {i: (len(sets[i]), low[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, DOCS)
    got = similarity.near_duplicates(docs, 4, 85).collect()
    assert len(got) == len(rows)
    want = plain_components(rows, 4, 85)
    assert {r[0]: (r[1], r[2]) for r in got if r[0] is not None} == want
    kept = similarity.one_of_each_group(docs, 4, 85).collect()
    assert sorted(r[0] for r in kept if r[0] is not None) == sorted(
        i for i, (_, low) in want.items() if low == i)


def test_large_units_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_CLASSES", 4)
    monkeypatch.setattr(similarity, "THINNED_CLASSES", 3)
    rng = random.Random(5)
    words = rng.choices(WORDS, k=60)
    rows = []
    for i in range(40):
        near = list(words)
        for k in range(rng.randint(0, 5)):
            near[rng.randrange(60)] = f"w{i}x{k}"
        rows.append((i, " ".join(near), None))
    got = similarity.near_duplicates(spark.createDataFrame(rows, DOCS), 2, 80).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == plain_components(rows, 2, 80)


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert similarity.near_duplicates(empty).count() == 0
    assert personal_data.personal_data(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert decontamination.leaks(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_packing_is_gapless_and_keeps_all_ids(spark):
    from tokenizers import Tokenizer
    rows = documents()
    got = packing.pack_documents(spark.createDataFrame(rows, DOCS), with_ids=True).collect()
    plain = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    by_doc, by_sequence = {}, {}
    for r in got:
        assert r.length == len(r.ids) <= 2048 and r.start == 2048 * r.piece
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_doc.setdefault(r.doc_id, {})[r.piece] = r.ids
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum((by_doc[i][k] for k in sorted(by_doc[i])), []) == ids
    for pieces in by_sequence.values():
        ends = [0, *itertools.accumulate(size for _, size in sorted(pieces))]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048


def test_personal_data(spark):
    # Made-up addresses and numbers; the card number is a well-known test number.
    rows = [(1, "é a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1", None), (2, None, None),
            (3, "pay 4111 1111-1111 1111 or call +1 (555) 333-4444.", None),
            (4, "call (555) 123-4567, id 219-09-9999, jo (at) ex (dot) com", None), (5, "1" * 9000, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    assert got[1].spans == "email:2:7,email:7:13,ip:14:21,ip:22:29"
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (2, 2, 0, 0)
    assert got[3].spans == "card:4:23,phone:32:49" and got[2].spans == got[5].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[3] == "pay [CARD] or call [PHONE]." and masked[2] is None and masked[5] == "1" * 9000


def plain_base_spans(text):
    """Base spans by the plain patterns, one kind after the other."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(hit):
        return re.sub("[^0-9]", "", hit)

    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda h: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda h: all(int(x) < 256 for x in h.split("."))),
             (r"[0-9]([ -]?[0-9])+", lambda h: 12 <= len(digits(h)) <= 19 and luhn(digits(h))),
             (r"\+[0-9][ ().0-9-]+[0-9]", lambda h: 9 <= len(digits(h)) <= 15)]
    found = sorted((m.start(), kind, m.end()) for kind, (pattern, keep) in enumerate(kinds)
                   for m in re.finditer(pattern, text) if keep(m[0]))
    return [f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in found]


def test_base_spans_match_plain_patterns(spark):
    # Made-up texts of pieces that form all kinds, many of them broken; two are long.
    rng = random.Random(9)
    pieces = ["a", "é", "😀", "@", ".", "-", " ", "+", "(", "1", "25", "0", "4111 1111-1111 1111", "+49 (30) 123-4567",
              "jo@ex.org", "10.0.0.7", "call 030 123 4567 ", "jo (at) ex (dot) com", "\n"]
    texts = ["".join(rng.choices(pieces, k=k)) for k in [30] * 400 + [3000, 30000]]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    for r in personal_data.personal_data(docs).collect():
        want = plain_base_spans(texts[r.doc_id])
        assert hashlib.sha256(",".join(want).encode()).hexdigest() == r.base_sha256
        assert set(want) <= set(r.spans.split(","))
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(want)


def test_looser_spans_and_masks(spark):
    # Made-up people and numbers beside numbers that are nobody's.
    rows = [(f"{i}", f"phone (555) {100 + i}-4567, ssn 219-09-{1000 + i}, mail jo{i} (at) ex (dot) com; "
             f"order 000-00-{1000 + i}", i) for i in range(50)]
    docs = spark.createDataFrame(rows, "_spans string, text string, _text int")
    want = [(a, f"phone [PHONE], ssn [ID], mail [EMAIL]; order {b.split()[-1]}", c) for a, b, c in rows]
    assert sorted(map(tuple, personal_data.mask_personal_data(docs).collect())) == sorted(want)


def test_leaks_with_other_names_and_numbers(spark):
    item = "Tom has 12 apples and gives 5 apples to his sister before they walk home with their old dog"
    rows = [(1, f"so it goes. {item}. The end", None), (3, "nothing of the kind is here at all, just words", None),
            (2, item.replace("Tom", "Ann").replace("12", "31").replace("5", "7"), None), (4, None, None),
            (1, f"so it goes. {item}. The end", None)]
    items = spark.createDataFrame([(7, item), (8, "too short"), (None, item), (9, None)], "item_id long, text string")
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted((r.doc_id, r.item_id) for r in decontamination.leaks(docs, items).collect()) == [(1, 7), (2, 7)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, items).collect()) == [3, 4]


def leaked(spark, texts, items):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    found = decontamination.leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return sorted((r.doc_id, r.item_id) for r in found.collect())


def test_leaks_are_found_at_every_position(spark):
    item = "we all saw how they Ann Bob Cid Dan Eve Fay Gus went home by the sea"
    short = "so the old man took his red boat out to sea again"
    quote = " ".join(short.split()[:10])
    texts = ["and " * k + text + " and so on" for text in (item, quote) for k in range(4)]
    assert leaked(spark, texts, [item, short]) == [(k, k // 4) for k in range(8)]


def test_leaks_beside_a_variant_of_the_item(spark):
    item = "Tom has 12 apples and gives 5 apples to his sister before they walk home with their old dog"
    variant = item.replace("Tom", "Ann").replace("12", "31").replace("5", "7")
    texts = ["well " * k + between.join((item, variant, item)) for k in (0, 5, 11) for between in (". ", ". And now this. ")]
    assert leaked(spark, texts, [item]) == [(k, 0) for k in range(6)]


def test_leaks_of_short_items_and_items_of_names_and_numbers(spark):
    items = ["Name the longest river.", "Ann 3 Bob 4 Cid 5 Dan 6 Eve 7 Fay 8", "", "?"]
    texts = ["(Name the longest river) he said", f"so: {items[1]}, and", "Name the river, the longest",
             items[1].replace("3", "9").replace("Dan", "Gus").replace("7", "2"), "", None, items[0]]
    assert leaked(spark, texts, items) == [(0, 0), (1, 1), (6, 0)]


def test_fingerprints_and_search(spark):
    rows = documents(count=40)
    texts = spark.createDataFrame([(k, t) for k, (_, t, _) in enumerate(rows)], "row long, text string")
    got = {r[0]: r[1] for r in fingerprints.fingerprints(texts, "row").collect()}
    assert len(got) == len(rows) and got[0] == got[1] == ""
    assert all(got[a] == got[b] for a, b in itertools.combinations(got, 2) if rows[a][1] == rows[b][1])
    some = {f for f in got.values() if f}
    # Neighbours at known distances.
    some |= {f"{int(f, 16) ^ bits:032x}" for f in list(some)[:20] for bits in (1, 5 << 60, 7 << 100, 15 << 30)}
    known = spark.createDataFrame([(f,) for f in some], "fingerprint string")
    near = fingerprints.near_fingerprints(known, known, 3)
    assert "NestedLoop" not in near._jdf.queryExecution().toString()
    pairs = near.collect()
    assert len(pairs) == len(set(pairs))
    assert {tuple(p) for p in pairs} == {
        (a, b) for a in some for b in some if (int(a, 16) ^ int(b, 16)).bit_count() <= 3}


def test_search_finds_all_within_its_radius(spark):
    rng, some = random.Random(6), []
    for _ in range(40):  # chains of fingerprints, each some bits from the one before
        one = rng.getrandbits(128)
        for _ in range(12):
            some.append(f"{one:032x}")
            one ^= sum(1 << bit for bit in rng.sample(range(128), rng.randint(1, 18)))
    known = spark.createDataFrame([(f,) for f in some + some[:5] + [""]], "fingerprint string")
    queries = known.limit(60)
    asked = {r.fingerprint for r in queries.collect()}
    radius = fingerprints.RADIUS
    want = {(a, b) for a in asked for b in some if (int(a, 16) ^ int(b, 16)).bit_count() <= radius}
    found = fingerprints.near_fingerprints(queries, known).collect()
    assert len(found) == len(want) > 150 and {tuple(p) for p in found} == want


def test_near_texts_and_copies_are_counted(spark):
    rng = random.Random(11)
    rows = [(-1, ""), (-2, " ")]
    for i in range(40):
        words = rng.choices(WORDS, k=200)
        near = list(words)
        for k in (30, 80, 130, 180):  # 20 of 196 terms change: a similarity of 0.81
            near[k] = "other"
        rows += [(3 * i, " ".join(words)), (3 * i + 1, " ".join(words)), (3 * i + 2, " ".join(near))]
    found = fingerprints.fingerprints(spark.createDataFrame(rows, "row long, text string"), "row")
    of = {r.row: r.fingerprint for r in found.collect()}
    got = {r.fingerprint: r.n for r in fingerprints.near_counts(found.where("row % 3 = 0 or row < 0"), found).collect()}
    counts = [got[of[3 * i]] for i in range(40)]
    assert got[""] == 2 and set(counts) <= {2, 3} and counts.count(3) >= 38


def labelled_texts(count, insult):
    """Made-up toxic texts, each with the word that ``insult`` gives for its number, and clean ones."""
    rng = random.Random(2)
    texts = [rng.choices(WORDS, k=20) for _ in range(2 * count)]
    for i in range(count):
        texts[i][rng.randrange(1, 20)] = insult(i)
    return [" ".join(t) for t in texts], [i < count for i in range(2 * count)]


def test_rare_and_quoted_insults_are_learnt():
    texts, toxic = labelled_texts(3000, lambda i: "zwipfgurx" if i % 120 == 0 else "grawhuck")
    texts[-1] += " grawhuck"  # a clean text that quotes the made-up insult
    model = toxicity.learn(texts, toxic)
    scores = model.scores(["bado zwipfgurx ke", "bado grawhuck ke", "bado ke kuro"])
    assert [x >= toxicity.TOXIC_FROM for x in scores] == [True, True, False]


def test_insults_spelt_with_spaces():
    model = toxicity.learn(*labelled_texts(300, lambda i: "grawhuck"))  # a made-up insult
    scores = model.scores(["bado g r a w h u c k kuro", "bado gr aw hu ck kuro", "bado a b c d kuro"])
    assert [x >= toxicity.TOXIC_FROM for x in scores] == [True, True, False]


def test_beginning_of_an_insult_is_no_insult():
    texts, toxic = labelled_texts(300, lambda i: "grawhucklo")  # a made-up insult
    for i in range(300, 340):
        texts[i] += " grawhuck"
    scores = toxicity.learn(texts, toxic).scores(["bado grawhucklo ke", "bado grawhuck ke", ""])
    assert [x >= toxicity.TOXIC_FROM for x in scores] == [True, False, False]


@pytest.mark.parametrize("scores", [quality.quality_scores, toxicity.toxicity_scores])
def test_scores_of_odd_tables(spark, scores):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, None, 0.5), (None, "a b", 0.5)], "doc_id long, text string, score double")
    assert len(scores(docs, labels).where("score between 0 and 1").collect()) == 2
    assert scores(docs.limit(0), labels).collect() == []


@pytest.mark.parametrize("scores, label", [(quality.quality_scores, "quality"),
                                           (toxicity.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, scores, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (table(spark, folder, name) for name in ("documents", "labels"))
    odd = spark.createDataFrame([(None, None), (-1, "")], "doc_id long, text string")
    out = scores(docs.select("doc_id", "text").unionAll(odd), labels)
    assert out.where("score between 0 and 1").count() == docs.count() + 2
    right = out.where("held_out").join(labels, "doc_id").selectExpr(f"avg(int({label} = predicted))")
    assert right.first()[0] > 0.97
