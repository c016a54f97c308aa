"""Exact round trips of archives and conversations, and text of made-up pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ordersmith.llm import chat, extraction, warc
from ordersmith.session import fresh_work_dir


def test_archive_round_trip(spark):
    pages = [(1, "http://a/1", "é" * 700), (2, "http://a/2", "é" * 700), (3, None, None), (4, "u", "x\r\n\r\ny"),
             (5, "http://b/", "".join(map(str, range(30_000)))), (6, "c", "short"), (7, "d", "short")]
    path = fresh_work_dir(spark, "archive-test")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {int(r.page_id): r for r in warc.read_archive(spark, path).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert got[page_id].digest == hashlib.sha1(data).hexdigest()
        assert got[page_id].payload_bytes == len(data)
        assert got[page_id].payload == (None if page_id == 1 else data)
        assert got[page_id].url == pages[page_id - 1][1]
    assert (got[1].record_type, got[1].refers_to) == ("revisit", "2") and got[6].record_type == "response"
    empty = fresh_work_dir(spark, "archive-test")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.read_archive(spark, empty).count() == 0


def test_written_records_have_the_mandatory_fields(spark):
    path = fresh_work_dir(spark, "archive-test")
    pages = spark.createDataFrame([(1, "http://a/1", "x" * 70_000), (2, "http://a/2", "x" * 70_000)],
                                  "page_id long, url string, html string")
    warc.write_archive(pages, path)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).collect()
    heads = [head for f in files for head, _ in warc.records(warc.opened(f.content))]
    assert sorted(h["warc-type"] for h in heads) == ["continuation", "continuation", "response", "revisit"]
    assert len({h["warc-record-id"] for h in heads}) == 4
    for head in heads:
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", head["warc-date"]) and head["content-length"]
    revisit = next(h for h in heads if h["warc-type"] == "revisit")
    assert revisit["warc-profile"].endswith("identical-payload-digest")
    assert revisit["warc-refers-to-target-uri"] == "http://a/2"


@pytest.mark.parametrize("name", ["crawl.warc.gz", "crawl.warc"])
def test_archives_of_crawlers(spark, tmp_path, name):
    # A made-up archive as crawlers write them: one gzip member for each record.
    def record(kind, number, block, **fields):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", f"Content-Length:{len(block)}",
                 *[f"WARC-{k.replace('_', '-')}: {v}" for k, v in fields.items()]]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    def digest(body):
        return "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()

    head = b"HTTP/1.1 200 OK\r\ntransfer-encoding:chunked\r\n\r\n"
    framed = b"3;x=y\r\nabc\r\n2\r\nde\r\n0\r\n\r\n"
    made = [record("warcinfo", 0, b"software: none\r\n"), record("request", 1, b"GET / HTTP/1.1\r\n\r\n"),
            record("response", 2, head + framed, Target_URI="http://a/", Payload_Digest=digest(framed)),
            record("response", 3, head + b"plain", Target_URI="http://b/", Payload_Digest=digest(b"plain")),
            record("revisit", 4, b"", Target_URI="http://a/", Payload_Digest=digest(b"abcde"), Refers_To="<urn:uuid:2>")]
    pack = gzip.compress if name.endswith("gz") else bytes
    (tmp_path / name).write_bytes(b"".join(map(pack, made)))
    got = {r.page_id: r for r in warc.read_archive(spark, str(tmp_path)).collect()}
    assert {k: r.payload for k, r in got.items()} == {
        "urn:uuid:2": b"abcde", "urn:uuid:3": b"plain", "urn:uuid:4": None}
    assert got["urn:uuid:4"].refers_to == "urn:uuid:2" and got["urn:uuid:3"].url == "http://b/"
    assert got["urn:uuid:4"].digest == got["urn:uuid:2"].digest == hashlib.sha1(b"abcde").hexdigest()


def test_chat_round_trip(spark):
    # Made-up turns that hold marks, escapes and attachments.
    text = "a \\0 <|end|>\n \\1</s>[INST]"
    rows = [(1, 1, "assistant", [("text", text, None, None)]), (1, 0, "user|>\n", [("text", text, None, None)]),
            (2, 0, "user", [("text", "see ", None, None), ("image", None, "u.png", 4), ("audio", None, "v", None)]),
            (3, None, None, None)]
    turns = spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts array<{chat.PART}>")
    got = {r.conv_id: r for r in chat.format_chats(turns).withColumns({
        "turns": chat.read_turns(F.col("formatted")),
        "covered": chat.read_loss(F.col("formatted"), F.col("loss"))}).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user|>\n", text), ("assistant", text)]
    assert got[1].covered == text
    assert [tuple(a) for a in got[2].attachments] == [("image", "u.png", 1024), ("audio", "v", 25)]
    assert "see <|image|><|audio|>" in got[2].formatted and [tuple(t) for t in got[3].turns] == [("", "")]


def texts_of(spark, pages, partitions=1):
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, lines string").repartition(partitions)
    return {r.page_id: r.text for r in extraction.extract_text(rows).collect()}


def test_main_text(spark):
    # Pages made up for this test.
    inside = ("<section id='related-work'>Kept <h2 id=the-search-for-life>one</h2><p data-id='search'>two"
              "<p title='a hidden gem'>three<p class='related-posts'>More<p hidden>no<p class=adSlot>Buy</section>"
              "<div id='comments'>First!</div>foo<img src=x>bar<br>baz")
    pages = [(1, "http://a/x/1", "<div>Site</div><nav>Menu</nav><article><h1>One</h1><p>a&amp;b <b>c</b>d"
              "<p class='ad'>Buy</article><div>All rights kept</div>", "x"),
             (2, "http://a/x/2", f"<main>{inside}</main><div class='site-footer'>Foot", None),
             (4, None, None, None), (5, "http://b/", "<script>if (a<b) '</p>'</script>plain<!-- no -->", None)]
    got = texts_of(spark, pages)
    assert got == {1: "One a&b cd", 2: "Kept one two three foobar baz", 4: "", 5: "plain"}


def test_frames_are_found_by_comparing_pages_of_a_host(spark):
    frame = "<div>Site name</div><p>Menu one<p>Menu two</p>{}<div>All rights kept</div>"
    words = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(60)]
    pages = [(i, f"http://host{i % 3}/p/{i:03d}", frame.format(f"<p>{text}<p>{text[::-1]}"), None)
             for i, text in enumerate(words)]
    want = {i: f"{text} {text[::-1]}" for i, text in enumerate(words)}
    # The same page under another path, with a new date, and crawled again.
    copy = frame.format(f"<p>{words[0]}<p>{words[0][::-1]}<p>Monday")
    pages += [(100, "http://host0/p/000b", copy, None), (101, "http://host0/p/000?again", pages[0][2], None)]
    want |= {100: want[0] + " Monday", 101: want[0]}
    for partitions in (1, 8):
        assert texts_of(spark, pages, partitions) == want
    alone = [(1, "http://a/1", frame.format("<p>Text"), None), (2, "http://a/2", frame.format("<p>Text"), None)]
    assert set(texts_of(spark, alone).values()) == {"Site name Menu one Menu two Text All rights kept"}
    assert texts_of(spark, []) == {}


def test_notices_in_articles_are_found_by_comparing_pages_of_a_host(spark):
    # Articles made up for this test.  All have a heading in common, most also a closing notice.
    def article(i, end="<p>Subscribe now"):
        own = " ".join(f"w{i}x{k}" for k in range(20))
        return f"<nav>Menu</nav><article><h1>Title {i}</h1><h2>Summary</h2><p>{own}{end}</article>", own

    made = {i: article(i) for i in range(8)} | {8: article(8, "<p>The end")}
    pages = [(i, f"http://a/{i}", page, None) for i, (page, _) in made.items()]
    # Copies of one article and an article without others are kept whole.
    pages += [(20 + i, f"http://b/{i}", made[0][0], None) for i in range(6)] + [(30, "http://c/", made[0][0], None)]
    whole = f"Title 0 Summary {made[0][1]} Subscribe now"
    want = {i: f"Title {i} Summary {own}" for i, (_, own) in made.items()}
    want |= {i: whole for i in (*range(20, 26), 30)} | {8: want[8] + " The end"}
    # Ends of a host have too few neighbours, and neighbours of the last page differ in their end.
    want |= {i: want[i] + " Subscribe now" for i in (0, 6, 7)}
    for partitions in (1, 8):
        assert texts_of(spark, pages, partitions) == want
