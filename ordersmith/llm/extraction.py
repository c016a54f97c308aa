"""Extract the main text of web pages by their markup and by page differencing.

Each page becomes a list of text lines, one per block.  Parts that are never main
text, such as menus, forms or adverts, are left out by their tag, class or role.
Then every page is compared with others that are near by address on the same host.
Lines that it shares with another page in the same order are the site's frame and are
deleted.  A page that marks its article keeps the lines in it, except for notices with
which all near articles open or close.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import compress, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.tables import numbered
from ordersmith.session import checkpointed, fresh_work_dir

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text without markup.
RAW = frozenset("script style textarea title xmp".split())
INLINE = (VOID - {"br", "hr"}) | frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var".split())
DROPPED = frozenset("nav footer aside form head script style noscript template iframe svg object "
                    "button select textarea dialog menu canvas audio video".split())
ARTICLE = frozenset(("article", "main"))
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
FRAME_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar "
                        "navigation search toolbar".split())
#: Words that name a part of a page beside its main text.
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter "
    "notice popup promo promotion related respond search share sharing sidebar social sponsor sponsored "
    "subscribe".split())
#: Words that may stand beside them in a name, as in "site-footer" or "comment-list".
COMMON_WORDS = frozenset(
    "area articles bar block bottom box buttons column container content footer form global group header "
    "inner item items left links list main media page panel posts primary right secondary section site "
    "slot stories thread top unit widget wrap wrapper".split())
COMMENTS = frozenset(("comments", "disqus", "respond"))


def _names_frame(name: str) -> bool:
    """Whether a class or id names a part of the frame, such as ``cookie-banner``.

    Every word must fit, so that ``related-work`` does not.
    """
    words = [w for w in re.split(r"[_\W\d]+|(?<=[a-z])(?=[A-Z])", name) if w]
    words = [w.lower() for w in words]
    return not FRAME_WORDS.isdisjoint(words) and all(w in FRAME_WORDS or w in COMMON_WORDS for w in words)


def _is_frame(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element never belongs to the main text.

    In an article ids are mostly targets of links, so only those of reader comments count.
    """
    if tag in DROPPED or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    given = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    if "hidden" in given or given.get("aria-hidden", "").lower() == "true" or re.search(
            r"display\s*:\s*none", given.get("style", ""), re.I):
        return True
    names, own_id = given.get("class", "").split(), given.get("id", "")
    if not in_article and "header" in names or given.get("role", "").lower() in FRAME_ROLES:
        return True
    return any(map(_names_frame, names)) or _names_frame(own_id) and (
        not in_article or not COMMENTS.isdisjoint(re.split(r"[\W_]", own_id.lower())))


def page_lines(page: str) -> list[tuple[bool, str]]:
    """(whether it is in an article, text) of every block outside the page's frame."""
    lines: list[tuple[bool, str]] = []
    held: list[str] = []
    stack: list[tuple[str, bool, bool]] = [("", False, False)]  # tag, in the frame, in an article

    def close_line() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            lines.append((stack[-1][2], text))
        held.clear()

    def close(tag: str, within: frozenset[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] == tag:
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    at = 0
    while token := TOKEN.search(page, at):
        if not stack[-1][1]:
            held.append(page[at:token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag not in INLINE:
            close_line()
        if token[1]:
            close(tag)
        elif tag not in VOID:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                close(tag, frozenset(("ul", "ol", "dl", "table", "div", "section", "article")))
            _, frame, article = stack[-1]
            article = article or tag in ARTICLE
            frame = frame or _is_frame(tag, token[3], article)
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif not token[3].endswith("/"):
                stack.append((tag, frame, article))
    if not stack[-1][1]:
        held.append(page[at:])
    close_line()
    return lines


def shared_lines(page: list[int], other: list[int]) -> set[int]:
    """Places in ``page`` of a longest common subsequence with ``other``.

    The n-th occurrence of a line is aligned with its n-th occurrence only.
    """
    def numbered(lines: list[int]) -> list[tuple[int, int]]:
        seen: Counter[int] = Counter()
        out = []
        for line in lines:
            seen[line] += 1
            out.append((line, seen[line]))
        return out

    place = {line: i for i, line in enumerate(numbered(other))}
    ends: list[int] = []  # the smallest end of a rising run of each length
    last: list[int] = []
    before: dict[int, int] = {}
    for i, line in enumerate(numbered(page)):
        if line in place:
            k = bisect_left(ends, place[line])
            before[i] = last[k - 1] if k else -1
            ends[k:k + 1], last[k:k + 1] = [place[line]], [i]
    found, i = set(), last[-1] if last else -1
    while i >= 0:
        found.add(i)
        i = before[i]
    return found


#: A page that has less than this part of its text for itself is a copy of the other page.
OWN_PART = 0.2
#: So many addresses to each side are tried until one has other text.
NEIGHBOURS = 2
#: Notices repeated in articles are at most this part of an article's text ...
NOTICE_PART = 0.2
#: ... and stand in at least so many near articles, and in all of those compared.
NOTICE_ARTICLES = 3


def frame_lines(page: list[int], sizes: list[int], others: list[list[int]]) -> set[int]:
    """Places of lines that ``page`` shares with the first of ``others`` with mostly other text.

    A page with copies only has none.
    """
    for other in others:
        shared = shared_lines(page, other)
        if sum(size for i, size in enumerate(sizes) if i not in shared) >= OWN_PART * sum(sizes):
            return shared
    return set()


def notice_lines(article: list[int], sizes: list[int], others: list[list[int]]) -> set[int]:
    """Places of lines with which ``article`` and all ``others`` with other text open or close.

    Shared lines between an article's own ones, such as headings, belong to it.
    """
    shared = [shared_lines(article, other) for other in others]
    shared = [places for places in shared if sum(sizes[i] for i in places) <= NOTICE_PART * sum(sizes)]
    if len(shared) < NOTICE_ARTICLES:
        return set()
    common = set.intersection(*shared)
    ends = range(len(article)), range(len(article) - 1, -1, -1)
    return {i for end in ends for i in takewhile(common.__contains__, end)}


def repeated_lines(page: list[int], sizes: list[int], inside: list[bool],
                   others: list[tuple[list[int], list[bool]]]) -> set[int]:
    """Places of the lines of a page that comparing it with ``others`` shows to be no main text."""
    if not any(inside):
        return frame_lines(page, sizes, [lines for lines, _ in others])
    places = [i for i, flag in enumerate(inside) if flag]
    articles = [list(compress(lines, flags)) for lines, flags in others if any(flags)]
    found = notice_lines([page[i] for i in places], [sizes[i] for i in places], articles)
    return {places[i] for i in found}


def _parsed(pages: DataFrame) -> DataFrame:
    """Pages as ``lines`` of text, and whether each one is ``inside`` an article."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                found = [page_lines(page or "") for page in part.column("html").to_pylist()]
                lines = pa.array([[text for _, text in page] for page in found], pa.list_(pa.string()))
                inside = pa.array([[flag for flag, _ in page] for page in found], pa.list_(pa.bool_()))
                yield pa.RecordBatch.from_arrays([*part.columns[:4], lines, inside], [*names[:4], "lines", "inside"])

    address = F.coalesce("url", F.lit(""))
    rows = pages.select(
        "page_id", "url", F.regexp_extract(address, r"^[A-Za-z]+://([^/?#]*)", 1).alias("host"),
        F.regexp_extract(address, r"^[A-Za-z]+://[^/?#]*([^?#]*)", 1).alias("path"), "html")
    names = rows.columns
    fields = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in names[:4])
    return rows.mapInArrow(parse, f"{fields}, lines array<string>, inside array<boolean>")


def _repeated(parsed: DataFrame) -> DataFrame:
    """``repeated``: places of repeated lines, by ``host``, ``path`` and ``lines_hash``; pages without any are left out.

    Only hashes of lines are moved.
    """
    # One page stands for all with its path, which are often the same page again.
    paths = numbered(parsed.groupBy("host", "path").agg(F.min(F.struct("page_id", "marks", "inside")).alias("page")),
                     "host", "path")
    steps = sorted((d for d in range(-NEIGHBOURS, NEIGHBOURS + 1) if d), key=lambda d: (abs(d), d))
    reached = F.array(*[F.struct((F.col("number") - d).alias("number"), F.lit(i).alias("turn"))
                        for i, d in enumerate(steps)])
    others = (paths.select("host", F.inline(reached), "page.marks", "page.inside").groupBy("host", "number")
              .agg(F.sort_array(F.collect_list(F.struct("turn", "marks", "inside"))).alias("others")))
    # The lines of neighbours are the largest part, so pages come to them.
    pairs = (parsed.select("host", "path", "lines_hash", "marks", "sizes", "inside")
             .join(paths.select("host", "path", "number"), ["host", "path"])
             .join(others, ["host", "number"])
             .select("host", "path", "lines_hash", "marks", "sizes", "inside", "others"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                found = [sorted(repeated_lines(marks, sizes, inside, [(o["marks"], o["inside"]) for o in others]))
                         for marks, sizes, inside, others in zip(*(c.to_pylist() for c in part.columns[3:]))]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(found, pa.list_(pa.int32()))],
                                                 ["host", "path", "lines_hash", "repeated"])

    found = pairs.mapInArrow(compare, "host string, path string, lines_hash long, repeated array<int>")
    return found.where(F.size("repeated") > 0).dropDuplicates(["host", "path", "lines_hash"])


#: Repeated lines may be sent to all tasks if they take at most about so many bytes.
BROADCAST_BYTES = 50_000_000


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A page is compared with the nearest other paths of its host in alphabetical order,
    whatever the partitions.  A null page gives an empty text.  Pages without an address
    form a host of their own.
    """
    spark = pages.sparkSession
    path = fresh_work_dir(spark, "page-lines")
    _parsed(pages).write.parquet(path)
    parsed = spark.read.parquet(path).withColumns({
        "lines_hash": F.xxhash64("lines", "inside"), "marks": F.transform("lines", lambda line: F.xxhash64(line)),
        "sizes": F.transform("lines", F.length)})
    repeated = checkpointed(_repeated(parsed))
    size = repeated.agg(F.sum(F.length("host") + F.length("path") + 4 * F.size("repeated") + 50)).first()[0] or 0
    found = parsed.join(F.broadcast(repeated) if size <= BROADCAST_BYTES else repeated,
                        ["host", "path", "lines_hash"], "left")
    marked = F.exists("inside", lambda x: x)
    kept = F.filter("lines", lambda line, i: (F.col("inside")[i] | ~marked) & ~F.coalesce(
        F.array_contains("repeated", i), F.lit(False)))
    return found.select("page_id", "url", F.array_join(kept, " ").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
