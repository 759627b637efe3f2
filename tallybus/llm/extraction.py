"""Main text of web pages, by deducing the template that pages of one host share.

Tags that occur equally often on each of a host's pages form an equivalence
class: they have the same occurrence vector.  Vectors are compared by a sum of
page hashes times occurrences, which Spark aggregates without ever bringing a
host's pages together.  Classes whose tags stand once on a page are parts of the
template: its frame, found on every page, and optional parts.  Their elements
nest, and the chain of them around a text is its slot.  A slot that holds the
same on most pages belongs to the template, and one that varies is the page's
own, with all that it holds.  Of the varying slots, names of tags and classes
tell the main ones from menus, adverts and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybus.llm.words import hashes, slices
from tallybus.session import new_run_dir

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a line; all others begin and end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp",
    "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that never hold main text, and words in class, id or role that say so.
ASIDE = {"nav", "aside", "footer", "form", "head", "header", "button", "select", "menu", "dialog"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "comment", "comments", "complementary", "contentinfo", "cookie",
    "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share",
    "sidebar", "social", "sponsored", "subscribe",
}
ARTICLE = {"article", "main"}
#: A class that begins so speaks of what stands in or beside the element, not of the element.
ABOUT_OTHERS = {"has", "no", "with", "without"}


def named(attributes: str) -> list[str]:
    """The words in an element's class, id and role."""
    return [w for value in NAMED.findall(attributes) for w in re.split(r"[^a-z0-9]+", value.lower()) if w] if attributes else []


def named_aside(attributes: str) -> bool:
    """Whether a class, id or role calls an element a menu, an advert or the like."""
    values = (x.lower() for value in NAMED.findall(attributes) for x in value.strip("\"'").split()) if attributes else ()
    words = ([w for w in re.split(r"[^a-z0-9]+", value) if w] for value in values)
    return any(not ASIDE_WORDS.isdisjoint(x) for x in words if x and x[0] not in ABOUT_OTHERS)


def tag_counts(html: str) -> Counter:
    """How often each start tag, told apart by class, id and role, stands in a page."""
    tags = ((m[3].lower(), m[4]) for m in TAG.finditer(html) if m[3] and not m[2])
    return Counter(" ".join([name, *named(attributes)]) for name, attributes in tags)


def deduce_templates(pages: DataFrame, share: float = 0.9, optional: float = 0.1) -> DataFrame:
    """Per ``host``, its ``frame``: the tags of all equivalence classes that are parts of the template.

    Those are classes whose tags stand once on a page, on at least ``share`` of
    the host's pages, or as a group of several tags on at least ``optional`` of
    them.  Pages without a host form one group.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows = [
                (host, page, tag, n)
                for host, page, html in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html")))
                for tag, n in [("", 1), *tag_counts(html or "").items()]
            ]
            columns = [*zip(*rows)] or [()] * 4
            yield pa.RecordBatch.from_pydict(dict(zip(("host", "page", "tag", "n"), map(list, columns))), schema)

    schema = pa.schema([("host", pa.string()), ("page", pa.int64()), ("tag", pa.string()), ("n", pa.int64())])
    found = pages.select("host", F.xxhash64("page_id").alias("page"), "html").mapInArrow(count, "host string, page long, tag string, n long")
    vector = F.sum(F.col("page").cast("decimal(38,0)") * F.col("n")).alias("vector")
    tags = found.groupBy("host", "tag").agg(vector, F.count("*").alias("pages"), F.sum("n").alias("times"))
    # The empty tag stands once on every page, so it carries the vector and number of all pages.
    every = tags.where("tag = ''").select("host", F.col("vector").alias("all"), F.col("pages").alias("of"))
    alike = tags.where("tag != '' AND times = pages").groupBy("host", "vector", "pages").agg(F.collect_set("tag").alias("class"))
    group = (F.size("class") > 1) & (F.col("pages") > 1) & (F.col("pages") >= optional * F.col("of"))
    frame = alike.join(every, "host").where((F.col("vector") == F.col("all")) | (F.col("pages") >= share * F.col("of")) | group)
    return frame.groupBy("host").agg(F.flatten(F.collect_list("class")).alias("frame"))


class Piece(NamedTuple):
    """The text of a block, or of a part with a class of its own: its slot, and the kinds of elements around it."""

    slot: str
    text: str
    article: bool
    named_aside: bool


def cut_page(html: str, frame: set[str]) -> list[Piece]:
    """The texts of a page in order, each with its slot in the template; elements that never hold main text are left out."""
    open_tags: list[tuple[str, str, bool, int]] = []  # name, slot inside, whether it holds no main text, number if only its class says so
    found: list[tuple[str, str, bool, tuple[int, ...]]] = []
    text: list[str] = []
    wrappers: set[int] = set()
    aside = at = 0

    def close() -> None:
        if joined := "".join(text):
            slot = open_tags[-1][1] if open_tags else ""
            marks = tuple(x[3] for x in open_tags if x[3])
            found.append((slot, joined, any(x[0] in ARTICLE for x in open_tags), marks))
        text.clear()

    for number, m in enumerate(TAG.finditer(html), 1):
        if not aside and m.start() > at:
            text.append(unescape(html[at : m.start()]))
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name not in INLINE and not aside:
            text.append(" ")
            close()
        if m[2]:
            place = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None)
            # An end tag closes what is open inside its element.
            if place is not None:
                if any(x[3] for x in open_tags[place:]):
                    close()
                aside -= sum(x[2] for x in open_tags[place:])
                del open_tags[place:]
        elif name not in VOID and not m[4].endswith("/"):
            tag = " ".join([name, *named(m[4])])
            slot = open_tags[-1][1] if open_tags else ""
            if name in ARTICLE:
                wrappers.update(x[3] for x in open_tags)  # what holds the article is not beside it
            marked = name not in ARTICLE and name not in ASIDE and name != "body" and named_aside(m[4])
            if marked:
                close()
            open_tags.append((name, f"{slot}>{tag}" if tag in frame and name not in INLINE else slot, name in ASIDE, number if marked else 0))
            aside += name in ASIDE
    if not aside and at < len(html):
        text.append(unescape(html[at:]))
    close()
    return [Piece(slot, text, article, not wrappers.issuperset(marks)) for slot, text, article, marks in found]


def text_keys(texts: list[str]) -> np.ndarray:
    """A hash of each text."""
    return hashes(pa.array(texts, pa.string())).view(np.int64)


def template_slots(pages: DataFrame, share: float = 0.5, same: float = 0.9, min_pages: int = 4) -> DataFrame:
    """Per ``host``, its ``fixed`` slots: hashes of those that hold the same on most pages.

    Of a fixed slot's texts, counted once a page, at least ``same`` stand there
    on ``share`` of the host's pages or more.  Copies of a page count once.
    Hosts with fewer than ``min_pages`` different pages have no fixed slots.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            host, page = batch.column("host"), batch.column("page")
            cuts = [cut_page(html or "", set(frame or ())) for html, frame in zip(batch.column("html").to_pylist(), batch.column("frame").to_pylist())]
            cuts = [[x for x in pieces if x.text.strip()] for pieces in cuts]
            of = pa.array(np.repeat(np.arange(len(cuts)), [len(x) for x in cuts]))
            slots = pa.array(text_keys([x.slot for pieces in cuts for x in pieces]))
            keys = pa.array(text_keys([" ".join(x.text.split()) for pieces in cuts for x in pieces]))
            none = pa.nulls(len(cuts), pa.int64())
            yield pa.RecordBatch.from_pydict({"host": host, "page": page, "slot": none, "key": none})
            yield pa.RecordBatch.from_pydict({"host": host.take(of), "page": page.take(of), "slot": slots, "key": keys})

    schema = "host string, page long, slot long, key long"
    found = pages.select("host", F.xxhash64("html").alias("page"), "html", "frame").mapInArrow(cut, schema)
    times = found.distinct().groupBy("host", "slot", "key").agg(F.count("*").alias("pages"))
    # The null slot stands once for every page.
    every = times.where("slot IS NULL").select("host", F.col("pages").alias("of")).where(F.col("of") >= min_pages)
    repeated = F.coalesce(F.sum(F.when(F.col("pages") >= share * F.col("of"), F.col("pages"))), F.lit(0))
    slots = times.where("slot IS NOT NULL").join(every, "host").groupBy("host", "slot").agg(repeated.alias("repeated"), F.sum("pages").alias("all"))
    return slots.where(F.col("repeated") >= same * F.col("all")).groupBy("host").agg(F.collect_set("slot").alias("fixed"))


def main_text(pieces: list[Piece], own: list[bool]) -> str:
    """The text of a page's main slots, blocks joined by one space; ``own`` tells its slots from the template's.

    That is all text inside its article, or without one, the text of its own
    slots that aren't menus, adverts and the like.  Where nothing is left, the
    class names and then the template's texts don't count.
    """
    for by_class, by_template in ((True, True), (False, True), (True, False), (False, False)):
        kept = [x for x, new in zip(pieces, own) if (new or x.article or not by_template or not x.text.strip()) and not (by_class and x.named_aside)]
        for some in ([x for x in kept if x.article], kept):
            if text := " ".join("".join(x.text for x in some).split()):
                return text
    return ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space inside a block becomes one
    space, and blocks follow in page order.  A null or empty page has the empty
    text.  Repeated rows are extracted one by one.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html").withColumn("host", host)

    def stored(templates: DataFrame) -> DataFrame:
        """Templates written down: Spark then knows their size, and moves no pages to join small ones."""
        folder = new_run_dir(pages.sparkSession, "templates")
        templates.write.parquet(folder)
        return pages.sparkSession.read.parquet(folder)

    framed = pages.join(stored(deduce_templates(pages)), "host", "left")
    joined = framed.join(stored(template_slots(framed)), "host", "left").select("page_id", "url", "html", "frame", "fixed")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            cuts = [cut_page(html or "", set(frame or ())) for html, frame in zip(batch.column("html").to_pylist(), batch.column("frame").to_pylist())]
            slots = iter(text_keys([x.slot for pieces in cuts for x in pieces]).tolist())
            fixed = [set(x or ()) for x in batch.column("fixed").to_pylist()]
            texts = [main_text(pieces, [next(slots) not in known for _ in pieces]) for pieces, known in zip(cuts, fixed)]
            text = pa.array(texts, pa.string())
            columns = {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": text}
            yield pa.RecordBatch.from_pydict(columns | {"n_chars": pc.utf8_length(text).cast(pa.int64())})

    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
