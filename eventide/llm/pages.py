"""Main text of web pages: structure where the markup tells, repeated runs within a host where it does not."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import hashes, map_texts, saved, table

#: Elements whose text never belongs to an article.
ASIDE = frozenset("head title style script noscript template nav aside footer button select textarea menu dialog iframe object svg canvas".split())
#: Elements that do not end a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark menus, notices, adverts, comments and the like.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav navbar navigation"
    " newsletter notice popup promo promoted related share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
#: First words of names that tell what an element has or is filed under, not what it is: has-sidebar, category-social.
STATES = frozenset("has no with without category tag".split())
#: Marks of readers' articles: these are taken for the page's own only if it has no other text.
REPLIES = frozenset("comment comments disqus".split())
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OPEN, MAIN, ARTICLE = range(3)
#: Words of a run that counts as repeated, and on how many pages of a host with different texts.
RUN_WORDS, RUN_PAGES = 8, 3


def marks(attrs: list[tuple[str, str | None]]) -> set[str]:
    """Words in class, id and role that speak against an element."""
    names = [[w.lower() for w in NAME.findall(name)] for key, value in attrs if key in ("class", "id", "role") and value for name in value.split()]
    return {w for words in names if words and words[0] not in STATES for w in words} & MARKS


class Element:
    """An open or closed element: where it stands, and the outermost article (else innermost main part) around it."""

    __slots__ = ("tag", "parent", "place", "part", "marked", "reply", "hidden")

    def __init__(self, tag: str, parent: Element | None, found: set[str]) -> None:
        self.tag, self.parent = tag, parent
        outer = parent.place if parent else OPEN
        self.place = max(outer, {"article": ARTICLE, "main": MAIN}.get(tag, OPEN))
        self.part: Element | None = self if self.place > outer else parent.part if parent else None
        self.marked = bool(found)
        self.reply = bool(found & REPLIES) or parent is not None and parent.reply
        #: Whether a marked element stands between the part (the page, if there is none) and the text in here.
        self.hidden: bool = self.part is not self and (self.marked or parent is not None and parent.hidden)


class Blocks(HTMLParser):
    """Collects the blocks outside elements that never belong to an article, as pieces of (element, text)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Element("", None, set())
        self.stack: list[tuple[str, Element | None]] = [("", self.page)]
        self.found: list[list[tuple[Element, str]]] = []
        self.parts: list[tuple[Element, str]] = []
        self.mains: list[Element] = []
        self.deepest = OPEN

    def end_block(self) -> None:
        if self.parts:
            self.found.append(self.parts)
            self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        element = self.stack[-1][1]
        if element is not None:
            if tag in ASIDE or tag == "header" and element.place == OPEN:
                element = None
            elif (found := {tag} if tag == "form" else marks(attrs) if attrs and tag != "body" else set()) or tag in ("article", "main"):
                element = Element(tag, element, found)
                if not element.reply:
                    self.deepest = max(self.deepest, element.place)
                if tag == "main":
                    self.mains.append(element)
        self.stack.append((tag, element))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                break

    def handle_data(self, data: str) -> None:
        element = self.stack[-1][1]
        if element is not None:
            self.parts.append((element, data))


def blocks(html: str) -> tuple[bool, list[str]]:
    """Whether the markup names the article or main part, and its blocks; else all blocks that may belong to one.

    Marked elements and forms go, but not those that are or hold a <main> or the part with the most text. Where that leaves
    nothing, the marks are those of the layout: all text of the part (the page, if there is none) stays but for comments.
    """
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    sizes: dict[Element | None, int] = {}
    for element, text in (piece for block in parser.found for piece in block):
        if not element.hidden and not element.reply:
            sizes[element.part] = sizes.get(element.part, 0) + len(text.strip())
    largest = max(sizes, key=lambda part: sizes[part], default=None)
    spared = set()
    for element in (*parser.mains, largest):
        while element is not None:
            spared.add(element)
            element = element.parent

    def kept(element: Element | None) -> bool:
        while element is not None:
            if element.marked and element not in spared:
                return False
            element = element.parent
        return True

    def read(wanted) -> list[tuple[int, str]]:
        found = []
        for block in parser.found:
            pieces = [(element.place, text) for element, text in block if wanted(element)]
            text = " ".join("".join(text for _, text in pieces).split())
            if text:
                found.append((pieces[0][0], text))
        return found

    found = read(kept) or read(lambda element: not element.reply and element.place >= parser.deepest)
    if not found and parser.deepest == OPEN:
        found = read(lambda element: element.place > OPEN)
    named = any(place > OPEN for place, _ in found)
    return named, [text for place, text in found if place > OPEN or not named]


def runs(words: np.ndarray) -> np.ndarray:
    """Hash of the RUN_WORDS words from each position on; a page's end counts as a word."""
    padded = np.concatenate([words, np.zeros(RUN_WORDS - 1, np.uint64)])
    found = np.zeros(len(words), np.uint64)
    for i in range(RUN_WORDS):
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + padded[i : i + len(words)]
    return found.view(np.int64)


def unrepeated(texts: list[str], repeated: set[int]) -> list[str]:
    """The blocks without those of which repeated runs cover more than half."""
    split = [text.split() for text in texts]
    starts = np.isin(runs(hashes([w.encode() for words in split for w in words])), list(repeated))
    covered = np.convolve(starts, np.ones(RUN_WORDS, int))[: len(starts)] > 0
    ends = np.cumsum([len(words) for words in split])
    return [text for text, a, b in zip(texts, [0, *ends], ends) if 2 * covered[a:b].sum() <= b - a]


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` of every page: the article without menus, notices, adverts, comments and markup.

    Where the page names its article or main part, that is the text. On other pages of a host, word runs that recur
    on at least RUN_PAGES pages with different texts are taken for boilerplate. Positions are grouped by the run that
    starts there: the order that a suffix array gives, cut at the length that counts, so no task needs a whole host.
    Blocks are joined by one blank. Null and empty pages have an empty text; a null url is a host of its own. Repeated
    rows are read each; other columns are ignored.
    """

    def read(texts: list[str]) -> dict[str, list]:
        named, found = zip(*map(blocks, texts))
        return {"named": list(named), "blocks": list(found)}

    host = F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1), F.lit(""))
    parsed = map_texts(pages.withColumn("host", F.lower(host)), "named boolean, blocks array<string>", lambda: read, keys=("page_id", "url", "host"), text="html")
    parsed = saved(parsed, "pages")
    unnamed = parsed.where("not named and size(blocks) > 0").withColumn("body", F.array_join("blocks", "\n"))

    def start(texts: list[str]) -> dict[str, list]:
        return {"run": [np.unique(runs(hashes(text.encode().split()))) for text in texts]}

    positions = map_texts(unnamed.select("host", "body").distinct(), "run array<bigint>", lambda: start, keys=("host",), text="body")
    common = saved(positions.select("host", F.explode("run").alias("run")).groupBy("host", "run").count().where(F.col("count") >= RUN_PAGES).select("host", "run"), "runs")
    own = map_texts(unnamed.select("host", "body", F.xxhash64("body").alias("page")).distinct(), "run array<bigint>", lambda: start, keys=("host", "page"), text="body")
    marked = own.select("host", "page", F.explode("run").alias("run")).join(common, ["host", "run"]).groupBy("host", "page").agg(F.collect_set("run").alias("runs"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [" ".join(unrepeated(b.split("\n"), set(r or []))) for b, r in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(text, pa.string())], names=["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in parsed.schema}
    rest = (
        unnamed.withColumn("page", F.xxhash64("body")).join(marked, ["host", "page"], "left").select("page_id", "url", "body", "runs")
        .mapInArrow(clean, f"page_id {kinds['page_id']}, url string, text string")
    )
    return parsed.where("named or size(blocks) = 0").select("page_id", "url", F.array_join("blocks", " ").alias("text")).union(rest)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length in code points, for every page."""
    return main_text(table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
