"""Main text of web pages, by the container that the pages of a host agree on.

Each page scores its containers and votes for the best one. Votes are counted by host on
generalised paths of tags and classes, and the winning path is then read from every page of
the host, so that a page with little text or a long advert follows its siblings. Titles, lead
paragraphs and sections beside that container are read from the article around it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.common import stored, table

#: Elements that have no content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())

#: Elements whose text is never part of the main text.
ASIDE = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template "
    "textarea title".split())

#: Elements that hold the main text, whatever their names say.
FRAME = frozenset("html body article main".split())

#: Words in a class that mark the container of a whole article where the tag does not.
POST_NAMES = frozenset("article entry hentry post story".split())

#: Words in a class, id or role that mark such parts where the tag does not.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr menu modal nav navbar "
    "navigation newsletter notice notices popup promo promoted promotion related replies search share sharing "
    "sidebar sponsor sponsored subscribe toolbar widget".split())

#: Names that speak of such a part without being one ("with-sidebar"), and those for links to
#: social networks. "social" alone says little: a section on social history is text.
ABOUT_ASIDE = re.compile(r"(?i)^(?:with|without|has|no|is|hide|show)[-_]")
SOCIAL = re.compile(r"(?i)^social(?:[-_]?(?:bar|buttons?|follow|icons?|links?|media|networks?|shar(?:e|ing)))?$")

#: Paths grow no longer than this; containers nested deeper count as the last one within it.
PATH_CHARS = 4000

#: Elements that a start tag of the same group closes when they are left open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}

#: A URL's host, without user and port.
HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"

NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element(NamedTuple):
    tag: str
    path: str  # generalised path of the container
    skipped: bool


class Blocks(HTMLParser):
    """Collects (container path, text, characters in links) of a page's blocks, in order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, str, int]] = []
        self._open = [Element("", "page", False)]
        self._text: list[str] = []
        self._linked = self._links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._close_unclosed(tag)
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        above, names = self._open[-1], {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        path = above.path
        if tag in BLOCKS and tag != "p" and len(path) < PATH_CHARS:
            kind = ".".join([tag, *sorted(set(re.sub(r"\d+", "", names.get("class", "").lower()).split()))])
            path = f"{path}/{kind}"
        skipped = above.skipped or tag not in FRAME and self._aside(tag, names, above.path)
        self._links += tag == "a"
        self._open.append(Element(tag, path, skipped))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.rawdata.find(">", i) + 1 or -1  # a comment to browsers, whatever it says

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed, and counting them takes time

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # outside of VOID, a slash does not close an element

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag == tag:
                self._drop(i)
                return
            if self._open[i].tag in BLOCKS and tag not in BLOCKS:
                return  # an inline end tag does not close the block around it

    def handle_data(self, data: str) -> None:
        if not self._open[-1].skipped:
            self._text.append(data)
            self._linked += len(data) if self._links else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    @staticmethod
    def _aside(tag: str, names: dict[str, str], outside: str) -> bool:
        """Whether an element is no part of the main text.

        Right below the body, a header is the site's own, and a form may hold the whole page;
        elsewhere a header belongs to its text.
        """
        top = outside.rpartition("/")[2].partition(".")[0] in ("page", "html", "body")
        if tag in ASIDE and not (top and tag == "form"):
            return True
        names = [n for v in names.values() for n in v.split() if not ABOUT_ASIDE.match(n)]
        said = {w.lower() for n in names for w in NAME.findall(n)}
        return bool(said & ASIDE_NAMES) or any(map(SOCIAL.match, names)) or top and (tag == "header" or "header" in said)

    def _close_unclosed(self, tag: str) -> None:
        """Close what cannot contain the new block: a paragraph, or the previous item."""
        for i in range(len(self._open) - 1, 0, -1):
            at = self._open[i].tag
            if at == "p" or at in CLOSES.get(tag, ()):
                self._drop(i)
            elif at in BLOCKS:
                return

    def _drop(self, i: int) -> None:
        if self._links:
            self._links -= sum(e.tag == "a" for e in self._open[i:])
        del self._open[i:]

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.found.append((self._open[-1].path, text, self._linked))
            self._text, self._linked = [], 0


def page_blocks(html: str | None) -> list[tuple[str, str, int]]:
    page = Blocks()
    page.feed(html or "")
    page.close()
    return page.found


def container_scores(blocks: list[tuple[str, str, int]]) -> dict[str, float]:
    """Characters outside of links in each container; half for each level further up."""
    scores: dict[str, float] = defaultdict(float)
    for path, text, linked in blocks:
        worth = max(0, len(text) - 2 * linked)
        while path:
            scores[path] += worth
            path, worth = path.rpartition("/")[0], worth / 2
    return scores


def best_container(blocks: list[tuple[str, str, int]]) -> tuple[str | None, float]:
    scores = container_scores(blocks)
    best = max(scores, key=lambda p: (scores[p], p), default=None)
    return best, scores.get(best, 0.0)


def whole_article(path: str, blocks: list[tuple[str, str, int]]) -> str:
    """The container of the whole article that the path lies in.

    That is the outermost article or post, else the main element, else the container just around
    the path if the page's title stands in it, else the path itself.
    """
    steps = path.split("/")
    tags = [step.partition(".") for step in steps]
    posts = [i for i, (tag, _, names) in enumerate(tags)
             if tag == "article" or tag not in FRAME and not POST_NAMES.isdisjoint(NAME.findall(names))]
    for i in posts[:1] or [i for i, (tag, _, _) in enumerate(tags) if tag == "main"][:1]:
        return "/".join(steps[:i + 1])
    around = path.rpartition("/")[0]
    return around if any(p.rpartition("/")[0] == around and is_title(p) for p, _, _ in blocks) else path


def is_title(path: str) -> bool:
    return path.rpartition("/")[2].partition(".")[0] == "h1"


def text_within(blocks: list[tuple[str, str, int]], path: str | None) -> str:
    """The blocks inside the container, or inside the page's own best one if it has none, with
    its title and those of the article around it that are not mostly links."""
    for wanted in (path, best_container(blocks)[0]):
        if wanted and any(f"{p}/".startswith(f"{wanted}/") for p, _, _ in blocks):
            around = f"{whole_article(wanted, blocks)}/"
            return "\n".join(t for p, t, linked in blocks if f"{p}/".startswith(f"{wanted}/")
                             or f"{p}/".startswith(around) and (2 * linked <= len(t) or is_title(p)))
    return ""


def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, path, score) of each page's best container."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            best = [best_container(page_blocks(html)) for html in part.column(1).to_pylist()]
            paths, scores = pa.array([b[0] for b in best], pa.string()), pa.array([b[1] for b in best], pa.float64())
            yield pa.RecordBatch.from_arrays([part.column(0), paths, scores], names=["host", "path", "score"])


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any other columns) with columns text and n_chars added or replaced.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left
    out. Each block of text is one line. A page without a URL or host, or without its host's
    container, uses its own best container; a NULL or empty page has an empty text. Repeated
    pages get a row each, and each of them votes.
    """
    keep = [c for c in pages.columns if c not in ("text", "n_chars")]
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), HOST, 1)
    hosted = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), host.alias("host"))
    voters = hosted.where("host <> ''").select("host", "row.html")
    cast = voters.mapInArrow(votes, "host string, path string, score double")
    counted = cast.where("path is not null").groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("score").alias("score"))
    winners = stored(counted.groupBy("host").agg(F.max(F.struct("n", "score", "path"))["path"].alias("path")), "paths")

    @F.arrow_udf("string")
    def extract(html: pa.Array, path: pa.Array) -> pa.Array:
        both = zip(html.to_pylist(), path.to_pylist(), strict=True)
        return pa.array([text_within(page_blocks(h), p) for h, p in both], pa.string())

    text = extract.asNondeterministic()(F.col("row.html"), F.col("path"))
    found = hosted.join(winners, "host", "left").select("row", text.alias("text"))
    return found.select("row.*", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return main_text(table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")
