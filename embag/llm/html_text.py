"""The main text of web pages, found by a minimum cut.

A page is a row of text blocks. A classifier gives each block a cost for being called
content and one for being called boilerplate. Neighbours on the page and in the DOM tree
pay for being called differently. The cheapest labelling of all blocks is a minimum cut
between a source (content) and a sink (boilerplate), which a maximum flow finds.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from embag.llm.inputs import input_table

# Elements whose content is never text of the page.
HIDDEN = set("head title script style noscript template svg math iframe object canvas audio video select textarea button".split())
# What may stand in a head; anything else ends one that is open.
IN_HEAD = set("base basefont bgsound link meta title noscript noframes style script template".split())
# Hidden elements that the next block ends if their own end tag is missing, and what they may hold besides.
ENDED = re.compile("<(/?)(title|noscript|svg|math|object|canvas|audio|video|select|button)(?![a-z0-9-])", re.IGNORECASE)
HELD = set("option optgroup hr source track param".split())
# Elements inside a block; all others begin and end one.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr input".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an opening tag of the same row ends when they are open.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
# Log-odds for content that an enclosing element adds.
TAG_ODDS = {"article": 4.0, "main": 3.0, "h1": 1.5, "h2": 1.0, "h3": 1.0, "h4": 1.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "menu": -9.0,
            "dialog": -9.0, "header": -7.0}
NAME_ODDS = {name: -9.0 for name in (
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login menu "
    "modal nav navbar navigation newsletter notice pagination popup promo recommended related share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget").split()} | {name: 2.0 for name in "article content entry post story".split()}
ROLES = {"navigation": -9.0, "banner": -9.0, "contentinfo": -9.0, "complementary": -9.0, "search": -9.0, "dialog": -9.0, "main": 3.0}
NEXT_ON_PAGE, SAME_PARENT = 0.3, 0.5


def without_end(page: str) -> set[tuple[int, int]]:
    """Line and column of the start tags in ``ENDED`` that have no end tag."""
    begun: dict[str, list[int]] = {}
    for tag in ENDED.finditer(page):
        starts = begun.setdefault(tag[2].lower(), [])
        if not tag[1]:
            starts.append(tag.start())
        elif starts:
            starts.pop()
    return {(page.count("\n", 0, at) + 1, at - page.rfind("\n", 0, at) - 1) for starts in begun.values() for at in starts}


class Blocks(HTMLParser):
    """Collects a page's text blocks: text, parent of the block's element, log-odds of the
    enclosing elements, characters in links."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, float, int]] = []
        # Open elements: tag, number, log-odds so far, whether text is hidden.
        self.open: list[tuple[str, int, float, bool]] = [("", 0, 0.0, False)]
        self.count = self.links = self.linked = 0
        self.parts: list[str] = []
        self.without_end = without_end(page)
        # Numbers of the open elements that the next block ends.
        self.loose: set[int] = set()
        self.feed(page)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((text, self.open[-2:][0][1], self.open[-1][2], self.linked))
        self.parts, self.linked = [], 0

    def leave(self, place: int) -> None:
        """End the open element at ``place`` and all within it."""
        self.end_block()
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.leave(-1)
        elif tag == "body" and (heads := [i for i, o in enumerate(self.open) if o[0] == "head"]):
            self.leave(heads[0])
        if self.loose and tag not in INLINE and tag not in HELD:
            if ended := [i for i, o in enumerate(self.open) if o[1] in self.loose]:
                self.leave(ended[0])
            self.loose.clear()
        if tag == "a":
            self.links = 1
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        while self.open[-1][0] in CLOSES.get(tag, ()):
            self.open.pop()
        if tag in VOID:
            return
        odds = TAG_ODDS.get(tag, 0.0)
        if tag == "header" and any(o[0] == "article" for o in self.open):
            odds = 0.0
        for name, value in attrs:
            # Names on the whole page tell what it has somewhere, not what all of it is.
            if name in ("class", "id") and tag not in ("html", "body"):
                odds += sum({NAME_ODDS.get(w, 0.0) for w in re.split(r"[^a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value or "").lower())})
            elif name == "role":
                odds += ROLES.get((value or "").lower(), 0.0)
        self.count += 1
        if self.without_end and self.getpos() in self.without_end:
            self.loose.add(self.count)
        self.open.append((tag, self.count, self.open[-1][2] + odds, self.open[-1][3] or tag in HIDDEN))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in INLINE:
            return
        self.end_block()
        if any(o[0] == tag for o in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.leave(-1)
        if not self.open[-1][3]:
            self.parts.append(data)
            self.linked += self.links * len(data)


def content_odds(text: str, around: float, linked: int) -> float:
    """Log-odds that a block is content: its surroundings, length, sentences and links."""
    words = text.count(" ") + 1
    return around + 0.5 * math.log(words) + 0.5 + 0.5 * (text[-1] in ".!?…\"”:") - 4.0 * min(1.0, linked / len(text))


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source's side of a minimum cut.

    ``odds[i]`` is the source's capacity to node i if positive, else the node's to the sink;
    ``edges`` hold both ways. Flow runs along shortest free paths until none is left.
    """
    left = list(odds)
    near: list[dict[int, float]] = [{} for _ in odds]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    tiny = 1e-9
    while True:
        # Searched backwards from the sink: boilerplate blocks are usually the fewer.
        towards = {i: i for i, o in enumerate(left) if o < -tiny}
        queue, start = deque(towards), None
        while queue and start is None:
            to = queue.popleft()
            for at in near[to]:
                if at not in towards and near[at][to] > tiny:
                    towards[at] = to
                    if left[at] > tiny:
                        start = at
                        break
                    queue.append(at)
        if start is None:
            return [i not in towards for i in range(len(odds))]
        path = [start]
        while towards[path[-1]] != path[-1]:
            path.append(towards[path[-1]])
        flow = min(left[start], -left[path[-1]], *(near[a][b] for a, b in zip(path, path[1:], strict=False)))
        left[start] -= flow
        left[path[-1]] += flow
        for a, b in zip(path, path[1:], strict=False):
            near[a][b] -= flow
            near[b][a] += flow


def main_text(page: str | None) -> str:
    """The page's content blocks in order, one per line; empty for null and textless pages."""
    blocks = Blocks(page or "").found
    edges, last_of = [], {}
    for i, (_, parent, _, _) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_ON_PAGE))
        if parent in last_of:
            edges.append((last_of[parent], i, SAME_PARENT))
        last_of[parent] = i
    kept = minimum_cut([content_odds(t, around, linked) for t, _, around, linked in blocks], edges)
    return "\n".join(b[0] for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_text(pages: DataFrame, html_col: str = "html", kept: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``kept`` plus ``text`` and ``n_chars long``, one row per page.

    Null, empty and textless pages have an empty text. Each page is judged alone, so
    repeated rows give equal texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                texts = [main_text(html.as_py()) for html in batch.column(len(kept))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 names=[*kept, "text", "n_chars"])

    types = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept)
    return pages.select(*kept, html_col).mapInArrow(run, f"{types}, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(input_table(spark, data_dir, "pages", "page_id", "url", "html"))
