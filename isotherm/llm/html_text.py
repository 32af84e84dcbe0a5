"""The main text of web pages, found by composite text density.

Text is dense where many characters share few tags and few of them are links.
The subtree with the greatest sum of its children's densities is the core of
the article; whatever is at least as dense as the way from there to the body
belongs to it too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that never hold article text.
OUTSIDE = frozenset("aside button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
# Elements that belong into the head; any other start tag opens the body.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements that show where the article is.
HEADLINES = frozenset("article h1 main".split())
# Words in class, id or role that mark what surrounds an article.
SURROUNDING = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion related replies search "
    "share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
# Words that say nothing more beside one of those, as in "comment-list"; others do, as in "search-results-explained".
PLAIN = frozenset(
    "area bar block body bottom box button buttons column container content footer form group header icons inner item items left link links list "
    "outer page panel post posts primary right row section secondary site slot stories text top unit wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are parts of a text, and parts of those; never a whole article.
PASSAGES = frozenset("blockquote dl figure ol p pre table ul".split()) | HEADINGS
PIECES = frozenset("dd dt figcaption li tbody td tfoot th thead tr".split())
# Names that say that a node is the article.
ARTICLE = frozenset("article articlebody main".split())
# An element of the second kind ends an open one of the first.
ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
LISTS = frozenset("ul ol dl table body".split())


class Page(HTMLParser):
    """The tree of a page: per node its tag, parent and what speaks against article text; and texts in page order.

    ``article`` holds for a node that is named as the article, ``outside`` for
    elements that never have article text and all inside them, ``marked`` for
    a node whose name or kind only suggests it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.link = ["html"], [-1], [False]
        self.article, self.outside, self.marked = [False], [False], [False]
        self.open, self.count = [0], Counter()
        self.texts: list[tuple[int, int, str]] = []  # node, block, text
        self.block = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body") and len(self.open) == 1 and tag == "html":
            return
        if tag == "body" or tag not in IN_HEAD and self.tags[self.open[-1]] == "head":
            self._end("head", ())
        if tag in BLOCKS:
            self.block += 1
            self._end("p", ())
        for old in ENDS.get(tag, "").split():
            self._end(old, LISTS)
        if tag in VOID:
            if tag == "br":
                self.texts.append((self.open[-1], self.block, " "))
            return
        up = self.open[-1]
        self.tags.append(tag)
        self.parents.append(up)
        self.link.append(self.link[up] or tag == "a")
        self.outside.append(self.outside[up] or self._never(tag, dict(attrs)))
        self.marked.append(self._surrounds(tag, dict(attrs)))
        self.article.append(tag in ARTICLE or any((v or "").lower() in ARTICLE for k, v in attrs if k in ("id", "role", "itemprop")))
        self.open.append(len(self.tags) - 1)
        self.count[tag] += 1

    def _never(self, tag: str, values: dict) -> bool:
        if tag in ("body", "main", "article"):
            return False
        if tag in OUTSIDE or tag == "header" and not self.count["article"] and not self.count["main"]:
            return True
        return "hidden" in values or values.get("aria-hidden") == "true" or bool(re.search(r"display\s*:\s*none", values.get("style") or ""))

    def _surrounds(self, tag: str, values: dict) -> bool:
        if tag in ("body", "main", "article"):
            return False
        names = " ".join(values.get(k) or "" for k in ("class", "id", "role"))
        for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().replace("_", "-").split():
            words = set(name.split("-"))
            if not SURROUNDING.isdisjoint(words) and all(w in SURROUNDING or w in PLAIN or not w.isalpha() for w in words):
                return True
        return tag == "form"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        if tag not in VOID:
            self._end(tag, ())

    def _end(self, tag: str, within: frozenset | tuple) -> None:
        """Close the innermost open ``tag``, unless an element of ``within`` holds it."""
        if not self.count[tag]:
            return
        at = len(self.open) - 1
        while self.tags[self.open[at]] != tag:
            if self.tags[self.open[at]] in within:
                return
            at -= 1
        for node in self.open[at:]:
            self.count[self.tags[node]] -= 1
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] == "head" and data.strip():
            self._end("head", ())
        if not self.outside[self.open[-1]]:
            self.texts.append((self.open[-1], self.block, data))


def surrounding_nodes(page: Page, unlinked: list[int]) -> list[bool]:
    """For each node, whether it lies outside the article; ``unlinked`` counts the characters of its own text outside links.

    A mark doesn't count on a node that holds most of the page's unlinked
    text, unless the headline or the article element is elsewhere: then it is
    a long discussion or notice beside a short article.
    """
    size = len(page.tags)
    if not any(page.marked):
        return page.outside
    held, heads, free = unlinked[:], [int(t in HEADLINES and not o) for t, o in zip(page.tags, page.outside)], [True] * size
    for node in range(1, size):
        free[node] = free[page.parents[node]] and not page.marked[node]
    elsewhere = any(h and f for h, f in zip(heads, free))
    for node in range(size - 1, 0, -1):
        held[page.parents[node]] += held[node]
        heads[page.parents[node]] += heads[node]
    out = page.outside[:]
    for node in range(1, size):
        main = 2 * held[node] > held[0] and (heads[node] > 0 or not elsewhere)
        out[node] = out[node] or out[page.parents[node]] or page.marked[node] and not main
    return out


def _named(page: Page, core: int, chars: list[int], outside: list[bool]) -> int:
    """The only element inside ``core`` that is named as the article, if it has a fair share of the text; else ``core``."""
    within = [False] * len(page.tags)
    within[core] = True
    found = []
    for node in range(core + 1, len(page.tags)):
        within[node] = within[page.parents[node]] and not outside[node]
        if within[node] and page.article[node]:
            found.append(node)
            within[node] = False
    return found[0] if len(found) == 1 and 4 * chars[found[0]] >= chars[core] else core


def _under_headline(page: Page, core: int, plain: list[int], outside: list[bool]) -> int:
    """The element around the page's only headline, where ``core`` is a discussion beside it; else ``core``.

    Reader comments may be longer than the article.  They are a row of like
    boxes without headings, and do not stand under the headline.
    """
    heads = [node for node, tag in enumerate(page.tags) if tag == "h1" and not outside[node]]
    boxes = Counter(page.tags[n] for n in range(core + 1, len(page.tags)) if page.parents[n] == core and plain[n] and page.tags[n] in BLOCKS - PASSAGES - {"section"})
    if len(heads) != 1 or max(boxes.values(), default=0) < 3:
        return core
    node = heads[0]
    while page.parents[node] > 0 and 8 * (plain[node] - plain[heads[0]]) < plain[0]:
        node = page.parents[node]
    end = core + 1
    while end < len(page.tags) and page.parents[end] >= core:
        end += 1
    headed = any(core <= n < end and page.tags[n] in HEADINGS for n in range(core, end))
    up = core
    while up > node:
        up = page.parents[up]
    return core if headed or up == node or page.tags[node] in ("html", "body") else node


def content_nodes(page: Page) -> list[bool]:
    """For each node, whether its own text belongs to the article."""
    size = len(page.tags)
    own = [0] * size
    for node, _, text in page.texts:
        own[node] += len(text) - text.count(" ")
    chars, linked = own[:], [n if a else 0 for n, a in zip(own, page.link)]
    outside = surrounding_nodes(page, [n - m for n, m in zip(own, linked)])
    tags, anchors = [int(not o) for o in outside], [int(t == "a") for t in page.tags]
    for node in range(size - 1, 0, -1):
        up = page.parents[node]
        if not outside[node]:
            chars[up] += chars[node]
            linked[up] += linked[node]
            tags[up] += tags[node]
            anchors[up] += anchors[node]
    share = linked[0] / max(chars[0], 1)

    def density(node: int) -> float:
        c, l = chars[node], linked[node]
        if not c or outside[node]:
            return 0.0
        base = math.log(c / max(c - l, 1) * l + share * c + math.e)
        return c / max(tags[node], 1) * math.log(c / max(l, 1) * max(tags[node], 1) / max(anchors[node], 1) + 1) / math.log(base + 1)

    dense = [density(node) for node in range(size)]
    sums = [0.0 if o else float(n) for n, o in zip(own, outside)]
    for node in range(size - 1, 0, -1):
        sums[page.parents[node]] += dense[node]
    # The subtree of each node with the greatest sum; the upper one of equals.
    best = list(range(size))
    for node in range(size - 1, 0, -1):
        up = page.parents[node]
        if not outside[node] and (sums[best[node]], -best[node]) > (sums[best[up]], -best[up]):
            best[up] = best[node]

    def block(node: int) -> int:
        while page.parents[node] >= 0 and (page.tags[node] not in BLOCKS or page.tags[node] in PIECES):
            node = page.parents[node]
        return node

    core = block(best[0])
    named = _named(page, core, chars, outside)
    if named == core and not page.article[core]:
        named = _under_headline(page, core, [n - m for n, m in zip(chars, linked)], outside)
        if named != core:
            for node in range(core, size):
                outside[node] = outside[node] or node == core or node > core and outside[page.parents[node]]
    if named != core:
        core = block(best[named])
    way = [core]
    while page.parents[way[-1]] >= 0 and page.tags[way[-1]] != "body":
        way.append(page.parents[way[-1]])
    least, above = min(dense[node] for node in way), set(way)
    # An element that is said to be the article is taken whole, with its short parts.
    named = next((node for node in way if page.article[node]), core)
    chosen = {core, named}
    others = sum(page.article[node] and not outside[node] and page.parents[node] == page.parents[named] for node in range(size)) != 1
    for node in range(1, size):
        up, tag = page.parents[node], page.tags[node]
        if outside[node] or node in above or page.article[named] and not others:
            continue
        if up == page.parents[core] and page.tags[core] in PASSAGES and (tag in PASSAGES or tag not in BLOCKS):
            chosen.add(node)
        elif tag in HEADINGS and up in above:
            chosen.add(node)
        elif tag in BLOCKS and dense[node] >= least and 2 * linked[node] <= chars[node]:
            chosen.add(block(best[node]))
    # Links before and behind the article's own text lead away from it; between its passages they are part of it.
    covered = [False] * size
    for node in range(size):
        covered[node] = node in chosen or page.parents[node] >= 0 and covered[page.parents[node]]
    prose = [node for node in range(size) if covered[node] and own[node] and not outside[node] and 2 * linked[node] <= chars[node]]
    first, last = (prose[0], prose[-1]) if prose else (0, 0)
    inside = [False] * size
    for node in range(size):
        up = page.parents[node]
        links = 2 * linked[node] > chars[node] and dense[node] < least and page.tags[node] in BLOCKS and not first < node < last
        inside[node] = not outside[node] and (up >= 0 and inside[up] and not links or node in chosen and (not links or node in above))
    if page.tags[core] in PASSAGES:  # text between passages
        inside[page.parents[core]] = True
    return inside


def main_text(html: str | None) -> str:
    """The article's blocks, joined by blank lines; empty without any."""
    page = Page(html or "")
    inside = content_nodes(page)
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if inside[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array((main_text(x.as_py()) for x in batch.column("html")), pa.string())
        kept = [c for c in batch.schema.names if c != "html"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with text in place of html: the article without what surrounds it.

    White space inside a block becomes one space and character references are
    decoded.  Null and empty pages give an empty text; markup that is cut off
    or not closed is read as browsers do, as far as it matters here.
    """
    return pages.drop("text").mapInArrow(_extracted, pages.drop("text", "html").schema.add("text", "string"))
