"""Main text of web pages by tree scoring.

Paragraphs give points for their length and commas to the elements around them;
links lower an element's score. The best container is kept with what stands
beside it, or beside an element around it, and also reads like text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.common import table

# A quote opens a value only directly after "="; elsewhere it is a character like any other.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>""", re.S)
CLOSING = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg")}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements that seldom hold the article, and words in class, id or role that say the same.
ASIDE = set("aside button datalist dialog fieldset footer form head menu nav object select".split())
ASIDE_NAMES = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    masthead menu modal nav navbar navigation newsletter notice notices popup promo related respond share sharing sidebar social sponsor
    sponsored subscribe toolbar widget""".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("article body div main ol section table td th ul dl".split())
MARKED = ("article", "main")
PROSE = set("article blockquote body div fieldset form main p pre section td".split())  # elements whose own text counts as paragraphs
ASIDE_WEIGHT = 0.5
SIBLING_SHARE = 0.2
MAX_LINKS = 0.5
MIN_TEXT = 80  # characters that read like text without being a paragraph or heading


class Page:
    """Elements of a page as lists by number (parents come first), and its text in order."""

    def __init__(self, html: str):
        self.tag, self.parent, self.aside, self.marked = ["body"], [0], [False], [False]
        self.block = [0]  # the nearest element around each one, or itself, that is not inline
        self.text: list[tuple[int, str]] = []  # an element and its text; an empty text ends a block
        self.unclosed = Counter()
        stack, at = [0], 0
        end_of_tags = html.rfind(">") + 1  # what follows holds no whole tag, so no search goes there
        while m := MARKUP.search(html, at, end_of_tags):
            self.add(stack[-1], html[at:m.start()])
            at = m.end()
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(html)
            if not m[2]:
                continue
            tag = m[2].lower()
            if m[1]:
                self.close(stack, {tag})
            elif tag in CLOSING:
                end = CLOSING[tag].search(html, at)
                at = end.end() if end else len(html)
            else:
                self.open(stack, tag, m[3])
        self.add(stack[-1], html[at:])

    def add(self, element: int, text: str) -> None:
        if text:
            self.text.append((element, unescape(text) if "&" in text else text))

    def open(self, stack: list[int], tag: str, attributes: str) -> None:
        if tag == "br":
            self.text.append((stack[-1], " "))
        if tag in VOID or tag in ("html", "body"):
            return
        if tag not in INLINE:
            self.close(stack, {"p"}, SCOPES)
            self.text.append((stack[-1], ""))
        if tag in CLOSES:
            self.close(stack, CLOSES[tag], {"ul", "ol", "dl", "table"})
        names = {w for m in NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", m[1].lower())} if attributes else set()
        header = tag == "header" and not any(self.tag[e] in MARKED for e in stack)
        named = not names.isdisjoint(ASIDE_NAMES)
        self.aside.append(tag in ASIDE or header or (tag not in MARKED and named))
        self.marked.append(tag in MARKED and not named)
        self.tag.append(tag)
        self.parent.append(stack[-1])
        self.block.append(self.block[stack[-1]] if tag in INLINE else len(self.tag) - 1)
        self.unclosed[tag] += 1
        stack.append(len(self.tag) - 1)

    def close(self, stack: list[int], tags: set[str], within: set[str] = frozenset()) -> None:
        """Close the nearest open element of ``tags``, unless one of ``within`` lies before it."""
        if not any(self.unclosed[tag] for tag in tags):
            return
        for k in range(len(stack) - 1, 0, -1):
            tag = self.tag[stack[k]]
            if tag in tags:
                self.unclosed.subtract(self.tag[e] for e in stack[k:])
                if any(self.tag[e] not in INLINE for e in stack[k:]):
                    self.text.append((stack[k], ""))
                del stack[k:]
                return
            if tag in within:
                return

    def left_out(self, spared: list[bool]) -> list[bool]:
        """Which elements lie in one that seldom holds the article and is not ``spared``."""
        out = [False] * len(self.tag)
        for e in range(1, len(out)):
            out[e] = out[self.parent[e]] or (self.aside[e] and not spared[e])
        return out

    def kept(self) -> list[bool]:
        """Which elements belong to the article."""
        n = len(self.tag)
        size, linked, commas, score = [0] * n, [0] * n, [0] * n, [0.0] * n
        in_link = [False] * n
        for e in range(1, n):
            in_link[e] = in_link[self.parent[e]] or self.tag[e] == "a"
        prose, marked = [0] * n, list(map(int, self.marked))
        for e, text in self.text:
            if not in_link[e] and self.tag[block := self.block[e]] in PROSE:
                prose[block] += len(text.strip())
        for e in range(n - 1, 0, -1):
            prose[self.parent[e]] += prose[e]
            marked[self.parent[e]] += marked[e]
        # What holds a marked article, or else most of the paragraphs, may be the article whatever its name.
        most = [2 * prose[e] > prose[0] and (marked[e] > 0 or not marked[0]) for e in range(n)]
        out = self.left_out([most[e] or marked[e] > 0 for e in range(n)])
        weight = [1.0] * n
        for e in range(1, n):
            weight[e] = weight[self.parent[e]] * (ASIDE_WEIGHT if self.aside[e] else 1)
        own = [0] * n
        for e, text in self.text:
            if not out[e] and (length := len(text.strip())):
                block = self.block[e]
                own[block] += length
                commas[block] += text.count(",")
                size[block] += length
                linked[block] += length * in_link[e]
        for e in range(n - 1, 0, -1):
            size[self.parent[e]] += size[e]
            linked[self.parent[e]] += linked[e]
        for e in range(n):
            if own[e]:
                points = weight[e] * (1 + commas[e] + min(own[e] / 100, 3))
                # A container with text of its own counts as its parent would.
                around = e if self.tag[e] in SCOPES or e == 0 else self.parent[e]
                for share in (1, 0.5, 0.25):
                    score[around] += points * share
                    if around == 0:
                        break
                    around = self.parent[around]
        density = [linked[e] / size[e] if size[e] else 0.0 for e in range(n)]
        score = [s * (1 - d) for s, d in zip(score, density)]
        best = max(range(n), key=score.__getitem__)
        whole = best
        while whole and self.tag[whole] not in MARKED:
            whole = self.parent[whole]
        best = whole or best  # an element that is marked as the article holds all of it
        path, around = set(), best
        while around:
            path.add(around)
            around = self.parent[around]
        out = self.left_out([m or e in path for e, m in enumerate(most)])
        reads = [size[e] >= MIN_TEXT or (own[e] > 0 and (self.tag[e] == "p" or self.tag[e] in HEADINGS)) for e in range(n)]
        for e in range(n - 1, 0, -1):
            reads[self.parent[e]] |= reads[e] and density[e] <= MAX_LINKS
        beside = {self.parent[best]} if whole else {self.parent[e] for e in path}
        keep = [False] * n
        for e in range(n):
            sibling = e and best and e not in path and not self.aside[e] and self.parent[e] in beside and density[e] <= MAX_LINKS and (
                # Beside a marked article, only what weighs as much is part of it.
                score[e] >= SIBLING_SHARE * score[best] or self.tag[e] in HEADINGS or self.tag[e] == "p" or (not whole and reads[e]))
            keep[e] = not out[e] and (e == best or bool(sibling) or (e > 0 and keep[self.parent[e]]))
        return keep


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by single spaces; empty if there is none."""
    page = Page(html or "")
    keep = page.kept()
    return " ".join("".join(text or " " for e, text in page.text if keep[e] or not text).split())


def extracted(pages: DataFrame, html: str = "html") -> DataFrame:
    """``row`` (the columns of ``pages`` but the html) and ``text``; a null page has an empty text."""
    rows = pages.select(F.struct(*[pages[c] for c in pages.columns if c != html]).alias("row"), pages[html].alias("html"))
    kind = rows.schema["row"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("row"), pa.array([main_text(h.as_py()) for h in b.column("html")], pa.string())], ["row", "text"])

    return rows.mapInArrow(extract, f"row {kind}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extracted(pages).select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
