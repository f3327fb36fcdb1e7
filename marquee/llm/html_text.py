"""The main text of a web page, found by scoring its tree.

Paragraphs earn points for their length and commas and pass them on to the elements around
them, less the further out.  Points are discounted by the share of text inside links.  The
element with the most points holds the article; siblings with text of their own are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import parquet_scan, table_path

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead title tr ul""".split())
# Elements whose content is never part of an article.
OTHER = frozenset("""aside audio button canvas datalist dialog embed footer head iframe input label map menu meter
    nav noscript object option progress script select style svg template textarea title video""".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words in class names and ids that mark such content.
MARKS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments consent cookie
    cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo
    promoted related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# An open element that the start of another one ends, up to the elements that hold it.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
HOLDERS = frozenset({"table", "td", "th", "button", "caption"})
SPACE = re.compile(r"\s+")


class Element:
    __slots__ = ("tag", "parent", "content", "hidden", "named", "points", "total", "size", "linked", "block")

    def __init__(self, tag: str, parent: Element | None, hidden: bool = False):
        self.tag, self.parent, self.hidden = tag, parent, hidden
        self.content: list[Element | str] = []
        self.block: Element = self if tag in BLOCKS or parent is None else parent.block  # whose text its own belongs to
        self.named = False  # a form, or its class or id has a word of MARKS
        self.points, self.total, self.size, self.linked = 0.0, 0.0, 0, 0


def _names(attributes: dict[str, str | None]) -> set[str]:
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    return set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()))


def _is_other(tag: str, attributes: dict[str, str | None], inside: Element) -> bool:
    """Whether an element is a menu, notice, advert or the like, by its tag, role or style."""
    if tag in OTHER or (attributes.get("role") or "").lower() in ROLES:
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", attributes.get("style") or "", re.I):
        return True
    if tag in ("html", "body", "main"):
        return False
    return tag == "header" and not _in_article(inside)  # the page's own, not an article's


def _in_article(element: Element | None) -> bool:
    while element is not None and element.tag not in ("article", "main"):
        element = element.parent
    return element is not None


def _is_named(tag: str, attributes: dict[str, str | None], inside: Element) -> bool:
    """Whether a form, or an element by its class or id, may be such content, unless the article is inside it."""
    if tag in ("html", "body", "main", "article"):
        return False
    names = _names(attributes)
    return tag == "form" or not MARKS.isdisjoint(names) or tag == "div" and "header" in names and not _in_article(inside)


class Page(HTMLParser):
    """Builds the tree, with forgotten end tags put in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.open = Counter()
        self.feed(html)
        self.close()

    def _end(self, tags, holders) -> None:
        """Close the innermost open element of ``tags``, unless one of ``holders`` lies in between."""
        if not any(self.open[tag] for tag in tags):
            return
        element = self.at
        while element is not None and element.tag not in tags and element.tag not in holders:
            element = element.parent
        if element is not None and element.tag in tags and element.parent is not None:
            while self.at is not element.parent:
                self.open[self.at.tag] -= 1
                self.at = self.at.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and self.at.tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._end({"p"}, HOLDERS)
            if re.fullmatch("h[1-6]", tag) and re.fullmatch("h[1-6]", self.at.tag):
                self._end({self.at.tag}, ())
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in VOID:
            self.at.content.append(" " if tag in ("br", "hr") else "")
            return
        element = Element(tag, self.at, _is_other(tag, dict(attrs), self.at))
        element.named = _is_named(tag, dict(attrs), self.at)
        self.at.content.append(element)
        self.at = element
        self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br":
            self.at.content.append(" ")
        elif tag not in VOID and tag not in ("html", "body"):
            self._end({tag}, HOLDERS - {tag} if tag in BLOCKS and tag not in ("table", "tr", "tbody", "thead", "tfoot")
                      else () if tag in BLOCKS else BLOCKS)

    def handle_data(self, data):
        self.at.content.append(data)


def _visible(top: Element) -> Iterator[tuple[Element | str, Element, bool]]:
    """Elements and texts in page order, with the element around them; each element comes again at its end."""
    stack = [(x, top, False) for x in reversed(top.content)]
    while stack:
        node, parent, over = stack.pop()
        yield node, parent, over
        if isinstance(node, Element) and not over and not node.hidden:
            stack.append((node, parent, True))
            stack.extend((x, node, False) for x in reversed(node.content))


def _score(root: Element) -> None:
    """Give every element its size, its linked part and the points of the paragraphs inside."""
    for node, _, over in _visible(root):
        if isinstance(node, Element) and not over:
            node.points, node.total, node.size, node.linked = 0.0, 0.0, 0, 0
    root.points, root.total, root.size, root.linked = 0.0, 0.0, 0, 0
    own: dict[Element, list[str]] = {}
    links = 0
    for node, parent, over in _visible(root):
        if isinstance(node, Element):
            links += (node.tag == "a" and not node.hidden) * (-1 if over else 1)
            if over:
                parent.size += node.size
                parent.linked += node.linked
        elif node:
            n = len(SPACE.sub("", node))
            parent.size += n
            parent.linked += n if links else 0
            own.setdefault(parent.block, []).append(node)
    for block, texts in own.items():
        text = "".join(texts)
        n = len(text.strip())
        if not n or re.fullmatch("h[1-6]", block.tag):
            continue
        points = min(n / 100, 3) + len(re.findall("[,،、，]", text)) + (n >= 25)
        points *= 1 - _link_density(block)
        around, share = block if block.tag in ("body", "html", "div", "article", "section", "main", "td") else block.parent, 1.0
        while around is not None and share > 0.001:
            around.points += points * share
            around, share = around.parent, share / 2
        block.total += points


def _hide_named(root: Element) -> None:
    """Hide elements for their class or id, but not where the page's article is inside them."""
    _score(root)
    found, around, starts, named = 0, 0, {}, []
    for node, parent, over in _visible(root):
        if not isinstance(node, Element) or node.hidden:
            continue
        article = node.tag == "article"
        around += article * (-1 if over else 1)
        if over:
            parent.total += node.total
            found += article and node.total > 0
            if node.named:
                named.append((node, around or found > starts[node]))
        elif node.named:
            starts[node] = found
    for element, has_article in named:
        # Long comments beside an article can hold most of the points, but not the article.
        element.hidden = element.total <= root.total / 2 or found > 0 and not has_article


def _link_density(element: Element) -> float:
    return element.linked / element.size if element.size else 0.0


def _container(root: Element) -> list[Element]:
    """The best element, or the article around it, and the siblings that belong to it."""
    best = max((n for n, _, over in _visible(root) if over and n.tag in BLOCKS),
               key=lambda e: e.points * (1 - _link_density(e)), default=root)
    if root.points * (1 - _link_density(root)) > best.points * (1 - _link_density(best)) or not best.points:
        best = root
    around = best
    while around is not None:
        if around.tag == "article" and around.parent is not None:  # a page may hold its text in several
            return [e for e in around.parent.content if e is around or isinstance(e, Element) and e.tag == "article"
                    and not e.hidden and e.points and _link_density(e) < 0.5]
        if around.tag in ("article", "main"):
            return [around]
        around = around.parent
    if best.parent is None:
        return [best]
    return [e for e in best.parent.content if isinstance(e, Element) and not e.hidden and (
        e is best or e.size and _link_density(e) < 0.5 or e.tag in ("h1", "h2"))]


def main_text(html: str | None) -> str:
    """The page's article as one line: white space is one space, also between blocks."""
    if not html:
        return ""
    root = Page(html).root
    _hide_named(root)
    _score(root)
    parts, links, begun = [], [], False
    for top in _container(root):
        skip = None
        for node, parent, over in _visible(top):
            if isinstance(node, Element):
                if over:
                    skip = None if skip is node else skip
                elif skip is None and node.tag in ("ul", "ol", "dl", "div", "table", "section") and _link_density(node) > 0.6:
                    skip = node  # a list of links: part of the article if it stands between paragraphs
                if node.tag in BLOCKS:
                    (parts if skip is None else links).append(" ")
            elif skip is not None:
                links += [node] * begun
            else:
                if node.strip() and not re.fullmatch("h[1-6]", parent.block.tag):
                    parts += [*links, " "] if links else []
                    links, begun = [], True
                parts.append(node)
        parts.append(" ")
    return " ".join("".join(parts).split())


def pages_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the ``text`` of every page's article, in place of a column of that name; empty for null, empty and textless pages."""
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None).astype(object)

    return pages.withColumn("text", extract(html_col))


def html_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages and its length."""
    pages = pages_text(parquet_scan(spark, table_path(folder, "pages")))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
