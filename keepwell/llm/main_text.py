"""The main text of web pages, found by how densely text stands between tags."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.session import ship_package
from keepwell.sources.tables import read_table

# A comment, an element whose content is no markup, a tag with its attributes, or any
# other declaration.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?:script|style|title|textarea|noscript|iframe|xmp|noembed|noframes)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</(?:script|style|title|textarea|noscript|iframe|xmp|noembed|noframes)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>
    |<[!?/][^>]*>""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base basefont br col embed frame hr img input link meta param source track wbr".split())
# What an opening tag closes if it is still open, and the elements that keep it open.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}

# Elements, roles and words of class names and ids that mark what is not the article.
ASIDE = frozenset("nav aside footer form menu dialog button select template svg math object audio video canvas".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar status".split())
LAYOUT = frozenset(
    "header masthead topbar footer nav navbar navigation menu breadcrumb breadcrumbs sidebar rail toolbar pagination pager widget widgets related recommended recommendations "
    "share sharing social search login signup subscribe newsletter copyright".split()
)
INSERTS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising adsense sponsor sponsored sponsors promo promos promotion comment comments commentlist disqus respond replies "
    "cookie cookies consent gdpr notice notices notification alert banner popup modal overlay disclaimer paywall".split()
)


def _role(tag: str, more: str, inside: bool) -> int:
    """2: never part of the article; 1: not part of it unless it holds the article."""
    if tag in ASIDE or tag == "header" and not inside:
        return 2 if tag != "header" else 1
    if not more or tag in ("html", "body", "main"):
        return 0
    found = 0
    for name, *values in NAMES.findall(more):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return 2
        if name == "role" and value.lower() in ROLES:
            return 2
        if name in ("class", "id"):
            words = {w.lower() for w in WORD.findall(value)}
            if tag == "article" and not words & {"comment", "ad", "promo"} or words & {"has", "with", "no"}:  # says what is around or in it
                continue
            found = max(found, 2 if words & INSERTS else 1 if words & LAYOUT and not (inside and "header" in words) else 0)
    return found


class Page:
    """The elements of a page in order, each with its parent, and the pieces of text
    with the element that they stand in. Element 0 is the page itself."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.roles, self.pieces = ["body"], [0], [0], []
        self.open = [0]
        sections, at = 0, 0
        for m in MARKUP.finditer(html):
            if m.start() > at:
                self.pieces.append((self.open[-1], unescape(html[at : m.start()])))
            at = m.end()
            tag = (m["tag"] or "").lower()
            if not tag:
                continue
            if tag not in INLINE:
                self.pieces.append((self.open[-1], " "))
            if m["end"]:
                self._close(tag)
            elif tag not in ("html", "body"):
                self._imply_ends(tag)
                role = _role(tag, m["more"], any(self.tags[i] in ("article", "main") for i in self.open[-8:]) if tag == "header" or "header" in m["more"] else False)
                self.tags.append(tag)
                self.parents.append(self.open[-1])
                self.roles.append(role)
                if tag not in VOID and not m["more"].endswith("/"):
                    self.open.append(len(self.tags) - 1)
        self.pieces.append((self.open[-1], unescape(html[at:])))

    def _close(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            here = self.tags[self.open[depth]]
            if here == tag:
                del self.open[depth:]
                return
            if tag in INLINE and here not in INLINE or tag == "p" and here in ("div", "article", "section", "td", "li", "main"):
                return

    def _imply_ends(self, tag: str) -> None:
        ends, keeps = ENDS.get(tag, (set(), set()))
        if tag not in INLINE and tag not in VOID:
            ends = ends | {"p"}
        for depth in range(len(self.open) - 1, 0, -1) if ends else ():
            here = self.tags[self.open[depth]]
            if here in ends:
                del self.open[depth:]
                return
            if here in keeps or not keeps and here not in INLINE:
                return

    def kept(self) -> list[bool]:
        """Whether each element can belong to the article."""
        n = len(self.tags)
        holds = [tag in ("article", "main") and not role for tag, role in zip(self.tags, self.roles)]
        for i in range(n - 1, 0, -1):
            holds[self.parents[i]] |= holds[i]
        kept = [True] * n
        for i in range(1, n):
            kept[i] = kept[self.parents[i]] and not (self.roles[i] == 2 or self.roles[i] == 1 and not holds[i])
        return kept

    def main_text(self) -> str:
        kept = self.kept()
        inside = self._article(kept)
        return " ".join("".join(text if inside[i] else " " for i, text in self.pieces if inside[i] or text == " ").split())

    def _article(self, kept: list[bool]) -> list[bool]:
        """Marks the elements of the article: the subtree around the one whose children
        have the largest summed density."""
        n, parents = len(self.tags), self.parents
        chars, links, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
        linked = [False] * n
        for i in range(1, n):
            linked[i] = linked[parents[i]] or self.tags[i] == "a"
        for i, text in self.pieces:
            if kept[i] and text != " ":
                size = len(text.strip())
                chars[i] += size
                links[i] += size if linked[i] else 0
        for i in range(n - 1, 0, -1):
            if kept[i]:
                up = parents[i]
                chars[up] += chars[i]
                links[up] += links[i]
                tags[up] += tags[i] + 1
                link_tags[up] += link_tags[i] + linked[i]
        share = links[0] / max(chars[0], 1)
        density, total = [0.0] * n, [0.0] * n
        for i in range(n - 1, -1, -1):
            if kept[i] and chars[i]:
                c, t = chars[i], max(tags[i], 1)
                pull = log(log(c / max(c - links[i], 1) * max(links[i], 1) + share * c + e))
                density[i] = c / t * max(log(c / max(links[i], 1) * t / max(link_tags[i], 1)), 0) / pull
                if i:
                    total[parents[i]] += density[i]
        best = max(range(n), key=total.__getitem__)
        path = [best]
        while path[-1]:
            path.append(parents[path[-1]])
        top = next((i for kind in ("article", "main") for i in path if self.tags[i] == kind), None)
        if top is None:
            # The smallest subtree around all elements as dense as the path to the page.
            least = min(density[i] for i in path)
            dense = [0] * n
            for i in range(n - 1, 0, -1):
                dense[i] += density[i] >= least and chars[i] > 0 and self.tags[i] not in INLINE
                dense[parents[i]] += dense[i]
            top = next(i for i in path if dense[i] >= dense[0])
        inside = [False] * n
        for i in range(n):
            inside[i] = kept[i] and (i == top or i > 0 and inside[parents[i]])
        return inside


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for top in range(0, len(batch), 256):
            some = batch.slice(top, 256)
            texts = [Page(html).main_text() if html else "" for html in some.column(2).to_pylist()]
            sizes = pa.array([len(text) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*some.columns[:2], pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The article of every page: ``page_id, url, text, n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out, first by their elements and names. Of what is left,
    each element has a density: characters per tag, lowered by the share of links. The
    article is the subtree whose children add up to the most, widened to the ``article``
    or ``main`` element around it, or else to all elements that are as dense as every
    element on its path to the page. White space becomes one space. A NULL or empty
    page, and one without text, gives an empty text; repeated rows stay.
    """
    ship_package(pages.sparkSession)
    given = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string").alias("html"))
    return given.mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")


def run_extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    return extract_main_text(read_table(spark, root, "pages"))
