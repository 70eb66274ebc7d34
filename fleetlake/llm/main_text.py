"""Main text of web pages, found by scoring the page's tree.

Every paragraph earns points for its length and its commas. It passes them to
the box that holds it, half of them to the box around that one, and so on; a
box's score is discounted by the share of its text that lies in links. The box
with the best score holds the article, together with those siblings that score
well enough too. Boxes that are no prose by their kind (scripts, forms, menus)
or by their name (adverts, comments) take no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Elements whose content is no markup.
RAW = set("script style title textarea iframe noscript".split())
# Elements that never hold article text.
NO_PROSE = set("head title style script noscript template svg math iframe object canvas audio video "
               "nav footer aside form button select textarea dialog menu".split())
# Elements that hold one paragraph of text each.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre td th caption figcaption summary address".split())
# Elements that hold paragraphs or further boxes.
BOXES = set("html body main article section div header hgroup blockquote figure details center fieldset "
            "ul ol dl table thead tbody tfoot tr".split())
ARTICLE = {"article", "main"}
# Words in a class, id or role that mark a box as something other than the article.
OTHER_NAMES = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner popup modal overlay "
                  "cookie cookies consent gdpr notice notices alert disclaimer newsletter subscribe subscription signup login "
                  "nav navbar navigation menu menus breadcrumb breadcrumbs pagination pager toolbar search skip "
                  "sidebar aside complementary masthead footer contentinfo copyright "
                  "comment comments disqus respond replies related recommended share sharing social widget widgets".split())
# Words that name the layout of a whole page or article, as in "with-sidebar" or "article-header".
LAYOUT_NAMES = set("with has no without".split())
ARTICLE_NAMES = set("article post entry story content".split())

SIBLING_SHARE = 0.2
MENU_LINKS = 3
LONG_PARAGRAPH = 80
_COMMAS = re.compile("[,،、，]")
_NAME = re.compile("[a-z0-9]+")
# Comments, declarations and tags. What lacks its end runs to the page's end, so
# that every character is read once, however damaged the page is.
_MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z) |
    <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+|'[^']*+|[^\s]*+))?+""")


class Box:
    """A container element and what its own and its descendants' paragraphs add up to."""

    __slots__ = ("tag", "name", "parent", "dropped", "points", "chars", "link_chars", "links")

    def __init__(self, tag: str, name: str, parent: Box | None, dropped: bool):
        self.tag, self.name, self.parent, self.dropped = tag, name, parent, dropped
        self.points = 0.0
        self.chars = self.link_chars = self.links = 0

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0

    def is_menu(self) -> bool:
        return self.links >= MENU_LINKS and 2 * self.link_chars > self.chars


class Paragraph:
    __slots__ = ("tag", "text", "box", "link_chars", "links")

    def __init__(self, tag: str, text: str, box: Box, link_chars: int, links: int):
        self.tag, self.text, self.box, self.link_chars, self.links = tag, text, box, link_chars, links


class PageTree:
    """The boxes and paragraphs of one page, in page order. Missing and
    surplus end tags are tolerated, as browsers do."""

    def __init__(self, html: str):
        self.boxes = [Box("", "", None, False)]
        self.paragraphs: list[Paragraph] = []
        self._open: list[tuple[str, Box]] = [("", self.boxes[0])]  # element and the box its text belongs to
        self._count: dict[str, int] = {}
        self._pieces: list[str] = []
        self._link: list[str] | None = None
        self._link_chars = self._links = 0
        self._read(html)
        self._end_paragraph()

    def _read(self, html: str) -> None:
        at = 0
        while markup := _MARKUP.search(html, at):
            self._add_text(html[at:markup.start()])
            at = markup.end()
            if markup["tag"]:
                tag = markup["tag"].lower()
                if markup["end"]:
                    self._end(tag)
                else:
                    self._start(tag, markup["attributes"])
                    if tag in RAW:
                        close = re.compile(f"</{tag}(?![^\\s/>])", re.I).search(html, at)
                        at = close.start() if close else len(html)
        self._add_text(html[at:])

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_paragraph()
        elif tag == "a":
            self._end_link()
            self._link = []
        elif tag in BOXES or tag in PARAGRAPHS or tag in NO_PROSE:
            self._end_paragraph()
            if self._open[-1][0] == "p" or (self._open[-1][0] == tag and tag in PARAGRAPHS):
                self._close_last()
            box = self._open[-1][1]
            if tag not in PARAGRAPHS:
                found = {key.lower(): value.strip("\"'").lower() for key, value in _ATTRIBUTE.findall(attributes)}
                name = " ".join(found[key] for key in ("class", "id", "role") if found.get(key))
                hidden = "hidden" in found or found.get("aria-hidden") == "true"
                box = Box(tag, name, box, box.dropped or hidden or self._is_other(tag, name))
                self.boxes.append(box)
            self._open.append((tag, box))
            self._count[tag] = self._count.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._end_link()
        elif self._count.get(tag):
            self._end_paragraph()
            while self._close_last() != tag:
                pass

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1][1].dropped:
            text = unescape(text)
            self._pieces.append(text)
            if self._link is not None:
                self._link.append(text)

    def _is_other(self, tag: str, name: str) -> bool:
        if tag in NO_PROSE:
            return True
        if tag in ARTICLE or tag in ("html", "body"):
            return False
        words = set(_NAME.findall(name))
        if words & OTHER_NAMES and not words & LAYOUT_NAMES:
            return True
        # A page's header, but not the heading of its article.
        in_article = any(self._count.get(a) for a in ARTICLE) or bool(words & ARTICLE_NAMES)
        return (tag == "header" or "header" in words) and not in_article

    def _close_last(self) -> str:
        tag, _ = self._open.pop()
        self._count[tag] -= 1
        return tag

    def _end_link(self) -> None:
        if self._link is not None:
            chars = len("".join(self._link).strip())
            self._link_chars += chars
            self._links += chars > 0
            self._link = None

    def _end_paragraph(self) -> None:
        self._end_link()
        text = " ".join("".join(self._pieces).split())
        tag, box = self._open[-1]
        if text and not box.dropped:
            self.paragraphs.append(Paragraph(tag, text, box, min(self._link_chars, len(text)), self._links))
        self._pieces = []
        self._link_chars = self._links = 0


def _score(tree: PageTree) -> None:
    for p in tree.paragraphs:
        p.box.points += min(len(p.text) / 100, 3) + len(_COMMAS.findall(p.text))
        p.box.chars += len(p.text)
        p.box.link_chars += p.link_chars
        p.box.links += p.links
    for box in reversed(tree.boxes[1:]):  # children come after their parents
        box.parent.points += box.points / 2
        box.parent.chars += box.chars
        box.parent.link_chars += box.link_chars
        box.parent.links += box.links


def main_text(html: str | None) -> str:
    """The article of one page: its paragraphs, parted by empty lines."""
    tree = PageTree(html or "")
    _score(tree)
    best = max(tree.boxes, key=lambda box: box.score)
    box = best
    while box is not None and box.tag not in ARTICLE:
        box = box.parent
    best = box or best  # a part of an article element stands for all of it

    def is_kept_sibling(box: Box) -> bool:
        alike = box.name != "" and (box.tag, box.name) == (best.tag, best.name)
        return box.score > 0 and (alike or box.score >= SIBLING_SHARE * best.score)

    inside: dict[Box | None, bool] = {None: False, best: True}
    for box in tree.boxes:  # parents come first
        if box is not best:
            held = inside[box.parent] or (box.parent is best.parent and best.parent is not None and is_kept_sibling(box))
            inside[box] = held and not box.is_menu()

    def is_kept(p: Paragraph) -> bool:
        if p.box is best.parent:  # loose text beside the article's box
            return p.tag == "h1" or (len(p.text) >= LONG_PARAGRAPH and 4 * p.link_chars < len(p.text))
        return inside[p.box]

    return "\n\n".join(p.text for p in tree.paragraphs if is_kept(p))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each row's ``html``, and ``n_chars``, its
    length in code points.

    Columns of these names are replaced, all others stay. White space inside a
    paragraph becomes one space. Null or empty html, and pages without any
    text outside menus and the like, give an empty text; repeated rows are each
    kept. Pages are independent, so there is no shuffle, and a task holds one
    Arrow batch.
    """
    kept = [f for f in pages.schema.fields if f.name.lower() not in ("text", "n_chars")]
    schema = StructType([*kept, StructField("text", StringType()), StructField("n_chars", LongType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch[html_column]]
            columns = [batch[f.name] for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             schema.fieldNames())

    html_column = next(name for name in pages.columns if name.lower() == "html")
    return pages.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(extract, schema)
