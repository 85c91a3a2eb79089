"""Main text of web pages by tree scoring: paragraphs pass points to the elements around them."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAME = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
QUOTE_OR_END = re.compile("[>\"']")
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
#: Elements whose content is raw text and never shown.
RAW = frozenset(("script", "style", "template", "noscript", "textarea", "title", "svg", "math", "iframe", "object", "canvas", "xmp"))
#: Raw elements that may close themselves.
FOREIGN = frozenset(("svg", "math"))
#: Elements that never hold main text.
DROPPED = frozenset(("nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "datalist", "fieldset"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "html body article section main div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address header hgroup details summary center".split()
) | DROPPED
#: Words in class, id or role that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|"
    r"overlay|newsletter|subscribe|subscription|signup|login|sidebar|side|aside|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|toc|"
    r"header|masthead|footer|copyright|legal|comments?|commentlist|respond|replies|reply|disqus|discussion|share|sharing|social|related|recommended|"
    r"recommendations|trending|popular|widget|toolbar|tags|search|skip|contentinfo|complementary)(?=$|[\s_-])|"
    r"(?:^|[\s_-])(?:comment|sidebar|cookie|footer|advert|related|newsletter)|(?:comments|sidebar|footer|banner|menu)(?=$|[\s_-])",
    re.I,
)
#: Places of the article itself, whatever else their names say.
CONTENT = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story|content|main)(?:[_-]?(?:body|content|text|main))?(?=$|[\s_-])", re.I)
#: Names that tell what a page has beside the element, not what the element is.
STATE = re.compile(r"(?<![^\s_-])(?:has|with|without|no)[_-]\S*", re.I)
#: Share of linked text from which on an element is a list of links.
LINKED = 0.25
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Element:
    """A block element: its parts are texts and child elements in page order."""

    __slots__ = ("tag", "parent", "parts", "dropped", "letters", "linked", "points", "content", "doubted", "in_article", "in_main")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, content: bool = False, doubted: bool = False):
        self.tag, self.parent, self.dropped, self.content, self.doubted = tag, parent, dropped, content, doubted
        self.parts: list = []
        self.letters = self.linked = 0
        self.points = 0.0
        self.in_article = tag == "article" or bool(parent and parent.in_article)
        self.in_main = tag == "main" or bool(parent and parent.in_main)


def _furniture(tag: str, attributes: str, inside: Element) -> tuple[bool, bool, bool]:
    """Whether the element is page furniture, whether it is named as main content, and whether its names leave that in doubt."""
    if tag in DROPPED:
        return True, False, False
    found = {name.lower(): (value or "").strip("\"'") for name, value in ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    names = f"{found.get('class', '')} {found.get('id', '')} {found.get('role', '')}"
    content = tag in ("article", "main") or bool(CONTENT.search(names))
    if "hidden" in found or HIDDEN.search(found.get("style", "")):
        return True, content, False
    if tag in ("html", "body", "main"):
        return False, content, False
    if tag == "header":
        return not (inside.in_article or inside.in_main), content, False
    if not FURNITURE.search(names) or not FURNITURE.search(names := STATE.sub("", names)):
        return False, content, False
    content = any(CONTENT.search(name) and not FURNITURE.search(name) for name in names.split())
    doubted = content or tag == "article" and not inside.in_article
    return not doubted, content, doubted


class Tokens:
    """Finds the markup of a page in one pass: no part of the page is searched again after a search that failed."""

    def __init__(self, page: str):
        self.page, self.closed = page, {'"': True, "'": True, ">": True}

    def find(self, what: str, at: int) -> int:
        """Place of a quote or ``>`` from ``at`` on, or -1, which then holds for the rest of the page."""
        found = self.page.find(what, at) if self.closed[what] else -1
        self.closed[what] = found >= 0
        return found

    def tag_end(self, at: int) -> int:
        """Place of the ``>`` that ends a tag, outside quotes; a quote that is never closed counts as a letter."""
        while self.closed[">"]:
            found = QUOTE_OR_END.search(self.page, at)
            if not found:
                self.closed[">"] = False
            elif found[0] == ">":
                return found.start()
            else:
                end = self.find(found[0], found.end())
                at = found.end() if end < 0 else end + 1
        return -1


def parse(page: str) -> Element:
    """Tree of block elements; missing end tags are supplied as browsers do for paragraphs, items and cells.

    Takes time in proportion to the page, however broken its markup is.
    """
    root = here = Element("root", None)
    tokens, open_tags = Tokens(page), Counter()
    links = said = at = 0
    size = len(page)

    def say(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            here.parts.append(text)
            n = len(text.strip())
            here.letters += n
            here.linked += n if links else 0

    def leave(element: Element) -> Element:
        open_tags[element.tag] -= 1
        return element.parent

    while (start := page.find("<", at)) >= 0:
        if page.startswith("<!--", start):
            end = page.find("-->", start + 2)
            at = size if end < 0 else end + 3
            say(page[said:start])
        elif page.startswith("<![CDATA[", start):
            end = page.find("]]>", start)
            at = size if end < 0 else end + 3
            say(page[said:start])
            say(page[start + 9 : size if end < 0 else end])
        elif page.startswith(("<!", "<?"), start):
            end = tokens.find(">", start)
            if end < 0:
                at = start + 2
                continue
            at = end + 1
            say(page[said:start])
        else:
            name = NAME.match(page, start + 1)
            end = tokens.tag_end(name.end()) if name else -1
            if end < 0:
                at = name.end() if name else start + 1
                continue
            say(page[said:start])
            at = end + 1
            closing, tag, attributes = name[1], name[2].lower(), page[name.end() : end]
            if tag == "a":
                links = 0 if closing else 1
            elif tag in RAW and not closing:
                if not (tag in FOREIGN and attributes.endswith("/")):
                    close = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(page, at)
                    end = tokens.find(">", close.end()) if close else -1
                    at = size if end < 0 else end + 1
            elif tag in ("br", "hr"):
                here.parts.append(" ")
            elif tag in VOID or tag not in BLOCKS:
                pass
            elif closing:
                if open_tags[tag] > 0:
                    while here.tag != tag:
                        here = leave(here)
                    here, links = leave(here), 0
            else:
                for _ in range(_implied(here, tag)):
                    here = leave(here)
                child = Element(tag, here, *_furniture(tag, attributes, here))
                here.parts.append(child)
                here = child
                open_tags[tag] += 1
        said = at
    say(page[said:])
    return root


def _implied(here: Element, tag: str) -> int:
    """How many open elements a start tag ends before its own begins."""
    n = 0
    if here.tag == "p" or here.tag in ("h1", "h2", "h3", "h4", "h5", "h6") and tag in ("p", "div", "article", "section", "ul", "ol"):
        here, n = here.parent, 1
    ends = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th")}.get(tag, ())
    while here.tag in ends:
        here, n = here.parent, n + 1
    return n


def _score(element: Element, containers: list[Element]) -> tuple[int, int]:
    """Letters and linked letters below ``element``; adds points to it and the elements around it."""
    stack, order = [element], []
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [x for x in node.parts if isinstance(x, Element) and not x.dropped]
    for node in order:
        own = "".join(x for x in node.parts if isinstance(x, str)).strip()
        if own:
            points = 1 + own.count(",") + min(len(own) / 100, 3)
            holder, share = (node if node.tag not in ("p", "pre", "blockquote", "li") and node.tag[0] != "h" else node.parent), 1.0
            while holder and share > 0.1:
                holder.points += points * share
                holder, share = holder.parent, share / 2
    for node in reversed(order):
        if node.parent and node is not element:
            node.parent.letters += node.letters
            node.parent.linked += node.linked
    containers += order
    return element.letters, element.linked


def _text(element: Element) -> str:
    """Words of the element in page order without dropped parts; block edges part words."""
    pieces, stack = [], [element]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not part.dropped:
            pieces.append(" ")
            stack.append(" ")
            stack += reversed(part.parts)
    return " ".join("".join(pieces).split())


def main_text(page: str) -> str:
    """The article of a page: the best scored container and what stands beside it.

    Every piece of text passes points for its length and commas to the element that holds
    it, half to the next one out, and so on; points are discounted by the share of linked
    text. If the best container lies in an ``<article>``, the whole article is taken, otherwise
    the whole ``<main>`` or element named as content. Beside other elements than ``<article>``
    and ``<main>``, which mark their own bounds, everything stays but furniture and lists of links.
    Elements named both as content and as furniture stay if they hold the best container or few links.
    """
    root, containers = parse(page), []
    _score(root, containers)

    def value(node: Element) -> float:
        return node.points * (1 - node.linked / max(node.letters, 1)) * (1.5 if node.content else 1)

    if not root.letters:
        return ""
    best = max(containers, key=value)
    around = [best]
    while around[-1].parent:
        around.append(around[-1].parent)
    articles, holders = [x for x in around if x.tag == "article"], set(around)
    for node in containers:
        if node.doubted and node not in holders:
            node.dropped = node.linked >= LINKED * node.letters or bool(articles) and not node.content
    places = articles or [x for x in around if x.tag == "main"] or [x for x in around if x.content and x.tag not in ("html", "body")]
    best = places[-1] if places else best
    if best.parent is None or best.tag in ("html", "body"):
        return _text(best)
    floor = max(2.0, value(best) * 0.2)
    counted = [x for x in best.parent.parts if isinstance(x, Element) and (x.doubted or not x.dropped)]
    letters, linked = best.parent.letters - sum(x.letters for x in counted), best.parent.linked - sum(x.linked for x in counted)
    bare = best.tag not in ("article", "main") and linked < LINKED * letters
    kept = Element(best.parent.tag, None)
    kept.parts = [x for x in best.parent.parts if (bare if isinstance(x, str) else x is best or _belongs(x, best, value(x), floor))]
    return _text(kept)


def _belongs(sibling: Element, best: Element, value: float, floor: float) -> bool:
    """Whether a sibling of the best container is part of the article."""
    if sibling.dropped or sibling.linked >= LINKED * sibling.letters:
        return False
    if best.tag not in ("article", "main") or sibling.tag in ("p", "pre", "blockquote", "h1", "h2", "h3"):
        return True
    return sibling.tag == best.tag and value >= floor


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page row; ``text`` is empty if there is none.

    Whole pages are read; a NULL page is empty. Character references are decoded and runs
    of white space become one space. Repeated rows are extracted each; other columns are
    ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py() or "") for p in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length of every page."""
    texts = extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
