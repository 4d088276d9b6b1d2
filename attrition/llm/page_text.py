"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page becomes a tree of its elements
in which equal siblings count once (all paragraphs of an article are one
node). The trees of a host's pages are aligned by simple tree matching (Yang,
1991) and joined into a wrapper. What a node says on every page belongs to the
template; the rest is content. A page's main text is what the innermost
container around all of its content says, without the template's blocks.
Menus, adverts and the like often vary too, so elements that are marked as such
are left out. A class name or id can mislead, though: it does not count on an
element that holds most of the host's content.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.sources.tables import read_table

#: Pages of one host that are aligned with each other; larger hosts have several wrappers.
PAGES_A_WRAPPER = 64

#: Pages about different things that must all say a block before it is left out as template.
SEVERAL = 3

#: Containers that keep nodes of their own inside one parent, and levels of a tree; what is beyond joins the nodes there.
MOST_CONTAINERS, MOST_LEVELS = 64, 100

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr img".split()
)
#: Elements that another one of the same group ends if it begins inside their common parent.
SIBLINGS = {t: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in group}
LISTS = frozenset("ul ol dl table select".split())
#: Elements that can enclose an article.
CONTAINERS = frozenset("html body div main article section center table tbody tr td".split())
#: Elements that are never part of the main text.
ASIDE = frozenset(
    "head title nav footer aside script style noscript template iframe object button select textarea svg dialog menu".split()
)
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
#: First words of class names and ids that mark such parts, unless most of the content is there. So do forms.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adsense sponsor sponsored promo banner menu nav navbar navigation sidebar footer header "
    "masthead breadcrumb breadcrumbs pagination pager cookie cookies consent gdpr notice popup modal overlay newsletter "
    "subscribe subscription signup login share sharing social related recommended comment comments disqus replies".split()
)


class Node:
    """An element of a page or wrapper. Siblings with one label share a node, but for the first containers."""

    __slots__ = ("label", "tag", "aside", "named", "parent", "children", "said", "always", "subjects")

    def __init__(self, label: str, tag: str, aside: bool, named: bool, parent: Node | None):
        self.label, self.tag, self.aside, self.named, self.parent = label, tag, aside, named, parent
        self.children: list[Node] = []
        self.said: list[str] = []  # of a page's node: its own blocks
        self.always: set[str] | None = None  # of a wrapper's node: the blocks that all its pages have there
        self.subjects: set[str] = set()  # and what these pages are about

    def child(self, label: str, tag: str, aside: bool, named: bool) -> Node:
        if tag not in CONTAINERS or len(self.children) >= MOST_CONTAINERS:
            for known in self.children:
                if known.label == label and known.aside == aside and known.named == named:
                    return known
        self.children.append(Node(label, tag, aside, named, self))
        return self.children[-1]

    def path(self) -> list[Node]:
        """The nodes from the root to this one."""
        out, at = [], self
        while at is not None:
            out.append(at)
            at = at.parent
        return out[::-1]


class Page(HTMLParser):
    """Reads a page into a tree of nodes and a list of text blocks with their nodes."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("", "", False, False, None)
        self.blocks: list[tuple[Node, str]] = []
        self._headings: list[str] = []
        self._open = [("", self.root)]
        self._words: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        #: Copies of one article have the same headings; a page without any stands for itself.
        self.subject = "\n".join(self._headings) or html

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def _end_block(self) -> None:
        text = " ".join("".join(self._words).split())
        self._words.clear()
        if text:
            node = self._open[-1][1]
            node.said.append(text)
            self.blocks.append((node, text))
            if self._open[-1][0] in ("title", "h1"):
                self._headings.append(text)

    def _close(self, tags: tuple[str, ...], limits: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these tags, and all inside it, unless a limit is open in between."""
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] in tags:
                del self._open[at:]
                return
            if self._open[at][0] in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            return
        if tag == "br":
            self._words.append(" ")
            return
        self._end_block()
        if tag in VOID:
            return
        self._close(("p",), CONTAINERS)
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], LISTS)
        above = self._open[-1][1]
        known = dict(attrs)
        names = [n for key in ("class", "id") for n in (known.get(key) or "").lower().split()]
        aside, named = above.aside or tag in ASIDE or "hidden" in known, tag == "form"
        if tag not in ("html", "body", "main", "article"):
            aside = aside or (known.get("role") or "").lower() in ASIDE_ROLES
            named = named or any(n.replace("_", "-").split("-")[0] in ASIDE_NAMES for n in names)
            if tag == "header":  # an article's own header holds its title
                aside = aside or not any(t in ("article", "main") for t, _ in self._open)
        deep = len(self._open) > MOST_LEVELS and aside == above.aside and named <= above.named
        self._open.append((tag, above if deep else above.child(" ".join([tag, *names[:1]]), tag, aside, named)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in VOID:
            self._end_block()
            self._close((tag,))

    def handle_data(self, data: str) -> None:
        self._words.append(data)


def match(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most pairs of equal nodes that keep order and depth, for two equal roots."""
    rows = [[(0, None)] * (len(b.children) + 1)]
    for x in a.children:
        row = [(0, None)]
        for j, y in enumerate(b.children):
            best = max(rows[-1][j + 1], row[j], key=lambda c: c[0])
            if x.label == y.label and x.named == y.named:
                size, pairs = match(x, y)
                if rows[-1][j][0] + size > best[0]:
                    best = (rows[-1][j][0] + size, (rows[-1][j], pairs))
            row.append(best)
        rows.append(row)
    size, link = rows[-1][-1]
    pairs = [(a, b)]
    while link:
        (_, link), inner = link
        pairs += inner
    return size + 1, pairs


class Wrapper:
    """The joined tree of several pages."""

    def __init__(self) -> None:
        self.root = Node("", "", False, False, None)

    def add(self, page: Page) -> dict[int, Node]:
        """Align a page; returns the wrapper's node for each of its nodes (by identity)."""
        place = {id(node): own for own, node in match(self.root, page.root)[1]}
        waiting = [page.root]
        while waiting:
            node = waiting.pop()
            own = place[id(node)]
            before = -1
            for child in node.children:
                if id(child) not in place:  # new to the wrapper: put it after its neighbour
                    new = Node(child.label, child.tag, child.aside, child.named, own)
                    own.children.insert(before + 1, new)
                    place[id(child)] = new
                before = own.children.index(place[id(child)])
            waiting += node.children
            own.always = set(node.said) if own.always is None else own.always.intersection(node.said)
            own.subjects.add(page.subject)
        return place


def main_texts(pages: list[str | None]) -> list[str]:
    """The main text of each page, given pages of one host."""
    read = {html: Page(html) for html in dict.fromkeys(html or "" for html in pages)}
    wrapper = Wrapper()
    places = [wrapper.add(page) for page in read.values()]
    blocks = [[(place[id(n)], text) for n, text in page.blocks if not n.aside] for page, place in zip(read.values(), places)]

    def is_template(node: Node, text: str, least: int) -> bool:
        return text in node.always and len(node.subjects) >= least

    paths = {node: node.path() for page in blocks for node, _ in page}
    content: Counter[Node] = Counter()
    for page in blocks:
        for node, text in page:
            if not is_template(node, text, 2):
                content.update(dict.fromkeys(paths[node], len(text)))
    marked = {node for node, path in paths.items() if any(n.named and 2 * content[n] <= content[wrapper.root] for n in path)}

    out = {}
    for html, page in zip(read, blocks):
        page = [(node, text) for node, text in page if node not in marked]
        around = [paths[node] for node in {node for node, text in page if not is_template(node, text, 2)}] or [[wrapper.root]]
        shared = [level[0] for level in zip(*around) if len(set(level)) == 1]
        top = next((node for node in reversed(shared) if node.tag in CONTAINERS), wrapper.root)
        out[html] = "\n".join(text for node, text in page if top in paths[node] and not is_template(node, text, SEVERAL))
    return [out[html or ""] for html in pages]


def extract_text(df: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    Blocks are in page order, one to a line, with white space inside them made
    one space. A page without main text, or with null or empty html, has an
    empty text. Pages without a host in their address are aligned with each
    other. Repeated pages give repeated rows; other columns are ignored.

    A host's pages are dealt by their id's hash into groups of about
    ``PAGES_A_WRAPPER``, so a large host is spread over many tasks.
    """
    host = F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    pages = df.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    groups = pages.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / PAGES_A_WRAPPER).alias("groups")).where("groups > 1")
    part = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1)))
    dealt = pages.join(F.broadcast(groups), "host", "left").withColumn("group", F.concat_ws(" ", part, "host"))

    def extract(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("page_id", "ascending"), ("url", "ascending")])
        texts = main_texts(rows.column("html").to_pylist())
        return pa.table({"page_id": rows.column("page_id"), "url": rows.column("url"), "text": pa.array(texts, pa.string())})

    kind = df.schema[page_id].dataType.simpleString()
    found = dealt.groupBy("group").applyInArrow(extract, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return extract_text(read_table(spark, tables_dir, "pages"))
