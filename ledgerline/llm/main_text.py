"""Main text of web pages by wrapper induction.

Pages of one host are built from the same templates. Their DOM trees are laid over
each other by simple tree matching, which gives a wrapper: a tree of slots that tells
which nodes of the pages correspond. A slot whose text is the same on nearly all pages
belongs to the template; menus, adverts and other furniture are told by their markup
or by being mostly links. What varies and is left is the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import hint_small, read_pages, stage

# Pages and markup of a host that are aligned together, on average: larger hosts are
# cut into even slices, of no fewer pages than tell a template with certainty.
ALIGNED_PAGES = 256
ALIGNED_CHARS = 16 << 20
LEAST_ALIGNED = 20
# A text on this share of at least so many aligned pages is part of the template.
CONSTANT_SHARE = 0.9
LEAST_PAGES = 5
LINK_SHARE = 0.7
# The text of elements nested deeper counts as part of the one around them, unless
# they are furniture. Where two lists of
# children have more pairs than this, each child takes the next slot of its kind.
DEEPEST = 80
MATCHED_PAIRS = 40_000

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new element of the same kind, or of the kinds named, closes.
CLOSED_BY_SAME = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}
NOT_IN_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split()
)
NEVER_TEXT = frozenset(
    "head script style noscript template iframe object svg math canvas audio video nav footer aside form button "
    "select textarea dialog".split()
)
ARTICLE = frozenset(["article", "main"])
# Elements that hold the content of a page, whatever their names say of it.
FRAME = ARTICLE | {"html", "body"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in class, id or role that name page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo "
    "complementary consent cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice notices popup promo promoted promotion related replies respond share sharing sidebar social sponsor "
    "sponsored subscribe subscription toolbar widget".split()
)
# A name with one of these tells a state (has-sidebar, comments-open), not what the element is.
STATES = frozenset("has is no with without open closed enabled disabled".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+")


def furniture_names(names: str) -> frozenset[str]:
    """Words in the names of an element that tell furniture."""
    found: set[str] = set()
    for name in names.split():
        parts = {part.lower() for part in _NAME_PARTS.findall(name)}
        if not parts & STATES:
            found |= parts & FURNITURE
    return frozenset(found)


class Node:
    """A block element: its label, and child nodes and runs of text in page order."""

    __slots__ = ("content", "label", "linked", "shape", "tag")

    def __init__(self, tag: str, names: frozenset[str] = frozenset()):
        self.tag, self.label = tag, (tag, names)
        self.content: list[Node | str] = []
        self.linked = 0

    def children(self) -> list[Node]:
        return [part for part in self.content if isinstance(part, Node)]

    def text(self) -> str:
        return "".join(part for part in self.content if isinstance(part, str))


class TreeBuilder(HTMLParser):
    """Builds the block tree of a page; inline markup only marks linked text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("page")
        # Open elements, outermost first: the tag, and the node that takes the text.
        self.open = [("page", self.root)]
        self.open_tags: Counter[str] = Counter()
        self.links = 0

    def _close(self, tags: frozenset[str], within: frozenset[str]) -> None:
        if not any(self.open_tags[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                self.open_tags.subtract(tag for tag, _ in self.open[depth:])
                del self.open[depth:]
                if depth >= DEEPEST:
                    self.open[-1][1].content.append(" ")
                return
            if self.open[depth][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        furniture = furniture_names(names) if names and tag not in FRAME else frozenset()
        if furniture == {"header"} and any(self.open_tags[own] for own in ARTICLE):
            furniture = frozenset()  # an article's own header has its title
        if tag in VOID:
            self.open[-1][1].content.append(" ")
        elif tag not in INLINE or furniture:
            if tag in NOT_IN_PARAGRAPH:
                self._close(frozenset(["p"]), frozenset(["table", "button", "object"]))
            elif tag in CLOSED_BY_SAME:
                same = ("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,)
                self._close(frozenset(same), frozenset(CLOSED_BY_SAME[tag].split()))
            elif tag == "body":
                self._close(frozenset(["head"]), frozenset())
            around = self.open[-1][1]
            if len(self.open) < DEEPEST:
                node = Node(tag, furniture)
                around.content.append(node)
            elif tag in NEVER_TEXT or furniture or (tag == "header" and not any(self.open_tags[own] for own in ARTICLE)):
                node = Node(tag)  # stays outside the tree, with all that it holds
            else:
                node = around
                node.content.append(" ")
            self.open.append((tag, node))
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        within = ARTICLE | {"body", "table"} if tag not in ("html", "body", "table") and tag not in ARTICLE else frozenset()
        self._close(frozenset([tag]), within)

    def handle_data(self, data: str) -> None:
        node = self.open[-1][1]
        node.content.append(data)
        if self.links:
            node.linked += len(data)


def parse(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    _set_shapes(builder.root)
    return builder.root


def _set_shapes(root: Node) -> None:
    """Give every node its shape: label and child shapes, repetitions in a row taken as one."""
    order = [root]
    for node in order:
        order += node.children()
    for node in reversed(order):
        shapes: list[tuple] = []
        for child in node.children():
            if not shapes or shapes[-1] != child.shape:
                shapes.append(child.shape)
        node.shape = (node.label, tuple(shapes))


class Slot:
    """A place in the wrapper and what the pages have there."""

    def __init__(self, label: tuple):
        self.label = label
        self.children: list[Slot] = []
        self.texts: Counter[int] = Counter()
        self.parts: Counter[int] = Counter()
        self.pages = self.chars = self.linked = 0

    def constant(self) -> bool:
        most = max(self.texts.values(), default=0)
        return self.pages >= LEAST_PAGES and most >= CONSTANT_SHARE * self.pages

    def repeats(self, text: str) -> bool:
        """Whether nearly all pages have an element with this text here, beside others or alone."""
        return self.pages >= LEAST_PAGES and self.parts[hash(text.strip())] >= CONSTANT_SHARE * self.pages

    def furniture(self, in_article: bool) -> bool:
        tag, names = self.label
        if tag in NEVER_TEXT or names or (tag == "header" and not in_article):
            return True
        return not in_article and (self.constant() or self.linked > LINK_SHARE * max(self.chars, 1))


def _matching(slot: Slot, shape: tuple) -> tuple[int, list[tuple[int, int]]]:
    """Size of the largest order-preserving match of two trees, and the matched children."""
    if slot.label != shape[0]:
        return 0, []
    slots, shapes = slot.children, shape[1]
    if len(slots) * len(shapes) > MATCHED_PAIRS:
        pairs, free = [], 0
        for j, other in enumerate(shapes):
            i = next((i for i in range(free, len(slots)) if slots[i].label == other[0]), None)
            if i is not None:
                pairs.append((i, j))
                free = i + 1
        return 1 + len(pairs), pairs
    best = [[0] * (len(shapes) + 1) for _ in range(len(slots) + 1)]
    gain = [[_matching(own, other)[0] for other in shapes] for own in slots]
    for i in range(len(slots)):
        for j in range(len(shapes)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gain[i][j])
    pairs, i, j = [], len(slots), len(shapes)
    while i and j:
        if gain[i - 1][j - 1] and best[i][j] == best[i - 1][j - 1] + gain[i - 1][j - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return 1 + best[-1][-1], pairs[::-1]


class Wrapper:
    """The common tree of some pages of one host."""

    def __init__(self):
        self.root = Slot(("page", frozenset()))
        self.places: dict[tuple, list] = {}

    def align(self, shape: tuple) -> list:
        """The slots of a tree shape, as [slot, slots of its children]; new nodes get new slots."""
        if shape not in self.places:
            self.places[shape] = self._place(self.root, shape)
        return self.places[shape]

    def _place(self, slot: Slot, shape: tuple) -> list:
        matched = {own: at for at, own in _matching(slot, shape)[1]}
        slots = list(slot.children)
        below, after = [], 0
        for own, child in enumerate(shape[1]):
            if own in matched:
                target = slots[matched[own]]
                after = slot.children.index(target) + 1
            else:
                target = Slot(child[0])
                slot.children.insert(after, target)
                after += 1
            below.append(self._place(target, child))
        return [slot, below]

    def learn(self, page: Node) -> None:
        for slot, nodes in _occupied(page, self.align(page.shape)):
            text = "".join(node.text() for node in nodes).strip()
            slot.pages += 1
            slot.chars += len(text)
            slot.linked += sum(node.linked for node in nodes)
            if text:
                slot.texts[hash(text)] += 1
                slot.parts.update({hash(own) for node in nodes if (own := node.text().strip())})

    def extract(self, page: Node) -> str:
        """The page's text outside furniture: its articles', if it marks any.

        Text that the template repeats inside articles is left out, unless nothing else
        is there: such pages are copies of one article.
        """
        places = self.align(page.shape)
        article: list[str] = []
        whole: list[str] = []
        everything: list[str] = []
        # Entries: a run of text and whether it is repeated, or a node with its slots; and whether an article holds it.
        todo: list[tuple] = [(page, places, False)]
        while todo:
            part, place, inside = todo.pop()
            if isinstance(part, str):
                if inside:
                    whole.append(part)
                if not (inside and place):
                    everything.append(part)
                    if inside:
                        article.append(part)
                continue
            slot, below = place
            inside = inside or (part.tag in ARTICLE and not slot.label[1])
            if slot is not self.root and slot.furniture(inside):
                continue
            # A heading may be the same on every page (Ingredients, Method); it belongs to what follows.
            fixed = inside and part.tag not in HEADINGS and slot.repeats(part.text())
            inner = [(" ", None, inside)]
            at, last = -1, None
            for child in part.content:
                if isinstance(child, Node):
                    at, last = (at, last) if child.shape == last else (at + 1, child.shape)
                    inner.append((child, below[at] if at < len(below) else [Slot(child.label), []], inside))
                else:
                    inner.append((child, fixed, inside))
            todo += reversed([*inner, (" ", None, inside)])
        found = (" ".join("".join(texts).split()) for texts in (article, whole, everything))
        return next(filter(None, found), "")


def _occupied(page: Node, places: list) -> Iterator[tuple[Slot, list[Node]]]:
    """Every slot that the page fills, with its nodes there."""
    todo = [([page], places)]
    while todo:
        nodes, (slot, below) = todo.pop()
        yield slot, nodes
        groups: list[list[Node]] = [[] for _ in below]
        for node in nodes:
            at, last = -1, None
            for child in node.children():
                at, last = (at, last) if child.shape == last else (at + 1, child.shape)
                if at < len(groups):
                    groups[at].append(child)
        todo += [(group, place) for group, place in zip(groups, below, strict=True) if group]


def main_texts(pages: list[str]) -> list[str]:
    """Main text of each of some pages of one host."""
    wrapper = Wrapper()
    # Trees of very large pages are not held together but built twice.
    large = sum(map(len, pages)) > 2 * ALIGNED_CHARS
    trees = [] if large else [parse(html) for html in pages]
    for tree in map(parse, pages) if large else trees:
        wrapper.learn(tree)
    return [wrapper.extract(tree) for tree in (map(parse, pages) if large else trees)]


def _slices(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pages of each slice of a host, which come one after the other."""
    waiting, last = [], None
    for batch in batches:
        for own, piece in batch.groupby(["host", "slice"], sort=False):
            if waiting and own != last:
                yield pd.concat(waiting)
                waiting = []
            waiting.append(piece)
            last = own
    if waiting:
        yield pd.concat(waiting)


def _extract_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in _slices(batches):
        yield pages[["page_id", "url"]].assign(text=main_texts(pages["html"].tolist()))


def _large_hosts(rows: DataFrame) -> DataFrame:
    """``large_host`` and its number of ``slices``, of hosts that need more than one."""
    sizes = rows.groupBy("host").agg(F.count("*").alias("pages"), F.sum(F.length("html")).alias("chars"))
    wanted = F.ceil(F.greatest(F.col("pages") / ALIGNED_PAGES, F.col("chars") / ALIGNED_CHARS))
    slices = F.least(wanted, F.floor(F.col("pages") / LEAST_ALIGNED))
    return sizes.select(F.col("host").alias("large_host"), slices.alias("slices")).where("slices > 1")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row.

    White space within the text is one space. A null or empty page has an empty text,
    as has one that is all furniture. A large host is dealt out in even slices, which
    depend on its pages alone, so it spreads over many tasks and none gets a small rest.
    """
    page_id = pages.schema["page_id"].dataType.simpleString()
    host = F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.lower(host).alias("host"))
    large = hint_small(stage(_large_hosts(rows), "large_hosts"))
    slice_no = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("slices", F.lit(1)))
    sliced = rows.join(large, F.col("host") == F.col("large_host"), "left").withColumn("slice", slice_no)
    dealt = sliced.select(*rows.columns, "slice").repartition("host", "slice").sortWithinPartitions("host", "slice")
    texts = dealt.mapInPandas(_extract_batches, f"page_id {page_id}, url string, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the ``pages`` table."""
    return extract_main_text(read_pages(spark, folder))
