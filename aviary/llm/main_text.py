"""The main text of web pages by composite text density.

Articles have many characters for each tag and few of them in links. Every node of the page
gets such a density, and a node's children's densities are summed. The node with the highest
sum holds the article, also where its paragraphs differ in length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aviary.session import ship_package

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
#: Elements that never hold the article's text.
DROPPED = set("aside button canvas datalist dialog footer head iframe input label menu nav noscript object script search select style svg template textarea title".split())
DROPPED_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in class and id attributes that mark menus, notices, adverts and comments, or what goes round or beside them.
DROPPED_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice notices popup promo promoted promotion related replies reply respond share sharing sidebar social sponsor "
    "sponsored subscribe subscription toolbar widget".split()
)
#: Within an article a name marks an element only if its other words are among these: ``related-posts`` isn't
#: part of the article, ``related-work`` is.
LAYOUT_NAMES = set(
    "above area article articles aside bar below block body bottom box btn button buttons card cards center col column container content count desktop "
    "fixed follow form global group grid head header holder icon icons inline inner item items label large left link links list main media mobile module "
    "network networks news outer page panel placeholder policy post posts primary product products region right row secondary section sections signup site slot "
    "small stories story strip text thread title tool tools top unit wrap wrapper zone".split()
)
#: Marks of parts that often outgrow the article.
LONG_NAMES = set("comment comments consent cookie cookies disqus gdpr replies reply respond".split())
#: A mark is wrong if its elements have so many times the text that no mark covers; the second number is for
#: LONG_NAMES, and for elements beside an <article>.
WRONG_FROM, LONG_WRONG_FROM = 3, 20
KEPT = {"html", "body", "main", "article"}
HEAD = set("base link meta noscript script style template title".split())
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table", "menu"}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


NEVER = ("never",)


def marks(tag: str, attributes: list, in_article: bool = False) -> frozenset:
    """What speaks against an element: each class or id with a word of DROPPED_NAMES, as its words, a role, ``hidden``, or a form."""
    if tag in KEPT:
        return frozenset()
    found = [("<form>",)] if tag == "form" else []
    for name, value in attributes:
        if name == "hidden" or name == "role" and value in DROPPED_ROLES:
            found.append((f"{name}=", value))
        elif name in ("class", "id") and value:
            for one in value.split():
                words = tuple(w.lower() for w in NAME.findall(one))
                if not DROPPED_NAMES.isdisjoint(words) and not (in_article and set(words) - DROPPED_NAMES - LAYOUT_NAMES):
                    found.append(words)
    return frozenset(found)


class Node:
    __slots__ = ("tag", "parent", "items", "link", "marks", "chars", "link_chars", "tags", "link_tags", "density", "sum")

    def __init__(self, tag: str, parent: Node | None, marks: frozenset = frozenset()):
        self.tag, self.parent, self.items, self.marks = tag, parent, [], marks
        self.link = tag == "a" or bool(parent and parent.link)


class Page(HTMLParser):
    """Builds the tree of a page. Elements that never hold its text are in it until ``prune``, as they end like any others."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.open = Counter()  # elements round the current place, by tag

    def leave(self, node: Node) -> None:
        """Close all elements from the current one up to ``node``."""
        while True:
            left, self.at = self.at, self.at.parent
            self.open[left.tag] -= 1
            if left is node:
                return

    def dropped(self, tag: str) -> bool:
        if tag == "header":  # a page's header, not that of an article
            return not self.open["article"]
        return tag in DROPPED

    def handle_starttag(self, tag, attrs):
        if self.at.tag == "head" and tag not in HEAD:
            self.leave(self.at)
        if tag in BLOCKS:
            self.end({"p"}, {"button", "td", "th", "table"})
        if tag in ENDS:
            self.end(ENDS[tag], LISTS)
        if tag in VOID:
            self.at.items.append("\n" if tag == "hr" else " " if tag in ("br", "input") else "")
        elif tag not in ("html", "body") or tag == "body" and self.at is self.root:
            in_article = self.open["article"] > 0 or self.open["main"] > 0
            node = Node(tag, self.at, frozenset({NEVER}) if self.dropped(tag) else marks(tag, attrs, in_article))
            self.at.items.append(node)
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in ("html", "body"):
            self.end({tag}, {"td", "th"} if tag == "p" else set())

    def end(self, tags: set[str], within: set[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``within`` holds it."""
        if not any(self.open[t] > 0 for t in tags):
            return
        node = self.at
        while node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        self.leave(node)

    def handle_data(self, data):
        if self.at.tag == "head" and data.strip():
            self.leave(self.at)
        self.at.items.append(data.replace("\n", " "))


def in_order(root: Node) -> list[Node]:
    """All nodes, parents before children; pages may nest deeper than Python calls can."""
    nodes, open_ = [], [root]
    while open_:
        nodes.append(node := open_.pop())
        open_ += [x for x in node.items if isinstance(x, Node)]
    return nodes


def cut(root: Node, wrong: set) -> None:
    """Take out the elements with a mark that is not in ``wrong``."""
    for node in in_order(root):
        node.items = [("\n" if x.tag in BLOCKS else " ") if isinstance(x, Node) and x.marks - wrong else x for x in node.items]


def prune(root: Node) -> None:
    """Leave out what never holds the page's text, and marked elements unless their mark covers most of the text.

    Class names also say what stands beside the text (``has-sidebar``) or how a page was built (``widget-text``),
    and a form may hold a whole page. All elements with the same mark are judged together, without their links.
    """
    cut(root, {m for n in in_order(root) for m in n.marks} - {NEVER})
    nodes = in_order(root)
    if not any(n.marks for n in nodes):
        return
    plain = {}
    for n in reversed(nodes):
        own = 0 if n.link else sum(len("".join(x.split())) for x in n.items if isinstance(x, str))
        plain[n] = own, own + sum(plain[x][1] for x in n.items if isinstance(x, Node))
    wrong: set = set()
    while True:
        free, in_article = 0, False  # text that no mark covers
        size: dict = {}
        state = {None: (False, False, frozenset())}  # covered, within an article, marks of the elements round it
        for n in nodes:
            covered, article, outer = state[n.parent]
            for m in n.marks - wrong - outer:
                total, beside = size.get(m, (0, True))
                size[m] = total + plain[n][1], beside and not article
            covered, article = covered or bool(n.marks - wrong), article or n.tag in ("article", "main")
            state[n] = covered, article, outer | n.marks if n.marks else outer
            if not covered:
                free += plain[n][0]
                in_article |= article and plain[n][0] > 0
        limit = lambda m: LONG_WRONG_FROM if size[m][1] and in_article or not LONG_NAMES.isdisjoint(m) else WRONG_FROM
        over = [m for m in size if size[m][0] > limit(m) * free]
        if not over:
            return cut(root, wrong)
        most = max(size[m][0] for m in over)
        wrong.update(m for m in over if size[m][0] == most)


def weigh(nodes: list[Node]) -> None:
    """Set each node's characters and tags, with those in links, its density and its children's sum."""
    for node in reversed(nodes):
        inner = [x for x in node.items if isinstance(x, Node)]
        own = sum(len("".join(x.split())) for x in node.items if isinstance(x, str))
        node.chars = own + sum(x.chars for x in inner)
        node.link_chars = node.chars if node.link else sum(x.link_chars for x in inner)
        node.tags = len(inner) + sum(x.tags for x in inner)
        node.link_tags = sum(x.link_tags + (x.tag == "a") for x in inner)
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        c, lc = node.chars, node.link_chars
        base = math.log(c / max(1, c - lc) * lc + share * c + math.e)
        ratio = c / max(1, lc) * max(1, node.tags) / max(1, node.link_tags)
        node.density = c / max(1, node.tags) * math.log(max(1, ratio)) / base if c else 0.0
        node.sum = sum(x.density for x in node.items if isinstance(x, Node))


def blocks(node: Node) -> list[str]:
    """Texts of the blocks under ``node`` in page order, white space made single."""
    found, line, open_ = [], [], [node]
    while open_:
        item = open_.pop()
        if isinstance(item, Node):
            edge = "\n" if item.tag in BLOCKS else " " if item.tag in ("td", "th") else ""
            open_ += [edge, *reversed(item.items), edge]
        elif item == "\n":
            found.append(" ".join("".join(line).split()))
            line = []
        else:
            line.append(item)
    return [x for x in [*found, " ".join("".join(line).split())] if x]


def main_text(html: str | None) -> str:
    """The article's blocks, joined by line ends; an empty text if there is none."""
    if not html:
        return ""
    page = Page()
    page.feed(html)
    page.close()
    prune(page.root)
    nodes = in_order(page.root)
    weigh(nodes)
    best = max(nodes, key=lambda n: n.sum)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    chosen = path[max([0, *(i for i, n in enumerate(path) if n.tag == "article")])]
    if chosen.tag != "article":  # sections beside the best one that are as dense as the way to it belong to it
        for inner, node in zip(path, path[1:]):
            if any(isinstance(x, Node) and x is not inner and x.chars and x.density >= threshold for x in node.items):
                chosen = node
    return "\n".join(blocks(headline_part(nodes, chosen)) + blocks(chosen))


def headline_part(nodes: list[Node], chosen: Node) -> Node:
    """What stands before ``chosen`` round the page's only <h1>, or an empty node. Headlines in links name the site."""
    none = Node("html", None)
    titles = [n for n in nodes if n.tag == "h1" and n.chars > n.link_chars]
    if len(titles) != 1:
        return none
    around, part = {}, chosen
    while part.parent:
        around[part.parent] = part
        part = part.parent
    part = titles[0]
    while part.parent and part.parent not in around:
        part = part.parent
    beside = part.parent and part is not around[part.parent] and part.parent.items.index(part) < part.parent.items.index(around[part.parent])
    return part if beside and 2 * part.link_chars < part.chars else none


def extract_main_texts(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in place of its ``html``.

    Menus, headers, footers, sidebars, notices, adverts, small forms, scripts, styles and reader
    comments are left out. A null, empty or textless page has an empty text; repeated rows stay.
    """
    ship_package(pages.sparkSession)
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html, name)]
    text = F.pandas_udf(lambda values: pd.Series([main_text(v) for v in values], dtype=object), "string")
    return pages.select(*kept, text(F.col(html).cast("string")).alias(name))
