"""Extract the main text of web pages through wrappers inferred for each host.

A page's block elements form a tree whose leaves are text slots. Neighbours of
one shape, or runs of them, are folded into repeated groups. The trees of a
host's pages are then aligned one after another: what both have is kept, what
only one has becomes optional, and differing counts become repetition. The
result is a union-free regular expression over elements and text slots, the
host's wrapper.

The wrapper says which slots hold the article: those outside of menus,
headers, footers, asides, forms, notices, adverts and comments. Repeated groups
that hold nothing but links are menus too, unless they stand in an article or
main element. A page's text is what stands in those slots.

An article or main element is the page's text where it holds much of what is
left; a short one beside a long story is a teaser.

Texts are aligned too: where all pages of a host that have a slot, three at
least, say the same there, it is the host's template that speaks, such as a
notice or a share line. It is left out where it stands before or after all of a
page's own text, if that text stands in no main element and is the larger part.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import analyser, fresh_name
from tidewater.session import ensure_importable
from tidewater.sources.store import written

#: Elements that end a block of text.
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section select summary
table tbody td tfoot th thead title tr ul""".split())
#: Elements whose text is never the article's.
ASIDE = set("nav header footer aside form head title menu button select option dialog fieldset legend".split())
#: Names that mark the same as a class, id or role: alone, or joined to each other and to ``NAME_PARTS``, as in comment-list.
ASIDE_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments consent cookie
cookies disqus footer header login menu modal nav navbar navigation newsletter notice notices pagination popup promo related
replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets""".split())
NAME_PARTS = set("""area bar block bottom box button buttons container form global inner item items left link links list main media
mobile outer page panel posts primary right secondary section site slot top unit user wrap wrapper""".split())
#: Names that make even an article an aside: what readers write, adverts and teasers.
ARTICLE_ASIDES = set("ad ads advert advertisement comment comments promo related replies reply sponsored teaser".split())
_MAIN = {"article", "main"}
#: Elements that no name turns into an aside.
_UNMARKED = _MAIN | set("html body h1 h2 h3 h4 h5 h6".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Outermost elements that a path names; what those below say about main text and asides is added as one more.
_DEEPEST = 40
#: A main element is a teaser beside other text of so many times its length.
TEASER = 3
#: Distinct pages that have to say the same before it counts as the host's.
_SAYING_SO = 3
#: Shapes of one host that a task aligns at a time, on average.
GROUP_SHAPES = 64

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|object)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?>[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*))*+)>|<[!?/a-z][^>]*(?:>|\Z)|[^<]+|<", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

#: A wrapper's node: element or "#text" or "#link" or "()" for a group; "" once, "?", "+" or "*"; its children.
Node = tuple[str, str, tuple]
#: By slot: digests of pages that have it, three at most; digests of the texts that all pages with the slot have there.
Texts = dict[str, tuple[list[str], list[str]]]


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], tuple[int, ...], str]]:
    """The text blocks of a page in order: the path of elements, their numbers and the text; a path ends in #text or #link.

    Elements that mark asides by class, id or role are called ``aside``.
    """
    # tag, name, number, whether in a main element, and the aside or main element below the deepest one named
    stack: list[tuple[str, str, int, bool, tuple[str, int] | None]] = []
    parts: list[str] = []
    linked, plain, anchor = False, False, False

    def block():
        text = " ".join("".join(parts).split())
        parts.clear()
        named = [entry[1:3] for entry in stack[:_DEEPEST]]
        if stack and stack[-1][4]:
            named.append(stack[-1][4])
        path = (*(name for name, _ in named), "#link" if linked and not plain else "#text")
        return path, tuple(number for _, number in named), text

    for token in _TOKEN.finditer(html):
        tag, own = token[3], token[0]
        if tag is None:
            if own[0] != "<" or own == "<":
                parts.append(unescape(own))
                if own.strip():
                    linked, plain = linked or anchor, plain or not anchor
            continue
        tag = tag.lower()
        if tag == "a":
            anchor = not token[2]
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        found = block()
        if found[2]:
            yield found
        linked = plain = False
        if token[2]:
            if any(t == tag for t, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag == "hr":
            continue
        closes = _CLOSES.get(tag, set()) | {"p"}
        while stack and stack[-1][0] in closes:
            stack.pop()
        main, below = stack[-1][3:] if stack else (False, None)
        name = "aside" if _marks_aside(tag, token[4], main) else tag
        if len(stack) >= _DEEPEST and not (below and below[0] == "aside"):
            if name in ASIDE and not (name == "header" and main):
                below = "aside", token.start()
            elif name in _MAIN and not main:
                below = name, token.start()
        stack.append((tag, name, token.start(), main or name in _MAIN, below))
    found = block()
    if found[2]:
        yield found


def _marks_aside(tag: str, attributes: str, main: bool) -> bool:
    """Whether a whole class, id or role names an aside; has-sidebar and related-work don't. Headers in a main element are no asides."""
    if tag in _UNMARKED and tag != "article":
        return False
    asides = ARTICLE_ASIDES if tag == "article" else ASIDE_NAMES - {"header"} if main else ASIDE_NAMES
    for found in _NAMES.finditer(attributes):
        for name in found[1].strip("\"'").lower().split():
            words = set(re.split(r"[-_\d]+", name)) - {""}
            if words & asides and words <= asides | NAME_PARTS and words != {"page", "header"}:  # that one holds the title
                return True
    return False


def shape(html: str) -> Node:
    """The tree of a page's text slots, repeated neighbours folded."""
    return _tree(blocks(html))


def _tree(found: Iterable[tuple[tuple[str, ...], tuple[int, ...], str]]) -> Node:
    root: list = ["page", "", []]
    open_nodes, before = [root], ()
    for path, numbers, _ in found:
        same = 0
        while same < min(len(numbers), len(before)) and numbers[same] == before[same]:
            same += 1
        del open_nodes[same + 1:]
        for key in path[same:]:
            node = [key, "", []]
            open_nodes[-1][2].append(node)
            open_nodes.append(node)
        before = numbers
    return _fold(root)


def _fold(node) -> Node:
    children = [_fold(c) for c in node[2]]
    for width in range(1, 5):
        at = 0
        while at + 2 * width <= len(children):
            one, two = children[at:at + width], children[at + width:at + 2 * width]
            if [c[0] for c in one] != [c[0] for c in two]:
                at += 1
                continue
            both = [merge(a, b) for a, b in zip(one, two)]
            group = (both[0][0], _mode(both[0][1], "+"), both[0][2]) if width == 1 else ("()", "+", tuple(both))
            children[at:at + 2 * width] = [group] if width == 1 else [group]
            if width > 1:  # further runs join the group
                while [c[0] for c in children[at + 1:at + 1 + width]] == [c[0] for c in both]:
                    both = [merge(a, b) for a, b in zip(both, children[at + 1:at + 1 + width])]
                    children[at:at + 1 + width] = [("()", "+", tuple(both))]
                at += 1
    return node[0], node[1], tuple(children)


def _mode(a: str, b: str) -> str:
    """The loosest of two modes: ``?`` and ``+`` make ``*``."""
    marks = set(a + b)
    return "*" if "*" in marks or {"?", "+"} <= marks else a or b


def merge(a: Node, b: Node) -> Node:
    """Align two wrappers of the same element: children that only one has become optional."""
    if a == b:
        return a
    x, y = a[2], b[2]
    start = end = 0  # children that agree from either end need no search
    while start < min(len(x), len(y)) and x[start][0] == y[start][0]:
        start += 1
    while end < min(len(x), len(y)) - start and x[-1 - end][0] == y[-1 - end][0]:
        end += 1
    first = [merge(*pair) for pair in zip(x[:start], y[:start])]
    last = [merge(*pair) for pair in zip(x[len(x) - end:], y[len(y) - end:])]
    x, y = x[start:len(x) - end], y[start:len(y) - end]
    common = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in range(len(x) - 1, -1, -1):
        for j in range(len(y) - 1, -1, -1):
            common[i][j] = common[i + 1][j + 1] + 1 if x[i][0] == y[j][0] else max(common[i + 1][j], common[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(x) or j < len(y):
        if i < len(x) and j < len(y) and x[i][0] == y[j][0]:
            out.append(merge(x[i], y[j]))
            i, j = i + 1, j + 1
        elif j == len(y) or (i < len(x) and common[i + 1][j] >= common[i][j + 1]):
            out.append((x[i][0], _mode(x[i][1], "?"), x[i][2]))
            i += 1
        else:
            out.append((y[j][0], _mode(y[j][1], "?"), y[j][2]))
            j += 1
    return _fold((a[0], _mode(a[1], b[1]), [*first, *out, *last]))


def expression(node: Node) -> str:
    """A wrapper as a regular expression over elements."""
    inside = " ".join(map(expression, node[2]))
    own = node[0] if node[0][0] == "#" else f"( {inside} )" if node[0] == "()" else f"<{node[0]}>{inside}</{node[0]}>"
    return f"({own}){node[1]}" if node[1] and node[0] != "()" else own + node[1]


def article_slots(wrapper: Node) -> dict[str, bool]:
    """Paths of the slots that hold article text, with whether they stand in a main element."""
    slots: dict[str, bool] = {}

    def walk(node: Node, path: tuple[str, ...], main: bool) -> None:
        key, mode, children = node
        if key in ASIDE and not (key == "header" and main):
            return
        path, main = path if key in ("()", "page") else (*path, key), main or key in _MAIN
        if not children:
            slots["/".join(path)] = main
        elif main or not (mode in ("+", "*") and _all_links(node)):
            for child in children:
                walk(child, path, main)

    walk(wrapper, (), False)
    return slots


def _all_links(node: Node) -> bool:
    return all(map(_all_links, node[2])) if node[2] else node[0] == "#link"


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode(errors="replace"), digest_size=8).hexdigest()


def slot_texts(found: Iterable[tuple[tuple[str, ...], tuple[int, ...], str]]) -> Texts:
    """A page's texts by slot, outside of asides and main elements."""
    slots: dict[str, set[str]] = {}
    page = []
    for path, _, text in found:
        if ASIDE.isdisjoint(path):
            page.append(_digest(text))
            if _MAIN.isdisjoint(path):
                slots.setdefault("/".join(path), set()).add(page[-1])
    own = _digest(" ".join(page))
    return {slot: ([own], sorted(texts)) for slot, texts in slots.items()}


def common_texts(a: Texts, b: Texts) -> Texts:
    """Align the texts of two groups of pages: a slot keeps what all pages that have it say. The order of pages doesn't matter."""
    out = {**a, **b}
    for slot in a.keys() & b.keys():
        (one, x), (two, y) = a[slot], b[slot]
        out[slot] = sorted({*one, *two})[:_SAYING_SO], sorted(set(x) & set(y))
    return out


def _template(texts: Texts) -> Texts:
    """Only the slots with texts that enough distinct pages have in common."""
    return {slot: (pages, common) for slot, (pages, common) in texts.items() if len(pages) == _SAYING_SO and common}


def infer_wrappers(pages: DataFrame, host: str, html: str, *, group_shapes: int = GROUP_SHAPES) -> DataFrame:
    """``host``, ``wrapper`` and ``texts`` (JSON): one for each host, from all of its pages.

    Pages of equal shape and texts are reduced to one before pages meet. A host's shapes are then
    aligned in groups of bounded size, the groups' wrappers again, and so on
    until one is left, so a host with very many pages is no burden.
    """
    ensure_importable(pages.sparkSession)
    result = "host string, wrapper string, texts string"
    fields = pa.schema([(name, pa.string()) for name in ("host", "wrapper", "texts")])

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for h, page in zip(*(c.to_pylist() for c in batch.columns)):
                parts = list(blocks(page or ""))
                found.add((h, json.dumps(_tree(parts)), json.dumps(slot_texts(parts), sort_keys=True)))
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, row)) for row in found], fields)

    def aligned(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def align(group: pd.DataFrame) -> pd.DataFrame:
            wrapper = reduce(merge, map(_node, sorted(set(group["wrapper"]))))
            texts = reduce(common_texts, map(json.loads, group["texts"]))
            return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [json.dumps(wrapper)],
                                 "texts": [json.dumps(_template(texts) if last else texts, sort_keys=True)]})
        return align

    found = written(pages.select(host, html).mapInArrow(shapes, result).distinct(), "page-shapes")
    while (most := found.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        group = F.pmod(F.hash("wrapper", "texts"), F.lit(-(-most // group_shapes)))
        found = written(found.groupBy("host", group.alias("part")).applyInPandas(aligned(most <= group_shapes), result), "wrappers")
    return found


def _node(text: str) -> Node:
    freeze = lambda n: (n[0], n[1], tuple(map(freeze, n[2])))
    return freeze(json.loads(text))


@lru_cache(maxsize=10_000)
def _slots(wrapper: str) -> dict[str, bool]:
    return article_slots(_node(wrapper))


@lru_cache(maxsize=10_000)
def _template_texts(texts: str) -> dict[str, frozenset[str]]:
    return {slot: frozenset(common) for slot, (_, common) in _template(json.loads(texts)).items()}


def extract(html: bytes | None, wrapper: str, texts: str = "{}") -> tuple[str, int]:
    """Main text and its code points: that of main elements, or where they hold little of the page's text, the rest without the template's."""
    slots = _slots(wrapper)
    found = [(slot, text) for path, _, text in blocks((html or b"").decode(errors="replace")) if (slot := "/".join(path)) in slots]
    kept, rest = ([(slot, text) for slot, text in found if slots[slot] == main] for main in (True, False))
    if _length(rest) > TEASER * _length(kept):
        kept = _without_template(rest, _template_texts(texts))
    text = "\n\n".join(text for _, text in kept)
    return text, len(text)


def _length(found: list[tuple[str, str]]) -> int:
    return sum(len(text) for _, text in found)


def _without_template(found: list[tuple[str, str]], template: dict[str, frozenset[str]]) -> list[tuple[str, str]]:
    """The texts from the first to the last that is a page's own; all where they are the smaller part, as in an article at several addresses."""
    own = [i for i, (slot, text) in enumerate(found) if slot not in template or _digest(text) not in template[slot]]
    kept = found[own[0]:own[-1] + 1] if own else []
    return kept if 2 * _length(kept) >= _length(found) else found


def host_of(url: str | Column) -> Column:
    """Lower-case host of a URL; empty for null and for text without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def main_text(pages: DataFrame, *, url: str = "url", html: str = "html", out: str = "main") -> DataFrame:
    """Add a struct column ``out``: ``text`` and ``n_chars`` of each page.

    Blocks are joined by a blank line; white space inside a block is one space.
    Null and empty pages have an empty text. Pages without a host share a
    wrapper. Repeated rows give equal texts; a column called ``out`` is replaced.
    """
    host, own, texts = (fresh_name(pages, name) for name in ("_host", "_wrapper", "_texts"))
    hosted = pages.withColumn(host, host_of(url))
    wrappers = infer_wrappers(hosted, host, html).toDF(host, own, texts)
    take = analyser(pages.sparkSession, extract, "text string, n_chars long")
    return hosted.join(wrappers, host).withColumn(out, take(html, F.col(own), F.col(texts))).drop(host, own, texts)
