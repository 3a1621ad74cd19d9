"""Main text of web pages as the best-scoring contiguous region.

A page is read as a sequence of words and tags. Words score above zero, tags
at or below it, and one linear scan finds the stretch with the highest sum:
the article, from its first to its last word. The scores come from labelled
pages, those that mark their article with an element of its own: an element
costs more the more of its words stand outside articles, and words within a
costly element lower the sum too. So the scan leaves out menus, adverts and
footers before and behind the article, also on pages that mark none.

What stands amid an article but is no part of it (adverts, forms, reader
comments and the like) is left out by the names of its elements, unless these
hold the page's article element.

Defined results: null or empty pages, and pages without words, have an empty
text; pages cut off in mid-tag lose that tag only; of equal regions the first
wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.session import ship_code_by_value

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)|([^<]+|<)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(["article", "main"])
MARKED = re.compile(r"<(article|main)\b", re.I)
#: Elements, and names in their class, id or role, that hold no part of an article.
ASIDE = frozenset("nav aside footer form button dialog menu head".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements whose id inside an article is a target of links and says nothing of their role.
PARTS = frozenset("section h1 h2 h3 h4 h5 h6 p li dt dd figure table".split())
HEADER_WORDS = frozenset("header masthead".split())


def left_out(name: str, marks: str, inside: bool) -> bool:
    """Whether an element holds no article text; page headers count only outside an article."""
    if name in ASIDE or name == "header" and not inside:
        return True
    if name in ARTICLE or name in ("html", "body") or not marks:
        return False
    for found in ATTRIBUTE.finditer(marks):
        attribute = found[1].lower()
        if attribute == "hidden":
            return True
        if attribute in ("class", "id", "role") and not (inside and attribute == "id" and name in PARTS):
            names = set((found[2] or found[3] or found[4] or "").lower().split())
            if names & ASIDE_WORDS or not inside and names & HEADER_WORDS:
                return True
    return False


def article_holders(parsed: list[re.Match]) -> set[int]:
    """Where the elements around the page's article begin.

    The article is the article or main element with the most text, or one
    within it that has at least half of that.
    """
    open_tags: list[tuple[str, int, int | None]] = []
    articles: list[list] = []  # start, the elements around it, length of its text
    length = 0
    closing: Counter[str] = Counter()  # open elements by name

    def close() -> str:
        name, _, article = open_tags.pop()
        closing[name] -= 1
        if article is not None:
            articles[article][2] += length
        return name

    for found in parsed:
        if found[5] is not None:
            length += len(found[5].strip())
        elif found[3] is not None:
            name = found[3].lower()
            if found[2]:
                if closing[name]:
                    while close() != name:
                        pass
            elif name not in VOID:
                if name in ("p", "li") and open_tags and open_tags[-1][0] == name:
                    close()
                if name in ARTICLE:
                    articles.append([found.start(), {x[1] for x in open_tags}, -length])
                open_tags.append((name, found.start(), len(articles) - 1 if name in ARTICLE else None))
                closing[name] += 1
    while open_tags:
        close()
    best, within = None, articles
    while within:
        most = max(within, key=lambda x: x[2])
        if best and most[2] * 2 < best[2]:
            break
        best, within = most, [x for x in within if most[0] in x[1]]
    return best[1] if best else set()


def label(name: str, marks: str) -> str:
    """What an element is known by: its name, and the first word of its class, role or id."""
    named = {found[1].lower(): found[2] or found[3] or found[4] or "" for found in ATTRIBUTE.finditer(marks)} if marks else {}
    words = next((named[a].lower().split() for a in ("class", "role", "id") if named.get(a, "").strip()), [])
    return f"{name}.{words[0]}" if words else name


def tokens(html: str) -> Iterator[tuple[str, str, tuple[str, ...], bool, bool]]:
    """All tags and text runs of a page: the tag's name, the text, the labels around it, whether it is in an article, and whether it is left out."""
    open_tags: list[tuple[str, bool]] = []
    around: tuple[str, ...] = ()
    outer: list[tuple[str, ...]] = []
    closing: Counter[str] = Counter()  # open elements by name
    hidden = articles = 0
    parsed = list(TOKEN.finditer(html))
    holders = article_holders(parsed) if MARKED.search(html) else set()

    def close() -> str:
        nonlocal hidden, articles, around
        name, out = open_tags.pop()
        around = outer.pop()
        closing[name] -= 1
        hidden -= out
        articles -= name in ARTICLE
        return name

    for found in parsed:
        text, name = found[5], found[3]
        if text is not None:
            yield "", unescape(text), around, articles > 0, hidden > 0
        elif name is not None:
            name = name.lower()
            before = around, articles > 0 and name not in ARTICLE, hidden > 0
            if found[2]:
                if closing[name]:
                    while close() != name:
                        pass
                yield name, "", *before
                continue
            if name not in VOID:
                out = found.start() not in holders and left_out(name, found[4], articles > 0)
                if name in ("p", "li") and open_tags and open_tags[-1][0] == name:  # these end where the next begins
                    close()
                open_tags.append((name, out))
                outer.append(around)
                closing[name] += 1
                known = label(name, found[4])
                if known not in around:
                    around = *around, known
                hidden += out
                articles += name in ARTICLE
            yield name, "", around, articles > 0 and name not in ARTICLE, hidden > 0


def tag_costs(pages: DataFrame, html: str = "html", labels: int = 5000) -> dict[str, float]:
    """Score of a word ("", above 0) and of each label of elements (at most 0), from all pages that mark their article.

    The score is the log of how many words such elements hold inside articles
    against outside, and reaches from twice a word's score below zero to zero.
    Counts of the ``labels`` labels found on most pages reach the driver;
    rarer ones, often made for a single page, score 0. Without any labelled
    page words score 1 and tags 0.
    """
    ship_code_by_value()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for page in batch.column(0).to_pylist():
                if page and MARKED.search(page):
                    seen = set()
                    for _, text, around, inside, out in tokens(page):
                        if n := len(text.split()):
                            for name in ("", *around):
                                found = counts.setdefault(name, [0, 0, 0])
                                found[out or not inside] += n
                                found[2] += name not in seen
                                seen.add(name)
            columns = [pa.array([n[i] for n in counts.values()], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), *columns], ["label", "inside", "outside", "pages"])

    sums = (F.sum(c).alias(c) for c in ("inside", "outside", "pages"))
    counts = pages.select(html).mapInArrow(counted, "label string, inside long, outside long, pages long").groupBy("label").agg(*sums)
    odds = {r.label: log((r.inside + 1) / (r.outside + 1)) for r in counts.orderBy(F.desc("pages"), "label").limit(labels + 1).collect()}
    word = max(0.5, odds.pop("", 1.0))
    return {"": word if odds else 1.0} | {name: max(-2 * word, min(0.0, x - word)) for name, x in odds.items()}


def scores(page: list[tuple[str, str, tuple[str, ...], bool, bool]], costs: dict[str, float]) -> Iterator[float]:
    """Score of each token: above 0 for words, unless an element around them mostly stands outside articles; at most 0 for tags.

    Within an article element tags cost nothing, so no part of it is cut off.
    What is left out wherever it stands scores 0: an advert does not part an article.
    """
    word = costs[""]
    for _, text, around, inside, out in page:
        if out:
            yield 0.0
        elif text:
            worst = 0.0 if inside else min((costs.get(x, 0.0) for x in around), default=0.0)
            yield (word + worst) * len(text.split())
        else:
            yield 0.0 if inside or not around else costs.get(around[-1], 0.0)


def best_stretch(values: Iterable[float]) -> tuple[int, int]:
    """From where to where the values lie whose sum is highest; the first of equal ones, none if no sum is above 0."""
    total = best = 0.0
    start, found = 0, (0, 0)
    for i, value in enumerate(values):
        if total <= 0 < value:
            total, start = 0.0, i
        total += value
        if total > best or total == best and start == found[0] and best:
            best, found = total, (start, i + 1)
    return found


def main_text(html: str | None, costs: dict[str, float]) -> str:
    """The blocks of the best region, white space within a block made one space, joined by line ends."""
    page = list(tokens(html or ""))
    start, end = best_stretch(scores(page, costs))
    blocks: list[list[str]] = [[]]
    for name, text, _, _, out in page[start:end]:
        if text:
            if not out:
                blocks[-1].append(text)
        elif name == "br":
            blocks[-1].append(" ")
        elif name not in INLINE and blocks[-1]:
            blocks.append([])
    lines = (" ".join("".join(parts).split()) for parts in blocks)
    return "\n".join(x for x in lines if x)


def extract(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html: str = "html", costs: dict[str, float] | None = None) -> DataFrame:
    """The kept columns and ``text``, the main text of each page's whole html."""
    ship_code_by_value()
    costs = tag_costs(pages, html) if costs is None else costs
    rows = pages.select(*keep, F.col(html).alias("_html"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(x, costs) for x in batch.column("_html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), text], [*keep, "text"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_html")
    return rows.mapInArrow(extracted, f"{kinds}, text string")
