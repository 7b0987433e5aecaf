"""Main text of web pages by a maximum-scoring run of words and tags.

Words score positive and tags negative; what a tag costs is learned from pages
whose main text is marked by an ``article`` element.  One linear scan finds the
run with the highest total: menus and footers are short words between many
tags.  The element that holds this run is the main text, as a whole, so that a
table or a short last line inside it is not lost.  Elements that never hold
main text are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a tag (slash, name, attributes) or another declaration.  A quote opens only after an equals sign.
#: No part ever gives back what it has read, so each character is read once, also where the end is missing.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>"'][^\s>]*+)?+)*+)>?+
    |<[!?/][^>]*+>?+""",
    re.DOTALL | re.VERBOSE,
)
#: Elements whose content is no markup, with the end tag of each.
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?+", re.IGNORECASE) for name in ("script", "style", "textarea", "title", "xmp")}
_NAMES = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*+=\s*+(?:"([^"]*+)|'([^']*+)|([^\s>"']++))""", re.IGNORECASE)

#: Elements without main text.
_ASIDE = set("aside button dialog footer form head iframe menu nav noscript object select svg template".split())
#: Words that name an element without main text when a name in its class, id or role ends with one.
_ASIDE_WORDS = set(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disclaimer disqus footer menu nav navbar navigation newsletter notice notification popup promo"
    " related replies respond share sharing sidebar signup social sponsor sponsored subscribe warning".split()
)
#: Words that may follow these: "comment-list" or "ad-slot", but not "comments-open".
_CONTAINER_WORDS = set(
    "area articles bar block box buttons container form inner item items links list outer panel posts section slot thread unit"
    " widget wrap wrapper".split()
)
#: First words of names that tell about a page's state: "no-sidebar" is not a sidebar.
_STATE_WORDS = set("has hide is no show with without".split())
#: Elements that don't end a block of text.
_INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
#: Elements without an end tag.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Open elements that the start of a block ends, and the elements around which they stay open.
_PARAGRAPH_END = ({"p"}, set("button caption object table td th".split()))
#: The same for elements whose start ends others.
_OPTIONAL_ENDS = {
    "li": [({"li"}, {"ul", "ol", "menu"}), _PARAGRAPH_END],
    **dict.fromkeys(("dt", "dd"), [({"dt", "dd"}, {"dl"}), _PARAGRAPH_END]),
    **dict.fromkeys(("td", "th"), [({"td", "th"}, {"table", "tr"})]),
    "tr": [({"tr"}, {"table"})],
    "option": [({"option"}, {"select"})],
}

#: Elements that text consists of. Where nothing was learned about a tag, these are cheap and all others dear.
_TEXT_ELEMENTS = _INLINE | set("blockquote br dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre td th tr ul".split())
_TEXT_COST, _OTHER_COST = 0.5, 4.0
#: Elements that hold a part of a text rather than a whole one.  A table cell can hold a whole one.
_TEXT_PARTS = _TEXT_ELEMENTS - {"td", "th", "tr"}
#: Elements nested deeper belong to the one around them; pages with very many unclosed tags would take too long otherwise.
_MAX_DEPTH = 256


def _ends_implied(name: str, opened: list[tuple[str, int, bool]], count: Counter[str]) -> int:
    """How many of the ``opened`` elements stay open when an element called ``name`` starts; some end tags are optional."""
    for ended, within in _OPTIONAL_ENDS.get(name, [_PARAGRAPH_END] if name not in _INLINE and name not in _VOID else []):
        if any(count[e] for e in ended):
            for k in range(len(opened) - 1, -1, -1):
                if opened[k][0] in ended:
                    return k
                if opened[k][0] in within:
                    break
    return len(opened)


def _names_aside(name: str) -> bool:
    """Whether a name such as "wp-ads", "site_footer2" or "comment-list" is that of an element without main text."""
    words = [w for w in re.split(r"[-_\d]+", name.lower()) if w]
    if not words or words[0] in _STATE_WORDS:
        return False
    while len(words) > 1 and words[-1] in _CONTAINER_WORDS:
        words.pop()
    return words[-1] in _ASIDE_WORDS


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element looks like one without main text, by its tag or a name in its class, id or role."""
    if name in ("html", "body", "main"):
        return False
    if name in _ASIDE or (name == "header" and not in_article):
        return True
    return any(_names_aside(n) for found in _NAMES.findall(attributes) for n in "".join(found).split()) if attributes else False


class _Element(NamedTuple):
    name: str
    #: The element reaches from this piece to the one before ``end``.
    first: int
    end: int
    aside: bool


def _parse(page: str) -> tuple[list[tuple[str, str]], list[_Element]]:
    """The pieces of ``page`` and its elements.

    A piece is (tag name, "") for a tag, with a slash before the name of an
    end tag, or ("", text) for a stretch of text.  What a missing end leaves
    open reaches to the end of the page.
    """
    pieces: list[tuple[str, str]] = []
    elements: list[_Element] = []
    opened: list[tuple[str, int, bool]] = []
    count: Counter[str] = Counter()
    # Start tags below the greatest depth open no element, and their end tags close none.
    too_deep: Counter[str] = Counter()

    def close(down_to: int, end: int) -> None:
        while len(opened) > down_to:
            name, first, aside = opened.pop()
            count[name] -= 1
            elements.append(_Element(name, first, end, aside))

    at = 0
    while m := _MARKUP.search(page, at):
        if m.start() > at:
            pieces.append(("", page[at : m.start()]))
        at = m.end()
        name, attributes = (m[2] or "").lower(), m[3] or ""
        if not name:
            continue
        if m[1]:
            if too_deep[name]:
                too_deep[name] -= 1
                continue
            k = len(opened) - 1 if count[name] else -1
            while k >= 0 and opened[k][0] != name:
                # The end of an inline element ends no block around it.
                k = -1 if name in _INLINE and opened[k][0] not in _INLINE else k - 1
            if k >= 0:
                close(k + 1, len(pieces))
            pieces.append(("/" + name, ""))
            if k >= 0:
                close(k, len(pieces))
            continue
        is_closed = attributes.endswith("/") and attributes[-2:-1] in ("", " ", "\t", "\n", '"', "'")
        if name in _RAW:
            if not is_closed:
                end = _RAW[name].search(page, at)
                at = end.end() if end else len(page)
            continue
        close(_ends_implied(name, opened, count), len(pieces))
        if name not in _VOID and not is_closed:
            if len(opened) < _MAX_DEPTH:
                opened.append((name, len(pieces), _is_aside(name, attributes, count["article"] > 0)))
                count[name] += 1
            else:
                too_deep[name] += 1
        pieces.append((name, ""))
    if at < len(page):
        pieces.append(("", page[at:]))
    close(0, len(pieces))
    return pieces, elements


def _is_main(pieces: list[tuple[str, str]], elements: list[_Element], words: list[int]) -> list[bool]:
    """Whether each piece lies outside all asides; ``words`` counts the words before each piece.

    An element that holds the longest article is no aside, whatever its name,
    nor is one with most of the words where no article outside it is marked.
    """
    inside = lambda e: words[e.end] - words[e.first]
    article = max((e for e in elements if e.name == "article"), key=inside, default=None)
    first, end = (article.first, article.end) if article else (0, len(pieces))
    main, done = [True] * len(pieces), 0
    for e in sorted((e for e in elements if e.aside), key=lambda e: (e.first, -e.end)):
        holds_article = article is not None and e.first <= first and end <= e.end
        holds_most = 2 * inside(e) > words[-1] and first <= e.first and e.end <= end
        if e.first >= done and not holds_article and not holds_most:
            main[e.first : e.end] = [False] * (e.end - e.first)
            done = e.end
    return main


def _best_run(pieces: list[tuple[str, str]], main: list[bool], words: list[int], costs: dict[str, float]) -> tuple[int, int]:
    """First piece and piece after the last of the run outside asides that scores highest."""
    best, run, start, span = 0.0, 0.0, 0, (0, 0)
    for i, (tag, _) in enumerate(pieces):
        if not main[i]:
            continue
        if tag:
            name = tag.lstrip("/")
            run -= costs.get(name, _TEXT_COST if name in _TEXT_ELEMENTS else _OTHER_COST)
        else:
            run += words[i + 1] - words[i]
        if run > best:
            best, span = run, (start, i + 1)
        elif run <= 0:
            run, start = 0.0, i + 1
    return span


def _region(span: tuple[int, int], elements: list[_Element], words: list[int], n_pieces: int) -> tuple[int, int]:
    """The element that the best run stands for: an article with half of its words, or else the smallest with nearly all.

    Paragraphs, lists and the like are parts of a text, so the element around them is taken.
    """
    start, stop = span
    shared = lambda e: words[min(stop, e.end)] - words[max(start, e.first)] if e.first < stop and start < e.end else 0
    total = words[stop] - words[start]
    articles = [e for e in elements if e.name == "article" and 2 * shared(e) >= total]
    if articles:
        found = max(articles, key=lambda e: e.end - e.first)
    else:
        holding = (e for e in elements if e.name not in _TEXT_PARTS and 10 * shared(e) >= 9 * total)
        found = min(holding, key=lambda e: e.end - e.first, default=_Element("", 0, n_pieces, False))
    return found.first, found.end


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The main text of ``page``: its blocks, one per line."""
    pieces, elements = _parse(page or "")
    words = list(accumulate((len(text.split()) for _, text in pieces), initial=0))
    main = _is_main(pieces, elements, words)
    span = _best_run(pieces, main, words, costs)
    if span[0] == span[1]:
        return ""
    first, end = _region(span, elements, words, len(pieces))
    blocks, block = [], []
    for i in range(first, end + 1):
        tag, text = pieces[i] if i < end else ("p", "")
        if not tag:
            if main[i]:
                block.append(html.unescape(text))
        elif tag == "br":
            block.append(" ")
        elif tag.lstrip("/") not in _INLINE:
            blocks.append(" ".join("".join(block).split()))
            block = []
    return "\n".join(b for b in blocks if b)


def _tag_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, bool]] = Counter()
    for batch in batches:
        for page in batch.column(0).to_pylist():
            inside = False
            pieces, elements = _parse(page)
            words = list(accumulate((len(text.split()) for _, text in pieces), initial=0))
            for tag, _ in compress(pieces, _is_main(pieces, elements, words)):
                if tag.lstrip("/") == "article":
                    inside = tag == "article"
                elif tag:
                    counts[tag.lstrip("/"), inside] += 1
    rows = [(tag, inside, n) for (tag, inside), n in counts.items() if len(tag) < 30]
    yield pa.RecordBatch.from_pylist([dict(zip(("tag", "inside", "n"), r, strict=True)) for r in rows], pa.schema([("tag", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))


def learn_tag_costs(pages: DataFrame, max_pages: int = 5000) -> dict[str, float]:
    """What each tag costs, from those of ``max_pages`` pages (page_id, html) that mark their main text with an ``article`` element.

    Tags seen inside main text are cheap, those seen around it dear.  Tags that are too rare keep a fixed cost of their kind.
    """
    # The same pages in every run, spread over the whole table.
    sample = pages.select("page_id").where("page_id is not null").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)
    marked = pages.join(F.broadcast(sample), "page_id", "left_semi").select("html")
    marked = marked.where("html ilike '%<article%' and length(html) < 1000000")
    counted = marked.mapInArrow(_tag_counts, "tag string, inside boolean, n long").groupBy("tag").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")
    )
    # The most frequent tags only: made-up tag names would otherwise grow with the pages.
    rows = counted.where("n >= 20").orderBy(F.desc("n"), "tag").limit(500).collect()
    return {r["tag"]: min(12.0, max(0.05, math.log((r["n"] + 1) / (r["inside"] + 1)) * 3)) for r in rows}


def extract_main_text(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    Null, empty and text-free pages give an empty text.  Elements, comments
    and tags left open reach to the end of the page.  Repeated rows give repeated results; an
    empty table gives no rows.
    """

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page.as_py(), costs) for page in batch.column(2)]
            columns = [*batch.columns[:2], pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())]
            yield pa.record_batch(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        texts, "page_id long, url string, text string, n_chars long"
    )
