"""Main text of web pages, by differencing neighbouring pages of a site.

Pages near each other in a site's URL order share its template.  Lines that
neighbours have in common, in the same order, are the template's and go.  Among
the rest, markup that names its purpose is a hint: menus, forms and adverts go,
and an article that holds most of the text is all that stays.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ASIDE = frozenset("nav header footer aside form button select dialog menu".split())
LEFT_OPEN = frozenset(["p", "li"])  # their end tag is often left out
ARTICLE = frozenset(["article", "main"])
BESIDE = 2  # neighbours on each side
PLACES_PER_LINE = 50  # pairs of equal lines, for each line of two pages, from which repeats are compared by bits
NEAR_COPY = 0.8  # share of an article's text from which another page holds the same article
#: Class names, ids and roles that mark an element as something beside the article; each part of a name must say so.
_OTHER = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav\w*|newsletter"
    r"|notice|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
)
PURPOSE = re.compile(rf"{_OTHER}(?:[-_]+{_OTHER})*", re.IGNORECASE)
COMMENTS = re.compile(r"comments?|disqus|replies", re.IGNORECASE)
NAMES = re.compile(r"(?<![^\s\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


UNSEEN = re.compile(r"<!--|<(?:script|style|noscript|template|svg|iframe|textarea|title)\b", re.IGNORECASE)  # begins what MARKUP takes whole
SEEN_AGAIN = re.compile(r"(?:-->|</\w+\s*>)\Z")


class Line(NamedTuple):
    text: str
    in_article: bool
    asides: tuple[int, ...] = ()  # elements around it that state another purpose; below 0 for readers' comments


def _purpose(attributes: str) -> int:
    """1 for something beside the article, -1 for readers' comments, otherwise 0."""
    names = [name for found in NAMES.finditer(attributes) for name in (found[1] or found[2] or found[3] or "").split() if PURPOSE.fullmatch(name)]
    return 0 if not names else -1 if any(COMMENTS.fullmatch(name) for name in names) else 1


def lines_of(page: str | None) -> list[Line]:
    """A page's text blocks in order, each with the elements around it that state another purpose.

    An article and what encloses it are never such elements.
    """
    out: list[Line] = []
    held: list[tuple[str, tuple[int, ...]]] = []
    open_tags: list[tuple[str, int, int]] = []  # name, its number as an aside, and that number once an article began inside
    asides: tuple[int, ...] = ()
    around: set[int] = set()
    article = at = 0

    def close() -> None:
        for inside in dict.fromkeys(x for _, x in held):
            text = " ".join(html.unescape("".join(part for part, x in held if x == inside)).split())
            if text:
                out.append(Line(text, article > 0, inside))
        held.clear()

    page = page or ""
    tags_end = page.rfind(">") + 1  # no tag ends after it, so none is looked for
    hidden = False  # whether the last tag's text runs on after that
    for tag in MARKUP.finditer(page, 0, tags_end):
        if tag.start() > at:
            held.append((page[at : tag.start()], asides))
        at = tag.end()
        hidden = at == tags_end and bool(UNSEEN.match(tag[0])) and not SEEN_AGAIN.search(tag[0])
        name = (tag[3] or tag[6] or "").lower()
        if not name:
            continue
        ends, attributes = tag[2] or tag[5], tag[4] or tag[7] or ""
        if name == "br":
            held.append((" ", asides))
        if name not in INLINE:
            close()
        purpose = 0 if ends or not attributes or name in ARTICLE or name in ("html", "body") else _purpose(attributes)
        if name in VOID or name in INLINE and not purpose and not ends:
            continue
        if ends:
            if any(name == x[0] for x in open_tags):
                while open_tags:
                    closed, _, holds_article = open_tags.pop()
                    article -= closed in ARTICLE
                    if closed == name:
                        around.add(holds_article)
                        break
                asides = tuple(x[1] for x in open_tags if x[1])
            continue
        if name in ARTICLE and not article:
            open_tags = [(x, 0, aside or holds_article) for x, aside, holds_article in open_tags]
            asides = ()
        if attributes.endswith("/"):
            continue
        if name in LEFT_OPEN and open_tags and open_tags[-1][0] in LEFT_OPEN:
            open_tags.pop()
            asides = tuple(x[1] for x in open_tags if x[1])
        if not purpose and name in ASIDE and not (name == "header" and article):
            purpose = 1
        if purpose or name not in LEFT_OPEN:
            open_tags.append((name, purpose * at, 0))
            asides += (purpose * at,) if purpose else ()
            article += name in ARTICLE
    ending = UNSEEN.search(page, tags_end)
    held.append(("" if hidden else page[at : ending.start() if ending else None], asides))
    close()
    return [line._replace(asides=tuple(x for x in line.asides if x not in around)) if line.asides else line for line in out]


def without_asides(lines: list[Line]) -> list[Line]:
    """The lines outside elements that state another purpose.

    An element that holds most of the text is the page's content whatever it
    is called, unless an article beside it has as many lines or it holds the
    comments on one.
    """
    size, count, in_article = Counter(), Counter(), Counter()
    for line in lines:
        for x in (0, *line.asides):
            size[x] += len(line.text)
            count[x] += 1
            in_article[x] += line.in_article
    content = set()
    for x in size:
        beside = in_article[0] - in_article[x]
        if 2 * size[x] > size[0] and (not beside or x > 0 and count[x] > beside):
            content.add(x)
    return [line for line in lines if content.issuperset(line.asides)]


def _grown(page: list[str], other: list[str]) -> int:
    """For the whole of `page` against each start of `other`: a bit where the longest common subsequence grows.

    All starts of `other` are advanced at once by additions on one large
    number, so repeated lines cost nothing extra.
    """
    places = defaultdict(list)
    for i, text in enumerate(other):
        places[text].append(i)
    often = {}
    for text, found in places.items():
        if len(found) > 64:
            bits = np.zeros(len(other), np.uint8)
            bits[found] = 1
            often[text] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    full = state = (1 << len(other)) - 1
    for text in page:
        met = state & (often[text] if text in often else sum(1 << i for i in places.get(text, ())))
        state = ((state + met) | (state - met)) & full
    return ~state & full


def _common_repeats(page: list[str], other: list[str], at: int = 0) -> set[int]:
    """Places (from `at` on) of a longest common subsequence, found by halving `page`."""
    if not page or not other:
        return set()
    if len(page) == 1:
        return {at} if page[0] in other else set()
    half = len(page) // 2
    count = lambda bits: np.cumsum(np.unpackbits(np.frombuffer(bits.to_bytes(len(other) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(other)], dtype=np.int64)
    before = np.concatenate([[0], count(_grown(page[:half], other))])
    after = np.concatenate([[0], count(_grown(page[half:][::-1], other[::-1]))])[::-1]
    cut = int(np.argmax(before + after))
    return _common_repeats(page[:half], other[:cut], at) | _common_repeats(page[half:], other[cut:], at + half)


def shared_lines(page: list[Line], other: list[Line]) -> set[int]:
    """Places in `page` of a longest common subsequence of the two pages' lines.

    Lines that repeat often in both pages are compared by bits, all others by
    their places.
    """
    own, theirs = [x.text for x in page], [x.text for x in other]
    in_own, in_theirs = Counter(own), Counter(theirs)
    if sum(n * in_theirs[text] for text, n in in_own.items()) > PLACES_PER_LINE * (len(own) + len(theirs)):
        kept = [i for i, text in enumerate(own) if text in in_theirs]
        return {kept[i] for i in _common_repeats([own[i] for i in kept], [x for x in theirs if x in in_own])}
    places = defaultdict(list)
    for i in range(len(theirs) - 1, -1, -1):
        places[theirs[i]].append(i)
    tails: list[int] = []
    chain: list[tuple] = []  # of each length: place in `page`, the chain before it
    for i, text in enumerate(own):
        for j in places.get(text, ()):
            n = bisect_left(tails, j)
            link = (i, chain[n - 1] if n else None)
            tails[n : n + 1], chain[n : n + 1] = [j], [link]
    found, link = set(), chain[-1] if chain else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(page: list[Line], neighbours: list[list[Line]]) -> str:
    """The lines that few neighbours share, of the article alone if it holds most of them.

    A line goes if at least half of the neighbours share it, and one inside an
    article if more than half and at least two do, since articles quote each
    other.  Copies show nothing of the template, nor do near copies of an article.
    """
    texts = [line.text for line in page]
    length = sum(len(line.text) for line in page if line.in_article)
    shared, others = Counter(), [0, 0]  # other pages to judge lines outside and inside articles by
    for other in neighbours:
        if [x.text for x in other] == texts:
            continue
        found = shared_lines(page, other)
        near_copy = sum(len(texts[i]) for i in found if page[i].in_article) > NEAR_COPY * length
        shared.update(i for i in found if not (near_copy and page[i].in_article))
        others[0] += 1
        others[1] += not near_copy
    enough = max(1, (others[0] + 1) // 2), max(2, others[1] // 2 + 1)
    own = without_asides([line for i, line in enumerate(page) if shared[i] < enough[line.in_article]])
    article = [line for line in own if line.in_article]
    if 2 * sum(len(line.text) for line in article) > sum(len(line.text) for line in own):
        own = article
    return "\n\n".join(line.text for line in own)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in site and URL order; each page is compared with the ones beside it."""
    near: deque[tuple] = deque()  # (site, row, lines) of the pages around the next one to finish
    at = 0  # its place among them
    done: list[tuple] = []

    def finish() -> None:
        nonlocal at
        site, row, lines = near[at]
        beside = [x[2] for i, x in enumerate(near) if i != at and site is not None and x[0] == site]
        done.append((*row, main_text(lines, beside)))
        at += 1
        if at > BESIDE:
            near.popleft()
            at -= 1

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (id_kind, pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], ["id", "url", "text"])

    id_kind = pa.int64()
    for batch in batches:
        id_kind = batch.schema.field("id").type
        for site, key, url, page in zip(*(batch.column(c).to_pylist() for c in ("site", "id", "url", "html")), strict=True):
            near.append((site, (key, url), lines_of(page)))
            if len(near) > at + BESIDE:
                finish()
        yield batch_of(done)
        done.clear()
    while at < len(near):
        finish()
    yield batch_of(done)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page.

    Returns one row per input row: the id, the url, text (blocks joined by
    blank lines; empty if there are none, or if the html is null) and n_chars
    (its code points).  Pages are sorted by host and path into ranges, so a
    large site is spread over many tasks; each page is compared with the two
    before and the two after it in its range and site.  A page without a url has
    no neighbours.  Other columns are ignored.
    """
    url = F.col(url_col)
    site = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_replace(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*|[?#].*$", "")
    rows = pages.select(site.alias("site"), path.alias("path"), F.col(id_col).alias("id"), url.alias("url"), F.col(html_col).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    ordered = rows.repartitionByRange("site", "path", "id").sortWithinPartitions("site", "path", "id")
    found = ordered.mapInArrow(_texts, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
