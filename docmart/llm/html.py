"""Main text of web pages by the distribution of text over lines.

A page becomes lines, one per block element.  Markup counts for nothing, and so does
the text of menus, forms, adverts and other furniture, which leaves empty lines.
Text lengths are summed over a sliding window of lines: the main text begins where
that sum surges and ends where it dives for good.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.tables import read_table

WINDOW = 3
# A window of lines belongs to the text from this many characters on.
SURGE = 80

OPENING = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][^\s/>]*)|[!?])")
# Only a value that starts with a quote mark is quoted.  Nothing here is ever read twice.
ATTRIBUTES = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements whose content is not text of the page.
RAW = set("script style noscript template iframe object svg annotation annotation-xml textarea title".split())
# Page furniture by element.  A header inside an article belongs to the article.
FURNITURE = set("nav footer aside form menu dialog button select head header".split())
# Page furniture by a word of its class, id or role.
FURNITURE_NAMES = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disclaimer disqus footer gdpr header login menu modal nav
    navbar navigation newsletter notice notices pagination popup promo promoted promotion related replies search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Words that go with those.  Inside an article a longer name marks furniture only if it has no other
# words: "share-buttons" does, "search-engines" is a topic.
COMPANIONS = set(
    """area articles bar block box button buttons container content form icons inner item items label left link
    links list panel post posts right section slot title top unit wrap wrapper""".split()
)
BLOCKS = set(
    """address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4
    h5 h6 hgroup hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that start inside an open one and end it: which they end, and what shields it.
TABLE = {"table"}
SCOPE = set("table caption td th html".split())
CONTAINERS = (BLOCKS | FURNITURE) - {"address", "p"}
ENDS: dict[str, list[tuple[set[str], set[str]]]] = {
    "li": [({"li"}, CONTAINERS - {"div", "li"})],
    **dict.fromkeys(("dd", "dt"), [({"dd", "dt"}, CONTAINERS - {"div", "dd", "dt"})]),
    **dict.fromkeys(("td", "th"), [({"td", "th", "caption"}, TABLE)]),
    "tr": [({"tr", "caption"}, TABLE)],
    **dict.fromkeys(("tbody", "thead", "tfoot"), [({"tbody", "thead", "tfoot", "caption"}, TABLE)]),
    "option": [({"option"}, {"select"})],
}
for _tag in (BLOCKS | FURNITURE) - set("body html caption tbody td tfoot th thead tr legend button select head".split()):
    ENDS[_tag] = [*ENDS.get(_tag, []), ({"p"}, SCOPE | {"button"})]
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# An end tag of these ends only the element itself, not what is still open in it.
LOOSE = set("a b big code em font form i nobr s small strike strong tt u".split())
IN_HEAD = set("base link meta head html".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ("body", "html", "article", "main"):
        return False
    if tag in FURNITURE:
        return not (tag == "header" and in_article)
    for kind, *value in NAMES.findall(attributes) if "=" in attributes else ():
        if tag in HEADINGS and kind.lower() == "id":
            continue  # made from the heading's own words
        for name in "".join(value).lower().split():
            words = {w for w in re.split(r"[_-]+", name) if w and not w.isdigit()}
            found = words & FURNITURE_NAMES
            if found and not (in_article and (found == {"header"} or words - found - COMPANIONS)):
                return True
    return False


def tags(page: str, at: int, quotes: bool) -> tuple[int, int, bool, str, str, bool] | None:
    """The next tag or comment from ``at`` on: start, end, whether it closes, name, attributes and ``quotes``.

    Comments have no name.  A tag that only ends inside a quoted value ends at the first ``>``, and quotes
    mean nothing from there on.  Where no tag ends any more there is none.
    """
    m = OPENING.search(page, at)
    if m is None:
        return None
    if m[1]:
        end = page.find("-->", m.end())
        return m.start(), end + 3 if end >= 0 else len(page), False, "", "", quotes
    inside = ATTRIBUTES.match(page, m.end()) if quotes and m[3] else None
    if inside:
        return m.start(), inside.end(), bool(m[2]), m[3].lower(), inside[1], quotes
    end = page.find(">", m.end())
    if end < 0:
        return None
    return m.start(), end + 1, bool(m[2]), (m[3] or "").lower(), page[m.end() : end], quotes and not m[3]


def _cut_by_start(opened: list[str], count: Counter[str], tag: str) -> int:
    """How many of the open elements stay open when ``tag`` starts."""
    left = len(opened)
    if left and opened[-1] == "head" and tag not in IN_HEAD:
        return left - 1
    for ended, shields in ENDS.get(tag, ()):
        if not any(count[t] for t in ended):
            continue
        for i in range(left - 1, -1, -1):
            if opened[i] in ended:
                left = i
                break
            if opened[i] in shields:
                break
    return left


def _cut_by_end(opened: list[str], count: Counter[str], tag: str) -> slice:
    """The open elements that the end tag of ``tag`` ends; none if it has no start."""
    ended = HEADINGS if tag in HEADINGS else {tag}
    if not any(count[t] for t in ended):
        return slice(0, 0)
    if tag in ("table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption"):
        shields = TABLE
    elif tag == "li":
        shields = SCOPE | {"ul", "ol"}
    elif tag in LOOSE or tag in BLOCKS or tag in FURNITURE:
        shields = SCOPE
    else:
        shields = CONTAINERS | {"p"}
    for i in range(len(opened) - 1, -1, -1):
        if opened[i] in ended:
            return slice(i, i + 1 if tag in LOOSE else None)
        if opened[i] in shields:
            break
    return slice(0, 0)


def lines(page: str) -> list[tuple[str, bool, int]]:
    """Blocks in page order: text, whether an article or main element holds it, and characters in links."""
    out: list[tuple[str, bool, int]] = []
    text: list[str] = []
    linked = at = article = link = 0
    opened: list[str] = []
    count: Counter[str] = Counter()
    skip = -1  # place of the furniture element we are in among the open ones

    def end_line() -> None:
        nonlocal linked
        words = " ".join(unescape("".join(text)).split())
        if words:
            out.append((words, article > 0, linked))
        text.clear()
        linked = 0

    def close(gone: slice) -> None:
        nonlocal skip
        first, last, _ = gone.indices(len(opened))
        if first >= last:
            return
        count.subtract(opened[gone])
        del opened[gone]
        if first <= skip < last:
            skip = -1
            out.append(("", False, 0))
        elif last <= skip:
            skip -= last - first

    quotes = True
    while (found := tags(page, at, quotes)) is not None:
        start, end, closing, tag, attributes, quotes = found
        if skip >= 0 and opened[-1] == "head" and not page[at:start].isspace() and start > at:
            close(slice(len(opened) - 1, None))
        if skip < 0:
            text.append(page[at:start])
            linked += (start - at) * (link > 0)
        at = end
        if not tag:
            continue
        if tag in RAW and not closing and not attributes.endswith("/"):
            stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = stop.end() if stop else len(page)
            continue
        if closing:
            gone = _cut_by_end(opened, count, tag)
            within = skip >= 0 and (gone.start >= skip or gone.stop == 0)
            close(gone)
        else:
            close(slice(_cut_by_start(opened, count, tag), None))
            if tag == "a":
                close(_cut_by_end(opened, count, tag))
            if tag not in VOID and tag not in RAW and not (tag == "form" and tag in opened):
                opened.append(tag)
                count[tag] += 1
                if skip < 0 and _is_furniture(tag, attributes, article > 0):
                    end_line()
                    skip = len(opened) - 1
            within = skip >= 0
        if within:
            continue
        if tag in BLOCKS:
            end_line()
            if tag in ("article", "main"):
                article = max(0, article + (-1 if closing else 1))
        elif tag == "br":
            text.append(" ")
        elif tag == "a":
            link = max(0, link + (-1 if closing else 1))
    if skip < 0 or opened[-1] == "head":
        text.append(page[at:])
    end_line()
    return out


def main_text(page: str) -> str:
    """The page's main text, its blocks joined by blank lines; empty if there is none.

    A line weighs as much as its text outside links, and a window has to reach ``SURGE``
    characters; a page whose longest window stays below keeps all its lines.  Lines in an
    article or main element reach that by themselves, and short ones around them are left
    out, unless the page has more text outside such elements than inside.  Without such
    elements, short lines next to the text belong to it up to the next furniture or link list.
    """
    blocks = lines(page)
    weight = np.array([max(0, len(t) - linked) for t, _, linked in blocks], np.int64)
    inside = np.array([bool(t) and marked for t, marked, _ in blocks], bool)
    trusted = inside.any() and sum(len(t) for t, marked, _ in blocks if marked) >= weight[~inside].sum()
    if trusted:
        weight[inside] = np.maximum(weight[inside], SURGE)
    if not weight.any():
        return ""
    window = np.convolve(weight, np.ones(WINDOW, np.int64))[: len(weight)]  # each line with those before it
    high = np.flatnonzero(window >= (1 if window.max() < SURGE else SURGE))
    surge, dive = max(0, high[0] - WINDOW + 1), high[-1]
    edge = SURGE if trusted else 1
    while weight[surge] < edge:
        surge += 1
    while weight[dive] < edge:
        dive -= 1
    if not trusted:
        plain = [2 * w > len(t) for w, (t, _, _) in zip(weight.tolist(), blocks, strict=True)]
        while surge > 0 and plain[surge - 1]:
            surge -= 1
        while dive + 1 < len(blocks) and plain[dive + 1]:
            dive += 1
    return "\n\n".join(t for t, _, _ in blocks[surge : dive + 1] if t)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; a null or empty page has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            text = pa.array([main_text(h.as_py() or "") for h in b.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), text], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages with its length in code points."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
