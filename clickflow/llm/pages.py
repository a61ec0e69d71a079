"""Main text of web pages by comparing each page with a neighbour on its host.

Pages of one site share their frame: menus, banners, footers. A page is paired
with the page of its host whose path is nearest, both are cut into lines, one
for each block of markup, and the lines are aligned by their longest common
subsequence. Lines that both pages have in the same order belong to the frame
and are deleted.

Markup that states what a block is has the last word. Lines inside an article's
own element are kept though other pages share them, since sites also carry copies
of an article and articles with a passage in common. And what is marked as a menu,
advert, form and the like is left out even where no other page repeats it. Only
hashes of lines move to be compared.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.alignment import in_common
from clickflow.llm.ranks import ranked
from clickflow.sources.workspace import stored

#: Pages of a host that are compared in one group, about.
GROUP = 64
#: A neighbour with this share of a page's lines is a copy and shows no frame.
#: Lines that at least half of the pages within REACH places have don't count,
#: if these are MANY pages or more.
COPY, REACH, MANY = 0.9, 16, 5

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without readable text.
SILENT = set("annotation annotation-xml button canvas datalist head iframe noscript object script select style svg template textarea title".split())
WITHIN_LINES = INLINE | SILENT | {"br"}
#: Elements, roles, and words in a class or id, that are never part of an article.
FRAME = set("aside dialog footer form menu nav search".split())
FRAME_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
FRAME_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead "
    "menu modal nav navbar navigation newsletter notice notices pagination popup promo related share sharing sidebar social sponsor sponsored "
    "subscribe subscription teaser toolbar widget".split()
)
#: Last words of class names that only say how something is laid out.
LAYOUT_WORDS = set("area bar block box button buttons container form icons items links list panel posts section signup slot stories wrap wrapper".split())

OPEN, ARTICLE, OUTSIDE = 0, 1, 2


def _names_frame(name: str) -> bool:
    """Whether the thing that a class name ends with is never part of an article:
    'user-comments' and 'share-buttons' are, 'share-price' isn't."""
    words = re.split(r"[^a-z0-9]+", name)
    while len(words) > 1 and words[-1] in LAYOUT_WORDS:
        words.pop()
    return words[-1] in FRAME_WORDS


class _Lines(HTMLParser):
    """Collects a page's lines as (text, OPEN, ARTICLE or OUTSIDE). Outside an
    article any word of a class or id can mark an element as frame. Inside, ids
    are often made from headings, so only what a class names counts. Neither
    counts for the elements numbered in ``around``; ``found`` has the numbers of
    those so marked that turned out to be around an article."""

    def __init__(self, around: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.text: list[str] = []
        self.above: list[tuple[str, int, bool, int]] = []  # tag, part, silent, number if named as frame
        self.around, self.found, self.number = around, set(), 0

    def part(self) -> int:
        return self.above[-1][1] if self.above else OPEN

    def end_line(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.lines.append((line, self.part()))
        self.text = []

    def starts_line(self, tag: str) -> bool:
        return tag not in WITHIN_LINES and tag != "math" and all(a[0] != "math" for a in self.above[-8:])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.starts_line(tag):
            self.end_line()
            for i in range(len(self.above) - 1, -1, -1):  # a block ends an open paragraph
                if self.above[i][0] == "p":
                    del self.above[i:]
                if self.above and i < len(self.above) and self.above[i][0] not in INLINE:
                    break
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        own = {k: (v or "").lower() for k, v in attrs}
        part = self.part()
        if part == ARTICLE:
            named = any(map(_names_frame, own.get("class", "").split()))
        else:
            named = not FRAME_WORDS.isdisjoint(re.split(r"[^a-z0-9]+", f"{own.get('class', '')} {own.get('id', '')}"))
        self.number += 1
        main = tag == "main" or own.get("role") == "main" or own.get("itemprop") == "articlebody"
        named = named and not main and tag not in ("html", "body") and self.number not in self.around
        # an article within another is a comment or a teaser, and so is one that is named so
        if (main or tag == "article" and not named) and all(a[0] != "article" for a in self.above):
            self.found.update(a[3] for a in self.above if a[3])
        if tag in FRAME or own.get("role") in FRAME_ROLES or named or "hidden" in own:
            # pages may be wrapped in one form, or have an article in it
            part = OPEN if tag == "form" and part == OPEN and not self.above[2:] else OUTSIDE
        elif part != OUTSIDE and (main or tag == "article"):
            part = ARTICLE
        elif tag == "header" and part == OPEN:
            part = OUTSIDE
        silent = tag in SILENT or bool(self.above and self.above[-1][2])
        if part != self.part():
            self.end_line()
        self.above.append((tag, part, silent, self.number if named else 0))

    def handle_endtag(self, tag: str) -> None:
        if self.starts_line(tag):
            self.end_line()
        for i in range(len(self.above) - 1, -1, -1):
            if self.above[i][0] == tag:
                if self.above[i][1] != (self.above[i - 1][1] if i else OPEN):
                    self.end_line()
                del self.above[i:]
                break
            if tag in INLINE and self.above[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not (self.above and self.above[-1][2]):
            self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """The lines of a page in order, each with the part of the page it is in."""

    def parsed(around: frozenset[int] = frozenset()) -> _Lines:
        parser = _Lines(around)
        parser.feed(html or "")
        parser.close()
        parser.end_line()
        return parser

    page = parsed()
    return (parsed(frozenset(page.found)) if page.found else page).lines


@dataclass
class _Page:
    """``inside``: lines that may be part of the article by the page's markup."""

    path: str
    lines: list[int]
    inside: np.ndarray


def _shared_path(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _widespread(pages: list[_Page], i: int) -> np.ndarray:
    """Lines of page i that many of the pages around it have; equal pages count once."""
    near = {tuple(p.lines) for p in pages[max(0, i - REACH) : i + REACH + 1]}
    having = Counter(line for lines in near for line in set(lines))
    return np.array([having[line] >= max(MANY, len(near) / 2) for line in pages[i].lines], dtype=bool)


def _frame(pages: list[_Page], i: int) -> np.ndarray:
    """Lines of page i that the nearest page by path has, too. ``pages`` are in
    the order of their paths, so the nearest is one of the two beside it,
    unless that one is a copy."""
    own, inside = pages[i].lines, pages[i].inside
    rest = None
    before, after = i - 1, i + 1
    while inside.any() and (before >= 0 or after < len(pages)):
        near = [_shared_path(pages[i].path, pages[k].path) if 0 <= k < len(pages) else -1 for k in (before, after)]
        other = before if near[0] >= near[1] else after
        before, after = (before - 1, after) if other == before else (before, after + 1)
        shared = in_common(own, pages[other].lines)
        if shared[inside].mean() < COPY:
            return shared
        if rest is None:
            rest = inside & ~_widespread(pages, i)
        if rest.any() and shared[rest].mean() < COPY:
            return shared
    return np.zeros(len(own), dtype=bool)


def _shared_lines(rows: pd.DataFrame) -> pd.DataFrame:
    """The lines to delete from each page that has any: those it shares, unless
    they are in an article's own element."""
    rows = rows.sort_values("place", ignore_index=True)
    pages = [_Page(p, h.tolist(), np.asarray(i, dtype=bool)) for p, h, i in zip(rows["path"], rows["hashes"], rows["inside"])]
    found = [(rows["row"][i], _frame(pages, i) & pages[i].inside & (not rows["marked"][i])) for i in np.flatnonzero(rows["own"])]
    return pd.DataFrame([f for f in found if f[1].any()], columns=["row", "shared"])


LINES = "struct<lines: array<string>, hashes: array<bigint>, inside: array<boolean>, marked: boolean>"
ARROW_LINES = pa.struct([("lines", pa.list_(pa.string())), ("hashes", pa.list_(pa.int64())), ("inside", pa.list_(pa.bool_())), ("marked", pa.bool_())])


def _hashed_lines(html: str | None) -> dict:
    """A page's lines and their hashes. ``inside``: those in an article if there is
    one (then the page is ``marked``), else those that aren't outside."""
    lines = page_lines(html)
    marked = any(part == ARTICLE for _, part in lines)
    hashes = [xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) - (1 << 63) for line, _ in lines]
    inside = [part == (ARTICLE if marked else OPEN) for _, part in lines]
    return {"lines": [line for line, _ in lines], "hashes": hashes, "inside": inside, "marked": marked}


def _found_lines(html: pa.Array) -> pa.Array:
    return pa.array([_hashed_lines(h.as_py()) for h in html], ARROW_LINES)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", group: int = GROUP) -> DataFrame:
    """The main text of each row of ``pages``: ``page_id``, ``url``, ``text`` with
    a line for each block, and its length ``n_chars``.

    Character references are decoded and white space within a block becomes one
    space. A null or empty page has an empty text. The pages of a host are
    compared in the order of their paths, in ranges of ``group`` pages, each of
    which also gets the REACH pages before and after it, so that the nearest pages
    are always there. Pages without a host form one host. A page that is alone on its
    host, or has only copies beside it, loses no shared lines. A page whose markup
    names an article or main part has the whole text of that part.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    host, path = F.regexp_extract(url, r"^[^/?#]*//([^/?#]*)", 1), F.regexp_replace(url, r"^[^/]*//[^/?#]*", "")
    found = F.arrow_udf(_found_lines, LINES).asNondeterministic()(html_col)  # so that Spark runs it once a row
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"), found.alias("found"))
    rows = stored(rows.select("page_id", "url", "host", "path", "found.*", F.monotonically_increasing_id().alias("row")), "page-lines", compression="zstd")

    places = ranked(rows.select("host", "path", "row", "hashes", "inside", "marked"), "host", "path", "row", name="page-order")
    number = lambda place: F.floor(place / group)
    place = F.col("place")
    dealt = F.explode(F.sequence(number(F.greatest(place - REACH, F.lit(0))), number(place + REACH)))
    places = places.select("*", dealt.alias("dealt")).withColumn("own", F.col("dealt") == number(place))
    shared = places.groupBy("host", "dealt").applyInPandas(_shared_lines, "row long, shared array<boolean>")
    # once stored, their size is known, and if they are few the texts don't move
    rows = rows.join(stored(shared, "shared-lines"), "row", "left")
    kept = F.filter("lines", lambda line, i: F.get("inside", i) & ~F.coalesce(F.get("shared", i), F.lit(False)))
    text = F.array_join(kept, "\n")
    return rows.select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))


def page_texts(spark, tables: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return main_text(spark.read.parquet(f"{tables}/pages.parquet"))
