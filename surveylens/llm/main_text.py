"""Extract the main text of web pages by their text-to-tag ratio.

A page is read as a stream of parser events and cut into blocks, the lines
that a reader sees.  Blocks of an article hold much text for few tags, menus
the reverse.  The ratios are smoothed over neighbouring blocks and split into
two clusters.  The high ones show which part of the page is the article, and
whether a part with a doubtful mark, such as a form around the whole page or
a section named after related work, belongs to it.  All blocks of the article
are kept, short paragraphs too, but for link lists and what is clearly marked as
another kind of content.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.llm.text import read

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | {"p"}
CONTAINERS = frozenset("article blockquote body center div form header main section table tbody td".split())
SKIPPED = frozenset("aside audio button canvas dialog footer iframe input label legend map menu nav noscript object option "
                    "script select style svg template textarea title video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that say nothing about the text beside them.
UNCOUNTED = frozenset("base body head html link meta".split())
OTHER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu navigation search".split())
#: Words in a class or id that mark something other than the article.
OTHER_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo promoted related "
                        "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside them without changing what they mark.
PLACE_NAMES = frozenset("area article articles bar block bottom box button buttons container footer form global group icons inner "
                        "item items left link links list main outer page panel post posts primary right secondary section site "
                        "slot stories top unit wrap wrapper".split())
SITE_HEADERS = frozenset("global-header header main-header masthead site-header top-header topbar".split())
#: So many links in a row are a menu.
MENU_LINKS = 3


class Block(NamedTuple):
    text: str
    tags: int
    parts: tuple[int, ...]  # numbers of the open containers, outermost first
    is_prose: bool  # a heading or paragraph
    links: int
    link_chars: int


def mark(names: Iterable[str]) -> str:
    """What class names or an id say of a part: ``other`` content, ``doubtful``, or nothing."""
    found = ""
    for name in names:
        words = {w for w in re.split(r"[^a-z]+", name) if w}
        if words & OTHER_NAMES and not words & {"has", "no", "with"}:
            if words <= OTHER_NAMES | PLACE_NAMES:
                return "other"
            found = "doubtful"
    return found


class _Blocks(HTMLParser):
    """Collects the blocks of a page outside of what is clearly marked as other content."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.named: dict[str, list[int]] = {"article": [], "main": [], "form": [], "doubtful": []}
        self.open: list[tuple[str, int, bool]] = []  # tag, number, whether its content is left out
        self.left_out = self.n_open = self.tags = self.links = self.link_chars = 0
        self.text: list[str] = []
        self.is_prose = self.in_link = False

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(text, self.tags, tuple(n for _, n, _ in self.open), self.is_prose, self.links, self.link_chars))
            self.tags = 0
        self.text, self.links, self.link_chars = [], 0, 0

    def is_other(self, tag: str, has: dict[str, str | None], named: str) -> bool:
        if tag in {"html", "body"}:
            return False
        if tag in SKIPPED or has.get("role") in OTHER_ROLES or "hidden" in has or has.get("aria-hidden") == "true":
            return True
        if tag == "header" or has and SITE_HEADERS & {*(has.get("class") or "").lower().split(), (has.get("id") or "").lower()}:
            return not any(open_tag in {"article", "main"} for open_tag, *_ in self.open)
        return named == "other" and tag not in {"main", "article"}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += not self.left_out and tag not in UNCOUNTED
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_block()
            self.is_prose = tag in PROSE
        if tag in VOID:
            return
        if tag == "a":
            self.in_link = True
            self.links += 1
        has = dict(attrs)
        # The id of a heading repeats its words.
        named = mark([*(has.get("class") or "").lower().split(),
                      "" if tag in HEADINGS else (has.get("id") or "").lower()]) if has else ""
        other = self.is_other(tag, has, named)
        if other or tag in CONTAINERS:
            self.n_open += 1
            self.open.append((tag, self.n_open, other))
            self.left_out += other
            if not other:
                for name in {tag, named} & self.named.keys():
                    self.named[name].append(self.n_open)
        elif self.left_out:
            self.open.append((tag, 0, False))

    def handle_endtag(self, tag: str) -> None:
        self.tags += not self.left_out and tag not in UNCOUNTED
        if tag == "a":
            self.in_link = False
        if tag not in INLINE:
            self.end_block()
            self.is_prose = False
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.left_out -= sum(other for *_, other in self.open[i:])
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.text.append(data)
            if self.in_link:
                self.link_chars += len(data.strip())


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian mean over neighbours, with the weights at the ends made whole."""
    reach = max(1, round(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    spread = lambda x: np.convolve(x, weights)[reach:-reach]
    return spread(values) / spread(np.ones(len(values)))


def threshold(values: np.ndarray) -> float:
    """The middle between the means of two clusters."""
    low, high = float(values.min()), float(values.max())
    for _ in range(50):
        middle = (low + high) / 2
        above = values >= middle
        if above.all() or not above.any():
            return middle
        new = float(values[~above].mean()), float(values[above].mean())
        if new == (low, high):
            break
        low, high = new
    return (low + high) / 2


def dense_text(blocks: list[Block], sigma: float) -> np.ndarray:
    """The length of each block that has much text for its tags, as its neighbours have; 0 for others."""
    length = np.array([len(b.text) for b in blocks])
    ratio = length / np.maximum(1, [b.tags for b in blocks])
    near = smoothed(ratio, sigma)
    return np.where(np.minimum(ratio, near) >= threshold(near), length, 0)


def without_doubtful(blocks: list[Block], named: dict[str, list[int]], sigma: float) -> list[Block]:
    """Leave out forms, unless one holds half of the dense text, and doubtful parts of little text for their tags."""
    doubtful = {*named["form"], *named["doubtful"]}
    if not doubtful or not blocks:
        return blocks
    dense = dense_text(blocks, sigma)
    inside = {part: [i for i, b in enumerate(blocks) if part in b.parts] for part in doubtful}
    out = {part for part in named["form"] if 2 * dense[inside[part]].sum() < dense.sum()}
    out |= {part for part in named["doubtful"] if not dense[inside[part]].any()}
    return [b for b in blocks if out.isdisjoint(b.parts)]


def densest_part(blocks: list[Block], weight: np.ndarray) -> list[int]:
    """The blocks of the smallest part of the page that leaves out no dense block, heading or paragraph.

    It holds nine tenths of the dense text at least.
    """
    inside, depth = list(range(len(blocks))), 0
    whole, is_whole = inside, True
    while is_whole:
        parts: dict[int, list[int]] = {}
        for i in inside:
            if len(blocks[i].parts) > depth:
                parts.setdefault(blocks[i].parts[depth], []).append(i)
        if not parts:
            break
        most = max(parts.values(), key=lambda x: weight[x].sum())
        if weight[most].sum() < 0.9 * weight[inside].sum():
            break
        is_whole = not any(weight[i] > 0 or blocks[i].is_prose for i in set(inside) - set(most))
        inside, depth = most, depth + 1
        whole = inside if is_whole else whole
    return whole


def without_menus(blocks: list[Block], inside: list[int], weight: np.ndarray) -> list[int]:
    """Leave out rows of blocks that have little text for their tags, most of it in links."""
    out, row = [], []
    for i in [*inside, None]:
        if i is not None and not weight[i] and blocks[i].link_chars >= 0.8 * len(blocks[i].text.replace(" ", "")):
            row.append(i)
            continue
        if sum(blocks[j].links for j in row) < MENU_LINKS:
            out += row
        row = []
        if i is not None:
            out.append(i)
    return out


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = without_doubtful(parser.blocks, parser.named, sigma)
    if not blocks:
        return ""
    weight = dense_text(blocks, sigma)
    # A part marked as the article is it if it holds half of the dense text.
    for name in ("article", "main"):
        for part in parser.named[name]:
            inside = [i for i, b in enumerate(blocks) if part in b.parts]
            if 2 * weight[inside].sum() >= weight.sum():
                if name == "main":
                    inside = without_menus(blocks, inside, weight)
                return "\n".join(blocks[i].text for i in inside)
    # Menus beside the text must not keep the search from going down to it.
    left = without_menus(blocks, list(range(len(blocks))), weight)
    blocks, weight = [blocks[i] for i in left], weight[left]
    return "\n".join(blocks[i].text for i in densest_part(blocks, weight))


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text, and ``n_chars`` to rows with an ``html``.

    A null or empty page has an empty text.  Columns of these names are replaced.
    """
    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn("text", text("html")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract(read(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
