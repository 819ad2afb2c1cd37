"""Main text of web pages.

The standard library's parser streams its events into text lines, one per block
element. Lines inside menus, footers, adverts and the like are left out. The
ratio of text to tags of the remaining lines is smoothed with a Gaussian and
split into two clusters. The region (article, main part, named content block or
body) that holds most text of the upper cluster is the page's content, together
with further regions of its kind or within it, as articles are often split.
"""

from __future__ import annotations

import re
from heapq import heappop, heappush
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr").split())
SKIPPED = frozenset(("head title script style noscript template nav menu footer aside form button select textarea iframe "
                     "object svg canvas dialog audio video").split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
# Words in class names and ids of page parts that aren't the article.
PART_WORDS = frozenset(("ad ads adv advert advertisement adverts advertising sponsor sponsored promo promotion sidebar "
                        "menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus reply replies "
                        "cookie cookies consent gdpr notice notices newsletter subscribe subscription signup login share "
                        "sharing social related recommended popup modal pagination pager masthead").split())
# Words that, beside those, only name a box or what it lists.
BOX_WORDS = frozenset(("area articles bar banner block body bottom box button buttons container content count entries form "
                       "group header heading icons inner item items left link links list message outer panel posts pages "
                       "primary right row secondary section site slot stories text title thread top unit widget wrap "
                       "wrapper").split())
CONTENT_WORDS = frozenset("content post entry story article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
REGION_RANK = {"article": 3, "main": 2}
# Words of parts where readers, not the page, speak; they never enclose the article.
READER_WORDS = frozenset("comment comments disqus reply replies".split())
# Tags that end an open paragraph, and elements beyond which an end tag doesn't reach.
BLOCKS = frozenset(("address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form "
                    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table ul").split())
SCOPES = frozenset("button caption html iframe object table td template th".split())
LISTS = SCOPES | frozenset("dir dl menu ol ul".split())
ITEMS = frozenset("dd dt li".split())
CELLS = frozenset("td th".split())
# Lists of links have fewer characters a tag.
LINK_LIST = 20
_WORD = re.compile(r"[a-z]+")


class _OpenTags(HTMLParser):
    """Keeps the open elements, with end tags that authors may leave out. Each tag costs the same, however many are open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple] = []  # (tag, state of the subclass)
        self.blocks: list[dict[str, int]] = [{}]  # open block tags within each open scope
        self.inline: list[dict[str, int]] = [{}]  # open inline tags within each open block
        self.scopes: list[str] = [""]
        self.items = [0]  # open list items within each open list

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def push(self, tag: str, state: tuple) -> None:
        self.open.append((tag, state))
        if tag in INLINE:
            self.inline[-1][tag] = self.inline[-1].get(tag, 0) + 1
            return
        self.inline.append({})
        self.blocks[-1][tag] = self.blocks[-1].get(tag, 0) + 1
        if tag in ITEMS:
            self.items[-1] += 1
        if tag in LISTS:
            self.items.append(0)
        if tag in SCOPES:
            self.blocks.append({})
            self.scopes.append(tag)

    def pop(self) -> str:
        tag = self.open.pop()[0]
        if tag in INLINE:
            self.inline[-1][tag] -= 1
            return tag
        self.inline.pop()
        if tag in SCOPES:
            self.blocks.pop()
            self.scopes.pop()
        if tag in LISTS:
            self.items.pop()
        if tag in ITEMS:
            self.items[-1] -= 1
        self.blocks[-1][tag] -= 1
        return tag

    def pop_to(self, tags: frozenset[str] | set[str]) -> None:
        while self.pop() not in tags:
            pass

    def end_implied(self, tag: str) -> None:
        """Close the elements that the start of ``tag`` ends."""
        if tag in BLOCKS and self.blocks[-1].get("p"):
            self.pop_to({"p"})
        if tag in ITEMS and self.items[-1]:
            self.pop_to(ITEMS)
        if tag in CELLS or tag == "tr":
            if self.scopes[-1] in CELLS:
                self.pop_to(CELLS)
            if tag == "tr" and self.blocks[-1].get("tr"):
                self.pop_to({"tr"})

    def end(self, tag: str) -> None:
        """Close the nearest ``tag`` that its end tag reaches, if any."""
        if tag in INLINE:
            reached = self.inline[-1].get(tag)
        elif tag in SCOPES:
            while self.scopes[-1] in CELLS and tag == "table":
                self.pop_to(CELLS)
            reached = self.scopes[-1] == tag
        else:
            if tag == "tr" and self.scopes[-1] in CELLS:
                self.pop_to(CELLS)
            reached = self.blocks[-1].get(tag)
        if reached:
            self.pop_to({tag})


class _Lines(_OpenTags):
    """Collects (text, tags, region, heading, doubt, part) per line.

    Lines of an element that may be no article text share a ``doubt``, those of an
    element named like another part of the page a ``part``. ``ranks`` ranks each
    region's element, ``around`` has the regions it lies in.
    """

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[tuple[str, int, int, bool, int, int]] = []
        self.doubts = [0]  # tags within each element in doubt
        self.parts = [(-1, False)]  # the part around each part, and whether readers speak there
        self.ranks = [0]
        self.around: list[frozenset[int]] = [frozenset()]
        self.text: list[str] = []
        self.tags = 0
        self.heading = False

    def _state(self) -> tuple[bool, int, int, int]:
        """Left out, region, doubt and part of the open element."""
        return self.open[-1][1] if self.open else (False, 0, 0, 0)

    def end_line(self) -> None:
        words = " ".join("".join(self.text).split())
        if words:
            _, region, doubt, part = self._state()
            self.lines.append((words, self.tags, region, self.heading, doubt, part))
            self.tags = 0
        self.text.clear()
        self.heading = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_line()
            self.end_implied(tag)
            self.heading = tag in HEADINGS
        if tag in VOID:
            return
        skip, region, doubt, part = self._state()
        if not skip:
            given = _names(tag, attrs) if attrs and tag not in ("html", "body", "main") else []
            names = frozenset().union(*given)
            rank = REGION_RANK.get(tag, 1 if tag in ("div", "section", "td") and names & CONTENT_WORDS else 0)
            skip = _left_out(tag, attrs, self.ranks[region])
            if not skip and _names_part(given, names, self.ranks[region]):
                self.parts.append((part, bool(names & READER_WORDS)))
                part = len(self.parts) - 1
            elif not skip and names & PART_WORDS:
                doubt = len(self.doubts)
                self.doubts.append(0)
            if rank > self.ranks[region]:
                self.around.append(self.around[region] | {region})
                region = len(self.ranks)
                self.ranks.append(rank)
                doubt = doubt if rank == 1 else 0
            self.doubts[doubt] += 1
        self.push(tag, (skip, region, doubt, part))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        skip, _, doubt, _ = self._state()
        self.doubts[doubt] += not skip
        self.end(tag)

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][1][0]:
            self.text.append(data)

    def shown_parts(self) -> set[int]:
        """The parts whose lines count: 0 (no part at all), and parts that in truth enclose the page's content.

        Layouts often name a frame around everything after what stands beside the
        article. Such a frame holds an article with more text than stands outside of it,
        or nine tenths of all text, and nothing outside is marked as content.
        """
        shown = {0}
        if len(self.parts) == 1:
            return shown
        own, marked = [0] * len(self.parts), [0] * len(self.parts)
        for text, _, region, *_, part in self.lines:
            own[part] += len(text)
            marked[part] += len(text) if self.ranks[region] else 0
        whole, articles = own[:], marked[:]
        for k in range(len(self.parts) - 1, 0, -1):
            around, readers = self.parts[k]
            if not readers:
                whole[around] += whole[k]
                articles[around] += articles[k]
        inside: dict[int, list[int]] = {}
        for k in range(1, len(self.parts)):
            if not self.parts[k][1]:
                inside.setdefault(self.parts[k][0], []).append(k)
        frame, outside, largest = 0, own[0], []
        while not marked[frame]:
            for k in inside.get(frame, ()):
                heappush(largest, (-articles[k], -whole[k], k))
            if not largest:
                break
            *_, frame = heappop(largest)
            if not (articles[frame] > outside or whole[frame] > 9 * outside):
                break
            shown.add(frame)
            outside += own[frame]
        return shown


def _names(tag: str, attrs: list[tuple[str, str | None]]) -> list[frozenset[str]]:
    """The words of each class and id of an element.

    Names such as ``has-sidebar`` describe the layout, and ids of headings repeat
    the heading; they don't count.
    """
    found = []
    for key, value in attrs:
        if value and (key == "class" or (key == "id" and tag not in HEADINGS)):
            for name in value.lower().split():
                words = _WORD.findall(name)
                if words and words[0] not in ("has", "with", "no", "without"):
                    found.append(frozenset(words))
    return found


def _names_part(given: list[frozenset[str]], names: frozenset[str], rank: int) -> bool:
    """Whether one whole class or id denotes a page part: ``share-buttons`` does, ``share-prices`` may be a section of the article."""
    if names & PART_WORDS and any(name & PART_WORDS and name <= PART_WORDS | BOX_WORDS for name in given):
        return True
    return "header" in names and rank < 2 and not names & CONTENT_WORDS


def _left_out(tag: str, attrs: list[tuple[str, str | None]], rank: int) -> bool:
    """Whether an element's kind, role or style says that it isn't article text."""
    if tag in SKIPPED or (tag == "header" and rank < 2):
        return True
    if tag in ("html", "body", "main") or not attrs:
        return False
    values = dict(attrs)
    return ((values.get("role") or "").lower() in ROLES or "hidden" in values or values.get("aria-hidden") == "true"
            or "display:none" in (values.get("style") or "").replace(" ", "").lower())


def content_lines(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines belong to the upper of two clusters of Gaussian-smoothed text-to-tag ratios."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = smooth >= (low + high) / 2
        if upper.all():
            break
        new = smooth[~upper].mean(), smooth[upper].mean()
        if new == (low, high):
            break
        low, high = new
    return upper


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The content of one page as plain text; empty for null, empty or text-free pages.

    Regions with text of the upper cluster are kept in page order if they rank as
    high as the heaviest one, with the headings directly before them. Where the
    heaviest is the body itself, its lines from the upper cluster stay, short
    lines between them and the headings above.
    """
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    shown = parser.shown_parts()
    lines = [line for line in parser.lines if line[5] in shown]
    if not lines:
        return ""
    upper = content_lines(np.array([len(t) / max(n, 1) for t, n, *_ in lines]), sigma)
    if len(parser.doubts) > 1:
        total, running = [0] * len(parser.doubts), [0] * len(parser.doubts)
        for (text, *_, doubt, _), good in zip(lines, upper):
            total[doubt] += len(text)
            running[doubt] += len(text) if good else 0
        prose = [not k or 2 * running[k] >= total[k] or total[k] >= LINK_LIST * parser.doubts[k] for *_, k, _ in lines]
        lines, upper = [line for line, good in zip(lines, prose) if good], upper[prose]
    weight = [0] * len(parser.ranks)
    for (text, _, region, *_), good in zip(lines, upper):
        weight[region] += len(text) if good else 0
    best = max(range(len(weight)), key=weight.__getitem__)
    whole = {r for r, w in enumerate(weight) if w and parser.ranks[r] >= max(parser.ranks[best], 1)}
    keep = {i for i, line in enumerate(lines) if line[2] in whole}
    for i in sorted(keep):
        above = i - 1
        while above >= 0 and lines[above][3] and lines[above][2] in parser.around[lines[i][2]]:
            keep.add(above)
            above -= 1
    if parser.ranks[best]:
        return " ".join(lines[i][0] for i in sorted(keep))
    kept = np.flatnonzero(upper)
    keep.update(kept.tolist())
    for a, b in zip(kept, kept[1:]):
        if b - a <= 3:
            keep.update(range(a, b))
    keep.update(i for i in range(len(lines) - 1) if lines[i][3] and i + 1 in keep)
    return " ".join(lines[i][0] for i in sorted(keep) if lines[i][2] == 0 or lines[i][2] in whole)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text", sigma: float = 1.0) -> DataFrame:
    """``pages`` with the main text of column ``html`` in column ``text``, replacing one of that name.

    Null and empty pages give empty text. Each row is read on its own, so
    repeated rows stay and no data moves between tasks.
    """
    @F.pandas_udf("string")
    def extract(pages_html: pd.Series) -> pd.Series:
        return pages_html.map(lambda h: main_text(h, sigma))

    return pages.withColumn(text, extract(F.col(html)))
