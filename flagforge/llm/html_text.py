"""Main text of web pages by two passes of block rules.

The first pass decides blocks by where they stand, their link density, their length and their
density of stop words. The second lets short blocks that it left open inherit the decision of their
nearest decided neighbours. Pages in languages whose stop words aren't known are decided without them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT = 70  # characters; a shorter block outside an article is not decided by itself
MAX_LINK_DENSITY = 0.4
MIN_STOP_DENSITY = 0.25
KNOWN_LANGUAGE = 0.12  # share of stop words on a page above which its language is one with known stop words
GOOD, BAD, OPEN = 1, -1, 0

# Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a about after all also an and any are as at be because been but by can do for from had has have he her his
how i if in into is it its more my no not of on one or our out she so than that the their them then there
these they this to up was we were what when which who will with would you your
aber als am an auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer es für
hat ich ihr im ist mit nach nicht noch nur oder sich sie sind über um und uns von vor war wie wir zu zum zur
au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous on ou par pas plus
pour qu que qui sa se ses son sont sur un une vous
al con como del el ella ellos es esta este la las lo los más me mi muy para pero por se si sin sobre su sus
un una y ya
che di gli ha il io lo nel non per più sono ti uma um os as com da das do dos em na nas não nos ao foi mais
het een van dat die niet ook maar om te zijn voor op
""".split())

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split())
CONTAINERS = frozenset("""article aside blockquote body details dialog div dl fieldset figure footer form header main
menu nav ol section table ul""".split())
NEVER_TEXT = frozenset("aside dialog fieldset footer form menu nav".split())
# Elements whose whole content is skipped. Those of the first kind run to the page's end if they aren't closed.
RAW = frozenset("iframe script style textarea title".split())
SKIPPED = RAW | frozenset("button noscript select svg template".split())

# Class names, ids and roles that mark what stands beside an article, and words that may be joined to them.
ROLES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion
related search share sharing sidebar social sponsored subscribe toolbar widget""".split())
JOINED = frozenset("""area articles bar block bottom box button buttons container content form global group header inner items left
links list main mobile page post posts primary right secondary section site sticky top widgets wrap wrapper""".split())
ROLE_ATTRIBUTE = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[/!?a-zA-Z][^<>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE)
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    excluded: bool
    article: bool
    tag: str
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    label: int = OPEN


def marks_side_content(attributes: str) -> bool:
    """Whether a class name, id or role consists of role words, as ``nav`` and ``cookie-notice`` do. Longer
    names that only contain one, such as ``social-history``, say nothing."""
    for m in ROLE_ATTRIBUTE.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            words = set(re.split("[-_]+", name))
            if words & ROLES and words <= ROLES | JOINED:
                return True
    return False


def markup_of(html: str):
    """``(start, end, tag, closing, attributes)`` of every piece of markup; skipped elements are one piece."""
    at, last_end = 0, {}
    while m := MARKUP.search(html, at):
        at, tag = m.end(), (m[2] or "").lower()
        if tag in SKIPPED and not m[1] and not m[3].endswith("/"):
            if tag not in last_end:
                last_end[tag] = max((e.start() for e in re.finditer(f"</{tag}\\s*>", html, re.IGNORECASE)), default=-1)
            if last_end[tag] >= at:
                at = re.compile(f"</{tag}\\s*>", re.IGNORECASE).search(html, at).end()
            elif tag in RAW:
                at = len(html)
            tag = ""
        yield m.start(), at, tag, bool(m[1]), m[3] or ""


def blocks_of(html: str) -> list[Block]:
    """Blocks of text in page order, with what surrounds them."""
    blocks, open_tags, links, at = [], [], 0, 0
    block = Block(False, False, "")

    def start(tag: str) -> Block:
        if block.parts:
            blocks.append(block)
        return Block(any(x for _, x, _ in open_tags), any(a for _, _, a in open_tags), tag)

    for begin, end, tag, closing, attributes in markup_of(html):
        if begin > at:
            block.parts.append(html[at:begin])
            block.linked += (begin - at) if links else 0
        at = end
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            block.parts.append(" ")
        elif tag in BLOCK_TAGS:
            if tag in CONTAINERS:
                if closing:
                    last = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
                    if last is not None:
                        del open_tags[last:]
                elif not attributes.endswith("/"):
                    article = tag in ("article", "main")
                    outside = tag in NEVER_TEXT or tag == "header" and not any(a for _, _, a in open_tags)
                    named = tag != "body" and not article and bool(attributes) and marks_side_content(attributes)
                    open_tags.append((tag, outside or named, article))
            links = 0
            block = start("" if closing else tag)
    if at < len(html):
        block.parts.append(html[at:])
    start("")
    for b in blocks:
        b.text = " ".join(unescape("".join(b.parts)).split())
    return [b for b in blocks if b.text]


def stop_density(texts: list[str]) -> float:
    words = [w for t in texts for w in WORD.findall(t.lower())]
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def decide(block: Block, known_language: bool = True) -> int:
    """First pass: what a block's place, links, length and stop words say. Inside an article a link is part
    of the text, unless it is a short item of a list."""
    long, linked = len(block.text) >= SHORT, block.linked > MAX_LINK_DENSITY * len(block.text)
    if block.excluded or linked and not (block.article and (long or block.tag != "li")):
        return BAD
    if block.article and long:
        return GOOD
    if not known_language:
        return GOOD if long else OPEN
    if stop_density([block.text]) >= MIN_STOP_DENSITY and (block.article or long):
        return GOOD
    return OPEN if block.article or not long else BAD


def main_text(html: str | None) -> str:
    """The page's main text, one line per block; empty if there is none.

    Open blocks take the label of the nearest decided blocks before and after them: inside an
    article only blocks of the article count, and one good neighbour is enough, as it is for
    headings; elsewhere both must be good. An article without any decided block is kept."""
    blocks = blocks_of(html or "")
    known = stop_density([b.text for b in blocks if not b.excluded and not b.article]) >= KNOWN_LANGUAGE
    for b in blocks:
        b.label = decide(b, known)
    before = _nearest(blocks)
    after = _nearest(blocks[::-1])[::-1]
    kept = []
    for b, left, right in zip(blocks, before, after, strict=True):
        if b.label == OPEN:
            near = (left[b.article], right[b.article])
            heading = b.tag[:1] == "h" and b.tag[1:].isdigit()
            good = near != (BAD, BAD) if b.article else near[1] == GOOD if heading else near == (GOOD, GOOD)
        else:
            good = b.label == GOOD
        if good:
            kept.append(b.text)
    return "\n".join(kept)


def _nearest(blocks: list[Block]) -> list[tuple[int, int]]:
    """For each block, the last decided label before it: of any block, and of an article's blocks."""
    last, inside, out = OPEN, OPEN, []
    for b in blocks:
        out.append((last, inside))
        if b.label != OPEN:
            last = b.label
            inside = b.label if b.article and not b.excluded else inside
    return out


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the HTML column by the page's main text; a null page has an empty text.
    All other columns stay; an existing column named ``text_col`` is replaced. Pages are read whole, whatever
    their length, and each by itself, so repeated rows stay and an empty table gives an empty result."""
    slim = pages.select(*[c for c in pages.columns if c not in (html_col, text_col)],
                        F.col(html_col).cast("string").alias(text_col))

    def extract(frames):
        for f in frames:
            yield f.assign(**{text_col: pd.Series([main_text(h) for h in f[text_col]], index=f.index, dtype=object)})

    return slim.mapInPandas(extract, slim.schema)
