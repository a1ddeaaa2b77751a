"""Main text of web pages by tag-path ratios.

A template puts its menus, adverts and articles on different tag paths.  For every root-to-leaf
path of a page the extractor adds up text length and punctuation over the nodes on it.  Both
ratios (per node) are smoothed over the neighbouring nodes in page order, fused by multiplication,
and compared with a threshold that follows the page's own spread.  The paths above it mark the
content.  Of the article and main elements of a page, the one with the most marked text is the article,
and all of it that is not furniture is kept, without articles nested in it, which are comments or
teasers.  On other pages the common container of the marked paths is the article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from statistics import fmean, pstdev
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)",
                   re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
SPACE = re.compile(r"\s+")
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")

# Elements without content of their own, and elements whose content is not markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd "
                   "mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold no article text.
FURNITURE = frozenset("head nav footer aside form button select dialog menu template svg math "
                      "object audio video canvas map datalist".split()) | RAW
# The same, told by the names that templates give in class, id and role.
FURNITURE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising advertorial adbox adslot sponsor sponsored promo "
    "promotion banner cookie cookies consent gdpr notice notices notification alert popup modal "
    "overlay newsletter subscribe subscription signup login paywall nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination pager toolbar sidebar aside complementary widget widgets "
    "related recommended recommendations share sharing social footer contentinfo copyright comment "
    "comments commentlist disqus respond reply replies search skip masthead topbar".split())
CLOSED_BY = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 "
                            "h4 h5 h6 header hr main nav ol p pre section table ul".split()),
             "li": frozenset(["li"]), "option": frozenset(["option"]),
             "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
             "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr"]),
             "th": frozenset(["td", "th", "tr"])}
NOT_FURNITURE_NAMES = frozenset("has with no without free".split())  # as in "has-sidebar"
REPEATED_ARTICLES = frozenset("ad ads comment comments promo related reply sponsored".split())
NAME_PARTS = re.compile(r"[a-z]+")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Block(NamedTuple):
    """A block of text: the number of its tag path, the characters inside links, whether it is furniture,
    and the number of the innermost article or main element around it (0: none)."""

    path: int
    text: str
    linked: int
    furniture: bool
    article: int


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE:
        return True
    if tag == "header":  # an article's own header holds its title
        return not in_article
    if not attributes or tag in ("html", "body", "main"):
        return False
    names = REPEATED_ARTICLES if tag == "article" else FURNITURE_NAMES
    for attribute, *value in ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        if attribute == "hidden":
            return True
        if attribute in ("class", "id", "role"):
            for name in "".join(value).split():
                words = NAME_PARTS.findall(CAMEL.sub(" ", name).lower())
                if NOT_FURNITURE_NAMES.isdisjoint(words) and (
                        not names.isdisjoint(words) or "header" in words and not in_article):
                    return True
    return False


def text_blocks(html: str) -> tuple[list[Block], list[int]]:
    """The blocks of text in page order, and the parent of every tag path (path 0 is the page's).

    A block ends where an element other than inline markup starts or ends; ``br`` is white space.
    Unclosed elements end as browsers end them; raw text of scripts is never read as markup.
    """
    blocks: list[Block] = []
    parents, numbers = [0], {}
    stack = [("", 0, False, 0)]  # tag, path, furniture?, article
    depth_of: Counter[str] = Counter()  # open elements by tag
    parts: list[str] = []
    linked = links = articles = 0
    at, size = 0, len(html)

    def close_block() -> None:
        nonlocal parts, linked
        text = SPACE.sub(" ", "".join(parts)).strip()
        if text:
            _, path, furniture, article = stack[-1]
            blocks.append(Block(path, text, linked, furniture, article))
        parts, linked = [], 0

    while at < size:
        token = TOKEN.search(html, at)
        chunk = unescape(html[at: token.start() if token else size])
        parts.append(chunk)
        if links:
            linked += len(chunk)
        if not token:
            break
        at = token.end()
        closing, tag, attributes = token.group(1), token.group(2), token.group(3)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif not closing and _is_furniture(tag, attributes, False) and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else at
            continue
        close_block()
        if closing:
            if depth_of[tag]:
                while (ended := stack.pop()[0]) != tag:
                    depth_of[ended] -= 1
                depth_of[tag] -= 1
            continue
        while tag in CLOSED_BY.get(stack[-1][0], ()):
            depth_of[stack.pop()[0]] -= 1
        if tag in VOID:
            continue
        _, above, furniture, article = stack[-1]
        furniture = furniture or _is_furniture(tag, attributes or "", article > 0)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else size
            continue
        path = numbers.setdefault((above, tag), len(parents))
        if path == len(parents):
            parents.append(above)
        if tag in ("article", "main"):
            article = articles = articles + 1
        stack.append((tag, path, furniture, article))
        depth_of[tag] += 1
    close_block()
    return blocks, parents


def _smooth(values: list[float]) -> list[float]:
    """Each value averaged with its neighbours, weights 1, 2, 1."""
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def content_paths(blocks: list[Block]) -> set[int]:
    """The tag paths whose fused ratio of text and punctuation is above the page's threshold."""
    length, marks, nodes = Counter(), Counter(), Counter()
    for path, text, linked, *_ in blocks:
        nodes[path] += 1
        length[path] += max(0, len(text) - 2 * linked)
        marks[path] += len(PUNCTUATION.findall(text))
    by_text = _smooth([length[b.path] / nodes[b.path] for b in blocks])
    by_marks = _smooth([(1 + marks[b.path]) / nodes[b.path] for b in blocks])
    fused = defaultdict(list)
    for block, a, b in zip(blocks, by_text, by_marks):
        fused[block.path].append(a * b)
    score = {path: fmean(values) for path, values in fused.items()}
    threshold = min(pstdev(score.values()), max(score.values()))
    return {path for path, value in score.items() if value >= threshold and length[path]}


def _below_common_container(chosen: set[int], parents: list[int]) -> list[bool]:
    """For every tag path, whether it is the deepest one above all ``chosen`` paths, or below that.  A
    path has a higher number than the one above it."""
    holds = [0] * len(parents)
    for path in chosen:
        holds[parents[path]] += 1
    for path in range(len(parents) - 1, 0, -1):
        holds[parents[path]] += holds[path]
    container = max(path for path, n in enumerate(holds) if n == len(chosen))
    inside = [False] * len(parents)
    for path, above in enumerate(parents):
        inside[path] = path == container or inside[above]
    return inside


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by line feeds; empty if there is none."""
    blocks, parents = text_blocks(html or "")
    blocks = [b for b in blocks if not b.furniture]
    if not blocks:
        return ""
    chosen = content_paths(blocks)
    marked = Counter()
    for block in blocks:
        if block.article:
            marked[block.article] += (block.path in chosen) * max(0, len(block.text) - 2 * block.linked)
    if marked:
        article = max(marked, key=marked.get)
        if marked[article] or not chosen:
            return "\n".join(b.text for b in blocks if b.article == article)
    if not chosen:
        return ""
    inside = _below_common_container(chosen, parents)
    return "\n".join(b.text for b in blocks
                     if b.path in chosen or inside[b.path] and 2 * b.linked < len(b.text))


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with the html replaced by ``text`` and ``n_chars``, its length in code points.

    Null and empty html, and pages of furniture only, give empty text.  Every page is read whole,
    on its own; repeated rows stay.
    """
    keep = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["text"] = [main_text(h) for h in frame.pop(html_column)]
            frame["n_chars"] = frame["text"].str.len().astype("int64")
            yield frame

    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return pages.select(*keep, html_column).mapInPandas(
        extract, f"{schema}, text string, n_chars long".removeprefix(", "))
