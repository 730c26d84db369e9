"""Main text of web pages by the maximum-scoring run of words and tags.

A page is read as a sequence of words and tags. Words score positive and tags
negative, by how much more common each is in the content of labelled pages than
around it; one linear scan finds the contiguous region with the largest sum.
Pages that mark their own content, with an ``article`` or ``main`` element,
serve as labelled ones; the region is chosen by the scan on every page, and such
a mark is only one more tag to it. Elements that say what they are, such as menus, adverts,
forms or comments, are taken out before the scan.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.sampling import bounded_sample

OPENING = re.compile(r"<(?:(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)|[!?])", re.I)
ATTRIBUTES = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
# Elements whose content is no text of the page, with what ends each.
RAW_ENDS = {name: re.compile(rf"</{name}\s*>", re.I)
            for name in ("script", "style", "noscript", "template", "textarea", "svg", "title")}
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)

CONTENT = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that never hold main text, and the class, id and role names that say the same of any element.
ASIDE_ELEMENTS = {"nav", "aside", "footer", "form", "head", "iframe", "button", "select", "dialog", "menu", "object"}
ASIDE_NAMES = set("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer gdpr login menu modal nav
    navbar navigation newsletter notice notification popup promo promotion promoted recommended related replies reply respond
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# Words that say only where or how such a part is shown: "site-footer" is a footer, "market-share" no way to share.
PLAIN_NAMES = set("""area bar block bottom box button buttons container content global group header inner item items left link
    links list main page post primary right secondary section site slot text top unit wrap wrapper""".split())


PRIOR = 1000   # words and tags outside marked content that count as being like those inside


class Piece(NamedTuple):
    """A stretch of text, or a tag if it has a name."""

    text: str
    name: str = ""
    closes: bool = False
    rest: str = ""


@dataclass
class Weights:
    """Score of a word, of the tags seen in labelled pages, and of any other tag."""

    word: float
    tags: dict[str, float]
    other: float


# For pages without any labelled ones: a tag weighs against three words or so, the bound of marked content against six.
REMOVED = "removed"   # stands for an element taken out: parts blocks, weighs nothing
UNTRAINED = Weights(1.0, {t: 0.0 for t in (REMOVED, "p", "br", "b", "i", "em", "strong", "h1", "h2", "h3")}
                    | {t: -6.0 for t in CONTENT}, -3.25)


def pieces(html: str) -> list[Piece]:
    """Text and tags in page order; scripts, styles and remarks are left out.

    A tag ends at the first ``>`` outside quotes. On a page with a quote that
    is never closed, tags from there on end at the first ``>`` of all. The time
    grows with the page's length, however broken its markup is.
    """
    found, at, quotes = [], 0, True
    while match := OPENING.search(html, at):
        name, rest = (match["name"] or "").lower(), ""
        if html.startswith("<!--", match.start()):
            end = html.find("-->", match.start() + 4) + 3
            end = end if end > 2 else len(html)
        else:
            end = html.find(">", match.end()) + 1
            if not end:
                break
            if name and quotes:
                whole = ATTRIBUTES.match(html, match.end())
                quotes = whole is not None
                end = whole.end() if whole else end
            rest = html[match.end():end - 1]
        if match.start() > at:
            found.append(Piece(html[at:match.start()]))
        if name in RAW_ENDS:
            if not match["end"]:
                close = RAW_ENDS[name].search(html, end)
                end = close.end() if close else len(html)
        elif name:
            found.append(Piece("", name, bool(match["end"]), rest))
        at = end
    if at < len(html):
        found.append(Piece(html[at:]))
    return found


def _says_aside(name: str) -> bool:
    """Whether a class, id or role name stands for something other than main text."""
    parts = {part for part in re.split(r"[_-]+", name) if part and not part.isdigit()}
    return bool(parts & ASIDE_NAMES) and parts <= ASIDE_NAMES | PLAIN_NAMES


def _is_aside(piece: Piece, in_content: bool) -> bool:
    if piece.name in ASIDE_ELEMENTS or piece.name == "header" and not in_content:
        return True
    if not piece.rest or piece.name in ("html", "body", "main"):
        return False
    names = (name for values in NAMED.findall(piece.rest) for name in "".join(values).lower().split())
    return any(map(_says_aside, names)) or bool(HIDDEN.search(piece.rest))


def _ends(found: list[Piece]) -> list[int]:
    """For each opening tag, the place after its element.

    An element that is never closed ends before the next heading or main part
    of the page.
    """
    ends, open_tags = [0] * len(found), {}
    for k, piece in enumerate(found):
        if piece.name and not piece.closes:
            open_tags.setdefault(piece.name, []).append(k)
        elif open_tags.get(piece.name):
            ends[open_tags[piece.name].pop()] = k + 1
    part = len(found)
    for k in range(len(found) - 1, -1, -1):
        ends[k] = ends[k] or part
        if not found[k].closes and found[k].name in ("article", "main", "h1", "nav", "footer", "aside", "body"):
            part = k
    return ends


def without_asides(found: list[Piece]) -> list[Piece]:
    """Leave out the elements that say they are not main text.

    An element that holds an ``article`` or ``main`` is kept whatever its name.
    """
    kept, k, content, ends = [], 0, 0, _ends(found)
    marks = np.cumsum([0] + [p.name in CONTENT and not p.closes for p in found])
    while k < len(found):
        piece = found[k]
        if piece.name and not piece.closes and piece.name not in VOID and _is_aside(piece, content > 0):
            end = ends[k]
            if piece.name in ASIDE_ELEMENTS or marks[end] == marks[k + 1]:
                kept.append(Piece("", REMOVED) if piece.name not in INLINE else Piece(" "))
                k = end
                continue
        if piece.name in CONTENT:
            content += -1 if piece.closes else 1
        kept.append(piece)
        k += 1
    return kept


def best_region(scores: np.ndarray) -> tuple[int, int]:
    """Start and end of the contiguous run with the largest positive sum, the longest of equals."""
    if not len(scores):
        return 0, 0
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    lowest = np.minimum.accumulate(sums)
    gain = sums - lowest
    end = len(gain) - 1 - int(gain[::-1].argmax())
    if gain[end] <= 0:
        return 0, 0
    return int(np.flatnonzero(sums[:end] == lowest[end])[0]), end


def main_text(html: str, weights: Weights) -> str:
    """Main text of one page: a line for each block, white space within it made single spaces."""
    found = without_asides(pieces(html))
    start, end = best_region(_scores(found, weights))
    blocks, parts = [], []
    for piece in found[start:end] + [Piece("", "p")]:
        if not piece.name:
            parts.append(piece.text)
        elif piece.name == "br":
            parts.append(" ")
        elif piece.name not in INLINE:
            blocks.append(" ".join(unescape("".join(parts)).split()))
            parts = []
    return "\n".join([b for b in blocks if b])


def _scores(found: list[Piece], weights: Weights) -> np.ndarray:
    """What each piece adds to a region."""
    return np.array([weights.tags.get(p.name, weights.other) if p.name else len(p.text.split()) * weights.word
                     for p in found], dtype=float)


def learn_weights(pages: DataFrame, max_pages: int = 5_000, seed: int = 7) -> Weights:
    """Weights from pages that mark their content, at most ``max_pages`` chosen by a seeded hash.

    A word or tag scores the logarithm of its share of what is inside marked
    content over its share of what is outside, elements that are taken out
    before the scan aside. Where little is outside, that share is drawn towards
    the one inside. Words score at least a little above zero, tags at most zero.
    """
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id", "html")
    labelled = bounded_sample(marked, "page_id", max_pages, seed).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for html in batch.column(0).to_pylist():
                depth = 0
                for piece in without_asides(pieces(html)):
                    if piece.name in CONTENT:
                        depth = max(depth + (-1 if piece.closes else 1), 0)
                    elif piece.name:
                        (inside if depth else outside)[piece.name] += 1
                    else:
                        (inside if depth else outside)[""] += len(piece.text.split())
        names = sorted(inside | outside)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([inside[n] for n in names], pa.int64()),
             pa.array([outside[n] for n in names], pa.int64())], names=["name", "inside", "outside"])

    counts = (labelled.mapInArrow(count, "name string, inside long, outside long").groupBy("name")
              .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
              .where("inside + outside >= 50 or name = ''").collect())
    if not any(r.name == "" for r in counts):
        return UNTRAINED
    all_in, all_out = (sum(n) + len(counts) for n in zip(*((r.inside, r.outside) for r in counts)))
    shares = {r.name: (r.inside + 1) / all_in for r in counts}
    scores = {r.name: float(np.log(shares[r.name] * (all_out + PRIOR) / (r.outside + 1 + PRIOR * shares[r.name]))) for r in counts}
    word = max(scores.pop(""), 0.1)
    learned = {n: max(min(s, 0.0), -10 * word) for n, s in scores.items()}
    return Weights(word, {n: s * word for n, s in UNTRAINED.tags.items()} | learned, UNTRAINED.other * word)


def extract(pages: DataFrame, weights: Weights) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.

    A null or empty page, or one without text, gives an empty text. Repeated
    rows give repeated rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", weights) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
