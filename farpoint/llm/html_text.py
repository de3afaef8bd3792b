"""Extract the main text of web pages from flat blocks of text.

A page is cut into blocks wherever a paragraph, heading, list item or other box begins or
ends.  A decision tree tells article text from the rest by each block's word count and
link density, those of its neighbours, and the kind of element around it.  The tree is
trained on the small table ``EXAMPLES`` each time a job starts.

Boxes named after sidebars, comments and the like are left out.  Names that only tell what a
page has beside its article, such as ``has-sidebar``, don't count, and an article or main
element inside a named box starts afresh.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from farpoint.llm.common import slices
from farpoint.session import read_table

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|svg|iframe|object|title)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)
      | </?[a-z][^>]*+(?:>|\Z) | <[!?/][^>]*+(?:>|\Z)""",
    re.X | re.S | re.I,
)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
BOXES = set("article main section div ul ol dl table nav header footer aside form fieldset dialog menu button select textarea figure".split())
ASIDE = set("nav footer aside form fieldset dialog menu button select textarea".split())
# An article in one of these is a teaser; other marks can come from a wrapper of the page.
FIRM = set("nav footer aside dialog menu button select textarea".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# What boxes beside the article are named after, in their last word that says something.
ASIDE_NAME = re.compile(
    r"""ads?|advert\w*|banner|promo\w*|sponsor\w*|menu|nav\w*|sidebar|footer|comment\w*|repl(?:y|ies)|respond|disqus|cookies?|consent|notices?|alert
      |newsletter|subscri\w*|shar(?:e|ing)|social|related|recommend\w*|breadcrumbs?|pagination|popup|modal|overlay|widgets?|login|search|complementary
      |contentinfo""",
    re.X,
)
PLAIN_ENDINGS = set("area articles bar block body box button buttons column container content form group holder icons inner item items left link links list "
                    "outer panel posts right row section signup slot stories text thread top bottom unit wrap wrapper zone".split())
MAIN_NAMES = set("article entry hentry main post story".split())
# A name that begins like this tells what a page or its article has beside it.
WHOLE_BEGINNINGS = set("has no with without".split())
WHOLE_PAGE = re.compile(r"<(?:main|article|header|footer|nav|h1)\b", re.I)


def is_aside(attributes: str) -> bool:
    """Whether a box is named after something other than the article, such as ``comment-list`` but not ``has-sidebar``."""
    found = False
    for name in " ".join(m[1].strip("\"'") for m in NAMES.finditer(attributes)).lower().split():
        words = re.findall("[a-z]+", name)
        if name in MAIN_NAMES:
            return False
        if not words or words[0] in WHOLE_BEGINNINGS or words[0] in ("content", "main") and words[-1] in ("wrap", "wrapper", "container"):
            continue
        while len(words) > 1 and words[-1] in PLAIN_ENDINGS:
            words.pop()
        found = found or bool(ASIDE_NAME.fullmatch(words[-1]))
    return found


FEATURES = ["aside", "article", "prose", "words", "links", "words_before", "links_before", "words_after", "links_after"]
# aside: inside a menu, advert, form, notice or comment; article: inside an article or main
# element; prose: a paragraph or heading; links: share of words in links.  The last number is 1 for main text.
EXAMPLES = [
    (1, 0, 1, 8, 0.0, 1, 1.0, 9, 0.0, 0), (1, 0, 1, 60, 0.0, 1, 1.0, 40, 0.0, 0), (1, 0, 1, 1, 1.0, 1, 1.0, 1, 1.0, 0),
    (1, 1, 1, 30, 0.0, 45, 0.0, 12, 0.0, 0), (1, 1, 1, 3, 1.0, 45, 0.0, 3, 1.0, 0), (1, 0, 1, 14, 0.1, 70, 0.0, 0, 0.0, 0),
    (1, 1, 1, 90, 0.0, 80, 0.0, 70, 0.0, 0), (1, 1, 1, 5, 0.0, 5, 0.0, 60, 0.0, 0), (0, 1, 1, 9, 0.0, 8, 0.0, 60, 0.0, 1),
    (0, 1, 1, 80, 0.0, 9, 0.0, 50, 0.0, 1), (0, 1, 1, 1, 0.0, 40, 0.0, 30, 0.0, 1), (0, 1, 1, 2, 0.0, 3, 0.0, 14, 0.0, 1),
    (0, 1, 1, 25, 0.2, 60, 0.0, 70, 0.0, 1), (0, 1, 1, 4, 1.0, 60, 0.0, 50, 0.0, 1), (0, 1, 1, 12, 0.5, 30, 0.0, 40, 0.0, 1),
    (0, 1, 1, 200, 0.1, 0, 0.0, 0, 0.0, 1), (0, 1, 1, 3, 1.0, 3, 1.0, 3, 1.0, 0), (0, 1, 1, 2, 1.0, 2, 1.0, 4, 1.0, 0),
    (0, 1, 1, 6, 1.0, 5, 1.0, 6, 1.0, 0), (0, 1, 1, 1, 0.0, 0, 0.0, 0, 0.0, 1), (0, 1, 1, 50, 0.0, 40, 0.0, 2, 1.0, 1),
    (0, 1, 1, 12, 0.3, 2, 1.0, 3, 1.0, 1), (0, 1, 1, 6, 0.0, 1, 1.0, 40, 0.0, 1), (0, 1, 1, 3, 0.0, 20, 0.0, 1, 1.0, 1),
    (0, 1, 1, 30, 0.0, 3, 1.0, 9, 0.9, 1), (0, 0, 0, 60, 0.0, 40, 0.0, 2, 1.0, 1), (0, 0, 0, 45, 0.0, 1, 1.0, 1, 1.0, 1),
    (1, 0, 1, 25, 0.0, 9, 0.0, 30, 0.0, 0), (0, 0, 0, 45, 0.0, 7, 0.0, 60, 0.0, 1), (0, 0, 1, 70, 0.1, 50, 0.0, 8, 0.2, 1),
    (0, 0, 1, 30, 0.0, 40, 0.0, 35, 0.0, 1), (0, 0, 1, 7, 0.0, 2, 1.0, 60, 0.0, 1), (0, 0, 1, 6, 0.0, 50, 0.0, 45, 0.0, 1),
    (0, 0, 1, 120, 0.2, 0, 0.0, 0, 0.0, 1), (0, 0, 0, 5, 0.0, 2, 1.0, 3, 1.0, 0), (0, 0, 0, 2, 1.0, 2, 1.0, 2, 1.0, 0),
    (0, 0, 0, 8, 0.0, 4, 0.0, 5, 0.5, 0), (0, 0, 0, 9, 0.3, 60, 0.0, 0, 0.0, 0), (0, 0, 0, 40, 0.9, 5, 1.0, 6, 1.0, 0),
    (0, 0, 0, 3, 0.0, 0, 0.0, 2, 1.0, 0), (0, 0, 1, 8, 0.0, 0, 0.0, 9, 0.0, 1), (0, 0, 1, 9, 0.0, 8, 0.0, 7, 0.0, 1),
    (0, 0, 1, 7, 0.0, 9, 0.0, 0, 0.0, 1), (0, 0, 1, 5, 0.0, 3, 1.0, 12, 0.0, 1), (0, 0, 1, 11, 0.0, 12, 0.0, 2, 1.0, 1),
    (0, 0, 1, 6, 1.0, 5, 1.0, 6, 1.0, 0), (0, 0, 1, 4, 1.0, 40, 0.0, 3, 1.0, 0), (1, 0, 1, 9, 0.0, 9, 0.0, 9, 0.0, 0),
    (1, 1, 1, 20, 0.0, 30, 0.0, 25, 0.0, 0), (0, 0, 0, 7, 0.0, 9, 0.0, 0, 0.0, 0),
]


@dataclass
class Split:
    """Rows whose ``feature`` is at most ``cut`` go to ``low``, the others to ``high``; ends are 0 or 1."""

    feature: int
    cut: float
    low: Split | int
    high: Split | int


def train(rows: list[tuple]) -> Split | int:
    """The tree that splits labelled rows by the purest cut until every end has one label."""
    ones = sum(row[-1] for row in rows)
    if ones in (0, len(rows)):
        return int(ones > 0)

    def impurity(part: list[tuple]) -> float:
        hits = sum(row[-1] for row in part)
        return hits * (len(part) - hits) / len(part)

    cuts = []
    for k in range(len(rows[0]) - 1):
        values = sorted({row[k] for row in rows})
        for low, high in zip(values, values[1:]):
            cut = (low + high) / 2
            cuts.append((impurity([r for r in rows if r[k] <= cut]) + impurity([r for r in rows if r[k] > cut]), k, cut))
    if not cuts:
        return int(2 * ones > len(rows))
    _, k, cut = min(cuts)
    return Split(k, cut, train([r for r in rows if r[k] <= cut]), train([r for r in rows if r[k] > cut]))


def decide(tree: Split | int, row: tuple) -> int:
    while isinstance(tree, Split):
        tree = tree.low if row[tree.feature] <= tree.cut else tree.high
    return tree


def blocks(page: str) -> list[tuple[str, int, int, int, int, float]]:
    """The page's blocks in order: text, aside, article, prose, words and link density."""
    found, text, linked = [], [], 0
    boxes: list[tuple[str, int, bool]] = []
    in_link, prose = False, 0
    home: list[tuple | None] = []  # the box around the first article; articles in other named boxes are teasers

    def close() -> None:
        nonlocal linked
        words = html.unescape("".join(text)).split()
        if words:
            _, aside, article = boxes[-1] if boxes else ("", 0, False)
            found.append((" ".join(words), int(aside > 0), int(article), prose, len(words), min(1.0, linked / len(words))))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        text.append(part)
        if in_link:
            linked += len(part.split())

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            in_link = not m["end"]
        elif tag == "br":
            text.append(" ")
        if not tag or tag in INLINE:
            continue
        close()
        in_link, prose = False, int(tag in PROSE and not m["end"])
        if tag not in BOXES:
            continue
        if m["end"]:
            depth = max((i for i, box in enumerate(boxes) if box[0] == tag), default=None)
            if depth is not None:
                del boxes[depth:]
        elif not m["attributes"].endswith("/"):
            _, aside, article = boxes[-1] if boxes else ("", 0, False)
            around = boxes[-1] if boxes else None
            if tag in ("article", "main") and not home:
                home.append(around)
            if aside < 2 and (tag == "main" or tag == "article" and not article and around is home[0]):
                aside = 0
            if tag in FIRM:
                aside = 2
            elif tag == "form":
                # Some pages lie in one form as a whole.
                end = page.find("</form", at)
                aside = max(aside, int(not WHOLE_PAGE.search(page, at, end if end > 0 else len(page))))
            elif tag in ASIDE or (tag == "header" and not article) or is_aside(m["attributes"]):
                aside = max(aside, 1)
            boxes.append((tag, aside, article or tag in ("article", "main")))
    add(page[at:])
    close()
    return found


def main_text(page: str | None, tree: Split | int) -> str:
    """The page's article text, a line per block; empty if there is none."""
    found = blocks(page or "")
    sizes = [(0, 0.0), *(b[4:] for b in found), (0, 0.0)]
    return "\n".join(b[0] for i, b in enumerate(found) if decide(tree, (*b[1:4], *sizes[i + 1], *sizes[i], *sizes[i + 2])))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every ``page_id, url, html`` row.

    ``text`` is empty for NULL pages and those without main text; cut-off pages are read as
    far as they go.  Repeated rows are kept.  Other columns are ignored.
    """
    tree = train(EXAMPLES)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page, tree) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.select(["page_id", "url"]), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_pages(read_table(spark, folder, "pages"))
