"""The main text of web pages by tag-path ratios.

Text and punctuation are added up for each path of tags from the root to a block of text. Article paragraphs share
a path with much of both per block; menus and notices have paths with little, or with text in links alone. Each path's
ratio is fused with the smoothed ratio of the paths around it. Paths with a high enough one tell which element holds
the content, and the blocks there are kept in page order, short ones included.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.frames import map_batches, slices

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>
    |<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.I | re.S | re.X)
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that the start of another one ends without an end tag, and where the search for them stops.
ENDED_BY_NEXT = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)), "tr": ("tr", ("table",)),
                 "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table"))}
#: Elements, and words in class, id or role, that mark what is not the article. The words do not count on an
#: element with the page's heading, nor on one with more than MOST of its text that has parts of its own or faces no
#: heading elsewhere: there they tell how a whole page is laid out.
ASIDE = frozenset("head nav aside footer form menu button dialog".split())
ASIDE_WORD = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|side-?bar|footer|comments?|disqus|
    cookies?|consent|notices?|alert|pop-?up|modal|newsletter|subscribe|share|sharing|social|related|widget|masthead|toolbar|login|search)(?:$|[\s_-])""", re.I | re.X)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
MOST = 0.75
MARKS = re.compile(r"[.,;:!?、。，]")
#: Share of the best path's ratio that makes a path content, and the share of its text in links that makes it a menu.
LEAST_SHARE, LINKED = 0.2, 0.5
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")


class Paths:
    """The tag paths of a page as a tree. A path has a number; those that it goes on from have smaller ones."""

    def __init__(self):
        self.parent, self.tag, self._numbers = [0], [""], {}

    def below(self, path: int, tag: str, name: str) -> int:
        number = self._numbers.setdefault((path, name), len(self.parent))
        if number == len(self.parent):
            self.parent.append(path), self.tag.append(tag)
        return number


def text_blocks(page: str) -> tuple[Paths, list[tuple[int, str, float]]]:
    """All tag paths, and (path, text, share in links) of every block outside menus, notices and the like, in page order."""
    paths = Paths()
    open_tags: list[tuple[str, int, bool, int]] = []  # tag, path, whether it is set aside, innermost marked element
    count: Counter[str] = Counter()  # open tags
    marked = [[0, 0, 0, 0]]  # elements with such a word: the marked one around it, characters, headings, parts; the first is the page
    out: list[tuple[int, list[tuple[str, int, bool]]]] = []
    parts: list[tuple[str, int, bool]] = []

    def end_block() -> None:
        if parts:
            out.append((open_tags[-1][1] if open_tags else 0, parts.copy()))
            parts.clear()

    def close(tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        if not any(count[tag] for tag in tags):
            return
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] in tags:
                if any(tag in BLOCKS for tag, _, _, _ in open_tags[i:]):
                    end_block()
                count.subtract(tag for tag, _, _, _ in open_tags[i:])
                del open_tags[i:]
                return
            if open_tags[i][0] in within:
                return

    def read(text: str) -> None:
        if text and not (open_tags and open_tags[-1][2]):
            mark = open_tags[-1][3] if open_tags else 0
            parts.append((html.unescape(text), mark, count["a"] > 0))
            marked[mark][1] += len(text.strip())

    at = 0
    for token in TOKEN.finditer(page):
        read(page[at:token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if token[2]:
            close((tag,))
            continue
        if tag in BLOCKS:
            end_block()
            close(("p",), ("table", "td", "th", "article", "section", "aside", "div", "blockquote", "li", "button"))
        if tag in ENDED_BY_NEXT:
            others, within = ENDED_BY_NEXT[tag]
            close(tuple(others.split()), within)
        if tag == "br":
            parts.append((" ", 0, False))
        if tag not in EMPTY and not token[4].endswith("/"):
            names = " ".join(a or b or c for a, b, c in NAMED.findall(token[4]))
            header = tag == "header" and not count["article"] and not count["main"]
            aside = bool(open_tags and open_tags[-1][2]) or tag in ASIDE or header
            path, mark = open_tags[-1][1::2] if open_tags else (0, 0)
            if not aside and tag not in ("html", "body") and ASIDE_WORD.search(names):
                marked.append([mark, 0, 0, 0])
                mark = len(marked) - 1
            if not aside:
                marked[mark][2] += tag == "h1"
                marked[mark][3] += tag in ("article", "main", "h2")
            if tag in BLOCKS:
                path = paths.below(path, tag, f"{tag}.{names}" if names else tag)
            open_tags.append((tag, path, aside, mark))
            count[tag] += 1
    read(page[at:])
    end_block()
    for around, *sums in reversed(marked[1:]):
        marked[around][1:] = [a + b for a, b in zip(marked[around][1:], sums)]
    kept = [True]
    for around, length, headings, inner in marked[1:]:
        most = length > MOST * marked[0][1] and (inner > 0 or not marked[0][2])
        kept.append(kept[around] and (headings > 0 or most))
    blocks = []
    for path, some in out:
        text = " ".join("".join(text for text, mark, _ in some if kept[mark]).split())
        if text:
            blocks.append((path, text, min(sum(len(text.strip()) for text, mark, linked in some if linked and kept[mark]) / len(text), 1.0)))
    return paths, blocks


def main_text(page: str | None) -> str:
    """The article's blocks, one a line; empty if there is none.

    The elements around content hold the article: all that is in them is kept but menus, which are paths with most of
    their text in links, and links before and after the content. If that element is the whole page, blocks of other paths
    are kept between content, and headings right before it.
    """
    paths, blocks = text_blocks(page or "")
    totals: dict[int, list[float]] = {}
    for path, text, linked in blocks:
        total = totals.setdefault(path, [0, 0, 0, 0])
        for i, n in enumerate((1, len(text), len(MARKS.findall(text)), linked * len(text))):
            total[i] += n
    if not totals:
        return ""
    menus = {path for path, (_, length, _, linked) in totals.items() if linked > LINKED * length and paths.tag[path] != "h1"}
    own = [0 if path in menus else length / n * (1 + marks / n) for path, (n, length, marks, _) in totals.items()]
    padded = [own[0], *own, own[-1]]
    fused = [(b * (a + 2 * b + c) / 4) ** 0.5 for a, b, c in zip(padded, padded[1:], padded[2:])]
    least = LEAST_SHARE * max(fused)
    content = {path for path, r in zip(totals, fused) if r and r >= least}
    holds = {paths.parent[path] for path in content}
    inside = [False] * len(paths.parent)
    for path in range(1, len(inside)):
        inside[path] = inside[paths.parent[path]] or path in holds and paths.tag[path] not in ("html", "body")
    there = [i for i, (path, _, linked) in enumerate(blocks) if path in content and linked <= LINKED]
    first, last = (there[0], there[-1]) if there else (0, -1)
    while first and paths.tag[blocks[first - 1][0]] in HEADINGS:
        first -= 1
    return "\n".join(text for i, (path, text, linked) in enumerate(blocks)
                     if path not in menus and (first <= i <= last or linked <= LINKED and (path in content or inside[path])))


def main_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``html_col`` replaced by text (main text) and n_chars (its code points). NULL counts as empty."""
    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_col):
            texts = [main_text(page) for page in batch.column(html_col).to_pylist()]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in others} | {"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    schema = T.StructType([*(pages.schema[c] for c in others), T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return map_batches(pages.select(*others, F.col(html_col)), extract, schema)
