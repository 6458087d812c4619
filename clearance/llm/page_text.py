"""Main text of web pages by tag-path ratios.

A page is read as a row of text blocks, each with its path of block elements from the root. Over all blocks of one
path, text length outside links and punctuation are averaged: running text has long, punctuated blocks, while menus
and labels have neither. The two ratios are smoothed over neighbouring blocks of the same container, so that a
heading or a short paragraph is carried by the text around it, then fused into one value, and paths above a share of
the page's typical value are content. List items, table cells and labels are short wherever they stand, so their own
values say little: they are content when running text stands around them, in an element or article that holds both.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearance.llm.common import small_batches, small_transfers

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")

#: Elements that start a new line of text. All others, unknown ones too, stand within a line.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form frameset h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol optgroup option p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements whose content is not text of the page. Only that of the first ones runs to the end of a page without their end
#: tag; an end tag that the others lack is ignored with them.
RAW = frozenset("script style title textarea".split())
OPAQUE = RAW | frozenset("noscript template svg iframe object canvas audio video select".split())
ASIDE = frozenset("nav header footer aside form button menu dialog fieldset".split())
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Elements that are parts of a text, not places on the page.
TEXT_PARTS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote pre figure figcaption".split()
)
HEADINGS = frozenset((f"h{n}",) for n in range(1, 7))
#: Class names, ids and roles of page furniture, alone or followed by a part name.
FURNITURE = re.compile(
    r"(?:site|page|main|top|bottom|global|user|reader|cookie|social|related|left|right)?[-_]?"
    r"(?:ad|ads|adverts?|advertisement|advertising|sponsor|sponsored|promo|promotion|banner|comments?|respond|replies|disqus|"
    r"cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|"
    r"related|recommended|sidebar|widget|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|header|footer|masthead|"
    r"toolbar|complementary|contentinfo|dialog)"
    r"(?:[-_]?(?:box|list|section|bar|area|wrap|wrapper|container|block|slot|unit|item|form|links|text|inner|outer|\d+))*",
    re.I,
)
#: Share of the page's typical value that a path needs.
THRESHOLD = 0.1


@dataclass
class Block:
    """Text between two block tags: its path, the elements it lies in, and what is outside links.

    ``around`` has the elements whose running text speaks for the block too, ``article`` the nearest article or 0.
    """

    path: tuple[str, ...]
    container: int
    around: list[int]
    article: int
    text: list[str] = field(default_factory=list)
    plain: int = 0


def _is_furniture(name: str, attributes: str) -> bool:
    if name in ASIDE:
        return True
    if name in ("html", "body", "main", "article") and "comment" not in attributes.lower():
        return False
    values = (next(filter(None, m.groups()[1:]), "") for m in ATTRIBUTE.finditer(attributes))
    return any(FURNITURE.fullmatch(word) for value in values for word in value.split())


def _surroundings(stack: list[tuple[str, int, bool]]) -> tuple[list[int], int]:
    """Numbers of the open elements from the innermost to the nearest article, and that article's number or 0.

    Outside articles the page itself counts only for text that stands in it directly or in its lists and tables.
    """
    around, part_of_text = [], True
    for name, number, _ in reversed(stack):
        if name in ("html", "body"):
            return around + [number] * part_of_text, 0
        around.append(number)
        if name in ("article", "main"):
            return around, number
        part_of_text = part_of_text and name in TEXT_PARTS
    return around + [0] * part_of_text, 0


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page outside furniture, in page order. Tags may be left open or cut off."""
    stack: list[tuple[str, int, bool]] = []  # element, its number, whether it lies in furniture
    blocks: list[Block] = []
    current: Block | None = None
    at = number = links = 0

    def take(text: str) -> None:
        nonlocal current
        if not text or (stack and stack[-1][2]):
            return
        if current is None:
            if text.isspace():
                return
            path = tuple(name for name, _, _ in stack)
            parent = stack[-2][1] if len(stack) > 1 else 0
            current = Block(path, parent, *_surroundings(stack))
            blocks.append(current)
        current.text.append(text)
        if not links:
            current.plain += len(text)

    while match := TAG.search(html, at):
        take(html[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        name, closing = match[2].lower(), bool(match[1])
        if name in OPAQUE:
            if not closing and not match[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                if end or name in RAW:
                    at = end.end() if end else len(html)
        elif name == "a":
            links = 0 if closing else 1
        elif name == "wbr":
            pass
        elif name == "br" or name in EMPTY:
            take(" ")
        elif name not in BLOCKS:
            pass
        elif closing:
            current, links = None, 0
            if any(name == open_name for open_name, _, _ in stack):
                while stack.pop()[0] != name:
                    pass
        else:
            current, links = None, 0
            if stack and (stack[-1][0] == "p" or stack[-1][0] == name and name in SELF_CLOSING):
                stack.pop()
            number += 1
            aside = bool(stack and stack[-1][2]) or _is_furniture(name, match[3])
            stack.append((name, number, aside))
    take(html[at:])
    return blocks


def _text_holders(running: list[Block]) -> set[int]:
    """Elements that hold running text: its articles, its own elements and those around its paragraphs.

    Elements such as div are paragraphs only where several stand side by side.
    """
    paragraphs = Counter()
    for b in running:
        paragraphs[b.container] += 2 if b.path and b.path[-1] in TEXT_PARTS else 1
    holders = {element for element, count in paragraphs.items() if count > 1}
    return holders | {b.around[0] for b in running} | {b.article for b in running if b.article}


def main_text(html: str) -> str:
    """The main text of a page: blocks in page order, joined by a space, with white space made single."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    sums: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for b in blocks:
        total = sums[b.path]
        total[0] += b.plain
        total[1] += len(PUNCTUATION.findall("".join(b.text))) if b.plain else 0
        total[2] += 1
    ratios = [(sums[b.path][0] / sums[b.path][2], sums[b.path][1] / sums[b.path][2]) for b in blocks]
    values: dict[tuple[str, ...], float] = defaultdict(float)
    for i, b in enumerate(blocks):
        near = [ratios[j] for j in range(max(0, i - 2), min(len(blocks), i + 3)) if blocks[j].container == b.container]
        length, marks = (sum(x[k] for x in near) / len(near) for k in (0, 1))
        values[b.path] = max(values[b.path], length * (1 + marks) if b.plain else 0)
    weight = sum(b.plain for b in blocks) or 1
    typical = sum(values[b.path] * b.plain for b in blocks) / weight
    running = [values[b.path] > 0 and values[b.path] >= THRESHOLD * typical for b in blocks]
    holders = _text_holders([b for b, runs in zip(blocks, running) if runs and b.plain])
    beside = [not holders.isdisjoint(b.around) for b in blocks]
    chosen = [runs or values[b.path] > 0 and near for b, runs, near in zip(blocks, running, beside)]
    # a heading or list of links alone belongs to the text if text that runs on stands before or above it and after it
    last = max((i for i, runs in enumerate(running) if runs), default=0)
    for i, b in enumerate(blocks):
        if not values[b.path] and beside[i] and i < last:
            chosen[i] = b.path[-1:] in HEADINGS or any(chosen[:i])
    return " ".join(filter(None, (" ".join(unescape("".join(b.text)).split()) for b, keep in zip(blocks, chosen) if keep)))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The main text of every whole page: ``id, url, text``.

    Null html counts as empty; a page without text gives an empty string. Repeated rows give repeated results. A
    ``url`` column is passed on where the table has one.
    """
    small_transfers(pages.sparkSession)
    url = F.col("url") if "url" in pages.columns else F.lit(None).cast("string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text = pa.array([main_text(x or "") for x in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), text], ["id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), F.col(html_col).alias("html"))
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("text", T.StringType())])
    return rows.mapInArrow(extract, schema)
