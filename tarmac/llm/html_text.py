"""Main text of web pages.

A page is cut into blocks at its block-level tags. A first pass decides the clear
blocks: those in menus, adverts, comments and other page furniture are out, long
running text is in, blocks that are mostly links are out. A second pass gives each
undecided short block the label of its nearest decided neighbour. Where a page
marks its article, everything outside is furniture and text inside counts as
running text, however short.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.workers import ship_package

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from has have he in is it not of on or that the this to was were which with you "
    "als auch auf aus bei das dem den der des die ein eine er es für ich im ist mit nicht sich sie und von war zu "
    "au aux avec ce dans des du elle en est et il la le les mais ne pas pour que qui sur un une vous "
    "al como con de del el ella en es la las lo los más no para pero por que se su un una y".split()
)
MIN_WORDS = 12
STOP_DENSITY = 0.1
LONG_WORDS = 30
LINK_DENSITY = 0.5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|math|title|object|select|button)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE_TAGS = frozenset("nav footer aside form head menu dialog".split())
_FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
_ATTRIBUTES = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
#: Words that name page furniture in a class or id, alone or beside words of layout: "ad", "top-menu", "related-posts".
_FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner sponsor sponsored promo cookie cookies consent gdpr "
    "notice notices popup modal overlay newsletter subscribe signup nav navbar navigation menu breadcrumb breadcrumbs pagination "
    "pager sidebar widget widgets related recommended share sharing social comment comments disqus respond replies footer "
    "masthead login search toolbar".split()
)
_LAYOUT_WORDS = frozenset(
    "top bottom left right main site page global primary secondary header area bar block body box button buttons container content "
    "form group icons inner item items links list message outer panel post posts articles row section slot unit wrap wrapper".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass
class Block:
    text: str
    linked: int
    furniture: bool
    article: bool


def _attributes(source: str) -> dict[str, str]:
    """A tag's attributes by lower-case name; the first of a name counts, one without a value is empty."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTES.findall(source):
        found.setdefault(name.lower(), "".join(values))
    return found


def _names(attributes: dict[str, str], wanted: frozenset[str]) -> bool:
    """Whether a class or the id consists of wanted words, and words of layout at most."""
    names = (attributes.get("class", "") + " " + attributes.get("id", "")).lower().split()
    parts = ({part for part in re.split(r"[-_]+", name) if part and not part.isdigit()} for name in names)
    return any(words & wanted and words <= wanted | _LAYOUT_WORDS for words in parts)


def _is_furniture(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in _FURNITURE_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    hidden = "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true"
    if hidden or "display:none" in "".join(attributes.get("style", "").lower().split()):
        return True
    if attributes.get("role", "").lower() in _FURNITURE_ROLES:
        return True
    # A heading's id is often made from its words, so it says nothing.
    if tag in _HEADINGS:
        return False
    return _names(attributes, _FURNITURE_WORDS) or not in_article and _names(attributes, frozenset(["header"]))


def _is_article(tag: str, attributes: dict[str, str]) -> bool:
    marked = attributes.get("role", "").lower() == "main" or attributes.get("itemprop", "").lower() == "articlebody"
    return marked or tag in ("article", "main")


def blocks_of(page: str) -> list[Block]:
    """The page's non-empty text blocks in page order."""
    blocks: list[Block] = []
    # Open elements as (tag, in furniture, in article).
    stack: list[tuple[str, bool, bool]] = [("", False, False)]
    parts: list[str] = []
    linked = links = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, furniture, article = stack[-1]
            blocks.append(Block(text, linked, furniture, article))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if links:
            linked += len(text.split())

    end = 0
    for match in _TOKEN.finditer(page):
        if match.start() > end:
            add(page[end : match.start()])
        end = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if match[2]:
            if tag == "a":
                links = max(0, links - 1)
            if any(tag == open_tag for open_tag, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in _VOID and not match[4].endswith("/"):
            if tag in _BLOCKS:
                # A new block ends an open paragraph, and a new item the one before it.
                for at in range(len(stack) - 1, 0, -1):
                    if stack[at][0] == "p" or stack[at][0] == tag == "li":
                        del stack[at:]
                        break
                    if stack[at][0] in _BLOCKS:
                        break
                links = 0
            _, furniture, article = stack[-1]
            attributes = _attributes(match[4]) if match[4] else {}
            furniture = furniture or _is_furniture(tag, attributes, article)
            article = article or not furniture and _is_article(tag, attributes)
            stack.append((tag, furniture, article))
            links += tag == "a"
    add(page[end:])
    close_block()
    return blocks


def _decide(block: Block, marked: bool) -> bool | None:
    """True: main text, False: not, None: undecided."""
    if block.furniture or marked and not block.article:
        return False
    if marked:
        return True
    words = block.text.lower().split()
    if block.linked > LINK_DENSITY * len(words):
        return False
    if len(words) >= LONG_WORDS:
        return True
    stops = sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words)
    return True if len(words) >= MIN_WORDS and stops >= STOP_DENSITY * len(words) else None


def main_text(page: str | None) -> str:
    """The main text's blocks, one a line; empty for an empty or null page."""
    blocks = blocks_of(page) if page else []
    marked = any(block.article for block in blocks)
    labels = [_decide(block, marked) for block in blocks]
    before: list[tuple[int, bool]] = []
    last = (-len(blocks) - 1, False)
    for i, label in enumerate(labels):
        last = last if label is None or blocks[i].furniture else (i, label)
        before.append(last)
    after, kept = (2 * len(blocks) + 1, False), []
    for i in range(len(blocks) - 1, -1, -1):
        if labels[i] is not None:
            after = after if blocks[i].furniture else (i, labels[i])
            good = labels[i]
        else:
            # At equal distance the following block counts: a heading belongs to what it heads.
            good = after[1] if after[0] - i <= i - before[i][0] else before[i][1]
        if good:
            kept.append(blocks[i].text)
    return "\n".join(reversed(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` with its length ``n_chars``, for every page.

    A null or empty page gives an empty text. Repeated rows each keep their
    result; columns other than ``page_id``, ``url`` and ``html`` play no part.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
