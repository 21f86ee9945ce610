"""The main text of web pages by composite text density.

Every block of the page's tree has a density: its characters per tag, made
smaller by the characters and tags that belong to links. The block whose
children have the largest sum of densities is the core of the article. All text
of the article, main part or container around it belongs to the article too,
however short, unless it consists of links. The smallest density on the way
from the core up to the body is the threshold that parts outside must reach.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Content that is never text of the page.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|iframe|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
#: A quote opens a value only right after an equals sign. Nothing in a tag is matched twice, so its length does not matter.
_TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)|[!?][^>]*+)>""")
#: Where a tag begins that the end of the page cuts off.
_UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: The number at the end of names like "comment-17".
_NUMBER = re.compile(r"[-_]*\d+$")
#: Elements that end a line of text and stand in the tree; all others are markup within a line.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and names of elements that hold no article text.
_DROPPED = frozenset("aside button dialog footer head menu nav".split())
_DROPPED_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer"
    " masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe"
    " ad-banner ad-container ad-slot ad-unit ad-wrapper author-social comment-form comment-list comment-respond comments-area comments-section"
    " cookie-banner cookie-bar cookie-consent cookie-notice footer-widgets left-sidebar main-menu main-nav main-navigation nav-bar nav-links nav-menu"
    " newsletter-form newsletter-signup page-footer post-navigation primary-menu related-articles related-content related-links related-posts"
    " right-sidebar share-bar share-buttons share-links sidebar-left sidebar-right site-footer site-header site-nav site-navigation skip-link"
    " social-icons social-links social-media social-share subscribe-form top-nav widget-area".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ENDS_PARAGRAPH = _BLOCKS - {"body", "html"}
#: An element that is left open ends when one of these starts.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "p": _ENDS_PARAGRAPH}


class Block:
    """A node of the page's tree; runs of text and inner blocks in page order."""

    __slots__ = ("chars", "content", "doubtful", "links", "link_chars", "name", "spread", "tags")

    def __init__(self, name: str, doubtful: bool = False) -> None:
        self.name, self.content, self.doubtful = name, [], doubtful
        self.chars = self.link_chars = self.tags = self.links = 0
        self.spread = 0.0


def _named_so(name: str, attributes: str) -> bool:
    """Whether a whole class, id or role says that the element is not part of the article; a heading's id is only its anchor."""
    if "=" not in attributes:
        return False
    for kind, *values in _NAMES.findall(attributes):
        if kind.lower() != "id" or name not in _HEADINGS:
            if any(_NUMBER.sub("", x).replace("_", "-") in _DROPPED_NAMES for x in "".join(values).lower().split()):
                return True
    return False


def _without_doubtful(root: Block, holders: dict[str, set[int]]) -> None:
    """Removes the blocks named as no part of the article, unless the article is inside them.

    ``holders`` has the blocks around every main part, around every article and
    around the page's first heading. A block with most of the page's unlinked
    text is kept if the first heading, or without any heading several lines of
    text, are in it: long comments below a short article have neither.
    """
    blocks = _ordered(root)
    plain = {id(x): max(x.chars - x.link_chars, 0) for x in blocks}
    lines = {id(x): sum(isinstance(y, str) for y in x.content) for x in blocks}
    for block in reversed(blocks):
        for inner in block.content:
            if isinstance(inner, Block):
                plain[id(block)] += plain[id(inner)]
                lines[id(block)] += lines[id(inner)]

    def kept(item: Block | str) -> bool:
        if isinstance(item, str) or not item.doubtful or any(id(item) in holders.get(x, ()) for x in ("main", "article")):
            return True
        begins = id(item) in holders["heading"] if "heading" in holders else lines[id(item)] > 1
        return begins and 2 * plain[id(item)] > plain[id(root)]

    for block in blocks:
        block.content = [x for x in block.content if kept(x)]


def parse(page: str) -> Block:
    """The tree of a page's blocks, without those that never hold article text."""
    last = page.rfind(">") + 1
    cut = _UNFINISHED.search(page, last)
    page = _HIDDEN.sub(" ", page[: cut.start()] if cut else page)
    root = Block("html")
    stack, text, link, dropped, at = [root], [], False, [], 0
    holders: dict[str, set[int]] = {}
    doubts = False

    def flush() -> None:
        line = " ".join("".join(text).split())
        text.clear()
        if line:
            stack[-1].content.append(line)
            stack[-1].chars += len(line)

    def take(run: str) -> None:
        if run and not dropped:
            run = html.unescape(run)
            text.append(run)
            if link:
                stack[-1].link_chars += len(" ".join(run.split()))

    for tag in _TAG.finditer(page):
        take(page[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), tag[1] == "/"
        if dropped:
            # Within a dropped element only its own name matters.
            if name == dropped[0] and name not in _VOID:
                dropped[:] = dropped[1:] if closing else [name, *dropped]
            continue
        named = not closing and name not in ("html", "body") and _named_so(name, tag[3])
        outside = name == "header" and not any(x.name in ("article", "main") for x in stack)
        if not closing and name not in _VOID and (name in _DROPPED or outside or (named and name not in _BLOCKS)):
            flush()
            dropped.append(name)
        elif name not in _BLOCKS:
            if name == "br":
                text.append(" ")
            elif name == "a":
                link = not closing
                stack[-1].links += not closing
            stack[-1].tags += not closing and name == "a"
        elif closing:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            flush()
            if place:
                del stack[place:]
        else:
            flush()
            while len(stack) > 1 and name in _ENDED_BY.get(stack[-1].name, ()):
                stack.pop()
            if name not in _VOID and name not in ("html", "body"):
                block = Block(name, name == "form" or (named and name not in ("article", "main")))
                doubts |= block.doubtful
                stack[-1].content.append(block)
                kind = "heading" if name in _HEADINGS else name
                if kind == "heading":
                    holders.setdefault(kind, {id(x) for x in stack})
                elif kind in ("article", "main") and not named:
                    holders[kind] = holders.get(kind, {id(x) for x in stack}) & {id(x) for x in stack}
                stack.append(block)
    take(page[at:])
    flush()
    if doubts:
        _without_doubtful(root, holders)
    return root


def _ordered(root: Block) -> list[Block]:
    """Every block, parents first."""
    found = [root]
    for block in found:
        found.extend(x for x in block.content if isinstance(x, Block))
    return found


def _density(block: Block, share: float) -> float:
    """Characters per tag, adjusted by the share of links in the block and in the whole page."""
    if not block.chars:
        return 0.0
    tags, links, linked = max(block.tags, 1), max(block.links, 1), max(min(block.link_chars, block.chars), 1)
    plain = max(block.chars - linked, 1)
    base = math.log(block.chars * linked / plain + share * block.chars + math.e)
    return block.chars / tags * max(math.log(block.chars / linked * tags / links + 1), 0.0) / base


def lines_of(block: Block) -> list[str]:
    lines, waiting = [], [block]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            lines.append(item)
        else:
            waiting.extend(reversed(item.content))
    return lines


def main_text(page: str | None) -> str:
    """The article's blocks, joined by an empty line; empty if the page has no text."""
    root = parse(page or "")
    blocks = _ordered(root)
    parents = {id(x): block for block in blocks for x in block.content if isinstance(x, Block)}
    for block in reversed(blocks):
        parent = parents.get(id(block))
        if parent is not None:
            parent.chars += block.chars
            parent.link_chars += block.link_chars
            parent.tags += block.tags + 1
            parent.links += block.links
    share = root.link_chars / root.chars if root.chars else 0.0
    density = {id(block): _density(block, share) for block in blocks}
    for block in blocks:
        own = sum(len(x) for x in block.content if isinstance(x, str))
        block.spread = own + sum(density[id(x)] for x in block.content if isinstance(x, Block))
    best = max(blocks, key=lambda x: x.spread)
    threshold, above = density[id(best)], best
    while above is not root:
        threshold = min(threshold, density[id(above)])
        above = parents[id(above)]
    around = _container(best, root, parents)
    lines, waiting = [], [(root, False)]
    while waiting:
        item, inside = waiting.pop()
        if isinstance(item, str):
            lines.append(item)
        elif item is best or (not inside and item is not root and density[id(item)] >= threshold and not _holds(item, best, parents)):
            lines.extend(lines_of(item))
        else:
            inside = inside or item is around
            # A line that is one link is still text if the block around it is.
            plain = inside and not (_linked(item) and _linked(parents.get(id(item), item)))
            waiting.extend((x, inside) for x in reversed(item.content) if plain or isinstance(x, Block))
    return "\n\n".join(lines)


def _container(best: Block, root: Block, parents: dict[int, Block]) -> Block:
    """The outermost article or main part around ``best``, or else the outermost block below the body."""
    above = [best]
    while above[-1] is not root:
        above.append(parents[id(above[-1])])
    named = [x for x in above if x.name in ("article", "main")]
    return named[-1] if named else above[max(len(above) - 2, 0)]


def _linked(block: Block) -> bool:
    """Whether most of the block's text is links."""
    return 2 * block.link_chars > block.chars


def _holds(block: Block, inner: Block, parents: dict[int, Block]) -> bool:
    while inner is not block and id(inner) in parents:
        inner = parents[id(inner)]
    return inner is block


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column("html")]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the article of every page, n_chars its code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out; character references are decoded and white space
    inside a block becomes one blank. Null, empty and text-free pages give an
    empty text. Repeated rows are extracted each. Only page_id, url and html
    are read.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
