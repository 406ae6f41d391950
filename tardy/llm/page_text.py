"""Main text of web pages, with the help of a style tree for each site.

All pages of a host are merged into one tree of styles: a node is an element's path of tags, classes and
ids. A node matters if it differs between pages, measured by two entropies over the host's pages: that of
its layouts (the tags directly inside) and that of its texts (a text found on every page tells nothing, a text
found on one page tells most). Branches of low importance are cut from every page, as are elements
that say what they are (navigation, forms, adverts, comments and so on), unless they hold the article. Plain paragraphs, headings and
lists of an article are never cut, however often their text recurs.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.llm.staging import staged, unused

#: Branches below this importance (0 to 1) are cut, if so many different pages of the host have them.
LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 5
#: Weight of a node's layouts beside its texts.
LAYOUT_WEIGHT = 0.1

# Elements that are never content, and those whose inside is not markup.
_NEVER = frozenset("nav footer aside button select dialog noscript template iframe object svg canvas menu".split())
_RAW = "script|style|title|textarea|noframes|xmp"
# Words in a class, id or role that say an element is not content.
_SAYS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr menu menubar nav navbar navigation newsletter notice notices popup "
    "promo promoted promotion related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Names that tell of a layout, such as has-sidebar, and elements that hold a page's content whatever they say.
_LAYOUT = re.compile(r"\b(?:has|no|with|without)[-_][\w-]+")
_ALWAYS = frozenset("html body main".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
_FLOW = frozenset("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element on the left ends where one on the right begins.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "tbody", "tfoot"},
             "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "p": _BLOCKS}

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"""|<[/!?]?[a-z](?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+(?:>|\Z)""", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-z][^\s/>]*)", re.I)
_IDENTITY = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@dataclass
class _Element:
    tag: str
    style: str
    cut: bool
    place: str
    node: int = 0
    doubts: tuple[int, ...] = ()
    inside: list[str] = field(default_factory=list)


@dataclass
class Block:
    """A text block with the style nodes above it that may be cut, and where it stands.

    ``doubts`` numbers the elements around it that are forms or say that they are not content.
    """

    text: str
    nodes: tuple[int, ...]
    cut: bool
    place: str
    doubts: tuple[int, ...] = ()
    title: bool = False


def _hash(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _settle(blocks: list[Block], forms: set[int], holders: set[int], kept: set[int]) -> None:
    """Cuts the blocks in doubtful elements, except in those that hold the page's content.

    ``kept`` are known to hold it. Of the ``holders`` (forms, and elements around an article or a main heading), those
    are kept as well that have more text than the page has without them. Once an article stands free, others in
    doubtful elements are comments or teasers, and only forms are looked at.
    """
    sizes, articles = Counter(), set()
    for b in blocks:
        if not b.cut:
            sizes[b.doubts] += len(b.text)
            if b.place == "article":
                articles.add(b.doubts)

    def free() -> tuple[int, bool]:
        return sum(n for d, n in sizes.items() if kept.issuperset(d)), any(kept.issuperset(d) for d in articles)

    size, found = free()
    for doubts in sorted(sizes, key=lambda d: (len(d), -sizes[d])):
        more = set(doubts) - kept
        if more and more <= (forms if found else holders) and sizes[doubts] > size:
            kept |= more
            size, found = free()
    for b in blocks:
        b.cut = b.cut or not kept.issuperset(b.doubts)


def parse(page: str) -> tuple[list[Block], list[tuple[int, int]]]:
    """The text blocks of a page in order, and ``(node, layout)`` for every styled element."""
    root = _Element("", "", False, "")
    stack, blocks, layouts, words = [root], [], [], []
    n_doubts, forms, holders, kept = 0, set(), set(), set()

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            top = stack[-1]
            heading = any(e.tag in _HEADINGS for e in stack)
            hidden = top.cut or any(e.tag == "header" for e in stack) and not (heading and top.place == "article")
            blocks.append(Block(text, tuple(e.node for e in stack if e.node), hidden, top.place, top.doubts, any(e.tag == "h1" for e in stack)))

    def leave() -> None:
        gone = stack.pop()
        if gone.node:
            layouts.append((gone.node, _hash(*gone.inside)))

    at = 0
    for token in _TOKEN.finditer(page):
        words.append(page[at:token.start()])
        at = token.end()
        tag = _TAG.match(token[0])
        if token[1] or not tag:
            continue
        closing, name = tag[1], tag[2].lower()
        if name == "br":
            words.append(" ")
        identity = "" if closing else " ".join(v.strip("\"'").lower() for v in _IDENTITY.findall(token[0]))
        says = identity and not _SAYS.isdisjoint(re.split(r"[^a-z]+", _LAYOUT.sub("", identity)))
        inline = name not in _BLOCKS and name not in _NEVER
        caption = name == "label" and any(e.tag == "form" for e in stack)
        if closing:
            if any(e.tag == name for e in stack):
                if not inline:
                    end_block()
                elif stack[-1].tag == name:
                    end_block()
                while stack[-1].tag != name:
                    leave()
                leave()
            continue
        if inline and not says and not caption or name in _VOID:
            if name == "hr":
                end_block()
            continue
        end_block()
        while len(stack) > 1 and name in _ENDED_BY.get(stack[-1].tag, ()):
            leave()
        above = stack[-1]
        above.inside.append(name)
        style = f"{above.style}/{name}.{identity}" if identity else f"{above.style}/{name}"
        outermost = name in ("article", "main") and above.place != "article"
        place = name if outermost else above.place
        own = name not in _ALWAYS and (bool(identity) or name not in _FLOW and name not in ("article", "section", "header"))
        if name == "main":
            kept.update(above.doubts)
        elif outermost or name == "h1":
            holders.update(above.doubts)
        doubts = above.doubts
        if name == "form" or says and not outermost and name not in _ALWAYS:
            n_doubts += 1
            doubts = (*doubts, n_doubts)
            if not says:
                forms.add(n_doubts)
                holders.add(n_doubts)
        stack.append(_Element(name, style, above.cut or caption or name in _NEVER, place, _hash(style) if own else 0, doubts))
    words.append(page[at:])
    end_block()
    while len(stack) > 1:
        leave()
    _settle(blocks, forms, holders, kept)
    return blocks, layouts


def _main_part(blocks: list[Block]) -> list[Block]:
    """The blocks of a page's article (else its main part, else all of it) that are not cut."""
    kept = [b for b in blocks if not b.cut]
    for place in ("article", "main"):
        if any(b.place == place for b in kept):
            return [b for b in kept if b.place == place]
    return kept


def main_text(page: str, unimportant: frozenset[int] = frozenset()) -> str:
    """The blocks of a page's article (else its main part, else all of it), one a line, without cut branches."""
    return "\n".join(b.text for b in _main_part(parse(page)[0]) if unimportant.isdisjoint(b.nodes))


def _article_key(blocks: list[Block]) -> int:
    """The same for all captures of an article, whatever changes around it: a hash of the main headings and of the
    longest block in the branch that has most text. Only the page's main part counts."""
    blocks = _main_part(blocks)
    sizes = Counter()
    for b in blocks:
        sizes[b.nodes] += len(b.text)
    most = max(sizes, key=sizes.get, default=())
    return _hash(*(b.text for b in blocks if b.title), max((b.text for b in blocks if b.nodes == most), key=len, default=""))


def style_importance(pages: DataFrame, host_col: str, html_col: str) -> DataFrame:
    """``(host, node, pages, importance)`` of every style node on the pages of each host.

    Captures of one article count once, so that they do not make it look like a template, even if adverts or dates
    around it change.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for host, page in zip(batch.column(host_col).to_pylist(), batch.column(html_col).to_pylist()):
                blocks, layouts = parse(page or "")
                whole = _article_key(blocks)
                rows |= {(host, node, False, _hash(b.text), whole) for b in blocks for node in b.nodes}
                rows |= {(host, node, True, layout, whole) for node, layout in layouts}
            types = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                                             ["host", "node", "layout", "value", "page"])

    seen = pages.select(host_col, html_col).mapInArrow(scan, "host string, node long, layout boolean, value long, page long")
    found = seen.distinct().groupBy("host", "node", "layout", "value").agg(F.count("*").cast("double").alias("n"))
    # Over m pages, a text on n of them has entropy log n / log m; layouts have the entropy of their shares.
    stats = found.groupBy("host", "node").agg(
        F.sum(F.when(F.col("layout"), F.col("n"))).alias("m"),
        F.avg(F.when(~F.col("layout"), F.log("n"))).alias("text"),
        F.sum(F.when(F.col("layout"), F.col("n") * F.log("n"))).alias("shares"))
    whole = F.log("m")
    texts = F.greatest(1 - F.coalesce("text", F.lit(0.0)) / whole, F.lit(0.0))
    layouts = 1 - F.col("shares") / F.col("m") / whole
    return stats.select("host", "node", F.col("m").cast("long").alias("pages"), F.when(
        F.col("m") > 1, LAYOUT_WEIGHT * layouts + (1 - LAYOUT_WEIGHT) * texts).otherwise(F.lit(1.0)).alias("importance"))


def with_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with each page's main text; an empty one for a null or empty page.

    Every row stays. Pages without a URL form a site of their own. An existing ``text_col`` is replaced.
    """
    pages = pages.drop(text_col)
    host, low = unused(pages, "host"), unused(pages, "low")
    url_host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[^:/?#]*:?//([^/?#]*)", 1))
    pages = pages.withColumn(host, url_host)
    cut = style_importance(pages, host, html_col).where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
    # One row for a host: its repeated styles, of which there are fewer than pages by LEAST_PAGES.
    cut = staged(cut.groupBy("host").agg(F.collect_set("node").alias("nodes"))).toDF(host, low)
    names = [c for c in pages.columns if c != host]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", frozenset(nodes or ())) for page, nodes in
                     zip(batch.column(html_col).to_pylist(), batch.column(low).to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.string())], [*names, text_col])

    fields = [f for f in pages.schema.fields if f.name != host]
    return pages.join(cut, host, "left").select(*names, low).mapInArrow(
        extract, T.StructType([*fields, T.StructField(text_col, T.StringType())]))
