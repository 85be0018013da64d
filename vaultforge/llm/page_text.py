"""Extract the main text of web pages with the help of their sites' templates.

Pages of one host share a template. Its tokens are tags and constant text blocks, each with
its place in the page. Tokens that occur equally often on every page form an equivalence
class; a class that holds a tag and covers nearly all of the host's pages is part of the
template, nested in the classes around it by its place. The constant blocks of such classes
belong to the template, what is left are its slots, and the slots of the article make up the
text. Nothing inside an article is ever taken for the template.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultforge.llm.texts import byte_texts, slices, written

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|select|textarea|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<more>(?:"[^"]*"|'[^']*'|[^'">])*+)>|<[/!?a-z][^>]*>""",
    re.S | re.I,
)
# Elements inside a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(["article", "main"])
ASIDE = frozenset(["nav", "footer", "aside", "form", "head", "menu", "dialog"])
# Classes and ids of what is not part of an article. Names that articles also use for their own
# parts, such as "search" or "related", are not among them: the site's template tells those apart.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising ad-banner ad-container ad-slot adsbygoogle sponsored "
    "cookie-banner cookie-bar cookie-consent cookie-notice popup newsletter newsletter-signup "
    "nav navbar navigation nav-menu main-nav main-menu site-nav breadcrumb breadcrumbs pagination pager toolbar "
    "sidebar masthead site-header footer site-footer share-buttons social-links related-posts "
    "comment comments comments-area comment-list comment-form disqus_thread".split()
)
NEVER_ASIDE = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
ANCHORS = frozenset("section p li dt dd".split())  # their ids are often made from headings
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
# Share of a host's pages that a template covers: all of up to ten pages.
COVERED = 0.9
# Elements that hold an article or a part of the frame as a whole.
CONTAINERS = frozenset("html body main article section div td".split())


def _named_aside(tag: str, attributes: str) -> bool:
    """Whether a whole class or id of an element says that it is not part of an article."""
    if tag in NEVER_ASIDE:
        return False
    names = ("class",) if tag in ANCHORS else ("class", "id")
    return any(
        not ASIDE_NAMES.isdisjoint("".join(values).lower().split())
        for name, *values in ATTRIBUTE.findall(attributes)
        if name.lower() in names
    )


class Page:
    """A page's ``blocks`` of text (place, text, whether in an article, number of the innermost
    container) outside menus and the like, and its ``tags`` with their places."""

    def __init__(self, source: str):
        self.blocks: list[tuple[str, str, bool, int]] = []
        self.tags: list[str] = []
        self.line: list[str] = []
        # Open blocks: tag, place, inside an article, outside of it all, container.
        self.open: list[tuple[str, str, bool, bool, int]] = [("", "", False, False, 0)]
        # An advert inside a line: its tag, and how many of these are open.
        self.advert, self.depth = "", 0
        end = 0
        for found in MARKUP.finditer(source):
            if not self.depth:
                self.line.append(source[end : found.start()])
            end = found.end()
            if tag := found["tag"]:
                self._tag(tag.lower(), bool(found["close"]), found["more"])
        if not self.depth:
            self.line.append(source[end:])
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.line)).split())
        self.line, self.depth = [], 0
        _, place, article, aside, container = self.open[-1]
        if text and not aside:
            self.blocks.append((place, text, article, container))

    def _tag(self, tag: str, closes: bool, more: str) -> None:
        if tag in INLINE:
            if tag == "br":
                self.line.append(" ")
            elif self.depth:
                self.depth += (tag == self.advert) * (-1 if closes else 1)
            elif more and not closes and tag not in VOID and _named_aside(tag, more):
                self.advert, self.depth = tag, 1
            return
        self._end_block()
        if closes:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break
            return
        if self.open[-1][0] == "p" or tag in ("li", "td", "tr", "dt", "dd", "option") and self.open[-1][0] == tag:
            self.open.pop()  # its end tag was left out
        _, place, article, aside, container = self.open[-1]
        place = f"{place}/{tag}"
        self.tags.append(place)
        if tag not in VOID:
            aside |= tag in ASIDE or tag == "header" and not article or bool(more and _named_aside(tag, more))
            container = len(self.tags) if tag in CONTAINERS else container
            self.open.append((tag, place, article or tag in ARTICLE, aside, container))


def _number(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\n".join(parts).encode("utf-8", "replace")) >> 1


def _tokens(pages: DataFrame) -> DataFrame:
    """For each host and token: on how many pages it is, and a sum that stands for how often
    it is on each. Kind 0 is a tag, 1 a text block, 2 a text block in an article, 3 the content of
    a page, 4 its longest text block."""
    names = ["host", "token", "kind", "pages", "vector"]

    def run(batches):
        for batch in batches:
            counted: dict[tuple, list[int]] = {}
            for part in slices(batch, "html"):
                hosts, keys = part.column(0).to_pylist(), part.column(1).to_pylist()
                for host, key, source in zip(hosts, keys, byte_texts(part, "html")):
                    page, own = Page(source.decode()), {}
                    own[xxhash.xxh64_intdigest(source) >> 1, 3] = 1
                    own[_number(max((t for _, t, *_ in page.blocks), key=len, default="")), 4] = 1
                    tokens = [(0, tag) for tag in page.tags] + [(1 + a, f"{p}\n{t}") for p, t, a, _ in page.blocks]
                    for kind, token in tokens:
                        name = _number(token), kind
                        own[name] = own.get(name, 0) + 1
                    for name, n in own.items():
                        sums = counted.setdefault((host, *name), [0, 0])
                        sums[0] += 1
                        sums[1] += xxhash.xxh32_intdigest(f"{key} {n}")
            rows = [(*name, *sums) for name, sums in counted.items()]
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    found = pages.mapInArrow(run, "host string, token long, kind int, pages long, vector long")
    return found.groupBy("host", "token", "kind").agg(F.sum("pages").alias("pages"), F.sum("vector").alias("vector"))


def template_blocks(pages: DataFrame) -> DataFrame:
    """The text blocks (``token``) of each ``host``'s template, from ``host``, ``key`` (a
    number for each page) and ``html`` of all its pages.

    Two pages are enough if their longest text blocks differ; otherwise they may be versions
    of one text, all of which would look like a template.
    """
    tokens = written(_tokens(pages), "page-tokens")
    hosts = (
        tokens.filter("kind > 2")
        .groupBy("host")
        .agg(
            F.count_if(F.col("kind") == 4).alias("texts"),
            F.sum(F.when(F.col("kind") == 3, F.col("pages"))).alias("all"),
        )
        .filter("texts > 1")
    )
    common = tokens.filter("kind < 2").join(hosts, "host").filter(F.col("pages") > F.col("all") * COVERED)
    classes = common.groupBy("host", "pages", "vector").agg(
        F.min("kind").alias("kind"), F.collect_list(F.when(F.col("kind") > 0, F.col("token"))).alias("blocks")
    )
    return classes.filter("kind = 0").select("host", F.explode("blocks").alias("token"))


def main_text(source: str, template: set[int]) -> str:
    """The text blocks of a page's article, or of all its slots if it has no article.

    An article element with less text than some other container is a teaser beside the real
    text, so then all slots count."""
    slots = [b for b in Page(source).blocks if b[2] or not template or _number(f"{b[0]}\n{b[1]}") not in template]
    article = [text for _, text, inside, _ in slots if inside]
    others: dict[int, int] = {}
    for _, text, inside, container in slots:
        if not inside:
            others[container] = others.get(container, 0) + len(text)
    if sum(map(len, article)) < max(others.values(), default=0):
        article = []
    return "\n\n".join(article or [text for _, text, *_ in slots])


def extract_text(
    pages: DataFrame, url: str = "url", source: str = "html", broadcast_rows: int = 200_000, keep: list[str] | None = None
) -> DataFrame:
    """Add ``text``, the main text of each page, to the columns in ``keep`` (default: all).

    Character references are decoded, white space inside a block becomes one space, and two
    line ends join the blocks. Menus, headers, footers, forms, scripts, adverts, cookie
    notices and comments are left out. Null and empty pages have an empty text. Pages without a host in
    their address belong to no template, nor does the only page of a host: without an article
    element, such a page keeps the text of its frame. Repeated pages count as one when a
    template is told from its pages' content.
    """
    kept = [c for c in (pages.columns if keep is None else keep) if c != "text"]
    host = F.lower(F.regexp_extract(url, r"^\w+://([^/?#:]+)", 1))
    sites = pages.select(host.alias("host"), F.xxhash64(url, source).alias("key"), F.col(source).alias("html"))
    blocks = template_blocks(sites.filter("host != '' AND html IS NOT NULL"))
    template = written(blocks.groupBy("host").agg(F.collect_set("token").alias("__template")), "templates")
    size = template.agg(F.count("*") + F.coalesce(F.sum(F.size("__template")), F.lit(0))).first()[0]
    template = template.withColumnRenamed("host", "__host")
    joined = pages.select(*kept, F.col(source).alias("__html"), F.coalesce(host, F.lit("")).alias("__host")).join(
        F.broadcast(template) if size <= broadcast_rows else template, "__host", "left"
    )
    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField("text", T.StringType())])

    def run(batches):
        for batch in batches:
            for part in slices(batch, "__html"):
                known = part.column(part.schema.get_field_index("__template")).to_pylist()
                texts = [
                    main_text((h or b"").decode(), set(t or ())) for h, t in zip(byte_texts(part, "__html"), known)
                ]
                columns = [part.column(part.schema.get_field_index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=schema.names)

    return joined.mapInArrow(run, schema)
