"""Extract the main text of web pages, without the template of their site.

A site repeats its menus, footers and notices as equal subtrees of elements on many
pages.  The first pass hashes the subtrees and counts, by host, the pages that have each, copies
of a page once; the second deletes subtrees that recur.  Within articles it counts articles
instead of pages, so an article shown on many pages stays.  Common sentences recur in articles by
chance, so what stands there must be in most of them, and a plain paragraph in three of four.  Elements
that never hold the main text by what they are (scripts, menus, forms, adverts, comments) go
on every page, as a site may have few pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens.llm.tables import joinable, slices

LEAST_PAGES = 5  # of a host, with different texts, that must share a subtree
LEAST_SHARE = 0.2  # of a host's different pages that must share it
LEAST_SHARE_WITHIN = 0.5  # of its different articles, for what stands within them
LEAST_SHARE_PARAGRAPH = 0.75  # for plain paragraphs

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_BLOCKS = frozenset("address article aside blockquote body dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table ul".split())
_NEVER = frozenset("nav footer aside form button dialog menu head".split())
_CONTENT = frozenset(["article", "main"])
# What a template may add to an article: blocks that stand for themselves.  A recurring word, heading, list item or table cell belongs to the text around it.
_WHOLE = frozenset("address blockquote center details div dl fieldset figure ol p section table ul".split())
_WHOLE_IN_PARTS = frozenset("article dl main ol table ul".split())
_PARTS = frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 li pre summary tbody td tfoot th thead tr".split()) | _INLINE
# Words in class names and ids, and roles, of elements beside the main text, outside articles.
_BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo breadcrumb breadcrumbs comment comments respond disqus cookie cookies consent notice "
    "footer header masthead menu nav navbar navigation pagination popup modal related share sharing sidebar social subscribe newsletter widget "
    "complementary contentinfo search alert".split()
)
# Within articles such words also name parts of the text, so only these whole class names and roles count.
_BESIDE_CLASSES = frozenset(
    "ad ads advert advertisement adsbygoogle ad-container ad-slot sponsored-links breadcrumb breadcrumbs comments comments-area comment-list comment-respond "
    "cookie-banner cookie-consent cookie-notice navbar pagination post-navigation related-articles related-links related-posts jp-relatedposts "
    "share-buttons sharing-buttons sharedaddy social-icons social-links social-share newsletter-signup subscribe-form".split()
)
_COMMENTS = frozenset(["comment", "comments"])  # class names of a reader's comment, also on an article of its own
_BESIDE_ROLES = frozenset("banner complementary contentinfo dialog alertdialog menu menubar navigation search".split())


# Running sums of a page are taken modulo this prime.
_PRIME, _BASE = (1 << 61) - 1, 0x1B873593CC9E2D51


class _Element:
    __slots__ = ("tag", "first", "subtree", "up", "beside", "content", "part")

    def __init__(self, tag: str, first: int, up: _Element | None, beside: bool) -> None:
        self.tag, self.first, self.subtree, self.up = tag, first, 0, up
        self.content = tag in _CONTENT or (up is not None and up.content)
        self.beside = beside or (up is not None and up.beside)
        self.part = tag in _PARTS or (up is not None and up.part and tag not in _WHOLE_IN_PARTS)


def _beside(tag: str, attributes: str, inside: bool) -> bool:
    if tag in _NEVER or (tag == "header" and not inside):
        return True
    if not attributes:
        return False
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), value.strip("\"'").lower())
    if "hidden" in found or found.get("aria-hidden") == "true":
        return True
    names, roles = found.get("class", ""), found.get("role", "")
    if tag not in _INLINE and not _COMMENTS.isdisjoint(names.split()):
        return tag not in ("body", "html")
    if tag in ("body", "html", *_CONTENT):
        return False
    if inside:
        return not (_BESIDE_CLASSES.isdisjoint(names.split()) and _BESIDE_ROLES.isdisjoint(roles.split()))
    return not _BESIDE.isdisjoint(re.split(r"[\s_-]+", f"{names} {roles} {found.get('id', '')}"))


def parse(html: str, hashed: bool = True) -> tuple[list[_Element], list[tuple[_Element | None, str | None]]]:
    """The elements of a page, and its text in order: pieces with the element they are in, None between blocks.

    If ``hashed``, each element gets a hash of its subtree.  It follows from running sums over the page's tags and
    texts, so deep nesting costs no more than flat pages.
    """
    elements, pieces, open_, at, sums = [], [], [], 0, [0]

    def read(source: str) -> None:
        if hashed and not source.isspace():
            sums.append((sums[-1] * _BASE + _hash(source)) % _PRIME)

    def close(depth: int, end: int) -> None:
        while len(open_) > depth:
            element = open_.pop()
            element.subtree = (sums[end] - sums[element.first] * pow(_BASE, end - element.first, _PRIME)) % _PRIME

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            pieces.append((open_[-1] if open_ else None, html[at : token.start()]))
            read(html[at : token.start()])
        before, at = len(sums) - 1, token.end()
        read(token[0])
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append((open_[-1] if open_ else None, " "))
        if tag not in _INLINE:
            pieces.append((None, None))
        if token[2]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i].tag == tag), None)
            if depth is not None:
                close(depth, len(sums) - 1)
            continue
        if tag in _BLOCKS or tag == "li":
            # A new block ends an open paragraph; a new list item ends the last one.
            for i in range(len(open_) - 1, -1, -1):
                if open_[i].tag == "p" or (tag == "li" and open_[i].tag == "li"):
                    close(i, before)
                    break
                if open_[i].tag in _BLOCKS:
                    break
        if tag not in _VOID:
            up = open_[-1] if open_ else None
            open_.append(_Element(tag, before, up, _beside(tag, token[4], up is not None and up.content)))
            elements.append(open_[-1])
    if at < len(html):
        pieces.append((open_[-1] if open_ else None, html[at:]))
        read(html[at:])
    close(0, len(sums) - 1)
    return elements, pieces


def _hash(text: str) -> int:
    text = " ".join(text.split())
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _uncertain(elements: list[_Element]) -> Iterator[tuple[_Element, int]]:
    """Elements that the site's template may hold, and their subtrees.

    The lowest bit of a subtree's number tells whether it is within an article, the next whether it is a plain paragraph.
    These are all but the page itself, articles and what is around them, and parts of an article's text.
    """
    around = set()
    for element in elements:
        if element.tag in _CONTENT:
            while element and element not in around:
                around.add(element)
                element = element.up
    for x in elements:
        if x not in around and (x.tag in _WHOLE and not x.part if x.content else x.tag not in ("html", "body", "head")):
            yield x, x.subtree << 2 | (x.tag == "p") << 1 | x.content


def _texts(elements: list[_Element], pieces: list[tuple[_Element | None, str | None]]) -> dict[_Element | None, int]:
    """A hash of the text in each element, and under None in the page, without what is beside the main text."""
    sums = dict.fromkeys([None, *elements], 0)
    for element, text in pieces:
        if text and not text.isspace() and (element is None or not element.beside):
            sums[element] += _hash(text)
    for element in reversed(elements):
        sums[element.up] += sums[element]
    return {x: (total + (1 << 63)) % (1 << 64) - (1 << 63) for x, total in sums.items() if x is None or x.tag in _CONTENT}


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The blocks of a page's main text, two line breaks between them."""
    elements, pieces = parse(html, hashed=bool(template))
    if template:
        for element, subtree in _uncertain(elements):
            element.beside = element.beside or subtree in template
    for element in elements:
        element.beside = element.beside or (element.up is not None and element.up.beside)
    article = any(x.tag in _CONTENT and not x.beside for x in elements)
    blocks, block = [], []
    for element, text in [*pieces, (None, None)]:
        if text is None:
            found = " ".join(unescape("".join(block)).split())
            if found:
                blocks.append(found)
            block = []
        elif element is None and not article or element is not None and not element.beside and (element.content or not article):
            block.append(text)
    return "\n\n".join(blocks)


def _host_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The subtrees of each page, with a hash of the text of the article or else the page they are in.

    Pages themselves stand under subtree 0 and articles that are in no other under 1.
    """
    for batch in slices(batches, "html"):
        found = set()
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            elements, pieces = parse(html)
            texts = _texts(elements, pieces)
            found.update((host, int(x is not None), text) for x, text in texts.items() if x is None or x.up is None or not x.up.content)
            article: dict[_Element | None, _Element | None] = {None: None}  # the innermost around each element, or itself
            for x in elements:
                article[x] = x if x.tag in _CONTENT else article[x.up]
            found.update((host, subtree, texts[article[x]]) for x, subtree in _uncertain(elements))
        host, subtree, contents = zip(*found, strict=True)
        yield pa.RecordBatch.from_pydict({"host": pa.array(host, pa.string()), "subtree": pa.array(subtree, pa.int64()), "contents": pa.array(contents, pa.int64())})


def site_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, the subtrees that recur on many of its pages or in many of its articles.

    Pages with equal text count once, and so do articles, so copies do not make their text a template.
    An average page can hold few subtrees that a fifth of all pages share, which bounds each list.
    """
    found = pages.mapInArrow(_host_subtrees, "host string, subtree long, contents long").distinct()
    counts = found.groupBy("host", "subtree").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    counts = counts.withColumn("within", F.col("subtree").bitwiseAND(F.lit(1)))
    totals = counts.where("subtree in (0, 1)").select("host", "within", F.col("pages").alias("total"))
    share = F.when(F.col("subtree").bitwiseAND(F.lit(2)) > 0, LEAST_SHARE_PARAGRAPH).when(F.col("within") > 0, LEAST_SHARE_WITHIN).otherwise(LEAST_SHARE)
    recurring = counts.where("subtree not in (0, 1)").join(totals, ["host", "within"]).where(F.col("pages") >= share * F.col("total"))
    return recurring.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of each page's main text.

    White space within a block becomes one space and blocks are joined by an empty line.  A page
    without main text, or with null html, has an empty text.  Pages without a host share one; rows
    that repeat a page are extracted each on its own.  Other columns are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//(?:[^/@]*@)?([^/:?#]+)", 1))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    templates = joinable(site_templates(rows.select("host", "html")), "site_templates", 50_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, frozenset[int]] = {}
        for batch in batches:
            texts = []
            for host, html, template in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), batch.column("template"), strict=True):
                if host not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[host] = frozenset(template.as_py() or ())
                texts.append(main_text(html, known[host]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = rows.join(templates, "host", "left").select("page_id", "url", "host", "html", "template")
    kind = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return rows.mapInArrow(run, kind).withColumn("n_chars", F.length("text").cast("long"))
