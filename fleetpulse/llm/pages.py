"""Main text of web pages, with each site's templates removed.

Site furniture is found by recurrence.  The subtree of every element outside
the article is hashed twice, whole and without its words, and the hashes are
counted over the pages of each host.  What recurs on many different pages of
the host is its template, whether its words stay the same, as in menus and
notices, or change, as in adverts.  Articles themselves are never judged by
recurrence, so copied articles stay whole.

Elements that say what they are, by tag, role or class, are skipped on any
page, since many hosts have too few pages for anything to recur.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import stored
from fleetpulse.sources.tables import table_path

#: A subtree is template if it is on this many pages of its host and on this share of them, or on very many pages.
TEMPLATE_PAGES, TEMPLATE_SHARE, MANY_PAGES = 5, 0.1, 100
#: An element without class or id is known by its shape if it holds this many others.
SHAPE_ELEMENTS = 4
#: A block of so many words is running text, which no shape marks as template.
RUNNING_WORDS = 30

_NAME = r"[a-zA-Z][^\s/>]*"
_REST = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template)\b{_REST}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)({_NAME})({_REST})>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section summary table tbody td tfoot th thead"
    " tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("aside button footer form head iframe menu nav object select svg".split())
_CONTENT = frozenset(("article", "main"))
_ROLES = re.compile(r"""\brole\s*=\s*["']?(?:banner|navigation|complementary|contentinfo|search|dialog|alert)\b""", re.I)
_CLASSES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer gdpr header menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar"
    " social sponsor sponsored subscribe".split()
)


@dataclass
class _Open:
    """An element whose end has not been read."""

    name: str
    start: int
    furniture: bool
    in_article: bool
    first_block: int
    first_mark: int


def _labels(attributes: str) -> str:
    """The classes and id of an element, as written."""
    return " ".join(filter(None, (g for m in _CLASSES.findall(attributes) for g in m))) if "=" in attributes else ""


def _is_furniture(name: str, attributes: str, labels: str, in_article: bool, parts_count: bool) -> bool:
    """Whether an element says that it is furniture; parts of compound class names count only if ``parts_count``."""
    if name in _FURNITURE or name == "header" and not in_article:
        return True
    if "=" not in attributes or name in ("html", "body", *_CONTENT):
        return False
    words = re.split(r"[^a-z]+", labels.lower()) if parts_count else labels.lower().split()
    return bool(_ROLES.search(attributes)) or not _FURNITURE_WORDS.isdisjoint(words)


def _hash(content: str, seed: int) -> int:
    return xxhash.xxh64_intdigest(content.encode("utf-8", "replace"), seed) - (1 << 63)


def read_page(html: str | None, template: Collection[int] = ()) -> tuple[list[str], list[int]]:
    """The text blocks of a page, and the hashes of the subtrees outside its article, whole and by shape.

    Subtrees whose hash is in ``template`` give no blocks.  Shapes count only
    on pages with an article, and never for elements that hold a main heading
    or running text.  Unclosed elements end with the element around them.
    """
    html = html or ""
    has_article = any(f"<{name}" in html or f"<{name.upper()}" in html for name in _CONTENT)
    stack: list[_Open] = []
    blocks: list[tuple[bool, str]] = []  # whether each block is of the article, and its text
    hashes: list[int] = []
    marks: list[str] = []  # tags and labels outside the article, in order
    cut: list[tuple[int, int]] = []  # blocks of templates
    cut_by_shape: list[tuple[int, int]] = []
    text: list[str] = []
    at = 0

    def end_block() -> None:
        block = " ".join(unescape("".join(text)).split())
        if block:
            blocks.append((bool(stack and stack[-1].in_article), block))
        text.clear()

    def close(element: _Open, end: int) -> None:
        if element.name not in _BLOCKS or element.furniture or element.in_article or element.name in ("html", "body"):
            return
        end_block()
        inside = element.first_block, len(blocks)
        hashes.append(_hash(html[element.start : end], 0))
        if hashes[-1] in template:
            cut.append(inside)
        shape = marks[element.first_mark :]
        if (" " in shape[0] or len(shape) > SHAPE_ELEMENTS) and "h1" not in shape:
            hashes.append(_hash("/".join(shape), 1))
            if hashes[-1] in template:
                cut_by_shape.append(inside)

    for token in _TOKEN.finditer(html):
        if not (stack and stack[-1].furniture):
            text.append(html[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            end_block()
        elif name == "br":
            text.append(" ")
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].name == name), None)
            if depth is not None:
                while len(stack) > depth:
                    close(stack.pop(), token.end())
        elif name not in _VOID and not token[4].endswith("/"):
            if name in ("p", "li") and stack and stack[-1].name == name:
                close(stack.pop(), token.start())
            above = stack[-1] if stack else None
            inside = bool(above and above.in_article) or name in _CONTENT
            labels = _labels(token[4])
            furniture = bool(above and above.furniture) or _is_furniture(
                name, token[4], labels, inside, has_article and not inside
            )
            stack.append(_Open(name, token.start(), furniture, inside, len(blocks), len(marks)))
            if not inside:
                marks.append(f"{name} {labels}" if labels else name)
    if not (stack and stack[-1].furniture):
        text.append(html[at:])
    while stack:
        close(stack.pop(), len(html))
    end_block()
    if any(of_article for of_article, _ in blocks):
        running = [len(block.split()) >= RUNNING_WORDS for _, block in blocks]
        cut += [(a, b) for a, b in cut_by_shape if not any(running[a:b])]
    dropped = {i for a, b in cut for i in range(a, b)}
    return [block for i, (_, block) in enumerate(blocks) if i not in dropped], hashes


def site_templates(pages: DataFrame) -> DataFrame:
    """Template subtrees of every host: ``host, template`` (array of hashes), from ``host`` and ``html``.

    A host's pages are counted by distinct html, so copies of one page are one page.
    """

    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(host, page, h) for host, page, html in batch.itertuples(index=False)
                     for h in {0, *read_page(html)[1]}]
            yield pd.DataFrame(found, columns=["host", "page", "subtree"])

    counts = stored(
        pages.select("host", F.xxhash64("html").alias("page"), "html")
        .mapInPandas(subtrees, "host string, page long, subtree long")
        .groupBy("host", "subtree").agg(F.approx_count_distinct("page", 0.02).alias("pages")),
        "subtrees",
    )
    totals = counts.where("subtree = 0").select("host", F.col("pages").alias("total"))
    recurring = F.least(F.greatest(F.lit(TEMPLATE_PAGES), F.col("total") * TEMPLATE_SHARE), F.lit(MANY_PAGES))
    return counts.where((F.col("subtree") != 0) & (F.col("pages") >= TEMPLATE_PAGES)).join(totals, "host").where(
        F.col("pages") >= recurring
    ).groupBy("host").agg(F.collect_list("subtree").alias("template"))


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Add the main text of every page as ``out_col``: blocks in page order, parted by empty lines.

    Character references are decoded and white space inside a block becomes
    one space.  Pages that are null, empty or without main text have an
    empty text; pages without a host share the templates of all such pages.
    All rows and columns are kept; a column named ``out_col`` is replaced.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    templates = stored(
        site_templates(pages.select(host.alias("host"), F.col(html_col).alias("html"))), "templates"
    ).select(F.col("host").alias("_host"), F.col("template").alias("_template"))

    @F.pandas_udf("string")
    def extract(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series(["\n\n".join(read_page(h, () if t is None else set(t))[0]) for h, t in zip(html, template)], dtype=object)

    return pages.join(templates, host == F.col("_host"), "left").withColumn(
        out_col, extract(F.col(html_col), F.col("_template"))
    ).drop("_host", "_template")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of the ``pages`` table, with its length."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
