"""Main text of web pages, by element and by the site's common style tree.

Pages of one host are laid over each other: the elements on the way to a block of text form a
branch, and a branch counts over all pages that have it.  Where its text and layout hardly vary
from page to page it carries no content of its own and is cut from every page.  Inside articles only
containers are cut, judged by all they hold, so that a heading which many articles share stays.
Pages with equal main text count once, since an article that many pages repeat is still an article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietfeed.llm.storage import stored
from quietfeed.session import ship_code
from quietfeed.sources.tables import read_table

#: Elements that never hold main text.
ASIDE = frozenset("head nav footer aside form script style noscript template iframe svg math object button select option datalist "
                  "textarea dialog menu canvas audio video map title".split())
#: Words of a class, id or role that mark menus, notices, adverts, comments and the like.
MARKED = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                   "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
                   "promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
                   "complementary contentinfo dialog alert".split())
#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements of running text, which are never cut from an article on their own.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 hgroup header p blockquote pre ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption "
                  "address details summary".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "textarea", "title", "noscript", "iframe", "template")}
#: Elements that an opening tag of the same group ends.
CLOSED_BY_LIKE = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

#: A tag whose quoted values may hold ``>``, and one that ends at the next ``>`` whatever its quotes.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>")
#: How far a tag's quotes are followed once a tag of the page has quotes that never close.
NEAR = 4096
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class Place(NamedTuple):
    """Where a block stands.  ``marked`` is the number of the innermost element around it that is marked by name, or 0;
    ``home`` is the outermost article element around it, else the main element, as (number, ``marked`` of that element)."""

    branch: str = ""
    home: tuple[int, int] | None = None
    in_article: bool = False
    aside: bool = False
    marked: int = 0


def blocks(html: str) -> list[tuple[str, bool, bool, str]]:
    """(branch, in the article, set aside, text) of each block of a page, in page order.

    The branch names the elements around the block with their classes.  Character references are
    decoded and white space becomes single spaces; blocks without text are left out.

    Names such as ``has-sidebar`` also stand on elements around an article.  So the names of the
    elements around the page's longest article don't set them aside.
    """
    outer: dict[int, int] = {}
    placed = list(_placed_blocks(html, outer))
    sizes: dict[tuple[int, int], int] = defaultdict(int)
    for place, text in placed:
        if place.home and not place.aside and place.marked == place.home[1]:
            sizes[place.home] += len(text)
    around = {0}
    mark = max(sizes, key=sizes.__getitem__)[1] if sizes else 0
    while mark:
        around.add(mark)
        mark = outer[mark]
    return [(p.branch, p.home is not None, p.aside or p.marked not in around, text) for p, text in placed]


class Tags:
    """The tags and comments of a page, found in time that grows with its length, broken markup included."""

    def __init__(self, html: str) -> None:
        self.html = html
        self.last = html.rfind(">")
        self.reach = len(html)

    def after(self, at: int) -> tuple[int, int, bool, str, str] | None:
        """(start, end, closing, lower-case name, attributes) of the next tag; comments have no name."""
        html = self.html
        while (start := html.find("<", at)) >= 0:
            if start > self.last:
                # No tag ends any more; a comment may still begin.
                start = html.find("<!--", start)
                return (start, len(html), False, "", "") if start >= 0 else None
            if html.startswith("<!--", start):
                end = html.find("-->", start + 4)
                return start, end + 3 if end >= 0 else len(html), False, "", ""
            found = TAG.match(html, start, min(len(html), start + self.reach))
            if not found and (found := LOOSE_TAG.match(html, start)) and found[2]:
                self.reach = NEAR
            if found:
                return start, found.end(), bool(found[1]), (found[2] or "").lower(), found[3] or ""
            at = start + 1
        return None


def _placed_blocks(html: str, outer: dict[int, int]) -> Iterator[tuple[Place, str]]:
    """Each block with its place; ``outer`` gets the next marked element around each marked one."""
    stack: list[tuple[str, Place]] = [("", Place())]
    parts: list[str] = []
    at = 0

    def block() -> Iterator[tuple[Place, str]]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield stack[-1][1], text

    tags, opened = Tags(html), Counter()
    while found := tags.after(at):
        start, end, closing, name, attributes = found
        parts.append(html[at:start])
        at = end
        if name == "br":
            parts.append(" ")
        if not name or name in INLINE or name == "br":
            continue
        yield from block()
        if closing:
            while opened[name]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
            continue
        if name in EMPTY:
            continue
        if name in RAW:
            end = RAW[name].search(html, at)
            at = end.start() if end else len(html)
            continue
        like = CLOSED_BY_LIKE.get(name, "").split()
        if stack[-1][0] in like or stack[-1][0] == "p":
            opened[stack.pop()[0]] -= 1
        branch, home, in_article, aside, marked = stack[-1][1]
        marks = " ".join(m.strip("\"'").lower() for m in NAMES.findall(attributes))
        # A header inside an article holds its heading; elsewhere it is the site's.
        aside = aside or name in ASIDE or (name == "header" and not home)
        if (name == "article" and not in_article) or (name == "main" and not home):
            home, in_article = (at, marked), name == "article"
        elif name not in ("html", "body") and not MARKED.isdisjoint(re.split(r"[^a-z]+", marks)):
            outer[at], marked = marked, at
        opened[name] += 1
        stack.append((name, Place(f"{branch}\0{name}.{marks}" if len(branch) < 2000 else branch, home, in_article, aside, marked)))
    parts.append(html[at:])
    yield from block()


def _number(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _main_blocks(found: list[tuple[str, bool, bool, str]]) -> list[tuple[str, bool, str]]:
    """(branch, in the article, text) of the blocks that are not set aside: those in the article, or all where there is none."""
    kept = [(branch, article, text) for branch, article, aside, text in found if not aside]
    marked = any(article for _, article, _ in kept)
    return [block for block in kept if block[1] or not marked]


def _judged(branch: str, article: bool) -> list[str]:
    """The branches that take a block with them when they are cut: its own, or inside an article the containers around it."""
    if not article:
        return [branch]
    steps = branch.split("\0")
    names = [step.split(".", 1)[0] for step in steps]
    home = max((k for k, name in enumerate(names) if name in ("article", "main")), default=0)
    return ["\0".join(steps[: k + 1]) for k in range(home + 1, len(steps)) if names[k] not in PROSE]


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, page, branch, text hash, layout) once for each branch of a page; ``page`` is a hash of its main text."""
    for batch in batches:
        rows = []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts = defaultdict(list)
            found = blocks(html or "")
            for branch, article, _, text in found:
                for judged in _judged(branch, article):
                    texts[judged].append(text)
            page = _number(" ".join(text for *_, text in _main_blocks(found)))
            rows += [(host, page, _number(branch), _number("\n".join(t)), min(len(t), 8)) for branch, t in texts.items()]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), *[pa.int64()] * 4))],
                                         ["host", "page", "branch", "content", "layout"])


def common_branches(pages: DataFrame, min_pages: int = 8, min_importance: float = 0.2) -> DataFrame:
    """(host, branches): the branches of each host's style tree that carry no content.

    A branch's importance is the greater of two entropies over the pages that have it, of its
    texts and of its layouts (number of blocks), as a share of the most that so many pages allow.
    """
    seen = pages.mapInArrow(_branches, "host string, page long, branch long, content long, layout long")
    counts = seen.distinct().groupBy("host", "branch", "content", "layout").count()
    counts = stored(counts, "style-tree")

    def entropy(of: str) -> DataFrame:
        each = counts.groupBy("host", "branch", of).agg(F.sum("count").alias("n"))
        total = F.sum("n")
        return each.groupBy("host", "branch").agg(total.alias("pages"), (
            (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(F.greatest(total, F.lit(2)))).alias(f"{of}_entropy"))

    both = entropy("content").join(entropy("layout").drop("pages"), ["host", "branch"])
    low = both.where((F.col("pages") >= min_pages) & (F.greatest("content_entropy", "layout_entropy") < min_importance))
    return stored(low.groupBy(F.col("host").alias("site")).agg(F.collect_list("branch").alias("branches")), "common-branches")


def main_text(html: str | None, common: frozenset[int] = frozenset()) -> str:
    """The main text of a page, its blocks joined by one space, without those of the branches in ``common``.

    Where the page marks an article, only that counts.
    """
    return " ".join(text for branch, article, text in _main_blocks(blocks(html or ""))
                    if not common or common.isdisjoint(map(_number, _judged(branch, article))))


def extract_pages(pages: DataFrame, ident: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(ident, url, text, n_chars) for every page.

    A null or empty page has an empty text.  Pages without an address form one site.  Repeated
    rows give repeated results.  Other columns of the input are not used.
    """
    ship_code()
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    named = pages.select(host.alias("host"), F.col(ident).alias("ident"), F.col(url).alias("url"), F.col(html).alias("html"))
    joined = named.join(common_branches(named.select("host", "html")), F.col("host") == F.col("site"), "left")

    @F.arrow_udf("string")
    def text_of(htmls: pa.Array, branches: pa.Array) -> pa.Array:
        return pa.array([main_text(h, frozenset(b or ())) for h, b in zip(htmls.to_pylist(), branches.to_pylist())], pa.string())

    return joined.select(F.col("ident").alias(ident), F.col("url").alias(url), text_of("html", "branches").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_pages(read_table(spark, folder, "pages"))
