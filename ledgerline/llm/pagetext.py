"""The main text of web pages: the article without menus, adverts and other page furniture.

Markup decides first: elements and classes made for navigation, adverts, forms,
notices or comments are passed over, and where a page marks its article, only
that is read.  What a page leaves unmarked is settled by comparing pages: the
pages of a host stand in order of their URL paths, each is aligned with the ones
beside it by the longest common subsequence of their lines, and shared lines are
deleted as the site's own.  Lines inside a marked article are never deleted, as
articles may be copied or quote each other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.ordering import running_totals
from ledgerline.llm.texts import map_batches, read_corpus
from ledgerline.session import WorkTables, broadcast_saved

# Elements that hold no text of the article.
FURNITURE_TAGS = frozenset("""aside button dialog footer form head iframe menu nav noscript object script
    select style svg template textarea""".split())

# Words in a class or id that mark an element as page furniture.
FURNITURE_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo
    related share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())

# Elements whose start and end also end a block of text.
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Neighbours that share this part of a page's characters carry the same article.
COPY_SHARE = 0.8


class PageLines(HTMLParser):
    """Collects the text blocks of one page, apart for the marked article, the main part and the rest."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.skipped_from: int | None = None
        self.pieces: list[str] = []
        self.lines: dict[str, list[str]] = {"body": []}

    def region(self) -> str:
        return next((name for name in ("article", "main") if name in self.open), "body")

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces = []
        if text:
            self.lines[self.region()].append(text)

    def is_furniture(self, tag: str, attrs: list) -> bool:
        if tag in FURNITURE_TAGS or tag == "header" and "article" not in self.open:
            return True
        if tag in ("html", "body", "main") or tag == "article" and "article" not in self.open:
            return False
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        return not FURNITURE_NAMES.isdisjoint(re.split(r"[\s_-]+", named.lower()))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.skipped_from is None:
            if tag in BLOCK_TAGS:
                self.end_block()
            elif tag == "br":
                self.pieces.append(" ")
        if tag in VOID_TAGS:
            return
        if self.skipped_from is None and self.is_furniture(tag, attrs):
            self.skipped_from = len(self.open)
        self.open.append(tag)
        if self.skipped_from is None and tag in ("article", "main"):
            self.lines.setdefault(tag, [])

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped_from is None and tag in BLOCK_TAGS:
            self.end_block()
        if tag in self.open:
            place = len(self.open) - 1 - self.open[::-1].index(tag)
            if self.skipped_from is None or place <= self.skipped_from:
                self.skipped_from = None
            del self.open[place:]

    def handle_data(self, data: str) -> None:
        if self.skipped_from is None:
            self.pieces.append(data)


def main_lines(html: str | None) -> tuple[bool, list[str]]:
    """(whether the page marks its article, the blocks of that, else of the main part, else of the body)."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_block()
    region = next(name for name in ("article", "main", "body") if name in page.lines)
    return region == "article", page.lines[region]


def common_lines(left: list, right: list) -> tuple[list[int], list[int]]:
    """Places of the longest common subsequence in both lists; the nth copy of a line matches only the nth."""
    def numbered(lines: list) -> Iterator[tuple]:
        seen = Counter()
        for line in lines:
            seen[line] += 1
            yield line, seen[line]

    places = {line: place for place, line in enumerate(numbered(right))}
    matches = [(i, places[line]) for i, line in enumerate(numbered(left)) if line in places]
    # The longest run of matches that ascends on both sides.
    ends, last, before = [], [], []
    for k, (_, j) in enumerate(matches):
        at = bisect_left(ends, j)
        ends[at:at + 1], last[at:at + 1] = [j], [k]
        before.append(last[at - 1] if at else None)
    chain, k = [], last[-1] if last else None
    while k is not None:
        chain.append(matches[k])
        k = before[k]
    return [i for i, _ in reversed(chain)], [j for _, j in reversed(chain)]


def site_lines(left: list, right: list) -> tuple[list[int], list[int]]:
    """Places of the lines, given as (hash, characters), that two pages share as their site's own;
    none where the shared lines hold most of either page, which then carry one article."""
    shared = common_lines(left, right)
    for lines, places in zip((left, right), shared):
        if sum(lines[i][1] for i in places) >= COPY_SHARE * sum(n for _, n in lines):
            return [], []
    return shared


def _page_key(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> Column:
    return F.xxhash64(pages[id_col], pages[url_col], pages[html_col])


def shared_lines(pages: DataFrame, work: WorkTables, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """(page_key, cut): the places of the lines that a page without a marked article shares with a
    page beside it in its host's order of URL paths.  Only hashes of lines are shuffled."""
    def rows(batch: pa.RecordBatch) -> dict:
        found = [main_lines(html) for html in batch.column(3).to_pylist()]
        lines = [[] if marked else [{"line": xxhash.xxh64_intdigest(line.encode()) - 2 ** 63, "chars": len(line)}
                                    for line in page] for marked, page in found]
        return {name: batch.column(i) for i, name in enumerate(("page_key", "host", "path"))} | {"lines": lines}

    url = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    placed = pages.select(_page_key(pages, id_col, url_col, html_col).alias("page_key"),
                          F.lower(F.regexp_extract(pages[url_col], url, 1)).alias("host"),
                          F.regexp_extract(pages[url_col], url, 2).alias("path"), pages[html_col].alias("html"))
    unmarked = map_batches(placed.filter("host <> ''"), rows, "page_key long, host string, path string, "
                           "lines array<struct<line: long, chars: int>>").filter("size(lines) > 0")
    unmarked = work.save(unmarked.dropDuplicates(["page_key"]).withColumn("one", F.lit(1)), "unmarked")
    order = [F.col("host"), F.col("path"), F.col("page_key")]
    ranked = work.save(running_totals(unmarked, order, {"place": "one"}, work), "ranked")
    following = ranked.select((F.col("place") - 1).alias("place"), F.col("host"), F.col("page_key").alias("next_key"),
                              F.col("lines").alias("next_lines"))
    pairs = ranked.join(following, ["place", "host"]).select("page_key", "lines", "next_key", "next_lines")

    def compare(batch: pa.RecordBatch) -> dict:
        out: dict = {"page_key": [], "cut": []}
        for key, lines, next_key, next_lines in zip(*[column.to_pylist() for column in batch.columns]):
            cuts = site_lines(*[[(line["line"], line["chars"]) for line in page] for page in (lines, next_lines)])
            out["page_key"] += [key, next_key]
            out["cut"] += cuts
        return out

    cuts = map_batches(pairs, compare, "page_key long, cut array<int>").filter("size(cut) > 0")
    # A page stands in two pairs at most.
    return cuts.groupBy("page_key").agg(F.array_distinct(F.flatten(F.collect_list("cut"))).alias("cut"))


def extract_text(pages: DataFrame, work: WorkTables, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """(page_id, url, text) for every row of ``pages``.

    ``text`` has the blocks of the article in page order, white space inside them
    turned into single spaces, with an empty line between them.  A null or empty
    page, or one without such blocks, has an empty text.  Pages with a null or
    malformed URL are compared with no other.  Repeated rows each get the same
    text; other columns are ignored, whatever their names.
    """
    cuts = broadcast_saved(work.save(shared_lines(pages, work, id_col, url_col, html_col), "cuts"))
    keyed = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"), pages[html_col].alias("html"),
                         _page_key(pages, id_col, url_col, html_col).alias("page_key"))
    joined = keyed.join(cuts, "page_key", "left").select("page_id", "url", "html", "cut")

    def rows(batch: pa.RecordBatch) -> dict:
        texts = []
        for html, cut in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            gone = set(cut or ())
            texts.append("\n\n".join(line for i, line in enumerate(main_lines(html)[1]) if i not in gone))
        return {"page_id": batch.column(0), "url": batch.column(1), "text": texts}

    return map_batches(joined, rows, f"page_id {keyed.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page: page_id, url, text and its number of characters."""
    work = WorkTables(spark, "page-text")
    texts = extract_text(read_corpus(spark, tables_dir, "pages"), work)
    return work.finish(texts.withColumn("n_chars", F.char_length("text").cast("long")))
