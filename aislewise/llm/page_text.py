"""Main text of web pages: what a page says that its host does not repeat.

A page is read as a stream of text blocks. Blocks inside elements that a page
marks as something else (menus, headers, footers, sidebars, notices, adverts,
forms, comments) are left out, and blocks inside its article are kept. What is
left is boilerplate if the host repeats it: the suffixes of all its pages' token
streams are ordered by their first tokens, and suffixes that distinct pages share
mark a long repeated substring. Blocks that such substrings cover are removed.

The suffix array is held as Spark rows, grouped by host and leading tokens, so a
host with any number of pages is spread over all tasks.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.hashing import column_shingles
from aislewise.llm.url_rules import url_host
from aislewise.operators.lookup import small_side
from aislewise.session import cut_lineage

#: Tokens of the shortest repeated substring; a shorter block counts as a whole.
REPEATED_TOKENS = 5
#: Share of a block's tokens, in percent, that repeated substrings must cover.
COVERED_PERCENT = 80

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|object|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text, whatever their attributes say.
OTHER = set("nav header footer aside form menu dialog button head".split())
ARTICLE = {"article", "main"}
ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
#: Words in class and id attributes that name such elements.
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|signup|login|nav\w*|menu|breadcrumbs?"
    r"|sidebar|footer|header|masthead|comments?|disqus|replies|respond|related|recommend\w*|share|sharing|social|widget|toolbar|pagination|pager|skip)(?=$|[\s_-]|\d)", re.I)
#: Words that only say how such an element is built or placed, as in share-buttons.
PARTS = set("area bar block bottom box buttons container inner items left links list outer panel posts right section slot stories top unit wrap wrapper".split())
HEADINGS = {f"h{k}" for k in range(1, 7)}
#: Names that say what a page has or lacks, not what the element is.
ABOUT_PAGE = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S*", re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)


def _is_named_other(attributes: str) -> bool:
    found = ATTRIBUTE.findall(attributes)
    return any(key.lower() in ("class", "id") and NAMES.search(ABOUT_PAGE.sub("", "".join(values))) for key, *values in found)


def _is_wholly_other(name: str, attributes: str) -> bool:
    """Whether an element within the article has a name of nothing but such words.
    An article writes about menus and share prices too, so share-price is its own,
    and so are marked phrases and headings, whose ids repeat what they say."""
    if name in INLINE or name in HEADINGS:
        return False
    for key, *values in ATTRIBUTE.findall(attributes):
        for own in "".join(values).lower().split() if key.lower() in ("class", "id") else ():
            words = [x for x in re.split(r"[_\W\d]+", own) if x and x not in PARTS]
            if words and all(x != "header" and NAMES.fullmatch(x) for x in words):
                return True
    return False


def _is_other(name: str, attributes: str, in_article: bool, holds_article: bool) -> bool:
    if name in OTHER:
        # An article's own header holds its headline.
        return not (name == "header" and in_article)
    if not attributes or name in ("body", "html"):
        return False
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value.lower() in ROLES:
            return True
    if name in ARTICLE or holds_article:
        return False
    return _is_wholly_other(name, attributes) if in_article else _is_named_other(attributes)


def page_blocks(page: str, holders: frozenset[int] = frozenset(), met: frozenset[str] = frozenset()) -> list[tuple[str, bool]]:
    """The page's text blocks in order, without those of other elements, and
    whether each lies in the article. Character references are decoded and white
    space within a block is one space. Unclosed elements end with their parent,
    and an unclosed head with the first content.

    Class and id names don't count for the elements around the page's first
    article and main elements. ``holders`` are the places of such elements, and
    ``met`` the kinds found, when the page is read again for them."""
    blocks, pieces, open_elements, starts, place = [], [], [], [], 0
    # Depth at which an element of each kind was opened; 0 if none is.
    other = article = 0

    def end_block():
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((text, article > 0))

    def end_head():
        nonlocal other
        del open_elements[-1], starts[-1]
        other *= other <= len(open_elements)

    for token in TOKEN.finditer(page):
        if open_elements[-1:] == ["head"] and page[place : token.start()].strip():
            end_head()
        if not other and token.start() > place:
            pieces.append(page[place : token.start()])
        place = token.end()
        name = token[3]
        if not name:
            continue
        name = name.lower()
        if name not in INLINE and pieces:
            end_block()
        if token[2]:
            if name in open_elements:
                while open_elements.pop() != name:
                    pass
                depth = len(open_elements)
                del starts[depth:]
                other, article = other * (other <= depth), article * (article <= depth)
        elif name not in VOID:
            if open_elements[-1:] == ["head"]:
                end_head()
            if name in ARTICLE and name not in met and OTHER.isdisjoint(open_elements) and not _is_named_other(token[4]):
                met |= {name}
                if other:
                    return page_blocks(page, holders | set(starts), met)
            open_elements.append(name)
            starts.append(token.start())
            if not other and _is_other(name, token[4], article > 0, token.start() in holders):
                end_block()
                other = len(open_elements)
            elif not article and name in ARTICLE:
                article = len(open_elements)
    if open_elements[-1:] == ["head"] and page[place:].strip():
        end_head()
    if not other:
        pieces.append(page[place:])
    end_block()
    return blocks


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            found = [page_blocks(x or "") for x in part.column(2).to_pylist()]
            texts = pa.array([[x for x, _ in page] for page in found], pa.list_(pa.string()))
            kept = pa.array([[x for _, x in page] for page in found], pa.list_(pa.bool_()))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts, kept], names=["page_id", "url", "blocks", "in_article"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """host, page, block and the leading tokens of every suffix of a block."""
    for batch in batches:
        heads = [x.view(np.int64) for x in column_shingles(batch.column(3), REPEATED_TOKENS)]
        rows = np.repeat(np.arange(len(heads)), [len(x) for x in heads])
        place = np.concatenate([np.arange(len(x)) for x in heads]) if heads else rows
        owner = batch.take(pa.array(rows))
        yield pa.RecordBatch.from_arrays(
            [*owner.columns[:3], pa.array(place, pa.int64()), pa.array(np.concatenate(heads) if heads else rows, pa.int64())],
            names=["host", "page", "block", "place", "head"],
        )


def repeated_blocks(blocks: DataFrame) -> DataFrame:
    """page and block of those ``blocks`` (host, page, block, text) that are mostly
    covered by token runs which other pages of the host have too."""
    suffixes = cut_lineage(blocks.select("host", "page", "block", "text").mapInArrow(_suffixes, "host string, page long, block int, place long, head long"))
    shared = suffixes.groupBy("host", "head").agg(F.min("page").alias("a"), F.max("page").alias("b")).filter("a < b").select("host", "head")
    covered = F.transform(F.sequence(F.lit(0), F.lit(REPEATED_TOKENS - 1)), lambda k: F.col("place") + k)
    hits = suffixes.join(small_side(shared), ["host", "head"]).select("page", "block", F.explode(covered).alias("token")).distinct()
    lengths = suffixes.groupBy("page", "block").agg(F.max("place").alias("last"))
    hits = hits.groupBy("page", "block").agg(F.count(F.lit(1)).alias("covered"))
    tokens = F.col("last") + REPEATED_TOKENS
    return hits.join(lengths, ["page", "block"]).filter(100 * F.col("covered") >= COVERED_PERCENT * tokens).select("page", "block")


def extract_page_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url,
    html): the main text's blocks in page order, joined by spaces.

    A NULL or empty html has an empty text. A page without a url belongs to the
    host of all such pages. Rows that share a page_id count as one page in the
    search for repeated text. Other columns are ignored.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    read = cut_lineage(pages.select("page_id", "url", "html").mapInArrow(_read_blocks, f"page_id {id_type}, url string, blocks array<string>, in_article array<boolean>"))
    page = F.xxhash64("page_id")
    loose = read.filter(F.exists("in_article", lambda x: ~x)).select(
        url_host(F.col("url")).alias("host"), page.alias("page"), F.posexplode(F.arrays_zip("blocks", "in_article")).alias("block", "found")
    ).filter("NOT found.in_article").select("host", "page", "block", F.col("found.blocks").alias("text"))
    removed = repeated_blocks(loose).groupBy("page").agg(F.collect_set("block").alias("removed"))
    kept = F.when(F.col("removed").isNull(), F.col("blocks")).otherwise(F.filter("blocks", lambda x, k: ~F.array_contains("removed", k)))
    text = F.array_join(kept, " ")
    return read.withColumn("page", page).join(small_side(cut_lineage(removed)), "page", "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def extract_page_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every one of the ``pages``."""
    return extract_page_text(spark.read.parquet(f"{folder}/pages.parquet"))
