"""Main text of web pages: the best-scoring stretch of a page's words and tags.

Read from start to end, a page is a row of words and tags. Every word scores one, and
tags score at or below zero. The article is the contiguous stretch with the largest sum,
which one scan finds. Menus, adverts and footers stay outside, as their tags cost more
than their words bring in.

The weights come from pages that mark their article themselves (``<article>`` or
``<main>``): a tag that stands outside of articles costs a multiple of the words that are
usually next to it there, and less if it stands inside too. Tasks count, Spark adds
up, and the driver gets the counts of the most frequent tags only.

Elements that are never article text, such as scripts, menus, forms, adverts and
reader comments, are left out wherever they stand, by their name, class or id, unless
the article is inside. If one is not closed, only its tag is.

White space and the edges of blocks become one space, and character references
are decoded. A null page, and one without words, has an empty text. Of stretches with
equal sums the one that ends first counts. Repeated rows each get their text, and an empty
table gives an empty result. Only the columns named in a call are read. The time for a page
grows with its length, also if tags, quotes or comments are never closed.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.session import read_table

NAME = re.compile("<(/?)([a-z][a-z0-9:-]*)", re.IGNORECASE)
#: Elements whose contents are no markup, and none of the page's text either.
RAW_END = {
    name: re.compile(f"</{name}\\s*>", re.IGNORECASE) for name in ("script", "style", "noscript", "template", "textarea", "title")
}
QUOTE_OR_END = re.compile("[\"'>]")
#: Elements that stand inside a line of text and so don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
NEVER_CLOSED = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text, by name and by a whole word of their class, id or role.
LINK_NAMES = frozenset("head nav footer button select iframe object svg canvas menu".split())
OTHER_NAMES = LINK_NAMES | frozenset("header aside form dialog".split())
KIND = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
OTHER_KINDS = re.compile(
    r"""advert\w*|breadcrumbs?|comments?|disqus\w*|footer|header|nav|navbar|navigation|newsletter|popup|sidebar|signup
    |subscribe|toolbar|(?:site|page|main|top|bottom|primary|secondary)-(?:footer|header|menu|nav|navigation|sidebar)
    |(?:comments?|cookies?|consent|newsletter|related|share|sharing|social)-(?:area|banner|bar|body|box|buttons?|form|icons
    |links|list|notice|popup|posts|section|signup|widget)""",
    re.IGNORECASE | re.VERBOSE,
)
#: These are also what a section of an article may be about, and its id then says so.
TOPIC_KINDS = re.compile(
    "ads?|banner|consent|cookies?|menu|notice|promo\\w*|related|share|sharing|social|sponsor\\w*|widget", re.IGNORECASE
)
ARTICLE = frozenset(["article", "main"])
#: Weight of a tag never seen, and how many sightings it takes to outweigh it.
UNKNOWN_TAG, SMOOTHING = -0.3, 100
#: How many times the average number of words next to it a tag outside of articles costs.
MARGIN = 4
#: Tags that get weights of their own; pages hold endless invented ones.
TAGS = 1_000


def page_tokens(page: str) -> list[tuple[str, str, str]]:
    """(text, tag, attributes) in page order: a text with the tag behind it.

    A closing tag begins with "/". Markup without text of its own has an empty tag. Reads
    any page once from start to end, however broken its markup is.
    """
    tokens, end, at = [], 0, 0
    last_end, unquoted = page.rfind(">"), 0

    def tag_end(start: int) -> int:
        """Behind the tag's ">", which may also stand in quoted values before it."""
        nonlocal unquoted
        place = start
        # Where a quote is known to stay open, tags before it end at the next ">".
        while start >= unquoted:
            found = QUOTE_OR_END.search(page, place)
            if found and found[0] == ">":
                return found.end()
            place = page.find(found[0], found.end()) + 1 if found else 0
            if not place:
                unquoted = found.start() + 1 if found else len(page)
        return page.find(">", start) + 1

    while 0 <= (at := page.find("<", at)) < last_end:
        start, name, more = at, "", ""
        tag = NAME.match(page, at)
        if page.startswith("<!--", at):
            at = page.find("-->", at + 4) + 3
            at = at if at > 2 else len(page)
        elif page.startswith(("<!", "<?"), at):
            at = page.find(">", at) + 1
        elif tag and tag.end() <= last_end:
            at = tag_end(tag.end())
            name, more = (tag[1] + tag[2]).lower(), page[tag.end() : at - 1]
            if name in RAW_END:
                closed = RAW_END[name].search(page, at)
                at, name = closed.end() if closed else len(page), ""
        else:
            at += 1
            continue
        tokens.append((page[end:start], name, more))
        end = at
    return [*tokens, (page[end:], "", "")]


def element_ends(tokens: list[tuple[str, str, str]]) -> dict[int, int]:
    """For each opening tag that is closed, the place of its closing tag."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for k, (_, tag, _) in enumerate(tokens):
        if tag.startswith("/"):
            if opened.get(tag[1:]):
                ends[opened[tag[1:]].pop()] = k
        elif tag and tag not in NEVER_CLOSED:
            opened.setdefault(tag, []).append(k)
    return ends


def is_other_kind(attributes: str, in_article: bool) -> bool:
    """Whether a class, id or role says that an element holds no article text."""
    for name, *values in KIND.findall(attributes):
        topics = not (in_article and name.lower() == "id")
        for word in "".join(values).split():
            if OTHER_KINDS.fullmatch(word) or (topics and TOPIC_KINDS.fullmatch(word)):
                return True
    return False


def kept_tokens(page: str) -> list[tuple[str, str]]:
    """(text, tag) without the elements that never hold article text.

    An element around an article stays, whatever it is called, and so does one with most
    of the words of a page that marks no article, unless it is made for links or controls.
    """
    tokens = page_tokens(page)
    ends = element_ends(tokens)
    # Comments may be articles too, by their element, but not by their class.
    articles = [k for k, (_, tag, more) in enumerate(tokens) if tag in ARTICLE and k in ends and not is_other_kind(more, True)]
    words = list(accumulate(len(text.split()) for text, _, _ in tokens))
    kept, k, article_end = [], 0, -1
    while k < len(tokens):
        text, tag, more = tokens[k]
        kept.append((text, tag))
        if tag in ARTICLE:
            article_end = max(article_end, ends.get(k, -1))
        elif k in ends and tag != "body" and (tag in OTHER_NAMES or is_other_kind(more, k < article_end)):
            if articles:
                around = bisect_left(articles, k) < bisect_left(articles, ends[k])
            else:
                around = tag not in LINK_NAMES and 2 * (words[ends[k]] - words[k]) > words[-1]
            if not around:
                k = ends[k]
        k += 1
    return kept


def count_features(pages: Iterable[str]) -> dict[str, list[int]]:
    """Of each tag: how often it stands inside and outside of articles, and how many words
    are next to it outside, over pages that mark their article."""
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for page in pages:
        tokens = page_tokens(page)
        ends = element_ends(tokens)
        start = next((k for k, (_, tag, _) in enumerate(tokens) if tag in ARTICLE and k in ends), None)
        if start is None:
            continue
        for k, (text, tag, _) in enumerate(tokens[:-1]):
            if not tag or tag.lstrip("/") in ARTICLE:
                continue
            if start < k < ends[start]:
                counts[tag][0] += 1
            else:
                counts[tag][1] += 1
                # An opening tag answers for the words behind it, a closing one for those before it.
                counts[tag][2] += len((text if tag[0] == "/" else tokens[k + 1][0]).split())
    return counts


def learn_weights(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Scores of tags from all pages that mark their article, for the ``TAGS`` most frequent tags."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(name, *n) for name, n in count_features(batch["html"].dropna()).items()]
            yield pd.DataFrame(rows, columns=["name", "inside", "outside", "words"])

    counted = pages.select(F.col(html_col).alias("html")).mapInPandas(count, "name string, inside long, outside long, words long")
    numbers = ["inside", "outside", "words"]
    sums = counted.groupBy("name").agg(*[F.sum(c).alias(c) for c in numbers])
    known = sums.orderBy(F.desc(F.col("inside") + F.col("outside")), "name").limit(TAGS)
    return weights_from({r["name"]: tuple(r[c] for c in numbers) for r in known.collect()})


def weights_from(counts: Mapping[str, tuple[int, int, int]]) -> dict[str, float]:
    """What each tag costs, in words: enough to outweigh the words next to it outside of
    articles if it only stands there, and nothing if it stands inside as often. The fewer
    times a tag was seen, the closer its cost is to that of an unknown one."""
    weights = {}
    for name, (inside, outside, words) in counts.items():
        seen = inside + outside
        cost = (MARGIN * words / outside + 1) * (outside - inside) if outside > inside else 0.0
        weights[name] = (UNKNOWN_TAG * SMOOTHING - cost) / (seen + SMOOTHING)
    return weights


def best_stretch(tokens: Sequence[tuple[str, str]], weights: Mapping[str, float]) -> tuple[int, int]:
    """Start and end of the (text, tag) tokens with the largest score. Every word scores 1,
    and tags what ``weights`` says; the tag behind the last text doesn't count."""
    best, total, start, stretch = 0.0, 0.0, 0, (0, 0)
    for k, (text, tag) in enumerate(tokens):
        total += len(text.split())
        if total > best:
            best, stretch = total, (start, k + 1)
        total += weights.get(tag, UNKNOWN_TAG) if tag and tag.lstrip("/") not in ARTICLE else 0.0
        if total <= 0:
            total, start = 0.0, k + 1
    return stretch


def text_of(tokens: Sequence[tuple[str, str]]) -> str:
    parts = []
    for text, tag in tokens:
        parts += [html.unescape(text), "" if tag.lstrip("/") in INLINE else " "]
    return " ".join("".join(parts).split())


def main_text(page: str | None, weights: Mapping[str, float]) -> str:
    """Text of the stretch of words and tags with the largest score."""
    tokens = kept_tokens(page or "")
    return text_of(tokens[slice(*best_stretch(tokens, weights))])


def extract_text(
    pages: DataFrame, weights: Mapping[str, float], id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ()
) -> DataFrame:
    """(id_col, keep..., text, n_chars) of every page."""

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, weights) for page in column], dtype=object)

    columns = [id_col, *keep]
    texts = pages.select(*columns, extract(html_col).alias("text_found"))
    return texts.select(*columns, F.col("text_found").alias("text"), F.length("text_found").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, with weights learned from the pages themselves."""
    pages = read_table(spark, base_dir, "pages")
    return extract_text(pages, learn_weights(pages), keep=("url",))
