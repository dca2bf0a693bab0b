"""Page texts, url rules and nearest codes against plain computations."""

import math
import random
import time

import pytest

from lexitally.llm import hamming_search, html_text, url_filter
from table_checks import sf_dir

# A made-up page; %s is its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/x">One</a></li><li><a href="/y">Two</a></li></ul></nav><div class="ad">Buy this now</div>
<article>%s</article><div id="comments"><p>I disagree with all of this</p></div><footer>&copy; someone</footer>"""


def test_main_text(spark):
    articles = {
        1: ("<h1>Title</h1><p>Some <b>bold</b>ness &amp; more\n\n text.<br>Next</p><p>a &lt; b</p>", "Title Some boldness & more text. Next a < b"),
        2: ("<p>" + "long words " * 3000 + "</p>", ("long words " * 3000).strip()),
        3: ('<p>kept<form>name <input></form> text<aside>see also</aside> <a title="a>b">link</a></p>', "kept text link"),
    }
    rows = [(k, PAGE % a, "x") for k, (a, _) in articles.items()] + [(7, None, ""), (8, "", ""), (9, "<p></p>", ""), (10, "plain text", "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages, html_text.learn_weights(pages)).collect()}
    want = {k: t for k, (_, t) in articles.items()} | {7: "", 8: "", 9: "", 10: "plain text"}
    assert got == {k: (t, len(t)) for k, t in want.items()}


@pytest.mark.parametrize(
    "page",
    [
        '<div class="layout has-sidebar"><article>%s</article></div>',
        '<div class="sidebar"><main>%s</main></div>',
        "<form action=/x><nav>Home</nav><article>%s</article><select><option>de</select></form>",
        '<article><section id="cookies">%s</section><div class="share">Post it</div></article>',
        '<form id="page"><div class="menu">Home</div><div>%s</div></form>',
        '<div class="no-header">%s</div><div class="site-footer">Imprint</div>',
        '<article>%s</article><div id="comments">' + "I disagree with this. " * 20 + "</div>",
        '<article>%s</article><div id="comments"><article class="comment-body">I disagree</article></div>',
    ],
)
def test_articles_inside_other_elements(page):
    text = "Bake them for ten minutes and let them cool."
    assert html_text.main_text(page % text, {"a": -1.0, "div": -0.1}) == text


def test_scan_cuts_links_in_small_tables(spark):
    links = "<ul>" + "<li><a href=/>One</a></li>" * 4 + "</ul>"
    text = "The bread is done when it sounds hollow."
    rows = [(1, f"{links}<article><h1>Bread</h1><p>{text}</p></article>{links}"), (2, f"{links}<h1>Bread</h1><p>{text}</p>{links}")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = html_text.extract_text(pages, html_text.learn_weights(pages)).collect()
    assert [r.text for r in got] == [f"Bread {text}"] * 2
    assert html_text.main_text(rows[1][1], html_text.weights_from({})) == f"Bread {text}"


def test_rare_tag_behind_a_title():
    links = dict.fromkeys(["li", "a", "/a", "/li"], (0, 17_000, 17_000))
    weights = html_text.weights_from({"h1": (3_000, 0, 0), "/h1": (3_000, 0, 0), "p": (24_000, 0, 0), "hr": (0, 1, 0)} | links)
    assert html_text.main_text("<h1>Two words</h1><hr><x-line></x-line><p>and a text</p>", weights) == "Two words and a text"


def test_scan_finds_the_best_stretch():
    rnd = random.Random(8)
    weights = {"a": -2.0, "/a": -1.5, "p": 0.0, "div": -4.0}
    for _ in range(300):
        tokens = [(" w" * rnd.choice([0, 0, 1, 2, 5]), rnd.choice(["a", "/a", "p", "div", "", "x", "article"])) for _ in range(12)]
        words = [len(text.split()) for text, _ in tokens]
        costs = [weights.get(tag, html_text.UNKNOWN_TAG) if tag not in ("", "article") else 0.0 for _, tag in tokens]

        def score(start, end):
            return sum(words[start:end]) + sum(costs[start : end - 1])

        best = max(score(start, end) for end in range(1, 13) for start in range(end))
        found = html_text.best_stretch(tokens, weights)
        assert score(*found) == pytest.approx(best) if best > 0 else found == (0, 0)


def test_scan_needs_no_names(spark):
    """The scan alone finds the marked articles of stored pages."""
    pages = spark.read.parquet(sf_dir("sf0.01") + "/pages.parquet")
    weights = html_text.learn_weights(pages)
    right = 0
    rows = pages.collect()
    for row in rows:
        tokens = [(text, tag) for text, tag, _ in html_text.page_tokens(row.html)]
        tags = [tag for _, tag in tokens]
        article = tokens[tags.index("article") + 1 : tags.index("/article") + 1]
        found = tokens[slice(*html_text.best_stretch(tokens, weights))]
        right += html_text.text_of(found) == html_text.text_of(article)
    assert right >= 0.95 * len(rows)


@pytest.mark.parametrize("part", ["<script ", '<a "', '<a ">"', "<div>", "<!--", "<a>'", '<a b=">', "<title>", "<p class='x' "])
def test_broken_pages_take_no_longer(part):
    page = "some text " + part * (1_000_000 // len(part))
    start = time.process_time()
    for end in ("", ">", "'>"):
        html_text.main_text(page + end, {})
    assert time.process_time() - start < 15


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert html_text.extract_text(pages, html_text.learn_weights(pages)).collect() == []


def test_url_rules(spark):
    urls = {
        None: ("", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        "https://A.Example.NET/en/1?q=/x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://m.example.com/de/a#f": ("m.example.com", "/de/a", "example.com/de/", "block"),
        "http://x.org/fr/?a://b": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://net/": ("net", "/", "net/", "block"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:] for r in sorted(url_filter.url_verdicts(pages, url_filter.PAGE_RULES).collect())]
    assert got == list(urls.values())


@pytest.mark.parametrize("segments", [None, 4, 3])
def test_nearest_codes(spark, segments):
    rnd = random.Random(6)
    centres = [rnd.getrandbits(63) for _ in range(4)]
    near = [rnd.choice(centres) ^ (1 << rnd.randrange(63)) ^ (1 << rnd.randrange(63)) for _ in range(150)]
    codes = [*near, *[centres[0]] * 60, *(rnd.getrandbits(63) for _ in range(60))]
    rows = spark.createDataFrame([*enumerate(codes), (None, 5), (999, None)], "id long, code long")
    got: dict = {}
    for r in hamming_search.nearest_codes(rows.where("id % 30 = 0"), rows, k=7, segments=segments).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.distance, r.neighbour_id))
    for q in range(0, len(codes), 30):
        best = sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes))[:7]
        assert sorted(got[q]) == [(k + 1, *b) for k, b in enumerate(best)]


def test_few_or_repeated_codes(spark):
    rows = spark.createDataFrame([(1, 0), (2, 1), (2, 1), (2, 3), (3, -1)], "id long, code long")
    got = hamming_search.nearest_codes(rows.where("id = 1"), rows, k=7).collect()
    assert sorted((r["rank"], r.neighbour_id, r.distance) for r in got) == [(1, 1, 0), (2, 2, 1), (3, 2, 2), (4, 3, 64)]
    assert hamming_search.nearest_codes(rows, rows.limit(0)).collect() == []


@pytest.mark.parametrize("codes", [0, 1, 1000, 10**6, 10**10, 10**13])
def test_keys_hold_few_codes_at_any_size(codes):
    widths = hamming_search.segment_widths(hamming_search.fitting_segments(codes))
    assert sum(widths) == 64
    assert codes / 2 ** min(widths) <= 64


def test_lookup_keys_follow_from_the_code(spark):
    """Each key at a radius comes once, without any table of the keys at smaller ones."""
    queries = spark.createDataFrame([(1, 5), (2, -1)], "query_id long, query long")
    for radius in (0, 1, 3, 16):
        keys = hamming_search.lookup_keys(queries, 4, radius)
        own = hamming_search.lookup_keys(queries, 4, 0).selectExpr("query_id", "segment", "key as own")
        far = keys.join(own, ["query_id", "segment"]).selectExpr("bit_count(key ^ own) as bits").distinct().collect()
        assert [r.bits for r in far] == [radius]
        assert keys.select("query_id", "segment", "key").distinct().count() == keys.count() == 2 * 4 * math.comb(16, radius)
