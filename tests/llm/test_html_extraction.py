"""Tests for main-text extraction on synthetic HTML pages."""

import html
import random
import re
from collections import Counter

import pytest

from claimpost.llm.html_content import MAX_PATH_CHARS, Page
from claimpost.llm.html_extraction import extract_main_text, find_consensus_paths
from claimpost.llm.queries import read_corpus_table, page_main_texts
from tests.support import as_multiset, make_df

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = "A reader goes on and on about something else entirely. " * 20

CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "no markup": (" just\n text ", "just text"),
    "only a menu": ("<nav><a href='/'>Home</a></nav>", ""),
    "references": (
        "<p>a &amp;amp; &lt;p&gt; &#233;&#x1F600; &copy &am",
        "a &amp; <p> é😀 © &am",
    ),
    "overlong reference": (f"<p>&#{'9' * 5_000};</p>", "�"),
    "inline tags": ("<p>un<b>bro</b>ken<br>line</p><p>next</p>", "unbroken line next"),
    "stray signs": ("<p>1 < 2 > 0 <3</p></div></b>", "1 < 2 > 0 <3"),
    "quoted bracket": ("<p title='a > b'>text</p>", "text"),
    "scripts": (
        "<p>a<script>x = '</p>'</script><style>p{}</style><!-- <p>no -->b",
        "ab",
    ),
    "unclosed comment": ("<p>kept</p><!-- never closed <p>lost</p>", "kept"),
    "unclosed items": (
        "<article><ul><li>one<li class=ad>buy<li>two</ul></article>",
        "one two",
    ),
    "deep nesting": ("<div>" * 20_000 + "core", "core"),
    "very long": ("<article>" + "<p>word</p>" * 30_000, " ".join(["word"] * 30_000)),
    "page in a form": (
        "<form><div><p>All of it.</p><nav>Menu</nav></div></form>",
        "All of it.",
    ),
    "empty article": (
        "<div class=ad>Buy</div><article></article><footer>Legal</footer>",
        "",
    ),
    "only clutter": (
        "<header>Site</header><div class=ad>Buy</div><footer>Legal</footer>",
        "",
    ),
    "wrapper named after a sidebar": (
        "<div class=content-sidebar-wrap><main><p>Story.</p></main><aside>More</aside></div>",
        "Story.",
    ),
    "headline beside the body": (
        f"<div class=menu>Menu</div><div id=post><h1>Title</h1><div class=entry><p>{LONG_TEXT}</div>",
        f"Title {LONG_TEXT.strip()}",
    ),
    "class of a state": (
        "<article class='post comments-open'><p>Story.</article>",
        "Story.",
    ),
    "article named as clutter": (
        "<p>x</p><article class=sponsored><h1>A</h1>b</article>",
        "A b",
    ),
    "topics that sound like clutter": (
        """<article><h1>A</h1><section id="social-impact"><p>b</p></section>
        <h2 id="related-work">C</h2><p>d <span class="hljs-comment">e</span></p>
        <pre><span class="token comment">f</span></pre><section id="discussion">g</section>
        <table><tr class="header"><th>h</table><div class="related-reads"><a>More</a></div>""",
        "A b C d e f g h",
    ),
    "sections under a headline": (
        f"<main><h1>A</h1><section class=intro>{LONG_TEXT}</section><section class=details>b</section>",
        f"A {LONG_TEXT}b",
    ),
    "lead beside the body": (
        f"""<div class=post><div><a>Home</a></div><h1>A</h1><p class=lead>b</p>
        <div class=row><div class=text><p>{LONG_TEXT}</div></div></div><div class=box>Teaser</div>""",
        f"A b {LONG_TEXT.strip()}",
    ),
    "teaser beside the article": (
        "<main><article><h1>A</h1><p>b</article><article><h2>Next</h2><p>Read it.</article></main>",
        "A b",
    ),
    "discussion under the article": (
        f"<div class=content><h1>A</h1><p>b</p><div id=discussion><div>{LONG_TEXT}</div></div></div>",
        "A b",
    ),
    "comment as an inner article": (
        f"<article><p>A</p><article>{LONG_TEXT}</article></article>",
        "A",
    ),
    "plain boxes around the article": (
        f"<div>Site</div><div>{LONG_TEXT}</div><div>End",
        LONG_TEXT.strip(),
    ),
    "page laid out as a table": (
        f"<table><tr><td><h1>Site</h1><tr><td><a>Home</a><td><h2>A</h2>{LONG_TEXT}<tr><td>End</table>",
        f"A {LONG_TEXT.strip()}",
    ),
    "table that is most of the article": (
        f"<div><h1>A</h1><table><tr><td>{LONG_TEXT}<td><a>b</a></table></div>",
        f"A {LONG_TEXT}b",
    ),
    "parts without a headline": (
        f"<div class=story><div class=intro>A</div><div class=details>{LONG_TEXT}</div></div><div>End",
        f"A {LONG_TEXT.strip()}",
    ),
    "teasers as the only article elements": (
        """<main><h1>A</h1><div class=text>A story of some length.</div><section>
        <article><h3><a>Next</a></h3>Read it.</article><article>And this.</article></section>""",
        "A A story of some length.",
    ),
    "form around the page beside a stray box": (
        f"<div>Skip</div><form><div class=text><h2>A</h2>{LONG_TEXT}</div></form>",
        f"A {LONG_TEXT.strip()}",
    ),
    "all kinds of clutter": (
        f"""<title>Tab</title><body class="has-sidebar"><header><h1>Site</h1></header>
        <div id="cookieNotice">We use cookies.</div><div role="navigation">Sections</div>
        <main><article><header><h1>Headline</h1><p>By somebody</p></header>
        <div class="body"><p>First, <a href="/x">a link</a>.</p><div class="ad-slot">Buy</div>
        <p>Second<span hidden>unseen</span>.</p><form><label>Mail</label></form></div>
        <section class="comments"><article><p>{LONG_TEXT}</p></article></section></article></main>
        <aside>{LONG_TEXT}</aside><footer>Legal</footer>""",
        "Headline First, a link. Second.",
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [
        (n, f"https://site{n}.test/", page)
        for n, (page, _) in enumerate(CASES.values())
    ]
    texts = dict(
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
        .select("page_id", "text")
        .collect()
    )
    return {name: texts[page_id] for page_id, name in enumerate(CASES)}


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text_from_single_page(extracted, name):
    assert extracted[name] == CASES[name][1]


def make_page(page_id, article_text, box_text, template="story"):
    return f"<div class='{template} p{page_id}'><p>{article_text}</p></div><div class=box><p>{box_text}</div>"


def test_host_consensus_overrides_per_page_heuristic(spark):
    rows = [
        (n, f"http://www.News.test/{n}", make_page(n, LONG_TEXT, "Teaser"))
        for n in range(4)
    ]
    rows += [
        (n, "http://news.test:80/", make_page(n, LONG_TEXT, "Teaser", "essay"))
        for n in (4, 5)
    ]
    rows += [
        (6, "https://news.test/short", make_page(6, "Brief.", LONG_TEXT)),
        (7, "https://news.test/other", "<section>Elsewhere</section>"),
        (8, "https://alone.test/", make_page(8, "Brief.", LONG_TEXT)),
        (9, None, make_page(9, "Brief.", "")),
    ]
    pages = make_df(spark, rows, PAGES_SCHEMA)
    assert as_multiset(find_consensus_paths(pages)) == as_multiset(
        [("news.test", ["/div.essay", "/div.story"])]
    )
    assert as_multiset(
        extract_main_text(pages).select("page_id", "text", "by_consensus")
    ) == as_multiset(
        [(n, LONG_TEXT.strip(), True) for n in range(6)]
        + [(6, "Brief.", True), (7, "Elsewhere", False), (8, LONG_TEXT.strip(), False)]
        + [(9, "Brief.", False)]
    )


TEMPLATES = [
    "<nav>Menu</nav><article class='post comments-open'><h1>{0}</h1><p>{1}</article><div>{2}</div>",
    "<div class=text><h2>{0}</h2><p>{1}</p></div><div class=more><p>{2}</p></div>",
    "<div class=text><p>{2}</p></div><div class=feature><h2>{0}</h2><p>{1}</p></div>",
    "<div class=public-notice><h2>{0}</h2><p>{1}</p></div><aside>{2}</aside>",
]


def test_consensus_paths_match_reference_for_multi_template_hosts(spark):
    rng, rows, articles = random.Random(25), [], []
    for n in range(240):
        article_text, boilerplate = (
            ("Brief.", LONG_TEXT)
            if rng.random() < 0.15
            else (LONG_TEXT.strip(), "Teaser")
        )
        markup = rng.choices(TEMPLATES, [6, 3, 2, 2])[0].format(
            f"No. {n}", article_text, boilerplate
        )
        rows.append((n, f"https://site{n % 2}.test/{n}", markup))
        articles.append((n, f"No. {n} {article_text}"))

    def reference_consensus_paths(site):
        pages = [Page(markup) for n, _, markup in rows if n % 2 == site]
        votes = Counter(page.path_of(page.best) for page in pages if page.best)
        page_counts = Counter(path for page in pages for path in page.paths)
        consensus_paths = [
            path for path in votes if votes[path] >= max(2, page_counts[path] / 2)
        ]
        return f"site{site}.test", sorted(
            consensus_paths, key=lambda path: (page_counts[path], path)
        )

    pages = make_df(spark, rows, PAGES_SCHEMA).repartition(5)
    assert as_multiset(find_consensus_paths(pages)) == as_multiset(
        map(reference_consensus_paths, (0, 1))
    )
    assert as_multiset(
        extract_main_text(pages).select("page_id", "text")
    ) == as_multiset(articles)


def test_length_capped_paths_with_different_distant_ancestors_do_not_collide():
    nested_html = (
        "<div class='{}'>" + "<div class=wrapper>" * 60 + "text" + "</div>" * 61
    )
    paths = Page(
        nested_html.format("x" * 300 + "a") + nested_html.format("x" * 300 + "b")
    ).paths
    assert len(paths) == 123 and max(map(len, paths)) <= MAX_PATH_CHARS


def test_handles_null_ids_duplicates_extra_columns_and_empty_input(spark):
    rows = [(None, "not a url", "<p>x", "h", "t")] * 2
    pages = make_df(spark, rows, f"{PAGES_SCHEMA}, host string, text string")
    assert as_multiset(
        extract_main_text(pages).select("page_id", "text")
    ) == as_multiset([(None, "x")] * 2)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_data):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    data_dir = str(sample_data / "sf0.01")
    pages = read_corpus_table(spark, data_dir, "pages").collect()
    assert as_multiset(
        page_main_texts(spark, data_dir).select("page_id", "text", "n_chars")
    ) == as_multiset(
        (row.page_id, extract_article(row.html), len(extract_article(row.html)))
        for row in pages
    )
