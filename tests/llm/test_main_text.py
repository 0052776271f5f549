"""Test main text extraction on handwritten pages and held-out layouts. All pages are synthetic."""

import re
import time
from html import unescape

import numpy as np
import pytest

from gameshelf.llm import jobs
from gameshelf.llm.decision_tree import Split, tree_to_sql, grow_tree
from gameshelf.llm.html_blocks import FEATURES, extract_block_features
from gameshelf.llm.labelled_pages import generate_labelled_pages
from gameshelf.llm.main_text import extract_main_text, train_block_tree, evaluate_tree
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text, read_sample_rows

TITLE = "Ferries return to the lake"
ARTICLE_PARAGRAPHS = [
    generate_text(1, 60),
    "It sank.",
    generate_text(2, 35),
    generate_text(3, 18),
]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>\n" for paragraph in ARTICLE_PARAGRAPHS)
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>Local news</a><li><a href=/c>Contact</a></ul>"
COOKIE_NOTICE = (
    "We use cookies to count visitors. By reading on you agree to all of our terms."
)
READER_COMMENTS = [
    f"<b>reader{n}</b> wrote:<p>{generate_text(n, 45)}</p>" for n in (4, 5, 6)
]
COPYRIGHT_NOTICE = f"Copyright The Lake Times. {generate_text(7, 20)}"

LAYOUTS = {
    "semantic tags": f"""<header><h1>The Lake Times</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>
        <header><h1>{TITLE}</h1></header>{ARTICLE_HTML}<aside>{generate_text(8, 25)}</aside>
        <section class="comments"><article>{"</article><article>".join(READER_COMMENTS)}</article></section>
        </article></main><footer><p>{COPYRIGHT_NOTICE}</p></footer>""",
    "class names": f"""<div class="page has-sidebar"><div id="cookieBar">{COOKIE_NOTICE}</div>
        <div class="top-menu">{NAV_LINKS_HTML}</div><div id=content><h1>{TITLE}</h1>{ARTICLE_HTML}
        <div class="ad_slot">{generate_text(9, 30)}</div></div><div class=sidebar><p>{generate_text(8, 150)}</div>
        <div class=comment>{"</div><div class=comment>".join(READER_COMMENTS)}</div></div>""",
    "no names": f"""<div>{COOKIE_NOTICE}</div><div>{NAV_LINKS_HTML}</div><div><div><h1>{TITLE}</h1>{ARTICLE_HTML}
        </div><div><h3>3 replies</h3><div>{"</div><div>".join(READER_COMMENTS)}</div></div></div>
        <div><h3>About us</h3><p>{generate_text(8, 40)}</p>{NAV_LINKS_HTML}</div><div><p>{COPYRIGHT_NOTICE}</p></div>""",
    "a table": f"""<TABLE><TR><TD COLSPAN=2>The Lake Times<TR><TD>{NAV_LINKS_HTML}<TD><H2>{TITLE}</H2>
        {ARTICLE_HTML}<TR><TD COLSPAN=2>{COPYRIGHT_NOTICE}</TABLE>""",
    "one big form": f"""<form><div class=k1>{NAV_LINKS_HTML}</div><div class=k2><h1>{TITLE}</h1>
        {"<br> <br>".join(ARTICLE_PARAGRAPHS)}</div><div class=k3>{COPYRIGHT_NOTICE}</div></form>""",
    "split by an advert": f"""<nav>{NAV_LINKS_HTML}</nav><h1>{TITLE}</h1><div class=q><p>{ARTICLE_PARAGRAPHS[0]}
        <p>{ARTICLE_PARAGRAPHS[1]}</div><div class=r><a href=/x>Cheap boats here</a></div><div class=q>
        <p>{ARTICLE_PARAGRAPHS[2]}<p>{ARTICLE_PARAGRAPHS[3]}</div><p style="display: none">{generate_text(8, 30)}</p>""",
    "nothing else": f"<h1>{TITLE}</h1>{ARTICLE_HTML}",
    "topics as classes": f"""<article class="post category-social tag-search has-comments">
        <h1><a href=/here>{TITLE}</a></h1><div class=entry-content>{ARTICLE_HTML}</div></article>
        <ol class=commentlist><li>{"<li>".join(READER_COMMENTS * 4)}</ol>""",
    "a frame named for its sidebar": f"""<div class=content-sidebar-wrap><main><h1>{TITLE}</h1>
        {ARTICLE_HTML}</main>{NAV_LINKS_HTML}</div><div id=comments>{"".join(READER_COMMENTS * 4)}</div>""",
    "sections": f"""<nav>{NAV_LINKS_HTML}</nav><main><h1>{TITLE}</h1><section><p>{ARTICLE_PARAGRAPHS[0]}<p>{ARTICLE_PARAGRAPHS[1]}
        </section><section><p>{ARTICLE_PARAGRAPHS[2]}<p>{ARTICLE_PARAGRAPHS[3]}</section></main><div>{generate_text(8, 300)}</div>""",
    "wrapped paragraphs": f"""<div>{NAV_LINKS_HTML}</div><div><h1>{TITLE}</h1><div><div><p>
        {"</p></div></div><div><div><p>".join(ARTICLE_PARAGRAPHS)}</p></div></div></div><div>{COPYRIGHT_NOTICE}</div>""",
    "inline furniture": f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1><p>{ARTICLE_PARAGRAPHS[0]}
        <button>Share</button></p><ins class=adsbygoogle>{generate_text(8, 20)}</ins><p>{ARTICLE_PARAGRAPHS[1]}</p>
        <cookie-banner>{COOKIE_NOTICE}</cookie-banner><p>{ARTICLE_PARAGRAPHS[2]}</p><video><p>No player</p></video>
        <div aria-label=Advertisement><p>{generate_text(9, 20)}</div><p>{ARTICLE_PARAGRAPHS[3]}</p></article>""",
    "offers and an author": f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1>{ARTICLE_HTML}
        <div class=paywall><p>{generate_text(8, 20)}</div><div class=author-bio><h4>About Kim</h4>
        <p>{generate_text(9, 40)}</div><div class=trending><h3>Trending now</h3>{NAV_LINKS_HTML}</div></article>""",
    "hidden by classes": f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}<span class=sr-only> (story)
        </span></h1><p>{ARTICLE_PARAGRAPHS[0]}<p class=hidden>{generate_text(8, 20)}<p class="hidden md:block">{ARTICLE_PARAGRAPHS[1]}
        <p class='d-none d-md-block'>{ARTICLE_PARAGRAPHS[2]}<p class=overflow-hidden>{ARTICLE_PARAGRAPHS[3]}</article>""",
    "a summary in the header": f"""<nav>{NAV_LINKS_HTML}</nav><article><header><h1>{TITLE}</h1><p>{ARTICLE_PARAGRAPHS[0]}
        <p>By Kim, 3 May</header><p>{"<p>".join(ARTICLE_PARAGRAPHS[1:])}</article>""",
    "a link to the heading": f"""<div>{NAV_LINKS_HTML}</div><div role=main><section><h1>{TITLE}<a
        class=headerlink href=#top>¶</a></h1>{ARTICLE_HTML}</section></div>""",
    "a post in a widget": f"""<div>{NAV_LINKS_HTML}</div><div class="widget Blog"><div class=post><h3>{TITLE}
        </h3><div class=post-body>{"<br><br>".join(ARTICLE_PARAGRAPHS)}</div></div><div class=comments>
        {"".join(READER_COMMENTS)}</div></div><div class=sidebar><div class=widget>{generate_text(8, 60)}</div>""",
    "built of widgets": f"""<nav>{NAV_LINKS_HTML}</nav><div><div class="kit-widget kit-heading"><h1>{TITLE}
        </h1></div><div class="kit-widget kit-text">{ARTICLE_HTML}</div></div><footer>{COPYRIGHT_NOTICE}""",
    "a widget in the article": f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1>{ARTICLE_HTML}
        <div class=weather-widget><p>{generate_text(8, 30)}</div></article>""",
    "widgets with headings": f"""<nav>{NAV_LINKS_HTML}</nav><div class=widget><h1>About us</h1>
        <p>{generate_text(8, 60)}</div><div><h1>{TITLE}</h1>{ARTICLE_HTML}<div class=widget><p>{COOKIE_NOTICE}""",
    "a menu left open": f"<nav>{NAV_LINKS_HTML}<main><h1>{TITLE}</h1>{ARTICLE_HTML}</main><footer>{COPYRIGHT_NOTICE}",
    "a header left open": f"""<header><div>The Lake Times</div>{NAV_LINKS_HTML}<article><h1>{TITLE}</h1>
        {ARTICLE_HTML}</article><footer>{COPYRIGHT_NOTICE}</footer>""",
    "states as classes": f"""<nav>{NAV_LINKS_HTML}</nav><article class="post comments-open"><h1>{TITLE}</h1>
        <div class=ad-free>{ARTICLE_HTML}</div></article><div id=comments>{"".join(READER_COMMENTS * 4)}""",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


def extract_texts(spark, tree, pages):
    pages_df = spark.createDataFrame(list(enumerate(pages)), "page_id INT, html STRING")
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df, tree), "page_id", "text"
        )
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b> \n c<br>d<br><br>e<hr>f", ["ab c d", "e", "f"]),
        (
            "<p>&lt;b&gt; &amp;amp;&nbsp;&#x1F600; &copy AT&T &am",
            ["<b> &amp; 😀 © AT&T &am"],
        ),
        ('a<script>"</p>"</script><!-- <p>no --><STYLE>p{}</STYLE >b', ["ab"]),
        (
            '<p title="x > y">1 < 2 <3</p></div></p><svg/>z<script>never closed',
            ["1 < 2 <3", "z"],
        ),
        (
            "<select><option>no</select><textarea>no</textarea>yes<a href='cut off",
            ["yes"],
        ),
        (f"&#{'9' * 5_000};&#{'0' * 5_000}65;", ["�A"]),
        (
            "<p>a<span hidden>no<span>no</span>no</span>b <span class=ad>no</span> c",
            ["ab c"],
        ),
        ("<p>a<i STYLE='DISPLAY: NONE'>never closed<p>b<img hidden>c", ["a", "bc"]),
        ("<pre><span class=comment># note</span> x<x-y>z</x-y></pre>", ["# note xz"]),
    ],
    ids=range(9),
)
def test_splits_html_into_blocks(html, blocks):
    assert [block[0] for block in extract_block_features(html)] == blocks


def test_block_features_include_neighbour_word_counts_and_link_density():
    blocks = extract_block_features(
        "<li><a href=/>Home</li><p>ab <a href=/>cd</a> efgh</p><a name=x>End"
    )
    assert FEATURES[2:4] == ("words_before", "link_density_before")
    assert [block[1:7] for block in blocks] == [
        (1, 1, 0, 0, 3, 0.25),
        (3, 0.25, 1, 1, 1, 0),
        (1, 0, 3, 0.25, 0, 0),
    ]


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a href=x><p>y", "</p>", '<a b="', "<", "<!--", "<b class=ad>x"]
)
def test_parses_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    extract_block_features(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_decision_tree_learns_labelling_rule():
    features = np.random.default_rng(0).integers(0, 10, (500, 3)).astype(float)
    labels = (features[:, 0] > 2) & (features[:, 2] < 5)
    expected = Split("c", 4.5, Split("a", 2.5, False, True), False)
    assert grow_tree(features, labels, "abc", depth=5, leaf_cost=1) == expected


def test_extracts_article_from_handwritten_pages(spark, tree):
    pages = [
        f"<head><title>{TITLE} - The Lake Times</title></head>{body}"
        for body in LAYOUTS.values()
    ]
    actual = dict(zip(LAYOUTS, extract_texts(spark, tree, pages)))
    assert actual == dict.fromkeys(LAYOUTS, "\n".join([TITLE, *ARTICLE_PARAGRAPHS]))


def test_preserves_code_tables_headings_and_linked_sentences_in_article(spark, tree):
    page = f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1>{ARTICLE_HTML}<header><h2>Counts</h2>
        </header><div class=wide><table><tr><th>Year<tr><td>1990</table></div><div class=code>
        <pre>x = 1</pre></div><p>See <a href=/r>the report of the harbour board</a>.</article>"""
    extra_blocks = [
        "Counts",
        "Year",
        "1990",
        "x = 1",
        "See the report of the harbour board.",
    ]
    assert extract_texts(spark, tree, [page]) == [
        "\n".join([TITLE, *ARTICLE_PARAGRAPHS, *extra_blocks])
    ]


def test_boilerplate_only_pages_return_empty_text(spark, tree):
    pages = [
        f"<div class=comments>{''.join(READER_COMMENTS)}</div>",
        f"<form><p>{COOKIE_NOTICE}</p></form>",
    ]
    assert extract_texts(spark, tree, pages) == ["", ""]


def test_high_precision_and_recall_on_held_out_layouts(spark, tree):
    pages_df = generate_labelled_pages(spark, 700, seed=1).withColumnRenamed(
        "text", "wanted"
    )
    rows = collect_sorted_rows(extract_main_text(pages_df, tree), "text", "wanted")
    pairs = [
        (set(text.splitlines()), set(expected.splitlines())) for text, expected in rows
    ]
    true_positives = sum(len(actual & expected) for actual, expected in pairs)
    assert true_positives > 0.98 * sum(len(actual) for actual, _ in pairs)
    assert true_positives > 0.98 * sum(len(expected) for _, expected in pairs)
    assert set(FEATURES[:6]) <= set(re.findall(r"b\.(\w+)", tree_to_sql(tree, "b")))


def test_custom_labels_determine_extracted_blocks(spark):
    pages = [
        (f"<p><a href=/>link {n}</a><p>{generate_text(n, 30)}", f"link {n}")
        for n in range(9)
    ]
    labelled_df = spark.createDataFrame(
        [*pages, (None, ""), ("x", None)], "html STRING, text STRING"
    )
    assert extract_texts(
        spark,
        train_block_tree(labelled_df),
        [f"<p>{ARTICLE_PARAGRAPHS[0]}{NAV_LINKS_HTML}"],
    ) == ["Home\nLocal news\nContact"]
    assert train_block_tree(labelled_df.limit(0)) is True


def test_block_metrics_normalise_label_whitespace(spark):
    pages = [
        ("<p>a b<p>c", " a \u00a0b\r\n\r\nc\r\n"),
        ("<p>a<p>x<p>y", "a\nlost"),
        (None, ""),
        ("<p>unlabelled", None),
    ]
    labelled_df = spark.createDataFrame(pages, "html STRING, text STRING")
    assert collect_sorted_rows(evaluate_tree(labelled_df, True)) == [
        (3, 2, 3 / 5, 3 / 4)
    ]
    assert collect_sorted_rows(evaluate_tree(labelled_df.limit(0), True)) == [
        (0, 0, None, None)
    ]


def test_custom_model_is_evaluated_on_held_out_pages(spark, out_dir):
    pages = [
        (f"<nav>menu {n}</nav><p>{generate_text(n, 30)}", f"menu  {n}\r\n")
        for n in range(40)
    ]
    spark.createDataFrame(pages, "html STRING, text STRING").write.parquet(out_dir)
    built_in_metrics, custom_metrics = collect_sorted_rows(
        jobs.assess_extraction(spark, out_dir)
    )
    n_held_out = custom_metrics[1]
    assert 0 < n_held_out < 20
    assert (built_in_metrics, custom_metrics) == (
        ("built_in", n_held_out, 0, 0, 0),
        ("own", n_held_out, n_held_out, 1, 1),
    )


def test_sample_extraction_matches_article_elements(spark, sample_dir):
    def get_article_text(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = [
        (r["page_id"], r["url"], get_article_text(r["html"]))
        for r in read_sample_rows(sample_dir, "pages")
    ]
    result_df = jobs.extract_articles(spark, sample_dir)
    assert collect_sorted_rows(result_df) == sorted(
        (*page, len(page[2])) for page in pages
    )
    plan = get_executed_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_edge_case_rows_and_conflicting_columns(spark, tree):
    long_text = generate_text(1, 750_000)
    expected = dict.fromkeys(
        [None, "", "<p> </p>", f"<footer>{NAV_LINKS_HTML}{COPYRIGHT_NOTICE}</footer>"],
        "",
    )
    expected[f"<p>😀 {long_text}"] = f"😀 {long_text}"
    pages_df = spark.createDataFrame(
        [(html,) for html in [*expected, *expected]], "html STRING"
    )
    pages_df = pages_df.selectExpr(
        "*", *(f"1 AS {name}" for name in [*CONFLICTING_COLUMNS, "blocks", "text"])
    )
    rows = collect_sorted_rows(
        extract_main_text(pages_df, tree), "html", "text", "n_chars", "blocks"
    )
    assert len(rows) == 10 and all(
        row[1:] == (expected[row[0]], len(row[1]), 1) for row in rows
    )
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()
