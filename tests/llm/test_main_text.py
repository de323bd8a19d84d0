"""Tests for main-text extraction on corpus pages and synthetic HTML layouts."""

import html
import re
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ductflow.llm import main_text
from ductflow.llm.queries import page_texts
from ductflow.llm.tables import read_table
from tests.llm.support import make_prose, read_parquet_rows

FIRST = make_prose(1, 60)
SECOND = make_prose(2, 40)
OTHER = make_prose(3, 90)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9))
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>Title</h1></header><p>{FIRST}<aside><ul>{LINKS}</ul></aside>
        <div class="ad-slot">Buy now</div><p>{SECOND}</p><form><label>Mail</label></form>
        <section id="comments"><article><p>{OTHER}</p></article></section></article></main>
        <div><p>{OTHER}</p></div><footer>Imprint</footer>""",
    "article within main": f"""<main><h2>Title</h2><article><p>{FIRST}<p>{SECOND}</article>
        <div><h3>3 answers</h3><p>{OTHER}</div></main>""",
    "teaser": f"""<main><h1>Title</h1><p>{FIRST}<p>{SECOND}</main>
        <aside><article><p>{OTHER}</article></aside>""",
    "class names": f"""<body class="has-sidebar"><div class="cookie-banner"><p>{OTHER}</p></div>
        <div class="layout with-sidebar"><div><h2>Title</h2><p>{FIRST}</p>
        <p class=promo>Subscribe<p>{SECOND}</div><div ID='sidebar'><p>{OTHER}</p></div></div>""",
    "no hints": f"""<div><ul>{LINKS}</ul></div><div>Buy this now</div><div><h1>Title</h1>
        <div>{FIRST}<br><br>{SECOND}</div></div><div><ul>{LINKS}</ul></div><div>© Us</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><H1>Title</H1><P>{FIRST}
        <SCRIPT>if (a<b) write("<p>{OTHER}</p>")</SCRIPT><!-- <p>{OTHER} --><P>{SECOND}
        <p hidden>{OTHER}</p><tr><td>All rights reserved</table>""",
    "page in a form": f"""<form id="page"><div class="nav"><ul>{LINKS}</ul></div><div><h1>Title</h1>
        <p>{FIRST}<p>{SECOND}</div><div class="comments"><p>{OTHER} {OTHER}</div></form>""",
    "misleading classes": f"""<div class="layout sidebar-right"><article class="comments-open">
        <header><h1>Title</h1></header><p>{FIRST}<p>{SECOND}<div id="comments"><p>{OTHER}</div>
        </article><div class="sidebar"><p>{OTHER}</div></div><footer><p>{OTHER}</footer>""",
    "unclosed menu": f"""<div class="menu"><ul>{LINKS}</ul><article><h1>Title</h1><p>{FIRST}
        <iframe src="clip" /><p>{SECOND}</article>""",
    "section anchors": f"""<article><h1 id="social-life">Title</h1><section id="related-work">
        <p>{FIRST}</section><p>{SECOND}<div id="related-posts"><p>{OTHER}</div></article>""",
    "headline in a sidebar": f"""<aside><div class="widget"><h1>More</h1><p>{OTHER} {OTHER}</div>
        </aside><article><h2>Title</h2><p>{FIRST}<p>{SECOND}</article>""",
    "headline above comments": f"""<article><h1>Title</h1><p>{FIRST}<p>{SECOND}</article>
        <div class="comments"><h1>Comments</h1><p>{OTHER} {OTHER}</div>""",
}


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return main_text.train_content_model(read_table(spark, corpus_dir, "pages"))


@pytest.fixture(scope="module")
def pages(corpus_dir):
    return read_parquet_rows(Path(corpus_dir, "pages.parquet"))


def extract_expected_article(page: str) -> str:
    segments = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
    return "\n\n".join(
        " ".join(html.unescape(text).split()) for text in segments if text.strip()
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    start, end = main_text.find_max_subarray(scores)
    bounds = range(len(scores) + 1)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_words_score_positive_and_tags_negative(model):
    assert model.counts and all(
        (model.weight(key) > 0) == key.is_word for key in model.counts
    )


def test_extracts_articles_from_corpus_pages(spark, corpus_dir, pages):
    articles = [
        (page["page_id"], page["url"], extract_expected_article(page["html"]))
        for page in pages
    ]
    expected = sorted((*row, len(row[-1])) for row in articles)
    assert sorted(page_texts(spark, corpus_dir).collect()) == expected


def test_trained_model_generalizes_to_pages_without_semantic_markup(model, pages):
    def compute_accuracy(content_model):
        plain_pages = (
            re.sub("<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", p["html"])
            for p in pages
        )
        results = zip(map(content_model.main_text, plain_pages), pages)
        return sum(
            text == extract_expected_article(page["html"]) for text, page in results
        ) / len(pages)

    assert compute_accuracy(model) > 0.95 > compute_accuracy(main_text.ContentModel())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_synthetic_layouts(model, layout):
    assert model.main_text(LAYOUTS[layout]) == f"Title\n\n{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize("element", ["main", "article"])
@pytest.mark.parametrize(
    "clutter",
    [f"<ul>{LINKS}</ul>", f"{'<div>' * 40}Rate{'</div>' * 40}"],
    ids=["links", "tags"],
)
def test_drops_unmarked_boilerplate_inside_semantic_element(model, element, clutter):
    page = f"<{element}>{clutter}<h1>Title</h1><p>{FIRST}<p>{SECOND}</p>{clutter}</{element}>"
    assert model.main_text(page) == f"Title\n\n{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize(
    "ending", ["<p>The end", "<div>The end", "<table><tr><td>The end"]
)
def test_long_link_list_does_not_truncate_article(model, ending):
    text = model.main_text(
        f"<main><h1>Title</h1><p>{FIRST}<ul>{LINKS * 50}</ul>{ending}</main>"
    )
    assert text.startswith(f"Title\n\n{FIRST}") and text.endswith("The end")


def test_boilerplate_only_page_returns_empty_text(model):
    page = f"""<div class="masthead"><h1>Site</h1><p>All the news</div><nav>{LINKS}</nav>
        <div class="cookie-notice"><p>{OTHER}</div>"""
    assert model.main_text(page) == ""


def test_preserves_all_article_text(model):
    page = f"""<article><p title="a>b">Caf&eacute;&nbsp;&#x26; <b>b</b>ar\n 1 < 2<br>&lt;p&gt;
        <svg><text>icon</text></svg>&#{"9" * 5000};<ul><li><a href=x>One</a></ul>
        <table><tr><td>Two</table>"""
    assert model.main_text(page) == "Café & bar 1 < 2 <p> �\n\nOne\n\nTwo"


@pytest.mark.parametrize(
    "unit", ["<a ", '<a b="', "<!--", "<div>", "</div>", "<script>", "<b><p>"]
)
def test_malformed_html_is_parsed_in_linear_time(model, unit):
    assert model.main_text(unit * 50_000) == ""


def test_handles_edge_case_rows(awkward):
    pages_df = awkward.selectExpr(
        "*", "concat('<nav>Menu</nav><article>', text) AS html"
    )
    model = main_text.train_content_model(pages_df)
    actual = main_text.extract_main_text(pages_df, model).collect()
    expected = [" ".join((row.text or "").split()) for row in awkward.collect()]
    assert [row.text for row in actual] == expected
    untrained_model = main_text.train_content_model(pages_df.limit(0))
    assert (
        main_text.extract_main_text(pages_df.limit(0), untrained_model).collect() == []
    )
