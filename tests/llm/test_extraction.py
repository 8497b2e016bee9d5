"""Extraction returns full articles without boilerplate, using host consensus. Pages are synthetic."""

import html
import re

import pytest

from inktrail.llm import queries
from inktrail.llm.extraction import extract_main_text
from inktrail.llm.html_blocks import outline
from tests.llm.corpus import with_conflicting_columns, words
from tests.support.compare import assert_same_rows
from tests.support.rows import create_dataframe, read_rows

A, B, C = (" ".join(words(30, seed)) for seed in range(3))
BOILERPLATE_HTML = f"""
    <header><h1>Site</h1><p>{C}</p></header><nav><a href=/>Home</a></nav>
    <div class="cookieNotice">{C}</div><aside>{C}</aside><div role=complementary>{C}</div>
    <div class=x><ul><li><a href=/1>One</a><li><a href=/2>Two</a></ul></div>
    <section id=comments><article><p>{C}<p>{C}<p>{C}</article></section>
    <form><p>{C}</p><button>Send</button></form><script>"<p>{C}</p>"</script><footer>{C}</footer>
"""


def extract_best_blocks(page):
    page_outline = outline(page)
    _, start, size, *_ = page_outline["containers"][0]
    return page_outline["blocks"][start : start + size]


@pytest.mark.parametrize(
    ("body", "blocks"),
    [
        (
            f"<article><h1>News</h1><p>{A}</p><div class=ad>{C}</div><p>{B}</article>",
            ["News", A, B],
        ),
        (
            f"<article><header><h1>News</h1>by Ana</header><div class=b>{A}</div></article>",
            ["News", A],
        ),
        (
            f"<div class=q><h1>News</h1><div class=r><p>{A}<p>{B}</div></div>",
            ["News", A, B],
        ),
        (
            f"<div class=q><div class=part>{A}</div><div class=part>{B}</div></div>",
            [A, B],
        ),
        (
            f"<div id=w><div class=q><p>{A}<p>{B}</div><div class=z>{C}</div></div>",
            [A, B],
        ),
        (f"<div class='page has-sidebar'><div>{A}</div><div>{B}</div></div>", [A, B]),
        (
            f"<form><main><p>{A} {A} {A}<p>{B} {B} {B}</main></form>",
            [f"{A} {A} {A}", f"{B} {B} {B}"],
        ),
        (f"<table><tr><td class=q>{A}<br>{B}<td class=z>Hours</table>", [A, B]),
        (
            f"<main><ul><li>{A}<li>ok</ul><p><a href=/s>Source</a><p>ok</main>",
            [A, "ok", "Source", "ok"],
        ),
        (
            "<main><p> a\n\t<b>b</b>c&nbsp;&lt;&#233;&#x41;&amp;amp; <!-- no --></main>",
            ["a bc <éA&amp;"],
        ),
        (f"<main><p>{A}<span hidden>no</span><p style='display: none'>no</main>", [A]),
        (
            f"<main><h2 id=cookies>Cookies</h2><pre><i class=comment>{A}</i></pre></main>",
            ["Cookies", A],
        ),
    ],
)
def test_extracts_main_content_from_single_page(body, blocks):
    page = f"<!DOCTYPE html><head><title>News - Site</title></head><body>{BOILERPLATE_HTML}{body}"
    assert extract_best_blocks(page) == blocks


def pages(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, "page_id bigint, url string, html string", rows)
    )


@pytest.mark.parametrize("scale", ["spark", "as_if_huge"])
def test_host_consensus_overrides_page_level_ranking(request, spark, scale):
    request.getfixturevalue(scale)
    rows, expected = [], []

    def add_page(host, css_class, n_words, sibling_text, by_consensus=True):
        page_id = len(rows)
        text = " ".join(words(n_words, len(rows)))
        page = f"<div class='{css_class}{page_id} x'><p>{text}</p></div><div class=zz><p>{sibling_text}</p></div>"
        rows.append((page_id, f"https://{host}/{page_id}", page))
        expected.append((page_id, text, f"body>div.{css_class}", by_consensus))

    for n in range(12):
        add_page("one.test", "story" if n % 3 else "review", 200, f"teaser {n}")
        add_page("two.test", "entry", 10, " ".join([A, B, C]))
    add_page("WWW.One.test:443", "story", 3, A)
    add_page("one.test", "special", 50, "teaser", by_consensus=False)
    assert extract_best_blocks(rows[-2][2]) == [A]
    actual = extract_main_text(pages(spark, rows)).select(
        "page_id", "text", "path", "by_consensus"
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("boxes", [8, 40])
@pytest.mark.parametrize("nested", [True, False])
def test_consensus_selects_article_outranked_by_many_containers(spark, boxes, nested):
    nested_html = "<div class=zz>" * boxes + f"<p>{A} {B} {C}</p>" + "</div>" * boxes
    sibling_html = nested_html if nested else f"<div class=zz><p>{A}</p></div>" * boxes
    texts = {n: " ".join(words(10, 50 + n)) for n in range(6)}
    rows = [
        (
            n,
            f"https://two.test/{n}",
            f"<div class=entry><p>{text}</p></div>{sibling_html}",
        )
        for n, text in texts.items()
    ]
    ranking = [path for path, *_ in outline(rows[0][2])["containers"]]
    assert ranking.index("body>div.entry") >= boxes
    actual = extract_main_text(pages(spark, rows)).select(
        "page_id", "text", "by_consensus"
    )
    assert_same_rows(actual, [(n, text, True) for n, text in texts.items()])


def test_removes_unmarked_boilerplate_repeated_across_articles(spark):
    def make_blocks(n):
        return (
            f"Title {n}",
            " ".join(words(90, n)),
            f"Quotation {n}",
            "A line that recurs.",
        )

    def make_page(n):
        title, body, quotation, line = make_blocks(n)
        containers = f"<div class=k1>{body}</div><div class=w>{A}</div><div class=q>{quotation}</div>"
        return f"<article><h1>{title}</h1>{containers}<p>{line}</p></article>"

    page_ids = [*range(5), *[0] * 20]
    actual = extract_main_text(
        pages(spark, [(n, "http://one.test/", make_page(n)) for n in page_ids])
    )
    assert_same_rows(
        actual.select("page_id", "text"),
        [(n, "\n".join(make_blocks(n))) for n in page_ids],
    )


def test_returns_one_row_per_edge_case_page(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{A}</nav>", ""),
        ("plain 😀 text", "plain 😀 text"),
        ("</p></div><![if x]><p>a < b<p>c</b>", "a < b\nc"),
        ("<div class=a>" * 20_000 + "deep", "deep"),
        (f"<p>{A}" * 20_000, "\n".join([A] * 20_000)),
    ]
    rows = [
        (n, url, page)
        for n, url in [(None, None), (1, ""), (1, "")]
        for page, _ in cases
    ]
    expected = [
        (n, url, dict(cases)[page], len(dict(cases)[page])) for n, url, page in rows
    ]
    assert_same_rows(
        extract_main_text(pages(spark, rows)).drop("path", "by_consensus"), expected
    )
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_sample_page_text_matches_article_element(spark, sample_folder):
    def extract_article_text(page):
        inner_html = re.sub(
            "</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_rows(sample_folder, "pages")
    ]
    assert_same_rows(
        queries.extract_page_texts(spark, sample_folder).select("page_id", "text"),
        expected,
    )
