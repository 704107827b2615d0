"""Test main-content extraction across page layouts, with and without semantic markup."""

import random
import re
from html import unescape
from math import e, log
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.corpus import read_table
from stallbook.llm.html_text import (
    _find_densest_path,
    composite_density,
    extract_main_text,
    main_text,
)
from stallbook.llm.html_tree import parse_html
from stallbook.llm.queries import page_texts
from tests.llm.corpora import to_multiset, generate_text

PARAGRAPHS = [generate_text(i, 45) for i in range(4)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8))
USER_COMMENTS = "".join(
    f"<div><b>Reader</b><p>{generate_text(i, 90)}</p></div>" for i in range(10, 16)
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <td> <tr> <h1> <svg> <br/> <a\thref> </a> <nav> <![ < &# x".split(
    " "
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>"
    f"<div>{BODY}</div><aside>{generate_text(20, 50)}</aside><footer>Tags</footer></article></main><footer>Legal</footer>",
    "named": f'<div class="wrap has-sidebar"><div id="cookieNotice">{generate_text(21, 40)}</div><div class="post">'
    f'<h1>Title</h1><div>{BODY}<div class="ad-slot">Buy</div></div></div><div id="comments">{USER_COMMENTS}</div></div>',
    "unmarked": f"<div><ul>{LINKS}</ul></div><div>We use cookies.</div><div><h1>Title</h1>{BODY}<ul>{LINKS}</ul></div>"
    f'<div><h3>More</h3><ul>{LINKS}</ul></div><div>Copyright <a href="/">Site</a></div>',
    "unmarked remarks": f"<ul>{LINKS}</ul><div><div><h1>Title</h1>{BODY}</div><div><h3>6</h3>{USER_COMMENTS}</div></div>",
    "title apart": f'<ul>{LINKS}</ul><div><h1>Title</h1><div class="x1">{BODY}</div><div class="x2"><p>{generate_text(9, 90)}',
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h2>Title</h2>{BODY}<tr><td>Copyright</table>",
    "line breaks": f"<div><ul>{LINKS}</ul></div><div><h2>Title</h2>{'<br> <br>'.join(PARAGRAPHS)}</div>",
    "in a form": f"<form><ul>{LINKS}</ul><div><h1>Title</h1>{BODY}</div><button>Send</button></form>",
    "in parts": f"<ul>{LINKS}</ul><div><h1>Title</h1><div><p>{PARAGRAPHS[0]}</div><div hidden>{generate_text(22, 99)}</div>"
    f"<div>{''.join(f'<p>{paragraph}' for paragraph in PARAGRAPHS[1:])}</div></div>",
    "open for comments": f'<h1>Title</h1><article class="post comments-open">{BODY}</article>',
    "wrapper named after its sidebar": f'<div class="content-sidebar-wrap"><div><h2>Title</h2>{BODY}</div>'
    f'<div class="sidebar"><p>{generate_text(23, 60)}</div></div><div>Copyright</div>',
    "in a form, without h1": f"<form><ul>{LINKS}</ul><div><h2>Title</h2>{BODY}</div></form>",
    "closing paragraphs": "<main><div><h1>Title</h1><p>{}<p>{}</div><p>{}<p>{}</main>".format(
        *PARAGRAPHS
    ),
    "blocks between": "<main><div><h1>Title</h1><p>{}</div><ul><li>{}</ul><blockquote>{}</blockquote><div><p>{}".format(
        *PARAGRAPHS
    ),
    "lead paragraph": "<main><h2>Title</h2><p>{}<div><p>{}<p>{}<p>{}</div></main>".format(
        *PARAGRAPHS
    ),
    "long unnamed comment": f"<div><h1>Title</h1>{BODY}</div><article><p>{generate_text(24, 3000)}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    page = f"<html><head><title>Site</title><script>let p = '<p>no</p>'</script></head><body>{LAYOUTS[layout]}"
    assert main_text(page).split("\n\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize("later_paragraphs", [1, 3])
@pytest.mark.parametrize(
    "sections",
    [
        "<main><section>{}</section><section>{}</section></main>",
        '<main><section class="lead">{}</section><section class="more">{}</section></main>',
        "<main><section><div>{}</div></section><section><div>{}</div></section></main>",
        '<div><div class="lead">{}</div><div class="more">{}</div></div>',
        f'<main><section>{{}}</section><section class="comments">{BODY}</section><section>{{}}</section></main>',
        "<div>We use cookies.</div><div>{}</div><div>{}</div>",
    ],
    ids=["plain", "own classes", "wrapped", "boxes", "margin between", "in the body"],
)
def test_keeps_uneven_sections_without_article_tag(sections, later_paragraphs):
    later_texts = [generate_text(30 + i, 45) for i in range(later_paragraphs)]
    page = sections.format(
        f"<h1>Title</h1>{BODY}",
        "<h2>More</h2>" + "".join(f"<p>{text}</p>" for text in later_texts),
    )
    assert main_text(f"<nav>{LINKS}</nav>{page}").split("\n\n") == [
        "Title",
        *PARAGRAPHS,
        "More",
        *later_texts,
    ]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b\n\t&#233;<b>t<i>é</b> <a href='/'>link</a><br>on<!-- no --><li>x<li>&lt;y&gt;"
    assert main_text(page) == "a&b été link on\n\nx\n\n<y>"


def test_composite_density_matches_formula_and_penalizes_links():
    expected = 100 / 4 * log(100 / 20 * 4 / 2, log(100 / 80 * 20 + 0.1 * 100 + e))
    assert composite_density(100, 20, 4, 2, 0.1) == pytest.approx(expected)
    assert (
        composite_density(100, 100, 4, 4, 0.1)
        == 0
        < expected
        < composite_density(100, 0, 4, 0, 0.1)
    )


def test_densest_subtree_and_threshold_match_brute_force():
    rng = random.Random(0)

    def generate_div(depth: int) -> str:
        if depth == 0 or rng.random() < 0.3:
            texts = (
                "x" * rng.randint(1, 300) + '<a href="/">link</a>' * rng.randint(0, 2)
                for _ in range(3)
            )
            return f"<div>{''.join(f'<p>{text}</p>' for text in texts)}</div>"
        return f"<div>{''.join(generate_div(depth - 1) for _ in range(rng.randint(1, 4)))}</div>"

    def compute_density(node: ElementTree.Element, page: ElementTree.Element) -> float:
        num_chars = len("".join(node.itertext()))
        num_links = len(node.findall(".//a"))
        num_tags = len(node.findall(".//*")) or 1
        link_chars = 4 * len(list(node.iter("a")))
        page_link_ratio = 4 * len(page.findall(".//a")) / len("".join(page.itertext()))
        base = log(
            num_chars / (num_chars - link_chars or 1) * link_chars
            + max(page_link_ratio, 0.05) * num_chars
            + e
        )
        return (
            num_chars
            / num_tags
            * log(num_chars / (link_chars or 1) * num_tags / (num_links or 1), base)
        )

    for _ in range(100):
        html = f"<body>{generate_div(3)}{generate_div(3)}</body>"
        page, elements = ElementTree.fromstring(html), parse_html(html)
        nodes = list(page.iter())
        containers = [node for node in nodes if node.tag in ("body", "div")]
        densest = max(
            containers,
            key=lambda node: sum(compute_density(child, page) for child in node)
            / (1 + (node[0].tag == "div")),
        )
        threshold = min(
            compute_density(node, page) for node in containers if densest in node.iter()
        )
        path, dense_elements = _find_densest_path(elements, set())
        assert elements.index(path[0]) == nodes.index(densest)
        assert [element in dense_elements for element in elements] == [
            compute_density(node, page) >= threshold for node in nodes
        ]


def test_selects_first_article_on_tie():
    page = "".join(
        f"<div><article>{f'<p>{word} one' * 4}</article></div>"
        for word in ("first", "other")
    )
    assert main_text(page).split("\n\n") == ["first one"] * 4


def test_handles_deeply_nested_and_very_long_pages():
    assert main_text("<div>" * 20_000 + BODY) == "\n\n".join(PARAGRAPHS)
    assert main_text(f"<div>{BODY * 3000}</div>") == "\n\n".join(PARAGRAPHS * 3000)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:h1|p)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page.page_id: extract_article(page.html)
        for page in read_table(spark, sample, "pages").collect()
    }
    assert (
        dict(page_texts(spark, sample).select("page_id", "text").collect()) == expected
    )


def test_handles_null_empty_and_duplicate_pages_with_conflicting_columns(spark):
    rows = "(1, null, null), (null, 'u', ''), (3, 'u', '<p>é😀'), (3, 'u', '<p>é😀'), (4, 'u', '<nav>menu</nav>')"
    pages = spark.sql(
        f"select *, 'extra' as text, 'extra' as n_chars from values {rows} as t(page_id, url, html)"
    )
    expected = [
        (1, None, "", 0),
        (None, "u", "", 0),
        (3, "u", "é😀", 2),
        (3, "u", "é😀", 2),
        (4, "u", "", 0),
    ]
    assert to_multiset(extract_main_text(pages)) == to_multiset(expected)
    assert extract_main_text(pages.limit(0)).isEmpty()
