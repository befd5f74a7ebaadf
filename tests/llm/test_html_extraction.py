"""Test wrapper inference and article extraction on synthetic sites with known article text."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    generate_text,
    read_input_rows,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tillhouse.llm import queries, wrappers
from tillhouse.llm.article_slots import find_article_blocks
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.html_tokens import tokenize

PAGES_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": """<header><h1><a href="/">Site</a></h1></header><nav>{menu}</nav>
        <main><article><header><h1>{title}</h1>
        </header>{body}<aside>{noise}</aside><div class="adSlot">{noise}</div></article><section id="comments">
        <article><p>{chatter}</p></article></section></main><form><p>{noise}</p></form><footer>{noise}</footer>""",
    "named": """<div class="cookie-bar">{noise}</div><div class="page has-sidebar">
        <div class="post-{number}"><h1>{title}
        </h1><div class="entry">{body}</div></div><div id="sidebar"><p>{noise}</p></div></div>""",
    "anonymous": """<div class="a"><ul>{menu}</ul></div>
        <div class="b"><h2>{title}</h2>{body}<div class="c">Enjoyed this?
        Tell a friend.</div></div><div class="d"><div class="e"><h5>Ann</h5><p>{noise}</p></div><div class="e">
        <h5>Bo</h5><p>{noise}</p></div></div><div class="f">{legal}</div>""",
    "tabular": """<form><table><tr><td width=9><ul>{menu}</ul><td class=x><h1>{title}</h1>{body}<td class=y>{noise}
        </table></form>""",
    "bare": """<div><ul>{menu}</ul></div><div>{noise}</div><div><h1>{title}</h1>{body}</div><div>{legal}</div>""",
    "numbered": """<div class="c1"><p>{noise}</p></div><div class="c2"><h1>{title}</h1><div class="c3">{body}</div>
        <div class="c4"><h3>What readers say</h3><div><b>Ann</b><p>{noise}</p></div></div></div>
        <div class="c5"><p>{legal}</p><p>Imprint</p></div>""",
}


def pattern_of(page: str) -> wrappers.Pattern:
    return wrappers.build_page_pattern(tokenize(page))[0]


def extract_article(page: str) -> str:
    pattern, blocks = wrappers.build_page_pattern(tokenize(page))
    return "\n".join(blocks[i] for i in find_article_blocks(pattern))


def make_site_page(layout: str, number: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text. Page 0 of each site has a very short article."""
    rng = random.Random(number)
    title = generate_text(number, 4)
    lines = [
        generate_text(100 * number + i, 40 if number else 2)
        for i in range(1 + number % 7)
    ]
    tags = ["p", *rng.choices(["p", "p", "p", "h3", "blockquote"], k=len(lines) - 1)]
    page = LAYOUTS[layout].format(
        number=number,
        title=title,
        body="".join(f"<{tag}>{line}</{tag}>" for tag, line in zip(tags, lines)),
        menu="".join(
            f'<li><a href="/{word}">{word}</a>'
            for word in generate_text(number + 1, 3 + number % 3).split()
        ),
        noise=generate_text(number + 2, 12),
        chatter=generate_text(number + 3, 400),
        legal=generate_text(0, 300),
    )
    return page, "\n".join([title, *lines])


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>same", "<h1>b</h1><p>same"], "<h1>[SLOT] <p>[CONSTANT]"),
        (
            ["<h1>a</h1><p>b", "<h1>a</h1><div>new</div><p>c"],
            "<h1>[CONSTANT] <div>[CONSTANT]? <p>[SLOT]",
        ),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "<ul>[<li>[SLOT]+]"),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f<dt>g<dd>h", ""],
            "(<dt>[SLOT] <dd>[SLOT])*",
        ),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repeats(pages, expression):
    wrapper = reduce(wrappers.aligned, map(pattern_of, pages))
    assert str(wrappers.decode(wrappers.encode(wrapper))) == f"<page>[{expression}]"


FRAGMENTS = "<p> </p> <div> </div> <h1> </h1> <li> <br> <nav> <!-- --> <a href=' ' > < x y".split()
TAG_SOUP_STRATEGY = st.lists(st.sampled_from(FRAGMENTS))


@settings(deadline=None, max_examples=300)
@given(st.lists(TAG_SOUP_STRATEGY.map("".join), min_size=2, max_size=4))
def test_alignment_matches_every_block_exactly_once(pages):
    wrapper = wrappers.decode(
        wrappers.encode(reduce(wrappers.aligned, map(pattern_of, pages[1:])))
    )
    pattern, blocks = wrappers.build_page_pattern(tokenize(pages[0]))
    aligned_pattern = wrappers.aligned(wrapper, pattern)
    assert sorted(wrappers.get_matched_blocks(aligned_pattern)) == list(
        range(len(blocks))
    )
    assert set(find_article_blocks(aligned_pattern)) <= set(range(len(blocks)))


@pytest.mark.parametrize(
    ("page", "article"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&eacute; <a href=x>d</a><p>1 < 2",
            "a bc &lt; éé d\n1 < 2",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c --><P title='>'>a<br>b",
            "a\nb",
        ),
        ("<p>a</p><p hidden>b</p><script>never closed <p>c", "a"),
        (
            f"<h1>Title</h1><p>Lead</p><p class=ad>Buy</p><div><p>{'a' * 50}<p>b</div>",
            f"Title\nLead\n{'a' * 50}\nb",
        ),
        (
            f"<div><div>{'a' * 50}</div><div>b</div><h2>c</h2><div>d</div></div>",
            f"{'a' * 50}\nb\nc\nd",
        ),
        ("plain text", "plain text"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=["references", "scripts", "hidden", "lead", "boxes", "plain", "deep"],
)
def test_markup_is_removed(page, article):
    assert extract_article(page) == article


@pytest.mark.parametrize("large", [False, True])
def test_extracts_articles_across_site_layouts(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    pages = {
        f"https://{layout}.example/{number}": make_site_page(layout, number)
        for layout in LAYOUTS
        for number in range(15)
    }
    extracted_df = extract_main_text(
        table(spark, PAGES_SCHEMA, [(0, url, page) for url, (page, _) in pages.items()])
    )
    assert_rows_equal(
        extracted_df.select("url", "text"),
        [(url, article) for url, (_, article) in pages.items()],
    )


def test_host_retains_templates_when_layouts_exceed_wrapper_size_limit(spark):
    def make_large_page(tag: str, number: int) -> tuple[str, str]:
        class_names = (
            "".join(chr(ord("q") + int(digit)) for digit in str(i)) for i in range(600)
        )
        links = "".join(
            f'<{tag} class="{name}"><a href="/">x</a></{tag}>' for name in class_names
        )
        title = generate_text(number, 4)
        body = generate_text(100 + number, 40)
        boilerplate = generate_text(len(tag), 300)
        markup = f"<nav>{links}</nav><div><h1>{title}</h1><p>{body}</p></div><div class=z{tag}><p>{boilerplate}</p></div>"
        return markup, f"{title}\n{body}"

    pages = {
        f"https://large.example/{n}": make_large_page(tag, n)
        for n, tag in enumerate(["div", "section"] * 4)
    }
    pages |= {
        f"https://small.example/{number}": make_site_page("bare", number)
        for number in range(15)
    }
    extracted_df = extract_main_text(
        table(
            spark,
            PAGES_SCHEMA,
            [(0, url, markup) for url, (markup, _) in pages.items()],
        )
    )
    assert_rows_equal(
        extracted_df.select("url", "text"),
        [(url, article) for url, (_, article) in pages.items()],
    )


def test_edge_case_rows(spark):
    page, article = make_site_page("semantic", 3)
    lines = [generate_text(i, 20) for i in range(5000)]
    rows = [
        (1, "https://a.example/", None, ""),
        (2, "https://a.example/", "", ""),
        (None, None, page, article),
        (3, "no host", "<p>".join(["<article>", *lines]), "\n".join(lines)),
        *[(4, "https://copies.example/", page, article)] * 6,
    ]
    pages_df = with_conflicting_columns(
        table(spark, f"{PAGES_SCHEMA}, host string", rows)
    )
    assert_rows_equal(
        extract_main_text(pages_df),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )


def test_empty_input(spark):
    assert_rows_equal(extract_main_text(table(spark, PAGES_SCHEMA, [])), [])


def test_query_matches_reference_extraction(spark, data_dir):
    def extract_reference_article(page: str) -> str:
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_input_rows(data_dir, "pages", "page_id", "url", "html")
    expected = [
        (
            page_id,
            url,
            extract_reference_article(page),
            len(extract_reference_article(page)),
        )
        for page_id, url, page in pages
    ]
    assert_rows_equal(queries.page_articles(spark, data_dir), expected)
