"""Test article extraction from page markup, with a template fallback for uninformative markup."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterworks.llm.pages.extraction import extract_main_text
from meterworks.llm.pages.outline import outline
from meterworks.llm.pages.slots import main_text
from meterworks.llm.pages.templates import TemplateToken, compute_nesting_hashes
from meterworks.session import default_settings
from meterworks.sources.sizes import BROADCAST_ROWS_CONF_KEY
from meterworks.sources.tables import create_small_dataframe
from tests.llm.corpus import collect_column_by_id, prose

# All test pages are synthetic, and many are deliberately malformed.
LONG_TEXT = prose(0, 200)


def extract_single_page_text(html: str) -> str:
    return main_text(outline(html), {})


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text", "just text"),
        (
            "<P>a &lt;b&gt; &amp;amp;&nbsp;&#233;&#x1F600;\n c<p>1 < 2",
            "a <b> &amp; é😀 c\n1 < 2",
        ),
        ("<p>in<b>li</b>ne <a href='x>y'>link</a><br>next</p>", "inline link\nnext"),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>x --><p>kept",
            "kept",
        ),
        ("<p>cut<script>var a = '<p>never", "cut"),
        ("<p>cut<a href='never", "cut"),
        (
            "<p>a<span class='ad'>x<span>y</span>z</span> b<button>Like</button><svg/> c",
            "a b c",
        ),
        (f"<nav>{LONG_TEXT}</nav><article></article><div>{LONG_TEXT}</div>", ""),
        (
            f"<div id=topBanner>{LONG_TEXT}</div><p>short<div hidden>{LONG_TEXT}</div>",
            "short",
        ),
        (
            f"<article><p>a<div class=ad-slot>{LONG_TEXT}</div><ul><li>b<li>c</ul></article>",
            "a\nb\nc",
        ),
        (
            "<article><header><h1>Title</h1></header><p>a<footer>tags</footer>",
            "Title\na",
        ),
        (f"<article><p>a<article><p>{LONG_TEXT}</article></article>", "a"),
        (
            f"<main><p>a</p><section class=comments><article><p>{LONG_TEXT}</section></main>",
            "a",
        ),
        ("<div class='page has-sidebar'><p>a</div><div class=sidebar><p>b</div>", "a"),
        ("<div class=sidebar-layout><main><p>a</main><aside>b</aside></div>", "a"),
        (
            "<article class=comments-open><h1>Title</h1><h2 class=sub-header>a</h2>",
            "Title\na",
        ),
        (
            f"<div class=sidebar-wrap><h1>Title</h1><p>{LONG_TEXT}</div>",
            f"Title\n{LONG_TEXT}",
        ),
        ("<nav><a>Home</a><main><p>a", "a"),
        (
            "<div class=x><div>first line</div><div>second</div></div>",
            "first line\nsecond",
        ),
        (
            f"<div><h1>Title</h1><div class=x><p>{LONG_TEXT}</div><div class=y>b</div>",
            f"Title\n{LONG_TEXT}",
        ),
        (
            "<form><div><h1>Title</h1><p>a</div></form><form><p>Sign up today</form>",
            "Title\na",
        ),
        (
            "<article><p><a>a link</a><ul><li><a>Next</a><li><a>Previous</a></ul><p>b",
            "a link\nb",
        ),
        (
            "<table><tr><td><a>A</a> <a>B</a><td>first<br>second<td>aside</table>",
            "first\nsecond",
        ),
        (
            f"<div><h1>Title</h1><div class=x><p>{LONG_TEXT}</div></div><div><p>b</div>",
            f"Title\n{LONG_TEXT}",
        ),
        (
            "<div class=x><section><h2>a</h2><p>b</section><section><p>c</section></div>",
            "a\nb\nc",
        ),
        (
            "<article><p>a<h2 id=side-effects>b</h2><p>c<h2 class=share>d</h2>",
            "a\nb\nc",
        ),
        (
            f"<p>x<h1>a</h1><div class=y><p>b</div><div class=z><p>{LONG_TEXT}</div>",
            f"a\nb\n{LONG_TEXT}",
        ),
    ],
    ids=lambda value: value[:40],
)
def test_extracts_main_text_without_template(page, text):
    assert extract_single_page_text(page) == text


@pytest.mark.parametrize(
    "unit", ["<ul>", "<div>a", "<", "<a b='", "</x>", "<!--", "<script ", "9"]
)
def test_pathological_markup_is_parsed_in_linear_time(unit):
    assert extract_single_page_text("<article><p>kept &#" + unit * 50_000).startswith(
        "kept"
    )


TAGS = "p div article main h1 li td nav form span a br".split()
MARKUP_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<i class=ad>",
    "word",
    " ",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=40).map("".join))
def test_malformed_html_yields_trimmed_blocks_without_markup(page):
    text = extract_single_page_text(page)
    assert "<" not in text
    assert all(block == " ".join(block.split()) != "" for block in text.splitlines())


@pytest.mark.parametrize(
    ("page", "broken"),
    [("aXYXYb", ""), ("aXYYXb", "X"), ("aXYbXY", "X"), ("aXbY", "X"), ("aXY.XYb", "")],
    ids=["nested", "out of order", "in two gaps", "crossing", "around a slot"],
)
def test_equivalence_class_must_be_ordered_and_nested(page, broken):
    groups = {"a": "a", "b": "a", "X": "X", "Y": "X"}
    template = {
        ord(key): TemplateToken(ord(key), ord(group), 1, 0)
        for key, group in groups.items()
    }
    hashes = compute_nesting_hashes(list(map(ord, page)), template)
    assert (
        "".join(
            chr(group) for group, nesting_hash in hashes.items() if nesting_hash is None
        )
        == broken
    )


def make_sectioned_page(page_id: int, trailing_html: str = "") -> tuple[str, str]:
    """Return the HTML and main text of an article with a lead, five same-class sections and two comments."""
    title = f"Title {page_id}"
    lead = prose(10 * page_id, 50)
    sections = [
        (f"Part {page_id}.{n}", prose(10 * page_id + n, 100)) for n in range(1, 6)
    ]
    sections_html = "".join(
        f"<div class=section><h2>{heading}</h2><p>{text}</div>"
        for heading, text in sections
    )
    comments_html = (
        f"<div class=comment><p>Reader {page_id}<p>{prose(page_id + 500, 9)}</div>" * 2
    )
    html = f"<article><h1>{title}</h1><p>{lead}</p>{sections_html}{comments_html}{trailing_html}</article>"
    return html, "\n".join(
        [title, lead, *(block for section in sections for block in section)]
    )


def test_extracts_repeated_sections_after_lead():
    html, text = make_sectioned_page(1)
    assert extract_single_page_text(html) == text


def test_template_keeps_article_sections_and_drops_labelled_boilerplate(spark):
    pages = [
        make_sectioned_page(n, f"<div class=z><h3>Read next</h3>story {n}</div>")
        for n in range(9)
    ]
    rows = [(n, f"http://host/{n}", html) for n, (html, _) in enumerate(pages)]
    pages_df = create_small_dataframe(
        spark, "page_id long, url string, html string", rows
    )
    assert list(collect_column_by_id(extract_main_text(pages_df), "text")) == [
        text for _, text in pages
    ]


def make_obfuscated_page(page_id: int, paragraphs: list[str]) -> str:
    """Build a page with obfuscated class names and a long boilerplate legal notice."""
    comments = (
        f"<div class=f><p>{n}<p>{prose(page_id + n, 9)}</div>"
        for n in range(page_id % 4)
    )
    return (
        f"<div class=a><p>{prose(-1, 400)}<p>{prose(page_id + 500, 12)}</div>"
        f"<div class=b><h1>Title {len(paragraphs[0])}</h1><div class=c>Tell your friends</div>"
        f"<div class=d><p>{'<p>'.join(paragraphs)}</div>"
        f"<div class=e>{''.join(comments)}</div><div><h3>Read next</h3>story {page_id}</div></div>"
    )


@pytest.mark.parametrize(
    "settings", [{}, {BROADCAST_ROWS_CONF_KEY: "0"}], ids=["broadcast", "salted"]
)
def test_obfuscated_pages_require_template_to_remove_boilerplate(spark, settings):
    sign_off = "Every article of this author ends so."
    articles_by_host = {
        "varied": [
            ["Tiny."],
            *([prose(seed, 10 * seed), sign_off] for seed in range(2, 12)),
        ],
        "mirror": [[prose(50, 600), sign_off]] * 4,
    }
    pages = [
        (host, paragraphs)
        for host, articles in articles_by_host.items()
        for paragraphs in articles
    ]
    rows = [
        (n, f"http://{host}/{n}", make_obfuscated_page(n, text))
        for n, (host, text) in enumerate(pages)
    ]
    with default_settings(spark, settings):
        pages_df = create_small_dataframe(
            spark, "page_id long, url string, html string", rows
        ).repartition(3)
        extracted = collect_column_by_id(extract_main_text(pages_df), "text")
    for (host, paragraphs), text in zip(pages, extracted, strict=True):
        expected_blocks = [f"Title {len(paragraphs[0])}", *paragraphs]
        assert set(text.splitlines()) >= set(expected_blocks)
        # Boilerplate is indistinguishable from content when all pages hold the same article.
        assert text.splitlines() == expected_blocks or host == "mirror"
    assert "Tiny." not in extract_single_page_text(rows[0][2])
