"""Tests for main text extraction on synthetic pages, with and without semantic markup, and on the sample pages."""

import html
import random
import re

import pytest

from panelkit.llm import html_text, queries
from panelkit.llm.dom import parse_page
from panelkit.llm.html_text import TreeMatcher, PageTemplate, extract_main_text
from tests.llm.support import (
    collect_sorted_by_id,
    generate_words,
    with_conflicting_columns,
)

SCHEMA = "page_id long, url string, html string"


def make_sentence(seed, n_words=12):
    return " ".join(generate_words(seed, n_words))


def extract_main_texts(*pages):
    trees = [parse_page(page) for page in pages]
    return list(map(PageTemplate(trees).main_text, trees))


def opaque_page(number):
    """Return a page with no semantic markup and its expected article text."""
    title = make_sentence(number, 4)
    paragraphs = [
        make_sentence(1000 * number + line, 30) for line in range(1, 2 + number % 4)
    ]
    banner = "<div><div>Sale</div></div>" * (number % 3 == 0)
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    page = (
        f"{banner}<div><div>The Daily Example</div>"
        f"<div><a href=/a>Home</a> <a href=/{number}>No. {number}</a></div></div>"
        f"<div class=k1><h1>{title}</h1><div class=q>{body}<div class=z>Tell your friends</div>"
        f"<p>All rights reserved.</div></div><div class=x>{make_sentence(-number, 5)}</div><div>Imprint and terms</div>"
    )
    return page, "\n\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("plain  text, 1 < 2", "plain text, 1 < 2"),
        (
            "<p>a&amp;lt;b &#x1F600; &eacute;\n\t c<P>un<b>bro</b>ken<br>line",
            "a&lt;b 😀 é c\n\nunbroken line",
        ),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>no --><p title='a>b'>yes",
            "yes",
        ),
        (
            "<header>site</header><nav>m</nav><main><p>a<ul><li>b<li>c</ul>d</main><aside>s</aside>",
            "a\n\nb\n\nc\n\nd",
        ),
        (
            "<article><header><h1>t</h1><p>by me</header><p>a<form>f</form><footer>tags</footer></article>x",
            "t\n\na",
        ),
        (
            "<article><p>a <span class=ad>buy <span>it</span> now</span>b<div id=comments><p>first!</div>",
            "a b",
        ),
        (
            "<div class='cookie-bar'>ok?</div><div hidden>h</div><div class='post has-comments'><p>a</div>",
            "a",
        ),
        (
            "<form><div role=navigation>m</div><h1>title</h1><p>inside a form</form>",
            "title\n\ninside a form",
        ),
        (
            "<section><h1>t</h1><p>most<p>of it</section><section><p>b</section>",
            "t\n\nmost\n\nof it\n\nb",
        ),
        (
            "<h2 id=related-work class=section-header>t</h2><p>a<h2 class=ad>buy</h2>",
            "t\n\na",
        ),
        (
            "<article><p>a<table><tr><td><a href=/>b</a><td>c</table><ul><li><a href=/>d</ul>",
            "a\n\nb\n\nc\n\nd",
        ),
        ("<article><p>a<ul class=more><li><a href=/>b</ul></article>", "a"),
        (
            "<p>see <span class=comment>// this</span> and <a class=related href=/>that</a>",
            "see // this and that",
        ),
        ("<p>a<p> <span class=notice>cookies</span>", "a"),
        (
            "<p>a <b hidden>no <b>no</b> no</b><i style='DISPLAY:none'>no</i>b<video>too old</video>",
            "a b",
        ),
        (
            "<article><p>a<div class=sideBar>s</div><div class=cookieNotice>c</div><div ID=AD_1>d</div>",
            "a",
        ),
        ("<article class='post comments-open'><h2>t</h2><p>a</article>", "t\n\na"),
        (
            "<div class='page sidebar-left'><main><h2>t</h2><p>a</main><aside>s</aside></div>",
            "t\n\na",
        ),
        ("<article class='post topic-social-media'><h2>t</h2><p>a</article>", "t\n\na"),
        (
            "<article class='post topic-banner-ads'><h2>t</h2><p>a</article><div id=comments><p>first!</div>",
            "t\n\na",
        ),
        (
            "<div class=content-sidebar-wrap><div><h2>t</h2><p>a</div><div class=sidebar><p>side</div></div>",
            "t\n\na",
        ),
        (
            "<div class='widget Blog'><h3>t</h3><p>post</div><div class=widget><h3>About</h3><p>me</div>",
            "t\n\npost",
        ),
        (
            "<article><p>a<section id=related-work><p>b</section><section id=social-impact><p>c",
            "a\n\nb\n\nc",
        ),
        (
            "<article><p>a<section id=user-comments><h2>Comments</h2><p>a much longer remark</section>",
            "a",
        ),
        (
            "<article><p>a<section class=related-posts><h2>More</h2><p><a href=/>other</a> story here</section>",
            "a",
        ),
        (
            "<div><h2>t</h2><p>a</div><div class=related><article><h3>other</h3><p>a longer teaser</article>",
            "t\n\na",
        ),
        ("<article class=one><p>a</article><article class=two><p>b</article>", "a"),
        ("<div class=cookie-notice><p>only a notice</div>", ""),
        ("&#" + "0" * 5000 + "65;", "A"),
        ("<nav>only a menu</nav>", ""),
        ("<p>kept<script>never closed", "kept"),
        ("<p>kept<a href='never closed", "kept"),
        ("<div>" * 5000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:25],
)
def test_extracts_main_text_from_single_page(page, text):
    assert extract_main_texts(page) == [text]


@pytest.mark.parametrize("depth", [0, 118, 300, 5000])
@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<nav><ul><li>menu</ul></nav><p>a</p><div id=comments><p>first!</div><footer>f</footer>",
            "a",
        ),
        ("<div class=ad><div>buy</div>now</div><p>a <span class=ad>buy</span>b", "a b"),
        ("<div>a<div>b</div>c</div>d", "a\n\nb\n\nc\n\nd"),
        (
            "<div>x</div><article><header><h1>t</h1><p>by me</header><p>a</article><div>y</div>",
            "t\n\na",
        ),
    ],
    ids=["furniture", "end tags", "order", "article"],
)
def test_extraction_is_independent_of_nesting_depth(page, text, depth):
    assert extract_main_texts("<div>" * depth + page) == [text]


def test_detects_deeply_nested_template():
    pages, texts = zip(*map(opaque_page, range(1, 9)))
    assert extract_main_texts(*("<div>" * 2000 + page for page in pages)) == list(texts)


def test_tree_matching_finds_the_largest_ordered_matching():
    left = parse_page(
        "<div>a</div><div><section>b</section><section>c</section></div><table><td>d</table>"
    )
    right = parse_page(
        "<div><section>x</section><section>y</section></div><section>z</section><table><td>w</table>"
    )
    assert TreeMatcher().match(left, right) == (6, [(1, 0), (2, 2)])


def max_matching_size(left, right):
    if left.label != right.label:
        return 0
    prev_row = [0] * (len(right.boxes()) + 1)
    for left_child in left.boxes():
        row = [0]
        for j, right_child in enumerate(right.boxes()):
            row.append(
                max(
                    row[j],
                    prev_row[j + 1],
                    prev_row[j] + max_matching_size(left_child, right_child),
                )
            )
        prev_row = row
    return 1 + prev_row[-1]


def test_tree_matching_agrees_with_full_dp_on_long_sibling_lists():
    rng = random.Random(1)

    def make_random_html(max_children):
        tags = rng.choices(["div", "section", "center"], k=rng.randint(0, max_children))
        return "".join(
            f"<{tag}>x{make_random_html(min(max_children - 1, 3))}</{tag}>"
            for tag in tags
        )

    for _ in range(30):
        left, right = parse_page(make_random_html(90)), parse_page(make_random_html(90))
        size, pairs = TreeMatcher().match(left, right)
        assert size == max_matching_size(left, right)
        assert size == 1 + sum(
            max_matching_size(left.boxes()[i], right.boxes()[j]) for i, j in pairs
        )
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_container_aligns_with_template_after_any_number_of_siblings():
    pages, texts = [], []
    for number, length in enumerate([30, 30, 31, 31, 33, 34, 70, 200]):
        lines = [f"line {number}.{line}" for line in range(length)]
        siblings = "".join(f"<div class=row>{line}</div>" for line in lines)
        pages.append(
            f"<article>{siblings}<div class=q><p>{make_sentence(number)}<div class=z>Tell your friends</div></div>"
        )
        texts.append("\n\n".join([*lines, make_sentence(number)]))
    assert extract_main_texts(*pages) == texts


def test_removing_unmarked_boilerplate_requires_other_pages_from_same_host(spark):
    pages, texts = zip(*map(opaque_page, range(1, 401)))
    assert "Tell your friends" in extract_main_texts(pages[0])[0]
    rows = [
        (page_id, f"http://{'big' if page_id >= 5 else 'small'}.example/", page)
        for page_id, page in enumerate(pages)
    ]
    result = collect_sorted_by_id(
        extract_main_text(spark.createDataFrame(rows, SCHEMA))
    )
    assert [(row.text, row.n_chars) for row in result] == [
        (text, len(text)) for text in texts
    ]


def test_extraction_is_independent_of_page_size_and_tree_cache_limit(
    spark, monkeypatch
):
    pages, texts = zip(*map(opaque_page, range(1, 9)))
    rows = [
        (page_id, "http://h/", f"<script>{'x' * 4_500_000}</script>{page}")
        for page_id, page in enumerate(pages)
    ]
    assert (
        tuple(
            row.text
            for row in collect_sorted_by_id(
                extract_main_text(spark.createDataFrame(rows, SCHEMA))
            )
        )
        == texts
    )
    monkeypatch.setattr(html_text, "HELD_TREE_BYTES", 0)
    rows = [(page_id, "http://h/", page) for page_id, page in enumerate(pages)]
    assert (
        tuple(
            row.text
            for row in collect_sorted_by_id(
                extract_main_text(spark.createDataFrame(rows, SCHEMA))
            )
        )
        == texts
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=content><h2>About us</h2><p>{terms}</div><div class=sidebar><p>{first}<p>{second}</div>",
        "<div class=story><h1>The Site</h1>{terms}</div><div class=menu><div id=footer><h2>{first}</h2><p>{second}",
        "<table><tr><td>The Site<tr><td><p>{terms}<td><h2>{first}</h2><p>{second}<tr><td>Imprint</table>",
        "<div><div><p>{terms}</div><div><div>{first}</div><div>{second}</div><div>Print this page</div></div></div>",
    ],
    ids=["misleading names", "misleading headline", "table", "no names"],
)
def test_multi_page_extraction_matches_naive_template_induction(layout):
    pages = [
        layout.format(
            terms=make_sentence(0, 60),
            first=make_sentence(n),
            second=make_sentence(n + 50),
        )
        for n in range(1, 9)
    ]
    blocks = [list(filter(None, re.split("<[^>]*>", page))) for page in pages]
    content_blocks = [
        [block for block in page if not all(block in other for other in blocks)]
        for page in blocks
    ]
    assert make_sentence(0, 60) in extract_main_texts(pages[0])[0]
    assert extract_main_texts(*pages) == ["\n\n".join(page) for page in content_blocks]


def test_preserves_article_tables_and_sections_with_headings():
    pages, texts = [], []
    for n in range(10):
        cells = [
            "Item",
            "In stock",
            make_sentence(n + 20, 2),
            "no" if n == 3 else "yes",
        ]
        table = "<table><tr><th>{}<th>{}<tr><td>{}<td>{}</table>".format(*cells)
        section = (
            f"<section><h2>Method</h2><p>As ever.<p>{make_sentence(n + 60)}</section>"
        )
        pages.append(
            f"<article><p>{make_sentence(n)}{table}<h2>Summary</h2><p>{make_sentence(n + 40)}{section}<h2>Share</h2>"
        )
        texts.append(
            [
                make_sentence(n),
                *cells,
                "Summary",
                make_sentence(n + 40),
                "Method",
                "As ever.",
                make_sentence(n + 60),
            ]
        )
    assert extract_main_texts(*pages) == list(map("\n\n".join, texts))


def test_duplicate_and_near_duplicate_pages_are_not_treated_as_boilerplate():
    paragraphs = [make_sentence(line) for line in range(10)]
    versions = [
        [*paragraphs[:line], "changed", *paragraphs[line + 1 :]]
        for line in (1, 2, 3, 4, 5, 5, 5)
    ]
    pages = ["<div><p>" + "<p>".join(version) for version in versions]
    assert extract_main_texts(*pages) == ["\n\n".join(version) for version in versions]
    assert extract_main_texts(pages[0], pages[0]) == ["\n\n".join(versions[0])] * 2


def test_preserves_body_of_reposted_article():
    paragraphs = [make_sentence(line) for line in range(3)]
    body = f"<div class=body><p>{'<p>'.join(paragraphs)}</div>"
    text = "\n\n".join(paragraphs)
    retitled_pages = [f"<article><h1>{title}</h1>{body}</article>" for title in "AB"]
    assert extract_main_texts(*retitled_pages) == [f"A\n\n{text}", f"B\n\n{text}"]
    view_count_pages = [
        f"<div class=k><h1>A</h1>{body}</div><div class=x>seen {n_views} times</div>"
        for n_views in range(40)
    ]
    assert extract_main_texts(*view_count_pages) == [f"A\n\n{text}"] * 40


@pytest.mark.parametrize("line", [0, 2])
def test_preserves_styled_paragraphs_across_article_versions(line):
    versions = [
        [make_sentence(9 + revision if i == line else i) for i in range(4)]
        for revision in range(2)
    ]
    pages = [
        "<article><p class=text>" + "<p class=text>".join(version)
        for version in versions
    ]
    assert extract_main_texts(*pages) == ["\n\n".join(version) for version in versions]


def test_short_articles_sharing_long_boilerplate_are_not_near_duplicates():
    boilerplate = f"<div class=z><p>{make_sentence(0, 200)}</div>"
    pages = [
        f"<article><h1>News</h1><p>{make_sentence(number)}{boilerplate}</article>"
        for number in (1, 2)
    ]
    assert extract_main_texts(*pages) == [
        f"News\n\n{make_sentence(number)}" for number in (1, 2)
    ]


def test_extracts_articles_from_sample_pages(spark, corpus_folder):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = collect_sorted_by_id(
        queries.read_corpus_table(spark, corpus_folder, "pages")
    )
    expected = [
        (
            page.page_id,
            page.url,
            extract_article_text(page.html),
            len(extract_article_text(page.html)),
        )
        for page in pages
    ]
    assert (
        list(map(tuple, collect_sorted_by_id(queries.page_texts(spark, corpus_folder))))
        == expected
    )


def test_handles_nulls_duplicates_long_pages_conflicting_columns_and_empty_input(spark):
    long_page_lines = [f"line {number}" for number in range(30_000)]
    rows = [
        (None, None, None),
        (1, "no host", "<p>a"),
        (2, "http://h/", "<p>b"),
        (2, "http://h/", "<p>b"),
    ]
    rows.append(
        (3, "http://h/", "".join(f"<div>{line}</div>" for line in long_page_lines))
    )
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "host", "salt", "text"
    )
    assert sorted(row.text for row in extract_main_text(pages_df).collect()) == [
        "",
        "a",
        "b",
        "b",
        "\n\n".join(long_page_lines),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
