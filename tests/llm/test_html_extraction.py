import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from porchlight.llm import plans, staging
from porchlight.llm.html_extraction import (
    Wrapper,
    extract_articles,
    induce_wrappers,
    extract_main_text,
)
from porchlight.llm.page_tree import match_trees, parse_html, slots
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, with_clashing_columns

PAGES = "page_id long, url string, html string"


def extract_without_wrapper(html):
    root, blocks = parse_html(html)
    return extract_main_text(root, blocks, slots(root.skeleton(), None), Wrapper())


def make_unmarked_page(page_id):
    """Return a synthetic page with no semantic markup, and its expected article text."""
    article = [
        random_text(page_id, 6),
        *(random_text(100 * page_id + line, 30) for line in range(1, 2 + page_id % 4)),
    ]
    html = (
        f"{'<div class=k9>We are closed on holidays.</div>' * (page_id % 2)}"
        f"<div>The Daily Example</div><div><div><h1>{article[0]}</h1>{''.join(f'<p>{line}' for line in article[1:])}"
        f"<p>Tell a friend about this story.</div><div>{random_text(-page_id - 1, 5)}</div></div>"
        f"<div>{random_text(f'small print {page_id % 3}', 400)}</div>"
    )
    return html, "\n".join(article)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;\n\t b&#33; <b>bo</b>ld<p> &lt;i&gt; </p>", "a & b! bold\n<i>"),
        (
            "<title>t</title><script>s = '</p>'</script><STYLE>p{}</STYLE><!-- <p>c --><p title='>'>1 < 2",
            "1 < 2",
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><form>f</form><footer>f</footer>",
            "text",
        ),
        (
            "<article><header><h1>Head</h1></header><p>a<span hidden>x</span>b<div id=userComments><p>c",
            "Head\nab",
        ),
        (
            "<form><div class=with-sidebar><main><p>inside</p></main></div></form>",
            "inside",
        ),
        (
            "<ul><li><a href=/>home</a><li><a href=/b>news</a></ul><p>a<br>b<ol><li>c<li>d",
            "a\nb\nc\nd",
        ),
        (
            "<h1>H</h1><div><section><p>a long part</section><section><p>end</section></div>",
            "H\na long part\nend",
        ),
        ("<div class=ad>buy</div><article></article>", ""),
        ("<div>" * 5000 + "deep" + "&#" + "9" * 5000 + ";", "deep�"),
    ],
    ids=range(9),
)
def test_extracts_main_text_without_wrapper(html, text):
    assert extract_without_wrapper(html) == text


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from(
            "< > / p div li td a article <p> </p> <div> </div> <li> <td> <!-- = ' & x".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    assert all(
        line == line.strip()
        for line in extract_without_wrapper("".join(fragments)).split("\n")
    )


def test_tree_matching_preserves_order_and_prefers_larger_matches():
    leaf = ("div", [])
    container = ("div", [("h1", []), ("p", [])])
    page = ("body", [leaf, container, ("nav", [])])
    seed = ("body", [("nav", []), container])
    assert match_trees(page, seed) == (4, {1: (1, {0: (0, {}), 1: (1, {})})})
    assert slots(page, seed)[2:5] == slots(seed, seed)[2:5]
    assert len(set(slots(page, seed))) == 6


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_wrapper_extracts_articles_without_semantic_markup(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", broadcast_bytes)
    page_ids = [*range(12), *[3] * 200]
    pages = spark.createDataFrame(
        [(n, f"https://Site.example/{n}", make_unmarked_page(n)[0]) for n in page_ids],
        PAGES,
    )
    unseen_pages = spark.createDataFrame(
        [(40, "//site.example:80", make_unmarked_page(40)[0])], PAGES
    )
    actual = extract_articles(
        pages.union(unseen_pages).coalesce(2), induce_wrappers(pages.coalesce(2))
    ).collect()
    assert_same_rows(
        [(row.page_id, row.text) for row in actual],
        [(n, make_unmarked_page(n)[1]) for n in [*page_ids, 40]],
    )
    assert (
        extract_without_wrapper(make_unmarked_page(40)[0]) != make_unmarked_page(40)[1]
    )


def make_article(seed, num_paragraphs, num_words=30):
    """Return a synthetic article as a headline followed by its paragraphs."""
    return [
        random_text(f"{seed} head", 6),
        *(random_text(f"{seed} {line}", num_words) for line in range(num_paragraphs)),
    ]


def make_near_duplicate(lines, variant, index=None):
    """Return a copy of the article with one line edited, by default a paragraph."""
    index = 1 + variant % (len(lines) - 1) if index is None else index
    return [*lines[:index], f"{lines[index]} edit {variant}", *lines[index + 1 :]]


def test_near_duplicates_and_stubs_do_not_remove_article_text(spark):
    distinct_articles = [make_article(n, 4) for n in range(20)]
    articles_by_host = {
        "long": distinct_articles
        + [make_near_duplicate(make_article("long", 100, 250), n) for n in range(4)],
        "many": distinct_articles
        + [make_near_duplicate(make_article("many", 30), n) for n in range(400)],
        "one-place": distinct_articles
        + [make_near_duplicate(make_article("one", 3), n, 2) for n in range(400)],
        "one-paragraph": distinct_articles
        + [make_near_duplicate(make_article("single", 1), n) for n in range(400)],
        "retitled": distinct_articles
        + [
            make_near_duplicate(make_near_duplicate(make_article("title", 30), n), n, 0)
            for n in range(400)
        ],
        "only-copies": [
            make_near_duplicate(make_article("only", 30), n) for n in range(40)
        ],
        "pairs": [
            make_near_duplicate(make_article(n, 30), variant)
            for n in range(20)
            for variant in range(2)
        ],
    }
    rows = [
        (host, lines, lines)
        for host, articles in articles_by_host.items()
        for lines in articles
    ]
    rows += [
        ("stubs", [random_text(n, 6), "For subscribers."], [random_text(n, 6)])
        for n in range(60)
    ]
    rows += [
        (
            "stubs",
            ["Free to read", "Its own words."],
            ["Free to read", "Its own words."],
        )
    ]
    pages, expected = [], {}
    for tag in ("article", "div"):
        for host, (headline, *lines), expected_lines in rows:
            body = "".join(f"<p>{line}</p>" for line in lines)
            expected[len(pages)] = "\n".join(expected_lines)
            pages.append(
                (
                    len(pages),
                    f"//{host}.{tag}.example",
                    f"<{tag}><h1>{headline}</h1>{body}</{tag}>",
                )
            )
    actual = extract_articles(spark.createDataFrame(pages, PAGES).coalesce(2)).collect()
    assert len(actual) == len(pages)
    assert {row.url for row in actual if row.text != expected[row.page_id]} == set()


def test_plan_extracts_article_text(spark, data_dir, duck):
    expected = []
    for page_id, url, html in duck.sql(
        "SELECT page_id, url, html FROM pages"
    ).fetchall():
        blocks = re.split(
            "<[^>]*>", html.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(plans.page_articles(spark, data_dir).collect(), expected)


def test_edge_case_rows(spark):
    rows = [
        (page_id, url, text)
        for page_id, text in EDGE_CASE_ROWS
        for url in (None, "no host", "http://a.example/")
    ]
    actual = extract_articles(
        with_clashing_columns(spark.createDataFrame(rows, PAGES).coalesce(2))
    ).collect()
    assert_same_rows(
        actual,
        [(page_id, url, " ".join((text or "").split())) for page_id, url, text in rows],
    )


def test_empty_input(spark):
    assert (
        extract_articles(spark.createDataFrame([], PAGES).coalesce(1)).collect() == []
    )
