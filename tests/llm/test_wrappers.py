"""Tests that main text extraction recovers the exact article from synthetic page templates."""

from __future__ import annotations

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hearthroll.llm.dom import parse
from hearthroll.llm.tree_matching import match_trees, assign_slots
from hearthroll.llm.wrappers import extract_main_text, induce_wrappers
from tests.compare import sorted_tuples
from tests.llm.corpus import random_words

SCHEMA = "page_id long, url string, html string"
NOTICE = " ".join(random_words(0, 400))
# The first layout uses semantic markup. In the others, the content can only be identified by comparing pages.
LAYOUTS = {
    "named": (
        "<head><title>{title}</title><style>p{{}}</style></head><header><h1>Site</h1></header><nav>{menu}</nav>"
        "<div class='cookie-bar'>{ad}</div><main><article><header><h1>{title}</h1><p>By {ad}</header>{body}"
        "<div class=ad-slot>{ad}</div><script>x='</p>'</script></article><section id=comments>{comments}</section>"
        "</main><aside>{ad}</aside><form>{ad}</form><footer>{ad}</footer>"
    ),
    "obscure": (
        "<div class=k1>{menu}</div>{extra}<div class=k2><p>{notice}</div><div class=k3><h1>{title}</h1>"
        "<div class=k4>{body}<p>Tell your friends about us.</p></div></div><div class=k5><p>{ad}</div>"
        "<div class=k6>{comments}</div>"
    ),
    "bare": "<div>{menu}</div>{extra}<div><p>{notice}</div><div><h1>{title}</h1>{body}</div><div><p>{ad}</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{notice}<br>{ad}<tr><td>Contact</table>",
}


def make_page(layout: str, page_num: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text."""
    title = f"Title {page_num} <&> é"
    paragraphs = [
        " ".join(random_words(100 * page_num + i, 25 + i))
        for i in range(1, 2 + page_num % 4)
    ]
    comments = (
        " ".join(random_words(-100 * page_num - i, 20))
        for i in range(50, 50 + page_num % 7)
    )
    page_html = LAYOUTS[layout].format(
        title=html.escape(title),
        body="".join(
            f"<p> <b>{text.replace(' ', '</b> \n ', 1)}</p>" for text in paragraphs
        ),
        menu="<ul>"
        + "".join(
            f"<li><a href=/>{word}</a>"
            for word in random_words(page_num, 3 + page_num % 3)
        )
        + "</ul>",
        extra="<div><h4>Today only</h4></div>" * (page_num % 3 == 0),
        comments="".join(f"<div class=k7><p>{text}</p></div>" for text in comments),
        ad=f"Offer {page_num}",
        notice=NOTICE,
    )
    return page_html, "\n".join([title, *paragraphs])


def make_site(spark, layouts, page_nums):
    pages = [
        (f"https://{layout}.example/{page_num}", *make_page(layout, page_num))
        for layout in layouts
        for page_num in page_nums
    ]
    pages_df = spark.createDataFrame(
        [
            (page_id, url, page_html)
            for page_id, (url, page_html, _) in enumerate(pages)
        ],
        SCHEMA,
    )
    return pages_df, [
        (page_id, url, text, len(text)) for page_id, (url, _, text) in enumerate(pages)
    ]


def test_extracts_articles_from_all_layouts(spark):
    pages_df, expected = make_site(spark, LAYOUTS, range(1, 13))
    assert sorted_tuples(extract_main_text(pages_df)) == expected


def test_handles_host_with_multiple_layouts(spark):
    pages_df, expected = make_site(spark, LAYOUTS, range(1, 13))
    result_df = extract_main_text(
        pages_df.withColumn("url", lit("https://user@ONE.example:8080/?x"))
    )
    assert sorted_tuples(result_df.select("page_id", "text")) == [
        (page_id, text) for page_id, _, text, _ in expected
    ]


def test_induces_wrappers_for_rare_layouts_within_host(spark):
    pages = [make_page("obscure", page_num) for page_num in range(1, 181)]
    rows = [
        (page_id, "http://a.example", page_html.replace("k3", f"v{page_id // 3}"))
        for page_id, (page_html, _) in enumerate(pages)
    ]
    result_df = extract_main_text(spark.createDataFrame(rows, SCHEMA))
    assert sorted_tuples(result_df.select("page_id", "text")) == [
        (page_id, text) for page_id, (_, text) in enumerate(pages)
    ]


def test_extracts_extra_sections_beyond_host_template(spark):
    sections = [
        f"<section><p>{' '.join(random_words(seed, 50))}</section>" for seed in range(6)
    ]
    sections.append("<section><p>one</section><section><h2>two</h2><p>three</section>")
    rows = [
        (
            page_id,
            "http://a.example",
            f"<div class=k1>{section}</div><div>Offer {page_id}",
        )
        for page_id, section in enumerate(sections)
    ]
    assert (
        extract_main_text(spark.createDataFrame(rows, SCHEMA))
        .filter("page_id = 6")
        .first()
        .text
        == "one\ntwo\nthree"
    )


def test_extracts_full_article_split_across_sibling_containers(spark):
    templates = [
        "<div class=k1><h1>{title}</h1><div class=lead><p>{lead}</div><div class=body><p>{body}</div></div>",
        "<div><p>{notice}</div><div><h1>{title}</h1><p>{lead}</div><div><p>{advert}</div><div><p>{body}</div>",
    ]
    rows, expected = [], []
    for page_id in range(1, 17):
        parts = dict(
            title=f"Title {page_id}",
            lead=" ".join(random_words(page_id, 12)),
            body=" ".join(random_words(100 + page_id, 90)),
        )
        page_html = templates[page_id % 2].format(
            notice=NOTICE, advert=" ".join(random_words(200 + page_id % 3, 15)), **parts
        )
        rows.append((page_id, f"http://{page_id % 2}.example", page_html))
        expected.append((page_id, "\n".join(parts.values())))
    assert (
        sorted_tuples(
            extract_main_text(spark.createDataFrame(rows, SCHEMA)).select(
                "page_id", "text"
            )
        )
        == expected
    )


def test_handles_skewed_host_without_broadcast(spark, as_if_large):
    pages_df, expected = make_site(spark, ["obscure"], range(1, 100))
    assert sorted_tuples(extract_main_text(pages_df)) == expected


def test_precomputed_wrappers_extract_new_page_that_fails_in_isolation(spark):
    new_page_df, expected = make_site(spark, ["obscure"], [40])
    assert (
        sorted_tuples(
            extract_main_text(
                new_page_df,
                induce_wrappers(make_site(spark, ["obscure"], range(1, 9))[0]),
            )
        )
        == expected
    )
    assert extract_main_text(new_page_df).first().text == NOTICE


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    pages_df, expected = make_site(spark, ["named"], [1] * 9 + [2])
    assert sorted_tuples(extract_main_text(pages_df)) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    page_html, text = make_page("named", 1)
    long_article_lines = [f"line {i}" for i in range(20_000)]
    rows = [
        (None, None, page_html, text),
        *[(1, "no host", "just &amp; text", "just & text")] * 2,
        (2, "http://a.example", None, ""),
        (3, "http://a.example", "", ""),
        (4, "http://b.example", "<div>" * 3_000 + "deep", "deep"),
        (
            5,
            "http://c.example",
            "<p>".join(["<article>", *long_article_lines]),
            "\n".join(long_article_lines),
        ),
        (6, None, "<div class=a><p>one</div><div class=b><p>two</div>", "one"),
    ]
    pages_df = spark.createDataFrame([row[:3] for row in rows], SCHEMA)
    pages_df = pages_df.withColumns(
        {name: lit(1) for name in ("host", "text", "content", "template")}
    )
    assert sorted_tuples(extract_main_text(pages_df).select("page_id", "text")) == [
        (row[0], row[3]) for row in rows
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a<b>b</b>\n c&#233;&lt;<br>d<p>e", ["ab cé<", "d", "e"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul>", ["a", "b", "c", "d"]),
        (
            "<p>a <span class=ad>x<span>y</span></span><button>z</button>b</p></div></b>",
            ["a b"],
        ),
        (
            "<div hidden><p>x</div><div style='display: none'>y</div><noscript><p>z</noscript>a<!-- c -->",
            ["a"],
        ),
        (
            "<form><div class=has-sidebar><h1>a</h1><p>b</div></form><![odd]>",
            ["a", "b"],
        ),
        (
            "<div class='post tag-social'>a</div><div id=leftSidebar>b</div><nav><main>c",
            ["a", "c"],
        ),
        ("<p>1 < 2 <a href='/cut", ["1 < 2"]),
        pytest.param("<p>a" + " <b" * 100_000, ["a"], id="tags without an end"),
        pytest.param(
            f"<p>&#{'9' * 5_000};&#{'0' * 5_000}65;",
            ["\ufffdA"],
            id="endless references",
        ),
    ],
)
def test_parses_text_blocks_from_malformed_html(source, blocks):
    assert [block.text for block in parse(source).blocks] == blocks


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <h1> <a> </a> <script> <! <![ &# & < > x".split()
        )
    )
)
@settings(deadline=None, database=None)
def test_assigns_slot_to_every_element_in_arbitrary_markup(fragments):
    parsed = parse("".join(fragments))
    assert max(element.number for element in parsed.elements) + 1 == len(
        assign_slots(parsed.shape, parsed.shape)
    )


def test_tree_matching_preserves_sibling_order_and_parents():
    def make_tree(label, *children):
        return label, children

    reference = make_tree(
        "r",
        make_tree("a", make_tree("x")),
        make_tree("a", make_tree("y"), make_tree("z")),
        make_tree("b"),
    )
    page_tree = make_tree(
        "r",
        make_tree("b"),
        make_tree("a", make_tree("y"), make_tree("x"), make_tree("z")),
    )
    assert match_trees(reference, page_tree) == (4, {1: (1, {0: (0, {}), 2: (1, {})})})
    assert (
        assign_slots(reference, page_tree)[2] == assign_slots(reference, reference)[3]
    )


@pytest.mark.parametrize(("at", "inserted"), [(0, 3), (0, 70), (100, 200), (299, 64)])
def test_long_sibling_list_stays_aligned_after_insertion(at, inserted):
    siblings = [(f"div.c{i}", ()) for i in range(300)]
    extended_siblings = siblings[:at] + [("div.new", ())] * inserted + siblings[at:]
    assert (
        match_trees(("body", siblings), ("body", extended_siblings))[0]
        == match_trees(("body", extended_siblings), ("body", siblings))[0]
        == 301
    )
