"""HTML extraction tests. The sites and pages are synthetic, and some are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulbook.llm import queries
from haulbook.llm.dom import parse
from haulbook.llm.html_extraction import MAX_BROADCAST_HOST_BYTES, extract_main_text
from haulbook.llm.wrappers import Slot, extract, induce_wrapper, match_trees
from tests.llm.corpus import sort_rows, generate_text
from tests.support.plain_tables import table
from tests.support.sessions import configured

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = [
    *'<p> </p> <div> </div> <li> <h1> </html> <nav> <svg/> <!-- < > " & x'.split(),
    "<a href>",
    " ",
]


def make_non_semantic_page(seed):
    """Return the HTML and main text of a page built from plain containers, with more boilerplate than article text."""
    title, *paragraphs = (generate_text(10 * seed + i, 12) for i in range(3 + seed % 3))
    banner = "<section>Closed on Sunday</section>" * (seed % 2)
    article = f"<h1>{title}</h1><div><p>{'<p>'.join(paragraphs)}<p>Like it!</div><div>Printed on recycled bits</div>"
    links = f"<div><a href=/a>{generate_text(seed + 0.5, 4)}</a></div>"
    page = f"{banner}<div>{generate_text(-1, 150)}</div><div>{article}{links}</div><div>{generate_text(seed + 0.7, 5)}</div>"
    return page, "\n".join([title, *paragraphs])


def test_wrapper_treats_constant_nodes_as_template_and_varying_slot_as_content():
    wrapper = Slot.from_json(
        induce_wrapper(
            parse(make_non_semantic_page(seed)[0]) for seed in range(6)
        ).to_json()
    )
    unseen_page, text = make_non_semantic_page(7)
    assert (
        extract(parse(unseen_page), wrapper)
        == text
        != extract(parse(unseen_page), None)
    )
    assert extract(parse("<main><p>Another layout</main>"), wrapper) == "Another layout"


def test_tree_matching_preserves_sibling_order_and_maximizes_weight():
    wrapper = induce_wrapper(
        [parse("<ul>a</ul><section><div>b</div><div>c</div></section><ol>d</ol>")]
    )
    weight, pairs = match_trees(
        wrapper,
        parse("<section><div>e</div><div>f</div></section><ul>g</ul><ol>h</ol>"),
    )
    assert weight == 5 and sorted(node.tag for _, node in pairs) == [
        "div",
        "div",
        "html",
        "ol",
        "section",
    ]


def test_duplicate_articles_are_not_treated_as_template():
    pages = [
        parse(f"<div>visitor {i}</div><article><p>The only story.</article>")
        for i in range(6)
    ]
    assert extract(pages[0], induce_wrapper(pages)) == "The only story."


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp; b&nbsp;\n <b>bo</b>ld &#x1F69A; 1 < 2<p title='>'>next</",
            "a & b bold 🚚 1 < 2\nnext",
        ),
        (
            '<title>t</title><script>x = "</p>"</script><!-- <p>no --><p>yes<style>p {',
            "yes",
        ),
        (
            "<header>site</header><article><header><h1>Title</h1></header>"
            "<div class='ad-slot'>buy</div><ul><li>one<li>two"
            "</ul><p hidden>no<form>mail</form><section id=comments><article>first!</article></section></article>",
            "Title\none\ntwo",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>All in a form.</div></form>",
            "Title\nAll in a form.",
        ),
        ("<table><tr><td>a<td>b<tr><td>c<td>d</table>", "a\nb\nc\nd"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<div class=row>wide</div>" * 5000, "\n".join(["wide"] * 5000)),
    ],
    ids=[
        "references",
        "scripts",
        "furniture",
        "wrapping form",
        "table",
        "deep",
        "wide",
    ],
)
def test_extracts_page_without_wrapper(markup, text):
    assert extract(parse(markup), None) == text


@pytest.mark.parametrize("paragraphs", [12, 15, 250])
@pytest.mark.parametrize("link_words", [3, 20_000])
def test_drops_trailing_links_and_keeps_repeated_sibling_elements(
    paragraphs, link_words
):
    texts = [generate_text(seed, 12) for seed in range(paragraphs)]
    divs = "".join(
        f"<div>{text}</div>"
        for text in [*texts, f"<a href=/a>{generate_text(-1, link_words)}</a>"]
    )
    assert extract(
        parse(f"<article><h1>Title</h1>{divs}</article>"), None
    ).splitlines() == ["Title", *texts]


@pytest.mark.parametrize(
    ("digits", "text"),
    [("9" * 5000, "\ufffd"), ("0" * 5000 + "233", "é"), ("0" * 5000, "\ufffd")],
    ids=["huge", "padded", "zero"],
)
def test_decodes_very_long_numeric_character_references(digits, text):
    assert extract(parse(f"<p>a&#{digits};b"), None) == f"a{text}b"


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = extract(parse("".join(fragments)), None)
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_handles_edge_case_pages_across_hosts(spark, broadcast_limit):
    hosts = ["https://www.Site.example/", "http://me@site.example:80/"]
    rows = [
        (page_id, f"{hosts[page_id % 2]}{page_id}", *make_non_semantic_page(page_id))
        for page_id in range(30)
    ]
    long_text = generate_text(1, 200_000)
    rows += [
        rows[0],
        (None, None, "<p>no host", "no host"),
        (31, hosts[0], None, ""),
        (32, "//b.example", "", ""),
    ]
    rows += [(33, "b.example/long", f"<nav>menu</nav><p>{long_text}", long_text)]
    pages = spark.createDataFrame([row[:3] for row in rows], PAGE_SCHEMA)
    pages = pages.withColumns(
        dict.fromkeys(["text", "host", "wrapper", "draw"], F.lit("mine"))
    )
    with configured(
        spark,
        {
            MAX_BROADCAST_HOST_BYTES.key: broadcast_limit,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        assert sort_rows(extract_main_text(pages).collect()) == sort_rows(
            (*row[:2], row[3]) for row in rows
        )


def assert_extracted_texts(spark, pages_by_host):
    """Assert that extraction returns the expected texts, given a list of (HTML, main text) pairs per host."""
    rows = [
        (page_id, f"//{host}.example/{page_id}", *page)
        for host, pages in pages_by_host.items()
        for page_id, page in enumerate(pages)
    ]
    actual = extract_main_text(
        spark.createDataFrame([row[:3] for row in rows], PAGE_SCHEMA)
    ).collect()
    assert sort_rows(actual) == sort_rows((*row[:2], row[3]) for row in rows)


def make_templated_page(template, seed):
    title = generate_text(seed + 0.1, 6)
    body = generate_text(seed + 0.2, 30)
    return template.format(f"<h1>{title}</h1><p>{body}"), f"{title}\n{body}"


def test_detects_template_despite_duplicate_and_null_pages(spark):
    distinct_pages = [make_non_semantic_page(seed) for seed in range(1, 8)]
    assert_extracted_texts(
        spark,
        {
            "copies": [make_non_semantic_page(0)] * 500 + distinct_pages,
            "nulls": [(None, "")] * 500 + distinct_pages,
        },
    )


def test_induces_wrapper_for_each_host_layout(spark):
    first, second, third, fourth = (generate_text(-seed, 100) for seed in range(1, 5))
    templates = [f"<div>{first}</div><div>{{}}</div>"] * 400
    templates += [f"<div>{second}</div><div>{third}</div><div>{{}}</div>"] * 6
    templates += [f"<table><tr><td>{{}}<td>{fourth}</table>"] * 2
    assert_extracted_texts(
        spark,
        {
            "mixed": [
                make_templated_page(template, seed)
                for seed, template in enumerate(templates)
            ]
        },
    )


def test_detects_template_despite_truncated_page_and_per_page_element_ids(spark):
    pages_with_truncation = [
        make_templated_page("<div>{}" + "<p>Like it!</div>" * bool(seed), seed)
        for seed in range(100)
    ]
    templates = (
        f"<div>{generate_text(-1, 100)}</div><div id={'x' * id_length}><div>{{}}</div></div>"
        for id_length in range(1, 100)
    )
    assert_extracted_texts(
        spark,
        {
            "cut": pages_with_truncation,
            "ids": [
                make_templated_page(template, seed)
                for seed, template in enumerate(templates)
            ],
        },
    )


def test_query_extracts_sample_articles(spark, sample_dir):
    expected = []
    for page in table(sample_dir, "pages"):
        article = (
            page["html"]
            .partition("<article>")[2]
            .partition("</article>")[0]
            .replace("<b>", "")
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected.append(
            (
                page["page_id"],
                page["url"],
                text := "\n".join(filter(None, blocks)),
                len(text),
            )
        )
    assert sort_rows(queries.page_texts(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_empty_result(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []
