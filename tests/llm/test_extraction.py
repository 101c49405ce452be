"""Tests for main text extraction. All pages are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from distillframe.llm import queries
from distillframe.llm.extraction import (
    PRIOR_WEIGHTS,
    fit_block_classifier,
    main_text,
    with_main_text,
)
from distillframe.llm.mincut import min_cut_labels
from tests.llm.corpora import generate_text, with_extra_columns
from tests.support import read_table_rows, collect_sorted_tuples

FIRST, SECOND, OTHER = (generate_text(seed, 45) + "." for seed in range(3))
ARTICLE = f"A headline\n{FIRST}\nYes.\n{SECOND}"
BODY = f"<h1>A headline</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 4)}</a>' for n in range(5))

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{BODY}
        <section id="comments"><article><p>{OTHER} {OTHER} {OTHER}</article></section></article>
        <aside><p>{OTHER}</aside></main><form><p>Tell us what you think.<input></form><footer>{OTHER}</footer>""",
    "class names": f"""<div class="cookie-banner">{OTHER}</div><div class="page sidebar-left"><div class="postBody">
        {BODY.replace("<p>Yes", f'<div class="ad-slot">{OTHER}</div><p>Yes')}<ul>{LINKS}</ul></div>
        <div id="sidebar">{OTHER}</div></div>""",
    "no hints": f"""<div><ul>{LINKS}</ul></div><div>We use cookies to improve this site.</div>
        <div><div>A headline</div><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div></div>
        <div><div><b>kim</b></div><div>Nice piece, thanks.</div></div><div>&copy; 2020 Site</div>""",
    "generated class names": f"""<div class="c3ad41">{BODY}<div class="x9"><h3>Comments (2)</h3>
        <div><p>{OTHER}</p></div><div><p>{OTHER} {OTHER}</p></div></div></div>""",
    "table": f"""<form><table><tr><td><ul>{LINKS}</ul><td><b>A headline</b><br><br>{FIRST}<br> <br>Yes.<br><br>{SECOND}
        <tr><td>All rights reserved</table></form>""",
    "hidden parts": f"""<title>Title</title><style>p {{}}</style><article>{BODY}<script>let p = "<p>{OTHER}"</script>
        <p hidden>{OTHER}</p><div style="display: none"><p>{OTHER}</div><!-- {OTHER} --><![odd]></article>""",
}


@pytest.fixture(scope="module")
def fitted_weights(spark, sample_tables):
    return fit_block_classifier(
        queries.read(spark, sample_tables, "pages"), sample_pages=100
    )


def test_sample_pages_match_reference(spark, sample_tables):
    expected = []
    for page in read_table_rows(sample_tables, "pages"):
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(
        queries.extract_main_texts(spark, sample_tables)
    ) == sorted(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_classifier_handles_unseen_layouts(fitted_weights, layout):
    assert fitted_weights != PRIOR_WEIGHTS
    assert main_text(LAYOUTS[layout], fitted_weights, 1.5)["text"] == ARTICLE


def test_smoothing_keeps_ambiguous_block_between_content_blocks():
    page = (
        f"<div><div>{FIRST}</div><div>Bake the cookies.</div><div>{SECOND}</div></div>"
    )
    assert [
        main_text(page, PRIOR_WEIGHTS, smoothness)["n_kept_blocks"]
        for smoothness in (0, 1.5)
    ] == [2, 3]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3), max_size=12),
)
def test_min_cut_finds_minimum_cost_labelling(unary_scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(unary_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        )

    assert compute_cost(min_cut_labels(unary_scores, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )


def test_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}", ""),
        (FIRST, FIRST),
        (FIRST, FIRST),
        (
            "<article><p>a&amp;b &#x1F600;\n\t<i>c</i>d<br>e&nbsp;&lt;p&gt;",
            "a&b 😀 cd e <p>",
        ),
        (
            f"<article><p>&#{'0' * 5000}65;&#{'9' * 5000};" + "<!-- a>" * 50_000,
            "A\N{REPLACEMENT CHARACTER}",
        ),
        ("<article><p>" + "<a " * 50_000, " ".join(["<a"] * 50_000)),
        ("<div>" * 20_000 + BODY + "</span>" * 20_000, ARTICLE),
        ("<article>" + f"<p>{FIRST}" * 5000, "\n".join([FIRST] * 5000)),
    ]
    pages_df = with_extra_columns(
        spark.createDataFrame(cases, "html string, expected string"), "text"
    )
    actual = with_main_text(pages_df).collect()
    assert [row.text for row in actual] == [expected for _, expected in cases]


def test_empty_table(spark):
    assert with_main_text(spark.createDataFrame([], "html string")).collect() == []
