"""The pages in these tests are synthetic, and some are deliberately malformed."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from growthledger.llm.web.boosting import fit_forest, predict_log_odds
from growthledger.llm.web.dom import Tree
from growthledger.llm.web.extraction import (
    decode_tree,
    default_extractor,
    extract_main_text,
    fit_extractor,
    extract_texts_from_html,
    page_texts,
)
from growthledger.llm.web.layouts import generate_labelled_pages
from tests.llm.support import random_text, with_conflicting_columns
from tests.support.compare import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"
TITLE = random_text(1, 6)
FIRST = random_text(2, 60)
SECOND = random_text(3, 45)
CHATTER = random_text(4, 70)
LINKS = "".join(f'<li><a href="/{n}">{random_text(n, 2)}</a>' for n in range(5))
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>{TITLE}</h1></header><p>{FIRST}<aside>{CHATTER}</aside><p>{SECOND}</article>
        <section id="comments"><article><p>{CHATTER}</p></article></section></main>
        <footer><p>{CHATTER}</p></footer>""",
    "named": f"""<div id="cookieBar"><p>{CHATTER}</p></div><ul class="main-menu">{LINKS}</ul>
        <div class="layout has-sidebar"><div class="post"><h1>{TITLE}</h1><p>{FIRST}</p>
        <div class="ad-slot">Buy now</div><p>{SECOND}</p></div><div class="sidebar"><p>{CHATTER}
        </div></div><div class="comment"><p>{CHATTER} {CHATTER}</p></div>""",
    "bare": f"<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div>&copy; 2020 <a>Site</a></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td><a>Home</a> | <a>Help</a></table>",
    "in a form": f"""<form><input type="hidden"><nav><ul>{LINKS}</ul></nav><div id="content">{ARTICLE_HTML}
        </div><div class="newsletter">Join us <input><button>Go</button></div></form>""",
    "unknown names": f"""<div class="zq"><p>{random_text(5, 25)}</p></div><article>{ARTICLE_HTML}</article>
        <section class="reactions"><h3>3 reactions</h3><p>{CHATTER}</p><p>{CHATTER}</p></section>""",
    "no box": f"<nav><ul>{LINKS}</ul></nav>{ARTICLE_HTML}<footer>{CHATTER}</footer>",
    "nothing else": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def extractor(spark):
    return default_extractor(spark)


@pytest.mark.parametrize(
    "page, runs",
    [
        ("a<b>b</b>c<br>d <i> e\n</i>", ["abc d e"]),
        ("<p><b>one<p>two</b></p>three</div>", ["one", "two", "three"]),
        ("<script>x='</p><p>'</script><style>p{}</style><!-- <p>no -->yes", ["yes"]),
        ("&amp;lt; &#233; &#x41; &copy; AT&T 1 < 2", ["&lt; é A © AT&T 1 < 2"]),
        ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>", ["a", "b", "c", "d"]),
        ("<p hidden>no<p>yes<span style='display: none'><b>no</span> too", ["yes too"]),
        (
            "<p>a<button>no</button><select><option>no</select></p><p>cut <a hre",
            ["a", "cut"],
        ),
        ("&#" + "9" * 5_000 + ";<![odd]>", ["�"]),
    ],
)
def test_parses_html_into_text_runs(page, runs):
    tree = Tree()
    tree.add_page(page)
    assert [text for text in tree.texts if text] == runs


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((4, 4_000)).astype(np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    forest = fit_forest(features[:, :3_000], labels[:3_000], trees=20, feature_share=1)
    assert (
        np.mean((predict_log_odds(forest, features[:, 3_000:]) > 0) == labels[3_000:])
        > 0.94
    )


def test_decode_tree_finds_optimal_consistent_labelling():
    rng = np.random.default_rng(1)
    for _ in range(50):
        parents, scores = [-1, *(rng.integers(n) for n in range(1, 8))], rng.normal(
            size=8
        )
        labellings = product([False, True], repeat=8)
        consistent = [
            x for x in labellings if all(x[n] <= x[parents[n]] for n in range(1, 8))
        ]
        assert tuple(decode_tree(parents, scores)) == max(consistent, key=scores.dot)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text_from_handwritten_layouts(extractor, layout):
    page = (
        f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert extract_texts_from_html([page], extractor) == [f"{TITLE} {FIRST} {SECOND}"]


def test_exact_match_rate_on_held_out_synthetic_pages(spark, extractor):
    pages, expected = zip(*generate_labelled_pages(spark, 300, seed=1).collect())
    assert (
        np.mean(
            [
                a == b
                for a, b in zip(extract_texts_from_html(pages, extractor), expected)
            ]
        )
        > 0.93
    )


def test_fit_extractor_learns_custom_site_layout(spark):
    rows = [
        (
            f"<p>{random_text(-n, 40)}<aside>{random_text(n, 9)}</aside>",
            random_text(n, 9),
        )
        for n in range(1, 60)
    ]
    labelled_df = spark.createDataFrame(
        [*rows, (None, None)], "html string, main_text string"
    )
    custom_extractor = fit_extractor(labelled_df, max_pages=40)
    assert extract_texts_from_html(
        [f"<p>{FIRST}<aside>{TITLE}</aside>"], custom_extractor
    ) == [TITLE]
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_extractor(labelled_df.limit(0))


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(page_texts(spark, sample_dir), expected)


def test_extraction_handles_edge_case_pages(spark, extractor):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{LINKS}</ul></nav><footer>&copy; Site</footer>", ""),
        (FIRST, FIRST),
        ("<article><p>Hi</p></article>", "Hi"),
        (f"<article>{f'<p>{FIRST}' * 4_000}</article>", " ".join([FIRST] * 4_000)),
        ("<div>" * 5_000 + f"<article>{ARTICLE_HTML}", f"{TITLE} {FIRST} {SECOND}"),
    ] * 2
    pages_df = spark.createDataFrame(
        [(None, None, page) for page, _ in cases], PAGE_SCHEMA
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df).withColumn("text", pages_df.url), extractor
    )
    assert_rows(
        extracted_df.select("text", "note"), [(text, "extra") for _, text in cases]
    )
    assert extract_main_text(pages_df.limit(0), extractor).collect() == []
