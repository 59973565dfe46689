import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from passagework.llm import main_text, queries
from passagework.llm.inputs import load
from passagework.llm.page_layouts import generate_labelled_pages
from passagework.llm.page_tree import NUM_FEATURE_VALUES, FEATURE_NAMES, describe, parse
from passagework.sources.tables import from_rows
from tests.llm.support import random_words


def prose(count, seed):
    return " ".join(random_words(count, seed))


# Hand-written synthetic pages, independent of the layouts used to train the model.
TITLE = prose(6, 1)
ONE = prose(70, 2)
TWO = prose(45, 3)
SHORT = "Yes."
BODY = f"<p>{ONE}</p><p>{SHORT}</p><p>{TWO}</p>"
LINKS = "".join(f'<li><a href="/{i}">{prose(2, i)}</a>' for i in range(10, 16))
COMMENTS = [prose(160, 20), prose(90, 21), prose(12, 22)]
LAYOUTS = {
    "semantic": (
        f"<header><h1><a href='/'>Site</a></h1><nav><ul>{LINKS}</ul></nav></header><main><article><h1>{TITLE}</h1>"
        f"{BODY}</article><section id='comments'>{''.join(f'<article><p>{c}</p></article>' for c in COMMENTS)}"
        f"</section></main><aside><p>{prose(60, 30)}</p></aside><footer>{prose(15, 31)}</footer>"
    ),
    "named": (
        f"<div id=cookieBar>{prose(30, 32)}<button>Agree</button></div><ul class=topMenu>{LINKS}</ul>"
        f"<div class='post'><h1>{TITLE}</h1><p>{ONE}<div class='ad-box'>{prose(14, 33)}</div><p>{SHORT}<p>{TWO}"
        f"<form><p>{prose(9, 34)}</p><input></form></div><div class=comments>"
        f"{''.join(f'<div class=comment><p>{c}</p></div>' for c in COMMENTS)}</div><div id=foot>{prose(9, 35)}</div>"
    ),
    "opaque": (
        f"<div class=k1><ul>{LINKS}</ul></div><div class=k2><div class=k3><h1>{TITLE}</h1>{BODY}</div>"
        f"<div class=k4>{''.join(f'<div class=k5><b>Ann</b><p>{c}</p></div>' for c in COMMENTS)}</div></div>"
        f"<div class=k6>{prose(25, 36)}</div>"
    ),
    "table": (
        f"<table><tr><td colspan=2>{prose(5, 37)}<tr><td><ul>{LINKS}</ul><td><h2>{TITLE}</h2>{ONE}<br><br>{SHORT}"
        f"<br><br>{TWO}<tr><td colspan=2>{prose(12, 38)}</table>"
    ),
    "flat": f"<nav><ul>{LINKS}</ul></nav><h1>{TITLE}</h1>{BODY}<footer>{prose(12, 39)}</footer>",
}


@pytest.fixture(scope="module")
def labelled(spark, sample):
    return generate_labelled_pages(load(spark, sample.folder, "pages"), 1800).collect()


@pytest.fixture(scope="module")
def model(spark, labelled):
    return main_text.train(
        from_rows(spark, labelled[:1500], "html string, main_text string")
    )


def test_message_passing_matches_brute_force_marginals():
    parents = np.array([-1, 0, 1, 1, 0, 4, 5])
    depths = [0, 1, 2, 2, 1, 2, 3]
    unary_scores, pairwise_scores = np.random.default_rng(0).normal(0, 2, (2, 7))
    states = np.array(list(product((0, 1), repeat=7)))
    pairs = states * states[:, parents] * (parents >= 0)
    weights = np.exp(states @ unary_scores + pairs @ pairwise_scores)
    forest = main_text.Forest(
        [np.column_stack([parents, depths, np.zeros((7, len(FEATURE_NAMES)), int)])]
    )
    node_marginals, edge_marginals, log_partition = forest.infer(
        unary_scores, pairwise_scores
    )
    assert np.allclose(node_marginals, weights @ states / weights.sum())
    assert np.allclose(edge_marginals, weights @ pairs / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_accuracy_on_held_out_layouts(model, labelled):
    pages = labelled[1500:]
    correct_chars = 0
    total_chars = 0
    for page, blocks in zip(pages, model.blocks([page.html for page in pages])):
        correct_chars += sum(
            len(text)
            for text, prob in blocks
            if (prob > 0.5) == (text in page.main_text.split("\n"))
        )
        total_chars += sum(len(text) for text, _ in blocks)
    assert correct_chars / total_chars > 0.97


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_hand_written_layouts(model, layout):
    [blocks] = model.blocks([LAYOUTS[layout]])
    assert (
        " ".join(text for text, prob in blocks if prob > 0.5)
        == f"{TITLE} {ONE} {SHORT} {TWO}"
    )


def test_parse_decodes_entities_and_normalizes_whitespace():
    page = "<title>t</title><script>'</p>'</script><p> a&amp;b\n <b>c</b>d<br>&#233;&nbsp;<!--x--><p>f<style>g</style>"
    assert [node.text for node in parse(page) if node.text] == ["a&b cd é", "f"]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div <a> </div> <li> <td> <![x <!-- > & &#x; <h1> <svg/> = ' word".split()
        )
    )
)
def test_features_stay_in_range_for_malformed_html(parts):
    assert all(
        0 <= value < NUM_FEATURE_VALUES
        for features in describe(parse("".join(parts)))
        for value in features
    )


def test_edge_case_rows_and_column_name_collisions(spark, model):
    long_body = [prose(60, seed) for seed in range(3000)]
    expected_by_html = {
        None: "",
        "": "",
        "<nav><a href='/'>Home</a></nav>": "",
        ONE: ONE,
        f"<article><h1>{TITLE}</h1><p>{'<p>'.join(long_body)}": " ".join(
            [TITLE, *long_body]
        ),
        f"{'<div>' * 3000}<article><h1>{TITLE}</h1>{BODY}": f"{TITLE} {ONE} {SHORT} {TWO}",
    }
    df = from_rows(
        spark,
        [(page, 1, 2) for page in expected_by_html] * 2,
        "html string, text int, row int",
    )
    extracted = main_text.extract_main_text(df, model).collect()
    assert len(extracted) == 2 * len(expected_by_html)
    assert all(
        row.text == expected_by_html[row.html] and row.row == 2 for row in extracted
    )


def test_empty_tables(spark):
    empty_df = from_rows(spark, [], "html string")
    untrained = main_text.train(generate_labelled_pages(empty_df))
    assert main_text.extract_main_text(empty_df, untrained).collect() == []
    assert (
        main_text.extract_main_text(
            from_rows(spark, [(BODY,)], "html string"), untrained
        )
        .first()
        .text
        == ""
    )


def test_query_extracts_article_from_every_sample_page(spark, sample, table):
    def extract_article_text(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    expected = {
        page["page_id"]: extract_article_text(page["html"]) for page in table("pages")
    }
    rows = queries.extract_page_main_text(spark, sample.folder).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
