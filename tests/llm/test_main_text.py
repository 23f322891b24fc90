"""Tests for HTML block parsing, linear-chain CRF inference and main text extraction. All pages are synthetic."""

import math
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import generate_text, create_df_with_conflicting_columns
from tests.support import create_df
from tillwise.llm.chain_crf import ChainCrf, SequenceBatch
from tillwise.llm.dom import parse_page
from tillwise.llm.main_text import MainTextModel, label_by_markup

LABELLED_SCHEMA = "html string, main_text string"


def page(seed: int, paragraphs: int = 0) -> tuple[str, str]:
    """Generate an ``(html, main_text)`` pair. The CSS class names are arbitrary, so the model has to learn them."""
    lines = [
        generate_text(seed * 7 + n, 3 + (seed + n) % 20)
        for n in range(paragraphs or 2 + seed % 4)
    ]
    teaser = f'<div class="zq"><p>{generate_text(-seed, 15)}</p></div>' * (seed % 2)
    article = f"<h1>{lines[0]}</h1>{teaser}" + "".join(
        f"<p>{line}" for line in lines[1:]
    )
    comments = (
        f'<div class="xv"><p>{generate_text(seed + 1, 30)}<p>{generate_text(seed + 2, 30)}</div>'
        * (seed % 3)
    )
    return (
        f"<ul><li><a href=/>Home</a><li><a>More</a></ul><div>{article}</div>{comments}<p>&copy; us",
        "\n".join(lines),
    )


@pytest.fixture(scope="module")
def model(spark):
    return MainTextModel.fit(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*map(page, range(60)), page(1), (None, ""), ("<p>x", None)],
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f<br> <br>g", ["a bc d", "e f", "g"]),
        ("&lt;b&gt; &amp;amp; &#x1F381;&nbsp;x &am", ["<b> &amp; 🎁 x &am"]),
        (
            '<title>t</title><script>"</p>"</SCRIPT ><style>p{}</style><!-- <p>c --><a title="a>b">1 < 2</a>',
            ["1 < 2"],
        ),
        (
            '<p hidden>a<p style="display: none">b<p>c<button>d</button><svg/>e</div></b>f',
            ["ce", "f"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><![bogus]>d<script>never closed",
            ["a", "b", "c", "d"],
        ),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
        ("&#" + "1" * 5_000 + ";", ["\ufffd"]),
    ],
    ids=range(7),
)
def test_parses_blocks_from_malformed_and_edge_case_html(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2, 2))
    joined = rng.integers(2, size=6)
    paths = list(product((0, 1), repeat=6))
    path_transitions = [list(zip(joined[1:], *zip(*pairwise(path)))) for path in paths]
    weights = np.array(
        [
            math.exp(scores @ path + sum(transitions[step] for step in steps))
            for path, steps in zip(paths, path_transitions)
        ]
    )
    expected_counts = np.zeros((2, 2, 2))
    for probability, steps in zip(weights / weights.sum(), path_transitions):
        np.add.at(expected_counts, tuple(zip(*steps)), probability)

    marginals, transition_counts = SequenceBatch(
        np.array([6, 0, 6]), np.tile(joined, 2)
    ).expectations(np.tile(scores, 2), transitions)
    assert marginals == pytest.approx(np.tile(weights @ paths / weights.sum(), 2))
    assert transition_counts == pytest.approx(2 * expected_counts)
    crf = ChainCrf(dict(zip("abcdef", scores)), transitions.tolist())
    assert tuple(crf.decode("abcdef", joined)) == paths[weights.argmax()]


def test_extracts_exact_main_text_from_unseen_pages(spark, model):
    rows = model.extract(
        create_df(spark, LABELLED_SCHEMA, map(page, range(100, 140)))
    ).collect()
    assert [row.text for row in rows] == [row.main_text for row in rows]


def test_extract_handles_edge_case_rows(spark, model):
    long_page = page(3, paragraphs=5_000)
    short_page = page(4)
    rows = [
        (0, None),
        (1, ""),
        (2, "<script>x</script>"),
        (None, short_page[0]),
        (None, short_page[0]),
        (3, long_page[0]),
    ]
    pages = create_df_with_conflicting_columns(
        spark, rows, "page_id long, html string"
    ).withColumnRenamed("key", "text")
    expected_texts = ["", "", "", short_page[1], short_page[1], long_page[1]]
    assert model.extract(pages).select("text", "n_chars", "score").collect() == [
        (t, len(t), "score") for t in expected_texts
    ]
    assert model.extract(create_df(spark, LABELLED_SCHEMA, [])).collect() == []


def test_empty_model_extracts_nothing(spark):
    assert MainTextModel.fit(create_df(spark, LABELLED_SCHEMA, [])).crf.decode(
        [["any"], []], [False, True]
    ) == [False, False]


def test_derives_labels_from_semantic_markup(spark):
    semantic_html = (
        '<body class="has-sidebar"><header><h1>Site</h1></header><main>'
        '<article><header><h1>A long headline</h1></header><p>One.<div class="ad">Buy</div><p>Two.</article>'
        '<section id="comments"><article>Me too</article></section></main>'
    )
    labelled_df = label_by_markup(
        create_df(
            spark, "html string", [(semantic_html,), ("<div>plain</div>",), (None,)]
        )
    )
    assert [row.main_text for row in labelled_df.collect()] == [
        "A long headline\nOne.\nTwo.",
        None,
        None,
    ]
