"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from scenebook.llm import html_extraction, queries
from scenebook.llm.crf import ChainCRF, compute_marginals
from scenebook.llm.html_blocks import parse_leaf_blocks
from scenebook.llm.html_features import find_semantic_blocks
from scenebook.llm.html_layouts import generate_pages
from tests.llm import corpus, site_layouts
from tests.support import rows, values

ONE, TWO, THREE = (corpus.prose(seed) for seed in range(3))
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">World</a><li><a href="/b">Sport</a></ul>'


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    label_sequences = np.array(list(product([0, 1], repeat=6)))
    for _ in range(20):
        emissions, transitions = rng.normal(size=6), rng.normal(size=(2, 2))
        sequence_scores = np.array(
            [
                labels @ emissions + sum(transitions[pair] for pair in pairwise(labels))
                for labels in label_sequences
            ]
        )
        model = ChainCRF.from_json(
            ChainCRF(dict(zip("abcdef", emissions)), transitions.tolist()).to_json()
        )
        assert model.decode([[name, "unknown"] for name in "abcdef"]) == list(
            label_sequences[sequence_scores.argmax()]
        )
        sequence_probs = np.exp(sequence_scores) / np.exp(sequence_scores).sum()
        marginals, expected_transitions = compute_marginals(
            np.tile(emissions, 2), transitions, np.array([6, 0, 6])
        )
        assert np.allclose(marginals, np.tile(sequence_probs @ label_sequences, 2))
        transition_counts = [
            np.bincount(2 * labels[:-1] + labels[1:], minlength=4)
            for labels in label_sequences
        ]
        assert np.allclose(
            expected_transitions.ravel(), 2 * sequence_probs @ transition_counts
        )


def test_crf_learns_transitions_when_features_are_ambiguous():
    model = ChainCRF.fit(
        [
            ([["yes"], ["?"], ["?"]], [True] * 3),
            ([["no"], ["?"], ["?"]], [False] * 3),
            ([], []),
        ]
        * 20
    )
    assert model.decode([["yes"], ["?"], ["?"]]) == [True] * 3
    assert model.decode([["no"], ["?"], ["?"]]) == [False] * 3


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#233;&#x41;<p> <p>e<br>f",
            ["a bc d &lt; éA", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->seen',
            ["seen"],
        ),
        (
            '<div>a<div hidden>b</div><p style="display: none">c<p>d</div>e',
            ["a", "d", "e"],
        ),
        (
            "</b></div><P TITLE='a>b'>1 < 2<svg><text>x</text></svg><h1>b</h2>c",
            ["1 < 2", "b", "c"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><![if odd]><![what]>d",
            ["a", "b", "c", "d"],
        ),
        ("<b>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
        ("".join(f"<x{i}>" for i in range(50_000)) + "deep", ["deep"]),
    ],
    ids=["text", "unseen", "hidden", "stray tags", "table", "deep", "unknown tags"],
)
def test_parse_leaf_blocks(page, texts):
    assert [block.text for block in parse_leaf_blocks(page)] == texts


@pytest.fixture(scope="module")
def model(spark):
    return html_extraction.train(
        spark.createDataFrame(
            [(None, "a"), ("b", None)], "html string, main_text string"
        )
    )


@pytest.mark.parametrize(
    "page",
    [
        f"""<header><h1>Daily</h1><nav>{MENU_HTML}</nav></header><div id="cookie-bar"><p>We use cookies.</p></div>
        <main><article><h1>Title</h1><p>{ONE}<div class="ad-slot">{THREE}</div><h2>More</h2><p>{TWO}</article>
        <section id="comments"><article><p>{THREE}<p>{THREE}<p>{THREE}</article></section></main>
        <aside><p>{THREE}</aside><form><label>Mail</label><input></form><footer>© Daily</footer>""",
        f"""<body class="has-sidebar"><form><div class="topNav">{MENU_HTML}</div><div class="layout-with-sidebar">
        <div class="entry-content"><h1>Title</h1><p>{ONE}</p><h3>More</h3><div>{TWO}</div>
        <div class="share-tools">Share it</div></div><div class="sidebar"><p>{THREE}</div></div></form>""",
        f"""<div>{MENU_HTML}</div><div><h2>Title</h2><p>{ONE}</p><h3>More</h3><p>{TWO}</p></div>
        <div>© Daily. All rights reserved.</div>""",
        f"<h1>Title</h1><p>{ONE}<h2>More</h2><p>{TWO}",
    ],
    ids=["semantic", "named", "bare", "fragment"],
)
def test_extracts_article_from_handwritten_layouts(model, page):
    assert html_extraction.main_text(page, model) == f"Title\n{ONE}\nMore\n{TWO}"


ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
NOTE_HTML = f"<h3>Note</h3><p>{corpus.prose(3, 30)}</p>"
PAGES_WITH_CONTENT_MARKERS = {
    "comments in main": f"<main><article>{ARTICLE_HTML}</article><section>{NOTE_HTML}</section></main>",
    "wrapper named sidebar": f'{MENU_HTML}<div class="sidebar-wrap"><article>{ARTICLE_HTML}</article><aside>{NOTE_HTML}</aside></div>',
    "wrapper named content": f'<div id="content">{MENU_HTML}<article>{ARTICLE_HTML}</article><div>{NOTE_HTML}</div></div>',
    "teasers": f"<article>{ARTICLE_HTML}</article><div><article>{NOTE_HTML}</article><article>{NOTE_HTML}</article></div>",
}
PAGES_WITHOUT_CONTENT_MARKERS = {
    "sidebar": f"<div>{MENU_HTML}</div><div><div>{NOTE_HTML}</div><div>{ARTICLE_HTML}</div></div>",
    "table": f"<table><tr><td>{MENU_HTML}<tr><td>{NOTE_HTML}<td>{ARTICLE_HTML}<tr><td>© Daily</table>",
    "divs as paragraphs": f"<div>{MENU_HTML}</div><div><h1>Title</h1><div>{ONE}</div><div>{TWO}</div></div><div>Daily</div>",
}

BODY = f"<p>{ONE}</p><p>{TWO}</p>"
ADVERT = f'<div class="ad">{THREE}</div>'
COMMENTS_HTML = f"<h2>Comments</h2><article><p>{THREE}</p></article><article><p>{THREE}</p></article>"
PAGES_WITH_MISLEADING_MARKERS = {
    "author in class": f'<article class="post author-jane">{ARTICLE_HTML}</article>',
    "comments in class": f'<article class="post comments-open">{ARTICLE_HTML}</article>',
    "paywall": f'<article><h1>Title</h1><div class="article-body paywall">{BODY}</div></article>',
    "anchored sections": f"""<article><h1>Title</h1><section id="side-effects"><p>{ONE}</p></section>
        <section id="legal-background"><p>{TWO}</p></section></article>""",
    "around an advert": f"<div><h1>Title</h1><p>{ONE}</p></div>{ADVERT}<div><p>{TWO}</p></div>",
    "title in a header": f"<article><header><h1>Title</h1></header>{BODY}</article>",
    "nested comments": f"<article>{ARTICLE_HTML}{COMMENTS_HTML}</article>",
    "nested comments in a section": f"<article>{ARTICLE_HTML}<section>{COMMENTS_HTML}</section></article>",
    "far below its mark": f"<article><h1>Title</h1>{'<div>' * 9}{BODY}{'</div>' * 9}</article>",
}


@pytest.mark.parametrize(
    "frame",
    [
        "{}",
        f"<nav>{MENU_HTML}</nav>{{}}<footer>© Daily</footer>",
        f"<form>{MENU_HTML}{{}}</form>",
    ],
)
@pytest.mark.parametrize("layout", PAGES_WITH_MISLEADING_MARKERS)
def test_preserves_content_in_boilerplate_like_markup(model, frame, layout):
    page = f"<body>{frame.format(PAGES_WITH_MISLEADING_MARKERS[layout])}</body>"
    assert html_extraction.main_text(page, model) == f"Title\n{ONE}\n{TWO}"


def test_preserves_heading_with_boilerplate_like_anchor_id(model):
    page = f'<article><h1>Title</h1><p>{ONE}</p><h2 id="related-work">Related work</h2><p>{TWO}</p></article>'
    assert (
        html_extraction.main_text(page, model) == f"Title\n{ONE}\nRelated work\n{TWO}"
    )


def test_finds_no_semantic_blocks_when_labels_depend_on_class_names():
    assert (
        find_semantic_blocks(
            parse_leaf_blocks(f"<article>{ARTICLE_HTML}{ADVERT}</article>")
        )
        == []
    )


@pytest.mark.parametrize(
    "layout", PAGES_WITH_CONTENT_MARKERS | PAGES_WITHOUT_CONTENT_MARKERS
)
def test_drops_unmarked_siblings_and_ignores_misleading_wrappers(model, layout):
    assert (
        html_extraction.main_text(
            (PAGES_WITH_CONTENT_MARKERS | PAGES_WITHOUT_CONTENT_MARKERS)[layout], model
        )
        == f"Title\n{ONE}\n{TWO}"
    )


@pytest.mark.parametrize("layout", PAGES_WITH_CONTENT_MARKERS)
def test_semantic_blocks_include_only_main_article(layout):
    assert [
        block.text
        for block in find_semantic_blocks(
            parse_leaf_blocks(PAGES_WITH_CONTENT_MARKERS[layout])
        )
    ] == ["Title", ONE, TWO]


def test_extracts_one_word_article_despite_longer_comments(model):
    page = f'<nav>{MENU_HTML}</nav><article><p>Hi</p></article><div class="comments"><p>{ONE}<p>{TWO}</div>'
    assert html_extraction.main_text(page, model) == "Hi"


@pytest.mark.parametrize("site", site_layouts.SITE_LAYOUTS)
def test_generalizes_to_unseen_site_layouts(model, site):
    assert (
        html_extraction.main_text(
            f"<body>{site_layouts.SITE_LAYOUTS[site]}</body>", model
        )
        == site_layouts.EXPECTED_TEXT
    )


def test_exact_match_rate_on_held_out_layouts(model):
    exact_matches = [
        html_extraction.main_text(page, model) == text
        for page, text in generate_pages(range(1000, 1300))
    ]
    assert np.mean(exact_matches) > 0.95


def test_training_labels_determine_main_text(spark):
    pages = [
        (
            f"<article><p>{corpus.prose(n)}</article><aside><p>Note {n}.</aside>",
            f"Note {n}.",
        )
        for n in range(30)
    ]
    trained_model = html_extraction.train(
        spark.createDataFrame(pages[1:], "html string, main_text string"),
        with_layouts=False,
    )
    assert html_extraction.main_text(pages[0][0], trained_model) == "Note 0."


def test_handles_edge_case_pages(spark, model):
    long_page = "<article>" + "<p>Él dijo 🙂.</p>" * 30_000
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav>"),
        (None, long_page),
        (None, long_page),
    ]
    pages_df = corpus.with_conflicting_columns(
        corpus.frame(spark, pages, ("page_id", "html")), "text"
    )
    extracted_df = html_extraction.extract_main_text(pages_df, model)
    text = "\n".join(["Él dijo 🙂."] * 30_000)
    expected = [(None, text, len(text))] * 2 + [(n, "", 0) for n in (1, 2, 3)]
    assert values(extracted_df, "page_id", "text", "n_chars") == expected
    corpus.assert_columns_preserved(rows(extracted_df.filter("page_id = 1"))[0])


def test_extracts_article_blocks_from_each_sample_page(spark, test_data):
    def extract_article_text(page):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    data_dir = str(test_data / "sf0.1")
    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in values(
            queries.read_table(spark, data_dir, "pages"), "page_id", "html"
        )
    ]
    assert values(queries.page_texts(spark, data_dir), "page_id", "text") == expected
