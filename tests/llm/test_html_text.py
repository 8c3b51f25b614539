"""Tests for main-text extraction: HTML parsing, CRF inference and accuracy on held-out pages."""

from itertools import product

import numpy as np
import pytest

from epimart.llm.crf import Chain, Crf, pair_marginals
from epimart.llm.html_blocks import extract_leaf_blocks
from epimart.llm.html_examples import generate_labelled_pages
from epimart.llm.html_text import bootstrap_extractor, extract_main_text
from epimart.operators.rows import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import prose, with_clashing_columns

TITLE, FIRST, SECOND, OTHER = "A made-up title", *(
    f"{prose(seed, 45)}." for seed in range(3)
)
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul>'

# Synthetic page layouts containing the same article.
LAYOUTS = [
    f"<header><p>The Daily</p>{LINKS}</header><main><article>{BODY}</article><aside><p>{OTHER}</aside></main>",
    f'<div id="cookieBanner">{OTHER}</div><div class="post-body">{BODY}</div><div id="comments"><p>{OTHER}</div>',
    f'<article>{BODY}<section class="comments"><h2>Replies</h2><article><p>{OTHER}</article></section></article>',
    f'<article><h1>{TITLE}</h1><p>{FIRST}<div class="advert">{OTHER}</div><p>{SECOND}<form><p>Sign up</form>',
    f"<div>{LINKS}</div><div>{BODY}</div><div><p>&copy; 2020 Someone</p></div>",
    f'<body class="sidebar"><div class="page has-sidebar"><div role="main">{BODY}</div></div><footer>{OTHER}',
    f"<table><tr><td>{LINKS}</td><td>{BODY}</td></tr></table>",
    f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}<p>{SECOND}<footer>Filed under news</footer></article>",
    f'<div class="x1">{LINKS}</div><div class="x2">We use cookies here.</div><div class="x3">{BODY}</div>',
    f"<main><article>{BODY}</article><section><h2>Replies</h2><div><p>{OTHER}</p></div></section></main>",
    f'<article>{BODY}</article><div><article><h3><a href="/next">Next</a></h3><p>{OTHER}</p></article></div>',
    f"<form><div>{LINKS}</div><div>{BODY}</div><div>&copy; Someone</div></form>",
    f"<article>{BODY}<section><h2>Comments (2)</h2><div><p>{OTHER}</div><div><p>{OTHER}</div></section></article>",
    f'<div id="content"><div>{BODY}</div><ol class="commentlist"><li><p>{OTHER}</ol></div>',
    f'<article>{BODY}<ins class="adsbygoogle">{OTHER}</ins><div class="advertising">{OTHER}</div></article>',
    f'<div class="a"><h1>{TITLE}</h1><p>{FIRST}</div><div class="ad">{OTHER}</div><div class="a"><p>{SECOND}</div>',
    f"<nav><button>Open{LINKS}</nav><div>{BODY}</div><app-comments><p>{OTHER}</app-comments>",
    BODY,
]


def pages(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "page_id bigint, url string, html string")
    )


@pytest.fixture(scope="module")
def model(spark, data_root):
    return bootstrap_extractor(
        spark.read.parquet(str(data_root / "sf0.001" / "pages.parquet"))
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a<b>b</b> c<br>d\n\t e<p>f &amp; &#x67;&nbsp;h",
            ["ab c d e", "f & g\xa0h"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->seen',
            ["seen"],
        ),
        (
            "<div>a<p>b</p>c</div></div></p><p hidden>d</p><svg><title>e</svg>f",
            ["a", "b", "c", "f"],
        ),
        ('<p title="a > b">cut <a href="/', ["cut"]),
        ("<![odd]><p>1 < 2 R&D", ["1 < 2 R&D"]),
        ("<p>a<script>never closed", ["a"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("<p>a <span hidden>b <span>c</span> d</span> e<img hidden> f", ["a e f"]),
        (
            "<div><button><div>a</div>b</div>c<div><template></div>d</template>e",
            ["c", "e"],
        ),
        ("a<my-word>b</my-word><site-footer>c</site-footer>d", ["ab", "c", "d"]),
    ],
    ids=range(10),
)
def test_blocks_contain_only_visible_text(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_marginals_and_viterbi_match_brute_force():
    rng = np.random.default_rng(0)
    transitions = rng.normal(size=(2, 2, 2))
    weights = rng.normal(size=7)
    edge_types = [0, 1, 1, 0, 1, 0, 0]
    scores = transitions[edge_types] + weights[:, None, None] * [0, 1]
    path_weights = {
        path: np.exp(scores[range(7), (0, *path[:-1]), path].sum())
        for path in product((0, 1), repeat=7)
    }
    expected = np.zeros((7, 2, 2))
    for path, weight in path_weights.items():
        expected[range(7), (0, *path[:-1]), path] += weight / sum(path_weights.values())
    assert pair_marginals(np.concatenate([scores[:2], scores]), np.array([2, 7]))[
        2:
    ] == pytest.approx(expected)
    crf = Crf(
        {str(i): weight for i, weight in enumerate(weights.tolist())},
        transitions.tolist(),
    )
    assert tuple(crf.decode(Chain([[str(i)] for i in range(7)], edge_types))) == max(
        path_weights, key=path_weights.get
    )


def test_extracts_article_from_handwritten_layouts(spark, model):
    result_df = extract_main_text(
        pages(spark, [(i, None, html) for i, html in enumerate(LAYOUTS)]), model
    )
    assert [
        i
        for i, text in collect_sorted_rows(result_df, "page_id", "text")
        if text != f"{TITLE} {FIRST} {SECOND}"
    ] == []


def test_exact_match_rate_on_held_out_layouts_and_text(spark, model):
    source_html = "<article>" + "".join(
        f"<p>{prose(seed, 5 + seed)}.</p>" for seed in range(80)
    )
    held_out = generate_labelled_pages([source_html], 300, seed=1)
    result_df = extract_main_text(
        pages(spark, [(i, None, page.html) for i, page in enumerate(held_out)]), model
    )
    exact_matches = [
        text == " ".join(held_out[i].paragraphs)
        for i, text in collect_sorted_rows(result_df, "page_id", "text")
    ]
    assert np.mean(exact_matches) > 0.85


def test_handles_edge_cases_and_very_long_pages(spark, model):
    long_html = "<article>" + f"<p>{FIRST} \U0001d400</p>" * 5000
    rows = [
        (1, None, None),
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{LINKS}</nav>"),
        (None, "u", long_html),
    ]
    full_text = " ".join([f"{FIRST} \U0001d400"] * 5000)
    expected = [(*row[:2], "", 0) for row in rows[:-1]] + [
        (None, "u", full_text, len(full_text))
    ]
    assert (
        collect_sorted_rows(
            extract_main_text(pages(spark, rows), model),
            "page_id",
            "url",
            "text",
            "n_chars",
        )
        == expected
    )
    assert extract_main_text(pages(spark, []), model).isEmpty()
