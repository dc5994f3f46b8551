import html
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locuslake.llm.crf import Chain, ChainModel, train_chain_model
from locuslake.llm.extraction import extract_main_text, main_text, train_extractor
from locuslake.llm.html_blocks import extract_leaf_blocks
from locuslake.llm.html_layouts import generate_layout_examples
from locuslake.llm.queries import page_texts
from locuslake.queries.tables import table
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import random_prose, with_clashing_columns

A, B, C, SIDE, REMARK = (
    random_prose(n, n).replace("\n", " ") for n in (70, 9, 50, 30, 40)
)
LINKS = '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
# Hand-written synthetic layouts that all wrap the same article.
PAGES = {
    "landmarks": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>
        <h1>Title</h1></header><p>{A}<p>{B}<div class=ad-slot>{SIDE}</div><p>{C}</article>
        <section id=comments><article><p>{REMARK}</article></section></main>
        <aside><p>{SIDE}</aside><footer>Imprint</footer>""",
    "names": f"""<div id="cookieBanner"><p>We use cookies to improve this site.</div>
        <div class="layout has-sidebar"><div class="post"><h1>Title</h1><div class="post-body">
        <p>{A}</p><p>{B}</p><p>{C}</p></div><div class="comment-list"><p>{REMARK}</p></div></div>
        <div class="sidebar"><h3>About</h3><p>{SIDE}</p></div></div>
        <form><p>{SIDE}</p><button>Go</button></form>""",
    "anonymous": f"""<div>{LINKS}</div><div><h1>Title</h1><p>{A}<p>{B}<p>{C}</div>
        <div><ul><li><a href=a>{B}</a><li><a href=b>More</a></ul></div>
        <div>&copy; 2020 Site</div>""",
    "unmarked comments": f"""<nav>{LINKS}</nav><article><h1>Title</h1><p>{A}<p>{B}<p>{C}</article>
        <div class="k7">{f"<p>{REMARK}" * 9}</div>""",
    "inside a form": f"""<form><div id=nav>{LINKS}</div><div id=content><h1>Title</h1><p>{A}<p>{B}
        </p><ins class=adsbygoogle>{SIDE}</ins><p>{C}</div><div id=footer>{SIDE}</div></form>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1>{A}<br><br>{B}<br><br>{C}
        <tr><td colspan=2>All rights reserved</table>""",
}


@pytest.fixture(scope="module")
def model() -> ChainModel:
    return train_extractor()


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n d<p>&lt;e&gt; &amp;amp; &#x4E2D;",
            ["a bc d", "<e> &amp; 中"],
        ),
        ('<script>s="</p>x"</script><STYLE>p{}</style>a<!-- <p>b -->c', ["ac"]),
        (
            "<a title=\"x > y\" href='<p>'>1 < 2</a></div></b>z<br/>w",
            ["1 < 2", "z", "w"],
        ),
        ("<title>t</title><ul><li>a<li>b</ul><p class=", ["a", "b"]),
        ("a<script>never closed", ["a"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=["inline", "unrendered", "brackets", "cut short", "open script", "deep"],
)
def test_extracts_leaf_blocks(markup, blocks):
    assert [block.text for block in extract_leaf_blocks(markup)] == blocks


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <h1> <li> <td> <a </html> <!-- = ' x &".split()
        )
    )
)
def test_handles_malformed_html(model, fragments):
    assert "\n\n" not in main_text("".join(fragments), model)


def test_viterbi_finds_highest_scoring_labels():
    rng = random.Random(0)
    for _ in range(50):
        weights = {name: rng.gauss(0, 1) for name in "abcdefg"}
        transitions = [[[rng.gauss(0, 1) for _ in "01"] for _ in "01"] for _ in "01"]
        edges = rng.choices((0, 1), k=len(weights))

        def score(labels):
            transition_score = sum(
                transitions[e][a][b] for e, a, b in zip(edges[1:], labels, labels[1:])
            )
            return transition_score + sum(
                weight for weight, label in zip(weights.values(), labels) if label
            )

        best = max(product((False, True), repeat=len(weights)), key=score)
        assert ChainModel(weights, transitions).decode(
            [[name] for name in weights], edges
        ) == list(best)


def test_training_learns_transition_weights():
    chains = [
        Chain([[str(label)], ["x"], ["x"]], [0, 0, 1], [label, label, not label])
        for label in (False, True)
    ]
    fitted = train_chain_model(chains * 30, 2)
    assert [fitted.decode(c.features, c.edges) for c in chains] == [
        c.labels for c in chains
    ]


@pytest.mark.parametrize("name", PAGES)
def test_generalises_to_unseen_layouts(model, name):
    assert main_text(PAGES[name], model).split("\n") == ["Title", A, B, C]


def test_held_out_precision_and_recall(model):
    extracted_chars = expected_chars = matched_chars = 0
    for page in generate_layout_examples(range(10_000, 10_300)):
        extracted = set(main_text(page.html, model).split("\n"))
        expected = set(page.main_text.split("\n"))
        extracted_chars = extracted_chars + sum(map(len, extracted))
        expected_chars = expected_chars + sum(map(len, expected))
        matched_chars += sum(map(len, extracted & expected))
    assert (
        matched_chars / extracted_chars > 0.96 and matched_chars / expected_chars > 0.96
    )


def test_learns_site_specific_layout_from_labelled_pages(spark):
    rows = [(f"<p>{A} {n}</p><footer>{B} {n}</footer>", f"{B} {n}") for n in range(30)]
    labelled_df = spark.createDataFrame(
        [*rows, (None, None)], "html string, main_text string"
    )
    fitted = train_extractor(labelled_df, max_pages=20, n_layout_examples=0)
    assert main_text(f"<p>{C}</p><footer>{B}</footer>", fitted) == B


def test_edge_case_pages_and_empty_table(spark, model):
    page = f"<article><p>{A}</article>"
    long_page = "<article>" + f"<p>{A}" * 5000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", page),
        (None, "u", page),
        (3, "u", long_page),
    ]
    schema = "page_id int, url string, html string"
    pages_df = with_clashing_columns(spark.createDataFrame(rows, schema))
    texts = ["", "", A, A, "\n".join([A] * 5000)]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert_rows(extract_main_text(pages_df, model), expected)
    assert extract_main_text(
        pages_df.limit(0), train_extractor(unlabelled=pages_df.limit(0))
    ).isEmpty()


def test_query_returns_article_text(spark, sample_dir):
    expected = []
    for page_id, url, markup in to_tuples(table(spark, sample_dir, "pages")):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(f).split()) for f in fragments))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_texts(spark, sample_dir), expected)
