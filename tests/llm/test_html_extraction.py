from collections import Counter
from itertools import product

import numpy as np
import pytest

from skylag.errors import NoDataError
from skylag.llm.dom import ParsedPages
from skylag.llm.html_extraction import extract_main_text, train_extractor
from skylag.llm.html_training_set import generate_training_pages
from skylag.llm.tree_model import FlatForest, TreeModel
from tests.llm.corpus import generate_text, read_stored_rows
from tests.llm.site_layouts import SITE_LAYOUTS, render_pages
from tests.llm.unseen_pages import UNSEEN_LAYOUTS

A, B, C = (generate_text(seed, 40) for seed in "abc")
NAV_LINKS = '<a href="/">Home</a> <a href="/n">News</a> <a href="/c">Contact</a>'
COMMENTS_HTML = "".join(
    f'<div class="{{0}}"><a>reader</a><p>{generate_text(n, 60)}</p></div>'
    for n in range(6)
)
# Handwritten pages mapped to their expected article text. The markup differs from the training set's.
PAGES = {
    f"<header><h1><a>Site</a></h1><nav>{NAV_LINKS}</nav></header><div id=cookieBanner>We use cookies. <button>OK</button>"
    f"</div><main><article><h1>Title</h1><p>{A}<div class='ad-slot'>{C}</div><h2>Part</h2><ul><li>one<li>two</ul>"
    f"<p>{B}</article><section id=comments>{COMMENTS_HTML.format('c')}</section></main><aside><p>{C}</aside>"
    "<footer>&copy; Site</footer>": f"Title\n{A}\nPart\none\ntwo\n{B}",
    f"<form><div class=wrap><div class=top-menu>{NAV_LINKS}</div><div class=post-body><h1>Title</h1><div>{A}</div>"
    f"<div>{B}</div></div><div class=sidebar><p>{C}</p></div></div></form>": f"Title\n{A}\n{B}",
    f"<div class=k1>{NAV_LINKS}</div><div class=k2><h1>Title</h1><p>{A}</p><p>Yes.</p><p>{B}</p></div>"
    f"<div class=k3>{COMMENTS_HTML.format('k4')}</div><div class=k5>&copy; Site {NAV_LINKS}</div>": f"Title\n{A}\nYes.\n{B}",
    f"<table><tr><td>{NAV_LINKS}<td><h1>Title</h1><p>{A}<p>{B}</table>": f"Title\n{A}\n{B}",
    f"<body><nav>{NAV_LINKS}</nav><h1>Title</h1><p>{A}</p><p>{B}</p><footer>{C}</footer>": f"Title\n{A}\n{B}",
    f"<nav>{NAV_LINKS}</nav><article>{'<p>No.</p>' * 20_000}</article>": "\n".join(
        ["No."] * 20_000
    ),
    f"{'<div>' * 3000}<p>{A}": A,
    f"<div>{NAV_LINKS}</div><div><h1>Title</h1><div class=s><h2>One</h2><p>{A}</p></div><div class=s><h2>Two</h2><p>{B}</p>"
    f"</div><div class=s><h2>Three</h2><p>{C}</p></div></div>": f"Title\nOne\n{A}\nTwo\n{B}\nThree\n{C}",
    f"<nav>{NAV_LINKS}</nav><article><h1>Title</h1><section id=methods><h2>Methods</h2><p>{A}</p></section>"
    f"<section id=discussion><h2>Discussion</h2><p>{B}</section></article>": f"Title\nMethods\n{A}\nDiscussion\n{B}",
    f"<article><h1>Title</h1><p>{A}</p><div id=more><p>{B}</p><p>{C}</p></div></article>": f"Title\n{A}\n{B}\n{C}",
    f"<article><h1>Title</h1><p>{A}</p></article><ol class=commentlist><li><p>{B}<li><p>{C}</ol>": f"Title\n{A}",
    f"<div class=post><h1>Title</h1><p>{A}</p></div><ol class=commentlist><li>{B}<li>{C}</ol>": f"Title\n{A}",
    f"<article><h1>Title</h1><p>{A}</p></article><div class=kommentare><p>{B}</p><p>{C}</p></div>": f"Title\n{A}",
    f"<article><h1>Title</h1><p>{A}</p><span class=advert>{C}</span><p>{B}</p></article>": f"Title\n{A}\n{B}",
    f"<article><h1>Title</h1><p>{A}</p> <a class=sponsored href=/>Buy <b>now</b></a><p>{B}": f"Title\n{A}\n{B}",
    f"<article><h1>Title</h1><p>{A} <span class=promo>{B}</span></p></article>": f"Title\n{A} {B}",
    f"<nav>{NAV_LINKS}</nav><footer>&copy; Site</footer>": "",
    A: A,
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_training_pages(spark))


def test_message_passing_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    parent = np.array([-1, 0, 1, 1, 0, -1, 5])
    forest = FlatForest(
        parent, np.array([0, 1, 2, 2, 1, 0, 1]), rng.normal(size=(7, 2)), rng.random(7)
    )
    labellings = np.array(list(product(range(3), repeat=7)))
    nodes = np.arange(7)

    def compute_probabilities(weights):
        edges, evidence = TreeModel(weights).potentials(forest)
        parent_labels = np.where(parent < 0, 0, labellings[:, parent])
        scores = np.prod(
            edges[nodes, parent_labels, labellings]
            * np.exp(evidence[nodes, labellings]),
            axis=1,
        )
        return scores / scores.sum()

    weights = rng.normal(size=(2, 4, 3))
    step = 1e-6 * rng.normal(size=(2, 4, 3))
    expected = np.stack(
        [compute_probabilities(weights) @ (labellings == state) for state in range(3)],
        axis=1,
    )
    np.testing.assert_allclose(TreeModel(weights).marginals(forest), expected)
    log_prob_delta = np.log(
        compute_probabilities(weights + step)[1234]
        / compute_probabilities(weights)[1234]
    )
    assert np.sum(
        TreeModel(weights).gradient(forest, labellings[1234]) * step
    ) == pytest.approx(log_prob_delta, rel=1e-3)


def test_parser_decodes_entities_and_repairs_malformed_html():
    html = (
        "<title>t</title><script>var end='</p>';</script><!-- <p>note</p> --><![odd]>"
        "<p> a&amp;b\n &#233;<b>c</b>&lt;i&gt;<br>next<p>open <i>end</div></p>after"
        "<p hidden>no<p style='display: none'>no</p><select><option>no</select>1 < 2"
    )
    assert list(ParsedPages([html]).blocks.values()) == [
        "a&b éc<i>",
        "next",
        "open end",
        "after",
        "1 < 2",
    ]


def test_extracts_articles_from_unseen_and_edge_case_pages(spark, model):
    rows = [(html, "old", "theirs") for html in (*PAGES, A)]
    actual = extract_main_text(
        spark.createDataFrame(rows, "html string, text string, `a.b` string"), model
    ).collect()
    assert Counter((row["html"], row["a.b"]) for row in actual) == Counter(
        (row[0], "theirs") for row in rows
    )
    for row in actual:
        assert row["text"] == PAGES[row["html"]]


def compute_precision_recall(labelled_df, model):
    n_correct = n_expected = n_extracted = 0
    for row in extract_main_text(
        labelled_df.withColumnRenamed("text", "wanted"), model
    ).collect():
        expected, actual = (
            Counter(row[name].splitlines()) for name in ("wanted", "text")
        )
        n_correct = n_correct + (expected & actual).total()
        n_expected = n_expected + expected.total()
        n_extracted = n_extracted + actual.total()
    return n_correct / n_extracted, n_correct / n_expected


def test_block_precision_and_recall_on_held_out_pages(spark, model):
    assert (
        min(
            compute_precision_recall(generate_training_pages(spark, 300, seed=1), model)
        )
        > 0.98
    )


def test_extracts_exact_article_from_common_site_layouts(spark, model):
    extracted_df = extract_main_text(
        spark.createDataFrame(render_pages(SITE_LAYOUTS), "html string, wanted string"),
        model,
    )
    assert [
        row["html"] for row in extracted_df.collect() if row["text"] != row["wanted"]
    ] == []


def test_rejects_model_with_mismatched_features(spark, model):
    with pytest.raises(ValueError, match="train it again"):
        extract_main_text(
            spark.createDataFrame([], "html string"), TreeModel(model.weights[1:])
        )


def test_block_precision_and_recall_on_unseen_layouts(spark, model):
    labelled_df = spark.createDataFrame(
        render_pages(UNSEEN_LAYOUTS), "html string, text string"
    )
    precision, recall = compute_precision_recall(labelled_df, model)
    assert precision > 0.95 and recall > 0.85


def test_extracted_text_matches_article_element_of_stored_pages(
    spark, model, medium_data
):
    actual = extract_main_text(
        spark.read.parquet(f"{medium_data}/pages.parquet"), model
    ).collect()
    assert len(actual) == len(read_stored_rows(medium_data, "pages"))
    for row in actual:
        article = row["html"].partition("<article>")[2].partition("</article>")[0]
        assert row["text"] == "\n".join(ParsedPages([article]).blocks.values())


def test_empty_input_extracts_no_rows_and_fails_training(spark, model):
    empty_df = spark.createDataFrame([], "html string, text string")
    assert extract_main_text(empty_df, model).collect() == []
    with pytest.raises(NoDataError):
        train_extractor(empty_df)
