"""Test main-text extraction on synthetic pages with hand-written layouts and on held-out samples."""

import html
import re

import numpy as np
import pytest

from tests.llm.corpus import prose, read_sample_column, with_conflicting_columns
from tests.support import data_dir, rows, table
from trafficlens.llm.pages.blocks import parse_page
from trafficlens.llm.pages.extraction import (
    TrainingSettings,
    extract_main_text,
    fit_labeller,
    extract_main_text_batch,
)
from trafficlens.llm.pages.network import ForwardPass, Weights
from trafficlens.llm.pages.roles import split_name_words

TITLE, FIRST, SECOND, THIRD = "A headline", *(
    f"{prose(seed, 45).capitalize()}." for seed in range(3)
)
OTHER_PARAGRAPH = f"{prose(9, 30).capitalize()}."
OPENING = f"<h1>{TITLE}</h1><p>{FIRST}</p>"
REST = f"<p>{SECOND}</p><p>{THIRD}</p>"
BODY = OPENING + REST
MENU = "<ul><li><a href='/'>Start</a><li><a href='/x'>Sport</a><li><a href='/y'>Weather</a></ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{BODY}</article>"
    f"<section id=comments><h2>Comments</h2><article><p>{OTHER_PARAGRAPH}</p></article></section></main>"
    f"<aside><p>{OTHER_PARAGRAPH}</p></aside><footer><p>{OTHER_PARAGRAPH}</p></footer>",
    "named": f"<div id=cookieBar>We use cookies. <button>OK</button></div><div class=top-menu>{MENU}</div>"
    f"<div class='page has-sidebar'><div class=post-body>{BODY}</div>"
    f"<div class=sidebar><p>{OTHER_PARAGRAPH}</p></div></div><div class=site-footer>© Example</div>",
    "interrupted": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p><div class=ad-slot>{OTHER_PARAGRAPH}</div>"
    f"<p>{SECOND}</p><form><p>{OTHER_PARAGRAPH}</p><input><button>Send</button></form><p>{THIRD}</p>"
    f"<div class=comment-list><p>{OTHER_PARAGRAPH}</p><p>{OTHER_PARAGRAPH}</p></div></article>",
    "nameless": f"<div class=c1>{MENU}</div><div class=c2>{BODY}</div><div class=c3><h3>2 comments</h3>"
    f"<div><b>ann</b><p>{OTHER_PARAGRAPH}</p></div><div><b>bo</b><p>{OTHER_PARAGRAPH}</p></div></div>"
    "<div class=c4>© Example</div>",
    "sections": f"<nav>{MENU}</nav><main><section>{BODY}</section><section><h2>Voices</h2>"
    f"{f'<div><span>ann</span><p>{OTHER_PARAGRAPH}</p></div>' * 3}</section></main>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td><a href='/'>Imprint</a> © Example</table>",
    "unclosed": f"<NAV>{MENU}</NAV><ARTICLE><H1>{TITLE}</H2><P><B>{FIRST}<BR><P>{SECOND}<P>{THIRD}",
    "outweighed": f"<div class=entry>{BODY}</div><div id=comments>{f'<p>{OTHER_PARAGRAPH}</p>' * 60}</div>",
    "in a form": f"<form id=page><div class=menu>{MENU}</div><div id=content>{BODY}</div></form>",
    "names run together": f"<div id=topnav>{MENU}</div><div id=maincontent>{OPENING}"
    f"<div class=adbox><p>{OTHER_PARAGRAPH}</p></div>{REST}</div><div id=usercomments><p>{OTHER_PARAGRAPH}</p></div>",
    "other attributes": f"<div role=main>{OPENING}<div aria-label=Advertisement><p>{OTHER_PARAGRAPH}</p></div>{REST}"
    f"<p style='DISPLAY: none'>{OTHER_PARAGRAPH}</p></div><div data-testid=comments><p>{OTHER_PARAGRAPH}</p></div>",
    "custom elements": f"<site-header>{MENU}</site-header><post-view>{OPENING}<ad-unit>{OTHER_PARAGRAPH}</ad-unit>"
    f"{REST}</post-view><comment-list><p>{OTHER_PARAGRAPH}</p></comment-list>",
    "flat": f"<a href='/'>Start</a> | <a href='/x'>Sport</a><hr>{BODY}<hr><address>© Example</address>",
    "in two parts": f"<nav>{MENU}</nav><div class=story>{OPENING}</div><div class=advert>{OTHER_PARAGRAPH}</div>"
    f"<div class=story>{REST}</div>",
    "quoted comments": f"<div class=story>{BODY}</div><div class=box><h3>Comments</h3>"
    f"{f'<blockquote><p>{OTHER_PARAGRAPH}</p><cite>ann</cite></blockquote>' * 8}</div>",
}


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_labeller(spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet"))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#x1F600;</p>tail<br>end",
            ["a bc d &lt; 😀", "tail", "end"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c</p> -->x",
            ["x"],
        ),
        ("<p>a<script>1</script>b<svg><text>c</text></svg><svg/>d", ["abd"]),
        ('<p title="a>b">1 < 2</div></b><![if x]>!', ["1 < 2!"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("a<!-->b<a href=/>c</a>" + "<a " * 300_000, ["abc"]),
        ("a" + "<!--" * 300_000, ["a"]),
    ],
    ids=range(8),
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [leaf.text for leaf in parse_page(markup).leaves] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(*(param.astype(float) for param in Weights.random(4, 5, 3, rng)))
    features = rng.normal(size=(9, 4))
    lengths = [2, 0, 4, 3]
    logit_gradients = rng.normal(size=9)
    for param, gradient in zip(
        weights, ForwardPass(weights, features, lengths).gradients(logit_gradients)
    ):
        baseline_logits = ForwardPass(weights, features, lengths).logits
        perturbation = 1e-7 * rng.normal(size=param.shape)
        param += perturbation
        finite_difference = (
            ForwardPass(weights, features, lengths).logits - baseline_logits
        ) @ logit_gradients
        assert finite_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_logits_use_bidirectional_context_within_page_only():
    rng = np.random.default_rng(1)
    weights = Weights.random(4, 8, 3, rng)
    features = rng.normal(size=(7, 4))
    perturbed = features + (np.arange(7) == 2)[:, None]
    changed_mask = (
        ForwardPass(weights, features, [5, 2]).logits
        != ForwardPass(weights, perturbed, [5, 2]).logits
    )
    assert changed_mask.tolist() == [True] * 5 + [False] * 2


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(labeller, layout):
    assert extract_main_text_batch([LAYOUTS[layout]], labeller)[0].split("\n") == [
        TITLE,
        FIRST,
        SECOND,
        THIRD,
    ]


def test_keeps_lists_tables_and_quotes_in_article(labeller):
    extra_markup = "<h2>Part</h2><ul><li>one<li>two</ul><table><tr><td>3<td>4</table><blockquote>So.</blockquote>"
    page = f"<nav>{MENU}</nav><article>{BODY}{extra_markup}<p>See <a href='/'>this source</a>.</p></article>"
    assert extract_main_text_batch([page], labeller)[0].split("\n")[4:] == [
        "Part",
        "one",
        "two",
        "3",
        "4",
        "So.",
        "See this source.",
    ]


def test_sections_with_subheadings_are_not_classified_as_comments(labeller):
    sections = "".join(
        f"<section><h2>Part</h2><p>{text}</p></section>"
        for text in (FIRST, SECOND, THIRD)
    )
    page = f"<div>{MENU}</div><div class=document><h1>{TITLE}</h1>{sections}</div>"
    actual = extract_main_text_batch([page], labeller)[0].split("\n")
    assert actual == [TITLE, "Part", FIRST, "Part", SECOND, "Part", THIRD]


def test_keeps_article_text_containing_boilerplate_keywords(labeller):
    paragraph = "Readers left comments on the cookies that our newsletter sets."
    page = f"<nav>{MENU}</nav><article>{OPENING}<p>{paragraph}</p>{REST}</article>"
    assert extract_main_text_batch([page], labeller)[0].split("\n") == [
        TITLE,
        FIRST,
        paragraph,
        SECOND,
        THIRD,
    ]


def test_splits_names_only_into_known_words():
    assert split_name_words("PAGEFOOTER adBox") == {"page", "footer", "ad", "box"}
    assert split_name_words("address commentary sidebar") == {
        "address",
        "commentary",
        "sidebar",
    }


def test_extracts_articles_from_held_out_pages(labeller):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_sample_column("pages", "html", "sf0.01")
    assert extract_main_text_batch(pages, labeller) == list(
        map(extract_article_text, pages)
    )


def test_handles_edge_case_rows(spark, labeller):
    long_page = f"<nav>{MENU}</nav><article>{f'<p>{FIRST}</p>' * 5000}</article>"
    html_inputs = [
        None,
        "",
        f"<nav>{MENU}</nav><footer>© Example</footer>",
        FIRST,
        FIRST,
        long_page,
    ]
    pages = with_conflicting_columns(
        table(spark, "page_id bigint, html string, text string", enumerate(html_inputs))
    )
    actual = rows(extract_main_text(pages, labeller), "page_id", "text")
    assert [text for _, text in actual] == [
        "",
        "",
        "",
        FIRST,
        FIRST,
        "\n".join([FIRST] * 5000),
    ]


def test_empty_input_returns_no_rows(spark):
    pages = table(spark, "html string", [])
    assert (
        rows(
            extract_main_text(
                pages,
                fit_labeller(pages, TrainingSettings(composed_pages=20, epochs=1)),
            )
        )
        == []
    )
