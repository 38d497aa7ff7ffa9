"""Test main-text extraction across page layouts. All pages are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import html
import math
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientbook.llm import html_text, queries
from clientbook.llm.html_lines import parse_lines
from clientbook.llm.html_text import (
    extract_main_text,
    main_text,
    smooth,
    two_means_threshold,
)
from clientbook.llm.html_weights import line_weights
from tests.builders import collect_sorted_rows
from tests.llm.corpus import generate_prose, read_stored_rows, table

BLOCKS = [
    "The headline",
    generate_prose(1, 60),
    "Yes.",
    generate_prose(2, 90),
    "The end.",
]
ARTICLE = " ".join(BLOCKS)
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(8)
    )
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><div><b>reader</b></div><p>{generate_prose(seed, 70)}</p></div>"
    for seed in range(10, 16)
)
BODY_WITH_SUBHEADING = BODY.replace("h1>", "h2>")
PLAIN_COMMENTS_HTML = "".join(
    f"<p>{generate_prose(seed, 70)}</p>" for seed in range(10, 16)
)
FOOTER_HTML = '<div><span>©</span> <b>2026</b> <a href="/terms">Terms</a></div>'
HTML_FRAGMENTS = "< > </ <! <![ <? <p> </p> <div <a> </a> <h1> <article> </div> <nav> &# x = ' \0".split(
    " "
)

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><article>{BODY}</article><aside>{generate_prose(3, 300)}</aside>",
    "named": f'<div id="cookieBar">{generate_prose(3, 50)}</div><div>{BODY}</div><div class="comment-list">{COMMENTS_HTML}</div>',
    "unnamed": f"<div>{LINKS}</div><div><i>Sale</i> <b>now</b></div><div>{BODY}</div><div>{LINKS}</div>{FOOTER_HTML}",
    "unnamed with remarks": f"<div>{LINKS}</div><div><div>{BODY}</div><div>{COMMENTS_HTML}</div></div>{FOOTER_HTML}",
    "unnamed with notices": f"<div>{generate_prose(3, 30)}</div>{LINKS}<div>{BODY}</div><div><p>{generate_prose(4, 30)}</p></div>",
    "flat": f"{LINKS}{BODY}{LINKS}{FOOTER_HTML}",
    "flat with notices": f"<div><p>{generate_prose(3, 40)}</p></div>{LINKS}{BODY}<div>{COMMENTS_HTML}</div><div>{generate_prose(4, 30)}</div>",
    "beside a long column": f"<div>{BODY}</div><div><h3>Opinions</h3><p>{generate_prose(3, 150)}<p>{generate_prose(4, 150)}</div>",
    "site name on top": (
        f"<div><header><h1>Site</h1></header><p>{generate_prose(3, 50)}</p><div>{BODY_WITH_SUBHEADING}</div>"
        f"<div><h3>About</h3><p>{generate_prose(4, 40)}</p></div></div>"
    ),
    "unnamed advert": "<div>"
    + BODY.replace("Yes.</p>", "Yes.</p><div>Cheap flights, <a>book today</a></div>"),
    "table": f"<table><tr><td>{LINKS}<td>{'<br><br>'.join(BLOCKS)}<tr><td>{FOOTER_HTML}</table>",
    "wrapped in a form": f'<form><div class="page has-sidebar">{LINKS}<div>{BODY}</div></div></form>',
    "framed by a form": f'<form><div id="menu">{LINKS}</div><div>{BODY_WITH_SUBHEADING}</div></form>',
    "framed with its sidebar": (
        f'<header><h1>Site</h1></header><div class="content-sidebar-wrap"><div>{BODY_WITH_SUBHEADING}</div>'
        f'<div class="sidebar"><p>{generate_prose(3, 40)}</p></div></div>'
    ),
    "remarks under a heading": f"<div>{BODY}<h3>6 Comments</h3><h4>A reader</h4>{PLAIN_COMMENTS_HTML}</div>",
    "remarks in a section": f"<article>{BODY}<section><h2>Comments (6)</h2>{PLAIN_COMMENTS_HTML}</section></article>",
    "longer remarks": f"<div>{BODY_WITH_SUBHEADING}</div><div><h2>Reader comments</h2>{PLAIN_COMMENTS_HTML}</div>",
    "remarks in a list": f'<div>{BODY}<ol class="commentlist"><li>{generate_prose(3, 70)}<li>{generate_prose(4, 70)}</ol></div>',
    "titled in its header": f"<article><header>{BODY_WITH_SUBHEADING.replace('</h2>', '</h2></header>')}</article>",
    "unclosed menu": f"<nav>{LINKS}<article>{BODY.replace('</p>', '')}",
    "with teasers": f"<main><article>{BODY}</article><article><h2>Next</h2><p>{generate_prose(3, 40)}</p></article></main>",
    "sections": (
        f"{LINKS}<div><h1>{BLOCKS[0]}</h1><section><p>{BLOCKS[1]}<p>{BLOCKS[2]}</section>"
        f"<section><p>{BLOCKS[3]}<p>{BLOCKS[4]}</section></div>{FOOTER_HTML}"
    ),
    "open for comments": f'{LINKS}<article class="post comments-open">{BODY_WITH_SUBHEADING}</article>{FOOTER_HTML}',
    "lead in its header": f"<article><header>{BODY.replace('</p>', '</p></header>', 1)}</article>",
    "lead and body apart": (
        f'{LINKS}<div class="intro">'
        + BODY.replace("</p>", '</p></div><div class="text">', 1)
        + f"</div>{FOOTER_HTML}"
    ),
    "side column in main": f"<main><div>{BODY}</div><div><p>{generate_prose(3, 40)}</p><p>{generate_prose(4, 40)}</p></div></main>",
    "counted remarks in main": f"<main>{BODY}<h2>3 Kommentare</h2>{PLAIN_COMMENTS_HTML}</main>",
    "counted remarks in a box": f"<main><div>{BODY}</div><div><h2>3 Kommentare</h2>{PLAIN_COMMENTS_HTML}</div></main>",
    "endless remarks": f'<article>{BODY}<section id="comments">{PLAIN_COMMENTS_HTML * 500}</section></article>',
    "interrupted": (
        f"<article><header><h1>{BLOCKS[0]}</h1><p>By someone</p></header><p>{BLOCKS[1]}</p>"
        f'<div class="ad-slot">{generate_prose(3, 40)}</div><p>{BLOCKS[2]}<script>let p = "</p>";</script><style>p {{}}</style>'
        f"<p hidden>unseen</p><form><label>Mail</label><button>Go</button></form><!-- note --><p>{BLOCKS[3]}</p>"
        f"<p>{BLOCKS[4]}</p>{LINKS}<article>{generate_prose(4, 50)}</article><footer>Tags</footer></article>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("gap", ["", "\n    "])
def test_extracts_only_article_text(layout, gap):
    page = f"<!DOCTYPE html><html><head><title>Title</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page.replace("><", f">{gap}<")) == ARTICLE


@pytest.mark.parametrize("wrapper", ["main", "div"])
@pytest.mark.parametrize(
    "lead_words, body_words", [(60, [100, 100]), (20, [300, 300]), (60, [200])]
)
@pytest.mark.parametrize(
    "box",
    [
        '<div class="text">{}</div>',
        '<section><div class="text">{}</div></section>',
        "<article>{}</article>",
    ],
)
def test_extracts_full_article_split_across_differently_named_containers(
    wrapper, lead_words, body_words, box
):
    lead = generate_prose(1, lead_words)
    body = [
        generate_prose(seed, num_words) for seed, num_words in enumerate(body_words, 2)
    ]
    page = (
        f'{LINKS}<{wrapper}><div class="intro"><h1>The headline</h1><p>{lead}</p></div>'
        f'<div class="promo"><p>{generate_prose(5, 50)}</p></div>{box.format("".join(f"<p>{text}</p>" for text in body))}'
        f'<div class="outlook"><h2>Next</h2><p>{generate_prose(6, 80)}</p><p>{generate_prose(7, 80)}</p><p>The end.</p></div>'
        f"<div>{COMMENTS_HTML}</div></{wrapper}><div><p>{generate_prose(8, 40)}</p><p>{generate_prose(9, 40)}</p></div>"
    )
    assert main_text(page) == " ".join(
        [
            "The headline",
            lead,
            *body,
            "Next",
            generate_prose(6, 80),
            generate_prose(7, 80),
            "The end.",
        ]
    )


@pytest.mark.parametrize(
    ("name", "title"),
    [
        ("related-work", "Related work"),
        ("social-policy", "Social policy"),
        ("notes", "Comments"),
    ],
)
@pytest.mark.parametrize("box", ["section", "div"])
def test_keeps_article_sections_with_boilerplate_like_titles(name, title, box):
    section = f'<{box} id="{name}"><h2>{title}</h2><p>{generate_prose(3, 40)}</p><p>So.</p></{box}>'
    assert (
        main_text(f"<article>{BODY}{section}</article>")
        == f"{ARTICLE} {title} {generate_prose(3, 40)} So."
    )


def test_keeps_numbered_sections_tables_and_spans_with_boilerplate_like_classes():
    sections = '<h2>1 Prices</h2><p>at <span class="share-price">42</span> euros<h2>2 Table</h2><table><tr><td>a<td>b'
    assert (
        main_text(f"<main>{BODY}{sections}")
        == f"{ARTICLE} 1 Prices at 42 euros 2 Table a b"
    )


def test_smoothing_and_threshold_classify_lines_with_ambiguous_markup(monkeypatch):
    texts = [generate_prose(seed, 80) for seed in range(4)]
    first, second = (
        f"<p>{text_a}</p><p>{text_b}</p>" for text_a, text_b in (texts[:2], texts[2:])
    )
    tags = "<div><b>tag</b> <b>cloud</b></div>" * 3
    page = f"<main>{first}<div>Figure 1</div>{second}{LINKS}{tags}<div>{generate_prose(9, 80)}</div>{LINKS}</main>"
    assert main_text(page) == " ".join([*texts[:2], "Figure 1", *texts[2:]])
    with monkeypatch.context() as patch:
        patch.setattr(html_text, "smooth", lambda values: values)
        assert "Figure 1" not in main_text(page)
    monkeypatch.setattr(html_text, "two_means_threshold", lambda values: 0)
    assert "tag cloud" in main_text(page)


@pytest.mark.parametrize("layout", sorted(LAYOUTS.keys() - {"endless remarks"}))
def test_dense_lines_match_reference_and_are_all_kept(layout):
    lines, blocks = parse_lines(LAYOUTS[layout])
    ratios = [line.ratio for line in lines]
    weights = line_weights(lines, blocks)
    kernel = {offset: math.exp(-(offset**2) / 2) for offset in range(-3, 4)}
    density = {
        i: weight * math.log(1 + ratio)
        for i, (weight, ratio) in enumerate(zip(weights, ratios))
    }
    scores = [
        weights[i]
        * sum(kernel[j] * density.get(i + j, 0) for j in kernel)
        / sum(kernel.values())
        for i in density
    ]
    samples = sorted(
        score for score, weight in zip(scores, weights) if weight == max(weights)
    )
    centroids = [
        sum(samples[split:]) / len(samples[split:]) for split in range(len(samples))
    ]
    centroid = min(
        centroids,
        key=lambda candidate: sum(
            min(score, abs(score - candidate)) ** 2 for score in samples
        ),
    )
    expected_mask = [
        ratio > 0 and abs(score - centroid) <= score
        for score, ratio in zip(scores, ratios)
    ]
    assert (
        html_text.dense_line_mask(np.array(ratios), np.array(weights)).tolist()
        == expected_mask
    )
    assert all(
        line.text in main_text(LAYOUTS[layout])
        for line, is_dense in zip(lines, expected_mask)
        if is_dense
    )


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = "<p> a &amp;lt; b &copy;&#233;&#x1F44D; un<b>bro</b>ken,\n\t<a href=x>linked</a> too<br>next </p>"
    assert main_text(page) == "a &lt; b ©é👍 unbroken, linked too next"


def test_keeps_comments_in_code_blocks():
    page = '<article><h1>Loops</h1><pre><code>x = 1 <span class="comment"># start</span></code></pre></article>'
    assert main_text(page) == "Loops x = 1 # start"


def test_extraction_resumes_at_heading_after_comment_section():
    page = f"<article>{BODY}<h2>2 replies</h2>{PLAIN_COMMENTS_HTML}<h2>Comments on the law</h2><p>Few.</p></article>"
    assert main_text(page) == f"{ARTICLE} Comments on the law Few."


def test_standalone_form_or_sidebar_is_not_treated_as_page_wrapper():
    assert main_text(f"<form><p>{generate_prose(1, 40)}</p></form>") == ""
    assert (
        main_text(
            f'<article></article><div class="sidebar"><p>{generate_prose(1, 40)}</p><nav>{LINKS}</nav></div>'
        )
        == ""
    )


def test_prefers_short_article_over_long_boilerplate():
    assert (
        main_text(
            f"<div>{generate_prose(1, 200)}</div><article><h1>Hi</h1><p>Bye.</p></article>"
        )
        == "Hi Bye."
    )


@pytest.mark.parametrize(
    "page",
    [
        "",
        " \n",
        "<script>x",
        f"<nav>{LINKS}</nav><article></article><footer>Bye",
        LINKS,
    ],
)
def test_page_without_article_returns_empty_string(page):
    assert main_text(page) == ""


def test_long_deeply_nested_pages_are_not_truncated():
    assert main_text("<article>" + "<div>word " * 20_000) == " ".join(["word"] * 20_000)


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_smoothing_preserves_sum_and_threshold_separates_two_clusters():
    smoothed = smooth(np.array([0.0, 0, 0, 0, 10, 0, 0, 0, 0]))
    assert smoothed.sum() == pytest.approx(10) and smoothed[4] / smoothed[
        3
    ] == pytest.approx(np.exp(0.5))
    assert two_means_threshold(np.array([9.0, 1, 8, 0.5, 10])) == 4.5


def test_extracts_text_from_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "u", BODY),
        (2, "u", "plain"),
        (2, "u", "plain"),
        (3, "u", f"a &#{'9' * 5000};"),
    ]
    pages_df = spark.createDataFrame(table("pages", rows)).withColumn("text", F.lit(0))
    expected = [(None, ARTICLE), (1, ""), (2, "plain"), (2, "plain"), (3, "a \ufffd")]
    assert (
        collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == expected
    )


def test_query_returns_article_text_for_each_page(spark, medium_dir):
    def extract_article(page: str) -> str:
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_stored_rows(medium_dir, "pages")
    ]
    assert collect_sorted_rows(queries.html_extraction(spark, medium_dir)) == sorted(
        (*page, len(page[2])) for page in pages
    )
