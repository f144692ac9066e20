"""Tests for main text extraction using synthetic HTML pages, some deliberately malformed."""

import html
import re

import pytest

from quadrille.llm import jobs
from quadrille.llm.extraction import BLOCK_FEATURES, extract_main_text, fit_block_tree
from quadrille.llm.html_blocks import BLOCK_METRICS, parse_text_blocks
from quadrille.llm.html_examples import generate_labelled_pages
from tests.llm.support import assert_no_shuffle
from tests.support import make_df, read_arrow_table

FIRST_PARAGRAPH = (
    "The river rose through the night and by morning the lower town stood in brown water. "
    * 2
    + "So it began."
)
SECOND_PARAGRAPH = (
    "Volunteers filled sandbags at the depot while the council argued about who should pay. "
    * 2
    + "Still."
)
READER_COMMENT = (
    "I have lived here for forty years and I can tell you that this has all happened before, more than once. "
    * 4
)
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News and views</a><li><a href=/c>Contact</a></ul>"
LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{MENU}</nav></header><div role=dialog>We value your privacy.</div>
        <main><article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<aside>Read our guide to insurance</aside>
        <h2>Help</h2><p>{SECOND_PARAGRAPH}<div class="adSlot">Buy boots now</div><p>It ended.
        <section id=comments><article><p>{READER_COMMENT}</article></section></article></main><footer>Made in town</footer>""",
    "classes": f"""<body class="has-sidebar"><form><div class="content-sidebar-wrap"><div id=nav>{MENU}</div>
        <div class=post><div class=post-header><h1>Flood</h1>By Ann</div>
        <div class=entry><p>{FIRST_PARAGRAPH}</p><h2>Help</h2><p>{SECOND_PARAGRAPH}</p><p>It ended.</p></div></div>
        <div class="comment-list"><p>{READER_COMMENT}</p></div><div class=sidebar><p>{READER_COMMENT}</p></div></div></form>""",
    "anonymous": f"""<div>{MENU}</div><div><p>This site uses cookies to improve your experience.</p></div>
        <div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><div>Cheap boots, today only!</div>
        <h2>Help</h2><p>{SECOND_PARAGRAPH}</p><p>It ended.</p>{MENU}</div>
        <div><h3>Replies</h3><div><b>Ann</b><p>{READER_COMMENT}</p></div></div></div><div>© The Daily</div>""",
    "table": f"""<table><tr><td>{MENU}<td><h1>Flood</h1><p>{FIRST_PARAGRAPH}<h2>Help</h2><p>{SECOND_PARAGRAPH}<p>It ended.
        <td>Weather: rain all week</table>""",
}
START = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>"
REST = f"<p>{SECOND_PARAGRAPH}</p><p>It ended.</p>"
MISLEADING_LAYOUTS = {
    "category": f'<article class="post category-social"><h2>Flood</h2><p>{FIRST_PARAGRAPH}</p><h3>Help</h3>{REST}</article>',
    "form": f"<form><nav>{MENU}</nav><article><h2>Flood</h2><p>{FIRST_PARAGRAPH}</p><h2>Help</h2>{REST}</article></form>",
    "section": f'<article>{START}<section id="social-impact"><h2>Help</h2>{REST}</section></article>',
    "heading": f'<nav>{MENU}</nav><article>{START}<h2 id="market-share">Help</h2>{REST}</article>',
    "link": f"<nav>{MENU}</nav><article>{START}<p><a href=/>Help</a></p>{REST}</article><footer>Made in town</footer>",
    "unnamed link": f"<div>{MENU}</div><div>{START}<p><a href=/>Help</a></p>{REST}</div><div>© The Daily</div>",
    "swapped": f"""<div class=content>{MENU}</div><div class=sidebar>{START}<h2>Help</h2>{REST}</div>
        <div class=article><h3>Replies</h3><div><b>Ann</b><p>{READER_COMMENT}</p></div></div>""",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


def extract_page_texts(spark, tree, pages):
    df = make_df(
        spark,
        [(n, page, "old") for n, page in enumerate(pages)],
        "place int, html string, text string",
    )
    extracted_df = extract_main_text(df, tree)
    assert_no_shuffle(extracted_df)
    return [row.text for row in sorted(extracted_df.drop("html").collect())]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b> &amp;amp; &#233;&nbsp;\n c<br>d<p>e", ["ab &amp; é c d", "e"]),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- <p>no -->a<hr>b',
            ["a", "b"],
        ),
        (
            '<p title="a>b">1 < 2</i></p></div><p hidden>x<p style="display: none">y<p>z',
            ["1 < 2", "z"],
        ),
        ("<![if !IE]>a<![odd[ b ]]><svg><text>c</text></svg><a href='cut", ["a"]),
        (
            "a<br> <br>b<p>c<noscript><p>enable scripts</p></noscript> d",
            ["a", "b", "c d"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "unseen", "stray and hidden", "cut off", "breaks", "deep"],
)
def test_parses_markup_edge_cases(page, texts):
    assert [block[0] for block in parse_text_blocks(page)] == texts


def test_computes_word_count_and_link_density():
    assert parse_text_blocks("<p>four <a href=/>of a</a> kind of")[0][:3] == (
        "four of a kind of",
        5,
        3 / 13,
    )


def test_title_falls_back_to_first_section_when_word_counts_tie():
    blocks = parse_text_blocks("<p>lead</p>" + "<div><p>a b</p><p>c d</p></div>" * 2)
    assert [block[1 + BLOCK_METRICS.index("title")] for block in blocks] == [
        0,
        1,
        1,
        1,
        1,
    ]


def test_extracts_main_text_from_every_layout(spark, tree):
    actual = dict(
        zip(LAYOUTS, extract_page_texts(spark, tree, LAYOUTS.values()), strict=True)
    )
    assert actual == dict.fromkeys(
        LAYOUTS, f"Flood\n{FIRST_PARAGRAPH}\nHelp\n{SECOND_PARAGRAPH}\nIt ended."
    )


def test_keeps_main_text_when_markup_resembles_boilerplate(spark, tree):
    actual = dict(
        zip(
            MISLEADING_LAYOUTS,
            extract_page_texts(spark, tree, MISLEADING_LAYOUTS.values()),
            strict=True,
        )
    )
    assert actual == dict.fromkeys(
        MISLEADING_LAYOUTS,
        f"Flood\n{FIRST_PARAGRAPH}\nHelp\n{SECOND_PARAGRAPH}\nIt ended.",
    )


def test_holdout_accuracy_is_high_and_drops_without_neighbour_features(spark, tree):
    def compute_accuracy(model):
        return (
            extract_main_text(holdout_df, model).filter("text = truth").count()
            / holdout_df.count()
        )

    holdout_df = generate_labelled_pages(spark, 600, seed=7).withColumnRenamed(
        "text", "truth"
    )
    assert compute_accuracy(tree) > max(
        0.9,
        compute_accuracy(
            fit_block_tree(generate_labelled_pages(spark), features=BLOCK_FEATURES)
        ),
    )


def test_handles_page_edge_cases(spark, tree):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}</p>' * 10_000}</article>"
    pages = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        long_page,
    ]
    assert extract_page_texts(spark, tree, pages) == [
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "\n".join([FIRST_PARAGRAPH] * 10_000),
    ]
    assert extract_page_texts(spark, tree, []) == []


def test_job_extracts_articles_from_stored_pages(spark, data_dir, tree, monkeypatch):
    def extract_article(page):
        article_html = "".join(re.findall("(?s)<article>(.*?)</article>", page or ""))
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", article_html)
                ),
            )
        )

    monkeypatch.setattr(jobs, "fit_block_tree", lambda labelled_df: tree)
    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_arrow_table(data_dir, "pages").to_pylist()
    }
    rows = jobs.page_texts(spark, data_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected and all(
        row.n_chars == len(row.text) for row in rows
    )
