import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from martwright.llm.decision_tree import Split, classify, fit_tree
from martwright.llm.html_blocks import parse_text_blocks
from martwright.llm.html_extraction import FEATURES, extract_main_text, train_block_tree
from martwright.llm.labelled_pages import generate_labelled_pages
from martwright.llm.queries import page_main_texts
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import sort_rows, rows

# The pages are synthetic test data.
STORY = (
    "The river rose in the night and by morning the lower meadow was under water. " * 4
)
STORY = STORY.strip()
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/c">Contact</a></ul>'


def extract_texts(spark, pages, tree=None):
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "page_id long, html string"
    )
    return [
        text for _, text in rows(extract_main_text(pages_df, tree), "page_id", "text")
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t one<p>two", ["a bold one", "two"]),
        ("a&nbsp;&amp;lt; &#233;&#xe9; &am", ["a &lt; éé &am"]),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>no --><title>no</title>yes',
            ["yes"],
        ),
        ('<a title="1 > 0" href=x>link</a> 1 < 2 <3', ["link 1 < 2 <3"]),
        ("one<br>line<BR/> <br>next<hr>last", ["one line", "next", "last"]),
        ("</div></b>stray<svg/> ends<div", ["stray ends"]),
        ("before<script>never closed", ["before"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
    ],
    ids=range(8),
)
def test_markup_is_flattened_into_blocks(page, blocks):
    assert [block.text for block in parse_text_blocks(page)] == blocks


@pytest.mark.parametrize(
    "piece", ["<div>", '<a x="', "<!--", "<", "</b>", "<p><b>", "<svg "]
)
def test_parses_repeated_malformed_markup_in_single_pass(piece):
    assert parse_text_blocks("start<hr>" + piece * 200_000)[0].text == "start"


def test_extracts_articles_from_unseen_layouts(spark):
    article = f"<h1>Flood</h1><p>{STORY}</p><h2>After</h2><p>It fell.</p>"
    pages = [
        f"""<body class="has-sidebar"><header><h1>Gazette</h1>{MENU}</header><main><article>
        <header><h1>Flood</h1><p>By a reporter</p></header><p>{STORY}<aside>A quote</aside>
        <h2>After</h2><div class="adSlot">Buy boots</div><p hidden>Draft<p>It fell.</article>
        <section class="comments"><article><p>{STORY} {STORY}</p></article></section></main>""",
        f"""<form><div id="nav">{MENU}</div><div class="layout with-sidebar"><div id="content">
        {article}</div><div id="sidebar"><p>{STORY}</p></div></div><button>Send</button></form>""",
        f"""<div class="x1">{MENU}</div><div class="x2">{article}</div>
        <div class="x3"><p>All rights reserved.</p></div>""",
    ]
    assert extract_texts(spark, pages) == [f"Flood\n{STORY}\nAfter\nIt fell."] * 3


def test_exact_match_rate_on_held_out_pages(spark):
    pages, texts = zip(*generate_labelled_pages(300, seed=2))
    assert np.mean(np.array(extract_texts(spark, pages)) == texts) > 0.9


def test_tree_trained_on_custom_data_uses_adjacent_block_features(spark):
    labelled = [
        (f'<p>a</p><p>b</p><a href="/">{n}</a><p>c</p><p>d</p>', "c") for n in range(9)
    ]
    tree = train_block_tree(
        spark.createDataFrame([*labelled, (None, None)], ["html", "text"])
    )
    assert tree == Split(FEATURES.index("previous_link_density"), 0.5, False, True)
    assert extract_texts(spark, ['<p>no</p><a href="/">link</a><p>yes</p>'], tree) == [
        "yes"
    ]


def test_tree_learns_xor():
    features = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    labels = np.array([0, 1, 1, 0], bool)
    assert (classify(fit_tree(features, labels, 2, 1), features) == labels).all()


def test_handles_edge_case_rows_long_pages_and_conflicting_columns(spark):
    long_page = "<article>" + f"<p>{STORY}" * 10_000
    input_rows = [
        (1, None),
        (2, ""),
        (3, MENU),
        (4, long_page),
        (None, STORY),
        (None, STORY),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(input_rows, "page_id long, html string"), "text blocks"
    )
    assert rows(extract_main_text(pages_df), "page_id", "text") == [
        *[(None, STORY)] * 2,
        *[(1, ""), (2, ""), (3, "")],
        (4, "\n".join([STORY] * 10_000)),
    ]
    assert extract_texts(spark, []) == []


def test_extracts_articles_from_sample_pages(spark, sample):
    def build_expected_row(page):
        fragments = re.split(
            "<.*?>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(f).split()) for f in fragments))
        )
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{sample}/pages.parquet").to_pylist()
    assert rows(page_main_texts(spark, sample)) == sort_rows(
        map(build_expected_row, pages)
    )
