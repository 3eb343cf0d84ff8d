"""Tests for main text extraction from synthetic HTML pages with various layouts."""

import html
import re

import pytest

from larder.llm import queries
from larder.llm.html_text import Extractor, find_max_subarray, label_by_markup
from larder.queries.tables import table
from tests.llm.corpus import generate_words
from tests.support import create_df, collect_tuples

STORY = (
    "The first paragraph of the story has a fair number of words in it, as stories do."
)
BODY = f"<h1>Fish &amp; chips</h1><p>{STORY}"
BODY += (
    "<p>It <b>goes</b>\n\ton, <a href='#'>with a li</a>nk: caf&#233;&nbsp;&lt;p&gt;</p>"
)
EXPECTED_TEXT = f"Fish & chips\n{STORY}\nIt goes on, with a link: café\u00a0<p>"
HEAD = "<head><title>A title</title><style>p{}</style><script>let a = '</p><p>no';</script></head>"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>"
COMMENTS_HTML = f"<h2>Remarks</h2><p>{STORY} {STORY}</p>"
PAGES = {
    f"{HEAD}<header>Site</header><nav>{MENU}</nav><article>{BODY}</article><footer>{STORY}</footer>": EXPECTED_TEXT,
    f"<main><article>{BODY}<div class='ad-slot'>Buy</div><form><p>Join<input></form><p>End.</article>": f"{EXPECTED_TEXT}\nEnd.",
    f"<div class='has-sidebar'><div id=story>{BODY}</div><div id=readerComments>{COMMENTS_HTML}</div></div>": EXPECTED_TEXT,
    f"{HEAD}<div>{MENU}</div><div>{BODY}</div><div><div>{MENU}</div></div><div>&copy; Site</div>": EXPECTED_TEXT,
    f"<form><nav>{MENU}</nav>{BODY}<footer>{STORY}</footer></form>": EXPECTED_TEXT,
    f"<div class='sidebar-left'><nav>{MENU}<article class='comments-open'>{BODY}</article><p>{STORY}": EXPECTED_TEXT,
    f"<table><tr><td>{MENU}<td>{BODY}<td>{MENU}</table><div role=dialog>{STORY}</div>": EXPECTED_TEXT,
    f"<div>{BODY}<aside>{MENU * 20}</aside><p>{STORY}</div>": f"{EXPECTED_TEXT}\n{STORY}",
    f"<article><header>{BODY}</header><!-- <p>no --><![odd]><p hidden>no<p>a<br>b <i title='x": f"{EXPECTED_TEXT}\na\nb",
    f"<article>{'<div>' * 20_000}{f'<p>{STORY}' * 5_000}": "\n".join([STORY] * 5_000),
    "<article><p>a<!-- no --!><p>b<!--><p>c<!---><p>d<!-- -- > no --> <": "a\nb\nc\nd <",
    f"<article title='&#{'7' * 5_000};'><p>&#{'0' * 5_000}65; &#{'1' * 5_000}; &#{'0' * 9};": "A \ufffd \ufffd",
    "Just text, 1 < 2 &amp": "Just text, 1 < 2 &",
    f"<nav>{MENU}</nav>": "",
    "": "",
    None: "",
}


def test_max_subarray_matches_brute_force(rng):
    for _ in range(200):
        scores = rng.choices(range(-5, 5), k=rng.randrange(15))
        max_sum = max(
            sum(scores[start:end])
            for end in range(len(scores) + 1)
            for start in range(end + 1)
        )
        assert sum(scores[slice(*find_max_subarray(scores))]) == max_sum


@pytest.mark.parametrize("training_pages", [0, 250])
def test_extracts_text_from_unseen_layouts(spark, data_dir, training_pages):
    extractor = Extractor.fit(
        label_by_markup(table(spark, data_dir, "pages"), training_pages)
    )
    pages = create_df(
        spark, "html string, text int, key int", [(page, 1, 2) for page in PAGES] * 2
    )
    actual = [(row.text, row.key) for row in extractor.extract(pages).collect()]
    assert actual == [(text, 2) for text in PAGES.values()] * 2
    assert extractor.extract(pages.limit(0)).isEmpty()


def test_learns_layout_from_labeled_pages(spark, rng):
    def generate_page():
        lines = [" ".join(generate_words(rng, rng.randrange(1, 6))) for _ in range(8)]
        body = "".join(f"<div>{line}</div>" for line in lines)
        return (
            f"<p>Welcome</p><p>Sign in</p><hr><hr>{body}<hr><hr><p>Imprint</p>",
            "\n".join(lines),
        )

    train_df, test_df = (
        create_df(
            spark,
            "html string, main_text string",
            [generate_page() for _ in range(100)],
        )
        for _ in range(2)
    )
    extractor = Extractor.fit(
        train_df.union(create_df(spark, train_df.schema, [(None, "a"), ("a", None)]))
    )
    assert (
        extractor.weight(("text", "plain"))
        > 0
        > extractor.weight(("div", "plain"))
        > extractor.weight(("p", "plain"))
    )
    assert extractor.extract(test_df).filter("text = main_text").count() == 100
    assert Extractor().extract(test_df).filter("text = main_text").count() == 0


def test_page_texts_query_returns_article_text(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            page.partition("<article>")[2]
            .partition("</article>")[0]
            .replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_tuples(table(spark, data_dir, "pages"), "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_tuples(queries.page_texts(spark, data_dir)) == expected
